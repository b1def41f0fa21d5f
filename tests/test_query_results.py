"""Tests that queries with exact results match their reference SQL in columns, types and rows."""

from functools import partial

import pytest

from filingpulse.queries import reports
from tests.stated_results import REFERENCE_SQL
from tests.support import assert_same_rows, run_concurrently, run_sql

ORDERED_QUERIES = {
    reports.event_distribution,
    reports.top_high_severity,
    reports.sentiment_distribution,
    reports.top_bearish,
    reports.top_bullish,
    reports.immediate_review,
    reports.signal_distribution,
    reports.top_event_types,
    reports.watchlist_severity_distribution,
    reports.watchlist_action_distribution,
    reports.sector_totals,
}


@pytest.fixture(scope="module", params=["awkward_dir", "sample_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since each small job leaves most cores idle."""

    def run_query(query, session):
        result_df = query(session, data_dir)
        return result_df.collect(), result_df.dtypes

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    queries = dict.fromkeys(item.callspec.params["query"] for item in selected_tests)
    return run_concurrently(
        spark, {query: partial(run_query, query) for query in queries}
    )


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(query, data_dir, results):
    rows, dtypes = results[query].result()
    expected_rows, expected_dtypes = run_sql(data_dir, REFERENCE_SQL[query])
    assert dtypes == expected_dtypes
    assert_same_rows(rows, expected_rows, ordered=query in ORDERED_QUERIES)
