"""Tests for full rebuilds, published views and the dashboard."""

import json
import os
from pathlib import Path

import pytest

from filingpulse import schemas
from filingpulse.operators import reports, views
from filingpulse.plans import dashboard, publish, rebuild, sentiment
from filingpulse.plans.report import DataCheckError
from filingpulse.sources.lake import Lake
from filingpulse.sources.lookups import Lexicon, Taxonomy
from filingpulse.sources.table import Table
from tests.support import (
    LEXICON,
    START,
    TAXONOMY,
    make_df,
    record,
    make_reply,
    stopped_at,
    values,
)

LEXICON_SENTIMENT = sentiment.from_lexicon(TAXONOMY, LEXICON)


def documents(spark, *filings):
    files = [
        {
            "file_path": f"day/{n}.json",
            "modified_at": START,
            "content": json.dumps(filing),
        }
        for n, filing in enumerate(filings)
    ]
    return make_df(spark, "bronze_files", files)


def build_gold(lake, *event_types, month=3):
    rows = [
        record(n, str(n), event_type=event_type, filed_date=f"2026-{month:02d}-01")
        for n, event_type in enumerate(event_types)
    ]
    rebuild.rebuild_silver_from_records(
        lake, TAXONOMY, make_df(lake.spark, "filings", rows)
    )
    rebuild.rebuild_gold(lake, LEXICON_SENTIMENT)


def list_partition_dirs(table):
    return sorted(
        str(path.relative_to(table.path)) for path in Path(table.path).glob("*=*/*=*")
    )


def test_full_refresh_after_crash_between_stages_leaves_no_stale_partitions(
    spark, lake
):
    build_gold(lake, "OTHER", month=1)
    documents_df = documents(
        spark, {"filed_date": "2025-03-17", "event_type": "BANKRUPTCY"}, []
    )
    with stopped_at(rebuild, "rebuild_gold"):
        rebuild.full_refresh(lake, TAXONOMY, LEXICON_SENTIMENT, documents_df)
    result = rebuild.full_refresh(lake, TAXONOMY, LEXICON_SENTIMENT, documents_df)

    assert list_partition_dirs(lake.silver) == ["filing_year=2025/filing_month=3"]
    assert list_partition_dirs(lake.gold) == ["filing_year=2025/filing_month=3"]
    assert lake.gold.read().schema == schemas.GOLD
    assert values(spark.table("vw_signal_summary")) == [
        ("BEARISH", "IMMEDIATE_REVIEW", 1, 75, 5)
    ]
    assert str(result).startswith(
        "full_refresh: read=2, parsed=1, rejected=1, written=1"
    )
    assert {title: len(rows) for title, rows in result.listings.items()} == {
        "event_distribution": 1,
        "top_high_severity": 1,
        "sentiment_distribution": 1,
        "top_bearish": 1,
        "top_bullish": 0,
        "immediate_review": 1,
    }


def test_rebuild_gold_rejects_incomplete_silver(spark, lake):
    build_gold(lake, "OTHER")
    failing_df = spark.range(1).selectExpr(
        "string(raise_error('disk full')) AS filing_id"
    )
    with pytest.raises(Exception, match="disk full"):
        rebuild.rebuild_silver_from_records(
            lake, TAXONOMY, failing_df.to(schemas.FILINGS)
        )
    with pytest.raises(DataCheckError, match="did not finish"):
        rebuild.rebuild_gold(lake, LEXICON_SENTIMENT)
    assert lake.gold.read().count() == 1


def test_rebuild_silver_without_valid_files_writes_empty_table_with_schema(spark, lake):
    rebuild.rebuild_silver(lake, TAXONOMY, documents(spark, {"cik": "1"}))
    rebuild.rebuild_silver(lake, TAXONOMY, documents(spark, "no object"))
    assert lake.silver.read().schema == schemas.SILVER
    assert lake.silver.read().isEmpty()


def test_rebuild_gold_counts_fallbacks_and_rejects_join_fanout(spark, lake):
    records_df = make_df(
        spark, "filings", [record(n, filing_id) for n, filing_id in enumerate("aabc")]
    )
    replies_df = make_df(
        spark, "sentiment_replies", [make_reply("a", "NEUTRAL"), make_reply("b", None)]
    )
    rebuild.rebuild_silver_from_records(lake, TAXONOMY, records_df)

    result = rebuild.rebuild_gold(lake, sentiment.from_replies(replies_df))
    assert result.figures == {"silver_rows": 4, "gold_rows": 4, "fell_back": 2}
    publish.publish_views(lake)
    with pytest.raises(DataCheckError, match="'gold_rows': 6"):
        rebuild.rebuild_gold(lake, sentiment.from_replies(replies_df.union(replies_df)))
    assert (
        lake.gold.read().count()
        == publish.read_view(lake, views.FILING_FEED).count()
        == 4
    )


def test_taxonomy_templates_and_lexicon_are_configurable(spark, lake):
    taxonomy = Taxonomy(
        [("RECALL", 5, "BEARISH", "PRODUCTS", "{company}: oh dear, oh dear")]
    )
    lexicon = Lexicon([("dear", "NEGATIVE")])
    rows = [
        record(1, event_type="RECALL"),
        record(2, event_type="X", company_name="Dear dear"),
    ]
    rebuild.rebuild_silver_from_records(lake, taxonomy, make_df(spark, "filings", rows))
    rebuild.rebuild_gold(lake, sentiment.from_lexicon(taxonomy, lexicon))
    assert values(
        lake.gold.read(), "event_type", "sentiment_confidence", "recommended_action"
    ) == [
        ("RECALL", 0.6667, "IMMEDIATE_REVIEW"),
        ("X", 1.0, "ROUTINE"),
    ]


@pytest.mark.parametrize("database", [None, "analytics"])
def test_views_return_new_rows_after_gold_rebuild(spark, tmp_path, database):
    lake = Lake(spark, os.path.relpath(tmp_path / "analysts' lake"), database)
    build_gold(lake, "OTHER", month=1)
    publish.publish_views(lake)
    assert publish.read_view(lake, views.WATCHLIST).isEmpty()

    build_gold(lake, "BANKRUPTCY", "AUDITOR_CHANGE", "ASSET_ACQUISITION", month=2)

    reader_session = spark.newSession() if database else spark
    for view in views.DASHBOARD_VIEWS:
        view_df = reader_session.sql(
            f"SELECT * FROM {publish.get_qualified_name(lake, view.name).upper()}"
        )
        assert view_df.dtypes == view.of(lake.gold.read()).dtypes
        assert values(view_df) == values(view.of(lake.gold.read())) != []


def test_publish_views_rejects_database_used_by_another_lake(spark, tmp_path):
    build_gold(Lake(spark, str(tmp_path / "first"), "taken"), "OTHER")
    with pytest.raises(ValueError, match="already exists"):
        publish.publish_views(Lake(spark, str(tmp_path / "second"), "taken"))


def test_filter_feed_with_empty_signal_list_returns_all_rows(lake):
    build_gold(lake, "BANKRUPTCY", "ASSET_ACQUISITION", "OTHER")
    feed_df = views.FILING_FEED.of(lake.gold.read())
    assert values(reports.filter_feed(feed_df), "trading_signal") == [
        "BEARISH",
        "BULLISH",
    ]
    assert values(reports.filter_feed(feed_df, ["NEUTRAL"]), "trading_signal") == [
        "NEUTRAL"
    ]
    assert reports.filter_feed(feed_df, []).count() == 3


def test_dashboard_refresh_is_atomic(lake):
    build_gold(lake, "BANKRUPTCY", "AUDITOR_CHANGE", "OTHER")
    result = dashboard.refresh_dashboard(lake)
    build_gold(lake, "OTHER")
    with stopped_at(
        Table, "replace", lambda table, _: table.path.endswith("chart_counts")
    ):
        dashboard.refresh_dashboard(lake)

    assert result.figures == {
        "feed.total_filings": 3,
        "feed.bearish_count": 2,
        "feed.bullish_count": 0,
        "feed.immediate_review_count": 1,
        "watchlist.watchlist_size": 2,
        "watchlist.immediate_review_count": 1,
        "watchlist.avg_severity": 4.5,
        "signals.total_filings": 3,
        "sectors.total_filings": 3,
    }
    row_counts = [
        dashboard.read_dashboard(lake, name).count()
        for name in dashboard.DASHBOARD_TABLES
    ]
    assert row_counts == [9, 18, 3, 2, 3, 3]


def test_dashboard_refresh_is_isolated_from_concurrent_appends(lake, monkeypatch):
    build_gold(lake, "BANKRUPTCY")
    original_watchlist_detail = reports.watchlist_detail

    def append_during_refresh(watchlist_df):
        lake.gold.append(lake.gold.read())
        return original_watchlist_detail(watchlist_df)

    monkeypatch.setattr(reports, "watchlist_detail", append_during_refresh)
    metrics = dashboard.refresh_dashboard(lake).figures
    assert lake.gold.read().count() == 2
    assert [
        metrics[f"{page}.total_filings"] for page in ("feed", "signals", "sectors")
    ] == [1] * 3
