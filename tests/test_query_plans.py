"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from filingpulse.operators import bronze, feed, scoring
from filingpulse.queries import companies, reports, trends
from filingpulse.sources.inputs import Inputs
from tests.support import ITEM_CODES, LEXICON, TAXONOMY


@pytest.fixture
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def test_signal_summary_prunes_columns_and_broadcasts_only_taxonomy(
    large, sample_dir, plan_of
):
    plan = plan_of(reports.view_signal_summary(large, sample_dir))
    assert "struct<filing_id:string,filed_date:string,event_type:string>" in plan
    assert plan.count("BroadcastExchange") == 1
    assert re.search(r"BroadcastExchange.*\n.*LocalTableScan", plan)


def test_top_n_pushes_down_filter_and_avoids_global_sort(large, sample_dir, plan_of):
    plan = plan_of(reports.top_bearish(large, sample_dir))
    assert "EqualTo(label,NEGATIVE)" in plan
    assert "TakeOrderedAndProject(limit=20" in plan and "rangepartitioning" not in plan


def test_monthly_report_prunes_gold_to_two_partitions(large, awkward_dir, plan_of):
    plan = plan_of(trends.monthly_sector_change(large, awkward_dir, period=(2026, 1)))
    partition_filters = re.search(r"PartitionFilters: \[(.*?)\]", plan)[1]
    assert re.findall(r"= (\d+)", partition_filters) == ["2026", "1", "2025", "12"]


def test_lexicon_scoring_avoids_python_udfs_and_shuffles(large, sample_dir, plan_of):
    records_df = Inputs(large, sample_dir).filings.read()
    plan = plan_of(scoring.with_lexicon_sentiment(records_df, TAXONOMY, LEXICON))
    assert "Python" not in plan and "hashpartitioning" not in plan
    assert plan.count("regexp_extract_all") == 1


def test_documents_are_parsed_once_despite_downstream_filters(
    large, sample_dir, plan_of
):
    inputs = Inputs(large, sample_dir)
    bronze_records_df = bronze.accepted_records(
        bronze.parse_documents(inputs.bronze_files.read())
    )
    assert (
        plan_of(bronze_records_df).count(
            "from_json(StructField(values,ArrayType(StructType"
        )
        == 1
    )
    feed_records_df = feed.feed_records(
        feed.parse_polls(inputs.feed_polls.read()), ITEM_CODES
    )
    assert plan_of(feed_records_df).count("from_xml(") == 1


def test_rankings_apply_window_group_limit_before_shuffle(large, sample_dir, plan_of):
    plan = plan_of(companies.top_companies_per_sector(large, sample_dir))
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan)


def test_signal_reversals_do_not_partition_by_cik_alone(large, sample_dir, plan_of):
    plan = plan_of(companies.signal_reversals(large, sample_dir))
    assert not re.search(r"hashpartitioning\(cik#\d+, \d+\)", plan)
