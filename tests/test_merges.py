"""Tests for incremental merges: load order, replays, partition changes and crash recovery."""

from pathlib import Path
from unittest.mock import patch

import pytest

from filingpulse.operators import answers
from filingpulse.operators.silver import to_silver
from filingpulse.plans import merge, rebuild, sentiment, upkeep
from filingpulse.plans.report import DataCheckError
from filingpulse.queries import medallion_sql
from filingpulse.sources.inputs import Inputs
from filingpulse.sources.table import Table
from tests.support import (
    LEXICON,
    START,
    TAXONOMY,
    Stopped,
    assert_same_rows,
    make_df,
    record,
    make_reply,
    run_sql,
    stopped_at,
    values,
)


def make_record_for_month(record_id, filing_id, month):
    return record(record_id, filing_id, filed_date=f"2026-{month:02d}-01")


def upsert(lake, *rows):
    sentiment_source = sentiment.from_lexicon(TAXONOMY, LEXICON)
    merge.upsert_gold(
        lake, make_df(lake.spark, "filings", rows), TAXONOMY, sentiment_source
    )


def versions(lake):
    gold_df = merge.current_gold(lake).read()
    return values(gold_df, "filing_id", "record_id", "version_count", "filing_month")


def snapshot_partition_files(table, month):
    paths = Path(table.path).glob(f"filing_year=2026/filing_month={month}/*.parquet")
    return {(path, path.stat().st_mtime_ns) for path in paths}


def test_upsert_result_is_independent_of_batching(spark, lake, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    sentiment_source = sentiment.from_replies(inputs.sentiment_replies.read())
    for excluded_bucket in (0, 1, 1):
        batch_df = inputs.filings.read().where(
            f"pmod(record_id, 3) != {excluded_bucket}"
        )
        merge.upsert_gold(lake, batch_df, TAXONOMY, sentiment_source)
    expected, columns = run_sql(awkward_dir, medallion_sql.LATEST_GOLD_PER_FILING)
    assert_same_rows(values(merge.current_gold(lake).read(), *dict(columns)), expected)


def test_upsert_moves_corrected_filing_to_new_partition(lake):
    upsert(
        lake, make_record_for_month(1, "moves", 1), make_record_for_month(2, "stays", 2)
    )
    files_before = snapshot_partition_files(merge.current_gold(lake), 2)
    upsert(lake, make_record_for_month(3, "moves", 3))
    assert versions(lake) == [("moves", 3, 2, 3), ("stays", 2, 1, 2)]
    assert (
        snapshot_partition_files(merge.current_gold(lake), 2) == files_before != set()
    )


def test_upsert_recovers_from_partial_partition_overwrite(lake):
    upsert(
        lake, make_record_for_month(1, "a", 1), make_record_for_month(2, "bystander", 1)
    )
    original_replace_partitions = Table.replace_partitions

    def crash_after_partial_write(table, df):
        original_replace_partitions(table, df.where("filing_id = 'a'"))
        raise Stopped

    with patch.object(
        Table, "replace_partitions", crash_after_partial_write
    ), pytest.raises(Stopped):
        upsert(lake, make_record_for_month(3, "a", 1))
    assert versions(lake) == [("a", 3, 2, 1)]
    upsert(lake, make_record_for_month(3, "a", 1))
    assert versions(lake) == [("a", 3, 2, 1), ("bystander", 2, 1, 1)]


def test_upsert_can_be_retried_after_crash_before_write(lake):
    with stopped_at(merge, "rewrite_periods"):
        upsert(lake, make_record_for_month(1, "a", 1), make_record_for_month(2, "a", 1))
    upsert(lake, make_record_for_month(1, "a", 1), make_record_for_month(2, "a", 1))
    assert versions(lake) == [("a", 2, 2, 1)]


def test_refresh_months_matches_full_rebuild_and_skips_unaffected_partitions(
    spark, lake
):
    history = [make_record_for_month(1, "a", 1), make_record_for_month(2, "b", 2)]
    monday_rows = [
        make_record_for_month(3, "b", 2),
        make_record_for_month(3, "b", 2),
        make_record_for_month(4, "c", 3),
    ]
    tuesday_rows = [make_record_for_month(5, "d", 3)]
    rebuild.rebuild_silver_from_records(
        lake, TAXONOMY, make_df(spark, "filings", history)
    )
    files_before = snapshot_partition_files(lake.silver, 1)

    with stopped_at(Table, "replace_partitions"):
        merge.refresh_months(
            lake, make_df(spark, "filings", monday_rows), TAXONOMY, "monday"
        )
    for load_id, rows in [("tuesday", tuesday_rows), ("monday", monday_rows)]:
        merge.refresh_months(lake, make_df(spark, "filings", rows), TAXONOMY, load_id)

    expected_df = to_silver(
        make_df(spark, "filings", history + monday_rows + tuesday_rows), TAXONOMY
    )
    assert values(lake.silver.read()) == values(expected_df, *lake.silver.schema.names)
    assert snapshot_partition_files(lake.silver, 1) == files_before != set()


def test_rescoring_merge_ignores_failed_calls_and_is_idempotent(spark, lake):
    def make_call(call_id, filing_ids, labels, error_code=None):
        results = [{"label": label} for label in labels]
        call_fields = {
            "filing_ids": filing_ids,
            "results": results,
            "error_code": error_code,
        }
        return {"call_id": call_id, "called_at": START, **call_fields}

    replies = [make_reply("kept", "POSITIVE"), make_reply("tied", "POSITIVE")]
    calls = [
        make_call(1, ["tied", "added"], ["NEGATIVE", "MIXED"]),
        make_call(2, ["kept"], ["NEGATIVE"], error_code="THROTTLED"),
        make_call(3, ["kept", "tied"], ["MIXED"]),
    ]
    merge.merge_replies(lake, make_df(spark, "sentiment_replies", replies))
    for _ in range(2):
        result = merge.merge_rescoring_run(
            lake, make_df(spark, "scoring_calls", calls * 2)
        )
        changes_df = answers.signal_changes(merge.stored_answers(lake).read())
        assert values(
            changes_df, "filing_id", "call_id", "previous_signal", "trading_signal"
        ) == [
            ("added", 1, "NEUTRAL", "WATCH"),
            ("kept", None, "BULLISH", "BULLISH"),
            ("tied", 1, "BULLISH", "BEARISH"),
        ]
        assert result.figures == {"calls": 3, "failed_calls": 1, "short_calls": 1}


def test_relabel_gold_applies_late_replies_and_rewrites_only_affected_partitions(
    spark, lake
):
    records_df = make_df(
        spark,
        "filings",
        [
            make_record_for_month(1, "prompt", 1),
            make_record_for_month(2, "late", 2),
            make_record_for_month(3, "", 2),
        ],
    )
    replies = [make_reply("prompt", "POSITIVE"), make_reply("late", "MIXED")]
    replies_df = make_df(spark, "sentiment_replies", replies)
    rebuild.rebuild_silver_from_records(lake, TAXONOMY, records_df)
    rebuild.rebuild_gold(
        lake, sentiment.from_replies(replies_df.where("filing_id = 'prompt'"))
    )
    files_before = snapshot_partition_files(lake.gold, 1)
    merge.merge_replies(lake, replies_df)

    assert merge.relabel_gold(lake).figures == {
        "changed_rows": 1,
        "rewritten_periods": 1,
    }
    assert merge.relabel_gold(lake).figures == {
        "changed_rows": 0,
        "rewritten_periods": 0,
    }
    assert values(
        lake.gold.read(), "filing_id", "trading_signal", "recommended_action"
    ) == [
        ("", "NEUTRAL", "ROUTINE"),
        ("late", "WATCH", "MONITOR"),
        ("prompt", "BULLISH", "ROUTINE"),
    ]
    assert snapshot_partition_files(lake.gold, 1) == files_before != set()


def test_small_merge_does_not_rewrite_existing_answer_files(spark, lake):
    def snapshot_answer_files():
        paths = Path(lake.path("scoring/answers")).rglob("*.parquet")
        return {(path, path.stat().st_mtime_ns) for path in paths}

    initial_replies = [
        make_reply(f"{n * 7919:x}", "NEUTRAL", n / 5000, hours=-n) for n in range(5000)
    ]
    merge.merge_replies(lake, make_df(spark, "sentiment_replies", initial_replies))
    files_before = snapshot_answer_files()
    merge.merge_replies(
        lake, make_df(spark, "sentiment_replies", [make_reply("0", "MIXED", hours=1)])
    )

    assert (
        files_before < snapshot_answer_files()
        and len(snapshot_answer_files() - files_before) == 1
    )
    counts_df = merge.stored_answers(lake).read().groupBy("sentiment_label").count()
    assert values(counts_df) == [("MIXED", 1), ("NEUTRAL", 4999)]


def test_relabel_gold_reapplies_stored_answers_after_append_and_rebuild(spark, lake):
    def rebuild_tables(*rows):
        rebuild.rebuild_silver_from_records(
            lake, TAXONOMY, make_df(spark, "filings", rows)
        )
        rebuild.rebuild_gold(lake, sentiment.from_lexicon(TAXONOMY, LEXICON))

    rebuild_tables(make_record_for_month(1, "a", 1))
    late_filings_df = spark.createDataFrame(
        lake.gold.read().replace("a", "b").collect(), lake.gold.schema
    )
    merge.merge_replies(
        lake,
        make_df(spark, "sentiment_replies", [make_reply(n, "MIXED") for n in "ab"]),
    )
    assert merge.relabel_gold(lake).figures["changed_rows"] == 1
    lake.gold.append(late_filings_df)
    assert merge.relabel_gold(lake).figures["changed_rows"] == 1
    rebuild_tables(make_record_for_month(1, "a", 1), make_record_for_month(2, "b", 1))
    assert merge.relabel_gold(lake).figures["changed_rows"] == 2


def test_compaction_rewrites_only_partitions_over_small_file_limit(spark, lake):
    for row in (
        make_record_for_month(1, "a", 1),
        make_record_for_month(2, "b", 2),
        make_record_for_month(3, "c", 2),
        make_record_for_month(3, "c", 2),
    ):
        lake.silver.append(to_silver(make_df(spark, "filings", [row]), TAXONOMY))
    rebuild.rebuild_gold(lake, sentiment.from_lexicon(TAXONOMY, LEXICON))
    rows_before = [values(table.read()) for table in (lake.silver, lake.gold)]
    files_before = snapshot_partition_files(lake.silver, 1)

    upkeep.compact_periods(lake, max_small_files=1)

    assert [values(table.read()) for table in (lake.silver, lake.gold)] == rows_before
    assert [
        len(snapshot_partition_files(table, 2)) for table in (lake.silver, lake.gold)
    ] == [1, 1]
    assert snapshot_partition_files(lake.silver, 1) == files_before


def test_load_replayed_after_compaction_creates_no_duplicates(spark, lake):
    batch_df = make_df(spark, "filings", [make_record_for_month(1, "a", 1)])
    merge.refresh_months(lake, batch_df, TAXONOMY, "monday")
    rebuild.rebuild_gold(lake, sentiment.from_lexicon(TAXONOMY, LEXICON))
    assert (
        upkeep.compact_periods(lake, max_small_files=0).figures["silver_periods"] == 1
    )
    merge.refresh_months(lake, batch_df, TAXONOMY, "monday")
    assert lake.silver.read().count() == 1


def test_validation_routes_each_record_to_exactly_one_table(spark, lake):
    valid_record = record(1, "0" * 32, event_type="OTHER")
    invalid_record = record(2, "0" * 32, event_type="other", cik="1")
    result = upkeep.validate_records(
        lake, make_df(spark, "filings", [valid_record, invalid_record] * 2), TAXONOMY
    )

    assert result.figures == {"clean": 1, "flagged": 1}
    assert values(upkeep.clean_records(lake).read(), "record_id") == [1]
    assert values(upkeep.flagged_records(lake).read(), "violations") == [
        ["BAD_CIK", "UNLISTED_EVENT"]
    ]
    conflicting_df = make_df(
        spark, "filings", [valid_record, invalid_record | {"record_id": 1}]
    )
    with pytest.raises(DataCheckError):
        upkeep.validate_records(lake, conflicting_df, TAXONOMY)
