"""Incrementally merge new loads and predictions into existing tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingpulse import schemas
from filingpulse.functions.dates import Period
from filingpulse.functions.text import all_non_empty
from filingpulse.operators import answers
from filingpulse.operators.gold import (
    to_gold,
    with_recommended_action,
    with_trading_signal,
)
from filingpulse.operators.groups import (
    last_row_per_key,
    prefilter_by_keys,
    sortable_row_struct,
    split_by_keys,
)
from filingpulse.operators.silver import filter_accepted_filings, enrich, to_silver
from filingpulse.plans.publish import refresh_views
from filingpulse.plans.report import JobReport, report
from filingpulse.plans.sentiment import Sentiment
from filingpulse.schemas import (
    ARRIVAL_ORDER,
    LONG,
    PERIOD,
    STRING,
    TIMESTAMP,
    schema_of,
)
from filingpulse.session import cached, run_concurrently
from filingpulse.sources import files
from filingpulse.sources.lake import Lake
from filingpulse.sources.lookups import Taxonomy
from filingpulse.sources.periods import (
    commit_pending_rewrite,
    in_periods,
    rewrite_periods,
    count_rows_per_period,
)
from filingpulse.sources.snapshots import MergedTable
from filingpulse.sources.table import Table, materialize

_CURRENT_GOLD_SCHEMA = schema_of(
    record_id=LONG, arrived_at=TIMESTAMP, version_count=LONG, **schemas.GOLD_TYPES
)
_VERSIONS_SCHEMA = schema_of(filing_id=STRING, record_id=LONG)


def current_gold(lake: Lake) -> Table:
    """Return the Gold table that holds the latest version of each filing."""
    return lake.table("gold/current_signals", _CURRENT_GOLD_SCHEMA, PERIOD)


def upsert_gold(
    lake: Lake, records: DataFrame, taxonomy: Taxonomy, sentiment: Sentiment
) -> JobReport:
    """Upsert a load into ``current_gold``, keeping the latest record for each filing.

    Loads may overlap, be replayed or arrive out of order. Only the old and new partitions of the
    loaded filings are rewritten. A log of record IDs keeps the version counts exact.
    """
    table = current_gold(lake)
    version_log = lake.table("state/filing_versions", _VERSIONS_SCHEMA)
    commit_pending_rewrite(table)
    accepted = filter_accepted_filings(records.where(all_non_empty("filing_id")))
    period_counts = count_rows_per_period(accepted)
    load_keys = accepted.select("filing_id").distinct()
    record_count = sum(period_counts.values())

    def prefilter_by_load_keys(df: DataFrame) -> DataFrame:
        return prefilter_by_keys(df, load_keys, "filing_id", record_count)

    logged_versions = prefilter_by_load_keys(version_log.read_or_empty())
    version_log.append(
        accepted.to(_VERSIONS_SCHEMA)
        .distinct()
        .join(logged_versions, _VERSIONS_SCHEMA.names, "left_anti")
    )
    versions_by_filing = prefilter_by_load_keys(version_log.read()).groupBy("filing_id")
    version_counts = versions_by_filing.agg(F.count("*").alias("version_count"))
    latest = enrich(last_row_per_key(accepted, ["filing_id"], ARRIVAL_ORDER), taxonomy)
    merged = (
        to_gold(sentiment.attach(latest))
        .join(version_counts, "filing_id")
        .to(_CURRENT_GOLD_SCHEMA)
    )
    periods = set(period_counts)
    if table.exists():
        existing = table.read()
        periods.update(
            count_rows_per_period(
                prefilter_by_load_keys(existing).join(
                    load_keys, "filing_id", "left_semi"
                )
            )
        )
        affected_rows = existing.where(in_periods(periods))
        candidates, unmatched = split_by_keys(
            affected_rows, load_keys, "filing_id", record_count
        )
        merged = (
            _merge_latest_versions(candidates, merged)
            .to(_CURRENT_GOLD_SCHEMA)
            .unionByName(unmatched)
        )
    rewrite_periods(table, merged, periods)
    return report(
        "upsert_gold", {"records": record_count, "rewritten_periods": len(periods)}
    )


def _merge_latest_versions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest row and the highest version count for each filing across both inputs."""
    combined = existing.withColumn("is_incoming", F.lit(False)).unionByName(
        incoming.withColumn("is_incoming", F.lit(True))
    )
    row_struct = sortable_row_struct(
        combined.columns,
        ("filing_id", "version_count"),
        (*ARRIVAL_ORDER, "is_incoming"),
    )
    return (
        combined.groupBy("filing_id")
        .agg(
            F.max("version_count").alias("version_count"),
            F.max(row_struct).alias("row"),
        )
        .select("filing_id", "version_count", "row.*")
    )


def refresh_months(
    lake: Lake, records: DataFrame, taxonomy: Taxonomy, load_id: str
) -> JobReport:
    """Add a load to Silver, rewriting only the affected monthly partitions.

    Silver retains duplicate filings, so it has no unique key. Rows are tagged with their
    ``load_id`` instead, and replaying a load replaces the rows it previously added.
    """
    lake.finish_rewrites()
    table = lake.silver_by_load
    incoming = (
        to_silver(records, taxonomy)
        .withColumn("load_id", F.lit(load_id))
        .to(table.schema)
    )
    periods = set(count_rows_per_period(incoming))
    other_load_rows = table.read_or_empty().where(
        in_periods(periods) & ~F.col("load_id").eqNullSafe(load_id)
    )
    rewrite_periods(table, other_load_rows.unionByName(incoming), periods)
    return report("refresh_months", {"rewritten_periods": len(periods)})


def summarize_load_by_month(lake: Lake, load_id: str) -> DataFrame:
    """Count existing rows, rows from ``load_id`` and all high-severity rows per Silver period."""
    is_new = F.col("load_id").eqNullSafe(load_id)
    return (
        lake.silver_by_load.read()
        .groupBy(*PERIOD)
        .agg(
            F.count_if(~is_new).alias("stored_rows"),
            F.count_if(is_new).alias("new_rows"),
            F.count_if("is_high_severity").alias("high_severity_rows"),
            F.some(is_new).alias("rewritten"),
        )
    )


def stored_answers(lake: Lake) -> MergedTable:
    """Return the table that holds the classifier's latest prediction for each filing."""
    return lake.merged_table(
        "scoring/answers",
        answers.PREDICTION_SCHEMA,
        "filing_id",
        answers.latest_answers,
    )


def _pending_answers(lake: Lake) -> Table:
    """Return the table of filing IDs whose predictions ``relabel_gold`` has not yet applied."""
    return lake.table("scoring/unapplied", schema_of(filing_id=STRING))


def _merge_answers(lake: Lake, predictions: DataFrame) -> None:
    run_concurrently(
        lake.spark,
        lambda: _pending_answers(lake).append(predictions),
        lambda: stored_answers(lake).merge(predictions),
    )


def merge_replies(lake: Lake, replies: DataFrame) -> None:
    """Merge the classifier's initial replies into the stored predictions."""
    _merge_answers(lake, answers.predictions_from_replies(replies))


def merge_rescoring_run(lake: Lake, calls: DataFrame) -> JobReport:
    """Upsert predictions from a scoring call log, ignoring failed calls."""
    _merge_answers(lake, answers.predictions_from_calls(calls))
    return summarize_calls(calls)


def apply_answers(
    lake: Lake,
    predictions: DataFrame,
    count: int,
    within: Collection[Period] | None = None,
) -> dict[Period, int]:
    """Apply predictions to Gold and return the number of changed rows per period.

    ``predictions`` must have one row per filing and at most ``count`` rows. Only partitions with
    changed rows are rewritten. If ``within`` is given, only those periods are scanned.
    """
    sentiment_cols = ("sentiment_label", "sentiment_confidence")
    gold = (
        lake.gold.read()
        if within is None
        else lake.gold.read().where(in_periods(within))
    )
    candidates, unmatched = split_by_keys(gold, predictions, "filing_id", count)
    updates = predictions.select("filing_id", F.struct(*sentiment_cols).alias("answer"))
    joined = candidates.join(updates, "filing_id", "left")
    change_counts = count_rows_per_period(
        joined.where(F.col("answer") != F.struct(*sentiment_cols))
    )
    labelled = joined.withColumns(
        {name: F.coalesce(f"answer.{name}", name) for name in sentiment_cols}
    )
    updated = (
        with_recommended_action(with_trading_signal(labelled))
        .drop("answer")
        .unionByName(unmatched)
    )
    rewrite_periods(lake.gold, updated.where(in_periods(change_counts)), change_counts)
    return change_counts


def relabel_gold(lake: Lake) -> JobReport:
    """Apply stored predictions to Gold, rewriting only the monthly partitions that change.

    This corrects filings that were rescored or whose prediction arrived after a rebuild. Only
    predictions merged since the last run are processed, unless Gold has been rebuilt since.
    Predictions for filings not yet in Gold remain pending for a later run.
    """
    lake.finish_rewrites()
    marker_path = lake.path("state/relabelled_gold_build")
    build_id = lake.gold_build()
    predictions = stored_answers(lake).read()
    if files.read_marker(lake.spark, marker_path) == build_id:
        pending_keys = _pending_answers(lake).read()
        predictions = prefilter_by_keys(
            predictions, pending_keys, "filing_id", pending_keys.count()
        )
    with cached(predictions):
        prediction_count = predictions.count()
        change_counts = apply_answers(lake, predictions, prediction_count)
        candidates = prefilter_by_keys(
            lake.gold.read(), predictions, "filing_id", prediction_count
        )
        unmatched_keys, _ = materialize(
            predictions.select("filing_id").join(candidates, "filing_id", "left_anti")
        )
    # Clear the marker first, so that after an interruption the next run reprocesses all predictions.
    files.write_marker(lake.spark, marker_path, "")
    _pending_answers(lake).replace(unmatched_keys)
    files.write_marker(lake.spark, marker_path, build_id)
    refresh_views(lake)
    metrics = {
        "changed_rows": sum(change_counts.values()),
        "rewritten_periods": len(change_counts),
    }
    return report("relabel_gold", metrics)


def summarize_calls(calls: DataFrame) -> JobReport:
    """Report the total number of logged calls and how many failed or returned too few results."""
    return report("scoring_calls", answers.count_call_outcomes(calls).first().asDict())
