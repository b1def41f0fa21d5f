"""Full rebuilds of Silver and Gold.

Each stage overwrites its entire table from the upstream layer. Reruns are idempotent and leave no
stale partitions, even after an interruption.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingpulse.operators import bronze, reports
from filingpulse.operators.gold import to_gold
from filingpulse.operators.silver import to_silver
from filingpulse.plans.publish import publish_views, refresh_views
from filingpulse.plans.report import DataCheckError, JobReport, report, require_equal
from filingpulse.plans.sentiment import Sentiment
from filingpulse.schemas import STRING, schema_of
from filingpulse.session import cached, small_file_settings, run_concurrently
from filingpulse.sources import files
from filingpulse.sources.bronze_folder import read_documents
from filingpulse.sources.lake import Lake
from filingpulse.sources.lookups import Taxonomy
from filingpulse.sources.table import Table

_SILVER_IN_PROGRESS_MARKER = "state/unfinished/rebuild_silver"


def rejected_files(lake: Lake) -> Table:
    """Return the quarantine table for documents that cannot be loaded into Silver."""
    schema = schema_of(file_path=STRING, reason=STRING, content=STRING)
    return lake.table("quarantine/bronze_files", schema)


def _parse_documents(lake: Lake, documents: DataFrame | None) -> DataFrame:
    """Parse documents, keeping raw content only for rejected rows to reduce cache size."""
    parsed = bronze.parse_documents(
        read_documents(lake) if documents is None else documents
    )
    return parsed.withColumn("content", F.expr("if(reason IS NULL, NULL, content)"))


def _replace_quarantine(lake: Lake, parsed: DataFrame) -> int:
    # Rejects are rare, so without a rebalance every task would write a tiny file.
    rejects = bronze.rejected_documents(parsed).hint("rebalance")
    return rejected_files(lake).replace_counted(rejects)["rows"]


def quarantine_rejects(lake: Lake, documents: DataFrame | None = None) -> JobReport:
    """Overwrite the quarantine from ``documents`` (default: Bronze) without modifying Silver."""
    with small_file_settings(lake.spark):
        rejected_count = _replace_quarantine(lake, _parse_documents(lake, documents))
    return report("quarantine_rejects", {"rejected": rejected_count})


def _replace_silver(lake: Lake, silver: DataFrame) -> int:
    marker_path = lake.path(_SILVER_IN_PROGRESS_MARKER)
    files.write_marker(lake.spark, marker_path, "started")
    written_count = lake.silver.replace_counted(silver)["rows"]
    files.write_marker(lake.spark, marker_path, "")
    return written_count


def rebuild_silver(
    lake: Lake, taxonomy: Taxonomy, documents: DataFrame | None = None
) -> JobReport:
    """Overwrite Silver and the quarantine from JSON ``documents`` (default: Bronze)."""
    # Reading many small files is slow, so cache the parsed documents for both writes.
    with small_file_settings(lake.spark), cached(
        _parse_documents(lake, documents)
    ) as parsed:
        read_count, accepted_count = parsed.agg(
            F.count("*"), F.count_if(F.col("reason").isNull())
        ).first()
        enriched = to_silver(bronze.accepted_records(parsed), taxonomy)
        written_count, rejected_count = run_concurrently(
            lake.spark,
            lambda: _replace_silver(lake, enriched),
            lambda: _replace_quarantine(lake, parsed),
        )
    require_equal(read=read_count, rejected_or_written=rejected_count + written_count)
    silver = lake.silver.read()
    return report(
        "rebuild_silver",
        {
            "read": read_count,
            "parsed": accepted_count,
            "rejected": rejected_count,
            "written": written_count,
        },
        event_distribution=reports.event_distribution(silver),
        top_high_severity=reports.top_high_severity(silver),
    )


def rebuild_silver_from_records(
    lake: Lake, taxonomy: Taxonomy, records: DataFrame
) -> JobReport:
    """Overwrite Silver from raw records that are already parsed into columns."""
    written_count = _replace_silver(lake, to_silver(records, taxonomy))
    return report("rebuild_silver_from_records", {"written": written_count})


def replace_gold(lake: Lake, gold: DataFrame, rebalance: bool = True) -> dict[str, int]:
    """Overwrite Gold, refresh its views and return the total and fallback row counts.

    ``gold`` must include a ``fell_back`` column.
    """
    lake.begin_gold_build()
    write_metrics = lake.gold.replace_counted(
        gold, rebalance, fell_back=F.count_if("fell_back")
    )
    refresh_views(lake)
    return write_metrics


def rebuild_gold(lake: Lake, sentiment: Sentiment) -> JobReport:
    """Overwrite Gold from the Silver table, producing one row per Silver row.

    If the sentiment strategy could drop or duplicate rows, the row count is validated before the
    write, so that a failed check leaves the existing Gold table and its views intact.
    """
    if files.read_marker(lake.spark, lake.path(_SILVER_IN_PROGRESS_MARKER)):
        raise DataCheckError(
            "The last rebuild of Silver did not finish. Run it again first."
        )
    lake.finish_rewrites()
    silver = lake.silver.read()
    scored = to_gold(sentiment.attach(silver))
    silver_count = silver.count()
    if not sentiment.is_row_by_row:
        require_equal(silver_rows=silver_count, gold_rows=scored.count())
    write_metrics = replace_gold(lake, scored, rebalance=not sentiment.is_row_by_row)
    gold = lake.gold.read()
    gold_count = write_metrics["rows"]
    require_equal(silver_rows=silver_count, gold_rows=gold_count)
    return report(
        "rebuild_gold",
        {
            "silver_rows": silver_count,
            "gold_rows": gold_count,
            "fell_back": write_metrics["fell_back"],
        },
        sentiment_distribution=reports.sentiment_distribution(gold),
        top_bearish=reports.top_bearish(gold),
        top_bullish=reports.top_bullish(gold),
        immediate_review=reports.immediate_review(gold),
    )


def full_refresh(
    lake: Lake,
    taxonomy: Taxonomy,
    sentiment: Sentiment,
    documents: DataFrame | None = None,
) -> JobReport:
    """Rebuild Silver from Bronze and Gold from Silver, then publish the views."""
    silver_report = rebuild_silver(lake, taxonomy, documents)
    gold_report = rebuild_gold(lake, sentiment)
    require_equal(
        written=silver_report.figures["written"],
        read_back=gold_report.figures["silver_rows"],
    )
    publish_views(lake)
    return JobReport(
        "full_refresh",
        {**silver_report.figures, **gold_report.figures},
        {**silver_report.listings, **gold_report.listings},
    )
