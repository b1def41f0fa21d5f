"""Per-company histories: names, watchlist, rolling risk, reversals, amendments and rankings.

Filings can be heavily skewed by company, so no window here runs over all of a company's filings.
They are first aggregated by day, which bounds the partition size, or processed in blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingpulse.functions.dates import parse_date_prefix, format_year_month
from filingpulse.functions.signals import HIGH_SEVERITY, TOP_SEVERITY
from filingpulse.functions.text import all_non_empty
from filingpulse.operators.gold import with_reply_label, with_trading_signal
from filingpulse.operators.groups import first_row_per_key, salt
from filingpulse.operators.sequences import with_previous_row, with_range_buckets
from filingpulse.operators.silver import normalize_filings, with_event_profile
from filingpulse.schemas import ARRIVAL_ORDER
from filingpulse.sources.lookups import Taxonomy

_HISTORY_ORDER = ("filing_day", "record_id")


def with_history_blocks(filings: DataFrame) -> DataFrame:
    """Add ``block``, which partitions a company's history by filing day and range bucket.

    The number of blocks per company is bounded by the day and task counts, regardless of record ids.
    """
    bucketed = with_range_buckets(filings, ["cik", *_HISTORY_ORDER])
    return bucketed.withColumn("block", F.struct("filing_day", "range")).drop("range")


def deduplicate_company_filings(records: DataFrame, *columns: str) -> DataFrame:
    """Return the first record with a valid date per company and filing, adding ``filing_day``.

    Only the requested raw ``columns`` are kept, with their defaults applied.
    """
    valid_records = (
        records.withColumn("filing_day", parse_date_prefix("filed_date"))
        .where(all_non_empty("cik", "filing_id") & F.col("filing_day").isNotNull())
        .select("cik", "filing_id", *ARRIVAL_ORDER, "filing_day", *columns)
    )
    return normalize_filings(
        first_row_per_key(valid_records, ["cik", "filing_id"], ARRIVAL_ORDER)
    )


def name_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of a company's filings under the same name.

    Runs are detected within each block first. A per-block summary is then used to merge runs that
    cross block boundaries and to offset their version numbers.
    """
    name = F.col("company_name")
    named_filings = with_history_blocks(
        deduplicate_company_filings(records, "company_name")
        .select("cik", *_HISTORY_ORDER, F.upper(F.trim(name)).alias("company_name"))
        .where(name != "")
    )
    block_window = Window.partitionBy("cik", "block").orderBy("record_id")
    runs = (
        named_filings.withColumn(
            "renamed", ~name.eqNullSafe(F.lag(name).over(block_window))
        )
        .withColumn("run", F.count_if("renamed").over(block_window))
        .groupBy("cik", "block", "run", name)
        .agg(F.count("*").alias("filings"))
    )

    company_window = Window.partitionBy("cik").orderBy("block")
    continues_run = F.col("first_name").eqNullSafe(
        F.lag("last_name").over(company_window)
    )
    block_summaries = (
        runs.groupBy("cik", "block")
        .agg(
            F.max("run").alias("last_run"),
            F.min_by(name, "run").alias("first_name"),
            F.max_by(name, "run").alias("last_name"),
        )
        .withColumn("new_runs", F.col("last_run") - continues_run.cast("long"))
        .select(
            "cik",
            "block",
            "last_run",
            (F.sum("new_runs").over(company_window) - F.col("last_run")).alias(
                "versions_before"
            ),
            F.lead("block.filing_day").over(company_window).alias("next_block_day"),
        )
    )

    day = F.col("block.filing_day")
    next_day = F.when(F.col("run") < F.col("last_run"), day).otherwise(
        F.col("next_block_day")
    )
    return (
        runs.join(block_summaries, ["cik", "block"])
        .groupBy(
            "cik", (F.col("versions_before") + F.col("run")).alias("name_version"), name
        )
        .agg(
            F.min(day).alias("valid_from"),
            F.max_by(next_day, "block").alias("valid_to"),
            F.sum("filings").alias("filing_count"),
        )
    )


def company_watchlist(
    records: DataFrame, taxonomy: Taxonomy, replies: DataFrame
) -> DataFrame:
    """Summarize negative high-severity filings per company, with details of the latest one."""
    filings = with_event_profile(
        deduplicate_company_filings(records, "company_name", "event_type"), taxonomy
    )
    severe = filings.where(F.col("severity_score") >= HIGH_SEVERITY)
    flagged = severe.join(
        replies.where(F.col("label") == "NEGATIVE"), "filing_id", "left_semi"
    )
    latest = F.max(F.struct(*_HISTORY_ORDER, "company_name", "event_type"))
    return flagged.groupBy("cik").agg(
        latest["company_name"].alias("company_name"),
        latest["event_type"].alias("latest_event_type"),
        F.count("*").alias("watch_count"),
        F.count_if(F.col("severity_score") >= TOP_SEVERITY).alias(
            "immediate_review_count"
        ),
        F.min("filing_day").alias("first_day"),
        F.max("filing_day").alias("last_day"),
    )


def rolling_risk(
    records: DataFrame, taxonomy: Taxonomy, replies: DataFrame
) -> DataFrame:
    """Compute the trailing 30-day bearish count and net severity per company and filing day."""
    filings = with_event_profile(
        deduplicate_company_filings(records, "event_type"), taxonomy
    )
    label = F.col("sentiment_label")
    severity = F.col("severity_score")
    signed_severity = (
        F.when(label == "POSITIVE", severity)
        .when(label == "NEGATIVE", -severity)
        .otherwise(0)
    )
    daily_totals = (
        with_reply_label(filings, replies)
        .groupBy("cik", "filing_day")
        .agg(
            F.count("*").alias("filing_count"),
            F.count_if(label == "NEGATIVE").alias("bearish"),
            F.sum(signed_severity).alias("net_score"),
        )
    )
    trailing_window = (
        Window.partitionBy("cik")
        .orderBy(F.unix_date("filing_day"))
        .rangeBetween(-29, 0)
    )
    return daily_totals.select(
        "cik",
        "filing_day",
        "filing_count",
        F.sum("bearish").over(trailing_window).alias("bearish_30d"),
        F.sum("net_score").over(trailing_window).alias("net_score_30d"),
    )


def signal_reversals(
    records: DataFrame, replies: DataFrame, within_days: int = 30
) -> DataFrame:
    """Return filings that reverse the company's previous bullish or bearish signal."""
    directional_replies = replies.where(
        F.col("label").isin("POSITIVE", "NEGATIVE")
    ).select("filing_id", F.col("label").alias("sentiment_label"))
    signals = with_trading_signal(
        deduplicate_company_filings(records).join(directional_replies, "filing_id")
    )
    lagged = with_previous_row(
        with_history_blocks(
            signals.select("cik", *_HISTORY_ORDER, "filing_id", "trading_signal")
        ),
        key="cik",
        order=_HISTORY_ORDER,
        block=F.col("block"),
        columns=("filing_id", "filing_day", "trading_signal"),
    )
    days_between = F.datediff("filing_day", "previous.filing_day").cast("long")
    is_reversal = F.col("trading_signal") != F.col("previous.trading_signal")
    return lagged.where(is_reversal & (days_between <= within_days)).select(
        "cik",
        "filing_id",
        "filing_day",
        "trading_signal",
        F.col("previous.filing_id").alias("previous_filing_id"),
        days_between.alias("days_between"),
    )


def distress_precursors(
    records: DataFrame, taxonomy: Taxonomy, replies: DataFrame, within_days: int = 90
) -> DataFrame:
    """Compute how often each event type and signal precedes a critical filing by the same company."""
    filings = with_reply_label(
        deduplicate_company_filings(records, "event_type"), replies
    )
    daily_counts = (
        with_trading_signal(filings)
        .groupBy(
            "cik",
            F.unix_date("filing_day").alias("day"),
            "event_type",
            "trading_signal",
        )
        .agg(F.count("*").alias("filings"))
    )
    # Sort descending so that all later days form an expanding frame, evaluated incrementally.
    later_days_window = (
        Window.partitionBy("cik")
        .orderBy(F.desc("day"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    critical_day = F.when(taxonomy.rates_event_as("CRITICAL"), F.col("day"))
    lead_times = daily_counts.withColumn(
        "lead_days", F.min(critical_day).over(later_days_window) - F.col("day")
    )

    followed_count = F.when(
        F.col("lead_days") <= within_days, F.col("filings")
    ).otherwise(0)
    return lead_times.groupBy("event_type", "trading_signal").agg(
        F.sum("filings").alias("filing_count"),
        F.sum(followed_count).alias("followed_count"),
        (F.sum(followed_count) / F.sum("filings")).alias("followed_rate"),
        F.try_divide(
            F.sum(followed_count * F.col("lead_days")), F.sum(followed_count)
        ).alias("avg_lead_days"),
    )


def top_companies_per_sector(
    records: DataFrame, taxonomy: Taxonomy, n: int = 5
) -> DataFrame:
    """Return the top ``n`` companies by total severity for each month and sector.

    Spark also applies the rank limit before the shuffle, so each task sends ``n`` rows per group.
    """
    totals = (
        with_event_profile(deduplicate_company_filings(records, "event_type"), taxonomy)
        .groupBy(
            format_year_month(F.col("filing_day")).alias("report_month"),
            "sector_relevance",
            "cik",
        )
        .agg(
            F.count("*").alias("filing_count"),
            F.sum("severity_score").alias("total_severity"),
        )
    )
    sector_window = Window.partitionBy("report_month", "sector_relevance")
    rank = F.row_number().over(sector_window.orderBy(F.desc("total_severity"), "cik"))
    return (
        totals.withColumn("company_rank", rank)
        .where(F.col("company_rank") <= n)
        .select(
            "report_month",
            "sector_relevance",
            F.col("company_rank").cast("long"),
            "cik",
            "filing_count",
            "total_severity",
        )
    )


def link_amendments(records: DataFrame, within_days: int = 90) -> DataFrame:
    """Link each amendment to the company's latest original of the same event type, if recent."""
    day_key = ["cik", "event_type", "filing_day"]
    is_original = F.col("form_type") == "8-K"
    is_amendment = F.col("form_type") == "8-K/A"
    filings = deduplicate_company_filings(records, "form_type", "event_type")
    # Salt the join key to avoid skew when a single day has many amendments.
    filings = filings.withColumn("salt", F.when(is_amendment, salt("filing_id")))

    daily_summaries = filings.groupBy(*day_key).agg(
        F.max(F.when(is_original, F.struct(*_HISTORY_ORDER, "filing_id"))).alias(
            "original"
        ),
        F.collect_set("salt").alias("salts"),
    )
    running_window = Window.partitionBy("cik", "event_type").orderBy("filing_day")
    days_after = F.datediff("filing_day", "original.filing_day").cast("long")
    originals = (
        daily_summaries.withColumn("original", F.max("original").over(running_window))
        .where(days_after <= within_days)
        .select(
            *day_key,
            F.explode("salts").alias("salt"),
            F.col("original.filing_id").alias("original_filing_id"),
            days_after.alias("days_after"),
        )
    )
    return (
        filings.where(is_amendment)
        .join(originals, [*day_key, "salt"], "left")
        .select(
            "cik",
            "filing_id",
            "event_type",
            "filing_day",
            "original_filing_id",
            "days_after",
        )
    )
