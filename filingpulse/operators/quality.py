"""Data quality checks on raw records, exposing issues that default values would mask."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingpulse.functions import dates
from filingpulse.functions.text import all_non_empty, is_valid_cik, is_full_match
from filingpulse.operators import bronze
from filingpulse.operators.identity import get_first_arrivals
from filingpulse.operators.silver import normalize_filings, with_item_event_type
from filingpulse.schemas import ARRIVAL_ORDER, RAW_FIELDS
from filingpulse.sources.lookups import ItemCodes, Taxonomy

# A filing is on time if the first poll after its publication picks it up.
ON_TIME_SECONDS = 600

# Each latency band spans 2**12 seconds, a little over an hour.
_BAND_BITS = 12


def _is_false_or_null(condition: Column) -> Column:
    """Return true where ``condition`` is false or null."""
    return ~condition.eqNullSafe(True)


def with_violations(records: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Add ``violations``: the names of the validation rules that each raw record fails."""
    filing_day = dates.parse_date_prefix("filed_date")
    rules = {
        "BAD_FILING_ID": _is_false_or_null(
            is_full_match(F.col("filing_id"), "[0-9a-f]{32}")
        ),
        "BAD_CIK": _is_false_or_null(is_valid_cik(F.col("cik"))),
        "BAD_DATE": filing_day.isNull(),
        "UNLISTED_EVENT": _is_false_or_null(
            F.col("event_type").isin(taxonomy.event_types)
        ),
        "FUTURE_DATE": filing_day > F.col("arrived_at").cast("date"),
        "NO_COMPANY": _is_false_or_null(F.trim("company_name") != ""),
        "NOT_8K": ~F.col("form_type").isin("8-K", "8-K/A"),
    }
    rule_results = (F.when(rule, name).otherwise("") for name, rule in rules.items())
    return records.withColumn("violations", F.array_remove(F.array(*rule_results), ""))


def compare_item_codes(records: DataFrame, item_codes: ItemCodes) -> DataFrame:
    """Compare the event type derived from each record's item code with the poller's value."""
    reported = records.select(
        "record_id", "item_code", F.col("event_type").alias("given_event_type")
    )
    derived = with_item_event_type(reported.distinct(), item_codes)
    return derived.withColumn(
        "differs", _is_false_or_null(F.col("given_event_type") == F.col("event_type"))
    )


def reconcile(documents: DataFrame, records: DataFrame) -> DataFrame:
    """Reconcile Bronze files with stream records, comparing presence and event types per filing."""
    keys = ("filing_id", "event_type")
    parsed = bronze.with_fields(documents, keys).where(F.col("fields").isNotNull())
    string_fields = (
        F.when(bronze.field_type(k) == "STRING", F.col("fields")[k]).alias(k)
        for k in keys
    )
    file_records = parsed.select(*string_fields, F.lit(True).alias("is_file"))
    stream_records = records.select("record_id", *keys).distinct()
    combined = file_records.unionByName(
        stream_records.select(*keys, F.lit(False).alias("is_file"))
    )

    counts_by_type = (
        normalize_filings(combined.where(all_non_empty("filing_id")))
        .groupBy(*keys)
        .agg(
            F.count_if("is_file").alias("files"),
            F.count_if(~F.col("is_file")).alias("records"),
        )
    )
    status = (
        F.when(F.sum("records") == 0, "BRONZE_ONLY")
        .when(F.sum("files") == 0, "STREAM_ONLY")
        .when(F.every((F.col("files") > 0) & (F.col("records") > 0)), "MATCH")
        .otherwise("CONFLICT")
    )
    return counts_by_type.groupBy("filing_id").agg(
        F.sum("files").alias("file_count"),
        F.sum("records").alias("record_count"),
        status.alias("status"),
    )


def count_resend_changes(records: DataFrame) -> DataFrame:
    """Count changes per raw field between the first and last record of a company's resent filing.

    Appending keeps the first record and upserting the last, so this measures how far they diverge.
    """
    key = ("cik", "filing_id")
    fields = [name for name in RAW_FIELDS if name not in key]
    version = F.struct(*ARRIVAL_ORDER, *fields)
    resent = (
        records.where(all_non_empty(*key))
        .groupBy(*key)
        .agg(F.min(version).alias("oldest"), F.max(version).alias("newest"))
        .where("oldest.record_id != newest.record_id")
    )
    change_counts = (
        F.expr(f"count_if(NOT oldest.{f} <=> newest.{f}) AS {f}") for f in fields
    )
    return (
        resent.agg(F.count("*").alias("resent_count"), *change_counts)
        .unpivot("resent_count", fields, "field", "changed_count")
        .select("field", "resent_count", "changed_count")
        .withColumn("changed_share", F.try_divide("changed_count", "resent_count"))
    )


def _latency_histogram(records: DataFrame) -> DataFrame:
    """Count ``filings`` per ``arrival_day`` and ``latency`` in whole seconds."""
    timestamped = records.withColumn(
        "published", dates.parse_epoch_seconds("filed_datetime")
    )
    filings = get_first_arrivals(
        timestamped.where("published IS NOT NULL"), "published"
    )
    arrival_seconds = dates.time_bucket("arrived_at", timedelta(seconds=1))
    return filings.groupBy(
        F.col("arrived_at").cast("date").alias("arrival_day"),
        (arrival_seconds - F.col("published")).alias("latency"),
    ).agg(F.count("*").alias("filings"))


def detection_latency(
    records: DataFrame, on_time_seconds: int = ON_TIME_SECONDS
) -> DataFrame:
    """Compute the exact p50, p95 and maximum seconds from publication to arrival, per arrival day.

    A backfill can skew a large share of all filings into one day, so a full day is never sorted.
    Latencies are ranked within bands, then offset by the cumulative count of the lower bands.
    """
    band_key = ["arrival_day", "band"]
    histogram = _latency_histogram(records).withColumn(
        "band", F.shiftright("latency", _BAND_BITS)
    )
    day_window = Window.partitionBy("arrival_day")
    band_offsets = (
        histogram.groupBy(*band_key)
        .agg(F.sum("filings").alias("size"))
        .select(
            *band_key,
            (F.sum("size").over(day_window.orderBy("band")) - F.col("size")).alias(
                "below"
            ),
            F.sum("size").over(day_window).alias("total"),
        )
    )
    band_window = Window.partitionBy(*band_key).orderBy("latency")
    ranked = histogram.join(band_offsets, band_key).withColumn(
        "rank", F.col("below") + F.sum("filings").over(band_window)
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(100 * F.col("rank") >= percent * F.col("total"), F.col("latency"))
        )

    is_on_time = F.col("latency").between(0, on_time_seconds)
    return ranked.groupBy("arrival_day").agg(
        F.sum("filings").alias("filing_count"),
        percentile(50).alias("p50_seconds"),
        percentile(95).alias("p95_seconds"),
        F.max("latency").alias("max_seconds"),
        F.sum(F.when(is_on_time, F.col("filings")).otherwise(0)).alias("on_time_count"),
    )
