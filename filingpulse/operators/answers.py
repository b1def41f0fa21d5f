"""Explode and merge batch classifier predictions, and find filings that still need scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingpulse.functions import signals
from filingpulse.functions.text import all_non_empty
from filingpulse.operators.gold import get_labelled_replies, with_scoring_fallback
from filingpulse.operators.silver import with_event_profile
from filingpulse.schemas import DOUBLE, LONG, STRING, TIMESTAMP, schema_of
from filingpulse.sources.lookups import Taxonomy

PREDICTION_SCHEMA = schema_of(
    filing_id=STRING,
    answered_at=TIMESTAMP,
    call_id=LONG,
    batch_position=LONG,
    sentiment_label=STRING,
    sentiment_confidence=DOUBLE,
    reply_label=STRING,
)


def call_outcome(inputs_column: str = "filing_ids") -> Column:
    """Classify a call as SUCCEEDED, FAILED, or SHORT if its result and input counts differ."""
    return (
        F.when(F.col("error_code").isNotNull() | F.col("results").isNull(), "FAILED")
        .when(F.size("results") != F.size(inputs_column), "SHORT")
        .otherwise("SUCCEEDED")
    )


def explode_with_results(
    calls: DataFrame, inputs_column: str, item_column: str
) -> DataFrame:
    """Explode ``inputs_column``, pairing each item with the result at its ``batch_position``.

    Results have no ids, so one missing result could misalign the rest. In that case, all of the
    call's results are discarded.
    """
    valid_results = F.when(call_outcome(inputs_column) == "SUCCEEDED", F.col("results"))
    pairs = F.zip_with(
        inputs_column,
        F.coalesce(valid_results, F.array()),
        lambda item, result: F.struct(item.alias("item"), result.alias("result")),
    )
    passthrough_columns = [
        name
        for name in calls.columns
        if name not in (inputs_column, "results", "error_code")
    ]
    exploded = calls.select(
        *passthrough_columns, F.posexplode(pairs).alias("index", "pair")
    ).select(
        *passthrough_columns,
        F.expr("index + 1L").alias("batch_position"),
        F.col("pair.item").alias(item_column),
        F.col("pair.result.label").alias("sentiment_label"),
        signals.confidence("pair.result.label", "pair.result.scores").alias(
            "sentiment_confidence"
        ),
    )
    return with_scoring_fallback(exploded)


def explode_calls(calls: DataFrame) -> DataFrame:
    """Deduplicate calls by ``call_id`` and return a label and confidence per call and filing."""
    return explode_with_results(
        calls.dropDuplicates(["call_id"]), "filing_ids", "filing_id"
    )


def count_call_outcomes(calls: DataFrame) -> DataFrame:
    """Return one row with the total, failed and short counts of distinct calls."""
    outcomes = calls.select("call_id", call_outcome().alias("outcome")).distinct()
    return outcomes.agg(
        F.count("*").alias("calls"),
        F.count_if(F.col("outcome") == "FAILED").alias("failed_calls"),
        F.count_if(F.col("outcome") == "SHORT").alias("short_calls"),
    )


def predictions_from_replies(replies: DataFrame) -> DataFrame:
    """Convert the labelled initial replies to ``PREDICTION_SCHEMA``."""
    predictions = get_labelled_replies(replies).withColumnRenamed(
        "replied_at", "answered_at"
    )
    return predictions.withColumn("reply_label", F.col("sentiment_label")).to(
        PREDICTION_SCHEMA
    )


def predictions_from_calls(calls: DataFrame) -> DataFrame:
    """Convert the non-fallback results of successful calls to ``PREDICTION_SCHEMA``."""
    exploded = explode_with_results(calls, "filing_ids", "filing_id")
    predictions = exploded.where(~F.col("fell_back") & F.col("filing_id").isNotNull())
    return predictions.withColumnRenamed("called_at", "answered_at").to(
        PREDICTION_SCHEMA
    )


def latest_answers(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction for each filing.

    Ties prefer calls over replies, then the later call and batch position. This is a max
    aggregation, so merges are order-independent and idempotent.
    """
    sort_key = F.struct(
        "answered_at",
        "call_id",
        "batch_position",
        "sentiment_label",
        "sentiment_confidence",
    )
    return (
        predictions.groupBy("filing_id")
        .agg(F.max(sort_key).alias("latest"), F.max("reply_label").alias("reply_label"))
        .select("filing_id", "latest.*", "reply_label")
    )


def signal_changes(predictions: DataFrame) -> DataFrame:
    """Compare each filing's current trading signal with the signal from its initial reply."""
    current = signals.trading_signal()
    previous = signals.trading_signal("reply_label")
    return predictions.select(
        "filing_id",
        "call_id",
        "sentiment_label",
        "sentiment_confidence",
        current.alias("trading_signal"),
        previous.alias("previous_signal"),
        (current != previous).alias("signal_changed"),
    )


def rescore_backlog(
    records: DataFrame, taxonomy: Taxonomy, replies: DataFrame, calls: DataFrame
) -> DataFrame:
    """Return filings not labelled by any reply or rescoring call, with columns for prioritizing."""
    filings = (
        with_event_profile(records.where(all_non_empty("filing_id")), taxonomy)
        .groupBy("filing_id")
        .agg(
            F.max("severity_score").alias("max_severity"),
            F.min("arrived_at").alias("first_arrived_at"),
        )
    )
    retries = (
        explode_with_results(calls, "filing_ids", "filing_id")
        .groupBy("filing_id")
        .agg(
            F.count_distinct("call_id").alias("retries"),
            F.every("fell_back").alias("in_vain"),
        )
    )
    return (
        filings.join(
            replies.select("filing_id", "replied_at", "label"), "filing_id", "left"
        )
        .join(retries, "filing_id", "left")
        .where(F.col("label").isNull() & F.coalesce("in_vain", F.lit(True)))
        .select(
            "filing_id",
            F.when(F.col("replied_at").isNull(), "NO_REPLY")
            .otherwise("FAILED")
            .alias("reason"),
            F.coalesce("retries", F.lit(0)).alias("retry_count"),
            "max_severity",
            "first_arrived_at",
        )
    )
