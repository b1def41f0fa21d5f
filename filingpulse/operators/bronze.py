"""Bronze layer: filter, parse and validate raw JSON documents.

File and document DataFrames have the columns ``file_path``, ``modified_at`` and ``content``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingpulse.functions import json_text
from filingpulse.functions.dates import has_period
from filingpulse.functions.evaluation import evaluate_once
from filingpulse.functions.text import all_non_empty, is_full_match
from filingpulse.operators.gold import with_reply_sentiment
from filingpulse.schemas import RAW_FIELDS


def has_filing_path() -> Column:
    """Check that the path matches ``FOLDER/NAME.json`` and the file is not hidden."""
    return is_full_match(F.col("file_path"), r"[^/]+/[^/_.][^/]*\.json")


def is_filing_file() -> Column:
    """Check that the file is non-empty and has a valid filing path."""
    return all_non_empty("content") & has_filing_path()


def filter_filing_files(files: DataFrame) -> DataFrame:
    """Keep only filing files. Other files are skipped and count as neither read nor rejected."""
    return files.where(is_filing_file())


def with_fields(documents: DataFrame, keys: Sequence[str] = RAW_FIELDS) -> DataFrame:
    """Add ``fields``: the values of ``keys`` as strings, or null if not a single JSON object."""
    fields = json_text.parse_strict_object(F.col("content"), keys)
    return documents.withColumn("fields", evaluate_once(fields))


def field_type(key: str) -> Column:
    """Return the JSON type of ``key`` in ``fields``, or null if the key is absent."""
    return json_text.member_type(F.col("content"), key, F.col("fields")[key])


def parse_documents(documents: DataFrame) -> DataFrame:
    """Add the parsed ``fields`` and a rejection ``reason``, which is null if valid for Silver."""
    parse_error = F.when(
        json_text.is_single_json_value(F.col("content")), "NOT_AN_OBJECT"
    ).otherwise("INVALID_JSON")
    has_invalid_date = ~has_period("fields.filed_date") | (
        field_type("filed_date") != "STRING"
    )
    reason = (
        F.when(F.col("fields").isNull(), parse_error)
        .when(has_invalid_date, "BAD_FILED_DATE")
        .when(field_type("event_type").isin("ARRAY", "OBJECT"), "BAD_EVENT_TYPE")
    )
    return with_fields(documents).withColumn("reason", evaluate_once(reason))


def accepted_records(parsed: DataFrame) -> DataFrame:
    """Return the raw fields of the parsed documents that passed validation."""
    return parsed.where(F.col("reason").isNull()).select(
        *(f"fields.{f}" for f in RAW_FIELDS)
    )


def rejected_documents(parsed: DataFrame) -> DataFrame:
    """Return the rejected documents with their original content and rejection reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_path", "reason", "content"
    )


def stage_counts(files: DataFrame, replies: DataFrame) -> DataFrame:
    """Return one row of counts for the listing, reading, parsing and classification stages."""
    parsed = parse_documents(files.withColumn("is_read", is_filing_file()))
    is_accepted = F.col("is_read") & F.col("reason").isNull()
    filing_counts = parsed.groupBy(F.col("fields.filing_id").alias("filing_id")).agg(
        F.count("*").alias("listed"),
        F.count_if("is_read").alias("read"),
        F.count_if(is_accepted).alias("accepted"),
    )
    accepted = F.col("accepted")
    fell_back = F.col("fell_back")
    totals = with_reply_sentiment(filing_counts, replies).agg(
        F.sum("listed").alias("files_listed"),
        F.sum("read").alias("files_read"),
        F.sum(F.col("read") - accepted).alias("files_rejected"),
        F.sum(accepted).alias("silver_rows"),
        F.sum(F.when(F.col("sentiment_label").isNotNull(), accepted)).alias(
            "gold_rows"
        ),
        F.sum(F.when(~fell_back, accepted)).alias("classified_rows"),
        F.sum(F.when(fell_back, accepted)).alias("fallback_rows"),
    )
    return totals.fillna(0)


def profile_schema_drift(documents: DataFrame) -> DataFrame:
    """Report the file count and first and last seen times per top-level key and JSON type."""
    content = F.col("content")
    objects = with_fields(documents, keys=()).where(F.col("fields").isNotNull())
    # The last occurrence of a duplicate key takes precedence; reverse so array_position finds it.
    reversed_members = objects.select(
        "modified_at",
        F.reverse(F.json_object_keys(content)).alias("keys"),
        F.reverse(json_text.member_types(content)).alias("types"),
    )
    members = F.transform(
        F.array_distinct("keys"),
        lambda key: F.struct(
            key.alias("json_key"),
            F.element_at("types", F.array_position("keys", key).cast("int")).alias(
                "json_type"
            ),
        ),
    )
    is_expected = F.col("json_key").isin(*RAW_FIELDS) & (F.col("json_type") == "STRING")
    return (
        reversed_members.select("modified_at", F.inline(members))
        .groupBy("json_key", "json_type")
        .agg(
            F.count("*").alias("file_count"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
        .withColumn("is_expected", is_expected)
    )
