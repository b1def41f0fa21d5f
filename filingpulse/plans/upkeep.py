"""Maintenance jobs: small-file compaction, record validation, and name and signal histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from filingpulse import schemas
from filingpulse.functions.dates import format_year_month
from filingpulse.operators import answers, bronze, companies, history, quality
from filingpulse.plans.publish import refresh_views
from filingpulse.plans.report import JobReport, report, require_equal
from filingpulse.schemas import DATE, LONG, STRING, schema_of
from filingpulse.session import cached, small_file_settings, run_concurrently
from filingpulse.sources import bronze_folder, periods
from filingpulse.sources.bronze_folder import FILE_VERSION, unpackable_files
from filingpulse.sources.lake import Lake
from filingpulse.sources.lookups import Taxonomy
from filingpulse.sources.table import Table


def _with_is_object(documents: DataFrame) -> DataFrame:
    parsed = bronze.with_fields(documents, keys=())
    return parsed.select(
        *documents.columns, F.col("fields").isNotNull().alias("is_object")
    )


def compact_bronze(lake: Lake, documents: DataFrame | None = None) -> JobReport:
    """Compact single-filing ``documents`` into JSON Lines, partitioned by month.

    Defaults to the lake's uncompacted files. Only documents missing from the compacted table are
    appended, so reruns create no duplicates and lose no data after the source files have expired.
    Source files are left in place, and both compaction and rebuilds skip a compacted folder until
    a new file is added to it.
    """
    if documents is not None:
        return _compact_documents(lake, documents)
    folders = bronze_folder.list_uncompacted_folders(lake)
    with small_file_settings(lake.spark):
        job_report = _compact_documents(
            lake,
            bronze_folder.read_uncompacted_files(lake.spark, lake.bronze.path, folders),
        )
    bronze_folder.mark_packed(lake, folders)
    return job_report


def _compact_documents(lake: Lake, documents: DataFrame) -> JobReport:
    compacted_table = bronze_folder.compacted_table(lake)
    with cached(_with_is_object(documents)) as validated:
        saved_month = format_year_month(F.col("modified_at"))
        read_count, object_count, months = validated.agg(
            F.count("*"), F.count_if("is_object"), F.collect_set(saved_month)
        ).first()
        existing = compacted_table.read_or_empty().where(
            F.col("saved_month").isin(months)
        )
        new_documents = validated.where("is_object").join(
            bronze_folder.parse_compacted_lines(existing),
            list(FILE_VERSION),
            "left_anti",
        )
        invalid_documents = validated.where("NOT is_object").hint("rebalance")
        run_concurrently(
            lake.spark,
            lambda: compacted_table.append(
                bronze_folder.to_compacted_lines(new_documents)
            ),
            lambda: unpackable_files(lake).append_new(invalid_documents),
        )
    return report(
        "compact_bronze",
        {
            "read": read_count,
            "packed": object_count,
            "set_aside": read_count - object_count,
        },
    )


def compaction_by_month(lake: Lake, documents: DataFrame) -> DataFrame:
    """Return source size and read, compacted and quarantined counts per month of ``documents``."""
    month = format_year_month(F.col("modified_at")).alias("saved_month")
    source_stats = documents.groupBy(month).agg(
        F.count("*").alias("files_read"),
        F.sum(F.octet_length("content")).alias("source_bytes"),
    )
    compacted_by_month = (
        bronze_folder.compacted_table(lake).read().groupBy("saved_month")
    )
    quarantined_by_month = unpackable_files(lake).read().groupBy(month)
    return (
        source_stats.join(
            compacted_by_month.agg(F.count("*").alias("lines_written")),
            "saved_month",
            "left",
        )
        .join(
            quarantined_by_month.agg(F.count("*").alias("files_set_aside")),
            "saved_month",
            "left",
        )
        .select(
            "saved_month",
            "files_read",
            "lines_written",
            "files_set_aside",
            "source_bytes",
        )
        .fillna(0)
    )


def compact_periods(lake: Lake, max_small_files: int = 16) -> JobReport:
    """Compact Silver and Gold partitions where streaming writes have left too many small files."""
    lake.finish_rewrites()
    metrics = {}
    for metric_name, table in {
        "silver_periods": lake.silver_by_load,
        "gold_periods": lake.gold,
    }.items():
        fragmented = periods.find_fragmented_periods(table, max_small_files)
        periods.rewrite_periods(
            table, table.read().where(periods.in_periods(fragmented)), fragmented
        )
        metrics[metric_name] = len(fragmented)
    refresh_views(lake)
    return report("compact_periods", metrics)


def clean_records(lake: Lake) -> Table:
    """Return the table of records that passed validation."""
    return lake.table("quality/clean_records", schemas.FILINGS)


def flagged_records(lake: Lake) -> Table:
    """Return the table of records that failed validation, each with its list of violations."""
    schema = schema_of(**schemas.RECORD_TYPES, violations=ArrayType(STRING))
    return lake.table("quarantine/flagged_records", schema)


def validate_records(lake: Lake, records: DataFrame, taxonomy: Taxonomy) -> JobReport:
    """Split ``records`` into clean and flagged tables and verify each is stored exactly once."""
    clean_table = clean_records(lake)
    flagged_table = flagged_records(lake)
    validated = quality.with_violations(records, taxonomy)
    is_clean = F.size("violations") == 0
    clean_metrics, flagged_metrics = run_concurrently(
        lake.spark,
        lambda: clean_table.replace_counted(
            validated.where(is_clean).to(clean_table.schema).distinct()
        ),
        lambda: flagged_table.replace_counted(validated.where(~is_clean).distinct()),
    )

    stored_ids = (
        clean_table.read()
        .select("record_id")
        .union(flagged_table.read().select("record_id"))
    )
    occurrences = stored_ids.withColumn("places", F.lit(1)).union(
        records.select("record_id", F.lit(0))
    )
    counts_by_id = occurrences.groupBy("record_id").agg(F.sum("places").alias("places"))
    require_equal(
        records_not_stored_exactly_once=counts_by_id.where("places != 1").count(),
        expected=0,
    )
    return report(
        "validate_records",
        {"clean": clean_metrics["rows"], "flagged": flagged_metrics["rows"]},
    )


def company_names(lake: Lake) -> Table:
    """Return the company name history table (SCD Type 2), with validity dates for each name."""
    schema = schema_of(
        cik=STRING,
        name_version=LONG,
        company_name=STRING,
        valid_from=DATE,
        valid_to=DATE,
        filing_count=LONG,
    )
    return lake.table("silver/company_names", schema)


def rebuild_company_names(lake: Lake, records: DataFrame) -> JobReport:
    """Rebuild the company name history from all raw records."""
    write_metrics = company_names(lake).replace_counted(
        companies.name_history(records),
        companies=F.count_if(F.col("valid_to").isNull()),
    )
    return report(
        "rebuild_company_names",
        {"names": write_metrics["rows"], "companies": write_metrics["companies"]},
    )


def signal_history(lake: Lake) -> Table:
    """Return the point-in-time history table of each filing's signals and validity intervals."""
    return lake.table("gold/signal_history", history.SIGNAL_HISTORY_SCHEMA)


def rebuild_signal_history(
    lake: Lake,
    records: DataFrame,
    replies: DataFrame,
    calls: DataFrame,
    taxonomy: Taxonomy,
) -> JobReport:
    """Rebuild the signal history from all raw records, initial replies and rescoring calls."""
    predictions = answers.predictions_from_replies(replies).unionByName(
        answers.predictions_from_calls(calls)
    )
    write_metrics = signal_history(lake).replace_counted(
        history.signal_history(records, predictions, taxonomy),
        filings=F.count_if(F.col("valid_to").isNull()),
    )
    metrics = {"periods": write_metrics["rows"], "filings": write_metrics["filings"]}
    return report("rebuild_signal_history", metrics)
