"""Filing identity and deduplication: fingerprints, first arrivals and previously seen filings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingpulse.functions.text import fingerprint, all_non_empty
from filingpulse.operators.groups import first_row_per_key
from filingpulse.schemas import ARRIVAL_ORDER

# The companies of a joint filing share an accession number, so the company is part of the key.
FINGERPRINT_FIELDS = ("cik", "accession_number")


def with_fingerprint(
    records: DataFrame, fields: Sequence[str] = FINGERPRINT_FIELDS
) -> DataFrame:
    """Add ``fingerprint``: the MD5 of the trimmed ``fields``, or null if any is blank."""
    if not fields:
        raise ValueError("A fingerprint needs at least one field.")
    parts = [F.trim(field) for field in fields]
    is_complete = F.forall(F.array(*parts), lambda part: part != "")
    return records.withColumn("fingerprint", F.when(is_complete, fingerprint(*parts)))


def mark_first_records(fingerprinted: DataFrame) -> DataFrame:
    """Return one row per fingerprinted record, flagging the first arrival of each fingerprint."""
    keyed = fingerprinted.where(F.col("fingerprint").isNotNull()).select(
        "fingerprint", *ARRIVAL_ORDER
    )
    first_records = first_row_per_key(keyed, ["fingerprint"], ARRIVAL_ORDER).withColumn(
        "is_first", F.lit(True)
    )
    # Group by record instead of ranking by fingerprint to avoid skew from frequently resent filings.
    return (
        keyed.withColumn("is_first", F.lit(False))
        .unionByName(first_records)
        .groupBy("record_id", "fingerprint")
        .agg(F.max("is_first").alias("is_first"))
    )


def get_first_arrivals(records: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the first record to arrive for each non-empty ``filing_id``."""
    keyed = records.where(all_non_empty("filing_id")).select(
        "filing_id", *ARRIVAL_ORDER, *columns
    )
    return first_row_per_key(keyed, ["filing_id"], ARRIVAL_ORDER)


def get_first_ingested(records: DataFrame) -> DataFrame:
    """Return the earliest record by ``ingested_at`` (blanks last) per non-empty ``filing_id``."""
    sortable = records.where(all_non_empty("filing_id")).withColumns(
        {
            "unstamped": ~all_non_empty("ingested_at"),
            "stamp": F.coalesce("ingested_at", F.lit("")),
        }
    )
    first_records = first_row_per_key(
        sortable, ["filing_id"], ("unstamped", "stamp", "record_id")
    )
    return first_records.select(*records.columns)


def drop_seen(filings: DataFrame, seen: DataFrame) -> DataFrame:
    """Return the filings whose ``filing_id`` is not in ``seen``."""
    return filings.join(seen.select("filing_id"), "filing_id", "left_anti")
