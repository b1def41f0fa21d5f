"""Parse polled feed documents into entries, raw records and polling health metrics.

Documents are parsed map-side, so only the much smaller entries are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingpulse.functions import dates, feed_xml
from filingpulse.functions.evaluation import evaluate_once
from filingpulse.functions.text import fingerprint
from filingpulse.operators.groups import first_row_per_key
from filingpulse.operators.sequences import with_previous_row
from filingpulse.operators.silver import (
    UNLISTED_EVENT,
    normalize_filings,
    with_item_event_type,
)
from filingpulse.schemas import RAW_FIELDS
from filingpulse.sources.lookups import ItemCodes, Taxonomy

DEFAULT_FORM = "8-K"

LISTING_ORDER = ("polled_at", "poll_id", "entry_position")


def parse_polls(polls: DataFrame) -> DataFrame:
    """Add ``status`` (OK, NO_ANSWER or UNREADABLE) and, for OK polls, the parsed ``entries``."""
    status = (
        F.when(F.col("entries").isNotNull(), "OK")
        .when(F.col("xml").isNull(), "NO_ANSWER")
        .otherwise("UNREADABLE")
    )
    parsed = polls.withColumn(
        "entries", evaluate_once(feed_xml.parse_feed(F.col("xml")))
    )
    return parsed.withColumn("status", status)


def _extract_listings(
    parsed_polls: DataFrame, form: str, failure_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per stored poll and ``form`` entry that identifies a company and a filing.

    If ``failure_columns`` are given, they are included and each failed poll also yields one row.
    """
    entry = F.col("entry")
    pattern = feed_xml.title_pattern(form)
    accession_number = feed_xml.accession_number(entry["id"])
    items = feed_xml.extract_item_codes(entry["summary"])
    is_included_failure = F.lit(bool(failure_columns)) & (F.col("status") != "OK")
    listings = (
        parsed_polls.select("*", F.posexplode_outer("entries").alias("index", "entry"))
        .where(
            entry["title"].rlike(pattern) & (accession_number != "")
            | is_included_failure
        )
        .select(
            *failure_columns,
            "poll_id",
            (F.col("index") + 1).cast("long").alias("entry_position"),
            "polled_at",
            F.regexp_extract(entry["title"], pattern, 1).alias("company_name"),
            F.regexp_extract(entry["title"], pattern, 2).alias("cik"),
            accession_number.alias("accession_number"),
            entry["link"].alias("filing_url"),
            entry["updated"].alias("filed_datetime"),
            # Keep the filer's local date: UTC would move evening filings to the next day.
            F.substring(entry["updated"], 1, 10).alias("filed_date"),
            F.get(items, 0).alias("item_code"),
            items.alias("items"),
        )
    )
    return normalize_filings(listings)


def feed_entries(parsed_polls: DataFrame, form: str = DEFAULT_FORM) -> DataFrame:
    """Return one row per poll and ``form`` entry, deduplicating polls stored more than once."""
    return _extract_listings(parsed_polls, form).drop("items").distinct()


def extract_listings_and_failures(parsed_polls: DataFrame) -> DataFrame:
    """Return all listings with a ``filing_id`` and all failed polls with a ``failed_poll_id``."""
    is_ok = F.col("status") == "OK"
    listings = _extract_listings(
        parsed_polls, DEFAULT_FORM, ("status", "feed_id", "http_status", "xml")
    )
    return listings.select(
        "*",
        F.when(is_ok, fingerprint(F.col("accession_number"))).alias("filing_id"),
        F.when(~is_ok, F.col("poll_id")).alias("failed_poll_id"),
    )


def feed_records(
    parsed_polls: DataFrame, item_codes: ItemCodes, form: str = DEFAULT_FORM
) -> DataFrame:
    """Build one Bronze record per filing from its earliest feed entry."""
    listings = _extract_listings(parsed_polls, form).drop("items")
    return listings_to_records(
        first_row_per_key(listings, ["accession_number"], LISTING_ORDER),
        item_codes,
        form,
    )


def listings_to_records(
    listings: DataFrame, item_codes: ItemCodes, form: str = DEFAULT_FORM
) -> DataFrame:
    """Convert ``listings`` to raw records, taking arrival time and ingest date from the poll."""
    records = with_item_event_type(listings, item_codes).withColumns(
        {
            "filing_id": fingerprint(F.col("accession_number")),
            "form_type": F.lit(form),
            "ingested_at": dates.format_iso_timestamp(F.col("polled_at")),
        }
    )
    arrival_exprs = "polled_at AS arrived_at", "date(polled_at) AS ingest_date"
    return records.selectExpr(*RAW_FIELDS, *arrival_exprs)


def understated_filings(
    parsed_polls: DataFrame, item_codes: ItemCodes, taxonomy: Taxonomy
) -> DataFrame:
    """Return filings where a later item is more severe than the first, which sets the event type."""
    listings = _extract_listings(parsed_polls, DEFAULT_FORM).select(
        "accession_number", *LISTING_ORDER, "cik", "items"
    )
    first_listings = first_row_per_key(listings, ["accession_number"], LISTING_ORDER)

    default_severity = UNLISTED_EVENT["severity_score"]
    severity_by_type = {
        row["event_type"]: row["severity_score"] for row in taxonomy.rows
    }
    severity_by_item = F.map_from_arrays(
        F.lit([row["item_code"] for row in item_codes.rows]),
        F.lit(
            [
                severity_by_type.get(row["event_type"], default_severity)
                for row in item_codes.rows
            ]
        ),
    ).cast("map<string,long>")
    severities = F.transform(
        "items",
        lambda item: F.coalesce(
            F.try_element_at(severity_by_item, item), F.lit(default_severity)
        ),
    )
    top_position = F.array_position("severities", F.array_max("severities")).cast("int")
    return (
        first_listings.withColumn("severities", severities)
        .select(
            "accession_number",
            "cik",
            F.size(F.array_distinct("items")).cast("long").alias("item_count"),
            F.get("items", 0).alias("first_item_code"),
            F.get("severities", 0).alias("first_severity"),
            F.get("items", top_position - 1).alias("top_item_code"),
            F.array_max("severities").alias("top_severity"),
        )
        .where(F.col("top_severity") > F.col("first_severity"))
    )


def poll_health(parsed_polls: DataFrame) -> DataFrame:
    """Compare each successful poll with the previous successful poll of the same feed.

    If a page shares no ids with the previous one, filings may have entered and left the feed
    between the two polls.
    """
    ids = F.array_distinct(
        F.filter(F.col("entries.id"), lambda entry_id: entry_id != "")
    )
    polls = parsed_polls.select(
        "poll_id", "feed_id", "polled_at", "status", ids.alias("ids")
    )
    # Include status in the partition key so that the lag skips failed polls.
    lagged = with_previous_row(
        polls.dropDuplicates(["poll_id"]).withColumn(
            "sequence", F.struct("feed_id", "status")
        ),
        key="sequence",
        order=("polled_at", "poll_id"),
        block=dates.time_bucket("polled_at", timedelta(hours=1)),
        columns=("polled_at", "ids"),
    )
    previous = F.col("previous")
    id_count = F.size("ids").cast("long")
    new_count = F.size(
        F.array_except("ids", F.coalesce(previous["ids"], F.array()))
    ).cast("long")
    metrics = {
        "id_count": id_count,
        "new_count": new_count,
        "gap_seconds": (F.col("polled_at") - previous["polled_at"]).cast("long"),
        "may_have_missed": previous.isNotNull()
        & (id_count > 0)
        & (new_count == id_count),
    }
    is_ok = F.col("status") == "OK"
    return lagged.select(
        "poll_id",
        "feed_id",
        "status",
        *(F.when(is_ok, metric).alias(name) for name, metric in metrics.items()),
    )
