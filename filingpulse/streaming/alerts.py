"""Alerts on bearish high-severity filings, one per company and filing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filingpulse.functions.signals import HIGH_SEVERITY
from filingpulse.functions.text import all_non_empty
from filingpulse.operators.gold import with_recommended_action
from filingpulse.operators.silver import normalize_filings, with_event_profile
from filingpulse.schemas import ARRIVAL_ORDER, LONG, STRING, TIMESTAMP, schema_of
from filingpulse.sources.lake import Lake
from filingpulse.sources.lookups import Taxonomy
from filingpulse.sources.table import Table
from filingpulse.streaming.late_replies import PairedBatch, start_on_records_and_replies
from filingpulse.streaming.runner import EVERY_TEN_MINUTES, Trigger

_KEY_COLUMNS = ("cik", "filing_id")
_ALERTS_SCHEMA = schema_of(
    cik=STRING,
    filing_id=STRING,
    alerted_at=TIMESTAMP,
    company_name=STRING,
    event_type=STRING,
    severity_score=LONG,
    recommended_action=STRING,
    filing_url=STRING,
)


def watchlist_alerts(lake: Lake) -> Table:
    """Return the alerts table. ``alerted_at`` is the arrival time of the triggering record."""
    return lake.table("live/watchlist_alerts", _ALERTS_SCHEMA, key=_KEY_COLUMNS)


def raise_watchlist_alerts(
    lake: Lake,
    records: DataFrame,
    reply_stream: DataFrame,
    taxonomy: Taxonomy,
    trigger: Trigger = EVERY_TEN_MINUTES,
) -> StreamingQuery:
    """Alert on the first high-severity record of each company and filing with a negative reply.

    The alert is raised once both the record and its reply arrive, regardless of order or delay.
    """

    def write_batch(batch: PairedBatch) -> None:
        negative = batch.rows.unionByName(batch.answered).where(
            "sentiment_label = 'NEGATIVE'"
        )
        alerts = with_recommended_action(negative).withColumnRenamed(
            "arrived_at", "alerted_at"
        )
        batch.append(watchlist_alerts(lake), alerts)

    valid_records = normalize_filings(records.where(all_non_empty(*_KEY_COLUMNS)))
    high_severity = (
        with_event_profile(valid_records, taxonomy)
        .where(F.col("severity_score") >= HIGH_SEVERITY)
        .select(
            *_KEY_COLUMNS,
            *ARRIVAL_ORDER,
            "company_name",
            "event_type",
            "severity_score",
            "filing_url",
        )
    )
    return start_on_records_and_replies(
        lake,
        "raise_watchlist_alerts",
        high_severity,
        reply_stream,
        write_batch,
        trigger,
        per="cik",
    )
