"""Point-in-time signal history per filing, for backtesting without look-ahead bias."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingpulse.functions.signals import FALLBACK_LABEL
from filingpulse.functions.text import all_non_empty
from filingpulse.operators.gold import with_recommended_action, with_trading_signal
from filingpulse.operators.sequences import (
    forward_fill,
    with_previous_row,
    with_range_buckets,
)
from filingpulse.operators.silver import normalize_filings, with_event_profile
from filingpulse.schemas import STRING, TIMESTAMP, schema_of
from filingpulse.sources.lookups import Taxonomy

_TRACKED_COLUMNS = ("event_type", "trading_signal", "recommended_action")

SIGNAL_HISTORY_SCHEMA = schema_of(
    filing_id=STRING,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    **dict.fromkeys(_TRACKED_COLUMNS, STRING),
)


def _latest_updates_per_timestamp(records: DataFrame, answers: DataFrame) -> DataFrame:
    """Return the latest event type and label, if any, per filing and timestamp ``at``."""
    record = F.struct("record_id", "event_type").alias("record")
    record_updates = normalize_filings(
        records.where(all_non_empty("filing_id"))
    ).select("filing_id", F.col("arrived_at").alias("at"), record)
    answer = F.struct("call_id", "batch_position", "sentiment_label").alias("answer")
    label_updates = answers.select(
        "filing_id", F.col("answered_at").alias("at"), answer
    )
    return (
        record_updates.unionByName(label_updates, allowMissingColumns=True)
        .groupBy("filing_id", "at")
        .agg(
            F.max("record")["event_type"].alias("event_type"),
            F.max("answer")["sentiment_label"].alias("sentiment_label"),
        )
    )


def signal_history(
    records: DataFrame, answers: DataFrame, taxonomy: Taxonomy
) -> DataFrame:
    """Build an SCD Type 2 history of each filing's event type, signal and action.

    From its first arrival, a filing's state reflects its latest record and classifier answer.
    ``valid_from`` is inclusive; ``valid_to`` is exclusive and null for the current version.
    Timelines are range-bucketed so that no task holds all updates of a frequently resent filing.
    """
    updates = with_range_buckets(
        _latest_updates_per_timestamp(records, answers), ["filing_id", "at"]
    )
    filled = forward_fill(
        updates, "filing_id", ["at"], ["event_type", "sentiment_label"]
    )
    states = filled.where("event_type IS NOT NULL").fillna(
        {"sentiment_label": FALLBACK_LABEL}
    )
    enriched = with_recommended_action(
        with_trading_signal(with_event_profile(states, taxonomy))
    )

    block = F.col("range")
    lagged = with_previous_row(enriched, "filing_id", ["at"], block, _TRACKED_COLUMNS)
    changes = lagged.where(
        ~F.struct(*_TRACKED_COLUMNS).eqNullSafe(F.col("previous"))
    ).drop("previous")
    versions = with_previous_row(changes, "filing_id", [F.desc("at")], block, ["at"])
    return versions.selectExpr(
        "filing_id", "at AS valid_from", "previous.at AS valid_to", *_TRACKED_COLUMNS
    )


def signals_as_of(history: DataFrame, instant: datetime) -> DataFrame:
    """Return the version of each filing that was valid at ``instant``, a naive UTC datetime."""
    if instant.tzinfo is not None:
        raise ValueError("Give the instant in UTC, without a zone.")
    as_of = F.lit(instant.isoformat()).cast("timestamp_ntz")
    is_expired = (F.col("valid_to") <= as_of).eqNullSafe(True)
    return history.where((F.col("valid_from") <= as_of) & ~is_expired)
