"""Lazy Silver and Gold DataFrames over the input tables, for read-only queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingpulse.operators.gold import (
    to_gold,
    with_reply_sentiment,
    with_trading_signal,
)
from filingpulse.operators.silver import filter_accepted_filings, to_silver
from filingpulse.plans.rebuild import replace_gold
from filingpulse.sources.inputs import Inputs
from filingpulse.sources.lake import Lake


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one Silver row per accepted record."""
    inputs = Inputs(spark, data_dir)
    return to_silver(inputs.filings.read(), inputs.taxonomy)


def _read_replies(inputs: Inputs, labels: Sequence[str]) -> DataFrame:
    replies = inputs.sentiment_replies.read()
    return replies.where(F.col("label").isin(*labels)) if labels else replies


def gold(spark: SparkSession, data_dir: str, *labels: str) -> DataFrame:
    """Return one Gold row per accepted record, labelled from the classifier's replies.

    Pass ``labels`` when a report needs only those labels. The filter is pushed down to the scan, so
    other replies are not shuffled and their filings fall back to NEUTRAL.
    """
    replies = _read_replies(Inputs(spark, data_dir), labels)
    return to_gold(with_reply_sentiment(silver(spark, data_dir), replies))


def signals(spark: SparkSession, data_dir: str, *labels: str) -> DataFrame:
    """Return filings with the label, confidence and signal of ``gold``, without the taxonomy."""
    inputs = Inputs(spark, data_dir)
    filings = filter_accepted_filings(inputs.filings.read())
    return with_trading_signal(
        with_reply_sentiment(filings, _read_replies(inputs, labels))
    )


def build_gold_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake with a populated Gold table."""
    lake = Lake.scratch(spark)
    replace_gold(lake, gold(spark, data_dir))
    return lake
