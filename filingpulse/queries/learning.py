"""Queries that train models on data before a cutoff date and return their predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from filingpulse.learning import distress, labels
from filingpulse.sources.inputs import Inputs
from filingpulse.sources.lake import Lake

LABEL_CUTOFF = date(2026, 1, 1)
RISK_CUTOFF = date(2026, 4, 1)


def learn_text_sentiment(
    spark: SparkSession, data_dir: str, cutoff: date = LABEL_CUTOFF
) -> DataFrame:
    """Train on historical analyst labels and predict sentiment and signal for newer texts."""
    texts = Inputs(spark, data_dir).filing_texts.read()
    predictions, _ = labels.train_sentiment_classifier(
        Lake.scratch(spark), texts, cutoff
    )
    return predictions


def learn_fallback_labels(
    spark: SparkSession, data_dir: str, cutoff: date = LABEL_CUTOFF
) -> DataFrame:
    """Predict the external classifier's label for filings that are new or failed scoring."""
    inputs = Inputs(spark, data_dir)
    records = inputs.filings.read()
    replies = inputs.sentiment_replies.read()
    predictions, _ = labels.train_fallback_classifier(
        Lake.scratch(spark), records, replies, inputs.taxonomy, cutoff
    )
    return predictions


def learn_event_types(
    spark: SparkSession, data_dir: str, cutoff: date = LABEL_CUTOFF
) -> DataFrame:
    """Predict the event type from the text of filings without a usable item code."""
    inputs = Inputs(spark, data_dir)
    texts = inputs.filing_texts.read()
    records = inputs.filings.read()
    predictions, _ = labels.train_event_type_classifier(
        Lake.scratch(spark), texts, records, inputs.item_codes, cutoff
    )
    return predictions


def learn_distress_risk(
    spark: SparkSession, data_dir: str, cutoff: date = RISK_CUTOFF
) -> DataFrame:
    """Predict each company's bankruptcy or delisting probability in the 90 days from ``cutoff``."""
    inputs = Inputs(spark, data_dir)
    risk_scores, _ = distress.train_distress_model(
        Lake.scratch(spark), inputs.filings.read(), inputs.taxonomy, cutoff
    )
    return risk_scores
