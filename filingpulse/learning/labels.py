"""Labelling models: sentiment and event type from text, and sentiment from metadata.

Each model is trained on data available before a ``cutoff`` and evaluated on later data, mirroring
production use.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingpulse.functions.dates import start_of_day
from filingpulse.functions.signals import FALLBACK_LABEL, LABELS
from filingpulse.learning.classifier import Classifier
from filingpulse.operators.gold import with_trading_signal
from filingpulse.operators.identity import get_first_arrivals
from filingpulse.plans.report import JobReport
from filingpulse.sources.lake import Lake
from filingpulse.sources.lookups import ItemCodes, Taxonomy

_SENTIMENTS = sorted(LABELS, key=lambda label: label != FALLBACK_LABEL)

TEXT_SENTIMENT_CLASSIFIER = Classifier("text_sentiment", _SENTIMENTS)
FALLBACK_LABEL_CLASSIFIER = Classifier(
    "fallback_labels", _SENTIMENTS, token=r"[^\n]+", counts_repeats=True
)


def train_sentiment_classifier(
    lake: Lake, texts_df: DataFrame, cutoff: date
) -> tuple[DataFrame, JobReport]:
    """Train on analyst-labelled texts fetched before ``cutoff``; score those fetched on or after it."""
    is_before_cutoff = F.col("fetched_at") < start_of_day(cutoff)
    valid_label = F.when(F.col("analyst_label").isin(*LABELS), F.col("analyst_label"))
    input_df = texts_df.where(~is_before_cutoff | valid_label.isNotNull()).select(
        "text_id",
        F.col("body").alias("text"),
        valid_label.alias("known_label"),
        is_before_cutoff.alias("is_example"),
    )
    predictions_df, job_report = TEXT_SENTIMENT_CLASSIFIER.train_and_predict(
        lake, input_df
    )
    scored_df = predictions_df.selectExpr(
        "text_id",
        "predicted_label AS sentiment_label",
        "probability AS sentiment_confidence",
    )
    return with_trading_signal(scored_df), job_report


def train_fallback_classifier(
    lake: Lake,
    records_df: DataFrame,
    replies: DataFrame,
    taxonomy: Taxonomy,
    cutoff: date,
) -> tuple[DataFrame, JobReport]:
    """Train on the external classifier's replies before ``cutoff`` and label all other filings.

    The external classifier's input is a template selected by event type, so event type is the most
    informative feature. If it is missing or not in the taxonomy, the item code is used instead;
    using both would double-count the same signal.
    """
    filings_df = get_first_arrivals(records_df, "event_type", "item_code", "form_type")
    has_known_type = F.col("event_type").isin(taxonomy.event_types) & (
        F.col("event_type") != "UNKNOWN"
    )
    event_token = F.when(
        has_known_type, F.format_string("event %s", "event_type")
    ).otherwise(F.format_string("item %s", F.trim("item_code")))
    is_example = (F.col("replied_at") < start_of_day(cutoff)) & F.col("label").isin(
        *LABELS
    )
    input_df = filings_df.join(replies, "filing_id", "left").select(
        "filing_id",
        F.format_string("%s\nform %s", event_token, "form_type").alias("text"),
        F.col("label").alias("known_label"),
        is_example.eqNullSafe(True).alias("is_example"),
    )
    predictions_df, job_report = FALLBACK_LABEL_CLASSIFIER.train_and_predict(
        lake, input_df
    )
    return predictions_df.drop("known_label"), job_report


def train_event_type_classifier(
    lake: Lake,
    texts_df: DataFrame,
    records_df: DataFrame,
    item_codes: ItemCodes,
    cutoff: date,
) -> tuple[DataFrame, JobReport]:
    """Train on pre-cutoff texts whose filing has a known event type, and predict it for the rest."""
    classifier = Classifier("event_types", item_codes.event_types)
    labels_df = get_first_arrivals(records_df, "event_type").where(
        F.col("event_type").isin(classifier.labels)
    )
    is_example = (F.col("fetched_at") < start_of_day(cutoff)) & F.col(
        "event_type"
    ).isNotNull()
    input_df = texts_df.join(labels_df, "filing_id", "left").select(
        "text_id",
        F.col("body").alias("text"),
        F.col("event_type").alias("known_label"),
        is_example.alias("is_example"),
    )
    predictions_df, job_report = classifier.train_and_predict(lake, input_df)
    renames = {
        "known_label": "known_event_type",
        "predicted_label": "predicted_event_type",
    }
    return predictions_df.withColumnsRenamed(renames), job_report
