"""Silver-to-Gold transforms: add each filing's sentiment, trading signal and recommended action."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingpulse.functions import signals
from filingpulse.operators.groups import NUM_SALTS, salt
from filingpulse.schemas import GOLD, SILVER


def get_labelled_replies(replies: DataFrame) -> DataFrame:
    """Return classifier replies that have a label, with their confidence and timestamp."""
    labelled = replies.where("label IS NOT NULL")
    return labelled.withColumn("sentiment_confidence", signals.confidence()).selectExpr(
        "filing_id", "replied_at", "label AS sentiment_label", "sentiment_confidence"
    )


def with_scoring_fallback(df: DataFrame) -> DataFrame:
    """Default unlabelled rows to NEUTRAL with confidence 0.5 and flag them in ``fell_back``."""
    return df.withColumn("fell_back", F.isnull("sentiment_label")).fillna(
        {
            "sentiment_label": signals.FALLBACK_LABEL,
            "sentiment_confidence": signals.FALLBACK_CONFIDENCE,
        }
    )


def with_reply_sentiment(filings: DataFrame, replies: DataFrame) -> DataFrame:
    """Add label, confidence and ``fell_back`` from ``replies``, which has at most one row per filing.

    Both sides scale with the filing count, so the join strategy is left to adaptive execution.
    Filings without an id share an empty join key, so they are salted by date to avoid skew.
    """
    sentiments = get_labelled_replies(replies).drop("replied_at")
    if "filed_date" not in filings.columns:
        return with_scoring_fallback(filings.join(sentiments, "filing_id", "left"))
    is_blank = F.col("filing_id") == ""
    salt_values = F.sequence(
        F.lit(0), F.when(is_blank, NUM_SALTS - 1).otherwise(0).cast("long")
    )
    joined = filings.withColumn(
        "salt", F.when(is_blank, salt("filed_date")).otherwise(0)
    ).join(
        sentiments.withColumn("salt", F.explode(salt_values)),
        ["filing_id", "salt"],
        "left",
    )
    return with_scoring_fallback(joined.drop("salt"))


def with_reply_label(filings: DataFrame, replies: DataFrame) -> DataFrame:
    """Add the sentiment label, treating labels that affect neither signal nor action as NEUTRAL.

    Most replies are neutral, and filtering them at the scan keeps them out of the shuffle.
    """
    non_neutral = replies.where(F.col("label").isin(*signals.NON_NEUTRAL_LABELS))
    return with_reply_sentiment(filings, non_neutral).drop(
        "sentiment_confidence", "fell_back"
    )


def with_trading_signal(df: DataFrame) -> DataFrame:
    """Add ``trading_signal``, derived from the sentiment label."""
    return df.withColumn("trading_signal", signals.trading_signal())


def with_recommended_action(df: DataFrame) -> DataFrame:
    """Add ``recommended_action``, derived from the sentiment label and severity."""
    return df.withColumn("recommended_action", signals.recommended_action())


def to_gold(scored_silver: DataFrame) -> DataFrame:
    """Convert sentiment-scored Silver rows to the Gold schema, followed by any extra columns."""
    enriched = with_recommended_action(with_trading_signal(scored_silver))
    extra_columns = [
        name for name in enriched.columns if name not in (*SILVER.names, *GOLD.names)
    ]
    renamed = enriched.withColumnRenamed(
        "preliminary_sentiment", "rule_based_sentiment"
    )
    return renamed.selectExpr(*GOLD.names, *extra_columns)
