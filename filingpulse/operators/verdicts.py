"""Evaluate the sentiment scorers against analyst-labelled disclosure texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingpulse.functions.signals import LABELS, to_basis_points
from filingpulse.functions.text import words
from filingpulse.operators.gold import get_labelled_replies
from filingpulse.sources.lookups import Lexicon


def classifier_calibration(texts: DataFrame, replies: DataFrame) -> DataFrame:
    """Compute analyst-classifier agreement per predicted label and confidence bin of width 0.1.

    The classifier sees only templated text, while analysts see the actual disclosure. This shows
    how well its confidence approximates the probability that a signal is correct.
    """
    label_counts = (
        texts.where(F.col("analyst_label").isin(*LABELS))
        .groupBy("filing_id", "analyst_label")
        .agg(F.count("*").alias("texts"))
    )
    confidence_bin = F.least(F.floor(to_basis_points() / 1000), F.lit(9))
    matches = F.when(F.col("analyst_label") == F.col("sentiment_label"), F.col("texts"))
    return (
        label_counts.join(get_labelled_replies(replies), "filing_id")
        .groupBy("sentiment_label", (confidence_bin / 10).alias("confidence_from"))
        .agg(
            F.sum("texts").alias("text_count"),
            F.sum(matches.otherwise(0)).alias("agreed_count"),
        )
        .withColumn("agreed_share", F.col("agreed_count") / F.col("text_count"))
    )


def find_lexicon_gaps(
    texts: DataFrame, lexicon: Lexicon, min_texts: int = 10, min_ratio: float = 5
) -> DataFrame:
    """Find words missing from the lexicon that distinguish positive from negative texts.

    A word qualifies if it occurs in at least ``min_texts`` texts with one label, and its relative
    document frequency there is at least ``min_ratio`` times that for the opposite label. Add-one
    smoothing keeps the ratio finite for words that occur under only one label.
    """
    labelled = texts.where("analyst_label IN ('POSITIVE', 'NEGATIVE')")
    pos_count = F.count_if(F.col("analyst_label") == "POSITIVE")
    neg_count = F.count_if(F.col("analyst_label") == "NEGATIVE")
    distinct_words = F.array_distinct(F.transform(words(F.col("body")), F.lower))
    counts = (
        labelled.select("analyst_label", F.explode(distinct_words).alias("word"))
        .groupBy("word")
        .agg(pos_count.alias("positive_texts"), neg_count.alias("negative_texts"))
        .join(lexicon.broadcast(texts.sparkSession), "word", "left_anti")
    )
    pos_total, neg_total = labelled.agg(pos_count, neg_count).first()
    pos_score = (F.col("positive_texts") + 1.0) * (neg_total + 1)
    neg_score = (F.col("negative_texts") + 1.0) * (pos_total + 1)
    support = F.when(pos_score > neg_score, F.col("positive_texts")).otherwise(
        F.col("negative_texts")
    )
    ratio = F.greatest(pos_score, neg_score) / F.least(pos_score, neg_score)
    return counts.where((support >= min_texts) & (ratio >= min_ratio)).select(
        "word",
        F.when(pos_score > neg_score, "POSITIVE")
        .otherwise("NEGATIVE")
        .alias("polarity"),
        "positive_texts",
        "negative_texts",
        ratio.alias("share_ratio"),
    )
