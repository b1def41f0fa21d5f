"""Event text rendering and the built-in lexicon sentiment scorer. Both run in the JVM."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingpulse.functions.evaluation import evaluate_once
from filingpulse.functions.signals import CONFIDENCE_PLACES, LABELS
from filingpulse.functions.text import CLASSIFIER_TEXT_LIMIT, truncate_text, words
from filingpulse.operators.silver import normalize_filings
from filingpulse.sources.lookups import Lexicon, Taxonomy


def with_event_text(
    filings: DataFrame,
    taxonomy: Taxonomy,
    max_chars: int | None = CLASSIFIER_TEXT_LIMIT,
) -> DataFrame:
    """Add ``event_text``, rendered from the event type's template, and ``was_truncated``.

    The company name is substituted literally, including any special characters.
    """
    templates = taxonomy.broadcast(filings.sparkSession).select(
        "event_type", "template"
    )
    template = F.coalesce("template", F.lit(taxonomy.fallback_template))
    rendered = F.replace(template, F.lit("{company}"), F.col("company_name"))
    text = truncate_text(rendered, max_chars)
    return (
        normalize_filings(filings)
        .join(templates, "event_type", "left")
        .select(
            *filings.columns,
            text.alias("event_text"),
            (text != rendered).alias("was_truncated"),
        )
    )


def with_lexicon_scores(df: DataFrame, text: Column, lexicon: Lexicon) -> DataFrame:
    """Add sentiment word counts for ``text``, a label, its confidence and a score per label.

    Pairs of positive and negative words count toward MIXED, and the remainder toward their own
    polarity. NEUTRAL has a fixed weight of one, so a single sentiment word still yields NEUTRAL.
    Each score is the label's share of the total weight, not a calibrated probability.
    """
    positive = lexicon.words("POSITIVE")
    negative = lexicon.words("NEGATIVE")
    # Tokenize first, because lowercasing can introduce combining marks that are not letters.
    matched_words = F.filter(
        words(text), lambda word: F.lower(word).isin(positive + negative)
    )
    positive_flags = F.transform(
        matched_words, lambda word: F.lower(word).isin(positive)
    )
    with_counts = df.withColumn("polarities", evaluate_once(positive_flags)).select(
        *df.columns,
        F.size(F.array_remove("polarities", False))
        .cast("long")
        .alias("positive_words"),
        F.size(F.array_remove("polarities", True)).cast("long").alias("negative_words"),
    )

    pos_count = F.col("positive_words")
    neg_count = F.col("negative_words")
    pair_count = F.least(pos_count, neg_count)
    total_weight = pos_count + neg_count + 1
    # Listed in tie-breaking order.
    weights = {
        "NEUTRAL": F.lit(1),
        "NEGATIVE": neg_count - pair_count,
        "POSITIVE": pos_count - pair_count,
        "MIXED": 2 * pair_count,
    }
    max_weight = F.greatest(*weights.values())
    label = F.coalesce(
        *(F.when(weight == max_weight, name) for name, weight in weights.items())
    )
    return with_counts.withColumns(
        {
            "sentiment_label": label,
            "sentiment_confidence": F.round(
                max_weight / total_weight, CONFIDENCE_PLACES
            ),
            **{
                f"{name.lower()}_score": weights[name] / total_weight for name in LABELS
            },
        }
    )


def _reduce_template(template: str, lexicon_words: set[str]) -> str:
    """Remove template tokens that cannot affect the score for any company name."""

    def may_affect_score(token: str) -> bool:
        is_plain = token.isascii() and "{company}" not in token
        return not (
            is_plain and lexicon_words.isdisjoint(re.findall("[a-z]+", token.lower()))
        )

    return " ".join(filter(may_affect_score, template.split(" ")))


def with_lexicon_sentiment(
    filings: DataFrame, taxonomy: Taxonomy, lexicon: Lexicon
) -> DataFrame:
    """Add the lexicon-based sentiment label and confidence for each filing's event text.

    The few templates are prefiltered once, so only their sentiment words and the company name are
    scanned per filing. Truncated texts are scored directly, without this optimization.
    """
    lexicon_words = {row["word"] for row in lexicon.rows}
    reduced_taxonomy = Taxonomy(
        (row | {"template": _reduce_template(row["template"], lexicon_words)}).values()
        for row in taxonomy.rows
    )
    reduced = with_event_text(filings, reduced_taxonomy).select(
        *filings.columns, F.expr("event_text AS gist")
    )
    text = F.expr("if(was_truncated, event_text, gist)")
    scored = with_lexicon_scores(with_event_text(reduced, taxonomy), text, lexicon)
    return scored.select(
        *filings.columns,
        "sentiment_label",
        "sentiment_confidence",
        F.lit(False).alias("fell_back"),
    )
