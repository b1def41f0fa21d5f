"""Queries for rendering and scoring texts and processing batch classifier responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingpulse.functions.scorers import Scorer
from filingpulse.functions.text import CLASSIFIER_TEXT_LIMIT, truncate_text
from filingpulse.operators import answers, scoring, verdicts, views
from filingpulse.operators.batch_scoring import Pacing
from filingpulse.plans import merge, sentiment, upkeep
from filingpulse.queries import layers
from filingpulse.sources.inputs import Inputs
from filingpulse.sources.lake import Lake


def render_event_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the classifier input text for each record."""
    inputs = Inputs(spark, data_dir)
    records = (
        inputs.filings.read()
        .select("record_id", "event_type", "company_name")
        .distinct()
    )
    return scoring.with_event_text(records, inputs.taxonomy).drop("company_name")


def score_text_lexicon(
    spark: SparkSession, data_dir: str, max_chars: int | None = CLASSIFIER_TEXT_LIMIT
) -> DataFrame:
    """Score each text with the lexicon, truncating to the hosted classifier's limit by default."""
    inputs = Inputs(spark, data_dir)
    texts = inputs.filing_texts.read().select("text_id", "body")
    text_col = truncate_text(F.col("body"), max_chars)
    return scoring.with_lexicon_scores(texts, text_col, inputs.lexicon).drop("body")


def score_whole_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text with the lexicon, without truncation."""
    return score_text_lexicon(spark, data_dir, max_chars=None)


def score_in_batches(
    spark: SparkSession,
    data_dir: str,
    scorer: Scorer | None = None,
    rate_limit: Pacing = Pacing(pause_seconds=0),
) -> DataFrame:
    """Score texts in batches ordered by ``text_id``, using the word-count scorer by default."""
    inputs = Inputs(spark, data_dir)
    texts = inputs.filing_texts.read().select(
        "text_id", truncate_text(F.col("body")).alias("body")
    )
    scorer = scorer or inputs.lexicon.scorer()
    scored, _ = sentiment.score_texts(
        Lake.scratch(spark),
        "filing_texts",
        texts,
        "body",
        ["text_id"],
        scorer,
        rate_limit,
    )
    return scored.drop("body")


def unpack_scoring_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode logged scoring calls into one label and confidence per call and submitted filing."""
    calls = Inputs(spark, data_dir).scoring_calls.read()
    merge.summarize_calls(calls)
    return answers.explode_calls(calls.drop("called_at"))


def _merge_answers(lake: Lake, inputs: Inputs) -> None:
    merge.merge_replies(lake, inputs.sentiment_replies.read())
    merge.merge_rescoring_run(lake, inputs.scoring_calls.read())


def merge_rescored_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a rescoring run into the stored classifier results and report signal changes."""
    lake = Lake.scratch(spark)
    _merge_answers(lake, Inputs(spark, data_dir))
    return answers.signal_changes(merge.stored_answers(lake).read())


def relabel_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a rescoring run to the Gold table and return the updated filing feed."""
    lake = layers.build_gold_lake(spark, data_dir)
    _merge_answers(lake, Inputs(spark, data_dir))
    merge.relabel_gold(lake)
    return views.FILING_FEED.of(lake.gold.read())


def signal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the SCD Type 2 history of each filing's signal and action."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    replies = inputs.sentiment_replies.read()
    calls = inputs.scoring_calls.read()
    upkeep.rebuild_signal_history(
        lake, inputs.filings.read(), replies, calls, inputs.taxonomy
    )
    return upkeep.signal_history(lake).read()


def rescore_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filings that defaulted to neutral because scoring failed or never ran."""
    inputs = Inputs(spark, data_dir)
    return answers.rescore_backlog(
        inputs.filings.read(),
        inputs.taxonomy,
        inputs.sentiment_replies.read(),
        inputs.scoring_calls.read(),
    )


def classifier_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analyst agreement rate per classifier label and confidence bucket."""
    inputs = Inputs(spark, data_dir)
    texts = inputs.filing_texts.read()
    replies = inputs.sentiment_replies.read()
    return verdicts.classifier_calibration(texts, replies)


def lexicon_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positive and negative words missing from the lexicon, based on analyst labels."""
    inputs = Inputs(spark, data_dir)
    return verdicts.find_lexicon_gaps(inputs.filing_texts.read(), inputs.lexicon)
