"""Sentiment scoring strategies: stored classifier replies, a lexicon or a user-supplied model."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingpulse.functions.scorers import PerTask, Scorer
from filingpulse.operators.answers import call_outcome
from filingpulse.operators.batch_scoring import (
    Pacing,
    call_in_batches,
    group_into_batches,
    join_batch_results,
    with_batch_number,
)
from filingpulse.operators.gold import with_reply_sentiment
from filingpulse.operators.groups import spread_join
from filingpulse.operators.scoring import with_event_text, with_lexicon_sentiment
from filingpulse.plans.report import JobReport, report
from filingpulse.session import run_concurrently_bounded, new_scratch_folder
from filingpulse.sources import files
from filingpulse.sources.lake import Lake
from filingpulse.sources.lookups import Lexicon, Taxonomy
from filingpulse.sources.table import Table

# Hashes are uniformly distributed, so their leading bits give balanced ranges without sampling.
_RANGE_BITS = 14


@dataclass(frozen=True)
class Sentiment:
    """A sentiment scoring strategy.

    ``attach`` adds ``sentiment_label``, ``sentiment_confidence`` and ``fell_back`` to Silver. If it
    works row by row, Gold inherits Silver's monthly partitioning and is written without a shuffle.
    """

    attach: Callable[[DataFrame], DataFrame]
    is_row_by_row: bool = False


def from_replies(replies: DataFrame) -> Sentiment:
    """Use precomputed predictions from an external classifier."""
    return Sentiment(partial(with_reply_sentiment, replies=replies))


def from_lexicon(taxonomy: Taxonomy, lexicon: Lexicon) -> Sentiment:
    """Score each filing's event text with the lexicon; no external service is needed."""
    attach = partial(with_lexicon_sentiment, taxonomy=taxonomy, lexicon=lexicon)
    return Sentiment(attach, is_row_by_row=True)


def from_model(
    lake: Lake,
    taxonomy: Taxonomy,
    scorer: Scorer | PerTask,
    rate_limit: Pacing = Pacing(),
    share_texts: bool = False,
) -> Sentiment:
    """Send each filing's event text to ``scorer`` in rate-limited batches.

    A failed call leaves one batch of filings with the fallback label. With ``share_texts``, texts
    are deduplicated by company name and event type before scoring. This takes far fewer calls, but
    a failed call affects every filing that shares one of its texts.
    """

    def score_rows(df: DataFrame) -> DataFrame:
        texts = with_event_text(df, taxonomy).withColumn(
            "draw", F.xxhash64(*df.columns)
        )
        order_cols = ["draw", *df.columns]
        hash_bucket = F.shiftright("draw", 64 - _RANGE_BITS)
        scored, _ = score_texts(
            lake,
            "event_texts",
            texts,
            "event_text",
            order_cols,
            scorer,
            rate_limit,
            hash_bucket,
        )
        return scored.select(
            *df.columns, "sentiment_label", "sentiment_confidence", "fell_back"
        )

    def score_distinct_texts(silver: DataFrame) -> DataFrame:
        join_keys = "company_name", "event_type"
        predictions = score_rows(silver.select(*join_keys).distinct())
        filings, predictions = (
            df.withColumn("subject", F.struct(*join_keys))
            for df in (silver, predictions)
        )
        return spread_join(
            filings, predictions.drop(*join_keys), "subject", "filing_id"
        ).drop("subject")

    return Sentiment(score_distinct_texts if share_texts else score_rows)


def run_scoring_calls(
    lake: Lake,
    log_name: str,
    batched: DataFrame,
    text: str,
    scorer: Scorer | PerTask,
    rate_limit: Pacing = Pacing(),
) -> tuple[DataFrame, JobReport]:
    """Score the ``text`` column in batches and return the stored call log and a job report.

    Batches must already be assigned by ``with_batch_number``. Calls run in rounds of one task per
    parallel call, and each round is checkpointed under ``log_name`` before the next begins, so an
    interrupted run can resume on the same input. With no rate limit, starting a round takes about
    as long as its calls, so two rounds run concurrently.
    """
    spark = batched.sparkSession
    parallelism = rate_limit.parallel_calls or spark.sparkContext.defaultParallelism
    batches_per_round = parallelism * rate_limit.calls_per_task
    batch_number = F.col("batch_number")
    batches = group_into_batches(batched, rate_limit.calls_per_task)
    # Partition the queue by round so that each round reads its batches without a full scan.
    scheduled_batches = batches.withColumn(
        "first_batch", batch_number - batch_number % batches_per_round
    )
    queue = Table(
        spark,
        new_scratch_folder(spark),
        scheduled_batches.schema,
        partition_by=("first_batch",),
    )
    digest = F.bit_xor(F.xxhash64(*batches.columns))
    queue_metrics = queue.replace_counted(
        scheduled_batches, rebalance=False, digest=digest
    )
    batch_count = queue_metrics["rows"]
    round_offsets = range(0, batch_count, batches_per_round)

    def score_batches(df: DataFrame) -> DataFrame:
        results = call_in_batches(
            df, text, scorer, rate_limit.pause_seconds, parallelism
        )
        return results.withColumn("outcome", call_outcome("members"))

    schema = score_batches(batches).schema.toNullable()
    call_log = lake.table(f"scoring/{log_name}", schema, partition_by=("first_batch",))
    checkpoint_path = lake.path(f"state/unfinished/scoring/{log_name}")
    input_digest = str(queue_metrics["digest"])
    checkpoint_key, _, checkpoint_rounds = files.read_marker(
        spark, checkpoint_path
    ).partition(" ")
    completed_rounds = (
        int(checkpoint_rounds)
        if checkpoint_key == f"{input_digest}/{round_offsets.step}"
        else 0
    )

    def run_round(first_batch: int) -> None:
        round_batches = Table(
            spark, f"{queue.path}/first_batch={first_batch}", batches.schema
        ).read()
        Table(spark, f"{call_log.path}/first_batch={first_batch}", schema).replace(
            score_batches(round_batches)
        )

    pending_rounds = (
        partial(run_round, offset) for offset in round_offsets[completed_rounds:]
    )
    for _ in run_concurrently_bounded(
        spark, pending_rounds, at_once=2 if rate_limit.is_unlimited else 1
    ):
        completed_rounds += 1
        files.write_marker(
            spark,
            checkpoint_path,
            f"{input_digest}/{round_offsets.step} {completed_rounds}",
        )
    calls = call_log.read_partitions(round_offsets)
    failed_count = calls.where("outcome != 'SUCCEEDED'").count()
    files.write_marker(spark, checkpoint_path, "")
    return calls, report(
        "score_texts", {"batches": batch_count, "failed_batches": failed_count}
    )


def score_texts(
    lake: Lake,
    log_name: str,
    rows: DataFrame,
    text: str,
    order: Sequence[str],
    scorer: Scorer | PerTask,
    rate_limit: Pacing = Pacing(),
    block: Column | None = None,
) -> tuple[DataFrame, JobReport]:
    """Return ``rows`` with predictions from ``run_scoring_calls``, and the job report.

    Every row in a failed batch falls back to NEUTRAL with confidence 0.5. Predictions are read from
    the stored call log, so evaluating the result never calls the scorer again. Only the text and
    its row and batch numbers are logged; the other input columns are joined back by row number.
    """
    batched = with_batch_number(rows, order, rate_limit.batch_size, block)
    texts = batched.select("row_number", "batch_number", text)
    calls, job_report = run_scoring_calls(
        lake, log_name, texts, text, scorer, rate_limit
    )
    return join_batch_results(calls, batched), job_report
