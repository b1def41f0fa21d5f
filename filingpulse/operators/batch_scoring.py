"""Score texts in small batches across parallel tasks, using a user-supplied model."""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from filingpulse.functions.dates import floor_divide
from filingpulse.functions.scorers import PerTask, Scorer, call_scorer, resolve_scorer
from filingpulse.operators.answers import explode_with_results
from filingpulse.operators.sequences import with_row_number
from filingpulse.schemas import SCORING_CALLS, STRING, schema_of
from filingpulse.sources.table import materialize

_CALL_RESULT_SCHEMA = schema_of(
    results=SCORING_CALLS["results"].dataType, error_code=STRING
)


@dataclass(frozen=True)
class Pacing:
    """Batching, throttling and concurrency settings for a scorer.

    Each task sleeps after every call, so the scorer receives at most ``parallel_calls`` divided by
    ``pause_seconds`` calls per second. Concurrency defaults to one task per core. A task makes
    ``calls_per_task`` calls, which bounds the work repeated after a task failure.
    """

    batch_size: int = 25
    pause_seconds: float = 0.5
    parallel_calls: int | None = None
    calls_per_task: int = 500

    def __post_init__(self) -> None:
        invalid_parallelism = (
            self.parallel_calls is not None and self.parallel_calls < 1
        )
        if (
            min(self.batch_size, self.calls_per_task) < 1
            or self.pause_seconds < 0
            or invalid_parallelism
        ):
            raise ValueError(f"Invalid pacing: {self}")

    @property
    def is_unlimited(self) -> bool:
        """Whether the call rate is limited only by the number of cores."""
        return self.pause_seconds == 0 and self.parallel_calls is None


def with_batch_number(
    df: DataFrame, order_by: Sequence[str], batch_size: int, block: Column | None = None
) -> DataFrame:
    """Assign rows to consecutive batches sorted by ``order_by``, regardless of partitioning.

    The numbered rows are materialized as Parquet, so downstream reads benefit from column pruning.
    ``block`` is passed through to ``with_row_number``.
    """
    numbered = with_row_number(
        df, order_by, block, store=lambda partitioned: materialize(partitioned)[0]
    )
    return numbered.withColumn(
        "batch_number", floor_divide(F.col("row_number"), batch_size)
    )


def group_into_batches(batched: DataFrame, batches_per_group: int) -> DataFrame:
    """Return one row per batch from ``with_batch_number``, with its ordered rows in ``members``.

    Each group of ``batches_per_group`` consecutive batches is colocated in one partition.
    """
    member = F.struct("row_number", *batched.drop("row_number", "batch_number").columns)
    partition_key = floor_divide(F.col("batch_number"), batches_per_group)
    return (
        batched.select(
            "batch_number", partition_key.alias("stretch"), member.alias("member")
        )
        .repartition("stretch")
        .groupBy("stretch", "batch_number")
        .agg(F.sort_array(F.collect_list("member")).alias("members"))
        .drop("stretch")
    )


def call_in_batches(
    batches: DataFrame,
    text: str,
    scorer: Scorer | PerTask,
    pause_seconds: float,
    num_tasks: int,
) -> DataFrame:
    """Score each batch from ``group_into_batches``, round-robin across ``num_tasks`` tasks.

    Returns one row per call: ``batch_number``, the input rows as ``members``, ``results`` and
    ``error_code``. Failed calls are not retried. Every action on the result calls the scorer
    again, so materialize it before use.
    """
    result_type = to_arrow_type(_CALL_RESULT_SCHEMA)

    @F.arrow_udf(_CALL_RESULT_SCHEMA)
    def score_batches(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        task_scorer = None
        for chunk in chunks:
            outcomes = []
            for texts in chunk:
                task_scorer = (
                    resolve_scorer(scorer) if task_scorer is None else task_scorer
                )
                outcomes.append(call_scorer(task_scorer, texts.as_py()))
                time.sleep(pause_seconds)
            # Follow pandas semantics and convert NaN scores to null.
            yield pa.array(outcomes, result_type, from_pandas=True)

    repartitioned = batches.repartitionById(
        num_tasks, (F.col("batch_number") % num_tasks).cast("int")
    )
    outcome = score_batches.asNondeterministic()(F.col("members")[text])
    return repartitioned.withColumn("outcome", outcome).select(
        "batch_number", "members", "outcome.*"
    )


def join_batch_results(calls: DataFrame, batched: DataFrame) -> DataFrame:
    """Join each row of ``batched`` to its label, confidence and ``fell_back`` from ``calls``."""
    call_results = calls.select(
        F.col("members.row_number").alias("sent"), "results", "error_code"
    )
    predictions = explode_with_results(call_results, "sent", "row_number").drop(
        "batch_position"
    )
    return batched.join(predictions, "row_number").drop("row_number")
