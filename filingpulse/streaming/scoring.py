"""Score incoming filings with a caller-supplied model and store its replies for downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filingpulse.functions.dates import to_utc_ntz
from filingpulse.functions.scorers import PerTask, Scorer
from filingpulse.functions.text import all_non_empty
from filingpulse.operators.answers import call_outcome
from filingpulse.operators.batch_scoring import Pacing, with_batch_number
from filingpulse.operators.groups import last_row_per_key
from filingpulse.operators.scoring import with_event_text
from filingpulse.plans.sentiment import run_scoring_calls
from filingpulse.schemas import ARRIVAL_ORDER
from filingpulse.sources.lake import Lake
from filingpulse.sources.lookups import Taxonomy
from filingpulse.streaming.late_replies import PairedBatch, start_on_records_and_replies
from filingpulse.streaming.runner import EVERY_TEN_MINUTES, Trigger


def _to_replies(calls_df: DataFrame) -> DataFrame:
    """Explode calls into one reply per filing. Failed or incomplete calls yield an error and no label."""
    outcome = call_outcome("members")
    outcomes_df = calls_df.select(
        F.col("members.filing_id").alias("filing_id"),
        F.when(outcome == "SUCCEEDED", F.col("results"))
        .otherwise(F.array())
        .alias("result"),
        F.when(outcome != "SUCCEEDED", F.coalesce("error_code", outcome)).alias(
            "error_code"
        ),
    )
    return outcomes_df.select(
        "error_code", F.inline(F.arrays_zip("filing_id", "result"))
    ).select(
        "filing_id",
        to_utc_ntz(F.current_timestamp()).alias("replied_at"),
        "result.*",
        "error_code",
    )


def score_filings(
    lake: Lake,
    records: DataFrame,
    reply_stream: DataFrame,
    taxonomy: Taxonomy,
    scorer: Scorer | PerTask,
    rate_limit: Pacing = Pacing(),
    trigger: Trigger = EVERY_TEN_MINUTES,
) -> StreamingQuery:
    """Send the first record of each unlabelled filing to ``scorer`` once.

    Replies are appended to ``lake.model_replies``, which other jobs can read as a stream. If a call
    fails or returns the wrong number of results, error replies are stored and the stream continues.
    """

    def process_batch(batch: PairedBatch) -> None:
        unlabelled_df = batch.rows.where("fell_back")
        if batch.is_retry:
            existing_replies_df = lake.model_replies.read_or_empty()
            unlabelled_df = unlabelled_df.join(
                existing_replies_df, "filing_id", "left_anti"
            )
        texts_df = with_event_text(unlabelled_df, taxonomy).select(
            "filing_id", "event_text"
        )
        batched_df = with_batch_number(texts_df, ["filing_id"], rate_limit.batch_size)
        calls_df, _ = run_scoring_calls(
            lake, "streamed_texts", batched_df, "event_text", scorer, rate_limit
        )
        lake.model_replies.append(_to_replies(calls_df))

    valid_df = records.where(all_non_empty("filing_id")).select(
        "filing_id", *ARRIVAL_ORDER, "company_name", "event_type"
    )
    return start_on_records_and_replies(
        lake, "score_filings", valid_df, reply_stream, process_batch, trigger
    )


def reply_store(lake: Lake, provided_replies: DataFrame) -> DataFrame:
    """Merge provided and newly scored replies into one per filing, preferring labels over failures."""
    combined_df = provided_replies.withColumn("newly_scored", F.lit(False)).unionByName(
        lake.model_replies.read_or_empty().withColumn("newly_scored", F.lit(True))
    )
    flagged_df = combined_df.withColumn("has_label", F.col("label").isNotNull())
    return last_row_per_key(
        flagged_df, ["filing_id"], ["has_label", "newly_scored"]
    ).drop("has_label")
