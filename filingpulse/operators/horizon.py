"""Time-bounded deduplication: re-emit a filing once its last emission is older than the horizon.

Whether a record is emitted depends on the previous emission, so a filing's records must be
scanned in order. To bound that scan for a filing with many records, time is split into
horizon-length slices, each with at most one emission, and only the first records of each slice
are collected. A scan that needs a truncated record pauses, and the next pass resumes it with
slices aligned to that point. The result is exact; most data needs a single pass.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingpulse.functions.dates import epoch_micros, floor_divide, duration_micros
from filingpulse.operators.groups import salt
from filingpulse.schemas import ARRIVAL_ORDER
from filingpulse.session import cut_lineage

# Up to this threshold, Spark applies a window's rank limit map-side, before the shuffle.
RECORDS_PER_SLICE = 1000

_RESUME_SALTS = 256


def deduplicate_within_horizon(
    records: DataFrame, horizon: timedelta, records_per_slice: int = RECORDS_PER_SLICE
) -> DataFrame:
    """Drop records that arrive within ``horizon`` of their filing's last emitted record."""
    horizon_micros = duration_micros(horizon)
    timestamped = records.withColumn("at", epoch_micros("arrived_at"))
    pending = timestamped.withColumn("origin", F.lit(0))
    pass_results = []
    while True:
        pass_results.append(
            cut_lineage(
                _scan_pending_records(pending, horizon_micros, records_per_slice)
            )
        )
        paused = pass_results[-1].where("is_paused")
        if paused.isEmpty():
            break
        resume_points = paused.select(
            "filing_id",
            (F.element_at("emitted", -1)["at"] + horizon_micros + 1).alias("origin"),
            F.explode(F.sequence(F.lit(0), F.lit(_RESUME_SALTS - 1))).alias("salt"),
        )
        pending = (
            timestamped.withColumn("salt", salt("record_id", _RESUME_SALTS))
            .join(resume_points, ["filing_id", "salt"])
            .where(F.col("at") >= F.col("origin"))
            .select(*timestamped.columns, "origin")
        )
    emitted = reduce(DataFrame.union, pass_results).select(
        "filing_id", F.inline("emitted")
    )
    return emitted.select(*records.columns)


def _scan_pending_records(
    pending: DataFrame, horizon_micros: int, records_per_slice: int
) -> DataFrame:
    """Run one pass over ``pending``, returning ``emitted`` records and ``is_paused`` per filing."""
    sliced = pending.withColumn(
        "slice", floor_divide(F.col("at") - F.col("origin"), horizon_micros)
    )
    rank = F.row_number().over(
        Window.partitionBy("filing_id", "slice").orderBy(*ARRIVAL_ORDER)
    )
    slice_end = F.col("origin") + (F.col("slice") + 1) * horizon_micros - 1
    other_columns = [
        c for c in pending.columns if c not in ("filing_id", "origin", *ARRIVAL_ORDER)
    ]
    record = F.struct(
        *ARRIVAL_ORDER,
        *other_columns,
        F.when(F.col("rank") == records_per_slice, slice_end).alias("hides_until"),
    )
    grouped = (
        sliced.withColumn("rank", rank)
        .where(F.col("rank") <= records_per_slice)
        .groupBy("filing_id")
        .agg(F.sort_array(F.collect_list(record)).alias("records"))
    )

    def update_state(state: Column, current: Column) -> Column:
        horizon_end = F.element_at(state["emitted"], -1)["at"] + horizon_micros
        emitted_state = state.withField(
            "emitted", F.array_append(state["emitted"], current)
        )
        return (
            F.when(state["is_paused"], state)
            .when(current["at"] > horizon_end, emitted_state)
            .when(
                current["hides_until"] > horizon_end,
                state.withField("is_paused", F.lit(True)),
            )
            .otherwise(state)
        )

    initial_state = F.struct(
        F.slice("records", 1, 1).alias("emitted"), F.lit(False).alias("is_paused")
    )
    return grouped.select(
        "filing_id",
        F.inline(F.array(F.aggregate("records", initial_state, update_state))),
    )
