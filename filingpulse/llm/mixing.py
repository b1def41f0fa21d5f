"""Source mixing to target weights, with quality-weighted sampling within each source.

Each source first contributes as many full epochs as fit its target. The remainder is a weighted
sample without replacement (Efraimidis and Spirakis, "Weighted Random Sampling with a Reservoir"):
each document's key is an exponential variate divided by its quality, and documents are selected in
key order until the budget is reached. This reduces to one cutoff key per source, so the mix is
applied during the scan and document text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingpulse.llm.batches import ddl_to_arrow_schema, unique_column_name
from filingpulse.llm.sampling import hash_uniform
from filingpulse.operators.sequences import with_preceding_sum
from filingpulse.sources.table import materialize

# Bounds the size of the broadcast plan, which has one row per source.
MAX_SOURCES = 100_000

_QUOTA_SCHEMA = "source string, number int, source_size long, target double, epochs long, rest double"


@dataclass(frozen=True)
class MixConfig:
    """Mixing parameters and input column names.

    ``weights`` is either a mapping from source to weight (default 0) or a sequence cycled over the
    sources in code point order, nulls last. The total target is ``budget`` times the corpus size,
    and each source is capped at ``max_epochs`` epochs.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    id_column: str = "doc_id"
    source: str = "source"
    size: str = "size"
    quality: str = "quality"

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.budget < 0 or self.max_epochs < 1:
            raise ValueError(f"Invalid mix: {self}")

    def weights_of(self, sources: Sequence[str | None]) -> list[float]:
        """Return each source's weight. ``sources`` must be the complete, sorted list."""
        if isinstance(self.weights, Mapping):
            return [self.weights.get(source, 0) for source in sources]
        return list(islice(cycle(self.weights), len(sources)))

    def size_column(self) -> Column:
        """Return the document size, treating null and negative values as 0."""
        return F.greatest(F.col(self.size).cast("long"), F.lit(0))

    def key_column(self) -> Column:
        """Return the exponential sampling key. Null, NaN or non-positive quality sorts last."""
        quality = F.greatest(
            F.nanvl(F.col(self.quality).cast("double"), F.lit(0.0)), F.lit(1e-200)
        )
        return (
            -F.log(hash_uniform(self.id_column, self.size_column(), seed=self.seed))
            / quality
        )


def allocate_by_weight(
    total: Fraction, weights: Sequence[float], limits: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess over a limit."""
    allocations = [Fraction(0)] * len(weights)
    active_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight > 0
    }
    remaining_weight = sum(active_weights.values())
    for i in sorted(active_weights, key=lambda i: limits[i] / active_weights[i]):
        allocations[i] = min(
            total * active_weights[i] / remaining_weight, Fraction(limits[i])
        )
        total -= allocations[i]
        remaining_weight -= active_weights[i]
    return allocations


def _compute_quotas(keyed_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target size as full ``epochs`` plus a remainder (``rest``)."""
    totals = keyed_docs.groupBy("source").agg(F.sum("size")).take(MAX_SOURCES + 1)
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"There are more than {MAX_SOURCES} sources.")
    totals.sort(key=lambda row: (row.source is None, row.source))
    sizes = [size for _, size in totals]
    targets = allocate_by_weight(
        Fraction(config.budget) * sum(sizes),
        config.weights_of([source for source, _ in totals]),
        [config.max_epochs * size for size in sizes],
    )
    schema = ddl_to_arrow_schema(_QUOTA_SCHEMA)
    rows = []
    for source_index, ((source, size), target) in enumerate(zip(totals, targets)):
        epochs, remainder = divmod(target, size or 1)
        quota = source, source_index, size, float(target), epochs, float(remainder)
        rows.append(dict(zip(schema.names, quota)))
    return keyed_docs.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, schema), _QUOTA_SCHEMA
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute ``source_size``, ``target``, full ``epochs`` and cutoff ``last_key`` per ``source``.

    A document is selected if at least half of it fits, so each source is within half a document of
    its target. Null is treated as a separate source. Rows with the same id, size and quality share
    a key and are sampled as one combined document. Raises ``ValueError`` if there are more than
    ``MAX_SOURCES`` sources.
    """
    keyed_docs, _ = materialize(
        docs.select(
            F.col(config.source).cast("string").alias("source"),
            config.size_column().alias("size"),
            config.key_column().alias("key"),
        )
    )
    quotas = _compute_quotas(keyed_docs, config)
    sample_quotas = F.broadcast(
        quotas.where("rest > 0").withColumnRenamed("source", "sampled")
    )
    candidates = (
        keyed_docs.join(sample_quotas, F.expr("source <=> sampled"))
        .groupBy("number", "rest", "key")
        .agg(F.sum("size").alias("size"))
    )
    cutoff_keys = (
        with_preceding_sum(candidates, "number", ["key"], "size")
        .where("total_before + size / 2 <= rest")
        .groupBy("number")
        .agg(F.max("key").alias("last_key"))
    )
    return materialize(
        quotas.join(cutoff_keys, "number", "left").drop("number", "rest")
    )[0]


def with_copies(docs: DataFrame, config: MixConfig, plan: DataFrame) -> DataFrame:
    """Add each row's number of ``copies`` in the mix, plus its ``source_size`` and ``target``.

    Null size is treated as 0 and null quality ranks lowest. Duplicate rows get the same number of
    copies, and sources missing from ``plan`` get zero. Existing columns with the output names are
    overwritten. Empty input returns no rows.
    """
    quota_name = unique_column_name(docs, "quota")
    quota = F.col(quota_name)
    quotas = F.broadcast(plan.select(F.struct("*").alias(quota_name)))
    is_sampled = F.coalesce(config.key_column() <= quota["last_key"], F.lit(False))
    output_columns = {
        "source_size": quota["source_size"],
        "target": quota["target"],
        "copies": F.coalesce(quota["epochs"], F.lit(0)) + is_sampled.cast("long"),
    }
    same_source = F.col(config.source).cast("string").eqNullSafe(quota["source"])
    return (
        docs.join(quotas, same_source, "left")
        .withColumns(output_columns)
        .drop(quota_name)
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus: ``with_copies`` exploded per copy, with a zero-based ``epoch``."""
    selected = with_copies(docs, config, plan_mix(docs, config)).where("copies > 0")
    return selected.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
