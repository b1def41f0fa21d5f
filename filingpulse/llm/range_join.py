"""Near-duplicate detection for embeddings using an exact metric range join.

On the unit sphere, a minimum cosine similarity corresponds to a maximum distance, the radius.
Pivots partition the sphere into Voronoi cells, and a vector's home cell is that of its nearest
pivot. If two linked vectors have different home cells, the segment between them crosses the cell
boundary, so by the triangle inequality one of them is within half the radius of that boundary.
Each vector is therefore replicated to every cell whose boundary is that close, which lets the
cells be joined independently without missing a link.

Pruning effectiveness depends on the data: clustered embeddings are replicated to few cells, and
uniformly distributed high-dimensional ones to most. The result is exact either way.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingpulse.llm.arrays import lengths_to_offsets, to_list_array, parent_indices
from filingpulse.llm.batches import Columns, ddl_to_arrow_schema, with_computed_columns
from filingpulse.llm.links import (
    LINK_SUMMARY_SCHEMA,
    JoinSide,
    group_by_fingerprint,
    summarise_links,
    with_components,
)
from filingpulse.llm.vectors import Vectors, choose_pivots, filter_valid_vectors
from filingpulse.operators.groups import deduplicate_by_key, with_group_summary
from filingpulse.sources.table import materialize

# Tolerance well above cosine rounding error. Values this close to a threshold are rechecked.
_MARGIN = 1e-9
_SLAB_ROWS = 256
_TILE_KEYS = ("cell_key", "resident_block", "partner_block")


def assign_cells(
    unit_vectors: np.ndarray,
    pivots: np.ndarray,
    cell_counts: np.ndarray,
    min_cosine: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's home cell and cell membership mask over its first ``cell_counts`` pivots."""
    pivots = pivots[: cell_counts.max()]
    similarities = np.where(
        np.arange(len(pivots)) < cell_counts[:, None], unit_vectors @ pivots.T, -np.inf
    )
    home_cells = similarities.argmax(axis=1)
    pivot_distances = np.sqrt(
        np.maximum(2 - 2 * pivots[home_cells] @ pivots.T, 0) + _MARGIN
    )
    # Distance to a boundary = cosine gap between the home and other pivot / distance between them.
    cosine_gap = similarities.max(axis=1, keepdims=True) - similarities
    radius = math.sqrt(2 - 2 * min_cosine + _MARGIN)
    return home_cells, cosine_gap <= pivot_distances * radius / 2 + _MARGIN


def _replicate_to_cells(
    distinct_df: DataFrame, pivots: np.ndarray, min_cosine: float, cell_rows: int
) -> DataFrame:
    """Return one row per vector and home or replica ``cell``. Labels with more rows get more cells."""

    def assign_batch(column: pa.Array, cell_counts: pa.Array) -> Columns:
        home_cells, cell_mask = assign_cells(
            Vectors(column).unit(), pivots, cell_counts.to_numpy(), min_cosine
        )
        cells = to_list_array(
            cell_mask.nonzero()[1].astype(np.int16),
            lengths_to_offsets(cell_mask.sum(axis=1)),
        )
        return home_cells.astype(np.int16), cells

    cell_count = F.ceil(F.count("*") / cell_rows)
    counted_df = with_group_summary(distinct_df, "label", "id", cell_count=cell_count)
    assigned_df = with_computed_columns(
        counted_df,
        assign_batch,
        ["vector", "cell_count"],
        "home short, cells array<short>",
    )
    assigned_df, _ = materialize(assigned_df.drop("cell_count"))
    return assigned_df.withColumn("cell", F.explode("cells"))


def _join_tile(home_rows: pa.Table, candidates: pa.Table, min_cosine: float) -> Columns:
    """Join a block of a cell's home vectors to a block of all its vectors, counting each link once."""
    left_vectors = Vectors(home_rows["vector"])
    right_vectors = Vectors(candidates["vector"])
    left, right = (
        JoinSide(t["id"].to_numpy(), t["copies"].to_numpy())
        for t in (home_rows, candidates)
    )
    cell = home_rows["home"][0].as_py()
    candidate_homes = candidates["home"].to_numpy()
    cells = home_rows["cells"].combine_chunks()
    cell_ids = cells.flatten().to_numpy()
    cell_mask = np.zeros(
        (len(home_rows), max(cell_ids.max(), candidate_homes.max()) + 1), bool
    )
    cell_mask[parent_indices(cells.offsets.to_numpy()), cell_ids] = True
    # Vectors replicated to each other's cells are paired twice. Count the pair in the lower cell.
    linked = np.where(
        candidate_homes == cell,
        left.ids[:, None] < right.ids,
        (candidate_homes > cell) | ~cell_mask[:, candidate_homes],
    )
    left_unit = left_vectors.unit()
    right_unit = right_vectors.unit()
    for start in range(0, len(home_rows), _SLAB_ROWS):
        cosines = left_unit[start : start + _SLAB_ROWS] @ right_unit.T
        is_similar = cosines >= min_cosine - _MARGIN
        rows, columns = (is_similar & (cosines < min_cosine + _MARGIN)).nonzero()
        is_similar[rows, columns] = (
            left_vectors.cosines(start + rows, right_vectors, columns) >= min_cosine
        )
        linked[start : start + _SLAB_ROWS] &= is_similar
    return summarise_links(linked, left, right)


def _join_cells(
    replicated_df: DataFrame, min_cosine: float, block_rows: int
) -> DataFrame:
    """Return link summaries for all cells, splitting large cells into tiles joined independently."""
    is_home_cell = F.col("cell") == F.col("home")
    counted_df = with_group_summary(
        replicated_df.withColumn("cell_key", F.struct("label", "cell")),
        "cell_key",
        "id",
        resident_blocks=F.greatest(
            F.ceil(F.count_if(is_home_cell) / block_rows), F.lit(1)
        ),
        partner_blocks=F.ceil(F.count("*") / block_rows),
    )
    common_columns = "cell_key", "id", "copies", "vector", "home"
    home_df = counted_df.where(is_home_cell).selectExpr(
        *common_columns,
        "cells",
        "pmod(xxhash64(id), resident_blocks) AS resident_block",
        "explode(sequence(0, partner_blocks - 1)) AS partner_block",
    )
    candidates_df = counted_df.selectExpr(
        *(f"{name} AS {name}" for name in common_columns),
        "explode(sequence(0, resident_blocks - 1)) AS resident_block",
        "pmod(xxhash64(id), partner_blocks) AS partner_block",
    )
    schema = ddl_to_arrow_schema(LINK_SUMMARY_SCHEMA)

    def join_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return schema.empty_table()
        return pa.table(list(_join_tile(left, right, min_cosine)), schema=schema)

    tiles = home_df.groupBy(*_TILE_KEYS).cogroup(candidates_df.groupBy(*_TILE_KEYS))
    return tiles.applyInArrow(join_tile, LINK_SUMMARY_SCHEMA)


def cluster_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float,
    within: str | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    cell_rows: int = 1024,
    block_rows: int = 2048,
    max_pivots: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Cluster vectors with the same ``within`` value and cosine similarity >= ``min_cosine``.

    Returns one row per integer id, with ``n_links`` (the number of other vectors linked to it),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (true for the row
    with that id).

    A row has no links if its ``within`` value is null, or if its vector is null, zero, of an
    unexpected dimension, or contains a null or non-finite element. Rows with a null id are dropped,
    and duplicate ids are resolved by keeping the minimum row. Each ``within`` value gets one pivot
    per ``cell_rows`` vectors, fitted on at most ``2 * max_pivots`` sampled rows; neither setting
    affects the result. Other columns are ignored. Empty input produces empty output.
    """
    if not -1 <= min_cosine <= 1 or not 1 <= max_pivots < np.iinfo(np.int16).max:
        raise ValueError(
            "The cosine must be from -1 to 1, and the pivots from 1 to 32,766."
        )
    projected_df = embeddings.select(
        F.col(id_column).cast("long").alias("id"),
        (F.col(within) if within else F.lit(0)).alias("label"),
        F.col(vector_column).alias("vector"),
    )
    deduplicated_df = deduplicate_by_key(projected_df.where("id IS NOT NULL"), "id")
    valid_df, count = filter_valid_vectors(deduplicated_df.where("label IS NOT NULL"))
    fingerprint = F.struct(
        *(
            F.xxhash64(F.lit(half), "label", "vector").alias(half)
            for half in ("high", "low")
        )
    )
    fingerprints = valid_df.select("id", fingerprint.alias("fingerprint"))
    members, _ = materialize(
        deduplicated_df.select("id").join(fingerprints, "id", "left")
    )
    classes = group_by_fingerprint(members)

    pivots = choose_pivots(valid_df, min(count // cell_rows + 1, max_pivots), seed)
    distinct_df = deduplicated_df.join(classes.select("id", "copies"), "id")
    replicated_df = _replicate_to_cells(distinct_df, pivots, min_cosine, cell_rows)
    components = with_components(
        members, classes, _join_cells(replicated_df, min_cosine, block_rows)
    )
    is_representative = (F.col("id") == F.col("component_id")).alias("kept")
    return components.select(
        F.col("id").alias(id_column), "n_links", "component_id", is_representative
    )
