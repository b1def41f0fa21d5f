"""Link counts and connected components from a similarity join, without materializing pairs.

Exact duplicates enter the join as a single row with their minimum id. The join compares blocks of
rows and aggregates the links between each pair of blocks into one row per linked id.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingpulse.llm.batches import Columns
from filingpulse.operators.components import find_connected_components
from filingpulse.operators.groups import spread_join
from filingpulse.sources.table import materialize

LINK_SUMMARY_SCHEMA = "id long, links long, root long"


class JoinSide(NamedTuple):
    """The ids on one side of a join and the number of identical rows each represents."""

    ids: np.ndarray
    copies: np.ndarray

    def take(self, indices: np.ndarray) -> JoinSide:
        """Select rows by index."""
        return JoinSide(self.ids[indices], self.copies[indices])


def summarise_links(adjacency: np.ndarray, left: JoinSide, right: JoinSide) -> Columns:
    """Reduce a boolean matrix to each linked id's link count and root (``LINK_SUMMARY_SCHEMA``)."""
    rows = np.flatnonzero(adjacency.any(axis=1))
    columns = np.flatnonzero(adjacency.any(axis=0))
    rows = rows[np.argsort(left.ids[rows])]
    adjacency = adjacency[rows][:, columns]
    left = left.take(rows)
    right = right.take(columns)
    row_roots = np.full(len(rows), -1)
    column_roots = np.full(len(columns), -1)
    for root in range(len(rows)):
        frontier = [root] if row_roots[root] < 0 else []
        while len(frontier):
            row_roots[frontier] = root
            neighbour_mask = adjacency[frontier].any(axis=0) & (column_roots < 0)
            column_roots[neighbour_mask] = root
            frontier = np.flatnonzero(
                adjacency[:, neighbour_mask].any(axis=1) & (row_roots < 0)
            )
    degrees = np.einsum("ij,j->i", adjacency, right.copies), np.einsum(
        "ij,i->j", adjacency, left.copies
    )
    root_ids = left.ids[np.concatenate([row_roots, column_roots])]
    return np.concatenate([left.ids, right.ids]), np.concatenate(degrees), root_ids


def group_by_fingerprint(members: DataFrame) -> DataFrame:
    """Return the minimum ``id`` and row count (``copies``) for each non-null ``fingerprint``."""
    return (
        members.where("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )


def find_component_roots(summaries: DataFrame) -> DataFrame:
    """Map each non-root ``id`` to its ``root``, the minimum id in its connected component."""
    edges = summaries.where("id != root").select(
        F.greatest("id", "root"), F.least("id", "root")
    )
    return find_connected_components(edges.toDF("high", "low"))[0].toDF("id", "root")


def with_components(
    members: DataFrame, groups: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to ``members`` from links between fingerprint groups.

    Each link must appear in exactly one summary. Members with a null fingerprint have no links.
    """
    summaries, _ = materialize(summaries)
    link_stats = (
        groups.selectExpr("id", "copies - 1 AS links", "id AS reaches")
        .union(summaries.select("id", "links", "id"))
        .union(find_component_roots(summaries).select("id", F.lit(0), "root"))
        .groupBy("id")
        .agg(F.sum("links").alias("n_links"), F.min("reaches").alias("component_id"))
    )
    group_stats = groups.join(link_stats, "id").select(
        "fingerprint", "n_links", "component_id"
    )
    singleton_defaults = {
        "n_links": F.coalesce("n_links", F.lit(0)),
        "component_id": F.coalesce("component_id", "id"),
    }
    return spread_join(members, group_stats, "fingerprint", "id").withColumns(
        singleton_defaults
    )
