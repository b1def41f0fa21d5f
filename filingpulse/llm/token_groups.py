"""Exact Jaccard similarity self-join of sets using a token-group matrix.

Similar sets are partitioned into small groups, and each group stores the union of its members'
tokens as one row of the matrix (Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity
Search"). A query's overlap with the union is an upper bound on its overlap with any member, so a
group's members are verified only against queries for which that bound reaches the threshold.

The matrix is far too large to scan per query, so it is also stored as an inverted index. A query
probes the posting lists of its rarest tokens and assumes all its other tokens match, which is
enough to prune nearly every group. The few remaining candidates are verified in full.

In a large cluster of near-duplicates, every pair of groups is a candidate, and counting links
requires verifying them all. When only connected components are needed, each large cluster is first
connected using a few group comparisons per set. Its groups then share a ``rank``, starting at 1 for
the smallest cluster, and are verified only against groups of lower rank. All other groups have
rank 0 and are joined as usual, so the components are unchanged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingpulse.llm.arrays import (
    lookup_sorted,
    flatten_bytes,
    matrix_to_list_array,
    parent_indices,
)
from filingpulse.llm.batches import Columns, ddl_to_arrow_schema, map_chunks
from filingpulse.llm.links import (
    LINK_SUMMARY_SCHEMA,
    JoinSide,
    find_component_roots,
    summarise_links,
)
from filingpulse.operators.groups import (
    broadcast_if_small,
    spread_join,
    with_group_summary,
)
from filingpulse.operators.sequences import with_row_number
from filingpulse.schemas import LONG, schema_of
from filingpulse.sources.table import empty_frame, materialize

# Number of a set's smallest tokens used as candidate anchors (grouping keys).
NUM_ANCHORS = 4

# A query probes this many more tokens than a match may lack, and requires this many hits.
_REQUIRED_HITS = 4
_CELLS_PER_PART = 10_000
_SLAB_TOKENS = 16_384
# An anchor is a hot key if its sets fill more groups than this. Fewer are cheaper to verify pairwise.
_LARGE_CLUSTER_GROUPS = 8
_LARGE_CLUSTER_SCHEMA = schema_of(id=LONG, root=LONG, rank=LONG)
_PAYLOAD_COLUMNS = "ids", "copies", "tokens", "holds"
_GROUP_SCHEMA = (
    "group long, rank long, smallest long, largest long, "
    "ids array<long>, copies array<long>, tokens array<long>, holds binary"
)


@dataclass(frozen=True)
class GroupLimits:
    """Soft limits on ``sets`` and ``tokens`` per group. They affect performance, never results."""

    sets: int = 128
    tokens: int = 1 << 17


@dataclass(frozen=True)
class TokenGroup:
    """A group of sets, stored as their sorted union ``tokens`` and a membership matrix ``holds``."""

    members: JoinSide
    tokens: np.ndarray
    holds: np.ndarray

    @classmethod
    def of(cls, sets: pa.Table) -> TokenGroup:
        """Build a group from a table with ``id``, ``copies`` and ``tokens`` columns."""
        data, byte_offsets = flatten_bytes(sets["tokens"].combine_chunks())
        union, token_indices = np.unique(data.view(np.int64), return_inverse=True)
        membership = np.zeros((len(sets), len(union)), bool)
        membership[parent_indices(byte_offsets // 8), token_indices] = True
        return cls(
            JoinSide(sets["id"].to_numpy(), sets["copies"].to_numpy()),
            union,
            membership,
        )

    @classmethod
    def read(cls, row: pa.StructScalar) -> TokenGroup:
        """Deserialise a group from its payload struct."""
        ids, copies, tokens = (
            row[name].values.to_numpy() for name in _PAYLOAD_COLUMNS[:3]
        )
        bits = np.frombuffer(row["holds"].as_buffer(), np.uint8)
        membership = np.unpackbits(bits, count=len(ids) * len(tokens)).view(bool)
        return cls(JoinSide(ids, copies), tokens, membership.reshape(len(ids), -1))

    def sizes(self) -> np.ndarray:
        """Return the number of tokens in each member set."""
        return self.holds.sum(axis=1)


def _min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return -(-sizes * threshold.numerator // threshold.denominator)


def _with_anchor_counts(offers: DataFrame, limits: GroupLimits) -> DataFrame:
    """Add the number of sets per candidate ``anchor`` and the ``parts`` needed to fit ``limits``."""
    num_parts = F.ceil(
        F.greatest(F.count("*") / limits.sets, F.sum("size") / limits.tokens)
    )
    return with_group_summary(
        offers, "anchor", "id", offers=F.count("*"), parts=num_parts
    )


def _assign_groups(sets: DataFrame, limits: GroupLimits) -> DataFrame:
    """Assign each set an ``anchor`` (its smallest candidate, preferring shared ones) and a ``part``.

    Tokens are hashes, so similar sets usually have the same smallest tokens. An anchor that
    exceeds the group's set or token limit is split into parts.
    """
    member_columns = "id", "copies", "rank"
    candidate_anchors = sets.select(
        *member_columns, "size", F.explode("anchors").alias("anchor")
    )
    # XOR with the rank counts anchors separately per rank while barely changing their sort order.
    counted_df = _with_anchor_counts(
        candidate_anchors.withColumn("anchor", F.expr("anchor ^ rank")), limits
    )
    best_anchor = F.min(F.struct(F.col("offers") == 1, "anchor", "parts")).alias("best")
    part = F.pmod(F.xxhash64("id"), F.col("best.parts")).alias("part")
    return (
        counted_df.groupBy(*member_columns)
        .agg(best_anchor)
        .select(*member_columns, "best.anchor", part)
    )


def _build_groups(members: DataFrame) -> DataFrame:
    """Build one token-group matrix row per group, keyed by its minimum member id."""
    schema = ddl_to_arrow_schema(_GROUP_SCHEMA)

    def build_group_row(table: pa.Table) -> pa.Table:
        group = TokenGroup.of(table)
        sizes = group.sizes()
        metadata = (
            group.members.ids.min(),
            table["rank"][0].as_py(),
            sizes.min(),
            sizes.max(),
        )
        list_columns = (
            matrix_to_list_array(values[None])
            for values in (*group.members, group.tokens)
        )
        bits = np.packbits(group.holds).tobytes()
        return pa.table(
            [*([value] for value in metadata), *list_columns, [bits]], schema=schema
        )

    return materialize(
        members.groupBy("rank", "anchor", "part").applyInArrow(
            build_group_row, _GROUP_SCHEMA
        )
    )[0]


def _build_inverted_index(groups: DataFrame) -> DataFrame:
    """Index tokens found in multiple groups, with their group count (``height``) and ``top_rank``."""
    postings = groups.selectExpr(
        "group", "rank", "smallest", "largest", "explode(tokens) AS token"
    )
    aggregations = {"height": F.count("*"), "top_rank": F.max("rank")}
    counted_df = with_group_summary(postings, "token", "group", **aggregations)
    return materialize(counted_df.where("height > 1"))[0]


def _choose_probes(
    threshold: Fraction, payloads: pa.Array, ranks: pa.Array, shared: pa.Array
) -> Iterator[Columns]:
    """Yield the rarest tokens of each group's members, with the filters a candidate must pass."""
    for payload, rank, postings in zip(payloads, ranks.to_pylist(), shared):
        group = TokenGroup.read(payload)
        shared_tokens, shared_frequencies = (
            field.to_numpy() for field in postings.values.flatten()
        )
        frequencies = np.ones(len(group.tokens), np.int64)
        frequencies[np.searchsorted(group.tokens, shared_tokens)] = shared_frequencies
        rarest_first = np.argsort(frequencies, kind="stable")
        sizes = group.sizes()
        min_overlaps = _min_overlap(sizes, threshold)
        min_hits = np.minimum(min_overlaps, _REQUIRED_HITS)
        query_indices = np.flatnonzero(
            group.holds[:, frequencies > 1].sum(axis=1) >= min_overlaps
        )
        if not len(query_indices):
            continue
        probe_mask = np.zeros(len(frequencies), bool)
        for member, prefix_length in zip(
            query_indices, (sizes - min_overlaps + min_hits)[query_indices]
        ):
            probe_mask[
                rarest_first[group.holds[member, rarest_first]][:prefix_length]
            ] = True
        probe_mask &= frequencies > 1
        max_size = math.floor(int(sizes[query_indices].max()) / threshold)
        criteria = (
            group.members.ids.min(),
            rank,
            min_hits[query_indices].min(),
            min_overlaps[query_indices].min(),
            max_size,
        )
        yield *(np.full(probe_mask.sum(), x) for x in criteria), group.tokens[
            probe_mask
        ], frequencies[probe_mask]


def _select_payload(groups: DataFrame, key: str, name: str) -> DataFrame:
    return groups.select(
        F.col("group").alias(key), F.struct(*_PAYLOAD_COLUMNS).alias(name)
    )


def _parts(height: Column) -> Column:
    return F.ceil(height / _CELLS_PER_PART)


def _qualifying_pairs(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each query group (``asker``) with later groups, by rank then id, that pass its probes."""
    postings = _build_inverted_index(groups)
    shared_tokens = (
        postings.where("rank = 0 OR rank < top_rank")
        .groupBy("group", "rank")
        .agg(F.collect_list(F.struct("token", "height")).alias("shared"))
    )
    probes = map_chunks(
        _select_payload(groups, "group", "content")
        .join(shared_tokens, "group")
        .drop("group"),
        partial(_choose_probes, threshold),
        "asker long, asker_rank long, required long, min_size long, max_size long, "
        "token long, height long",
    )
    # Salt long posting lists to limit skew, and replicate each probe to every part.
    num_parts = _parts(F.col("height"))
    probes = probes.withColumn(
        "part", F.explode(F.sequence(F.lit(0), num_parts - 1))
    ).drop("height")
    return (
        postings.withColumn("part", F.pmod(F.xxhash64("group"), num_parts))
        .join(probes, ["token", "part"])
        .where("asker_rank < rank OR (asker_rank = 0 AND asker < group)")
        .where("largest >= min_size AND smallest <= max_size")
        .groupBy("asker", "group", "required")
        .count()
        .where("count >= required")
        .select("asker", "group")
    )


def match_group(
    queries: TokenGroup, target: TokenGroup, threshold: Fraction
) -> np.ndarray:
    """Return the ``queries`` by ``target`` link matrix, skipping queries that cannot match."""
    found, target_indices = lookup_sorted(target.tokens, queries.tokens)
    query_matrix = queries.holds[:, found]
    sizes = queries.sizes()
    candidates = np.flatnonzero(
        query_matrix.sum(axis=1) >= _min_overlap(sizes, threshold)
    )
    linked = np.zeros((len(sizes), len(target.holds)), bool)
    if len(candidates):
        overlaps = np.zeros((len(candidates), len(target.holds)), np.int64)
        for start in range(0, len(target_indices), _SLAB_TOKENS):
            chunk = slice(start, start + _SLAB_TOKENS)
            target_matrix = target.holds[:, target_indices[chunk]].astype(np.float32)
            overlaps += (
                query_matrix[candidates, chunk].astype(np.float32) @ target_matrix.T
            ).astype(np.int64)
        union_sizes = sizes[candidates, None] + target.sizes() - overlaps
        linked[candidates] = overlaps >= _min_overlap(union_sizes, threshold)
    return linked


def _verify_group_pairs(
    threshold: Fraction, query_payloads: pa.Array, target_payloads: pa.Array
) -> Iterator[Columns]:
    for query_payload, target_payload in zip(query_payloads, target_payloads):
        queries = TokenGroup.read(query_payload)
        target = TokenGroup.read(target_payload) if target_payload.is_valid else queries
        linked = match_group(queries, target, threshold)
        if target is queries:
            linked &= queries.members.ids[:, None] < queries.members.ids
        if linked.any():
            yield summarise_links(linked, queries.members, target.members)


def _deduplicate_sets(sets: DataFrame, classes: DataFrame) -> DataFrame:
    valid_df = sets.where("fingerprint IS NOT NULL").select("id", "size", "anchors")
    return valid_df.join(classes.select("id", "copies"), "id")


def _with_tokens(sets: DataFrame, assignments: DataFrame, count: int) -> DataFrame:
    valid_df = sets.where("fingerprint IS NOT NULL").select("id", "tokens")
    return valid_df.join(broadcast_if_small(assignments, count), "id")


def _find_large_clusters(
    sets: DataFrame, distinct_df: DataFrame, threshold: Fraction, limits: GroupLimits
) -> DataFrame:
    """Return the ``root`` and ``rank`` of each set in a verified cluster larger than one group.

    Each hot anchor hashes its sets into groups independently, and each group is self-joined. A set
    belongs to several groups, so their links transitively connect the whole cluster.
    """
    candidate_anchors = distinct_df.select(
        "id", "copies", "size", F.explode("anchors").alias("anchor")
    )
    hot_anchors = _with_anchor_counts(candidate_anchors, limits).where(
        F.col("offers") > _LARGE_CLUSTER_GROUPS * limits.sets
    )
    part = F.pmod(F.xxhash64("id", "anchor"), "parts").alias("part")
    assignments, count = materialize(hot_anchors.select("id", "copies", "anchor", part))
    if not count:
        return empty_frame(sets.sparkSession, _LARGE_CLUSTER_SCHEMA)
    schema = ddl_to_arrow_schema(LINK_SUMMARY_SCHEMA)

    def link_members(table: pa.Table) -> pa.Table:
        group = TokenGroup.of(table)
        linked = match_group(group, group, threshold)
        return pa.table(
            list(summarise_links(linked, group.members, group.members)), schema=schema
        )

    groups = _with_tokens(sets, assignments, count).groupBy("anchor", "part")
    component_roots = find_component_roots(
        groups.applyInArrow(link_members, LINK_SUMMARY_SCHEMA)
    )
    cluster_sizes = (
        component_roots.groupBy("root").count().where(F.col("count") >= limits.sets)
    )
    numbered_df = with_row_number(cluster_sizes, ["count", "root"])
    ranks, _ = materialize(numbered_df.selectExpr("root", "row_number + 1 AS rank"))
    non_root_members = spread_join(component_roots, ranks, "root", "id").where(
        "rank IS NOT NULL"
    )
    return materialize(
        non_root_members.unionByName(ranks.withColumn("id", F.col("root")))
    )[0]


def _join_groups(
    sets: DataFrame, ranked_df: DataFrame, threshold: Fraction, limits: GroupLimits
) -> DataFrame:
    groups = _build_groups(
        _with_tokens(sets, *materialize(_assign_groups(ranked_df, limits)))
    )
    cross_pairs = (
        _qualifying_pairs(groups, threshold)
        .join(_select_payload(groups, "asker", "queries"), "asker")
        .join(_select_payload(groups, "group", "target"), "group")
        .select("queries", "target")
    )
    self_pairs = _select_payload(
        groups.where("rank = 0 AND size(ids) > 1"), "group", "queries"
    ).drop("group")
    candidate_pairs = cross_pairs.unionByName(self_pairs, allowMissingColumns=True)
    return map_chunks(
        candidate_pairs, partial(_verify_group_pairs, threshold), LINK_SUMMARY_SCHEMA
    )


def join_sets(
    sets: DataFrame,
    classes: DataFrame,
    threshold: Fraction,
    limits: GroupLimits = GroupLimits(),
) -> DataFrame:
    """Return link summaries for all pairs of ``classes`` with Jaccard similarity >= ``threshold``.

    ``sets`` provides the ``size``, sorted 64-bit ``tokens`` and ``anchors`` for each class ``id``.
    """
    unranked_df = _deduplicate_sets(sets, classes).withColumn(
        "rank", F.lit(0).cast("long")
    )
    return _join_groups(sets, unranked_df, threshold, limits)


def connect_sets(
    sets: DataFrame,
    classes: DataFrame,
    threshold: Fraction,
    limits: GroupLimits = GroupLimits(),
) -> DataFrame:
    """Return link summaries with the same components as ``join_sets``, but without exact link counts.

    The cost of a large near-duplicate cluster is linear rather than quadratic in its size.
    """
    distinct_df = _deduplicate_sets(sets, classes)
    large_clusters = _find_large_clusters(sets, distinct_df, threshold, limits)
    ranked_df = distinct_df.join(large_clusters.drop("root"), "id", "left").fillna(
        {"rank": 0}
    )
    return _join_groups(sets, ranked_df, threshold, limits).union(
        large_clusters.selectExpr("id", "0", "root")
    )
