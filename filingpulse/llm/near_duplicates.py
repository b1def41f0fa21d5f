"""Near-duplicate detection using an exact Jaccard similarity join on word shingle sets.

Shingles are represented as 64-bit hashes. The join is implemented in ``token_groups``. Before the
join, identical sets are deduplicated and a prefilter prunes documents with too many exclusive
shingles to reach the similarity threshold. In most corpora, this prunes the vast majority.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingpulse.llm.arrays import segment_filter, to_list_array
from filingpulse.llm.batches import Columns, map_chunks, to_valid_utf8
from filingpulse.llm.links import group_by_fingerprint, with_components
from filingpulse.llm.texts import TextBuffer, build_shingle_sets
from filingpulse.llm.token_groups import (
    NUM_ANCHORS,
    GroupLimits,
    connect_sets,
    join_sets,
)
from filingpulse.operators.groups import broadcast_if_small, deduplicate_by_key
from filingpulse.sources.table import materialize

# Fraction of shingles checked for uniqueness, in addition to the (1 - threshold) a match may lack.
# A smaller margin prunes fewer documents but never causes false negatives.
_PREFILTER_MARGIN = 0.2
_SHINGLE_SET_SCHEMA = (
    "id long, size long, fingerprint binary, tokens binary, anchors array<long>"
)


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = TextBuffer(pc.ascii_lower(texts)).words()
    return build_shingle_sets(words.hashes(), words.bounds, width)


def _count_exclusive_shingles(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return ``own``, a lower bound on the number of shingles unique to each document ``id``."""
    cutoff = (1 - threshold + _PREFILTER_MARGIN) * (1 << 16)

    def sample_shingles(ids: pa.Array, texts: pa.Array) -> list[Columns]:
        hashes, bounds = _hash_shingles(texts, width)
        return [
            (
                ids,
                to_list_array(
                    *segment_filter(hashes >> 16, bounds, hashes & 0xFFFF < cutoff)
                ),
            )
        ]

    return (
        map_chunks(docs, sample_shingles, "id long, shingles array<long>")
        .select("id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("id").alias("id"), F.count("*").alias("holders"))
        .where("holders = 1")
        .groupBy("id")
        .agg(F.count("*").alias("own"))
    )


def _build_candidate_sets(
    width: int, threshold: Fraction, ids: pa.Array, texts: pa.Array, own: pa.Array
) -> list[Columns]:
    """Build the ``_SHINGLE_SET_SCHEMA`` columns. Pruned documents get only an id and size."""
    hashes, bounds = _hash_shingles(texts, width)
    sizes = np.diff(bounds)
    max_overlap = sizes - pc.fill_null(own, 0).to_numpy()
    is_candidate = (sizes > 0) & (
        max_overlap * threshold.denominator >= sizes * threshold.numerator
    )
    fingerprints, tokens, anchors = ([None] * len(sizes) for _ in range(3))
    for row in np.flatnonzero(is_candidate):
        shingles = hashes[bounds[row] : bounds[row + 1]]
        tokens[row], anchors[row] = shingles.tobytes(), shingles[:NUM_ANCHORS]
        fingerprints[row] = xxhash.xxh3_128_digest(tokens[row])
    return [(ids, sizes, fingerprints, tokens, anchors)]


def cluster_similar_documents(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    text: str = "text",
    id_column: str = "doc_id",
    group_size: int = 128,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents, linking pairs whose shingle Jaccard index is at least ``similarity``.

    Returns one row per integer id with ``n_shingles``, ``component_id`` (the minimum id in its
    connected component) and ``n_links`` (the number of other documents it matches). Text is ASCII
    lowercased. Setting ``count_links=False`` omits ``n_links`` and skips most comparisons within
    large near-duplicate clusters.

    A text with fewer than ``shingle_words`` words forms a single shingle. Texts that are null or
    have no words never match. Rows with null ids are dropped, and duplicate ids keep the text that
    sorts first. Texts are never truncated, other columns are ignored, and empty input returns no
    rows.
    """
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "The similarity must be above 0 and at most 1; a shingle needs a word."
        )
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    projected = docs.select(
        F.col(id_column).cast("long").alias("id"), to_valid_utf8(text).alias("text")
    )
    texts = deduplicate_by_key(projected.where("id IS NOT NULL"), "id")
    exclusive_counts = broadcast_if_small(
        *materialize(_count_exclusive_shingles(texts, shingle_words, threshold))
    )
    build_sets = partial(_build_candidate_sets, shingle_words, threshold)
    sets, _ = materialize(
        map_chunks(
            texts.join(exclusive_counts, "id", "left"), build_sets, _SHINGLE_SET_SCHEMA
        )
    )
    fingerprint_groups = group_by_fingerprint(sets)
    join_fn = join_sets if count_links else connect_sets
    summaries = join_fn(
        sets, fingerprint_groups, threshold, GroupLimits(sets=group_size)
    )
    clustered = with_components(
        sets.select("id", "size", "fingerprint"), fingerprint_groups, summaries
    )
    output_columns = ["component_id", "n_links"] if count_links else ["component_id"]
    return clustered.select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), *output_columns
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Keep the document with the minimum id in each cluster from ``cluster_similar_documents``.

    Duplicate ids keep the row that sorts first. Rows with a null id or no words are never dropped
    as near duplicates. All columns are preserved regardless of name. Empty input returns no rows.
    """
    docs = deduplicate_by_key(docs, id_column)
    clustered = cluster_similar_documents(
        docs, similarity, shingle_words, text, id_column, count_links=False
    )
    duplicate_ids = clustered.where(F.col(id_column) != F.col("component_id")).select(
        id_column
    )
    ids_to_drop = broadcast_if_small(*materialize(duplicate_ids))
    return docs.join(
        ids_to_drop, docs[id_column] == ids_to_drop[id_column], "left_anti"
    )
