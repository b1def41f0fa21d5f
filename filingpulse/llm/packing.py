"""Packing documents into training sequences with best-fit decreasing bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling"). Pieces are processed longest first, and each is assigned to the open sequence with the
least free space that fits it. A segment tree over free space finds it in logarithmic time.

Pieces are hash-partitioned into pools that are packed in parallel. All pools have the same length
distribution, so the overhead is about one partially filled sequence per pool.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingpulse.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from filingpulse.llm.batches import Columns, map_chunks, prepare_workers, to_valid_utf8
from filingpulse.llm.tokens import encoder_of
from filingpulse.schemas import LONG, schema_of

DOCUMENTS_PER_POOL = 20_000
_SEQUENCES_PER_POOL = 1 << 32


class BestFitPacker:
    """A best-fit packer for bins of fixed ``capacity``, with open bins indexed by free space."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._opened = 0
        self._bins: dict[int, list[int]] = defaultdict(list)
        # Leaf i is set if some bin has free space i. An internal node is set if either child is.
        self._leaves = 1 << capacity.bit_length()
        self._tree = bytearray(2 * self._leaves)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting bin, or a new one, and return the bin id and offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit {self._capacity}."
            )
        free_space = self._least_room(length)
        if free_space:
            bin_id = self._bins[free_space].pop()
            self._refresh(free_space)
        else:
            free_space, bin_id = self._capacity, self._opened
            self._opened += 1
        if free_space > length:
            self._bins[free_space - length].append(bin_id)
            self._refresh(free_space - length)
        return bin_id, self._capacity - free_space

    def _least_room(self, length: int) -> int:
        """Return the smallest free space that fits ``length``, or 0 if no open bin fits it."""
        tree, node = self._tree, self._leaves + length
        while not tree[node]:
            while node & 1:
                node >>= 1
            if not node:
                return 0
            node += 1
        while node < self._leaves:
            node = 2 * node if tree[2 * node] else 2 * node + 1
        return node - self._leaves

    def _refresh(self, free_space: int) -> None:
        tree = self._tree
        node = self._leaves + free_space
        is_set = bool(self._bins[free_space])
        while node and tree[node] != is_set:
            tree[node] = is_set
            is_set = is_set or tree[node ^ 1]
            node >>= 1


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Returns the integer id, zero-based ``piece`` index, ``start`` offset in the document, ``length``
    and ``token_ids`` encoded as little-endian uint32. Null or empty text produces one piece
    containing only the end token. Rows with null or duplicate ids are processed normally.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    tokenizer_definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_chunk(ids: pa.Array, texts: pa.Array) -> Iterator[Columns]:
        tokens, bounds = encoder_of(tokenizer_definition).encode(texts)
        tokens = np.insert(tokens, bounds[1:], end_id)
        sizes = np.diff(bounds) + 1
        n_pieces = -(-sizes // capacity)
        rows = np.repeat(np.arange(len(sizes)), n_pieces)
        piece_indices = concat_ranges(0, n_pieces)
        lengths = np.minimum(sizes[rows] - piece_indices * capacity, capacity)
        token_ids = to_binary_array(tokens, lengths_to_offsets(lengths))
        yield ids.take(rows), piece_indices.astype(
            np.int32
        ), piece_indices * capacity, lengths, token_ids

    pieces = map_chunks(
        docs.select(F.col(id_column).cast("long"), to_valid_utf8(text)),
        tokenize_chunk,
        "id long, piece int, start long, length long, token_ids binary",
        chunk_bytes=2 << 20,
    )
    return pieces.withColumnRenamed("id", id_column)


def choose_pool_count(docs: DataFrame) -> int:
    """Return a pool count that keeps the average pool size below ``DOCUMENTS_PER_POOL``."""
    return docs.count() // DOCUMENTS_PER_POOL + 1


def pack_pieces(pieces: DataFrame, capacity: int, pools: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, with no gaps between pieces.

    The job fails if any ``length`` is not between 1 and ``capacity``. Ties in length are broken by
    a hash of all columns, so results are deterministic. Spark sorts each pool, so Python keeps only
    the open sequences in memory.
    """
    prepare_workers(pieces.sparkSession)
    hashed = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece"), "length", F.xxhash64("*").alias("draw")
    )
    schema = schema_of(
        piece=hashed.schema["piece"].dataType, sequence_id=LONG, offset=LONG
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_pool, packer = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for pool, length in zip(
                batch["pool"].to_pylist(), batch["length"].to_pylist()
            ):
                if pool != current_pool:
                    current_pool = pool
                    packer = BestFitPacker(capacity)
                bin_id, offset = packer.place(length or 0)
                sequence_ids.append(pool * _SEQUENCES_PER_POOL + bin_id)
                offsets.append(offset)
            yield pa.record_batch(
                [batch["piece"], sequence_ids, offsets], names=schema.names
            )

    return (
        hashed.withColumn("pool", F.pmod("draw", F.lit(pools)).cast("int"))
        .repartitionById(pools, "pool")
        .sortWithinPartitions("pool", F.desc("length"), "draw")
        .mapInArrow(pack_partition, schema)
        .select("piece.*", "sequence_id", "offset")
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Split documents with ``tokenize_and_split`` and assign sequences with ``pack_pieces``.

    Null or empty text produces one token, and long text is split into as many pieces as needed.
    Duplicate rows are each packed, other columns are ignored, and empty input returns no rows.
    """
    pieces = tokenize_and_split(docs, tokenizer_path, capacity, end_id, text, id_column)
    return pack_pieces(pieces, capacity, choose_pool_count(docs))


def assemble_sequences(packed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return one row per sequence with ``token_ids`` and per-piece ``doc_ids`` and ``offsets``."""
    piece = F.struct("offset", F.col(id_column).alias("id"), "token_ids")
    sorted_pieces = F.sort_array(F.collect_list(piece))
    grouped = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return grouped.select(
        "sequence_id",
        F.aggregate(
            "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("token_ids"),
        F.col("pieces.id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
