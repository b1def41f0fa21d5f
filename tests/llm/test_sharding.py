"""Tests for Karmarkar-Karp differencing (vs. textbook and greedy methods) and shard invariants."""

import heapq
import random
import zlib
from collections import defaultdict

import pytest

from filingpulse.llm import queries, sharding
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
)
from tests.support import read_rows, values


def spread(sizes, shards, num_shards):
    loads = [
        sum(s for s, shard in zip(sizes, shards) if shard == n)
        for n in range(num_shards)
    ]
    return max(loads) - min(loads)


def assert_valid_sharding(rows, num_shards, group_key):
    slots_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_group[group_key(row)].add(row.shard)
    assert set(slots_by_shard) <= set(range(num_shards)) and all(
        len(shards) == 1 for shards in shards_by_group.values()
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_two_shard_spread_matches_textbook_differencing():
    rng = random.Random(8)
    for _ in range(100):
        sizes = [rng.randrange(1, 10**6) for _ in range(rng.randrange(1, 30))]
        remaining = sorted(sizes)
        while len(remaining) > 1:
            remaining = sorted([*remaining[:-2], remaining[-1] - remaining[-2]])
        assert (
            spread(sizes, sharding.partition_by_differencing(sizes, [0, 0]), 2)
            == remaining[0]
        )


def test_differencing_balances_better_than_greedy_assignment():
    rng = random.Random(9)
    greedy_spread = 0
    differencing_spread = 0
    for _ in range(20):
        sizes = [rng.randrange(10**9) for _ in range(400)]
        loads = [0] * 5
        for size in sorted(sizes, reverse=True):
            heapq.heapreplace(loads, loads[0] + size)
        greedy_spread += max(loads) - min(loads)
        differencing_spread += spread(
            sizes, sharding.partition_by_differencing(sizes, [0] * 5), 5
        )
    assert 50 * differencing_spread < greedy_spread


@pytest.mark.parametrize("pool_groups", [300, 50_000])
def test_shards_stay_balanced_with_skewed_group(spark, pool_groups):
    df = spark.range(6000).selectExpr(
        "id AS doc_id",
        "if(id % 3 = 0, 0, id) AS text",
        "if(id % 3 = 0, 150, id % 997) AS size",
    )
    actual = sharding.assign_shards(df, 4, pool_groups=pool_groups).collect()
    assert_valid_sharding(actual, 4, lambda row: row.text)
    sizes = [row.size for row in actual]
    assert len(actual) == 6000
    assert spread(sizes, [row.shard for row in actual], 4) < sum(sizes) / 20_000


def test_slot_numbering_adds_no_shuffle_after_join(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(9).selectExpr("id AS doc_id", "id % 2 AS text", "id AS size")
    sharding.assign_shards(df, 2).explain()
    plan_above_join, _, _ = capsys.readouterr().out.partition("Join")
    assert "Window" in plan_above_join and "Exchange" not in plan_above_join


def test_edge_case_rows_round_trip_through_shard_files(spark, tmp_path):
    docs = documents(spark, [*make_edge_case_rows(), (5, None)]).withColumn(
        "size", sharding.text_bytes()
    )
    sharded_df = sharding.assign_shards(docs, 16)
    sharding.write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=1)

    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert values(stored_df, "doc_id", "text") == values(docs, "doc_id", "text")
    assert_valid_sharding(stored_df.collect(), 16, lambda row: row.text)
    assert_extra_columns_preserved(stored_df.collect())


def test_shards_are_balanced_on_sample(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(sample_dir, "documents")
    }
    actual = queries.balanced_shards(spark, sample_dir).collect()
    expected = [
        (n, len(text) + 1, zlib.crc32(text), "bytes") for n, text in texts.items()
    ]
    assert sorted(row[:4] for row in actual) == sorted(expected)
    assert_valid_sharding(actual, 8, lambda row: texts[row.doc_id])
    assert spread([row.size for row in actual], [row.shard for row in actual], 8) < 50
