"""Tests that operators which split skewed keys match a naive reference implementation."""

import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from filingpulse.operators import cofilers, companies, groups
from filingpulse.operators.horizon import deduplicate_within_horizon
from filingpulse.operators.sequences import (
    forward_fill,
    with_previous_row,
    with_range_buckets,
    with_row_number,
    with_preceding_sum,
)
from tests.support import TAXONOMY, make_df, record, values


@pytest.mark.parametrize("block_size", [1, 2, 7, 1000])
def test_previous_row_matches_lag_across_blocks(spark, block_size):
    df = spark.range(60).selectExpr("id", "if(id % 7 = 0, 'rare', 'hot') AS key")
    actual_df = with_previous_row(
        df, "key", ["id"], F.expr(f"id DIV {block_size}"), ["id"]
    )
    expected_df = df.selectExpr(
        "id", "lag(id) OVER (PARTITION BY key ORDER BY id) AS earlier"
    )
    assert values(actual_df, "id", "previous.id") == values(expected_df)


def test_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(-500, 500).selectExpr("id * id * id AS cube").repartition(5)
    numbered_df = with_row_number(df, ["cube"])
    assert numbered_df.rdd.getNumPartitions() > 1
    assert values(numbered_df) == [((n - 500) ** 3, n) for n in range(1000)]


def test_group_summary_adds_per_key_aggregates_to_every_row(spark):
    df = spark.range(5000).selectExpr("id", "least(id, 2) AS key")
    actual_df = groups.with_group_summary(
        df, "key", "id", size=F.count("*"), top=F.max("id")
    )
    counts_df = actual_df.groupBy("key", "size", "top").count()
    assert values(counts_df) == [(0, 1, 0, 1), (1, 1, 1, 1), (2, 4998, 4999, 4998)]


def test_prefilter_applies_only_within_broadcast_limit(spark):
    table_df = spark.range(10)
    batch_df = spark.range(3)
    assert groups.prefilter_by_keys(table_df, batch_df, "id", 3).count() == 3
    assert (
        groups.prefilter_by_keys(
            table_df, batch_df, "id", groups.MAX_BROADCAST_KEYS + 1
        )
        is table_df
    )


@pytest.mark.parametrize("records_per_slice", [1, 6, 1000])
def test_horizon_deduplication_is_exact_for_any_slice_size(spark, records_per_slice):
    rng = random.Random(5)
    horizon = timedelta(hours=30)
    rows = [
        record(n, rng.choice("hhhhhhhhhhab"), hours=rng.randrange(200))
        for n in range(300)
    ]
    rows += rows[:1] * 20
    expected, last_emitted = [], {}
    for row in sorted(rows, key=lambda row: (row["arrived_at"], row["record_id"])):
        last_emitted_at = last_emitted.get(row["filing_id"])
        if last_emitted_at is None or row["arrived_at"] - last_emitted_at > horizon:
            last_emitted[row["filing_id"]] = row["arrived_at"]
            expected.append(row["record_id"])

    deduplicated_df = deduplicate_within_horizon(
        make_df(spark, "filings", rows), horizon, records_per_slice
    )
    assert values(deduplicated_df, "record_id") == sorted(expected)


@pytest.fixture
def finely_split(spark):
    """Return a session with AQE coalescing disabled, so small shuffle partitions are kept."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize("spacing", [1, 1 << 20])
def test_hot_key_block_count_and_size_are_bounded_for_any_id_spacing(
    finely_split, spacing
):
    rows = [record(n * spacing, str(n), hours=0) for n in range(2000)]
    filings_df = companies.deduplicate_company_filings(
        make_df(finely_split, "filings", rows)
    )
    block_sizes = values(
        companies.with_history_blocks(filings_df).groupBy("block").count(), "count"
    )
    assert len(block_sizes) == 8 and max(block_sizes) < 500


def test_preceding_sum_and_forward_fill_span_range_buckets(finely_split):
    df = finely_split.range(300).selectExpr(
        "id", "least(id, 1) AS key", "nullif(id, id | 128) x"
    )
    totals_df = with_preceding_sum(df, "key", ["id"], "id")
    assert values(totals_df, "id", "total_before") == [
        (n, sum(range(n))) for n in range(300)
    ]
    filled_df = forward_fill(
        with_range_buckets(df, ["key", "id"]), "key", ["id"], ["x"]
    )
    assert values(filled_df, "id", "x") == [
        (n, 127 if 128 <= n < 256 else n) for n in range(300)
    ]


def test_spread_join_matches_left_join(spark):
    df = spark.range(3000).selectExpr("id", "nullif(least(id, 3), 0) AS key")
    lookup_df = spark.range(2, 9).selectExpr("id AS key", "-id AS found")
    expected_df = df.join(lookup_df, "key", "left")
    assert values(groups.spread_join(df, lookup_df, "key", "id")) == values(expected_df)


def test_name_history_merges_runs_across_same_day_blocks(finely_split):
    rng = random.Random(2)
    names = rng.choices("AAAB", k=200)
    rows = [
        record(n << 17, str(n), hours=0, company_name=name)
        for n, name in enumerate(names)
    ]
    history_df = companies.name_history(make_df(finely_split, "filings", rows))
    runs = [(name, len(list(run))) for name, run in groupby(names)]
    actual = values(history_df, "name_version", "company_name", "filing_count")
    assert actual == [(version, *run) for version, run in enumerate(runs, start=1)]
    assert values(history_df.where("valid_to IS NULL"), "name_version") == [len(runs)]


def make_joint_filings(spark, filings, distressed=()):
    rows = [
        record(0, cik=f"{cik:010d}", accession_number=str(accession_number))
        | {"event_type": "BANKRUPTCY" if cik in distressed else "OTHER"}
        for accession_number, ciks in enumerate(filings)
        for cik in ciks
    ]
    return make_df(spark, "filings", rows)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_way(request, monkeypatch):
    """Run a test with the default broadcast limit, then with a zero limit for the shuffle path."""
    if request.param == "shuffled":
        monkeypatch.setattr(groups, "MAX_BROADCAST_KEYS", 0)


def test_cofiler_groups_handle_long_chains_and_large_joint_filings(spark, either_way):
    chain = random.Random(1).sample(range(400), 400)
    filings = [*zip(chain, chain[1:]), range(1000, 4000), (3999, 900), (5000,)]
    groups_df = cofilers.cofiler_groups(make_joint_filings(spark, filings))
    assert values(groups_df.groupBy("group_cik", "group_size").count()) == [
        ("0000000000", 400, 400),
        ("0000000900", 3001, 3001),
        ("0000005000", 1, 1),
    ]


def test_exposure_uses_nearest_source_and_breaks_ties_by_lowest_cik(spark):
    filings = [
        (9, 20, 21),
        (21, 22),
        (22, 23),
        (23, 1),
        (20, 24),
        (24, 25),
        (30, 31),
        (40,),
    ]
    records_df = make_joint_filings(spark, filings, distressed={1, 9, 40})
    actual = values(cofilers.distress_exposure(records_df, TAXONOMY))
    assert [(int(cik), hops, int(source_cik)) for cik, hops, source_cik in actual] == [
        (1, 0, 1),
        (9, 0, 9),
        (20, 1, 9),
        (21, 1, 9),
        (22, 2, 1),
        (23, 1, 1),
        (24, 2, 9),
        (25, 3, 9),
        (40, 0, 40),
    ]


def test_exposure_propagates_to_all_cofilers_of_large_joint_filing(spark):
    records_df = make_joint_filings(
        spark, [(1, 2), range(2, 3502), (3501, 9000)], distressed={1}
    )
    exposure_df = cofilers.distress_exposure(records_df, TAXONOMY)
    assert values(exposure_df.groupBy("hops").count()) == [
        (0, 1),
        (1, 1),
        (2, 3499),
        (3, 1),
    ]
