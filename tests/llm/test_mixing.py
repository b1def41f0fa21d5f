"""Tests comparing mix targets, epochs and weighted sampling with a pure Python reference."""

import random
from fractions import Fraction
from itertools import groupby

import pytest

from filingpulse.llm import mixing, queries
from tests.llm.corpus import assert_extra_columns_preserved, documents
from tests.support import values


def plan_and_apply_mix(docs, config):
    return mixing.with_copies(docs, config, mixing.plan_mix(docs, config))


def group_by_source(rows):
    sorted_rows = sorted(rows, key=lambda row: (row.source is None, row.source))
    return {
        source: list(group)
        for source, group in groupby(sorted_rows, lambda row: row.source)
    }


def compute_capped_shares(total, weights, limits):
    """Allocate ``total`` by weight, redistributing the excess until no share exceeds its limit."""
    capped = set()
    while True:
        uncapped_weight = sum(
            weight for n, weight in enumerate(weights) if n not in capped
        )
        remaining = total - sum(limits[n] for n in capped)
        shares = [
            limits[n] if n in capped else remaining * w / uncapped_weight
            for n, w in enumerate(weights)
        ]
        if all(share <= limit for share, limit in zip(shares, limits)):
            return shares
        capped |= {n for n, share in enumerate(shares) if share > limits[n]}


def test_allocation_redistributes_excess_over_limits():
    rng = random.Random(7)
    for _ in range(300):
        weights = rng.choices([1, 2, 3], k=6)
        limits = rng.choices([0, 3, 30, 300], k=6)
        total = Fraction(rng.randrange(700))
        assert mixing.allocate_by_weight(
            total, weights, limits
        ) == compute_capped_shares(total, weights, limits)


def test_samples_documents_in_key_order_after_full_epochs(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = session.range(4000).selectExpr(
        "id AS doc_id",
        "get(array('é', 'Z', NULL, 'Z', 'hot'), least(int(id % 9), 4)) AS source",
        "id % 37 AS size",
        "if(id % 2 = 0, 0.9, 0.1) AS quality",
    )
    config = mixing.MixConfig(weights=(2, 1, 9), budget=1.25)
    sources = group_by_source(
        plan_and_apply_mix(docs, config)
        .withColumn("key", config.key_column())
        .collect()
    )

    sizes = [sum(row.size for row in rows) for rows in sources.values()]
    targets = compute_capped_shares(
        1.25 * sum(sizes), [2, 1, 9, 2], [3 * size for size in sizes]
    )
    assert list(sources) == ["Z", "hot", "é", None]
    for rows, size, target in zip(sources.values(), sizes, targets):
        epochs, remaining = divmod(target, size)
        for row in sorted(rows, key=lambda row: row.key):
            assert (row.source_size, row.target) == (size, pytest.approx(target))
            assert row.copies == epochs + (epochs < 3 and row.size / 2 <= remaining)
            remaining -= row.size
    high_quality_copies, low_quality_copies = (
        sum(r.copies for r in sources["hot"] if r.doc_id % 2 == parity)
        for parity in (0, 1)
    )
    assert high_quality_copies > 3 * low_quality_copies > 0


def test_mixes_edge_case_rows_and_excludes_sources_without_weight(spark):
    rows = [
        (doc_id, "", "", source) for doc_id, source in zip([1, 1, None, 2, 3], "aaabc")
    ]
    docs = documents(spark, rows).selectExpr(
        "*",
        "if(source = 'c', NULL, 5) AS size",
        "double(if(doc_id = 1, 'NaN', NULL)) AS quality",
    )
    mixed_df = mixing.mix_sources(docs, mixing.MixConfig({"a": 1, "c": 1}, budget=1.5))
    expected = [(1, 0), (1, 0), (1, 1), (1, 1), (None, 0), (None, 1)]
    assert values(mixed_df, "doc_id", "epoch") == expected
    assert_extra_columns_preserved(mixed_df.collect())


def test_rejects_too_many_sources_and_negative_weights(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    docs = spark.range(3).selectExpr(
        "id AS doc_id", "id AS source", "1 AS size", "1 AS quality"
    )
    with pytest.raises(ValueError, match="more than 2 sources"):
        mixing.plan_mix(docs, mixing.MixConfig([1]))
    with pytest.raises(ValueError, match="Invalid mix"):
        mixing.MixConfig([1, -1])


def test_sample_mix_is_deterministic_and_within_half_a_document_of_targets(
    spark, sample_dir
):
    first_run, second_run = (
        sorted(queries.source_mix(spark, sample_dir).collect()) for _ in range(2)
    )
    assert first_run == second_run
    for rows in group_by_source(first_run).values():
        deviation = abs(sum(row.taken for row in rows) - rows[0].target)
        assert deviation <= max(row.size for row in rows) / 2
        assert all(row.taken <= 3 * row.size for row in rows)
