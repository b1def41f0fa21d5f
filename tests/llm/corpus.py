"""Test corpora and brute-force reference helpers. All texts and vectors are synthetic."""

import random
import re
import string
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

TABLES = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float64()),
        "label": pa.int32(),
    },
}

SYLLABLES = {
    "aa": "ka ki ko ta ti to na ni",
    "bb": "brü sch end ung lich ver",
    "cc": "ой да ни ко",
}

# Column names that the operators use internally, included to test for collisions.
CONFLICTING_COLUMNS = (
    "computed id key draw pool part place quota row salt group count range rows chunk fingerprint"
).split()


def generate_text(rng, num_words, language="aa"):
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 !!",
    "É é \x00 İ 📈 z",
    "<|endoftext|> it's",
    "w" * 70_000,
    generate_text(random.Random(0), 250_000),
]


def arrow(table_name, rows):
    """Build the Arrow table ``table_name`` from tuples, padding missing columns with nulls."""
    columns = TABLES[table_name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def table(spark, table_name, rows, partitions=3):
    """Create a DataFrame from rows, adding ``CONFLICTING_COLUMNS`` and a dotted column name."""
    df = spark.createDataFrame(arrow(table_name, rows)).repartition(partitions)
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def documents(spark, rows, partitions=3):
    return table(spark, "documents", rows, partitions)


def make_edge_case_rows(first_id=1000):
    """Return rows for ``EDGE_CASE_TEXTS``, plus a duplicate row and a row with a null id."""
    return [
        *enumerate(EDGE_CASE_TEXTS, start=first_id),
        (first_id + 3, "x"),
        (None, "no id"),
    ]


def assert_extra_columns_preserved(rows):
    assert all(
        row[name] == "mine" for row in rows for name in [*CONFLICTING_COLUMNS, "a.b"]
    )


def write_corpus(corpus_dir, **tables):
    for name in TABLES:
        pq.write_table(
            arrow(name, tables.get(name, [])), Path(corpus_dir) / f"{name}.parquet"
        )
    return str(corpus_dir)


def run_corpus_sql(corpus_dir, sql, **extra_tables):
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in TABLES:
            connection.sql(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
        for name, rows in extra_tables.items():
            connection.register(name, pa.Table.from_pylist(rows))
        return connection.sql(sql).fetchall()


def words_of(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def compute_degrees_and_components(ids, adjacency):
    """Map each id to its degree and its component's minimum id, from a boolean adjacency matrix."""
    adjacency = adjacency & ~np.eye(len(ids), dtype=bool)
    labels = np.array(ids)
    for _ in ids:
        next_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (next_labels == labels).all():
            break
        labels = next_labels
    return dict(zip(ids, zip(adjacency.sum(axis=1).tolist(), labels.tolist())))


def cosines(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T
