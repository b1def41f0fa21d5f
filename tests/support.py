"""Helpers for building small synthetic tables and comparing results."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from filingpulse import schemas
from filingpulse.sources.lookups import ItemCodes, Lexicon, Taxonomy

START = datetime(2026, 3, 2, 12)

TABLES = {
    "filings": schemas.FILINGS,
    "bronze_files": schemas.BRONZE_FILES,
    "feed_polls": schemas.FEED_POLLS,
    "seen_filings": schemas.SEEN_FILINGS,
    "sentiment_replies": schemas.SENTIMENT_REPLIES,
    "scoring_calls": schemas.SCORING_CALLS,
    "filing_texts": schemas.FILING_TEXTS,
    "event_taxonomy": schemas.EVENT_TAXONOMY,
    "item_codes": schemas.ITEM_CODES,
    "sentiment_lexicon": schemas.SENTIMENT_LEXICON,
}
TAXONOMY = Taxonomy.default()
ITEM_CODES = ItemCodes.default()
LEXICON = Lexicon.default()

_SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def record(record_id, filing_id="f", hours=None, **fields):
    """Build a raw record arriving ``hours`` (default: ``record_id``) hours after ``START``."""
    arrived_at = START + timedelta(hours=record_id if hours is None else hours)
    defaults = {"cik": "0000000001", "company_name": "Acme", "filed_date": "2026-03-02"}
    return (
        dict(record_id=record_id, filing_id=filing_id, arrived_at=arrived_at)
        | defaults
        | fields
    )


def make_reply(filing_id, label, score=0.9, hours=0):
    """Build a classifier reply that assigns ``score`` to its predicted label."""
    scores = {label.lower(): score} if label else None
    replied_at = START + timedelta(hours=hours)
    return dict(filing_id=filing_id, replied_at=replied_at, label=label, scores=scores)


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))


def make_df(spark, name, rows):
    """Build a DataFrame from dicts with the schema of table ``name``; missing keys become null."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name])


def write_tables(folder, **tables):
    """Write all input tables; omitted ones use the built-in lookup rows or are left empty."""
    default_lookups = {
        "event_taxonomy": TAXONOMY.rows,
        "item_codes": ITEM_CODES.rows,
        "sentiment_lexicon": LEXICON.rows,
    }
    Path(folder).mkdir(exist_ok=True)
    for name in TABLES:
        rows = tables.get(name, default_lookups.get(name, []))
        pq.write_table(make_arrow_table(name, rows), Path(folder) / f"{name}.parquet")
    return str(folder)


def read_rows(folder, name):
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def values(df, *columns):
    """Collect ``columns`` (default: all) as sorted tuples, or as scalars if only one is given."""
    rows = sort_rows(df.select(*(columns or df.columns)).collect())
    return [row[0] for row in rows] if len(columns) == 1 else rows


def sort_rows(rows):
    def sort_key(value):
        return value is None, round(value, 6) if isinstance(value, float) else value

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def assert_same_rows(actual, expected, ordered=False):
    """Assert that two lists of rows match, tolerating float error from summation order."""

    def equal(a, b):
        both_floats = isinstance(a, float) and isinstance(b, float)
        return math.isclose(a, b, rel_tol=1e-11) if both_floats else a == b

    actual, expected = (
        list(rows) if ordered else sort_rows(rows) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(folder, sql):
    """Run ``sql`` in DuckDB and return its rows and (column name, Spark type name) pairs."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in TABLES:
            connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return result.fetchall(), list(zip(result.columns, types))


def run_concurrently(spark, tasks):
    """Run ``{key: task}`` concurrently, each on a new session; return completed futures by key."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            key: pool.submit(task, spark.newSession()) for key, task in tasks.items()
        }


class Stopped(Exception):
    """Raised to simulate the job's process being killed."""


@contextmanager
def stopped_at(target, name, predicate=lambda *args: True, after=False):
    """Inject and expect a crash before, or just ``after``, a matching call to ``target.name``."""
    original = getattr(target, name)

    def crash_on_match(*args, **kwargs):
        if not predicate(*args):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped("stopped by the test")

    with patch.object(target, name, crash_on_match), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
