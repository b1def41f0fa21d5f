"""Small lookup tables: event taxonomy, item codes and sentiment lexicon.

Each table is validated once, on load. Keys must be unique, since a duplicate would fan out filings
in a join, and the table must be within fixed size limits before it is broadcast.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from typing import ClassVar, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filingpulse import schemas
from filingpulse.functions.scorers import Scorer, make_lexicon_scorer
from filingpulse.sources import defaults

MAX_LOOKUP_ROWS = 100_000
MAX_LOOKUP_CHARS = 8_000_000


class Lookup:
    """A validated lookup table keyed by its first column. ``rows`` are tuples in schema order."""

    schema: ClassVar[StructType]

    def __init__(self, rows: Iterable[Sequence]) -> None:
        self.rows = [dict(zip(self.schema.names, row, strict=True)) for row in rows]
        name = type(self).__name__
        key = self.schema.names[0]
        values = [value for row in self.rows for value in row.values()]
        if (
            len(self.rows) > MAX_LOOKUP_ROWS
            or sum(len(str(v)) for v in values) > MAX_LOOKUP_CHARS
        ):
            raise ValueError(
                f"{name} is too large: the limits are {MAX_LOOKUP_ROWS} rows "
                f"and {MAX_LOOKUP_CHARS} characters."
            )
        if None in values:
            raise ValueError(f"{name} holds nulls.")
        key_counts = Counter(row[key] for row in self.rows)
        duplicate_keys = sorted(
            value for value, count in key_counts.items() if count > 1
        )
        if duplicate_keys:
            raise ValueError(
                f"{name} has repeated values of {key}: {duplicate_keys[:10]}"
            )

    @classmethod
    def load(cls, df: DataFrame) -> Self:
        """Load and validate a DataFrame, collecting at most ``MAX_LOOKUP_ROWS + 1`` rows."""
        return cls(df.to(cls.schema).limit(MAX_LOOKUP_ROWS + 1).collect())

    def broadcast(self, spark: SparkSession) -> DataFrame:
        """Return the validated rows as a DataFrame with a broadcast join hint."""
        arrow_table = pa.Table.from_pylist(self.rows, to_arrow_schema(self.schema))
        return F.broadcast(spark.createDataFrame(arrow_table, self.schema))


class Taxonomy(Lookup):
    """Severity, rule sentiment, sector and classifier template per event type."""

    schema = schemas.EVENT_TAXONOMY

    @classmethod
    def default(cls) -> Self:
        """Return the taxonomy of the 16 built-in event types."""
        return cls(
            (*row, defaults.EVENT_TEMPLATES[row[0]]) for row in defaults.EVENT_PROFILES
        )

    @property
    def event_types(self) -> list[str]:
        """All event types in the taxonomy, sorted."""
        return sorted(row["event_type"] for row in self.rows)

    def rates_event_as(self, rule_sentiment: str) -> Column:
        """Return a predicate matching the event types with the given rule sentiment.

        ``event_type`` must match exactly. CRITICAL indicates distress.
        """
        matches = [
            row["event_type"]
            for row in self.rows
            if row["rule_sentiment"] == rule_sentiment
        ]
        return F.col("event_type").isin(matches)

    @property
    def fallback_template(self) -> str:
        """The OTHER template, used for unknown event types; empty if OTHER is not defined."""
        return next(
            (row["template"] for row in self.rows if row["event_type"] == "OTHER"), ""
        )


class ItemCodes(Lookup):
    """Mapping from form item code to event type."""

    schema = schemas.ITEM_CODES

    @classmethod
    def default(cls) -> Self:
        """Return the 14 built-in item codes."""
        return cls(defaults.ITEM_EVENT_TYPES.items())

    @property
    def event_types(self) -> list[str]:
        """The distinct event types that item codes map to, sorted."""
        return sorted({row["event_type"] for row in self.rows})


class Lexicon(Lookup):
    """Lower-case words with a POSITIVE or NEGATIVE polarity."""

    schema = schemas.SENTIMENT_LEXICON

    @classmethod
    def default(cls) -> Self:
        """Return the built-in starter lexicon."""
        return cls(
            [(word, "POSITIVE") for word in defaults.POSITIVE_WORDS]
            + [(word, "NEGATIVE") for word in defaults.NEGATIVE_WORDS]
        )

    def words(self, polarity: str) -> list[str]:
        """Return the words with the given polarity, sorted."""
        return sorted(row["word"] for row in self.rows if row["polarity"] == polarity)

    def scorer(self) -> Scorer:
        """Build a lexicon-based batch scorer to use in place of a hosted model."""
        return make_lexicon_scorer(self.words("POSITIVE"), self.words("NEGATIVE"))
