"""Schemas for the input tables and the Bronze, Silver and Gold layers."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_FIELDS = (
    "filing_id",
    "company_name",
    "cik",
    "form_type",
    "filed_date",
    "filed_datetime",
    "accession_number",
    "filing_url",
    "item_code",
    "event_type",
    "ingested_at",
)
RAW_TYPES = dict.fromkeys(RAW_FIELDS, STRING)

PERIOD = ("filing_year", "filing_month")
ARRIVAL_ORDER = ("arrived_at", "record_id")

SCORES = schema_of(positive=DOUBLE, negative=DOUBLE, neutral=DOUBLE, mixed=DOUBLE)

RECORD_TYPES = {"record_id": LONG, "arrived_at": TIMESTAMP, **RAW_TYPES}
FILINGS = schema_of(**RECORD_TYPES)
BRONZE_FILES = schema_of(file_path=STRING, modified_at=TIMESTAMP, content=STRING)
FEED_POLLS = schema_of(
    poll_id=LONG,
    feed_id=LONG,
    polled_at=TIMESTAMP,
    http_status=IntegerType(),
    xml=STRING,
)
SEEN_FILINGS = schema_of(filing_id=STRING, marked_at=TIMESTAMP)
SENTIMENT_REPLIES = schema_of(
    filing_id=STRING,
    replied_at=TIMESTAMP,
    label=STRING,
    scores=SCORES,
    error_code=STRING,
)
SCORING_CALLS = schema_of(
    call_id=LONG,
    called_at=TIMESTAMP,
    filing_ids=ArrayType(STRING),
    results=ArrayType(schema_of(label=STRING, scores=SCORES)),
    error_code=STRING,
)
FILING_TEXTS = schema_of(
    text_id=LONG,
    filing_id=STRING,
    fetched_at=TIMESTAMP,
    body=STRING,
    analyst_label=STRING,
)
EVENT_TAXONOMY = schema_of(
    event_type=STRING,
    severity_score=LONG,
    rule_sentiment=STRING,
    sector=STRING,
    template=STRING,
)
ITEM_CODES = schema_of(item_code=STRING, event_type=STRING)
SENTIMENT_LEXICON = schema_of(word=STRING, polarity=STRING)

BRONZE = schema_of(record_id=LONG, ingest_date=DATE, **RAW_TYPES)
SILVER_TYPES = {
    **RAW_TYPES,
    "severity_score": LONG,
    "preliminary_sentiment": STRING,
    "sector_relevance": STRING,
    "is_high_severity": BOOLEAN,
    "is_market_moving": BOOLEAN,
    "etl_version": STRING,
    "filing_year": LONG,
    "filing_month": LONG,
}
SILVER = schema_of(**SILVER_TYPES)
SILVER_BY_LOAD = schema_of(load_id=STRING, **SILVER_TYPES)
GOLD_TYPES = {
    "filing_id": STRING,
    "company_name": STRING,
    "cik": STRING,
    "event_type": STRING,
    "filed_date": STRING,
    "item_code": STRING,
    "filing_url": STRING,
    "severity_score": LONG,
    "rule_based_sentiment": STRING,
    "sentiment_label": STRING,
    "sentiment_confidence": DOUBLE,
    "trading_signal": STRING,
    "recommended_action": STRING,
    "sector_relevance": STRING,
    "is_high_severity": BOOLEAN,
    "is_market_moving": BOOLEAN,
    "filing_year": LONG,
    "filing_month": LONG,
}
GOLD = schema_of(**GOLD_TYPES)
