"""Input tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from filingpulse import schemas
from filingpulse.sources.lookups import ItemCodes, Lexicon, Taxonomy
from filingpulse.sources.table import Table


class Inputs:
    """Input tables under ``folder``. Only the tables that a job reads need to exist."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        def make_table(name: str, schema: StructType) -> Table:
            return Table(spark, f"{str(folder).rstrip('/')}/{name}.parquet", schema)

        self.filings = make_table("filings", schemas.FILINGS)
        self.bronze_files = make_table("bronze_files", schemas.BRONZE_FILES)
        self.feed_polls = make_table("feed_polls", schemas.FEED_POLLS)
        self.seen_filings = make_table("seen_filings", schemas.SEEN_FILINGS)
        self.sentiment_replies = make_table(
            "sentiment_replies", schemas.SENTIMENT_REPLIES
        )
        self.scoring_calls = make_table("scoring_calls", schemas.SCORING_CALLS)
        self.filing_texts = make_table("filing_texts", schemas.FILING_TEXTS)
        self._taxonomy = make_table("event_taxonomy", schemas.EVENT_TAXONOMY)
        self._item_codes = make_table("item_codes", schemas.ITEM_CODES)
        self._lexicon = make_table("sentiment_lexicon", schemas.SENTIMENT_LEXICON)

    @cached_property
    def taxonomy(self) -> Taxonomy:
        """Load ``event_taxonomy``, falling back to the built-in taxonomy if it is missing."""
        table = self._taxonomy
        return Taxonomy.load(table.read()) if table.exists() else Taxonomy.default()

    @cached_property
    def item_codes(self) -> ItemCodes:
        """Load ``item_codes``, falling back to the built-in codes if it is missing."""
        table = self._item_codes
        return ItemCodes.load(table.read()) if table.exists() else ItemCodes.default()

    @cached_property
    def lexicon(self) -> Lexicon:
        """Load ``sentiment_lexicon``, falling back to the built-in lexicon if it is missing."""
        table = self._lexicon
        return Lexicon.load(table.read()) if table.exists() else Lexicon.default()
