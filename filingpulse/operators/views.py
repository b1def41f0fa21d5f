"""Analytical views over Gold for the dashboard and SQL users."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class View:
    """A view definition that can be applied to a DataFrame or registered in a catalog."""

    name: str
    columns: tuple[str, ...]
    where: str = "true"
    group_by: tuple[str, ...] = ()

    def of(self, gold: DataFrame) -> DataFrame:
        """Apply the view definition to ``gold``."""
        filtered = gold.where(self.where)
        if self.group_by:
            return filtered.groupBy(*self.group_by).agg(*map(F.expr, self.columns))
        return filtered.selectExpr(*self.columns)

    def sql(self, gold_table: str) -> str:
        """Return the equivalent SQL query against ``gold_table``."""
        select_list = ", ".join((*self.group_by, *self.columns))
        group_by_clause = (
            f" GROUP BY {', '.join(self.group_by)}" if self.group_by else ""
        )
        return f"SELECT {select_list} FROM {gold_table} WHERE {self.where}{group_by_clause}"


_FILING_COLUMNS = (
    "filing_id",
    "company_name",
    "event_type",
    "filed_date",
    "trading_signal",
    "sentiment_confidence * 100 AS confidence_pct",
    "severity_score",
    "recommended_action",
    "filing_url",
)
_COUNT = "count(*) AS filing_count"
_MEAN_CONFIDENCE = "avg(sentiment_confidence) * 100 AS avg_confidence_pct"
_MEAN_SEVERITY = "avg(severity_score) AS avg_severity"

FILING_FEED = View("vw_filing_intelligence", _FILING_COLUMNS)
WATCHLIST = View(
    "vw_watchlist",
    _FILING_COLUMNS,
    where="trading_signal = 'BEARISH' AND is_high_severity",
)
WIDE_WATCHLIST = View(
    "vw_watchlist_any",
    _FILING_COLUMNS,
    where="trading_signal = 'BEARISH' OR is_high_severity",
)
SIGNAL_SUMMARY = View(
    "vw_signal_summary",
    (_COUNT, _MEAN_CONFIDENCE, _MEAN_SEVERITY),
    group_by=("trading_signal", "recommended_action"),
)
SECTOR_SIGNALS = View(
    "vw_sector_intelligence",
    (_COUNT, _MEAN_SEVERITY, _MEAN_CONFIDENCE),
    group_by=("sector_relevance", "trading_signal"),
)

DASHBOARD_VIEWS = (FILING_FEED, WATCHLIST, SIGNAL_SUMMARY, SECTOR_SIGNALS)
