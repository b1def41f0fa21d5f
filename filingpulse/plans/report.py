"""Job run reports and row count reconciliation checks."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row

from filingpulse.session import run_concurrently

MAX_LISTED_ROWS = 20

_log = logging.getLogger("filingpulse")


class DataCheckError(RuntimeError):
    """Raised when a job detects missing or duplicated rows."""


def require_equal(**counts: int) -> None:
    """Raise ``DataCheckError`` unless all named counts are equal."""
    if len(set(counts.values())) > 1:
        raise DataCheckError(f"These counts should be equal: {counts}")


@dataclass(frozen=True)
class JobReport:
    """Metrics and short result previews for monitoring a job run."""

    job: str
    figures: Mapping[str, float | None]
    listings: Mapping[str, list[Row]] = field(default_factory=dict)

    def __str__(self) -> str:
        lines = [
            f"{self.job}: " + ", ".join(f"{k}={v}" for k, v in self.figures.items())
        ]
        for title, rows in self.listings.items():
            lines.append(
                f"  {title}: " + (" | ".join(rows[0].asDict()) if rows else "no rows")
            )
            lines += [
                "    " + " | ".join(f"{value!s:.60}" for value in row) for row in rows
            ]
        return "\n".join(lines)


def report(
    job_name: str, metrics: Mapping[str, float | None], **listings: DataFrame
) -> JobReport:
    """Collect up to ``MAX_LISTED_ROWS`` rows per listing, then log and return the report."""
    previews = [df.limit(MAX_LISTED_ROWS) for df in listings.values()]
    collected = []
    if previews:
        collected = run_concurrently(
            previews[0].sparkSession, *(df.collect for df in previews)
        )
    result = JobReport(job_name, dict(metrics), dict(zip(listings, collected)))
    _log.info("%s", result)
    return result
