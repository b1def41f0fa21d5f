"""Precomputed dashboard pages: feed, watchlist, signal summary and sectors."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingpulse.operators import reports, views
from filingpulse.plans.report import JobReport, report
from filingpulse.session import run_concurrently
from filingpulse.sources.lake import Lake
from filingpulse.sources.snapshots import Snapshots
from filingpulse.sources.table import Table

DASHBOARD_TABLES = (
    "headline_figures",
    "chart_counts",
    "feed_detail",
    "watchlist_detail",
    "signal_detail",
    "sector_detail",
)


def _snapshots(lake: Lake) -> Snapshots:
    return Snapshots(lake.spark, lake.path("dashboard"))


def read_dashboard(lake: Lake, name: str) -> DataFrame:
    """Read one of the ``DASHBOARD_TABLES`` from the latest published snapshot."""
    snapshot_dir = _snapshots(lake).folder()
    if snapshot_dir is None:
        raise FileNotFoundError(
            f"The dashboard under {lake.root} has never been refreshed."
        )
    return lake.spark.read.parquet(f"{snapshot_dir}/{name}")


def refresh_dashboard(lake: Lake) -> JobReport:
    """Write each page's detail table, chart counts and KPIs from the four views.

    Gold's files are listed once, so all pages are consistent even while a stream is appending.
    Charts and KPIs are derived from the stored detail tables, and all tables are published as a
    single snapshot.
    """
    gold = lake.gold.read()
    details = {
        "feed_detail": reports.filter_feed(views.FILING_FEED.of(gold), signals=()),
        "watchlist_detail": reports.watchlist_detail(views.WATCHLIST.of(gold)),
        "signal_detail": views.SIGNAL_SUMMARY.of(gold),
        "sector_detail": views.SECTOR_SIGNALS.of(gold),
    }
    with _snapshots(lake).publishing() as snapshot_dir:
        stored_details = _write_tables(lake, snapshot_dir, details)
        summaries = {
            "headline_figures": _build_headline_figures(*stored_details),
            "chart_counts": _build_chart_counts(*stored_details),
        }
        kpis, _ = _write_tables(lake, snapshot_dir, summaries)
    metrics = {f"{row.page}.{row.figure}": row.value for row in kpis.collect()}
    return report("refresh_dashboard", dict(sorted(metrics.items())))


def _write_tables(
    lake: Lake, snapshot_dir: str, dfs: dict[str, DataFrame]
) -> list[DataFrame]:
    def write_table(name: str) -> DataFrame:
        table = Table(lake.spark, f"{snapshot_dir}/{name}", dfs[name].schema)
        table.replace(dfs[name])
        return table.read()

    return run_concurrently(lake.spark, *(partial(write_table, name) for name in dfs))


def _build_headline_figures(
    feed: DataFrame, watchlist: DataFrame, signals: DataFrame, sectors: DataFrame
) -> DataFrame:
    total = F.coalesce(F.sum("filing_count"), F.lit(0)).alias("total_filings")
    kpis_by_page = {
        "feed": reports.feed_kpis(feed),
        "watchlist": reports.watchlist_kpis(watchlist),
        "signals": signals.agg(total),
        "sectors": sectors.agg(total),
    }
    unpivoted = (
        kpis.withColumn("page", F.lit(page))
        .unpivot("page", kpis.columns, "figure", "value")
        .withColumn("value", F.col("value").cast("double"))
        for page, kpis in kpis_by_page.items()
    )
    return reduce(DataFrame.union, unpivoted)


def _build_chart_counts(
    feed: DataFrame, watchlist: DataFrame, signals: DataFrame, sectors: DataFrame
) -> DataFrame:
    def to_panel(name: str, counts: DataFrame, *label_columns: str) -> DataFrame:
        label = F.concat_ws("/", *label_columns).alias("item")
        return counts.select(F.lit(name).alias("panel"), label, "filing_count")

    panels = (
        to_panel("feed_signals", reports.signal_distribution(feed), "trading_signal"),
        to_panel("feed_events", reports.top_event_types(feed), "event_type"),
        to_panel(
            "watchlist_severity",
            reports.severity_distribution(watchlist),
            "severity_score",
        ),
        to_panel(
            "watchlist_actions",
            reports.action_distribution(watchlist),
            "recommended_action",
        ),
        to_panel("signal_actions", signals, "trading_signal", "recommended_action"),
        to_panel("sectors", reports.sector_totals(sectors), "sector_relevance"),
        to_panel("sector_signals", sectors, "sector_relevance", "trading_signal"),
    )
    return reduce(DataFrame.union, panels)
