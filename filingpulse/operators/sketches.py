"""Monitoring metrics that avoid a full sort or exact distinct count of the underlying rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingpulse.functions.dates import parse_date_prefix, format_year_month
from filingpulse.functions.signals import LABELS
from filingpulse.functions.text import all_non_empty
from filingpulse.operators.silver import with_event_profile
from filingpulse.sources.lookups import Taxonomy

# Each sketch retains 2**14 hashes: exact up to that many companies, about 0.8% error above that.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def estimate_active_companies(records: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Count rows and estimate distinct companies per month and sector, with all subtotals.

    Sketches are built once and merged for the subtotals. A merged theta sketch depends only on the
    set of companies, so duplicates and row order do not affect the estimate.
    """
    dated = records.withColumn(
        "report_month", format_year_month(parse_date_prefix("filed_date"))
    )
    valid_records = dated.where(
        all_non_empty("cik") & F.col("report_month").isNotNull()
    )
    sketches = (
        with_event_profile(valid_records, taxonomy)
        .groupBy("report_month", "sector_relevance")
        .agg(
            F.count("*").alias("rows"),
            F.theta_sketch_agg("cik", _SKETCH_BITS).alias("sketch"),
        )
    )
    company_count = F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_BITS))
    return (
        sketches.cube("report_month", "sector_relevance")
        .agg(F.sum("rows").alias("row_count"), company_count.alias("company_count"))
        .fillna("ALL")
    )


def estimate_confidence_quantiles(replies: DataFrame) -> DataFrame:
    """Estimate quantiles of the classifier's predicted-label score, per month and label."""
    label = F.col("label")
    score = F.coalesce(
        *(F.when(label == name, F.col("scores")[name.lower()]) for name in LABELS)
    )
    quantiles = F.percentile_approx(
        score, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        replies.where(score.isNotNull())
        .groupBy(
            format_year_month(F.col("replied_at")).alias("report_month"),
            label.alias("sentiment_label"),
        )
        .agg(
            F.count("*").alias("reply_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def find_heavy_filers(records: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return companies that account for at least ``min_share`` of all records with a CIK.

    Counts are partially aggregated in each task, and there are far fewer companies than records.
    A single scan therefore gives exact counts, whereas a sketch would need a second scan to verify
    its candidates.
    """
    counts = (
        records.where(all_non_empty("cik"))
        .groupBy("cik")
        .agg(F.count("*").alias("records"))
    )
    total = counts.agg(F.sum("records")).scalar()
    with_total = counts.select(
        "cik", F.col("records").alias("estimated_count"), total.alias("total_count")
    )
    return with_total.where(
        F.col("estimated_count") / F.col("total_count") >= min_share
    )
