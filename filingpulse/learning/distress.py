"""Predict each company's probability of a critical filing, such as a bankruptcy, in the next period.

Time is bucketed into periods of one forecast horizon, indexed from the cutoff: period 0 is the
forecast period and -1 is the last observed one. Training examples are built as of the start of
several earlier periods, whose outcomes were all known by the cutoff.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingpulse.functions import dates
from filingpulse.functions.text import all_non_empty
from filingpulse.plans.report import JobReport, report
from filingpulse.schemas import BOOLEAN, DOUBLE, STRING, schema_of
from filingpulse.session import cached
from filingpulse.sources.lake import Lake
from filingpulse.sources.lookups import Taxonomy

FORECAST_HORIZON = timedelta(days=90)
DEFAULT_TRAINING_PERIODS = 4

_COUNT_COLUMNS = ("filings", "bearish", "critical")
_FEATURE_COLUMNS = [
    f"{scope}_{metric}" for scope in ("usual", "recent") for metric in _COUNT_COLUMNS
]
_RISK_SCHEMA = schema_of(cik=STRING, risk=DOUBLE, became_critical=BOOLEAN)


def model_path(lake: Lake) -> str:
    """Return the path of the saved model."""
    return lake.path("models/distress_risk")


def build_company_features(
    records_df: DataFrame,
    taxonomy: Taxonomy,
    cutoff: date,
    horizon: timedelta = FORECAST_HORIZON,
    training_periods: int = DEFAULT_TRAINING_PERIODS,
) -> DataFrame:
    """Build features and the ``became_critical`` label for each company and ``target`` period.

    Features use only data from before the target period. They are per-period rates, so histories
    of different lengths are comparable.
    """
    period_counts_df = (
        records_df.where(all_non_empty("cik"))
        .select(
            "cik",
            dates.time_bucket("arrived_at", horizon, epoch=cutoff).alias("period"),
            "filing_id",
            taxonomy.rates_event_as("BEARISH").alias("is_bearish"),
            taxonomy.rates_event_as("CRITICAL").alias("is_critical"),
        )
        .distinct()
        .groupBy("cik", "period")
        .agg(
            F.count("*").alias("filings"),
            F.count_if("is_bearish").alias("bearish"),
            F.count_if("is_critical").alias("critical"),
        )
    )

    lag = F.col("target") - F.col("period")
    features = {}
    for metric in _COUNT_COLUMNS:
        features[f"usual_{metric}"] = F.try_divide(
            F.sum(F.when(lag > 0, F.col(metric))), F.max(lag)
        )
        features[f"recent_{metric}"] = F.sum(
            F.when(lag == 1, F.col(metric)).otherwise(0)
        )
    return (
        period_counts_df.withColumn(
            "target", F.explode(F.sequence(F.lit(-training_periods), F.lit(0)))
        )
        .groupBy("cik", "target")
        .agg(
            F.some(lag > 0).alias("has_history"),
            F.some((lag == 0) & (F.col("critical") > 0)).alias("became_critical"),
            *(F.log1p(value).alias(name) for name, value in features.items()),
        )
        .where("has_history")
    )


def _train(lake: Lake, train_df: DataFrame) -> None:
    stages = [
        VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features"),
        LogisticRegression(family="binomial", regParam=0.01, maxIter=25, tol=1e-4),
    ]
    labelled_df = train_df.withColumn("label", F.col("became_critical").cast("double"))
    Pipeline(stages=stages).fit(labelled_df).write().overwrite().save(model_path(lake))


def with_risk(lake: Lake, features_df: DataFrame) -> DataFrame:
    """Add ``risk`` to the output of ``build_company_features`` using the saved model."""
    scored_df = PipelineModel.load(model_path(lake)).transform(features_df)
    return scored_df.select(
        *features_df.columns, vector_to_array(F.col("probability"))[1].alias("risk")
    )


def train_distress_model(
    lake: Lake,
    records_df: DataFrame,
    taxonomy: Taxonomy,
    cutoff: date,
    horizon: timedelta = FORECAST_HORIZON,
    training_periods: int = DEFAULT_TRAINING_PERIODS,
) -> tuple[DataFrame, JobReport]:
    """Train and save the model, then write a risk score for each company seen before ``cutoff``.

    The training set is bounded: one example per company for each of the last ``training_periods``
    periods. Each example's features cover the company's full history before that period.

    The report's ``ranking_auc`` is the probability that a company that became critical scored
    higher than one that did not. If there is no training data, every risk score is 0.
    """
    table = lake.table("predictions/distress_risk", _RISK_SCHEMA)
    features_df = build_company_features(
        records_df, taxonomy, cutoff, horizon, training_periods
    )
    with cached(features_df):
        train_df = features_df.where("target < 0")
        current_df = features_df.where("target = 0")
        example_count = train_df.count()
        if example_count:
            _train(lake, train_df)
            risk_df = with_risk(lake, current_df)
        else:
            risk_df = current_df.withColumn("risk", F.lit(0.0))
        write_metrics = table.replace_counted(
            risk_df, became_critical=F.count_if("became_critical")
        )

    auc = None
    if 0 < write_metrics["became_critical"] < write_metrics["rows"]:
        eval_df = table.read().withColumn(
            "label", F.col("became_critical").cast("double")
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(eval_df)
    metrics = {"examples": example_count, **write_metrics, "ranking_auc": auc}
    return table.read(), report("distress_risk", metrics)
