"""Register the Gold table and its dashboard views in the Spark SQL catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingpulse.operators.views import DASHBOARD_VIEWS, View
from filingpulse.sources import files
from filingpulse.sources.lake import Lake

GOLD_TABLE = "gold_signals"

_PUBLISHED_PATH = "filingpulse.publishedGold"


def get_qualified_name(lake: Lake, name: str) -> str:
    """Qualify a table or view name with the lake's database, if one is configured."""
    return f"{lake.database}.{name}" if lake.database else name


def publish_views(lake: Lake) -> None:
    """Expose Gold as ``gold_signals`` and register the four dashboard views over it.

    If the lake has a database, they are created there and are visible to other sessions.
    Otherwise, they are registered as temporary views.
    """
    spark = lake.spark
    table_name = get_qualified_name(lake, GOLD_TABLE)
    if lake.database:
        _register_external_table(lake, table_name)
    else:
        lake.gold.read().createOrReplaceTempView(table_name)
        spark.conf.set(_PUBLISHED_PATH, lake.gold.path)
    view_type = "VIEW" if lake.database else "TEMPORARY VIEW"
    for view in DASHBOARD_VIEWS:
        spark.sql(
            f"CREATE OR REPLACE {view_type} {get_qualified_name(lake, view.name)} AS {view.sql(table_name)}"
        )


def _register_external_table(lake: Lake, table_name: str) -> None:
    spark, gold = lake.spark, lake.gold
    location = files.qualified_path(spark, gold.path)
    quoted_location = "'" + location.replace("\\", "\\\\").replace("'", "\\'") + "'"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {lake.database}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({gold.schema.toDDL()}) USING parquet "
        f"PARTITIONED BY ({', '.join(gold.partition_by)}) LOCATION {quoted_location} "
        f"TBLPROPERTIES ('{_PUBLISHED_PATH}' = {quoted_location})"
    )
    if (
        spark.sql(f"SHOW TBLPROPERTIES {table_name} ('{_PUBLISHED_PATH}')")
        .first()
        .value
        != location
    ):
        raise ValueError(
            f"{table_name} already exists and is not the table at {location}."
        )
    spark.sql(f"REPAIR TABLE {table_name} SYNC PARTITIONS")


def refresh_views(lake: Lake) -> None:
    """Republish this lake's Gold views, if any, so that they read the current data files."""
    if lake.database or lake.spark.conf.get(_PUBLISHED_PATH, None) == lake.gold.path:
        publish_views(lake)


def read_view(lake: Lake, view: View) -> DataFrame:
    """Read a published view from the catalog."""
    return lake.spark.table(get_qualified_name(lake, view.name))


def get_view_sizes(lake: Lake) -> DataFrame:
    """Return each published view's row count and the number of underlying Gold rows."""

    def get_view_size(view: View) -> DataFrame:
        filing_count = F.sum("filing_count") if view.group_by else F.count("*")
        return read_view(lake, view).agg(
            F.lit(view.name).alias("view_name"),
            F.count("*").alias("row_count"),
            F.coalesce(filing_count, F.lit(0)).alias("filing_count"),
        )

    return reduce(DataFrame.union, map(get_view_size, DASHBOARD_VIEWS))
