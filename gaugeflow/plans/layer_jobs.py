"""Jobs that write the layer tables, each into a fresh lake in the shared folder.

Every call writes to its own lake, so a returned DataFrame keeps reading the
tables it wrote even if another run starts later in the same session.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gaugeflow.plans.layers import LAYER_OF, STEPS, TABLE_COMMENTS, Refresh
from gaugeflow.sources.lake import Lake
from gaugeflow.sources.publish import publish_by_month, read_published, with_month_partitions
from gaugeflow.sources.readers import RawTables, read_sample_sheets


def refresh_for(spark: SparkSession, folder: str, lake: Lake | None = None, **options) -> Refresh:
    """A layer refresh of the raw tables in ``folder`` into ``lake`` (default: a fresh one)."""
    raw = RawTables.in_folder(folder)
    return Refresh(
        lake or Lake.fresh(spark),
        raw.gauge_readings(spark),
        raw.water_samples(spark),
        **options,
    )


def bronze_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land every raw gauge export row in the bronze readings table."""
    return refresh_for(spark, folder).bronze_readings()


BRONZE_READINGS_SQL = "SELECT * FROM gauge_readings"


def bronze_samples_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land every sample sheet row of every load in the bronze samples table."""
    return refresh_for(spark, folder).bronze_samples()


BRONZE_SAMPLES_SQL = "SELECT * FROM water_samples"


def import_sample_sheets(lake: Lake, paths: str | list[str]) -> DataFrame:
    """Replace the bronze samples table by the rows of all sample sheets in ``paths``.

    Sheets are matched by their headers, so columns may be missing or in any order.
    """
    return lake.write(
        read_sample_sheets(lake.spark, paths), "bronze", "bronze_samples",
        replace_schema=True, comment=TABLE_COMMENTS["bronze_samples"],
    )


def silver_samples_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed current samples to the silver layer."""
    r = refresh_for(spark, folder)
    r.bronze_samples()
    return r.silver_samples()


def silver_daily_rain_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily rain per station to the silver layer."""
    r = refresh_for(spark, folder)
    r.bronze_readings()
    return r.silver_daily_rain()


def gold_sample_fact_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the gold fact table (all layers are built first)."""
    return refresh_for(spark, folder).run()


def refresh_all_layers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild bronze, silver and gold in order and return the gold fact."""
    return refresh_for(spark, folder).run()


_COMMENTED = ("silver_samples", "silver_daily_rain", "gold_sample_fact")


def column_comments(refresh: Refresh, comments: dict[str, str] | Iterable[tuple[str, str]]) -> DataFrame:
    """Build the layers with column comments on the silver and gold tables, and list them.

    ``comments`` maps column name to text (pairs are accepted too; when a
    column appears twice the last text wins). Later overwrites keep them.
    """
    refresh.column_comments = dict(comments)
    refresh.run()
    lake = refresh.lake
    rows = []
    for step in _COMMENTED:
        stored = lake.column_comments(LAYER_OF[step], step)
        for f in lake.read(LAYER_OF[step], step).schema.fields:
            rows.append((step, f.name, stored.get(f.name)))
    schema = T.StructType(
        [T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
         T.StructField("comment", T.StringType())]
    )
    return refresh.lake.spark.createDataFrame(rows, schema)


def column_comments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Attach the standard column descriptions and read them back."""
    from gaugeflow.plans.layers import COLUMN_COMMENTS

    return column_comments(refresh_for(spark, folder), COLUMN_COMMENTS)


def table_comments(refresh: Refresh, comments: dict[str, str]) -> DataFrame:
    """Build the layers with a comment on each table, and list the stored comments."""
    refresh.table_comments = comments
    refresh.run()
    lake = refresh.lake
    rows = [(step, LAYER_OF[step], lake.table_comment(LAYER_OF[step], step)) for step in STEPS]
    schema = T.StructType(
        [T.StructField("table_name", T.StringType()), T.StructField("layer", T.StringType()),
         T.StructField("comment", T.StringType())]
    )
    return lake.spark.createDataFrame(rows, schema)


def table_comments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Describe each layer table with the standard comment and list them."""
    return table_comments(refresh_for(spark, folder), TABLE_COMMENTS)


def publish_gold_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the gold fact as year and month folders and read them back."""
    refresh = refresh_for(spark, folder)
    gold = refresh.run()
    path = f"{refresh.lake.root}/published/gold_sample_fact"
    publish_by_month(gold, path)
    return read_published(spark, path, with_month_partitions(gold).schema)
