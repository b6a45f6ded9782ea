"""Publish a table as Parquet folders partitioned by year and month of a date.

A rewrite replaces only the month folders whose rows changed. Each month's
rows are fingerprinted (row count plus an order-independent sum of row
hashes, run metadata excluded) for both the new rows and the published ones;
only differing months are written, with dynamic partition overwrite. The list
of months is bounded by the calendar, so collecting it is cheap at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.sources.storage import holds_rows

PARTITIONS = ("sample_year", "sample_month")


def with_month_partitions(df: DataFrame, date_col: str = "sample_date") -> DataFrame:
    """Add ``sample_year`` and ``sample_month`` (int, NULL for a NULL date)."""
    return df.withColumns(
        {
            "sample_year": F.year(date_col).cast("int"),
            "sample_month": F.month(date_col).cast("int"),
        }
    )


def _fingerprints(df: DataFrame, ignore: tuple[str, ...]) -> DataFrame:
    cols = sorted(c for c in df.columns if c not in ignore and c not in PARTITIONS)
    # The hash passes over NULLs, so their places are hashed too.
    h = F.xxhash64(*[F.col(c) for c in cols], *[F.isnull(c) for c in cols]).cast("decimal(38,0)")
    return df.groupBy(*PARTITIONS).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(h).alias("_h")
    )


def publish_by_month(
    df: DataFrame,
    path: str,
    date_col: str = "sample_date",
    ignore: tuple[str, ...] = ("ingested_at",),
) -> list[tuple[int | None, int | None]]:
    """Write ``df`` partitioned by month of ``date_col``; return the months rewritten.

    Columns in ``ignore`` (run metadata such as ingestion time) do not make a
    month count as changed.
    """
    spark = df.sparkSession
    rows = with_month_partitions(df, date_col)
    if holds_rows(spark, path):
        old = spark.read.schema(rows.schema).parquet(path)
        new_fp = _fingerprints(rows, ignore)
        old_fp = _fingerprints(old, ignore)
        same = (F.col("n._n") == F.col("o._n")) & (F.col("n._h") == F.col("o._h"))
        changed = (
            new_fp.alias("n")
            .join(old_fp.alias("o"), [F.col(f"n.{p}").eqNullSafe(F.col(f"o.{p}")) for p in PARTITIONS], "full")
            .where(~F.coalesce(same, F.lit(False)))
            .select(
                F.isnull("n._n").alias("emptied"),
                *[F.when(F.isnull("n._n"), F.col(f"o.{p}")).otherwise(F.col(f"n.{p}")).alias(p) for p in PARTITIONS],
            )
            .collect()
        )
        months = [(r["sample_year"], r["sample_month"]) for r in changed]
        if not months:
            return []
        if any(r["emptied"] for r in changed):
            # A dynamic overwrite leaves a month without new rows as it was, so
            # the whole table is written again, from a copy outside its folder.
            rows.checkpoint().write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
                *PARTITIONS
            ).parquet(path)
            return months
        keep = None
        for y, m in months:
            cond = F.col("sample_year").eqNullSafe(F.lit(y)) & F.col("sample_month").eqNullSafe(F.lit(m))
            keep = cond if keep is None else keep | cond
        rows = rows.where(keep)
    else:
        months = None
    # No repartition by month: each task writes its own rows into the month
    # folders, so a month holding most rows is still written by many tasks.
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITIONS)
        .parquet(path)
    )
    if months is None:
        months = [
            (r["sample_year"], r["sample_month"])
            for r in spark.read.schema(with_month_partitions(df, date_col).schema)
            .parquet(path)
            .select(*PARTITIONS)
            .distinct()
            .collect()
        ]
    return months


def read_published(spark: SparkSession, path: str, schema) -> DataFrame:
    """All month folders of a published table, with typed partition columns."""
    return spark.read.schema(schema).parquet(path)
