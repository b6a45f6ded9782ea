"""Parquet tables split into folders by a value computed from each row.

Incremental jobs change a small part of a table per batch. Storing the table
partitioned by month (of a date column) lets a batch replace only the months
it touches, with Spark's dynamic partition overwrite, instead of rewriting the
whole table: late readings change recent months, not the whole record.
The new rows are first written in full to a folder of their own, so a rewrite
never reads the files it replaces, and one that was cut off is finished when
the table is opened again. A table has one writer at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeflow.sources.storage import change_folder, holds_rows, mark_done, unfinished_changes

PART = "_month"


class MonthlyTable:
    """A table at ``path`` partitioned by the month of ``date_col``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, date_col: str, keys: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.date_col = date_col
        self.keys = keys
        self._stored = T.StructType([*schema.fields, T.StructField(PART, T.DateType())])
        self._changes = f"{self.path}-changes"
        for change in unfinished_changes(spark, self._changes):
            self._put_in_place(change)
            mark_done(spark, change)

    def part_of(self) -> Column:
        return F.trunc(F.col(self.date_col).cast("date"), "month")

    def _exists(self) -> bool:
        return holds_rows(self.spark, self.path)

    def _stored_rows(self) -> DataFrame | None:
        if not self._exists():
            return None
        return self.spark.read.schema(self._stored).parquet(self.path)

    def read(self, months: list[dt.date] | None = None, since: dt.date | None = None) -> DataFrame:
        """All rows, or those of ``months`` / from month ``since`` on (folders pruned)."""
        df = self._stored_rows()
        if df is None:
            return self.spark.createDataFrame([], self.schema)
        if months is not None:
            df = df.where(F.col(PART).isin(months))
        if since is not None:
            df = df.where(F.col(PART) >= F.lit(since))
        return df.drop(PART)

    def months_of(self, rows: DataFrame) -> list[dt.date]:
        """Months of ``rows``; bounded by the calendar, so safe to collect."""
        return sorted(r[0] for r in rows.select(self.part_of()).distinct().collect())

    def stored_months(self, since: dt.date | None = None) -> list[dt.date]:
        df = self._stored_rows()
        if df is None:
            return []
        if since is not None:
            df = df.where(F.col(PART) >= F.lit(since))
        return sorted(r[0] for r in df.select(PART).distinct().collect())

    def rewrite(self, months: list[dt.date], contents: DataFrame) -> None:
        """Replace months ``months`` with ``contents`` (their complete new rows).

        Merges only add or replace rows, so no month that had rows becomes
        empty (a dynamic overwrite would leave an emptied month untouched).
        """
        if not months:
            return
        rows = contents.select(*self.schema.fieldNames()).withColumn(PART, self.part_of())
        with change_folder(self.spark, self._changes) as change:
            # Few files for each month; Spark splits months that are large.
            rows.where(F.col(PART).isin(months)).hint("rebalance", PART).write.parquet(change)
            self._put_in_place(change)

    def _put_in_place(self, change: str) -> None:
        (
            self.spark.read.schema(self._stored).parquet(change)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PART)
            .parquet(self.path)
        )

    def upsert(self, rows: DataFrame) -> None:
        """Replace rows with the same keys as ``rows`` and add the new ones."""
        rows = rows.select(*self.schema.fieldNames()).checkpoint()
        months = self.months_of(rows)
        if not self._exists():
            self.rewrite(months, rows)
            return
        kept = self.read(months).join(rows.select(*self.keys), self.keys, "left_anti")
        self.rewrite(months, kept.unionByName(rows))
