"""Totals of the hours that still receive readings, released when an hour closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeflow.sources.storage import change_folder, children, holds_rows, remove_folder

#: A part of an hour's totals; the hour is the sum of its parts.
HOUR_PART = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("total_mm", T.DecimalType(38, 18)),
        T.StructField("n_readings", T.LongType()),
        T.StructField("n_late", T.LongType()),
    ]
)
_OPEN = T.StructType(
    [*HOUR_PART.fields, T.StructField("closes_at", T.TimestampNTZType()), T.StructField("arrived_at", T.TimestampNTZType())]
)


class OpenHours:
    """Adds micro-batches of readings up by station and hour, and puts each hour in ``path`` when it closes.

    The clock is the latest arrival so far. The hours still open after a
    micro-batch are stored in a folder of its own beside the stream's
    ``checkpoint``. A batch starts from the folder of the one before it and
    writes its closed hours to one folder, so it may run again after a failure.
    A reading for an hour that has closed goes out at once, in a further part.
    """

    def __init__(self, spark: SparkSession, checkpoint: str, path: str):
        self._spark = spark
        self._checkpoint = checkpoint
        self._path = path
        self._own: list[str] = []

    def add(self, rows: DataFrame, batch: int) -> None:
        on_time = F.col("on_time")
        totals = rows.groupBy("station_id", "hour_start", "closes_at").agg(
            F.sum(F.when(on_time, F.col("amount_mm"))).alias("total_mm"),
            F.count_if(on_time).alias("n_readings"),
            F.count_if(~on_time).alias("n_late"),
            F.max("arrived_at").alias("arrived_at"),
        )
        with change_folder(self._spark, f"{self._path}-changes") as change:
            totals.write.parquet(change)
            hours = self._spark.read.schema(_OPEN).parquet(change).unionByName(_stored(self._spark, self._checkpoint, batch))
            clock = F.lit(hours.agg(F.max("arrived_at").cast("string")).first()[0]).cast("timestamp_ntz")
            closed = F.coalesce(F.col("closes_at") <= clock, F.lit(False))
            parts = hours.where(closed & F.col("hour_start").isNotNull()).select(*HOUR_PART.fieldNames())
            parts.write.mode("overwrite").parquet(f"{self._path}/batch={batch}")
            self._keep(hours.where(~closed & F.col("hour_start").isNotNull()), clock, batch)

    def _keep(self, still_open: DataFrame, clock, batch: int) -> None:
        state = still_open.groupBy("station_id", "hour_start", "closes_at").agg(
            *[F.sum(c).cast(_OPEN[c].dataType).alias(c) for c in ("total_mm", "n_readings", "n_late")],
            F.max("arrived_at").alias("arrived_at"),
        )
        # A row without an hour holds the clock, also when no hour is open.
        now = self._spark.range(1).select(clock.alias("arrived_at"))
        folder = f"{_folder(self._checkpoint)}/{batch:012d}"
        state.unionByName(now, allowMissingColumns=True).write.mode("overwrite").parquet(folder)
        self._own.append(folder)
        # A batch that runs again needs the one before it, no older ones.
        for old in self._own[:-2]:
            remove_folder(self._spark, old)
        self._own = self._own[-2:]

    def parts(self) -> DataFrame:
        """Parts of all hours: of those that closed and of those still open."""
        still_open = open_hours(self._spark, self._checkpoint)
        if not holds_rows(self._spark, self._path):
            return still_open
        closed = self._spark.read.schema(HOUR_PART).parquet(self._path)
        return closed.select(*HOUR_PART.fieldNames()).unionByName(still_open)


def _folder(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}/open-hours"


def _stored(spark: SparkSession, checkpoint: str, before: int | None = None) -> DataFrame:
    """What the last complete micro-batch left, or the last one ``before`` a number."""
    folder = _folder(checkpoint)
    for name in reversed(children(spark, folder)):
        if (before is None or int(name) < before) and "_SUCCESS" in children(spark, f"{folder}/{name}"):
            return spark.read.schema(_OPEN).parquet(f"{folder}/{name}")
    return spark.createDataFrame([], _OPEN)


def open_hours(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Totals so far of the hours that are still open after the stream's last micro-batch."""
    return _stored(spark, checkpoint).where(F.col("hour_start").isNotNull()).select(*HOUR_PART.fieldNames())
