"""Heavy-rain alerts kept current while readings stream in.

The versions of each reading are kept beside the checkpoint, so a reading that is
exported again replaces its earlier version and a repeat changes nothing. Each
micro-batch changes the stored totals of some hours, and the alerts of the
months that these hours reach are found anew. Nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeflow.functions import parse as P
from gaugeflow.operators import alerts
from gaugeflow.sources.lake import Lake
from gaugeflow.sources.monthly import MonthlyTable
from gaugeflow.sources.storage import children

_VERSION = T.StructType(
    [
        # Compared in this order: the version in the greatest file counts.
        T.StructField("source_file", T.StringType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("amount_mm", T.DecimalType(38, 18)),
    ]
)
_READINGS = T.StructType([T.StructField("reading_id", T.LongType()), T.StructField("version", _VERSION)])
_HOURS = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("total_mm", T.DecimalType(38, 18)),
        # The micro-batch that changed the total last, and the total before it:
        # a batch that runs again after a failure starts from there.
        T.StructField("changed_in", T.LongType()),
        T.StructField("total_before", T.DecimalType(38, 18)),
    ]
)
_SPAN = T.StructType(
    [T.StructField("first", T.LongType()), T.StructField("last", T.LongType()), T.StructField("peak", T.DecimalType(38, 18))]
)
_MONTHS = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("month", T.DateType()),
        T.StructField("spans", T.ArrayType(_SPAN)),
    ]
)


class AlertTables:
    """Hourly totals and the alert spans of each station and month, both stored by month."""

    def __init__(self, lake: Lake, threshold_mm: float = alerts.THRESHOLD_MM):
        self._threshold = threshold_mm
        folder = f"{lake.root}/silver"
        self._hours = MonthlyTable(
            lake.spark, f"{folder}/deduplicated_hours", _HOURS, "hour_start", ["station_id", "hour_start"]
        )
        self._months = MonthlyTable(
            lake.spark, f"{folder}/rain_alert_months", _MONTHS, "month", ["station_id", "month"]
        )

    def apply(self, changes: DataFrame, batch: int) -> None:
        """Add ``changes`` (``station_id``, ``hour_start``, ``added_mm``) and renew the alerts they touch."""
        changes = changes.checkpoint()
        keys = ["station_id", "hour_start"]
        stored = self._hours.read(self._hours.months_of(changes))
        base = F.when(F.col("changed_in") == batch, F.col("total_before")).otherwise(F.col("total_mm"))
        before = F.coalesce(base, F.lit(0).cast(P.AMOUNT_TYPE)).cast(P.AMOUNT_TYPE)
        self._hours.upsert(
            changes.join(stored, keys, "left").select(
                *keys,
                (before + F.col("added_mm")).cast(P.AMOUNT_TYPE).alias("total_mm"),
                F.lit(batch).cast("long").alias("changed_in"),
                before.alias("total_before"),
            )
        )
        self._renew(changes)

    def _renew(self, changes: DataFrame) -> None:
        # Rain counts for 24 hours, so it may reach the next month.
        hour = alerts.hour_number(F.col("hour_start"))
        reached = F.explode(F.array(alerts.month_of_number(hour), alerts.month_of_number(hour + 23)))
        touched = changes.select("station_id", reached.alias("month")).distinct().checkpoint()
        months = touched.select(F.explode(F.array("month", F.add_months("month", -1))).alias("month")).distinct()
        # Months are bounded by the calendar.
        hours = self._hours.read(sorted(r[0] for r in months.collect()))
        spans = alerts.heavy_spans(hours.join(touched.select("station_id"), "station_id", "left_semi"), self._threshold)
        found = spans.groupBy("station_id", "month").agg(F.collect_list(F.struct("first", "last", "peak")).alias("spans"))
        # A month whose alerts are gone keeps a row without spans.
        spans_or_none = F.coalesce("spans", F.array()).cast(_MONTHS["spans"].dataType)
        self._months.upsert(
            touched.join(found, ["station_id", "month"], "left").withColumn("spans", spans_or_none)
        )

    def alerts(self) -> DataFrame:
        return alerts.joined_alerts(self._months.read().select("station_id", F.inline("spans")))


class ReadingVersions:
    """The version of each reading that counts, by micro-batch, in a folder beside the stream's ``checkpoint``.

    A batch writes a folder of its own and looks its readings up in those of
    earlier batches. So it may run again after a failure, and what is stored is
    never rewritten.
    """

    def __init__(self, spark: SparkSession, checkpoint: str):
        self._spark = spark
        self._path = f"{checkpoint.rstrip('/')}/reading-versions"

    def replace(self, rows: DataFrame, batch: int) -> DataFrame:
        """Store the readings in ``rows``; return the ``old`` and ``new`` version of each."""
        folder = f"{self._path}/batch={batch}"
        # Dealt by reading first, so that rows are sorted once, to pick the greatest version.
        versions = _versions(rows).repartition("reading_id").groupBy("reading_id").agg(F.max("version").alias("version"))
        versions.write.mode("overwrite").parquet(folder)
        read = self._spark.read.schema(_READINGS)
        found = read.parquet(folder)
        before = [n for n in children(self._spark, self._path) if int(n.removeprefix("batch=")) < batch]
        if not before:
            return found.select(F.lit(None).cast(_VERSION).alias("old"), F.col("version").alias("new"))
        same = F.col("stored.reading_id").eqNullSafe(F.col("found.reading_id"))
        stored = read.parquet(*[f"{self._path}/{name}" for name in before]).alias("stored")
        stored = stored.join(found.alias("found"), same, "left_semi").groupBy("reading_id").agg(F.max("version").alias("old"))
        both = found.alias("found").join(stored.alias("stored"), same, "left")
        return both.select("old", F.greatest("old", "version").alias("new"))


def _versions(rows: DataFrame) -> DataFrame:
    observed = P.parsed_once(observed=P.local_time("observed_at"))
    timed = rows.select("reading_id", "source_file", "station_id", "amount", observed)
    hour, amount = P.hour_start(F.col("observed")), P.parse_decimal("amount")
    version = F.struct("source_file", "station_id", hour.alias("hour_start"), amount.alias("amount_mm"))
    return timed.select("reading_id", version.alias("version"))


def _part(version: str, amount: Column) -> Column:
    return F.struct(
        F.col(version)["station_id"].alias("station_id"),
        F.col(version)["hour_start"].alias("hour_start"),
        amount.alias("added_mm"),
    )


def stream_rain_alerts(
    lake: Lake, source: DataFrame, checkpoint: str, threshold_mm: float = alerts.THRESHOLD_MM
) -> DataFrame:
    """Maintain heavy-rain alerts from a stream of raw rows, in any order and batching."""
    tables, readings = AlertTables(lake, threshold_mm), ReadingVersions(lake.spark, checkpoint)
    old, new = _part("old", -F.col("old.amount_mm")), _part("new", F.col("new.amount_mm"))

    def sink(batch: DataFrame, number: int) -> None:
        replaced = readings.replace(batch, number)
        parts = replaced.select(F.inline(F.array(old, new))).where("hour_start IS NOT NULL AND added_mm <> 0")
        changes = parts.groupBy("station_id", "hour_start").agg(F.sum("added_mm").alias("added_mm"))
        tables.apply(changes.where("added_mm <> 0"), number)

    stream = source.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    stream.trigger(availableNow=True).start().awaitTermination()
    return tables.alerts()
