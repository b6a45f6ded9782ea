"""Structured Streaming jobs over raw gauge rows and sample loads.

Sources are file streams of raw rows (Parquet or export files dropped in a
folder). Progress and state live in checkpoint folders, so a restarted query
resumes where it stopped without losing or double counting rows. Results go
to lake tables through ``foreachBatch`` upserts keyed by the result key; an
upsert writes full values for its keys, so a micro-batch replayed after a
failure rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeflow.columns import DAILY_COLUMNS
from gaugeflow.functions import parse as P
from gaugeflow.operators import fact, rain
from gaugeflow.plans.incremental import ReadingMerger, SampleMerger
from gaugeflow.sources import schemas
from gaugeflow.sources.monthly import MonthlyTable
from gaugeflow.sources.lake import Lake
from gaugeflow.streaming.open_hours import OpenHours


def read_stream(spark: SparkSession, path: str, schema: T.StructType, base_path: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """File stream of Parquet rows with a declared schema."""
    reader = spark.readStream.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def result_table(
    lake: Lake, layer: str, table: str, schema: T.StructType, date_col: str, keys: list[str]
) -> MonthlyTable:
    """Output table of a stream, partitioned by month so an upsert rewrites only touched months."""
    return MonthlyTable(lake.spark, f"{lake.root}/{layer}/{table}", schema, date_col, keys)


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def stream_daily_rain(
    lake: Lake, source: DataFrame, checkpoint: str, min_readings: int = 5
) -> DataFrame:
    """Maintain ``silver_daily_rain`` from a stream of raw reading rows.

    A streaming aggregation keeps the exact running total and row count of
    every station day in the state store; each trigger emits the station days
    it changed (update mode) and upserts them. No row is dropped for lateness:
    a reading for an old day simply updates that day.
    """
    parsed = rain.parsed_readings(source).where(F.col("obs_date").isNotNull())
    totals = parsed.groupBy("station_id", "obs_date").agg(
        F.sum("amount_mm").alias("_total"), F.count(F.lit(1)).alias("n_readings")
    )
    shaped = totals.select(
        "station_id",
        "obs_date",
        P.round_half_up("_total", 1).alias("rain_mm"),
        "n_readings",
        rain.coverage_class(F.col("n_readings"), min_readings).alias("coverage"),
    )

    out = result_table(
        lake, "silver", "silver_daily_rain_stream", shaped.schema, "obs_date", ["station_id", "obs_date"]
    )

    def sink(batch: DataFrame, _epoch: int) -> None:
        out.upsert(batch.select(*DAILY_COLUMNS))

    _run(shaped.writeStream.outputMode("update").foreachBatch(sink), checkpoint)
    return out.read()


def hourly_with_lateness(rows: DataFrame, allowed_hours: int = 24) -> DataFrame:
    """Per-row hour, amount, arrival and lateness flag for the hourly lateness rollup.

    An hour closes ``allowed_hours`` after its end. A row counts for its hour if
    it arrived by then. The rule is evaluated on each row's own arrival time, so
    the result does not depend on how rows are split into micro-batches.
    """
    timed = rain.timed_readings(rows, "received_at").withColumn("arrived_at", P.arrival_time("received_at"))
    closes = F.col("hour_start") + F.expr(f"INTERVAL {allowed_hours + 1} HOURS")
    on_time = F.coalesce(F.col("arrived_at") <= closes, F.lit(False))
    return timed.select("station_id", "hour_start", "amount_mm", "arrived_at", closes.alias("closes_at")).withColumn(
        "on_time", on_time
    )


def hourly_rain_with_lateness(rows: DataFrame, allowed_hours: int = 24) -> DataFrame:
    """Batch form: counted rain, counted rows and late rows per station hour."""
    flagged = hourly_with_lateness(rows, allowed_hours)
    on_time = F.col("on_time")
    return _hourly_totals(
        flagged.select(
            "station_id",
            "hour_start",
            F.when(on_time, F.col("amount_mm")).alias("total_mm"),
            on_time.cast("long").alias("n_readings"),
            (~on_time).cast("long").alias("n_late"),
        )
    )


def _hourly_totals(parts: DataFrame) -> DataFrame:
    totals = parts.groupBy("station_id", "hour_start").agg(
        F.sum("total_mm").alias("total_mm"), F.sum("n_readings").alias("n_readings"), F.sum("n_late").alias("n_late")
    )
    return totals.withColumn("rain_mm", P.round_half_up("total_mm", 1)).select(
        "station_id", "hour_start", "rain_mm", "n_readings", "n_late"
    )


def stream_rain_with_lateness(
    lake: Lake, source: DataFrame, checkpoint: str, allowed_hours: int = 24
) -> DataFrame:
    """Maintain hourly rain with late-row counts from a stream of raw rows.

    Each micro-batch is added up by hour first, and the totals of open hours
    are kept from one to the next. An hour closes when a row has arrived
    ``allowed_hours`` after the hour's end; its totals are then written out and
    are no longer kept. Rows that follow later are written as further parts of
    their hour. The result adds up the parts of each hour, together with the
    hours that are still open.
    """
    flagged = hourly_with_lateness(source, allowed_hours)
    hours = OpenHours(lake.spark, checkpoint, f"{lake.root}/silver/hourly_rain_parts")
    _run(flagged.writeStream.foreachBatch(hours.add), checkpoint)
    return _hourly_totals(hours.parts())


def stream_sample_fact(
    lake: Lake,
    readings: DataFrame,
    sample_rows: DataFrame,
    checkpoint: str,
) -> DataFrame:
    """Keep the gold fact current as reading batches and sample loads stream in.

    Reading batches update daily rain and recency (``ReadingMerger``) and
    re-emit the samples of each touched station from its earliest changed day on; sample
    loads are merged into silver (latest load wins) and their samples are
    re-emitted with current rain. Both upsert the gold table by ``sample_id``.
    The two streams run one after the other so their gold upserts never race.
    """
    merger = ReadingMerger(lake)
    sample_store = SampleMerger(lake)

    def emit(sample_ids: DataFrame | None, station_days: DataFrame | None) -> None:
        current = sample_store.samples()
        if sample_ids is not None:
            current = current.join(sample_ids, "sample_id", "left_semi")
        if station_days is not None:
            # Rain on one day changes the days since rain of all later ones.
            since = station_days.groupBy("station_id").agg(F.min("obs_date").alias("since"))
            current = current.join(since, "station_id").where(F.col("sample_date") >= F.col("since")).drop("since")
        rows = fact.sample_fact(current, merger.recency()).checkpoint()
        if lake.exists("gold", "gold_sample_fact"):
            kept = lake.read("gold", "gold_sample_fact").join(rows.select("sample_id"), "sample_id", "left_anti")
            rows = kept.unionByName(rows).checkpoint()
        lake.write(rows, "gold", "gold_sample_fact")

    def on_readings(batch: DataFrame, epoch: int) -> None:
        touched = merger.apply(batch, f"r{epoch:08d}")
        emit(None, touched)

    def on_samples(batch: DataFrame, epoch: int) -> None:
        batch = batch.checkpoint()
        sample_store.merge(batch)
        emit(batch.select("sample_id").distinct(), None)

    _run(readings.writeStream.foreachBatch(on_readings), f"{checkpoint}/readings")
    _run(sample_rows.writeStream.foreachBatch(on_samples), f"{checkpoint}/samples")
    return lake.read("gold", "gold_sample_fact")
