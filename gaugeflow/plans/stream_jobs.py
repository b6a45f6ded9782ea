"""Streaming jobs over a folder of raw tables, each into a fresh lake.

The raw Parquet tables are read as file streams, checkpointed in the lake,
and run to completion with an ``availableNow`` trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.plans.common_sql import number_sql
from gaugeflow.plans.rain_jobs import LOCAL_TIME_SQL
from gaugeflow.sources import schemas
from gaugeflow.sources.lake import Lake
from gaugeflow.streaming import rain_streams as S
from gaugeflow.streaming.alert_stream import stream_rain_alerts


def _stream_of(spark: SparkSession, folder: str, table: str, schema) -> DataFrame:
    folder = folder.rstrip("/")
    return S.read_stream(spark, f"{folder}/{table}*.parquet", schema, base_path=folder)


def stream_daily_rain_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rain per station maintained from a stream of raw gauge rows."""
    lake = Lake.fresh(spark)
    source = _stream_of(spark, folder, "gauge_readings", schemas.RAW_READINGS)
    return S.stream_daily_rain(lake, source, f"{lake.root}/_checkpoints/daily")


def stream_rain_with_lateness_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly rain per station with rows arriving over a day late counted apart."""
    lake = Lake.fresh(spark)
    source = _stream_of(spark, folder, "gauge_readings", schemas.RAW_READINGS)
    return S.stream_rain_with_lateness(lake, source, f"{lake.root}/_checkpoints/hourly")


STREAM_RAIN_WITH_LATENESS_SQL = f"""WITH t AS (
  SELECT station_id, date_trunc('hour', {LOCAL_TIME_SQL}) AS hour_start,
         {number_sql("amount", "DECIMAL(20,6)")} AS amount_mm,
         CASE WHEN regexp_matches(received_at, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$')
              THEN try_strptime(received_at, '%Y-%m-%d %H:%M:%S') END AS arrived_at
  FROM gauge_readings),
f AS (SELECT *, coalesce(arrived_at <= hour_start + INTERVAL 25 HOUR, false) AS on_time
      FROM t WHERE hour_start IS NOT NULL)
SELECT station_id, hour_start,
       round(sum(amount_mm) FILTER (WHERE on_time), 1)::DOUBLE AS rain_mm,
       count(*) FILTER (WHERE on_time)::BIGINT AS n_readings,
       count(*) FILTER (WHERE NOT on_time)::BIGINT AS n_late
FROM f GROUP BY 1, 2"""


def stream_sample_fact_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gold fact maintained from streams of gauge rows and sample loads."""
    lake = Lake.fresh(spark)
    readings = _stream_of(spark, folder, "gauge_readings", schemas.RAW_READINGS)
    sample_rows = _stream_of(spark, folder, "water_samples", schemas.RAW_SAMPLES)
    return S.stream_sample_fact(lake, readings, sample_rows, f"{lake.root}/_checkpoints/fact")


def stream_rain_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts of at least 50 mm of rain in 24 hours, maintained from a stream of gauge rows."""
    lake = Lake.fresh(spark)
    source = _stream_of(spark, folder, "gauge_readings", schemas.RAW_READINGS)
    return stream_rain_alerts(lake, source, f"{lake.root}/_checkpoints/alerts")


# Every clock hour of each station between its first reading and a day after its last.
STREAM_RAIN_ALERTS_SQL = f"""WITH latest AS (
  SELECT * FROM gauge_readings
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY source_file DESC) = 1),
hourly AS (
  SELECT station_id, date_trunc('hour', {LOCAL_TIME_SQL}) AS h, sum({number_sql("amount")}) AS mm
  FROM latest WHERE {LOCAL_TIME_SQL} IS NOT NULL GROUP BY 1, 2),
calendar AS (
  SELECT station_id, unnest(generate_series(min(h), max(h) + INTERVAL 24 HOUR, INTERVAL 1 HOUR)) AS h
  FROM hourly GROUP BY 1),
day_rain AS (
  SELECT c.station_id, c.h, sum(r.mm) OVER (
    PARTITION BY c.station_id ORDER BY c.h ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS mm
  FROM calendar c LEFT JOIN hourly r ON r.station_id = c.station_id AND r.h = c.h)
SELECT station_id, min(h) AS first_hour, max(h) AS last_hour, max(mm)::DOUBLE AS peak_mm
FROM (SELECT *, h - to_hours(row_number() OVER (PARTITION BY station_id ORDER BY h)) AS run
      FROM day_rain WHERE mm >= 50)
GROUP BY station_id, run"""
