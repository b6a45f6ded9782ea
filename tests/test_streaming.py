"""Streams end where the batch jobs end, across batches and restarts."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from gaugeflow.operators import fact, rain, samples
from gaugeflow.sources import schemas
from gaugeflow.sources.lake import Lake
from gaugeflow.sources.readers import RawTables
from gaugeflow.streaming import rain_streams as S
from gaugeflow.streaming.alert_stream import AlertTables, ReadingVersions, stream_rain_alerts
from gaugeflow.streaming.open_hours import OpenHours, open_hours


def _land_in_parts(df, folder, column, n):
    """Write ``df`` as ``n`` Parquet files split by a hash of ``column``."""
    part = F.pmod(F.xxhash64(column), F.lit(n))
    for i in range(n):
        df.where(part == i).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(n)]


def test_daily_rain_stream_restarts_from_checkpoint(spark, sf0001, scratch_dir):
    raw = RawTables.in_folder(sf0001).gauge_readings(spark)
    staged = _land_in_parts(raw, os.path.join(scratch_dir, "staged"), "source_file", 4)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    lake = Lake.fresh(spark, scratch_dir)
    checkpoint = os.path.join(scratch_dir, "ckpt")

    def move(i):
        for name in os.listdir(staged[i]):
            if name.endswith(".parquet"):
                os.rename(os.path.join(staged[i], name), os.path.join(landing, f"p{i}-{name}"))

    move(0)
    move(1)
    src = S.read_stream(spark, landing, schemas.RAW_READINGS, max_files_per_trigger=1)
    S.stream_daily_rain(lake, src, checkpoint)
    move(2)
    move(3)
    # A new query on the same checkpoint: it resumes after the files already read.
    src = S.read_stream(spark, landing, schemas.RAW_READINGS, max_files_per_trigger=1)
    got = S.stream_daily_rain(lake, src, checkpoint)
    expected = rain.daily_rain(raw)
    assert sorted(got.collect()) == sorted(expected.select(*got.columns).collect())


def test_lateness_rule_matches_batch(spark, sf0001, scratch_dir):
    folder = sf0001.rstrip("/")
    src = S.read_stream(spark, f"{folder}/gauge_readings*.parquet", schemas.RAW_READINGS, base_path=folder)
    lake = Lake.fresh(spark, scratch_dir)
    got = S.stream_rain_with_lateness(lake, src, os.path.join(scratch_dir, "ckpt"))
    expected = S.hourly_rain_with_lateness(RawTables.in_folder(sf0001).gauge_readings(spark))
    assert sorted(got.collect()) == sorted(expected.select(*got.columns).collect())
    assert expected.agg(F.sum("n_late")).first()[0] > 0


def test_sample_fact_stream_equals_gold(spark, sf0001, scratch_dir):
    tables = RawTables.in_folder(sf0001)
    readings = _land_in_parts(tables.gauge_readings(spark), os.path.join(scratch_dir, "r"), "source_file", 3)
    loads = _land_in_parts(tables.water_samples(spark), os.path.join(scratch_dir, "s"), "load_id", 3)
    r_src = S.read_stream(spark, os.path.join(scratch_dir, "r", "part*"), schemas.RAW_READINGS,
                          base_path=os.path.join(scratch_dir, "r"), max_files_per_trigger=1)
    s_src = S.read_stream(spark, os.path.join(scratch_dir, "s", "part*"), schemas.RAW_SAMPLES,
                          base_path=os.path.join(scratch_dir, "s"), max_files_per_trigger=1)
    assert readings and loads
    lake = Lake.fresh(spark, scratch_dir)
    got = S.stream_sample_fact(lake, r_src, s_src, os.path.join(scratch_dir, "ckpt")).drop("ingested_at")
    raw = tables.gauge_readings(spark)
    gold = fact.sample_fact(samples.refine_samples(tables.water_samples(spark)), rain.rain_recency(rain.daily_rain(raw)))
    expected = gold.drop("ingested_at").select(*got.columns)
    assert sorted(got.collect()) == sorted(expected.collect())


def test_late_rain_reaches_later_samples_after_a_restart(spark, scratch_dir):
    """Made-up rows: a sample first sees no rain for four days, then a late reading of the day before."""
    folders = {name: os.path.join(scratch_dir, name) for name in ("readings", "samples")}

    def land(name, schema, **values):
        row = [values.get(f.name) for f in schema.fields]
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(folders[name])

    def reading(day, amount):
        land("readings", schemas.RAW_READINGS, reading_id=1, station_id=7, observed_at=f"{day} 10:00:00", amount=amount)

    def run(namespace):
        lake = Lake(spark, os.path.join(scratch_dir, "lake"), namespace)
        sources = [
            S.read_stream(spark, folders["readings"], schemas.RAW_READINGS, max_files_per_trigger=1),
            S.read_stream(spark, folders["samples"], schemas.RAW_SAMPLES, max_files_per_trigger=1),
        ]
        got = S.stream_sample_fact(lake, *sources, os.path.join(scratch_dir, "ckpt"))
        return sorted((r.sample_id, r.days_since_rain) for r in got.collect())

    reading("2024-01-01", "3,0")
    reading("2024-01-05", "0,0")
    land("samples", schemas.RAW_SAMPLES, sample_id=1, load_id=1, station_id=7, sample_date="2024-01-05")
    assert run("before") == [(1, 4)]
    reading("2024-01-04", "2,0")
    land("samples", schemas.RAW_SAMPLES, sample_id=2, load_id=2, station_id=7, sample_date="2024-01-04")
    # A new namespace stands for a new process, whose catalog knows no tables.
    assert run("after") == [(1, 1), (2, 0)]


def test_closed_hours_leave_the_state_and_late_rows_still_count(spark, scratch_dir):
    """Made-up readings of one station; each run of the stream resumes the one before."""
    folder, checkpoint = os.path.join(scratch_dir, "readings"), os.path.join(scratch_dir, "ckpt")
    lake = Lake.fresh(spark, scratch_dir)

    def run(*readings):
        rows = [(7, at, amount, received) for at, amount, received in readings]
        frame = spark.createDataFrame(rows, "station_id long, observed_at string, amount string, received_at string")
        frame.coalesce(1).write.mode("append").parquet(folder)
        source = S.read_stream(spark, folder, schemas.RAW_READINGS)
        got = S.stream_rain_with_lateness(lake, source, checkpoint)
        whole = spark.read.schema(schemas.RAW_READINGS).parquet(folder)
        assert sorted(got.collect()) == sorted(S.hourly_rain_with_lateness(whole).select(*got.columns).collect())
        return [r.hour_start.hour for r in open_hours(spark, checkpoint).orderBy("hour_start").collect()]

    first = ("2024-01-05 10:10:00", "1,5", "2024-01-05 10:20:00")
    assert run(first, ("2024-01-05 11:10:00", None, "2024-01-05 11:20:00")) == [10, 11]
    assert run(("2024-01-06 11:10:00", "2,0", "2024-01-06 11:30:00")) == [11, 11]
    # An old row in time by its own arrival, one that came too late, and one whose arrival is unknown.
    late = [("2024-01-05 10:50:00", "0,3", "2024-01-05 23:00:00"), ("2024-01-05 10:55:00", "9,0", "2024-01-08 10:00:00")]
    assert run(*late, ("2024-01-05 10:56:00", "9,0", "soon")) == []


def test_readings_of_open_hours_are_added_up_before_they_are_kept(spark, scratch_dir):
    """Made-up readings: an hour with many rows is one row of what is kept, also when its batch runs again."""
    at = dt.datetime(2024, 1, 5, 10)
    rows = [(7, at, Decimal("0.1"), at, at + dt.timedelta(hours=25), True)] * 500
    columns = "station_id long, hour_start timestamp_ntz, amount_mm decimal(38,18), arrived_at timestamp_ntz, closes_at timestamp_ntz, on_time boolean"
    hours = OpenHours(spark, os.path.join(scratch_dir, "ckpt"), os.path.join(scratch_dir, "parts"))
    batch = spark.createDataFrame(rows, columns)
    for number in (0, 1, 1, 2, 3):
        hours.add(batch, number)
    assert [tuple(r) for r in hours.parts().collect()] == [(7, at, Decimal(200), 2000, 0)]
    closing = dt.datetime(2024, 1, 6, 11)
    hours.add(batch.limit(1).withColumn("arrived_at", F.lit(closing.isoformat()).cast("timestamp_ntz")), 4)
    assert open_hours(spark, os.path.join(scratch_dir, "ckpt")).count() == 0
    assert sorted(r.n_readings for r in hours.parts().collect()) == [1, 2000]


def test_alerts_follow_late_corrected_and_repeated_readings_across_restarts(spark, scratch_dir):
    """Made-up readings around the turn of a month; each run of the stream resumes the one before."""
    folder, checkpoint = os.path.join(scratch_dir, "readings"), os.path.join(scratch_dir, "ckpt")
    latest = {}

    def expected():
        """Alerts found by looking at every hour of the calendar."""
        found = []
        for station in {s for s, _, _ in latest.values()}:
            rain = [(dt.datetime.fromisoformat(at).replace(minute=0), mm) for s, at, mm in latest.values() if s == station]
            hour, run = min(h for h, _ in rain), []
            while hour <= max(h for h, _ in rain) + dt.timedelta(hours=25):
                total = sum(mm for h, mm in rain if hour - dt.timedelta(hours=24) < h <= hour)
                if total >= 50:
                    run.append((hour, total))
                elif run:
                    found.append((station, run[0][0], run[-1][0], float(max(t for _, t in run))))
                    run = []
                hour += dt.timedelta(hours=1)
        return sorted(found)

    def run(file, *readings):
        rows = [(i, s, at, str(mm).replace(".", ","), file) for i, s, at, mm in readings]
        frame = spark.createDataFrame(
            rows, "reading_id long, station_id long, observed_at string, amount string, source_file string"
        )
        frame.coalesce(1).write.mode("append").parquet(folder)
        latest.update({i: (s, at, Decimal(str(mm))) for i, s, at, mm in readings})
        # A new namespace stands for a new process, whose catalog knows no tables.
        lake = Lake(spark, os.path.join(scratch_dir, "lake"), f"alerts_{file}")
        got = stream_rain_alerts(lake, S.read_stream(spark, folder, schemas.RAW_READINGS), checkpoint)
        assert sorted(map(tuple, got.collect())) == expected()
        return len(expected())

    first = [(1, 7, "2024-01-31 20:10:00", 30.1), (2, 7, "2024-02-01 03:00:00", 19.8), (3, 8, "2024-01-31 20:10:00", 60)]
    assert run("a", *first) == 1
    late = (4, 7, "2024-01-31 22:59:59", 0.1)
    assert run("b", late, first[0]) == 2
    assert run("c", (3, 8, "2024-01-31 20:10:00", 6), (5, 7, "2024-02-03 00:00:00", 50)) == 2


def test_an_alert_batch_that_runs_again_changes_nothing(spark, scratch_dir):
    tables = AlertTables(Lake.fresh(spark, scratch_dir))
    changes = spark.createDataFrame(
        [(7, dt.datetime(2024, 1, 5, 10), Decimal(40))],
        "station_id long, hour_start timestamp_ntz, added_mm decimal(38,18)",
    )
    tables.apply(changes, 0)
    tables.apply(changes, 0)
    assert tables.alerts().count() == 0
    tables.apply(changes, 1)
    assert [r.peak_mm for r in tables.alerts().collect()] == [80.0]


def test_a_batch_of_readings_meets_only_stored_versions_of_earlier_batches(spark, scratch_dir):
    """Made-up readings; the second batch runs twice, and the third brings an older file late."""
    versions = ReadingVersions(spark, os.path.join(scratch_dir, "ckpt"))

    def replaced(batch, *readings):
        rows = [(i, 7, "2024-01-05 10:20:00", amount, file) for i, amount, file in readings]
        frame = spark.createDataFrame(
            rows, "reading_id long, station_id long, observed_at string, amount string, source_file string"
        )
        pairs = versions.replace(frame, batch).selectExpr("old.amount_mm AS old", "new.amount_mm AS new").collect()
        return {(r.old and int(r.old), int(r.new)) for r in pairs}

    assert replaced(0, (1, "5", "b"), (1, "4", "a"), (2, "1", "a")) == {(None, 5), (None, 1)}
    for _ in range(2):
        assert replaced(1, (1, "9", "c"), (3, "2", "c")) == {(5, 9), (None, 2)}
    assert replaced(2, (1, "4", "a")) == {(9, 9)}
    # The stored versions are the only state.
    assert os.listdir(os.path.join(scratch_dir, "ckpt")) == ["reading-versions"]
