"""Files with odd headers, late rain, restarts, moved samples and clock changes."""

import datetime as dt
import os

import pytest

from gaugeflow.functions import parse as P
from gaugeflow.operators import quality
from gaugeflow.sources.lake import Lake
from gaugeflow.sources.publish import publish_by_month, read_published, with_month_partitions
from gaugeflow.sources.readers import read_export_files


def write(path, text):
    with open(path, "w", encoding="utf-8") as file:
        file.write(text)


def test_extra_columns_load_and_missing_headers_raise(spark, scratch_dir):
    for n in (9, 25):
        extra = ";".join(f"x{i}" for i in range(n))
        write(f"{scratch_dir}/a{n}.csv", f"{extra};station_id;amount;source_file\n{extra};{n};0,2;f\n")
    got = read_export_files(spark, f"{scratch_dir}/*.csv").collect()
    assert sorted((r.station_id, r.amount, r.source_file) for r in got) == [(9, "0,2", "f"), (25, "0,2", "f")]
    write(f"{scratch_dir}/b.csv", "1;2;3\n")
    with pytest.raises(ValueError, match="b.csv"):
        read_export_files(spark, f"{scratch_dir}/*.csv")


def test_lake_finds_its_tables_in_a_new_catalog(spark, scratch_dir):
    Lake(spark, scratch_dir, "first").write(spark.range(3), "silver", "t")
    Lake(spark, scratch_dir, "first").write(spark.range(5), "silver", "t")
    os.makedirs(f"{scratch_dir}/silver/t/v-99999999999999999999-stopped")
    later = Lake(spark, scratch_dir, "second")
    assert later.exists("silver", "t") and later.read("silver", "t").count() == 5
    assert not later.exists("silver", "other")


def test_sample_that_moves_to_another_month_is_published_once(spark, scratch_dir):
    path = f"{scratch_dir}/gold"
    for day in (dt.date(2024, 5, 3), dt.date(2024, 6, 3)):
        rows = spark.createDataFrame([(1, day), (2, dt.date(2024, 6, 1))], "sample_id long, sample_date date")
        publish_by_month(rows, path)
        schema = with_month_partitions(rows, "sample_date").schema
        got = read_published(spark, path, schema).select("sample_id", "sample_date").collect()
        assert sorted(map(tuple, got)) == [(1, day), (2, dt.date(2024, 6, 1))]


def test_times_ignore_the_session_zone(spark):
    df = spark.createDataFrame([("2024-03-10 02:30:00", "2024-03-10 03:30:05")], "a string, b string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            start, end = P.local_time("a"), P.arrival_time("b")
            row = df.select(P.hour_start(start).cast("string"), P.seconds_between(start, end)).first()
            assert tuple(row) == ("2024-03-10 02:00:00", 3605)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_value_on_a_fence_is_no_outlier(spark):
    values = [6.3, 7.5, 8.7, 9.9, 11.1, 15.9]
    df = spark.createDataFrame([(i, 1, "p", v) for i, v in enumerate(values)], "sample_id int, station_id int, parameter string, value double")
    row = quality.flag_outliers(df, k=0.0).collect()
    assert {r.value for r in row} == {6.3, 7.5, 11.1, 15.9} - {r.lower_fence for r in row} - {r.upper_fence for r in row}


def test_names_keep_ordinal_signs(spark):
    df = spark.createDataFrame([(" 1º Lóte ",)], "name string")
    assert df.select(quality.fold_name("name")).first()[0] == "1º lote"
