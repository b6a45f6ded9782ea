"""Reloads, corrections and duplicates on small made-up deliveries."""

import os

from pyspark.sql import functions as F

from fixtures import sample_row, samples_df
from gaugeflow.operators import fact, forecast, quality, rain, samples
from gaugeflow.sources.readers import read_csv_inferred, read_sample_sheets


def _deliveries(spark):
    # Made up for the test: sample 1 has salinity and tds swapped in load 1 and
    # fixed in load 3; sample 2 is new in load 3; samples 3 and 4 share a day.
    rows = [
        sample_row(1, 1, 7, "2024-01-02", "dry", {"salinity": "10", "tds": "90"}),
        sample_row(3, 1, 7, "2024-01-05", "wet", {"ph_kit": "7"}),
        sample_row(4, 2, 7, "2024-01-05", "dry", {"ph_kit": "6"}),
        sample_row(1, 3, 7, "2024-01-02", "dry", {"salinity": "90", "tds": "10"}),
        sample_row(1, 3, 7, "2024-01-02", "dry", {"salinity": "90", "tds": "10"}),
        sample_row(2, 3, 7, "2024-01-03", " WET", {"turbidity": "12,5"}),
    ]
    return samples_df(spark, rows)


def test_swapped_values_are_found(spark):
    got = samples.swapped_value_corrections(_deliveries(spark)).collect()
    assert [(r.sample_id, r.old_load_id, r.new_load_id, r.old_salinity, r.old_tds) for r in got] == [
        (1, 1, 3, "10", "90")
    ]


def test_snapshot_diff_of_a_load(spark):
    got = quality.snapshot_diff(_deliveries(spark), 3).collect()
    rows = {(r.sample_id, r.column_name, r.old_value, r.new_value, r.change) for r in got}
    assert rows == {
        (1, "salinity", "10", "90", "changed"),
        (1, "tds", "90", "10", "changed"),
        (2, None, None, None, "added"),
    }
    assert quality.latest_changing_load(_deliveries(spark)) == 3


def test_versions_list_changed_columns(spark):
    got = {(r.sample_id, r.load_id): r for r in samples.sample_versions(_deliveries(spark)).collect()}
    assert len(got) == 5
    assert got[(1, 3)].changed_columns == ["salinity", "tds"]
    assert got[(1, 1)].changed_columns == [] and got[(1, 1)].valid_to == got[(1, 3)].valid_from
    assert got[(1, 3)].is_current and not got[(1, 1)].is_current


def test_duplicate_station_days(spark):
    current = samples.refine_samples(_deliveries(spark))
    got = [(r.station_id, r.sample_date.isoformat(), r.n_samples) for r in quality.duplicate_keys(current).collect()]
    assert got == [(7, "2024-01-05", 2)]
    assert current.where(F.col("sample_id") == 2).first().field_condition == "wet"
    assert current.where(F.col("sample_id") == 2).first().turbidity == 12.5


def test_sample_sheets_by_header_and_inferred_scan(spark, scratch_dir):
    path = os.path.join(scratch_dir, "sheet.csv")
    # Made-up sheet with its own column order and a quoted note holding a comma.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("load_id,sample_id,station_id,loaded_at,sample_date,ph_kit,collector_notes\n")
        fh.write('1,10,7,2024-03-01 08:00:00,2024-01-02,7,"muddy, after storm"\n')
        fh.write("1,11,7,2024-03-01 08:00:00,03/01/2024,,\n")
    sheets = read_sample_sheets(spark, path).orderBy("sample_id").collect()
    assert [(r.sample_id, r.ph_kit, r.collector_notes) for r in sheets] == [
        (10, "7", "muddy, after storm"),
        (11, None, None),
    ]
    inferred = read_csv_inferred(spark, path)
    assert dict(inferred.dtypes)["sample_id"] == "int"


def _assert_rows_are_dealt_before_they_are_sorted(df):
    """No task that reads a table sorts it: a file may hold all samples."""
    for below in df._jdf.queryExecution().executedPlan().toString().split("Exchange ")[1:]:
        read, scan, _ = below.partition("Scan ")
        assert not scan or "Sort" not in read


def test_latest_loads_are_picked_after_the_rows_are_dealt(spark):
    latest = samples.latest_loads(_deliveries(spark))
    _assert_rows_are_dealt_before_they_are_sorted(latest)
    highest = {r[0]: r[1] for r in _deliveries(spark).groupBy("sample_id").agg({"load_id": "max"}).collect()}
    assert highest and {r.sample_id: r.load_id for r in latest.collect()} == highest


def _daily(spark):
    return spark.sql("SELECT 7L AS station_id, DATE'2024-01-01' AS obs_date, 2.5D AS rain_mm, 24L AS n_readings, 'adequate' AS coverage")


def test_rain_up_to_a_sample_does_not_sort_samples_where_they_are_read(spark):
    found = fact.sample_asof_rain(samples.refine_samples(_deliveries(spark)), rain.rain_recency(_daily(spark)))
    _assert_rows_are_dealt_before_they_are_sorted(found)
    assert {r.sample_id: (r.lag_days, r.rain_mm) for r in found.collect()} == {1: (1, 2.5), 2: (2, 2.5), 3: (4, 2.5), 4: (4, 2.5)}


def test_forecast_features_do_not_sort_samples_where_they_are_read(spark):
    gold = fact.sample_fact(samples.refine_samples(_deliveries(spark)), rain.rain_recency(_daily(spark)))
    features = forecast.forecast_features(gold, _daily(spark))
    _assert_rows_are_dealt_before_they_are_sorted(features)
    assert {r.sample_id: r.rain_prev_3d for r in features.collect()} == {1: 2.5, 2: 2.5, 3: None, 4: None}
