"""The two-station edge case: every rule of the rain series on a handful of rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fixtures import (
    EDGE_EXPECTED,
    EDGE_SAMPLES,
    STATION_A,
    edge_reading_rows,
    edge_sample_rows,
    readings_df,
    samples_df,
)
from gaugeflow.operators import analysis, fact, quality, rain, samples
from gaugeflow.sources import schemas
from gaugeflow.sources.readers import read_export_files

COLUMNS = [f.name for f in schemas.RAW_READINGS.fields]


def _write_export(path, header, rows):
    # Made-up export files in the gauge network's layout.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(";".join(header) + "\n")
        for r in rows:
            by_name = dict(zip(COLUMNS, r))
            fh.write(";".join("" if by_name[c] is None else str(by_name[c]) for c in header) + "\n")


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("exports")
    rows = edge_reading_rows()
    jan = [r for r in rows if r[-1].startswith("data_2024_01")]
    feb = [r for r in rows if r[-1].startswith("data_2024_02")]
    _write_export(os.path.join(folder, "data_2024_01_lot000.csv"), COLUMNS, jan)
    _write_export(os.path.join(folder, "data_2024_02_lot000.csv"), list(reversed(COLUMNS)), feb)
    raw = read_export_files(spark, f"{folder}/data_*.csv")
    daily = rain.daily_rain(raw)
    recency = rain.rain_recency(daily)
    current = samples.refine_samples(samples_df(spark, edge_sample_rows()))
    gold = fact.sample_fact(current, recency)
    return {"raw": raw, "daily": daily, "recency": recency, "samples": current, "gold": gold}


def test_export_files_read_by_header(edge):
    assert edge["raw"].count() == sum(1 for _ in edge_reading_rows())
    assert edge["raw"].where(F.col("source_file").startswith("data_2024_02")).count() == 1


def test_daily_and_recency_rules(edge):
    got = {
        (r.station_id, r.obs_date): (r.rain_mm, r.n_readings, r.coverage, r.rained, r.days_since_rain)
        for r in edge["recency"].collect()
    }
    assert got == EDGE_EXPECTED


def test_gold_keeps_missing_days_unknown(edge):
    rows = {r.sample_date: r for r in edge["gold"].collect()}
    assert len(rows) == 6
    gap = rows[dt.date(2024, 1, 4)]
    assert (gap.rain_mm, gap.rained, gap.days_since_rain, gap.n_readings, gap.coverage) == (None,) * 5


def test_completeness_counts_nulls(edge):
    got = {r.column_name: r.n_null for r in quality.completeness(edge["samples"]).collect()}
    assert got["salinity"] == 1 and got["tds"] == 2 and got["sample_date"] == 0


def test_missing_days_and_uncovered_samples(edge):
    missing = quality.missing_days(edge["daily"]).where(F.col("station_id") == STATION_A).count()
    assert missing == 25
    uncovered = [r.sample_date for r in quality.uncovered_samples(edge["samples"], edge["daily"]).collect()]
    assert uncovered == [dt.date(2024, 1, 4)]


def test_source_disagreement(edge):
    assert [r.sample_date for r in quality.source_disagreement(edge["gold"]).collect()] == [dt.date(2024, 1, 5)]


def test_outliers_use_tukey_fences(edge):
    long = samples.measurements_long(edge["samples"])
    got = {(r.parameter, r.value): (r.lower_fence, r.upper_fence) for r in quality.flag_outliers(long).collect()}
    assert got == {("salinity", 90.0): (0.0, 16.0), ("ph_kit", 5.0): (7.0, 7.0)}


def test_contrast_by_field_note(edge):
    long = samples.measurements_long(
        edge["gold"], keep=("sample_id", "station_id", "sample_date", "field_condition", "rained")
    )
    rows = analysis.wet_dry_contrast(long).where(
        (F.col("condition_source") == "field") & (F.col("parameter") == "salinity")
    )
    got = {r.condition: (r.min_value, r.max_value) for r in rows.collect()}
    assert got == {"dry": (4.0, 10.0), "wet": (8.0, 90.0)}


def test_rain_context_labels(edge):
    got = {r.sample_date.isoformat(): r.context for r in fact.rain_context(edge["gold"]).collect()}
    assert got == {day: ctx for day, *_, ctx in EDGE_SAMPLES}


def test_other_stations_do_not_change_a_station(spark, edge):
    alone = rain.rain_recency(rain.daily_rain(edge["raw"].where(F.col("station_id") == STATION_A)))
    with_b = edge["recency"].where(F.col("station_id") == STATION_A)
    assert sorted(alone.collect()) == sorted(with_b.collect())


def test_odd_cases_of_the_amount_and_day(spark):
    # Made up for the test: malformed amounts, a non-ISO date and a repeated row.
    base = (1, 9, "S", "C", "RJ", "-1,0", "-1,0")
    rows = [
        (*base, "2024-03-01 10:00:00", "1.234,5", "2024-03-01 10:05:00", "data_2024_03_lot000.csv"),
        (*base, "2024-03-01 11:00:00", "NaN", "2024-03-01 11:05:00", "data_2024_03_lot000.csv"),
        (*base, "01/03/2024 12:00", " 0,4", "2024-03-01 12:05:00", "data_2024_03_lot000.csv"),
        (*base, "01/03/2024 12:00", " 0,4", "2024-03-01 12:05:00", "data_2024_03_lot000.csv"),
        (*base, None, "0,2", "2024-03-01 12:05:00", "data_2024_03_lot000.csv"),
    ]
    day = rain.daily_rain(readings_df(spark, rows)).collect()
    assert [(r.obs_date, r.rain_mm, r.n_readings) for r in day] == [(dt.date(2024, 3, 1), 0.8, 4)]
