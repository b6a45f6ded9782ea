"""Sample rain in detail, filled series and warning thresholds on small made-up rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from fixtures import station_row, stations_df
from gaugeflow.operators import sample_rain, spatial, warning
from gaugeflow.operators.fact import antecedent_rain, sample_asof_rain, sample_rain_windows
from gaugeflow.plans.inputs import Inputs

DAY = dt.datetime(2024, 1, 5)


def _samples(spark, *rows):
    return spark.createDataFrame(
        list(rows), "sample_id long, station_id long, sample_date date, loaded_at timestamp_ntz"
    )


def _readings(spark, *rows):
    return spark.createDataFrame(
        list(rows),
        "reading_id long, station_id long, observed_at string, amount string, received_at string, source_file string",
    )


def test_wettest_hour_leaves_out_its_start_and_takes_the_first_of_equals(spark):
    samples = _samples(spark, (1, 7, DAY, DAY), (2, 8, DAY, DAY), (3, 7, DAY, DAY), (4, 7, None, DAY))
    times = spark.createDataFrame(
        [(1, " 12h00"), (1, "23:00"), (2, "09:30"), (3, "morning"), (4, "10:00")], "sample_id long, sampled_time string"
    )
    readings = _readings(
        spark,
        (1, 7, "2024-01-04 12:00:00", "90,0", None, "a"),  # exactly 24 hours before
        (2, 7, "2024-01-04 12:00:01", None, None, "a"),
        (3, 7, "2024-01-04 23:30:00", "2,0", None, "a"),
        (4, 7, "2024-01-05 00:30:00", "3,0", None, "a"),  # 60 minutes after the reading before it
        (5, 7, "2024-01-05 00:31:00", "0,0", None, "a"),
        (6, 7, "2024-01-05 11:00:00", "80,0", None, "a"),
        (6, 7, "2024-01-05 11:00:00", "1,0", None, "b"),  # exported again with another amount
        (7, 7, "2024-01-05 12:00:00", "3,0", None, "a"),
        (8, 7, "2024-01-05 12:00:01", "70,0", None, "a"),
    )
    got = {r.sample_id: r[2:] for r in sample_rain.sample_rain_intensity(samples, times, readings).collect()}
    assert got == {
        1: (DAY.replace(hour=12), 6, 3.0, DAY.replace(hour=0, minute=30)),
        2: (DAY.replace(hour=9, minute=30), 0, None, None),
    }


def test_rain_restated_after_the_load(spark):
    loaded = DAY.replace(hour=18)
    samples = _samples(spark, (1, 7, DAY, loaded), (2, 7, DAY, None), (3, 7, DAY, DAY.replace(day=9)), (4, 9, DAY, loaded))
    readings = _readings(
        spark,
        (1, 7, "2024-01-05 10:00:00", None, "2024-01-05 18:00:00", "a"),
        (2, 7, "2024-01-05 11:00:00", "0,04", "2024-01-05 18:00:01", "a"),
        (3, 7, "05/01/2024 11:10", "0,01", "2024-01-06 00:00:00", "b"),
    )
    got = {r.sample_id: r[3:] for r in sample_rain.restated_sample_rain(samples, readings).collect()}
    assert got == {1: (1, 3, None, 0.1, False, True), 2: (0, 3, None, 0.1, None, True)}


def test_lineage_adds_up_to_the_gold_rows(spark, odd):
    tables = Inputs(spark, odd)
    lineage = sample_rain.rain_lineage(tables.current_samples(), tables.readings())
    sums = lineage.groupBy("sample_id").agg(F.sum("n_rows").alias("n"), F.sum("amount_mm").alias("mm"))
    gold = tables.gold().select("sample_id", "n_readings", "rain_mm").join(sums, "sample_id", "left").collect()
    assert any(r.mm for r in gold)
    for row in gold:
        assert row.n == row.n_readings
        assert (row.mm is None) == (row.rain_mm is None) and abs((row.mm or 0) - (row.rain_mm or 0)) <= 0.0500001


def test_gap_days_take_rain_from_the_nearest_reliable_gauge(spark):
    stations = stations_df(spark, [station_row(1, 0.0, 0.0), station_row(2, 0.0, 0.1), station_row(3, 0.0, 0.05)])

    def day(station, number, rain, coverage="adequate"):
        return station, dt.date(2024, 1, number), rain, coverage

    daily = spark.createDataFrame(
        [
            day(1, 1, 4.0), day(1, 6, None),
            day(2, 2, 7.0), day(2, 3, 5.0), day(2, 4, 0.0),
            day(3, 2, 1.0), day(3, 3, 9.0, "low"), day(3, 4, 0.0),
            day(99, 1, 0.0), day(99, 3, 0.0),
        ],
        "station_id long, obs_date date, rain_mm double, coverage string",
    )
    got = {(r[0], r[1].day): r[2:] for r in spatial.continuous_daily_rain(daily, stations).collect()}
    assert got == {
        (1, 1): ("own", None, 4.0, True, 0),
        (1, 2): ("neighbor", 3, 1.0, True, 0),
        (1, 3): ("neighbor", 2, 5.0, True, 0),
        (1, 4): ("neighbor", 3, 0.0, False, 1),
        (1, 5): ("none", None, None, None, None),
        (1, 6): ("own", None, None, False, 3),
        (2, 2): ("own", None, 7.0, True, 0),
        (2, 3): ("own", None, 5.0, True, 0),
        (2, 4): ("own", None, 0.0, False, 1),
        (3, 2): ("own", None, 1.0, True, 0),
        (3, 3): ("own", None, 9.0, True, 0),
        (3, 4): ("own", None, 0.0, False, 1),
        (99, 1): ("own", None, 0.0, False, None),
        (99, 2): ("none", None, None, None, None),
        (99, 3): ("own", None, 0.0, False, None),
    }


def test_thresholds_equal_a_count_of_all_samples_over_many_blocks(spark):
    fact = spark.range(3000).select(
        ((F.col("id") * 37) % 1000 / 10 - 5).alias("rain_mm"), ((F.col("id") * 11) % 17).cast("double").alias("turbidity")
    )
    limits = spark.createDataFrame([("turbidity", 12.0), ("ph_kit", 1.0)], "parameter string, upper double")
    rows = [(r.rain_mm, r.turbidity > 12) for r in fact.collect()]
    thresholds = warning.warning_thresholds(fact, limits)
    got = {r.threshold_mm: r[1:5] for r in thresholds.collect()}
    assert len(got) == 1000
    for threshold, counts in got.items():
        warned = [e for rain, e in rows if rain >= threshold]
        hits, exceeding = sum(warned), sum(e for _, e in rows)
        alarms = len(warned) - hits
        assert counts == (hits, exceeding - hits, alarms, len(rows) - exceeding - alarms)
    plan = thresholds._jdf.queryExecution().optimizedPlan().toString()
    assert "windowspecdefinition(block" in plan and plan.count("windowspecdefinition(") == plan.count("windowspecdefinition(block")
    assert warning.warning_thresholds(fact.where("rain_mm > 1000"), limits).count() == 0
    unlimited = warning.warning_thresholds(fact, limits.where("upper = 1")).first()
    assert (unlimited.n_hits, unlimited.hit_rate, unlimited.skill) == (0, None, None)


def _history(spark):
    """Two samples of one station day, one without data before it, and daily rain with a gap."""
    samples = _samples(spark, (1, 7, DAY, DAY), (2, 7, DAY, DAY), (3, 8, DAY, DAY), (4, 7, None, DAY), (5, None, DAY, DAY))
    days = [(7, 5, 50.0), (7, 4, 1.5), (7, 2, None), (7, 1, 3.0), (8, 6, 9.0), (None, 4, 8.0)]
    rows = [(station, dt.date(2024, 1, day), rain, bool(rain), 0) for station, day, rain in days]
    schema = "station_id long, obs_date date, rain_mm double, rained boolean, days_since_rain int"
    return samples, spark.createDataFrame(rows, schema)


def _looked_up(found):
    """Rows by sample, after a check that no sample was repeated for each day it looks back to."""
    assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()
    return {r.sample_id: r[3:] for r in found.collect()}


def test_rain_windows_work_out_each_station_day_once(spark):
    nothing = (None,) * 5
    assert _looked_up(sample_rain_windows(*_history(spark))) == {
        1: (1.5, 1.5, 4.5, 4.5, 3.0), 2: (1.5, 1.5, 4.5, 4.5, 3.0), 3: nothing, 5: nothing
    }


def _cluster(spark, count):
    """Stations of three networks in a row, each about 0.1 km after the one before it."""
    networks = ("public", "agency", "project")
    return stations_df(spark, [station_row(i, 0.0, i / 1000) for i in range(1, count + 1)]).withColumn(
        "network", F.element_at(F.array(*map(F.lit, networks)), (F.col("station_id") % 3 + 1).cast("int"))
    )


def test_gap_days_ask_farther_gauges_only_if_the_nearest_have_nothing(spark, monkeypatch):
    monkeypatch.setattr(spatial, "_FIRST_ASKED", 2)
    day = dt.date(2024, 1, 1)
    rows = [(1, day + dt.timedelta(n), 0.0, "adequate") for n in (0, 3)] + [(2, day + dt.timedelta(1), 1.0, "adequate")]
    rows += [(20, day + dt.timedelta(n), 2.0, "adequate") for n in (1, 2)]
    daily = spark.createDataFrame(rows, "station_id long, obs_date date, rain_mm double, coverage string")
    got = spatial.continuous_daily_rain(daily, _cluster(spark, 20)).where("station_id = 1").collect()
    assert {r.obs_date.day: r.donor_station_id for r in got} == {1: None, 2: 2, 3: 20, 4: None}


def test_samples_meet_nearby_gauges_by_grid_cell(spark):
    days = [(3, 5, 7.0, "low"), (4, 5, 2.0, "adequate"), (5, 5, 9.0, "adequate"), (8, 5, 0.0, "low")]
    rows = [(station, dt.date(2024, 1, number), rain, rain > 0, coverage) for station, number, rain, coverage in days]
    recency = spark.createDataFrame(
        rows, "station_id long, obs_date date, rain_mm double, rained boolean, coverage string"
    )
    samples = _samples(spark, (1, 1, DAY, DAY), (2, 1, DAY, DAY), (3, 8, DAY, DAY), (4, 99, DAY, DAY), (5, 1, DAY.replace(day=6), DAY))
    found = spatial.neighbor_gauge_fill(samples, recency, _cluster(spark, 8))
    got = {r.sample_id: (r.donor_station_id, r.rain_mm, r.rained) for r in found.collect()}
    assert got == {1: (4, 2.0, True), 2: (4, 2.0, True), 5: (None, None, None)}
    # No join of days with pairs of stations, whose number grows with the density of gauges.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join") == 2


def test_agreement_sends_months_to_cells_and_not_to_pairs(spark):
    recency = spark.range(0, 12 * 40).select(
        (F.col("id") % 12 + 1).alias("station_id"),
        F.date_add(F.lit(dt.date(2024, 1, 10)), (F.col("id") / 12).cast("int")).alias("obs_date"),
        F.when(F.col("id") % 7 > 0, (F.col("id") % 5).cast("double")).alias("rain_mm"),
        (F.col("id") % 5 > 0).alias("rained"),
    ).where("(station_id + day(obs_date)) % 4 > 0")
    found = spatial.network_agreement(recency, _cluster(spark, 12))
    rows = {(r.station_id, r.obs_date): r for r in recency.collect()}
    got = {(r.station_a, r.station_b): (r.n_common_days, r.n_agree, round(r.mean_abs_diff_mm, 6)) for r in found.collect()}
    assert len(got) == 48
    for (a, b), counts in got.items():
        both = [(r, rows[b, day]) for (station, day), r in rows.items() if station == a and (b, day) in rows]
        off = [abs(x.rain_mm - y.rain_mm) for x, y in both if x.rain_mm is not None and y.rain_mm is not None]
        assert counts == (len(both), sum(x.rained == y.rained for x, y in both), round(sum(off) / len(off), 6))
    assert "(cell" in found._jdf.queryExecution().optimizedPlan().toString().split("Join Inner, (")[1]


def test_antecedent_rain_works_out_each_station_day_once(spark):
    assert _looked_up(antecedent_rain(*_history(spark))) == {
        1: (1.5, 4.5, 3), 2: (1.5, 4.5, 3), 3: (None, None, 0), 5: (None, None, 0)
    }


def test_latest_rain_is_found_once_for_each_station_day(spark):
    latest = (dt.date(2024, 1, 5), 0, 50.0, True, 0)
    assert _looked_up(sample_asof_rain(*_history(spark))) == {1: latest, 2: latest, 3: (None,) * 5, 5: (None,) * 5}


def test_wettest_hours_of_dense_readings_equal_a_search(spark):
    # Made-up readings of three days, some on full minutes or at the same second, some corrected downwards.
    rng = random.Random(5)
    seconds = [rng.randrange(3 * 1440) * 60 + rng.choice((0, 0, 1, 30, 59)) for _ in range(1500)]
    amounts = [rng.choice((None, 0, 0, 0, 2, 4, 6, -2)) for _ in seconds]
    start = DAY.replace(day=3)
    readings = [(start + dt.timedelta(seconds=s), mm) for s, mm in zip(seconds, amounts, strict=True)]
    rows = [(i, 7, str(t), None if mm is None else str(mm), None, "a") for i, (t, mm) in enumerate(readings)]
    clocks = ["00:00", "00:01", "07:59", "12:00", "23:59"]
    samples = _samples(spark, *[(i, 7, DAY, DAY) for i in range(len(clocks))])
    times = spark.createDataFrame(list(enumerate(clocks)), "sample_id long, sampled_time string")
    found = sample_rain.sample_rain_intensity(samples, times, _readings(spark, *rows))
    hour, got = dt.timedelta(hours=1), found.collect()
    assert len(got) == len(clocks)
    for r in got:
        near = [(t, mm) for t, mm in readings if r.sampled_at - 24 * hour < t <= r.sampled_at]
        totals = {t: sum(m or 0 for u, m in near if t - hour < u <= t) for t, mm in near if mm is not None}
        wettest = max(totals.values())
        assert r[3:] == (len(near), wettest, min(t for t, total in totals.items() if total == wettest))
    # No window over all readings of each sample.
    assert "windowspecdefinition(sample_id" not in found._jdf.queryExecution().optimizedPlan().toString()
