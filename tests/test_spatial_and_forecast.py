"""Nearby-station pairs against brute force, and the turbidity forecast on held-out samples."""

import math
import os

import numpy as np
from pyspark.sql import functions as F

from data_folders import data_root
from fixtures import station_row, stations_df
from gaugeflow.operators.forecast import forecast_features, turbidity_forecast, with_alerts
from gaugeflow.operators.spatial import nearby_pairs
from gaugeflow.plans.inputs import Inputs


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_nearby_pairs_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    # Made-up register: a dense cluster, points across the antimeridian and near a pole.
    coords = [(-22.5 + rng.normal(0, 0.1), -43.2 + rng.normal(0, 0.1)) for _ in range(60)]
    coords += [(10.0, 179.99), (10.0, -179.99), (89.99, 0.0), (89.99, 180.0), (0.0, 0.0)]
    rows = [station_row(i + 1, lat, lon) for i, (lat, lon) in enumerate(coords)]
    got = {(r.station_a, r.station_b) for r in nearby_pairs(stations_df(spark, rows), 10.0).collect()}
    want = {
        (i + 1, j + 1)
        for i, a in enumerate(coords)
        for j, b in enumerate(coords)
        if i != j and _haversine(a, b) <= 10.0
    }
    assert got == want
    assert (61, 62) in got and (63, 64) in got


def test_forecast_beats_the_no_rain_baseline_on_held_out_samples(spark):
    i = Inputs(spark, os.path.join(data_root(), "sf0.1"))
    out = turbidity_forecast(i.gold(), i.daily(), i.limits()).cache()
    dated = i.gold().where(F.col("sample_date").isNotNull()).count()
    assert out.count() == dated
    assert out.where((F.col("p_exceed") < 0) | (F.col("p_exceed") > 1)).count() == 0
    pdf = out.where(F.col("turbidity").isNotNull()).select("split", "turbidity", "predicted_turbidity").toPandas()
    train, test = pdf[pdf.split == "train"], pdf[pdf.split == "test"]
    assert len(train) > 0 and len(test) > 0
    y = np.log1p(test.turbidity.to_numpy())
    model_rmse = np.sqrt(np.mean((np.log1p(test.predicted_turbidity.to_numpy()) - y) ** 2))
    base_rmse = np.sqrt(np.mean((np.log1p(train.turbidity.to_numpy()).mean() - y) ** 2))
    assert model_rmse < base_rmse
    out.unpersist()


def _skill(rows):
    """Share of exceeding samples with an alert, less that share of the others."""
    share = lambda exceeds: np.mean([r.alert for r in rows if r.exceeds is exceeds])
    return share(True) - share(False)


def test_alerts_find_exceedances_on_held_out_samples(spark):
    i = Inputs(spark, os.path.join(data_root(), "sf0.1"))
    dated = sorted(r[0] for r in i.gold().where("turbidity IS NOT NULL AND sample_date IS NOT NULL").select("sample_date").collect())
    out = turbidity_forecast(i.gold(), i.daily(), i.limits(), holdout_from=dated[len(dated) * 2 // 5])
    later = out.where("split = 'test' AND exceeds IS NOT NULL").select("exceeds", "alert").collect()
    assert sum(r.exceeds for r in later) >= 10
    assert _skill(later) > 0.2


def test_alerts_on_rare_exceedances_after_heavy_rain(spark):
    # Made-up samples: one in a hundred exceeds, all of them after heavy rain.
    rng = np.random.default_rng(3)
    rows = []
    for k in range(2000):
        heavy = k % 50 == 0
        rain = 3.5 if heavy else float(rng.uniform(0, 2))
        rows.append(("train" if k < 1000 else "test", rain, rain, 0.0, heavy and k % 100 == 0))
    rows += [("train", 0.0, 0.0, 1.0, None), ("test", 3.5, 3.5, 0.0, None)]
    schema = "split string, rain_same_day double, rain_prev_3d_mm double, no_gauge_row double, exceeds boolean"
    df = spark.createDataFrame(rows, schema)
    got = with_alerts(df).collect()
    assert len(got) == len(rows) and all(r.alert == (r.rain_same_day == 3.5) for r in got)
    quiet = with_alerts(df.withColumn("exceeds", F.lit(False))).select("risk", "alert").distinct().collect()
    assert [tuple(r) for r in quiet] == [(None, None)]


def test_forecast_features_do_not_repeat_samples_for_the_days_before(spark):
    i = Inputs(spark, os.path.join(data_root(), "sf0.001"))
    features = forecast_features(i.gold(), i.daily())
    assert "Generate" not in features._jdf.queryExecution().optimizedPlan().toString()
    assert features.where("rain_prev_7d >= 0").count() > 0
