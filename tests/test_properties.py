"""Laws that hold on any input: counts add up, flags agree, keys stay unique."""

import os

import pytest
from pyspark.sql import functions as F

from data_folders import data_root
from gaugeflow.functions import parse as P
from gaugeflow.operators import quality, rain
from gaugeflow.plans.inputs import Inputs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def inputs(request, spark):
    return Inputs(spark, os.path.join(data_root(), request.param))


def test_gold_has_one_row_per_current_sample(inputs):
    gold = inputs.gold()
    n_samples = inputs.samples().select("sample_id").distinct().count()
    assert gold.count() == n_samples == gold.select("sample_id").distinct().count()


def test_daily_counts_add_up_to_dated_rows(inputs):
    dated = inputs.readings().where(P.day_of("observed_at").isNotNull()).count()
    assert inputs.daily().agg(F.sum("n_readings")).first()[0] == dated


def test_days_since_is_zero_exactly_on_rainy_days(inputs):
    rec = inputs.recency()
    assert rec.where(F.col("rained") != (F.col("days_since_rain") == 0)).count() == 0
    assert rec.where(F.col("days_since_rain") < 0).count() == 0


def test_dedup_never_counts_more(inputs):
    full = inputs.daily().select("station_id", "obs_date", F.col("n_readings").alias("full"))
    dedup = rain.daily_rain_dedup(inputs.readings())
    joined = dedup.join(full, ["station_id", "obs_date"], "left")
    assert joined.where(F.col("full").isNull() | (F.col("n_readings") > F.col("full"))).count() == 0


def test_quarantine_reasons_are_exclusive(inputs):
    q = quality.quarantine_readings(inputs.readings(), inputs.stations())
    assert set(r.reason for r in q.select("reason").distinct().collect()) <= {
        "no_day", "bad_amount", "negative_amount", "unknown_station",
    }
    assert q.count() <= inputs.readings().count()


def test_coverage_months_partition_the_span(inputs):
    cov = quality.coverage_by_station_month(inputs.daily())
    assert cov.where(F.col("adequate_days") + F.col("low_days") != F.col("days_with_data")).count() == 0
    span = inputs.daily().groupBy("station_id").agg(
        (F.datediff(F.max("obs_date"), F.min("obs_date")) + 1).alias("span")
    )
    totals = cov.groupBy("station_id").agg((F.sum("days_with_data") + F.sum("missing_days")).alias("t"))
    assert totals.join(span, "station_id").where(F.col("t") != F.col("span")).count() == 0
