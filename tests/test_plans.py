"""Physical plans: pushdown, pruning, partial aggregation, no single-partition windows."""

import os

from pyspark.sql import functions as F

from data_folders import data_root
from gaugeflow.operators import quality, rain, spatial
from gaugeflow.plans.inputs import Inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _inputs(spark):
    return Inputs(spark, os.path.join(data_root(), "sf0.01"))


def test_station_filter_reaches_the_scan(spark):
    daily = rain.daily_rain(_inputs(spark).readings(), stations=[3200001])
    plan = _plan(daily)
    assert "PushedFilters: [In(station_id" in plan or "PushedFilters: [IsNotNull(station_id), EqualTo(station_id" in plan


def test_daily_rain_reads_three_columns_and_aggregates_map_side(spark):
    plan = _plan(_inputs(spark).daily())
    assert "ReadSchema: struct<station_id:bigint,observed_at:string,amount:string>" in plan
    assert plan.count("HashAggregate") >= 2


def test_recency_window_is_partitioned_by_station(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(_inputs(spark).recency())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SinglePartition" not in plan
    assert "hashpartitioning(station_id" in plan


def test_core_layers_run_without_python(spark):
    i = _inputs(spark)
    for df in (i.daily(), i.recency(), i.gold(), i.long_gold()):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_results_do_not_depend_on_partitioning(spark):
    i = _inputs(spark)
    one = rain.rain_recency(rain.daily_rain(i.readings().coalesce(1)))
    many = rain.rain_recency(rain.daily_rain(i.readings().repartition(13, F.rand(3))))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_gold_join_reduces_the_daily_rows_first(spark):
    plan = _plan(_inputs(spark).gold())
    assert "LeftSemi" in plan and "LeftOuter" in plan


def test_station_reports_scan_the_readings_once(spark):
    i = _inputs(spark)
    cover = quality.coverage_by_station_month(i.daily())
    fill = spatial.neighbor_gauge_fill(i.current_samples(), i.recency(), i.stations())
    for df in (cover, fill):
        assert _plan(df).count("observed_at:string") == 1


def test_reading_repeats_shuffle_no_values(spark):
    plan = _plan(quality.reading_repeats(_inputs(spark).readings()))
    assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan


def test_times_are_parsed_once_for_each_reading(spark):
    assert _plan(quality.delays_of_readings(_inputs(spark).readings())).count("RLIKE(received_at") == 1
