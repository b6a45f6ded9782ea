"""Layer refresh: rerun idempotence, atomic steps, resume, comments and schema checks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gaugeflow.columns import GOLD_COLUMNS
from gaugeflow.plans.layer_jobs import column_comments, table_comments
from gaugeflow.plans.layers import COLUMN_COMMENTS, STEPS, TABLE_COMMENTS, Refresh
from gaugeflow.sources.lake import Lake, SchemaMismatch
from gaugeflow.sources.publish import publish_by_month, read_published, with_month_partitions
from gaugeflow.sources.readers import RawTables


def _refresh(spark, folder, base, **kw):
    raw = RawTables.in_folder(folder)
    lake = Lake.fresh(spark, base)
    return Refresh(lake, raw.gauge_readings(spark), raw.water_samples(spark), **kw)


def _rows(df, drop=("ingested_at",)):
    return sorted(df.drop(*drop).collect())


def test_rerun_gives_the_same_tables(spark, sf0001, scratch_dir):
    r = _refresh(spark, sf0001, scratch_dir)
    r.run()
    first = {s: _rows(r.table(s)) for s in STEPS}
    r.run()
    for step in STEPS:
        assert _rows(r.table(step)) == first[step], step
    gold = r.table("gold_sample_fact")
    assert gold.columns == list(GOLD_COLUMNS)
    assert gold.count() == gold.select("sample_id").distinct().count()


def test_comments_survive_overwrite(spark, sf0001, scratch_dir):
    r = _refresh(spark, sf0001, scratch_dir)
    r.run()
    r.run()
    stored = r.lake.column_comments("gold", "gold_sample_fact")
    assert stored["rain_mm"] == COLUMN_COMMENTS["rain_mm"]
    assert r.lake.table_comment("silver", "silver_daily_rain") == TABLE_COMMENTS["silver_daily_rain"]


def test_given_comments_are_listed_and_survive_an_overwrite(spark, sf0001, scratch_dir):
    r = _refresh(spark, sf0001, scratch_dir)
    listed = column_comments(r, [("rain_mm", "first text"), ("rain_mm", "last text")]).collect()
    texts = {(x.table_name, x.column_name): x.comment for x in listed}
    assert texts["gold_sample_fact", "rain_mm"] == texts["silver_daily_rain", "rain_mm"] == "last text"
    assert texts["gold_sample_fact", "sample_id"] is None
    r.column_comments = {}
    tables = {x.table_name: x.comment for x in table_comments(r, {"rain_recency": "days since rain"}).collect()}
    assert tables["rain_recency"] == "days since rain"
    assert r.lake.column_comments("gold", "gold_sample_fact")["rain_mm"] == "last text"


def test_failed_step_keeps_previous_version_and_resumes(spark, sf0001, scratch_dir):
    r = _refresh(spark, sf0001, scratch_dir, run_ts=dt.datetime(2025, 1, 1))
    before = _rows(r.run(), drop=())
    good = r.raw_samples
    # A delivery whose rows cannot be read stops the silver step mid-write.
    r.raw_samples = good.withColumn("site_name", F.raise_error(F.lit("broken delivery")))
    with pytest.raises(Exception):
        r.run()
    assert _rows(r.table("gold_sample_fact"), drop=()) == before
    r.raw_samples = good
    after = _rows(r.run(resume_from="bronze_samples"), drop=())
    assert after == before


def test_overwrite_refuses_a_changed_schema(spark, scratch_dir):
    lake = Lake.fresh(spark, scratch_dir)
    lake.write(spark.range(3), "silver", "t")
    with pytest.raises(SchemaMismatch):
        lake.write(spark.range(3).selectExpr("cast(id as int) as id"), "silver", "t")
    lake.write(spark.range(3).selectExpr("cast(id as int) as id"), "silver", "t", replace_schema=True)
    assert lake.read("silver", "t").schema["id"].dataType.simpleString() == "int"


def test_publish_by_month_rewrites_only_changed_months(spark, sf0001, scratch_dir):
    r = _refresh(spark, sf0001, scratch_dir)
    gold = r.run()
    path = f"{scratch_dir}/published"
    first = publish_by_month(gold, path)
    assert len(first) > 1
    assert publish_by_month(gold, path) == []
    one = gold.where(F.col("sample_date").isNotNull()).orderBy("sample_id").first()
    changed = gold.withColumn(
        "salinity", F.when(F.col("sample_id") == one.sample_id, F.lit(-1.0)).otherwise(F.col("salinity"))
    )
    assert publish_by_month(changed, path) == [(one.sample_date.year, one.sample_date.month)]
    back = read_published(spark, path, with_month_partitions(gold).schema)
    assert back.count() == gold.count()
    assert back.where(F.col("salinity") == -1.0).count() == 1
