"""How well rain thresholds would have warned of water outside its limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BLOCKS = 64


def judged_samples(fact: DataFrame, limits: DataFrame, parameter: str, *others: str) -> DataFrame:
    """Rain, ``exceeds`` and the columns ``others`` of the samples with rain and a value of ``parameter``."""
    upper = limits.where(F.col("parameter") == parameter).select("parameter", "upper")
    return (
        fact.where(F.col(parameter).isNotNull() & F.col("rain_mm").isNotNull())
        .select(*others, "rain_mm", F.col(parameter).alias("value"), F.lit(parameter).alias("parameter"))
        .join(upper, "parameter", "left")
        .select(*others, "rain_mm", F.coalesce(F.col("value") > F.col("upper"), F.lit(False)).alias("exceeds"))
    )


def warning_thresholds(fact: DataFrame, limits: DataFrame, parameter: str = "turbidity") -> DataFrame:
    """One row for each distinct rain of the samples, judged as a threshold for a warning.

    A sample exceeds if its value is above the upper limit of ``parameter``, and
    is warned of if its rain reaches the threshold. Samples without a value or
    rain are left out. ``skill`` is the share of exceeding samples that are
    warned of, less that share of the others.

    The sums over all wetter samples run in blocks of rain amounts: inside a
    block by a window, and over the wetter blocks by their totals. So no task
    needs all thresholds, and only the edges of the blocks reach the driver.
    """
    judged = judged_samples(fact, limits, parameter)
    exceeds = F.col("exceeds")
    counts = (
        judged.groupBy("rain_mm").agg(F.count_if(exceeds).alias("hits"), F.count_if(~exceeds).alias("alarms")).checkpoint()
    )
    edges = sorted(set(counts.approxQuantile("rain_mm", [i / _BLOCKS for i in range(1, _BLOCKS)], 0.25 / _BLOCKS)))
    edge_list = F.array(*map(F.lit, edges)).cast("array<double>")
    blocks = counts.withColumn("block", F.size(F.filter(edge_list, lambda edge: edge <= F.col("rain_mm"))))

    totals = blocks.groupBy("block").agg(F.sum("hits").alias("hits"), F.sum("alarms").alias("alarms"))
    told = totals.select("*", F.explode(F.sequence(F.lit(0), F.lit(len(edges)))).alias("to"))
    wetter = F.col("block") > F.col("to")
    around = told.groupBy(F.col("to").alias("block")).agg(
        *(F.sum(F.when(wetter, F.col(c)).otherwise(0)).alias(f"wetter_{c}") for c in ("hits", "alarms")),
        *(F.sum(c).alias(f"all_{c}") for c in ("hits", "alarms")),
    )
    inside = Window.partitionBy("block").orderBy(F.desc("rain_mm"))
    summed = blocks.join(around, "block").select(
        F.col("rain_mm").alias("threshold_mm"),
        *((F.sum(c).over(inside) + F.col(f"wetter_{c}")).alias(c) for c in ("hits", "alarms")),
        "all_hits",
        "all_alarms",
    )
    hit_rate, alarm_rate = F.try_divide("hits", "all_hits"), F.try_divide("alarms", "all_alarms")
    return summed.select(
        "threshold_mm",
        F.col("hits").alias("n_hits"),
        (F.col("all_hits") - F.col("hits")).alias("n_misses"),
        F.col("alarms").alias("n_false_alarms"),
        (F.col("all_alarms") - F.col("alarms")).alias("n_quiet"),
        hit_rate.alias("hit_rate"),
        alarm_rate.alias("false_alarm_rate"),
        (hit_rate - alarm_rate).alias("skill"),
    )


def warning_backtest(fact: DataFrame, daily: DataFrame, limits: DataFrame, parameter: str = "turbidity") -> DataFrame:
    """Warnings replayed month by month, each with the threshold that had the most skill until then.

    A month's threshold is the rain of an earlier sample; the lowest wins ties.
    It is NULL, and nothing is warned of, until there were both exceeding
    samples and others. ``n_warning_days`` are the station days of the month
    with that much rain.

    Samples are first counted by month and rain. Only these counts, which the
    calendar and the scale of the gauges bound, go to each later month.
    """
    month = lambda day: F.trunc(day, "month").alias("month_start")
    counts = (
        judged_samples(fact, limits, parameter, "sample_date")
        .groupBy(month("sample_date"), "rain_mm")
        .agg(F.count_if("exceeds").alias("hits"), F.count_if(~F.col("exceeds")).alias("alarms"))
        .checkpoint()
    )
    months = [r[0] for r in counts.select("month_start").distinct().collect()]
    all_months = F.array(*map(F.lit, months)).cast("array<date>")
    known = (
        counts.select("*", F.explode(F.filter(all_months, lambda m: m > F.col("month_start"))).alias("later"))
        .groupBy(F.col("later").alias("month_start"), "rain_mm")
        .agg(F.sum("hits").alias("hits"), F.sum("alarms").alias("alarms"))
    )
    group = Window.partitionBy("month_start")
    wetter = group.orderBy(F.desc("rain_mm")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    exact = lambda c, over: F.sum(c).over(over).cast("decimal(19,0)")
    # Hit rate less false-alarm rate, times both totals of the month: whole numbers compare exactly.
    skill = exact("hits", wetter) * exact("alarms", group) - exact("alarms", wetter) * exact("hits", group)
    both = (F.sum("hits").over(group) > 0) & (F.sum("alarms").over(group) > 0)
    best = (
        known.select("month_start", "rain_mm", skill.alias("skill"), both.alias("both"))
        .where("both")
        .groupBy("month_start")
        .agg(F.max_by("rain_mm", F.struct("skill", -F.col("rain_mm"))).alias("threshold_mm"))
    )
    warned = F.coalesce(F.col("rain_mm") >= F.col("threshold_mm"), F.lit(False))
    total = lambda c, when: F.sum(F.when(when, F.col(c)).otherwise(0))
    outcome = counts.join(best, "month_start", "left").groupBy("month_start", "threshold_mm").agg(
        total("hits", warned).alias("n_hits"),
        total("hits", ~warned).alias("n_misses"),
        total("alarms", warned).alias("n_false_alarms"),
        total("alarms", ~warned).alias("n_quiet"),
    )
    days = daily.groupBy(month("obs_date"), "rain_mm").count().join(best, "month_start")
    warning_days = days.where(warned).groupBy("month_start").agg(F.sum("count").alias("n_warning_days"))
    return outcome.join(warning_days, "month_start", "left").fillna(0, ["n_warning_days"])
