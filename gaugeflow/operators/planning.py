"""Long-term trends of the water, and where further samples are worth taking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def seasonal_trend(long: DataFrame) -> DataFrame:
    """Whether each parameter rises or falls over the years at each station.

    Compares all values of one calendar month with those of the same month in
    earlier years, so neither seasons nor extreme values matter. ``trend`` is
    rises less falls as a share of all pairs, from -1 to 1.

    No pairs are made. Counts of equal values go once to each later year of
    their month, where a running sum in order of value tells how many earlier
    values lie below: the work grows with values times years.
    """
    season = ["station_id", "parameter", "month"]
    counts = (
        long.where(F.col("sample_date").isNotNull())
        .groupBy("station_id", "parameter", F.month("sample_date").alias("month"), F.year("sample_date").alias("year"), "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    years = F.collect_set("year").over(Window.partitionBy(*season))
    told = counts.withColumn("years", years).select(
        *season, "value", "year", "n", F.explode(F.filter("years", lambda y: y >= F.col("year"))).alias("in_year")
    )
    own = F.col("year") == F.col("in_year")
    levels = told.groupBy(*season, "in_year", "value").agg(
        F.sum(F.when(own, F.col("n")).otherwise(0)).alias("now"),
        F.sum(F.when(own, 0).otherwise(F.col("n"))).alias("same"),
    )
    group = Window.partitionBy(*season, "in_year")
    upto = F.sum("same").over(group.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = levels.select("*", upto.alias("upto"), F.sum("same").over(group).alias("earlier"))
    sums = ranked.groupBy("station_id", "parameter").agg(
        F.sum(F.col("now") * (F.col("upto") - F.col("same"))).alias("n_rises"),
        F.sum(F.col("now") * (F.col("earlier") - F.col("upto"))).alias("n_falls"),
        F.sum(F.col("now") * F.col("same")).alias("n_ties"),
    )
    pairs = F.col("n_rises") + F.col("n_falls") + F.col("n_ties")
    return sums.where(pairs > 0).withColumn("trend", (F.col("n_rises") - F.col("n_falls")) / pairs)


def rain_sampling_plan(recency: DataFrame, fact: DataFrame) -> DataFrame:
    """Per station and calendar month: how likely rain is, and how many rainy-day samples are lacking.

    ``visits_needed`` is how many visits on fixed dates would yield the lacking
    samples on average; NULL if it never rained in that month.
    """
    days = recency.groupBy("station_id", F.month("obs_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_days"), F.avg(F.col("rained").cast("int")).alias("wet_day_share")
    )
    taken = fact.groupBy("station_id", F.month("sample_date").alias("month")).agg(
        F.count_if("rained").alias("n_wet_samples"), F.count_if(~F.col("rained")).alias("n_dry_samples")
    )
    planned = days.join(taken, ["station_id", "month"], "left").fillna(0, ["n_wet_samples", "n_dry_samples"])
    needed = F.greatest(F.col("n_dry_samples") - F.col("n_wet_samples"), F.lit(0).cast("long"))
    visits = F.when(F.col("wet_samples_needed") == 0, 0.0).otherwise(F.try_divide("wet_samples_needed", "wet_day_share"))
    return planned.withColumn("wet_samples_needed", needed).withColumn("visits_needed", visits)
