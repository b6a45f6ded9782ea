"""The gold fact: each sample with the rain context of its station and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugeflow.columns import FACT_RAIN_COLUMNS, GOLD_COLUMNS
from gaugeflow.functions import parse as P

REPORT_COLUMNS = (
    "sample_id",
    "station_id",
    "sample_date",
    "field_condition",
    "ph_kit",
    "ph_probe",
    "dissolved_oxygen",
    "turbidity",
    "clarity",
    "conductivity",
    "salinity",
    "rain_mm",
    "rained",
    "coverage",
)


def days_of_samples(daily: DataFrame, samples: DataFrame) -> DataFrame:
    """Rows of a daily table whose station and day carry at least one sample.

    A semi-join with the samples' (station, day) keys. The key set is small
    next to a daily table of every station and day, so Catalyst can broadcast
    it (when its measured size allows) and filter the daily rows where they
    lie, without shuffling them.
    """
    keys = samples.where(F.col("sample_date").isNotNull()).select(
        "station_id", F.col("sample_date").alias("obs_date")
    )
    return daily.join(keys, ["station_id", "obs_date"], "left_semi")


def sample_fact(samples: DataFrame, recency: DataFrame) -> DataFrame:
    """Left join of samples to the recency row of the same station and day.

    The join is exact, not as-of: a sample on a day without gauge rows, with
    no date, or at an unknown station gets NULL in all five rain columns (a
    missing day is not a dry day). The rain flag comes from the recency table
    and is never filled. The recency rows are first reduced to the sampled
    station days (``days_of_samples``), so the final join meets a table no
    larger than the samples and the full daily history is never shuffled for it.
    """
    rain = days_of_samples(recency, samples).select(
        "station_id", F.col("obs_date").alias("sample_date"), *FACT_RAIN_COLUMNS
    )
    return samples.join(rain, ["station_id", "sample_date"], "left").select(*GOLD_COLUMNS)


def sample_report(fact: DataFrame, columns: tuple[str, ...] = REPORT_COLUMNS) -> DataFrame:
    """Main water and rain columns of every gold sample, in date order.

    NULL dates come first; station and sample id make the order total.
    """
    return fact.select(*columns).orderBy(
        F.col("sample_date").asc_nulls_first(),
        F.col("station_id").asc_nulls_first(),
        F.col("sample_id").asc_nulls_first(),
    )


def context_label(recent_days: int = 5) -> Column:
    """Rain context of a gold row, tested in order.

    ``same_day`` when the gauge flag is true or the field note says wet (the
    note alone suffices); ``unknown`` when days-since is NULL; ``recent`` up to
    ``recent_days``; otherwise ``dry``.
    """
    return (
        F.when(
            F.coalesce(F.col("rained"), F.lit(False))
            | F.coalesce(F.col("field_condition") == F.lit("wet"), F.lit(False)),
            F.lit("same_day"),
        )
        .when(F.col("days_since_rain").isNull(), F.lit("unknown"))
        .when(F.col("days_since_rain") <= F.lit(recent_days), F.lit("recent"))
        .otherwise(F.lit("dry"))
    )


def rain_context(fact: DataFrame, recent_days: int = 5) -> DataFrame:
    """Label every gold sample ``same_day``, ``recent``, ``dry`` or ``unknown``."""
    return fact.select(
        "sample_id", "station_id", "sample_date", context_label(recent_days).alias("context")
    )


def sampling_rain_coincidence(fact: DataFrame, recent_days: int = 5) -> DataFrame:
    """Per station and month: sampling days by rain context."""
    labelled = fact.where(F.col("sample_date").isNotNull()).select(
        "station_id",
        P.month_start("sample_date").alias("month_start"),
        context_label(recent_days).alias("context"),
    )

    def n(label: str) -> Column:
        return F.count_if(F.col("context") == F.lit(label))

    return labelled.groupBy("station_id", "month_start").agg(
        F.count(F.lit(1)).alias("n_samples"),
        n("same_day").alias("n_same_day"),
        n("recent").alias("n_recent"),
        n("dry").alias("n_dry"),
        n("unknown").alias("n_unknown"),
    )


def _days_before(farthest: int, nearest: int) -> WindowSpec:
    """Rows of the station from ``farthest`` to ``nearest`` days before a row's own day."""
    return Window.partitionBy("station_id").orderBy(F.unix_date("obs_date")).rangeBetween(-farthest, -nearest)


#: Tells daily rows from the sampled days next to them.
_RECORDED = "sampled IS NULL"


def _at_sampled_days(samples: DataFrame, daily: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Dated samples with ``columns``, expressions over windows of their station's daily rows.

    Each sampled station day is worked out once, whatever its number of
    samples, and stands among the daily rows of its station. So no row is
    repeated for the days it looks back to, and a window partition is bounded
    by the length of the record.
    """
    dated = samples.where(F.col("sample_date").isNotNull()).select("sample_id", "station_id", "sample_date")
    asked = dated.select("station_id", F.col("sample_date").alias("obs_date"), F.lit(True).alias("sampled")).distinct()
    found = (
        daily.unionByName(asked, allowMissingColumns=True)
        .select("station_id", F.col("obs_date").alias("sample_date"), "sampled", *[c.alias(n) for n, c in columns.items()])
        .where("sampled")
        .drop("sampled")
    )
    return dated.join(found, ["station_id", "sample_date"], "left").select(*dated.columns, *columns)


def sample_asof_rain(samples: DataFrame, recency: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Latest recency row of the sample's station within the lookback, on or before the day."""
    rain = recency.select("station_id", "obs_date", "rain_mm", "rained", "days_since_rain")
    row = F.when(F.expr(_RECORDED), F.struct("obs_date", "rain_mm", "rained", "days_since_rain"))
    latest = F.last(row, ignorenulls=True).over(_days_before(lookback_days, 0))
    return _at_sampled_days(samples, rain, {"b": latest}).select(
        "sample_id",
        "station_id",
        "sample_date",
        F.col("b.obs_date").alias("asof_date"),
        F.datediff("sample_date", F.col("b.obs_date")).alias("lag_days"),
        F.col("b.rain_mm").alias("rain_mm"),
        F.col("b.rained").alias("rained"),
        F.col("b.days_since_rain").alias("days_since_rain"),
    )


def _rain_before(days: int) -> Column:
    """Exact total of the given number of days before a row's own day."""
    return F.sum(P.exact("rain_mm")).over(_days_before(days, 1)).cast("double")


def antecedent_rain(samples: DataFrame, daily: DataFrame) -> DataFrame:
    """Rain at the sample's station in the 3 and 7 days before the sampling day.

    The sampling day itself is excluded. Sums are exact and NULL when no day
    in the window has a total; ``days_with_data_7d`` counts daily rows.
    """
    recorded = F.count_if(F.expr(_RECORDED)).over(_days_before(7, 1)).cast("int")
    columns = {"rain_prev_3d": _rain_before(3), "rain_prev_7d": _rain_before(7), "days_with_data_7d": recorded}
    found = _at_sampled_days(samples, daily.select("station_id", "obs_date", "rain_mm"), columns)
    return found.withColumn("days_with_data_7d", F.coalesce("days_with_data_7d", F.lit(0)))


def sample_rain_windows(samples: DataFrame, daily: DataFrame, windows: tuple[int, ...] = (1, 3, 7, 30)) -> DataFrame:
    """Rain at the sample's station in several windows before the sampling day.

    For each dated current sample and each window of ``w`` days (the sampling
    day excluded), ``rain_prev_<w>d`` is the exact total of the daily rows in
    it (NULL when none has a total); ``wettest_day_7d_mm`` is the largest
    daily total of the 7 days before.
    """
    columns = {f"rain_prev_{w}d": _rain_before(w) for w in windows}
    columns["wettest_day_7d_mm"] = F.max("rain_mm").over(_days_before(7, 1))
    return _at_sampled_days(samples, daily.select("station_id", "obs_date", "rain_mm"), columns)
