"""Rain series: daily totals, recency, and the reports built on them.

Scale notes. The raw readings are by far the largest input. Every rollup of
them aggregates on a key that includes the day or the hour, so Spark combines
rows map-side (partial aggregation) and a hot station is spread over many
shuffle partitions, one per day. Windows run only on daily rows, partitioned
by station: a station has at most one row per calendar day, so a window
partition is bounded by the length of the record (about 1,100 rows for three
years), however many raw readings the station sends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions import parse as P


def parsed_readings(raw: DataFrame) -> DataFrame:
    """Raw reading rows with ``obs_date`` (day as written) and exact ``amount_mm``."""
    return raw.select(
        "*",
        P.day_of("observed_at").alias("obs_date"),
        P.parse_decimal("amount").alias("amount_mm"),
    )


def coverage_class(n: Column, min_readings: int = 5) -> Column:
    """``low`` below ``min_readings`` readings in the day, else ``adequate``."""
    return F.when(n < F.lit(min_readings), F.lit("low")).otherwise(F.lit("adequate"))


def _rollup_days(parsed: DataFrame, min_readings: int) -> DataFrame:
    daily = (
        parsed.where(F.col("obs_date").isNotNull())
        .groupBy("station_id", "obs_date")
        .agg(
            F.sum("amount_mm").alias("_total"),
            F.count(F.lit(1)).alias("n_readings"),
        )
    )
    return daily.select(
        "station_id",
        "obs_date",
        P.round_half_up("_total", 1).alias("rain_mm"),
        "n_readings",
        coverage_class(F.col("n_readings"), min_readings).alias("coverage"),
    )


def daily_rain(
    raw: DataFrame,
    min_readings: int = 5,
    stations: Sequence[int] | None = None,
    station_names: Sequence[str] | None = None,
) -> DataFrame:
    """Daily rain per station: exact total rounded to 0.1 mm, count and coverage.

    Every row counts, including repeats, late rows, negative amounts and rows
    whose amount is missing (they add to ``n_readings`` but not to the total).
    A day whose amounts are all missing has a NULL total. Rows whose
    ``observed_at`` gives no day are left out. ``stations`` optionally keeps
    only those station ids, ``station_names`` only rows with exactly one of
    those names; both filters reach the scan.
    """
    if stations is not None:
        raw = raw.where(F.col("station_id").isin(list(stations)))
    if station_names is not None:
        raw = raw.where(F.col("station_name").isin(list(station_names)))
    return _rollup_days(parsed_readings(raw), min_readings)


def latest_readings(raw: DataFrame) -> DataFrame:
    """Each ``reading_id`` once, with the station, time and amount of its row in the greatest ``source_file``.

    Later exports supersede earlier ones. The choice is an aggregate by
    ``reading_id``, which Spark combines map-side before the shuffle.
    """
    latest = F.max_by(F.struct("station_id", "observed_at", "amount"), F.col("source_file"))
    return raw.groupBy("reading_id").agg(latest.alias("r")).select("reading_id", "r.*")


def daily_rain_dedup(raw: DataFrame, min_readings: int = 5) -> DataFrame:
    """Daily rain counting each ``reading_id`` once (see ``latest_readings``)."""
    return _rollup_days(parsed_readings(latest_readings(raw)), min_readings)


def rain_recency(daily: DataFrame, threshold_mm: float = 0.0) -> DataFrame:
    """Flag rainy days and carry the last rainy date forward per station.

    ``rained`` compares the rounded total with the threshold; a NULL total is
    dry. ``last_rain_date`` is the latest rainy day up to and including this
    one, so ``days_since_rain`` is 0 on a rainy day and NULL before the first
    rain; it counts calendar days across days without rows. Apply this to the
    whole daily history, before any date filter or join.
    """
    rained = F.coalesce(F.col("rain_mm") > F.lit(threshold_mm), F.lit(False))
    w = (
        Window.partitionBy("station_id")
        .orderBy("obs_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    flagged = daily.withColumn("rained", rained)
    last = F.last(F.when(F.col("rained"), F.col("obs_date")), ignorenulls=True).over(w)
    return flagged.withColumn("last_rain_date", last).withColumn(
        "days_since_rain", F.datediff("obs_date", "last_rain_date")
    )


def timed_readings(raw: DataFrame, *others: str) -> DataFrame:
    """Readings with a readable local time: its hour, the exact amount and the columns ``others``.

    The time is parsed in a step of its own, so that it is parsed once per row.
    """
    parsed = raw.select("station_id", "amount", *others, P.parsed_once(observed=P.local_time("observed_at")))
    return parsed.where(F.col("observed").isNotNull()).select(
        "station_id",
        "observed",
        P.hour_start(F.col("observed")).alias("hour_start"),
        P.parse_decimal("amount").alias("amount_mm"),
        *others,
    )


def hourly_rain(raw: DataFrame) -> DataFrame:
    """Hourly rain per station from raw rows that carry a readable local time."""
    return (
        timed_readings(raw)
        .groupBy("station_id", "hour_start")
        .agg(F.sum("amount_mm").alias("_total"), F.count(F.lit(1)).alias("n_readings"))
        .select(
            "station_id",
            "hour_start",
            P.round_half_up("_total", 1).alias("rain_mm"),
            "n_readings",
        )
    )


def monthly_rain_totals(recency: DataFrame) -> DataFrame:
    """Monthly total, rainy days, wettest day and days with data per station."""
    return (
        recency.groupBy("station_id", P.month_start("obs_date").alias("month_start"))
        .agg(
            F.sum(P.exact("rain_mm")).cast("double").alias("total_mm"),
            F.count_if(F.col("rained")).cast("int").alias("rainy_days"),
            F.max("rain_mm").alias("max_day_mm"),
            F.count(F.lit(1)).cast("int").alias("days_with_data"),
        )
    )


def _runs(rows: DataFrame, keep: Column) -> DataFrame:
    """Maximal runs of consecutive calendar days per station among ``keep`` rows.

    Gaps-and-islands: within a run, the day minus its position is constant.
    """
    w = Window.partitionBy("station_id").orderBy("obs_date")
    kept = rows.where(keep)
    return kept.withColumn(
        "_run", F.date_sub(F.col("obs_date"), F.row_number().over(w).cast("int"))
    )


def rain_events(recency: DataFrame) -> DataFrame:
    """Runs of consecutive rainy days per station, with length, total and peak."""
    return (
        _runs(recency, F.col("rained"))
        .groupBy("station_id", "_run")
        .agg(
            F.min("obs_date").alias("event_start"),
            F.max("obs_date").alias("event_end"),
            F.count(F.lit(1)).cast("int").alias("n_days"),
            F.sum(P.exact("rain_mm")).cast("double").alias("total_mm"),
            F.max("rain_mm").alias("peak_mm"),
        )
        .drop("_run")
    )


def dry_spells(recency: DataFrame) -> DataFrame:
    """Longest run of consecutive recorded dry days per station (earliest on ties)."""
    spells = (
        _runs(recency, ~F.col("rained"))
        .groupBy("station_id", "_run")
        .agg(
            F.min("obs_date").alias("spell_start"),
            F.max("obs_date").alias("spell_end"),
            F.count(F.lit(1)).cast("int").alias("spell_days"),
        )
    )
    best = F.min_by(
        F.struct("spell_start", "spell_end", "spell_days"),
        F.struct((-F.col("spell_days")).alias("d"), F.col("spell_start").alias("s")),
    )
    return spells.groupBy("station_id").agg(best.alias("b")).select("station_id", "b.*")


def heavy_rain_days(daily: DataFrame, threshold_mm: float = 50.0) -> DataFrame:
    """Station days whose total reaches the threshold (a NULL total never does)."""
    return daily.where(F.col("rain_mm") >= F.lit(threshold_mm)).select(
        "station_id", "obs_date", "rain_mm", "n_readings", "coverage"
    )


def top_rain_days(daily: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` wettest days of each station, ties broken by the earlier day."""
    w = Window.partitionBy("station_id").orderBy(F.desc("rain_mm"), F.asc("obs_date"))
    return (
        daily.where(F.col("rain_mm").isNotNull())
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= F.lit(k))
        .select("station_id", "rank", "obs_date", "rain_mm")
    )


def monthly_rain_pivot(daily: DataFrame) -> DataFrame:
    """Station by year, one column ``m01``..``m12`` of exact monthly totals."""
    months = list(range(1, 13))
    # A sum over only NULL totals is NULL, so months without data stay NULL
    # and station years whose rows all lack a total still get a row.
    wide = (
        daily.select(
            "station_id",
            F.year("obs_date").alias("year"),
            F.month("obs_date").alias("month"),
            P.exact("rain_mm").alias("mm"),
        )
        .groupBy("station_id", "year")
        .pivot("month", months)
        .agg(F.sum("mm"))
    )
    return wide.select(
        "station_id",
        F.col("year").cast("int").alias("year"),
        *[F.col(str(m)).cast("double").alias(f"m{m:02d}") for m in months],
    )


def rain_totals_rollup(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Yearly totals at station, city, state and network-wide level.

    Unregistered stations stay in with NULL state and city. One aggregation
    with grouping sets computes all four levels in a single shuffle.
    """
    located = daily.join(
        stations.select("station_id", "state", "city"), "station_id", "left"
    ).select(
        F.year("obs_date").cast("int").alias("year"),
        "state",
        "city",
        "station_id",
        P.exact("rain_mm").alias("mm"),
    )
    year, state, city, sid = (F.col(c) for c in ("year", "state", "city", "station_id"))
    rolled = located.groupingSets(
        [[year, state, city, sid], [year, state, city], [year, state], [year]],
        year, state, city, sid,
    ).agg(
        F.sum("mm").cast("double").alias("total_mm"),
        F.count(F.lit(1)).alias("n_station_days"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "station")
        .when(F.col("_gid") == 1, "city")
        .when(F.col("_gid") == 3, "state")
        .otherwise("all")
    )
    return rolled.select(
        "year", level.alias("level"), "state", "city", "station_id", "total_mm", "n_station_days"
    )


def region_rain_footprint(recency: DataFrame, stations: DataFrame) -> DataFrame:
    """Per state and day: reporting stations, stations with rain, and their share."""
    located = recency.join(stations.select("station_id", "state"), "station_id", "inner")
    return (
        located.groupBy("state", "obs_date")
        .agg(
            F.count(F.lit(1)).alias("n_reporting"),
            F.count_if(F.col("rained")).alias("n_rained"),
        )
        .withColumn("share_rained", F.col("n_rained") / F.col("n_reporting"))
    )
