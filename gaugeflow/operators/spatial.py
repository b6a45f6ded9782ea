"""Operators over pairs of nearby gauge stations.

Pairs are found with an equi-join on grid cells (see ``functions.geo``):
each station meets only the stations of its own and the 26 adjacent cells,
so work grows with the number of stations times local density, never with
the square of the register.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions import parse as P
from gaugeflow.functions.geo import great_circle_km, grid_cell, neighbour_cells
from gaugeflow.operators.rain import rain_recency


def nearby_pairs(stations: DataFrame, max_km: float) -> DataFrame:
    """Ordered pairs ``(a, b)`` of distinct registered stations within ``max_km``.

    Output columns: ``station_a``, ``station_b``, ``distance_km`` plus each
    side's ``network``.
    """
    located = stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "station_id", "network", "latitude", "longitude",
        grid_cell(F.col("latitude"), F.col("longitude"), max_km).alias("cell"),
    )
    probes = located.select(
        F.col("station_id").alias("station_a"),
        F.col("network").alias("network_a"),
        F.col("latitude").alias("lat_a"),
        F.col("longitude").alias("lon_a"),
        F.explode(neighbour_cells(F.col("cell"))).alias("cell"),
    )
    builds = located.select(
        F.col("station_id").alias("station_b"),
        F.col("network").alias("network_b"),
        F.col("latitude").alias("lat_b"),
        F.col("longitude").alias("lon_b"),
        "cell",
    )
    pairs = probes.join(builds, "cell", "inner").where(F.col("station_a") != F.col("station_b"))
    dist = great_circle_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    return (
        pairs.select("station_a", "station_b", "network_a", "network_b", dist.alias("distance_km"))
        .where(F.col("distance_km") <= F.lit(max_km))
    )


def neighbor_gauge_fill(
    samples: DataFrame, recency: DataFrame, stations: DataFrame, max_km: float = 25.0
) -> DataFrame:
    """Rain from the nearest reliable gauge for samples whose own gauge has no row.

    Candidates are registered samples with a date and no daily row at their
    own station; the donor is another registered station within ``max_km``
    whose row that day has adequate coverage, nearest first and then the
    smaller station id. Samples without a donor keep NULL donor columns.

    Daily rows and sampled days meet by station and day, which tells the days
    without a row. These then meet the reliable rows of the day in their own
    and the adjacent grid cells, so neither side is repeated for each nearby
    gauge, and the daily rows are read only once.
    """
    dated = samples.where(F.col("sample_date").isNotNull()).select("sample_id", "station_id", "sample_date")
    asked = dated.select("station_id", F.col("sample_date").alias("obs_date"), F.lit(True).alias("asked")).distinct()
    reliable = F.coalesce(F.col("coverage") == "adequate", F.lit(False))
    rows = recency.select("station_id", "obs_date", "rain_mm", "rained", reliable.alias("offers"))
    days = (
        rows.unionByName(asked, allowMissingColumns=True)
        .groupBy("station_id", "obs_date")
        .agg(
            F.max("rain_mm").alias("rain_mm"),
            F.bool_or("rained").alias("rained"),
            F.bool_or("offers").alias("offers"),
            F.bool_or("asked").alias("asked"),
        )
    )
    wants = F.col("asked") & F.col("offers").isNull()
    located = stations.select(
        "station_id", "latitude", "longitude", grid_cell(F.col("latitude"), F.col("longitude"), max_km).alias("cell")
    )
    cells = F.when(wants, neighbour_cells(F.col("cell"))).otherwise(F.array("cell"))
    meeting = (
        days.where(wants | F.col("offers"))
        .join(located, "station_id")
        .select("*", wants.alias("wants"), F.explode_outer(cells).alias("near"))
        .groupBy("near", "obs_date")
        .agg(
            F.collect_list(F.when(F.col("wants"), F.struct("station_id", "latitude", "longitude"))).alias("wanting"),
            F.collect_list(
                F.when(F.col("offers"), F.struct("station_id", "latitude", "longitude", "rain_mm", "rained"))
            ).alias("offered"),
        )
        .select("obs_date", "offered", F.explode("wanting").alias("own"))
    )

    def answer(other: Column) -> Column:
        km = great_circle_km(F.col("own.latitude"), F.col("own.longitude"), other["latitude"], other["longitude"])
        found = F.struct(
            km.alias("distance_km"), other["station_id"].alias("donor_station_id"), other["rain_mm"].alias("rain_mm"),
            other["rained"].alias("rained"),
        )
        return F.when(km <= F.lit(max_km), found)

    nearest = F.array_min(F.transform("offered", answer))
    answers = (
        meeting.select(F.col("own.station_id").alias("station_id"), F.col("obs_date").alias("sample_date"), nearest.alias("b"))
        .groupBy("station_id", "sample_date")
        .agg(F.min("b").alias("b"))
    )
    return dated.join(answers, ["station_id", "sample_date"]).select(
        "sample_id", "station_id", "sample_date", "b.donor_station_id", "b.distance_km", "b.rain_mm", "b.rained"
    )


#: Nearby stations that a gap day asks first; each further round asks up to four times as many.
_FIRST_ASKED = 4


def _nearest_offers(gaps: DataFrame, offers: DataFrame, stations: DataFrame, max_km: float) -> DataFrame:
    """Station days of ``gaps`` that a station within ``max_km`` has an offer for, with the nearest one.

    Ties go to the smaller station id. Only days that the nearest few stations
    leave open ask the ones farther away, so the rows to join follow the
    number of gap days, not that of the stations around each.
    """
    by_distance = Window.partitionBy("station_a").orderBy("distance_km", "station_b")
    pairs = (
        nearby_pairs(stations, max_km)
        .select(
            F.col("station_a").alias("station_id"),
            F.col("station_b").alias("donor_station_id"),
            F.row_number().over(by_distance).alias("place"),
        )
        .checkpoint()
    )
    # At least one round, which finds nothing where no station has another nearby.
    last = pairs.agg(F.max("place")).first()[0] or 1
    asked, reach = 0, _FIRST_ASKED
    while asked < last:
        ring = pairs.where(F.col("place").between(asked + 1, reach))
        answers = (
            gaps.join(ring, "station_id")
            .join(offers, ["donor_station_id", "obs_date"])
            .groupBy("station_id", "obs_date")
            .agg(F.min_by(F.struct("donor_station_id", "rain_mm"), "place").alias("donor"))
            .select("station_id", "obs_date", "donor.*")
            .checkpoint()
        )
        found = answers if asked == 0 else found.unionByName(answers)
        asked, reach = reach, reach * 4
        if asked < last:
            gaps = gaps.join(answers, ["station_id", "obs_date"], "left_anti").checkpoint()
    return found


def continuous_daily_rain(daily: DataFrame, stations: DataFrame, max_km: float = 25.0) -> DataFrame:
    """Daily rain of every station without gaps, from its first to its last recorded day.

    A day without a row takes its rain from the nearest other registered
    station within ``max_km`` whose row that day has adequate coverage, ties to
    the smaller id. ``origin`` tells ``own`` days from those of a ``neighbor``
    and from days with ``none``, whose rain stays unknown. Rain is carried
    forward over the filled series, but donors give recorded days only.
    """
    # Three parts of the plan read the daily rows, so the readings are added up once.
    daily = daily.select("station_id", "obs_date", "rain_mm", "coverage").checkpoint()
    following = F.lead("obs_date").over(Window.partitionBy("station_id").orderBy("obs_date"))
    missing = F.when(
        F.datediff(following, "obs_date") > 1, F.sequence(F.date_add("obs_date", 1), F.date_sub(following, 1))
    )
    gaps = daily.select("station_id", missing.alias("days")).select("station_id", F.explode("days").alias("obs_date"))
    offers = daily.where(F.col("coverage") == "adequate").select(
        F.col("station_id").alias("donor_station_id"), "obs_date", "rain_mm"
    )
    filled = gaps.join(_nearest_offers(gaps, offers, stations, max_km), ["station_id", "obs_date"], "left")
    found = F.col("donor_station_id").isNotNull()
    series = filled.withColumn("origin", F.when(found, "neighbor").otherwise("none")).unionByName(
        daily.drop("coverage").withColumn("origin", F.lit("own")), allowMissingColumns=True
    )
    known = F.col("origin") != "none"
    return rain_recency(series).select(
        "station_id",
        "obs_date",
        "origin",
        "donor_station_id",
        "rain_mm",
        F.when(known, F.col("rained")).alias("rained"),
        F.when(known, F.col("days_since_rain")).alias("days_since_rain"),
    )


def network_agreement(recency: DataFrame, stations: DataFrame, max_km: float = 10.0) -> DataFrame:
    """Daily agreement between nearby stations of different networks.

    For each pair a < b of different network within ``max_km``: common days,
    days with the same rain flag, and mean absolute difference of totals.

    A station's month goes once to each grid cell with partners, not once to
    each partner, so the rows sent do not grow with the density of stations.
    """
    pairs = nearby_pairs(stations, max_km).where(
        (F.col("station_a") < F.col("station_b")) & (F.col("network_a") != F.col("network_b"))
    )
    cells = stations.select(
        F.col("station_id").alias("station_b"), grid_cell(F.col("latitude"), F.col("longitude"), max_km).alias("cell")
    )
    partners = (
        pairs.join(cells, "station_b")
        .groupBy("station_a", "cell")
        .agg(F.map_from_entries(F.collect_list(F.struct("station_b", "distance_km"))).alias("partners"))
    )
    day = F.struct(F.dayofmonth("obs_date").alias("day"), F.struct("rain_mm", "rained").alias("row"))
    months = recency.groupBy("station_id", P.month_start("obs_date").alias("month")).agg(F.collect_list(day).alias("days"))
    side_a = months.withColumnRenamed("station_id", "station_a").join(partners, "station_a")
    side_b = months.select(F.col("station_id").alias("station_b"), "month", F.map_from_entries("days").alias("days_b"))
    common = (
        side_a.join(side_b.join(cells, "station_b"), ["cell", "month"])
        .select("station_a", "station_b", F.col("partners")[F.col("station_b")].alias("distance_km"), "days", "days_b")
        .where("distance_km IS NOT NULL")
        .select("station_a", "station_b", "distance_km", "days_b", F.explode("days").alias("a"))
        .select("station_a", "station_b", "distance_km", "a.row", F.col("days_b")[F.col("a.day")].alias("row_b"))
        .where("row_b IS NOT NULL")
        .select(
            "station_a", "station_b", "distance_km",
            F.col("row.rain_mm").alias("mm_a"), F.col("row.rained").alias("rained_a"),
            F.col("row_b.rain_mm").alias("mm_b"), F.col("row_b.rained").alias("rained_b"),
        )
    )
    return common.groupBy("station_a", "station_b").agg(
        F.first("distance_km").alias("distance_km"),
        F.count(F.lit(1)).alias("n_common_days"),
        F.count_if(F.col("rained_a") == F.col("rained_b")).alias("n_agree"),
        P.exact_mean(F.abs(F.col("mm_a") - F.col("mm_b")), "decimal(38,6)").alias("mean_abs_diff_mm"),
    )
