"""Rain of a sample in detail: hours before it, what was known when it was loaded, and the files behind it.

Samples meet readings by station and day, so every join is an equi-join and a
busy station is spread over its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions import parse as P
from gaugeflow.operators.rain import latest_readings, parsed_readings, timed_readings

_CLOCK = r"^([01][0-9]|2[0-3])[:h]([0-5][0-9])$"


def sample_moments(samples: DataFrame, times: DataFrame) -> DataFrame:
    """``sampled_at`` of each sample with a date and a time of day written ``09:30`` or ``09h30``.

    A sample noted with several readable times takes the earliest.
    """
    text = F.trim("sampled_time")
    minute = F.regexp_extract(text, _CLOCK, 1).cast("int") * 60 + F.regexp_extract(text, _CLOCK, 2).cast("int")
    noted = times.where(text.rlike(_CLOCK)).groupBy("sample_id").agg(F.min(minute).alias("minute"))
    midnight = F.col("sample_date").cast("timestamp_ntz")
    return (
        samples.where(F.col("sample_date").isNotNull())
        .join(noted, "sample_id")
        .select("sample_id", "station_id", (midnight + F.make_dt_interval(mins="minute")).alias("sampled_at"))
    )


def _minutes_of_rain(timed: DataFrame) -> DataFrame:
    """Readings added up by minute: ``n``, ``mm`` and the wettest 60 minutes ending in it (``hour``).

    ``start`` is the most that fell from the start of the minute. ``all_n`` and
    ``all_hour`` hold for the whole clock hour up to ``hour_end``, whose last
    minute with readings is marked ``last``. A minute or hour ends with its
    label, so a reading on the full minute belongs to the one before it.

    An amount is added when it is read and taken off 60 minutes later, so one
    running sum a day gives all hour totals, however dense the readings.
    """
    read, leaves = F.col("observed"), F.col("observed") + F.expr("INTERVAL 1 HOUR")
    on_day = leaves.cast("date")

    def change(day: Column, at: Column, mm: Column, is_reading: bool = False) -> Column:
        return F.struct(day.alias("day"), at.alias("at"), mm.alias("mm"), F.lit(is_reading).alias("is_reading"))

    amount = F.col("amount_mm")
    carried = F.when(on_day > F.col("day"), change(on_day, on_day.cast("timestamp_ntz"), amount))
    changes = F.array_compact(
        F.array(change(F.col("day"), read, amount, is_reading=True), change(on_day, leaves, -amount), carried)
    )
    by_day, minute = ["station_id", "day"], F.col("minute")
    to_minute = F.make_dt_interval(secs=F.pmod(60 - F.extract(F.lit("SECOND"), F.col("at")), F.lit(60)))
    readings = (
        timed.select("station_id", F.explode(changes).alias("c"))
        .select("station_id", "c.*")
        .withColumn("total", F.sum("mm").over(Window.partitionBy(*by_day).orderBy("at")))
        .where("is_reading")
        .withColumn("minute", F.col("at") + to_minute)
        .withColumn("hour_end", minute + F.make_dt_interval(mins=F.pmod(60 - F.minute(minute), F.lit(60))))
        .withColumn("so_far", F.sum("mm").over(Window.partitionBy(*by_day, "hour_end", "minute").orderBy("at")))
    )

    def wettest(total: str) -> Column:
        return F.min(F.when(F.col("mm").isNotNull(), F.struct((-F.col(total)).alias("minus"), "at")))

    hour = Window.partitionBy(*by_day, "hour_end")
    return (
        readings.groupBy(*by_day, "hour_end", "minute")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("mm").alias("mm"), wettest("total").alias("hour"), wettest("so_far").alias("start"))
        .select(
            "*",
            F.sum("n").over(hour).alias("all_n"),
            F.min("hour").over(hour).alias("all_hour"),
            (minute == F.max("minute").over(hour)).alias("last"),
        )
    )


def sample_rain_intensity(samples: DataFrame, times: DataFrame, readings: DataFrame) -> DataFrame:
    """The wettest 60 minutes at a sample's gauge in the 24 hours up to the sample.

    Each ``reading_id`` counts once. An hour ends at one of the readings and
    holds the amounts later than 60 minutes before it. ``n_readings`` counts
    the readings of the 24 hours; without amounts the hour is NULL, not dry.

    Samples are taken on full minutes, so they meet minutes of readings, and
    one row for each clock hour that lies wholly in their last 23 hours. In the
    first of the 24 hours, totals start with the window.
    """
    moments = sample_moments(samples, times)
    at, day = F.col("sampled_at"), F.col("sampled_at").cast("date")
    asked = moments.select("station_id", "sampled_at").distinct().select(
        "*", F.explode(F.array(day, F.date_sub(day, 1))).alias("day")
    )
    timed = timed_readings(latest_readings(readings)).select(
        "station_id", F.col("observed").cast("date").alias("day"), "observed", "amount_mm"
    )
    needed = timed.join(asked.select("station_id", "day").distinct(), ["station_id", "day"], "left_semi")
    hours_before = lambda n: at - F.expr(f"INTERVAL {n} HOURS")
    whole = (F.col("hour_end") <= at) & (F.col("hour_end") >= hours_before(22))
    near = (
        asked.join(_minutes_of_rain(needed), ["station_id", "day"])
        .where((F.col("minute") > hours_before(24)) & (F.col("minute") <= at))
        .withColumn("whole", whole)
        .where("last OR NOT whole")
    )
    earlier = Window.partitionBy("station_id", "sampled_at").orderBy("minute", "day").rowsBetween(Window.unboundedPreceding, -1)
    # One digit less before the point leaves room for the sum of the two.
    exact = lambda c: c.cast("decimal(37,18)")
    from_start = exact(F.col("start.minus")) - exact(F.coalesce(F.sum("mm").over(earlier), F.lit(0)))
    wettest = (
        F.when(F.col("whole"), F.col("all_hour"))
        .when(F.col("minute") > hours_before(23), F.col("hour"))
        .when(F.col("start").isNotNull(), F.struct(from_start.alias("minus"), F.col("start.at").alias("at")))
    )
    found = (
        near.select("station_id", "sampled_at", F.when(F.col("whole"), F.col("all_n")).otherwise(F.col("n")).alias("n"), wettest.alias("hour"))
        .groupBy("station_id", "sampled_at")
        .agg(F.sum("n").alias("n"), F.min("hour").alias("hour"))
    )
    return moments.join(found, ["station_id", "sampled_at"], "left").select(
        "sample_id",
        "station_id",
        "sampled_at",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_readings"),
        (-F.col("hour.minus")).cast("double").alias("max_hour_mm"),
        F.col("hour.at").alias("hour_end"),
    )


def restated_sample_rain(samples: DataFrame, readings: DataFrame) -> DataFrame:
    """Samples whose gauge day has more readings now than when the sample was loaded, with both totals.

    A reading was known at a load if its arrival time is readable and not after
    the load. One pass over the readings adds both sides up, once for all
    samples of a station, day and load.
    """
    keys = ["station_id", "sample_date", "loaded_at"]
    dated = samples.where(F.col("sample_date").isNotNull()).select("sample_id", *keys)
    days = parsed_readings(readings).select(
        "station_id",
        F.col("obs_date").alias("sample_date"),
        "amount_mm",
        P.arrival_time("received_at").alias("received"),
    )
    known = F.coalesce(F.col("received") <= F.col("loaded_at"), F.lit(False))
    # A load time may be missing, so it is compared as a value of its own.
    loads = dated.select(*keys).distinct()
    sums = (
        loads.join(days, ["station_id", "sample_date"])
        .groupBy(*keys)
        .agg(
            F.count_if(known).alias("n_then"),
            F.count(F.lit(1)).alias("n_now"),
            P.round_half_up(F.sum(F.when(known, F.col("amount_mm"))), 1).alias("rain_then_mm"),
            P.round_half_up(F.sum("amount_mm"), 1).alias("rain_now_mm"),
        )
        .where("n_now > n_then")
    )

    def rained(count: str, rain: str) -> Column:
        return F.when(F.col(count) > 0, F.coalesce(F.col(rain) > 0, F.lit(False)))

    s, r = dated.alias("s"), sums.alias("r")
    same = [F.col(f"s.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]
    return s.join(r, same).select(
        "sample_id",
        "s.station_id",
        "s.sample_date",
        "n_then",
        "n_now",
        "rain_then_mm",
        "rain_now_mm",
        rained("n_then", "rain_then_mm").alias("rained_then"),
        rained("n_now", "rain_now_mm").alias("rained_now"),
    )


def rain_lineage(samples: DataFrame, readings: DataFrame) -> DataFrame:
    """Export files behind the rain of each sample, with their rows and exact amounts.

    Over the files of a sample, the rows add up to its count of readings and
    the amounts to its rain before rounding. Readings are added up by station,
    day and file before they meet the samples.
    """
    files = (
        parsed_readings(readings)
        .where(F.col("obs_date").isNotNull())
        .groupBy("station_id", F.col("obs_date").alias("sample_date"), "source_file")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("amount_mm").cast("double").alias("amount_mm"))
    )
    return (
        samples.select("sample_id", "station_id", "sample_date")
        .join(files, ["station_id", "sample_date"])
        .select("sample_id", "source_file", "n_rows", "amount_mm")
    )
