"""Heavy-rain alerts: hours at which the rain of the last day reaches a threshold.

The 24-hour rain of a station changes only in an hour with rain and 24 hours
after it. So the operators look at these hours alone and never at a row for
every hour of the calendar.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions import parse as P

THRESHOLD_MM = 50.0
_FIRST_HOUR = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def hour_number(hour: Column) -> Column:
    """Hours since 1970 of a ``timestamp_ntz``."""
    return F.datediff(hour.cast("date"), F.expr(_FIRST_HOUR).cast("date")).cast("long") * 24 + F.hour(hour)


def hour_of_number(number: Column) -> Column:
    """The ``timestamp_ntz`` of ``hour_number``."""
    return F.expr(_FIRST_HOUR) + F.make_dt_interval(hours=number.cast("int"))


def month_of_number(number: Column) -> Column:
    """First day of the month of ``hour_number``."""
    return P.month_start(hour_of_number(number).cast("date"))


def heavy_spans(hourly: DataFrame, threshold_mm: float = THRESHOLD_MM) -> DataFrame:
    """Spans of hours with enough rain in the 24 hours that end with them, cut where a month starts.

    ``hourly`` has ``station_id``, ``hour_start`` and the exact ``total_mm``; the
    result ``station_id``, ``month``, the numbers of the ``first`` and ``last``
    hour, and ``peak``. A window holds one station's hours with rain.
    """
    if threshold_mm <= 0:
        raise ValueError("the threshold must be above 0, or every hour would be an alert")
    number, amount, none = hour_number(F.col("hour_start")), F.col("total_mm"), F.lit(0).cast("decimal(1,0)")
    next_month = hour_number(F.add_months(F.trunc("hour_start", "month"), 1).cast("timestamp_ntz"))
    moments = F.array(
        F.struct(number.alias("at"), amount.alias("mm")),
        F.struct((number + 24).alias("at"), none.alias("mm")),
        F.struct(F.least(next_month, number + 24).alias("at"), none.alias("mm")),
    )
    changes = (
        hourly.where(amount != 0)
        .select("station_id", F.explode(moments).alias("moment"))
        .groupBy("station_id", "moment.at")
        .agg(F.sum("moment.mm").alias("mm"))
    )
    by_hour = Window.partitionBy("station_id").orderBy("at")
    rain = changes.select(
        "station_id",
        F.col("at").alias("first"),
        (F.lead("at").over(by_hour) - 1).alias("last"),
        F.sum("mm").over(by_hour.rangeBetween(-23, 0)).alias("peak"),
    )
    return rain.where(F.col("peak") >= F.lit(Decimal(str(threshold_mm)))).select(
        "station_id", month_of_number(F.col("first")).alias("month"), "first", "last", "peak"
    )


def joined_alerts(spans: DataFrame) -> DataFrame:
    """Alerts made of spans that follow each other without a gap."""
    by_hour = Window.partitionBy("station_id").orderBy("first")
    starts = F.coalesce(F.col("first") > F.lag("last").over(by_hour) + 1, F.lit(True))
    numbered = spans.withColumn("starts", starts.cast("int")).withColumn("alert", F.sum("starts").over(by_hour))
    return numbered.groupBy("station_id", "alert").agg(
        hour_of_number(F.min("first")).alias("first_hour"),
        hour_of_number(F.max("last")).alias("last_hour"),
        F.max("peak").cast("double").alias("peak_mm"),
    ).drop("alert")


def rain_alerts(hourly: DataFrame, threshold_mm: float = THRESHOLD_MM) -> DataFrame:
    """Longest runs of hours at a station whose 24-hour rain is at least ``threshold_mm``."""
    return joined_alerts(heavy_spans(hourly, threshold_mm))
