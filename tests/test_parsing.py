import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from gaugeflow.functions import parse as P
from gaugeflow.operators.analysis import shortest_number_text


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_decimal_comma_and_malformed_text(spark):
    values = [" 0,6", "NaN", "1.234,5", "", None, "-0,2", "0.4", "n/d", "<0.01", "Infinity", "12,5 "]
    got = _one(spark, values, P.parse_decimal)
    assert got == [
        Decimal("0.6"), None, None, None, None, Decimal("-0.2"), Decimal("0.4"),
        None, None, None, Decimal("12.5"),
    ]


def test_bad_number_is_present_but_unreadable(spark):
    values = ["NaN", "", "  ", None, "7", "<0.01", "n/d", "1,5"]
    assert _one(spark, values, P.is_bad_number) == [True, False, False, False, False, True, True, False]


def test_day_of_reads_the_date_as_written(spark):
    values = [
        "2024-06-08T19:10:00.000Z",
        "23/10/2023 00:10",
        "2023-02-30 10:00:00",
        "2023-03-01 23:59:59",
        "3/1/2023",
        None,
        "garbage",
    ]
    assert _one(spark, values, P.day_of) == [
        dt.date(2024, 6, 8), dt.date(2023, 10, 23), None, dt.date(2023, 3, 1), None, None, None,
    ]


def test_sample_day_needs_the_whole_text(spark):
    values = [" 2024-01-05 ", "05/01/2024", "2024-01-05 10:00", "31/02/2024", None]
    assert _one(spark, values, P.sample_day) == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None, None]


def test_local_time_formats_without_zone_shift(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        values = ["2024-06-08 19:10:05", "2024-06-08T19:10:00.000Z", "08/06/2024 19:10", "2024-06-08", "2024-13-01 00:00:00"]
        got = _one(spark, values, P.local_time)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [
        dt.datetime(2024, 6, 8, 19, 10, 5),
        dt.datetime(2024, 6, 8, 19, 10, 0),
        dt.datetime(2024, 6, 8, 19, 10, 0),
        None,
        None,
    ]


def test_condition_normalisation(spark):
    values = [" Dry", "WET", "wet ", "rainy", "", None]
    assert _one(spark, values, P.condition) == ["dry", "wet", "wet", None, None, None]


def test_round_half_away_from_zero_on_exact_sums(spark):
    df = spark.createDataFrame([("0,15",), ("0,3",)], "a string")
    total = df.agg(F.sum(P.parse_decimal("a")).alias("t")).select(P.round_half_up("t", 1)).first()[0]
    assert total == 0.5
    neg = spark.createDataFrame([("-0,05",)], "a string").select(P.round_half_up(P.parse_decimal("a"), 1)).first()[0]
    assert neg == -0.1


def test_file_month(spark):
    assert _one(spark, ["data_2024_03_lot001.csv", "other.csv"], P.file_month) == [dt.date(2024, 3, 1), None]


def test_shortest_number_text(spark):
    assert _one(spark, [7.0, 6.5, 70.0, 0.0, None, 100.25], shortest_number_text, "double") == [
        "7", "6.5", "70", "0", None, "100.25",
    ]
