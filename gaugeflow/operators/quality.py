"""Data-quality checks: completeness, gaps, conformance, duplicates, changes.

Checks report problems; none of them changes the data. Wide checks over many
columns aggregate all columns in one pass and unpivot the small result,
rather than exploding every input row once per column before the shuffle.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeflow.columns import CATEGORICAL, MEASURES, RAW_SAMPLE_FIELDS
from gaugeflow.functions import parse as P
from gaugeflow.operators.fact import days_of_samples
from gaugeflow.operators.rain import parsed_readings
from gaugeflow.operators.samples import latest_loads

COMPLETENESS_COLUMNS = ("sample_date", *CATEGORICAL, *MEASURES)


def _unpivot_struct(df: DataFrame, keys: list[str], names: list[str], prefix: str) -> DataFrame:
    """Unpivot columns ``<prefix><name>`` (structs) into one row per name."""
    return df.select(
        *keys,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("column_name"), F.col(f"{prefix}{n}.*"))
                    for n in names
                ]
            )
        ).alias("_u"),
    ).select(*keys, "_u.*")


def completeness(samples: DataFrame, columns: tuple[str, ...] = COMPLETENESS_COLUMNS) -> DataFrame:
    """Rows, NULLs and first measured date per station and column."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in columns:
        present = F.col(c).isNotNull()
        aggs.append(
            F.struct(
                F.count_if(~present).alias("n_null"),
                F.min(F.when(present, F.col("sample_date"))).alias("first_measured_date"),
            ).alias(f"_c_{c}")
        )
    wide = samples.groupBy("station_id").agg(*aggs)
    return _unpivot_struct(wide, ["station_id", "n_rows"], list(columns), "_c_").select(
        "station_id", "column_name", "n_rows", "n_null", "first_measured_date"
    )


def missing_days(daily: DataFrame) -> DataFrame:
    """Days without a row strictly between a station's first and last day."""
    w = Window.partitionBy("station_id").orderBy("obs_date")
    prev = F.lag("obs_date").over(w)
    gaps = daily.select("station_id", "obs_date", prev.alias("_prev")).where(
        F.datediff("obs_date", "_prev") > 1
    )
    return gaps.select(
        "station_id",
        F.explode(
            F.sequence(F.date_add("_prev", 1), F.date_sub("obs_date", 1), F.expr("INTERVAL 1 DAY"))
        ).alias("missing_date"),
    )


def station_outages(daily: DataFrame, min_days: int = 7) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days without rows at a station."""
    w = Window.partitionBy("station_id").orderBy("obs_date")
    prev = F.lag("obs_date").over(w)
    gaps = daily.select("station_id", "obs_date", prev.alias("_prev"))
    length = F.datediff("obs_date", "_prev") - 1
    return gaps.where(length >= F.lit(min_days)).select(
        "station_id",
        F.date_add("_prev", 1).alias("gap_start"),
        F.date_sub("obs_date", 1).alias("gap_end"),
        length.cast("int").alias("gap_days"),
    )


def uncovered_samples(samples: DataFrame, daily: DataFrame) -> DataFrame:
    """Dated samples whose station and day have no gauge row.

    The daily rows are first reduced to sampled station days, so the anti-join
    never shuffles the whole daily table.
    """
    days = days_of_samples(daily, samples).select("station_id", F.col("obs_date").alias("sample_date"))
    return (
        samples.where(F.col("sample_date").isNotNull())
        .select("sample_id", "station_id", "sample_date")
        .join(days, ["station_id", "sample_date"], "left_anti")
        .select("sample_id", "station_id", "sample_date")
    )


def coverage_by_station_month(daily: DataFrame) -> DataFrame:
    """Monthly days with data, adequate and low days, and missing days per station.

    Months without any row between a station's first and last day are filled
    in from the month before them, so the daily rows are read only once.
    """
    counts = daily.groupBy("station_id", P.month_start("obs_date").alias("_month")).agg(
        F.count(F.lit(1)).alias("_days"),
        F.count_if(F.col("coverage") == "adequate").alias("_adequate"),
        F.count_if(F.col("coverage") == "low").alias("_low"),
        F.min("obs_date").alias("_from"),
        F.max("obs_date").alias("_to"),
    )
    station = Window.partitionBy("station_id")
    next_month = F.lead("_month").over(station.orderBy("_month"))
    months = counts.select(
        "*",
        F.min("_from").over(station).alias("_first"),
        F.max("_to").over(station).alias("_last"),
        F.coalesce(F.add_months(next_month, -1), F.col("_month")).alias("_until"),
    ).withColumn("month_start", F.explode(F.sequence("_month", "_until", F.expr("INTERVAL 1 MONTH"))))

    def of_month(count: str) -> Column:
        return F.when(F.col("month_start") == F.col("_month"), F.col(count)).otherwise(0).cast("int")

    lo = F.greatest(F.col("month_start"), F.col("_first"))
    hi = F.least(F.last_day("month_start"), F.col("_last"))
    return months.select(
        "station_id",
        "month_start",
        of_month("_days").alias("days_with_data"),
        of_month("_adequate").alias("adequate_days"),
        of_month("_low").alias("low_days"),
        (F.datediff(hi, lo) + 1 - of_month("_days")).cast("int").alias("missing_days"),
    )


def _conformance(raw: DataFrame, table: str, checks: dict[str, Column]) -> DataFrame:
    aggs = []
    for name, bad in checks.items():
        present = ~P.is_blank(name)
        aggs.append(
            F.struct(
                F.count_if(present).alias("n_values"),
                F.count_if(present & bad).alias("n_bad"),
            ).alias(f"_c_{name}")
        )
    wide = raw.agg(*aggs).withColumn("table_name", F.lit(table))
    return _unpivot_struct(wide, ["table_name"], list(checks), "_c_")


def type_conformance(readings: DataFrame, samples: DataFrame) -> DataFrame:
    """Non-blank values and those that do not parse, per raw text column."""
    reading_checks = {
        "observed_at": P.day_of("observed_at").isNull(),
        "amount": P.parse_decimal("amount").isNull(),
        "latitude": P.parse_measure("latitude").isNull(),
        "longitude": P.parse_measure("longitude").isNull(),
        "received_at": P.arrival_time("received_at").isNull(),
    }
    sample_checks = {
        "sample_date": P.day_of("sample_date").isNull(),
        **{m: P.parse_measure(m).isNull() for m in MEASURES},
    }
    return _conformance(readings, "gauge_readings", reading_checks).unionByName(
        _conformance(samples, "water_samples", sample_checks)
    )


def duplicate_keys(samples: DataFrame, keys: tuple[str, ...] = ("station_id", "sample_date")) -> DataFrame:
    """Station days shared by two or more current samples."""
    return (
        samples.where(F.col("sample_date").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_samples"))
        .where(F.col("n_samples") >= 2)
    )


def latest_changing_load(raw: DataFrame) -> int | None:
    """The highest load that adds a sample or changes a cell of an earlier version.

    One aggregation over the distinct versions; a single number reaches the
    driver.
    """
    fields = list(RAW_SAMPLE_FIELDS)
    versions = raw.select("sample_id", "load_id", *fields).dropDuplicates(["sample_id", "load_id"])
    w = Window.partitionBy("sample_id").orderBy("load_id")
    first = F.lag("load_id").over(w).isNull()
    changed = [~F.col(c).eqNullSafe(F.lag(c).over(w)) for c in fields]
    marks = versions.select("load_id", (first | reduce(lambda x, y: x | y, changed)).alias("m"))
    return marks.where("m").agg(F.max("load_id")).first()[0]


def snapshot_diff(raw: DataFrame, load_id: int | Column | None = None) -> DataFrame:
    """Samples added and cells changed by load ``load_id``.

    The old snapshot holds each sample's row of highest load below
    ``load_id``; the new one each sample's row of highest load overall. By
    default ``load_id`` is the latest load that adds a sample or changes a
    cell, so the comparison is never empty for a table that has data.
    """
    if load_id is None:
        load_id = latest_changing_load(raw)
    if load_id is None:
        cut = F.lit(None).cast("bigint")
    elif isinstance(load_id, Column):
        cut = load_id
    else:
        cut = F.lit(load_id)
    fields = list(RAW_SAMPLE_FIELDS)
    new = latest_loads(raw).select("sample_id", F.struct(*fields).alias("n"))
    old = latest_loads(raw.where(F.col("load_id") < cut)).select(
        "sample_id", F.struct(*fields).alias("o")
    )
    both = new.join(old, "sample_id", "left")
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"o.{c}").alias("old_value"),
                F.col(f"n.{c}").alias("new_value"),
            )
            for c in fields
        ]
    )
    changed = (
        both.where(F.col("o").isNotNull())
        .select("sample_id", F.explode(cells).alias("c"))
        .where(~F.col("c.old_value").eqNullSafe(F.col("c.new_value")))
        .select("sample_id", "c.*", F.lit("changed").alias("change"))
    )
    added = both.where(F.col("o").isNull()).select(
        "sample_id",
        F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("string").alias("old_value"),
        F.lit(None).cast("string").alias("new_value"),
        F.lit("added").alias("change"),
    )
    return added.unionByName(changed)


def source_disagreement(fact: DataFrame) -> DataFrame:
    """Samples whose weather note and gauge flag disagree; NULL on a side is no conflict."""
    conflict = ((F.col("field_condition") == "wet") & ~F.col("rained")) | (
        (F.col("field_condition") == "dry") & F.col("rained")
    )
    return fact.where(F.coalesce(conflict, F.lit(False))).select(
        "sample_id", "station_id", "sample_date", "field_condition",
        "rain_mm", "rained", "n_readings", "coverage",
    )


def flag_outliers(long_samples: DataFrame, k: float = 1.5) -> DataFrame:
    """Values outside the Tukey fences of their station and parameter.

    Quartiles are exact (linear interpolation between closest ranks). The
    per-group fences are a small table joined back to the values; outliers are
    reported, never removed.
    """
    q = F.percentile("value", [0.25, 0.75])
    q1, q3 = F.col("q")[0], F.col("q")[1]
    # Decimal comparison: a value on a fence is not beyond it by a rounding error.
    exact = "decimal(38,12)"
    fences = (
        long_samples.groupBy("station_id", "parameter")
        .agg(q.alias("q"))
        .select(
            "station_id",
            "parameter",
            (q1 - F.lit(k) * (q3 - q1)).cast(exact).alias("lower_fence"),
            (q3 + F.lit(k) * (q3 - q1)).cast(exact).alias("upper_fence"),
        )
    )
    flagged = long_samples.join(fences, ["station_id", "parameter"], "inner")
    value = F.col("value").cast(exact)
    return flagged.where((value < F.col("lower_fence")) | (value > F.col("upper_fence"))).select(
        "sample_id", "station_id", "parameter", "value",
        F.col("lower_fence").cast("double").alias("lower_fence"),
        F.col("upper_fence").cast("double").alias("upper_fence"),
    )


def _bad_number_count(columns) -> Column:
    return sum((P.is_bad_number(c).cast("int") for c in columns), F.lit(0))


def load_quality(raw: DataFrame) -> DataFrame:
    """Per delivery: rows, distinct samples, repeats, reloaded samples, bad numbers."""
    per_sample = raw.groupBy("load_id", "sample_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(_bad_number_count(MEASURES)).alias("_bad"),
        F.max("loaded_at").alias("_at"),
    )
    first = F.min("load_id").over(Window.partitionBy("sample_id"))
    marked = per_sample.withColumn("_reloaded", F.col("load_id") > first)
    return marked.groupBy("load_id").agg(
        F.max("_at").alias("loaded_at"),
        F.sum("_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_samples"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("n_repeats"),
        F.count_if("_reloaded").alias("n_reloaded"),
        F.sum("_bad").alias("n_bad_numbers"),
    )


def _months_late(day: Column, file_first: Column) -> Column:
    return (
        (F.year(file_first) - F.year(day)) * 12 + (F.month(file_first) - F.month(day))
    ).cast("int")


def late_readings(raw: DataFrame) -> DataFrame:
    """Rows delivered in the file of a later month than their observation day."""
    rows = parsed_readings(raw).select(
        "reading_id", "station_id", "obs_date", P.file_month("source_file").alias("file_month")
    )
    late = _months_late(F.col("obs_date"), F.col("file_month"))
    return rows.where(F.col("obs_date").isNotNull() & (late >= 1)).select(
        "reading_id", "station_id", "obs_date", "file_month", late.alias("months_late")
    )


def file_inventory(raw: DataFrame) -> DataFrame:
    """Per export file: rows, stations, day range, late rows and unreadable amounts."""
    rows = parsed_readings(raw).select(
        "source_file",
        "station_id",
        "obs_date",
        P.file_month("source_file").alias("_fm"),
        P.is_bad_number("amount").alias("_bad"),
    )
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("station_id").alias("n_stations"),
        F.min("obs_date").alias("first_day"),
        F.max("obs_date").alias("last_day"),
        F.count_if(P.month_start("obs_date") < F.col("_fm")).alias("n_late"),
        F.count_if("_bad").alias("n_bad_amount"),
    )


_READING_VALUE_COLUMNS = (
    "station_id", "station_name", "city", "state", "latitude", "longitude",
    "observed_at", "amount", "received_at",
)


def reading_repeats(raw: DataFrame) -> DataFrame:
    """Readings with two or more rows, the files they are in and whether copies agree.

    Copies agree when they have equal values in every column except
    ``source_file``, NULL being equal to NULL. Rows are compared by a 64-bit
    hash of these values, so that only numbers are shuffled.
    """
    missing = [F.col(c).isNull() for c in _READING_VALUE_COLUMNS]
    values = F.xxhash64(*_READING_VALUE_COLUMNS, *missing)
    return (
        raw.select("reading_id", "source_file", values.alias("_values"))
        .groupBy("reading_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("source_file").alias("n_files"),
            (F.min("_values") == F.max("_values")).alias("same_values"),
        )
        .where(F.col("n_rows") >= 2)
    )


def overlapping_files(raw: DataFrame) -> DataFrame:
    """Pairs of export files sharing readings, with the number of shared readings.

    Each reading's set of files (bounded by the number of files) is counted
    per distinct set first, so a pair is expanded once per file set rather
    than once per reading.
    """
    files = F.array_sort(F.collect_set("source_file"))
    sets = (
        raw.groupBy("reading_id")
        .agg(files.alias("files"))
        .where(F.size("files") >= 2)
        .groupBy("files")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    s = F.col("files")
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.size(s)),
            lambda i: F.transform(
                F.slice(s, i + 1, F.size(s)),
                lambda b: F.struct(F.element_at(s, i).alias("file_a"), b.alias("file_b")),
            ),
        )
    )
    return (
        sets.select(F.explode(pairs).alias("p"), "n")
        .groupBy("p.file_a", "p.file_b")
        .agg(F.sum("n").alias("n_shared"))
    )


def _strip_accents(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Trimmed, lower-cased name without diacritical marks."""
    return names.map(lambda s: None if s is None else _strip_accents(s.strip().lower()))


def station_name_variants(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct exported spellings per station and whether they match the register.

    Names are counted first; the accent folding (a small pandas UDF) then runs
    on distinct spellings only.
    """
    variants = (
        raw.where(F.col("station_name").isNotNull())
        .groupBy("station_id", "station_name")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    register = stations.select("station_id", F.col("station_name").alias("_official"))
    joined = variants.join(register, "station_id", "left")
    match = F.when(
        F.col("_official").isNotNull(), fold_name("station_name") == fold_name("_official")
    )
    return joined.select("station_id", "station_name", "n_rows", match.alias("matches_register"))


def unknown_stations(raw: DataFrame, samples: DataFrame, stations: DataFrame) -> DataFrame:
    """Station ids used by readings or current samples but missing from the register."""
    registered = stations.select("station_id")
    from_readings = (
        parsed_readings(raw)
        .groupBy("station_id")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.min("obs_date").alias("first_day"),
            F.max("obs_date").alias("last_day"),
        )
        .join(registered, "station_id", "left_anti")
    )
    from_samples = (
        samples.groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("n_samples"))
        .join(registered, "station_id", "left_anti")
    )
    both = from_readings.join(from_samples, "station_id", "full")
    return both.select(
        "station_id",
        F.coalesce("n_readings", F.lit(0)).alias("n_readings"),
        F.coalesce("n_samples", F.lit(0)).alias("n_samples"),
        "first_day",
        "last_day",
    )


def delay_summary(delays: DataFrame, *keys: str) -> DataFrame:
    """Rows, exact median, longest delay and delays over a day of ``delay_s`` for each ``keys``.

    Equal delays are counted before the shuffle, and the middle ranks are found
    by a running sum over these counts, which Spark can spill. So a group with
    a large share of all rows needs no more memory than others.
    """
    counts = delays.groupBy(*keys, "delay_s").agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*keys)
    upto = F.sum("_n").over(group.orderBy("delay_s").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counts.select("*", upto.alias("_upto"), F.sum("_n").over(group).alias("_all"))
    # The two middle ranks are one and the same for an odd number of rows.
    at_rank = lambda rank: F.min(F.when(F.col("_upto") >= rank, F.col("delay_s")))
    lower, upper = F.expr("(_all + 1) div 2"), F.expr("_all div 2 + 1")
    return ranked.groupBy(*keys).agg(
        F.sum("_n").alias("n_rows"),
        ((at_rank(lower) + at_rank(upper)) / 2).alias("median_delay_s"),
        F.max("delay_s").alias("max_delay_s"),
        F.coalesce(F.sum(F.when(F.col("delay_s") > 86400, F.col("_n"))), F.lit(0)).alias("n_over_day"),
    )


def delays_of_readings(raw: DataFrame) -> DataFrame:
    """Station, observation time and seconds until arrival of the readings with readable times.

    Both times are parsed in a step of their own, so that each is parsed once per row.
    """
    times = raw.select(
        "station_id", P.parsed_once(observed=P.local_time("observed_at"), arrived=P.arrival_time("received_at"))
    ).where("observed IS NOT NULL AND arrived IS NOT NULL")
    return times.select(
        "station_id", "observed", P.seconds_between(F.col("observed"), F.col("arrived")).alias("delay_s")
    )


def arrival_delay(raw: DataFrame) -> DataFrame:
    """Per station: rows with a readable time, median and max delay, delays over a day."""
    return delay_summary(delays_of_readings(raw), "station_id")


def samples_outside_service(samples: DataFrame, stations: DataFrame) -> DataFrame:
    """Dated samples whose registered gauge was not yet installed or already retired."""
    register = stations.select("station_id", "installed_on", "retired_on")
    joined = samples.where(F.col("sample_date").isNotNull()).select(
        "sample_id", "station_id", "sample_date"
    ).join(register, "station_id", "inner")
    outside = (F.col("installed_on") > F.col("sample_date")) | F.coalesce(
        F.col("retired_on") < F.col("sample_date"), F.lit(False)
    )
    return joined.where(outside).select(
        "sample_id", "station_id", "sample_date", "installed_on", "retired_on"
    )


def quarantine_readings(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Raw reading rows that break a rule, with the first rule broken.

    Rules in order: no readable day, amount present but not a finite number,
    negative amount, station missing from the register. A blank amount is
    missing, not bad.
    """
    registered = stations.select("station_id", F.lit(True).alias("_known"))
    amount = P.parse_decimal("amount")
    rows = raw.join(registered, "station_id", "left")
    reason = (
        F.when(P.day_of("observed_at").isNull(), F.lit("no_day"))
        .when(P.is_bad_number("amount"), F.lit("bad_amount"))
        .when(amount < 0, F.lit("negative_amount"))
        .when(F.col("_known").isNull(), F.lit("unknown_station"))
    )
    return rows.select(
        "reading_id", "station_id", "source_file", "observed_at", "amount", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def quarantine_samples(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per raw sample row and failing field, with the reason."""
    registered = stations.select("station_id", F.lit(True).alias("_known"))
    rows = raw.join(registered, "station_id", "left")

    def cell(name: str, raw_value: Column, reason: Column) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            raw_value.cast("string").alias("raw_value"),
            reason.alias("reason"),
        )

    cells = [
        cell(m, F.col(m), F.when(P.is_bad_number(m), F.lit("bad_number"))) for m in MEASURES
    ]
    cells.append(cell("sample_date", F.col("sample_date"), F.when(P.sample_day("sample_date").isNull(), F.lit("bad_date"))))
    cond = F.col("field_condition")
    cells.append(
        cell(
            "field_condition",
            cond,
            F.when(cond.isNotNull() & P.condition(cond).isNull(), F.lit("bad_condition")),
        )
    )
    cells.append(
        cell("station_id", F.col("station_id"), F.when(F.col("_known").isNull(), F.lit("unknown_station")))
    )
    return (
        rows.select("sample_id", "load_id", F.explode(F.array(*cells)).alias("c"))
        .where(F.col("c.reason").isNotNull())
        .select("sample_id", "load_id", "c.column_name", "c.raw_value", "c.reason")
    )


def station_reliability(raw: DataFrame, daily: DataFrame) -> DataFrame:
    """Monthly reliability of each gauge: coverage, gaps and arrival delay in one row.

    ``reliability`` is the share of the month's days within the station's
    record span that have adequate coverage. Arrival delay comes from rows
    with a readable observation and arrival time. Used to pick donor gauges
    and to flag stations for maintenance.
    """
    cover = coverage_by_station_month(daily)
    month = F.trunc(F.col("observed").cast("date"), "month")
    delays = delay_summary(delays_of_readings(raw).withColumn("month_start", month), "station_id", "month_start")
    joined = cover.join(delays, ["station_id", "month_start"], "left")
    span = F.col("days_with_data") + F.col("missing_days")
    return joined.select(
        "station_id",
        "month_start",
        span.cast("int").alias("days_in_span"),
        "days_with_data",
        "adequate_days",
        "missing_days",
        F.coalesce("n_rows", F.lit(0)).alias("n_timed_rows"),
        "median_delay_s",
        F.coalesce("n_over_day", F.lit(0)).alias("n_over_day"),
        (F.col("adequate_days") / span).alias("reliability"),
    )
