"""Analyses of water parameters against rain and expected ranges.

Inputs are long-form rows (one per sample and measured parameter, see
``samples.measurements_long``). Every analysis is a grouped aggregation with
map-side combine; per-group statistics that need all values of a group
(exact percentiles) hold only that group's distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions import parse as P
from gaugeflow.functions.stats import t_p_value
from gaugeflow.operators.fact import context_label


def wet_dry_contrast(long_fact: DataFrame) -> DataFrame:
    """Count, range and mean of each parameter on wet and dry days.

    Two classifications in one pass: by the collectors' note (``field``) and
    by the gauge flag (``gauge``). Each row is emitted once per
    classification, so both share one shuffle.
    """
    gauge = F.when(F.col("rained"), F.lit("wet")).when(~F.col("rained"), F.lit("dry"))
    tagged = long_fact.select(
        "parameter",
        "value",
        F.explode(
            F.array(
                F.struct(F.lit("field").alias("condition_source"), F.col("field_condition").alias("condition")),
                F.struct(F.lit("gauge").alias("condition_source"), gauge.alias("condition")),
            )
        ).alias("c"),
    ).select("c.condition_source", "parameter", "c.condition", "value")
    return (
        tagged.where(F.col("condition").isNotNull())
        .groupBy("condition_source", "parameter", "condition")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            P.exact_mean("value").alias("mean_value"),
        )
    )


def parameter_extremes(long_samples: DataFrame) -> DataFrame:
    """Lowest and highest value per station and parameter, with its earliest date.

    Among samples holding the extreme value, a dated one wins over an undated
    one and the earliest date wins among dated ones.
    """
    date_key = [F.col("sample_date").isNull().alias("undated"), F.col("sample_date").alias("d")]
    low = F.min(F.struct(F.col("value").alias("v"), *date_key))
    high = F.min(F.struct((-F.col("value")).alias("v"), *date_key))
    return (
        long_samples.groupBy("station_id", "parameter")
        .agg(low.alias("lo"), high.alias("hi"))
        .select(
            "station_id",
            "parameter",
            F.col("lo.v").alias("min_value"),
            F.col("lo.d").alias("min_date"),
            (-F.col("hi.v")).alias("max_value"),
            F.col("hi.d").alias("max_date"),
        )
    )


def _with_limits(long_rows: DataFrame, limits: DataFrame) -> DataFrame:
    # The limits table has one row per parameter and does not grow with the
    # data, so broadcasting it is safe at any scale.
    return long_rows.join(
        F.broadcast(limits.select("parameter", "lower", "upper")), "parameter", "left"
    )


def range_compliance(long_samples: DataFrame, limits: DataFrame) -> DataFrame:
    """Observed range and counts below, within and above the expected range."""
    below = F.coalesce(F.col("value") < F.col("lower"), F.lit(False))
    above = F.coalesce(F.col("value") > F.col("upper"), F.lit(False))
    return (
        _with_limits(long_samples, limits)
        .groupBy("station_id", "parameter")
        .agg(
            F.count(F.lit(1)).alias("n_values"),
            F.min("value").alias("observed_min"),
            F.max("value").alias("observed_max"),
            F.count_if(below).alias("n_below"),
            F.count_if(~below & ~above).alias("n_within"),
            F.count_if(above).alias("n_above"),
        )
    )


def shortest_number_text(c: Column | str) -> Column:
    """Number written without trailing zeros: 7.0 gives ``7``, 6.50 gives ``6.5``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col.cast(P.AMOUNT_TYPE).cast("string"), r"\.?0+$", "")


def value_frequencies(samples: DataFrame) -> DataFrame:
    """Count and share of each value of the categorical columns (NULL included)."""
    texts = samples.select(
        F.col("field_condition"),
        F.col("color"),
        F.col("clarity"),
        shortest_number_text("ph_kit").alias("ph_kit"),
    )
    names = ["field_condition", "color", "clarity", "ph_kit"]
    counts = (
        texts.unpivot([], names, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # One row per distinct value: the window runs over a handful of rows.
    total = F.sum("n").over(Window.partitionBy("column_name"))
    return counts.withColumn("share", F.col("n") / total)


def parameter_summary(long_samples: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, min, median and max per group."""
    return long_samples.groupBy("station_id", "parameter").agg(
        F.count(F.lit(1)).alias("n"),
        P.exact_mean("value").alias("mean_value"),
        F.stddev_samp("value").alias("stddev_value"),
        F.min("value").alias("min_value"),
        F.percentile("value", 0.5).alias("median_value"),
        F.max("value").alias("max_value"),
    )


def parameter_monthly_trend(long_samples: DataFrame) -> DataFrame:
    """Monthly mean per station and parameter, and its change from the previous month with data."""
    monthly = (
        long_samples.where(F.col("sample_date").isNotNull())
        .groupBy("station_id", "parameter", P.month_start("sample_date").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("n"), P.exact_mean("value").alias("mean_value"))
    )
    w = Window.partitionBy("station_id", "parameter").orderBy("month_start")
    return monthly.withColumn("mean_change", F.col("mean_value") - F.lag("mean_value").over(w))


def parameter_seasonality(long_samples: DataFrame) -> DataFrame:
    """Mean of each parameter per station and calendar month, over all years.

    Separates the seasonal cycle from rain effects: a wet-day contrast is only
    meaningful against the usual value of the same month. Undated samples are
    left out; ``n_years`` counts the distinct years behind each mean.
    """
    dated = long_samples.where(F.col("sample_date").isNotNull())
    return dated.groupBy(
        "station_id", "parameter", F.month("sample_date").cast("int").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.year("sample_date")).alias("n_years"),
        P.exact_mean("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def exceedance_by_rain_context(long_fact: DataFrame, limits: DataFrame, recent_days: int = 5) -> DataFrame:
    """Share of values outside the expected range, per parameter and rain context."""
    labelled = long_fact.withColumn("context", context_label(recent_days))
    outside = F.coalesce(F.col("value") < F.col("lower"), F.lit(False)) | F.coalesce(
        F.col("value") > F.col("upper"), F.lit(False)
    )
    return (
        _with_limits(labelled, limits)
        .groupBy("parameter", "context")
        .agg(F.count(F.lit(1)).alias("n_values"), F.count_if(outside).alias("n_outside"))
        .withColumn("share_outside", F.col("n_outside") / F.col("n_values"))
    )


def lag_bucket(days: Column) -> Column:
    """``0``..``5`` days since rain as the number, then ``6-10``, ``11+`` or ``unknown``."""
    return (
        F.when(days.isNull(), F.lit("unknown"))
        .when(days <= 5, days.cast("string"))
        .when(days <= 10, F.lit("6-10"))
        .otherwise(F.lit("11+"))
    )


def rain_lag_response(long_fact: DataFrame) -> DataFrame:
    """Mean of each parameter by days since the last rain at sampling."""
    return (
        long_fact.withColumn("bucket", lag_bucket(F.col("days_since_rain")))
        .groupBy("parameter", "bucket")
        .agg(F.count(F.lit(1)).alias("n"), P.exact_mean("value").alias("mean_value"))
    )


def _pearson(x: str, y: str) -> tuple[Column, Column]:
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    n = F.count_if(both)
    xv, yv = F.when(both, F.col(x)), F.when(both, F.col(y))
    r = F.when(
        (n >= 2) & (F.var_samp(xv) > 0) & (F.var_samp(yv) > 0), F.corr(xv, yv)
    )
    return n, r


def rain_parameter_correlation(long_fact: DataFrame) -> DataFrame:
    """Pearson correlation of each parameter with same-day rain and days since rain."""
    n_rain, r_rain = _pearson("value", "rain_mm")
    n_since, r_since = _pearson("value", "days_since_rain")
    return long_fact.groupBy("parameter").agg(
        n_rain.alias("n_rain"),
        r_rain.alias("r_rain"),
        n_since.alias("n_since"),
        r_since.alias("r_since"),
    )


def wet_dry_significance(long_fact: DataFrame) -> DataFrame:
    """Welch's t-test of each parameter between rainy and dry gauge days.

    Group moments come from one aggregation; the t tail probability is then
    evaluated on one row per parameter.
    """
    wet = F.when(F.col("rained"), F.col("value"))
    dry = F.when(~F.col("rained"), F.col("value"))
    moments = long_fact.where(F.col("rained").isNotNull()).groupBy("parameter").agg(
        F.count(wet).alias("n_wet"),
        F.count(dry).alias("n_dry"),
        P.exact_mean(wet).alias("mean_wet"),
        P.exact_mean(dry).alias("mean_dry"),
        F.var_samp(wet).alias("_vw"),
        F.var_samp(dry).alias("_vd"),
    )
    sw = F.col("_vw") / F.col("n_wet")
    sd = F.col("_vd") / F.col("n_dry")
    se2 = sw + sd
    ok = (F.col("n_wet") >= 2) & (F.col("n_dry") >= 2) & (se2 > 0)
    tested = moments.withColumns(
        {
            "welch_t": F.when(ok, (F.col("mean_wet") - F.col("mean_dry")) / F.sqrt(se2)),
            "df": F.when(
                ok,
                se2 * se2 / (sw * sw / (F.col("n_wet") - 1) + sd * sd / (F.col("n_dry") - 1)),
            ),
        }
    )
    return tested.select(
        "parameter", "n_wet", "n_dry", "mean_wet", "mean_dry", "welch_t", "df",
        F.when(ok, t_p_value(F.col("welch_t"), F.col("df"))).alias("p_value"),
    )


def turbidity_rain_regression(fact: DataFrame) -> DataFrame:
    """Least-squares fit of turbidity on same-day rain and days since rain.

    The fit uses centred second moments from a single aggregation (map-side
    combined), then solves the 2x2 normal equations in Spark expressions.
    Estimates are NULL when the design does not determine them uniquely.
    """
    rows = fact.where(
        F.col("turbidity").isNotNull()
        & F.col("rain_mm").isNotNull()
        & F.col("days_since_rain").isNotNull()
    ).select(
        F.col("turbidity").alias("y"),
        F.col("rain_mm").alias("x1"),
        F.col("days_since_rain").cast("double").alias("x2"),
    )
    m = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("y").alias("my"),
        F.avg("x1").alias("m1"),
        F.avg("x2").alias("m2"),
        F.var_samp("x1").alias("s11"),
        F.var_samp("x2").alias("s22"),
        F.covar_samp("x1", "x2").alias("s12"),
        F.covar_samp("x1", "y").alias("s1y"),
        F.covar_samp("x2", "y").alias("s2y"),
    )
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    unique = (F.col("n") >= 3) & (det > F.lit(1e-12) * F.col("s11") * F.col("s22"))
    b1 = F.when(unique, (F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y")) / det)
    b2 = F.when(unique, (F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y")) / det)
    fitted = m.select("n", "my", "m1", "m2", b1.alias("b1"), b2.alias("b2"))
    b0 = F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")
    terms = F.array(
        F.struct(F.lit("intercept").alias("term"), b0.alias("estimate")),
        F.struct(F.lit("rain_mm").alias("term"), F.col("b1").alias("estimate")),
        F.struct(F.lit("days_since_rain").alias("term"), F.col("b2").alias("estimate")),
    )
    return fitted.select(F.explode(terms).alias("t"), "n").select("t.term", "t.estimate", "n")


def approx_parameter_quantiles(long_samples: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per station and parameter with bounded memory.

    ``percentile_approx`` keeps a fixed-size sketch per group instead of every
    value, so a very large group costs no more memory than a small one. With
    the default accuracy the rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (
        long_samples.groupBy("station_id", "parameter")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "station_id", "parameter", "n",
            F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
        )
    )


def approx_distinct_readings(raw: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Rows and approximate distinct ``reading_id`` per station and month.

    HyperLogLog sketches, near exact for small counts, merge map-side, so repeated exports of a hot station
    never gather in one task; the estimate is capped at the exact row count.
    """
    dated = raw.select(
        "station_id", "reading_id", P.month_start(P.day_of("observed_at")).alias("month_start")
    ).where(F.col("month_start").isNotNull())
    return (
        dated.groupBy("station_id", "month_start")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.hll_sketch_estimate(F.hll_sketch_agg("reading_id", log_buckets)).alias("_nd"),
        )
        .select(
            "station_id", "month_start", "n_rows",
            F.least(F.col("_nd"), F.col("n_rows")).alias("n_distinct"),
        )
    )

