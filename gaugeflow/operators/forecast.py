"""Forecast of turbidity exceedances from recent rain at the gauge.

Turbidity above its limit can stop a water-supply intake. Two models are
fitted with Spark MLlib on the samples before a hold-out date; the later ones
show what they are worth.

A linear regression predicts log turbidity. Its residual spread gives the
probability of exceeding the limit, assuming normal residuals in log space.
Exceedances are rare, so this probability hardly ever reaches one half.

Alerts therefore come from a classifier of their own: a logistic regression in
which exceeding samples and the others weigh the same in all. An alert is
raised from the risk that separated the two best in training.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.fact import antecedent_rain

FEATURES = (
    "rain_same_day",
    "rain_prev_3d_mm",
    "rain_prev_7d_mm",
    "rain_recency",
    "no_gauge_row",
    "adequate_gauge",
)
#: Few, since there are only few exceedances to learn from.
ALERT_FEATURES = ("rain_same_day", "rain_prev_3d_mm", "no_gauge_row")


def normal_cdf(z: Column) -> Column:
    """Standard normal CDF by the logistic approximation 1/(1+exp(-1.5976z-0.07056z^3))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(1.5976) * z + F.lit(0.07056) * z * z * z)))


def forecast_features(fact: DataFrame, daily: DataFrame) -> DataFrame:
    """Gold samples with rain features; NULL rain becomes 0 with an indicator.

    ``rain_recency`` is 1 on a rainy day and falls towards 0 with each day since
    rain. It is 0 before the first rain, and without a gauge row, which has its
    indicator.
    """
    ante = antecedent_rain(fact, daily).select("sample_id", "rain_prev_3d", "rain_prev_7d")
    rows = fact.where(F.col("sample_date").isNotNull()).join(ante, "sample_id", "left")
    return rows.select(
        "sample_id",
        "station_id",
        "sample_date",
        "turbidity",
        "rain_mm",
        "rain_prev_3d",
        "rain_prev_7d",
        "days_since_rain",
        F.log1p(F.coalesce(F.col("rain_mm"), F.lit(0.0))).alias("rain_same_day"),
        F.log1p(F.coalesce(F.col("rain_prev_3d"), F.lit(0.0))).alias("rain_prev_3d_mm"),
        F.log1p(F.coalesce(F.col("rain_prev_7d"), F.lit(0.0))).alias("rain_prev_7d_mm"),
        F.coalesce(1.0 / (1.0 + F.col("days_since_rain")), F.lit(0.0)).alias("rain_recency"),
        F.col("rain_mm").isNull().cast("double").alias("no_gauge_row"),
        (F.col("coverage") == "adequate").cast("double").alias("adequate_gauge"),
    ).fillna(0.0, subset=["adequate_gauge"])


def default_holdout(features: DataFrame, share: float = 0.2) -> dt.date:
    """Date after which the latest ``share`` of samples fall (approximate quantile)."""
    day = F.datediff(F.col("sample_date"), F.lit(dt.date(1970, 1, 1)).cast("date")).cast("double")
    q = features.select(day.alias("d")).approxQuantile("d", [1.0 - share], 0.001)[0]
    return dt.date(1970, 1, 1) + dt.timedelta(days=int(q))


def with_alerts(rows: DataFrame) -> DataFrame:
    """``rows`` with the ``risk`` of exceeding the limit and whether it raises an ``alert``.

    Learns from the rows of split ``train`` where ``exceeds`` is known. Both
    columns are NULL if these do not show exceeding samples and others.
    """
    known = rows.where((F.col("split") == "train") & F.col("exceeds").isNotNull())
    n = known.agg(F.count_if("exceeds").alias("yes"), F.count_if(~F.col("exceeds")).alias("no")).first()
    if not n.yes or not n.no:
        return rows.select("*", F.lit(None).cast("double").alias("risk"), F.lit(None).cast("boolean").alias("alert"))
    assembler = VectorAssembler(inputCols=list(ALERT_FEATURES), outputCol="alert_features")
    label = F.col("exceeds").cast("double").alias("label")
    weight = F.when(F.col("exceeds"), n.no / n.yes).otherwise(1.0).alias("weight")
    model = LogisticRegression(
        featuresCol="alert_features", weightCol="weight", regParam=0.01, probabilityCol="chances",
        rawPredictionCol="margins", predictionCol="likelier",
    ).fit(assembler.transform(known).select("alert_features", label, weight))
    # Both classes weigh the same, so hit rate less false-alarm rate follows from these two.
    recall, precision = F.col("recall"), F.col("precision")
    levels = model.summary.recallByThreshold.join(model.summary.precisionByThreshold, "threshold")
    best = levels.orderBy(F.desc(2 * recall - F.try_divide(recall, precision)), F.desc("threshold")).first()
    scored = model.transform(assembler.transform(rows)).withColumn("risk", vector_to_array("chances")[1])
    return scored.select(*rows.columns, "risk", (F.col("risk") >= best.threshold).alias("alert"))


def turbidity_forecast(
    fact: DataFrame,
    daily: DataFrame,
    limits: DataFrame,
    holdout_from: dt.date | None = None,
) -> DataFrame:
    """Predicted turbidity and exceedance probability for every dated gold sample.

    Columns: identity, ``split`` (``train`` or ``test``), the rain inputs,
    observed ``turbidity``, its ``turbidity_limit``, ``predicted_turbidity``,
    ``p_exceed``, ``exceeds`` (observed; NULL without a measurement), the
    ``risk`` by the classifier, in which both outcomes weigh the same, and ``alert``.
    """
    # The hold-out date, the fit and the scoring each pass over the features;
    # computing them once (lineage cut in the shared checkpoint folder) keeps
    # the gold and antecedent-rain joins from running three times.
    feats = forecast_features(fact, daily).checkpoint()
    if holdout_from is None:
        holdout_from = default_holdout(feats)
    split = F.when(F.col("sample_date") < F.lit(holdout_from), "train").otherwise("test")
    feats = feats.withColumn("split", split).withColumn("y", F.log1p("turbidity"))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    train = assembler.transform(feats.where((F.col("split") == "train") & F.col("y").isNotNull()))
    model = LinearRegression(featuresCol="features", labelCol="y", solver="normal", regParam=0.0).fit(train)
    sigma = float(model.summary.rootMeanSquaredError) or 1e-9
    # Scalar subquery: the limits table has one row per parameter.
    limit = limits.where(F.col("parameter") == "turbidity").select(F.max("upper")).scalar()
    scored = with_alerts(
        model.transform(assembler.transform(feats))
        .withColumn("turbidity_limit", limit)
        .withColumn("exceeds", F.col("turbidity") > F.col("turbidity_limit"))
    )
    z = (F.log1p(F.col("turbidity_limit")) - F.col("prediction")) / F.lit(sigma)
    p = F.when(F.col("turbidity_limit").isNotNull(), F.lit(1.0) - normal_cdf(z))
    return scored.select(
        "sample_id",
        "station_id",
        "sample_date",
        "split",
        "rain_mm",
        "rain_prev_3d",
        "rain_prev_7d",
        "days_since_rain",
        "turbidity",
        "turbidity_limit",
        F.expm1("prediction").alias("predicted_turbidity"),
        p.alias("p_exceed"),
        "exceeds",
        "risk",
        "alert",
    )
