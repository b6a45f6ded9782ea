"""Statistics against brute-force computations on the collected values."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from data_folders import data_root
from gaugeflow.functions.stats import t_two_sided_p
from gaugeflow.operators import analysis
from gaugeflow.operators.quality import delay_summary
from gaugeflow.plans.inputs import Inputs


def _t_density(x, df):
    c = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)
    return c * (1 + x * x / df) ** (-(df + 1) / 2)


@pytest.mark.parametrize("t,df", [(0.0, 5.0), (1.0, 3.0), (2.5, 12.7), (-4.2, 40.0), (0.3, 1.5)])
def test_t_tail_matches_numeric_integration(t, df):
    xs = np.linspace(abs(t), abs(t) + 2000.0, 2_000_001)
    tail = np.trapezoid(_t_density(xs, df), xs)
    assert t_two_sided_p(t, df) == pytest.approx(2 * tail, abs=2e-4)


@pytest.fixture(scope="module")
def inputs(spark):
    return Inputs(spark, os.path.join(data_root(), "sf0.01"))


def test_welch_test_against_numpy(inputs):
    long = inputs.long_gold().where(F.col("rained").isNotNull())
    got = {r.parameter: r for r in analysis.wet_dry_significance(long).collect()}
    pdf = long.select("parameter", "rained", "value").toPandas()
    for param, grp in pdf.groupby("parameter"):
        w = grp[grp.rained]["value"].to_numpy()
        d = grp[~grp.rained]["value"].to_numpy()
        row = got[param]
        assert (row.n_wet, row.n_dry) == (len(w), len(d))
        if len(w) < 2 or len(d) < 2:
            assert row.welch_t is None
            continue
        sw, sd = w.var(ddof=1) / len(w), d.var(ddof=1) / len(d)
        if sw + sd == 0:
            assert row.welch_t is None
            continue
        t = (w.mean() - d.mean()) / math.sqrt(sw + sd)
        dof = (sw + sd) ** 2 / (sw**2 / (len(w) - 1) + sd**2 / (len(d) - 1))
        assert row.welch_t == pytest.approx(t, rel=1e-9)
        assert row.df == pytest.approx(dof, rel=1e-9)
        assert 0.0 <= row.p_value <= 1.0


def test_regression_against_least_squares(inputs):
    got = {r.term: r for r in analysis.turbidity_rain_regression(inputs.gold()).collect()}
    pdf = (
        inputs.gold()
        .where(F.col("turbidity").isNotNull() & F.col("rain_mm").isNotNull() & F.col("days_since_rain").isNotNull())
        .select("turbidity", "rain_mm", "days_since_rain")
        .toPandas()
    )
    x = np.column_stack([np.ones(len(pdf)), pdf.rain_mm.to_numpy(), pdf.days_since_rain.to_numpy(dtype=float)])
    beta, *_ = np.linalg.lstsq(x, pdf.turbidity.to_numpy(), rcond=None)
    assert got["intercept"].n == len(pdf)
    for term, b in zip(("intercept", "rain_mm", "days_since_rain"), beta):
        assert got[term].estimate == pytest.approx(b, rel=1e-6, abs=1e-9)


def test_regression_is_null_when_not_identified(spark):
    # Made up: days since rain is constant, so its coefficient is not determined.
    rows = [(float(i), float(i % 3), 2) for i in range(10)]
    df = spark.createDataFrame(rows, "turbidity double, rain_mm double, days_since_rain int")
    got = {r.term: r.estimate for r in analysis.turbidity_rain_regression(df).collect()}
    assert got == {"intercept": None, "rain_mm": None, "days_since_rain": None}


def test_approx_quartiles_stay_within_rank_error(inputs):
    long = inputs.long_samples()
    got = analysis.approx_parameter_quantiles(long).collect()
    values = {}
    for r in long.select("station_id", "parameter", "value").collect():
        values.setdefault((r.station_id, r.parameter), []).append(r.value)
    assert len(got) == len(values)
    for r in got:
        vs = sorted(values[(r.station_id, r.parameter)])
        n = len(vs)
        assert r.n == n
        for q, est in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = q * (n - 1) + 1
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 1 + 0.01 * n


def test_approx_distinct_within_five_percent(inputs):
    raw = inputs.readings()
    got = analysis.approx_distinct_readings(raw)
    exact = (
        raw.select("station_id", "reading_id", F.trunc(F.coalesce(
            F.try_to_date(F.regexp_extract("observed_at", r"^(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd"),
            F.try_to_date(F.regexp_extract("observed_at", r"^(\d{2}/\d{2}/\d{4})", 1), "dd/MM/yyyy"),
        ), "month").alias("month_start"))
        .where(F.col("month_start").isNotNull())
        .groupBy("station_id", "month_start")
        .agg(F.count_distinct("reading_id").alias("exact"), F.count(F.lit(1)).alias("rows"))
    )
    joined = got.join(exact, ["station_id", "month_start"], "full").collect()
    for r in joined:
        assert r.n_rows == r.rows
        assert r.n_distinct <= r.n_rows
        assert abs(r.n_distinct - r.exact) <= 0.05 * r.exact


def test_correlation_against_numpy(inputs):
    long = inputs.long_gold()
    got = {r.parameter: r for r in analysis.rain_parameter_correlation(long).collect()}
    pdf = long.select("parameter", "value", "rain_mm").toPandas()
    for param, grp in pdf.dropna().groupby("parameter"):
        r = got[param]
        assert r.n_rain == len(grp)
        if len(grp) >= 2 and grp.value.std() > 0 and grp.rain_mm.std() > 0:
            assert r.r_rain == pytest.approx(np.corrcoef(grp.value, grp.rain_mm)[0, 1], rel=1e-6, abs=1e-9)


def test_delay_summary_equals_plain_medians(spark):
    rng = np.random.default_rng(5)
    # Made-up delays: many equal ones, an even and an odd number of rows, and a single row.
    groups = {1: rng.integers(0, 9, 1000), 2: rng.integers(80_000, 90_000, 501), 3: np.array([7]), 4: np.array([1, 4])}
    rows = [(k, int(d)) for k, delays in groups.items() for d in delays]
    got = delay_summary(spark.createDataFrame(rows, "station_id long, delay_s long"), "station_id").collect()
    assert {tuple(r) for r in got} == {
        (k, len(d), float(np.median(d)), int(d.max()), int((d > 86400).sum())) for k, d in groups.items()
    }
