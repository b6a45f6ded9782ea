"""Sample analysis jobs over a folder of raw tables, each with its reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.columns import MEASURES
from gaugeflow.operators import analysis, planning, samples, warning
from gaugeflow.plans.common_sql import GOLD_CTES, SILVER_CTES, long_form_cte, with_ctes
from gaugeflow.plans.inputs import Inputs
from gaugeflow.sources.lake import Lake

_LONG_SILVER = [*SILVER_CTES, long_form_cte("long_samples", "silver_samples")]
_LONG_GOLD = [
    *GOLD_CTES,
    long_form_cte("long_gold", "gold_fact", "field_condition, rain_mm, rained, days_since_rain"),
]
_CONTEXT_SQL = """CASE WHEN coalesce(rained, false) OR coalesce(field_condition = 'wet', false) THEN 'same_day'
            WHEN days_since_rain IS NULL THEN 'unknown'
            WHEN days_since_rain <= 5 THEN 'recent' ELSE 'dry' END"""


def measurements_long_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per current sample and measured parameter."""
    return Inputs(spark, folder).long_samples()


MEASUREMENTS_LONG_SQL = with_ctes(
    _LONG_SILVER, "SELECT sample_id, station_id, sample_date, parameter, value FROM long_samples"
)


def wet_dry_contrast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parameter ranges on wet and dry days, by field note and by gauge."""
    return analysis.wet_dry_contrast(Inputs(spark, folder).long_gold())


WET_DRY_CONTRAST_SQL = with_ctes(
    _LONG_GOLD,
    """SELECT condition_source, parameter, condition, count(*)::BIGINT AS n,
       min(value) AS min_value, max(value) AS max_value, avg(value::DECIMAL(28,8))::DOUBLE AS mean_value
FROM (SELECT 'field' AS condition_source, parameter, field_condition AS condition, value FROM long_gold
      UNION ALL
      SELECT 'gauge', parameter, CASE WHEN rained THEN 'wet' WHEN NOT rained THEN 'dry' END, value FROM long_gold)
WHERE condition IS NOT NULL GROUP BY 1, 2, 3""",
)


def parameter_extremes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and highest value per station and parameter, with dates."""
    return analysis.parameter_extremes(Inputs(spark, folder).long_samples())


PARAMETER_EXTREMES_SQL = with_ctes(
    _LONG_SILVER,
    """SELECT station_id, parameter, min(value) AS min_value,
       min(sample_date) FILTER (WHERE value = mn) AS min_date,
       max(value) AS max_value,
       min(sample_date) FILTER (WHERE value = mx) AS max_date
FROM (SELECT *, min(value) OVER (PARTITION BY station_id, parameter) AS mn,
             max(value) OVER (PARTITION BY station_id, parameter) AS mx FROM long_samples)
GROUP BY 1, 2""",
)


def range_compliance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sample values against the expected range of each parameter, per station."""
    i = Inputs(spark, folder)
    return analysis.range_compliance(i.long_samples(), i.limits())


RANGE_COMPLIANCE_SQL = with_ctes(
    _LONG_SILVER,
    """SELECT station_id, l.parameter, count(*)::BIGINT AS n_values,
       min(value) AS observed_min, max(value) AS observed_max,
       count(*) FILTER (WHERE value < p.lower)::BIGINT AS n_below,
       count(*) FILTER (WHERE NOT coalesce(value < p.lower, false) AND NOT coalesce(value > p.upper, false))::BIGINT AS n_within,
       count(*) FILTER (WHERE value > p.upper)::BIGINT AS n_above
FROM long_samples l LEFT JOIN parameter_limits p ON l.parameter = p.parameter
GROUP BY 1, 2""",
)


def value_frequencies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of each value of the categorical sample columns."""
    return analysis.value_frequencies(Inputs(spark, folder).current_samples())


VALUE_FREQUENCIES_SQL = with_ctes(
    SILVER_CTES,
    """SELECT column_name, value, count(*)::BIGINT AS n,
       count(*)::DOUBLE / (SELECT count(*) FROM silver_samples) AS share
FROM (SELECT 'field_condition' AS column_name, field_condition AS value FROM silver_samples
      UNION ALL SELECT 'color', color FROM silver_samples
      UNION ALL SELECT 'clarity', clarity FROM silver_samples
      UNION ALL SELECT 'ph_kit', regexp_replace(CAST(CAST(ph_kit AS DECIMAL(28,8)) AS VARCHAR), '\\.?0+$', '')
      FROM silver_samples)
GROUP BY 1, 2""",
)


def parameter_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptive statistics per station and parameter."""
    return analysis.parameter_summary(Inputs(spark, folder).long_samples())


PARAMETER_SUMMARY_SQL = with_ctes(
    _LONG_SILVER,
    """SELECT station_id, parameter, count(*)::BIGINT AS n, avg(value::DECIMAL(28,8))::DOUBLE AS mean_value,
       stddev_samp(value) AS stddev_value, min(value) AS min_value,
       quantile_cont(value, 0.5) AS median_value, max(value) AS max_value
FROM long_samples GROUP BY 1, 2""",
)


def parameter_monthly_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean per station and parameter and its change."""
    return analysis.parameter_monthly_trend(Inputs(spark, folder).long_samples())


PARAMETER_MONTHLY_TREND_SQL = with_ctes(
    _LONG_SILVER,
    """SELECT *, mean_value - lag(mean_value) OVER (PARTITION BY station_id, parameter ORDER BY month_start) AS mean_change
FROM (SELECT station_id, parameter, date_trunc('month', sample_date)::DATE AS month_start,
             count(*)::BIGINT AS n, avg(value::DECIMAL(28,8))::DOUBLE AS mean_value
      FROM long_samples WHERE sample_date IS NOT NULL GROUP BY 1, 2, 3)""",
)


def parameter_seasonality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of each parameter per station and calendar month over all years."""
    return analysis.parameter_seasonality(Inputs(spark, folder).long_samples())


PARAMETER_SEASONALITY_SQL = with_ctes(
    _LONG_SILVER,
    """SELECT station_id, parameter, month(sample_date)::INT AS month, count(*)::BIGINT AS n,
       count(DISTINCT year(sample_date))::BIGINT AS n_years,
       avg(value::DECIMAL(28,8))::DOUBLE AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM long_samples WHERE sample_date IS NOT NULL GROUP BY 1, 2, 3""",
)


def exceedance_by_rain_context_job(spark: SparkSession, folder: str) -> DataFrame:
    """How often each parameter leaves its range, by rain context."""
    i = Inputs(spark, folder)
    return analysis.exceedance_by_rain_context(i.long_gold(), i.limits())


EXCEEDANCE_BY_RAIN_CONTEXT_SQL = with_ctes(
    _LONG_GOLD,
    f"""SELECT l.parameter, {_CONTEXT_SQL} AS context, count(*)::BIGINT AS n_values,
       count(*) FILTER (WHERE value < p.lower OR value > p.upper)::BIGINT AS n_outside,
       (count(*) FILTER (WHERE value < p.lower OR value > p.upper))::DOUBLE / count(*) AS share_outside
FROM long_gold l LEFT JOIN parameter_limits p ON l.parameter = p.parameter
GROUP BY 1, 2""",
)


def rain_lag_response_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of each parameter by days since the last rain."""
    return analysis.rain_lag_response(Inputs(spark, folder).long_gold())


RAIN_LAG_RESPONSE_SQL = with_ctes(
    _LONG_GOLD,
    """SELECT parameter,
       CASE WHEN days_since_rain IS NULL THEN 'unknown'
            WHEN days_since_rain <= 5 THEN CAST(days_since_rain AS VARCHAR)
            WHEN days_since_rain <= 10 THEN '6-10' ELSE '11+' END AS bucket,
       count(*)::BIGINT AS n, avg(value::DECIMAL(28,8))::DOUBLE AS mean_value
FROM long_gold GROUP BY 1, 2""",
)


def rain_parameter_correlation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of each parameter with same-day rain and days since rain."""
    return analysis.rain_parameter_correlation(Inputs(spark, folder).long_gold())


RAIN_PARAMETER_CORRELATION_SQL = with_ctes(
    _LONG_GOLD,
    """SELECT parameter,
       count(*) FILTER (WHERE rain_mm IS NOT NULL)::BIGINT AS n_rain,
       CASE WHEN count(*) FILTER (WHERE rain_mm IS NOT NULL) >= 2
             AND var_samp(value) FILTER (WHERE rain_mm IS NOT NULL) > 0
             AND var_samp(rain_mm) > 0
            THEN corr(value, rain_mm) END AS r_rain,
       count(*) FILTER (WHERE days_since_rain IS NOT NULL)::BIGINT AS n_since,
       CASE WHEN count(*) FILTER (WHERE days_since_rain IS NOT NULL) >= 2
             AND var_samp(value) FILTER (WHERE days_since_rain IS NOT NULL) > 0
             AND var_samp(days_since_rain) > 0
            THEN corr(value, days_since_rain) END AS r_since
FROM long_gold GROUP BY 1""",
)


def wet_dry_significance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Welch's t-test of each parameter between rainy and dry gauge days."""
    return analysis.wet_dry_significance(Inputs(spark, folder).long_gold())


def turbidity_rain_regression_job(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares model of turbidity on same-day rain and days since rain."""
    return analysis.turbidity_rain_regression(Inputs(spark, folder).gold())


_REGRESSION_MOMENTS_CTE = """m AS (
  SELECT count(*) AS n, avg(turbidity) AS my, avg(rain_mm) AS m1, avg(days_since_rain) AS m2,
         var_samp(rain_mm) AS s11, var_samp(days_since_rain) AS s22,
         covar_samp(rain_mm, days_since_rain) AS s12, covar_samp(rain_mm, turbidity) AS s1y,
         covar_samp(days_since_rain, turbidity) AS s2y
  FROM gold_fact WHERE turbidity IS NOT NULL AND rain_mm IS NOT NULL AND days_since_rain IS NOT NULL)"""

_REGRESSION_FIT_CTE = """f AS (
  SELECT n, my, m1, m2,
         CASE WHEN n >= 3 AND s11 * s22 - s12 * s12 > 1e-12 * s11 * s22
              THEN (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) END AS b1,
         CASE WHEN n >= 3 AND s11 * s22 - s12 * s12 > 1e-12 * s11 * s22
              THEN (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) END AS b2
  FROM m)"""

TURBIDITY_RAIN_REGRESSION_SQL = with_ctes(
    [*GOLD_CTES, _REGRESSION_MOMENTS_CTE, _REGRESSION_FIT_CTE],
    """SELECT 'intercept' AS term, my - b1 * m1 - b2 * m2 AS estimate, n::BIGINT AS n FROM f
UNION ALL SELECT 'rain_mm', b1, n::BIGINT FROM f
UNION ALL SELECT 'days_since_rain', b2, n::BIGINT FROM f""",
)


def approx_parameter_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles per station and parameter."""
    return analysis.approx_parameter_quantiles(Inputs(spark, folder).long_samples())


def approx_distinct_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct readings per station and month."""
    return analysis.approx_distinct_readings(Inputs(spark, folder).readings())


def sample_versions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the version history of every sample across loads to a table."""
    history = samples.sample_versions(Inputs(spark, folder).samples())
    return Lake.fresh(spark).write(history, "silver", "sample_versions")


_RAW_FIELDS_SORTED = sorted(
    ("site_name", "sample_date", "field_condition", "color", "clarity", *MEASURES, "collector_notes")
)

SAMPLE_VERSIONS_SQL = f"""WITH v AS (
  SELECT DISTINCT ON (sample_id, load_id) * FROM water_samples ORDER BY sample_id, load_id),
w AS (
  SELECT *, lag(load_id) OVER s AS prev_load, lead(loaded_at) OVER s AS next_at,
         {", ".join(f"lag({c}) OVER s AS p_{c}" for c in _RAW_FIELDS_SORTED)}
  FROM v WINDOW s AS (PARTITION BY sample_id ORDER BY load_id))
SELECT sample_id, load_id, loaded_at AS valid_from, next_at AS valid_to, next_at IS NULL AS is_current,
       CASE WHEN prev_load IS NULL THEN []::VARCHAR[]
            ELSE list_filter([{", ".join(f"CASE WHEN {c} IS DISTINCT FROM p_{c} THEN '{c}' END" for c in _RAW_FIELDS_SORTED)}], lambda x: x IS NOT NULL)
       END AS changed_columns
FROM w"""


def swapped_value_corrections_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reloads that swapped salinity and tds back into place."""
    return samples.swapped_value_corrections(Inputs(spark, folder).samples())


SWAPPED_VALUE_CORRECTIONS_SQL = """WITH v AS (
  SELECT DISTINCT ON (sample_id, load_id) sample_id, load_id, salinity, tds
  FROM water_samples ORDER BY sample_id, load_id),
w AS (
  SELECT *, lag(load_id) OVER s AS old_load_id, lag(salinity) OVER s AS old_salinity,
         lag(tds) OVER s AS old_tds
  FROM v WINDOW s AS (PARTITION BY sample_id ORDER BY load_id))
SELECT sample_id, old_load_id, load_id AS new_load_id, old_salinity, old_tds FROM w
WHERE old_load_id IS NOT NULL AND old_salinity IS NOT NULL AND old_tds IS NOT NULL
  AND old_salinity = tds AND old_tds = salinity AND old_salinity <> old_tds"""


def turbidity_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Turbidity and exceedance probability forecast from recent rain, with a time hold-out."""
    from gaugeflow.operators.forecast import turbidity_forecast

    i = Inputs(spark, folder)
    return turbidity_forecast(i.gold(), i.daily(), i.limits())


def turbidity_warning_thresholds_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hits and false alarms of every rain threshold as a warning of turbid water."""
    i = Inputs(spark, folder)
    return warning.warning_thresholds(i.gold(), i.limits())


TURBIDITY_WARNING_THRESHOLDS_SQL = with_ctes(
    GOLD_CTES,
    """, judged AS (
  SELECT rain_mm, coalesce(turbidity > (SELECT max(upper) FROM parameter_limits WHERE parameter = 'turbidity'), false)
           AS exceeds
  FROM gold_fact WHERE turbidity IS NOT NULL AND rain_mm IS NOT NULL),
counts AS (
  SELECT t.rain_mm AS threshold_mm,
         count(*) FILTER (WHERE exceeds AND j.rain_mm >= t.rain_mm)::BIGINT AS n_hits,
         count(*) FILTER (WHERE exceeds AND j.rain_mm < t.rain_mm)::BIGINT AS n_misses,
         count(*) FILTER (WHERE NOT exceeds AND j.rain_mm >= t.rain_mm)::BIGINT AS n_false_alarms,
         count(*) FILTER (WHERE NOT exceeds AND j.rain_mm < t.rain_mm)::BIGINT AS n_quiet
  FROM (SELECT DISTINCT rain_mm FROM judged) t, judged j GROUP BY 1),
rates AS (
  SELECT *, n_hits / nullif(n_hits + n_misses, 0) AS hit_rate,
         n_false_alarms / nullif(n_false_alarms + n_quiet, 0) AS false_alarm_rate
  FROM counts)
SELECT *, hit_rate - false_alarm_rate AS skill FROM rates""",
)


def supply_warning_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Supply-stop warnings replayed month by month, each with the best threshold of earlier samples."""
    i = Inputs(spark, folder)
    return warning.warning_backtest(i.gold(), i.daily(), i.limits())


SUPPLY_WARNING_BACKTEST_SQL = with_ctes(
    GOLD_CTES,
    """, judged AS (
  SELECT date_trunc('month', sample_date)::DATE AS month_start, rain_mm,
         coalesce(turbidity > (SELECT max(upper) FROM parameter_limits WHERE parameter = 'turbidity'), false) AS exceeds
  FROM gold_fact WHERE turbidity IS NOT NULL AND rain_mm IS NOT NULL),
months AS (SELECT DISTINCT month_start FROM judged),
tried AS (
  SELECT DISTINCT m.month_start, j.rain_mm AS threshold_mm FROM months m JOIN judged j ON j.month_start < m.month_start),
rated AS (
  SELECT t.month_start, t.threshold_mm,
         count(*) FILTER (WHERE exceeds AND rain_mm >= threshold_mm) AS hits, count(*) FILTER (WHERE exceeds) AS all_hits,
         count(*) FILTER (WHERE NOT exceeds AND rain_mm >= threshold_mm) AS alarms,
         count(*) FILTER (WHERE NOT exceeds) AS all_alarms
  FROM tried t JOIN judged j ON j.month_start < t.month_start GROUP BY ALL),
best AS (
  SELECT month_start, threshold_mm FROM rated WHERE all_hits > 0 AND all_alarms > 0
  QUALIFY row_number() OVER (
    PARTITION BY month_start ORDER BY hits * all_alarms - alarms * all_hits DESC, threshold_mm) = 1)
SELECT month_start, threshold_mm,
       count(*) FILTER (WHERE exceeds AND rain_mm >= threshold_mm)::BIGINT AS n_hits,
       count(*) FILTER (WHERE exceeds AND (rain_mm >= threshold_mm) IS NOT TRUE)::BIGINT AS n_misses,
       count(*) FILTER (WHERE NOT exceeds AND rain_mm >= threshold_mm)::BIGINT AS n_false_alarms,
       count(*) FILTER (WHERE NOT exceeds AND (rain_mm >= threshold_mm) IS NOT TRUE)::BIGINT AS n_quiet,
       (SELECT count(*) FROM daily_rain d
        WHERE date_trunc('month', d.obs_date) = month_start AND d.rain_mm >= threshold_mm)::BIGINT AS n_warning_days
FROM judged LEFT JOIN best USING (month_start) GROUP BY month_start, threshold_mm""",
)


def water_quality_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each parameter rises or falls over the years at each station, season by season."""
    return planning.seasonal_trend(Inputs(spark, folder).long_samples())


WATER_QUALITY_TREND_SQL = with_ctes(
    _LONG_SILVER,
    """, pairs AS (
  SELECT a.station_id, a.parameter, sign(b.value - a.value) AS change
  FROM long_samples a JOIN long_samples b
    ON a.station_id = b.station_id AND a.parameter = b.parameter
   AND month(a.sample_date) = month(b.sample_date) AND year(a.sample_date) < year(b.sample_date))
SELECT station_id, parameter, count(*) FILTER (WHERE change > 0)::BIGINT AS n_rises,
       count(*) FILTER (WHERE change < 0)::BIGINT AS n_falls, count(*) FILTER (WHERE change = 0)::BIGINT AS n_ties,
       sum(change) / count(*) AS trend
FROM pairs GROUP BY 1, 2""",
)


def rain_sampling_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    """How likely rain is per station and calendar month, and how many rainy-day samples are lacking."""
    i = Inputs(spark, folder)
    return planning.rain_sampling_plan(i.recency(), i.gold())


RAIN_SAMPLING_PLAN_SQL = with_ctes(
    GOLD_CTES,
    """, days AS (
  SELECT station_id, month(obs_date)::INT AS month, count(*)::BIGINT AS n_days, avg(rained::INT) AS wet_day_share
  FROM rain_recency GROUP BY 1, 2),
taken AS (
  SELECT station_id, month(sample_date)::INT AS month, count(*) FILTER (WHERE rained)::BIGINT AS wet,
         count(*) FILTER (WHERE NOT rained)::BIGINT AS dry
  FROM gold_fact GROUP BY 1, 2),
plan AS (
  SELECT station_id, month, n_days, wet_day_share, coalesce(wet, 0) AS n_wet_samples,
         coalesce(dry, 0) AS n_dry_samples, greatest(coalesce(dry, 0) - coalesce(wet, 0), 0) AS wet_samples_needed
  FROM days LEFT JOIN taken USING (station_id, month))
SELECT *, CASE WHEN wet_samples_needed = 0 THEN 0.0::DOUBLE
               ELSE wet_samples_needed / nullif(wet_day_share, 0) END AS visits_needed FROM plan""",
)
