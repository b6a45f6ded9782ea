"""Reference SQL (DuckDB dialect) for the shared layers, used to test the jobs.

Each constant is a list of common table expressions over the raw tables
``gauge_readings``, ``water_samples``, ``gauge_stations`` and
``parameter_limits``. Query-level reference SQL prepends what it needs with
``with_ctes``. Parsing rules mirror ``gaugeflow.functions.parse``.
"""

from __future__ import annotations

from gaugeflow.columns import MEASURES


def number_sql(col: str, dtype: str = "DECIMAL(28,8)") -> str:
    """Exact number from text in plain decimal notation; NULL otherwise."""
    t = f"replace(trim({col}), ',', '.')"
    return f"(CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN TRY_CAST({t} AS {dtype}) END)"


def day_sql(col: str) -> str:
    """Day written at the start of the text (ISO or day/month/year)."""
    return (
        f"coalesce("
        f"CASE WHEN regexp_matches({col}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}') "
        f"THEN try_strptime(substr({col}, 1, 10), '%Y-%m-%d')::DATE END, "
        f"CASE WHEN regexp_matches({col}, '^\\d{{2}}/\\d{{2}}/\\d{{4}}') "
        f"THEN try_strptime(substr({col}, 1, 10), '%d/%m/%Y')::DATE END)"
    )


def sample_day_sql(col: str) -> str:
    """Whole trimmed text as one ISO or day/month/year date."""
    t = f"trim({col})"
    return (
        f"coalesce("
        f"CASE WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') "
        f"THEN try_strptime({t}, '%Y-%m-%d')::DATE END, "
        f"CASE WHEN regexp_matches({t}, '^\\d{{2}}/\\d{{2}}/\\d{{4}}$') "
        f"THEN try_strptime({t}, '%d/%m/%Y')::DATE END)"
    )


def bad_number_sql(col: str) -> str:
    return f"({col} IS NOT NULL AND trim({col}) <> '' AND {number_sql(col)} IS NULL)"


PARSED_READINGS_CTE = f"""parsed_readings AS (
  SELECT *, {day_sql('observed_at')} AS obs_date,
         {number_sql('amount', 'DECIMAL(20,6)')} AS amount_mm
  FROM gauge_readings)"""

DAILY_RAIN_CTE = """daily_rain AS (
  SELECT station_id, obs_date,
         round(sum(amount_mm), 1)::DOUBLE AS rain_mm,
         count(*)::BIGINT AS n_readings,
         CASE WHEN count(*) < 5 THEN 'low' ELSE 'adequate' END AS coverage
  FROM parsed_readings WHERE obs_date IS NOT NULL
  GROUP BY station_id, obs_date)"""

RAIN_RECENCY_CTE = """rain_flagged AS (
  SELECT *, coalesce(rain_mm > 0, false) AS rained FROM daily_rain),
rain_recency AS (
  SELECT station_id, obs_date, rain_mm, n_readings, coverage, rained, last_rain_date,
         datediff('day', last_rain_date, obs_date)::INT AS days_since_rain
  FROM (SELECT *, max(CASE WHEN rained THEN obs_date END) OVER (
          PARTITION BY station_id ORDER BY obs_date
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_rain_date
        FROM rain_flagged))"""

_MEASURE_SELECT = ",\n         ".join(
    f"{number_sql(m)}::DOUBLE AS {m}" for m in MEASURES
)

SILVER_SAMPLES_CTE = f"""latest_loads AS (
  SELECT * FROM water_samples
  QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY load_id DESC) = 1),
silver_samples AS (
  SELECT sample_id, load_id, loaded_at, station_id, site_name,
         {sample_day_sql('sample_date')} AS sample_date,
         CASE WHEN lower(trim(field_condition)) IN ('dry', 'wet')
              THEN lower(trim(field_condition)) END AS field_condition,
         color, clarity,
         {_MEASURE_SELECT},
         collector_notes
  FROM latest_loads)"""

GOLD_FACT_CTE = """gold_fact AS (
  SELECT s.*, r.rain_mm, r.rained, r.days_since_rain, r.n_readings, r.coverage
  FROM silver_samples s LEFT JOIN rain_recency r
    ON s.station_id = r.station_id AND s.sample_date = r.obs_date)"""


def long_form_cte(name: str, src: str, extra: str = "") -> str:
    """Long form with the id columns plus ``extra`` columns of ``src``."""
    cols = "sample_id, station_id, sample_date" + (f", {extra}" if extra else "")
    parts = "\n  UNION ALL ".join(
        f"SELECT {cols}, '{m}' AS parameter, {m} AS value FROM {src} WHERE {m} IS NOT NULL"
        for m in MEASURES
    )
    return f"{name} AS (\n  {parts})"


RAIN_CTES = [PARSED_READINGS_CTE, DAILY_RAIN_CTE]
RECENCY_CTES = [*RAIN_CTES, RAIN_RECENCY_CTE]
SILVER_CTES = [SILVER_SAMPLES_CTE]
GOLD_CTES = [*RECENCY_CTES, SILVER_SAMPLES_CTE, GOLD_FACT_CTE]


def with_ctes(ctes: list[str], body: str) -> str:
    """``WITH`` clause of ``ctes`` followed by ``body``."""
    return "WITH " + ",\n".join(ctes) + "\n" + body
