"""Rain jobs over a folder of raw tables, each with its reference SQL.

Each job takes ``(spark, folder)`` and returns a lazy DataFrame built from the
raw tables in ``folder``. The ``*_SQL`` constants state the same results in
DuckDB SQL over the raw tables; the test suite compares the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.operators import fact, rain, sample_rain
from gaugeflow.plans.common_sql import DAILY_RAIN_CTE, GOLD_CTES, PARSED_READINGS_CTE, RAIN_CTES, RECENCY_CTES, SILVER_CTES, number_sql, with_ctes
from gaugeflow.plans.inputs import Inputs


def daily_rain_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rain per station from every raw gauge row."""
    return Inputs(spark, folder).daily()


DAILY_RAIN_SQL = with_ctes(RAIN_CTES, "SELECT * FROM daily_rain")


#: The gauge on the monitored river.
RIVER_STATION = "Rio Taquaré - Ponte Velha"


def named_station_rain_job(
    spark: SparkSession, folder: str, station_names: Sequence[str] = (RIVER_STATION,)
) -> DataFrame:
    """Daily rain of the stations exported under exactly one of the given names."""
    return rain.daily_rain(Inputs(spark, folder).readings(), station_names=station_names)


NAMED_STATION_RAIN_SQL = with_ctes(
    [PARSED_READINGS_CTE, DAILY_RAIN_CTE.replace("WHERE", f"WHERE station_name = '{RIVER_STATION}' AND")],
    "SELECT * FROM daily_rain",
)


def rain_recency_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rain flag and days since the last recorded rain per station day."""
    return Inputs(spark, folder).recency()


RAIN_RECENCY_SQL = with_ctes(RECENCY_CTES, "SELECT * FROM rain_recency")


def sample_fact_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current samples with the rain context of their station and day."""
    return Inputs(spark, folder).gold()


SAMPLE_REPORT_SQL = with_ctes(
    GOLD_CTES,
    """SELECT sample_id, station_id, sample_date, field_condition, ph_kit, ph_probe,
       dissolved_oxygen, turbidity, clarity, conductivity, salinity, rain_mm, rained, coverage
FROM gold_fact ORDER BY sample_date NULLS FIRST, station_id, sample_id""",
)


def sample_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main water and rain columns of every gold sample in date order."""
    return fact.sample_report(Inputs(spark, folder).gold())


_CONTEXT_SQL = """CASE WHEN coalesce(rained, false) OR coalesce(field_condition = 'wet', false) THEN 'same_day'
            WHEN days_since_rain IS NULL THEN 'unknown'
            WHEN days_since_rain <= 5 THEN 'recent' ELSE 'dry' END"""

RAIN_CONTEXT_SQL = with_ctes(
    GOLD_CTES,
    f"SELECT sample_id, station_id, sample_date, {_CONTEXT_SQL} AS context FROM gold_fact",
)


def rain_context_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rain context label of every gold sample."""
    return fact.rain_context(Inputs(spark, folder).gold())


SAMPLING_RAIN_COINCIDENCE_SQL = with_ctes(
    GOLD_CTES,
    f"""SELECT station_id, date_trunc('month', sample_date)::DATE AS month_start,
       count(*)::BIGINT AS n_samples,
       count(*) FILTER (WHERE ctx = 'same_day')::BIGINT AS n_same_day,
       count(*) FILTER (WHERE ctx = 'recent')::BIGINT AS n_recent,
       count(*) FILTER (WHERE ctx = 'dry')::BIGINT AS n_dry,
       count(*) FILTER (WHERE ctx = 'unknown')::BIGINT AS n_unknown
FROM (SELECT *, {_CONTEXT_SQL} AS ctx FROM gold_fact WHERE sample_date IS NOT NULL)
GROUP BY 1, 2""",
)


def sampling_rain_coincidence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling days per station and month by rain context."""
    return fact.sampling_rain_coincidence(Inputs(spark, folder).gold())


def daily_rain_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rain counting each exported reading once."""
    return rain.daily_rain_dedup(Inputs(spark, folder).readings())


DAILY_RAIN_DEDUP_SQL = """WITH latest AS (
  SELECT * FROM gauge_readings
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY source_file DESC) = 1),
parsed AS (
  SELECT station_id,
         coalesce(
           CASE WHEN regexp_matches(observed_at, '^\\d{4}-\\d{2}-\\d{2}')
                THEN try_strptime(substr(observed_at, 1, 10), '%Y-%m-%d')::DATE END,
           CASE WHEN regexp_matches(observed_at, '^\\d{2}/\\d{2}/\\d{4}')
                THEN try_strptime(substr(observed_at, 1, 10), '%d/%m/%Y')::DATE END) AS obs_date,
         """ + number_sql("amount", "DECIMAL(20,6)") + """ AS amount_mm
  FROM latest)
SELECT station_id, obs_date, round(sum(amount_mm), 1)::DOUBLE AS rain_mm,
       count(*)::BIGINT AS n_readings,
       CASE WHEN count(*) < 5 THEN 'low' ELSE 'adequate' END AS coverage
FROM parsed WHERE obs_date IS NOT NULL GROUP BY 1, 2"""


def hourly_rain_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly rain per station from raw rows with a readable time."""
    return rain.hourly_rain(Inputs(spark, folder).readings())


LOCAL_TIME_SQL = """coalesce(
  CASE WHEN regexp_matches(observed_at, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$')
       THEN try_strptime(observed_at, '%Y-%m-%d %H:%M:%S') END,
  CASE WHEN regexp_matches(observed_at, '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,3})?Z$')
       THEN try_strptime(substr(observed_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END,
  CASE WHEN regexp_matches(observed_at, '^\\d{2}/\\d{2}/\\d{4} \\d{2}:\\d{2}$')
       THEN try_strptime(observed_at, '%d/%m/%Y %H:%M') END)"""

HOURLY_RAIN_SQL = f"""SELECT station_id, date_trunc('hour', ts) AS hour_start,
       round(sum({number_sql("amount", "DECIMAL(20,6)")}), 1)::DOUBLE AS rain_mm,
       count(*)::BIGINT AS n_readings
FROM (SELECT *, {LOCAL_TIME_SQL} AS ts FROM gauge_readings)
WHERE ts IS NOT NULL GROUP BY 1, 2"""


def monthly_rain_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly rain per station: total, rainy days, wettest day, days with data."""
    return rain.monthly_rain_totals(Inputs(spark, folder).recency())


MONTHLY_RAIN_TOTALS_SQL = with_ctes(
    RECENCY_CTES,
    """SELECT station_id, date_trunc('month', obs_date)::DATE AS month_start,
       sum(rain_mm::DECIMAL(38,6))::DOUBLE AS total_mm,
       count(*) FILTER (WHERE rained)::INT AS rainy_days,
       max(rain_mm) AS max_day_mm, count(*)::INT AS days_with_data
FROM rain_recency GROUP BY 1, 2""",
)


def rain_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive rainy days per station."""
    return rain.rain_events(Inputs(spark, folder).recency())


RAIN_EVENTS_SQL = with_ctes(
    RECENCY_CTES,
    """SELECT station_id, min(obs_date) AS event_start, max(obs_date) AS event_end,
       count(*)::INT AS n_days, sum(rain_mm::DECIMAL(38,6))::DOUBLE AS total_mm,
       max(rain_mm) AS peak_mm
FROM (SELECT *, obs_date - (row_number() OVER (PARTITION BY station_id ORDER BY obs_date))::INT AS grp
      FROM rain_recency WHERE rained)
GROUP BY station_id, grp""",
)


def dry_spells_job(spark: SparkSession, folder: str) -> DataFrame:
    """Longest run of consecutive dry recorded days per station."""
    return rain.dry_spells(Inputs(spark, folder).recency())


DRY_SPELLS_SQL = with_ctes(
    RECENCY_CTES,
    """SELECT station_id, spell_start, spell_end, spell_days FROM (
  SELECT station_id, min(obs_date) AS spell_start, max(obs_date) AS spell_end,
         count(*)::INT AS spell_days
  FROM (SELECT *, obs_date - (row_number() OVER (PARTITION BY station_id ORDER BY obs_date))::INT AS grp
        FROM rain_recency WHERE NOT rained)
  GROUP BY station_id, grp)
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY spell_days DESC, spell_start) = 1""",
)


def heavy_rain_days_job(spark: SparkSession, folder: str) -> DataFrame:
    """Station days with at least 50 mm of rain."""
    return rain.heavy_rain_days(Inputs(spark, folder).daily())


HEAVY_RAIN_DAYS_SQL = with_ctes(
    RAIN_CTES,
    "SELECT station_id, obs_date, rain_mm, n_readings, coverage FROM daily_rain WHERE rain_mm >= 50.0",
)


def top_rain_days_job(spark: SparkSession, folder: str) -> DataFrame:
    """The three wettest days of each station."""
    return rain.top_rain_days(Inputs(spark, folder).daily())


TOP_RAIN_DAYS_SQL = with_ctes(
    RAIN_CTES,
    """SELECT station_id, rnk::INT AS rank, obs_date, rain_mm FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY rain_mm DESC, obs_date) AS rnk
  FROM daily_rain WHERE rain_mm IS NOT NULL) WHERE rnk <= 3""",
)


def monthly_rain_pivot_job(spark: SparkSession, folder: str) -> DataFrame:
    """Station-by-year table of monthly rain totals."""
    return rain.monthly_rain_pivot(Inputs(spark, folder).daily())


MONTHLY_RAIN_PIVOT_SQL = with_ctes(
    RAIN_CTES,
    "SELECT station_id, year(obs_date)::INT AS year, "
    + ", ".join(
        f"sum(rain_mm::DECIMAL(38,6)) FILTER (WHERE month(obs_date) = {m})::DOUBLE AS m{m:02d}"
        for m in range(1, 13)
    )
    + " FROM daily_rain GROUP BY 1, 2",
)


def rain_totals_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly rain totals at station, city, state and network level."""
    i = Inputs(spark, folder)
    return rain.rain_totals_rollup(i.daily(), i.stations())


RAIN_TOTALS_ROLLUP_SQL = with_ctes(
    RAIN_CTES,
    """SELECT year, CASE g WHEN 0 THEN 'station' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'all' END AS level,
       state, city, station_id, total_mm, n_station_days FROM (
  SELECT year, state, city, station_id,
         sum(mm)::DOUBLE AS total_mm, count(*)::BIGINT AS n_station_days,
         grouping(year, state, city, station_id) AS g
  FROM (SELECT year(d.obs_date)::INT AS year, s.state, s.city, d.station_id,
               d.rain_mm::DECIMAL(38,6) AS mm
        FROM daily_rain d LEFT JOIN gauge_stations s ON d.station_id = s.station_id)
  GROUP BY GROUPING SETS ((year, state, city, station_id), (year, state, city), (year, state), (year)))""",
)


def region_rain_footprint_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per state and day, reporting stations and those that recorded rain."""
    i = Inputs(spark, folder)
    return rain.region_rain_footprint(i.recency(), i.stations())


REGION_RAIN_FOOTPRINT_SQL = with_ctes(
    RECENCY_CTES,
    """SELECT s.state, r.obs_date, count(*)::BIGINT AS n_reporting,
       count(*) FILTER (WHERE r.rained)::BIGINT AS n_rained,
       (count(*) FILTER (WHERE r.rained))::DOUBLE / count(*) AS share_rained
FROM rain_recency r JOIN gauge_stations s ON r.station_id = s.station_id
GROUP BY 1, 2""",
)


def antecedent_rain_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rain in the 3 and 7 days before each current sample."""
    i = Inputs(spark, folder)
    return fact.antecedent_rain(i.current_samples(), i.daily())


ANTECEDENT_RAIN_SQL = with_ctes(
    [*RAIN_CTES, *SILVER_CTES],
    """SELECT s.sample_id, s.station_id, s.sample_date,
       sum(d.rain_mm::DECIMAL(38,6)) FILTER (WHERE d.obs_date >= s.sample_date - 3)::DOUBLE AS rain_prev_3d,
       sum(d.rain_mm::DECIMAL(38,6))::DOUBLE AS rain_prev_7d,
       count(d.obs_date)::INT AS days_with_data_7d
FROM silver_samples s LEFT JOIN daily_rain d
  ON d.station_id = s.station_id AND d.obs_date BETWEEN s.sample_date - 7 AND s.sample_date - 1
WHERE s.sample_date IS NOT NULL
GROUP BY 1, 2, 3""",
)


def sample_asof_rain_job(spark: SparkSession, folder: str) -> DataFrame:
    """Latest daily rain row on or before each sample day, within 7 days."""
    i = Inputs(spark, folder)
    return fact.sample_asof_rain(i.current_samples(), i.recency())


SAMPLE_ASOF_RAIN_SQL = with_ctes(
    [*RECENCY_CTES, *SILVER_CTES],
    """SELECT sample_id, station_id, sample_date, asof_date,
       datediff('day', asof_date, sample_date)::INT AS lag_days, rain_mm, rained, days_since_rain
FROM (
  SELECT s.sample_id, s.station_id, s.sample_date, r.obs_date AS asof_date,
         r.rain_mm, r.rained, r.days_since_rain
  FROM silver_samples s LEFT JOIN rain_recency r
    ON r.station_id = s.station_id AND r.obs_date BETWEEN s.sample_date - 7 AND s.sample_date
  WHERE s.sample_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY s.sample_id ORDER BY r.obs_date DESC NULLS LAST) = 1)""",
)


def sample_rain_windows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rain in the 1, 3, 7 and 30 days before each current sample."""
    i = Inputs(spark, folder)
    return fact.sample_rain_windows(i.current_samples(), i.daily())


SAMPLE_RAIN_WINDOWS_SQL = with_ctes(
    [*RAIN_CTES, *SILVER_CTES],
    """SELECT s.sample_id, s.station_id, s.sample_date,
       sum(d.rain_mm::DECIMAL(38,6)) FILTER (WHERE d.obs_date >= s.sample_date - 1)::DOUBLE AS rain_prev_1d,
       sum(d.rain_mm::DECIMAL(38,6)) FILTER (WHERE d.obs_date >= s.sample_date - 3)::DOUBLE AS rain_prev_3d,
       sum(d.rain_mm::DECIMAL(38,6)) FILTER (WHERE d.obs_date >= s.sample_date - 7)::DOUBLE AS rain_prev_7d,
       sum(d.rain_mm::DECIMAL(38,6))::DOUBLE AS rain_prev_30d,
       max(d.rain_mm) FILTER (WHERE d.obs_date >= s.sample_date - 7) AS wettest_day_7d_mm
FROM silver_samples s LEFT JOIN daily_rain d
  ON d.station_id = s.station_id AND d.obs_date BETWEEN s.sample_date - 30 AND s.sample_date - 1
WHERE s.sample_date IS NOT NULL
GROUP BY 1, 2, 3""",
)


def sample_rain_intensity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Wettest hour in the 24 hours before each sample with a known time."""
    i = Inputs(spark, folder)
    return sample_rain.sample_rain_intensity(i.current_samples(), i.sampling_times(), i.readings())


SAMPLE_RAIN_INTENSITY_SQL = with_ctes(
    SILVER_CTES,
    f""", moments AS (
  SELECT s.sample_id, s.station_id,
         s.sample_date + to_minutes(substr(trim(sampled_time), 1, 2)::INT * 60 + substr(trim(sampled_time), 4, 2)::INT)
           AS sampled_at
  FROM silver_samples s JOIN sampling_times t USING (sample_id)
  WHERE sample_date IS NOT NULL AND regexp_matches(trim(sampled_time), '^([01][0-9]|2[0-3])[:h][0-5][0-9]$')),
latest AS (
  SELECT * FROM gauge_readings
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY source_file DESC) = 1),
near AS (
  SELECT m.sample_id, ts, mm FROM moments m
  JOIN (SELECT station_id, {LOCAL_TIME_SQL} AS ts, {number_sql("amount")} AS mm FROM latest) r
    ON r.station_id = m.station_id AND ts > sampled_at - INTERVAL 24 HOUR AND ts <= sampled_at),
hours AS (
  SELECT a.sample_id, a.ts, sum(b.mm) AS total
  FROM (SELECT DISTINCT sample_id, ts FROM near WHERE mm IS NOT NULL) a
  JOIN near b ON b.sample_id = a.sample_id AND b.ts > a.ts - INTERVAL 1 HOUR AND b.ts <= a.ts GROUP BY 1, 2),
wettest AS (
  SELECT * FROM hours QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY total DESC, ts) = 1)
SELECT m.sample_id, m.station_id, m.sampled_at,
       (SELECT count(*) FROM near n WHERE n.sample_id = m.sample_id)::BIGINT AS n_readings,
       w.total::DOUBLE AS max_hour_mm, w.ts AS hour_end
FROM moments m LEFT JOIN wettest w USING (sample_id)""",
)


def restated_sample_rain_job(spark: SparkSession, folder: str) -> DataFrame:
    """Samples whose rain has gained readings since they were loaded."""
    i = Inputs(spark, folder)
    return sample_rain.restated_sample_rain(i.current_samples(), i.readings())


RESTATED_SAMPLE_RAIN_SQL = with_ctes(
    [*RAIN_CTES, *SILVER_CTES],
    """, known AS (
  SELECT s.sample_id, s.station_id, s.sample_date, r.amount_mm,
         coalesce(CASE WHEN regexp_matches(received_at, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$')
                       THEN try_strptime(received_at, '%Y-%m-%d %H:%M:%S') END <= loaded_at, false) AS before
  FROM silver_samples s JOIN parsed_readings r ON r.station_id = s.station_id AND r.obs_date = s.sample_date),
sums AS (
  SELECT sample_id, station_id, sample_date, count(*) FILTER (WHERE before)::BIGINT AS n_then, count(*)::BIGINT AS n_now,
         round(sum(amount_mm) FILTER (WHERE before), 1)::DOUBLE AS rain_then_mm,
         round(sum(amount_mm), 1)::DOUBLE AS rain_now_mm
  FROM known GROUP BY 1, 2, 3)
SELECT *, CASE WHEN n_then > 0 THEN coalesce(rain_then_mm > 0, false) END AS rained_then,
       coalesce(rain_now_mm > 0, false) AS rained_now
FROM sums WHERE n_now > n_then""",
)


def gold_rain_lineage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export files that the rain of each gold sample comes from."""
    i = Inputs(spark, folder)
    return sample_rain.rain_lineage(i.current_samples(), i.readings())


GOLD_RAIN_LINEAGE_SQL = with_ctes(
    [PARSED_READINGS_CTE, *SILVER_CTES],
    """SELECT s.sample_id, r.source_file, count(*)::BIGINT AS n_rows, sum(r.amount_mm)::DOUBLE AS amount_mm
FROM silver_samples s JOIN parsed_readings r ON r.station_id = s.station_id AND r.obs_date = s.sample_date
GROUP BY 1, 2""",
)
