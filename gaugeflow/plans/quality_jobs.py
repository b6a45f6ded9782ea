"""Quality and network jobs over a folder of raw tables, each with its reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.columns import MEASURES, RAW_SAMPLE_FIELDS
from gaugeflow.operators import quality, spatial
from gaugeflow.plans.common_sql import (
    GOLD_CTES,
    PARSED_READINGS_CTE,
    RAIN_CTES,
    RECENCY_CTES,
    SILVER_CTES,
    bad_number_sql,
    day_sql,
    long_form_cte,
    number_sql,
    sample_day_sql,
    with_ctes,
)
from gaugeflow.plans.inputs import Inputs
from gaugeflow.plans.rain_jobs import LOCAL_TIME_SQL
from gaugeflow.sources.lake import Lake

_COMPLETENESS = ("sample_date", "field_condition", "color", "clarity", *MEASURES)


def dq_completeness_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs and first measured date per station and sample column."""
    return quality.completeness(Inputs(spark, folder).current_samples())


DQ_COMPLETENESS_SQL = with_ctes(
    SILVER_CTES,
    "\nUNION ALL\n".join(
        f"""SELECT station_id, '{c}' AS column_name, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_null,
       min(sample_date) FILTER (WHERE {c} IS NOT NULL) AS first_measured_date
FROM silver_samples GROUP BY station_id"""
        for c in _COMPLETENESS
    ),
)


def dq_missing_days_job(spark: SparkSession, folder: str) -> DataFrame:
    """Days without gauge rows between each station's first and last day."""
    return quality.missing_days(Inputs(spark, folder).daily())


DQ_MISSING_DAYS_SQL = with_ctes(
    RAIN_CTES,
    """SELECT station_id, CAST(d AS DATE) AS missing_date FROM (
  SELECT station_id, unnest(generate_series(prev + 1, obs_date - 1, INTERVAL 1 DAY)) AS d FROM (
    SELECT station_id, obs_date, lag(obs_date) OVER (PARTITION BY station_id ORDER BY obs_date) AS prev
    FROM daily_rain)
  WHERE obs_date - prev > 1)""",
)


def dq_uncovered_samples_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dated samples whose station day has no gauge row."""
    i = Inputs(spark, folder)
    return quality.uncovered_samples(i.current_samples(), i.daily())


DQ_UNCOVERED_SAMPLES_SQL = with_ctes(
    [*RAIN_CTES, *SILVER_CTES],
    """SELECT sample_id, station_id, sample_date FROM silver_samples s
WHERE sample_date IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM daily_rain d WHERE d.station_id = s.station_id AND d.obs_date = s.sample_date)""",
)


def dq_type_conformance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Values that do not fit their type in each raw text column."""
    i = Inputs(spark, folder)
    return quality.type_conformance(i.readings(), i.samples())


def _conf_sql(table: str, col: str, bad: str) -> str:
    present = f"({col} IS NOT NULL AND trim({col}) <> '')"
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
        f"count(*) FILTER (WHERE {present})::BIGINT AS n_values, "
        f"count(*) FILTER (WHERE {present} AND {bad})::BIGINT AS n_bad FROM {table}"
    )


_ARRIVAL_SQL = (
    "(CASE WHEN regexp_matches(received_at, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$') "
    "THEN try_strptime(received_at, '%Y-%m-%d %H:%M:%S') END)"
)

DQ_TYPE_CONFORMANCE_SQL = "\nUNION ALL\n".join(
    [
        _conf_sql("gauge_readings", "observed_at", f"{day_sql('observed_at')} IS NULL"),
        _conf_sql("gauge_readings", "amount", f"{number_sql('amount', 'DECIMAL(20,6)')} IS NULL"),
        _conf_sql("gauge_readings", "latitude", f"{number_sql('latitude')} IS NULL"),
        _conf_sql("gauge_readings", "longitude", f"{number_sql('longitude')} IS NULL"),
        _conf_sql("gauge_readings", "received_at", f"{_ARRIVAL_SQL} IS NULL"),
        _conf_sql("water_samples", "sample_date", f"{day_sql('sample_date')} IS NULL"),
        *[_conf_sql("water_samples", m, f"{number_sql(m)} IS NULL") for m in MEASURES],
    ]
)


def dq_duplicate_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Station days with more than one current sample."""
    return quality.duplicate_keys(Inputs(spark, folder).current_samples())


DQ_DUPLICATE_KEYS_SQL = with_ctes(
    SILVER_CTES,
    """SELECT station_id, sample_date, count(*)::BIGINT AS n_samples FROM silver_samples
WHERE sample_date IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2""",
)


def dq_snapshot_diff_job(spark: SparkSession, folder: str) -> DataFrame:
    """Samples added and cells changed by the latest load that changed anything."""
    return quality.snapshot_diff(Inputs(spark, folder).samples())


_DIFF_MARKS = " OR ".join(
    f"{c} IS DISTINCT FROM lag({c}) OVER s" for c in RAW_SAMPLE_FIELDS
)

_DIFF_CELLS = "\n  UNION ALL ".join(
    f"SELECT n.sample_id, '{c}' AS column_name, o.{c} AS old_value, n.{c} AS new_value "
    f"FROM new n JOIN old o USING (sample_id) WHERE o.{c} IS DISTINCT FROM n.{c}"
    for c in RAW_SAMPLE_FIELDS
)

DQ_SNAPSHOT_DIFF_SQL = f"""WITH v AS (SELECT DISTINCT ON (sample_id, load_id) * FROM water_samples ORDER BY sample_id, load_id),
marks AS (SELECT load_id, lag(load_id) OVER s IS NULL OR {_DIFF_MARKS} AS m
          FROM v WINDOW s AS (PARTITION BY sample_id ORDER BY load_id)),
cut AS (SELECT max(load_id) AS l FROM marks WHERE m),
new AS (SELECT * FROM water_samples
        QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY load_id DESC) = 1),
old AS (SELECT * FROM water_samples WHERE load_id < (SELECT l FROM cut)
        QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY load_id DESC) = 1)
SELECT sample_id, NULL::VARCHAR AS column_name, NULL::VARCHAR AS old_value,
       NULL::VARCHAR AS new_value, 'added' AS change
FROM new WHERE sample_id NOT IN (SELECT sample_id FROM old)
UNION ALL
SELECT *, 'changed' AS change FROM (
  {_DIFF_CELLS})"""


def dq_source_disagreement_job(spark: SparkSession, folder: str) -> DataFrame:
    """Samples whose weather note and gauge flag disagree."""
    return quality.source_disagreement(Inputs(spark, folder).gold())


DQ_SOURCE_DISAGREEMENT_SQL = with_ctes(
    GOLD_CTES,
    """SELECT sample_id, station_id, sample_date, field_condition, rain_mm, rained, n_readings, coverage
FROM gold_fact WHERE (field_condition = 'wet' AND NOT rained) OR (field_condition = 'dry' AND rained)""",
)


def dq_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Values outside the Tukey fences of their station and parameter."""
    return quality.flag_outliers(Inputs(spark, folder).long_samples())


DQ_OUTLIERS_SQL = with_ctes(
    [*SILVER_CTES, long_form_cte("long_samples", "silver_samples")],
    """SELECT sample_id, station_id, parameter, value, lower_fence, upper_fence FROM (
  SELECT l.*, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
  FROM long_samples l JOIN (
    SELECT station_id, parameter, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM long_samples GROUP BY 1, 2) f USING (station_id, parameter))
WHERE value::DECIMAL(38,12) < lower_fence::DECIMAL(38,12) OR value::DECIMAL(38,12) > upper_fence::DECIMAL(38,12)""",
)


def load_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each sample delivery."""
    return quality.load_quality(Inputs(spark, folder).samples())


LOAD_QUALITY_REPORT_SQL = f"""WITH firsts AS (SELECT sample_id, min(load_id) AS first_load FROM water_samples GROUP BY 1)
SELECT w.load_id, max(loaded_at) AS loaded_at, count(*)::BIGINT AS n_rows,
       count(DISTINCT w.sample_id)::BIGINT AS n_samples,
       (count(*) - count(DISTINCT w.sample_id))::BIGINT AS n_repeats,
       count(DISTINCT w.sample_id) FILTER (WHERE w.load_id > f.first_load)::BIGINT AS n_reloaded,
       sum({" + ".join(f"{bad_number_sql(m)}::INT" for m in MEASURES)})::BIGINT AS n_bad_numbers
FROM water_samples w JOIN firsts f USING (sample_id) GROUP BY 1"""


_FILE_MONTH_SQL = (
    "make_date(CAST(regexp_extract(source_file, '(\\d{4})_(\\d{2})', 1) AS INT), "
    "CAST(regexp_extract(source_file, '(\\d{4})_(\\d{2})', 2) AS INT), 1)"
)


def late_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Readings delivered in the file of a later month."""
    return quality.late_readings(Inputs(spark, folder).readings())


LATE_READINGS_SQL = with_ctes(
    [PARSED_READINGS_CTE],
    f"""SELECT reading_id, station_id, obs_date, file_month, months_late FROM (
  SELECT reading_id, station_id, obs_date, {_FILE_MONTH_SQL} AS file_month,
         ((year({_FILE_MONTH_SQL}) - year(obs_date)) * 12 + month({_FILE_MONTH_SQL}) - month(obs_date))::INT AS months_late
  FROM parsed_readings WHERE obs_date IS NOT NULL)
WHERE months_late >= 1""",
)


def file_inventory_job(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory of export files."""
    return quality.file_inventory(Inputs(spark, folder).readings())


FILE_INVENTORY_SQL = with_ctes(
    [PARSED_READINGS_CTE],
    f"""SELECT source_file, count(*)::BIGINT AS n_rows, count(DISTINCT station_id)::BIGINT AS n_stations,
       min(obs_date) AS first_day, max(obs_date) AS last_day,
       count(*) FILTER (WHERE date_trunc('month', obs_date) < {_FILE_MONTH_SQL})::BIGINT AS n_late,
       count(*) FILTER (WHERE {bad_number_sql('amount')})::BIGINT AS n_bad_amount
FROM parsed_readings GROUP BY 1""",
)


def reading_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Readings exported more than once and whether their copies agree."""
    return quality.reading_repeats(Inputs(spark, folder).readings())


READING_REPEATS_SQL = """SELECT reading_id, count(*)::BIGINT AS n_rows,
       count(DISTINCT source_file)::BIGINT AS n_files,
       count(DISTINCT (station_id, station_name, city, state, latitude, longitude,
                       observed_at, amount, received_at)) = 1 AS same_values
FROM gauge_readings GROUP BY 1 HAVING count(*) >= 2"""


def overlapping_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of export files carrying the same readings."""
    return quality.overlapping_files(Inputs(spark, folder).readings())


OVERLAPPING_FILES_SQL = """WITH d AS (SELECT DISTINCT reading_id, source_file FROM gauge_readings)
SELECT a.source_file AS file_a, b.source_file AS file_b, count(*)::BIGINT AS n_shared
FROM d a JOIN d b ON a.reading_id = b.reading_id AND a.source_file < b.source_file
GROUP BY 1, 2"""


def station_name_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exported spellings of each station's name against the register."""
    i = Inputs(spark, folder)
    return quality.station_name_variants(i.readings(), i.stations())


STATION_NAME_VARIANTS_SQL = """SELECT r.station_id, r.station_name, count(*)::BIGINT AS n_rows,
       CASE WHEN any_value(s.station_name) IS NOT NULL
            THEN strip_accents(lower(trim(r.station_name))) = strip_accents(lower(trim(any_value(s.station_name)))) END
            AS matches_register
FROM gauge_readings r LEFT JOIN gauge_stations s ON r.station_id = s.station_id
WHERE r.station_name IS NOT NULL GROUP BY 1, 2"""


def unknown_stations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Station ids used by readings or samples but missing from the register."""
    i = Inputs(spark, folder)
    return quality.unknown_stations(i.readings(), i.current_samples(), i.stations())


UNKNOWN_STATIONS_SQL = with_ctes(
    [PARSED_READINGS_CTE, *SILVER_CTES],
    """, r AS (SELECT station_id, count(*) AS n_readings, min(obs_date) AS first_day, max(obs_date) AS last_day
           FROM parsed_readings GROUP BY 1),
s AS (SELECT station_id, count(*) AS n_samples FROM silver_samples GROUP BY 1)
SELECT coalesce(r.station_id, s.station_id) AS station_id,
       coalesce(r.n_readings, 0)::BIGINT AS n_readings, coalesce(s.n_samples, 0)::BIGINT AS n_samples,
       r.first_day, r.last_day
FROM r FULL JOIN s ON r.station_id = s.station_id
WHERE coalesce(r.station_id, s.station_id) NOT IN (SELECT station_id FROM gauge_stations)""",
)


def station_outages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of at least seven days without gauge rows at a station."""
    return quality.station_outages(Inputs(spark, folder).daily())


STATION_OUTAGES_SQL = with_ctes(
    RAIN_CTES,
    """SELECT station_id, prev + 1 AS gap_start, obs_date - 1 AS gap_end, (obs_date - prev - 1)::INT AS gap_days
FROM (SELECT station_id, obs_date, lag(obs_date) OVER (PARTITION BY station_id ORDER BY obs_date) AS prev
      FROM daily_rain)
WHERE obs_date - prev - 1 >= 7""",
)


def coverage_by_station_month_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly reliability of each station's gauge."""
    return quality.coverage_by_station_month(Inputs(spark, folder).daily())


COVERAGE_BY_STATION_MONTH_SQL = with_ctes(
    RAIN_CTES,
    """, span AS (SELECT station_id, min(obs_date) AS f, max(obs_date) AS l FROM daily_rain GROUP BY 1),
months AS (SELECT station_id, f, l, CAST(unnest(generate_series(date_trunc('month', f), date_trunc('month', l), INTERVAL 1 MONTH)) AS DATE) AS month_start FROM span),
c AS (SELECT station_id, date_trunc('month', obs_date)::DATE AS month_start, count(*) AS n,
             count(*) FILTER (WHERE coverage = 'adequate') AS a, count(*) FILTER (WHERE coverage = 'low') AS lo
      FROM daily_rain GROUP BY 1, 2)
SELECT m.station_id, m.month_start, coalesce(c.n, 0)::INT AS days_with_data,
       coalesce(c.a, 0)::INT AS adequate_days, coalesce(c.lo, 0)::INT AS low_days,
       (datediff('day', greatest(m.month_start, m.f), least(last_day(m.month_start), m.l)) + 1 - coalesce(c.n, 0))::INT AS missing_days
FROM months m LEFT JOIN c USING (station_id, month_start)""",
)


def arrival_delay_by_station_job(spark: SparkSession, folder: str) -> DataFrame:
    """How long readings take to reach the network, per station."""
    return quality.arrival_delay(Inputs(spark, folder).readings())


ARRIVAL_DELAY_BY_STATION_SQL = f"""SELECT station_id, count(*)::BIGINT AS n_rows,
       quantile_cont(d, 0.5) AS median_delay_s, max(d)::BIGINT AS max_delay_s,
       count(*) FILTER (WHERE d > 86400)::BIGINT AS n_over_day
FROM (SELECT station_id, datediff('second', {LOCAL_TIME_SQL}, {_ARRIVAL_SQL}) AS d FROM gauge_readings)
WHERE d IS NOT NULL GROUP BY 1"""


def samples_outside_service_job(spark: SparkSession, folder: str) -> DataFrame:
    """Samples paired with a gauge not in service that day."""
    i = Inputs(spark, folder)
    return quality.samples_outside_service(i.current_samples(), i.stations())


SAMPLES_OUTSIDE_SERVICE_SQL = with_ctes(
    SILVER_CTES,
    """SELECT s.sample_id, s.station_id, s.sample_date, g.installed_on, g.retired_on
FROM silver_samples s JOIN gauge_stations g ON s.station_id = g.station_id
WHERE s.sample_date IS NOT NULL
  AND (g.installed_on > s.sample_date OR (g.retired_on IS NOT NULL AND g.retired_on < s.sample_date))""",
)


def quarantine_bad_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write gauge rows that break a rule, with the first rule broken, to the table of rejected rows."""
    i = Inputs(spark, folder)
    rejected = quality.quarantine_readings(i.readings(), i.stations())
    return Lake.fresh(spark).write(rejected, "silver", "rejected_readings")


QUARANTINE_BAD_READINGS_SQL = f"""SELECT reading_id, station_id, source_file, observed_at, amount, reason FROM (
  SELECT r.*, CASE
      WHEN {day_sql('r.observed_at')} IS NULL THEN 'no_day'
      WHEN {bad_number_sql('r.amount')} THEN 'bad_amount'
      WHEN {number_sql('r.amount', 'DECIMAL(20,6)')} < 0 THEN 'negative_amount'
      WHEN s.station_id IS NULL THEN 'unknown_station' END AS reason
  FROM gauge_readings r LEFT JOIN gauge_stations s ON r.station_id = s.station_id)
WHERE reason IS NOT NULL"""


def quarantine_bad_samples_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write sample fields that fail validation, with the reason, to the table of rejected fields."""
    i = Inputs(spark, folder)
    rejected = quality.quarantine_samples(i.samples(), i.stations())
    return Lake.fresh(spark).write(rejected, "silver", "rejected_sample_fields")


QUARANTINE_BAD_SAMPLES_SQL = "\nUNION ALL\n".join(
    [
        *[
            f"SELECT sample_id, load_id, '{m}' AS column_name, {m} AS raw_value, 'bad_number' AS reason "
            f"FROM water_samples WHERE {bad_number_sql(m)}"
            for m in MEASURES
        ],
        f"SELECT sample_id, load_id, 'sample_date', sample_date, 'bad_date' FROM water_samples "
        f"WHERE {sample_day_sql('sample_date')} IS NULL",
        "SELECT sample_id, load_id, 'field_condition', field_condition, 'bad_condition' FROM water_samples "
        "WHERE field_condition IS NOT NULL AND lower(trim(field_condition)) NOT IN ('dry', 'wet')",
        "SELECT sample_id, load_id, 'station_id', CAST(station_id AS VARCHAR), 'unknown_station' FROM water_samples "
        "WHERE station_id NOT IN (SELECT station_id FROM gauge_stations)",
    ]
)


def neighbor_gauge_fill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rain from the nearest reliable gauge for samples whose gauge has no row."""
    i = Inputs(spark, folder)
    return spatial.neighbor_gauge_fill(i.current_samples(), i.recency(), i.stations())


_HAVERSINE = (
    "2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2) + "
    "cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))"
)

NEIGHBOR_GAUGE_FILL_SQL = with_ctes(
    [*RECENCY_CTES, *SILVER_CTES],
    f""", wanting AS (
  SELECT s.sample_id, s.station_id, s.sample_date FROM silver_samples s
  WHERE s.sample_date IS NOT NULL AND s.station_id IN (SELECT station_id FROM gauge_stations)
    AND NOT EXISTS (SELECT 1 FROM daily_rain d WHERE d.station_id = s.station_id AND d.obs_date = s.sample_date)),
pairs AS (
  SELECT a.station_id AS sid, b.station_id AS donor, {_HAVERSINE} AS km
  FROM gauge_stations a JOIN gauge_stations b ON a.station_id <> b.station_id),
offers AS (
  SELECT w.sample_id, p.donor, p.km, r.rain_mm, r.rained FROM wanting w
  JOIN pairs p ON p.sid = w.station_id AND p.km <= 25.0
  JOIN rain_recency r ON r.station_id = p.donor AND r.obs_date = w.sample_date AND r.coverage = 'adequate'
  QUALIFY row_number() OVER (PARTITION BY w.sample_id ORDER BY p.km, p.donor) = 1)
SELECT w.sample_id, w.station_id, w.sample_date, o.donor AS donor_station_id, o.km AS distance_km,
       o.rain_mm, o.rained
FROM wanting w LEFT JOIN offers o USING (sample_id)""",
)


def network_agreement_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily agreement between nearby stations of different networks."""
    i = Inputs(spark, folder)
    return spatial.network_agreement(i.recency(), i.stations())


NETWORK_AGREEMENT_SQL = with_ctes(
    RECENCY_CTES,
    f""", pairs AS (
  SELECT a.station_id AS station_a, b.station_id AS station_b, {_HAVERSINE} AS distance_km
  FROM gauge_stations a JOIN gauge_stations b
    ON a.station_id < b.station_id AND a.network <> b.network)
SELECT p.station_a, p.station_b, any_value(p.distance_km) AS distance_km,
       count(*)::BIGINT AS n_common_days,
       count(*) FILTER (WHERE ra.rained = rb.rained)::BIGINT AS n_agree,
       avg(abs(ra.rain_mm - rb.rain_mm)::DECIMAL(38,6))::DOUBLE AS mean_abs_diff_mm
FROM pairs p
JOIN rain_recency ra ON ra.station_id = p.station_a
JOIN rain_recency rb ON rb.station_id = p.station_b AND rb.obs_date = ra.obs_date
WHERE p.distance_km <= 10.0
GROUP BY 1, 2""",
)


def station_reliability_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly reliability of each gauge: coverage, gaps and arrival delay."""
    i = Inputs(spark, folder)
    return quality.station_reliability(i.readings(), i.daily())


STATION_RELIABILITY_SQL = f"""WITH cov AS ({COVERAGE_BY_STATION_MONTH_SQL}),
dl AS (
  SELECT station_id, date_trunc('month', t)::DATE AS month_start, count(*)::BIGINT AS n_timed_rows,
         quantile_cont(d, 0.5) AS median_delay_s, count(*) FILTER (WHERE d > 86400)::BIGINT AS n_over_day
  FROM (SELECT station_id, {LOCAL_TIME_SQL} AS t, datediff('second', {LOCAL_TIME_SQL}, {_ARRIVAL_SQL}) AS d
        FROM gauge_readings)
  WHERE d IS NOT NULL GROUP BY 1, 2)
SELECT cov.station_id, cov.month_start, (days_with_data + missing_days)::INT AS days_in_span,
       days_with_data, adequate_days, missing_days, coalesce(n_timed_rows, 0)::BIGINT AS n_timed_rows,
       median_delay_s, coalesce(n_over_day, 0)::BIGINT AS n_over_day,
       adequate_days::DOUBLE / (days_with_data + missing_days) AS reliability
FROM cov LEFT JOIN dl USING (station_id, month_start)"""


def continuous_daily_rain_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rain of every station with gap days filled from nearby gauges."""
    i = Inputs(spark, folder)
    return spatial.continuous_daily_rain(i.daily(), i.stations())


CONTINUOUS_DAILY_RAIN_SQL = with_ctes(
    RAIN_CTES,
    f""", calendar AS (
  SELECT station_id, unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
  FROM daily_rain GROUP BY 1),
offers AS (
  SELECT a.station_id, d.obs_date, b.station_id AS donor, d.rain_mm
  FROM gauge_stations a JOIN gauge_stations b ON a.station_id <> b.station_id AND {_HAVERSINE} <= 25.0
  JOIN daily_rain d ON d.station_id = b.station_id AND d.coverage = 'adequate'
  QUALIFY row_number() OVER (PARTITION BY a.station_id, d.obs_date ORDER BY {_HAVERSINE}, b.station_id) = 1),
series AS (
  SELECT c.*, CASE WHEN d.station_id IS NOT NULL THEN 'own' WHEN o.donor IS NOT NULL THEN 'neighbor'
              ELSE 'none' END AS origin, o.donor,
         CASE WHEN d.station_id IS NOT NULL THEN d.rain_mm ELSE o.rain_mm END AS rain_mm
  FROM calendar c LEFT JOIN daily_rain d USING (station_id, obs_date) LEFT JOIN offers o USING (station_id, obs_date))
SELECT station_id, obs_date, origin, CASE WHEN origin = 'neighbor' THEN donor END AS donor_station_id, rain_mm,
       CASE WHEN origin <> 'none' THEN coalesce(rain_mm > 0, false) END AS rained,
       CASE WHEN origin <> 'none' THEN datediff('day', max(CASE WHEN rain_mm > 0 THEN obs_date END) OVER (
         PARTITION BY station_id ORDER BY obs_date), obs_date)::INT END AS days_since_rain
FROM series""",
)
