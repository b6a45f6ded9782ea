"""Column names shared by every layer."""

# The thirteen measured water parameters of a field sample, in sheet order.
MEASURES = (
    "water_temp_c",
    "air_temp_c",
    "dissolved_oxygen",
    "ph_kit",
    "ph_probe",
    "ammonia",
    "nitrate",
    "nitrite",
    "orthophosphate",
    "turbidity",
    "conductivity",
    "salinity",
    "tds",
)

# Raw text fields of a sample sheet row, from site_name to collector_notes.
RAW_SAMPLE_FIELDS = (
    "site_name",
    "sample_date",
    "field_condition",
    "color",
    "clarity",
    *MEASURES,
    "collector_notes",
)

# Categorical sample columns kept as text.
CATEGORICAL = ("field_condition", "color", "clarity")

# Columns of the daily rain table and of the recency table built on it.
DAILY_COLUMNS = ("station_id", "obs_date", "rain_mm", "n_readings", "coverage")
RECENCY_COLUMNS = (*DAILY_COLUMNS, "rained", "last_rain_date", "days_since_rain")

# Rain columns a sample receives from its station day.
FACT_RAIN_COLUMNS = ("rain_mm", "rained", "days_since_rain", "n_readings", "coverage")

# Silver sample columns in table order.
SILVER_SAMPLE_COLUMNS = (
    "sample_id",
    "load_id",
    "loaded_at",
    "station_id",
    "site_name",
    "sample_date",
    "field_condition",
    "color",
    "clarity",
    *MEASURES,
    "collector_notes",
    "source",
    "ingested_at",
)

GOLD_COLUMNS = (*SILVER_SAMPLE_COLUMNS, *FACT_RAIN_COLUMNS)
