"""Bronze, silver and gold refresh: each step reads the table the step before wrote.

Steps, in dependency order:

1. ``bronze_readings``: raw gauge export rows, untouched, all text.
2. ``bronze_samples``: raw sample sheet rows of every load, untouched.
3. ``silver_samples``: latest load of each sample, typed, with provenance.
4. ``silver_daily_rain``: daily total, reading count and coverage per station.
5. ``rain_recency``: rain flag and days since the last rain per station day.
6. ``gold_sample_fact``: every current sample with its station-day rain context.

Each write is atomic at table level (see ``sources.lake``), so a failed run
leaves every table at its last complete version and a rerun can resume from
the failed step. Reading the previous layer from storage also cuts the plan
lineage between steps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from gaugeflow.operators import fact, rain, samples
from gaugeflow.sources.lake import Lake

STEPS = (
    "bronze_readings",
    "bronze_samples",
    "silver_samples",
    "silver_daily_rain",
    "rain_recency",
    "gold_sample_fact",
)

LAYER_OF = {
    "bronze_readings": "bronze",
    "bronze_samples": "bronze",
    "silver_samples": "silver",
    "silver_daily_rain": "silver",
    "rain_recency": "silver",
    "gold_sample_fact": "gold",
}

TABLE_COMMENTS = {
    "bronze_readings": "Raw rows of the monthly gauge export files, as delivered (text).",
    "bronze_samples": "Raw rows of the field-sample sheets, every load, as delivered (text).",
    "silver_samples": "Current water samples: latest load per sample, values typed.",
    "silver_daily_rain": "Daily rain per gauge station: total, reading count and coverage.",
    "rain_recency": "Daily rain with the rain flag and days since the last recorded rain.",
    "gold_sample_fact": "Water samples with the rain context of their station and day.",
}

COLUMN_COMMENTS = {
    "sample_id": "Identifier of one water sample; stable across loads",
    "load_id": "Delivery that carried the row; later loads supersede earlier ones",
    "loaded_at": "Time the delivery was loaded",
    "station_id": "Gauge station identifier",
    "site_name": "Sampling point label",
    "sample_date": "Sampling day",
    "field_condition": "Weather noted by the collectors: dry or wet",
    "color": "Colour of the water as seen",
    "clarity": "Clarity of the water as seen",
    "water_temp_c": "Water temperature, degrees Celsius",
    "air_temp_c": "Air temperature, degrees Celsius",
    "dissolved_oxygen": "Dissolved oxygen, mg/L",
    "ph_kit": "pH by reagent kit",
    "ph_probe": "pH by probe",
    "ammonia": "Ammonia, mg/L",
    "nitrate": "Nitrate, mg/L",
    "nitrite": "Nitrite, mg/L",
    "orthophosphate": "Orthophosphate, mg/L",
    "turbidity": "Turbidity, NTU",
    "conductivity": "Electrical conductivity, uS/cm",
    "salinity": "Salinity as measured by the probe, mg/L",
    "tds": "Total dissolved solids, mg/L",
    "collector_notes": "Free-text notes of the collectors",
    "source": "Provenance label of the rows",
    "ingested_at": "Time of the run that wrote the row",
    "obs_date": "Calendar day of the gauge readings, as written",
    "rain_mm": "Rain total of the station day in mm, rounded to 0.1 mm; NULL if no amount",
    "n_readings": "Gauge rows of the station day, missing amounts included",
    "coverage": "Gauge reliability of the day: low below 5 readings, else adequate",
    "rained": "True when the rounded daily total is above 0 mm; NULL when the day has no gauge row",
    "last_rain_date": "Latest rainy day of the station up to this day",
    "days_since_rain": "Days from the last recorded rain to this day; 0 on a rainy day",
}


class Refresh:
    """One run of the layer refresh over raw DataFrames into ``lake``.

    ``raw_readings`` and ``raw_samples`` are the bronze inputs (for example
    from ``sources.readers``). ``run_ts`` fixes ``ingested_at`` for the run.
    """

    def __init__(
        self,
        lake: Lake,
        raw_readings: DataFrame,
        raw_samples: DataFrame,
        source: str = samples.DEFAULT_SOURCE,
        run_ts: dt.datetime | None = None,
        column_comments: dict[str, str] | None = None,
        table_comments: dict[str, str] | None = None,
    ):
        self.lake = lake
        self.raw_readings = raw_readings
        self.raw_samples = raw_samples
        self.source = source
        self.run_ts = run_ts
        self.column_comments = COLUMN_COMMENTS if column_comments is None else column_comments
        self.table_comments = TABLE_COMMENTS if table_comments is None else table_comments

    def _write(self, step: str, df: DataFrame, replace_schema: bool) -> DataFrame:
        layer = LAYER_OF[step]
        comments = None
        if layer != "bronze":
            comments = {c: t for c, t in self.column_comments.items() if c in df.columns}
        return self.lake.write(
            df,
            layer,
            step,
            replace_schema=replace_schema,
            comment=self.table_comments.get(step),
            column_comments=comments,
        )

    def table(self, step: str) -> DataFrame:
        return self.lake.read(LAYER_OF[step], step)

    def bronze_readings(self) -> DataFrame:
        return self._write("bronze_readings", self.raw_readings, replace_schema=True)

    def bronze_samples(self) -> DataFrame:
        return self._write("bronze_samples", self.raw_samples, replace_schema=True)

    def silver_samples(self) -> DataFrame:
        refined = samples.refine_samples(self.table("bronze_samples"), self.source, self.run_ts)
        return self._write("silver_samples", refined, replace_schema=False)

    def silver_daily_rain(self) -> DataFrame:
        daily = rain.daily_rain(self.table("bronze_readings"))
        return self._write("silver_daily_rain", daily, replace_schema=True)

    def rain_recency(self) -> DataFrame:
        recency = rain.rain_recency(self.table("silver_daily_rain"))
        return self._write("rain_recency", recency, replace_schema=True)

    def gold_sample_fact(self) -> DataFrame:
        gold = fact.sample_fact(self.table("silver_samples"), self.table("rain_recency"))
        return self._write("gold_sample_fact", gold, replace_schema=False)

    def run(self, steps: tuple[str, ...] = STEPS, resume_from: str | None = None) -> DataFrame:
        """Run ``steps`` in order (from ``resume_from`` if given); return the gold table."""
        start = STEPS.index(resume_from) if resume_from else 0
        for step in STEPS[start:]:
            if step in steps:
                getattr(self, step)()
        return self.table("gold_sample_fact")
