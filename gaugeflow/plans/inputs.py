"""Lazy access to the raw tables of one folder and the layers derived from them.

Jobs that only report (no table writes) derive silver and gold rows from the
raw tables within the same plan, so Catalyst prunes columns and pushes
filters all the way down to the raw scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.operators import fact, rain, samples
from gaugeflow.sources.readers import RawTables


class Inputs:
    """Raw tables in ``folder`` plus the silver and gold rows they imply."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.tables = RawTables.in_folder(folder)

    def readings(self) -> DataFrame:
        return self.tables.gauge_readings(self.spark)

    def samples(self) -> DataFrame:
        return self.tables.water_samples(self.spark)

    def stations(self) -> DataFrame:
        return self.tables.gauge_stations(self.spark)

    def limits(self) -> DataFrame:
        return self.tables.parameter_limits(self.spark)

    def sampling_times(self) -> DataFrame:
        return self.tables.sample_times(self.spark)

    def daily(self) -> DataFrame:
        return rain.daily_rain(self.readings())

    def recency(self) -> DataFrame:
        return rain.rain_recency(self.daily())

    def current_samples(self) -> DataFrame:
        return samples.refine_samples(self.samples())

    def gold(self) -> DataFrame:
        return fact.sample_fact(self.current_samples(), self.recency())

    def long_gold(self) -> DataFrame:
        """Gold rows in long form, with the rain and note columns kept."""
        return samples.measurements_long(
            self.gold(),
            keep=(
                "sample_id", "station_id", "sample_date", "field_condition",
                "rain_mm", "rained", "days_since_rain",
            ),
        )

    def long_samples(self) -> DataFrame:
        return samples.measurements_long(self.current_samples())
