"""gaugeflow: rain-gauge and water-sample analytics on Apache Spark.

Raw gauge export rows and field-sample sheets are refined through bronze,
silver and gold tables. Every sample gets the rain context of its station and
day (total, flag, days since the last rain, gauge reliability), and a set of
quality checks and analyses runs on top of those tables.

All work is expressed with the DataFrame API so that Catalyst plans it:
functions are ``DataFrame -> DataFrame`` and chain with ``df.transform``.
"""

from gaugeflow.columns import MEASURES, RAW_SAMPLE_FIELDS

__all__ = ["MEASURES", "RAW_SAMPLE_FIELDS"]
