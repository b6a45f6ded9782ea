"""Declared schemas of the raw inputs.

Schemas are never inferred: inference costs an extra scan and its result
depends on the data (whole numbers infer as int, an empty column as string).
Raw gauge and sample fields stay text until the silver layer parses them.
"""

from pyspark.sql import types as T

from gaugeflow.columns import RAW_SAMPLE_FIELDS

_S = T.StringType()
_L = T.LongType()

RAW_READINGS = T.StructType(
    [
        T.StructField("reading_id", _L),
        T.StructField("station_id", _L),
        T.StructField("station_name", _S),
        T.StructField("city", _S),
        T.StructField("state", _S),
        T.StructField("latitude", _S),
        T.StructField("longitude", _S),
        T.StructField("observed_at", _S),
        T.StructField("amount", _S),
        T.StructField("received_at", _S),
        T.StructField("source_file", _S),
    ]
)

RAW_SAMPLES = T.StructType(
    [
        T.StructField("sample_id", _L),
        T.StructField("load_id", _L),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("station_id", _L),
        *[T.StructField(name, _S) for name in RAW_SAMPLE_FIELDS],
    ]
)

STATIONS = T.StructType(
    [
        T.StructField("station_id", _L),
        T.StructField("station_code", _S),
        T.StructField("station_name", _S),
        T.StructField("network", _S),
        T.StructField("city", _S),
        T.StructField("state", _S),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation_m", T.DoubleType()),
        T.StructField("installed_on", T.DateType()),
        T.StructField("retired_on", T.DateType()),
    ]
)

SAMPLING_TIMES = T.StructType([T.StructField("sample_id", _L), T.StructField("sampled_time", _S)])

LIMITS = T.StructType(
    [
        T.StructField("parameter", _S),
        T.StructField("unit", _S),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
        T.StructField("basis", _S),
    ]
)

# Export files carry every column as text; ids are cast after the read.
EXPORT_TEXT = T.StructType([T.StructField(f.name, _S) for f in RAW_READINGS.fields])
