"""Readers for the raw inputs: Parquet extracts and delimited export files.

Every reader declares its schema. Parquet columns are matched by name, so a
file with reordered columns reads correctly. Delimited export files are
matched by their own header line, file by file, inside one distributed scan.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeflow.sources import schemas


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan Parquet with a declared schema; unknown columns are not read."""
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class RawTables:
    """Locations of the raw inputs, one Parquet dataset each."""

    readings: str
    samples: str
    stations: str
    limits: str
    sampling_times: str

    @classmethod
    def in_folder(cls, folder: str) -> "RawTables":
        """Raw tables stored as ``<folder>/<name>.parquet``."""
        folder = folder.rstrip("/")
        return cls(
            readings=f"{folder}/gauge_readings.parquet",
            samples=f"{folder}/water_samples.parquet",
            stations=f"{folder}/gauge_stations.parquet",
            limits=f"{folder}/parameter_limits.parquet",
            sampling_times=f"{folder}/sampling_times.parquet",
        )

    def gauge_readings(self, spark: SparkSession) -> DataFrame:
        return read_parquet(spark, self.readings, schemas.RAW_READINGS)

    def water_samples(self, spark: SparkSession) -> DataFrame:
        return read_parquet(spark, self.samples, schemas.RAW_SAMPLES)

    def gauge_stations(self, spark: SparkSession) -> DataFrame:
        return read_parquet(spark, self.stations, schemas.STATIONS)

    def parameter_limits(self, spark: SparkSession) -> DataFrame:
        return read_parquet(spark, self.limits, schemas.LIMITS)

    def sample_times(self, spark: SparkSession) -> DataFrame:
        return read_parquet(spark, self.sampling_times, schemas.SAMPLING_TIMES)


def read_delimited_by_header(
    spark: SparkSession,
    paths: str | list[str],
    schema: T.StructType,
    sep: str = ";",
    encoding: str = "UTF-8",
    null_value: str = "",
    **csv_options: str,
) -> DataFrame:
    """Read delimited text files whose header lines may order columns differently.

    ``null_value`` is the text that stands for NULL; with a marker such as
    ``\\N``, empty fields stay empty strings instead of becoming NULL.
    ``csv_options`` go to Spark's CSV reader.

    Each file's header line is read first. Files with the same header are then
    scanned together with exactly its columns. Columns missing from a header
    read as NULL and unknown ones are ignored. Values are cast to the declared
    schema, NULL on failure. A file whose first line names fewer than two
    known columns raises ``ValueError``.
    """
    options = {
        "sep": sep, "encoding": encoding, "mode": "PERMISSIVE", "nullValue": null_value,
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
        **csv_options,
    }
    # Only names are read here: the content column is pruned.
    files = [r.path for r in spark.read.format("binaryFile").load(paths).select("path").collect()]

    def header_of(path: str) -> tuple[str, ...]:
        first = spark.read.options(**options).option("header", "false").csv(path).first()
        return tuple(first or ())

    with ThreadPool(16) as pool:
        headers = pool.map(header_of, files)
    known = {f.name for f in schema.fields}
    by_header: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for path, header in zip(files, headers, strict=True):
        if len(known.intersection(header)) < 2:
            raise ValueError(f"no header with known columns in {path}")
        by_header[header].append(path)

    def scan(header: tuple[str, ...], group: list[str]) -> DataFrame:
        text = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(header))])
        rows = spark.read.schema(text).options(**options).option("header", "true").csv(group)
        return rows.select(*[
            (F.col(f"_c{header.index(f.name)}") if f.name in header else F.lit(None).cast("string"))
            .try_cast(f.dataType)
            .alias(f.name)
            for f in schema.fields
        ])

    parts = [scan(header, group) for header, group in by_header.items()]
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], schema)


def read_export_files(
    spark: SparkSession, paths: str | list[str], sep: str = ";", null_value: str = ""
) -> DataFrame:
    """Gauge export files (all text, header per file) as raw reading rows."""
    return read_delimited_by_header(spark, paths, schemas.RAW_READINGS, sep=sep, null_value=null_value)


def read_sample_sheets(spark: SparkSession, paths: str | list[str], sep: str = ",") -> DataFrame:
    """Field-sample sheets with a header, measurements kept as text.

    Quotes in quoted text are doubled, as spreadsheets write them, and such
    text may hold line breaks. Empty text is NULL.
    """
    sheets = read_delimited_by_header(
        spark, paths, schemas.RAW_SAMPLES, sep=sep, multiLine="true", escape='"', lineSep="\n"
    )
    return sheets.select(*[
        F.nullif(f.name, F.lit("")).alias(f.name) if f.dataType == T.StringType() else f.name
        for f in schemas.RAW_SAMPLES.fields
    ])


def read_csv_inferred(spark: SparkSession, paths: str | list[str], sep: str = ",") -> DataFrame:
    """Header CSV with Spark's type inference, for exploring a new sheet layout.

    Inference costs an extra pass over the files and its result depends on
    the data (whole numbers become int, an empty column string), so the
    layer refresh always reads with declared schemas instead.
    """
    return spark.read.option("header", "true").option("sep", sep).option("inferSchema", "true").csv(paths)
