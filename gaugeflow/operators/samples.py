"""Field samples: current rows, typed values, long form and version history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.columns import MEASURES, RAW_SAMPLE_FIELDS, SILVER_SAMPLE_COLUMNS
from gaugeflow.functions import parse as P

DEFAULT_SOURCE = "field_sheet"

_KEEP = ("loaded_at", "station_id", *RAW_SAMPLE_FIELDS)


def latest_loads(raw: DataFrame) -> DataFrame:
    """One raw row per ``sample_id``: the one from its highest ``load_id``.

    Rows equal in ``sample_id`` and ``load_id`` are identical, so ties need no
    rule. Spark sorts the rows to pick whole rows. They are dealt by sample
    first, so that no task sorts all rows of a file.
    """
    best = F.max_by(F.struct(*_KEEP), F.col("load_id"))
    return (
        raw.repartition("sample_id")
        .groupBy("sample_id")
        .agg(F.max("load_id").alias("load_id"), best.alias("r"))
        .select("sample_id", "load_id", "r.*")
    )


def typed_samples(rows: DataFrame) -> DataFrame:
    """Parse sheet text: numbers as double, dates, and the weather note."""
    return rows.withColumns(
        {
            "sample_date": P.sample_day("sample_date"),
            "field_condition": P.condition("field_condition"),
            **{m: P.parse_measure(m) for m in MEASURES},
        }
    )


def refine_samples(
    raw: DataFrame,
    source: str = DEFAULT_SOURCE,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Silver samples: latest load of each sample, typed, with provenance.

    ``source`` labels every row; ``ingested_at`` is one timestamp for the whole
    run (``run_ts`` when given, otherwise the query's current time).
    Implausible values are kept; only unparseable text becomes NULL.
    """
    ingested = F.lit(run_ts).cast("timestamp") if run_ts else F.current_timestamp()
    typed = typed_samples(latest_loads(raw)).withColumns(
        {"source": F.lit(source), "ingested_at": ingested}
    )
    return typed.select(*SILVER_SAMPLE_COLUMNS)


def measurements_long(samples: DataFrame, keep: tuple[str, ...] = ("sample_id", "station_id", "sample_date")) -> DataFrame:
    """One row per sample and measured parameter whose value is not NULL."""
    return (
        samples.select(*keep, *MEASURES)
        .unpivot(list(keep), list(MEASURES), "parameter", "value")
        .where(F.col("value").isNotNull())
    )


def _changed(name: str, w: Window) -> Column:
    prev = F.lag(name).over(w)
    return F.when(~F.col(name).eqNullSafe(prev), F.lit(name))


def sample_versions(raw: DataFrame) -> DataFrame:
    """History of every sample: one row per distinct load, with validity period.

    ``changed_columns`` lists, in name order, the raw fields whose text differs
    from the previous version (NULL equals NULL); it is empty for a first
    version. A sample has few loads, so each window partition is small.
    """
    versions = raw.dropDuplicates(["sample_id", "load_id"])
    w = Window.partitionBy("sample_id").orderBy("load_id")
    changed = F.array_compact(
        F.array(*[_changed(c, w) for c in sorted(RAW_SAMPLE_FIELDS)])
    )
    first = F.lag("load_id").over(w).isNull()
    out = versions.select(
        "sample_id",
        "load_id",
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(w).alias("valid_to"),
        F.when(first, F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
    )
    return out.select(
        "sample_id",
        "load_id",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "changed_columns",
    )


def swapped_value_corrections(raw: DataFrame) -> DataFrame:
    """Versions whose salinity and tds texts are the previous version's, swapped."""
    versions = raw.dropDuplicates(["sample_id", "load_id"])
    w = Window.partitionBy("sample_id").orderBy("load_id")
    paired = versions.select(
        "sample_id",
        "load_id",
        "salinity",
        "tds",
        F.lag("load_id").over(w).alias("old_load_id"),
        F.lag("salinity").over(w).alias("old_salinity"),
        F.lag("tds").over(w).alias("old_tds"),
    )
    swapped = (
        F.col("old_load_id").isNotNull()
        & F.col("old_salinity").isNotNull()
        & F.col("old_tds").isNotNull()
        & (F.col("old_salinity") == F.col("tds"))
        & (F.col("old_tds") == F.col("salinity"))
        & (F.col("old_salinity") != F.col("old_tds"))
    )
    return paired.where(swapped).select(
        "sample_id",
        "old_load_id",
        F.col("load_id").alias("new_load_id"),
        "old_salinity",
        "old_tds",
    )
