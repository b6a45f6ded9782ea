"""Incremental loads, upserts and late-reading merges end where a full rebuild ends."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import types as T

from fixtures import  sample_row
from gaugeflow.operators import samples
from gaugeflow.sources import schemas
from gaugeflow.sources.monthly import MonthlyTable
from gaugeflow.sources.readers import read_export_files

COLUMNS = [f.name for f in schemas.RAW_READINGS.fields]


def _write_exports(folder, rows, reverse_some=True):
    # Made-up export files: one per source_file, some with reordered columns.
    by_file = {}
    for r in rows:
        by_file.setdefault(r[-1], []).append(r)
    for i, (name, part) in enumerate(sorted(by_file.items())):
        header = list(reversed(COLUMNS)) if reverse_some and i % 2 else COLUMNS
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(";".join(header) + "\n")
            for r in part:
                d = dict(zip(COLUMNS, r))
                fh.write(";".join("" if d[c] is None else str(d[c]) for c in header) + "\n")


def _many_file_rows():
    rows = []
    for month in range(1, 7):
        for k in range(3):
            name = f"data_2024_{month:02d}_lot{k:03d}.csv"
            for j in range(4):
                rid = month * 1000 + k * 10 + j
                rows.append((rid, 7, "S", "C", "RJ", "-1,0", "-1,0", f"2024-{month:02d}-1{j} 10:00:00",
                             f"{j},2", f"2024-{month:02d}-1{j} 10:05:00", name))
    rows.append(rows[0])  # an exact repeat inside a file
    return rows


def _sample_loads():
    # Made-up deliveries: sample 1 fixed in load 3, sample 2 only in load 1,
    # sample 3 delivered in load 2 and again, unchanged, in load 4.
    return [
        sample_row(1, 1, 7, "2024-01-02", "dry", {"salinity": "10", "tds": "90"}),
        sample_row(2, 1, 7, "2024-01-03", "Wet", {"salinity": "5"}),
        sample_row(3, 2, 7, "2024-01-04", "dry", {"ph_kit": "7"}),
        sample_row(1, 3, 7, "2024-01-02", "dry", {"salinity": "90", "tds": "10"}),
        sample_row(3, 4, 7, "2024-01-04", "dry", {"ph_kit": "7"}),
        sample_row(3, 4, 7, "2024-01-04", "dry", {"ph_kit": "7"}),
    ]


def test_a_month_rewrite_that_was_cut_off_is_finished_on_reopening(spark, scratch_dir, monkeypatch):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("day", T.DateType())])
    opened = lambda: MonthlyTable(spark, f"{scratch_dir}/t", schema, "day", ["id"])
    may = lambda day: dt.date(2024, 5, day)
    opened().upsert(spark.createDataFrame([(1, may(1)), (2, may(2))], schema))

    def stop(table, change):
        # Made-up fault: the old files of the month are gone, the new ones not yet there.
        for file in glob.glob(f"{scratch_dir}/t/_month=2024-05-01/part-*"):
            os.remove(file)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MonthlyTable, "_put_in_place", stop)
        opened().upsert(spark.createDataFrame([(2, may(3))], schema))
    for _ in range(2):
        assert sorted(opened().read().collect()) == [(1, may(1)), (2, may(3))]
