"""Every job with reference SQL returns exactly the rows DuckDB computes from the raw tables."""

import importlib
import os

import pytest

from data_folders import data_root
from oracle import assert_same_rows

MODULES = ("rain_jobs", "sample_jobs", "quality_jobs", "layer_jobs", "stream_jobs")
# Jobs whose result carries the run's ingestion time are compared without it.
RUN_COLUMNS = ("ingested_at",)
ORDERED = {"sample_report"}
# Results that may legitimately be empty on a small folder.
MAY_BE_EMPTY = {"heavy_rain_days", "neighbor_gauge_fill", "network_agreement", "samples_outside_service"}


def _pairs():
    out = []
    for mod_name in MODULES:
        mod = importlib.import_module(f"gaugeflow.plans.{mod_name}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_job"):
                name = attr[: -len("_job")]
                sql = getattr(mod, f"{name.upper()}_SQL", None)
                if sql is not None:
                    out.append(pytest.param(getattr(mod, attr), sql, name, id=name))
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,name", _pairs())
def test_job_matches_reference_sql(spark, job, sql, name, folder_name):
    folder = os.path.join(data_root(), folder_name)
    df = job(spark, folder)
    if name not in MAY_BE_EMPTY:
        assert df.limit(1).count() == 1
    assert_same_rows(df, folder, sql, ignore=RUN_COLUMNS, ordered=name in ORDERED)
