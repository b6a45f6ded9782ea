"""Small made-up inputs with known answers, built from plain rows."""

from __future__ import annotations

import datetime as dt

from gaugeflow.columns import MEASURES
from gaugeflow.sources import schemas

STATION_A = 1
STATION_B = 2

# Made up for the tests: one reading per listed amount, two monthly files.
EDGE_READINGS = [
    (STATION_A, "2024-01-01", ["0,0"]),
    (STATION_A, "2024-01-02", ["0,2", "0,2", "1,0", "0,0", "0,0"]),
    (STATION_A, "2024-01-03", ["0,04"]),
    (STATION_A, "2024-01-05", ["0,0", "0,0", "0,0", "0,0"]),
    (STATION_A, "2024-01-06", [""]),
    (STATION_A, "2024-01-31", ["0,15", "0,3"]),
    (STATION_A, "2024-02-01", ["0,0"]),
    (STATION_B, "2024-01-04", ["9,9"]),
]

# Expected daily and recency values per (station, day):
# rain_mm, n_readings, coverage, rained, days_since_rain.
EDGE_EXPECTED = {
    (STATION_A, dt.date(2024, 1, 1)): (0.0, 1, "low", False, None),
    (STATION_A, dt.date(2024, 1, 2)): (1.4, 5, "adequate", True, 0),
    (STATION_A, dt.date(2024, 1, 3)): (0.0, 1, "low", False, 1),
    (STATION_A, dt.date(2024, 1, 5)): (0.0, 4, "low", False, 3),
    (STATION_A, dt.date(2024, 1, 6)): (None, 1, "low", False, 4),
    (STATION_A, dt.date(2024, 1, 31)): (0.5, 2, "low", True, 0),
    (STATION_A, dt.date(2024, 2, 1)): (0.0, 1, "low", False, 1),
    (STATION_B, dt.date(2024, 1, 4)): (9.9, 1, "low", True, 0),
}

# Made up for the tests: samples at station A with the expected rain context.
EDGE_SAMPLES = [
    ("2024-01-01", "dry", "7", None, None, "unknown"),
    ("2024-01-02", "wet", "7", "90", "20", "same_day"),
    ("2024-01-03", "dry", "7", "4", "11", "recent"),
    ("2024-01-04", "dry", "7", "6", None, "unknown"),
    ("2024-01-05", "wet", "5", "8", "14", "same_day"),
    ("2024-02-01", "dry", "7", "10", "16", "recent"),
]


def edge_reading_rows() -> list[tuple]:
    rows = []
    rid = 100
    for station, day, amounts in EDGE_READINGS:
        month = day[5:7]
        for i, amount in enumerate(amounts):
            rid += 1
            rows.append(
                (
                    rid, station, f"Station {station}", "Town", "RJ", "-22,5", "-43,1",
                    f"{day} 0{i}:10:00", amount, f"{day} 0{i}:20:00", f"data_2024_{month}_lot000.csv",
                )
            )
    return rows


def sample_row(sample_id, load_id, station, day, condition, values: dict, notes=None) -> tuple:
    measures = [values.get(m) for m in MEASURES]
    return (
        sample_id, load_id, dt.datetime(2024, 3, 1, 8, 0, 0) + dt.timedelta(days=load_id), station,
        "site", day, condition, "colourless", "clear", *measures, notes,
    )


def edge_sample_rows() -> list[tuple]:
    rows = []
    for i, (day, cond, ph, sal, tds, _) in enumerate(EDGE_SAMPLES):
        rows.append(sample_row(1000 + i, 1, STATION_A, day, cond, {"ph_kit": ph, "salinity": sal, "tds": tds}))
    return rows


def readings_df(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_READINGS)


def samples_df(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_SAMPLES)


def stations_df(spark, rows):
    return spark.createDataFrame(rows, schemas.STATIONS)


def station_row(station_id, lat, lon, network="public", state="RJ", city="Town", name=None,
                installed=dt.date(2020, 1, 1), retired=None):
    return (
        station_id, f"RJ-{station_id}", name or f"Station {station_id}", network, city, state,
        lat, lon, None, installed, retired,
    )
