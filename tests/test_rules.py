"""Hand-derived cases for the spraying, chill and calendar rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldcast.functions import rules
from fieldcast.functions.calendar import calendar_parts, season_start

SPRAY_CASES = [
    (6.0, 0.0, "ideal", "best"),
    (6.0, 1.0, "caution", "assess"),
    (6.0, -0.1, "caution", "assess"),
    (6.0, 5.0, "unsuitable", "assess"),
    (6.0, 5.1, "forbidden", "heavy_rain"),
    (6.1, 0.0, "caution", "assess"),
    (10.0, 1.0, "conditional", "assess"),
    (10.0, 1.1, "unsuitable", "assess"),
    (10.0, 5.1, "forbidden", "heavy_rain"),
    (10.1, 5.1, "not_preferred", "heavy_rain"),
    (15.0, 0.0, "not_preferred", "assess"),
    (15.1, 5.1, "strictly_forbidden", "high_wind"),
    (3.0, None, "not_preferred", "assess"),
    (None, 0.0, "unknown", "assess"),
    (None, 5.1, "unknown", "heavy_rain"),
    (float("nan"), 0.0, "strictly_forbidden", "high_wind"),
    (3.0, float("nan"), "forbidden", "heavy_rain"),
]


def test_spray_cases(spark):
    df = spark.createDataFrame([(w, p) for w, p, _, _ in SPRAY_CASES], "windspeed double, precipitation double")
    got = df.select(rules.spray_class().alias("c"), rules.spray_reason().alias("r")).collect()
    assert [(r.c, r.r) for r in got] == [(c, r) for _, _, c, r in SPRAY_CASES]


@pytest.mark.parametrize("wind", [0.0, 6.0, 8.0, 10.0, 12.0, 15.0, 20.0, None])
@pytest.mark.parametrize("rain", [0.0, 0.5, 1.0, 3.0, 5.0, 7.0, None])
def test_spray_matrix(spark, wind, rain):
    """All 25 cells of the wind by rain matrix, with its boundaries."""
    expected = {
        (0, 0): "ideal", (0, 1): "caution", (0, 2): "unsuitable", (0, 3): "forbidden", (0, 4): "not_preferred",
        (1, 0): "caution", (1, 1): "conditional", (1, 2): "unsuitable", (1, 3): "forbidden", (1, 4): "not_preferred",
    }
    w_band = None if wind is None else (0 if wind <= 6 else 1 if wind <= 10 else 2 if wind <= 15 else 3)
    r_band = 4 if rain is None else (0 if rain == 0 else 1 if rain <= 1 else 2 if rain <= 5 else 3)
    if w_band is None:
        want = "unknown"
    elif w_band == 2:
        want = "not_preferred"
    elif w_band == 3:
        want = "strictly_forbidden"
    else:
        want = expected[(w_band, r_band)]
    df = spark.createDataFrame([(wind, rain)], "windspeed double, precipitation double")
    assert df.select(rules.spray_class()).first()[0] == want


def test_stored_labels_cover_every_code():
    assert set(rules.SPRAY_CLASS_TEXT) == set(rules.SPRAY_CLASSES)
    assert set(rules.SPRAY_REASON_TEXT) == set(rules.SPRAY_REASONS)
    assert rules.SPRAY_CLASS_TEXT["caution"][:2] == "⚠️"
    assert "ً" in rules.SPRAY_CLASS_TEXT["strictly_forbidden"]


CHILL_DAYS = [
    ([-3.0, 7.2], 2.0),
    ([7.3, 15.0], 1.0),
    ([15.1, 26.6], 0.0),
    ([26.7, 27.8], 0.0),
    ([5.0, 5.0, 27.9], 1.0),
    ([5.0, 27.8], 0.5),
    ([float("nan"), 5.0], 0.0),
]


@pytest.mark.parametrize("temps,total", CHILL_DAYS)
def test_chill_day(spark, temps, total):
    df = spark.createDataFrame([(t,) for t in temps], "temperature double")
    got = df.agg(rules.floor_at_zero(F.sum(rules.chill_weight())).alias("t")).first().t
    assert got == total


def test_calendar_parts(spark):
    dates = [dt.date(2024, 2, 29), dt.date(2024, 12, 30), dt.date(2026, 4, 1), dt.date(2027, 1, 1)]
    df = spark.createDataFrame([(d,) for d in dates], "date date")
    rows = df.select(*calendar_parts(F.col("date"))).collect()
    assert [(r.year, r.quarter, r.week_of_year, r.day_name) for r in rows] == [
        (2024, 1, 9, "Thursday "), (2024, 4, 1, "Monday   "), (2026, 2, 14, "Wednesday"), (2027, 1, 53, "Friday   "),
    ]


def test_season_start(spark):
    df = spark.createDataFrame([(dt.date(2025, 10, 31),), (dt.date(2025, 11, 1),), (dt.date(2026, 2, 1),)], "d date")
    got = [r[0] for r in df.select(season_start(F.col("d"))).collect()]
    assert got == [dt.date(2024, 11, 1), dt.date(2025, 11, 1), dt.date(2025, 11, 1)]
