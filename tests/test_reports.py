"""Forecast and chill reports on small made-up tables, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from fieldcast.operators import chill, forecast, spray
from fieldcast.sources.schemas import READING

NOON = dt.datetime(2026, 12, 3, 12)


def _reading(loaded, temperature=10.0, wind=3.0, rain=0.0, at=NOON, city="Farm"):
    return (city, 1.0, 1.0, at, temperature, wind, 50.0, 1010.0, 0.0, rain, loaded)


@pytest.fixture(scope="module")
def observed(spark):
    return spark.createDataFrame([_reading(dt.datetime(2026, 12, 4), 10.0, wind=12.0)], READING)


@pytest.fixture(scope="module")
def forecasts(spark):
    day1, day2 = dt.datetime(2026, 12, 1, 1), dt.datetime(2026, 12, 2, 1)
    return spark.createDataFrame([
        _reading(day1, 13.0), _reading(day1, 13.0),  # a repeated row
        _reading(day1, 7.0, wind=20.0),  # same load, lower temperature: this one counts for the advice
        _reading(day2, 11.0), _reading(None, 50.0), _reading(day2, None),
        _reading(dt.datetime(2026, 12, 4, 1), 10.0),  # made after the hour
        _reading(day2, 11.0, at=NOON + dt.timedelta(hours=1)),  # never observed
        _reading(day2, 11.0, city="farm"),  # another place
    ], READING)


def test_forecast_errors_by_lead_day(forecasts, observed):
    got = {r.lead_day: (r.pairs, r.mean_error, r.mean_abs_error)
           for r in forecast.forecast_vs_observed(forecasts, observed).collect()}
    assert got == {2: (3, 1.0, 3.0), 1: (1, 1.0, 1.0), -1: (1, 0.0, 0.0)}


def test_forecast_errors_by_hour_of_day(forecasts, observed):
    got = {(r.lead_day, r.hour_of_day): r.pairs
           for r in forecast.forecast_vs_observed(forecasts, observed, by_hour_of_day=True).collect()}
    assert got == {(2, 12): 3, (1, 12): 1, (-1, 12): 1}


def test_forecast_advice_against_observed_advice(forecasts, observed):
    got = {tuple(r) for r in spray.spray_advice_verification(forecasts, observed).collect()}
    assert got == {(2, "strictly_forbidden", "not_preferred", 1), (1, "ideal", "not_preferred", 1)}


def test_same_day_of_the_season_before(spark):
    def row(date, season, total):
        return (1, dt.date(*date), dt.date(season, 11, 1), total)

    cumulative = spark.createDataFrame([
        row((2023, 2, 27), 2022, 3.0), row((2023, 3, 1), 2022, 4.0),
        row((2023, 11, 5), 2023, 1.0), row((2024, 2, 29), 2023, 9.0), row((2024, 11, 4), 2024, 2.0),
    ], "location_id bigint, date date, season_start date, cumulative double")
    got = {str(r.date): (str(r.previous_date), r.previous_cumulative, r.difference)
           for r in chill.chill_vs_last_season(cumulative).collect()}
    assert got == {
        "2023-02-27": ("2022-02-27", None, None), "2023-03-01": ("2022-03-01", None, None),
        "2023-11-05": ("2022-11-05", None, None), "2024-02-29": ("2023-02-28", 3.0, 6.0),
        "2024-11-04": ("2023-11-04", None, None),
    }


def test_chill_outlook(spark):
    def days(*rows):
        return spark.createDataFrame([(c, 1.0, 1.0, dt.date(2026, 12, d), t) for c, d, t in rows],
                                     "city string, latitude double, longitude double, date date, total_chill_units double")

    got = {r.city: tuple(r)[3:] for r in chill.chill_outlook(
        days(("A", 18, 4.0), ("A", 19, 3.0), ("no forecast", 19, 9.0), ("B", 1, 12.0)),
        days(("A", 20, 2.0), ("A", 22, 1.0), ("B", 20, 0.0), ("new", 20, 5.0)), requirement=10.0).collect()}
    assert got == {"A": (2, 7.0, 3.0, 10.0, dt.date(2026, 12, 22)), "B": (1, 12.0, 0.0, 12.0, dt.date(2026, 12, 1)),
                   "new": (0, 0.0, 5.0, 5.0, None)}
