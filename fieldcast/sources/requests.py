"""Request planning: which weather-service calls each load makes.

A request table has one row per call with the location as listed, the
endpoint, the requested days and the variables.  Listed locations are the
exact (city, latitude, longitude) triples of a loader's list; entries with
a missing coordinate cannot be requested and repeated entries give one row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldcast.sources.schemas import LOCATION_KEY

# Hourly variables asked of the service, in the order the loaders request them.
HOURLY_VARIABLES = "temperature_2m,relative_humidity_2m,pressure_msl,windspeed_10m,cloudcover,precipitation"
# Local time zone of every request; times come back as wall-clock text in it.
TIMEZONE = "Africa/Cairo"
FORECAST_DAYS = 5


def listed_locations(sites: DataFrame, loader: str) -> DataFrame:
    """Distinct locations of one loader's list with both coordinates."""
    return (
        sites.filter((F.col("loader") == loader) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select(*LOCATION_KEY)
        .distinct()
    )


def _request(locations: DataFrame, endpoint: str, start: Column, end: Column, days: Column, *more: Column) -> DataFrame:
    return locations.select(
        *LOCATION_KEY,
        F.lit(endpoint).alias("endpoint"),
        start.cast("date").alias("start_date"),
        end.cast("date").alias("end_date"),
        days.cast("int").alias("forecast_days"),
        F.lit(HOURLY_VARIABLES).alias("variables"),
        F.lit(TIMEZONE).alias("timezone"),
        *more,
    )


def backfill_requests(sites: DataFrame, years: list[int]) -> DataFrame:
    """One archive request per listed backfill location and calendar month of ``years``.

    Months come from a literal array exploded per location (a generator, not
    a join), so the plan stays a single map stage after the de-duplication.
    """
    months = F.array(*[F.make_date(F.lit(y), F.lit(m), F.lit(1)) for y in years for m in range(1, 13)])
    per_month = listed_locations(sites, "backfill").select(*LOCATION_KEY, F.explode(months).alias("__m"))
    return _request(per_month, "archive", F.col("__m"), F.last_day("__m"), F.lit(None))


def daily_requests(sites: DataFrame, as_of: str | dt.date) -> DataFrame:
    """One request per listed daily location for the day before ``as_of``."""
    yesterday = F.date_sub(F.lit(str(as_of)).cast("date"), 1)
    return _request(listed_locations(sites, "daily"), "forecast", yesterday, yesterday, F.lit(None))


def forecast_requests(sites: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """One ``days``-day forecast request per listed forecast location."""
    return _request(listed_locations(sites, "forecast"), "forecast", F.lit(None), F.lit(None), F.lit(days))


def nightly_requests(sites: DataFrame, nights: list[str | dt.date], days: int = FORECAST_DAYS) -> DataFrame:
    """The requests of each night: the day before for the daily list, the forecast for the forecast list.

    ``asked_on`` names the night and ``run_kind`` the list.  Nights are exploded
    per location, so any number of them reads the lists once each.
    """
    asked_on = F.explode(F.array(*[F.lit(str(n)).cast("date") for n in nights])).alias("asked_on")
    yesterday = F.date_sub("asked_on", 1)
    daily, forecast = (listed_locations(sites, kind).select(*LOCATION_KEY, asked_on) for kind in ("daily", "forecast"))
    return _request(daily, "forecast", yesterday, yesterday, F.lit(None), F.col("asked_on"),
                    F.lit("daily").alias("run_kind")).unionByName(
        _request(forecast, "forecast", F.lit(None), F.lit(None), F.lit(days), F.col("asked_on"),
                 F.lit("forecast").alias("run_kind")))


def catchup_daily_requests(sites: DataFrame, raw_history: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Daily requests for every day missed since each listed location's last loaded day.

    The last loaded day is the latest date of any raw row of exactly that
    location; a location without history gets only yesterday.  The history
    is reduced to one row per location before the join, and each location's
    missing days are generated with ``sequence``, bounded by the calendar.
    """
    yesterday = F.date_sub(F.lit(str(as_of)).cast("date"), 1)
    last = raw_history.groupBy(*LOCATION_KEY).agg(F.max(F.to_date("weather_time")).alias("__last"))
    listed = listed_locations(sites, "daily")
    joined = listed.join(last, LOCATION_KEY, "left")
    first_missing = F.coalesce(F.date_add("__last", 1), yesterday)
    days = F.when(first_missing <= yesterday, F.sequence(first_missing, yesterday)).otherwise(F.array())
    per_day = joined.select(*LOCATION_KEY, F.explode(days).alias("__d"))
    return _request(per_day, "forecast", F.col("__d"), F.col("__d"), F.lit(None))
