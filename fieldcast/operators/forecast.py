"""Forecast reports: revision spread, verification against history, horizon coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldcast.operators.staging import FORECAST_DAYS, horizon_bounds
from fieldcast.sources.schemas import LOCATION_KEY

HOUR_KEY = [*LOCATION_KEY, "weather_time"]


def forecast_revision_spread(raw_forecast: DataFrame) -> DataFrame:
    """How far the temperature of each forecast location-hour moved across revisions.

    Only hours with at least two usable rows are reported; copies count as
    revisions, distinct load times as loads.
    """
    rows = raw_forecast.filter(F.col("temperature").isNotNull() & F.col("weather_time").isNotNull())
    spread = rows.groupBy(*HOUR_KEY).agg(
        F.count(F.lit(1)).alias("revisions"),
        F.countDistinct("inserted_at").alias("loads"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
    )
    return spread.filter(F.col("revisions") >= 2).withColumn(
        "spread", F.col("max_temperature") - F.col("min_temperature")
    )


def forecast_vs_observed(raw_forecast: DataFrame, observed: DataFrame, by_hour_of_day: bool = False) -> DataFrame:
    """Temperature error of forecast revisions against observed hours, by lead day.

    ``observed`` holds one row per location-hour, so each forecast row
    pairs at most once.  Repeated forecast rows are first folded into one
    row with a count, map-side, so an hour with a great many copies reaches
    the join as a single row; the means are then weighted by the counts.
    With ``by_hour_of_day`` the errors are also split by the local hour of
    the forecast hour, which shows a bias that follows the daily cycle.
    """
    fc = raw_forecast.filter(
        F.col("temperature").isNotNull() & F.col("weather_time").isNotNull() & F.col("inserted_at").isNotNull()
    ).groupBy(*HOUR_KEY, "inserted_at", F.col("temperature").alias("__fc")).agg(F.count(F.lit(1)).alias("__n"))
    obs = observed.select(*HOUR_KEY, F.col("temperature").alias("__obs"))
    keys = ["lead_day", "hour_of_day"] if by_hour_of_day else ["lead_day"]
    pairs = fc.join(obs, HOUR_KEY, "inner").select(
        *LOCATION_KEY,
        F.datediff(F.to_date("weather_time"), F.to_date("inserted_at")).alias("lead_day"),
        F.hour("weather_time").alias("hour_of_day"),
        (F.col("__fc") - F.col("__obs")).alias("__err"),
        "__n",
    )
    return pairs.groupBy(*LOCATION_KEY, *keys).agg(
        F.sum("__n").alias("pairs"),
        (F.sum(F.col("__err") * F.col("__n")) / F.sum("__n")).alias("mean_error"),
        (F.sum(F.abs("__err") * F.col("__n")) / F.sum("__n")).alias("mean_abs_error"),
    )


def forecast_horizon_coverage(raw_forecast: DataFrame, staged_forecast: DataFrame, as_of,
                              days: int = FORECAST_DAYS) -> DataFrame:
    """Staged horizon hours per forecast location and the first uncovered hour.

    Staged hours of a location are numbered in time order; the first hour
    whose number does not match its offset from midnight marks the first
    gap.  No hour grid is generated, and each window holds one location's
    horizon only.
    """
    lo, _ = horizon_bounds(as_of, days)
    total = 24 * days
    by_time = Window.partitionBy(*LOCATION_KEY).orderBy("weather_time")
    numbered = staged_forecast.select(*LOCATION_KEY, "weather_time").withColumn(
        "__expected", lo + F.make_dt_interval(hours=(F.row_number().over(by_time) - 1).cast("int"))
    )
    per_loc = numbered.groupBy(*LOCATION_KEY).agg(
        F.count(F.lit(1)).alias("covered_hours"),
        F.min(F.when(F.col("weather_time") != F.col("__expected"), F.col("__expected"))).alias("__gap"),
    )
    listed = raw_forecast.select(*LOCATION_KEY).distinct()
    joined = listed.join(per_loc, [listed[c].eqNullSafe(per_loc[c]) for c in LOCATION_KEY], "left").select(
        *[listed[c] for c in LOCATION_KEY],
        F.coalesce(per_loc["covered_hours"], F.lit(0)).cast("long").alias("covered_hours"),
        per_loc["__gap"],
    )
    first_gap = (
        F.when(F.col("__gap").isNotNull(), F.col("__gap"))
        .when(F.col("covered_hours") < total, lo + F.make_dt_interval(hours=F.col("covered_hours").cast("int")))
    )
    return joined.select(
        *LOCATION_KEY, "covered_hours", (F.lit(total) - F.col("covered_hours")).cast("long").alias("missing_hours"),
        first_gap.alias("first_gap"),
    )
