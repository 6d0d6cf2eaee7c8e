"""Alerts on the feed: locations that stopped reporting, and forecasts that missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldcast.sources.schemas import LOCATION_KEY

SILENT_AFTER_HOURS = 60  # two missed nights
MISS_DEGREES = 1.95


def silences(reports: DataFrame, after_hours: int = SILENT_AFTER_HOURS) -> DataFrame:
    """Each time a location stayed away for longer than ``after_hours``.

    ``reports`` holds one row per location and load.  The newest load of any location tells the time, so an alert
    doesn't wait for the location's own next row.  Late reports end, split or withdraw a silence.
    """
    now = F.broadcast(reports.agg(F.max("inserted_at").alias("__now")))  # a single row
    next_report = F.lead("inserted_at").over(Window.partitionBy(*LOCATION_KEY).orderBy("inserted_at"))
    alert_at = F.col("last_report") + F.make_dt_interval(hours=F.lit(after_hours))
    return (reports.select(*LOCATION_KEY, F.col("inserted_at").alias("last_report"), next_report.alias("next_report"))
            .crossJoin(now).withColumn("alert_at", alert_at)
            .filter(F.coalesce("next_report", "__now") > F.col("alert_at"))
            .select(*LOCATION_KEY, "last_report", "alert_at", "next_report"))


def forecast_misses(issued: DataFrame, observed: DataFrame, degrees: float = MISS_DEGREES) -> DataFrame:
    """Observed hours whose temperature departs from the forecast by more than ``degrees``.

    Both inputs hold one row per location and hour; a temperature that is NaN tells nothing.
    """
    hour = [*LOCATION_KEY, "weather_time"]
    told = issued.select(*hour, F.col("inserted_at").alias("issued_at"), F.col("temperature").alias("forecast_temperature"))
    seen = observed.select(*hour, F.col("temperature").alias("observed_temperature"))
    error = F.col("forecast_temperature") - F.col("observed_temperature")
    return told.join(seen, hour).withColumn("error", error).filter(~F.isnan("error") & (F.abs("error") > degrees))
