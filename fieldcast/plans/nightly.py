"""The nightly job: ask the service for every listed location, append its answers, rebuild the tables.

A night has two runs: one asks for the day before (raw history), the other for
the five-day forecast (raw forecast log).  A run's id names its night and kind,
and its rows are one storage partition of their raw table.  Repeating a night,
or starting again after a stop, thus replaces the night's rows and never doubles
them.  Several nights can be caught up in one pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldcast.plans import loads, refresh
from fieldcast.sources import fetch, requests

# Last digit of a run's id; the digits before it are the night as yyyymmdd.
RUN_DIGITS = {"daily": 1, "forecast": 2}


@dataclass
class NightlyReport:
    """What the two kinds of run appended, skipped and held back."""

    history: loads.LoadReport
    forecast: loads.LoadReport


def load_time() -> Column:
    """Local time stamped on a run's rows: one o'clock of the night in ``run_id``."""
    night = F.to_date(F.expr("string(run_id div 10)"), "yyyyMMdd")
    return night.cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(1))


def load_nights(sites: DataFrame, nights: list[dt.date], transport: Callable[[DataFrame], DataFrame],
                base: str) -> NightlyReport:
    """Send the requests of ``nights`` and append the answers to the raw tables below ``base``.

    Answers land in ``<base>/landed``, rows in ``<base>/history`` and
    ``<base>/forecast``, each with its counts of skipped requests by reason and
    the runs held back because an answer was malformed.
    """
    night = F.date_format("asked_on", "yyyyMMdd").cast("long")
    kind = F.when(F.col("run_kind") == "daily", RUN_DIGITS["daily"]).otherwise(RUN_DIGITS["forecast"])
    planned = requests.nightly_requests(sites, nights).withColumn("run_id", night * 10 + kind)
    planned = planned.withColumn("response_id", F.xxhash64("run_id", *fetch.REQUEST_KEY))
    runs = [int(f"{n:%Y%m%d}{digit}") for n in nights for digit in RUN_DIGITS.values()]
    landed = fetch.land(transport(planned), f"{base}/landed").filter(F.col("run_id").isin(runs))
    return NightlyReport(
        history=loads.load_responses(landed, "daily", load_time(), f"{base}/history"),
        forecast=loads.load_responses(landed, "forecast", load_time(), f"{base}/forecast"))


def rebuild(raw_history: DataFrame, raw_forecast: DataFrame, as_of) -> DataFrame:
    """Rebuild staging and warehouse from the grown raw tables; report the rows of all nine tables."""
    raw = None
    for name, table in (("hourly_weather", raw_history), ("forecast_5days", raw_forecast)):
        count = table.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        raw = count if raw is None else raw.unionByName(count)
    return raw.unionByName(refresh.nightly_refresh(raw_history, raw_forecast, as_of))
