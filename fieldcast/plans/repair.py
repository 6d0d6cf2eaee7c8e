"""Repair of raw history: ask the archive again for months with missing hours and add only those hours.

Only months in which a listed location lacks an hour are requested, and only those whose call failed are asked
for again.  Answers land call by call, so no answer is asked for twice within a run.  The hours are appended as one storage
partition named by the repair's run, which a rerun replaces; hours repaired before are no longer missing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcast.functions import responses as rx
from fieldcast.operators import responses as ops
from fieldcast.operators import staging
from fieldcast.operators.warehouse import daily_chill
from fieldcast.plans import loads
from fieldcast.sources import fetch, requests
from fieldcast.sources.schemas import LOCATION_KEY, READING, READING_COLUMNS

CALLS = 3
MONTH = [*LOCATION_KEY, "start_date", "end_date"]

# Takes the requests of one call and its number (from 1) and returns landed responses.
Transport = Callable[[DataFrame, int], DataFrame]


@dataclass
class RepairReport:
    """The readings added, each with the call that brought it, and the months that every call failed for."""

    readings: DataFrame
    failed_months: DataFrame


def missing_hours(sites: DataFrame, raw_history: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Hours from ``first`` to ``last`` without a complete reading at each listed backfill location."""
    start, end = (F.lit(str(d)).cast("timestamp_ntz") for d in (first, last + dt.timedelta(1)))
    due = requests.listed_locations(sites, "backfill").select(
        *LOCATION_KEY, F.explode(F.sequence(start, end - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))).alias("weather_time"))
    held = staging.complete_readings(raw_history).filter((F.col("weather_time") >= start) & (F.col("weather_time") < end))
    return due.join(held, staging.HOUR_KEY, "left_anti")


def repair_history(sites: DataFrame, raw_history: DataFrame, transport: Transport, base: str, first: dt.date, last: dt.date,
                   load_at: str, calls: int = CALLS) -> RepairReport:
    """Add the missing hours that the archive has to ``<base>/history``, in at most ``calls`` calls a month."""
    spark, run_id = raw_history.sparkSession, int(load_at[:10].replace("-", ""))
    missing_hours(sites, raw_history, first, last).write.mode("overwrite").parquet(f"{base}/missing")
    missing = spark.read.schema("city string, latitude double, longitude double, weather_time timestamp_ntz").parquet(f"{base}/missing")
    day = F.to_date("weather_time")
    pending = missing.select(*LOCATION_KEY, F.trunc(day, "month").alias("start_date"), F.last_day(day).alias("end_date")).distinct()
    landed = None
    for call in range(1, calls + 1):
        asked = fetch.with_response_ids(pending.select(
            *MONTH, F.lit("archive").alias("endpoint"), F.lit(None).cast("int").alias("forecast_days"),
            F.lit(requests.HOURLY_VARIABLES).alias("variables"), F.lit(requests.TIMEZONE).alias("timezone")), "backfill", call)
        answers = fetch.land(transport(asked, call), f"{base}/landed/call={call}")
        # Screened once; the outcomes decide both who is asked again and what is decoded.
        ops.screen_responses_with_key(answers).select(*MONTH, "outcome").write.mode("overwrite").parquet(f"{base}/outcomes/call={call}")
        outcomes = spark.read.schema(f"{', '.join(f'{c} {t}' for c, t in zip(MONTH, ('string', 'double', 'double', 'date', 'date')))}, "
                                     "outcome string").parquet(f"{base}/outcomes/call={call}")
        good = answers.join(outcomes.filter(F.col("outcome") == "ok"), MONTH, "left_semi")
        landed = good if landed is None else landed.unionByName(good)
        pending = outcomes.filter(F.col("outcome") != "ok").select(*MONTH)
        if pending.isEmpty():
            break
    screened = ops.screen(landed)
    hours = screened.select(F.col("run_id").alias("call"), *LOCATION_KEY, F.posexplode(F.when(F.col("outcome") == "ok", rx.readings_array())))
    hours = staging.complete_readings(hours.select("call", "pos", *LOCATION_KEY, "col.*"))
    measures = [c for c in READING_COLUMNS if c not in (*staging.HOUR_KEY, "inserted_at")]
    once = hours.join(missing, staging.HOUR_KEY, "left_semi").groupBy(*staging.HOUR_KEY).agg(
        F.min(F.struct("pos", "call", *measures)).alias("first"))
    rows = once.select(*staging.HOUR_KEY, *(f"first.{c}" for c in measures), F.lit(load_at).cast("timestamp_ntz").alias("inserted_at"),
                       F.col("first.call").cast("int").alias("call"), F.lit(run_id).alias("run_id"))
    loads.append_runs(rows, f"{base}/history")
    added = spark.read.schema(f"{READING}, call int, run_id bigint").parquet(f"{base}/history").filter(F.col("run_id") == run_id)
    return RepairReport(added.drop("run_id"), pending)


def compare_seasons(before: DataFrame, after: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Staged hours and chill of each location from ``first`` to ``last``, before and after a repair.

    Both inputs hold one row per location and hour.
    """
    def days(observed: DataFrame) -> DataFrame:
        return observed.filter(F.to_date("weather_time").between(F.lit(str(first)).cast("date"), F.lit(str(last)).cast("date")))

    def season(observed: DataFrame, when: str) -> DataFrame:
        return daily_chill(days(observed)).groupBy(*LOCATION_KEY).agg(
            F.sum("hours").alias(f"hours_{when}"), F.sum("total_chill_units").alias(f"chill_{when}"))

    clock = F.when(F.date_trunc("hour", "weather_time").cast("timestamp_ntz") == F.col("weather_time"), F.hour("weather_time"))
    full = (days(after).groupBy(*LOCATION_KEY, F.to_date("weather_time").alias("date")).agg(F.count_distinct(clock).alias("n"))
            .groupBy(*LOCATION_KEY).agg(F.count_if(F.col("n") == 24).alias("full_days")))
    filled = lambda c, zero: F.coalesce(c, F.lit(zero)).alias(c)
    return (season(after, "after").join(season(before, "before"), LOCATION_KEY, "left").join(full, LOCATION_KEY)
            .select(*LOCATION_KEY, filled("hours_before", 0), "hours_after", filled("chill_before", 0.0), "chill_after", "full_days"))
