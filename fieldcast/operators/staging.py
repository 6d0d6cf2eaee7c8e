"""Staging layer: clean history, latest forecasts and numbered locations.

Each function is a plain ``DataFrame -> DataFrame`` step; the refresh plans
save the results as tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldcast.functions.calendar import midnight
from fieldcast.functions.ordering import newest_first
from fieldcast.operators.keys import dense_ids
from fieldcast.sources.schemas import LOCATION_KEY, READING_COLUMNS

REQUIRED_HISTORY = ["temperature", "humidity", "windspeed", "weather_time"]
HOUR_KEY = [*LOCATION_KEY, "weather_time"]
FORECAST_DAYS = 5
# Rows that a task sorts or merges at once, whatever the size of the tables.
ROWS_PER_TASK = 1_000_000


def tasks_for(rows: DataFrame) -> int | None:
    """Partitions that ``rows`` need so that each holds about ``ROWS_PER_TASK``.

    None if the session's shuffle partitions are enough.  Counting rows of Parquet files reads their footers only.
    """
    needed = -(-rows.count() // ROWS_PER_TASK)
    return needed if needed > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def complete_readings(readings: DataFrame) -> DataFrame:
    """Readings with temperature, humidity, wind speed and time all present.

    ``isNotNull`` keeps NaN, which is a value, unlike ``dropna``.
    """
    cond = None
    for c in REQUIRED_HISTORY:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return readings.filter(cond)


def with_date(readings: DataFrame) -> DataFrame:
    """``readings`` with the calendar ``date`` of each hour, unless they carry it already."""
    return readings if "date" in readings.columns else readings.withColumn("date", F.to_date("weather_time"))


def dated_history(raw_history: DataFrame) -> DataFrame:
    """``stg_hourly_weather`` with each row's ``date``, for reports per location and hour or day.

    Rows are dealt out by location and day before copies are merged, over more
    tasks the more rows there are.  Scan tasks thus keep no rows in memory,
    later ones a bounded number, and grouping by location, date and hour
    afterwards needs no further shuffle.
    """
    dated = with_date(complete_readings(raw_history).select(*READING_COLUMNS))
    tasks, keys = tasks_for(raw_history), [*LOCATION_KEY, "date"]
    return (dated.repartition(tasks, *keys) if tasks else dated.repartition(*keys)).distinct()


def stg_hourly_weather(raw_history: DataFrame) -> DataFrame:
    """Complete raw history with fully identical rows merged.

    ``inserted_at`` is part of the row, so an hour reloaded by another load
    stays twice.
    """
    return dated_history(raw_history).select(*READING_COLUMNS)


def _first_per_hour(readings: DataFrame, keep_rank: bool) -> DataFrame:
    w = Window.partitionBy(*HOUR_KEY).orderBy(*newest_first())
    ranked = readings.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") == 1)
    ranked = ranked.withColumn("rn", F.col("rn").cast("long"))
    return ranked if keep_rank else ranked.drop("rn")


def one_per_hour(staged_history: DataFrame) -> DataFrame:
    """One reading per location and hour: the latest load wins.

    Ties on the load time go to the smallest measures (nulls last).  The
    ``rn = 1`` filter lets Spark keep only the top row per hour inside each
    map task before the shuffle.  That sorts all rows of a map task, so large
    histories are dealt out by hour over more tasks first.
    """
    rows, tasks = staged_history.select(*READING_COLUMNS), tasks_for(staged_history)
    # Spark normalises coordinates in window keys, so only the other keys spare the window a shuffle of its own.
    return _first_per_hour(rows.repartition(tasks, "city", "weather_time") if tasks else rows, keep_rank=False)


def observed_hours(raw_history: DataFrame) -> DataFrame:
    """``one_per_hour`` straight from raw history, where copies need no merging first: they cannot change the pick."""
    return one_per_hour(complete_readings(raw_history))


def horizon_bounds(as_of: str | dt.datetime | dt.date, days: int = FORECAST_DAYS) -> tuple[Column, Column]:
    """Local midnight of ``as_of``'s day and the midnight ``days`` later."""
    day = F.to_date(F.lit(str(as_of)))
    return midnight(day), midnight(F.date_add(day, days))


def forecast_horizon(readings: DataFrame, as_of, days: int = FORECAST_DAYS) -> DataFrame:
    """Readings from today's midnight (inclusive) to ``days`` later (exclusive)."""
    lo, hi = horizon_bounds(as_of, days)
    return readings.filter((F.col("weather_time") >= lo) & (F.col("weather_time") < hi))


def usable_forecasts(raw_forecast: DataFrame) -> DataFrame:
    """Forecast rows with a temperature and a time; other measures may be null."""
    return raw_forecast.filter(F.col("temperature").isNotNull() & F.col("weather_time").isNotNull())


def stg_forecast(raw_forecast: DataFrame, as_of, days: int = FORECAST_DAYS) -> DataFrame:
    """Latest usable revision of each location-hour in the horizon, plus ``rn``.

    Filtering comes before ranking, so a newer revision without temperature
    never hides an older one.  Copies cannot change the pick, and every task
    keeps only its top row of an hour before the one shuffle.
    """
    rows = forecast_horizon(usable_forecasts(raw_forecast), as_of, days)
    return _first_per_hour(rows.select(*READING_COLUMNS), keep_rank=True)


def latest_forecast_all_hours(raw_forecast: DataFrame) -> DataFrame:
    """Best-known revision of every location-hour in the whole log.

    ``revisions`` counts the raw rows that competed for the hour, copies
    included.  Copies are first folded into one row with a count, so a hot
    hour with many copies costs no more than its distinct revisions.
    """
    folded = usable_forecasts(raw_forecast).groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("__copies"))
    hour = Window.partitionBy(*HOUR_KEY)
    ranked = (
        folded.withColumn("revisions", F.sum("__copies").over(hour))
        .withColumn("__rn", F.row_number().over(hour.orderBy(*newest_first())))
        .filter(F.col("__rn") == 1)
    )
    return ranked.select(*READING_COLUMNS, F.col("revisions").cast("long"))


def location_triples(*tables: DataFrame) -> DataFrame:
    """Distinct location triples found in any of ``tables``."""
    out = None
    for t in tables:
        part = t.select(*LOCATION_KEY)
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def stg_locations(staged_history: DataFrame, staged_forecast: DataFrame) -> DataFrame:
    """Every location of staged history or forecast, numbered 1..N.

    Ids follow the name in binary code-point order, then latitude, then
    longitude, all ascending with nulls last.  Names are compared exactly.
    """
    triples = location_triples(staged_history, staged_forecast)
    numbered = dense_ids(triples, ["city", "latitude", "longitude"], "location_id")
    return numbered.select(
        "location_id", F.col("city").alias("location_name"), "latitude", "longitude"
    )
