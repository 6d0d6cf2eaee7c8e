"""Job entry points: each takes a session and the folder of raw tables.

Every function here reads the raw tables it needs from ``tables_dir`` with
declared schemas and returns the result DataFrame without collecting it.
Jobs whose result is a table of the pipeline (staged history and forecast,
locations, dimensions, facts, quarantined rows, loads, incremental and
streamed tables) store it first and return what was stored.  Run
parameters (the reporting time, load time, years) have keyword defaults; a
scheduled run passes its own.
"""

from __future__ import annotations

import datetime as dt
import zlib
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcast.functions.calendar import midnight, season_start
from fieldcast.operators import (
    alerts, approx, chill, climate, forecast, places, quality, rain, responses, spray, staging, warehouse,
)
from fieldcast.plans import backfill, incremental, loads, nightly, refresh, repair
from fieldcast.session import scratch_path, shared_dir
from fieldcast.sources import fetch, jdbc, requests, schemas, tables
from fieldcast.sources.schemas import LOCATION_KEY
from fieldcast.streaming import chill as chill_stream
from fieldcast.streaming import ingest, monitors
from fieldcast.streaming.common import file_stream

# Catalog namespaces of the staging layer and the warehouse.
STAGING = refresh.STAGING
WAREHOUSE = refresh.WAREHOUSE
# Local time the nightly refresh runs at when the caller gives none.
RUN_AS_OF = "2026-12-20 02:00:00"
# Load time stamped on readings by the loads when the caller gives none.
LOAD_AT = "2027-01-01 01:00:00"
# Local date the daily request plan is made for when the caller gives none.
DAILY_AS_OF = "2026-12-20"
# Local date a restarted daily loader catches up to when the caller gives none.
CATCHUP_AS_OF = "2027-01-05"
# Calendar years a backfill covers when the caller gives none.
BACKFILL_YEARS = (2026,)
# Nights the nightly job catches up on when the caller gives none, and the time of its last rebuild.
NIGHTS = tuple(dt.date(2027, 1, 2) + dt.timedelta(n) for n in range(14))
NIGHTLY_AS_OF = "2027-01-15 02:00:00"
# Days that a repair of raw history covers when the caller gives none, its load time, and the season it is for.
REPAIRED = (dt.date(2026, 10, 1), dt.date(2026, 12, 31))
REPAIR_AT = "2027-01-16 01:00:00"
SEASON = (dt.date(2026, 11, 1), dt.date(2026, 12, 31))


class Layers:
    """Staging and dimension DataFrames over the raw tables, each built when first used.

    The dimensions only need the distinct locations and dates of staged
    history.  For chill reports (``for_chill``), staged history is reduced
    once to per-location-day totals, which are persisted and supply both the
    dimension keys and the chill fact, so the hourly rows are de-duplicated
    a single time.  Other reports take the keys straight from the complete
    raw rows, where every task reduces its rows to a handful of keys before
    any shuffle.  Both give the same keys.  Numbering locations runs small
    jobs, so it happens only for a job that reads the locations.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, as_of: str, for_chill: bool):
        self._raw_history = tables.hourly_weather(spark, tables_dir)
        self._for_chill = for_chill
        self.stg_forecast = staging.stg_forecast(tables.forecast_5days(spark, tables_dir), as_of)

    @cached_property
    def stg_hourly_weather(self) -> DataFrame:
        return staging.stg_hourly_weather(self._raw_history)

    @cached_property
    def history_days(self) -> DataFrame:
        days = warehouse.daily_chill(staging.dated_history(self._raw_history))
        return days.persist(StorageLevel.MEMORY_AND_DISK) if self._for_chill else days

    @cached_property
    def _keys(self) -> DataFrame:
        if self._for_chill:
            return self.history_days.select(*LOCATION_KEY, F.col("date").cast("timestamp_ntz").alias("weather_time"))
        return staging.complete_readings(self._raw_history).select(*LOCATION_KEY, "weather_time")

    @cached_property
    def stg_locations(self) -> DataFrame:
        return staging.stg_locations(self._keys, self.stg_forecast)

    @cached_property
    def dim_location(self) -> DataFrame:
        return warehouse.dim_location(self.stg_locations)

    @cached_property
    def dim_date(self) -> DataFrame:
        return warehouse.dim_date(self._keys, self.stg_forecast)


def build_layers(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF, for_chill: bool = False) -> Layers:
    """Staging and dimensions over the raw tables in ``tables_dir``."""
    return Layers(spark, tables_dir, as_of, for_chill)


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stg_hourly_weather(tables.hourly_weather(spark, tables_dir))


def _observed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.observed_hours(tables.hourly_weather(spark, tables_dir))


def _forecast(spark: SparkSession, tables_dir: str, as_of: str) -> DataFrame:
    return staging.stg_forecast(tables.forecast_5days(spark, tables_dir), as_of)


# ---------------------------------------------------------------- staging


def stg_hourly_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete raw history with identical rows merged (reloads kept), stored as the staged history table."""
    return tables.stored(_history(spark, tables_dir), f"{STAGING}.stg_hourly_weather")


def stg_hourly_weather_one_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged history with one reading per location-hour, latest load winning, stored as the staged history table."""
    return tables.stored(_observed(spark, tables_dir), f"{STAGING}.stg_hourly_weather")


def stg_forecast(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Latest usable forecast revision per location-hour in the five-day horizon, stored as the staged forecast."""
    return tables.stored(_forecast(spark, tables_dir, as_of), f"{STAGING}.stg_forecast")


def latest_forecast_all_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-known forecast of every location-hour in the whole log."""
    return staging.latest_forecast_all_hours(tables.forecast_5days(spark, tables_dir))


def stg_locations(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Numbered locations surviving staging of history or forecast.

    The staged history and forecast are replaced first, and the location table is built from them.
    """
    return refresh.stage(tables.hourly_weather(spark, tables_dir), tables.forecast_5days(spark, tables_dir), as_of)[0]["stg_locations"]


# -------------------------------------------------------------- warehouse


def dim_location(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Location dimension, stored in the warehouse namespace."""
    return tables.stored(build_layers(spark, tables_dir, as_of).dim_location, f"{WAREHOUSE}.dim_location")


def dim_date(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Date dimension with calendar parts and padded weekday names, stored in the warehouse namespace."""
    return tables.stored(build_layers(spark, tables_dir, as_of).dim_date, f"{WAREHOUSE}.dim_date")


def _stored_dimensions(lay: Layers) -> tuple[DataFrame, DataFrame]:
    return (tables.stored(lay.dim_location, f"{WAREHOUSE}.dim_location"),
            tables.stored(lay.dim_date, f"{WAREHOUSE}.dim_date"))


def fact_spray_recommendation(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Hourly spraying advice for the staged five-day forecast.

    Both dimensions are stored first and the fact is built from the stored
    tables, so every fact id resolves in them; the fact is stored last.
    """
    lay = build_layers(spark, tables_dir, as_of)
    locations, dates = _stored_dimensions(lay)
    fact = warehouse.fact_spray_recommendation(lay.stg_forecast, locations, dates)
    return tables.stored(fact, f"{WAREHOUSE}.fact_spray_recommendation")


def fact_chill_units(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Daily chill units per location, every staged row counted.

    Both dimensions are stored first and the fact is built from the stored
    tables; the fact is stored last.
    """
    lay = build_layers(spark, tables_dir, as_of, for_chill=True)
    locations, dates = _stored_dimensions(lay)
    fact = warehouse.fact_chill_from_days(lay.history_days, locations, dates)
    return tables.stored(fact, f"{WAREHOUSE}.fact_chill_units")


def fact_chill_units_one_per_hour(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Daily chill units counting each location-hour once (latest load)."""
    lay = build_layers(spark, tables_dir, as_of)
    return warehouse.fact_chill_units(_observed(spark, tables_dir), lay.dim_location, lay.dim_date)


# ------------------------------------------------------------ chill reports


def monthly_chill_units(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Chill units per location and calendar month."""
    lay = build_layers(spark, tables_dir, as_of, for_chill=True)
    fact = warehouse.keyed_chill_days(lay.history_days, lay.dim_location, lay.dim_date)
    return chill.monthly_chill_units(fact, lay.dim_location, lay.dim_date)


def cumulative_chill_season(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Running chill units per location through each season starting 1 November."""
    lay = build_layers(spark, tables_dir, as_of, for_chill=True)
    fact = warehouse.keyed_chill_days(lay.history_days, lay.dim_location, lay.dim_date)
    return chill.cumulative_chill_season(fact, lay.dim_date)


def chill_requirement_date(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF,
                           threshold: float = chill.CHILL_REQUIREMENT) -> DataFrame:
    """Date each location first reached the chill requirement in each season."""
    return chill.chill_requirement_date(cumulative_chill_season(spark, tables_dir, as_of), threshold)


def chill_vs_last_season(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Running chill units of each location-day beside the same day of the season before."""
    return chill.chill_vs_last_season(cumulative_chill_season(spark, tables_dir, as_of))


def chill_outlook(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF,
                  requirement: float = chill.OUTLOOK_REQUIREMENT) -> DataFrame:
    """This season's chill units through the five-day forecast, and when the requirement is reached."""
    today = F.to_date(F.lit(as_of))
    season = tables.hourly_weather(spark, tables_dir).filter(
        (F.col("weather_time") >= midnight(season_start(today))) & (F.col("weather_time") < midnight(today)))
    observed = staging.observed_hours(season)
    return chill.chill_outlook(warehouse.daily_chill(observed).drop("hours"),
                               warehouse.daily_chill(_forecast(spark, tables_dir, as_of)).drop("hours"), requirement)


def seasonal_chill_totals(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF,
                          threshold: float = chill.CHILL_REQUIREMENT) -> DataFrame:
    """Chill units per location and season, and whether the requirement was met."""
    lay = build_layers(spark, tables_dir, as_of, for_chill=True)
    fact = warehouse.keyed_chill_days(lay.history_days, lay.dim_location, lay.dim_date)
    return chill.seasonal_chill_totals(fact, lay.dim_date, threshold)


# ------------------------------------------------------------ spray reports


def spray_hours_by_day(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Forecast hours per location, day and spraying class."""
    lay = build_layers(spark, tables_dir, as_of)
    fact = warehouse.keyed_spray_hours(lay.stg_forecast, lay.dim_location, lay.dim_date)
    return spray.spray_hours_by_day(fact, lay.dim_location, lay.dim_date)


def first_ideal_spray_hour(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """First ideal spraying hour of each location in the horizon."""
    return spray.first_ideal_spray_hour(_forecast(spark, tables_dir, as_of))


def spray_windows(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Maximal runs of consecutive good spraying hours."""
    return spray.spray_windows(_forecast(spark, tables_dir, as_of))


def spray_outlook_by_day(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Per location and horizon day: ideal and good hours, first good hour, longest good run."""
    return spray.spray_outlook_by_day(_forecast(spark, tables_dir, as_of))


def spray_class_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location-hours whose advice changed between first and latest revision."""
    return spray.spray_class_changes(tables.forecast_5days(spark, tables_dir))


def spray_advice_all_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advice on the best-known forecast of every location-hour."""
    return spray.spray_advice_all_hours(latest_forecast_all_hours(spark, tables_dir))


def spray_advice_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advice on every observed location-hour."""
    return spray.spray_advice_history(_observed(spark, tables_dir))


# --------------------------------------------------------- forecast reports


def forecast_revision_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature spread of each forecast location-hour across revisions."""
    return forecast.forecast_revision_spread(tables.forecast_5days(spark, tables_dir))


def forecast_vs_observed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast temperature error against observed history by lead day."""
    return forecast.forecast_vs_observed(tables.forecast_5days(spark, tables_dir),
                                         _observed(spark, tables_dir))


def forecast_bias_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast temperature error by location, lead day and local hour of day."""
    return forecast.forecast_vs_observed(tables.forecast_5days(spark, tables_dir), _observed(spark, tables_dir),
                                         by_hour_of_day=True)


def forecast_horizon_coverage(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Covered and missing horizon hours per forecast location."""
    raw = tables.forecast_5days(spark, tables_dir)
    return forecast.forecast_horizon_coverage(raw, staging.stg_forecast(raw, as_of), as_of)


# ---------------------------------------------------------- quality reports


def daily_weather_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily temperature, rain, wind and humidity summary per location."""
    return quality.daily_weather_summary(_observed(spark, tables_dir))


def location_day_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, hours and reloads per location and day of staged history."""
    return quality.location_day_coverage(staging.dated_history(tables.hourly_weather(spark, tables_dir)))


def late_history_rows(spark: SparkSession, tables_dir: str,
                      lateness_hours: int = quality.LATENESS_HOURS) -> DataFrame:
    """Raw history rows loaded late, per load and location."""
    return quality.late_history_rows(tables.hourly_weather(spark, tables_dir), lateness_hours)


def raw_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw table and load: rows, incomplete, repeated, locations, hours."""
    return quality.raw_quality_report({
        "hourly_weather": tables.hourly_weather(spark, tables_dir),
        "forecast_5days": tables.forecast_5days(spark, tables_dir),
    })


def quarantine_incomplete_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw history rows that staging drops, naming what is missing, stored in their own table."""
    return tables.stored(quality.quarantine_incomplete_history(tables.hourly_weather(spark, tables_dir)),
                         f"{STAGING}.quarantined_history")


def site_list_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates listed under differing names across the location lists."""
    return quality.site_list_conflicts(tables.weather_sites(spark, tables_dir))


# ------------------------------------------------------- climate and places


def climate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature and rain of each location by hour of day, month, season and overall."""
    return climate.climate_profile(_observed(spark, tables_dir))


def location_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which name each place carried when."""
    return places.name_history(tables.all_history(spark, tables_dir))


def estimated_missing_hours(spark: SparkSession, tables_dir: str, within_km: float = places.NEAR_KM) -> DataFrame:
    """Weather of the hours missing from each location's history, estimated from neighbours."""
    observed = _observed(spark, tables_dir).select(*LOCATION_KEY, "weather_time", *places.ESTIMATED)
    return places.estimate_missing_hours(tables.kept(observed, "observed"), within_km)


def rained_out_spray_windows(spark: SparkSession, tables_dir: str, drying_hours: int = rain.DRYING_HOURS) -> DataFrame:
    """Advised spraying windows of the whole forecast log with the rain spells that spoiled them."""
    windows = spray.spray_windows(latest_forecast_all_hours(spark, tables_dir))
    spells = rain.rain_spells(staging.observed_hours(tables.all_history(spark, tables_dir)))
    return rain.rained_out_windows(windows, spells, drying_hours)


# ---------------------------------------------------------------- sketches


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate temperature percentiles per location of staged history."""
    return approx.approx_temperature_quantiles(_history(spark, tables_dir))


def approx_hours_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and estimated distinct location-hours per city name."""
    return approx.approx_hours_per_city(tables.hourly_weather(spark, tables_dir))


def heavy_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City names holding a large share of raw history."""
    return approx.heavy_cities(tables.hourly_weather(spark, tables_dir))


# ---------------------------------------------------------------- requests


def backfill_requests(spark: SparkSession, tables_dir: str, years=BACKFILL_YEARS) -> DataFrame:
    """Archive requests per listed backfill location and month."""
    return requests.backfill_requests(tables.weather_sites(spark, tables_dir), list(years))


def daily_requests(spark: SparkSession, tables_dir: str, as_of: str = DAILY_AS_OF) -> DataFrame:
    """Requests for yesterday's hours per listed daily location."""
    return requests.daily_requests(tables.weather_sites(spark, tables_dir), as_of)


def forecast_requests(spark: SparkSession, tables_dir: str, days: int = requests.FORECAST_DAYS) -> DataFrame:
    """Five-day forecast requests per listed forecast location."""
    return requests.forecast_requests(tables.weather_sites(spark, tables_dir), days)


def catchup_daily_requests(spark: SparkSession, tables_dir: str, as_of: str = CATCHUP_AS_OF) -> DataFrame:
    """Daily requests for every day missed since each location's last loaded day."""
    return requests.catchup_daily_requests(tables.weather_sites(spark, tables_dir),
                                           tables.hourly_weather(spark, tables_dir), as_of)


# --------------------------------------------------------------- responses


def screen_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load outcome and hour count of every landed response."""
    return responses.screen_responses(tables.api_responses(spark, tables_dir))


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed requests per city and load outcome."""
    return responses.load_audit(screen_responses(spark, tables_dir))


def run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load run: outcomes, readings and whether it may be written."""
    return responses.run_status(screen_responses(spark, tables_dir))


def retry_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose latest landed response was not usable."""
    return responses.retry_requests(tables.api_responses(spark, tables_dir))


def raw_table(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Path of the raw table ``name`` (history or forecast) that every load of the feed in ``tables_dir`` appends to."""
    return f"{shared_dir(spark)}/raw/{zlib.crc32(tables_dir.rstrip('/').encode()):08x}/{name}"


def _load(spark: SparkSession, tables_dir: str, run_kind: str, load_at: str, target: str | None) -> DataFrame:
    path = target or raw_table(spark, tables_dir, "forecast" if run_kind == "forecast" else "history")
    return loads.load_responses(tables.api_responses(spark, tables_dir), run_kind, load_at, path).readings


def load_daily_history(spark: SparkSession, tables_dir: str, load_at: str = LOAD_AT,
                       target: str | None = None) -> DataFrame:
    """Append the readings of landed daily runs to raw history, one unit per run."""
    return _load(spark, tables_dir, "daily", load_at, target)


def load_history_backfill(spark: SparkSession, tables_dir: str, load_at: str = LOAD_AT,
                          target: str | None = None) -> DataFrame:
    """Append the readings of landed backfill runs to raw history, one unit per run."""
    return _load(spark, tables_dir, "backfill", load_at, target)


def load_forecast_revision(spark: SparkSession, tables_dir: str, load_at: str = LOAD_AT,
                           target: str | None = None) -> DataFrame:
    """Append landed forecast runs to the raw forecast log as one revision."""
    return _load(spark, tables_dir, "forecast", load_at, target)


def current_weather_load(spark: SparkSession, tables_dir: str, load_at: str = LOAD_AT,
                         target: str | None = None) -> DataFrame:
    """Append decoded current-weather snapshots to the weather_data table and read them back."""
    decoded = responses.current_weather(tables.weather_snapshots(spark, tables_dir), load_at)
    path = target or scratch_path(spark, "weather_data")
    decoded.drop("latitude", "longitude").write.mode("append").parquet(path)
    return spark.read.schema(schemas.WEATHER_DATA).parquet(path)


def latest_current_weather(spark: SparkSession, tables_dir: str, load_at: str = LOAD_AT) -> DataFrame:
    """Newest current-weather snapshot per requested location."""
    return responses.latest_current_weather(
        responses.current_weather(tables.weather_snapshots(spark, tables_dir), load_at))


# --------------------------------------------------------------- refreshes


def refresh_staging(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Rebuild the three staging tables; report each table's row count."""
    return refresh.refresh_staging(tables.hourly_weather(spark, tables_dir),
                                   tables.forecast_5days(spark, tables_dir), as_of)


def refresh_warehouse(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Rebuild staging, then report the rebuild of the four warehouse tables from it."""
    return nightly_refresh(spark, tables_dir, as_of).filter(~F.col("table_name").startswith("stg_"))


def nightly_refresh(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Rebuild staging then the warehouse in one ordered run; report all seven tables."""
    return refresh.nightly_refresh(tables.hourly_weather(spark, tables_dir),
                                   tables.forecast_5days(spark, tables_dir), as_of)


# ----------------------------------------------------------------- nightly


def _load_nights(spark: SparkSession, tables_dir: str, nights, target: str | None) -> nightly.NightlyReport:
    replies = tables.service_replies(spark, tables_dir)
    return nightly.load_nights(tables.weather_sites(spark, tables_dir), list(nights),
                               lambda planned: fetch.recorded_answers(planned, replies),
                               target or scratch_path(spark, "nightly"))


def _grown_tables(spark: SparkSession, tables_dir: str, nights, target: str | None) -> tuple[DataFrame, DataFrame]:
    """Raw history and the raw forecast log with the rows of ``nights`` appended."""
    added = _load_nights(spark, tables_dir, nights, target)
    return (tables.hourly_weather(spark, tables_dir).unionByName(added.history.readings),
            tables.forecast_5days(spark, tables_dir).unionByName(added.forecast.readings))


def nightly_ingest(spark: SparkSession, tables_dir: str, nights=NIGHTS, target: str | None = None) -> DataFrame:
    """Ask for yesterday's hours and the forecast of every listed location; the rows appended, with their raw table.

    Recorded replies stand in for the service; ``fetch.fetch_http`` asks the live one.
    """
    added = _load_nights(spark, tables_dir, nights, target)
    return added.history.readings.withColumn("target", F.lit("history")).unionByName(
        added.forecast.readings.withColumn("target", F.lit("forecast")))


def nightly_run(spark: SparkSession, tables_dir: str, nights=NIGHTS, as_of: str = NIGHTLY_AS_OF,
                target: str | None = None) -> DataFrame:
    """Load the nights, rebuild staging and warehouse from the grown raw tables, and report all nine tables."""
    return nightly.rebuild(*_grown_tables(spark, tables_dir, nights, target), as_of)


def spray_advice_verification(spark: SparkSession, tables_dir: str, nights=NIGHTS,
                              target: str | None = None) -> DataFrame:
    """Spraying advice of every forecast against that of the observed weather, by lead day, after the nightly loads."""
    history, forecasts = _grown_tables(spark, tables_dir, nights, target)
    return spray.spray_advice_verification(forecasts, staging.observed_hours(history))


# ------------------------------------------------------------------ repair


def _repair(spark: SparkSession, tables_dir: str, target: str | None) -> repair.RepairReport:
    replies = tables.archive_replies(spark, tables_dir)
    return repair.repair_history(
        tables.weather_sites(spark, tables_dir), tables.all_history(spark, tables_dir),
        lambda asked, call: fetch.recorded_calls(asked, replies, call), target or scratch_path(spark, "repair"), *REPAIRED, REPAIR_AT)


def history_gap_repair(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Hours that were missing at backfill locations and that the archive had, with the call that brought them.

    Recorded replies stand in for the archive; ``fetch.fetch_http`` asks the live one.
    """
    return _repair(spark, tables_dir, target).readings


def season_repair_run(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Repair raw history, rebuild staged history and daily chill from it, and compare each location's season."""
    raw = tables.all_history(spark, tables_dir)
    repaired = raw.unionByName(_repair(spark, tables_dir, target).readings.drop("call"))
    staged = tables.stored(staging.observed_hours(repaired), f"{STAGING}.stg_hourly_weather")
    tables.stored(warehouse.daily_chill(staged), f"{WAREHOUSE}.daily_chill")
    return repair.compare_seasons(staging.observed_hours(raw), staged, *SEASON)


# ------------------------------------------------------------- incremental


def incremental_stg_hourly_weather(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Stage only loads newer than those already staged at ``target``."""
    path = target or scratch_path(spark, "stg_hourly_weather")
    raw = tables.hourly_weather(spark, tables_dir)
    incremental.stage_new_loads(raw, path)
    return incremental.read_staged(spark, path)


def merge_history_upsert(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge raw history loads into a table keyed by location and hour."""
    path = target or scratch_path(spark, "history_by_hour")
    incremental.merge_loads(tables.hourly_weather(spark, tables_dir), path)
    return incremental.read_keyed(spark, path)


def incremental_daily_chill(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Recompute daily chill totals of the location-days touched by new loads."""
    path = target or scratch_path(spark, "daily_chill")
    raw = tables.hourly_weather(spark, tables_dir)
    incremental.refresh_daily_chill(raw, path)
    return incremental.read_daily_chill(spark, path)


# --------------------------------------------------------------- streaming


def _landed(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The files of raw table ``name`` in ``tables_dir`` as a stream.

    The table may be one file or a folder of files; the bracket makes the
    path a pattern, which a stream may read in either case.
    """
    tables.allow_repeated_keys(spark)
    path = tables.table_path(tables_dir, f"{name[:-1]}[{name[-1]}]")
    return file_stream(spark, path, schemas.RAW_TABLES[name], max_files_per_trigger=max_files_per_trigger)


def stream_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome counts kept current by a stream over the landed responses."""
    sink = scratch_path(spark, "load_audit")
    monitors.stream_load_audit(_landed(spark, tables_dir, "api_responses"), sink,
                               scratch_path(spark, "load_audit-progress"))
    return monitors.read_load_audit(spark, sink)


def stream_latest_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest forecast table kept current by a stream over the forecast log."""
    table = scratch_path(spark, "latest_forecast")
    monitors.stream_latest_forecast(_landed(spark, tables_dir, "forecast_5days"), table,
                                    scratch_path(spark, "latest_forecast-progress"))
    return incremental.read_keyed(spark, table)


def stream_daily_chill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily chill totals kept current by a stream over raw history."""
    staged = scratch_path(spark, "chill-staged")
    table = scratch_path(spark, "chill")
    chill_stream.stream_daily_chill(_landed(spark, tables_dir, "hourly_weather"), staged, table,
                                    scratch_path(spark, "chill-progress"))
    return chill_stream.read_daily_chill(spark, table)


def _history_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _landed(spark, tables_dir, "hourly_weather").unionByName(_landed(spark, tables_dir, "catchup_history"))


def silent_locations(spark: SparkSession, tables_dir: str, after_hours: int = alerts.SILENT_AFTER_HOURS,
                     target: str | None = None) -> DataFrame:
    """Locations whose history loads stayed away for too long, from a stream over raw history."""
    base = target or scratch_path(spark, "reports")
    monitors.stream_reports(_landed(spark, tables_dir, "hourly_weather"), f"{base}/reports", f"{base}/progress")
    return alerts.silences(monitors.read_reports(spark, f"{base}/reports"), after_hours)


def rain_spells(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Rain spells of each location, from a table of observed hours that streams over both histories keep current."""
    base = target or scratch_path(spark, "rain")
    monitors.stream_observed_hours(_history_streams(spark, tables_dir), f"{base}/hours", f"{base}/progress")
    return rain.rain_spells(incremental.read_keyed(spark, f"{base}/hours"))


def forecast_miss_alerts(spark: SparkSession, tables_dir: str, degrees: float = alerts.MISS_DEGREES,
                         target: str | None = None) -> DataFrame:
    """Observed hours that departed clearly from the last forecast issued before them, from streams over both sides."""
    base = target or scratch_path(spark, "misses")
    monitors.stream_observed_hours(_history_streams(spark, tables_dir), f"{base}/hours", f"{base}/hours-progress")
    monitors.stream_issued_forecasts(_landed(spark, tables_dir, "forecast_5days"), f"{base}/issued", f"{base}/issued-progress")
    return alerts.forecast_misses(incremental.read_keyed(spark, f"{base}/issued"), incremental.read_keyed(spark, f"{base}/hours"), degrees)


def incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings appended by the ingest stream over landed responses, with their target table."""
    base = scratch_path(spark, "ingest")
    paths = {name: f"{base}/{name}" for name in ("history", "forecast", "quarantine")}
    ingest.incremental_ingest(_landed(spark, tables_dir, "api_responses"), paths, f"{base}/progress")
    return ingest.read_ingested(spark, paths)


# ------------------------------------------------------------------ fetch


def fetch_responses(spark: SparkSession, tables_dir: str, as_of: str = DAILY_AS_OF, years=BACKFILL_YEARS,
                    target: str | None = None) -> DataFrame:
    """Plan the daily, forecast and backfill runs and land one response per request.

    Offline, requests are answered from the responses already landed in
    ``tables_dir``; ``fetch.fetch_http`` is the drop-in transport for the
    live service.
    """
    sites = tables.weather_sites(spark, tables_dir)
    landed = tables.api_responses(spark, tables_dir)
    runs = [
        fetch.with_response_ids(requests.daily_requests(sites, as_of), "daily", 1),
        fetch.with_response_ids(requests.forecast_requests(sites), "forecast", 2),
        fetch.with_response_ids(requests.backfill_requests(sites, list(years)), "backfill", 3),
    ]
    planned = runs[0].unionByName(runs[1]).unionByName(runs[2])
    return fetch.land(fetch.replay_landed(planned, landed), target or scratch_path(spark, "landed"))


def backfill_retry_rounds(spark: SparkSession, tables_dir: str, years=BACKFILL_YEARS, load_at: str = LOAD_AT,
                          max_rounds: int = backfill.MAX_ROUNDS) -> DataFrame:
    """Backfill month by month in rounds, retrying failed months, answered from landed responses."""
    sites = tables.weather_sites(spark, tables_dir)
    base = scratch_path(spark, "backfill")
    return backfill.backfill_in_rounds(
        requests.backfill_requests(sites, list(years)),
        backfill.replay_transport(tables.api_responses(spark, tables_dir)),
        f"{base}/landed", f"{base}/history", load_at, max_rounds=max_rounds,
    )


def history_database_roundtrip(spark: SparkSession, tables_dir: str, url: str, table: str = "stg_hourly_weather",
                               num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Write staged history to a database table at ``url`` and read it back in parallel ranges.

    The database must be reachable by every executor.
    """
    return jdbc.round_trip(_history(spark, tables_dir), url, table, "weather_time", num_partitions,
                           properties)
