"""Refresh jobs: rebuild staging, then the warehouse, as stored tables.

Each layer is written to catalog tables and the next layer reads those
tables back, so lineage is cut at every layer (a lost executor never forces
a recomputation from the raw tables) and every staged table is computed
once even though several later tables read it.  Replacing a table is an
overwrite, so rerunning after a stop yields the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldcast.operators import staging, warehouse
from fieldcast.sources.tables import replace_table

STAGING = "staging"
WAREHOUSE = "dwh"


def _report(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def stage(raw_history: DataFrame, raw_forecast: DataFrame, as_of, namespace: str = STAGING) -> tuple[dict, list]:
    """Replace the staging tables; return the versions written and their row counts."""
    built, counts = {}, []
    for name, build in (
        ("stg_hourly_weather", lambda: staging.stg_hourly_weather(raw_history)),
        ("stg_forecast", lambda: staging.stg_forecast(raw_forecast, as_of)),
        ("stg_locations", lambda: staging.stg_locations(built["stg_hourly_weather"], built["stg_forecast"])),
    ):
        built[name], n = replace_table(build(), f"{namespace}.{name}")
        counts.append((name, n))
    return built, counts


def _model(staged: dict, namespace: str) -> list:
    """Replace both dimensions, then both facts; return the row counts."""
    history, forecast, built, counts = staged["stg_hourly_weather"], staged["stg_forecast"], {}, []
    for name, build in (
        ("dim_location", lambda: warehouse.dim_location(staged["stg_locations"])),
        ("dim_date", lambda: warehouse.dim_date(history, forecast)),
        ("fact_spray_recommendation",
         lambda: warehouse.fact_spray_recommendation(forecast, built["dim_location"], built["dim_date"])),
        ("fact_chill_units", lambda: warehouse.fact_chill_units(history, built["dim_location"], built["dim_date"])),
    ):
        built[name], n = replace_table(build(), f"{namespace}.{name}")
        counts.append((name, n))
    return counts


def refresh_staging(raw_history: DataFrame, raw_forecast: DataFrame, as_of, namespace: str = STAGING) -> DataFrame:
    """Replace the three staging tables; return each table's written row count.

    The location table is built from the two staging tables just written.
    """
    return _report(raw_history.sparkSession, stage(raw_history, raw_forecast, as_of, namespace)[1])


def refresh_warehouse(spark: SparkSession, staging_ns: str = STAGING, namespace: str = WAREHOUSE) -> DataFrame:
    """Replace both dimensions, then both facts, from the staging tables.

    The facts are built from the dimension tables as written, so every fact
    id resolves in the new dimensions.
    """
    staged = {name: spark.table(f"{staging_ns}.{name}") for name in ("stg_hourly_weather", "stg_forecast", "stg_locations")}
    return _report(spark, _model(staged, namespace))


def nightly_refresh(raw_history: DataFrame, raw_forecast: DataFrame, as_of,
                    staging_ns: str = STAGING, namespace: str = WAREHOUSE) -> DataFrame:
    """Rebuild staging and then the warehouse from it in one ordered run."""
    staged, counts = stage(raw_history, raw_forecast, as_of, staging_ns)
    return _report(raw_history.sparkSession, counts + _model(staged, namespace))
