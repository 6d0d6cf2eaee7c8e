"""Whole-pipeline properties: refreshes repeat exactly, ids resolve, totals stay in range."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from fieldcast.operators import staging, warehouse
from fieldcast.plans import jobs, refresh
from fieldcast.sources import tables

WAREHOUSE_TABLES = ["dim_location", "dim_date", "fact_spray_recommendation", "fact_chill_units"]
STAGING_TABLES = ["stg_hourly_weather", "stg_forecast", "stg_locations"]


def _snapshot(spark, ns, names):
    return {n: [tuple(r) for r in spark.table(f"{ns}.{n}").collect()] for n in names}


def test_refresh_twice_gives_equal_tables_and_ids_resolve(spark):
    tables_dir = data_dir("odd")
    raw_h, raw_f = tables.hourly_weather(spark, tables_dir), tables.forecast_5days(spark, tables_dir)
    refresh.nightly_refresh(raw_h, raw_f, jobs.RUN_AS_OF, "p_staging", "p_dwh")
    first = {**_snapshot(spark, "p_staging", STAGING_TABLES), **_snapshot(spark, "p_dwh", WAREHOUSE_TABLES)}
    refresh.nightly_refresh(raw_h, raw_f, jobs.RUN_AS_OF, "p_staging", "p_dwh")
    second = {**_snapshot(spark, "p_staging", STAGING_TABLES), **_snapshot(spark, "p_dwh", WAREHOUSE_TABLES)}
    for name in first:
        assert_same_rows(second[name], first[name])
    for fact in ("fact_spray_recommendation", "fact_chill_units"):
        f = spark.table(f"p_dwh.{fact}")
        assert f.join(spark.table("p_dwh.dim_location"), "location_id", "left_anti").count() == 0
        assert f.join(spark.table("p_dwh.dim_date"), "date_id", "left_anti").count() == 0
    ids = [r[0] for r in spark.table("p_dwh.fact_chill_units").select("chill_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_chill_totals_in_range(spark):
    history = staging.stg_hourly_weather(tables.hourly_weather(spark, data_dir("odd")))
    days = warehouse.daily_chill(history)
    bad = days.filter(
        (F.col("total_chill_units") < 0) | (F.col("total_chill_units") > F.col("hours"))
        | ((F.col("total_chill_units") * 2) != F.floor(F.col("total_chill_units") * 2))
    )
    assert bad.count() == 0


def test_partition_count_changes_nothing(spark):
    tables_dir = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            lay = jobs.build_layers(spark, tables_dir, for_chill=True)
            fact = warehouse.fact_chill_from_days(lay.history_days, lay.dim_location, lay.dim_date)
            results.append([tuple(r) for r in fact.collect()])
        assert_same_rows(results[0], results[1])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
