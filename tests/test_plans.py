"""Plan checks: filters reach the scan, ids never use a one-partition window."""

from __future__ import annotations

import re

from conftest import data_dir
from fieldcast.operators import warehouse
from fieldcast.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_forecast_horizon_filter_reaches_scan(spark):
    plan = _plan(jobs.staging.stg_forecast(jobs.tables.forecast_5days(spark, data_dir("sf0.001")), jobs.RUN_AS_OF))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and "weather_time" in scan[0].split("PushedFilters")[1]


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.approx_hours_per_city(spark, data_dir("sf0.001")))
    read_schema = [line for line in plan.splitlines() if "FileScan parquet" in line][0].split("ReadSchema: ")[1]
    assert "temperature" not in read_schema and "inserted_at" not in read_schema


def test_fact_ids_come_from_range_partitions(spark):
    """Fact rows are numbered after a range exchange on the fact order.

    The only one-partition exchanges left feed the bounded inputs: the date
    dimension and the per-partition row counts of the two numberings.
    """
    lay = jobs.build_layers(spark, data_dir("sf0.001"), for_chill=True)
    plan = _plan(warehouse.fact_chill_from_days(lay.history_days, lay.dim_location, lay.dim_date))
    assert re.search(r"rangepartitioning\(location_id#\d+L ASC NULLS LAST, date_id", plan)
    single = set(re.findall(r"Exchange SinglePartition, ENSURE_REQUIREMENTS, \[plan_id=(\d+)\]", plan))
    assert len(single) <= 3


def test_no_python_in_staging_and_warehouse(spark):
    lay = jobs.build_layers(spark, data_dir("sf0.001"))
    plan = _plan(warehouse.fact_spray_recommendation(lay.stg_forecast, lay.dim_location, lay.dim_date))
    assert "Python" not in plan and "ArrowEval" not in plan


def _parse_sites(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "parseJson(" in line]


def test_each_body_is_parsed_once_per_pass(spark):
    """No filter on the outcome is pushed below the parse, where it would parse once per use.

    Every operator that parses does so once, and no filter parses at all.
    """
    from fieldcast.operators import responses
    from fieldcast.sources import tables

    landed = tables.api_responses(spark, data_dir("sf0.001"))
    readings, _ = responses.loadable_readings(landed, "2027-01-01 01:00:00")
    snapshots = responses.current_weather(tables.weather_snapshots(spark, data_dir("sf0.001")), "2027-01-01 01:00:00")
    for df in (responses.explode_readings(responses.screen(landed)), readings, snapshots):
        sites = _parse_sites(_plan(df))
        assert sites
        for line in sites:
            assert line.count("parseJson(") == 1 and "Filter" not in line


def test_one_row_per_hour_takes_one_shuffle(spark):
    raw_history = jobs.tables.hourly_weather(spark, data_dir("sf0.001"))
    raw_forecast = jobs.tables.forecast_5days(spark, data_dir("sf0.001"))
    for df in (jobs.staging.observed_hours(raw_history), jobs.staging.stg_forecast(raw_forecast, jobs.RUN_AS_OF)):
        plan = _plan(df)
        assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1 and "WindowGroupLimit" in plan


def test_reading_a_load_back_parses_no_body(spark, tmp_path):
    from fieldcast.plans import loads
    from fieldcast.sources import tables
    from fieldcast.streaming import monitors

    landed = tables.api_responses(spark, data_dir("sf0.001"))
    report = loads.load_responses(landed, "daily", "2027-01-01 01:00:00", str(tmp_path / "raw"))
    for df in (report.readings, report.outcomes, report.blocked_runs):
        assert not _parse_sites(_plan(df))
    counted = _parse_sites(_plan(monitors.outcome_counts(landed)))
    assert counted and all(line.count("parseJson(") == 1 for line in counted)


def test_merging_copies_keeps_no_rows_in_scan_tasks(spark):
    """Rows are dealt out before anything aggregates them, and daily reports on them shuffle no second time."""
    raw = jobs.tables.hourly_weather(spark, data_dir("sf0.001")).filter("city <> ''")  # a plan of its own, not one cached before
    per_load = jobs.quality.raw_quality_report({"raw": raw}).select("inserted_at", "repeated", "first_hour")
    for df in (jobs.staging.stg_hourly_weather(raw), per_load):
        below = _plan(df).split("REPARTITION_BY_COL")[1].split("FileScan")[0]
        assert "Aggregate" not in below
    dated = jobs.staging.dated_history(raw)
    for df in (warehouse.daily_chill(dated), jobs.quality.location_day_coverage(dated)):
        assert len(re.findall(r"Exchange hashpartitioning", _plan(df))) == 1


def test_rows_per_task_stay_bounded_as_history_grows(spark, monkeypatch):
    """More rows are dealt out over more tasks than the session's shuffle partitions, with the same result."""
    hour = "timestamp_ntz'2026-01-01 00:00:00' + make_dt_interval(0, id div 2)"  # every hour comes twice
    raw = spark.range(2000).selectExpr(
        "concat('Farm ', id div 200) as city", "30D + id div 200 as latitude", "31D + id div 200 as longitude",
        f"{hour} as weather_time", "5.0D as temperature", "2.0D as windspeed", "60.0D as humidity", "1010.0D as pressure",
        "0.0D as cloudcover", "0.0D as precipitation", "timestamp_ntz'2026-06-01 01:00:00' as inserted_at")
    monkeypatch.setattr(jobs.staging, "ROWS_PER_TASK", 100)
    for step in (jobs.staging.stg_hourly_weather, jobs.staging.observed_hours):
        merged = step(raw)
        assert merged.rdd.getNumPartitions() == 20
        assert merged.count() == merged.select("weather_time").distinct().count() == 1000


def test_touched_days_join_totals_instead_of_hours(spark):
    """Hourly rows are dealt out once; only daily totals meet the list of touched days."""
    from fieldcast.plans import incremental

    raw = jobs.tables.hourly_weather(spark, data_dir("sf0.001"))
    days = jobs.staging.with_date(raw).select(*jobs.LOCATION_KEY, "date").distinct()
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with many days
    try:
        above, below = _plan(incremental.chill_of_days(raw, days)).split("Join", 1)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert "Aggregate" not in above and below.index("Aggregate") < below.index("REPARTITION_BY_COL")
