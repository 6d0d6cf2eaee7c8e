"""Replacing tables while other runs read and replace them, and streams over tables of many files."""

from concurrent.futures import ThreadPoolExecutor

from conftest import assert_same_rows, data_dir

from fieldcast.plans import jobs
from fieldcast.sources import tables


def test_overlapping_replacements_keep_their_own_version(spark):
    before = tables.stored(spark.range(3).toDF("n"), "layer_test.numbers")
    after = tables.stored(spark.range(5).toDF("n"), "layer_test.numbers")
    assert (before.count(), after.count(), spark.table("layer_test.numbers").count()) == (3, 5, 5)


def test_warehouse_jobs_can_run_at_once(spark):
    names = ["fact_chill_units", "fact_spray_recommendation", "refresh_warehouse"]
    run = lambda name: getattr(jobs, name)(spark, data_dir("sf0.001")).collect()
    alone = [run(n) for n in names]
    with ThreadPoolExecutor(3) as pool:
        for want, got in zip(alone, pool.map(run, names)):
            assert_same_rows(got, want)


def test_streams_read_tables_of_many_files(spark, tmp_path):
    for name in ("api_responses", "forecast_5days", "hourly_weather"):
        tables.read_raw(spark, data_dir("sf0.001"), name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for name in ("stream_load_audit", "stream_latest_forecast", "stream_daily_chill"):
        job = getattr(jobs, name)
        assert_same_rows(job(spark, str(tmp_path)).collect(), job(spark, data_dir("sf0.001")).collect())
    assert jobs.incremental_ingest(spark, str(tmp_path)).count() == jobs.incremental_ingest(spark, data_dir("sf0.001")).count() > 0
