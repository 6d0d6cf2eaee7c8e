"""End-to-end loaders on a replay transport, and the skip option for malformed responses."""

from __future__ import annotations

from conftest import data_dir
from fieldcast.operators import responses as ops
from fieldcast.plans import ingest
from fieldcast.sources import tables

LOAD_AT = "2027-01-01 01:00:00"


def test_forecast_load_from_replayed_responses(spark, tmp_path):
    tables_dir = data_dir("odd")
    sites = tables.weather_sites(spark, tables_dir)
    landed = tables.api_responses(spark, tables_dir)
    report = ingest.ingest_forecast(sites, 7, ingest.replay(landed), str(tmp_path / "landed"),
                                    str(tmp_path / "forecast"), LOAD_AT)
    rows = report.readings.collect()
    assert report.outcomes.count() > 0
    if report.blocked_runs.count():
        assert rows == []
        report = ingest.ingest_forecast(sites, 8, ingest.replay(landed), str(tmp_path / "landed"),
                                        str(tmp_path / "forecast"), LOAD_AT, on_malformed="skip")
        rows = report.readings.collect()
        assert rows
    assert all(str(r.inserted_at) == LOAD_AT for r in rows)
    listed = {(r.city, r.latitude, r.longitude) for r in sites.filter("loader = 'forecast'").collect()}
    assert {(r.city, r.latitude, r.longitude) for r in rows} <= listed
    again = ingest.ingest_forecast(sites, 8, ingest.replay(landed), str(tmp_path / "landed"),
                                   str(tmp_path / "forecast"), LOAD_AT, on_malformed="skip")
    assert again.readings.count() == len(rows)


def test_skip_keeps_good_responses_of_blocked_runs(spark):
    landed = tables.api_responses(spark, data_dir("odd"))
    blocked, _ = ops.loadable_readings(landed, LOAD_AT)
    skipped, none = ops.loadable_readings(landed, LOAD_AT, on_malformed="skip")
    ok_hours = ops.screen_responses(landed).filter("outcome = 'ok'").agg({"n_hours": "sum"}).first()[0]
    assert skipped.count() == ok_hours
    assert blocked.count() < skipped.count() and none.count() == 0
