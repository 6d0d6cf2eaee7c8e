"""End-to-end loaders: plan the requests, fetch and land the responses, load the readings.

``ingest_history`` backfills calendar months, ``ingest_daily`` appends
yesterday's hours and ``ingest_forecast`` appends one forecast revision.
Each is one load run: its responses are landed once under its run id, then
screened and decoded, and its readings are appended to the raw table as one
storage partition stamped with one load time.  A transport is any function
from tagged requests to landed-response rows: ``fetch.fetch_http`` for the
live service, or a replay of responses landed earlier.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from fieldcast.plans import loads
from fieldcast.sources import fetch, requests

Transport = Callable[[DataFrame], DataFrame]


def _run(planned: DataFrame, run_kind: str, run_id: int, transport: Transport, landing_path: str,
         table_path: str, load_at: str, on_malformed: str) -> loads.LoadReport:
    tagged = fetch.with_response_ids(planned, run_kind, run_id)
    landed = fetch.land(transport(tagged), landing_path)
    return loads.load_responses(landed.filter(landed["run_id"] == run_id), run_kind, load_at, table_path,
                                on_malformed)


def ingest_history(sites: DataFrame, years: list[int], run_id: int, transport: Transport, landing_path: str,
                   table_path: str, load_at: str, on_malformed: str = "block") -> loads.LoadReport:
    """Backfill raw history month by month for the listed backfill locations."""
    return _run(requests.backfill_requests(sites, years), "backfill", run_id, transport, landing_path,
                table_path, load_at, on_malformed)


def ingest_daily(sites: DataFrame, as_of, run_id: int, transport: Transport, landing_path: str,
                 table_path: str, load_at: str, on_malformed: str = "block") -> loads.LoadReport:
    """Append yesterday's hours of the listed daily locations to raw history."""
    return _run(requests.daily_requests(sites, as_of), "daily", run_id, transport, landing_path, table_path,
                load_at, on_malformed)


def ingest_forecast(sites: DataFrame, run_id: int, transport: Transport, landing_path: str, table_path: str,
                    load_at: str, days: int = requests.FORECAST_DAYS,
                    on_malformed: str = "block") -> loads.LoadReport:
    """Append one revision of the forecast of the listed forecast locations to the raw log."""
    return _run(requests.forecast_requests(sites, days), "forecast", run_id, transport, landing_path,
                table_path, load_at, on_malformed)


def replay(landed: DataFrame, attempt: int = 1) -> Transport:
    """A transport answering each request with its ``attempt``-th landed response."""
    def call(tagged: DataFrame) -> DataFrame:
        return fetch.replay_landed(tagged, landed, attempt)
    return call
