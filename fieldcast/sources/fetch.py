"""Fetching responses for a request table, and landing them for the loads.

Three transports share one output shape (the landed-response columns):

* ``fetch_http`` calls the weather service from the executors.  Requests
  are spread over a fixed number of partitions; each task works through its
  share one call at a time, waits ``pause_s`` after every successful call
  and gives up on a call after ``timeout_s``.  The request rate is thus
  bounded by ``partitions / pause_s`` however large the request table is.
  A failed call affects only its own request.
* ``replay_landed`` answers requests from responses landed earlier, which
  is how the pipelines are exercised offline: attempt ``k`` of a request
  gets the ``k``-th landed response of the same request, if there is one.
* ``recorded_answers`` answers them from a table of what the service replied
  on given nights, late and missing replies included.

The result should be written once (``land``) before any load reads it, so
that no later action fetches again.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldcast.sources.schemas import API_RESPONSES

REQUEST_COLUMNS = ["run_id", "run_kind", "endpoint", "city", "latitude", "longitude", "start_date", "end_date",
                   "forecast_days", "variables", "timezone"]
# Columns that identify one request across runs; nulls compare equal.
REQUEST_KEY = ["run_kind", "endpoint", "city", "latitude", "longitude", "start_date", "end_date", "forecast_days"]

PAUSE_S = 2.0
TIMEOUT_S = 30.0

# Sends one request (its columns by name) within a time limit in seconds; returns status and body.
Call = Callable[[dict, float], tuple[int, str]]


def _query(row) -> dict:
    params = {"latitude": row["latitude"], "longitude": row["longitude"], "hourly": row["variables"],
              "timezone": row["timezone"]}
    if pd.notna(row["forecast_days"]):
        params["forecast_days"] = int(row["forecast_days"])
    if pd.notna(row["start_date"]):
        params["start_date"] = str(row["start_date"])
        params["end_date"] = str(row["end_date"])
    return params


def http_call(base_urls: dict[str, str]) -> Call:
    """A call to the weather service; ``base_urls`` maps endpoint names to URLs."""
    def call(request: dict, timeout_s: float) -> tuple[int, str]:
        deadline = time.monotonic() + timeout_s
        url = base_urls[request["endpoint"]] + "?" + urllib.parse.urlencode(_query(request))
        try:
            answer = urllib.request.urlopen(url, timeout=timeout_s)
        except urllib.error.HTTPError as exc:
            answer = exc
        with answer:
            parts = []
            while part := answer.read1(1 << 16):
                parts.append(part)
                if time.monotonic() > deadline:  # the socket's own limit starts anew with every packet
                    raise TimeoutError(f"no whole answer within {timeout_s:g} s")
            return answer.status, b"".join(parts).decode("utf-8", "replace")
    return call


def _paced(call: Call, pause_s: float, timeout_s: float):
    def work(batches):
        for pdf in batches:
            out = []
            for request in pdf.to_dict("records"):
                status, body, error = None, None, None
                try:
                    status, body = call(request, timeout_s)
                except Exception as exc:  # whatever goes wrong stays with this request
                    error = str(exc) or type(exc).__name__
                out.append({"status": status, "body": body, "error": error,
                            "fetched_at": pd.Timestamp.now().floor("us")})
                if status == 200:
                    time.sleep(pause_s)
            got = pd.DataFrame(out, columns=["status", "body", "error", "fetched_at"])
            yield pd.concat([pdf.reset_index(drop=True), got], axis=1)
    return work


def fetch_each(requests: DataFrame, call: Call, partitions: int, pause_s: float = PAUSE_S,
               timeout_s: float = TIMEOUT_S) -> DataFrame:
    """Send every request with ``call``, one at a time in each of ``partitions`` tasks.

    Each row of ``requests`` needs the request columns plus ``response_id``.
    ``call`` takes a request and the time limit and returns status and body;
    what it raises becomes that request's ``error``.
    """
    schema = (
        "response_id bigint, run_id bigint, run_kind string, endpoint string, city string, latitude double, "
        "longitude double, start_date date, end_date date, forecast_days int, variables string, timezone string, "
        "status int, body string, error string, fetched_at timestamp_ntz"
    )
    spread = requests.select("response_id", *REQUEST_COLUMNS).repartition(partitions)
    return spread.mapInPandas(_paced(call, pause_s, timeout_s), schema).drop("variables", "timezone")


def fetch_http(requests: DataFrame, base_urls: dict[str, str], partitions: int,
               pause_s: float = PAUSE_S, timeout_s: float = TIMEOUT_S) -> DataFrame:
    """``fetch_each`` with calls to the live service."""
    return fetch_each(requests, http_call(base_urls), partitions, pause_s, timeout_s)


def recorded_answers(requests: DataFrame, replies: DataFrame, timeout_s: float = TIMEOUT_S) -> DataFrame:
    """Answer each request from a table of recorded replies, as the service did that night.

    ``requests`` carry ``asked_on``.  Of several replies to one request the
    first (least id) counts.  The service knows no names, so two names at one
    place get the same reply.  A request without a reply, or with one that took
    longer than ``timeout_s``, gets a transport error and no body.  Recorded
    replies need no pause between calls.
    """
    key = ["asked_on", "endpoint", "latitude", "longitude", "start_date", "end_date", "forecast_days"]
    first = replies.withColumn("__nth", F.row_number().over(Window.partitionBy(*key).orderBy("reply_id"))).filter(
        F.col("__nth") == 1)
    in_time = first["wait_seconds"] <= timeout_s
    error = (F.when(first["reply_id"].isNull(), F.lit("no reply"))
             .when(~in_time, F.lit(f"no answer within {timeout_s:g} s"))
             .when(first["status"].isNull(), F.lit("connection failed")))
    return requests.join(first, [requests[c].eqNullSafe(first[c]) for c in key], "left").select(
        requests["response_id"], requests["run_id"], *[requests[c] for c in REQUEST_KEY],
        F.when(in_time, first["status"]).alias("status"), F.when(in_time, first["body"]).alias("body"),
        error.alias("error"),
        (requests["asked_on"].cast("timestamp_ntz")
         + F.make_dt_interval(hours=F.lit(1), secs=F.coalesce(first["wait_seconds"], F.lit(0)))).alias("fetched_at"),
    )


def recorded_calls(requests: DataFrame, replies: DataFrame, call: int, timeout_s: float = TIMEOUT_S) -> DataFrame:
    """Answer each month's request with the ``call``-th recorded reply of the archive to its place and dates.

    The archive knows no names, so every name at a place gets the same replies, from the first on.  A request
    without such a reply, or with one that took longer than ``timeout_s``, gets a transport error and no body.
    """
    key = ["latitude", "longitude", "start_date", "end_date"]
    nth = F.row_number().over(Window.partitionBy(*key).orderBy("reply_id"))
    reply = replies.withColumn("__nth", nth).filter(F.col("__nth") == call).withColumnRenamed("endpoint", "__endpoint")
    in_time = F.col("wait_seconds") <= timeout_s
    error = F.when(F.col("reply_id").isNull(), F.lit("no reply")).when(~in_time, F.lit(f"no answer within {timeout_s:g} s"))
    return requests.join(reply, key, "left").select(
        "response_id", "run_id", *REQUEST_KEY, F.when(in_time, F.col("status")).alias("status"),
        F.when(in_time, F.col("body")).alias("body"), error.alias("error"), F.lit(None).cast("timestamp_ntz").alias("fetched_at"))


def replay_landed(requests: DataFrame, landed: DataFrame, attempt: int = 1) -> DataFrame:
    """Answer each request with its ``attempt``-th landed response (by fetch time, then id).

    Requests without such a response get a transport error.  The landed
    responses are ranked per request key, a shuffle bounded by the number
    of attempts of each request.
    """
    ranked = landed.withColumn(
        "__attempt", F.row_number().over(Window.partitionBy(*REQUEST_KEY).orderBy("fetched_at", "response_id"))
    ).filter(F.col("__attempt") == attempt).select(
        *REQUEST_KEY, F.col("status"), F.col("body"), F.col("error"), F.col("fetched_at")
    )
    cond = [requests[c].eqNullSafe(ranked[c]) for c in REQUEST_KEY]
    joined = requests.join(ranked, cond, "left").select(
        requests["response_id"], requests["run_id"], *[requests[c] for c in REQUEST_KEY],
        ranked["status"],
        ranked["body"],
        F.when(ranked["fetched_at"].isNull(), F.lit("no landed response")).otherwise(ranked["error"]).alias("error"),
        ranked["fetched_at"],
    )
    return joined.select(*[f.split(" ")[0] for f in API_RESPONSES.split(", ")])


def land(responses: DataFrame, path: str) -> DataFrame:
    """Write fetched responses once, partitioned by run, and return the landed table."""
    (responses.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(path))
    landed = responses.sparkSession.read.schema(API_RESPONSES).parquet(path)
    return landed.select(*[f.split(" ")[0] for f in API_RESPONSES.split(", ")])


def with_response_ids(requests: DataFrame, run_kind: str, run_id: int) -> DataFrame:
    """Tag the requests of one run with its kind, its id and a response id.

    The response id is a hash of the run and the request, so recomputing a
    lost partition gives every request the same id again.
    """
    tagged = (requests.withColumn("run_kind", F.lit(run_kind))
              .withColumn("run_id", F.lit(run_id).cast("long")))
    return tagged.withColumn("response_id", F.xxhash64("run_id", *REQUEST_KEY))
