"""Landed responses: screening, audits, retries and decoding into readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldcast.functions import responses as rx
from fieldcast.sources.schemas import READING_COLUMNS

REQUEST_KEY = ["run_kind", "endpoint", "city", "latitude", "longitude", "start_date", "end_date", "forecast_days"]


def screen(responses: DataFrame) -> DataFrame:
    """Responses with ``outcome``, ``n_hours`` (ok only) and the decoded arrays.

    The body is parsed once; the outcome and all arrays read the parsed value.
    """
    v = rx.parsed(F.col("body"))
    with_v = responses.withColumn("__v", v)
    out = with_v.withColumn("outcome", rx.outcome(F.col("status"), F.col("body"), F.col("__v")))
    return out.select(
        *[c for c in responses.columns if c != "body"], "outcome",
        F.when(F.col("outcome") == "ok", rx.hours_count(F.col("__v"))).cast("int").alias("n_hours"),
        *rx.hourly_arrays(F.col("__v")),
    )


def screen_responses(responses: DataFrame) -> DataFrame:
    """One row per response with its load outcome and hour count."""
    v = rx.parsed(F.col("body"))
    with_v = responses.select("response_id", "run_id", "run_kind", "city", "status", "body", v.alias("__v"))
    out = with_v.withColumn("outcome", rx.outcome(F.col("status"), F.col("body"), F.col("__v")))
    return out.select(
        "response_id", "run_id", "run_kind", "city", "outcome",
        F.when(F.col("outcome") == "ok", rx.hours_count(F.col("__v"))).cast("int").alias("n_hours"),
    )


def load_audit(screened: DataFrame) -> DataFrame:
    """Requests per city and outcome."""
    return screened.groupBy("city", "outcome").agg(F.count(F.lit(1)).alias("requests"))


def run_status(screened: DataFrame) -> DataFrame:
    """Per load run: responses by outcome, readings produced and whether it may be written."""
    def is_(name):
        return F.sum(F.when(F.col("outcome") == name, 1).otherwise(0)).cast("long")

    per_run = screened.groupBy("run_id").agg(
        F.min("run_kind").alias("run_kind"),
        F.count(F.lit(1)).alias("responses"),
        is_("ok").alias("ok"),
        F.sum(F.when(F.col("outcome").isin(rx.SKIPPED), 1).otherwise(0)).cast("long").alias("skipped"),
        is_("malformed").alias("malformed"),
        F.coalesce(F.sum(F.when(F.col("outcome") == "ok", F.col("n_hours"))), F.lit(0)).cast("long").alias("readings"),
    )
    return per_run.withColumn("loaded", F.col("malformed") == 0)


def retry_requests(responses: DataFrame) -> DataFrame:
    """Requests whose most recent response was not usable, with their attempt count.

    Nulls in the request columns compare equal, as a grouping does.  The
    latest response is picked by aggregation (greatest fetch time, then id),
    which combines partially in every task.
    """
    screened = screen_responses_with_key(responses)
    latest = screened.groupBy(*REQUEST_KEY).agg(
        F.max(F.struct("fetched_at", "response_id", "outcome")).alias("__last"),
        F.count(F.lit(1)).alias("attempts"),
    )
    return latest.filter(F.col("__last.outcome") != "ok").select(
        *REQUEST_KEY, F.col("__last.outcome").alias("last_outcome"), "attempts"
    )


def screen_responses_with_key(responses: DataFrame) -> DataFrame:
    v = rx.parsed(F.col("body"))
    with_v = responses.select(*REQUEST_KEY, "response_id", "fetched_at", "status", "body", v.alias("__v"))
    return with_v.select(*REQUEST_KEY, "response_id", "fetched_at",
                         rx.outcome(F.col("status"), F.col("body"), F.col("__v")).alias("outcome"))


def explode_readings(screened: DataFrame) -> DataFrame:
    """One reading per element of ``time`` of every ok response.

    City and coordinates come from the request, never from the body.
    """
    # Only ok responses contribute hours.  Choosing inside the generator
    # instead of filtering first keeps the outcome test from being pushed
    # down into the scan, where it would parse each body once per use.
    hours = F.when(F.col("outcome") == "ok", rx.readings_array())
    return screened.select("run_id", "response_id", "run_kind", "city", "latitude", "longitude", F.inline(hours))


def outcomes_by_run(responses: DataFrame) -> DataFrame:
    """Requests per run, city and outcome: all that a load needs to know before it decodes."""
    return screen_responses(responses).groupBy("run_id", "city", "outcome").agg(F.count(F.lit(1)).alias("requests"))


def loadable_readings(responses: DataFrame, load_at: str | Column, on_malformed: str = "block",
                      outcomes: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Readings of the runs without a malformed response, and the blocked run ids.

    ``load_at`` is the load time, or a column that derives it from ``run_id``.
    With ``on_malformed="block"`` (the default) a run holding any malformed
    response yields nothing, so a later rerun loads it whole; with
    ``"skip"`` only the malformed responses themselves are left out.  The
    blocked runs come from ``outcomes`` (see ``outcomes_by_run``): pass the
    stored counts to spare another look at the bodies.  Their rows are left
    out with an anti-join before the remaining bodies are decoded.  No
    decoded arrays are ever cached, however large the landed bodies are.
    """
    if on_malformed not in ("block", "skip"):
        raise ValueError("on_malformed must be 'block' or 'skip'")
    # A per-run flag, filtered above the aggregate so that the test stays out of the scan.
    blocked = (
        (outcomes_by_run(responses) if outcomes is None else outcomes).groupBy("run_id")
        .agg(F.max((F.col("outcome") == "malformed").cast("int")).alias("__malformed"))
        .filter(F.col("__malformed") == 1).select("run_id")
    )
    if on_malformed == "block":
        responses = responses.join(blocked, "run_id", "left_anti")
    else:
        blocked = blocked.limit(0)
    readings = explode_readings(screen(responses))
    stamped = readings.withColumn("inserted_at", F.lit(load_at).cast("timestamp_ntz"))
    return stamped.select("run_id", *READING_COLUMNS), blocked


def current_weather(snapshots: DataFrame, created_at: str) -> DataFrame:
    """Decoded current-weather snapshots, one per snapshot id, with their coordinates.

    Snapshots with another status, unparseable bodies or no
    ``current_weather`` object are skipped; absent or null fields stay null.
    A snapshot landed twice is an exact copy, so copies are dropped after
    decoding, when the shuffle carries a few small columns instead of bodies.
    The usability test is applied after that de-duplication, so it cannot
    be pushed into the scan, where the body would be parsed once per use.
    """
    good = snapshots.filter(F.col("status") == 200)
    v = F.try_variant_get(F.try_parse_json(F.col("body")), "$.current_weather", "variant")
    cw = good.select("snapshot_id", "latitude", "longitude", v.alias("__cw"))
    usable = F.coalesce(F.col("__cw").isNotNull() & F.schema_of_variant(F.col("__cw")).startswith("OBJECT"),
                        F.lit(False))
    def field(name, kind):
        return F.try_variant_get(F.col("__cw"), f"$.{name}", kind)

    return cw.select(
        F.col("snapshot_id").alias("id"),
        "latitude", "longitude",
        field("temperature", "double").alias("temperature"),
        field("windspeed", "double").alias("wind_speed"),
        field("winddirection", "int").alias("wind_direction"),
        field("weathercode", "int").alias("weather_code"),
        field("time", "string").try_cast("timestamp_ntz").alias("weather_time"),
        F.lit(created_at).cast("timestamp_ntz").alias("created_at"),
        usable.alias("__usable"),
    ).dropDuplicates(["id"]).filter(F.col("__usable")).drop("__usable")


def latest_current_weather(decoded: DataFrame) -> DataFrame:
    """Newest snapshot per requested location (greatest time, then greatest id).

    A max over a struct led by the time aggregates partially in every task,
    so a location with a great many snapshots is never gathered in one place.
    """
    rows = decoded.filter(F.col("weather_time").isNotNull())
    latest = rows.groupBy("latitude", "longitude").agg(
        F.max(F.struct("weather_time", "id", "temperature", "wind_speed", "wind_direction", "weather_code")).alias("l")
    )
    return latest.select("latitude", "longitude", "l.id", "l.weather_time", "l.temperature", "l.wind_speed",
                         "l.wind_direction", "l.weather_code")

