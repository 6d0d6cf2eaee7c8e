"""Column expressions that screen and decode landed weather-service responses.

A body is parsed once into a ``variant``; every later test and array
extraction reads that binary value by path, so a long month of hourly
arrays is decoded once per response, entirely in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Arrays every usable hourly response must carry, with their reading names.
REQUIRED_ARRAYS = {
    "time": "weather_time",
    "temperature_2m": "temperature",
    "relative_humidity_2m": "humidity",
    "pressure_msl": "pressure",
    "windspeed_10m": "windspeed",
}
# Arrays a response may omit or cut short.
OPTIONAL_ARRAYS = {"cloudcover": "cloudcover", "precipitation": "precipitation"}

# Load outcomes, in the order they are tested.
OUTCOMES = ["transport_error", "http_error", "empty_body", "invalid_json", "no_hourly", "malformed", "ok"]
SKIPPED = ["transport_error", "http_error", "empty_body", "invalid_json", "no_hourly"]

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm"


def parsed(body: Column) -> Column:
    """The body as a variant, or null when it is not valid JSON.

    The parser stops after one complete value, so the body is wrapped in an
    object with a member behind it: text after the value then breaks the object.
    """
    whole = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit(',"complete":true}')))
    # The lambda keeps the body parsed once for both members.
    return F.transform(F.array(whole), lambda v: F.when(
        F.try_variant_get(v, "$.complete", "boolean"), F.try_variant_get(v, "$.body", "variant")))[0]


def _member(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def _array(v: Column, name: str) -> Column:
    kind = "array<string>" if name == "time" else "array<double>"
    return F.try_variant_get(v, f"$.hourly.{name}", kind)


def _malformed(v: Column) -> Column:
    """True when an array is null or not an array, or a required one is absent or shorter than ``time``."""
    sizes = F.struct(*(F.size(_array(v, name)).alias(name) for name in REQUIRED_ARRAYS))

    def whole(s: Column) -> Column:
        test = s["time"] >= 0
        for name in REQUIRED_ARRAYS:
            test = test & (s[name] >= s["time"])
        return test

    # The lambda keeps each array decoded once, however often its size is compared.
    broken = ~F.coalesce(F.transform(F.array(sizes), whole)[0], F.lit(False))
    for name in OPTIONAL_ARRAYS:
        broken = broken | (_member(v, f"$.hourly.{name}").isNotNull() & _array(v, name).isNull())
    return broken


def outcome(status: Column, body: Column, v: Column) -> Column:
    """Load outcome of one response; ``v`` is ``parsed(body)``.

    Transport failures and HTTP errors come first, then empty or unparseable
    bodies, bodies without ``hourly``, and finally ``malformed`` hourly
    blocks: not an object, an array null or not an array, a required array
    absent, or a required array shorter than ``time``.
    """
    hourly = _member(v, "$.hourly")
    return (
        F.when(status.isNull(), F.lit("transport_error"))
        .when(status != 200, F.lit("http_error"))
        .when(body.isNull() | (F.length(body) == 0), F.lit("empty_body"))
        .when(v.isNull(), F.lit("invalid_json"))
        .when(hourly.isNull(), F.lit("no_hourly"))
        .when(_malformed(v), F.lit("malformed"))
        .otherwise(F.lit("ok"))
    )


def hours_count(v: Column) -> Column:
    """Number of hours (length of ``time``)."""
    return F.size(_array(v, "time"))


def hourly_arrays(v: Column) -> list[Column]:
    """The seven hourly arrays, aliased by their field names."""
    return [_array(v, name).alias(name) for name in [*REQUIRED_ARRAYS, *OPTIONAL_ARRAYS]]


def readings_array() -> Column:
    """All readings of one decoded response, as an array of structs in hour order.

    The decoded arrays are zipped once per response.  Each is cut to the
    length of ``time``, so surplus values are ignored.  An absent optional
    array counts as empty, so past the end of a short or absent one cloud
    cover is null and rain is 0 (a marker array tells a missing rain value
    from a null one).  A null inside any array stays null.  Zipping whole
    arrays keeps the work linear in the hours; reading each hour out of
    the arrays after an explode can re-extract them for every hour.
    """
    n = F.size(F.col("time"))
    empty = F.array().cast("array<double>")
    rain = F.coalesce(F.col("precipitation"), empty)

    def cut(c: Column) -> Column:
        return F.slice(c, 1, n)

    zipped = F.arrays_zip(
        F.col("time").alias("t"),
        cut(F.col("temperature_2m")).alias("temperature"),
        cut(F.col("windspeed_10m")).alias("windspeed"),
        cut(F.col("relative_humidity_2m")).alias("humidity"),
        cut(F.col("pressure_msl")).alias("pressure"),
        cut(F.coalesce(F.col("cloudcover"), empty)).alias("cloudcover"),
        cut(rain).alias("rain"),
        cut(F.transform(rain, lambda x: F.lit(True))).alias("has_rain"),
    )
    return F.transform(zipped, lambda h: F.struct(
        h["t"].try_cast("timestamp_ntz").alias("weather_time"),
        h["temperature"].alias("temperature"),
        h["windspeed"].alias("windspeed"),
        h["humidity"].alias("humidity"),
        h["pressure"].alias("pressure"),
        h["cloudcover"].alias("cloudcover"),
        F.when(h["has_rain"].isNull(), F.lit(0.0)).otherwise(h["rain"]).alias("precipitation"),
    ))
