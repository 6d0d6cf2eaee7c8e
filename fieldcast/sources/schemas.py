"""Declared schemas of every table the pipelines read or write.

Raw tables are always read with these schemas, never inferred, so a bad
file fails fast instead of silently changing a type.  Times are local
wall-clock values without a zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql.types import StructType

READING_COLUMNS = [
    "city", "latitude", "longitude", "weather_time", "temperature", "windspeed",
    "humidity", "pressure", "cloudcover", "precipitation", "inserted_at",
]

# The six measures of a reading, in schema order; used as tie-breakers.
MEASURES = ["temperature", "windspeed", "humidity", "pressure", "cloudcover", "precipitation"]

LOCATION_KEY = ["city", "latitude", "longitude"]

READING = (
    "city string, latitude double, longitude double, weather_time timestamp_ntz, "
    "temperature double, windspeed double, humidity double, pressure double, "
    "cloudcover double, precipitation double, inserted_at timestamp_ntz"
)

WEATHER_SITES = "city string, latitude double, longitude double, loader string"

API_RESPONSES = (
    "response_id bigint, run_id bigint, run_kind string, endpoint string, city string, "
    "latitude double, longitude double, start_date date, end_date date, forecast_days int, "
    "status int, body string, error string, fetched_at timestamp_ntz"
)

WEATHER_SNAPSHOTS = (
    "snapshot_id bigint, latitude double, longitude double, status int, body string, "
    "fetched_at timestamp_ntz"
)

SERVICE_REPLIES = (
    "reply_id bigint, asked_on date, endpoint string, latitude double, longitude double, start_date date, "
    "end_date date, forecast_days int, wait_seconds int, status int, body string"
)

ARCHIVE_REPLIES = (
    "reply_id bigint, endpoint string, latitude double, longitude double, start_date date, end_date date, "
    "wait_seconds int, status int, body string"
)

REQUEST = (
    "city string, latitude double, longitude double, endpoint string, start_date date, "
    "end_date date, forecast_days int, variables string, timezone string"
)

STG_FORECAST = READING + ", rn bigint"

LOCATION_DIM = "location_id bigint, location_name string, latitude double, longitude double"

DATE_DIM = (
    "date_id bigint, date date, day int, month int, year int, quarter int, "
    "week_of_year int, day_name string"
)

SPRAY_FACT = (
    "spray_id bigint, location_id bigint, date_id bigint, weather_time timestamp_ntz, "
    "temperature double, humidity double, windspeed double, precipitation double, "
    "spray_application string, reason_spray_application string"
)

CHILL_FACT = "chill_id bigint, location_id bigint, date_id bigint, total_chill_units double"

WEATHER_DATA = (
    "id bigint, temperature double, wind_speed double, wind_direction int, weather_code int, "
    "weather_time timestamp_ntz, created_at timestamp_ntz"
)

RAW_TABLES = {
    "weather_sites": WEATHER_SITES,
    "api_responses": API_RESPONSES,
    "hourly_weather": READING,
    "forecast_5days": READING,
    "weather_snapshots": WEATHER_SNAPSHOTS,
    "service_replies": SERVICE_REPLIES,
    "catchup_history": READING,
    "archive_replies": ARCHIVE_REPLIES,
}


def struct(ddl: str) -> StructType:
    """The ``StructType`` of a DDL string."""
    return StructType.fromDDL(ddl)
