"""Fixed schemas and readers of the control room's three raw tables.

Each table is one Parquet dataset inside a data folder, named after the table
(``incident_log.parquet``, ``event_requests.parquet``, ``route_requests.parquet``).
Schemas are bound once here; nothing is inferred or guessed from column names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INCIDENT_LOG_SCHEMA = T.StructType([
    T.StructField("incident_id", T.LongType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_cause", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("junction", T.StringType()),
    T.StructField("priority", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("requires_road_closure", T.BooleanType()),
    T.StructField("description", T.StringType()),
    T.StructField("reported_at", T.TimestampType()),
    T.StructField("updated_by", T.StringType()),
])

EVENT_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_cause", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("junction", T.StringType()),
    T.StructField("priority", T.StringType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("day_name", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("is_weekend", T.IntegerType()),
    T.StructField("is_peak_hour", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
])

ROUTE_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("blocked_junction", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("closure_probability", T.DoubleType()),
    T.StructField("requested_at", T.TimestampType()),
])

SCHEMAS = {
    "incident_log": INCIDENT_LOG_SCHEMA,
    "event_requests": EVENT_REQUESTS_SCHEMA,
    "route_requests": ROUTE_REQUESTS_SCHEMA,
}

INCIDENT_COLUMNS = [f.name for f in INCIDENT_LOG_SCHEMA.fields]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def require_stored(spark: SparkSession, data_dir: str, name: str, columns: list[str]) -> None:
    """Fail when a table's files lack one of the columns, which the fixed schema would fill with nulls."""
    missing = sorted(set(columns) - set(spark.read.parquet(table_path(data_dir, name)).columns))
    if missing:
        raise ValueError(f"{name} lacks required columns: {', '.join(missing)}")


def read_incident_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incident_log")


def read_event_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_requests")


def read_route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "route_requests")


def event_requests_from_records(spark: SparkSession, records: list[dict]) -> DataFrame:
    """Literal events (dicts of the request columns) as an event-request table.

    Missing keys become nulls; the table has the fixed request schema.
    """
    names = [f.name for f in EVENT_REQUESTS_SCHEMA.fields]
    rows = [tuple(r.get(n) for n in names) for r in records]
    return spark.createDataFrame(rows, EVENT_REQUESTS_SCHEMA)
