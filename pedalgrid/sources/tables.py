"""Input table schemas and readers, plus the cleaning steps shared by most jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.functions import clock, geo
from pedalgrid.operators.skew import repartition_if_small

_BASE_LOG_SCHEMA = "seq bigint, ts timestamp_ntz"
_MESSAGE_SCHEMA = (
    "topic string, partition_no int, offset_no bigint, ts timestamp_ntz, payload string"
)
SCHEMAS = {
    "topic_messages": _MESSAGE_SCHEMA,
    "topic_arrivals": f"delivery_no bigint, arrived_ts timestamp_ntz, {_MESSAGE_SCHEMA}",
    "inventory_files": "file_id bigint, ts timestamp_ntz, body string",
    "feed_files": "file_id bigint, ts timestamp_ntz, feed string, body string",
    "ui_messages": f"{_BASE_LOG_SCHEMA}, user_id string, kind string, payload string",
    "bike_locations": f"{_BASE_LOG_SCHEMA}, bike_id bigint, lat double, lon double, user_id string, sent_ts timestamp_ntz",
    "bike_requests": f"{_BASE_LOG_SCHEMA}, user_id string, lat double, lon double, sent_ts timestamp_ntz",
    "match_notices": f"{_BASE_LOG_SCHEMA}, user_id string, bike_id bigint, lat double, lon double",
    "presence_events": (
        f"{_BASE_LOG_SCHEMA}, user_id string, kind string, user_name string, avatar string, coordinate array<string>"
    ),
    "room_events": (
        f"{_BASE_LOG_SCHEMA}, user_id string, kind string, room_id string, target_id string, status int, "
        "event_type string, payload string"
    ),
    "chat_messages": f"{_BASE_LOG_SCHEMA}, user_id string, room_id string, user_name string, message string",
    "street_junctions": "junction_id bigint, lat double, lon double",
    "street_segments": (
        "segment_id bigint, from_id bigint, to_id bigint, length_m int, walkable boolean, one_way boolean"
    ),
}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or a directory) with its predefined schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the broker log, repartitioning small inputs so they can be decoded in parallel."""
    return repartition_if_small(read(spark, data_dir, "topic_messages"), "offset_no")


def get_time_range(df: DataFrame) -> tuple[int, int]:
    """Return the minimum and maximum ``ts`` in epoch microseconds, or ``(0, 0)`` for an empty input."""
    min_ts, max_ts = df.agg(
        clock.to_epoch_micros("min(ts)"), clock.to_epoch_micros("max(ts)")
    ).first()
    return min_ts or 0, max_ts or 0


def filter_valid_rows(df: DataFrame, id_column: str) -> DataFrame:
    """Keep rows with a non-null ID and valid coordinates."""
    return df.filter(F.col(id_column).isNotNull() & geo.is_valid_coordinate())


def once(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``seq``, ``ts`` and the given columns, deduplicating redelivered messages.

    Redeliveries are exact duplicates, so this runs as a hash aggregate that partially deduplicates before the shuffle.
    """
    return df.select("seq", "ts", *columns).distinct()


def locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid, deduplicated tracker reports and bike returns."""
    return once(
        filter_valid_rows(read(spark, data_dir, "bike_locations"), "bike_id"),
        "bike_id",
        "lat",
        "lon",
    )


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid, deduplicated bike requests."""
    return once(
        filter_valid_rows(read(spark, data_dir, "bike_requests"), "user_id"),
        "user_id",
        "lat",
        "lon",
    )
