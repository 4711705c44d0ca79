"""Decode topics into typed tables, quarantine invalid messages, and encode and merge feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.functions import wire
from pedalgrid.operators.ordered import with_window_measures, running_count
from pedalgrid.sources import files, tables
from pedalgrid.sources.folders import materialize
from pedalgrid.sources.stores import BatchOutput
from pedalgrid.sources.topics import open_topics

REJECTS_SCHEMA = "topic string, partition_no int, offset_no bigint, ts timestamp_ntz, reason string, payload string"
TOPIC_BY_BUTTON = {
    "bike_request": wire.REQUEST_TOPIC,
    "bike_return": wire.LOCATION_TOPIC,
}
# Sentinel bike id that the map UI sends in a return message when the user holds no bike.
NO_BIKE = 0


def rejects(decoded: DataFrame) -> DataFrame:
    """Return the deduplicated invalid messages with their raw payload and rejection reason."""
    return (
        wire.invalid(decoded)
        .select("topic", "partition_no", "offset_no", "ts", "reason", "payload")
        .distinct()
    )


def validate_presses(ui_messages: DataFrame) -> DataFrame:
    """Decode button-press messages from the map UI, and add their ``topic`` and ``status``."""
    messages = ui_messages.selectExpr(
        "seq", "ts", "user_id AS sender_id", "kind", "payload"
    )
    decoded = wire.decode_topics(
        messages.withColumn("topic", wire.translate("kind", TOPIC_BY_BUTTON))
    )
    status = F.when(F.col("reason").isNotNull(), "invalid").when(
        F.col("bike_id") == NO_BIKE, "no_bike_held"
    )
    return decoded.withColumn("status", status.otherwise("published"))


def _parse_topic(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    topic: str,
    columns: list[str],
) -> DataFrame:
    messages = tables.topic_messages(spark, data_dir)
    decoded = wire.decode(
        messages.filter(F.col("topic") == topic).distinct(),
        F.lit(wire.RECORD_TYPE_BY_TOPIC[topic]),
    )
    decoded = materialize(decoded.withColumn("payload", wire.rejected_payload()))
    records = wire.filter_valid_records(decoded).selectExpr(
        "partition_no", "offset_no", "ts", *columns
    )
    return BatchOutput(spark, output).tables(
        records=records, quarantine=rejects(decoded)
    )["records"]


def location_parse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode the location topic into a table of bike positions, and quarantine the invalid messages."""
    return _parse_topic(
        spark, data_dir, output, wire.LOCATION_TOPIC, ["bike_id", "lat", "lon"]
    )


def request_parse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode the request topic into a table, storing both account numbers and connection ids as strings."""
    return _parse_topic(
        spark, data_dir, output, wire.REQUEST_TOPIC, ["user_id", "lat", "lon"]
    )


def match_parse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode the result topic into a table of matches; an implausible timestamp becomes null."""
    columns = ["user_id", "bike_id", "lat AS bike_lat", "lon AS bike_lon", "matched_at"]
    return _parse_topic(spark, data_dir, output, wire.RESULT_TOPIC, columns)


def message_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the invalid messages from all topics, so that they can be fixed and republished."""
    decoded = wire.decode_topics(tables.topic_messages(spark, data_dir))
    return BatchOutput(spark, output).table("quarantine", rejects(decoded))


def match_messages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    destination: str | None = None,
) -> DataFrame:
    """Republish the stored match notices to the result topic to backfill a map server.

    ``destination`` is ``kafka://host:port`` or a directory of topics. It defaults to a directory under the output.
    """
    notices = tables.filter_valid_rows(
        tables.read(spark, data_dir, "match_notices"), "bike_id"
    ).filter("user_id IS NOT NULL")
    out = BatchOutput(spark, output)
    encoded = out.table(
        "messages",
        notices.distinct().withColumn(
            "message", wire.encode_match_message("lat", "lon")
        ),
    )
    topics = open_topics(spark, destination or out.path("topics"), out.folder)
    topics.publish(
        wire.RESULT_TOPIC, encoded.selectExpr("ts", "message AS payload"), out.folder, 0
    )
    return encoded.select("seq", "user_id", "bike_id", "message")


def merge_writers(feed_files: DataFrame, ui_messages: DataFrame) -> DataFrame:
    """Union the valid records from feed files and the map UI, and number them per topic in send order."""
    topic_by_record_type = {
        record_type: topic for topic, record_type in wire.RECORD_TYPE_BY_TOPIC.items()
    }
    file_records = wire.filter_valid_records(
        files.parse_feed_records(feed_files)
    ).withColumn("writer", F.lit("file"))
    ui_records = (
        validate_presses(ui_messages.distinct())
        .filter("status = 'published'")
        .withColumn("writer", F.lit("ui"))
    )
    records = file_records.unionByName(ui_records, allowMissingColumns=True).select(
        wire.translate("record", topic_by_record_type).alias("topic"),
        F.col("ts").alias("send_ts"),
        "writer",
        "file_id",
        "record_no",
        "seq",
        F.coalesce("user_id", F.col("bike_id").cast("string")).alias("record_id"),
        "lat",
        "lon",
    )
    with_source_id = materialize(
        records.withColumn("source_id", F.coalesce("file_id", "seq"))
    )
    numbered = with_window_measures(
        with_source_id,
        ["topic"],
        ["send_ts", "writer", "source_id"],
        number=running_count(),
    )
    return numbered.select(
        "topic", (F.col("number") - 1).alias("feed_no"), *records.columns[1:]
    )


def feed_union(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge each topic's two producers, feed files and the map UI, into one sequentially numbered feed."""
    merged = merge_writers(
        tables.read(spark, data_dir, "feed_files"),
        tables.read(spark, data_dir, "ui_messages"),
    )
    return BatchOutput(spark, output).table("feeds", merged, ["topic"])
