"""Ingest feed files and map UI events into topics, and archive topic messages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.functions import clock, wire
from pedalgrid.plans import messages
from pedalgrid.sources import files, tables
from pedalgrid.sources.folders import run_concurrently, materialize
from pedalgrid.sources.stores import PartitionedVersionedLog
from pedalgrid.sources.topics import (
    MESSAGE_SCHEMA,
    Topics,
    with_dedup_keys,
    make_writer_name,
)
from pedalgrid.streaming.replay import replay
from pedalgrid.streaming.service import (
    DeduplicatingService,
    Service,
    with_seq_dedup_keys,
)

_RECORD_SCHEMA = "file_id bigint, record_no int, ts timestamp_ntz, bike_id bigint, user_id string, lat double, lon double"
_BAD_RECORD_SCHEMA = (
    "feed string, file_id bigint, record_no int, reason string, payload string"
)
_PRESS_SCHEMA = "seq bigint, ts timestamp_ntz, user_id string, topic string, status string, payload string"
_OFFSETS_PER_WORD = 62


class FileIngest(Service):
    """Publishes records from a feed's files to a topic, oldest file first, keyed by bike or user ID.

    The checkpoint tracks processed files, so no file is published twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        feed: str,
        topic: str,
        destination: Topics | None = None,
    ):
        super().__init__(spark, folder)
        self.feed, self.topic = feed, topic
        self.encode = {
            "locations": wire.location_message,
            "requests": wire.request_message,
        }[feed]
        self.destination = destination or self.own_topics()
        self.published = self.log("records", f"{_RECORD_SCHEMA}, message string")
        self.quarantine = self.log("quarantine", _BAD_RECORD_SCHEMA)

    def prepare(self, input_files: DataFrame) -> DataFrame:
        return files.parse_feed_records(
            input_files.withColumn("feed", F.lit(self.feed))
        )

    def process(self, batch: DataFrame, version: int) -> None:
        records = materialize(batch)
        encoded = wire.filter_valid_records(records).withColumn(
            "message", self.encode()
        )
        order_cols = ["file_ts", "file_id", "record_no"]
        outgoing = encoded.select(
            *order_cols,
            clock.now().alias("ts"),
            F.col("message").alias("payload"),
            F.coalesce("user_id", F.col("bike_id").cast("string")).alias("key"),
            F.format_string(
                f"{make_writer_name(self.folder)}/{version}/%d#%d",
                "file_id",
                "record_no",
            ).alias("origin"),
            F.col("ts").alias("sent_ts"),
        )
        run_concurrently(
            lambda: self.quarantine.commit(files.get_feed_rejects(records), version),
            lambda: self.published.commit(encoded, version),
            lambda: self.destination.publish(
                self.topic, outgoing, self.folder, version, order_cols
            ),
        )


def _ingest_feed(
    spark: SparkSession, data_dir: str, output: str | None, feed: str, topic: str
) -> DataFrame:
    service = FileIngest(spark, output, feed, topic)
    inbox_dir = f"{service.folder}/inbox"
    files.write_folder(
        tables.read(spark, data_dir, "feed_files").filter(F.col("feed") == feed),
        inbox_dir,
    )
    service.catch_up(files.read_folder(spark.readStream, inbox_dir))
    return service.published.read()


def location_file_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse and validate bike location files, and publish one message per record to the location topic."""
    records = _ingest_feed(spark, data_dir, output, "locations", wire.LOCATION_TOPIC)
    return records.select("file_id", "record_no", "bike_id", "lat", "lon", "message")


def request_file_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse and validate bike request files, and publish one message per record to the request topic."""
    records = _ingest_feed(spark, data_dir, output, "requests", wire.REQUEST_TOPIC)
    return records.select("file_id", "record_no", "user_id", "lat", "lon", "message")


class UiGateway(DeduplicatingService):
    """Publishes valid button presses from the map UI unchanged and in order, and quarantines invalid ones."""

    rejects = _PRESS_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        destination: Topics | None = None,
    ):
        super().__init__(spark, folder)
        self.destination = destination or self.own_topics()
        self.published = self.log("presses", _PRESS_SCHEMA)

    def prepare(self, presses: DataFrame) -> DataFrame:
        validated = messages.validate_presses(presses).withColumn(
            "key", F.expr("coalesce(user_id, string(bike_id))")
        )
        projected = validated.selectExpr(
            "seq", "ts", "sender_id AS user_id", "topic", "status", "payload", "key"
        )
        return with_seq_dedup_keys(projected).withColumn(
            "reason", F.expr("nullif(status, 'published')")
        )

    def consume(self, presses: DataFrame, version: int) -> None:
        outgoing = presses.selectExpr(
            "*", "'press#' || seq AS origin", "user_id AS sender", "ts AS sent_ts"
        )

        def publish(topic: str) -> None:
            self.destination.publish(
                topic,
                outgoing.filter(F.col("topic") == topic),
                self.folder,
                version,
                ["seq"],
            )

        publish_tasks = (
            partial(publish, topic) for topic in messages.TOPIC_BY_BUTTON.values()
        )
        run_concurrently(
            partial(self.published.commit, presses, version), *publish_tasks
        )


def ui_gateway(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate and publish bike requests and returns from the map UI, quarantining returns that have no bike."""
    service = UiGateway(spark, output)
    replay(service, data_dir, "ui_messages")
    return service.published.read().union(service.quarantine.read()).drop("ts")


class TopicArchive(DeduplicatingService):
    """Archives each raw message exactly once, partitioned by topic and date."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.archive = PartitionedVersionedLog(
            spark,
            f"{self.folder}/archive",
            f"{MESSAGE_SCHEMA}, date date",
            ["topic", "date"],
        )
        self._deliveries = self.table(
            "deliveries",
            "topic string, partition_no int, deliveries bigint",
            self._added_up,
        )

    @staticmethod
    def _added_up(counts: DataFrame) -> DataFrame:
        return counts.groupBy("topic", "partition_no").agg(
            F.sum("deliveries").alias("deliveries")
        )

    def prepare(self, topic_messages: DataFrame) -> DataFrame:
        # The archive mirrors the broker log, where a producer resend counts as a separate message.
        return with_dedup_keys(topic_messages.drop("origin", "sent_ts"))

    def process(self, batch: DataFrame, version: int) -> None:
        deliveries = batch.withColumn("deliveries", F.lit(1))
        run_concurrently(
            partial(super().process, batch, version),
            partial(self._deliveries.upsert, deliveries, version),
        )

    def consume(self, topic_messages: DataFrame, version: int) -> None:
        self.archive.commit(topic_messages.withColumn("date", F.to_date("ts")), version)

    def report(self) -> DataFrame:
        """Return delivery, message and offset gap counts per topic partition.

        Offsets are packed into bitmasks on the map side, and every run of set bits except the last ends in a gap. Each
        word's lowest bit carries over the previous word's last offset, so runs that span words are counted once.
        """
        bit = F.pmod("offset_no", F.lit(_OFFSETS_PER_WORD)).cast("int") + 1
        word = F.col("offset_no").cast("decimal(20,0)") - bit
        position = F.struct(word.alias("word"), bit.alias("bit"))
        carry = F.struct(
            (word + _OFFSETS_PER_WORD).alias("word"), F.lit(0).alias("bit")
        )
        bit_positions = F.when(
            bit == _OFFSETS_PER_WORD, F.array(position, carry)
        ).otherwise(F.array(position))
        partition_stats = (
            self.archive.read()
            .select("*", F.inline(bit_positions))
            .groupBy("topic", "partition_no", "word")
            .agg(
                F.expr("bit_or(shiftleft(1L, bit)) AS mask"),
                F.min("offset_no").alias("first_offset"),
                F.max("offset_no").alias("last_offset"),
                F.max("ts").alias("last_ts"),
            )
            .groupBy("topic", "partition_no")
            .agg(
                F.expr("sum(bit_count(shiftright(mask, 1))) AS messages"),
                F.min("first_offset").alias("first_offset"),
                F.max("last_offset").alias("last_offset"),
                F.expr("sum(bit_count(shiftright(mask, 1) & ~mask)) - 1 AS gaps"),
                F.max("last_ts").alias("last_ts"),
            )
        )
        return self._deliveries.read().join(partition_stats, ["topic", "partition_no"])


def topic_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive deduplicated messages from all topics, and report redeliveries and offset gaps per partition."""
    service = TopicArchive(spark, output)
    replay(service, data_dir, "topic_messages")
    return service.report()
