"""Message topics backed by Kafka or the file system.

Both backends provide streams with the ``topic_messages`` columns, a ``key`` within which message order is preserved,
and three headers:

===========  ======================================================================================================
``origin``   ``<source>#<number>``: the ID of the source event. A resent message keeps the same origin.
``sender``   the connection that a button press came from
``sent_ts``  the timestamp of the source event
===========  ======================================================================================================

All of these are optional for external producers.
"""

import hashlib
from collections.abc import Sequence
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.functions import clock
from pedalgrid.sources.folders import FileSystem
from pedalgrid.sources.stores import VersionedLog, empty
from pedalgrid.sources.tables import SCHEMAS

MESSAGE_SCHEMA = SCHEMAS["topic_messages"]
BROKER_ORDER = ["ts", "partition_no", "offset_no"]
# Micro-batch size limits for a subscriber working through a backlog.
MESSAGES_PER_BATCH = 5_000_000
FILES_PER_BATCH = 10_000
_HEADER_TYPES = {"origin": "string", "sender": "string", "sent_ts": "timestamp_ntz"}
_OPTIONAL_COLUMN_TYPES = {"key": "string"} | _HEADER_TYPES
_STORAGE_SCHEMA = ", ".join(
    [MESSAGE_SCHEMA, *map(" ".join, _OPTIONAL_COLUMN_TYPES.items())]
)
_ORIGIN_PATTERN = r"(?s)\A(.*)#(-?[0-9]+)\z"
_KAFKA_PREFIX = "kafka://"


class Topics(Protocol):
    """Interface that jobs use to subscribe and publish to topics."""

    def subscribe(self, topics: Sequence[str]) -> DataFrame:
        """Return a single stream over the given topics, starting from the earliest message."""

    def publish(
        self,
        topic: str,
        messages: DataFrame,
        writer: str,
        version: int,
        order: Sequence[str] = (),
    ) -> None:
        """Append ``ts``, ``payload`` and any key and headers, unless ``writer`` has already published this version.

        Messages with the same key are ordered by ``ts``, then by the ``order`` columns. ``writer`` can be any string;
        jobs pass their own folder path because their version numbers are scoped to it.
        """


def open_topics(spark: SparkSession, address: str, folder: str) -> Topics:
    """Return the backend for a ``kafka://host:port`` address or a path. ``folder`` holds the job's own files."""
    if address.startswith(_KAFKA_PREFIX):
        return KafkaTopics(
            spark, address.removeprefix(_KAFKA_PREFIX), f"{folder}/published"
        )
    return FolderTopics(spark, address)


def read_folder_stream(
    spark: SparkSession, folder: str, schema, **options
) -> DataFrame:
    """Stream Parquet files recursively from a folder, creating the folder if needed."""
    FileSystem(spark, folder).make_folder(folder)
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup="true", **options)
        .parquet(folder)
    )


def with_dedup_keys(messages: DataFrame) -> DataFrame:
    """Add the deduplication keys ``source``, ``number`` and ``stamp``, stable across redeliveries and resends.

    A missing or malformed ``origin`` is replaced with one built from the message's topic, partition and offset.
    """
    has_origin = (
        F.regexp_extract("origin", _ORIGIN_PATTERN, 2).try_cast("bigint").isNotNull()
    )
    partition = F.concat("topic", F.lit("/"), "partition_no")
    has_offset = F.expr(
        "topic IS NOT NULL AND partition_no IS NOT NULL AND offset_no IS NOT NULL"
    )
    source = F.when(has_origin, F.regexp_extract("origin", _ORIGIN_PATTERN, 1)).when(
        has_offset, partition
    )
    number = F.when(
        has_origin, F.substring_index("origin", "#", -1).cast("bigint")
    ).when(has_offset, F.col("offset_no"))
    return _add_missing_columns(messages).withColumns(
        {
            "origin": F.when(has_origin, F.col("origin")).otherwise(
                F.concat(partition, F.lit("#"), "offset_no")
            ),
            "source": F.concat_ws(" ", "topic", source),
            "number": number,
            "stamp": F.coalesce("sent_ts", "ts"),
        }
    )


def make_writer_name(writer: str) -> str:
    return "writer-" + hashlib.sha256(writer.rstrip("/").encode()).hexdigest()[:16]


def _add_missing_columns(messages: DataFrame) -> DataFrame:
    missing = [name for name in _OPTIONAL_COLUMN_TYPES if name not in messages.columns]
    return messages.selectExpr(
        "*",
        *(
            f"CAST(NULL AS {_OPTIONAL_COLUMN_TYPES[name]}) AS {name}"
            for name in missing
        ),
    )


class FolderTopics:
    """Stores each topic as a folder of Parquet files. Publishing is atomic, so every message appears exactly once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def subscribe(self, topics: Sequence[str]) -> DataFrame:
        folders = (f"{self.root}/{name}" for name in topics)
        streams = (
            read_folder_stream(
                self.spark, folder, _STORAGE_SCHEMA, maxFilesPerTrigger=FILES_PER_BATCH
            )
            for folder in folders
        )
        return reduce(DataFrame.union, streams)

    def publish(
        self,
        topic: str,
        messages: DataFrame,
        writer: str,
        version: int,
        order: Sequence[str] = (),
    ) -> None:
        # Each (writer, task) pair gets its own partition number, above the range used by real brokers. Offsets within
        # a partition increase with the version, so sorted input ends up in broker order.
        with_offsets = _add_missing_columns(
            messages.orderBy("ts", *order) if order else messages
        ).withColumns(
            {
                "topic": F.lit(topic),
                "partition_no": 2**30
                + F.pmod(F.hash(F.lit(writer)), F.lit(2**29))
                + F.spark_partition_id(),
                "offset_no": F.monotonically_increasing_id() % 2**33 + version * 2**33,
            }
        )
        VersionedLog(
            self.spark,
            f"{self.root}/{topic}/{make_writer_name(writer)}",
            _STORAGE_SCHEMA,
        ).commit(with_offsets, version)

    def read(self, topic: str) -> DataFrame:
        """Read all messages currently in a topic as a batch DataFrame."""
        folder = f"{self.root}/{topic}"
        if not FileSystem(self.spark, folder).exists(folder):
            return empty(self.spark, _STORAGE_SCHEMA)
        return (
            self.spark.read.schema(_STORAGE_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(folder)
        )


class KafkaTopics:
    """Kafka-backed topics. Requires the ``spark-sql-kafka`` package.

    Published versions get a commit marker under ``ledger`` and are not resent. Spark's Kafka sink is not transactional,
    so a failure mid-write can still produce duplicates. This package's services deduplicate them by ``origin``.
    """

    def __init__(self, spark: SparkSession, servers: str, ledger: str):
        self.spark = spark
        self.servers = servers
        self.ledger = ledger

    def subscribe(self, topics: Sequence[str]) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            "maxOffsetsPerTrigger": MESSAGES_PER_BATCH,
        }
        return self.from_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def publish(
        self,
        topic: str,
        messages: DataFrame,
        writer: str,
        version: int,
        order: Sequence[str] = (),
    ) -> None:
        fs = FileSystem(self.spark, self.ledger)
        commit_marker = (
            f"{self.ledger}/{topic}/{make_writer_name(writer)}/version={version}"
        )
        if not fs.exists(commit_marker):
            options = {"kafka.bootstrap.servers": self.servers, "topic": topic}
            self.to_records(messages, order).write.format("kafka").options(
                **options
            ).save()
            fs.make_folder(commit_marker)

    @staticmethod
    def to_records(messages: DataFrame, order: Sequence[str] = ()) -> DataFrame:
        """Convert messages to the Kafka sink schema, partitioned by key and sorted within each partition.

        Kafka only preserves per-key order when a single producer sends all messages for that key.
        """
        headers = (
            f"named_struct('key', '{name}', 'value', binary(string({name})))"
            for name in _HEADER_TYPES
        )
        non_null_headers = f"filter(array({', '.join(headers)}), header -> header.value IS NOT NULL) AS headers"
        sorted_df = (
            _add_missing_columns(messages)
            .repartition(F.coalesce("key", "payload"))
            .sortWithinPartitions("ts", *order)
        )
        return sorted_df.selectExpr("key", "payload AS value", non_null_headers)

    @staticmethod
    def from_records(records: DataFrame) -> DataFrame:
        """Convert Kafka source records to the topic message schema."""
        exprs = {"payload": "value", "key": "key"}
        exprs |= {
            name: f"get(filter(headers, header -> header.key = '{name}'), 0).value"
            for name in _HEADER_TYPES
        }
        decoded = {
            name: F.make_valid_utf8(F.expr(expr).cast("string"))
            for name, expr in exprs.items()
        }
        return records.select(
            "topic",
            F.col("partition").alias("partition_no"),
            F.col("offset").alias("offset_no"),
            clock.from_micros(F.unix_micros("timestamp")).alias("ts"),
            *(
                column.try_cast(_HEADER_TYPES.get(name, "string")).alias(name)
                for name, column in decoded.items()
            ),
        )
