"""Streams for downstream consumers: typed logs decoded from the topics, and the event feed for map pages."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.functions import wire
from pedalgrid.operators.ordered import with_window_measures, previous, running_count
from pedalgrid.operators.skew import last_per_key, salted_join
from pedalgrid.plans import messages, presence
from pedalgrid.sources import tables
from pedalgrid.sources.folders import run_concurrently, materialize
from pedalgrid.sources.topics import BROKER_ORDER, Topics, with_dedup_keys
from pedalgrid.streaming.replay import replay
from pedalgrid.streaming.service import (
    OrderedService,
    StepProgress,
    Service,
    with_seq_dedup_keys,
)

PAGE_TOPIC = "page-feed"
# Maps each record type to the short name and table name of its log.
_LOGS_BY_RECORD_TYPE = {
    wire.LOCATION: ("locations", "bike_locations"),
    wire.REQUEST: ("requests", "bike_requests"),
    wire.MATCH: ("notices", "match_notices"),
}
# Event names expected by the map pages.
_EVENT_BY_RECORD_TYPE = {wire.LOCATION: "bike-location", wire.MATCH: "bike-requested"}
_EVENT_BY_KIND = {
    "connect": "user_connection",
    "login": "create_user",
    "disconnect": "user_disconnect",
}
_EVENT_SCHEMA = "event_no bigint, event string, message string"


class SequenceAssigner:
    """Assigns gapless sequence numbers per key, starting at 1 and continuing across service steps."""

    def __init__(self, service: Service, key: str, name: str):
        self._key, self._name = key, name
        self._last = service.table(
            f"last_{name}", f"{key} string, {name} bigint", self._highest
        )

    def _highest(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self._key).agg(F.max(self._name).alias(self._name))

    def apply(self, df: DataFrame, order: list[str], version: int) -> DataFrame:
        last_seq = self._last.read(version, keys=df.select(self._key)).toDF(
            self._key, "so_far"
        )
        with_last_seq = materialize(salted_join(df, last_seq, [self._key], "left"))
        ranked = with_window_measures(
            with_last_seq, [self._key], order, place=running_count()
        )
        result = materialize(
            ranked.selectExpr(*df.columns, f"nvl(so_far, 0) + place AS {self._name}")
        )
        self._last.upsert(result, version)
        return result


class TopicDecoder(OrderedService):
    """Appends valid topic records to typed logs in the service folder, which downstream views read as streams.

    Bike returns carry no rider ID in the wire format. A location that directly follows a match notice for the same
    bike is treated as a return by that notice's rider.
    """

    row_schema = (
        "record string, partition_no int, offset_no bigint, ts timestamp_ntz, "
        "bike_id bigint, user_id string, lat double, lon double, sent_ts timestamp_ntz"
    )
    rejects = messages.REJECTS_SCHEMA
    # On equal timestamps, locations sort before matches.
    _bike_order = ["ts", "record", "partition_no", "offset_no"]

    def __init__(self, spark: SparkSession, folder: str | None = None, delay: int = 0):
        super().__init__(spark, folder, delay)
        self.logs = {
            record_type: self.log(
                table, f"{tables.SCHEMAS[table]}, partition_no int, offset_no bigint"
            )
            for record_type, (_, table) in _LOGS_BY_RECORD_TYPE.items()
        }
        get_latest = partial(last_per_key, keys=["bike_id"], order=self._bike_order)
        self._last_rows, self._seq = self.table(
            "last_rows", self.row_schema, get_latest
        ), SequenceAssigner(self, "record", "seq")

    def prepare(self, topic_messages: DataFrame) -> DataFrame:
        return with_dedup_keys(
            wire.decode_topics(topic_messages).withColumn(
                "payload", wire.rejected_payload()
            )
        )

    def advance(self, df: DataFrame, progress: StepProgress) -> DataFrame:
        version = progress.version
        is_request = F.col("record") == wire.REQUEST
        settled = self._seq.apply(
            df.filter(progress.is_settled()), BROKER_ORDER, version
        )
        bike_events = settled.filter(~is_request)
        is_notice = F.col("record") == wire.MATCH
        previous_state = self._last_rows.read(
            version, keys=bike_events.select("bike_id")
        )
        timelines = bike_events.unionByName(
            materialize(previous_state), allowMissingColumns=True
        )
        locations = (
            with_window_measures(
                timelines,
                ["bike_id"],
                self._bike_order,
                before=previous(F.struct("user_id")),
            )
            .filter(~is_notice & F.col("seq").isNotNull())
            .withColumn("user_id", F.col("before.user_id"))
        )
        run_concurrently(
            partial(self.logs[wire.LOCATION].commit, locations, version),
            partial(
                self.logs[wire.REQUEST].commit, settled.filter(is_request), version
            ),
            partial(self.logs[wire.MATCH].commit, settled.filter(is_notice), version),
            partial(self._last_rows.upsert, bike_events, version),
        )
        return df.filter(~progress.is_settled())


def topic_decode_service(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode the three topics into typed logs for the streaming views, distinguishing returns from tracker reports."""
    service = TopicDecoder(spark, output)
    replay(service, data_dir, "topic_messages")
    locations, requests, notices = (
        service.logs[record_type].read().withColumn("log_name", F.lit(name))
        for record_type, (name, _) in _LOGS_BY_RECORD_TYPE.items()
    )
    all_logs = locations.unionByName(requests, True).unionByName(notices, True)
    return all_logs.select(
        "log_name",
        "partition_no",
        "offset_no",
        "seq",
        "ts",
        "bike_id",
        "user_id",
        "lat",
        "lon",
    )


def format_user_events(events: DataFrame) -> DataFrame:
    """Format presence events for the page feed by adding ``feed_key``, ``event`` and ``message``."""
    profile = F.expr(
        "named_struct('id', user_id, 'name', user_name, 'object', avatar, 'coordinate', coordinate)"
    )
    login_message = F.when(
        F.col("kind") == "login", F.to_json(profile, {"ignoreNullFields": "false"})
    )
    return events.withColumns(
        {
            "feed_key": F.concat(F.lit("user:"), "user_id"),
            "event": wire.translate("kind", _EVENT_BY_KIND),
            "message": login_message.otherwise(F.col("user_id")),
        }
    )


def bike_key() -> Column:
    return F.concat(F.lit("bike:"), "bike_id")


class PageFeed(OrderedService):
    """Publishes bike and user events for map pages to a single topic, ordered and numbered per key."""

    row_schema = "feed_key string, ts timestamp_ntz, step int, lane int, in_lane bigint, event string, message string"
    rejects = messages.REJECTS_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        delay: int = 0,
        destination: Topics | None = None,
        topic: str = PAGE_TOPIC,
    ):
        super().__init__(spark, folder, delay)
        self.destination = destination or self.own_topics()
        self.topic = topic
        self._event_no = SequenceAssigner(self, "feed_key", "event_no")

    def prepare(
        self, topic_messages: DataFrame, presence_events: DataFrame
    ) -> DataFrame:
        bike_topics = {
            topic: record_type
            for topic, record_type in wire.RECORD_TYPE_BY_TOPIC.items()
            if record_type in _EVENT_BY_RECORD_TYPE
        }
        bike_events = with_dedup_keys(
            wire.decode_topics(topic_messages, bike_topics)
        ).withColumns(
            {
                "feed_key": bike_key(),
                "event": wire.translate("record", _EVENT_BY_RECORD_TYPE),
                "message": F.col("payload"),
                "payload": wire.rejected_payload(),
                "step": (F.col("record") == wire.MATCH).cast("int"),
                "lane": F.col("partition_no"),
                "in_lane": F.col("offset_no"),
            }
        )
        user_events = with_seq_dedup_keys(
            format_user_events(presence.steps(presence_events))
        ).selectExpr("*", "0 AS lane", "seq AS in_lane")
        return bike_events.unionByName(
            user_events.drop("user_name", "avatar", "coordinate"),
            allowMissingColumns=True,
        )

    def advance(self, df: DataFrame, progress: StepProgress) -> DataFrame:
        order = ["ts", "step", "lane", "in_lane"]
        events = self._event_no.apply(
            df.filter(progress.is_settled()), order, progress.version
        ).selectExpr(
            "ts",
            "event_no",
            "feed_key AS key",
            "to_json(struct(event_no, event, message)) AS payload",
            "concat(feed_key, '#', event_no) AS origin",
            "ts AS sent_ts",
        )
        self.destination.publish(
            self.topic, events, self.folder, progress.version, ["event_no"]
        )
        return df.filter(~progress.is_settled())


def decode_page_events(feed_messages: DataFrame) -> DataFrame:
    """Decode page feed messages into events, deduplicating any that were resent."""
    events = feed_messages.selectExpr(
        "key AS feed_key",
        "sent_ts AS ts",
        f"inline(array(from_json(payload, '{_EVENT_SCHEMA}')))",
    )
    return events.select("feed_key", "event_no", "event", "ts", "message").distinct()


def page_feed_service(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: str = PAGE_TOPIC,
) -> DataFrame:
    """Publish bike and user events to one keyed, ordered topic, then read them back as a subscriber would."""
    service = PageFeed(spark, output, topic=topic)
    replay(service, data_dir, "topic_messages", "presence_events")
    return decode_page_events(service.own_topics().read(topic))
