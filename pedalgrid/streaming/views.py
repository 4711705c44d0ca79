"""Materialized views for the map server: bikes, held bikes, users and rooms.

Each view keeps the latest event per key and stores deletes as tombstones, so rows may arrive in any order.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.functions import wire
from pedalgrid.operators.skew import last_per_key, salted_join
from pedalgrid.plans import inventory, messages, presence, rooms, timeline
from pedalgrid.sources import tables
from pedalgrid.sources.folders import run_concurrently
from pedalgrid.sources.topics import BROKER_ORDER, Topics, with_dedup_keys
from pedalgrid.streaming import feeds
from pedalgrid.streaming.replay import replay
from pedalgrid.streaming.service import (
    INITIAL_VERSION,
    DeduplicatingService,
    Service,
    with_seq_dedup_keys,
)

BIKE_FEED_TOPIC = "bike-feed"
USER_FEED_TOPIC = "user-feed"
_REPORT_SCHEMA = "bike_id bigint, ts timestamp_ntz, partition_no int, offset_no bigint, lat double, lon double"


class TopicConsumer(DeduplicatingService):
    """A service that decodes and deduplicates topic messages, and quarantines the invalid ones."""

    record_of_topic: dict[str, str]
    rejects = messages.REJECTS_SCHEMA

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        return with_dedup_keys(wire.decode_topics(messages_df, self.record_of_topic))


class InventoryService(TopicConsumer):
    """Upserts location reports and returns into a table with the latest position of each bike."""

    record_of_topic = {wire.LOCATION_TOPIC: wire.LOCATION}

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._bikes = self.table(
            "inventory", f"{_REPORT_SCHEMA}, updates bigint", self._last_and_count
        )

    @staticmethod
    def _last_and_count(reports_df: DataFrame) -> DataFrame:
        latest_report = F.max(F.struct(*BROKER_ORDER, "lat", "lon")).alias("last")
        merged_df = reports_df.groupBy("bike_id").agg(
            latest_report, F.sum("updates").alias("updates")
        )
        return merged_df.select("bike_id", "last.*", "updates")

    def open_with(self, snapshot_df: DataFrame) -> None:
        """Initialize the state from an inventory snapshot. Its rows have no ``ts``, so any message overrides them."""
        initial_df = snapshot_df.selectExpr("bike_id", "lat", "lon", "0L AS updates")
        self._bikes.upsert(
            self._bikes.read(before=INITIAL_VERSION).unionByName(initial_df, True),
            INITIAL_VERSION,
        )

    def consume(self, records_df: DataFrame, version: int) -> None:
        self._bikes.upsert(records_df.withColumn("updates", F.lit(1)), version)

    def bikes(self) -> DataFrame:
        return self._bikes.read().selectExpr(
            "bike_id", "lat", "lon", "ts AS updated_ts", "updates"
        )


def inventory_service(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert streamed reports and returns into the saved inventory, and return each bike's latest position."""
    service = InventoryService(spark, output)
    service.open_with(inventory.read_saved_inventory(spark, data_dir))
    replay(service, data_dir, "topic_messages")
    return service.bikes()


class AvailabilityService(TopicConsumer):
    """Maintains the map of available bikes, and forwards the messages that change it to a topic for map pages."""

    record_of_topic = wire.RECORD_TYPE_BY_TOPIC

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        destination: Topics | None = None,
    ):
        super().__init__(spark, folder)
        self.destination = destination or self.own_topics()
        keep_latest = partial(
            last_per_key,
            keys=["bike_id"],
            order=["ts", "removed", "partition_no", "offset_no"],
        )
        self._bikes = self.table(
            "map", f"{_REPORT_SCHEMA}, removed boolean", keep_latest
        )

    def consume(self, records_df: DataFrame, version: int) -> None:
        changes_df = records_df.filter(F.col("record") != wire.REQUEST)
        is_removed = (F.col("record") == wire.MATCH).alias("removed")
        feed_df = changes_df.withColumns(
            {"key": feeds.bike_key(), "origin": F.concat_ws("#", "source", "number")}
        )
        run_concurrently(
            lambda: self.destination.publish(
                BIKE_FEED_TOPIC, feed_df, self.folder, version
            ),
            lambda: self._bikes.upsert(
                changes_df.select("bike_id", *BROKER_ORDER, "lat", "lon", is_removed),
                version,
            ),
        )

    def bikes(self) -> DataFrame:
        return (
            self._bikes.read()
            .filter("NOT removed")
            .selectExpr("bike_id", "lat", "lon", "ts AS reported_ts")
        )


def availability_service(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Consume all three topics and return the available bikes; a report adds a bike and a match removes it."""
    service = AvailabilityService(spark, output)
    replay(service, data_dir, "topic_messages")
    return service.bikes()


class HeldBikeService(Service):
    """Tracks the bike that each rider holds: set by a match notice, cleared when the rider returns it."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        keep_latest = partial(last_per_key, keys=["user_id"], order=timeline.ORDER)
        self._riders = self.table("held", timeline.SCHEMA, keep_latest)

    def prepare(self, locations_df: DataFrame, notices_df: DataFrame) -> DataFrame:
        return timeline.combine_logs(locations_df, notices_df).filter(
            "user_id IS NOT NULL"
        )

    def process(self, batch_df: DataFrame, version: int) -> None:
        self._riders.upsert(batch_df, version)

    def held(self) -> DataFrame:
        held_df = self._riders.read().filter(timeline.is_notice())
        return held_df.selectExpr(
            "user_id",
            "bike_id",
            "lat AS bike_lat",
            "lon AS bike_lon",
            "ts AS held_since",
        )


def held_bike_service(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the bike that each rider currently holds: set by a match, cleared when the rider returns it."""
    service = HeldBikeService(spark, output)
    replay(service, data_dir, "bike_locations", "match_notices")
    return service.held()


class PresenceService(DeduplicatingService):
    """Tracks logged-in users, and publishes logins and disconnects to a topic for map pages."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        destination: Topics | None = None,
    ):
        super().__init__(spark, folder)
        self.destination = destination or self.own_topics()
        keep_latest = partial(last_per_key, keys=["user_id"], order=presence.ORDER)
        self._users = self.table(
            "users", f"{tables.SCHEMAS['presence_events']}, step int", keep_latest
        )

    def prepare(self, events_df: DataFrame) -> DataFrame:
        return with_seq_dedup_keys(
            presence.steps(events_df.filter("kind <> 'connect'"))
        )

    def consume(self, events_df: DataFrame, version: int) -> None:
        feed_df = feeds.format_user_events(events_df).selectExpr(
            "ts",
            "feed_key AS key",
            "to_json(struct(event, message)) AS payload",
            "'presence#' || seq AS origin",
        )
        run_concurrently(
            lambda: self._users.upsert(events_df, version),
            lambda: self.destination.publish(
                USER_FEED_TOPIC, feed_df, self.folder, version
            ),
        )

    def users(self) -> DataFrame:
        return presence.listed_users(self._users.read())


def presence_service(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the logged-in users with their name, avatar and position; a disconnect removes the user."""
    service = PresenceService(spark, output)
    replay(service, data_dir, "presence_events")
    return service.users()


class RoomService(Service):
    """Tracks each room's leader and members.

    A disconnect is stored once per user and invalidates that user's earlier joins in all rooms.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        event_schema = (
            "seq bigint, ts timestamp_ntz, room_id string, user_id string, kind string"
        )
        keep_latest = partial(last_per_key, order=["ts", "seq"])
        self._leaders = self.table(
            "leaders", event_schema, partial(keep_latest, keys=["room_id"])
        )
        self._joins = self.table(
            "members", event_schema, partial(keep_latest, keys=["room_id", "user_id"])
        )
        self._disconnects = self.table(
            "disconnects", event_schema, partial(keep_latest, keys=["user_id"])
        )

    def prepare(
        self, room_events_df: DataFrame, presence_events_df: DataFrame
    ) -> DataFrame:
        disconnects_df = presence_events_df.filter("kind = 'disconnect'").select(
            "seq", "ts", "user_id", "kind"
        )
        return rooms.filter_join_events(room_events_df).unionByName(
            disconnects_df, allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, version: int) -> None:
        run_concurrently(
            lambda: self._leaders.upsert(batch_df.filter("kind = 'create'"), version),
            lambda: self._joins.upsert(
                batch_df.filter("kind <> 'disconnect'"), version
            ),
            lambda: self._disconnects.upsert(
                batch_df.filter("kind = 'disconnect'"), version
            ),
        )

    def rooms(self) -> DataFrame:
        disconnects_df = self._disconnects.read().selectExpr("user_id", "ts AS left_ts")
        active_member = F.expr("if(left_ts >= ts, NULL, user_id)")
        return (
            salted_join(self._joins.read(), disconnects_df, ["user_id"], "left")
            .groupBy("room_id")
            .agg(
                F.count(active_member).alias("member_count"),
                F.sort_array(F.collect_list(active_member)).alias("members"),
            )
            .join(
                self._leaders.read().selectExpr("room_id", "user_id AS leader_id"),
                "room_id",
                "left",
            )
            .selectExpr(
                "room_id",
                "leader_id",
                "member_count",
                "array_join(members, ',') AS members",
            )
        )


def room_service(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each room's leader and members after replaying room creations, accepted invitations and disconnects."""
    service = RoomService(spark, output)
    replay(service, data_dir, "room_events", "presence_events")
    return service.rooms()
