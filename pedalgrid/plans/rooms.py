"""Rooms, in which riders chat and travel together.

A user joins a room by creating it or by sending an acceptance (even without an invitation), and leaves all rooms on
disconnect. A room's leader is its most recent creator, even if disconnected. Clients outside any room send an empty
room id.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.functions import geo
from pedalgrid.functions import strict_json as js
from pedalgrid.operators.components import connected_components
from pedalgrid.operators.intervals import join_containing_intervals
from pedalgrid.operators.ordered import with_window_measures, as_of_join, previous
from pedalgrid.operators.skew import first_per_key, salted_join
from pedalgrid.plans import presence as presence_log
from pedalgrid.sources import tables
from pedalgrid.sources.folders import materialize, materialize_all
from pedalgrid.sources.stores import BatchOutput

_ACCEPTED = 1
# Event types a leader can share with the room: a destination, the map bounds or the street view.
_EVENT_TYPES = ["travel", "bounds", "streetview"]


def has_room_id() -> Column:
    return F.col("room_id") != ""


def accepts() -> Column:
    return (F.col("kind") == "answer") & (F.col("status") == _ACCEPTED)


def filter_join_events(room_events: DataFrame) -> DataFrame:
    """Return the create and accept events by which users join rooms. Duplicate deliveries are not removed."""
    join_events = room_events.filter(
        has_room_id() & ((F.col("kind") == "create") | accepts())
    )
    return join_events.select("seq", "ts", "room_id", "user_id", "kind")


def build_memberships(room_events: DataFrame, presence: DataFrame) -> DataFrame:
    """Build room membership intervals ``joined_ts <= t < left_ts``, with the join event's ``seq`` and ``kind``."""
    disconnects = tables.once(
        presence.filter("kind = 'disconnect'"), "user_id"
    ).withColumn("left_ts", F.col("ts"))
    intervals = as_of_join(
        filter_join_events(room_events).distinct(),
        disconnects,
        ["user_id"],
        "left_ts",
        forward=True,
    )
    return first_per_key(
        intervals, ["room_id", "user_id", "left_ts"], ["ts", "seq"]
    ).withColumnRenamed("ts", "joined_ts")


def fan_out_to_recipients(
    messages: DataFrame, room_events: DataFrame, presence: DataFrame
) -> DataFrame:
    """Return one row per message and ``recipient_id``: the sender and every member of the room at send time."""
    members = (
        build_memberships(room_events, presence)
        .drop("kind")
        .withColumnRenamed("user_id", "recipient_id")
    )
    messages, members = materialize_all(messages, members)
    peer_deliveries = join_containing_intervals(
        messages, members, "room_id", "joined_ts", "left_ts"
    ).filter("recipient_id <> user_id")
    return peer_deliveries.unionByName(
        messages.withColumn("recipient_id", F.col("user_id"))
    )


def filter_leader_events(events: DataFrame, room_events: DataFrame) -> DataFrame:
    """Keep the events whose sender was the room's leader at send time."""
    create_events = (
        filter_join_events(room_events)
        .filter("kind = 'create'")
        .distinct()
        .withColumnRenamed("user_id", "leader_id")
    )
    with_leader = as_of_join(
        events.filter(has_room_id()), create_events, ["room_id"], "leader_id"
    )
    return with_leader.filter("user_id = leader_id").drop("leader_id")


def build_trips(room_events: DataFrame, presence: DataFrame) -> DataFrame:
    """Return one trip per chosen destination and traveller, starting from the traveller's latest login position."""
    travel_events = tables.once(
        room_events.filter("kind = 'event' AND event_type = 'travel'"),
        "user_id",
        "room_id",
        "payload",
    )
    coords = js.elements(F.when(F.size("document") == 1, js.field("to")))
    travel_events = materialize(
        js.with_json_entries(
            travel_events, F.concat(F.lit('{"to":'), "payload", F.lit("}"))
        )
        .withColumns(
            {
                "to_lat": js.parse_unquoted_number(F.get(coords, 0)),
                "to_lon": js.parse_unquoted_number(F.get(coords, 1)),
            }
        )
        .filter(geo.is_valid_coordinate("to_lat", "to_lon"))
        .drop("payload", "document")
    )
    eligible_events = filter_leader_events(travel_events, room_events).unionByName(
        travel_events.filter("room_id = ''")
    )
    travellers = (
        fan_out_to_recipients(eligible_events, room_events, presence)
        .drop("user_id")
        .withColumnRenamed("recipient_id", "user_id")
    )
    # The outer struct is never null, so a login without a valid position still overrides earlier logins.
    login_struct = F.struct(presence_log.parse_login_position().alias("position"))
    logins = tables.once(
        presence.filter("kind = 'login'").withColumn("login", login_struct),
        "user_id",
        "login",
    )
    return as_of_join(materialize(travellers), logins, ["user_id"], "login").selectExpr(
        "seq",
        "ts",
        "user_id",
        "room_id",
        "login.position.lat AS from_lat",
        "login.position.lon AS from_lon",
        "to_lat",
        "to_lon",
    )


def _read_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.read(spark, data_dir, "room_events"), tables.read(
        spark, data_dir, "presence_events"
    )


def group_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every member's trip to each destination their leader picks; users outside any room travel alone."""
    return build_trips(*_read_logs(spark, data_dir)).drop("ts")


def room_event_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deliver leader events to room members and drop all others; only travel events are echoed to the sender."""
    room_events, presence = _read_logs(spark, data_dir)
    shared_events = room_events.filter(
        (F.col("kind") == "event") & F.col("event_type").isin(_EVENT_TYPES)
    )
    leader_events = filter_leader_events(
        tables.once(shared_events, "user_id", "room_id", "event_type", "payload"),
        room_events,
    )
    deliveries = fan_out_to_recipients(leader_events, room_events, presence).filter(
        "event_type = 'travel' OR recipient_id <> user_id"
    )
    outbox = deliveries.select(
        "seq", "recipient_id", "room_id", "event_type", "payload"
    )
    return BatchOutput(spark, output).table("outbox", outbox)


def room_chat_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deliver each room chat message to the room's members at send time, and echo it to the sender."""
    messages = (
        tables.read(spark, data_dir, "chat_messages")
        .filter("room_id IS NOT NULL")
        .distinct()
    )
    outbox = fan_out_to_recipients(messages, *_read_logs(spark, data_dir)).selectExpr(
        "seq", "recipient_id", "room_id", "user_id AS sender_id", "user_name", "message"
    )
    return BatchOutput(spark, output).table("outbox", outbox)


def room_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List room membership intervals and flag users who joined without an invitation."""
    room_events, presence = _read_logs(spark, data_dir)
    invitations = (
        room_events.filter("kind = 'invite'")
        .groupBy("room_id", F.col("target_id").alias("user_id"))
        .agg(F.min("ts").alias("invited_ts"))
    )
    joined_by_expr = """CASE WHEN kind = 'create' THEN 'create'
                        WHEN invited_ts <= joined_ts THEN 'invited' ELSE 'uninvited' END"""
    memberships = salted_join(
        materialize(build_memberships(room_events, presence)),
        invitations,
        ["room_id", "user_id"],
        "left",
    )
    return memberships.selectExpr(
        "seq",
        "room_id",
        "user_id",
        "joined_ts",
        "left_ts",
        f"{joined_by_expr} AS joined_by",
    )


def room_invitations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each invitation by whether it was valid, delivered and accepted."""
    room_events, presence = _read_logs(spark, data_dir)
    invites = materialize(
        tables.once(
            room_events.filter("kind = 'invite'"), "room_id", "user_id", "target_id"
        )
    )
    addressed_invites = invites.filter(
        has_room_id() & F.col("target_id").isNotNull()
    ).drop("user_id")
    connection_events = presence_log.steps(
        presence.filter("kind <> 'login'")
    ).selectExpr(
        "user_id AS target_id", "ts", "step AS seq", "kind = 'connect' AS connected"
    )
    acceptances = room_events.filter(accepts() & has_room_id()).selectExpr(
        "user_id AS target_id", "room_id", "ts", "seq", "ts AS accepted_ts"
    )
    with_connection = as_of_join(
        addressed_invites, connection_events.distinct(), ["target_id"], "connected"
    )
    with_acceptance = as_of_join(
        addressed_invites,
        acceptances.distinct(),
        ["target_id", "room_id"],
        "accepted_ts",
        forward=True,
    )
    creators = (
        room_events.filter("kind = 'create'")
        .groupBy("user_id")
        .agg(F.min("ts").alias("founded_ts"))
    )
    outcome_expr = """CASE WHEN (room_id <> '' AND founded_ts <= ts) IS NOT TRUE THEN 'no_room'
                      WHEN target_id = user_id THEN 'self'
                      WHEN connected IS NOT TRUE THEN 'undelivered'
                      WHEN accepted_ts IS NOT NULL THEN 'accepted' ELSE 'not_accepted' END"""
    return (
        salted_join(invites, creators, ["user_id"], "left")
        .join(with_connection.select("seq", "connected"), "seq", "left")
        .join(with_acceptance.select("seq", "accepted_ts"), "seq", "left")
        .selectExpr(
            "seq",
            "room_id",
            "user_id AS inviter_id",
            "target_id",
            f"{outcome_expr} AS outcome",
            "accepted_ts",
        )
        .withColumn(
            "accepted_ts", F.expr("if(outcome = 'accepted', accepted_ts, NULL)")
        )
    )


def room_create_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate create events against the one-room-per-user rule and flag leader takeovers from reused room ids."""
    join_events = filter_join_events(tables.read(spark, data_dir, "room_events"))
    first_joins = join_events.groupBy("user_id").agg(
        F.min(F.struct("ts", "seq"))["seq"].alias("first_seq")
    )
    create_events = materialize(
        salted_join(
            join_events.filter("kind = 'create'").distinct(), first_joins, ["user_id"]
        )
    )
    return with_window_measures(
        create_events,
        ["room_id"],
        ["ts", "seq"],
        previous_leader_id=previous(F.col("user_id")),
    ).selectExpr(
        "seq",
        "room_id",
        "user_id",
        "seq = first_seq AS allowed",
        "previous_leader_id",
        "(previous_leader_id <> user_id) IS TRUE AS takeover",
    )


def rider_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into connected components, linked directly or transitively by shared rooms."""
    user_rooms = (
        filter_join_events(tables.read(spark, data_dir, "room_events"))
        .select("user_id", "room_id")
        .distinct()
    )
    # Link each user's rooms to one anchor room, so the graph contains only room nodes.
    anchors = user_rooms.groupBy("user_id").agg(F.min("room_id").alias("anchor"))
    user_rooms = materialize(salted_join(user_rooms, anchors, ["user_id"]))
    labels = connected_components(
        user_rooms.selectExpr("room_id AS a", "anchor AS b")
    ).toDF("room_id", "component")
    labelled = salted_join(user_rooms, labels, ["room_id"], "left")
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "room_id"))
    )
    groups = labelled.groupBy("component").agg(
        F.min("user_id").alias("group_id"),
        F.count_if(F.col("room_id") == F.col("anchor")).alias("group_users"),
        F.count_distinct("room_id").alias("group_rooms"),
    )
    users = salted_join(labelled.filter("room_id = anchor"), groups, ["component"])
    return users.select("user_id", "group_id", "group_users", "group_rooms")
