"""Jobs for world chat, which every connected user receives, and for the transcripts of all channels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.functions import clock
from pedalgrid.operators.ordered import (
    with_window_measures,
    following,
    previous,
    running_count,
)
from pedalgrid.operators.skew import last_per_key
from pedalgrid.plans import presence
from pedalgrid.sources import tables
from pedalgrid.sources.folders import materialize
from pedalgrid.sources.stores import BatchOutput


def filter_world_chat(messages_df: DataFrame) -> DataFrame:
    return messages_df.filter("room_id IS NULL")


def format_chat_line() -> Column:
    """Format a message for display as ``name: text``, without trimming or escaping."""
    return F.concat(
        F.coalesce("user_name", F.lit("")),
        F.lit(": "),
        F.coalesce("message", F.lit("")),
    )


def world_chat_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range of world chat messages that each session receives.

    Every message goes to every connected user, so deliveries aren't enumerated. Instead, a session's start and end are
    merged into the message log, and it receives the messages between them.
    """
    messages_df = tables.once(
        filter_world_chat(tables.read(spark, data_dir, "chat_messages"))
    )
    session_bounds_df = presence.spans(
        tables.read(spark, data_dir, "presence_events"), "connect"
    ).select(
        "user_id",
        F.col("opened_ts").alias("connect_ts"),
        F.posexplode(
            F.array("opened_ts", F.coalesce("closed_ts", clock.max_timestamp()))
        ).alias("closing", "ts"),
        F.xxhash64("user_id").alias("seq"),
    )
    events_df = session_bounds_df.unionByName(
        messages_df, allowMissingColumns=True
    ).withColumn("is_message", F.col("user_id").isNull())
    message_seq = F.when(F.col("is_message"), F.col("seq"))
    offsets_df = with_window_measures(
        materialize(events_df),
        [],
        ["ts", "is_message", "seq"],
        sent=running_count(F.col("is_message")),
        next_seq=following(message_seq),
        previous_seq=previous(message_seq),
    )
    return (
        offsets_df.filter("NOT is_message")
        .groupBy("user_id", "connect_ts")
        .agg(
            F.expr("max(sent) - min(sent) AS received"),
            F.expr(
                "if(max(sent) > min(sent), min_by(next_seq, closing), NULL) AS first_seq"
            ),
            F.expr(
                "if(max(sent) > min(sent), max_by(previous_seq, closing), NULL) AS last_seq"
            ),
        )
    )


def transcripts(messages_df: DataFrame) -> DataFrame:
    """Build a transcript for each channel and hour.

    Lines are first sorted and concatenated per second, so the task for a busy channel's hour only combines those chunks.
    """
    channel = F.coalesce(F.concat(F.lit("room:"), "room_id"), F.lit("world")).alias(
        "channel"
    )
    lines_df = messages_df.filter("room_id IS DISTINCT FROM ''").select(
        "seq", "ts", channel, format_chat_line().alias("text")
    )

    def concat_lines(*order_by: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct(*order_by, "text")))["text"], "\n"
        )

    return (
        lines_df.distinct()
        .groupBy("channel", clock.period_start("ts", clock.SECOND).alias("second"))
        .agg(F.count("*").alias("messages"), concat_lines("ts", "seq").alias("text"))
        .groupBy(
            "channel", clock.period_start("second", clock.HOUR).alias("hour_start")
        )
        .agg(
            F.sum("messages").alias("messages"),
            concat_lines("second").alias("transcript"),
        )
    )


def chat_transcripts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the hourly transcripts of world chat and of every room, partitioned by date."""
    transcripts_df = transcripts(
        tables.read(spark, data_dir, "chat_messages")
    ).withColumn("chat_date", F.to_date("hour_start"))
    return (
        BatchOutput(spark, output)
        .table("transcripts", transcripts_df, ["chat_date"])
        .drop("chat_date")
    )


def last_chat_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest world chat message, and whether their marker is still on the map."""
    latest_df = last_per_key(
        filter_world_chat(tables.read(spark, data_dir, "chat_messages")),
        ["user_id"],
        ["ts", "seq"],
    )
    presence_df = presence.steps(
        tables.read(spark, data_dir, "presence_events").filter("kind <> 'connect'")
    )
    markers_df = presence_df.groupBy("user_id").agg(
        F.max(F.struct("ts", "step"))["step"].alias("last_step")
    )
    on_map = F.col("last_step").eqNullSafe(presence.LOGIN).alias("on_map")
    return latest_df.join(markers_df, "user_id", "left").select(
        "user_id", "seq", "ts", "user_name", "message", on_map
    )
