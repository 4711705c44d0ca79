"""Streaming chat views: chat bubbles on the map and sessionized room conversations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalgrid.functions import clock
from pedalgrid.operators.ordered import with_window_measures, following
from pedalgrid.operators.skew import last_per_key, salted_join
from pedalgrid.plans.chat import format_chat_line, filter_world_chat
from pedalgrid.plans.rooms import has_room_id
from pedalgrid.sources.folders import materialize
from pedalgrid.streaming.replay import replay
from pedalgrid.streaming.service import (
    OrderedService,
    StepProgress,
    with_seq_dedup_keys,
)

BUBBLE_TTL = 5 * clock.SECOND
SESSION_GAP = 5 * clock.MINUTE


class ChatBubbles(OrderedService):
    """Writes each world chat bubble after it expires or is replaced by the sender's next message."""

    row_schema = "seq bigint, ts timestamp_ntz, user_id string, bubble string"

    def __init__(self, spark: SparkSession, folder: str | None = None, delay: int = 0):
        super().__init__(spark, folder, delay)
        display_schema = (
            "shown_from timestamp_ntz, shown_until timestamp_ntz, ended_by string"
        )
        self.bubbles = self.log(
            "bubbles", f"seq bigint, user_id string, bubble string, {display_schema}"
        )

    def prepare(self, chat: DataFrame) -> DataFrame:
        return with_seq_dedup_keys(filter_world_chat(chat)).withColumn(
            "bubble", format_chat_line()
        )

    def advance(self, df: DataFrame, progress: StepProgress) -> DataFrame:
        expiry = F.col("ts") + clock.micros_to_interval(BUBBLE_TTL)
        with_next_ts = with_window_measures(
            df, ["user_id"], ["ts", "seq"], next_ts=following(F.col("ts"))
        )
        bubbles = with_next_ts.filter(progress.is_settled(expiry)).select(
            "seq",
            "user_id",
            "bubble",
            F.col("ts").alias("shown_from"),
            F.least("next_ts", expiry).alias("shown_until"),
            F.when(F.col("next_ts") < expiry, "replaced")
            .otherwise("expired")
            .alias("ended_by"),
        )
        self.bubbles.commit(bubbles, progress.version)
        return df.filter(~progress.is_settled(expiry))


def chat_bubbles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each world chat bubble's display interval: five seconds, or until the sender's next message if sooner."""
    service = ChatBubbles(spark, output)
    replay(service, data_dir, "chat_messages")
    return service.bubbles.read()


class RoomConversations(OrderedService):
    """Sessionizes each room's chat and appends message counts per session and speaker at each step.

    A session window would send all rows of a busy room, whose session never closes, to a single task. Instead, messages
    are pre-aggregated into five-minute buckets, which cannot contain a session gap, and only the buckets are sorted.
    """

    # Each room's latest message is carried over to the next step with its session start in ``first_ts``.
    row_schema = "seq bigint, ts timestamp_ntz, room_id string, user_id string, first_ts timestamp_ntz"

    def __init__(self, spark: SparkSession, folder: str | None = None, delay: int = 0):
        super().__init__(spark, folder, delay)
        schema = "room_id string, first_ts timestamp_ntz, user_id string, last_ts timestamp_ntz, messages bigint"
        self._spoken = self.log("spoken", schema)

    def prepare(self, chat: DataFrame) -> DataFrame:
        return with_seq_dedup_keys(chat.filter(has_room_id())).withColumn(
            "first_ts", F.lit(None).cast("timestamp_ntz")
        )

    def advance(self, df: DataFrame, progress: StepProgress) -> DataFrame:
        expiry = F.col("ts") + clock.micros_to_interval(SESSION_GAP)
        helper_columns = {
            "period": clock.period_index("ts", SESSION_GAP),
            "counted": F.col("first_ts").isNotNull(),
        }
        settled = df.filter(progress.is_settled()).withColumns(helper_columns)
        room_window = Window.partitionBy("room_id").orderBy("period")
        is_same_session = F.col("opens") <= F.lag("quiet_from").over(room_window)
        buckets = (
            settled.groupBy("room_id", "period")
            .agg(
                F.min(F.coalesce("first_ts", "ts")).alias("opens"),
                F.max(expiry).alias("quiet_from"),
            )
            # A late message is assigned to the carried-over session that has already advanced past it.
            .withColumn(
                "opens",
                F.min("opens").over(
                    Window.partitionBy("room_id").orderBy(F.desc("period"))
                ),
            )
            .withColumn(
                "starts", F.when(is_same_session, None).otherwise(F.col("opens"))
            )
            .select(
                "room_id", "period", F.max("starts").over(room_window).alias("first_ts")
            )
        )
        sessionized = materialize(
            salted_join(settled.drop("first_ts"), buckets, ["room_id", "period"]).drop(
                "period"
            )
        )
        by_speaker = sessionized.filter("NOT counted").groupBy(
            "room_id", "first_ts", "user_id"
        )
        speaker_counts = by_speaker.agg(
            F.max("ts").alias("last_ts"), F.count("*").alias("messages")
        )
        self._spoken.commit(speaker_counts, progress.version)
        recent = sessionized.filter(
            clock.to_epoch_micros(expiry) >= min(progress.frontier, progress.now)
        ).drop("counted")
        return df.filter(~progress.is_settled()).unionByName(
            last_per_key(recent, ["room_id"], ["ts", "seq"])
        )

    def conversations(self) -> DataFrame:
        return (
            self._spoken.read()
            .groupBy("room_id", "first_ts")
            .agg(
                F.max("last_ts").alias("last_ts"),
                F.sum("messages").alias("messages"),
                F.count_distinct("user_id").alias("speakers"),
            )
        )


def room_conversations_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each room's chat into conversations that end after five minutes of inactivity."""
    service = RoomConversations(spark, output)
    replay(service, data_dir, "chat_messages")
    return service.conversations()
