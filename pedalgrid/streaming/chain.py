"""End-to-end streaming pipeline from UI event to bike assignment and return, with stages connected only by topics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.functions import clock, wire
from pedalgrid.operators.ordered import with_window_measures, following
from pedalgrid.operators.skew import last_per_key
from pedalgrid.plans import inventory
from pedalgrid.sources.folders import run_concurrently, new_temp_folder
from pedalgrid.sources.topics import FolderTopics
from pedalgrid.streaming.ingest import UiGateway
from pedalgrid.streaming.matching import MatchingService
from pedalgrid.streaming.replay import Replay
from pedalgrid.streaming.requests import PASSED_TOPIC, TopicGate
from pedalgrid.streaming.views import TopicConsumer

_HANDOVER_SCHEMA = "user_id string, ts timestamp_ntz, taken boolean, number bigint, origin string, bike_id bigint"
# On equal timestamps a return sorts before a match, so it does not end that match's hold.
_HANDOVER_ORDER = ["ts", "taken", "number"]


class Holdings(TopicConsumer):
    """Tracks the bike each rider holds, based directly on published matches and returns sent from map pages."""

    record_of_topic = {
        wire.LOCATION_TOPIC: wire.LOCATION,
        wire.RESULT_TOPIC: wire.MATCH,
    }

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._handovers = self.log("handovers", _HANDOVER_SCHEMA)
        self._riders = self.table(
            "held",
            _HANDOVER_SCHEMA,
            partial(last_per_key, keys=["user_id"], order=_HANDOVER_ORDER),
        )

    def consume(self, records: DataFrame, version: int) -> None:
        user_id_expr = "coalesce(user_id, sender) AS user_id"
        taken_expr = f"record = '{wire.MATCH}' AS taken"
        handovers = records.selectExpr(
            user_id_expr, "stamp AS ts", taken_expr, "number", "origin", "bike_id"
        ).dropna()
        run_concurrently(
            *(
                partial(write, handovers, version)
                for write in (self._handovers.commit, self._riders.upsert)
            )
        )

    def held(self) -> DataFrame:
        """Return the bike currently held by each rider."""
        return (
            self._riders.read()
            .filter("taken")
            .selectExpr("user_id", "bike_id", "ts AS held_since")
        )

    def holds(self) -> DataFrame:
        """Return each match's ``origin``, bike and ``held_until``, the time of the rider's next match or return."""
        with_end_ts = with_window_measures(
            self._handovers.read(),
            ["user_id"],
            _HANDOVER_ORDER,
            held_until=following(F.col("ts")),
        )
        return with_end_ts.filter("taken").select("origin", "bike_id", "held_until")


class RidePipeline:
    """Chains the gateway, throttle, matching and holdings services. Each resumes independently from its own folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_temp_folder(spark, "chain")
        self.topics = FolderTopics(spark, f"{self.folder}/topics")
        self.gateway = UiGateway(spark, f"{self.folder}/gateway", self.topics)
        self.gate = TopicGate(spark, f"{self.folder}/gate", destination=self.topics)
        self.matcher = MatchingService(
            spark, f"{self.folder}/matcher", 0, self.topics, request_topic=PASSED_TOPIC
        )
        self.holdings = Holdings(spark, f"{self.folder}/holdings")
        self.last_batch_from = clock.MAX_MICROS

    def catch_up(self, ui_messages: DataFrame, topic_messages: DataFrame) -> None:
        """Run all available UI messages and tracker reports through every stage.

        The input must be complete up to and including its latest timestamp.
        """
        # Disable buffering in the throttle: a buffered request would reach the matcher after later locations.
        self.gate.last_batch_from, self.matcher.last_batch_from = (
            -clock.MAX_MICROS,
            self.last_batch_from,
        )
        reports = topic_messages.filter(F.col("topic") == wire.LOCATION_TOPIC)
        self.gateway.catch_up(ui_messages)
        self.gate.catch_up(self.topics.subscribe([wire.REQUEST_TOPIC]))
        self.matcher.catch_up(
            self.topics.subscribe([wire.LOCATION_TOPIC, PASSED_TOPIC]).unionByName(
                reports, True
            )
        )
        self._update_holdings()

    def finish(self) -> None:
        self.matcher.finish()
        self._update_holdings()

    def _update_holdings(self) -> None:
        self.holdings.catch_up(self.topics.subscribe(list(Holdings.record_of_topic)))

    def requests(self) -> DataFrame:
        """Return the outcome of each request."""
        return (
            self.gate.decisions.read()
            .join(
                self.matcher.answers.read().select("origin", "status", "distance"),
                "origin",
                "left",
            )
            .join(self.holdings.holds(), "origin", "left")
            .withColumn(
                "status",
                F.when(F.col("passed"), F.col("status")).otherwise("held_back"),
            )
            .select("seq", "user_id", "status", "bike_id", "distance", "held_until")
        )


def live_ride_chain(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the end-to-end streaming pipeline, from UI event to bike assignment and return.

    Each request has the status ``held_back`` (throttled), ``no_bike`` or ``matched``. A rider holds a bike until their
    next matched request or the next return they send.
    """
    pipeline = RidePipeline(spark, output)
    replay, _ = run_concurrently(
        lambda: Replay.of_tables(pipeline, data_dir, "ui_messages", "topic_messages"),
        lambda: pipeline.matcher.open_with(
            inventory.read_saved_inventory(spark, data_dir)
        ),
    )
    replay.run(pipeline)
    return pipeline.requests()
