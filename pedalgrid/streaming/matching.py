"""Streaming matcher: maintain the bike inventory and match each request to the nearest free bike."""

import math
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.functions import clock, wire
from pedalgrid.operators.skew import (
    estimate_input_bytes,
    last_per_key,
    prevent_broadcast,
)
from pedalgrid.plans import inventory, messages
from pedalgrid.plans.matching import ANSWER_COLUMNS, Matcher
from pedalgrid.sources import tables
from pedalgrid.sources.folders import run_concurrently, materialize
from pedalgrid.sources.topics import BROKER_ORDER, Topics, with_dedup_keys
from pedalgrid.streaming.replay import Replay, replay
from pedalgrid.streaming.service import (
    INITIAL_VERSION,
    OrderedService,
    StepProgress,
    with_seq_dedup_keys,
)

_RECORD_SCHEMA = "record string, user_id string, bike_id bigint, lat double, lon double"
_ANSWER_SCHEMA = "user_id string, tick bigint, status string, bike_id bigint, bike_lat double, bike_lon double, distance double"
_FLEET_SCHEMA = (
    "bike_id bigint, state struct<version: bigint, tick: bigint, taken: boolean, lat: double, lon: double>, "
    "reported_ts timestamp_ntz"
)
_SPATIAL_SORT_KEYS = [
    "floor(state.lat)",
    "floor(state.lon)",
    "floor(state.lat * 16)",
    "state.lon",
]
_MAX_SQUARES, _MAX_FINE_SQUARES = 64, 10_000
_FINEST_SIDE, _WIDENING = 1 / 128, 32


@dataclass(frozen=True)
class Surroundings:
    """The search area for a batch: the grid squares that contain requests, each with a search margin."""

    side: float
    margins: dict[tuple[int, int], float]

    @classmethod
    def around(
        cls, squares: set[tuple[int, int]], side: float = _FINEST_SIDE
    ) -> "Surroundings":
        while len(squares) > _MAX_SQUARES:
            squares, side = {(row // 2, col // 2) for row, col in squares}, 2 * side
        return cls(side, dict.fromkeys(squares, 2 * _FINEST_SIDE))

    @staticmethod
    def square(side: float = _FINEST_SIDE) -> list[Column]:
        return [F.floor(F.col(axis) / side) for axis in ("lat", "lon")]

    def hold(self, lat_col: str, lon_col: str) -> Column:
        """Return a filter for positions in the search area, using range predicates that allow Parquet page skipping."""
        bbox_predicates = (
            " AND ".join(
                f"{axis} >= {index * self.side - margin}D AND {axis} <= {(index + 1) * self.side + margin}D"
                for axis, index in zip((lat_col, lon_col), square)
            )
            for square, margin in self.margins.items()
        )
        return F.expr(" OR ".join(bbox_predicates))

    def widened(self, answers: DataFrame, max_distance: float) -> "Surroundings":
        """Widen any margin that could exclude a nearer bike; ``max_distance`` is a request's maximum search radius."""
        search_radius = F.max(F.coalesce("distance", F.lit(max_distance))) * 1.001
        margins = dict(self.margins)
        for row, col, required_margin in (
            answers.groupBy(*self.square(self.side)).agg(search_radius).collect()
        ):
            margins[row, col] = max(
                margins[row, col], min(required_margin, margins[row, col] * _WIDENING)
            )
        return Surroundings(self.side, margins)


class MatchingStream(OrderedService):
    """Runs the batch matcher on each range of settled ticks, starting from the persisted inventory.

    The inventory is clustered by location. Each step reads only the bikes near its requests, expands the search area
    until no nearer bike can have been missed, and upserts only the bikes that changed. Answers are committed before the
    inventory, and a retried step reuses the committed answers.

    A late request is answered in the step that receives it. A late location is applied unless the bike has a newer one.
    """

    matcher: Matcher
    # DDL schema of the columns that identify and order a message.
    message: str
    keeps_newer_reports = True
    # A full scan is cheaper when the inventory has at most this many bytes per request in the step.
    bytes_per_request = 50_000

    def __init__(self, spark: SparkSession, folder: str | None = None, delay: int = 0):
        self.row_schema, self.tick_length = (
            f"{self.message}, {_RECORD_SCHEMA}",
            self.matcher.tick_length,
        )
        super().__init__(spark, folder, delay)
        self.answers = self.log("answers", f"{self.message}, {_ANSWER_SCHEMA}")
        self._fleet = self.table(
            "inventory",
            _FLEET_SCHEMA,
            self._last_known,
            compact_every=64,
            layout=_SPATIAL_SORT_KEYS,
        )

    @staticmethod
    def _last_known(df: DataFrame) -> DataFrame:
        return df.groupBy("bike_id").agg(
            F.max("state").alias("state"), F.max("reported_ts").alias("reported_ts")
        )

    @staticmethod
    def _states(
        df: DataFrame,
        version: int,
        taken: bool,
        ts_expr: str = "CAST(NULL AS timestamp_ntz)",
    ) -> DataFrame:
        state_expr = (
            f"struct({version}L AS version, tick, {taken} AS taken, lat, lon) AS state"
        )
        return df.selectExpr("bike_id", state_expr, f"{ts_expr} AS reported_ts")

    def open_with(self, saved_inventory: DataFrame) -> None:
        """Initialize state from a saved inventory. Has no effect after the service's first start."""
        entries = saved_inventory.withColumn("tick", F.lit(-clock.MAX_MICROS))
        self._fleet.open_with(
            self._states(entries, INITIAL_VERSION, taken=False), INITIAL_VERSION
        )

    def bikes(
        self, before_version: int | None = None, search_area: Surroundings | None = None
    ) -> DataFrame:
        """Return every bike that has ever been free, with its last free location and an ``is_free`` flag."""
        area_filter = (
            search_area.hold("state.lat", "state.lon") if search_area else F.lit(True)
        )
        latest = self._last_known(
            self._fleet.unmerged(before_version, of_snapshot=area_filter)
        ).filter(area_filter)
        return latest.selectExpr(
            "bike_id", "state.lat", "state.lon", "NOT state.taken AS is_free"
        )

    def advance(self, df: DataFrame, progress: StepProgress) -> DataFrame:
        settled = df.filter(progress.is_settled())
        version = progress.version
        locations, requests = (
            settled.filter(F.col("record") == kind)
            for kind in (wire.LOCATION, wire.REQUEST)
        )
        if progress.any_late and self.keeps_newer_reports:
            locations = materialize(
                self._with_last_report(locations, version).filter(
                    "ts >= nvl(reported_ts, ts)"
                )
            )
        if not self.answers.has(version):
            self._answer(locations, requests.drop("bike_id"), version)
        matches = self.answers.read([version]).filter("status = 'matched'")
        self.announce(matches, progress)
        reports = locations.select(
            "bike_id",
            "lat",
            "lon",
            *self.matcher.order,
            self.matcher.tick().alias("tick"),
        )
        reported_states = self._states(
            last_per_key(reports, ["bike_id"], self.matcher.order), version, False, "ts"
        )
        taken_states = self._states(
            matches.selectExpr("*", "bike_lat AS lat", "bike_lon AS lon"), version, True
        )
        self._fleet.upsert(reported_states.union(taken_states), version)
        return df.filter(~progress.is_settled())

    def announce(self, matches: DataFrame, progress: StepProgress) -> None:
        """Hook for publishing a step's matches after they are committed."""

    def _with_last_report(self, df: DataFrame, version: int) -> DataFrame:
        return df.join(
            self._fleet.read(version, keys=df.select("bike_id")).drop("state"),
            "bike_id",
            "left",
        )

    def _answer(self, locations: DataFrame, requests: DataFrame, version: int) -> None:
        squares = (
            requests.groupBy(*Surroundings.square()).count().take(_MAX_FINE_SQUARES)
        )
        if not squares:
            return
        max_bytes = self.bytes_per_request * sum(square["count"] for square in squares)
        full_scan = (
            len(squares) == _MAX_FINE_SQUARES
            or estimate_input_bytes(self._fleet.unmerged(version)) <= max_bytes
        )
        search_area = (
            None
            if full_scan
            else Surroundings.around({square[:2] for square in squares})
        )

        def build_stays() -> DataFrame:
            return self.matcher.stays(
                locations, self.bikes(version, search_area).filter("is_free")
            )

        queue, initial_stays = run_concurrently(
            lambda: self.matcher.queue(requests), build_stays
        )
        answers = self.matcher.serve(queue, initial_stays)
        max_distance = (
            math.hypot(1, 1) if self.matcher.by_region else math.hypot(180, 360)
        )
        while (
            search_area
            and (expanded_area := search_area.widened(answers, max_distance))
            != search_area
        ):
            search_area = expanded_area
            answers = self.matcher.serve(queue, build_stays())
        self.answers.commit(answers, version)


class MatchingService(MatchingStream):
    """Matches the location and request topics in five-second batches of ``ts`` and publishes to the result topic."""

    idle_seconds = 15.0
    matcher = Matcher(order=BROKER_ORDER)
    message = "partition_no int, offset_no bigint, ts timestamp_ntz, origin string, stamp timestamp_ntz"
    rejects = messages.REJECTS_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        delay: int = 0,
        destination: Topics | None = None,
        location_topic: str = wire.LOCATION_TOPIC,
        request_topic: str = wire.REQUEST_TOPIC,
        result_topic: str = wire.RESULT_TOPIC,
    ):
        if len({location_topic, request_topic, result_topic} - {"", None}) < 3:
            raise ValueError(
                "the location, request and result topics need three different names"
            )
        super().__init__(spark, folder, delay)
        self.destination = destination or self.own_topics()
        self.record_of_topic = {
            location_topic: wire.LOCATION,
            request_topic: wire.REQUEST,
        }
        self.result_topic = result_topic

    def prepare(self, topic_messages: DataFrame) -> DataFrame:
        decoded = wire.decode_topics(topic_messages, self.record_of_topic)
        return with_dedup_keys(decoded.withColumn("payload", wire.rejected_payload()))

    def announce(self, matches: DataFrame, progress: StepProgress) -> None:
        # Timestamp each match at the end of its batch, but no earlier than the location report that freed the bike.
        match_ts = clock.from_micros((F.col("tick") + 1) * self.tick_length - 1)
        if progress.any_late:
            matches = self._with_last_report(matches, progress.version)
            match_ts = F.greatest(match_ts, "reported_ts")
        outgoing = matches.withColumn("ts", match_ts).withColumn(
            "payload", wire.encode_match_message()
        )
        outgoing = outgoing.selectExpr(
            "ts", "payload", "origin AS key", "origin", "stamp AS sent_ts"
        )
        self.destination.publish(
            self.result_topic, outgoing, self.folder, progress.version
        )


class ArrivalMatcher(MatchingService):
    """Matches in arrival order, so partition lag and clock skew do not delay results.

    Recorded streams provide ``arrived_ts`` and ``delivery_no``. In a live stream, all rows in a micro-batch share one
    arrival time and none are buffered.
    """

    idle_seconds = 0.0
    matcher = Matcher(
        order=("ts", "delivery_no", "broker_ts", "partition_no", "offset_no")
    )
    message = f"{MatchingService.message}, delivery_no bigint, broker_ts timestamp_ntz"
    delivery_order = matcher.order
    keeps_newer_reports = False

    def prepare(self, topic_messages: DataFrame) -> DataFrame:
        if "arrived_ts" not in topic_messages.columns:
            arrival_cols = {
                "arrived_ts": clock.now(),
                "delivery_no": F.lit(0).cast("bigint"),
            }
            topic_messages, self.last_batch_from = (
                topic_messages.withColumns(arrival_cols),
                -clock.MAX_MICROS,
            )
        return (
            super()
            .prepare(topic_messages)
            .withColumns({"broker_ts": F.col("ts"), "ts": F.col("arrived_ts")})
        )


class ImmediateMatcher(MatchingStream):
    """Matches each request within its region. Live requests are answered in the micro-batch they arrive in."""

    trigger_interval = "0 seconds"
    idle_seconds = 0.0
    matcher = Matcher(tick_length=1, by_region=True)
    message = "seq bigint, ts timestamp_ntz"

    def prepare(self, locations: DataFrame, requests: DataFrame) -> DataFrame:
        valid_locations = tables.filter_valid_rows(locations, "bike_id").withColumn(
            "record", F.lit(wire.LOCATION)
        )
        valid_requests = tables.filter_valid_rows(requests, "user_id").withColumn(
            "record", F.lit(wire.REQUEST)
        )
        return with_seq_dedup_keys(
            valid_locations.unionByName(valid_requests, allowMissingColumns=True),
            "record",
        )


def matching_service(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the main job: consume the location and request topics, and publish each request's nearest free bike."""
    service = MatchingService(spark, output)
    _prepare_replay(service, data_dir, "topic_messages").run(service)
    return service.answers.read().selectExpr(
        "partition_no", "offset_no", "user_id", "tick AS batch_id", *ANSWER_COLUMNS
    )


def matching_late_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Answer every request by arrival time, processing late messages in the batch that receives them.

    ``late`` flags requests whose broker timestamp precedes the start of that batch.
    """
    service = ArrivalMatcher(spark, output)
    _prepare_replay(service, data_dir, "topic_arrivals", by="arrived_ts").run(service)
    answers = service.answers.read().withColumn(
        "late", clock.batch_id("broker_ts") < F.col("tick")
    )
    return answers.selectExpr(
        "partition_no",
        "offset_no",
        "user_id",
        "tick AS batch_id",
        "late",
        *ANSWER_COLUMNS,
    )


def _prepare_replay(
    service: MatchingService, data_dir: str, table_name: str, **options
) -> Replay:
    """Build the replay while concurrently initializing the service from the saved inventory."""
    log_replay, _ = run_concurrently(
        lambda: Replay.of_tables(service, data_dir, table_name, **options),
        lambda: service.open_with(
            inventory.read_saved_inventory(service.spark, data_dir)
        ),
    )
    return log_replay


class _InterruptedService(MatchingService):
    """Injects a worst-case failure: after matches are committed and published, but before the inventory is updated."""

    interrupted = False

    def announce(self, matches: DataFrame, progress: StepProgress) -> None:
        super().announce(matches, progress)
        self.interrupted = True
        raise InterruptedError("planned stop of the recovery drill")


def matching_recovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a recovery drill: restart the matcher after a clean stop and a mid-batch crash, then report every bike.

    Each run uses a new service instance that recovers only from the state persisted by the previous run.
    """
    initial_service = MatchingService(spark, output)
    log_replay = _prepare_replay(initial_service, data_dir, "topic_messages", periods=3)
    log_replay.play_next(initial_service)

    failing_service = _InterruptedService(spark, initial_service.folder)
    try:
        log_replay.play_next(failing_service)
    except StreamingQueryException:
        if not failing_service.interrupted:
            raise

    resumed_service = MatchingService(spark, initial_service.folder)
    log_replay.run(resumed_service)
    match_counts = (
        resumed_service.answers.read()
        .groupBy("bike_id")
        .agg(F.count("*").alias("times_matched"))
    )
    return (
        resumed_service.bikes()
        .join(prevent_broadcast(match_counts), "bike_id", "left")
        .fillna({"times_matched": 0})
    )


def match_immediate_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match each request within its region at low latency, without waiting for a five-second batch."""
    service = ImmediateMatcher(spark, output)
    replay(service, data_dir, "bike_locations", "bike_requests")
    return service.answers.read().select("seq", "user_id", *ANSWER_COLUMNS)
