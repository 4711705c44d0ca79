"""Request stream jobs: demand counts, surge alerts, throttling and outcome tracking."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.functions import clock, geo, wire
from pedalgrid.operators.ordered import with_window_measures, as_of_join, running_count
from pedalgrid.operators.skew import last_per_key
from pedalgrid.operators.throttle import throttle
from pedalgrid.plans import messages
from pedalgrid.sources import tables
from pedalgrid.sources.folders import run_concurrently, materialize
from pedalgrid.sources.topics import Topics, with_dedup_keys
from pedalgrid.streaming.replay import replay
from pedalgrid.streaming.service import (
    DeduplicatingService,
    OrderedService,
    StepProgress,
    with_seq_dedup_keys,
)

WINDOW_DURATION = 5 * clock.MINUTE
ALLOWED_LATENESS = 10 * clock.MINUTE
SURGE_WINDOWS = 3
SURGE_RIDERS, SURGE_FACTOR = 5, 3
THROTTLE_INTERVAL = 5 * clock.SECOND
PASSED_TOPIC = "bike-request-passed"
ANSWER_TIMEOUT = 60 * clock.SECOND
_REQUEST_SCHEMA = tables.SCHEMAS["bike_requests"]
_CELL_WINDOW_KEYS = ["window_start", *geo.CELL_COLUMNS]


def _add_duration(duration_micros: int, ts_col: str = "ts") -> Column:
    return F.col(ts_col) + clock.micros_to_interval(duration_micros)


class WindowCounts(DeduplicatingService):
    """Counts distinct ``mark`` values per grid cell and window, allowing for out-of-order requests.

    The values are clustered by window. Each micro-batch recomputes the counts of every window it affects, regardless of
    age, and appends the result. Counts never decrease, so the maximum stored count is the current one.
    """

    counts: tuple[str, str]

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        key_schema = "window_start timestamp_ntz, cell_lat int, cell_lon int"
        self.updates = self.log(
            "counts",
            ", ".join([key_schema, *(f"{name} bigint" for name in self.counts)]),
        )
        mark_schema = f"{key_schema}, counter string, mark string"
        self._marks = self.table(
            "marks",
            mark_schema,
            lambda df: df.distinct(),
            tiers=3,
            layout=["window_start"],
        )

    def prepare(self, requests: DataFrame) -> DataFrame:
        return with_seq_dedup_keys(tables.filter_valid_rows(requests, "user_id"))

    def recount(self, marks: DataFrame, version: int) -> DataFrame:
        """Upsert ``mark`` values per window and ``counter``, and return distinct counts for the affected windows."""
        marks = materialize(
            marks.select(*_CELL_WINDOW_KEYS, "counter", "mark").distinct()
        )
        time_range = map(
            clock.from_micros,
            tables.get_time_range(marks.withColumnRenamed("window_start", "ts")),
        )
        self._marks.upsert(marks, version)
        existing = self._marks.unmerged(version).filter(
            F.col("window_start").between(*time_range)
        )
        grouped = (
            marks.union(existing.join(marks, _CELL_WINDOW_KEYS, "left_semi"))
            .distinct()
            .groupBy(*_CELL_WINDOW_KEYS)
        )
        return grouped.agg(
            *(F.count_if(F.col("counter") == name).alias(name) for name in self.counts)
        )

    def windows(self) -> DataFrame:
        max_counts = (F.max(name).alias(name) for name in self.counts)
        return self.updates.read().groupBy(*_CELL_WINDOW_KEYS).agg(*max_counts)


class DemandWindows(WindowCounts):
    """Counts requests and riders per five-minute event-time window, based on the sender's clock.

    Requests that exceed the allowed lateness go to ``too_late``.
    """

    counts = ("requests", "riders")

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.too_late = self.log("too_late", _REQUEST_SCHEMA)

    def consume(self, requests: DataFrame, version: int) -> None:
        is_too_late = F.col("ts") > clock.event_time() + clock.micros_to_interval(
            ALLOWED_LATENESS
        )
        marks = requests.filter(~is_too_late).select(
            clock.period_start(clock.event_time(), WINDOW_DURATION).alias(
                "window_start"
            ),
            *geo.cell(),
            F.expr(
                "stack(2, 'requests', string(seq), 'riders', user_id) AS (counter, mark)"
            ),
        )
        run_concurrently(
            lambda: self.updates.commit(self.recount(marks, version), version),
            lambda: self.too_late.commit(requests.filter(is_too_late), version),
        )


def demand_windows_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count streaming requests per grid cell and five-minute window, logging those that arrive too late separately."""
    service = DemandWindows(spark, output)
    replay(service, data_dir, "bike_requests")
    return service.windows()


class SurgeAlerts(WindowCounts):
    """Alerts when a cell's rider count in a 15-minute window spikes relative to the previous 15 minutes.

    An alert fires as soon as the thresholds are met, and its count is updated while the window is open. Late requests
    for the previous 15 minutes can retract it.
    """

    counts = ("riders", "riders_before")

    def consume(self, requests: DataFrame, version: int) -> None:
        # Count the rider in each sliding window that contains the request, or whose previous 15 minutes contain it.
        window_offsets = F.explode(
            F.sequence(F.lit(-SURGE_WINDOWS), F.lit(SURGE_WINDOWS - 1))
        )
        marks = requests.withColumn("back", window_offsets).select(
            clock.from_micros(
                (clock.period_index("ts", WINDOW_DURATION) - F.col("back"))
                * WINDOW_DURATION
            ).alias("window_start"),
            *geo.cell(),
            F.when(F.col("back") >= 0, "riders")
            .otherwise("riders_before")
            .alias("counter"),
            F.col("user_id").alias("mark"),
        )
        self.updates.commit(
            self.recount(marks, version).filter(F.col("riders") >= SURGE_RIDERS),
            version,
        )

    def windows(self) -> DataFrame:
        return (
            super()
            .windows()
            .filter(F.col("riders") >= SURGE_FACTOR * F.col("riders_before"))
        )


def demand_surge_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert when the number of riders requesting bikes in a grid cell spikes."""
    service = SurgeAlerts(spark, output)
    replay(service, data_dir, "bike_requests")
    return service.windows()


class RequestGate(OrderedService):
    """Publishes a request to ``topic`` only if it is at least five seconds after the rider's last accepted request."""

    row_schema = "source string, number bigint, origin string, ts timestamp_ntz, user_id string, payload string"

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        delay: int = 0,
        destination: Topics | None = None,
        topic: str = PASSED_TOPIC,
    ):
        super().__init__(spark, folder, delay)
        self.destination = destination or self.own_topics()
        self.topic = topic
        decision_schema = "seq bigint, user_id string, ts timestamp_ntz, passed boolean, passed_seq bigint, origin string"
        self.decisions = self.log("decisions", decision_schema)
        get_latest_per_user = partial(
            last_per_key, keys=["user_id"], order=["version", "ts"]
        )
        self._last_passed = self.table(
            "last_passed", f"{self.row_schema}, version bigint", get_latest_per_user
        )

    def prepare(self, requests: DataFrame) -> DataFrame:
        message_cols = {
            "origin": F.concat(F.lit("request#"), "seq"),
            "payload": wire.request_message(),
        }
        return with_seq_dedup_keys(
            tables.filter_valid_rows(requests, "user_id")
        ).withColumns(message_cols)

    def advance(self, df: DataFrame, progress: StepProgress) -> DataFrame:
        # Seed the throttle with each rider's last accepted request. It is the rider's first row, so it passes again.
        settled = df.filter(progress.is_settled())
        version = progress.version
        previous = materialize(
            self._last_passed.read(version, keys=settled.select("user_id"))
        )
        order_cols = ["ts", "source", "number"]
        queue = materialize(
            with_window_measures(
                previous.unionByName(settled, True), [], order_cols, seq=running_count()
            )
        )
        decisions = materialize(
            throttle(queue, "user_id", THROTTLE_INTERVAL, label="number").filter(
                "version IS NULL"
            )
        )
        passed = decisions.filter("passed").select(*df.columns)
        outgoing = passed.selectExpr("*", "user_id AS key", "ts AS sent_ts")
        run_concurrently(
            lambda: self.decisions.commit(
                decisions.withColumn("seq", F.col("number")), version
            ),
            lambda: self.destination.publish(
                self.topic, outgoing, self.folder, version, order_cols[1:]
            ),
            lambda: self._last_passed.upsert(
                passed.withColumn("version", F.lit(version).cast("bigint")), version
            ),
        )
        return df.filter(~progress.is_settled())


class TopicGate(RequestGate):
    """Throttles the request topic upstream of the streaming matcher, without buffering requests."""

    idle_seconds = 0.0
    rejects = messages.REJECTS_SCHEMA

    def prepare(self, topic_messages: DataFrame) -> DataFrame:
        return with_dedup_keys(
            wire.decode_topics(topic_messages, {wire.REQUEST_TOPIC: wire.REQUEST})
        )


def request_dedup_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Throttle repeated presses of the request button before they reach the matcher."""
    service = RequestGate(spark, output)
    replay(service, data_dir, "bike_requests")
    return service.decisions.read().drop("origin")


class RequestOutcomes(OrderedService):
    """Joins each request to the rider's first match notice within one minute, or marks it as timed out.

    Uses an as-of join, because a stream-stream join would pair every request from a kiosk with all of that kiosk's
    notices within the minute.
    """

    row_schema = "seq bigint, ts timestamp_ntz, user_id string, bike_id bigint"

    def __init__(self, spark: SparkSession, folder: str | None = None, delay: int = 0):
        super().__init__(spark, folder, delay)
        self.outcomes = self.log(
            "outcomes",
            "seq bigint, user_id string, outcome string, notice_seq bigint, bike_id bigint, wait_s double",
        )

    def prepare(self, requests: DataFrame, notices: DataFrame) -> DataFrame:
        events = requests.unionByName(
            notices.filter("bike_id IS NOT NULL"), allowMissingColumns=True
        )
        return with_seq_dedup_keys(
            tables.filter_valid_rows(events, "user_id").withColumn(
                "is_notice", F.isnotnull("bike_id")
            ),
            "is_notice",
        )

    def advance(self, df: DataFrame, progress: StepProgress) -> DataFrame:
        requests = df.filter("bike_id IS NULL")
        notices = df.filter("bike_id IS NOT NULL")
        notice_structs = notices.withColumn("notice", F.struct("seq", "ts", "bike_id"))
        joined = as_of_join(
            requests, notice_structs, ["user_id"], "notice", forward=True
        )
        deadline = _add_duration(ANSWER_TIMEOUT)
        joined = materialize(
            joined.withColumn(
                "notice", F.when(F.col("notice.ts") <= deadline, F.col("notice"))
            )
        )
        is_final = progress.is_settled(F.coalesce("notice.ts", deadline))
        outcomes = joined.filter(is_final).select(
            "seq",
            "user_id",
            F.expr("nvl2(notice, 'answered', 'timed_out') AS outcome"),
            F.col("notice.seq").alias("notice_seq"),
            "notice.bike_id",
            clock.seconds_between("ts", "notice.ts").alias("wait_s"),
        )
        self.outcomes.commit(outcomes, progress.version)
        return (
            joined.filter(~is_final)
            .drop("notice")
            .unionByName(notices.filter(~progress.is_settled()))
        )


def request_outcomes_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join requests to match notices to measure response latency and detect unanswered requests."""
    service = RequestOutcomes(spark, output)
    replay(service, data_dir, "bike_requests", "match_notices")
    return service.outcomes.read()
