"""The greedy matcher, which assigns the nearest free bike to each request in order, and its batch replay jobs.

Time is divided into ticks, usually five-second batches. Within a tick, all location reports apply before any request.
A report marks its bike as free at that position even if it was in use, so a bike's availability intervals (stays)
depend only on its reports. Each interval can be assigned at most once, which is the problem that
:func:`pedalgrid.operators.assignment.assign` solves.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.functions import clock, geo, wire
from pedalgrid.operators.assignment import AssignmentRule, SizeLimits, assign
from pedalgrid.operators.metrics import GREAT_CIRCLE_METRES
from pedalgrid.operators.ordered import with_window_measures, following, running_count
from pedalgrid.operators.skew import prevent_broadcast
from pedalgrid.plans import inventory
from pedalgrid.sources import files, tables
from pedalgrid.sources.folders import run_concurrently, materialize, materialize_all
from pedalgrid.sources.stores import BatchOutput

ANSWER_COLUMNS = ["status", "bike_id", "bike_lat", "bike_lon", "distance"]
WALK_LIMIT_M = 500.0
WAITING_RULE = AssignmentRule(reach=0.01, patience=60)
APPROX_NEAREST_RULE = AssignmentRule(stretch=1.25, slack=0.0005)
_REQUEST_COLUMNS = ["seq", "user_id", "tick AS batch_id"]
_BIKES_PER_FILE = 100_000


@dataclass(frozen=True)
class Matcher:
    """Configurable matcher that assigns bikes to requests.

    ``order`` lists the message sort columns, starting with ``ts``. ``tick_length`` is in microseconds. With
    ``by_region``, a request can only match bikes in its own region.
    """

    order: Sequence[str] = ("ts", "seq")
    rule: AssignmentRule = AssignmentRule()
    tick_length: int = clock.BATCH_INTERVAL
    by_region: bool = False
    sizes: SizeLimits = SizeLimits()

    def tick(self) -> Column:
        return clock.period_index("ts", self.tick_length)

    def stays(
        self, locations: DataFrame, initial_inventory: DataFrame | None = None
    ) -> DataFrame:
        """Build the availability interval ``since <= tick < until`` for each report or initial inventory entry."""
        reports = locations.select(
            "bike_id", "lat", "lon", *self.order, self.tick().alias("since")
        )
        intervals = with_window_measures(
            reports, ["bike_id"], self.order, until=following(F.col("since"))
        ).drop(*self.order)
        if initial_inventory is not None:
            first_reports = reports.groupBy("bike_id").agg(
                F.min("since").alias("until")
            )
            initial_state = initial_inventory.select(
                "bike_id", "lat", "lon", F.lit(-clock.MAX_MICROS).alias("since")
            )
            intervals = intervals.unionByName(
                initial_state.join(prevent_broadcast(first_reports), "bike_id", "left")
            )
        return materialize(
            intervals.withColumn(
                "until", F.coalesce("until", F.lit(clock.MAX_MICROS))
            ).filter("since < until")
        )

    def queue(self, requests: DataFrame) -> DataFrame:
        """Add ``tick`` and ``turn`` (the 1-based queue position) to requests, which must already be deduplicated."""
        return materialize(
            with_window_measures(
                requests, [], self.order, turn=running_count()
            ).withColumn("tick", self.tick())
        )

    def serve(self, queue: DataFrame, intervals: DataFrame) -> DataFrame:
        """Match the queued requests, adding ``ANSWER_COLUMNS`` and ``waited``."""
        return _build_answers(queue, self.hand_out(queue, intervals))

    def hand_out(self, queue: DataFrame, intervals: DataFrame) -> DataFrame:
        """Return the bike assigned to each matched request, keyed by ``turn``."""
        zone = geo.region_name() if self.by_region else F.lit("all")
        return assign(
            queue.withColumns({"zone": zone, "market": zone}),
            intervals.withColumns({"zone": zone, "item_id": F.col("bike_id")}),
            self.rule,
            self.sizes,
        ).withColumnsRenamed(
            {"item_id": "bike_id", "item_lat": "bike_lat", "item_lon": "bike_lon"}
        )

    def run(
        self,
        locations: DataFrame,
        requests: DataFrame,
        initial_inventory: DataFrame | None = None,
    ) -> "Outcome":
        """Compute a match result for every request."""
        intervals, queue = run_concurrently(
            lambda: self.stays(locations, initial_inventory),
            lambda: self.queue(requests),
        )
        return Outcome(self.serve(queue, intervals), intervals)


def _build_answers(queue: DataFrame, assignments: DataFrame) -> DataFrame:
    answers = queue.join(prevent_broadcast(assignments), "turn", "left")
    return answers.withColumn("status", F.expr("nvl2(bike_id, 'matched', 'no_bike')"))


@dataclass(frozen=True)
class Outcome:
    """The per-request results of one matcher run, and the availability intervals they were matched against."""

    answers: DataFrame
    stays: DataFrame

    def left_free(self) -> DataFrame:
        """Return the final inventory: the bikes that haven't been assigned since their latest report."""
        last_assigned = self.answers.groupBy("bike_id").agg(
            F.max(F.col("tick") + F.col("waited")).alias("taken")
        )
        return (
            self.stays.filter(F.col("until") == clock.MAX_MICROS)
            .join(prevent_broadcast(last_assigned), "bike_id", "left")
            .filter("taken IS NULL OR taken < since")
            .select("bike_id", "lat", "lon")
        )


def _run_matcher(spark: SparkSession, data_dir: str, matcher: Matcher) -> Outcome:
    # Duplicate locations yield empty intervals that get filtered out, so no deduplication shuffle is needed.
    locations = tables.filter_valid_rows(
        tables.read(spark, data_dir, "bike_locations"), "bike_id"
    )
    return matcher.run(locations, tables.requests(spark, data_dir))


def match_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the full history to compute the expected match for each request and the final inventory."""
    outcome = _run_matcher(spark, data_dir, Matcher())
    out = BatchOutput(spark, output)
    matches = outcome.answers.selectExpr(*_REQUEST_COLUMNS, *ANSWER_COLUMNS)
    return out.tables(matches=matches, inventory=outcome.left_free())["matches"]


def match_replay_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the history for each region independently, so that requests never match bikes in another region."""
    answers = _run_matcher(spark, data_dir, Matcher(by_region=True)).answers
    return answers.select("*", *geo.region()).selectExpr(
        *_REQUEST_COLUMNS, *ANSWER_COLUMNS, *geo.REGION_COLUMNS
    )


def match_walk_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the history using great-circle distance, matching only bikes within 500 metres."""
    answers = _run_matcher(
        spark,
        data_dir,
        Matcher(rule=AssignmentRule(metric=GREAT_CIRCLE_METRES, reach=WALK_LIMIT_M)),
    ).answers
    return answers.selectExpr(*_REQUEST_COLUMNS, *ANSWER_COLUMNS).withColumnRenamed(
        "distance", "distance_m"
    )


def match_with_waiting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the history with a queue: a rider with no bike within 0.01 degrees waits up to five minutes for one."""
    answers = _run_matcher(spark, data_dir, Matcher(rule=WAITING_RULE)).answers
    return answers.selectExpr(
        "seq",
        "user_id",
        "status",
        "bike_id",
        "distance",
        "int(waited) AS waited_batches",
    )


def match_replay_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the history with approximate nearest-neighbour matching to reduce recomputation.

    Co-located requests are spread over similarly close bikes instead of contending for the same one, which limits
    cascading reassignments between blocks. No bike is double-booked, and the results don't depend on partitioning.
    """
    answers = _run_matcher(spark, data_dir, Matcher(rule=APPROX_NEAREST_RULE)).answers
    return answers.selectExpr(*_REQUEST_COLUMNS, "bike_id", "distance")


def clear_backlog(
    bikes: DataFrame, requests: DataFrame, sizes: SizeLimits = SizeLimits()
) -> DataFrame:
    """Match requests in order against a fixed inventory: with N bikes, the first N requests are matched.

    Requests from all areas contend for the last bikes, which would make all blocks interdependent. To avoid this, each
    stage assigns only half of the remaining bikes (or one block, if larger), and the next stage re-tiles the rest.
    """
    matcher = Matcher(sizes=sizes)
    assignments = []
    num_assigned = 0
    unbounded = {"since": F.lit(-clock.MAX_MICROS), "until": F.lit(clock.MAX_MICROS)}
    intervals, queue = run_concurrently(
        lambda: materialize(bikes.withColumns(unbounded)),
        lambda: matcher.queue(requests),
    )
    num_bikes, num_requests = run_concurrently(intervals.count, queue.count)
    while True:
        last_turn = min(
            num_bikes,
            num_requests,
            num_assigned + max(sizes.block, (num_bikes - num_assigned) // 2),
        )
        assignments.append(
            matcher.hand_out(
                queue.filter(F.col("turn").between(num_assigned + 1, last_turn)),
                intervals,
            )
        )
        if last_turn == min(num_bikes, num_requests):
            return _build_answers(queue, reduce(DataFrame.union, assignments))
        intervals = materialize(intervals.join(assignments[-1], "bike_id", "left_anti"))
        num_assigned = last_turn


def match_single_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear a backlog as one batch: apply all locations, then assign the nearest free bike to each request in order."""
    bikes = inventory.get_latest_positions(
        tables.read(spark, data_dir, "bike_locations")
    )
    return clear_backlog(bikes, tables.requests(spark, data_dir)).select(
        "seq", "user_id", *ANSWER_COLUMNS
    )


def feed_file_matching(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the pipeline end to end: read saved inventory and feed files, write match messages and a new inventory."""
    out = BatchOutput(spark, output)
    records, entries = materialize_all(
        files.parse_feed_records(tables.read(spark, data_dir, "feed_files")),
        files.parse_inventory_entries(tables.read(spark, data_dir, "inventory_files")),
    )
    requests = wire.filter_valid_records(records, wire.REQUEST).select(
        "file_id", "record_no", "ts", "user_id", "lat", "lon"
    )
    matcher = Matcher(order=("ts", "file_id"))
    outcome = matcher.run(
        wire.filter_valid_records(records, wire.LOCATION),
        requests,
        files.get_latest_inventory(entries),
    )
    matches = outcome.answers.filter("status = 'matched'")
    run_concurrently(
        lambda: out.table("feed_quarantine", files.get_feed_rejects(records)),
        lambda: out.table("inventory_quarantine", files.get_inventory_rejects(entries)),
        lambda: matches.select(wire.encode_match_message()).write.text(
            out.path("matches")
        ),
        lambda: _save_inventory(outcome.left_free(), out.path("inventory")),
    )
    return outcome.answers.selectExpr(
        "file_id", "record_no", "user_id", "tick AS batch_id", *ANSWER_COLUMNS
    )


def _save_inventory(bikes: DataFrame, path: str) -> None:
    bikes = materialize(bikes)
    file_id = F.pmod(F.hash("bike_id"), F.lit(bikes.count() // _BIKES_PER_FILE + 1))
    inventory.export(bikes.withColumn("file_id", file_id), ["file_id"], path)
