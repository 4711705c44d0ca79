"""Streaming fleet monitoring based on bike timelines: per-bike alerts and bike supply per map cell."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.functions import clock, geo
from pedalgrid.operators.ordered import following
from pedalgrid.plans import timeline
from pedalgrid.sources.folders import run_concurrently, materialize
from pedalgrid.streaming.replay import replay
from pedalgrid.streaming.service import (
    OrderedService,
    StepProgress,
    with_seq_dedup_keys,
)

SILENT_AFTER = 24 * clock.HOUR
OVERDUE_AFTER = 2 * clock.HOUR
_ALERT_SCHEMA = "bike_id bigint, alert string, seq bigint, lat double, lon double, due_ts timestamp_ntz"


class TimelineService(OrderedService):
    """Base class for services that process timelines incrementally, keeping each bike's latest row as state."""

    row_schema = timeline.SCHEMA

    def __init__(self, spark: SparkSession, folder: str | None = None, delay: int = 0):
        super().__init__(spark, folder, delay)
        self.last_rows = self.table("last_rows", timeline.SCHEMA, timeline.last_rows)

    @abstractmethod
    def follow(self, settled: DataFrame, progress: StepProgress) -> None:
        """Process the newly settled rows and write the results."""

    def prepare(self, locations: DataFrame, notices: DataFrame) -> DataFrame:
        return with_seq_dedup_keys(timeline.combine_logs(locations, notices), "kind")

    def continued(
        self, settled: DataFrame, bikes: DataFrame, progress: StepProgress
    ) -> DataFrame:
        """Union the latest stored rows for ``bikes`` with the settled rows, flagging the latter as ``fresh``.

        Late rows that do not sort after their bike's stored row are dropped.
        """
        previous_state = materialize(
            self.last_rows.read(progress.version, keys=bikes.select("bike_id"))
        )
        if progress.any_late:
            last_sort_keys = previous_state.select(
                "bike_id", F.struct(*timeline.ORDER).alias("last")
            )
            is_newer = F.col("last").isNull() | (
                F.col("last") < F.struct(*timeline.ORDER)
            )
            settled = materialize(
                settled.join(last_sort_keys, "bike_id", "left")
                .filter(is_newer)
                .drop("last")
            )
        return previous_state.withColumn("fresh", F.lit(False)).unionByName(
            settled.withColumn("fresh", F.lit(True))
        )

    def advance(self, df: DataFrame, progress: StepProgress) -> DataFrame:
        settled = df.filter(progress.is_settled())
        run_concurrently(
            lambda: self.follow(settled, progress),
            lambda: self.last_rows.upsert(settled, progress.version),
        )
        return df.filter(~progress.is_settled())


class BikeAlerts(TimelineService):
    """Sets a deadline per row and logs an alert to ``raised`` if event time passes it before the bike's next row."""

    def __init__(self, spark: SparkSession, folder: str | None = None, delay: int = 0):
        super().__init__(spark, folder, delay)
        self.raised = self.log("raised", _ALERT_SCHEMA)
        self.cleared = self.log(
            "cleared", "alert string, seq bigint, cleared_ts timestamp_ntz"
        )

    def follow(self, settled: DataFrame, progress: StepProgress) -> None:
        timeout = F.when(timeline.is_notice(), OVERDUE_AFTER).otherwise(SILENT_AFTER)
        due_ts = F.col("ts") + clock.micros_to_interval(timeout)
        watermark = clock.from_micros(min(progress.frontier, progress.now))
        newly_due = self.last_rows.unmerged(progress.version).filter(
            progress.is_new(due_ts) & (due_ts < watermark)
        )
        affected_bikes = settled.select("bike_id").union(newly_due.select("bike_id"))
        timelines = self.continued(settled, affected_bikes, progress)
        timed_out = materialize(
            timeline.follow(timelines, cleared_ts=following(F.col("ts")))
            .filter(due_ts < F.coalesce("cleared_ts", watermark))
            .withColumns(
                {
                    "alert": F.when(timeline.is_notice(), "overdue").otherwise(
                        "silent"
                    ),
                    "due_ts": due_ts,
                }
            )
        )
        self.raised.commit(
            timed_out.filter(F.col("fresh") | progress.is_new("due_ts")),
            progress.version,
        )
        self.cleared.commit(
            timed_out.filter("cleared_ts IS NOT NULL"), progress.version
        )

    def alerts(self) -> DataFrame:
        raised = self.raised.read()
        return raised.join(self.cleared.read(), ["alert", "seq"], "left").select(
            *raised.columns, "cleared_ts"
        )


def bike_alerts_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Raise an alert when a parked bike sends no report for a day or a matched bike isn't returned within two hours."""
    service = BikeAlerts(spark, output)
    replay(service, data_dir, "bike_locations", "match_notices")
    return service.alerts()


class CellSupply(TimelineService):
    """Counts arrivals and departures of free bikes per map cell. Each step upserts only the cells that changed."""

    def __init__(self, spark: SparkSession, folder: str | None = None, delay: int = 0):
        super().__init__(spark, folder, delay)
        schema = "cell_lat int, cell_lon int, arrivals bigint, departures bigint"
        self._cells = self.table("cells", schema, self._added_up)

    @staticmethod
    def _added_up(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*geo.CELL_COLUMNS).agg(
            *(F.sum(name).alias(name) for name in ("arrivals", "departures"))
        )

    def follow(self, settled: DataFrame, progress: StepProgress) -> None:
        deltas = timeline.compute_cell_deltas(
            self.continued(settled, settled, progress)
        ).filter("fresh")
        counts = deltas.selectExpr(
            *geo.CELL_COLUMNS,
            "int(change > 0) AS arrivals",
            "int(change < 0) AS departures"
        )
        self._cells.upsert(counts, progress.version)

    def cells(self) -> DataFrame:
        return self._cells.read().withColumn(
            "free_bikes", F.col("arrivals") - F.col("departures")
        )


def cell_supply_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a running count of free bikes per map cell as bikes arrive, leave or are matched."""
    service = CellSupply(spark, output)
    replay(service, data_dir, "bike_locations", "match_notices")
    return service.cells()
