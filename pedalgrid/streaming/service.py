"""Base classes for streaming services: startup, recovery, event-time ordering and deduplication.

Each micro-batch is assigned a version. All writes are committed under that version (see
:mod:`pedalgrid.sources.stores`) and depend only on state from earlier versions. This makes retries idempotent: a
micro-batch that Spark reruns after a crash reads the same state, skips the committed writes and completes the rest.
"""

import json
import math
import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pedalgrid.functions import clock, wire
from pedalgrid.operators.skew import first_per_key
from pedalgrid.sources.folders import (
    FileSystem,
    run_concurrently,
    new_temp_folder,
    materialize,
    scratch_scope,
)
from pedalgrid.sources.stores import MergedTable, VersionedLog
from pedalgrid.sources.topics import FolderTopics

INITIAL_VERSION = 0
_RETAINED_STEPS = 3
_DEDUP_STATE_SCHEMA = "source string, word bigint, bits bigint, stamp timestamp_ntz"


class Service(ABC):
    """A streaming job that keeps its checkpoint, state and output in ``folder``."""

    output_mode = "append"
    trigger_interval = "5 seconds"
    # Event time only advances when new rows arrive, so buffered rows are flushed after this many idle seconds.
    # A value of 0 disables buffering.
    idle_seconds = math.inf

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_temp_folder(spark, "service")
        # For bounded input: the micro-batch that reaches this event time is the final one and flushes all rows.
        self.last_batch_from = clock.MAX_MICROS
        self._lock = threading.Lock()
        self._last_batch_at = time.monotonic()

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Combine the service's input streams into the single stream to process."""

    @abstractmethod
    def process(self, batch_df: DataFrame, version: int) -> None:
        """Process one micro-batch and commit the results under ``version``."""

    def finish(self) -> None:
        """Flush all buffered rows, as if the input had ended."""

    def start(self, *streams: DataFrame, available_now: bool = False) -> StreamingQuery:
        """Start or resume the query. With ``available_now``, it stops after the currently available input."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
        )
        trigger = (
            {"availableNow": True}
            if available_now
            else {"processingTime": self.trigger_interval}
        )
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process the currently available input, then stop."""
        self.start(*streams, available_now=True).awaitTermination()

    def run(self, *streams: DataFrame, stop: threading.Event) -> None:
        """Process the streams until ``stop`` is set, letting the in-flight micro-batch commit its output."""
        if not self.idle_seconds:
            self.last_batch_from = -clock.MAX_MICROS
        query, self._last_batch_at = self.start(*streams), time.monotonic()
        try:
            while not query.awaitTermination(1):
                with self._lock:
                    if stop.is_set():
                        break
                    is_idle = time.monotonic() - self._last_batch_at > self.idle_seconds
                    if (
                        is_idle
                        and not query.status["isDataAvailable"]
                        and query.lastProgress
                    ):
                        self.finish()
        finally:
            query.stop()

    def log(self, name: str, schema: str) -> VersionedLog:
        """Return an append-only table in the service's folder."""
        return VersionedLog(self.spark, f"{self.folder}/{name}", schema)

    def table(self, name: str, schema: str, merge_fn, **options) -> MergedTable:
        """Return a keyed table in the service's folder."""
        return MergedTable(
            self.spark, f"{self.folder}/{name}", schema, merge_fn, **options
        )

    def own_topics(self) -> FolderTopics:
        """Return the default topic sink, used when no destination is given."""
        return FolderTopics(self.spark, f"{self.folder}/topics")

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Micro-batches use odd versions; even versions are reserved for the initial state and for flushes.
        with self._lock, scratch_scope(self.spark):
            self.process(batch_df, 2 * batch_id + 1)
            self._last_batch_at = time.monotonic()


def with_seq_dedup_keys(log_df: DataFrame, source_col: str | None = None) -> DataFrame:
    """Add deduplication keys based on ``seq``. For a union of logs, ``source_col`` identifies each row's log."""
    source = F.col(source_col).cast("string") if source_col else F.lit("log")
    return log_df.withColumns(
        {"source": source, "number": F.col("seq"), "stamp": F.col("ts")}
    )


class DeduplicatingService(Service):
    """A service that processes each message once, no matter how late it is redelivered or resent.

    The stream must have ``source``, ``number`` and ``stamp`` columns that are identical across deliveries. Seen
    messages are tracked in a bitmap with one bit per number. Its 64-bit words are sorted by their latest stamp, so a
    micro-batch reads only the recent ones. No state is held in memory, and no watermark is needed to drop old rows.
    """

    delivery_order: Sequence[str] = ("ts",)
    # Schema of the quarantine table. If set, rows with a rejection ``reason`` are quarantined.
    rejects: str | None = None

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._seen = self.table(
            "seen", _DEDUP_STATE_SCHEMA, self._merged_words, tiers=3, layout=["stamp"]
        )
        self.quarantine = self.rejects and self.log("quarantine", self.rejects)

    @abstractmethod
    def consume(self, df: DataFrame, version: int) -> None:
        """Process the valid, deduplicated messages of a micro-batch and commit the results."""

    def process(self, batch_df: DataFrame, version: int) -> None:
        # Rows are sorted by these keys, which is only fast if the first key has high cardinality.
        deduped_df = materialize(
            first_per_key(batch_df, ["number", "source"], self.delivery_order)
        )
        if self._seen.newest() >= 0:
            min_stamp = (
                deduped_df.agg(clock.to_epoch_micros("min(stamp)")).first()[0] or 0
            )
            seen_df = self._seen.unmerged(version).filter(
                F.col("stamp") >= clock.from_micros(min_stamp)
            )
            is_seen = F.expr(
                "source = seen_in AND shiftright(number, 6) = word AND getbit(bits, int(number & 63)) = 1"
            )
            deduped_df = materialize(
                deduped_df.join(
                    seen_df.selectExpr("source AS seen_in", "word", "bits"),
                    is_seen,
                    "left_anti",
                )
            )
        bitmap_exprs = (
            "shiftright(number, 6) AS word",
            "shiftleft(1L, int(number & 63)) AS bits",
        )
        actions = [
            partial(
                self._seen.upsert,
                deduped_df.selectExpr("source", *bitmap_exprs, "stamp"),
                version,
            )
        ]
        if self.quarantine:
            actions.append(
                partial(self.quarantine.commit, wire.invalid(deduped_df), version)
            )
        run_concurrently(
            partial(
                self.consume,
                (
                    wire.filter_valid_records(deduped_df)
                    if self.quarantine
                    else deduped_df
                ),
                version,
            ),
            *actions,
        )

    @staticmethod
    def _merged_words(bitmap_df: DataFrame) -> DataFrame:
        return bitmap_df.groupBy("source", "word").agg(
            F.bit_or("bits").alias("bits"), F.max("stamp").alias("stamp")
        )


@dataclass(frozen=True)
class StepProgress:
    """Event-time progress of one step of an ordered service, in microseconds.

    ``frontier`` is the step's watermark: event times before it are final. ``previous`` is the watermark reached by
    earlier steps. ``now`` is the maximum ``ts`` of any valid row so far, and ``any_late`` indicates whether this step
    received a row with a ``ts`` before ``previous``.
    """

    version: int
    previous: int
    frontier: int
    now: int
    any_late: bool = False

    def is_settled(self, ts: Column | str = "ts") -> Column:
        """Return whether ``ts`` is before the watermark, so the input up to and including it counts as complete."""
        return clock.to_epoch_micros(ts) < self.frontier

    def is_new(self, ts: Column | str = "ts") -> Column:
        """Return whether ``ts`` is at or after the previous step's watermark."""
        return clock.to_epoch_micros(ts) >= self.previous


class OrderedService(DeduplicatingService):
    """A service whose result depends on the event-time (``ts``) order of its rows.

    A micro-batch may end anywhere, even between rows with the same timestamp, so rows are buffered until event time
    has passed them by ``delay`` microseconds. This makes the result independent of batch boundaries. Rows that arrive
    later than that are not dropped: they are processed immediately, but earlier output is not revised. The same applies
    to all rows that follow one with a far-future timestamp, until ``ts`` catches up.
    """

    row_schema: str
    tick_length = 1

    def __init__(self, spark: SparkSession, folder: str | None = None, delay: int = 0):
        super().__init__(spark, folder)
        self.delay = delay
        self.idle_seconds += delay / clock.SECOND
        self._carried = self.log("carried", self.row_schema)
        self._files = FileSystem(spark, self.folder)
        self._begun, self._done = (
            f"{self.folder}/steps/begun",
            f"{self.folder}/steps/done",
        )

    @abstractmethod
    def advance(self, df: DataFrame, progress: StepProgress) -> DataFrame:
        """Commit finalized results from the deduplicated buffered and new rows, and return the rows to buffer."""

    def consume(self, df: DataFrame, version: int) -> None:
        last_step = self._last_step(before=version)
        buffered_df = self._carried.read([last_step.version])
        prev_watermark = min(last_step.frontier, self._tick_end(last_step.now))
        batch_min_ts, batch_max_ts = df.agg(
            clock.to_epoch_micros("min(ts)"), clock.to_epoch_micros("max(ts)")
        ).first()
        max_event_ts = (
            last_step.now if batch_max_ts is None else max(last_step.now, batch_max_ts)
        )
        if max_event_ts >= self.last_batch_from:
            watermark = clock.MAX_MICROS
        elif batch_max_ts is not None and batch_max_ts < prev_watermark:
            # The watermark is ahead of the whole batch, so waiting for it to advance could stall indefinitely.
            watermark = self._tick_end(max_event_ts)
        else:
            watermark = max(
                prev_watermark,
                self._tick_end(max_event_ts - self.delay) - self.tick_length,
            )
        progress = StepProgress(
            version,
            prev_watermark,
            watermark,
            max_event_ts,
            batch_min_ts is not None and batch_min_ts < prev_watermark,
        )
        self._step(buffered_df.union(df.select(*buffered_df.columns)), progress)

    def finish(self) -> None:
        with scratch_scope(self.spark):
            last_step = self._last_step()
            if last_step.version % 2 and last_step.frontier < clock.MAX_MICROS:
                flush_step = StepProgress(
                    last_step.version + 1,
                    last_step.frontier,
                    clock.MAX_MICROS,
                    last_step.now,
                )
                self._step(self._carried.read([last_step.version]), flush_step)

    def _tick_end(self, ts_micros: int) -> int:
        return (ts_micros // self.tick_length + 1) * self.tick_length

    def _steps(self) -> list[int]:
        return sorted(
            int(path.rsplit("/", 1)[1])
            for path in self._files.glob(f"{self._begun}/[0-9]*")
        )

    def _last_step(self, before: float = math.inf) -> StepProgress:
        """Return the last started step. An interrupted flush is completed here, since Spark does not track it."""
        version = max(
            (version for version in self._steps() if version < before),
            default=INITIAL_VERSION,
        )
        if version == INITIAL_VERSION:
            return StepProgress(
                version, -clock.MAX_MICROS, -clock.MAX_MICROS, -clock.MAX_MICROS
            )
        step = self._recorded(version)
        if not self._files.exists(f"{self._done}/{version}"):
            if version % 2:
                raise RuntimeError(
                    "the last micro-batch was interrupted; resume the stream first"
                )
            self._step(self._carried.read([version - 1]), step)
        return step

    def _recorded(self, version: int) -> StepProgress:
        return StepProgress(
            **json.loads(self._files.read_text(f"{self._begun}/{version}"))
        )

    def _step(self, df: DataFrame, progress: StepProgress) -> None:
        # Progress is logged ahead of any write, so a retry uses the same values even if the delay has changed.
        begun_path, done_path = (
            f"{folder}/{progress.version}" for folder in (self._begun, self._done)
        )
        if self._files.exists(done_path):
            return
        if self._files.exists(begun_path):
            progress = self._recorded(progress.version)
        else:
            self._files.write_text(begun_path, json.dumps(asdict(progress)))
        self._carried.commit(self.advance(df, progress), progress.version)
        self._files.write_text(done_path, "")
        for version in self._steps()[:-_RETAINED_STEPS]:
            self._files.discard(f"{self._begun}/{version}")
            self._files.discard(f"{self._done}/{version}")
            self._carried.expire(before=version + 1)
