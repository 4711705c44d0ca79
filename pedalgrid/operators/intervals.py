"""Range join between events and the time intervals that contain them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalgrid.functions import clock
from pedalgrid.operators.ordered import with_window_measures, running_count
from pedalgrid.operators.skew import repartition_by_keys, co_partition, with_salts
from pedalgrid.sources.folders import materialize

_OPENS, _CLOSES, _MOMENT = 0, 1, 2
_PAGE_SIZE = 32


def join_containing_intervals(
    events: DataFrame, intervals: DataFrame, key: str, start_col: str, end_col: str
) -> DataFrame:
    """Join each event to the intervals with the same key where ``start_col <= ts < end_col``; a null end is unbounded.

    ``events`` has ``key``, ``seq`` and ``ts``; ``intervals`` has ``key``, a unique ``seq``, the start and end columns
    and any payload columns. The result has the event columns and the payload columns.

    Joining on the key alone would compare every event of a hot key with all of that key's intervals. Instead, events
    are numbered within each key, each interval becomes a range of those numbers, and the join is on pages of
    ``_PAGE_SIZE`` numbers, so the cost scales with the output size.
    """
    payload_cols = [
        name
        for name in intervals.columns
        if name not in (key, "seq", start_col, end_col)
    ]
    endpoints = F.array(
        F.struct(F.col(start_col).alias("ts"), F.lit(_OPENS).alias("mark")),
        F.struct(
            F.coalesce(end_col, clock.max_timestamp()).alias("ts"),
            F.lit(_CLOSES).alias("mark"),
        ),
    )
    timeline = intervals.select(
        key, "seq", *payload_cols, F.inline(endpoints)
    ).unionByName(
        events.select(key, "seq", "ts", F.lit(_MOMENT).alias("mark")),
        allowMissingColumns=True,
    )
    is_event = F.col("mark") == _MOMENT
    numbered = materialize(
        with_window_measures(
            timeline, [key], ["ts", "mark", "seq"], number=running_count(is_event)
        )
    )

    event_positions = numbered.filter(is_event).selectExpr(
        "seq", "number", f"number div {_PAGE_SIZE} AS page"
    )
    ranges = (
        repartition_by_keys(numbered.filter(~is_event), "seq")
        .groupBy(key, "seq", *payload_cols)
        .agg((F.min("number") + 1).alias("low"), F.max("number").alias("high"))
        .filter("low <= high")
        .select(
            key,
            *payload_cols,
            "low",
            "high",
            F.expr(
                f"explode(sequence(low div {_PAGE_SIZE}, high div {_PAGE_SIZE})) AS page"
            ),
        )
    )
    join_keys = [key, "page", "salt"]
    ranges, paged_events = co_partition(
        *with_salts(ranges, events.join(event_positions, "seq"), [key, "page"]),
        join_keys,
    )
    return (
        ranges.join(paged_events, join_keys)
        .filter("number BETWEEN low AND high")
        .select(*events.columns, *payload_cols)
    )
