"""Skew-resistant window functions that split hot keys across tasks.

A window partitioned by bike, user or room sends all rows of a key to one task, and an unpartitioned window sends
the entire input to one task. :func:`with_window_measures` instead splits hot keys into chunks at sampled boundaries,
evaluates the window within each chunk, and combines the results using one summary row per chunk. Other keys are not
split and incur no overhead. The rows are shuffled once. Inputs of a few megabytes use a regular window.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalgrid.operators.skew import (
    is_small,
    get_sample_size,
    sample_by_hash,
    drop_hot_duplicates,
)

_FRAME_THROUGH_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FRAME_BEFORE_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_LAST_THROUGH_CURRENT = (
    f"last({{value}}, true) OVER ({{window}} {_FRAME_THROUGH_CURRENT})"
)
_LAST_BEFORE_CURRENT = (
    f"last({{value}}, true) OVER ({{window}} {_FRAME_BEFORE_CURRENT})"
)
_FIRST_AFTER_CURRENT = "lead({value}) IGNORE NULLS OVER ({window})"
_CHUNK_LAST = "max_by({value}, if({value} IS NULL, NULL, _place))"
_CHUNK_FIRST = "min_by({value}, if({value} IS NULL, NULL, _place))"


@dataclass(frozen=True)
class WindowMeasure:
    """A value column and the SQL templates that evaluate a window function over it within and across chunks."""

    value: Column
    inside_chunk: str
    chunk_summary: str
    across_chunks: str
    combined: str = "coalesce({name}, _carried_{name})"


def previous(value: Column) -> WindowMeasure:
    """Return a measure for the last non-null value before the current row."""
    return WindowMeasure(value, _LAST_BEFORE_CURRENT, _CHUNK_LAST, _LAST_BEFORE_CURRENT)


def latest(value: Column) -> WindowMeasure:
    """Return a measure for the last non-null value up to and including the current row."""
    return WindowMeasure(
        value, _LAST_THROUGH_CURRENT, _CHUNK_LAST, _LAST_BEFORE_CURRENT
    )


def following(value: Column) -> WindowMeasure:
    """Return a measure for the first non-null value after the current row."""
    return WindowMeasure(
        value, _FIRST_AFTER_CURRENT, _CHUNK_FIRST, _FIRST_AFTER_CURRENT
    )


def running_sum(value: Column) -> WindowMeasure:
    """Return a measure for the cumulative sum through the current row, treating nulls as 0."""
    return WindowMeasure(
        value,
        f"coalesce(sum({{value}}) OVER ({{window}} {_FRAME_THROUGH_CURRENT}), 0)",
        "sum({value})",
        f"sum({{value}}) OVER ({{window}} {_FRAME_BEFORE_CURRENT})",
        "{name} + coalesce(_carried_{name}, 0)",
    )


def running_count(condition: Column | None = None) -> WindowMeasure:
    """Return a measure counting matching rows through the current row, or the 1-based row number without a condition."""
    return running_sum(F.lit(1) if condition is None else condition.cast("int"))


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column for each measure, over a window partitioned by ``keys`` and sorted ascending by ``order``.

    ``keys`` may be empty. Key and order columns must not contain nulls, and ``rows`` must be deterministic because it
    is read more than once.
    """
    return _apply_window_measures(rows, keys, order, measures, once=False)


def with_distinct_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Apply :func:`with_window_measures` to distinct rows.

    Deduplication reuses the window's shuffle, so sum measures are not supported.
    """
    if any(
        measure.chunk_summary not in (_CHUNK_FIRST, _CHUNK_LAST)
        for measure in measures.values()
    ):
        raise ValueError("a sum would count the copies in other chunks")
    return _apply_window_measures(
        rows if is_small(rows) else drop_hot_duplicates(rows),
        keys,
        order,
        measures,
        once=True,
    )


def _apply_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: dict[str, WindowMeasure],
    once: bool,
) -> DataFrame:
    value_cols = {f"_value_{name}": measure.value for name, measure in measures.items()}

    def render_exprs(
        template_attr: str, alias: str = "{name}", window: str = ""
    ) -> list[str]:
        return [
            f"{getattr(measure, template_attr)} AS {alias}".format(
                name=name, value=f"_value_{name}", window=window
            )
            for name, measure in measures.items()
        ]

    def apply_window(df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        with_values = (
            df.repartition(*partition_keys).distinct() if once else df
        ).withColumns(value_cols)
        return with_values.selectExpr(
            *df.columns,
            *render_exprs(
                "inside_chunk", window=_window_spec_sql(partition_keys, order)
            ),
        )

    if keys and is_small(rows):
        return apply_window(rows, keys)
    chunked = with_chunks(rows, keys, order)
    chunk_keys = [*keys, "_chunk"]
    chunk_results = apply_window(chunked.select(*rows.columns, "_chunk"), chunk_keys)
    # Safe to broadcast: there is one summary row per chunk of a hot key, so at most twice the sample size.
    carryover = (
        chunked.filter("_cuts IS NOT NULL")
        .withColumns(value_cols)
        .groupBy(*chunk_keys)
        .agg(*map(F.expr, render_exprs("chunk_summary", "{value}")))
        .selectExpr(
            *chunk_keys,
            *render_exprs(
                "across_chunks", "_carried_{name}", _window_spec_sql(keys, ["_chunk"])
            ),
        )
    )
    return chunk_results.join(F.broadcast(carryover), chunk_keys, "left").selectExpr(
        *rows.columns, *render_exprs("combined")
    )


def as_of_join(
    events: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    name: str,
    forward: bool = False,
) -> DataFrame:
    """Add column ``name`` to each event from the latest ``lookup`` row with the same keys at or before its ``ts``.

    If ``forward`` is set, use the earliest row at or after ``ts`` instead. Both sides must have ``ts`` and ``seq``,
    which breaks ties between lookup rows with the same timestamp.
    """
    lookup_side = 1 if forward else -1
    timeline = events.withColumn("_side", F.lit(0)).unionByName(
        lookup.select(
            *keys,
            "ts",
            "seq",
            F.lit(lookup_side).alias("_side"),
            F.col(name).alias("_fact"),
        ),
        allowMissingColumns=True,
    )
    measure = (following if forward else latest)(F.col("_fact"))
    return (
        with_window_measures(timeline, keys, ["ts", "_side", "seq"], **{name: measure})
        .filter("_side = 0")
        .drop("_side", "_fact")
    )


def _window_spec_sql(keys: Sequence[str], order: Sequence[str]) -> str:
    return (
        f"PARTITION BY {', '.join(keys)} " if keys else ""
    ) + f"ORDER BY {', '.join(order)}"


def with_chunks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Split hot keys into chunks that cover contiguous ranges of ``order``.

    Adds ``_place``, the order columns as a struct; ``_cuts``, the sorted boundaries sampled for a hot key; and
    ``_chunk``, the number of boundaries at or before the row.
    """
    rows = rows.withColumn("_place", F.struct(*order))
    sample = sample_by_hash(rows.select(*keys, "_place"))
    boundaries = sample.groupBy(*keys).agg(
        F.sort_array(F.collect_set("_place")).alias("_cuts")
    )
    if keys:
        rows = rows.join(
            F.broadcast(boundaries.filter("size(_cuts) > 1")), list(keys), "left"
        )
    else:
        rows = rows.withColumn("_cuts", boundaries.scalar())
    # Unroll the binary search so it stays in the join's generated code, which avoids copying the array.
    chunk_expr = "0"
    for bit in reversed(range(get_sample_size(rows).bit_length())):
        step = 1 << bit
        rows = rows.withColumn(
            "_chunk",
            F.expr(
                f"{chunk_expr} + if(get(_cuts, {chunk_expr} + {step - 1}) <= _place, {step}, 0)"
            ),
        )
        chunk_expr = "_chunk"
    return rows
