"""Rate-limit rows per key, accepting a row only after a cooldown since the last accepted one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalgrid.functions import clock
from pedalgrid.operators.ordered import (
    with_window_measures,
    following,
    latest,
    previous,
)
from pedalgrid.sources.folders import materialize


def throttle(
    df: DataFrame, key: str, cooldown_micros: int, label: str = "seq"
) -> DataFrame:
    """Add a ``passed`` flag and ``passed_seq``, the ``label`` of the latest accepted row. ``seq`` must be unique.

    Each decision depends on the previous one, but no key is scanned sequentially in a single task. A row that follows
    a gap of at least ``cooldown_micros`` is always accepted. Within a burst, each row points to the one that would be
    accepted next, and the chains from the always-accepted rows are resolved by pointer jumping in O(log n) joins.
    """
    cooldown = clock.micros_to_interval(cooldown_micros)
    # Emit an extra marker event per row at the end of its cooldown, when the next row may be accepted.
    events_df = df.select(
        "*",
        F.posexplode(F.array(F.col("ts") + cooldown, "ts")).alias("is_row", "moment"),
    )
    is_row = F.col("is_row") == 1
    events_df = with_window_measures(
        events_df,
        [key],
        ["moment", "is_row", "seq"],
        before=previous(F.when(is_row, F.col("ts"))),
        after=following(F.when(is_row, F.struct("ts", "seq"))),
    )
    events_df = materialize(events_df)
    accepted_df = events_df.filter(
        is_row & F.coalesce(F.col("before") + cooldown <= F.col("ts"), F.lit(True))
    ).select("seq")
    pointers_df = events_df.filter(
        ~is_row & (F.col("after.ts") < F.col("before") + cooldown)
    ).selectExpr("seq", "after.seq AS onto")
    while not (
        reached_df := materialize(pointers_df.join(accepted_df, "seq").select("onto"))
    ).isEmpty():
        accepted_df = accepted_df.union(reached_df)
        pointers_df = materialize(
            pointers_df.join(pointers_df.toDF("onto", "beyond"), "onto").selectExpr(
                "seq", "beyond AS onto"
            )
        )
    flagged_df = materialize(
        df.join(accepted_df.withColumn("passed", F.lit(True)), "seq", "left").fillna(
            {"passed": False}
        )
    )
    return with_window_measures(
        flagged_df,
        [key],
        ["ts", "seq"],
        passed_seq=latest(F.when(F.col("passed"), F.col(label))),
    )
