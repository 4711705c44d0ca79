"""The time-based train/test split used to evaluate all predictions, holding out the last seven calendar days."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalgrid.functions import clock
from pedalgrid.sources.tables import get_time_range

HELD_OUT_DAYS = 7


@dataclass(frozen=True)
class Holdout:
    """Split boundaries in epoch microseconds: the start of the log's first day, the cutoff and the last timestamp."""

    start: int
    cutoff: int
    end: int

    @classmethod
    def of(cls, events: DataFrame) -> "Holdout":
        min_ts, max_ts = get_time_range(events)
        return cls(
            min_ts - min_ts % clock.DAY,
            max_ts - max_ts % clock.DAY - (HELD_OUT_DAYS - 1) * clock.DAY,
            max_ts,
        )

    def is_past(self, ts_col: str) -> Column:
        """Return whether the timestamp in ``ts_col`` is before the cutoff."""
        return F.col(ts_col) < clock.from_micros(self.cutoff)
