"""Time arithmetic on ``timestamp_ntz`` columns that hold UTC.

All calculations use intervals from the epoch, so results are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
BATCH_INTERVAL = 5 * SECOND
MAX_MICROS = 2**62

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_epoch_micros(ts: Column | str) -> Column:
    """Convert a timestamp to microseconds since the epoch."""
    if isinstance(ts, str):
        return F.expr(f"bigint(CAST({ts} - {_EPOCH} AS decimal(18, 6)) * {SECOND})")
    return ((ts - F.expr(_EPOCH)).cast("decimal(18, 6)") * SECOND).cast("bigint")


def micros_to_interval(micros: Column | int) -> Column:
    """Convert a duration in microseconds to an interval."""
    return F.expr("INTERVAL '0.000001' SECOND") * micros


def from_micros(value: Column | int) -> Column:
    """Convert microseconds since the epoch to a timestamp."""
    return F.expr(_EPOCH) + micros_to_interval(value)


def now() -> Column:
    """Return the current timestamp."""
    return from_micros(F.unix_micros(F.current_timestamp()))


def max_timestamp() -> Column:
    """Return a far-future sentinel timestamp for open-ended intervals."""
    return from_micros(MAX_MICROS)


def period_index(ts: Column | str, period_micros: int) -> Column:
    """Return the index, counted from the epoch, of the period of length ``period_micros`` that contains ``ts``."""
    epoch_micros = to_epoch_micros(ts)
    return F.call_function(
        "div",
        epoch_micros - F.pmod(epoch_micros, F.lit(period_micros)),
        F.lit(period_micros),
    )


def period_start(ts: Column | str, period_micros: int) -> Column:
    """Floor a timestamp to a multiple of ``period_micros``."""
    return from_micros(period_index(ts, period_micros) * period_micros)


def batch_id(ts: Column | str = "ts") -> Column:
    """Return the id of the five-second batch in which the matcher processes a message."""
    return period_index(ts, BATCH_INTERVAL)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return (to_epoch_micros(end) - to_epoch_micros(start)) / SECOND


def event_time() -> Column:
    """Return the sender's timestamp, falling back to the arrival time if it is null or later than arrival."""
    return F.least("sent_ts", "ts")
