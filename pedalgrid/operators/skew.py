"""Aggregations and joins for skewed data, where one key may account for a large fraction of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_SAMPLE_ROWS = 65_535
_SAMPLES_PER_PARTITION = 8
HOT_DUPLICATE_THRESHOLD = 100_000
_FLOOD_SIGHTINGS, _MAX_FLOODS = 20, 10_000
SMALL_INPUT_SETTING = "spark.pedalgrid.smallInputBytes"
_SMALL_INPUT_BYTES = 8 * 2**20


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the source files of ``rows``. Unknown sizes are treated as large."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        sources.apply(index).computeStats().sizeInBytes()
        for index in range(sources.size())
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the input is small enough to skip skew handling."""
    threshold_bytes = int(
        rows.sparkSession.conf.get(SMALL_INPUT_SETTING, str(_SMALL_INPUT_BYTES))
    )
    return not rows.isStreaming and estimate_input_bytes(rows) < threshold_bytes


def choose_partition_count(*inputs: DataFrame) -> int:
    """Return the shuffle partition count, capped at the default parallelism if all inputs are small."""
    num_partitions = get_shuffle_partitions(inputs[0])
    num_cores = inputs[0].sparkSession.sparkContext.defaultParallelism
    return (
        num_cores
        if num_cores < num_partitions and all(map(is_small, inputs))
        else num_partitions
    )


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows by ``keys`` into a fixed number of partitions.

    The explicit count stops Spark from coalescing small partitions that are expensive to process or produce large output.
    """
    return rows.repartition(choose_partition_count(rows), *keys)


def co_partition(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Repartition both sides of a join as in :func:`repartition_by_keys`, using the same partition count."""
    num_partitions = choose_partition_count(left, right)
    return left.repartition(num_partitions, *keys), right.repartition(
        num_partitions, *keys
    )


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition input small enough to be scanned by one task; larger input is already parallel without a shuffle."""
    return repartition_by_keys(rows, *keys) if is_small(rows) else rows


def prevent_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so a side that grows with the input is not broadcast, even if its compressed files are small."""
    return rows.hint("merge")


def get_sample_size(rows: DataFrame) -> int:
    """Return the maximum number of rows that :func:`sample_by_hash` selects."""
    return min(
        MAX_SAMPLE_ROWS, _SAMPLES_PER_PARTITION * get_shuffle_partitions(rows) - 1
    )


def sample_by_hash(rows: DataFrame, thin_from_bytes: int = 2**28) -> DataFrame:
    """Return a uniform, deterministic hash-based sample of a few rows per shuffle partition.

    A key's frequency in the sample estimates its frequency in the input. The sample affects only partitioning, never
    results, and has at most ``MAX_SAMPLE_ROWS`` rows, so anything derived from it is safe to broadcast.

    Input of at least ``thin_from_bytes`` is prefiltered by the same hash to about twice the sample size, so the
    number of rows read by the final task does not grow with the partition count.
    """
    sample_size = get_sample_size(rows)
    row_hash = F.shiftrightunsigned(F.xxhash64(*rows.columns), 2)
    if estimate_input_bytes(rows) >= thin_from_bytes:
        rows = rows.filter(
            row_hash * rows.agg(F.count("*").cast("double")).scalar()
            < 2.0 * sample_size * 2**62
        )
    return rows.orderBy(row_hash, *rows.columns).limit(sample_size)


def drop_hot_duplicates(
    rows: DataFrame, copies: int = HOT_DUPLICATE_THRESHOLD
) -> DataFrame:
    """Deduplicate rows that occur roughly ``copies`` times or more, using map-side aggregation. Other duplicates remain."""
    row_hash = F.xxhash64(*rows.columns)
    sample_counts = (
        rows.sample(min(1.0, _FLOOD_SIGHTINGS / copies), seed=0)
        .groupBy(row_hash)
        .count()
    )
    hot_hashes = (
        sample_counts.filter(F.col("count") >= _FLOOD_SIGHTINGS)
        .orderBy(F.desc("count"))
        .take(_MAX_FLOODS)
    )
    is_hot = row_hash.isin([row[0] for row in hot_hashes])
    return (
        rows.filter(~is_hot).union(rows.filter(is_hot).distinct())
        if hot_hashes
        else rows
    )


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order``. Unlike a ranking window, this aggregates hot keys on the map side."""
    return _select_row_per_key(rows, keys, order, F.max_by)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``."""
    return _select_row_per_key(rows, keys, order, F.min_by)


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func
) -> DataFrame:
    payload = F.struct(*(name for name in rows.columns if name not in keys))
    selected = rows.groupBy(*keys).agg(
        agg_func(payload, F.struct(*order)).alias("_row")
    )
    return selected.select(
        *(name if name in keys else f"_row.{name}" for name in rows.columns)
    )


def salted_join(
    skewed: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``skewed`` to ``lookup``, which has few rows per key, salting the hot keys.

    ``how`` must not preserve unmatched ``lookup`` rows, because they may be replicated.
    """
    if is_small(skewed):
        return skewed.join(lookup, list(keys), how)
    salted, replicated = with_salts(skewed, lookup, keys)
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def with_salts(
    skewed: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` column to both sides of a join.

    Each hot key in ``skewed`` is distributed over as many salts as it has sampled rows. Only the ``lookup`` rows for
    those keys are replicated.
    """
    salt_counts = F.broadcast(
        sample_by_hash(skewed)
        .groupBy(*keys)
        .agg(F.count("*").alias("_salts"))
        .filter("_salts > 1")
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = skewed.join(salt_counts, list(keys), "left").withColumn(
        "salt", F.pmod(F.hash(*skewed.columns), num_salts)
    )
    replicated = lookup.join(salt_counts, list(keys), "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.drop("_salts"), replicated.drop("_salts")
