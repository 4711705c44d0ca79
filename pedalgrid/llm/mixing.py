"""Mix sources to target weights, meeting each source's word budget exactly where document sizes allow.

Each source is first repeated in full as many times as its target allows. To fill the remaining budget, documents are
counted by length, a bounded knapsack sets a quota for each length, and seeded sampling selects the documents.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.llm import corpus
from pedalgrid.operators.ordered import with_window_measures, running_count
from pedalgrid.sources.folders import materialize

SOURCE_WEIGHTS = (5, 2, 1)
KNAPSACK_WORDS = 2**14


@corpus.stored
def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    budget: float = 1.5,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    A document's ``size`` is its word count, split on ASCII whitespace; null text has size 0. Sources are sorted by code
    point, nulls last, and assigned ``weights`` round-robin. They share ``budget`` times the corpus size. Each
    ``target`` is capped at ``max_repeats`` times ``source_size``, and the excess is redistributed to the other sources.
    ``taken`` is ``size`` times ``copies``.

    Returns one row per ``doc_id``: duplicate rows count once, and rows with a null id are dropped. The result is
    deterministic for a given seed, regardless of partitioning.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive")
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("bigint")
    doc_sizes = materialize(
        docs.select("doc_id", F.struct(word_count.alias("size"), "source").alias("row"))
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("row").alias("row"))
        # Prefix non-null sources so that the null source gets a distinct key that sorts last.
        .selectExpr("doc_id", "row.*", "coalesce('a' || row.source, 'z') AS key")
    )
    size_counts = materialize(
        doc_sizes.groupBy("key", "size").agg(F.count("*").alias("n"))
    )
    targets = materialize(
        _compute_source_targets(size_counts, weights, budget, max_repeats)
    )

    def compute_quotas(source: pa.Table) -> pa.Table:
        source = source.sort_by("size")
        sizes = source["size"].to_numpy()
        counts = source["n"].to_numpy()
        repeats, remaining = divmod(
            round(source["target"][0].as_py()), max(source["source_size"][0].as_py(), 1)
        )
        quota = fit_budget(sizes, counts, remaining, seed)
        return source.append_column(
            "repeats", [np.full(len(sizes), repeats)]
        ).append_column("quota", [quota])

    schema = "key string, size bigint, n bigint, source_size bigint, target double, repeats bigint, quota bigint"
    quotas = materialize(
        size_counts.join(targets, "key")
        .groupBy("key")
        .applyInArrow(compute_quotas, schema)
    )
    hashed_docs = doc_sizes.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    return (
        with_window_measures(
            hashed_docs, ["key", "size"], ["draw", "doc_id"], rank=running_count()
        )
        .join(quotas, ["key", "size"])
        .withColumn("copies", F.expr("repeats + int(rank <= quota)"))
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
            "source",
        )
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """Return one row per document copy planned by :func:`plan_mix`, preserving all columns."""
    plan = plan_mix(docs, **options).filter("copies > 0").select("doc_id", "copies")
    unique_docs = docs.dropDuplicates(["doc_id"]).select(
        "doc_id", F.struct("*").alias("row")
    )
    return unique_docs.join(plan, "doc_id").select(
        F.inline(F.array_repeat("row", F.col("copies").cast("int")))
    )


def _compute_source_targets(
    size_counts: DataFrame, weights: Sequence[float], budget: float, max_repeats: int
) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources use the remaining budget."""
    totals = size_counts.groupBy("key").agg(
        F.sum(F.col("size") * F.col("n")).alias("source_size")
    )
    weight = F.lit([float(value) for value in weights])[
        ((F.col("number") - 1) % len(weights)).cast("int")
    ]
    sources = materialize(
        with_window_measures(totals, [], ["key"], number=running_count()).withColumn(
            "weight", weight
        )
    )
    cap = F.col("source_size") * max_repeats
    level = 0.0
    while True:
        is_capped = cap <= level * F.col("weight")
        aggs = (
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        )
        total_words, capped_words, uncapped_weight = sources.agg(*aggs).first()
        if (
            not uncapped_weight
            or (next_level := (budget * total_words - capped_words) / uncapped_weight)
            <= level
        ):
            return sources.select(
                "key",
                "source_size",
                F.least(cap, level * F.col("weight")).alias("target"),
            )
        level = next_level


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return a document quota per size, bounded by ``counts``, whose total word count best fits ``budget``.

    All but the last ``KNAPSACK_WORDS`` words are allocated proportionally, which preserves the length distribution and
    keeps the knapsack table small. If no exact sum is reachable, the knapsack's share of the budget grows, up to
    several times the longest document. A source of n words has fewer than sqrt(2n) + 1 distinct sizes.
    """
    knapsack_budget = KNAPSACK_WORDS
    while True:
        quota = _allocate_proportionally(
            sizes, counts, max(0, budget - knapsack_budget)
        )
        quota += _solve_knapsack(
            sizes, counts - quota, budget - int(quota @ sizes), seed
        )
        if quota @ sizes == budget or knapsack_budget >= min(budget, 4 * sizes.max()):
            return quota
        knapsack_budget *= 4


def _allocate_proportionally(
    sizes: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Allocate the same fraction of documents of each size, longest first, carrying rounding remainders forward."""
    quota = np.zeros_like(counts)
    total_words = int(counts @ sizes)
    cumulative_words = 0
    allocated_words = 0
    for index in np.argsort(-sizes)[: np.count_nonzero(sizes)]:
        size = int(sizes[index])
        count = int(counts[index])
        cumulative_words += size * count
        quota[index] = min(
            count, (cumulative_words * budget // total_words - allocated_words) // size
        )
        allocated_words += int(quota[index]) * size
    return quota


def _solve_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return the quotas whose total is nearest ``budget`` (lower on ties), using binary splitting of ``counts``."""
    backpointers = np.full(2 * budget + 1, -1, np.int32)
    backpointers[0], bundles = 0, [(0, 0)]
    order = np.random.default_rng(seed).permutation(len(sizes))
    remaining = counts * (sizes > 0)
    bundle_size = 1
    while backpointers[budget] < 0 and remaining.any():
        for index in order[remaining[order] > 0]:
            count = min(bundle_size, remaining[index])
            n_words = count * sizes[index]
            remaining[index] -= count
            if n_words <= 2 * budget:
                backpointers[n_words:][
                    (backpointers[:-n_words] >= 0) & (backpointers[n_words:] < 0)
                ] = len(bundles)
                bundles.append((index, count))
            if backpointers[budget] >= 0:
                break
        bundle_size *= 2

    reachable_sums = np.flatnonzero(backpointers >= 0)
    quota = np.zeros_like(counts)
    total = reachable_sums[np.abs(reachable_sums - budget).argmin()]
    while total:
        index, count = bundles[backpointers[total]]
        quota[index] += count
        total -= count * sizes[index]
    return quota


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix of 1.5 times the corpus size, with source weights 5, 2, 1 and at most two copies per document."""
    return plan_mix(corpus.read(spark, data_dir, "documents"))
