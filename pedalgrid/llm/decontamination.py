"""Detect benchmark text in training documents despite word substitutions, using spaced seeds (Ma, Tromp and Li, 2002).

A seed is a hash of the words selected by a mask, ignoring those in its gaps. Corpus and benchmark are joined on the
seed, and each candidate match is verified against the context words stored with it. A size-bounded Bloom filter of the
benchmark seeds prunes nearly all of the corpus before the join.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.llm import corpus
from pedalgrid.llm.words import (
    to_list_array,
    pattern_hashes,
    split_normalized_words,
    rebatch_by_size,
    count_remaining_words,
)
from pedalgrid.sources.folders import materialize

_MAX_FILTER_WORDS = 2**22
_FILTER_WORDS_PER_SEED = 4
# Offsets of the 6-bit fields in a seed that each select one bit in its 64-bit Bloom filter word.
_FILTER_SHIFTS = (40, 46, 52)


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, flag in enumerate(mask) if flag == "1"]


@dataclass(frozen=True)
class SeedConfig:
    """Spaced seed settings. An overlap is a span of ``window`` words with at most ``substitutions`` mismatches.

    The masks must produce a matching seed for every possible overlap. Items shorter than the window must match exactly
    and in full. Items with fewer than ``min_words`` words are too common to indicate contamination and are ignored.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "110100111")
    min_words: int = 8

    def __post_init__(self):
        if not min(map(len, self.masks)) <= self.min_words <= self.window <= 32:
            raise ValueError(
                "the shortest mask, min_words, window and 32 must be in ascending order"
            )
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            if not any(
                placement.isdisjoint(mismatch_positions) for placement in placements
            ):
                raise ValueError(
                    f"no mask finds an overlap with the words {mismatch_positions} replaced"
                )

    @property
    def margin(self) -> int:
        """Maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))


@corpus.stored
def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeding: SeedConfig = SeedConfig()
) -> DataFrame:
    """Return one row per pair of ``doc_id`` and benchmark ``item_id`` whose texts overlap.

    ``matched_words`` counts the document's matching words within overlaps, which span the zero-based positions
    ``first_word`` to ``last_word``. Words are case-insensitive runs of letters and digits; null text has no words.
    Duplicate rows count once. Documents with a null id are dropped; items with a null id are treated as one item.
    """
    items = benchmark.select(F.col("item_id").alias("id"), "text")
    benchmark_seeds = materialize(
        _extract_seeds(items, seeding)
        .filter(F.col("n_words") >= seeding.min_words)
        .select(
            "seed",
            F.col("id").alias("item_id"),
            F.col("around").alias("wanted"),
            "n_words",
        )
        .distinct()
    )
    doc_seeds = _extract_seeds(
        corpus.texts(docs).toDF("id", "text"),
        seeding,
        _build_bloom_filter(benchmark_seeds),
    ).drop("n_words")

    # Sets of context word positions are encoded as bitmasks. Positions outside the text have a hash of 0.
    positions = range(seeding.margin + seeding.window)
    in_bounds_bits = " | ".join(
        f"if(around[{i}] <> 0 AND wanted[{i}] <> 0, {1 << i}L, 0L)" for i in positions
    )
    match_bits = " | ".join(
        f"if(around[{i}] = wanted[{i}], {1 << i}L, 0L)" for i in positions
    )
    windows = [f"shiftleft(span, {start})" for start in range(seeding.margin + 1)]
    verified_bits = " | ".join(
        f"if(inside & {w} = {w} AND bit_count({w} & ~agreeing) <= allowed, {w}, 0L)"
        for w in windows
    )
    candidates = doc_seeds.join(benchmark_seeds, "seed").selectExpr(
        "id AS doc_id",
        "item_id",
        f"word_no - {seeding.margin} AS origin",
        f"{in_bounds_bits} AS inside",
        f"{match_bits} AS agreeing",
        f"shiftleft(1L, int(least(n_words, {seeding.window}))) - 1 AS span",
        f"if(n_words < {seeding.window}, 0, {seeding.substitutions}) AS allowed",
    )
    return (
        candidates.selectExpr(
            "doc_id", "item_id", "origin", f"({verified_bits}) & agreeing AS matched"
        )
        .withColumn("place", F.explode(F.lit(list(positions))))
        .filter("getbit(matched, place) = 1")
        .selectExpr("doc_id", "item_id", "origin + place AS word_no")
        .groupBy("doc_id", "item_id")
        .agg(
            F.count_distinct("word_no").alias("matched_words"),
            F.min("word_no").alias("first_word"),
            F.max("word_no").alias("last_word"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeding: SeedConfig = SeedConfig()
) -> DataFrame:
    """Drop rows that have a null ``doc_id`` or overlap a benchmark item, preserving all columns."""
    overlaps = find_overlaps(docs, benchmark, seeding)
    return docs.filter("doc_id IS NOT NULL").join(
        overlaps, docs["doc_id"] == overlaps["doc_id"], "left_anti"
    )


def _extract_seeds(
    texts: DataFrame, seeding: SeedConfig, bloom_filter: Broadcast | None = None
) -> DataFrame:
    """Return the seeds per ``id`` that pass the optional Bloom filter, with 32-bit context word hashes in ``around``."""
    context_offsets = np.arange(-seeding.margin, seeding.window)

    def generate_seed_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            words = split_normalized_words(batch["text"])
            remaining_words = count_remaining_words(words)
            for mask in seeding.masks:
                seeds = pattern_hashes(words, _mask_offsets(mask))
                seed_idx = np.flatnonzero(
                    (remaining_words >= len(mask))
                    & (not bloom_filter or _might_contain(seeds, bloom_filter.value))
                )
                row_idx = np.searchsorted(words.bounds, seed_idx, "right") - 1
                text_start = words.bounds[row_idx]
                text_end = words.bounds[row_idx + 1]
                context_idx = seed_idx[:, None] + context_offsets
                context_hashes = (
                    words.hashes.take(context_idx, mode="clip").astype(np.int32) | 1
                )
                context_hashes[
                    (context_idx < text_start[:, None])
                    | (context_idx >= text_end[:, None])
                ] = 0
                yield pa.record_batch(
                    {
                        "id": batch["id"].take(row_idx),
                        "seed": seeds[seed_idx].view(np.int64),
                        "word_no": seed_idx - text_start,
                        "n_words": text_end - text_start,
                        "around": to_list_array(
                            context_hashes.ravel(),
                            np.arange(len(seed_idx) + 1) * len(context_offsets),
                        ),
                    }
                )

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        generate_seed_batches,
        f"id {id_type}, seed bigint, word_no bigint, n_words bigint, around array<int>",
    )


def _build_bloom_filter(seeds: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter of at most 32 MiB. Excess seeds add false positives, never false negatives."""
    num_words = min(
        _MAX_FILTER_WORDS, 1 << (_FILTER_WORDS_PER_SEED * seeds.count()).bit_length()
    )
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in _FILTER_SHIFTS
        )
    )
    nonzero_words = (
        seeds.groupBy(F.col("seed").bitwiseAND(num_words - 1).alias("word"))
        .agg(F.bit_or(bitmask).alias("bits"))
        .toArrow()
    )
    filter_bits = np.zeros(num_words, np.int64)
    filter_bits[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(filter_bits.view(np.uint64))


def _might_contain(seeds: np.ndarray, filter_bits: np.ndarray) -> np.ndarray:
    filter_words = filter_bits.take((seeds & (len(filter_bits) - 1)).view(np.int64))
    return np.logical_and.reduce(
        [filter_words >> (seeds >> shift & 63) & 1 for shift in _FILTER_SHIFTS]
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, number of overlapping benchmark items and best-matching item."""
    docs = corpus.read(spark, data_dir, "documents")
    overlap_stats = (
        find_overlaps(docs, corpus.read(spark, data_dir, "benchmark"))
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_items"),
            F.max(F.struct("matched_words", "item_id")).alias("most"),
        )
    )
    return (
        corpus.texts(docs)
        .join(overlap_stats, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "coalesce(most.matched_words, 0) AS matched_words",
            "most.item_id AS item_id",
        )
    )
