"""Deduplicate passages across documents using MinHash LSH on paragraphs (Broder, 1997).

Each line is treated as a paragraph. Paragraphs whose signatures collide in a band are verified by exact Jaccard
similarity, and each connected component of similar paragraphs is kept only in the document with the lowest id.

Duplicate text does not always align with line breaks, so fixed-length excerpts are also selected at content-defined
positions by winnowing (Schleimer, Wilkerson and Aiken, 2003). Copies of a passage produce identical excerpts, so these
are matched by exact hash rather than by multiple bands.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalgrid.llm import corpus
from pedalgrid.llm import words as w
from pedalgrid.llm.linking import similar_components
from pedalgrid.sources.folders import materialize

_LARGE_BUCKET_THRESHOLD = 8
_SPAN_COLUMNS = ["doc_id", "first_word", "n_words"]


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds: paragraphs need at least ``min_words`` words and ``percent`` Jaccard similarity of shingles.

    LSH finds such a pair with probability at least ``recall``, using at most ``hashes`` hash functions. Excerpts are
    ``min_words`` long and spaced so that every passage of ``passage_words`` contains one. Shorter duplicates, such as
    stock phrases, are ignored.
    """

    shingle_words: int = 5
    percent: int = 80
    min_words: int = 40
    passage_words: int = 50
    hashes: int = 64
    recall: float = 0.999

    def __post_init__(self):
        if not 0 < self.shingle_words <= self.min_words <= self.passage_words:
            raise ValueError(
                "shingle_words, min_words and passage_words must be positive and in ascending order"
            )
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band), using the most rows that still meet ``recall`` to minimise false positives."""
        for rows in range(self.hashes, 0, -1):
            for bands in range(1, self.hashes // rows + 1):
                if 1 - (1 - (self.percent / 100) ** rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(f"{self.hashes} hashes cannot reach a recall of {self.recall}")


@corpus.stored
def repeated_spans(docs: DataFrame, matching: MatchConfig = MatchConfig()) -> DataFrame:
    """Return duplicate spans: ``doc_id``, zero-based ``first_word``, ``n_words`` and the document each is ``kept_in``.

    Spans may overlap. Words are split on ASCII whitespace with A-Z lowercased; null text has no words. A span is a
    duplicate only if it matches a document with a lower id, so repeats within a document and duplicate rows remove
    nothing. Rows with a null id are dropped.
    """
    texts = corpus.texts(docs)
    passages = materialize(_extract_passages(texts, matching))
    paragraphs, excerpts = (
        passages.select("doc_id", F.inline(name)) for name in ("paragraphs", "excerpts")
    )

    components = _cluster_paragraphs(texts, paragraphs, matching)
    clustered = paragraphs.join(components, "node", "left").select(
        *_SPAN_COLUMNS, F.coalesce("component", "node").alias("cluster")
    )
    excerpts = excerpts.withColumn("n_words", F.lit(matching.min_words))
    return _find_duplicate_spans(materialize(clustered), ["cluster"]).union(
        _find_duplicate_spans(excerpts, ["hash", "check"])
    )


def remove_repeated_passages(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Remove the spans found by :func:`repeated_spans` from every row with a non-null id.

    Returns ``doc_id``, the remaining ``text``, the original ``n_words``, the counts ``removed_words`` and
    ``removed_passages``, and ``kept_in``, the lowest id of a document retaining one of them. Null text becomes empty.
    """
    spans = (
        repeated_spans(docs, matching)
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.struct("first_word", "n_words")).alias("spans"),
            F.min("kept_in").alias("kept_in"),
        )
    )
    schema = "doc_id bigint, text string, n_words bigint, removed_words bigint, removed_passages bigint, kept_in bigint"
    return (
        corpus.texts(docs)
        .join(spans, "doc_id", "left")
        .mapInArrow(_remove_spans, schema)
    )


def _find_duplicate_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Return the spans whose key also occurs in a document with a lower id."""
    doc_id_ranges = spans.groupBy(*keys).agg(
        F.min("doc_id").alias("kept_in"), F.max("doc_id").alias("last")
    )
    duplicate_keys = materialize(doc_id_ranges.filter("kept_in < last").drop("last"))
    return (
        spans.join(duplicate_keys, keys)
        .filter("doc_id > kept_in")
        .select(*_SPAN_COLUMNS, "kept_in")
    )


def _extract_passages(texts: DataFrame, matching: MatchConfig) -> DataFrame:
    """Extract each document's paragraphs and excerpts. A paragraph's ``node`` is a hash of its shingle set."""

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.rebatch_by_size(batches):
            lines, line_offsets = w.split_lines(batch["text"])
            line_words = w.split_words(lines)
            doc_words = line_words._replace(bounds=line_words.bounds[line_offsets])
            passages = {
                "paragraphs": _extract_paragraphs(line_words, matching),
                "excerpts": _select_excerpts(doc_words, matching),
            }
            columns = {
                name: _group_by_text(*spans, doc_words.bounds)
                for name, spans in passages.items()
            }
            yield pa.record_batch({"doc_id": batch["doc_id"]} | columns)

    paragraph_type = "struct<first_word: int, n_words: int, node: bigint, size: int, bands: array<bigint>>"
    excerpt_type = "struct<first_word: int, hash: bigint, check: int>"
    return texts.mapInArrow(
        extract_batches,
        f"doc_id bigint, paragraphs array<{paragraph_type}>, excerpts array<{excerpt_type}>",
    )


def _group_by_text(
    starts: np.ndarray, fields: dict, doc_offsets: np.ndarray
) -> pa.ListArray:
    passage_offsets = np.searchsorted(starts, doc_offsets)
    first_word = (starts - doc_offsets[w.parent_indices(passage_offsets)]).astype(
        np.int32
    )
    return w.to_list_array(
        pa.record_batch({"first_word": first_word} | fields).to_struct_array(),
        passage_offsets,
    )


def _span_shingles(
    words: w.HashedWords, starts: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    spans = words._replace(
        hashes=words.hashes[w.concat_ranges(starts, counts)],
        bounds=w.counts_to_offsets(counts),
    )
    return w.shingle_sets(spans, width)


def _extract_paragraphs(
    lines: w.HashedWords, matching: MatchConfig
) -> tuple[np.ndarray, dict]:
    (bands, rows), counts = matching.banding(), np.diff(lines.bounds)
    starts = lines.bounds[:-1][counts >= matching.min_words]
    counts = counts[counts >= matching.min_words]
    shingles, offsets = _span_shingles(lines, starts, counts, matching.shingle_words)
    signature = np.stack(
        [
            w.reduce_lists(np.minimum, shingles * factor, offsets)
            for factor in w.hash_multipliers(bands * rows)
        ],
        1,
    )
    band_keys = w.mix64(signature).reshape(-1, rows).sum(axis=1).view(np.int64)
    return starts, {
        "n_words": counts.astype(np.int32),
        "node": w.reduce_lists(np.add, w.mix64(shingles), offsets).view(np.int64),
        "size": np.diff(offsets).astype(np.int32),
        "bands": w.to_list_array(band_keys, np.arange(len(starts) + 1) * bands),
    }


def _select_excerpts(
    words: w.HashedWords, matching: MatchConfig
) -> tuple[np.ndarray, dict]:
    """In each sliding window of ``passage_words``, select the excerpt whose first shingle has the minimum hash."""
    window_starts = np.flatnonzero(
        w.count_remaining_words(words) >= matching.passage_words
    )
    shingle_hashes = w.pattern_hashes(words, range(matching.shingle_words))
    # Pack the position into the low bits so that the minimum also gives the argmin.
    position_bits = 32
    window_min = packed = shingle_hashes >> position_bits << position_bits | np.arange(
        len(shingle_hashes), dtype=np.uint64
    )
    for step in range(1, matching.passage_words - matching.min_words + 1):
        window_min = np.minimum(window_min[:-1], packed[step:])
    starts = window_min[window_starts].astype(np.uint32).astype(np.int64)
    starts = starts[w.run_offsets(starts)[:-1]]
    hashes, checks = np.zeros((2, len(starts)), np.uint64)
    for position, (hash_factor, check_factor) in enumerate(
        w.hash_multipliers(2 * matching.min_words).reshape(-1, 2)
    ):
        word_hashes = words.hashes[starts + position]
        hashes += word_hashes * hash_factor
        checks += word_hashes * check_factor
    return starts, {
        "hash": hashes.view(np.int64),
        "check": (checks >> 32).astype(np.int32),
    }


def _cluster_paragraphs(
    texts: DataFrame, paragraphs: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Cluster distinct paragraphs into connected components, recomputing shingles only for LSH candidates."""
    first_occurrence = F.min(F.struct(*_SPAN_COLUMNS, "size", "bands")).alias("first")
    unique_paragraphs = materialize(
        paragraphs.groupBy("node").agg(first_occurrence).select("node", "first.*")
    )
    banded = unique_paragraphs.selectExpr(
        "explode(bands) AS bucket", "node AS group", "size", "size AS reach"
    )
    collisions = materialize(banded.groupBy("bucket").count().filter("count > 1"))
    postings = materialize(banded.join(collisions, "bucket"))
    candidate_spans = (
        unique_paragraphs.join(
            postings.selectExpr("group AS node"), "node", "left_semi"
        )
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("first_word", "n_words")).alias("spans"))
    )

    def compute_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.rebatch_by_size(batches):
            words = w.split_words(batch["text"])
            starts, ends = _word_ranges(batch, words)
            shingles, offsets = _span_shingles(
                words, starts, ends - starts, matching.shingle_words
            )
            node = w.reduce_lists(np.add, w.mix64(shingles), offsets).view(np.int64)
            shingle_lists = w.to_list_array(shingles.view(np.int64), offsets)
            yield pa.record_batch(
                {
                    "node": node,
                    "group": node,
                    "size": np.diff(offsets),
                    "shingles": shingle_lists,
                }
            )

    schema = "node bigint, group bigint, size bigint, shingles array<bigint>"
    shingle_sets = materialize(
        texts.join(candidate_spans, "doc_id")
        .mapInArrow(compute_shingles, schema)
        .dropDuplicates(["node"])
    )
    is_large_bucket = F.col("count") > _LARGE_BUCKET_THRESHOLD
    large_bucket_sets = shingle_sets.join(
        postings.filter(is_large_bucket), "group", "left_semi"
    )
    postings = (
        postings.filter(~is_large_bucket)
        .drop("count")
        .unionByName(_split_by_rare_shingles(large_bucket_sets, matching.percent))
    )
    return similar_components(shingle_sets, materialize(postings), matching.percent)


def _split_by_rare_shingles(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Split large buckets by prefix filtering. Similar paragraphs share one of their rarest shingles, so no pair is lost.

    Thousands of variants of a paragraph can collide even though most pairs are below the similarity threshold.
    """
    shingles = materialize(
        shingle_sets.select("group", "size", F.explode("shingles").alias("bucket"))
    )
    shared_shingles = materialize(
        shingles.groupBy("bucket").count().filter("count > 1")
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.desc("count"), "bucket")
    )
    ranked = shingles.join(shared_shingles, "bucket").select(
        "bucket", "group", "size", frequency_rank.alias("reach")
    )
    return ranked.filter(f"100L * reach >= {percent} * size")


def _word_ranges(
    batch: pa.RecordBatch, words: w.HashedWords
) -> tuple[np.ndarray, np.ndarray]:
    """Convert each row's ``spans`` to start and end indices into the batch's flattened words."""
    row_indices = pc.list_parent_indices(batch["spans"]).to_numpy()
    spans = batch["spans"].flatten()
    starts = words.bounds[row_indices] + spans.field("first_word").to_numpy()
    return tuple(
        np.minimum(
            [starts, starts + spans.field("n_words").to_numpy()],
            words.bounds[row_indices + 1],
        )
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in w.rebatch_by_size(batches):
        (data, text_offsets), words = w.to_utf8_buffer(batch["text"]), w.split_words(
            batch["text"]
        )
        starts, ends = _word_ranges(batch, words)
        is_removed = np.zeros(len(words.hashes), bool)
        is_removed[w.concat_ranges(starts, ends - starts)] = True
        runs = w.run_offsets(is_removed, w.parent_indices(words.bounds))
        run_starts = runs[:-1][is_removed[runs[:-1]]]
        run_ends = runs[1:][is_removed[runs[:-1]]]
        passage_offsets = np.searchsorted(run_starts, words.bounds)
        lengths = words.ends[run_ends - 1] - words.starts[run_starts]
        output_bytes = np.delete(
            np.frombuffer(data, np.uint8),
            w.concat_ranges(words.starts[run_starts], lengths),
        )
        output_offsets = (
            text_offsets - w.counts_to_offsets(lengths)[passage_offsets]
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.StringArray.from_buffers(
                    len(batch), pa.py_buffer(output_offsets), pa.py_buffer(output_bytes)
                ),
                "n_words": np.diff(words.bounds),
                "removed_words": w.reduce_lists(
                    np.add, run_ends - run_starts, passage_offsets
                ),
                "removed_passages": np.diff(passage_offsets),
                "kept_in": batch["kept_in"],
            }
        )


@corpus.stored
def _summarize_dedup(docs: DataFrame) -> DataFrame:
    deduplicated = remove_repeated_passages(docs)
    return deduplicated.select("*", F.sha2("text", 256).alias("kept_sha256")).drop(
        "text"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's removal counts and the SHA-256 of its remaining text."""
    return _summarize_dedup(corpus.read(spark, data_dir, "documents"))
