"""Remove lines that many documents share, such as menus, footers and licence notices.

The distinct line hashes of the corpus are indexed by a sharded minimal perfect hash, over arrays of fingerprints,
document counts and owner document ids. Documents probe those arrays, so line text is never shuffled or joined.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.llm import corpus
from pedalgrid.llm.perfect_hash import PerfectTable, build_table
from pedalgrid.llm.words import (
    WHITE_SPACE,
    to_list_array,
    counts_to_offsets,
    parent_indices,
    rebatch_by_size,
    split_lines,
)
from pedalgrid.sources.folders import materialize, new_temp_table_path

MIN_CHARS = 10
MAX_IN_MEMORY_BYTES = 128 * 2**20
_BATCH_BYTES = 8 * 2**20
_RESULT_SCHEMA = "doc_id bigint, text string, n_lines bigint, n_dropped bigint"


def index_lines(docs: DataFrame, path: str, min_chars: int = MIN_CHARS) -> PerfectTable:
    """Write an index that maps each line key to its document count and minimum ``doc_id``."""
    line_stats = (
        _extract_line_keys(docs, min_chars)
        .groupBy("hash", "check")
        .agg(
            F.least(F.count_distinct("doc_id"), F.lit(2**32 - 1)).alias("n_docs"),
            F.min("doc_id").alias("owner"),
        )
    )
    with corpus.steps(docs.sparkSession):
        return build_table(line_stats, path, n_docs="<u4", owner="<i8")


def drop_shared_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_docs: int = 2,
    resident_bytes: int = MAX_IN_MEMORY_BYTES,
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, the original ``n_lines`` and ``n_dropped`` for each row with an id.

    A line's key is the trimmed line with A-Z lowercased. A key of at least ``min_chars`` code points that occurs in at
    least ``min_docs`` documents is kept only in the document with the minimum id, which retains all its occurrences.
    Null or empty text counts as one empty line. Duplicate rows count as one document, and each produces an output row.

    An index of up to ``resident_bytes`` is loaded by every task and probed map-side. For a larger index, line hashes
    are shuffled to it and the line numbers to drop are joined back. Both strategies give the same result.
    """
    index = index_lines(docs, new_temp_table_path(docs.sparkSession), min_chars)

    def deduplicate_map_side(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        probe = index.prober(held_shards=index.shards)
        for batch in rebatch_by_size(batches, _BATCH_BYTES):
            lines, offsets = split_lines(batch["text"])
            line_indices, hashes, checksums = _hash_keys(lines, min_chars)
            found, records = probe(hashes, checksums)
            not_owner = (
                records["owner"]
                != batch["doc_id"].to_numpy()[parent_indices(offsets)[line_indices]]
            )
            yield _remove_lines(
                batch,
                lines,
                offsets,
                line_indices[found & not_owner & (records["n_docs"] >= min_docs)],
            )

    if index.size_bytes <= resident_bytes:
        return corpus.texts(docs).mapInArrow(deduplicate_map_side, _RESULT_SCHEMA)
    lines_to_drop = (
        index.look_up(materialize(_extract_line_keys(docs, min_chars)))
        .filter((F.col("owner") != F.col("doc_id")) & (F.col("n_docs") >= min_docs))
        .groupBy("doc_id")
        .agg(F.collect_set("line_no").alias("dropped"))
    )
    return (
        corpus.texts(docs)
        .join(lines_to_drop, "doc_id", "left")
        .mapInArrow(_drop_flagged_lines, _RESULT_SCHEMA)
    )


def _hash_keys(
    lines: pa.Array, min_chars: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of lines whose key meets ``min_chars``, and the two halves of each key's 128-bit hash."""
    keys = pc.ascii_lower(pc.ascii_trim(lines, WHITE_SPACE))
    line_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest,
            keys.take(line_indices).cast(pa.binary()).to_pylist(),
        )
    )
    return line_indices, *np.frombuffer(digests, "<i8").reshape(-1, 2).T.copy()


def _extract_line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    def hash_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _BATCH_BYTES):
            lines, offsets = split_lines(batch["text"])
            line_indices, hashes, checksums = _hash_keys(lines, min_chars)
            row_indices = parent_indices(offsets)[line_indices]
            position_cols = {
                "doc_id": batch["doc_id"].take(row_indices),
                "line_no": line_indices - offsets[row_indices],
            }
            yield pa.record_batch(position_cols | {"hash": hashes, "check": checksums})

    return corpus.texts(docs).mapInArrow(
        hash_lines, "doc_id bigint, line_no bigint, hash bigint, check bigint"
    )


def _drop_flagged_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, _BATCH_BYTES):
        lines, offsets = split_lines(batch["text"])
        row_indices = pc.list_parent_indices(batch["dropped"]).to_numpy()
        yield _remove_lines(
            batch,
            lines,
            offsets,
            offsets[row_indices] + batch["dropped"].flatten().to_numpy(),
        )


def _remove_lines(
    batch: pa.RecordBatch,
    lines: pa.Array,
    offsets: np.ndarray,
    drop_indices: np.ndarray,
) -> pa.RecordBatch:
    keep_mask = np.isin(np.arange(len(lines)), drop_indices, invert=True)
    output_offsets = counts_to_offsets(keep_mask)[offsets]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": pc.binary_join(
                to_list_array(lines.filter(keep_mask), output_offsets),
                pa.scalar("\n", lines.type),
            ),
            "n_lines": np.diff(offsets),
            "n_dropped": np.diff(offsets - output_offsets),
        }
    )


@corpus.stored
def _summarize_dedup(docs: DataFrame) -> DataFrame:
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents, returning each one's line counts and a digest of its remaining text."""
    return _summarize_dedup(corpus.read(spark, data_dir, "documents"))


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
