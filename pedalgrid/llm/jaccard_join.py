"""Near-duplicate detection using an exact grouped prefix join on word shingles (Bouros, Ge and Mamoulis, 2012).

With shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes. Sets with the same
prefix and size form a group, pairs of groups are filtered by length and position, and their members are verified.

Most shingles occur in only one set. They sort first and can never match, so after counting they only contribute to the
set's size, and a set whose prefix contains only such shingles is pruned.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.llm import corpus
from pedalgrid.llm.linking import similar_components, similar_pairs
from pedalgrid.llm.words import (
    to_list_array,
    counts_to_offsets,
    reduce_lists,
    mix64,
    parent_indices,
    concat_ranges,
    run_offsets,
    shingle_sets,
    rebatch_by_size,
    split_words,
)
from pedalgrid.operators.skew import (
    repartition_by_keys,
    co_partition,
    choose_partition_count,
)
from pedalgrid.sources.folders import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
HOT_SHINGLE_THRESHOLD = 500
_MAX_HOT_SHINGLES = 2**20
_BATCH_HOT_THRESHOLD = 4
_SHINGLES_PER_BUCKET = 2**20
_BATCH_BYTES = 8 * 2**20
# During counting, the low bits of a shingle hash are replaced by the index of its set within the set's partition.
_SET_INDEX_MASK = 2**16 - 1
# Deduplication key, so that identical sets are processed only once.
_SET_KEY = ["digest", "size"]


@corpus.stored
def jaccard_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    hot_sets: int = HOT_SHINGLE_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's minimum id) for each row with an id.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set is its distinct shingles. Text shorter than
    ``shingle_words`` forms one shingle; null or blank text has an empty set and no links. Two documents are linked if
    their Jaccard similarity is at least ``percent`` percent. Duplicate rows each get the same result. Shingles are
    compared by 48-bit hashes.

    Shingles seen in at least ``hot_sets`` sets are salted while counting, which does not change the result.
    """
    members, nodes, sets, postings = _build_index(
        docs, shingle_words, percent, hot_sets
    )
    labelled = nodes.join(similar_components(sets, postings, percent), "node", "left")
    return members.join(labelled, _SET_KEY, "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "node", "doc_id").alias("component_id"),
    )


@corpus.stored
def jaccard_links(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    hot_sets: int = HOT_SHINGLE_THRESHOLD,
) -> DataFrame:
    """Return the distinct links behind :func:`jaccard_components`: ``doc_id``, a smaller ``other_id`` and ``jaccard``.

    Documents with identical sets are represented by their minimum id. Each of the others has one link, to that
    representative, with a similarity of 1. All remaining links are between representatives and are listed exhaustively,
    so n distinct near-duplicates of one text produce about n * n / 2 rows; deduplication only needs the components.
    Duplicate rows count once. Rows with a null id or no words have no links.
    """
    members, nodes, sets, postings = _build_index(
        docs, shingle_words, percent, hot_sets
    )
    exact_links = (
        members.join(nodes, _SET_KEY)
        .filter("doc_id > node")
        .select("doc_id", "node", F.lit(1.0))
        .distinct()
    )
    return exact_links.union(similar_pairs(sets, postings, percent)).toDF(
        "doc_id", "other_id", "jaccard"
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row, with all its columns, for the document with the minimum id in each component."""
    representatives = jaccard_components(docs, **options).filter(
        "doc_id = component_id"
    )
    return corpus.filter_by_doc_ids(docs.dropDuplicates(["doc_id"]), representatives)


def _build_index(
    docs: DataFrame, shingle_words: int, percent: int, hot_sets: int
) -> tuple[DataFrame, ...]:
    """Return each document's set key, each distinct set's ``node``, the candidate sets and their postings."""
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    texts = corpus.texts(docs)
    shingle_stats = materialize(_compute_shingle_stats(texts, shingle_words))
    members = shingle_stats.filter("doc_id IS NOT NULL")
    nodes = materialize(
        members.filter("size > 0").groupBy(*_SET_KEY).agg(F.min("doc_id").alias("node"))
    )
    hot_shingles = _broadcast_hot_shingles(shingle_stats, hot_sets)
    prefix_sets = _build_prefix_sets(
        texts,
        nodes,
        shingle_words,
        percent,
        hot_shingles,
        *_choose_partition_counts(members)
    )
    sets = materialize(prefix_sets.withColumn("group", F.xxhash64("size", "prefix")))
    postings = materialize(
        sets.select("group", "size", "prefix", F.size("shingles").alias("shared"))
        .distinct()
        .select(
            "group", "size", "shared", F.posexplode("prefix").alias("place", "bucket")
        )
        .selectExpr("bucket", "group", "size", "shared - place AS reach")
    )
    return members, nodes, sets, postings


def _collect_shingle_sets(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingles of all rows and the shingle count per row."""
    shingles = [np.zeros(0, np.uint64)]
    sizes = [np.zeros(0, np.int64)]
    for batch in rebatch_by_size(batches):
        values, offsets = shingle_sets(split_words(batch["text"]), shingle_words)
        shingles.append(values)
        sizes.append(np.diff(offsets))
    return np.concatenate(shingles).view(np.int64), np.concatenate(sizes)


def _compute_shingle_stats(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each document's set key. Rows with a null ``doc_id`` hold a batch's frequent shingles and counts."""

    def compute_batch_stats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _BATCH_BYTES):
            shingles, sizes = _collect_shingle_sets([batch], shingle_words)
            digests = reduce_lists(
                np.add, mix64(shingles.view(np.uint64)), counts_to_offsets(sizes)
            ).view(np.int64)
            lengths = pc.binary_length(batch["text"]).cast(pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "bytes": lengths,
                    "digest": digests,
                    "size": sizes,
                }
            )
            is_first = np.isin(
                np.arange(len(batch)), np.unique(digests, return_index=True)[1]
            )
            shingles, counts = np.unique(
                shingles[np.repeat(is_first, sizes)] & ~_SET_INDEX_MASK,
                return_counts=True,
            )
            frequent = {
                "digest": shingles[counts >= _BATCH_HOT_THRESHOLD],
                "size": counts[counts >= _BATCH_HOT_THRESHOLD],
            }
            yield pa.record_batch(
                dict.fromkeys(
                    ["doc_id", "bytes"], pa.nulls(len(frequent["size"]), "int64")
                )
                | frequent
            )

    return texts.mapInArrow(
        compute_batch_stats, "doc_id bigint, bytes bigint, digest bigint, size bigint"
    )


def _choose_partition_counts(members: DataFrame) -> tuple[int, int]:
    """Choose the number of document partitions and shingle buckets so that each has a bounded size."""
    num_docs, num_bytes, num_shingles = (
        value or 0
        for value in members.agg(F.count("*"), F.sum("bytes"), F.sum("size")).first()
    )
    num_partitions = max(num_bytes // _BATCH_BYTES, 2 * num_docs // _SET_INDEX_MASK) + 1
    return max(num_partitions, choose_partition_count(members)), max(
        num_shingles // _SHINGLES_PER_BUCKET + 1, choose_partition_count(members)
    )


def _broadcast_hot_shingles(shingle_stats: DataFrame, hot_sets: int) -> Broadcast:
    """Broadcast the most frequent shingles and their counts, sorted by hash and capped at 2**20 entries (16 MiB)."""
    batch_counts = shingle_stats.filter("doc_id IS NULL")
    min_count = max(
        hot_sets,
        (batch_counts.agg(F.sum("size")).first()[0] or 0) // _MAX_HOT_SHINGLES + 1,
    )
    hot_shingles = (
        batch_counts.groupBy("digest")
        .agg(F.sum("size").alias("n"))
        .filter(F.col("n") >= min_count)
        .toArrow()
        .sort_by("digest")
    )
    return shingle_stats.sparkSession.sparkContext.broadcast(
        (hot_shingles["digest"].to_numpy(), hot_shingles["n"].to_numpy())
    )


def _lookup_hot_counts(shingles: np.ndarray, hot_shingles: Broadcast) -> np.ndarray:
    """Return the broadcast count of each hot shingle, and 0 for all others."""
    hot_hashes, counts = hot_shingles.value
    indices = pc.index_in(
        shingles & ~_SET_INDEX_MASK, pa.array(hot_hashes, pa.int64())
    ).fill_null(len(hot_hashes))
    return np.append(counts, 0)[indices.to_numpy()]


def _build_prefix_sets(
    texts: DataFrame,
    nodes: DataFrame,
    shingle_words: int,
    percent: int,
    hot_shingles: Broadcast,
    num_partitions: int,
    num_buckets: int,
) -> DataFrame:
    """Return the candidate sets with their shared ``shingles``, sorted by ascending frequency, and their ``prefix``.

    Each set is assigned to a partition (``home``). Its shingles are shuffled to buckets in packed arrays, at eight
    bytes each, and those that also occur in another set are shuffled back with their counts. Hot shingles are already
    counted, so they are salted across buckets.
    """

    def bucket_shingles(docs: pa.Table, partition_nodes: pa.Table) -> pa.Table:
        row_indices = pc.index_in(
            partition_nodes.sort_by("node")["node"], docs["doc_id"].combine_chunks()
        )
        shingles, sizes = _collect_shingle_sets(
            docs.take(row_indices).to_batches(), shingle_words
        )
        set_indices = parent_indices(counts_to_offsets(sizes))
        salts = docs["doc_id"].take(row_indices).to_numpy()[set_indices] * (
            _lookup_hot_counts(shingles, hot_shingles) > 0
        )
        bucket = (shingles + salts) % num_buckets
        order = np.argsort(
            bucket.astype(np.min_scalar_type(num_buckets)), kind="stable"
        )
        bucket_offsets = run_offsets(bucket[order])
        partition_ids = np.repeat(docs["home"].to_numpy()[:1], len(bucket_offsets) - 1)
        entries = to_list_array(
            (shingles & ~_SET_INDEX_MASK | set_indices)[order], bucket_offsets
        )
        return pa.table(
            {
                "bucket": bucket[order[bucket_offsets[:-1]]],
                "home": partition_ids,
                "entries": entries,
            }
        )

    def count_shingles(packed: pa.Table) -> pa.Table:
        entries = pc.list_flatten(packed["entries"]).to_numpy()
        _, inverse, local_counts = np.unique(
            entries & ~_SET_INDEX_MASK, return_inverse=True, return_counts=True
        )
        hot_counts = _lookup_hot_counts(entries, hot_shingles)
        counts = (
            np.where(hot_counts > 0, hot_counts, local_counts[inverse])
            .clip(max=2**31 - 1)
            .astype(np.int32)
        )
        offsets = counts_to_offsets(counts > 1)[
            counts_to_offsets(pc.list_value_length(packed["entries"]).to_numpy())
        ]
        shared = {
            "entries": to_list_array(entries[counts > 1], offsets),
            "counts": to_list_array(counts[counts > 1], offsets),
        }
        return pa.table({"home": packed["home"]} | shared).filter(np.diff(offsets) > 0)

    def build_prefixes(packed: pa.Table, partition_nodes: pa.Table) -> pa.Table:
        entries, counts = (
            pc.list_flatten(packed[name]).to_numpy() for name in ("entries", "counts")
        )
        partition_nodes = partition_nodes.select(["node", "size"]).sort_by("node")
        shingles = (
            entries[np.lexsort((entries, counts, entries & _SET_INDEX_MASK))]
            & ~_SET_INDEX_MASK
        )
        offsets = counts_to_offsets(
            np.bincount(entries & _SET_INDEX_MASK, minlength=len(partition_nodes))
        )
        min_overlap = (percent * partition_nodes["size"].to_numpy() + 99) // 100
        prefix_lengths = np.maximum(np.diff(offsets) - min_overlap + 1, 0)
        prefix = to_list_array(
            shingles[concat_ranges(offsets[:-1], prefix_lengths)],
            counts_to_offsets(prefix_lengths),
        )
        sets = partition_nodes.append_column(
            "shingles", to_list_array(shingles, offsets)
        ).append_column("prefix", prefix)
        return sets.filter(prefix_lengths > 0)

    def cogroup_with_nodes(df: DataFrame, func: Callable, schema: str) -> DataFrame:
        keyed_nodes = nodes.select(
            F.pmod(F.xxhash64("node"), F.lit(num_partitions)).alias("home"),
            "node",
            "size",
        )
        df, keyed_nodes = co_partition(df, keyed_nodes, ["home"])
        return (
            df.groupBy("home")
            .cogroup(keyed_nodes.groupBy("home"))
            .applyInArrow(func, schema)
        )

    keyed_texts = texts.withColumn(
        "home", F.pmod(F.xxhash64("doc_id"), F.lit(num_partitions))
    )
    bucketed = repartition_by_keys(
        cogroup_with_nodes(
            keyed_texts,
            bucket_shingles,
            "bucket bigint, home bigint, entries array<bigint>",
        ),
        "bucket",
    )
    counted = bucketed.groupBy("bucket").applyInArrow(
        count_shingles, "home bigint, entries array<bigint>, counts array<int>"
    )
    # Materialize this small result so that the two large shuffles can be released.
    shared = materialize(counted)
    return cogroup_with_nodes(
        shared,
        build_prefixes,
        "node bigint, size bigint, shingles array<bigint>, prefix array<bigint>",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to connected components, linking at 80% or higher Jaccard similarity on five-word shingles."""
    return jaccard_components(corpus.read(spark, data_dir, "documents"))


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 80 * (x.n + y.n - common)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
