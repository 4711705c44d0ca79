"""Store token IDs in raw binary shards with constant-time random access to any document.

A shard folder contains:

- ``shard-NNNNNN.bin``: raw little-endian token IDs, 16-bit if the vocabulary fits and 32-bit otherwise. In filename
  order, the shards contain all documents sorted by ascending ``doc_id``, each terminated by the EOS token.
- ``index``: a minimal perfect hash table, with fingerprints, mapping each document key to its shard, offset and length.
- ``catalog``: the same entries in Parquet, since a perfect hash table cannot enumerate its keys.
- ``manifest.json``: the token ID dtype and the token count of each shard. It is written last.

The key is ``(doc_id, copy)``, where ``copy`` is the zero-based occurrence number of a document repeated in a data mix.
"""

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pedalgrid.llm import binary_files, corpus, tokenizing
from pedalgrid.llm.perfect_hash import PerfectTable, build_table
from pedalgrid.llm.words import (
    GOLDEN,
    counts_to_offsets,
    mix64,
    run_offsets,
    rebatch_by_size,
)
from pedalgrid.sources.folders import new_temp_folder, materialize

EOS_TOKEN_ID = 1
_BATCH_BYTES = 16 * 2**20
_IDS_PER_READ = 2**20
_LOCATION_COLUMNS = ["shard", "offset"]
_CATALOG_SCHEMA = "doc_id bigint, copy bigint, hash bigint, check bigint, shard bigint, offset bigint, n_tokens bigint"


@dataclass(frozen=True)
class TokenShards:
    """Reader for a fully written shard folder."""

    folder: str
    index: PerfectTable
    id_type: str
    shard_tokens: list[int]

    @classmethod
    def open(cls, folder: str) -> "TokenShards":
        manifest = json.loads(binary_files.read_bytes(f"{folder}/manifest.json"))
        return cls(folder, PerfectTable.open(f"{folder}/index"), **manifest)

    def get(self, doc_id: int, copy: int = 0) -> np.ndarray:
        """Return a document's token IDs using one index shard and one payload read. Does not require Spark."""
        (found,), (entry,) = self.index.prober()(
            *_hash_keys(np.array([doc_id]), np.array([copy]))
        )
        if not found:
            raise KeyError((doc_id, copy))
        return self.ids_at(
            int(entry["shard"]), int(entry["offset"]), int(entry["n_tokens"])
        )

    def ids_at(self, shard: int, offset: int, count: int) -> np.ndarray:
        bytes_per_id = np.dtype(self.id_type).itemsize
        with binary_files.open_file(_shard_path(self.folder, shard)) as stream:
            return np.frombuffer(
                stream.read_at(count * bytes_per_id, offset * bytes_per_id),
                self.id_type,
            )


def write_token_shards(
    docs: DataFrame, folder: str, tokenizer_file: str, eos_id: int = EOS_TOKEN_ID
) -> TokenShards:
    """Tokenize each text in full with the JSON ``tokenizer_file`` and write the IDs to an empty or new ``folder``.

    Null text is treated as empty and produces only the EOS token. Duplicate rows are stored as additional copies; rows
    with a null ID have no key and are dropped. Each task idempotently writes one ``doc_id`` range to one shard.
    """
    binary_files.require_empty_folder(folder)
    with open(tokenizer_file, encoding="utf-8") as stream:
        tokenizer_json = stream.read()
    id_type = (
        "<u2"
        if max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) < 2**16
        else "<u4"
    )
    word_wise = tokenizing.is_word_wise(tokenizer_json)
    broadcast_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rebatched = rebatch_by_size(batches, _BATCH_BYTES)
        shard = TaskContext.get().partitionId()
        if (first_batch := next(rebatched, None)) is None:
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = tokenizing.build_encoder(broadcast_json.value, word_wise)
        tokens_written = 0
        last_doc_id = None
        next_copy = 0
        with binary_files.create(_shard_path(folder, shard)) as stream:
            for batch in chain([first_batch], rebatched):
                doc_ids, (token_ids, batch_offsets) = batch[
                    "doc_id"
                ].to_numpy(), encode(batch["text"])
                stream.write(
                    np.insert(token_ids.astype(id_type), batch_offsets[1:], eos_id)
                )
                copies = (
                    np.arange(len(batch))
                    - np.searchsorted(doc_ids, doc_ids)
                    + next_copy * (doc_ids == last_doc_id)
                )
                offsets = tokens_written + counts_to_offsets(np.diff(batch_offsets) + 1)
                tokens_written, last_doc_id, next_copy = (
                    offsets[-1],
                    doc_ids[-1],
                    copies[-1] + 1,
                )
                locations = np.full(len(batch), shard), offsets[:-1], np.diff(offsets)
                yield pa.record_batch(
                    [doc_ids, copies, *_hash_keys(doc_ids, copies), *locations],
                    _CATALOG_SCHEMA.split()[::2],
                )

    with corpus.steps(docs.sparkSession):
        sorted_docs = (
            corpus.texts(docs)
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text")
        )
        catalog = materialize(
            sorted_docs.mapInArrow(write_shard, _CATALOG_SCHEMA), f"{folder}/catalog"
        )
        build_table(
            catalog, f"{folder}/index", shard="<u4", offset="<i8", n_tokens="<u4"
        )
    token_counts = dict(catalog.groupBy("shard").agg(F.sum("n_tokens")).collect())
    shard_tokens = [
        token_counts.get(shard, 0) for shard in range(max(token_counts, default=0) + 1)
    ]
    manifest = json.dumps({"id_type": id_type, "shard_tokens": shard_tokens})
    binary_files.write_bytes(f"{folder}/manifest.json", manifest.encode())
    return TokenShards.open(folder)


def read_token_shards(spark: SparkSession, token_shards: TokenShards) -> DataFrame:
    """Read all documents, looking up their locations in the index.

    The columns are ``doc_id``, ``copy``, ``start`` (the total token count of all preceding documents), ``n_tokens``
    and ``ids`` (packed as little-endian unsigned 32-bit integers).
    """
    shard_starts = counts_to_offsets(np.array(token_shards.shard_tokens, np.int64))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards, offsets, lengths = (
                batch[name].to_numpy() for name in ("shard", "offset", "n_tokens")
            )
            gaps = offsets - counts_to_offsets(lengths)[:-1]
            for start, end in pairwise(
                run_offsets(shards, gaps, offsets // _IDS_PER_READ)
            ):
                batch_offsets = counts_to_offsets(lengths[start:end])
                token_ids = token_shards.ids_at(
                    shards[start], offsets[start], batch_offsets[-1]
                ).astype("<u4")
                buffers = [
                    None,
                    pa.py_buffer((4 * batch_offsets).astype(np.int32)),
                    pa.py_buffer(token_ids),
                ]
                yield (
                    batch[start:end]
                    .select(["doc_id", "copy", "n_tokens"])
                    .add_column(
                        2,
                        "start",
                        pa.array(shard_starts[shards[start]] + offsets[start:end]),
                    )
                    .append_column(
                        "ids", pa.Array.from_buffers(pa.binary(), end - start, buffers)
                    )
                )

    keys = (
        spark.read.schema(_CATALOG_SCHEMA)
        .parquet(f"{token_shards.folder}/catalog")
        .select("doc_id", "copy", "hash", "check")
    )
    locations = materialize(token_shards.index.look_up(keys))
    sorted_locations = locations.repartitionByRange(
        len(token_shards.shard_tokens), *_LOCATION_COLUMNS
    ).sortWithinPartitions(*_LOCATION_COLUMNS)
    return sorted_locations.mapInArrow(
        read_partition,
        "doc_id bigint, copy bigint, start bigint, n_tokens bigint, ids binary",
    )


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:06}.bin"


def _hash_keys(
    doc_ids: np.ndarray, copies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each key's index hash and check value. Both steps are bijective, so every key gets a unique pair."""
    checks = mix64(doc_ids.view(np.uint64) + (copies.view(np.uint64) + 1) * GOLDEN)
    return mix64(checks + copies.view(np.uint64)).view(np.int64), checks.view(np.int64)


@corpus.stored
def encode_and_read_back(
    docs: DataFrame, folder: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write token shards, then read them back to return each row's ``start``, ``n_tokens`` and ``ids_crc32``.

    ``folder`` defaults to a new temporary folder under the shared folder. ``tokenizer_file`` defaults to
    ``word_bpe_49k.json`` in the folder set by the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    token_shards = write_token_shards(
        docs, folder or new_temp_folder(spark, "tokens"), tokenizer_file
    )
    tokenized_docs = read_token_shards(spark, token_shards)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "copy"
    )


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token shards and read back each document's offset, length and checksum."""
    return encode_and_read_back(corpus.read(spark, data_dir, "documents"))
