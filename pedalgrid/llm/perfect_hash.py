"""A persistent lookup table of numeric values, indexed by sharded minimal perfect hashes (Limasset et al., 2017).

A key is 128 well-mixed bits, in the columns ``hash`` and ``check``. A shard is a series of bitmaps: a key sets a bit in
the first level where it has no collision, and the rank of that bit is its slot. The index uses about 3.3 bits per key.
Keys are not stored; a 32-bit fingerprint per slot limits false positives to about one in four billion.

Shard file layout (little-endian): the number of levels, each level's length in 64-bit words, the bitmaps, and one
record per slot.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalgrid.llm import binary_files
from pedalgrid.llm.words import counts_to_offsets, mix64
from pedalgrid.operators.skew import get_shuffle_partitions, repartition_by_keys
from pedalgrid.sources.folders import materialize

KEYS_PER_SHARD = 2**18
_MIN_KEYS_PER_SHARD = 256
_MAX_LEVELS = 64


@dataclass(frozen=True)
class PerfectTable:
    """A perfect hash table stored in ``folder``. ``fields`` maps each value column to its NumPy dtype."""

    folder: str
    keys: int
    shards: int
    fields: dict[str, str]

    @classmethod
    def open(cls, folder: str) -> "PerfectTable":
        return cls(
            folder, **json.loads(binary_files.read_bytes(f"{folder}/manifest.json"))
        )

    @property
    def record(self) -> np.dtype:
        return np.dtype([("fingerprint", "<u4"), *self.fields.items()])

    @property
    def size_bytes(self) -> int:
        """Estimated memory footprint of all shards."""
        return self.keys * (self.record.itemsize + 1)

    def prober(self, held_shards: int = 2):
        """Return a lookup function that maps arrays of hashes and checks to a match mask and records."""
        load_shard = lru_cache(held_shards)(self._load)

        def probe(
            hashes: np.ndarray, checks: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            found = np.zeros(len(hashes), bool)
            records = np.zeros(len(hashes), self.record)
            if not self.keys:
                return found, records
            shard_ids = hashes % self.shards
            order = np.argsort(shard_ids)
            unique_shard_ids, counts = np.unique(shard_ids, return_counts=True)
            for shard_id, (start, end) in zip(
                unique_shard_ids.tolist(), pairwise(counts_to_offsets(counts))
            ):
                *index, shard_records = load_shard(shard_id)
                row_indices = order[start:end]
                slots = _lookup_slots(*index, hashes[row_indices], checks[row_indices])
                records[row_indices] = shard_records[slots]
                found[row_indices] = slots >= 0
            return found & (records["fingerprint"] == checks.astype(np.uint32)), records

        return probe

    def look_up(self, probes: DataFrame) -> DataFrame:
        """Inner join ``probes`` to the table, replacing the key columns with the table's values as bigint.

        Probes are range-partitioned and sorted by shard, so a task holds at most two shards in memory. Hot keys are
        spread across tasks by the non-key columns. ``probes`` is read twice.
        """
        passthrough = probes.drop("hash", "check")
        passthrough_cols = passthrough.columns

        def look_up_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            probe = self.prober()
            for batch in batches:
                found, records = probe(
                    batch["hash"].to_numpy(), batch["check"].to_numpy()
                )
                values = {name: records[name].astype(np.int64) for name in self.fields}
                yield pa.record_batch(
                    {name: batch[name] for name in passthrough_cols} | values
                ).filter(found)

        schema = ", ".join(
            [
                *map(" ".join, passthrough.dtypes),
                *(f"{name} bigint" for name in self.fields),
            ]
        )
        partitioned = probes.repartitionByRange(
            self._shard_no(), *passthrough_cols
        ).sortWithinPartitions(self._shard_no())
        return partitioned.mapInArrow(look_up_batches, schema)

    def _shard_no(self) -> Column:
        return F.pmod("hash", F.lit(self.shards))

    def shard_path(self, shard_id: int) -> str:
        return f"{self.folder}/shard-{shard_id:06}.mph"

    def encode_shard(self, entries: pa.Table) -> bytes:
        hashes = entries["hash"].to_numpy()
        checks = entries["check"].to_numpy()
        levels = []
        slot_order = []
        pending = np.arange(len(entries))
        while len(pending):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys of a perfect hash table must be distinct")
            n_words = len(pending) // 32 + 1
            positions = _bit_positions(
                hashes[pending], checks[pending], len(levels), n_words
            )
            is_singleton = np.bincount(positions, minlength=64 * n_words) == 1
            is_assigned = is_singleton[positions]
            levels.append(np.packbits(is_singleton, bitorder="little"))
            slot_order.append(pending[is_assigned][np.argsort(positions[is_assigned])])
            pending = pending[~is_assigned]
        records = np.empty(len(entries), self.record)
        records["fingerprint"] = checks.astype(np.uint32)
        for name in self.fields:
            records[name] = entries[name].to_numpy()
        header = np.array([len(levels), *(len(level) // 8 for level in levels)], "<i8")
        return b"".join(
            part.tobytes()
            for part in (header, *levels, records[np.concatenate(slot_order)])
        )

    def _load(self, shard_id: int) -> tuple[np.ndarray, ...]:
        content = binary_files.read_bytes(self.shard_path(shard_id))
        n_levels = int.from_bytes(content[:8], "little")
        level_offsets = counts_to_offsets(np.frombuffer(content, "<i8", n_levels, 8))
        bitmap = np.frombuffer(content, "<u8", level_offsets[-1], 8 * (1 + n_levels))
        records = np.frombuffer(
            content, self.record, offset=8 * (1 + n_levels + len(bitmap))
        )
        return (
            level_offsets,
            bitmap,
            counts_to_offsets(np.bitwise_count(bitmap)),
            records,
        )


def build_table(entries: DataFrame, folder: str, **fields: str) -> PerfectTable:
    """Write ``entries`` as a table. Keys must be unique and are sharded evenly by hash; one task builds each shard."""
    binary_files.require_empty_folder(folder)
    entries = materialize(entries.select("hash", "check", *fields))
    n_keys = entries.count()
    n_shards = max(
        n_keys // KEYS_PER_SHARD + 1,
        min(get_shuffle_partitions(entries), n_keys // _MIN_KEYS_PER_SHARD),
    )
    table = PerfectTable(folder, n_keys, n_shards, fields)

    def write_shard(rows: pa.Table) -> pa.Table:
        binary_files.write_bytes(
            table.shard_path(rows["shard_no"][0].as_py()), table.encode_shard(rows)
        )
        return rows.select(["shard_no"]).slice(0, 1)

    partitioned = repartition_by_keys(
        entries.withColumn("shard_no", table._shard_no()), "shard_no"
    )
    written_shards = partitioned.groupBy("shard_no").applyInArrow(
        write_shard, "shard_no bigint"
    )
    written_shards.write.format("noop").mode("append").save()
    manifest = {"keys": n_keys, "shards": n_shards, "fields": fields}
    binary_files.write_bytes(f"{folder}/manifest.json", json.dumps(manifest).encode())
    return table


def _bit_positions(
    hashes: np.ndarray, checks: np.ndarray, level: int, n_words: int
) -> np.ndarray:
    return (
        mix64(hashes.view(np.uint64) + mix64(checks.view(np.uint64) + level))
        % (64 * n_words)
    ).view(np.int64)


def _lookup_slots(
    level_offsets: np.ndarray,
    bitmap: np.ndarray,
    ranks: np.ndarray,
    hashes: np.ndarray,
    checks: np.ndarray,
) -> np.ndarray:
    """Return each key's slot, or -1 if its bit is not set at any level."""
    slots = np.full(len(hashes), -1)
    pending = np.arange(len(hashes))
    for level, (start, end) in enumerate(pairwise(level_offsets.tolist())):
        positions = _bit_positions(hashes[pending], checks[pending], level, end - start)
        word_indices = start + (positions >> 6)
        prefix_bits = bitmap[word_indices] << (63 - (positions & 63)).view(np.uint64)
        hit = prefix_bits >> 63 == 1
        slots[pending[hit]] = (ranks[word_indices] + np.bitwise_count(prefix_bits) - 1)[
            hit
        ]
        pending = pending[~hit]
        if not len(pending):
            break
    return slots
