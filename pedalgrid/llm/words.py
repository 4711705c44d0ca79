"""Vectorized word splitting and shingling for batches of texts, producing arrays of 64-bit hashes.

Per-text lists are stored as a flat array plus offsets: the list for text ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = " \t\n\v\f\r"
BATCH_BYTES = 2**20
_ROW_BYTES = 64
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

# Byte translation tables that lowercase A-Z and replace word delimiters with spaces.
SPLIT_ON_WHITESPACE = bytes(
    32 if chr(code) in WHITE_SPACE else code for code in range(256)
).lower()
SPLIT_ON_PUNCTUATION = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()


class HashedWords(NamedTuple):
    """Word hashes, their per-text offsets (``bounds``) and each word's byte range in the concatenated texts."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about ``target_bytes`` of ``text`` each to limit a task's memory usage."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        cumulative_bytes = counts_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
        )
        start = 0
        while start < len(batch):
            end = min(
                len(batch),
                int(
                    np.searchsorted(
                        cumulative_bytes, cumulative_bytes[start] + remaining_bytes
                    )
                ),
            )
            pending.append(batch.slice(start, end - start))
            remaining_bytes -= cumulative_bytes[end] - cumulative_bytes[start]
            start = end
            if remaining_bytes <= 0:
                output_batch = pa.concat_batches(pending)
                pending = []
                remaining_bytes = target_bytes
                yield output_batch
    if pending:
        yield pa.concat_batches(pending)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive rows with equal values in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(is_boundary)


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for all ``i``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def reduce_lists(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each list with ``operation``, returning 0 for empty lists."""
    result = np.zeros(len(offsets) - 1, values.dtype)
    is_nonempty = np.diff(offsets) > 0
    result[is_nonempty] = operation.reduceat(values, offsets[:-1][is_nonempty])
    return result


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def hash_multipliers(count: int) -> np.ndarray:
    """Return the first ``count`` values of a fixed pseudorandom sequence of odd 64-bit integers."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN) | 1


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text offsets. Nulls are treated as empty strings."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of lines with per-text offsets. A null text produces one empty line."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    return lines.flatten(), counts_to_offsets(pc.list_value_length(lines).to_numpy())


def split_words(
    texts: pa.Array, translation_table: bytes = SPLIT_ON_WHITESPACE
) -> HashedWords:
    """Split texts into words and hash each word."""
    data, text_offsets = to_utf8_buffer(texts)
    data = data.translate(translation_table) + b" " * 8
    in_word = np.frombuffer(data, np.uint8) != 32
    continues_word = np.concatenate([[False], in_word[:-1] & in_word[1:]])
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word)
    ends = np.flatnonzero(in_word[:-1] & ~continues_word[1:]) + 1

    # Hash each word by summing its 8-byte chunks, each mixed with its distance from the end of the word.
    chunk_counts = (ends - starts + 7) >> 3
    chunk_starts = np.repeat(starts, chunk_counts) + 8 * concat_ranges(0, chunk_counts)
    remaining_bytes = np.repeat(ends, chunk_counts) - chunk_starts
    chunks = (
        np.ndarray(len(data) - 7, "<u8", data, strides=1)[chunk_starts]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    hashes = reduce_lists(
        np.add,
        mix64(chunks + remaining_bytes.view(np.uint64) * GOLDEN),
        counts_to_offsets(chunk_counts),
    )
    return HashedWords(hashes, np.searchsorted(starts, text_offsets), starts, ends)


def split_normalized_words(texts: pa.Array) -> HashedWords:
    """Lowercase texts and hash each run of Unicode letters, marks and digits as a word."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return split_words(normalized, SPLIT_ON_PUNCTUATION)


def count_remaining_words(words: HashedWords) -> np.ndarray:
    """Count the words from each word (inclusive) to the end of its text."""
    return np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(
        len(words.hashes)
    )


def pattern_hashes(words: HashedWords, positions: Iterable[int]) -> np.ndarray:
    """For each word, hash the words at the given relative ``positions``, ignoring any past the end of its text."""
    positions = list(positions)
    remaining_words = count_remaining_words(words)
    multipliers = hash_multipliers(max(positions) + 1)
    total = np.zeros_like(words.hashes)
    for position in positions:
        shifted = words.hashes[position:]
        total[: len(shifted)] += (
            shifted
            * multipliers[position]
            * (remaining_words[: len(shifted)] > position)
        )
    return mix64(total)


def shingle_sets(words: HashedWords, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct ``width``-word shingle hashes, with per-text offsets.

    A text with at least one word but fewer than ``width`` produces a single shingle.
    """
    counts = np.diff(words.bounds)
    counts = np.maximum(counts - width + 1, np.minimum(counts, 1))
    shingles = pattern_hashes(words, range(width))[
        concat_ranges(words.bounds[:-1], counts)
    ]
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], counts_to_offsets(is_first)[offsets]
