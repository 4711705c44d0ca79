"""Batch-encode texts with ``tokenizers``, encoding each distinct word only once when that gives identical results."""

import json
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from pedalgrid.llm.words import (
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    rebatch_by_size,
)

# The serialized normalizer and pre-tokenizer config of lowercasing tokenizers with an end-of-word suffix. These
# tokenizers discard whitespace and encode each run of letters or punctuation independently of its context.
_WORD_WISE_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_PUNCTUATION = '.,;:!?)"#$%&*'
_PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]*[{_PUNCTUATION}]*$"
_RUNS_PER_CALL = 256

RaggedArray = tuple[np.ndarray, np.ndarray]


def is_word_wise(tokenizer_json: str) -> bool:
    """Return whether this tokenizer produces the same IDs word by word as it does for the full text."""
    config = json.loads(tokenizer_json)
    return (
        all(config.get(name) == value for name, value in _WORD_WISE_CONFIG.items())
        and bool(config["model"].get("end_of_word_suffix"))
        and not config["model"].get("dropout")
        and all(
            "<" in token["content"] and len(token["content"].split()) == 1
            for token in config["added_tokens"]
        )
    )


def build_encoder(
    tokenizer_json: str, word_wise: bool
) -> Callable[[pa.Array], RaggedArray]:
    """Build a function that encodes non-null texts as flat token IDs and offsets, without adding special tokens."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> RaggedArray:
        return _encode(tokenizer, texts)

    if not word_wise:
        return encode_texts

    run_tokenizer = Tokenizer(tokenizer.model)
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    run_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), byte_level]
    )

    def encode_runs(runs: pa.Array) -> RaggedArray:
        """Batch-encode lowercase runs, which need no normalization, then split the IDs at end-of-word tokens."""
        batch_offsets = np.append(np.arange(0, len(runs), _RUNS_PER_CALL), len(runs))
        token_ids, _ = _encode(
            run_tokenizer,
            pc.binary_join(
                to_list_array(runs, batch_offsets), pa.scalar(" ", runs.type)
            ),
        )
        suffix = tokenizer.model.end_of_word_suffix
        distinct_ids = np.flatnonzero(np.bincount(token_ids)).tolist()
        word_ends = np.flatnonzero(
            np.isin(
                token_ids,
                [
                    id_
                    for id_ in distinct_ids
                    if run_tokenizer.id_to_token(id_).endswith(suffix)
                ],
            )
        )
        return (
            token_ids,
            np.append(0, word_ends + 1)[
                counts_to_offsets(pc.binary_length(runs).to_numpy() > 0)
            ],
        )

    def encode_words(words: pa.Array) -> RaggedArray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        plain_words = pc.if_else(is_plain, words, "")
        letter_tokens = _encode_distinct(
            encode_runs, pc.utf8_lower(pc.ascii_rtrim(plain_words, _PUNCTUATION))
        )
        punctuation_tokens = _encode_distinct(
            encode_runs,
            pc.utf8_ltrim(
                plain_words, "".join(filter(str.isalpha, map(chr, range(256))))
            ),
        )
        return _concat_row_wise(
            letter_tokens,
            punctuation_tokens,
            _encode_distinct(encode_texts, pc.if_else(is_plain, "", words)),
        )

    def encode_texts_by_word(texts: pa.Array) -> RaggedArray:
        word_lists = pc.ascii_split_whitespace(texts)
        token_ids, offsets = _encode_distinct(encode_words, word_lists.flatten())
        return (
            token_ids,
            offsets[counts_to_offsets(pc.list_value_length(word_lists).to_numpy())],
        )

    return encode_texts_by_word


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> RaggedArray:
    chunks = [np.zeros(0, np.uint32)]
    token_counts = []
    for batch in rebatch_by_size([pa.record_batch({"text": texts})], 2**17):
        id_lists = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                batch["text"].to_pylist(), add_special_tokens=False
            )
        ]
        chunks.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
        token_counts.extend(map(len, id_lists))
    return np.concatenate(chunks), counts_to_offsets(np.array(token_counts, np.int64))


def _encode_distinct(
    encode: Callable[[pa.Array], RaggedArray], values: pa.Array
) -> RaggedArray:
    dict_array = values.dictionary_encode()
    id_lists = to_list_array(*encode(dict_array.dictionary)).take(dict_array.indices)
    return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()


def _concat_row_wise(*arrays: RaggedArray) -> RaggedArray:
    """Concatenate ragged arrays row by row."""
    offsets = sum(array_offsets for _, array_offsets in arrays)
    token_ids = np.empty(offsets[-1], np.uint32)
    write_positions = offsets[:-1]
    for values, array_offsets in arrays:
        token_ids[concat_ranges(write_positions, np.diff(array_offsets))] = values
        write_positions = write_positions + np.diff(array_offsets)
    return token_ids, offsets
