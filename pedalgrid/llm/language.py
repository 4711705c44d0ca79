"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Text is greedily parsed into the longest phrases that occur in a language's training sample, which a suffix automaton
finds in one transition per byte. Cross entropy is estimated as the phrase count times the logarithm of the sample
length, divided by the text length in bytes. The language with the lowest cross entropy is predicted.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.llm import corpus
from pedalgrid.llm.words import (
    counts_to_offsets,
    reduce_lists,
    concat_ranges,
    rebatch_by_size,
    to_utf8_buffer,
)
from pedalgrid.operators.skew import repartition_by_keys

UNDETERMINED = "und"
SAMPLE_BYTES = 2**16
TOTAL_SAMPLE_BYTES = 2**18
_SAMPLE_CHUNK_CHARS = 256
_BLOCK_SIZE = 256
# Each automaton gives its most frequent bytes their own symbols. Two symbols are reserved for other bytes and padding.
_ALPHABET_SIZE = 64
_UNKNOWN = _ALPHABET_SIZE - 2
_PADDING = _ALPHABET_SIZE - 1
_LETTER_TRANSLATION = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)


class SuffixAutomaton(NamedTuple):
    """Model of one language. ``steps[state + symbols[byte]]`` is twice the next state, plus 1 if a new phrase starts.

    Most transitions restart at the root, so the table compresses well and is serialized in compressed form.
    """

    lang: str
    sample_bytes: int
    symbols: bytes
    steps: bytes

    def table(self) -> np.ndarray:
        return np.frombuffer(zlib.decompress(self.steps), "<i4")


def train_language_models(
    labelled_docs: DataFrame,
    sample_bytes: int = SAMPLE_BYTES,
    total_sample_bytes: int = TOTAL_SAMPLE_BYTES,
) -> list[SuffixAutomaton]:
    """Build an automaton for each ``lang`` from a deterministic sample of chunks drawn from all of its ``text``.

    The sample is capped at ``sample_bytes`` per language and ``total_sample_bytes`` overall. The model uses at most 512
    bytes per sampled byte, or 128 MiB by default; increase the total for dozens of languages. Duplicate text counts
    once, and rows with a null language or no letters are ignored.
    """
    labelled_docs = labelled_docs.select("lang", "text").filter("lang IS NOT NULL")
    languages = labelled_docs.select("lang").distinct().count()
    max_bytes = min(sample_bytes, total_sample_bytes // max(languages, 1))
    if max_bytes < _SAMPLE_CHUNK_CHARS:
        raise ValueError(f"the sample is too small for {languages} languages")

    def train_model(chunks: pa.Table) -> pa.Table:
        sample = _normalize_texts(
            pa.array([" ".join(chunks.sort_by("slot")["piece"].to_pylist())])
        )[0][:max_bytes]
        return pa.Table.from_pylist(
            [_build_automaton(chunks["lang"][0].as_py(), sample)._asdict()]
        )

    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_SAMPLE_CHUNK_CHARS}}}"), 0)
    sample = (
        labelled_docs.select("lang", F.explode(chunks).alias("piece"))
        .filter(F.col("piece").rlike(r"\p{L}"))
        .groupBy(
            "lang",
            F.pmod(F.hash("piece"), F.lit(4 * max_bytes // _SAMPLE_CHUNK_CHARS)).alias(
                "slot"
            ),
        )
        .agg(F.min_by("piece", F.xxhash64("piece")).alias("piece"))
    )
    schema = "lang string, sample_bytes bigint, symbols binary, steps binary"
    models = (
        repartition_by_keys(sample, "lang")
        .groupBy("lang")
        .applyInArrow(train_model, schema)
    )
    return sorted(SuffixAutomaton(**row) for row in models.toArrow().to_pylist())


@corpus.stored
def identify_languages(docs: DataFrame, automata: list[SuffixAutomaton]) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte`` per row, including duplicates and null ids.

    Prediction uses only the text, parsed in full as vectorized 256-byte blocks. ``score`` is the predicted language's
    normalized confidence from 0 to 1, and ``bits_per_byte`` its cross entropy. Ties go to the language that sorts
    first. The result is ``und`` with score 0 if the text is null or has no letters, or if ``automata`` is empty.
    """
    broadcast_models = docs.sparkSession.sparkContext.broadcast(
        [tuple(automaton) for automaton in automata]
    )

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = [SuffixAutomaton(*fields) for fields in broadcast_models.value]
        get_table = cache(SuffixAutomaton.table)
        for batch in rebatch_by_size(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"]}
                | _classify_texts(batch["text"], models, get_table)
            )

    schema = "doc_id bigint, lang_pred string, score double, bits_per_byte double"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        predict, schema
    )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' lowercased bytes and offsets, collapsing each run of ASCII non-letters to one space."""
    data, offsets = to_utf8_buffer(pc.utf8_lower(texts))
    codes = np.frombuffer(data.translate(_LETTER_TRANSLATION), np.uint8)
    after_letter = np.concatenate([[False], codes != 32])
    after_letter[offsets] = False
    keep_indices = np.flatnonzero((codes != 32) | after_letter[:-1])
    return codes[keep_indices], np.searchsorted(keep_indices, offsets)


def _build_automaton(lang: str, sample: np.ndarray) -> SuffixAutomaton:
    """Build the suffix automaton of a sample (Blumer et al., 1985). Missing transitions restart at the root."""
    counts = np.bincount(sample, minlength=256)
    frequent_bytes = np.argsort(-counts, kind="stable")[
        : min(_UNKNOWN, np.count_nonzero(counts))
    ]
    symbols = np.full(256, _UNKNOWN, np.uint8)
    symbols[frequent_bytes], symbols[0] = np.arange(len(frequent_bytes)), _PADDING

    edges = [{}]
    suffix_link = [-1]
    depth = [0]
    last = 0
    for symbol in symbols[sample].tolist():
        state, last = last, len(edges)
        edges.append({})
        suffix_link.append(0)
        depth.append(depth[state] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = target = edges[state][symbol]
        if depth[target] > depth[state] + 1:
            clone = len(edges)
            edges.append(dict(edges[target]))
            suffix_link.append(suffix_link[target])
            depth.append(depth[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and edges[state].get(symbol) == target:
                edges[state][symbol] = clone
                state = suffix_link[state]

    targets = np.zeros((len(edges), _ALPHABET_SIZE), "<i4")
    for state, out_edges in enumerate(edges):
        for symbol, target in out_edges.items():
            targets[state, symbol] = 2 * _ALPHABET_SIZE * target
    targets[:, _UNKNOWN] = 0
    transitions = np.where(targets > 0, targets, targets[0] + 1)
    transitions[0] |= 1
    transitions[:, _PADDING] = 0
    return SuffixAutomaton(
        lang, len(sample), symbols.tobytes(), zlib.compress(transitions.tobytes())
    )


def count_phrases(
    codes: np.ndarray,
    offsets: np.ndarray,
    automata: list[SuffixAutomaton],
    get_table: Callable = SuffixAutomaton.table,
) -> np.ndarray:
    """Return a matrix of phrase counts with one row per text and one column per language."""
    lengths = np.diff(offsets)
    block_offsets = counts_to_offsets(-(-lengths // _BLOCK_SIZE))
    padded = np.zeros(block_offsets[-1] * _BLOCK_SIZE, np.uint8)
    padded[concat_ranges(block_offsets[:-1] * _BLOCK_SIZE, lengths)] = codes
    transposed = padded.reshape(-1, _BLOCK_SIZE).T.tobytes()

    phrase_counts = np.empty((len(lengths), len(automata)), np.int64)
    for column, automaton in enumerate(automata):
        transitions = get_table(automaton)
        first, *rest = np.frombuffer(
            transposed.translate(automaton.symbols), np.uint8
        ).reshape(_BLOCK_SIZE, -1)
        transition = transitions.take(first)
        block_counts = np.ones(block_offsets[-1], np.int32)
        for symbols in rest:
            transition = transitions.take((transition >> 1) + symbols)
            block_counts += transition & 1
        phrase_counts[:, column] = reduce_lists(np.add, block_counts, block_offsets)
    return phrase_counts


def _classify_texts(
    texts: pa.Array, automata: list[SuffixAutomaton], get_table: Callable
) -> dict[str, pa.Array]:
    classifiable = pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(
        zero_copy_only=False
    ) & bool(automata)
    lang_indices = np.full(len(texts), len(automata))
    score = np.zeros(len(texts))
    entropy = np.zeros(len(texts))
    if classifiable.any():
        codes, offsets = _normalize_texts(texts.filter(classifiable))
        phrase_counts = count_phrases(codes, offsets, automata, get_table)
        bits = phrase_counts * np.log2(
            [automaton.sample_bytes + 1 for automaton in automata]
        )
        min_bits = bits.min(axis=1, keepdims=True)
        lang_indices[classifiable], entropy[classifiable] = bits.argmin(
            axis=1
        ), min_bits[:, 0] / np.diff(offsets)
        # Scale the softmax, because the noise in a sum of code lengths grows with its square root.
        score[classifiable] = 1 / np.exp((min_bits - bits) / np.sqrt(min_bits)).sum(
            axis=1
        )
    labels = pa.array([*(automaton.lang for automaton in automata), UNDETERMINED])
    return {
        "lang_pred": labels.take(lang_indices),
        "score": score,
        "bits_per_byte": pa.array(entropy, mask=~classifiable),
    }


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, training on three quarters of them; ``held_out`` marks the rest."""
    docs = corpus.read(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_models(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "bits_per_byte",
    )
