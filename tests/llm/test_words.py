"""Test vectorized word splitting and shingling against pure-Python reference implementations."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pedalgrid.llm import words
from tests.llm.prose import shingles_of, split_words

TEXTS = st.lists(st.none() | st.text("aAbé😀\0 \n\t", max_size=60), max_size=8)


def _is_one_to_one(pairs: list[tuple]) -> bool:
    return (
        len(set(pairs))
        == len({left for left, _ in pairs})
        == len({right for _, right in pairs})
    )


@settings(database=None, deadline=None)
@given(TEXTS)
def test_words_map_one_to_one_to_hashes(texts):
    result = words.split_words(pa.array(["left out", *texts], pa.string())[1:])
    assert [end - start for start, end in pairwise(result.bounds)] == [
        len(split_words(text)) for text in texts
    ]
    assert _is_one_to_one(
        list(
            zip(
                [word for text in texts for word in split_words(text)],
                result.hashes,
                strict=True,
            )
        )
    )


@settings(database=None, deadline=None)
@given(TEXTS)
def test_shingle_intersection_sizes_match_python_reference(texts):
    hashes, offsets = words.shingle_sets(
        words.split_words(pa.array(texts, pa.string())), 5
    )
    actual = [set(hashes[start:end]) for start, end in pairwise(offsets)]
    expected = list(map(shingles_of, texts))
    assert sum(map(len, actual)) == len(hashes)
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@settings(database=None, deadline=None)
@given(st.lists(TEXTS, max_size=4), st.integers(1, 600))
def test_rebatch_by_size_preserves_rows_and_order(batches, target_bytes):
    rebatched = list(
        words.rebatch_by_size(
            (
                pa.record_batch({"text": pa.array(texts, pa.string())})
                for texts in batches
            ),
            target_bytes,
        )
    )
    assert [text for batch in rebatched for text in batch["text"].to_pylist()] == sum(
        batches, []
    )
    assert all(
        len(words.to_utf8_buffer(batch["text"][:-1])[0]) < target_bytes
        for batch in rebatched
    )
