import pytest
import xxhash
from pyspark.sql import functions as F

from pedalgrid.llm import fingerprints
from tests.llm.prose import EDGE_CASE_TEXTS, TextGenerator
from tests.support import assert_rows_equal, make_df, collect_rows

VERSIONS_SCHEMA = "doc_id bigint, text string, other string, fingerprint string, found string, text_version string"


def _hash_lines(text: str | None) -> set[int]:
    lines = {line.strip(" \t\v\f\r") for line in (text or "").split("\n")} - {""}
    return {
        int.from_bytes(xxhash.xxh64_digest(line.encode(), seed=42), signed=True)
        for line in lines
    }


@pytest.fixture(scope="module")
def versions() -> list[dict]:
    generator, pairs = TextGenerator(1), list(
        zip(EDGE_CASE_TEXTS * 2, [*EDGE_CASE_TEXTS, *reversed(EDGE_CASE_TEXTS)])
    )
    for num_changes in [*range(25), 60, 300, 2_000]:
        common_text = generator.text(generator.randint(0, 30))
        pairs.append(
            (
                f"{common_text}\n{generator.text(num_changes)}",
                f"{generator.text(generator.randint(0, num_changes))}\n {common_text}\r",
            )
        )
    long_text = generator.text(20_000)
    pairs += [(long_text, f"{long_text}\nOne more"), ("a\nb\na", "b\n\na")]
    rows = [
        {"doc_id": n, "text": text, "other": other}
        for n, (text, other) in enumerate(pairs)
    ]
    return [*rows, rows[40], rows[41] | {"doc_id": None}]


def test_peeling_recovers_diffs_of_any_size(spark, versions):
    expected = [
        row | {"removed": sorted(old - new), "added": sorted(new - old)}
        for row in versions
        for old, new in [(_hash_lines(row["text"]), _hash_lines(row["other"]))]
    ]
    assert_rows_equal(
        collect_rows(
            fingerprints.changed_paragraphs(
                make_df(spark, versions, VERSIONS_SCHEMA), "text", "other"
            )
        ),
        expected,
    )


def test_similarity_is_paragraph_jaccard_index(spark, versions):
    compared_df = fingerprints.compare_versions(
        make_df(spark, versions, VERSIONS_SCHEMA), ["other"]
    )
    result = collect_rows(compared_df)
    assert len(result) == len(versions)
    for row in result:
        old = _hash_lines(row["text"])
        new = _hash_lines(row["other"])
        assert row["near_other"] == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row["fingerprint"] == row["other_fingerprint"]) == (old == new)
        assert len(row["fingerprint"]) < 1_600


def test_stored_fingerprints_recover_small_diffs_or_report_incomplete(spark, versions):
    fingerprints_df = fingerprints.compare_versions(
        make_df(spark, versions, VERSIONS_SCHEMA), ["other"]
    )
    sketches = (
        fingerprints.deserialize_sketch(F.col(name))
        for name in ("fingerprint", "other_fingerprint")
    )
    for row in collect_rows(
        fingerprints_df.select(
            "text", "other", fingerprints.subtract_and_peel(*sketches).alias("peeled")
        )
    ):
        expected_diff = _hash_lines(row["text"]) ^ _hash_lines(row["other"])
        assert row["peeled"]["complete"] == (
            {cell["digest"] for cell in row["peeled"]["found"]} == expected_diff
        )
        assert row["peeled"]["complete"] or len(expected_diff) > 5


def test_empty_input(spark):
    assert (
        collect_rows(
            fingerprints.compare_versions(
                make_df(spark, [], VERSIONS_SCHEMA), ["other"]
            )
        )
        == []
    )
