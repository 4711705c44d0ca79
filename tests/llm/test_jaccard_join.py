from itertools import combinations

import pytest

from pedalgrid.llm import jaccard_join, linking
from pedalgrid.sources.folders import materialize
from tests.llm.prose import (
    TextGenerator,
    find_connected_components,
    get_docs_with_ids,
    run_sql,
    make_documents,
    shingles_of,
    table,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal, make_df, collect_rows


def _make_corpus() -> list[dict]:
    """Build near-duplicates above, below and at the threshold, a transitive chain, a shared passage and exact duplicates."""
    generator, texts = TextGenerator(1), []
    for length in (30, 60, 120):
        base_text = generator.line(length)
        texts += [
            generator.edited(base_text, generator.randint(0, 3))
            + " tail" * generator.randint(0, 2)
            for _ in range(30)
        ]
    chain_words = generator.words(400)
    passage = generator.line(40)
    boundary_words = [f"w{n}" for n in range(14)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [f"{passage} {generator.line(generator.randint(1, 9))}" for _ in range(40)]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:12]),
        " ".join(boundary_words[3:]),
        *[generator.text()] * 25,
    ]
    long_text = generator.text(3_000)
    texts += [
        long_text,
        generator.edited(long_text, 500),
        long_text[: len(long_text) // 2] + generator.text(1_500),
    ]
    return with_edge_case_rows(make_documents(generator.sample(texts, len(texts))))


def test_matches_reference_sql(spark, corpus_dir):
    result = collect_rows(jaccard_join.near_duplicate_components(spark, corpus_dir))
    assert_rows_equal(
        result, run_sql(corpus_dir, jaccard_join.NEAR_DUPLICATE_COMPONENTS_SQL)
    )
    assert any(row["component_id"] < row["doc_id"] for row in result)


@pytest.mark.parametrize(("percent", "hot_sets"), [(80, 500), (80, 5), (55, 20)])
def test_components_match_brute_force_on_edge_cases(spark, percent, hot_sets):
    docs = _make_corpus()
    shingle_sets = {
        row["doc_id"]: shingles_of(row["text"]) for row in get_docs_with_ids(docs)
    }
    component_ids = find_connected_components(shingle_sets, percent)
    doc_ids = [row["doc_id"] for row in get_docs_with_ids(docs)]
    expected = [
        {
            "doc_id": id_,
            "n_shingles": len(shingle_sets[id_]),
            "component_id": component_ids[id_],
        }
        for id_ in doc_ids
    ]
    result = jaccard_join.jaccard_components(
        table(spark, docs), percent=percent, hot_sets=hot_sets
    )
    assert_rows_equal(collect_rows(result), expected)


@pytest.mark.parametrize(("percent", "hot_sets"), [(80, 500), (55, 5)])
def test_links_match_brute_force(spark, percent, hot_sets):
    docs = _make_corpus()
    canonical_ids = {}
    expected = []
    for id_, shingles in sorted(
        {
            (row["doc_id"], frozenset(shingles_of(row["text"])))
            for row in get_docs_with_ids(docs)
        }
    ):
        if shingles and canonical_ids.setdefault(shingles, id_) < id_:
            expected.append(
                {"doc_id": id_, "other_id": canonical_ids[shingles], "jaccard": 1.0}
            )
    for left, right in combinations(canonical_ids, 2):
        intersection_size = len(left & right)
        union_size = len(left) + len(right) - intersection_size
        if 100 * intersection_size >= percent * union_size:
            expected.append(
                {
                    "doc_id": canonical_ids[right],
                    "other_id": canonical_ids[left],
                    "jaccard": intersection_size / union_size,
                }
            )
    assert {row["jaccard"] for row in expected} > {0.8, 1.0}
    assert_rows_equal(
        collect_rows(
            jaccard_join.jaccard_links(
                table(spark, docs), percent=percent, hot_sets=hot_sets
            )
        ),
        expected,
    )


@pytest.mark.parametrize(
    "join", [jaccard_join.jaccard_components, jaccard_join.jaccard_links]
)
def test_empty_input(spark, join):
    assert collect_rows(join(table(spark, []))) == []


def _cluster_single_bucket(
    spark, monkeypatch, shingle_sets: dict, **options
) -> tuple[dict, int]:
    """Cluster shingle sets in a single bucket and return each set's component and the total comparison count."""
    comparison_counts = []
    original_verify = linking._verified

    def count_and_verify(pairs_df, *args):
        comparison_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(linking, "_verified", count_and_verify)
    rows = [
        {"node": n, "group": n, "size": len(shingles), "shingles": sorted(shingles)}
        for n, shingles in shingle_sets.items()
    ]
    sets_df = materialize(
        make_df(
            spark,
            rows,
            "node bigint, group bigint, size bigint, shingles array<bigint>",
        )
    )
    postings_df = materialize(
        sets_df.selectExpr("0L AS bucket", "group", "size", "size AS reach")
    )
    labels = collect_rows(
        linking.similar_components(sets_df, postings_df, 80, **options)
    )
    return {n: n for n in shingle_sets} | {
        row["node"]: row["component"] for row in labels
    }, sum(comparison_counts)


def test_near_duplicate_comparisons_stay_linear_with_dissimilar_pivot(
    spark, monkeypatch
):
    shingle_sets = {n: {*range(19), 100 + n} for n in range(600)} | {
        999: set(range(1_000, 1_020))
    }
    components, comparisons = _cluster_single_bucket(spark, monkeypatch, shingle_sets)
    assert components == dict.fromkeys(range(600), 0) | {999: 999}
    assert comparisons < 4 * len(shingle_sets)


def test_finds_links_missed_by_pivots(spark, monkeypatch):
    shingle_sets = {
        n: set(range(2 * n + 50 * (n // 9), 2 * n + 50 * (n // 9) + 20))
        for n in range(45)
    }
    assert _cluster_single_bucket(spark, monkeypatch, shingle_sets, few_strays=2)[
        0
    ] == find_connected_components(shingle_sets)
