from collections import Counter
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pedalgrid.llm import mixing
from tests.llm.prose import (
    TextGenerator,
    get_docs_with_ids,
    run_sql,
    make_documents,
    table,
    with_edge_case_rows,
    split_words,
)
from tests.loops import group_by, once
from tests.support import assert_rows_equal, collect_rows


def _compute_target_sizes(source_sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        scale = (
            Fraction(3, 2) * source_sizes.total() - sum(capped_targets.values())
        ) / sum(uncapped_weights.values())
        newly_capped = {
            source: 2 * source_sizes[source]
            for source in uncapped_weights
            if scale * uncapped_weights[source] > 2 * source_sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


def _min_subset_sum_gap(sizes: list[int], budget: int) -> int:
    sums_bitset = 1
    for size in sizes:
        sums_bitset |= sums_bitset << size
    return next(
        gap
        for gap in range(budget + 1)
        if sums_bitset >> (budget - gap) & 1 or sums_bitset >> (budget + gap) & 1
    )


def _assert_valid_mixture(result: list[dict], docs: list[dict]) -> None:
    docs = [
        row | {"size": len(split_words(row["text"])), "source": row.get("source")}
        for row in once(docs, "doc_id")
    ]
    docs_by_source = group_by(docs, lambda row: row["source"])
    source_sizes = Counter(
        {
            source: sum(row["size"] for row in source_rows)
            for source, source_rows in docs_by_source.items()
        }
    )
    targets = _compute_target_sizes(source_sizes)
    expected = [
        row
        | {
            "source_size": source_sizes[row["source"]],
            "target": float(targets[row["source"]]),
        }
        for row in docs
    ]
    assert_rows_equal(
        [
            {column: row[column] for column in row if column not in ("taken", "copies")}
            for row in result
        ],
        expected,
    )
    for source, source_rows in group_by(result, lambda row: row["source"]).items():
        assert all(
            row["taken"] == row["copies"] * row["size"] and 0 <= row["copies"] <= 2
            for row in source_rows
        )
        assert (
            max(row["copies"] for row in source_rows)
            - min(row["copies"] for row in source_rows)
            <= 1
        )
        target_error = abs(sum(row["taken"] for row in source_rows) - targets[source])
        assert target_error <= 0.5 + _min_subset_sum_gap(
            [row["size"] for row in source_rows],
            round(targets[source]) % max(source_sizes[source], 1),
        )


@settings(database=None, deadline=None)
@given(
    st.dictionaries(st.integers(0, 300), st.integers(1, 9), min_size=1, max_size=6),
    st.floats(0, 1),
)
def test_fit_budget_finds_closest_subset_sum(counts_by_size, budget_fraction):
    sizes, counts = np.array(sorted(counts_by_size.items())).T
    budget = int(budget_fraction * (sizes @ counts))
    quota = mixing.fit_budget(sizes, counts, budget)
    assert ((0 <= quota) & (quota <= counts)).all()
    assert abs(quota @ sizes - budget) == _min_subset_sum_gap(
        np.repeat(sizes, counts).tolist(), budget
    )


def test_large_budget_is_met_exactly_with_uniform_sampling_rate():
    sizes = np.arange(3, 20_000)
    counts = 10**10 // sizes
    budget = 70_000_000_000_001
    quota = mixing.fit_budget(sizes, counts, budget)
    assert quota @ sizes == budget
    assert quota / counts == pytest.approx(budget / (counts @ sizes), abs=1e-3)


def test_source_mix_meets_target_sizes(spark, corpus_dir):
    _assert_valid_mixture(
        collect_rows(mixing.source_mix(spark, corpus_dir)),
        run_sql(corpus_dir, "FROM documents"),
    )


def test_mix_is_order_independent_with_edge_cases_and_skewed_lengths(
    spark, as_if_large
):
    generator = TextGenerator(1)
    sources = [None, "", "z", "Z", "é", "\uffff", "😀", "src10", "src2"]
    docs = [
        {
            "doc_id": n,
            "text": generator.line(generator.randint(1, 60)),
            "source": generator.choice(sources),
        }
        for n in range(300)
    ]
    docs += [
        {"doc_id": n, "text": generator.line(25), "source": "hot"}
        for n in range(300, 900)
    ]
    docs += [
        {"doc_id": 900, "text": generator.line(9_000), "source": "one"},
        {"doc_id": 901, "text": "", "source": "void"},
    ]
    docs = with_edge_case_rows(docs)
    result = collect_rows(mixing.plan_mix(table(spark, docs)))
    _assert_valid_mixture(result, get_docs_with_ids(docs))
    assert_rows_equal(
        collect_rows(mixing.plan_mix(table(spark, docs[::-1]).repartition(5))), result
    )
    assert sorted(
        map(str, collect_rows(mixing.plan_mix(table(spark, docs), seed=1)))
    ) != sorted(map(str, result))


@pytest.mark.parametrize("texts", [[], [None, " "]], ids=["no rows", "no words"])
def test_empty_or_blank_input(spark, texts):
    result = collect_rows(mixing.plan_mix(table(spark, make_documents(texts))))
    assert [(row["target"], row["taken"]) for row in result] == [(0, 0)] * len(texts)
