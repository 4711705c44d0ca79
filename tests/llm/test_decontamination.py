import re
from itertools import combinations

import pytest

from pedalgrid.llm import decontamination
from tests.llm.prose import (
    TextGenerator,
    get_docs_with_ids,
    run_sql,
    make_documents,
    table,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal, collect_rows


def _split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def _find_overlaps(docs: list[dict], items: list[dict]) -> list[dict]:
    """Find overlaps by brute force, comparing every document window with every benchmark item window."""
    overlaps = {}
    for doc in get_docs_with_ids(docs):
        doc_words = _split_words(doc["text"])
        for item in items:
            item_words = _split_words(item["text"])
            window_size, max_mismatches = (
                (13, 2) if len(item_words) >= 13 else (max(len(item_words), 8), 0)
            )
            for start in range(len(doc_words) - window_size + 1):
                if len(set(doc_words[start : start + 3]) & set(item_words)) == 0:
                    continue
                for offset in range(len(item_words) - window_size + 1):
                    matches = {
                        start + n
                        for n in range(window_size)
                        if doc_words[start + n] == item_words[offset + n]
                    }
                    if len(matches) >= window_size - max_mismatches:
                        overlaps.setdefault(
                            (doc["doc_id"], item["item_id"]), set()
                        ).update(matches)
    return [
        {
            "doc_id": doc_id,
            "item_id": item_id,
            "matched_words": len(positions),
            "first_word": min(positions),
            "last_word": max(positions),
        }
        for (doc_id, item_id), positions in overlaps.items()
    ]


def test_overlaps_match_brute_force_on_edge_cases(spark):
    generator = TextGenerator(1)
    long, exact, short, tiny = (
        generator.line(num_words, "de") for num_words in (40, 13, 9, 7)
    )
    items = [
        {"item_id": n, "text": text}
        for n, text in enumerate([long, exact, short, tiny, None, "", "same " * 20])
    ]
    items += [items[0], {"item_id": None, "text": long}]
    texts = [
        long.upper().replace(" ", ",\n— "),
        long[60:200],
        short,
        f"{tiny} more",
        generator.edited(short, 1),
    ]
    texts += [
        f"{generator.line(9)} {generator.edited(long, num_edits)} {generator.line(9)}"
        for num_edits in range(14)
    ]
    for replaced_indices in [*combinations(range(13), 2), (0, 6, 12), (3, 4, 5)]:
        texts.append(
            " ".join(
                "other" if n in replaced_indices else word
                for n, word in enumerate(exact.split())
            )
        )
    docs = with_edge_case_rows(
        make_documents(
            [
                *texts,
                f"{generator.text(5_000)} {short}",
                *(generator.text() for _ in range(20)),
            ]
        )
    )
    result = collect_rows(
        decontamination.find_overlaps(
            table(spark, docs), table(spark, items, "benchmark")
        )
    )
    assert_rows_equal(result, _find_overlaps(docs, items))
    assert sum(row["item_id"] == 1 for row in result) == 78


def test_flags_only_documents_quoting_benchmark_items(spark, corpus_dir):
    docs, items = (
        run_sql(corpus_dir, f"FROM {name}") for name in ("documents", "benchmark")
    )

    def get_ngrams(text: str, n: int) -> set[tuple]:
        return set(zip(*(_split_words(text)[start:] for start in range(n))))

    def get_overlapping_ids(n: int) -> set[int]:
        benchmark_ngrams = set().union(*(get_ngrams(item["text"], n) for item in items))
        return {
            row["doc_id"]
            for row in docs
            if get_ngrams(row["text"], n) & benchmark_ngrams
        }

    result = collect_rows(decontamination.benchmark_contamination(spark, corpus_dir))
    assert len(result) == len(docs)
    assert (
        set()
        < get_overlapping_ids(13)
        <= {row["doc_id"] for row in result if row["contaminated"]}
        <= get_overlapping_ids(6)
    )


@pytest.mark.parametrize("empty", ["documents", "benchmark"])
def test_empty_input(spark, empty):
    row = {"doc_id": 1, "item_id": 1, "text": TextGenerator(1).line(20)}
    input_dfs = (
        table(spark, [row] * (name != empty), name)
        for name in ("documents", "benchmark")
    )
    assert collect_rows(decontamination.find_overlaps(*input_dfs)) == []


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask"):
        decontamination.SeedConfig(masks=("111111",))
