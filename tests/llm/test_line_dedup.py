from collections import defaultdict

import pytest

from pedalgrid.llm import line_dedup
from tests.llm.prose import (
    TextGenerator,
    get_docs_with_ids,
    run_sql,
    make_documents,
    table,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal, collect_rows

DEDUP_STRATEGIES = pytest.mark.parametrize(
    "resident_bytes", [2**30, -1], ids=["in place", "routed"]
)


def _expected_deduplicated_docs(docs: list[dict], min_docs: int) -> list[dict]:
    def normalize_line(line: str) -> str:
        return line.strip(" \t\n\v\f\r").encode().lower().decode()

    doc_ids_by_key, rows = defaultdict(set), []
    for row in get_docs_with_ids(docs):
        for line in row["text"].split("\n"):
            doc_ids_by_key[normalize_line(line)].add(row["doc_id"])
    canonical_ids = {
        key: min(ids)
        for key, ids in doc_ids_by_key.items()
        if len(key) >= 10 and len(ids) >= min_docs
    }
    for row in get_docs_with_ids(docs):
        lines = row["text"].split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize_line(line), row["doc_id"]) == row["doc_id"]
        ]
        rows.append(
            row
            | {
                "text": "\n".join(retained_lines),
                "n_lines": len(lines),
                "n_dropped": len(lines) - len(retained_lines),
            }
        )
    return rows


def test_matches_reference_sql(spark, corpus_dir):
    result = collect_rows(line_dedup.deduplicated_lines(spark, corpus_dir))
    assert_rows_equal(result, run_sql(corpus_dir, line_dedup.DEDUPLICATED_LINES_SQL))
    assert any(row["n_dropped"] for row in result)


@DEDUP_STRATEGIES
@pytest.mark.parametrize("min_docs", [2, 3])
def test_matches_python_reference_on_edge_cases(spark, resident_bytes, min_docs):
    generator = TextGenerator(1)
    boilerplate = [
        "All rights reserved",
        " ALL RIGHTS RESERVED\r",
        "123456789",
        "1234567890",
    ]
    boilerplate += [
        "Éclair éclair",
        "éclair éclair",
        "",
        *(generator.line(5) for _ in range(90)),
    ]
    texts = [
        "\n".join(
            [*generator.choices(boilerplate, k=4), generator.line(6), boilerplate[0]]
        )
        for _ in range(60)
    ]
    docs = with_edge_case_rows(
        make_documents([*texts, generator.text(9_000) + "\n" + boilerplate[0]])
    )
    result = line_dedup.drop_shared_lines(
        table(spark, docs), min_docs=min_docs, resident_bytes=resident_bytes
    )
    assert_rows_equal(collect_rows(result), _expected_deduplicated_docs(docs, min_docs))


@DEDUP_STRATEGIES
@pytest.mark.parametrize(
    "docs", [[], make_documents(["short", "short"])], ids=["no rows", "no keys"]
)
def test_empty_index(spark, resident_bytes, docs):
    result = line_dedup.drop_shared_lines(
        table(spark, docs), resident_bytes=resident_bytes
    )
    assert_rows_equal(collect_rows(result), _expected_deduplicated_docs(docs, 2))
