import zlib

import numpy as np
import pytest

from pedalgrid.llm import language
from tests.llm.prose import (
    SYLLABLES,
    TextGenerator,
    run_sql,
    make_documents,
    write_tables,
    table,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal, collect_rows


def _make_corpus(count: int = 120) -> list[dict]:
    generator = TextGenerator(1)
    langs = list(SYLLABLES) * (count // len(SYLLABLES))
    return [
        {"doc_id": n, "lang": lang, "text": generator.text(2, lang)}
        for n, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def automata(spark):
    invalid_docs = [
        {"doc_id": -1, "lang": "xx", "text": "123"},
        {"doc_id": -2, "lang": "yy"},
        {"text": "no label"},
    ]
    return language.train_language_models(table(spark, _make_corpus() + invalid_docs))


def test_count_phrases_uses_greedy_longest_match(spark):
    generator = TextGenerator(2)
    training_text = "".join(generator.choices("abc", k=200))
    texts = ["".join(generator.choices("abcd", k=n)) for n in (1, 99, 700)]
    automata = language.train_language_models(
        table(spark, [{"lang": "x", "text": training_text}])
    )

    def count_expected_phrases(text: str) -> int:
        match_length = (
            max(
                n
                for n in range(1, len(text) + 1)
                if n == 1 or text[:n] in training_text
            )
            if text
            else 0
        )
        return match_length and 1 + count_expected_phrases(text[match_length:])

    codes = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    expected = [
        [
            sum(
                count_expected_phrases(text[start : start + 256])
                for start in range(0, len(text), 256)
            )
        ]
        for text in texts
    ]
    assert language.count_phrases(codes, offsets, automata).tolist() == expected


def test_held_out_accuracy(spark, corpus_dir):
    true_langs = {
        row["doc_id"]: row["lang"] for row in run_sql(corpus_dir, "FROM documents")
    }
    result = collect_rows(language.document_languages(spark, corpus_dir))
    assert sorted(row["doc_id"] for row in result) == sorted(true_langs)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in result
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == true_langs[row["doc_id"]]
                for row in result
                if row["held_out"]
            ]
        )
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = _make_corpus()
    relabeled_docs = [
        (
            row | {"lang": "xx"}
            if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
            else row
        )
        for row in docs
    ]
    input_dirs = write_tables(tmp_path / "true", documents=docs), write_tables(
        tmp_path / "false", documents=relabeled_docs[::-1]
    )
    assert_rows_equal(
        *(
            collect_rows(language.document_languages(spark, input_dir))
            for input_dir in input_dirs
        )
    )


def test_long_text_is_not_truncated(spark, automata):
    generator = TextGenerator(3)
    docs = make_documents([generator.text(1_000, "de") + generator.text(4_000, "fr")])
    assert (
        collect_rows(language.identify_languages(table(spark, docs), automata))[0][
            "lang_pred"
        ]
        == "fr"
    )


def test_handles_edge_case_rows(spark, automata):
    docs = with_edge_case_rows(_make_corpus(8))
    result = collect_rows(language.identify_languages(table(spark, docs), automata))
    docs_by_id = {r["doc_id"]: r for r in docs}
    assert len(result) == len(docs)
    assert [automaton.lang for automaton in automata] == sorted(SYLLABLES)
    for row in result:
        if any(map(str.isalpha, docs_by_id[row["doc_id"]]["text"] or "")):
            assert (
                row["lang_pred"]
                == docs_by_id[row["doc_id"]].get("lang", row["lang_pred"])
                in SYLLABLES
            )
            assert 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)


def test_breaks_language_ties_alphabetically(spark):
    docs_df = table(
        spark, [{"doc_id": 1, "lang": lang, "text": "same words"} for lang in "ba"]
    )
    result = collect_rows(
        language.identify_languages(docs_df, language.train_language_models(docs_df))
    )
    assert [(row["lang_pred"], row["score"]) for row in result] == [("a", 0.5)] * 2


def test_empty_or_unlabeled_input(spark, tmp_path):
    assert (
        collect_rows(language.document_languages(spark, write_tables(tmp_path))) == []
    )
    result = collect_rows(
        language.document_languages(
            spark, write_tables(tmp_path / "some", documents=make_documents(["words"]))
        )
    )
    assert [row["lang_pred"] for row in result] == ["und"]
