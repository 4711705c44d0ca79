import numpy as np
import pytest

from pedalgrid.llm import corpus, quality
from pedalgrid.sources.folders import materialize
from tests.llm.prose import (
    TextGenerator,
    get_docs_with_ids,
    run_sql,
    make_documents,
    table,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal, collect_rows


def _make_labeled_docs(count: int = 400) -> list[dict]:
    """Build synthetic library prose and link-farm spam. Spam is uppercase in the first half, pipe-separated in the second."""
    generator, docs = TextGenerator(1), []
    for doc_id in range(count):
        words = generator.words(generator.randint(30, 60))
        is_spam = doc_id % 2
        spam_text = (
            "!! ".join(words).upper()
            if doc_id < count // 2
            else " | ".join(words).capitalize() + "."
        )
        text = spam_text if is_spam else " ".join(words).capitalize() + "."
        docs.append(
            {
                "doc_id": doc_id,
                "text": text,
                "source": "farm" if is_spam else "library",
                "good": 1 - is_spam,
            }
        )
    return docs


def _make_labels_df(spark, docs: list[dict]):
    return table(
        spark,
        [{"doc_id": row["doc_id"], "quality": row["good"], "toxic": 0} for row in docs],
        "labels",
    )


def test_held_out_accuracy_and_calibration(spark, corpus_dir):
    docs_df, labels_df = (
        corpus.read(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    scores = {
        row["doc_id"]: row
        for row in collect_rows(
            quality.score_quality(docs_df, labels_df.filter("doc_id % 4 > 0"))
        )
    }
    held_out = [
        row | scores[row["doc_id"]]
        for row in run_sql(corpus_dir, "FROM labels WHERE doc_id % 4 = 0")
    ]
    assert len(scores) == docs_df.count()
    assert (
        np.mean([(row["quality_score"] >= 0.5) == row["quality"] for row in held_out])
        > 0.95
    )
    assert (
        np.mean([(row["quality_score"] - row["quality"]) ** 2 for row in held_out])
        < 0.04
    )
    assert (
        np.mean(
            [row["keep"] for row in held_out if row["quality"] and not row["toxic"]]
        )
        > 0.98
    )
    assert (
        np.mean([row["keep"] for row in held_out if not row["quality"] or row["toxic"]])
        < 0.3
    )


def test_co_training_improves_content_view_on_unlabeled_spam_type(spark):
    docs = _make_labeled_docs()
    features_df = materialize(quality.extract_features(table(spark, docs)))
    unlabeled_spam = features_df.filter("doc_id >= 200 AND doc_id % 2 = 1").toArrow()[
        "content"
    ]
    baseline_model, co_trained_model = (
        quality.co_train(
            features_df, _make_labels_df(spark, docs[:150]), ["quality"], rounds
        )["quality"]
        for rounds in (0, 2)
    )
    assert all(co_trained_model.taught.values())
    baseline_logits, co_trained_logits = (
        model.views["content"].logits(unlabeled_spam)
        for model in (baseline_model, co_trained_model)
    )
    assert co_trained_logits.max() < min(0, baseline_logits.min())


def test_scores_are_order_independent_with_edge_case_rows_and_labels(spark):
    labeled_docs = _make_labeled_docs(120)
    text_with_spam_suffix = TextGenerator(2).text(20) + labeled_docs[1]["text"] * 2_000
    docs = with_edge_case_rows(
        [
            *labeled_docs,
            {"doc_id": 500, "text": text_with_spam_suffix, "source": "farm"},
        ]
    )
    edge_case_labels = [{"doc_id": None, "quality": 1}, {"doc_id": 70}]
    edge_case_labels += [{"doc_id": 71, "toxic": 0}, {"doc_id": 999, "quality": 0}]
    labels_df = _make_labels_df(spark, labeled_docs[:60] * 2).unionByName(
        table(spark, edge_case_labels, "labels")
    )
    result, reversed_result = (
        collect_rows(quality.score_quality(table(spark, rows), labels_df))
        for rows in (docs, docs[::-1])
    )
    assert_rows_equal(reversed_result, result)
    assert sorted(row["doc_id"] for row in result) == sorted(
        row["doc_id"] for row in get_docs_with_ids(docs)
    )
    assert all(
        0 <= row[column] <= 1
        for row in result
        for column in row
        if column.endswith("_score")
    )
    retained_ids = {row["doc_id"] for row in result if row["keep"]}
    assert retained_ids & {*range(120), 500} == set(range(0, 120, 2))


@pytest.mark.parametrize(
    ("texts", "labels"),
    [
        ([], []),
        (["some words", None], []),
        ([None, ""], [{"doc_id": 0, "quality": 1, "toxic": 0}]),
    ],
    ids=["no rows", "no labels", "one class and no words"],
)
def test_keeps_all_documents_when_training_data_is_insufficient(spark, texts, labels):
    result = quality.score_quality(
        table(spark, make_documents(texts)), table(spark, labels, "labels")
    )
    assert [row["keep"] for row in collect_rows(result)] == [True] * len(texts)
