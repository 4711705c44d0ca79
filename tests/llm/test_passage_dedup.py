import pytest

from pedalgrid.llm import passage_dedup
from pedalgrid.llm.passage_dedup import MatchConfig
from tests.llm import prose
from tests.llm.prose import (
    TextGenerator,
    get_docs_with_ids,
    make_documents,
    table,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_rows_equal, collect_rows


def _find_duplicate_word_positions(
    docs: list[dict], ngram_size: int
) -> dict[int, set[int]]:
    """Return each document's word positions covered by an n-gram that also occurs in a document with a lower ID."""
    first_doc_ids, duplicate_positions = {}, {}
    for row in sorted(get_docs_with_ids(docs), key=lambda row: row["doc_id"]):
        words, duplicate_positions[row["doc_id"]] = split_words(row["text"]), set()
        for start in range(len(words) - ngram_size + 1):
            if (
                first_doc_ids.setdefault(
                    hash(tuple(words[start : start + ngram_size])), row["doc_id"]
                )
                < row["doc_id"]
            ):
                duplicate_positions[row["doc_id"]].update(
                    range(start, start + ngram_size)
                )
    return duplicate_positions


def test_lsh_banding_meets_target_recall():
    bands, rows = MatchConfig().banding()
    assert (
        bands * rows <= 64
        and 1 - (1 - 0.8**rows) ** bands >= 0.999
        and 1 - (1 - 0.2**rows) ** bands < 0.03
    )
    with pytest.raises(ValueError, match="cannot reach"):
        MatchConfig(hashes=3)


def test_paragraph_clusters_match_brute_force(spark):
    generator = TextGenerator(1)
    base_paragraphs = [generator.line(generator.randint(38, 150)) for _ in range(12)]
    chain_words = generator.words(300)
    lines = [
        generator.edited(generator.choice(base_paragraphs), generator.randint(0, 3))
        for _ in range(170)
    ]
    lines += [
        " ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)
    ] + [generator.line(50) for _ in range(45)]
    generator.shuffle(lines)
    docs = with_edge_case_rows(
        make_documents(
            "\n".join(lines[start : start + 3]) for start in range(0, len(lines), 3)
        )
    )
    shingle_sets = {}
    for row in get_docs_with_ids(docs):
        first_word = 0
        for line in row["text"].split("\n"):
            if (word_count := len(split_words(line))) >= 40:
                shingle_sets[row["doc_id"], first_word, word_count] = prose.shingles_of(
                    line
                )
            first_word += word_count
    expected = [
        dict(
            zip(
                ["doc_id", "first_word", "n_words", "kept_in"],
                [*span, canonical_span[0]],
            )
        )
        for span, canonical_span in prose.find_connected_components(
            shingle_sets
        ).items()
        if canonical_span[0] < span[0]
    ]
    paragraph_only_config = MatchConfig(passage_words=1_000)
    assert_rows_equal(
        collect_rows(
            passage_dedup.repeated_spans(
                table(spark, docs), paragraph_only_config
            ).distinct()
        ),
        expected,
    )


def test_removes_duplicate_passages_and_preserves_surrounding_text(spark):
    generator, texts = TextGenerator(2), []
    for length in [*range(50, 70), 300, 39, 20]:
        passage = generator.words(length, "fr")
        for separator in (" ", "\n", "  "):
            texts.append(
                f"{generator.line(generator.randint(40, 90))} {separator.join(passage)} {generator.line(45)}"
            )
    docs = with_edge_case_rows(
        make_documents(
            [*texts, f"{generator.text(3_000)} {generator.line(100)} {texts[0]}"]
        )
    )
    result = collect_rows(passage_dedup.remove_repeated_passages(table(spark, docs)))
    original_texts = {row["doc_id"]: row["text"] for row in get_docs_with_ids(docs)}
    duplicates_by_doc = _find_duplicate_word_positions(docs, 50)
    assert len(result) == len(get_docs_with_ids(docs))
    for row in result:
        words, remaining_words, duplicate_positions = (
            split_words(original_texts[row["doc_id"]]),
            split_words(row["text"]),
            duplicates_by_doc[row["doc_id"]],
        )
        assert (row["n_words"], row["removed_words"]) == (
            len(words),
            len(words) - len(remaining_words),
        )
        if duplicate_positions:
            assert row["removed_passages"] == 1 and row["kept_in"] < row["doc_id"]
            assert (
                max(40, len(duplicate_positions) - 20)
                <= row["removed_words"]
                <= len(duplicate_positions)
            )
            assert any(
                remaining_words == words[:start] + words[start + row["removed_words"] :]
                for start in sorted(duplicate_positions)[:11]
            )
        else:
            assert (row["text"], row["removed_passages"], row["kept_in"]) == (
                original_texts[row["doc_id"]],
                0,
                None,
            )


def test_removes_long_duplicates_and_preserves_unique_documents(spark, corpus_dir):
    docs = prose.run_sql(corpus_dir, "FROM documents")
    required_ids, allowed_ids = (
        {
            id_
            for id_, positions in _find_duplicate_word_positions(
                docs, ngram_size
            ).items()
            if positions
        }
        for ngram_size in (50, 20)
    )
    result = collect_rows(passage_dedup.deduplicated_passages(spark, corpus_dir))
    assert len(result) == len(docs)
    assert (
        set()
        < required_ids
        <= {row["doc_id"] for row in result if row["removed_words"]}
        <= allowed_ids
    )


def test_empty_input(spark):
    assert collect_rows(passage_dedup.remove_repeated_passages(table(spark, []))) == []
