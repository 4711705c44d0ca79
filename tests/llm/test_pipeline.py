import zlib
from collections import Counter
from itertools import pairwise

import pytest

import corpus_pipeline
from pedalgrid.llm.token_shards import TokenShards
from pedalgrid.sources.folders import materialize
from tests.llm.prose import (
    TextGenerator,
    write_tables,
    table,
    with_edge_case_rows,
    split_words,
)
from tests.llm.test_token_shards import encode_docs
from tests.support import assert_rows_equal, collect_rows

CLEAN, JUNK, TOXIC, COPIES, LEAKS = (
    set(range(*bounds)) for bounds in pairwise([0, 200, 260, 320, 340, 346])
)


@pytest.fixture(scope="module")
def planted() -> dict[str, list[dict]]:
    """Build synthetic input tables with clean, low-quality, toxic, duplicate and benchmark-contaminated documents."""
    generator = TextGenerator(1)
    benchmark_items = [{"item_id": n, "text": generator.line(30)} for n in range(6)]
    texts = [generator.text(6) for _ in CLEAN]
    texts[-1] = generator.text(400)
    texts += ["$$$ ".join(generator.words(80)) for _ in JUNK]
    texts += [f"{generator.text(3)} nitwit {generator.text(3)}" for _ in TOXIC]
    texts += [generator.edited(texts[n % 7], n % 2) for n in COPIES]
    texts += [
        f"{generator.text(2)} {generator.edited(item['text'], 1)} {generator.text(2)}"
        for item in benchmark_items
    ]
    docs = [
        {"doc_id": n, "text": text, "source": [None, "a", "b", "c"][n % 4]}
        for n, text in enumerate(texts)
    ]
    labels = [
        {"doc_id": n, "quality": int(n not in JUNK), "toxic": int(n in TOXIC)}
        for n in range(320)
        if n % 3
    ]
    return {
        "documents": with_edge_case_rows(docs),
        "labels": labels,
        "benchmark": benchmark_items,
    }


def test_each_stage_produces_expected_rows_and_preserves_columns(
    spark, tmp_path, planted
):
    input_dir, docs_df, stage_outputs = (
        write_tables(tmp_path, **planted),
        table(spark, planted["documents"]),
        [],
    )
    input_by_id = {row["doc_id"]: row for row in collect_rows(docs_df)}
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, input_dir))
        stage_outputs.append(collect_rows(docs_df))
    *doc_outputs, token_rows = stage_outputs
    assert all(
        list(row.items()) == list(input_by_id[row["doc_id"]].items())
        for rows in doc_outputs
        for row in rows
    )

    filtered, deduplicated, decontaminated, mixed = (
        Counter(row["doc_id"] for row in rows) for rows in doc_outputs
    )
    assert (
        None not in filtered
        and filtered.keys() & set(range(346)) == CLEAN | COPIES | LEAKS
    )
    assert deduplicated.keys() & set(range(346)) == CLEAN | LEAKS and set(
        deduplicated.values()
    ) == {1}
    assert decontaminated.keys() == deduplicated.keys() - LEAKS
    assert mixed.keys() <= decontaminated.keys() and set(mixed.values()) == {1, 2}
    words_before_mix, words_after_mix = (
        sum(len(split_words(row["text"])) for row in rows) for rows in doc_outputs[2:]
    )
    assert words_after_mix == pytest.approx(1.5 * words_before_mix, abs=3)
    assert_rows_equal(token_rows, encode_docs(doc_outputs[-1]))


def test_interrupted_run_resumes_and_writes_token_shards(
    spark, tmp_path, monkeypatch, planted
):
    def raise_interrupted(*_):
        raise InterruptedError

    input_dir = write_tables(tmp_path / "tables", **planted)
    output_dir = f"{tmp_path}/out"
    stages = corpus_pipeline.STAGES
    failing_stages = [(name, raise_interrupted) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, input_dir, output_dir)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    result = collect_rows(corpus_pipeline.run(spark, input_dir, output_dir))

    assert_rows_equal(
        result,
        encode_docs(
            collect_rows(spark.read.parquet(f"{output_dir}/source_mixing/rows"))
        ),
    )
    assert set() < {row["doc_id"] for row in result} & set(range(346)) <= CLEAN
    shards = TokenShards.open(f"{output_dir}/token_id_output/shards")
    assert all(
        zlib.crc32(shards.get(row["doc_id"], row["copy"]).astype("<u4"))
        == row["ids_crc32"]
        for row in result
    )


def test_all_stages_handle_empty_input(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(tmp_path))
    assert (
        result.columns[:4] == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result.isEmpty()
    )
