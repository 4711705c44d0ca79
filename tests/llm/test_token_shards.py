import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pedalgrid.llm import binary_files, token_shards, tokenizing
from pedalgrid.llm.perfect_hash import PerfectTable, build_table
from pedalgrid.session import setting
from tests.llm.prose import (
    TextGenerator,
    get_docs_with_ids,
    run_sql,
    make_documents,
    table,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal, collect_rows

TEXT_FRAGMENTS = [
    *"aJÉÿßµΣİ×7 \n\t\x1c\u00a0\u0301\u030c.,!'<|>\"😀漢",
    "'s",
    "'LL",
    "the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def _get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_docs(
    docs: list[dict], tokenizer_name: str = "word_bpe_49k.json"
) -> list[dict]:
    tokenizer = Tokenizer.from_file(_get_tokenizer_path(tokenizer_name))
    rows = []
    offset = 0
    for row in sorted(get_docs_with_ids(docs), key=lambda row: row["doc_id"]):
        token_ids = [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 1]
        copy_index = (
            rows[-1]["copy"] + 1 if rows and rows[-1]["doc_id"] == row["doc_id"] else 0
        )
        checksum = zlib.crc32(np.array(token_ids, "<u4").tobytes())
        rows.append(
            row
            | {
                "ids": token_ids,
                "start": offset,
                "n_tokens": len(token_ids),
                "ids_crc32": checksum,
                "copy": copy_index,
            }
        )
        offset += len(token_ids)
    return rows


@pytest.fixture(scope="module")
def both_encoders():
    tokenizer_json = Path(_get_tokenizer_path()).read_text()
    assert tokenizing.is_word_wise(tokenizer_json)
    return tokenizing.build_encoder(tokenizer_json, True), Tokenizer.from_str(
        tokenizer_json
    )


@settings(database=None, deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(both_encoders, texts):
    encode_by_word, tokenizer = both_encoders
    token_ids, offsets = encode_by_word(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
    ] == expected


def test_corpus_round_trip(spark, corpus_dir):
    result = collect_rows(token_shards.document_token_ids(spark, corpus_dir))
    assert_rows_equal(result, encode_docs(run_sql(corpus_dir, "FROM documents")))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_across_multiple_shards(spark, tmp_path, name):
    generator = TextGenerator(1)
    docs = with_edge_case_rows(
        make_documents([*(generator.text() for _ in range(40)), generator.text(2_000)])
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        result = collect_rows(
            token_shards.encode_and_read_back(
                table(spark, docs), str(tmp_path), _get_tokenizer_path(name)
            )
        )
    expected = encode_docs(docs, name)
    shard_paths = sorted(tmp_path.glob("*.bin"))
    assert_rows_equal(result, expected)
    assert len(shard_paths) > 1
    stored_token_ids = np.concatenate(
        [np.fromfile(path, "<u2") for path in shard_paths]
    )
    assert stored_token_ids.tolist() == [id_ for row in expected for id_ in row["ids"]]

    shards = token_shards.TokenShards.open(str(tmp_path))
    assert all(
        shards.get(row["doc_id"], row["copy"]).tolist() == row["ids"]
        for row in expected
    )
    for missing_key in [(777, 0), (0, 1), (1, 2)]:
        with pytest.raises(KeyError):
            shards.get(*missing_key)
    with pytest.raises(FileExistsError):
        token_shards.write_token_shards(
            table(spark, docs), str(tmp_path), _get_tokenizer_path(name)
        )


def test_empty_input(spark, tmp_path):
    assert (
        collect_rows(token_shards.encode_and_read_back(table(spark, []), str(tmp_path)))
        == []
    )
    with pytest.raises(KeyError):
        token_shards.TokenShards.open(str(tmp_path)).get(0)


def test_file_writes_are_atomic_and_idempotent(tmp_path):
    path = f"file://{tmp_path}/shard.bin"
    with pytest.raises(InterruptedError), binary_files.create(path) as stream:
        stream.write(b"half")
        raise InterruptedError
    assert not (tmp_path / "shard.bin").exists()
    for _ in range(2):
        binary_files.write_bytes(path, b"whole")
    assert binary_files.read_bytes(path) == b"whole"


def test_perfect_hash_is_minimal_and_rejects_unknown_keys(spark, tmp_path):
    keys_df = spark.range(40_000).selectExpr(
        "id", "xxhash64(id) AS hash", "xxhash64(1, id) AS check", "3 * id AS value"
    )
    build_table(keys_df.filter("id % 2 = 0"), str(tmp_path), value="<u4")
    result = collect_rows(
        PerfectTable.open(str(tmp_path)).look_up(keys_df.drop("value"))
    )
    assert_rows_equal(result, [{"id": n, "value": 3 * n} for n in range(0, 40_000, 2)])
    bits_per_key = (
        8 * sum(path.stat().st_size for path in tmp_path.glob("*.mph")) / 20_000
    )
    assert 64 < bits_per_key < 64 + 4
