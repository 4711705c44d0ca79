"""Test the deduplication keys that identify redelivered messages, using synthetic data."""

from pedalgrid.sources.topics import MESSAGE_SCHEMA, with_dedup_keys
from tests.support import at, make_df


def test_dedup_keys_use_origin_or_fall_back_to_partition_and_offset(spark):
    origins = [None, "press#7", "a#b#-3", "press#", "press#99999999999999999999"]
    rows = [
        {"topic": "t#1", "partition_no": 2, "offset_no": n, "origin": origin}
        for n, origin in enumerate(origins)
    ]
    keyed_df = with_dedup_keys(
        make_df(spark, rows, f"{MESSAGE_SCHEMA}, origin string")
    ).orderBy("offset_no")
    assert keyed_df.select("origin", "source", "number").collect() == [
        ("t#1/2#0", "t#1 t#1/2", 0),
        ("press#7", "t#1 press", 7),
        ("a#b#-3", "t#1 a#b", -3),
        ("t#1/2#3", "t#1 t#1/2", 3),
        ("t#1/2#4", "t#1 t#1/2", 4),
    ]


def test_offset_based_dedup_keys_avoid_string_parsing(spark, tmp_path):
    rows = [{"topic": "t", "partition_no": 2, "offset_no": 5, "ts": at(0)}]
    make_df(spark, rows, MESSAGE_SCHEMA).write.parquet(path := str(tmp_path / "log"))
    keyed_df = with_dedup_keys(spark.read.parquet(path)).select(
        "source", "number", "stamp"
    )
    assert keyed_df.collect() == [("t t/2", 5, at(0))]
    assert (
        "regexp_extract"
        not in keyed_df._jdf.queryExecution().optimizedPlan().toString()
    )
