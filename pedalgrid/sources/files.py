"""Readers and writers for two JSON file formats: feed files, which list records to publish, and saved inventories.

Each file is represented as a row of ``file_id``, ``ts`` and ``body``, read from a table or a folder.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from pedalgrid.functions import clock, geo, wire
from pedalgrid.functions import strict_json as js
from pedalgrid.operators.skew import (
    last_per_key,
    repartition_by_keys,
    repartition_if_small,
)
from pedalgrid.sources.folders import FileSystem

RECORD_TYPE_BY_FEED = {"locations": wire.LOCATION, "requests": wire.REQUEST}
# Both feeds store their record array under this JSON key.
_WRAPPER_KEY = "bike-location"
_RECORD_INTERVAL = 5 * clock.SECOND
_SALTS_PER_BODY = 64


def read_folder(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Recursively read the files in a folder, using ``spark.read`` or ``spark.readStream``.

    ``file_id`` is parsed from paths like ``file_id=17/...`` or ``17.json``, falling back to a hash of the path.
    ``ts`` is the file's modification time.
    """
    options = {"wholetext": "true", "recursiveFileLookup": "true"}
    path = F.col("_metadata.file_path")
    id_from_path = F.regexp_extract(
        path, r"/(?:file_id=(?=[^/]+/)|(?=[^/]+$))(-?\d+)(?:/[^/]+|\.json)$", 1
    )
    return (
        reader.format("text")
        .schema("value string")
        .options(**options)
        .load(folder)
        .select(
            F.coalesce(id_from_path.try_cast("bigint"), F.xxhash64(path)).alias(
                "file_id"
            ),
            clock.from_micros(F.unix_micros("_metadata.file_modification_time")).alias(
                "ts"
            ),
            F.col("value").alias("body"),
        )
    )


def write_folder(files: DataFrame, folder: str) -> None:
    """Write each body as a separate file for :func:`read_folder`, skipping file ids already in the folder."""
    spark = files.sparkSession
    if FileSystem(spark, folder).exists(folder):
        files = files.join(read_folder(spark.read, folder), "file_id", "left_anti")
    repartition_by_keys(files.select("file_id", "body"), "file_id").write.mode(
        "append"
    ).partitionBy("file_id").text(folder)


def parse_feed_records(files: DataFrame) -> DataFrame:
    """Explode and decode the records in feed files. The input must also have a ``feed`` column.

    Each array element produces a row with its ``record_no``, its JSON text as ``payload``, and its send time as
    ``ts``, with each file replayed at one record every five seconds. A file without a record array produces one row
    with the reason ``unusable_file`` and its entire body.
    """
    exploded = (
        js.with_json_fields(
            repartition_if_small(
                files.filter(F.col("feed").isin(*RECORD_TYPE_BY_FEED)), "file_id"
            ),
            "body",
            [_WRAPPER_KEY],
        )
        .withColumn("records", js.elements(js.field(_WRAPPER_KEY)))
        .withColumns(
            {
                "unusable": F.col("records").isNull(),
                "body": F.expr("if(records IS NULL, body, NULL)"),
            }
        )
        .selectExpr(
            "file_id",
            "ts",
            "feed",
            "unusable",
            "body",
            "posexplode_outer(records) AS (record_no, element)",
        )
        .filter("unusable OR record_no IS NOT NULL")
    )
    delay = clock.micros_to_interval(
        F.coalesce("record_no", F.lit(0)).cast("bigint") * _RECORD_INTERVAL
    )
    records = exploded.select(
        "file_id",
        "record_no",
        "feed",
        F.col("ts").alias("file_ts"),
        (F.col("ts") + delay).alias("ts"),
        F.when(F.col("unusable"), F.col("body"))
        .otherwise(js.to_json_text(F.col("element")))
        .alias("payload"),
    )
    decoded = wire.decode(records, wire.translate("feed", RECORD_TYPE_BY_FEED))
    return decoded.withColumn(
        "reason", F.expr("if(record_no IS NULL, 'unusable_file', reason)")
    )


def get_feed_rejects(records: DataFrame) -> DataFrame:
    """Return the malformed files and invalid records from the output of :func:`parse_feed_records`."""
    return wire.invalid(records).select(
        "feed", "file_id", "record_no", "reason", "payload"
    )


def parse_inventory_entries(files: DataFrame) -> DataFrame:
    """Parse inventory files into one row per entry, setting ``reason`` and ``payload`` for invalid entries or files."""
    entries = (
        js.with_json_entries(files, "body")
        .withColumns(
            {
                "unusable": F.col("document").isNull(),
                "body": F.expr("if(document IS NULL, body, NULL)"),
            }
        )
        .selectExpr(
            "file_id",
            "ts",
            "unusable",
            "body",
            "posexplode_outer(document) AS (entry_no, name, value)",
        )
        .filter("unusable OR entry_no IS NOT NULL")
    )
    with_coordinates = js.with_expensive_columns(
        entries, pair=js.elements(F.col("value"))
    )
    coordinate_cols = {
        axis: js.number(F.get("pair", index))
        for index, axis in enumerate(("lat", "lon"))
    }
    entries = js.with_expensive_columns(
        with_coordinates, bike_id=wire.bike_id(F.col("name")), **coordinate_cols
    )
    reason = (
        F.when(F.col("unusable"), "unusable_file")
        .when(F.col("bike_id").isNull(), "bad_id")
        .when(F.col("lat").isNull() | F.col("lon").isNull(), "bad_position")
        .when(~geo.is_valid_coordinate(), "out_of_range")
    )
    entry_json = F.concat(
        js.to_json_text(F.col("name")), F.lit(":"), js.to_json_text(F.col("value"))
    )
    payload = F.when(F.col("unusable"), F.col("body")).when(
        F.col("reason").isNotNull(), entry_json
    )
    return entries.withColumn("reason", reason).select(
        "file_id",
        "ts",
        "entry_no",
        "bike_id",
        "lat",
        "lon",
        "reason",
        payload.alias("payload"),
    )


def get_inventory_rejects(entries: DataFrame) -> DataFrame:
    """Return the malformed files and invalid entries from the output of :func:`parse_inventory_entries`."""
    return wire.invalid(entries).select("file_id", "entry_no", "reason", "payload")


def get_latest_inventory(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each bike, excluding bikes whose latest entry is invalid."""
    keyed_entries = entries.filter("bike_id IS NOT NULL").drop("payload")
    latest = last_per_key(keyed_entries, ["bike_id"], ["ts", "file_id", "entry_no"])
    return wire.filter_valid_records(latest).select(
        "bike_id", "lat", "lon", "file_id", F.col("ts").alias("saved_ts")
    )


def read_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest inventory from a folder of saved inventory files."""
    return get_latest_inventory(
        parse_inventory_entries(read_folder(spark.read, folder))
    )


def render_inventory_bodies(bikes: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Serialize one inventory JSON ``body`` per ``file_keys`` group, with its bike count and id range.

    Uses a salted two-stage aggregation, so the final task for a large body only concatenates serialized fragments.
    """
    entry_json = F.format_string('"%d":%s', "bike_id", F.to_json(F.array("lat", "lon")))
    fragments = bikes.groupBy(
        *file_keys, F.pmod(F.hash("bike_id"), F.lit(_SALTS_PER_BODY))
    ).agg(
        F.count("*").alias("bikes"),
        F.min("bike_id").alias("min_bike_id"),
        F.max("bike_id").alias("max_bike_id"),
        F.array_join(F.sort_array(F.collect_list(entry_json)), ",").alias("piece"),
    )
    return fragments.groupBy(*file_keys).agg(
        F.sum("bikes").alias("bikes"),
        F.min("min_bike_id").alias("min_bike_id"),
        F.max("max_bike_id").alias("max_bike_id"),
        F.concat(
            F.lit("{"),
            F.array_join(F.sort_array(F.collect_list("piece")), ","),
            F.lit("}"),
        ).alias("body"),
    )
