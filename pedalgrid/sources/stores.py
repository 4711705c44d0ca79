"""Parquet result stores with atomically committed, immutable versions.

Each version is written to a hidden staging path and renamed into place, so readers never see a partial write.
Committing an existing version is a no-op, which makes writes idempotent and safe to retry after a crash. Data from
earlier runs is never overwritten or deleted: it is superseded by a newer version or archived in a history folder.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pedalgrid.sources.folders import (
    FileSystem,
    run_concurrently,
    new_temp_folder,
    materialize,
)


def empty(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(_to_struct_type(schema)).alias("row"))
        .select("row.*")
        .limit(0)
    )


def _to_struct_type(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _parse_version(path: str) -> int:
    return int(path.rsplit("=", 1)[1])


class BatchOutput:
    """The output folder for the tables written by one run of a batch job."""

    def __init__(self, spark: SparkSession, folder: str | None):
        self.spark = spark
        self.folder = folder or new_temp_folder(spark, "output")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a new table and read it back."""
        output_df = df.hint("rebalance", *partition_by) if partition_by else df
        output_df.write.partitionBy(*partition_by).parquet(self.path(name))
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*df.columns)
        )

    def tables(self, **named_dfs: DataFrame) -> dict[str, DataFrame]:
        """Write several new tables concurrently."""
        return dict(
            zip(
                named_dfs,
                run_concurrently(
                    *(partial(self.table, name, df) for name, df in named_dfs.items())
                ),
            )
        )


def promote_staged(
    fs: FileSystem, staging_path: str, current_path: str, history_path: str
) -> None:
    """Archive the current folder as a new version in ``history_path``, then promote the staged folder if it exists."""
    if fs.exists(current_path):
        version = (
            max(map(_parse_version, fs.glob(f"{history_path}/version=*")), default=-1)
            + 1
        )
        fs.move(current_path, f"{history_path}/version={version}")
    if fs.exists(staging_path):
        fs.move(staging_path, current_path)


class VersionedLog:
    """An append-only log stored in ``version=N`` folders. Empty versions are not stored."""

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self.spark = spark
        self.path = path
        self.schema = _to_struct_type(schema)
        self._files = FileSystem(spark, path)

    def folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def has(self, version: int) -> bool:
        return self._files.exists(self.folder(version))

    def numbers(self, before: int | None = None) -> list[int]:
        versions = sorted(
            map(_parse_version, self._files.glob(f"{self.path}/version=*"))
        )
        return [version for version in versions if before is None or version < before]

    def commit(self, df: DataFrame, version: int | None = None) -> None:
        """Commit the schema's columns from ``df`` as the given version, defaulting to the next one."""
        if version is None:
            version = max(self.numbers(), default=-1) + 1
        if not self.has(version):
            staging_path = self._files.claim(self.path, "_staging")
            if materialize(df.select(*self.schema.names), staging_path).isEmpty():
                self._files.discard(staging_path)
            else:
                self._files.move(staging_path, self.folder(version))

    def read(self, versions: Iterable[int] | None = None) -> DataFrame:
        """Read the given versions, or all versions by default."""
        folders = list(
            map(
                self.folder,
                self.numbers() if versions is None else filter(self.has, versions),
            )
        )
        return (
            self.spark.read.schema(self.schema).parquet(*folders)
            if folders
            else empty(self.spark, self.schema)
        )

    def expire(self, before: int) -> None:
        """Delete versions older than ``before``, but only those written by this instance."""
        for version in self.numbers(before):
            self._files.discard(self.folder(version))


class MergedTable:
    """A keyed merge-on-read table whose upsert cost scales with the size of the change rather than of the table.

    ``merge`` reduces rows to one per key and must be associative and commutative. Each upsert is
    stored as a delta; readers merge the latest snapshot with subsequent deltas, and every ``compact_every``
    deltas are compacted into a new snapshot. Deletes are rows that ``merge`` retains as tombstones.

    A growing table can add intermediate ``tiers``, each compacting ``compact_every`` versions of the level below, to
    limit read and write amplification as the table ages. Compacted data is sorted by ``layout``, which enables
    data skipping for filters on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        merge: Callable[[DataFrame], DataFrame],
        compact_every: int = 16,
        tiers: int = 0,
        layout: Sequence[str] = (),
    ):
        level_names = [
            "deltas",
            *(f"tier-{tier + 1}" for tier in range(tiers)),
            "snapshots",
        ]
        self._levels = [
            VersionedLog(spark, f"{path}/{name}", schema) for name in level_names
        ]
        self._merge = merge
        self._compact_every = compact_every
        self._layout = layout

    def _parts(self, before: int | None = None) -> list[list[int]]:
        """Return each level's versions that have not been compacted into a higher level."""
        versions_by_level = [self._levels[-1].numbers(before)[-1:]]
        for level in reversed(self._levels[:-1]):
            last_compacted = max(chain(*versions_by_level), default=-1)
            versions_by_level.insert(
                0,
                [
                    version
                    for version in level.numbers(before)
                    if version > last_compacted
                ],
            )
        return versions_by_level

    def newest(self) -> int:
        """Return the latest non-empty version, or -1 if there is none."""
        return max(chain(*self._parts()), default=-1)

    def open_with(self, df: DataFrame, version: int) -> None:
        """Write the initial snapshot, unless the table already has data."""
        if self.newest() < 0:
            self._levels[-1].commit(self._folded(df), version)

    def upsert(self, changes: DataFrame, version: int | None = None) -> None:
        """Upsert changes as the given version, defaulting to the next one. Reapplying a version is a no-op."""
        latest_version = self.newest()
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return
        self._levels[0].commit(self._merge(changes), version)
        for index, (level, next_level) in enumerate(pairwise(self._levels)):
            versions, *_, snapshot_versions = self._parts()[index:]
            if len(versions) < self._compact_every:
                break
            # Retain the input versions until the next compaction, for active readers and batch retries.
            df = level.read(versions)
            if next_level is self._levels[-1]:
                df = df.union(next_level.read(snapshot_versions))
                next_level.expire(before=max(snapshot_versions, default=0))
            next_level.commit(self._folded(df), versions[-1])
            level.expire(before=versions[0])

    def _folded(self, df: DataFrame) -> DataFrame:
        return (
            self._merge(df).orderBy(*map(F.expr, self._layout))
            if self._layout
            else self._merge(df)
        )

    def unmerged(
        self, before: int | None = None, of_snapshot: Column | None = None
    ) -> DataFrame:
        """Read the stored rows unmerged, including superseded ones, so they can be filtered without a shuffle.

        ``of_snapshot`` is an optional predicate applied only to the snapshot rows.
        """
        *deltas, snapshot = (
            level.read(versions)
            for level, versions in zip(self._levels, self._parts(before))
        )
        return reduce(
            DataFrame.union,
            deltas,
            snapshot if of_snapshot is None else snapshot.filter(of_snapshot),
        )

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table or its state before a given version, optionally restricted to ``keys``."""
        df = self.unmerged(before)
        return self._merge(
            df if keys is None else df.join(keys.distinct(), keys.columns, "left_semi")
        )


class PartitionedVersionedLog:
    """An append-only log stored in ``<partition columns>/version=N`` folders."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_by: Sequence[str]
    ):
        self.spark, self.path = spark, path
        self.schema = _to_struct_type(schema)
        self.partition_by = list(partition_by)
        self._files = FileSystem(spark, path)
        self._partitions = "/".join(f"{column}=*" for column in partition_by)

    def commit(self, df: DataFrame, version: int) -> None:
        """Commit a version to each partition present in ``df``."""
        staging_path = self._files.claim(self.path, "_staging")
        output_df = df.select(*self.schema.names).hint("rebalance", *self.partition_by)
        output_df.write.partitionBy(*self.partition_by).parquet(staging_path)
        for source in self._files.glob(f"{staging_path}/{self._partitions}"):
            partition = "/".join(source.split("/")[-len(self.partition_by) :])
            target = f"{self.path}/{partition}/version={version}"
            if not self._files.exists(target):
                self._files.move(source, target)
        self._files.discard(staging_path)

    def read(self) -> DataFrame:
        folders = self._files.glob(f"{self.path}/{self._partitions}/version=*")
        if not folders:
            return empty(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        # Spark writes empty-string partition values to the default (null) partition, so restore them on read.
        return (
            reader.parquet(*folders)
            .select(*self.schema.names)
            .fillna("", self.partition_by)
        )
