"""Utilities for folders and intermediate tables on the cluster's shared file system."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)


class FileSystem:
    """A minimal wrapper around the Hadoop file system that holds ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        return sorted(
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(pattern)) or []
        )

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, path: str, text: str) -> None:
        """Atomically create a small text file."""
        staging_path = self.claim(path.rsplit("/", 1)[0], "_staging")
        with closing(self._fs.create(self._path(staging_path))) as stream:
            stream.write(text.encode())
        self.move(staging_path, path)

    def claim(self, parent: str, prefix: str) -> str:
        """Generate a unique path under ``parent`` and track it so that :meth:`discard` can delete it."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._made.add(path)
        return path

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. Raises ``OSError`` if the target exists or the rename fails."""
        self._fs.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot move {source} to {target}")
        if source in self._made:
            self._made.remove(source)
            self._made.add(target)

    def discard(self, path: str) -> None:
        """Delete a file or folder claimed by this instance; a no-op for any other path."""
        if path in self._made:
            self._made.remove(path)
            self._fs.delete(self._path(path), True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on one machine may do without that setting. It gets a folder that goes when the process ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="pedalgrid-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_temp_table_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate table, inside the active :func:`scratch_scope` if there is one."""
    scratch_dir = _scratch_dir.get()
    return (
        f"{scratch_dir}/{uuid.uuid4().hex}"
        if scratch_dir
        else new_temp_folder(spark, "step")
    )


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame as Parquet, to the shared folder by default, and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = path or new_temp_table_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_concurrently(*actions: Callable) -> list:
    """Run independent Spark actions concurrently and return their results. Waits for all of them before raising."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on several DataFrames concurrently."""
    return run_concurrently(*(partial(materialize, df) for df in dfs))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block on exit, so they don't accumulate in long-running jobs."""
    root = get_shared_folder(spark)
    fs = FileSystem(spark, root)
    scratch_dir = fs.claim(root, "scratch")
    token = _scratch_dir.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_dir.reset(token)
        fs.discard(scratch_dir)
