"""Corpus table helpers and the execution context for multi-step operators."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.session import setting
from pedalgrid.sources.folders import materialize, scratch_scope, new_temp_table_path

_STEP_SPARK_CONF = {
    # Arrow batches are sized by row count by default, and 10,000 texts can be arbitrarily large.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20),
    # Every step materializes its result, so its shuffle files can be cleaned up.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id and replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).filter("doc_id IS NOT NULL")


def filter_by_doc_ids(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` appears in ``doc_ids``, preserving the schema."""
    return docs.join(doc_ids, docs["doc_id"] == doc_ids["doc_id"], "left_semi")


@contextmanager
def steps(spark: SparkSession) -> Iterator[None]:
    """Run a block with small Arrow batches and skew join optimization, then delete its intermediate tables."""
    with ExitStack() as stack:
        for key, value in _STEP_SPARK_CONF.items():
            stack.enter_context(setting(spark, key, value))
        stack.enter_context(scratch_scope(spark))
        yield


def stored(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame operator to run eagerly in :func:`steps`, keeping only its result in the shared folder."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        path = new_temp_table_path(df.sparkSession)
        with steps(df.sparkSession):
            return materialize(operator(df, *args, **kwargs), path)

    return wrapper
