"""Helpers for building test tables and comparing results."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pedalgrid.sources.tables import SCHEMAS

START_TIME = datetime(2025, 3, 27)
# Expected output schema of each job, which downstream consumers depend on.
RESULT_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)
# Jobs that return no rows when the input spans only a few days.
_JOBS_NEEDING_LONG_HISTORY = {"demand_forecast"}


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def make_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(
        rows, schema=to_arrow_schema(StructType.fromDDL(schema))
    )


def make_df(spark, rows: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


class Dataset:
    """A folder of Parquet input tables, readable from Spark jobs, DuckDB SQL and plain Python."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, str(folder)
        # Whether the tables cover enough cases that every job must return rows.
        self.rich = False
        self._database = duckdb.connect()
        for name in SCHEMAS:
            self._database.execute(
                f"CREATE VIEW {name} AS FROM '{self.folder}/{name}.parquet'"
            )

    @classmethod
    def build(cls, spark, folder, **rows: list[dict]) -> "Dataset":
        """Write the given rows to Parquet, creating empty tables for any not specified."""
        folder.mkdir(exist_ok=True)
        for name, schema in SCHEMAS.items():
            pq.write_table(
                make_arrow_table(rows.get(name, []), schema), f"{folder}/{name}.parquet"
            )
        return cls(spark, folder)

    def run(self, job, **options) -> list[dict]:
        result_df = job(self.spark, self.folder, **options)
        columns = ", ".join(map(" ".join, result_df.dtypes))
        rows = collect_rows(result_df)
        assert columns == RESULT_COLUMNS.get(job.__name__, columns)
        assert (
            rows or not self.rich or job.__name__ in _JOBS_NEEDING_LONG_HISTORY
        ), f"{job.__name__} returned nothing"
        return rows

    def table(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def sql(self, query: str) -> list[dict]:
        cursor = self._database.execute(query)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-11)
    return one == other


def assert_rows_equal(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match, ignoring row order and any extra columns in ``expected``."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    columns = list(actual[0]) if actual else []
    projected = (
        [tuple(row[name] for name in columns) for row in rows]
        for rows in (actual, expected)
    )
    sorted_rows = (sorted(rows, key=_sort_key) for rows in projected)
    for actual_row, expected_row in zip(*sorted_rows):
        assert all(
            map(_equal, actual_row, expected_row)
        ), f"{columns}: {actual_row} instead of {expected_row}"
