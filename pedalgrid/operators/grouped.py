"""Apply a NumPy function to each group of a DataFrame, for groups of bounded size."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pedalgrid.operators.skew import repartition_by_keys, co_partition

Arrays = dict[str, np.ndarray]


def take(arrays: Arrays, index: np.ndarray | slice) -> Arrays:
    """Select the rows at ``index`` from every column."""
    return {name: values[index] for name, values in arrays.items()}


def _to_numpy_columns(table: pa.Table, exclude: Sequence[str] = ()) -> Arrays:
    return {
        name: table[name].to_numpy()
        for name in table.column_names
        if name not in exclude
    }


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[[Arrays], Arrays],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each group's columns, which must not contain nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    groups = repartition_by_keys(df, *keys).groupBy(*keys)
    return groups.applyInArrow(
        lambda table: pa.table(function(_to_numpy_columns(table)), schema=arrow_schema),
        schema,
    )


def per_group_pair(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    function: Callable[[Arrays, Arrays], Arrays],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames and apply ``function`` to each pair of groups, excluding the key columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(left_table, right_table):
        return pa.table(
            function(
                _to_numpy_columns(left_table, keys),
                _to_numpy_columns(right_table, keys),
            ),
            schema=arrow_schema,
        )

    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    left, right = co_partition(
        left.toDF(*left.columns), right.toDF(*right.columns), keys
    )
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(apply, schema)
