"""Generic DataFrame helpers shared by the other operators."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames, adding a leading ``label_column`` with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order_by`` (nulls sort first), plus any ``aggregates``.

    This uses an aggregation rather than a window function, so each task shuffles only one row per
    key and skewed keys add no extra cost.
    """
    return _select_row_per_key(df, key, order_by, F.max_by, *aggregates)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``. See ``last_per_key``."""
    return _select_row_per_key(df, key, order_by, F.min_by)


def prevent_filter_pushdown(df: DataFrame, column_name: str) -> DataFrame:
    """Prevent downstream filters from re-evaluating an expensive column.

    Spark pushes a filter below the projection that defines its column by inlining the whole
    expression. It does not push one below a generator, so a no-op explode acts as a barrier.
    """
    return df.withColumn(column_name, F.explode(F.array(column_name)))


def _select_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    *aggregates: Column,
) -> DataFrame:
    value_struct = F.struct(*(name for name in df.columns if name not in key))
    selected_row = agg_func(value_struct, F.struct(*order_by)).alias("_chosen")
    return (
        df.groupBy(*key)
        .agg(selected_row, *aggregates)
        .select("*", "_chosen.*")
        .drop("_chosen")
    )
