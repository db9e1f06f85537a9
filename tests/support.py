"""Test helpers for building small tables and comparing actual and expected results."""

import io
import math
from collections.abc import Callable, Iterable, Mapping
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from healthspark.schemas import TABLES, Table

Rows = Iterable[Mapping[str, object]]


def start_session(warehouse_dir: Path) -> SparkSession:
    """Start a small local SparkSession, using a time zone with DST to expose time zone bugs."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.default.parallelism", "4")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(warehouse_dir))
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def create_arrow_table(table: Table, rows: Rows) -> pa.Table:
    """Build an Arrow table with the declared schema, filling omitted columns with null."""
    rows = list(rows)
    unknown_columns = {name for row in rows for name in row} - set(table.columns)
    assert not unknown_columns, f"{table.name} has no columns {unknown_columns}"
    return pa.Table.from_pylist(rows, to_arrow_schema(table.schema))


def create_df(spark: SparkSession, table: Table, rows: Rows = ()) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), table.schema)


def write_data_folder(folder: Path, **tables: Rows) -> str:
    """Write every table to a data folder as Parquet, leaving unspecified tables empty."""
    assert set(tables) <= set(TABLES)
    folder.mkdir(parents=True, exist_ok=True)
    for name, table in TABLES.items():
        pq.write_table(
            create_arrow_table(table, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def evaluate(
    spark: SparkSession, column_fn: Callable[[Column], Column], values: Iterable
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = spark.createDataFrame(pa.table({"value": list(values)}))
    return df.select(column_fn(df.value)).toArrow()[0].to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan with AQE disabled, listing each reused exchange only once."""
    conf = df.sparkSession.conf
    conf.set("spark.sql.adaptive.enabled", False)
    try:
        with redirect_stdout(io.StringIO()) as stdout:
            df.select("*").explain()
    finally:
        conf.unset("spark.sql.adaptive.enabled")
    return "\n".join(
        line for line in stdout.getvalue().splitlines() if "Reused" not in line
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables of a data folder."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the given columns (all by default) as row tuples, sorted with nulls first."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return sorted(
        zip(*values), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and float summation-order error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    sort_columns = sorted(
        actual.column_names, key=lambda name: actual[name].type == pa.float64()
    )
    actual_rows = to_sorted_tuples(actual, *sort_columns)
    expected_rows = to_sorted_tuples(expected, *sort_columns)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{sort_columns}:\n{actual_row}\n{expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("<")[0]) for field in table.schema]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=2e-9)
    return got == wanted
