"""Helpers shared by the tests."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.sources.tables import SCHEMAS, table_path


def create_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples; ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        create_arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def write_tables(folder, **tables):
    for name, rows in tables.items():
        pq.write_table(create_arrow_table(rows, name), table_path(str(folder), name))
    return str(folder)


def run_sql(tables, sql):
    """Run a DuckDB query over the Parquet tables in a directory and return its column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(tables).glob("*.parquet"):
            if path.stem in sql:
                conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = conn.sql(sql)
        return list(result.columns), result.fetchall()


def fetch_sql_rows(tables, sql):
    return run_sql(tables, sql)[1]


def assert_same_rows(actual, expected):
    """Assert that rows match as multisets, with a tolerance for floating-point summation order."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_float_key,
        [value for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return found == wanted


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def remove_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a crash after a batch's output is written, forcing a replay."""
    commits_dir = Path(checkpoint_dir) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def get_data_file_mtimes(folder):
    """Return (path, mtime) for every part file under ``folder``, to detect which files a run wrote."""
    return {(path, path.stat().st_mtime_ns) for path in Path(folder).rglob("part-*")}
