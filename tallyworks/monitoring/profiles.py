"""Load the typed desk tables and the sales table into one database and profile their columns."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, lit, posexplode, when
from pyspark.sql.types import FractionalType, StructField

from tallyworks.desk.job import load_desk_tables
from tallyworks.desk.loading import EXPORTS
from tallyworks.functions.nulls import sum_or_zero
from tallyworks.plans.concurrency import run_concurrently
from tallyworks.sales.loading import ORDERS_TABLE, load_new_files
from tallyworks.sources.named_tables import table_name


def load_catalog_tables(
    spark: SparkSession, staging: str, landing: str, output: str, database: str
) -> list[str]:
    """Load new desk exports from ``staging`` and new sales files from ``landing``, and return the table names.

    The tables are stored under ``output`` and registered in ``database``. Each file is loaded only once.
    """
    run_concurrently(
        spark,
        partial(load_desk_tables, spark, staging, f"{output}/desk", database),
        partial(load_new_files, spark, landing, f"{output}/sales", database),
    )
    return [*(export.sql_name for export in EXPORTS), ORDERS_TABLE]


def profile_tables(
    spark: SparkSession, database: str, tables: Sequence[str]
) -> DataFrame:
    """Run :func:`profile_columns` on each catalog table and union the results, adding a ``table_name`` column."""
    profiles = (
        profile_columns(spark.table(table_name(spark, database, name))).select(
            lit(name).alias("table_name"), "*"
        )
        for name in tables
    )
    return reduce(DataFrame.union, profiles)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row, null and distinct counts for each flat column in one scan. Empty input yields zeros.

    Counts are partially aggregated in each task, so even a heavily skewed value is shuffled only once per task.
    """
    unpivoted = df.select(
        posexplode(array(*map(_as_canonical_string, df.schema))).alias(
            "position", "value"
        )
    )
    value_counts = unpivoted.groupBy("position", "value").agg(
        count("*").alias("copies")
    )
    column_positions = df.sparkSession.range(len(df.columns)).select(
        col("id").cast("int").alias("position")
    )
    by_column = value_counts.unionByName(
        column_positions, allowMissingColumns=True
    ).groupBy("position")
    return by_column.agg(
        lit(df.columns)[col("position")].alias("column_name"),
        sum_or_zero("copies").alias("row_count"),
        sum_or_zero(when(col("value").isNull(), col("copies"))).alias("null_count"),
        count("value").alias("distinct_count"),
    ).drop("position")


def _as_canonical_string(field: StructField) -> Column:
    """Cast a column to strings that are equal exactly when the values are. Adding zero normalizes -0.0 to 0.0."""
    column = col(field.name)
    return (column + 0 if isinstance(field.dataType, FractionalType) else column).cast(
        "string"
    )
