"""Optimizer barriers that prevent Catalyst from inlining column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns so that each is evaluated exactly once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference, which multiplies the cost of parsing. Generator output cannot be inlined, so each
    column is produced by exploding a single-element array.
    """
    for name, column in columns.items():
        rows = rows.withColumn(name, explode(array(column)))
    return rows
