"""Deduplication by key and top-N selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ascending ``order``. Null is treated as a regular key value.

    The remaining columns break ties, so the result is deterministic. Partial aggregation before the shuffle
    reduces even a hot key to one row per task.
    """
    return _deduplicate_by_key(rows, keys, F.min(_sort_struct(rows, keys, order)))


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate like :func:`first_per_key`, but keep the last row for each key."""
    return _deduplicate_by_key(rows, keys, F.max(_sort_struct(rows, keys, order)))


def _sort_struct(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Column:
    return struct(
        *order, *(name for name in rows.columns if name not in (*keys, *order))
    )


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    deduplicated = rows.groupBy(*keys).agg(agg_expr.alias("_kept"))
    return deduplicated.select(
        *(name if name in keys else f"_kept.{name}" for name in rows.columns)
    )


def top_n_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Add each row's rank within its group as ``place`` and keep ranks up to ``n``, including ties.

    Spark applies the limit within each task before the shuffle, so a large group is never collected in full.
    """
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn("place", rank).filter(col("place") <= n)
