"""Running sums and maxima over a whole table, without moving it to a single partition.

Rows are range-partitioned by the sort order. A window runs within each partition, and one summary row per
partition supplies the aggregate of all preceding partitions. The order must be total: ties would land in the same
partition. The partitioned rows are stored in the workspace if given, and otherwise kept until the application ends.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    spark_partition_id,
    zeroifnull,
)

from tallyworks.plans.workspace import Workspace, materialize


def with_prefix_sums(
    df: DataFrame,
    order: Sequence[Column | str],
    work: Workspace | None = None,
    /,
    **values: Column,
) -> DataFrame:
    """Add a column for each entry in ``values`` with its sum over all preceding rows, or 0 for the first row."""
    return _with_prefix_aggregates(
        df,
        order,
        work,
        values,
        F.sum,
        lambda offset, local_sum: zeroifnull(offset) + zeroifnull(local_sum),
    )


def with_prefix_maxima(
    df: DataFrame,
    order: Sequence[Column | str],
    work: Workspace | None = None,
    /,
    **values: Column,
) -> DataFrame:
    """Add a column for each entry in ``values`` with its maximum over all preceding rows, or null for the first row."""
    return _with_prefix_aggregates(df, order, work, values, F.max, greatest)


def _with_prefix_aggregates(
    df: DataFrame,
    order: Sequence[Column | str],
    work: Workspace | None,
    values: dict[str, Column],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to give both consumers the same partitioning.
    store = work.store if work else materialize
    partitioned = store(
        df.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    preceding_ranges = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    # At most one row per shuffle partition.
    range_prefixes = (
        partitioned.groupBy("_range")
        .agg(*(aggregate(value).alias(name) for name, value in values.items()))
        .select(
            "_range",
            *(aggregate(name).over(preceding_ranges).alias(name) for name in values),
        )
    )
    prefix_cols = {
        name: combine(col(name), aggregate(value).over(preceding_rows))
        for name, value in values.items()
    }
    return (
        partitioned.join(broadcast(range_prefixes), "_range")
        .withColumns(prefix_cols)
        .drop("_range")
    )
