"""Split historical data into ranges to replay through a streaming job, as in a backfill."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_by_range(
    df: DataFrame, range_col: Column, num_splits: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_splits`` equal-width ranges of ``range_col``, which must be a non-null integer column."""
    min_value, max_value = df.agg(F.min(range_col), F.max(range_col)).first()
    if min_value is None:
        return [df]
    bounds = [
        min_value - 1 + (max_value - min_value + 1) * i // num_splits
        for i in range(num_splits + 1)
    ]
    return [
        df.filter(range_col.between(lower + 1, upper))
        for lower, upper in zip(bounds, bounds[1:])
    ]
