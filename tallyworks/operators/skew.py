"""Skew mitigation: salt hot keys to distribute their rows across tasks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)

from tallyworks.session import get_shuffle_parallelism

# Caps the size of the broadcast hot key list. Keys beyond the cap are processed unsalted, with the same
# result, and each accounts for less than 1 / MAX_HOT_KEYS of the work.
MAX_HOT_KEYS = 10_000

# Grid cells are hash partitioned, so an even distribution needs several cells per task.
_CELLS_PER_TASK = 32

# Keys with more rows than this are salted across multiple tasks.
_HOT_KEY_ROW_THRESHOLD = 100


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    hot_keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``key``, to a ``lookup`` table of any size with few rows per key.

    Each hot key is split into salt buckets, and only its ``lookup`` rows are replicated to each bucket.
    ``how`` may be any join type that drops unmatched ``lookup`` rows. ``rows`` is scanned twice, unless
    ``hot_keys_from`` provides a cheaper source of the same keys.
    """
    num_buckets = least(
        _salt_bucket_count(count("*"), _HOT_KEY_ROW_THRESHOLD),
        lit(get_shuffle_parallelism(rows.sparkSession)),
    )
    bucket_counts = (
        (rows if hot_keys_from is None else hot_keys_from)
        .groupBy(key)
        .agg(num_buckets.alias("_slices"))
    )
    hot_keys = _top_hot_keys(bucket_counts, key, col("_slices"))
    salted = _with_hot_key_columns(rows, hot_keys, key).withColumn(
        "_slice", pmod("_salt", "_slices")
    )
    all_buckets = explode(sequence(lit(0), col("_slices") - 1))
    replicated = _with_hot_key_columns(lookup, hot_keys, key).withColumn(
        "_slice", all_buckets
    )
    return (
        salted.drop("_salt", "_slices")
        .join(replicated.drop("_salt", "_slices"), [key, "_slice"], how)
        .drop("_slice")
    )


def with_group_totals(
    rows: DataFrame,
    key: str,
    /,
    *,
    hot_keys_from: DataFrame | None = None,
    **totals: Column,
) -> DataFrame:
    """Add per-``key`` aggregates to each row, like a window, without shuffling a hot key into one partition.

    Hot keys are aggregated across tasks, their totals are broadcast, and their rows are salted. All other keys
    use a window. Detecting hot keys requires a shuffle of all keys, unless a sample of ``rows`` is passed as
    ``hot_keys_from``; the result is the same either way.
    """
    hot_aggs = [agg_expr.alias(f"_hot_{name}") for name, agg_expr in totals.items()]
    num_buckets = _salt_bucket_count(
        count("*"), _HOT_KEY_ROW_THRESHOLD if hot_keys_from is None else 1
    ).alias("_slices")
    if hot_keys_from is None:
        hot_totals = _top_hot_keys(
            rows.groupBy(key).agg(num_buckets, *hot_aggs), key, col("_slices")
        )
    else:
        candidate_keys = _top_hot_keys(
            hot_keys_from.groupBy(key).agg(num_buckets), key, col("_slices")
        )
        hot_rows = rows.join(
            broadcast(candidate_keys), col(key).eqNullSafe(col("_hot_key"))
        )
        hot_totals = hot_rows.groupBy("_hot_key", "_slices").agg(*hot_aggs)
    joined = rows.join(
        broadcast(hot_totals), col(key).eqNullSafe(col("_hot_key")), "left"
    )
    is_hot = col("_slices").isNotNull()
    salted = joined.withColumn(
        "_salt", when(is_hot, xxhash64(*rows.columns, spark_partition_id()))
    )
    window = Window.partitionBy(key, "_salt")
    total_columns = (
        when(is_hot, col(f"_hot_{name}")).otherwise(agg_expr.over(window)).alias(name)
        for name, agg_expr in totals.items()
    )
    return salted.select(*rows.columns, *total_columns)


def with_salt_buckets(rows: DataFrame, key: str, rows_per_slice: int) -> DataFrame:
    """Split each key into buckets of about ``rows_per_slice`` rows, adding ``slice`` (ID) and ``slices`` (count)."""
    hot_keys = _top_hot_keys(
        rows.groupBy(key).agg(
            _salt_bucket_count(count("*"), rows_per_slice).alias("slices")
        ),
        key,
        col("slices"),
    )
    salted = _with_hot_key_columns(rows, hot_keys, key)
    return salted.withColumn("slice", pmod("_salt", "slices")).drop("_salt")


def grid_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    rows_per_slice: int = 500,
) -> DataFrame:
    """Run a many-to-many ``inner``, ``left`` or ``right`` join, distributing the output evenly across tasks.

    A key with m left rows and n right rows produces m * n rows, which Spark cannot predict from the input
    size. Both sides of a hot key are therefore split into salt buckets, and each pair of buckets (a grid
    cell) is joined independently. ``key`` must be the only column name the two sides share.
    """
    if how == "right":
        non_key_columns = [
            name for name in (*left.columns, *right.columns) if name != key
        ]
        return grid_join(right, left, key, "left", rows_per_slice).select(
            key, *non_key_columns
        )
    if how not in ("inner", "left"):
        raise ValueError(f"Unsupported join type: {how}")
    right = right.filter(col(key).isNotNull())
    if how == "inner":
        left = left.filter(col(key).isNotNull())

    grid_sizes = _hot_key_grid_sizes(left, right, key, rows_per_slice)

    def partition_by_cell(
        df: DataFrame,
        salt_col: str,
        salt_count_col: str,
        replica_col: str,
        replica_count_col: str,
    ) -> DataFrame:
        return (
            _with_hot_key_columns(df, grid_sizes, key)
            .withColumn(salt_col, pmod("_salt", salt_count_col))
            .withColumn(
                replica_col, explode(sequence(lit(0), col(replica_count_col) - 1))
            )
            .repartition(
                get_shuffle_parallelism(df.sparkSession), key, "_row", "_column"
            )
        )

    left_cells = partition_by_cell(left, "_row", "_height", "_column", "_width").drop(
        "_salt", "_height"
    )
    right_cells = partition_by_cell(right, "_column", "_width", "_row", "_height").drop(
        "_salt", "_height", "_width"
    )
    right_flagged = right_cells.withColumn("_matched", lit(True)).hint("merge")
    joined = left_cells.join(right_flagged, [key, "_row", "_column"], how)
    # A left row replicated to several cells always matches in at least one, so drop its unmatched replicas.
    return joined.filter(col("_matched") | (col("_width") == 1)).drop(
        "_row", "_column", "_width", "_matched"
    )


def _hot_key_grid_sizes(
    left: DataFrame, right: DataFrame, key: str, rows_per_slice: int
) -> DataFrame:
    """Return each hot key's salt bucket count on the left (``_height``) and on the right (``_width``).

    Each extra bucket replicates the other side again, so buckets grow once a key has enough cells for all tasks.
    """
    tagged_keys = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    grid_sizes = tagged_keys.groupBy(key).agg(
        _salt_bucket_count(count_if("is_left"), rows_per_slice).alias("_height"),
        _salt_bucket_count(count_if(~col("is_left")), rows_per_slice).alias("_width"),
    )
    num_cells = col("_height").cast("double") * col("_width")
    target_cells = lit(_CELLS_PER_TASK * get_shuffle_parallelism(left.sparkSession))
    scale_factor = greatest(sqrt(num_cells / target_cells), lit(1.0))
    return _top_hot_keys(grid_sizes, key, num_cells).withColumns(
        {
            dim: least(_salt_bucket_count(col(dim), scale_factor), target_cells)
            for dim in ("_height", "_width")
        }
    )


def _salt_bucket_count(rows: Column, rows_per_slice: Column | int) -> Column:
    return greatest(ceil(rows / rows_per_slice), lit(1))


def _top_hot_keys(counts: DataFrame, key: str, num_buckets: Column) -> DataFrame:
    return (
        counts.filter(num_buckets > 1)
        .orderBy(num_buckets.desc(), key)
        .limit(MAX_HOT_KEYS)
        .withColumnRenamed(key, "_hot_key")
    )


def _with_hot_key_columns(rows: DataFrame, hot_keys: DataFrame, key: str) -> DataFrame:
    """Add the bucket counts from ``hot_keys`` (1 for other keys) and a ``_salt`` that is stable across task retries."""
    # Hash in the partition ID to spread exact duplicates, which would otherwise all get the same salt.
    salted = rows.withColumn("_salt", xxhash64(*rows.columns, spark_partition_id()))
    joined = salted.join(
        broadcast(hot_keys), col(key).eqNullSafe(col("_hot_key")), "left"
    ).drop("_hot_key")
    return joined.fillna(1, [name for name in hot_keys.columns if name != "_hot_key"])
