"""Read text files as numbered lines, preserving the empty lines that Spark's CSV reader would drop."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    lit,
    replace,
    substring_index,
    url_decode,
    xxhash64,
)

from tallyworks.sources.folders import Folder
from tallyworks.sources.scans import build_file_stream_reader

POSITIONED_LINES_SCHEMA = (
    "file_path string, split_start bigint, line_text string, position bigint"
)


def stream_text(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of all files under ``folder``; pass each micro-batch to :func:`add_line_positions`."""
    lines = build_file_stream_reader(spark).text(Folder(spark, folder).create().uri)
    return lines.select(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def add_line_positions(batch: DataFrame) -> DataFrame:
    """Add each line's zero-based ``position`` within its input split during the scan, without a shuffle.

    A large file has many splits, each read sequentially by one task. The line text never leaves the JVM.
    """
    position_udf = arrow_udf(_positions_in_runs, "bigint").asNondeterministic()
    return batch.withColumn(
        "position", position_udf(xxhash64("file_path", "split_start"))
    )


def is_first_line() -> Column:
    """Return a predicate matching each file's first line in the output of :func:`add_line_positions`."""
    return (col("split_start") == 0) & (col("position") == 0)


def assign_line_numbers(positioned_lines: DataFrame) -> DataFrame:
    """Return ``file_name``, 1-based ``line_no`` and ``line_text`` from materialized :func:`add_line_positions` output.

    Offsets are derived from per-split line counts, so no file has to be collected or sorted in a single partition.
    """
    split_counts = positioned_lines.groupBy("file_path", "split_start").agg(
        count("*").alias("lines")
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    ) - col("lines")
    split_offsets = split_counts.select(
        "file_path",
        "split_start",
        url_decode(
            replace(substring_index("file_path", "/", -1), lit("+"), lit("%2B"))
        ).alias("file_name"),
        (lines_before + 1).alias("shift"),
    )
    return positioned_lines.join(split_offsets, ["file_path", "split_start"]).select(
        "file_name", (col("position") + col("shift")).alias("line_no"), "line_text"
    )


def _positions_in_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield each value's zero-based index within its run of consecutive equal values. Runs can span batches."""
    last_value, next_position = None, 0
    for batch in batches:
        values = batch.to_numpy()
        row_indices = np.arange(len(batch))
        is_run_start = np.append(values[0] != last_value, values[1:] != values[:-1])
        positions = row_indices - np.maximum.accumulate(
            np.where(is_run_start, row_indices, -next_position)
        )
        last_value = values[-1]
        next_position = positions[-1] + 1
        yield pa.array(positions)
