"""Finalized hourly revenue from an unbounded order stream, with a cutoff for late records.

Spark's watermark advances only between micro-batches, so what it drops depends on batch boundaries, and nothing is
dropped from a backlog read in one batch. This module instead computes a watermark per record from those sent before it.
"""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, when

from tallyworks.functions.nulls import sum_or_zero
from tallyworks.functions.temporal import epoch_seconds, from_epoch_seconds
from tallyworks.operators.running import with_prefix_maxima
from tallyworks.orders.consumers import ConsumerGroup
from tallyworks.orders.messages import LINE_COLUMNS, LINE_SCHEMA, with_order_time
from tallyworks.plans.workspace import Workspace
from tallyworks.sources.folders import Folder
from tallyworks.sources.tables import read_folders

_SECONDS_PER_HOUR = 3600
_METRIC_COLUMNS = ["line_count", "units", "revenue"]
_HOURLY_SCHEMA = "hour bigint, line_count bigint, units double, revenue double, latest bigint, closed boolean"
_REJECTED_SCHEMA = f"partition_id int, msg_offset bigint, {LINE_SCHEMA}, reason string"


@dataclass(frozen=True)
class FinalizedHours:
    """All closed ``hours`` and the rejected records (``set_aside``) with their ``reason``: ``late`` or ``postdated``."""

    hours: DataFrame
    set_aside: DataFrame


def final_hourly_revenue(
    group: ConsumerGroup, cutoff: datetime.timedelta = datetime.timedelta(hours=2)
) -> FinalizedHours:
    """Append each hour's revenue once, when the stream's order time has passed the end of the hour by ``cutoff``.

    A record is late if its order time is more than ``cutoff`` behind the maximum sent before it, and postdated if it
    is more than ``cutoff`` ahead of its own send time (one mistyped year would otherwise close every window
    permanently). Both are excluded from the totals. Only the few open windows are kept as state between batches.
    As long as records arrive in send order, the result does not depend on batch boundaries.
    """
    spark = group.spark
    cutoff_seconds = int(cutoff.total_seconds())
    hourly_folder = Folder(spark, group.output).create()
    rejects_folder = Folder(spark, f"{group.folder}/set_aside").create()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"batch-{batch_id:09d}"
        previous_paths = (
            [(hourly_folder / f"batch-{batch_id - 1:09d}").uri] if batch_id else []
        )
        open_hours = (
            read_folders(spark, previous_paths, _HOURLY_SCHEMA)
            .filter(~col("closed"))
            .drop("closed")
        )
        with Workspace(batch_df.sparkSession) as workspace:
            classified = workspace.store(
                _with_reject_reasons(
                    workspace,
                    workspace.store(batch_df),
                    _high_watermark(open_hours),
                    cutoff_seconds,
                )
            )
            rejects = classified.filter(col("reason").isNotNull())
            rejects_folder.publish(
                batch_name,
                rejects.select(
                    "partition_id", "msg_offset", *LINE_COLUMNS, "reason"
                ).write.parquet,
            )
            totals = workspace.store(
                _hourly_totals(classified.filter(col("reason").isNull()), open_hours)
            )
            is_closed = (col("hour") + 1) * _SECONDS_PER_HOUR + cutoff_seconds <= lit(
                _high_watermark(totals)
            ).cast("bigint")
            hourly_folder.publish(
                batch_name, totals.withColumn("closed", is_closed).write.parquet
            )

    timestamped = with_order_time(group.order_lines()).withColumn(
        "ordered", epoch_seconds(col("order_time"))
    )
    lines = timestamped.select(
        "partition_id", "msg_offset", "msg_time", "ordered", *LINE_COLUMNS
    )
    group.run(lines.writeStream.foreachBatch(process_batch))
    closed_hours = (
        spark.read.schema(_HOURLY_SCHEMA)
        .parquet(hourly_folder.uri, recursiveFileLookup=True)
        .filter("closed")
    )
    return FinalizedHours(
        closed_hours.select(
            from_epoch_seconds(col("hour") * _SECONDS_PER_HOUR).alias("hour_start"),
            *_METRIC_COLUMNS,
        ),
        spark.read.schema(_REJECTED_SCHEMA).parquet(
            rejects_folder.uri, recursiveFileLookup=True
        ),
    )


def _high_watermark(hours: DataFrame) -> int | None:
    """Return the maximum order time accepted so far. Its hourly window is always still open."""
    return hours.agg(F.max("latest")).first()[0]


def _with_reject_reasons(
    workspace: Workspace,
    lines: DataFrame,
    previous_watermark: int | None,
    cutoff_seconds: int,
) -> DataFrame:
    order_time = col("ordered")
    is_postdated = order_time > epoch_seconds(col("msg_time")) + cutoff_seconds
    # Break ties in send time by ascending order time, so records sent at the same instant cannot make each other late.
    sort_columns = ["msg_time", "ordered", "partition_id", "msg_offset"]
    watermarked = with_prefix_maxima(
        lines, sort_columns, workspace, mark=when(~is_postdated, order_time)
    )
    is_late = (
        greatest("mark", lit(previous_watermark).cast("bigint")) - order_time
        > cutoff_seconds
    )
    return watermarked.withColumn(
        "reason", when(is_postdated, "postdated").when(is_late, "late")
    )


def _hourly_totals(accepted: DataFrame, open_hours: DataFrame) -> DataFrame:
    amount = col("quantity") * col("product_price")
    line_metrics = accepted.select(
        floor(col("ordered") / _SECONDS_PER_HOUR), lit(1), "quantity", amount, "ordered"
    )
    sums = (sum_or_zero(name).alias(name) for name in _METRIC_COLUMNS)
    return (
        open_hours.union(line_metrics)
        .groupBy("hour")
        .agg(*sums, F.max("latest").alias("latest"))
    )
