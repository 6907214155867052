"""Upsert streaming data into a stored table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyworks.operators.selection import last_per_key
from tallyworks.sources.upsert_table import UpsertTable
from tallyworks.streaming.runner import run_stream
from tallyworks.streaming.state import large_state_settings, small_state_settings


def upsert_stream(
    changes_df: DataFrame,
    table: UpsertTable,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> None:
    """Upsert each micro-batch of a stateless stream into ``table``, skipping replayed batches."""
    run_stream(
        changes_df.sparkSession,
        changes_df.writeStream.foreachBatch(table.upsert),
        checkpoint_path,
        trigger_interval,
    )


def upsert_aggregates(
    agg_df: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    trigger_interval: str | None = None,
    large_state: bool = False,
) -> DataFrame:
    """Run a streaming aggregation, upsert each batch's updated groups into ``output_dir/table``, and return the table.

    Set ``large_state`` when the number of groups grows with the data. State is then kept on disk, and most
    batches are stored as deltas instead of rewriting the table.
    """
    spark = agg_df.sparkSession

    def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("batch_id", lit(batch_id).cast("bigint"))

    get_latest_records = partial(last_per_key, keys=keys, order=["batch_id"])
    table = UpsertTable(
        spark,
        f"{output_dir}/table",
        with_batch_id(agg_df, 0).schema,
        get_latest_records,
        16 if large_state else 0,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(with_batch_id(batch_df, batch_id), batch_id, merged=True):
            # Spark only commits state when a batch is computed, so force evaluation even if it is already stored.
            batch_df.write.format("noop").mode("append").save()

    writer = agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    run_stream(
        spark,
        writer,
        f"{output_dir}/progress",
        trigger_interval,
        large_state_settings(spark) if large_state else small_state_settings(spark),
    )
    return table.read().drop("batch_id")
