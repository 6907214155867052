"""Order jobs and reports that run on the staged tables in ``sf_dir``."""

import logging
from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from tallyworks.functions.nulls import sum_or_zero
from tallyworks.functions.temporal import epoch_seconds
from tallyworks.orders import (
    audits,
    baskets,
    consumers,
    cutoff,
    forecast,
    live,
    messages,
)
from tallyworks.orders.consumers import ConsumerGroup
from tallyworks.orders.flow import run_order_flow
from tallyworks.orders.publisher import publish
from tallyworks.plans.concurrency import run_concurrently
from tallyworks.plans.workspace import new_scratch_path
from tallyworks.sources.csv_files import write_csv
from tallyworks.sources.registry import (
    MessageSchema,
    get_latest_schema,
    list_schema_versions,
)
from tallyworks.sources.tables import read_table, table_path
from tallyworks.sources.topics import FolderTopic
from tallyworks.streaming.replay import split_by_range

logger = logging.getLogger(__name__)

T = TypeVar("T")


def _export(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "takeaway_orders")


def _read_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "order_topic")


def _read_registry(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "schema_registry")


def _schema(spark: SparkSession, sf_dir: str) -> MessageSchema:
    return get_latest_schema(_read_registry(spark, sf_dir), messages.SUBJECT)


def _export_as_csv(spark: SparkSession, sf_dir: str) -> str:
    export_dir = new_scratch_path(spark, "orders-export")
    write_csv(read_table(spark, sf_dir, "takeaway_orders"), export_dir)
    return export_dir


def _create_consumer_group(
    spark: SparkSession, sf_dir: str, name: str
) -> ConsumerGroup:
    topic = FolderTopic(table_path(sf_dir, "order_topic"))
    return ConsumerGroup(
        spark, topic, _read_registry(spark, sf_dir), new_scratch_path(spark, name)
    )


def _backfill(
    spark: SparkSession,
    sf_dir: str,
    consume: Callable[[ConsumerGroup], T],
    position: Column,
    runs: int,
) -> list[T]:
    """Replay the whole topic into a mirror in chunks, resuming and stopping the consumer for each chunk."""
    mirror_topic = FolderTopic(new_scratch_path(spark, "orders-mirror"))
    group = ConsumerGroup(
        spark,
        mirror_topic,
        _read_registry(spark, sf_dir),
        new_scratch_path(spark, "orders-backfill"),
    )
    results = []
    for chunk_index, records in enumerate(
        split_by_range(_read_records(spark, sf_dir), position, runs)
    ):
        mirror_topic.append(records, f"stretch-{chunk_index}")
        results.append(consume(group))
    return results


def orders_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the restaurant's export to a new three-partition topic and return the decoded messages."""
    topic = FolderTopic(new_scratch_path(spark, "orders-topic"))
    work_dir = new_scratch_path(spark, "orders-publisher")
    counts = publish(
        spark,
        _export_as_csv(spark, sf_dir),
        topic,
        _read_registry(spark, sf_dir),
        work_dir,
    )
    logger.info("Published %(published)d records and rejected %(rejected)d", counts)
    return messages.decode(topic.read(spark), _schema(spark, sf_dir)).select(
        messages.decode_key().alias("msg_key"),
        "partition_id",
        messages.frame_schema_id().alias("schema_id"),
        *messages.LINE_COLUMNS,
    )


def orders_consume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Consume and decode every topic record that conforms to the latest schema."""
    consumed = consumers.consume_to_table(
        _create_consumer_group(spark, sf_dir, "orders-consumer")
    )
    logger.info("Consumed %d records", consumed.records)
    return consumed.output.select(
        "partition_id", "msg_offset", "msg_key", *messages.LINE_COLUMNS
    )


def orders_topic_to_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the CSV output of a consumer that stops halfway through the topic and resumes."""
    runs = _backfill(spark, sf_dir, consumers.consume_to_csv, col("msg_offset"), runs=2)
    logger.info("Wrote %d records", sum(run.records for run in runs))
    return runs[-1].output


def orders_end_to_end(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the restaurant's export through the publisher, topic and consumer, and return the CSV output."""
    topic = FolderTopic(new_scratch_path(spark, "orders-topic"))
    work_dir = new_scratch_path(spark, "orders-flow")
    output, counts = run_order_flow(
        spark,
        _export_as_csv(spark, sf_dir),
        topic,
        _read_registry(spark, sf_dir),
        work_dir,
    )
    logger.info(
        "Published %(published)d records, rejected %(rejected)d and consumed %(consumed)d",
        counts,
    )
    return output


def orders_separate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return record counts for two independent consumer groups that each read the whole topic."""

    def consume_as_group(group_id: str) -> DataFrame:
        partition_counts = consumers.tally_partitions(
            _create_consumer_group(spark, sf_dir, group_id)
        )
        totals = partition_counts.agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("consumed", "tombstones", "rejected")
            )
        )
        logger.info("%s consumed %d records", group_id, totals.first().consumed)
        return totals.select(lit(group_id).alias("group_id"), "*")

    group1_df, group2_df = run_concurrently(
        spark, partial(consume_as_group, "group1"), partial(consume_as_group, "group2")
    )
    return group1_df.union(group2_df)


def orders_shared_group(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return counts and the next offset per partition for one consumer group that stops halfway and resumes."""
    partition_counts = _backfill(
        spark, sf_dir, consumers.tally_partitions, col("msg_offset"), runs=2
    )[-1]
    return partition_counts.select("partition_id", "records", "consumed", "next_offset")


def orders_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the topic's quarantined records with their rejection reason and value size in bytes."""
    quarantined_df = consumers.quarantine_rejects(
        _create_consumer_group(spark, sf_dir, "orders-quarantine")
    ).output
    return quarantined_df.select(
        "partition_id", "msg_offset", "reason", length("msg_value").alias("value_bytes")
    )


def orders_decode_lenient(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode the topic, tolerating missing frame headers, unknown fields and type mismatches."""
    return messages.decode_leniently(
        _read_records(spark, sf_dir), _schema(spark, sf_dir)
    )


def orders_schema_compatibility(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the retained records that each registered schema version would accept."""
    versions = list_schema_versions(_read_registry(spark, sf_dir), messages.SUBJECT)
    return audits.check_schema_compatibility(_read_records(spark, sf_dir), versions)


def orders_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether the topic contains none, some, all or too many of each exported order's lines."""
    return audits.reconcile(
        _export(spark, sf_dir), _read_records(spark, sf_dir), _schema(spark, sf_dir)
    )


def orders_late_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return records that are more than ten minutes behind the latest order time already sent."""
    return audits.find_late_records(
        messages.decode(_read_records(spark, sf_dir), _schema(spark, sf_dir))
    )


def stream_drop_redeliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate redelivered messages in the order stream."""
    return live.drop_redeliveries(
        _create_consumer_group(spark, sf_dir, "orders-once")
    ).output


def stream_hourly_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the running line count, units and revenue for each hour of order time."""
    return live.hourly_revenue(_create_consumer_group(spark, sf_dir, "hourly-revenue"))


def stream_revenue_with_cutoff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hourly revenue finalized with a two-hour cutoff, replaying the topic in two chunks by message time."""
    result = _backfill(
        spark,
        sf_dir,
        cutoff.final_hourly_revenue,
        epoch_seconds(col("msg_time")),
        runs=2,
    )[-1]
    logger.info(
        "Records set aside: %s",
        dict(result.set_aside.groupBy("reason").count().collect()) or "none",
    )
    return result.hours


def stream_trending_dishes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three best-selling dishes in each sliding 24-hour window."""
    return live.trending_dishes(
        _create_consumer_group(spark, sf_dir, "trending-dishes")
    )


def stream_dish_totals_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the serving table of each dish's running totals and latest price."""
    return live.dish_totals(_create_consumer_group(spark, sf_dir, "dish-totals"))


def stream_order_assembly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assemble orders from their lines and report whether each is complete."""
    return live.assemble_orders(_create_consumer_group(spark, sf_dir, "order-assembly"))


def dish_pair_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return association rules, with confidence and lift, for dish pairs that co-occur in at least five orders."""
    return baskets.mine_pair_rules(_export(spark, sf_dir))


def frequent_dish_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return frequent itemsets of dishes that appear in at least five orders and have at least 0.5% support."""
    return baskets.mine_frequent_itemsets(_export(spark, sf_dir))


def dish_demand_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each dish's forecast and actual demand for the latest two weeks."""
    backtest_df, metrics = forecast.backtest(_export(spark, sf_dir))
    logger.info("Demand: %s", metrics)
    return backtest_df
