"""Streaming jobs over decoded order lines. Each job resumes from its consumer group's checkpoint on restart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, rint, struct, when, window

from tallyworks.functions.nulls import all_not_null, sum_or_zero
from tallyworks.operators.selection import top_n_per_group
from tallyworks.orders.consumers import Consumed, ConsumerGroup
from tallyworks.orders.messages import LINE_COLUMNS, decode_key, with_order_time
from tallyworks.orders.redeliveries import deduplicate_messages
from tallyworks.streaming.state import large_state_settings

# At and above this value, a double cannot distinguish consecutive integers.
_EXACT_DOUBLE_LIMIT = 2**53


def drop_redeliveries(group: ConsumerGroup) -> Consumed:
    """Deduplicate redelivered messages and append the result to the consumer group's output."""
    messages = deduplicate_messages(group.order_lines()).select(
        decode_key().alias("msg_key"), *LINE_COLUMNS
    )
    return group.append(messages, large_state_settings(group.spark))


def hourly_revenue(group: ConsumerGroup) -> DataFrame:
    """Aggregate line count, units and revenue per hour of order time. Late records still update their window."""
    hourly_df = (
        with_order_time(group.order_lines())
        .groupBy(window("order_time", "1 hour"))
        .agg(*_sales_aggregates())
    )
    totals = hourly_df.select(
        col("window.start").alias("hour_start"), "line_count", "units", "revenue"
    )
    return group.serve(totals, ["hour_start"])


def trending_dishes(group: ConsumerGroup, places: int = 3) -> DataFrame:
    """Return the best-selling dishes, including ties, per 24-hour order-time window sliding every six hours."""
    lines = with_order_time(group.order_lines()).filter(
        all_not_null("item_name", "quantity")
    )
    totals = (
        lines.groupBy(window("order_time", "24 hours", "6 hours"), "item_name")
        .agg(F.sum("quantity").alias("units"))
        .select(col("window.start").alias("window_start"), "item_name", "units")
    )
    return top_n_per_group(
        group.serve(totals, ["window_start", "item_name"]),
        ["window_start"],
        [desc("units")],
        places,
    )


def dish_totals(group: ConsumerGroup) -> DataFrame:
    """Maintain a serving table of each dish's line count, units, last message time and latest non-null price."""
    price_struct = when(
        all_not_null("product_price"),
        struct("msg_time", "partition_id", "msg_offset", "product_price"),
    )
    totals = (
        group.order_lines()
        .filter(all_not_null("item_name"))
        .groupBy("item_name")
        .agg(
            count("*").alias("line_count"),
            sum_or_zero("quantity").alias("units"),
            F.max("msg_time").alias("last_seen"),
            F.max(price_struct)["product_price"].alias("latest_price"),
        )
    )
    return group.serve(totals, ["item_name"])


def assemble_orders(group: ConsumerGroup) -> DataFrame:
    """Aggregate each order's lines across partitions and upsert its state as new lines arrive.

    The status is ``open``, ``complete`` or ``overfull`` relative to the expected line count, or ``unknown`` if
    no line provides one. State holds three aggregates per order rather than its lines. Redeliveries count once.
    """
    order_number = col("order_number")
    lines = group.order_lines().filter(
        (F.abs(order_number) < _EXACT_DOUBLE_LIMIT)
        & (order_number == rint(order_number))
    )
    orders = (
        deduplicate_messages(lines)
        .groupBy(order_number.cast("bigint").alias("order_number"))
        .agg(
            count("*").alias("lines_seen"),
            F.max("total_products").alias("lines_expected"),
            sum_or_zero(_line_amount()).alias("amount"),
        )
    )
    lines_seen = col("lines_seen")
    lines_expected = col("lines_expected")
    status = (
        when(lines_expected.isNull(), "unknown")
        .when(lines_seen < lines_expected, "open")
        .when(lines_seen == lines_expected, "complete")
        .otherwise("overfull")
    )
    return group.serve(
        orders.withColumn("status", status), ["order_number"], growing=True
    )


def _line_amount() -> Column:
    return col("quantity") * col("product_price")


def _sales_aggregates() -> list[Column]:
    return [
        count("*").alias("line_count"),
        sum_or_zero("quantity").alias("units"),
        sum_or_zero(_line_amount()).alias("revenue"),
    ]
