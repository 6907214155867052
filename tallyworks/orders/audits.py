"""Batch checks on the topic's retained records: completeness, lateness and schema compatibility."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from tallyworks.functions.nulls import all_not_null
from tallyworks.functions.temporal import seconds_between
from tallyworks.operators.running import with_prefix_maxima
from tallyworks.orders import messages
from tallyworks.orders.redeliveries import message_digest
from tallyworks.plans.barriers import with_columns_evaluated_once
from tallyworks.plans.workspace import materialized
from tallyworks.sources.registry import MessageSchema


def reconcile(
    export: DataFrame, records: DataFrame, schema: MessageSchema
) -> DataFrame:
    """Compare each order's line count in the export with its count of distinct valid messages in ``records``.

    ``status`` is ``unpublished``, ``partial``, ``complete`` or ``surplus``. Orders that appear only in the topic
    are excluded.
    """
    order_number = col("order_number")
    valid = messages.validate_records(records, schema).filter(messages.is_valid())
    keyed = with_columns_evaluated_once(
        valid, order_number=messages.integer_order_number()
    )
    deduplicated = keyed.select(order_number, message_digest()).distinct()
    combined = export.select(order_number, lit(True).alias("in_file")).union(
        deduplicated.select(order_number, lit(False))
    )
    line_counts = (
        combined.filter(all_not_null("order_number"))
        .groupBy(order_number)
        .agg(
            count_if("in_file").alias("file_lines"),
            count_if(~col("in_file")).alias("topic_lines"),
        )
    )
    expected = col("file_lines")
    published = col("topic_lines")
    status = (
        when(published == 0, "unpublished")
        .when(published < expected, "partial")
        .when(published == expected, "complete")
        .otherwise("surplus")
    )
    return line_counts.filter(expected > 0).withColumn("status", status)


def find_late_records(
    lines: DataFrame, allowed_lateness_seconds: int = 600
) -> DataFrame:
    """Return decoded lines whose order time trails the maximum sent before them by more than the allowed lateness."""
    # Break ties in send time by ascending order time, so that records sent at the same instant
    # cannot make each other late.
    sort_columns = ["msg_time", "order_time", "partition_id", "msg_offset"]
    with materialized(
        messages.with_order_time(lines).select(*sort_columns)
    ) as timestamped:
        watermarked = with_prefix_maxima(
            timestamped, sort_columns, high_mark=col("order_time")
        )
    lag_seconds = seconds_between(col("order_time"), col("high_mark"))
    return watermarked.filter(lag_seconds > allowed_lateness_seconds).select(
        "partition_id", "msg_offset", "order_time", lag_seconds.alias("seconds_behind")
    )


def check_schema_compatibility(
    records: DataFrame, versions: Sequence[MessageSchema]
) -> DataFrame:
    """Count the topic's framed JSON objects that each schema version accepts or rejects, by rejection reason.

    Each record is parsed once and validated against all versions in a single pass.
    """
    schemas_by_column = {
        f"fault_{index}": schema for index, schema in enumerate(versions)
    }
    objects = messages.parse_framed(records).filter(all_not_null("members"))
    violations = objects.select(
        *(
            messages.schema_violation(schema).alias(name)
            for name, schema in schemas_by_column.items()
        )
    )
    version_counts = [
        struct(
            lit(schema.version).alias("schema_version"),
            count_if(col(name).isNull()).alias("accepted"),
            count_if(col(name) == "unknown_member").alias("unknown_member"),
            count_if(col(name) == "wrong_type").alias("wrong_type"),
        )
        for name, schema in schemas_by_column.items()
    ]
    return violations.agg(array(*version_counts).alias("tallies")).select(
        inline("tallies")
    )
