"""Publish the restaurant's CSV export as one schema-validated message per line."""

import json
import math
from collections import Counter

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    length,
    lit,
    regexp_replace,
    struct,
    to_json,
    when,
)

from tallyworks.functions.text import (
    NUMBER_PATTERN,
    WHOLE_NUMBER_PATTERN,
    is_full_match,
)
from tallyworks.orders.messages import LINE_COLUMNS, MESSAGE_FIELDS, SUBJECT, framed
from tallyworks.plans.barriers import with_columns_evaluated_once
from tallyworks.plans.workspace import materialized
from tallyworks.sources.csv_files import stream_export
from tallyworks.sources.folders import Folder
from tallyworks.sources.registry import MessageSchema, get_latest_schema
from tallyworks.sources.topics import Topic
from tallyworks.streaming.runner import run_stream, get_running_query_id

# Every column is read as a string, so a line is malformed only if it has the wrong number of fields.
_EXPORT_SCHEMA = ", ".join(
    f"{column} string" for column in [*LINE_COLUMNS, "malformed_line"]
)

# Longer numbers are sent as the nearest double because JSON parsers limit the length of numeric literals.
_MAX_NUMBER_LENGTH = 38


def encode(lines: DataFrame, schema: MessageSchema) -> DataFrame:
    """Serialize each export line to ``msg_value``, or set ``rejected_member`` to the field that violates ``schema``.

    A value is rejected if it cannot be serialized as its field's JSON type, or if the schema does not allow the
    field. Nulls are omitted from the message and are rejected only for required fields.
    """
    json_pairs, field_violations = [], []
    for field in MESSAGE_FIELDS:
        is_allowed = schema.allows_other_members or field.name in schema.member_types
        json_value = _as_json(col(field.column).cast("string"), field.type_in(schema))
        json_pairs.append(
            when(lit(is_allowed), concat(lit(f"{json.dumps(field.name)}:"), json_value))
        )
        is_expected = col(field.column).isNotNull() | lit(field.name in schema.required)
        field_violations.append(
            when(
                is_expected & col("message")[len(field_violations)].isNull(), field.name
            )
        )
    missing_required = sorted(
        schema.required - {field.name for field in MESSAGE_FIELDS}
    )
    validated_df = with_columns_evaluated_once(
        lines, message=array(*json_pairs)
    ).withColumn(
        "rejected_member", coalesce(*field_violations, *map(lit, missing_required))
    )
    msg_value = framed(concat(lit("{"), array_join("message", ","), lit("}")), schema)
    return validated_df.withColumn(
        "msg_value", when(col("rejected_member").isNull(), msg_value)
    ).drop("message")


def publish(
    spark: SparkSession,
    export_dir: str,
    topic: Topic,
    registry: DataFrame,
    work_dir: str,
    trigger_interval: str | None = None,
    line_breaks: bool = True,
) -> Counter[str]:
    """Publish the CSV files in ``export_dir`` that no earlier run with the same ``work_dir`` has published.

    Columns are mapped by position and each message is keyed by a new UUID. Lines with an invalid value or without
    exactly six fields go to ``work_dir/rejected``; the rest are published. Disable ``line_breaks`` if no value is
    multiline, so large files can be split across tasks. Returns this run's ``published`` and ``rejected`` counts.
    """
    lines = stream_export(
        spark,
        export_dir,
        _EXPORT_SCHEMA,
        line_breaks,
        columnNameOfCorruptRecord="malformed_line",
    )
    is_valid = col("rejected_member").isNull() & col("malformed_line").isNull()
    encoded_df = encode(lines, get_latest_schema(registry, SUBJECT)).select(
        when(is_valid, col("msg_value")).alias("msg_value"),
        when(
            ~is_valid, struct(*LINE_COLUMNS, "rejected_member", "malformed_line")
        ).alias("line"),
    )
    is_rejected = col("msg_value").isNull()
    rejected_folder = Folder(spark, f"{work_dir}/rejected")
    totals = Counter(published=0, rejected=0)

    def send_batch(batch_df: DataFrame, batch_id: int) -> None:
        delivery_id = f"{get_running_query_id(spark)}-{batch_id}"
        observation = Observation()
        observed_df = batch_df.observe(
            observation,
            count("msg_value").alias("published"),
            count_if(is_rejected).alias("rejected"),
        )
        # Materialize the keys before sending, so a retried task resends its messages with the same keys
        # and consumers can deduplicate them.
        with materialized(
            observed_df.withColumn("msg_key", expr("uuid()").cast("binary"))
        ) as outbox:
            rejected_folder.publish(
                delivery_id, outbox.filter(is_rejected).select("line.*").write.parquet
            )
            if topic.send(outbox.filter(~is_rejected), delivery_id):
                totals.update(observation.get)

    run_stream(
        spark,
        encoded_df.writeStream.foreachBatch(send_batch),
        f"{work_dir}/progress",
        trigger_interval,
    )
    return totals


def _as_json(value: Column, json_type: str) -> Column:
    """Serialize a value as JSON, or return null if it is null or not a valid ``json_type``."""
    if json_type == "string":
        return when(value.isNotNull(), btrim(to_json(array(value)), lit("[]")))
    if json_type not in ("number", "integer"):
        raise ValueError(f"Cannot publish a cell as JSON type {json_type}")
    as_double = value.try_cast("double")
    number_text = when(
        length(value) > _MAX_NUMBER_LENGTH, as_double.cast("string")
    ).otherwise(value)
    # JSON allows neither leading zeros nor infinity, which very large numbers overflow to.
    is_valid_number = is_full_match(
        value, WHOLE_NUMBER_PATTERN if json_type == "integer" else NUMBER_PATTERN
    ) & (F.abs(as_double) < math.inf)
    return when(is_valid_number, regexp_replace(number_text, "^(-?)0+(?=[0-9])", "$1"))
