"""Order message wire format: a header (magic byte 0 and a four-byte schema id) followed by one JSON object."""

import operator
import re
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    from_json,
    length,
    lit,
    rint,
    size,
    substr,
    substring,
    try_validate_utf8,
    when,
)

from tallyworks.functions.temporal import day_first_timestamp
from tallyworks.operators.strict_json import has_json_type, with_json_fields
from tallyworks.plans.barriers import with_columns_evaluated_once
from tallyworks.sources.registry import MessageSchema

SUBJECT = "takeaway-value"
_MAGIC_BYTE = b"\x00"
_HEADER_BYTES = 5
_COLUMN_TYPES = {
    "string": "string",
    "number": "double",
    "integer": "bigint",
    "boolean": "boolean",
}
# Column names reserved by the consumers. Decoded message fields must not collide with them.
_RECORD_COLUMNS = """
    partition_id msg_offset msg_time msg_key msg_value framed well_formed members outcome values
    place reason schema_version conforms order_time identity lane""".split()


class MessageField(NamedTuple):
    """A message field's JSON name, output column and default JSON type."""

    name: str
    column: str
    json_type: str

    @property
    def column_type(self) -> str:
        return _COLUMN_TYPES[self.json_type]

    def type_in(self, schema: MessageSchema) -> str:
        return schema.member_types.get(self.name, self.json_type)


# The standard order line fields, in the column order of the restaurant's export.
MESSAGE_FIELDS = [
    MessageField("Order Number", "order_number", "number"),
    MessageField("Order Date", "order_date", "string"),
    MessageField("Item Name", "item_name", "string"),
    MessageField("Quantity", "quantity", "number"),
    MessageField("Product Price", "product_price", "number"),
    MessageField("Total products", "total_products", "number"),
]
LINE_COLUMNS = [field.column for field in MESSAGE_FIELDS]
LINE_SCHEMA = ", ".join(
    f"{field.column} {field.column_type}" for field in MESSAGE_FIELDS
)


def get_message_fields(schema: MessageSchema) -> list[MessageField]:
    """Return the standard fields followed by any extra fields in ``schema``, with snake_case column names."""
    fields = list(MESSAGE_FIELDS)
    for name, json_type in schema.member_types.items():
        if all(name != field.name for field in MESSAGE_FIELDS):
            column = re.sub("[^a-z0-9]+|^(?=[0-9])", "_", name.lower()) or "_"
            while column in (*_RECORD_COLUMNS, *(field.column for field in fields)):
                column += "_"
            fields.append(MessageField(name, column, json_type))
    return fields


def framed(json_text: Column, schema: MessageSchema) -> Column:
    """Build a message value by prefixing the JSON payload with the magic byte and schema id."""
    return concat(
        lit(_MAGIC_BYTE + schema.schema_id.to_bytes(4, "big")), json_text.cast("binary")
    )


def frame_schema_id() -> Column:
    """Extract the schema id from a record's frame header."""
    return conv(F.hex(substring("msg_value", 2, 4)), 16, 10).cast("bigint")


def decode_key() -> Column:
    """Decode a record's key as a string, or null if it is missing or not valid UTF-8."""
    return try_validate_utf8(col("msg_key").cast("string"))


def schema_violation(schema: MessageSchema) -> Column:
    """Return the first violation in ``members``: ``unknown_member``, ``wrong_type``, ``missing_member`` or null."""
    fields = col("members")
    known_field_count = sum(
        (fields[name].isNotNull().cast("int") for name in schema.member_types), lit(0)
    )
    type_mismatches = (
        ~has_json_type(fields[name], json_type)
        for name, json_type in schema.member_types.items()
    )
    has_unknown_field = (
        lit(False) if schema.allows_other_members else size(fields) > known_field_count
    )
    missing_required = (fields[name].isNull() for name in sorted(schema.required))
    return (
        when(has_unknown_field, "unknown_member")
        .when(reduce(operator.or_, type_mismatches, lit(False)), "wrong_type")
        .when(reduce(operator.or_, missing_required, lit(False)), "missing_member")
    )


def parse_framed(records: DataFrame) -> DataFrame:
    """Add the ``framed`` flag and parse the payload after the header into ``well_formed`` and ``members``."""
    flagged_df = records.withColumn(
        "framed", _starts_with_magic() & (length("msg_value") > _HEADER_BYTES)
    )
    return with_json_fields(flagged_df, when(col("framed"), _framed_payload()))


def validate_records(records: DataFrame, schema: MessageSchema) -> DataFrame:
    """Add each record's ``outcome``: ``valid``, ``tombstone``, or the first rejection reason.

    The reasons are ``bad_frame``, ``bad_json``, ``not_object`` and those from :func:`schema_violation`.
    Records are validated against ``schema`` regardless of their header's schema id. Optional fields may be missing.
    """
    outcome = (
        when(col("msg_value").isNull(), "tombstone")
        .when(~col("framed"), "bad_frame")
        .when(~col("well_formed"), "bad_json")
        .when(col("members").isNull(), "not_object")
        .otherwise(coalesce(schema_violation(schema), lit("valid")))
    )
    return with_columns_evaluated_once(parse_framed(records), outcome=outcome)


def is_valid() -> Column:
    return col("outcome") == "valid"


def is_tombstone() -> Column:
    return col("outcome") == "tombstone"


def is_rejected() -> Column:
    return ~(is_valid() | is_tombstone())


def decode(records: DataFrame, schema: MessageSchema) -> DataFrame:
    """Return the valid records of a batch or stream, adding a column per field from :func:`get_message_fields`."""
    return select_fields(
        validate_records(records, schema).filter(is_valid()), schema, *records.columns
    )


def select_fields(
    validated_df: DataFrame, schema: MessageSchema, *passthrough_columns: Column | str
) -> DataFrame:
    """Select ``passthrough_columns`` and the decoded message fields, which are null for invalid records."""
    parsed_df = _with_values(validated_df, when(is_valid(), _framed_payload()), schema)
    standard_columns = (
        (
            _field_value(field)
            if field.name in schema.member_types
            else _field_value_if_type_matches(field, schema)
        )
        for field in MESSAGE_FIELDS
    )
    extra_columns = (
        when(is_valid(), col("members")[field.name].try_cast(field.column_type)).alias(
            field.column
        )
        for field in get_message_fields(schema)[len(MESSAGE_FIELDS) :]
    )
    return parsed_df.select(*passthrough_columns, *standard_columns, *extra_columns)


def decode_leniently(records: DataFrame, schema: MessageSchema) -> DataFrame:
    """Decode every record that contains a JSON object, with or without a frame header.

    Unknown fields are ignored and fields of the wrong type become null. Strings are never coerced to numbers.
    """
    payload = when(col("framed"), _framed_payload()).otherwise(col("msg_value"))
    parsed_df = with_json_fields(
        records.withColumn("framed", _starts_with_magic()), payload
    )
    objects_df = _with_values(
        parsed_df.filter(col("members").isNotNull()), payload, schema
    )
    columns = (_field_value_if_type_matches(field, schema) for field in MESSAGE_FIELDS)
    return objects_df.select("partition_id", "msg_offset", "framed", *columns)


def integer_order_number() -> Column:
    """Return a valid, parsed record's order number as a bigint if integral, without losing precision to a double."""
    order_number = col("members")["Order Number"]
    as_double = order_number.try_cast("double")
    return when(as_double == rint(as_double), order_number.try_cast("bigint"))


def with_order_time(lines: DataFrame) -> DataFrame:
    """Parse ``order_date`` into ``order_time`` and drop lines where parsing fails."""
    parsed_df = with_columns_evaluated_once(
        lines, order_time=day_first_timestamp(col("order_date"))
    )
    return parsed_df.filter(col("order_time").isNotNull())


def _starts_with_magic() -> Column:
    return substring("msg_value", 1, 1) == lit(_MAGIC_BYTE)


def _framed_payload() -> Column:
    return substr("msg_value", lit(_HEADER_BYTES + 1))


def _with_values(
    records: DataFrame, payload: Column, schema: MessageSchema
) -> DataFrame:
    """Add the ``values`` struct. This second, typed parse is cheaper than casting each variant separately."""
    field_ddls = (
        f"`{field.name}` {'string' if field.type_in(schema) == 'string' else 'double'}"
        for field in MESSAGE_FIELDS
    )
    return with_columns_evaluated_once(
        records, values=from_json(payload.cast("string"), ", ".join(field_ddls))
    )


def _field_value(field: MessageField) -> Column:
    return col("values")[field.name].try_cast(field.column_type).alias(field.column)


def _field_value_if_type_matches(field: MessageField, schema: MessageSchema) -> Column:
    type_matches = has_json_type(col("members")[field.name], field.type_in(schema))
    return when(type_matches, _field_value(field)).alias(field.column)
