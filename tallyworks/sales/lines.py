"""Parse raw text lines (``file_name``, ``line_no``, ``line_text``) into typed order lines."""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, size, split, transform, when
from pyspark.sql.types import NumericType, StructField, StructType

from tallyworks.functions.delimited import is_well_quoted, split_fields
from tallyworks.functions.text import parse_number
from tallyworks.plans.barriers import with_columns_evaluated_once
from tallyworks.sources.tables import SCHEMAS

# Many countries use alphanumeric postal codes, so a failed numeric cast does not invalidate the line.
_UNCHECKED_NUMBERS = {"postalcode"}


@functools.cache
def order_schema() -> StructType:
    """Return the 21-column order line schema, in CSV field order."""
    return StructType.fromDDL(SCHEMAS["sales_orders"])


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop the first line of each file, regardless of its content."""
    return lines.filter(col("line_no") > 1)


def parse_delimited(lines: DataFrame) -> DataFrame:
    """Parse lines as plain comma-delimited text without dropping any rows.

    Every comma is a delimiter and quotes are treated as literals. Missing fields and malformed numbers become null,
    and extra fields are dropped.
    """
    split_df = with_columns_evaluated_once(lines, fields=split("line_text", ","))
    return split_df.select(
        *(
            _typed(get("fields", index), field)
            for index, field in enumerate(order_schema())
        )
    )


def validate(lines: DataFrame) -> DataFrame:
    """Parse and validate lines as quoted CSV, adding ``verdict``, ``bad_column`` and the typed columns.

    The verdict is the first failing check among ``empty``, ``bad_quotes``, ``field_count`` and ``bad_number``,
    or ``ok``. Empty fields become null; the typed columns are only meaningful where the verdict is ``ok``.
    """
    schema, text = order_schema(), col("line_text")
    fields = transform(split_fields(text), lambda field: when(field != "", field))
    raw_values = {
        field.name: get("fields", index) for index, field in enumerate(schema)
    }
    parsed = with_columns_evaluated_once(
        lines, fields=when(is_well_quoted(text), fields)
    ).select("*", *(_typed(raw_values[field.name], field) for field in schema))
    numeric_cols = [
        f.name
        for f in schema
        if isinstance(f.dataType, NumericType) and f.name not in _UNCHECKED_NUMBERS
    ]
    first_invalid_col = coalesce(
        *(
            when(col(name).isNull() & raw_values[name].isNotNull(), name)
            for name in numeric_cols
        )
    )
    field_count_matches = size("fields") == len(schema)
    verdict = (
        when(text == "", "empty")
        .when(col("fields").isNull(), "bad_quotes")
        .when(~field_count_matches, "field_count")
        .when(col("bad_column").isNotNull(), "bad_number")
        .otherwise("ok")
    )
    return parsed.withColumn(
        "bad_column", when(field_count_matches, first_invalid_col)
    ).select(*lines.columns, verdict.alias("verdict"), "bad_column", *schema.names)


def _typed(raw_value: Column, field: StructField) -> Column:
    value = (
        parse_number(raw_value, field.dataType)
        if isinstance(field.dataType, NumericType)
        else raw_value
    )
    return value.alias(field.name)
