"""Strict JSON parsing: the input must be exactly one well-formed JSON value.

Spark's JSON functions stop after the first value and ignore trailing content. The input is therefore wrapped in
an array with its own hash as a sentinel, which appears at the expected index only if the input is a single
value. For duplicate keys, the last value is kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    from_json,
    get,
    lit,
    schema_of_variant,
    substring_index,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
    xxhash64,
)

from tallyworks.plans.barriers import with_columns_evaluated_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "faulty",
}


def with_parsed_document(df: DataFrame, text: Column, fields_ddl: str) -> DataFrame:
    """Add ``document``: ``text`` parsed with ``fields_ddl``, or null unless it is a single well-formed object."""
    _allow_duplicate_keys(df)
    sentinel = xxhash64(text)
    sentinel_json = format_string('{"seal":%d}', sentinel)
    wrapped = concat(
        lit('{"values":['),
        sentinel_json,
        lit(","),
        text,
        lit(","),
        sentinel_json,
        lit("]}"),
    )
    parsed = from_json(
        wrapped,
        f"values array<struct<{fields_ddl}, seal: bigint>>, faulty string",
        _STRICT_JSON_OPTIONS,
    )
    before, value, after = (get("_parsed.values", index) for index in range(3))
    # Spark's permissive mode flags both syntax errors and field type mismatches as corrupt records. Reparse
    # those few records to distinguish the two.
    well_formed = (
        col("_parsed.faulty").isNull() | try_parse_json("_parsed.faulty").isNotNull()
    )
    document = when(
        (before["seal"] == sentinel) & (after["seal"] == sentinel) & well_formed,
        value.dropFields("seal"),
    )
    return with_columns_evaluated_once(df, _parsed=parsed, document=document).drop(
        "_parsed"
    )


def with_json_fields(df: DataFrame, payload: Column) -> DataFrame:
    """Parse a UTF-8 JSON payload without a schema.

    Adds ``well_formed`` and ``members``, a map from field name to variant value that is null unless the payload
    is a well-formed object.
    """
    _allow_duplicate_keys(df)
    sentinel = xxhash64(payload)
    text = try_validate_utf8(payload.cast("string"))
    parsed = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    well_formed = try_variant_get("_parsed", "$[1]", "bigint").eqNullSafe(sentinel)
    fields = when(
        col("well_formed"), try_variant_get("_parsed", "$[0]", "map<string, variant>")
    )
    return with_columns_evaluated_once(
        df, _parsed=parsed, well_formed=well_formed, members=fields
    ).drop("_parsed")


def has_json_type(value: Column, json_type: str) -> Column:
    """Check for a JSON ``string``, ``number``, ``integer`` (including 2.0) or ``boolean`` variant; null if missing."""
    actual_type = schema_of_variant(value)
    is_number = substring_index(actual_type, "(", 1).isin("BIGINT", "DECIMAL", "DOUBLE")
    if json_type == "number":
        return is_number
    if json_type == "integer":
        # The decimal cast detects fractional parts that are lost at double precision.
        no_fraction = coalesce(value.try_cast("decimal(38, 18)") % 1 == 0, lit(True))
        return is_number & (value.try_cast("double") % 1 == 0) & no_fraction
    if json_type in ("string", "boolean"):
        return actual_type == json_type.upper()
    raise ValueError(f"Unsupported JSON type: {json_type}")


def _allow_duplicate_keys(df: DataFrame) -> None:
    # Spark reads this config each time it plans the parse, so it must stay set while the result is in use.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
