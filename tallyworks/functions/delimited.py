"""Column expressions for splitting a CSV line with strict quoting rules.

Spark's CSV reader silently repairs malformed quoting; these expressions let a job detect it instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from tallyworks.functions.text import is_full_match

# Possessive quantifiers prevent backtracking, which keeps matching linear and avoids stack overflows on long lines.
_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^",]*+)'


def is_well_quoted(line: Column) -> Column:
    """Check that each field either has no double quotes or is fully quoted, with inner quotes escaped by doubling."""
    return ~line.contains('"') | is_full_match(
        line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
    )


def split_fields(line: Column) -> Column:
    """Split a correctly quoted line into fields and remove their enclosing quotes."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
