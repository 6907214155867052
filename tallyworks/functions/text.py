"""Column expressions for full regex matching, strict number parsing, paths and name normalisation."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, substring_index, translate, trim, when
from pyspark.sql.types import DataType, IntegralType

INTEGER = "-?[0-9]+"
NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
WHOLE_NUMBER_PATTERN = r"-?[0-9]+(?:\.0+)?"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check that all of ``text`` matches ``pattern``. Unlike a ``$`` anchor, this rejects a trailing line break."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_number(text: Column, data_type: DataType) -> Column:
    """Parse a plain decimal number as ``data_type``.

    A plain cast would also accept surrounding whitespace, a plus sign, exponents and ``NaN``. This returns null
    for those inputs and on integer overflow.
    """
    pattern = INTEGER if isinstance(data_type, IntegralType) else NUMBER_PATTERN
    return when(is_full_match(text, pattern), text.try_cast(data_type))


def last_path_segment(path: Column) -> Column:
    """Return the text after the last slash of a path or URL, or the whole string if it has no slash."""
    return substring_index(path, "/", -1)


def plain_form(name: Column) -> Column:
    """Normalise a name by lowercasing ASCII letters and trimming and collapsing spaces. Accents are preserved."""
    lowercased = translate(name, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_replace(trim(lowercased), " +", " ")
