"""Tokenization and array helpers implemented with Spark built-in functions."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    lit,
    sequence,
    split,
    transform,
    translate,
    when,
)

# Separators for the two tokenizers: ASCII whitespace, or every non-alphanumeric ASCII character.
ASCII_WHITESPACE = " \t\n\v\f\r"
NON_ALPHANUMERIC = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)


def whitespace_separated_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace, preserving case and punctuation."""
    return array_remove(split(text, r"\s"), "")


def alphanumeric_words(text: Column) -> Column:
    """Split text into words on non-alphanumeric ASCII characters, lowercasing ASCII letters."""
    # A single translate and a plain split is several times faster than a regex with character ranges.
    normalized = translate(
        text,
        string.ascii_uppercase + NON_ALPHANUMERIC,
        string.ascii_lowercase + " " * len(NON_ALPHANUMERIC),
    )
    return array_remove(split(normalized, " "), "")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for each element of an array."""
    return transform(array(value), lambda bound: func(bound))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 up to but not including ``count``."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )
