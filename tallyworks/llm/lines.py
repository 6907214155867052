"""Helpers for splitting text into lines and removing lines by index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    lit,
    octet_length,
    replace,
    size,
    split,
    transform,
    when,
    zeroifnull,
)

from tallyworks.llm.expressions import let, index_range


def lines(text: Column) -> Column:
    """Split ``text`` on line feeds, keeping empty lines so that joining them restores the original."""
    return split(text, "\n")


def with_lines_removed(docs: DataFrame) -> DataFrame:
    """Remove the lines indexed by ``removed_lines`` from ``text`` and add ``n_lines``, the original line count.

    A null ``removed_lines`` becomes an empty array and leaves the text unchanged.
    """
    text = col("text").cast("string")
    removed_lines = col("removed_lines")

    def join_remaining_lines(text_lines: Column) -> Column:
        return array_join(
            transform(
                array_except(index_range(size(text_lines)), removed_lines),
                lambda i: text_lines[i],
            ),
            "\n",
        )

    n_newlines = octet_length(text) - octet_length(replace(text, lit("\n")))
    return docs.withColumns(
        {
            "text": when(removed_lines.isNull(), text).otherwise(
                let(lines(text), join_remaining_lines)
            ),
            "n_lines": zeroifnull(n_newlines + 1),
            "removed_lines": coalesce(removed_lines, array().cast("array<int>")),
        }
    )
