"""Fuzzy matching of strings at edit distance 1, without pairwise comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    left,
    length,
    lit,
    sequence,
    shiftright,
    struct,
    substr,
)

from tallyworks.operators.skew import with_group_totals


def single_edit_edges(texts: DataFrame) -> DataFrame:
    """Return edges (``source``, ``target``) connecting all ``text`` values that differ by one code point.

    Each string gets one blocking key (``gap``) per wildcard position: between two characters, or in place of one.
    Two strings share a key if and only if they differ by one insertion, deletion or substitution. Each string is
    linked only to the minimum string in its block, which gives the same connected components as linking all pairs.
    """
    text, split_index = col("text"), col("cut")
    # Even indexes split between characters; odd indexes delete a character.
    prefix_length = shiftright(split_index, 1)
    prefix = left(text, prefix_length)
    suffix = substr(text, split_index - prefix_length + 1)
    blocking_keys = texts.select(
        text, explode(sequence(lit(0), 2 * length(text))).alias("cut")
    ).select(
        text,
        struct(
            prefix_length.alias("position"), concat(prefix, suffix).alias("around")
        ).alias("gap"),
    )
    edges = with_group_totals(blocking_keys, "gap", target=F.min(text))
    return edges.select(text.alias("source"), "target").filter("source != target")
