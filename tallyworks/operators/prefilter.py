"""Bitmap prefiltering to avoid shuffling rows that cannot match in a join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum number of 64-bit words in the bitmap. This bounds the broadcast size regardless of the number of keys.
FILTER_WORDS = 1 << 20


def with_may_match(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Add a ``may_match`` flag that is true if the row's ``key`` may occur in ``keys``.

    Each key sets one bit in a hashed bitmap. False positives increase as it fills; there are no false negatives.
    """
    key_hash = xxhash64(key)
    word_index = pmod(shiftright(key_hash, 6), lit(FILTER_WORDS))
    bitmap = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(_bit_mask(key_hash)).alias("_bits")
    )
    joined = rows.join(broadcast(bitmap), word_index == col("_word"), "left")
    is_set = coalesce(col("_bits").bitwiseAND(_bit_mask(key_hash)) != 0, lit(False))
    return joined.withColumn("may_match", is_set).drop("_word", "_bits")


def bitmap_filtered_join(
    rows: DataFrame, few: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner join or any type of left join, shuffling only the ``rows`` that may match ``few``.

    ``few`` can be any size, since only its bitmap is broadcast. For join types that keep unmatched rows, ``rows`` is
    scanned a second time so that the filtered-out rows bypass the shuffle.
    """
    flagged = with_may_match(rows, few, key)
    joined = (
        flagged.filter("may_match").drop("may_match").join(few.hint("merge"), key, how)
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        flagged.filter(~col("may_match")).drop("may_match"), allowMissingColumns=True
    )


def _bit_mask(key_hash: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
