"""Level-wise frequent itemset mining.

FP-growth would collect all baskets containing an item in one task's memory. Here the baskets stay in their
partitions: each pass scans them, extends only the itemsets already found frequent, and shuffles only counts.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, posexplode, size

from tallyworks.plans.workspace import materialize

# Each pass recomputes the joins of earlier passes, so the remaining baskets are materialized periodically.
_PASSES_PER_TABLE = 4


def frequent_itemsets(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Return every itemset (``items``) found in at least ``min_baskets`` baskets, with its support (``baskets``).

    Each input row has a sorted array of distinct ``items`` and the number of ``copies`` of that basket.
    """
    prefixes = baskets.select(
        F.slice("items", 1, 0).alias("items"), col("items").alias("later"), "copies"
    )
    levels: list[DataFrame] = []
    while not levels or not levels[-1].isEmpty():
        candidates = prefixes.select(
            "*", posexplode("later").alias("position", "item")
        ).select(
            concat("items", array("item")).alias("items"),
            F.slice("later", col("position") + 2, size("later")).alias("later"),
            "copies",
        )
        support_counts = candidates.groupBy("items").agg(
            F.sum("copies").alias("baskets")
        )
        levels.append(materialize(support_counts.filter(col("baskets") >= min_baskets)))
        prefixes = candidates.join(levels[-1], "items", "left_semi")
        if len(levels) % _PASSES_PER_TABLE == 0:
            prefixes = materialize(prefixes.filter(size("later") > 0))
    return reduce(DataFrame.union, levels)
