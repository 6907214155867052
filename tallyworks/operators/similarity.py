"""An exact Jaccard self-join by prefix filtering (Xiao et al., 2008; Wang, Li and Feng, 2012)."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    explode,
    first,
    greatest,
    least,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
)

from tallyworks.operators.skew import grid_join, salted_join, with_group_totals
from tallyworks.plans.workspace import materialize

# Prefixes are long enough that a qualifying pair shares this many prefix items. Two matches rarely occur by chance.
_PREFIX_MATCHES = 2


def find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Find all pairs of ``sets`` (``id``, distinct non-null ``items``) with Jaccard similarity >= ``threshold``.

    Returns ``id_a`` < ``id_b``, the number of ``shared`` items and the ``similarity``. Identical sets are deduplicated
    before the search. Sets are joined only on their rarest items, so an item found in most sets yields no candidates.
    """
    content_hash = unhex(sha2(to_json(sort_array("items")), 224))
    hashed_sets = materialize(
        sets.filter(size("items") > 0).select(
            "id", content_hash.alias("content"), "items"
        )
    )
    distinct_sets = materialize(
        hashed_sets.groupBy("content").agg(
            first("items").alias("items"), F.count("*").alias("copies")
        )
    )

    duplicates = distinct_sets.filter(col("copies") > 1).select(
        "content", "content", size("items"), lit(1.0)
    )
    matches = materialize(
        _verify_candidates(
            materialize(_generate_candidates(distinct_sets, threshold)),
            distinct_sets,
            threshold,
        ).union(duplicates)
    )
    with_small_ids = materialize(
        grid_join(
            matches, hashed_sets.select(col("content").alias("small"), "id"), "small"
        )
    )
    large_ids = hashed_sets.select(
        col("content").alias("large"), col("id").alias("other_id")
    )
    pairs = grid_join(with_small_ids, large_ids, "large")
    return pairs.filter(
        (col("small") != col("large")) | (col("id") < col("other_id"))
    ).select(
        least("id", "other_id").alias("id_a"),
        greatest("id", "other_id").alias("id_b"),
        col("shared").cast("bigint"),
        "similarity",
    )


def _generate_candidates(distinct_sets: DataFrame, threshold: Fraction) -> DataFrame:
    set_items = distinct_sets.select("content", explode("items").alias("item"))
    rarest_first = (
        with_group_totals(set_items, "item", count=F.count("*"))
        .groupBy("content")
        .agg(sort_array(collect_list(struct("count", "item"))).alias("ordered"))
        .withColumn("size", size("ordered"))
    )
    prefix = F.slice("ordered", 1, _prefix_length(threshold).cast("int"))
    prefixes = materialize(
        rarest_first.select(
            "content", "size", posexplode(prefix).alias("position", "entry")
        )
        .filter(col("entry.count") > 1)
        .select("entry.item", "content", "size", "position")
    )

    # The smaller set of a pair must share a larger fraction of its items, so a shorter indexing prefix is enough.
    index_prefixes = prefixes.filter(
        col("position") < _prefix_length(2 * threshold / (1 + threshold))
    )
    prefix_matches = grid_join(
        index_prefixes.drop("position").toDF("item", "small", "small_size"),
        prefixes.drop("position").toDF("item", "large", "large_size"),
        "item",
    )
    small_size = col("small_size")
    large_size = col("large_size")
    is_ordered = (small_size < large_size) | (
        (small_size == large_size) & (col("small") < col("large"))
    )
    min_matches = least(
        _ceil_fraction(small_size + large_size, threshold / (1 + threshold)),
        lit(_PREFIX_MATCHES),
    )
    return (
        prefix_matches.filter(
            is_ordered & (small_size >= _ceil_fraction(large_size, threshold))
        )
        .groupBy("small", "large", min_matches.alias("needed"))
        .count()
        .filter(col("count") >= col("needed"))
    )


def _verify_candidates(
    candidates: DataFrame, distinct_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    items_by_hash = distinct_sets.select("content", "items")
    pairs = candidates
    for side in ("small", "large"):
        pairs = salted_join(
            pairs,
            items_by_hash.toDF(side, f"{side}_items"),
            side,
            hot_keys_from=candidates,
        )
    overlap = size(array_intersect("small_items", "large_items"))
    union_size = size("small_items") + size("large_items") - overlap
    return pairs.filter(overlap >= _ceil_fraction(union_size, threshold)).select(
        "small",
        "large",
        overlap.alias("shared"),
        (overlap / union_size).alias("similarity"),
    )


def _prefix_length(overlap_fraction: Fraction) -> Column:
    return col("size") - _ceil_fraction(col("size"), overlap_fraction) + _PREFIX_MATCHES


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Return ``ceil(count * fraction)``, multiplying before dividing to keep the result exact."""
    return ceil(count.cast("bigint") * fraction.numerator / fraction.denominator)
