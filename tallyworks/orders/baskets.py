"""Market basket analysis of dishes ordered together. A basket is the set of distinct dishes in one order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from tallyworks.functions.nulls import all_not_null
from tallyworks.operators.itemsets import frequent_itemsets
from tallyworks.operators.skew import salted_join
from tallyworks.plans.workspace import materialize
from tallyworks.session import get_shuffle_parallelism

_DISHES_PER_BLOCK = 300


def mine_pair_rules(export: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Compute confidence and lift, in both directions, for dish pairs found in at least ``min_baskets`` baskets.

    Counts are exact, but pairs are never generated from the most expensive baskets. A frequent pair must also
    occur outside the ``min_baskets - 1`` largest baskets, so those only add support to pairs found elsewhere.
    Infrequent dishes are pruned first, and identical baskets are collapsed into one weighted basket.
    """
    basket_items = materialize(_basket_items(export))
    total_baskets = _count_baskets(basket_items)
    dishes = materialize(_frequent_dishes(basket_items, min_baskets))
    frequent_items = salted_join(basket_items, dishes, "item_name").select(
        "order_number", "dish"
    )

    largest_baskets = (
        frequent_items.groupBy("order_number")
        .count()
        .orderBy(desc("count"), "order_number")
        .take(min_baskets)
    )
    in_largest = col("order_number").isin(
        [basket.order_number for basket in largest_baskets[:-1]]
    )
    memberships = (
        frequent_items.filter(in_largest)
        .groupBy("dish")
        .agg(collect_list("order_number").alias("largest"))
    )
    details = dishes.join(memberships, "dish", "left").select(
        "dish", "item_name", "holders", "largest"
    )
    other_details = details.toDF(
        "other_dish", "other_item", "other_holders", "other_largest"
    )

    # These joins are not skewed: after aggregation, a dish has at most one row per other dish on the menu.
    pairs = (
        _count_pairs(frequent_items.filter(~in_largest))
        .join(details, "dish")
        .join(other_details, "other_dish")
    )
    support_in_largest = zeroifnull(
        array_size(array_intersect("largest", "other_largest"))
    )
    frequent_pairs = pairs.withColumn(
        "baskets", col("baskets") + support_in_largest
    ).filter(col("baskets") >= min_baskets)

    rules = [
        _rule_struct("item_name", "other_item", "holders"),
        _rule_struct("other_item", "item_name", "other_holders"),
    ]
    lift = col("baskets") / col("holders") * total_baskets / col("other_holders")
    return frequent_pairs.withColumn("lift", lift).select(inline(array(*rules)))


def mine_frequent_itemsets(
    export: DataFrame, min_baskets: int = 5, support_divisor: int = 200
) -> DataFrame:
    """Find itemsets of any size in at least ``min_baskets`` baskets and ``1 / support_divisor`` of all baskets."""
    basket_items = materialize(_basket_items(export))
    min_support = max(min_baskets, -(-_count_baskets(basket_items) // support_divisor))
    frequent_items = salted_join(
        basket_items,
        _frequent_dishes(basket_items, min_support),
        "item_name",
        "left_semi",
    )
    baskets = materialize(
        _distinct_baskets(frequent_items.withColumnRenamed("item_name", "dish"))
    )
    itemsets = frequent_itemsets(
        baskets.withColumnRenamed("dishes", "items"), min_support
    )
    return itemsets.select(
        col("items").alias("dishes"), size("items").alias("set_size"), "baskets"
    )


def _rule_struct(antecedent: str, consequent: str, antecedent_support: str) -> Column:
    confidence = (col("baskets") / col(antecedent_support)).alias("confidence")
    return struct(
        col(antecedent).alias("item_name"),
        col(consequent).alias("other_item"),
        "baskets",
        confidence,
        "lift",
    )


def _basket_items(export: DataFrame) -> DataFrame:
    return (
        export.filter(all_not_null("order_number", "item_name"))
        .select("order_number", "item_name")
        .distinct()
    )


def _count_baskets(basket_items: DataFrame) -> int:
    return basket_items.agg(count_distinct("order_number")).first()[0]


def _frequent_dishes(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return frequent dishes with their support (``holders``) and an ID (``dish``) that is stable once materialized."""
    support_counts = basket_items.groupBy("item_name").agg(count("*").alias("holders"))
    return support_counts.filter(col("holders") >= min_baskets).withColumn(
        "dish", monotonically_increasing_id()
    )


def _distinct_baskets(frequent_items: DataFrame) -> DataFrame:
    """Return each distinct basket as a sorted ``dishes`` array, bounded by menu size, with its count in ``copies``."""
    baskets = frequent_items.groupBy("order_number").agg(
        sort_array(collect_list("dish")).alias("dishes")
    )
    return baskets.groupBy("dishes").agg(count("*").alias("copies"))


def _count_pairs(frequent_items: DataFrame) -> DataFrame:
    """Count the baskets containing each pair of dishes, where ``dish < other_dish``.

    Each basket is split into blocks (usually just one), and the block pairs are repartitioned across tasks.
    Dish pairs are aggregated map-side, so only one row per task and pair is shuffled.
    """

    def explode_block_starts(start: Column) -> Column:
        return explode(sequence(start, size("dishes"), lit(_DISHES_PER_BLOCK)))

    block_starts = _distinct_baskets(frequent_items).withColumn(
        "first", explode_block_starts(lit(1))
    )
    block_pairs = block_starts.withColumn(
        "second", explode_block_starts(col("first"))
    ).select(
        "copies",
        *(
            F.slice("dishes", col(name), _DISHES_PER_BLOCK).alias(name)
            for name in ("first", "second")
        )
    )
    repartitioned = block_pairs.repartition(
        get_shuffle_parallelism(frequent_items.sparkSession), "first", "second"
    )
    pairs = repartitioned.withColumn("dish", explode("first")).withColumn(
        "other_dish", explode("second")
    )
    return (
        pairs.filter("dish < other_dish")
        .groupBy("dish", "other_dish")
        .agg(F.sum("copies").alias("baskets"))
    )
