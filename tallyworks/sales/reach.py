"""Approximate distinct counts of orders and buyers, using HyperLogLog sketches that can be stored and merged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

from tallyworks.functions.nulls import all_not_null
from tallyworks.session import session_settings, get_unset_defaults
from tallyworks.sources.tables import store_table

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# By default, Spark falls back to sort-based aggregation beyond 128 groups per task.
_HASH_AGGREGATE_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048"
}


def write_sketches(orders: DataFrame, output_dir: str) -> DataFrame:
    """Write HLL sketches of order numbers and buyer phone numbers per country and year to a new ``output_dir``."""
    sketches = (
        orders.filter(all_not_null("country", "year_id"))
        .groupBy("country", "year_id")
        .agg(
            _hll_sketch("ordernumber").alias("orders"),
            _hll_sketch("phone").alias("buyers"),
        )
    )
    spark = orders.sparkSession
    with session_settings(spark, get_unset_defaults(spark, _HASH_AGGREGATE_CONF)):
        return store_table(sketches, output_dir)


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and buyers per country and year, and per country across all years (null ``year_id``)."""
    return sketches.groupingSets(
        [["country", "year_id"], ["country"]], "country", "year_id"
    ).agg(
        hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
    )


def _hll_sketch(col_name: str) -> Column:
    # Hash values first because the sketch would otherwise ignore empty strings.
    return hll_sketch_agg(
        when(col(col_name).isNotNull(), xxhash64(col_name)), _HLL_LG_CONFIG_K
    )
