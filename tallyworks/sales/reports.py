"""Reports on order lines with the ``sales_orders`` schema.

Unless a report says otherwise, rows are included regardless of status and null keys form their own group.
Null totals rank lowest; single-row results break ties by the smallest key.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    floor,
    grouping_id,
    lit,
    pmod,
    try_divide,
    when,
)

from tallyworks.functions.nulls import all_not_null
from tallyworks.operators.running import with_prefix_sums
from tallyworks.operators.selection import top_n_per_group
from tallyworks.plans.workspace import materialize

# A product's ABC class is based on the cumulative sales share of the products ranked above it.
CLASS_A_THRESHOLD = 0.8
CLASS_B_THRESHOLD = 0.95


def sales_totals(orders: DataFrame, *keys: str) -> DataFrame:
    """Return ``total_sales`` grouped by ``keys``."""
    return orders.groupBy(*keys).agg(F.sum("sales").alias("total_sales"))


def quantity_totals(orders: DataFrame, *keys: str) -> DataFrame:
    """Return ``total_quantity`` grouped by ``keys``."""
    return orders.groupBy(*keys).agg(F.sum("quantityordered").alias("total_quantity"))


def top_by_sales(orders: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and return the single group with the highest sales."""
    return (
        sales_totals(orders, *keys)
        .orderBy(desc_nulls_last("total_sales"), *keys)
        .limit(1)
    )


def bottom_by_sales(orders: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and return the single group with the lowest sales."""
    return (
        sales_totals(orders, *keys)
        .orderBy(asc_nulls_first("total_sales"), *keys)
        .limit(1)
    )


def country_extremes(orders: DataFrame) -> DataFrame:
    """Return the countries with the highest (``max``) and lowest (``min``) sales."""
    top_country = top_by_sales(orders, "country").select(
        lit("max").alias("extreme"), "*"
    )
    return top_country.union(bottom_by_sales(orders, "country").select(lit("min"), "*"))


def top_product_by_quantity(orders: DataFrame) -> DataFrame:
    """Return the product with the highest total quantity ordered."""
    return (
        quantity_totals(orders, "productcode")
        .orderBy(desc_nulls_last("total_quantity"), "productcode")
        .limit(1)
    )


def top_product_by_orders(orders: DataFrame) -> DataFrame:
    """Return the product with the most distinct orders, excluding rows with a null product code or order number."""
    return (
        orders.filter(all_not_null("productcode", "ordernumber"))
        .groupBy("productcode")
        .agg(count_distinct("ordernumber").alias("order_count"))
        .orderBy(desc("order_count"), "productcode")
        .limit(1)
    )


def best_months(orders: DataFrame) -> DataFrame:
    """Return the month with the most units sold in each year, including ties."""
    monthly_totals = quantity_totals(orders, "year_id", "month_id")
    return top_n_per_group(
        monthly_totals, ["year_id"], [desc_nulls_last("total_quantity")], 1
    ).drop("place")


def build_sales_report(orders: DataFrame) -> DataFrame:
    """Build the standard sales report in long format: ``question``, its grouping keys and ``total``."""
    # All metrics except top_product use this aggregate, whose size does not grow with the number of orders.
    grouped = orders.groupBy("year_id", "qtr_id", "month_id", "country", "city")
    summary = materialize(
        grouped.agg(*(F.sum(name).alias(name) for name in ("sales", "quantityordered")))
    )
    metrics = {
        "year": sales_totals(summary, "year_id"),
        "quarter": sales_totals(summary, "year_id", "qtr_id"),
        "city_quarter": sales_totals(summary, "city", "qtr_id"),
        "min_quarter": bottom_by_sales(summary, "qtr_id"),
        "max_country": top_by_sales(summary, "country"),
        "min_country": bottom_by_sales(summary, "country"),
        "top_product": top_product_by_quantity(orders),
        "best_month": best_months(summary),
    }
    column_mapping = {
        "city": "label",
        "country": "label",
        "productcode": "label",
        "total_sales": "total",
        "total_quantity": "total",
    }
    labelled_metrics = (
        metric_df.withColumnsRenamed(column_mapping).withColumn(
            "question", lit(metric_name)
        )
        for metric_name, metric_df in metrics.items()
    )
    report = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_metrics
    )
    return report.select("question", "year_id", "qtr_id", "month_id", "label", "total")


def geography_rollup(orders: DataFrame) -> DataFrame:
    """Roll up lines, distinct orders and sales by city (``depth`` 3), country (2), territory (1) and overall (0)."""
    geo_cols = ["territory", "country", "city"]
    # Pre-aggregate by order because the rollup duplicates each input row once per level.
    per_order = orders.groupBy(*geo_cols, "ordernumber").agg(
        count("*").alias("lines"), F.sum("sales").alias("sales")
    )
    rolled_up = per_order.rollup(*geo_cols).agg(
        (len(geo_cols) - bit_count(grouping_id())).alias("depth"),
        F.sum("lines").alias("line_count"),
        count_distinct("ordernumber").alias("order_count"),
        F.sum("sales").alias("total_sales"),
    )
    return rolled_up.select(
        "depth", *geo_cols, "line_count", "order_count", "total_sales"
    )


def product_line_growth(orders: DataFrame) -> DataFrame:
    """Return monthly sales per product line, with year-to-date totals and year-over-year ratios."""
    valid_orders = orders.filter(all_not_null("year_id", "month_id", "sales"))
    monthly_totals = sales_totals(valid_orders, "productline", "year_id", "month_id")
    ytd_window = Window.partitionBy("productline", "year_id").orderBy("month_id")
    prior_year_window = (
        Window.partitionBy("productline", "month_id")
        .orderBy(col("year_id").cast("bigint"))
        .rangeBetween(-1, -1)
    )
    return monthly_totals.select(
        "*",
        F.sum("total_sales").over(ytd_window).alias("year_to_date"),
        try_divide("total_sales", F.sum("total_sales").over(prior_year_window)).alias(
            "prior_year_ratio"
        ),
    )


def revenue_classes(orders: DataFrame) -> DataFrame:
    """Rank products with positive sales and assign ABC classes by cumulative share."""
    products = sales_totals(
        orders.filter(all_not_null("productcode")), "productcode"
    ).filter(col("total_sales") > 0)
    ranked = with_prefix_sums(
        products,
        [desc("total_sales"), "productcode"],
        products_before=lit(1),
        sales_before=col("total_sales"),
    )
    grand_total = ranked.agg(F.sum("total_sales")).scalar()
    preceding_share = col("sales_before") / col("all_sales")
    return ranked.withColumn("all_sales", grand_total).select(
        "productcode",
        "total_sales",
        (col("products_before") + 1).alias("place"),
        ((col("sales_before") + col("total_sales")) / col("all_sales")).alias(
            "cumulative_share"
        ),
        when(preceding_share < CLASS_A_THRESHOLD, "A")
        .when(preceding_share < CLASS_B_THRESHOLD, "B")
        .otherwise("C")
        .alias("revenue_class"),
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Return monthly retention and sales by first purchase month cohort, identifying buyers by phone number.

    Rows are pre-aggregated by buyer and month, so each window partition has at most one row per month.
    """
    valid_orders = orders.filter(
        all_not_null("phone", "year_id") & col("month_id").between(1, 12)
    )
    month_index = (col("year_id").cast("bigint") * 12 + col("month_id") - 1).alias(
        "month"
    )
    cohort = col("cohort")
    active_buyers = col("active_buyers")
    cohort_activity = (
        valid_orders.groupBy("phone", month_index)
        .agg(F.sum("sales").alias("sales"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("phone")))
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_buyers"), F.sum("sales").alias("total_sales"))
        .withColumn(
            "cohort_buyers", F.max(active_buyers).over(Window.partitionBy("cohort"))
        )
    )
    return cohort_activity.select(
        floor(cohort / 12).cast("int").alias("cohort_year"),
        (pmod(cohort, lit(12)) + 1).cast("int").alias("cohort_month"),
        (col("month") - cohort).alias("months_since"),
        "cohort_buyers",
        active_buyers,
        (active_buyers / col("cohort_buyers")).alias("retention"),
        "total_sales",
    )
