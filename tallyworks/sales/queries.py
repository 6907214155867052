"""Sales jobs and reports that run on the staged tables in ``sf_dir``."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyworks.functions.nulls import all_not_null
from tallyworks.plans.workspace import new_scratch_path
from tallyworks.sales import corrections, deal_size, loading, reach, reports
from tallyworks.sales.restatements import MonthlySales
from tallyworks.sources.tables import read_table

logger = logging.getLogger(__name__)


def _read_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "sales_orders")


def _read_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "sales_csv_lines")


def _prepare_landing_folder(spark: SparkSession, sf_dir: str) -> str:
    landing = new_scratch_path(spark, "sales-landing")
    loading.write_landing_files(_read_lines(spark, sf_dir), landing)
    return landing


def sales_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Total sales of each year."""
    return reports.sales_totals(_read_orders(spark, sf_dir), "year_id")


def sales_by_quarter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return total sales by year and quarter."""
    return reports.sales_totals(_read_orders(spark, sf_dir), "year_id", "qtr_id")


def sales_by_city_quarter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return total sales by city and quarter, aggregated across all years."""
    return reports.sales_totals(_read_orders(spark, sf_dir), "city", "qtr_id")


def sales_by_city_year_quarter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return total sales by city, year and quarter."""
    return reports.sales_totals(
        _read_orders(spark, sf_dir), "city", "year_id", "qtr_id"
    )


def top_product_by_quantity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the product with the highest total quantity ordered."""
    return reports.top_product_by_quantity(_read_orders(spark, sf_dir))


def top_product_by_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the product with the most distinct orders."""
    return reports.top_product_by_orders(_read_orders(spark, sf_dir))


def weakest_quarter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the quarter with the lowest sales, aggregated across all years."""
    return reports.bottom_by_sales(_read_orders(spark, sf_dir), "qtr_id")


def weakest_year_quarter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the year and quarter with the lowest sales, excluding rows with a null year, quarter or amount."""
    valid_orders = _read_orders(spark, sf_dir).filter(
        all_not_null("year_id", "qtr_id", "sales")
    )
    return reports.bottom_by_sales(valid_orders, "year_id", "qtr_id")


def country_sales_extremes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the countries with the highest and lowest sales."""
    return reports.country_extremes(_read_orders(spark, sf_dir))


def best_month_per_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the month with the most units sold in each year, including ties."""
    return reports.best_months(_read_orders(spark, sf_dir))


def sales_geography_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up line counts, order counts and sales by territory, country and city, with subtotals and a grand total."""
    return reports.geography_rollup(_read_orders(spark, sf_dir))


def product_line_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly sales per product line, with year-to-date totals and year-over-year ratios."""
    return reports.product_line_growth(_read_orders(spark, sf_dir))


def product_revenue_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank products by sales and assign ABC classes by cumulative share."""
    return reports.revenue_classes(_read_orders(spark, sf_dir))


def buyer_cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly retention and sales for buyer cohorts defined by first purchase month."""
    return reports.cohort_retention(_read_orders(spark, sf_dir))


def approx_orders_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct orders and buyers per country, by year and overall, from stored HyperLogLog sketches."""
    return reach.estimate_distinct_counts(
        reach.write_sketches(
            _read_orders(spark, sf_dir), new_scratch_path(spark, "sales-reach")
        )
    )


def deal_size_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict deal sizes for the latest year's order lines with a model trained on earlier years."""
    predictions, metric = deal_size.score_latest_year(
        _read_orders(spark, sf_dir), new_scratch_path(spark, "deal-size-model")
    )
    logger.info("Deal size: %s", metric)
    return predictions


def sales_csv_to_orc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the landed sales files into an ORC table and return it. Malformed numbers become null."""
    return loading.load_new_files(
        spark, _prepare_landing_folder(spark, sf_dir), new_scratch_path(spark, "sales")
    )


def sales_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the sales job end to end: load landed files into the ORC table and build the report."""
    return loading.run_sales_job(
        spark, _prepare_landing_folder(spark, sf_dir), new_scratch_path(spark, "sales")
    )


def sales_csv_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse valid sales lines, quarantine invalid ones and return each line's verdict."""
    return corrections.validate_and_quarantine(
        _read_lines(spark, sf_dir), new_scratch_path(spark, "sales-screening")
    )


def sales_corrections_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the latest delivery of each landed order line and return the updated sales history."""
    history = corrections.SalesHistory(spark, new_scratch_path(spark, "sales-history"))
    history.start_from(_read_orders(spark, sf_dir))
    history.merge(_read_lines(spark, sf_dir))
    return history.read()


def sales_monthly_restatements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a change log of monthly line counts and sales for each delivered file."""
    monthly_sales = MonthlySales(spark, new_scratch_path(spark, "monthly-sales"))
    monthly_sales.start_from(_read_orders(spark, sf_dir))
    monthly_sales.apply(_read_lines(spark, sf_dir))
    return monthly_sales.log()
