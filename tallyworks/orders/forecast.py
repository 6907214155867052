"""Daily demand forecasts per dish, based on its recent level and overall weekly seasonality."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    date_diff,
    date_sub,
    explode,
    get,
    greatest,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType

from tallyworks.functions.nulls import all_not_null, sum_or_zero
from tallyworks.functions.text import parse_number
from tallyworks.operators.evaluation import HoldoutMetric
from tallyworks.orders.messages import with_order_time
from tallyworks.plans.workspace import materialize

# Daily weights decay exponentially with a half-life of four weeks.
_DAILY_DECAY = 0.5 ** (1 / 28)

# Weighted volume at which a dish's own weekly seasonality and the pooled seasonality get equal weight.
_SEASONALITY_PRIOR_UNITS = 2000.0


def daily_demand(export: DataFrame) -> DataFrame:
    """Sum ``units`` by ``item_name`` and ``demand_date``, skipping lines where any of them is null or unparseable."""
    lines = with_order_time(export.filter(all_not_null("item_name")))
    grouped = lines.groupBy(
        "item_name", col("order_time").cast("date").alias("demand_date")
    )
    return grouped.agg(
        F.sum(parse_number(col("quantity"), DoubleType())).alias("units")
    ).filter(all_not_null("units"))


def forecast(
    history: DataFrame, last_day: datetime.date, horizon_days: int
) -> DataFrame:
    """Forecast ``horizon_days`` after ``last_day`` per dish from ``history``, the :func:`daily_demand` up to that day.

    ``forecast_units`` blends the dish's own weekday mean with its overall level times the seasonal factor pooled
    across all dishes. The higher its volume, the more weight its own mean gets. Recent weeks are weighted most,
    and days without orders count as zero. ``mean_units`` is the unweighted mean per calendar day.
    """
    weighted_units = col("units") * F.pow(
        lit(_DAILY_DECAY), date_diff(lit(last_day), "demand_date")
    )
    units_by_weekday = array(
        *(
            sum_or_zero(when(F.weekday("demand_date") == day, weighted_units))
            for day in range(7)
        )
    )
    first_day, pooled_units = history.agg(
        F.min("demand_date"), units_by_weekday
    ).first()
    calendar_days = (last_day - (first_day or last_day)).days + 1
    weights = [0.0] * 7
    for age in range(calendar_days):
        weights[(last_day.weekday() - age) % 7] += _DAILY_DECAY**age
    pooled_level = sum(pooled_units) / sum(weights)
    seasonal_factors = [
        units / weight / pooled_level if weight and pooled_level > 0 else 1.0
        for units, weight in zip(pooled_units, weights)
    ]

    dish_stats = history.groupBy("item_name").agg(
        units_by_weekday.alias("by_weekday"),
        greatest(F.sum(weighted_units), lit(0.0)).alias("volume"),
        (F.sum("units") / calendar_days).alias("mean_units"),
    )
    forecast_dates = sequence(
        date_add(lit(last_day), 1), date_add(lit(last_day), horizon_days)
    )
    weekday = F.weekday("demand_date")
    pooled_estimate = col("volume") / sum(weights) * get(lit(seasonal_factors), weekday)
    dish_estimate = coalesce(
        try_divide(get("by_weekday", weekday), get(lit(weights), weekday)),
        pooled_estimate,
    )
    dish_weight = col("volume") / (col("volume") + _SEASONALITY_PRIOR_UNITS)
    blended = greatest(
        dish_weight * dish_estimate + (1 - dish_weight) * pooled_estimate, lit(0.0)
    )
    return dish_stats.withColumn("demand_date", explode(forecast_dates)).select(
        "item_name", "demand_date", blended.alias("forecast_units"), "mean_units"
    )


def backtest(
    export: DataFrame, holdout_days: int = 14
) -> tuple[DataFrame, HoldoutMetric]:
    """Forecast the export's last ``holdout_days`` from the preceding history and compare with actual demand.

    The baseline forecast is each dish's mean per calendar day.
    """
    demand = materialize(daily_demand(export))
    train_end = (
        demand.agg(date_sub(F.max("demand_date"), holdout_days)).first()[0]
        or datetime.date.today()
    )
    is_train = col("demand_date") <= train_end
    predictions = (
        forecast(demand.filter(is_train), train_end, holdout_days)
        .join(demand.filter(~is_train), ["item_name", "demand_date"], "left")
        .withColumn("actual_units", zeroifnull("units"))
    )
    errors = predictions.agg(
        F.sum((col("forecast_units") - col("actual_units")) ** 2),
        F.sum((col("mean_units") - col("actual_units")) ** 2),
        count("*"),
    )
    metric = HoldoutMetric("total squared error", *errors.first())
    return (
        predictions.select(
            "item_name", "demand_date", "actual_units", "forecast_units"
        ),
        metric,
    )
