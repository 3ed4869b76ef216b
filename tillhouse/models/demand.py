"""Demand forecasting and discount elasticity."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from statistics import median

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_day
from tillhouse.functions.money import coalesce_zero, safe_divide, total
from tillhouse.plans.retail import open_retail
from tillhouse.reports.periods import FIRST_DAY
from tillhouse.sources.scratch import materialize

_SERIES_KEYS = ["category", "region"]
_YEAR = timedelta(weeks=52)
_LEVEL_DAYS = 91


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    train_from: date = FIRST_DAY,
    forecast_from: date = date(2026, 8, 4),
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast daily units per category and region, and return them alongside the actuals.

    Individual series are too noisy to estimate weekly and yearly seasonality, so the chain-wide total is
    forecast and allocated top-down by historical share. Both steps use medians to be robust to bulk orders.
    """
    days = [
        train_from + timedelta(n)
        for n in range((forecast_from - train_from).days + horizon_days)
    ]
    day = F.col("forecast_day")
    is_training = F.col("forecast_day") < forecast_from
    retail = open_retail(spark, data_dir)
    all_sales = (
        retail.with_order(retail.lines("category"), "region", "order_date")
        .groupBy(*_SERIES_KEYS, truncate_to_day("order_date").alias("forecast_day"))
        .agg(F.sum("quantity").alias("units"))
    )
    sales = materialize(all_sales.filter(day.between(days[0], days[-1])).dropna())
    total_units = dict(
        sales.filter(is_training).groupBy(day).agg(F.sum("units")).collect()
    )
    total_forecast = forecast_total(
        {d: total_units.get(d, 0) for d in days[:-horizon_days]}, days[-horizon_days:]
    )

    series = sales.filter(is_training).select(*_SERIES_KEYS).distinct()
    date_spine = series.withColumn(
        "forecast_day", F.explode(F.sequence(F.lit(days[0]), F.lit(days[-1])))
    )
    daily_sales = date_spine.join(sales, [*_SERIES_KEYS, "forecast_day"], "left")
    shares = (
        daily_sales.filter(is_training)
        .groupBy(
            *_SERIES_KEYS,
            F.floor(F.datediff(day, F.lit(forecast_from)) / 7).alias("week")
        )
        .agg(total("units").alias("units"))
        .withColumn(
            "share",
            safe_divide("units", F.sum("units").over(Window.partitionBy("week"))),
        )
        .groupBy(*_SERIES_KEYS)
        .agg(F.median("share").alias("share"))
    )
    forecast = F.lit(total_forecast)[F.datediff(day, F.lit(forecast_from))] * F.col(
        "share"
    )
    horizon = daily_sales.filter(~is_training).join(shares, _SERIES_KEYS)
    return horizon.select(
        *_SERIES_KEYS,
        day,
        coalesce_zero("units").alias("actual_units"),
        forecast.alias("forecast_units")
    )


def forecast_total(history: Mapping[date, int], days: Sequence[date]) -> list[float]:
    """Forecast a gap-free daily series as its recent level times weekday and yearly seasonal factors."""
    baseline = median(history.values())
    by_weekday = [
        [units for day, units in history.items() if day.weekday() == weekday]
        for weekday in range(7)
    ]
    weekday_factors = [
        median(units) / baseline if units and baseline else 1.0 for units in by_weekday
    ]

    def estimate_level(period: Sequence[date]) -> float:
        valid_days = [
            day for day in period if day in history and weekday_factors[day.weekday()]
        ]
        return (
            median(history[day] / weekday_factors[day.weekday()] for day in valid_days)
            if valid_days
            else 0.0
        )

    recent_days = sorted(history)[-_LEVEL_DAYS:]
    current_level = estimate_level(recent_days)
    prior_year_level = estimate_level([day - _YEAR for day in recent_days])

    def estimate_yearly_factor(day: date) -> float:
        seasonal_level = estimate_level(
            [day - _YEAR + timedelta(offset) for offset in range(-7, 8)]
        )
        return (
            seasonal_level / prior_year_level
            if seasonal_level and prior_year_level
            else 1.0
        )

    return [
        float(
            current_level * weekday_factors[day.weekday()] * estimate_yearly_factor(day)
        )
        for day in days
    ]


def discount_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate elasticity per category as the least-squares slope of log(quantity) on log(1 - discount).

    A negative elasticity means deeper discounts are associated with larger quantities. Lines with a null or
    out-of-range discount are excluded, and the slope is null for a category with only one discount value.
    """
    discount = F.col("discount")
    quantity = F.col("quantity")
    lines = (
        open_retail(spark, data_dir)
        .lines("category")
        .filter((discount >= 0) & (discount < 1))
    )
    x, y = F.log(1 - discount), F.log(quantity)
    # Compare min and max of the exact columns, since a constant's floating-point variance may not be exactly 0.
    discount_varies = F.min(discount) < F.max(discount)
    quantity_varies = F.min(quantity) < F.max(quantity)
    slope = F.when(
        discount_varies, F.when(quantity_varies, F.regr_slope(y, x)).otherwise(0.0)
    )
    return lines.groupBy("category").agg(
        F.count("*").alias("line_count"),
        slope.alias("elasticity"),
        (F.avg(y) - slope * F.avg(x)).alias("intercept"),
        F.when(discount_varies & quantity_varies, F.regr_r2(y, x)).alias("r_squared"),
    )
