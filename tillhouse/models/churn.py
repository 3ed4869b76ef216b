"""Customer churn prediction."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_day
from tillhouse.models.probability import fit_logistic_regression
from tillhouse.operators.scd2 import is_usable
from tillhouse.plans.history import CUSTOMER_HISTORY
from tillhouse.plans.retail import open_retail
from tillhouse.sources.schemas import CUSTOMERS
from tillhouse.sources.scratch import materialize

_RECENT_DAYS = (30, 90, 180, 360)


def customer_churn_model(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = date(2026, 6, 1),
    horizon_days: int = 92,
) -> DataFrame:
    """Predict churn (no orders in the ``horizon_days`` from ``cut_off``) for each customer with prior orders.

    The model is trained on features as of one horizon before the cut-off, where labels are already known,
    and then scores the same features as of the cut-off.
    """
    retail = open_retail(spark, data_dir)
    first_snapshots = (
        retail.bronze(CUSTOMERS)
        .filter(is_usable(CUSTOMER_HISTORY))
        .groupBy("customer_id")
        .agg(F.min("snapshot_date").alias("known_since"))
    )
    customers = materialize(
        retail.orders("customer_id", "order_date")
        .groupBy("customer_id")
        .agg(
            _order_stats_as_of(cut_off - timedelta(horizon_days), horizon_days).alias(
                "then"
            ),
            _order_stats_as_of(cut_off, horizon_days).alias("now"),
        )
        .join(first_snapshots, "customer_id")
    )
    has_prior_orders = F.col("prior_orders") > 0
    training_df = (
        customers.filter(F.col("known_since") < cut_off)
        .select("then.*")
        .filter(has_prior_orders)
    )
    probability = fit_logistic_regression(
        training_df, _build_features(horizon_days), "churned"
    )
    scoring_df = customers.select("customer_id", "now.*").filter(has_prior_orders)
    return scoring_df.select(
        "customer_id", "prior_orders", "churned", probability.alias("churn_probability")
    )


def _order_stats_as_of(day: date, horizon_days: int) -> Column:
    """Aggregate a customer's order statistics before ``day`` and the churn label for the horizon starting on it."""
    days_ago = F.datediff(F.lit(day), truncate_to_day("order_date"))
    prior_order_age = F.when(days_ago > 0, days_ago)
    return F.struct(
        F.count(prior_order_age).alias("prior_orders"),
        F.min(prior_order_age).alias("silent_days"),
        F.max(prior_order_age).alias("tenure_days"),
        *(
            F.count_if(prior_order_age <= days).alias(f"orders_{days}d")
            for days in _RECENT_DAYS
        ),
        (F.count_if(days_ago.between(1 - horizon_days, 0)) == 0).alias("churned"),
    )


def _build_features(horizon_days: int) -> dict[str, Column]:
    daily_rate = F.col("prior_orders") / (F.col("tenure_days") + horizon_days)
    return {
        "silence": F.log("silent_days"),
        "silent_horizons": F.col("silent_days") / horizon_days,
        "pace": F.log(daily_rate),
        "orders_missed": F.log1p(daily_rate * F.col("silent_days")),
        "chance_of_a_lull": F.exp(-daily_rate * horizon_days),
        **{f"recent_{days}": F.log1p(f"orders_{days}d") for days in _RECENT_DAYS},
    }
