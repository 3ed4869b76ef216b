"""Generate synthetic exports that match the real data's quality flag rates and contain no personal data."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import coalesce_zero, safe_divide
from tillhouse.operators.frames import literal_columns, union_by_name
from tillhouse.plans.retail import RetailModel, open_retail
from tillhouse.session import run_concurrently
from tillhouse.sources.exports import write_exports
from tillhouse.sources.schemas import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    RETURNS,
    STORES,
)
from tillhouse.sources.scratch import materialize, scratch_path
from tillhouse.sources.synthetic import Rates, TableSizes, generate_exports


def measure_rates(retail: RetailModel) -> DataFrame:
    """Return the number of ``rows`` evaluated and the observed ``rate`` for each field of ``Rates``."""

    def compute_rates(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
        results = (
            F.struct(
                *literal_columns(trait=name),
                F.count("*").alias("rows"),
                coalesce_zero(
                    safe_divide(F.count_if(condition), F.count("*")), "double"
                ).alias("rate"),
            )
            for name, condition in conditions.items()
        )
        return df.agg(F.array(*results).alias("results")).select(F.inline("results"))

    line_conditions = {
        "negative_quantity": F.col("is_negative_quantity"),
        "negative_price": F.col("is_negative_price"),
        "unknown_product": F.col("is_orphaned_product"),
        "discounted": F.col("discount") > 0,
    }
    payment_conditions = {
        "settled_before_payment": ~F.col("is_valid_settlement_sequence"),
        "negative_payment": F.col("amount") < 0,
    }
    return union_by_name(
        [
            compute_rates(
                retail.raw(CUSTOMERS),
                {
                    "null_email": F.isnull("email"),
                    "null_tier": F.isnull("loyalty_tier"),
                },
            ),
            compute_rates(retail.validated_lines(), line_conditions),
            compute_rates(retail.validated_payments(), payment_conditions),
            compute_rates(
                retail.matched_returns(), {"orphaned_return": F.col("is_orphaned")}
            ),
        ]
    )


def synthetic_twin(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 42
) -> DataFrame:
    """Write synthetic exports that match the real silver flag rates, and return a comparison of the rates.

    The synthetic dataset is meant for load and alert testing of the flags. It has as many customers, products,
    stores, orders, lines and returns as the source, but a single snapshot, one payment per order, no duplicate
    rows and no unparseable dates, so it is not suitable for testing the SCD2 histories.

    ``output`` must be a new directory and defaults to one in ``spark.checkpoint.dir``.
    """
    retail = open_retail(spark, data_dir)
    dfs_to_count = {
        table.name: retail.keys(table)
        for table in (CUSTOMERS, PRODUCTS, STORES, ORDERS)
    }
    dfs_to_count |= {table.name: retail.raw(table) for table in (ORDER_ITEMS, RETURNS)}
    real_rates, *counts = run_concurrently(
        spark,
        [
            partial(materialize, measure_rates(retail)),
            *(df.count for df in dfs_to_count.values()),
        ],
    )
    sizes = TableSizes(**dict(zip(dfs_to_count, counts)))
    rates = Rates(**dict(real_rates.select("trait", "rate").collect()))
    synthetic_dir = write_exports(
        spark,
        generate_exports(spark, sizes, rates, seed),
        output or scratch_path(spark, "twin"),
    )
    synthetic_rates = measure_rates(RetailModel(spark, synthetic_dir)).toDF(
        "trait", "twin_rows", "twin_rate"
    )
    return real_rates.toDF("trait", "real_rows", "real_rate").join(
        synthetic_rates, "trait"
    )
