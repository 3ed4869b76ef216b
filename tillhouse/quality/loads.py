"""Data quality checks over time: defect rates and volumes per nightly load, late arrivals and out-of-order events."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_literal, truncate_to_day, truncate_to_month
from tillhouse.functions.money import coalesce_zero, safe_divide, total
from tillhouse.operators.frames import (
    add_pushdown_barrier,
    literal_columns,
    union_by_name,
)
from tillhouse.operators.lookup import lookup
from tillhouse.plans.retail import RetailModel, open_retail
from tillhouse.sources.schemas import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    RETURNS,
    TRANSACTIONS,
    SourceTable,
)
from tillhouse.sources.scratch import materialize


def _defect_checks(retail: RetailModel) -> dict[str, tuple[DataFrame, Column]]:
    """Map each check name to its input DataFrame and failure condition. A null result means unknown."""
    return {
        "invalid_line": (retail.validated_lines(), ~F.col("is_valid")),
        "bad_settlement": (
            retail.validated_payments(),
            ~F.col("is_valid_settlement_sequence"),
        ),
        "orphaned_return": (retail.matched_returns(), F.col("is_orphaned")),
        "undated_order": (retail.bronze(ORDERS), F.isnull("order_date")),
    }


def dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid lines, out-of-order settlements, orphaned returns and undated orders.

    Rows for which a check evaluates to null are counted separately from the bad rows.
    """
    counts = union_by_name(
        df.agg(
            *literal_columns(check_name=name),
            F.count("*").alias("row_count"),
            F.count_if(is_bad).alias("bad_rows"),
            F.count_if(is_bad.isNull()).alias("unknown_rows"),
        )
        for name, (df, is_bad) in _defect_checks(open_retail(spark, data_dir)).items()
    )
    return counts.withColumn("bad_rate", safe_divide("bad_rows", "row_count"))


def dq_daily_defect_alerts(
    spark: SparkSession,
    data_dir: str,
    baseline_days: int = 28,
    factor: int = 2,
    min_bad_rows: int = 5,
) -> DataFrame:
    """Compute defect rates per nightly load and flag spikes against a rolling baseline.

    Returns one row per check and load. A load is flagged if its rate exceeds ``factor`` times the overall rate
    of the preceding ``baseline_days``; ``min_bad_rows`` suppresses false positives on small loads.
    """
    check_results = union_by_name(
        df.select(
            *literal_columns(check_name=name), "load_date", is_bad.alias("is_bad")
        )
        for name, (df, is_bad) in _defect_checks(open_retail(spark, data_dir)).items()
    )
    load_counts = check_results.groupBy("check_name", "load_date").agg(
        F.count("*").alias("row_count"), F.count_if("is_bad").alias("bad_rows")
    )
    baseline_window = (
        Window.partitionBy("check_name")
        .orderBy(F.unix_date("load_date"))
        .rangeBetween(-baseline_days, -1)
    )
    baseline_bad_rows = F.sum("bad_rows").over(baseline_window)
    baseline_rows = F.sum("row_count").over(baseline_window)
    # Cross-multiply as decimals: doubles could misclassify an exact tie, and bigints could overflow.
    decimal_type = "decimal(20,0)"
    exceeds_threshold = F.col("bad_rows").cast(decimal_type) * baseline_rows > (
        factor * baseline_bad_rows
    ).cast(decimal_type) * F.col("row_count")
    return load_counts.withColumns(
        {
            "bad_rate": safe_divide("bad_rows", "row_count"),
            "baseline_rate": safe_divide(baseline_bad_rows, baseline_rows),
            "alert": F.coalesce(
                (F.col("bad_rows") >= min_bad_rows) & exceeds_threshold, F.lit(False)
            ),
        }
    )


def dq_load_volumes(
    spark: SparkSession,
    data_dir: str,
    baseline_weeks: int = 4,
    factor: int = 2,
    min_difference: int = 20,
) -> DataFrame:
    """Count rows per table and load date, flagging missing loads, drops and spikes against the weekday baseline.

    A missing load has no rows for the other checks to inspect, so the result includes every date from a
    table's first load to the latest load of any table.
    """
    retail = open_retail(spark, data_dir)
    load_counts = materialize(
        union_by_name(
            retail.raw(table)
            .groupBy(*literal_columns(table_name=table.name), "load_date")
            .count()
            for table in TRANSACTIONS
        )
    )
    last_load = day_literal(load_counts.agg(F.max("load_date")).first()[0] or date.min)
    first_loads = load_counts.groupBy("table_name").agg(
        F.min("load_date").alias("first_load")
    )
    date_spine = first_loads.select(
        "table_name", F.explode(F.sequence("first_load", last_load)).alias("load_date")
    )

    row_count = coalesce_zero("count")
    baseline_rows = F.col("usual_rows")
    weekday_window = Window.partitionBy("table_name", F.weekday("load_date")).orderBy(
        "load_date"
    )
    status = (
        F.when((row_count == 0) & (baseline_rows > 0), "missing")
        .when(F.abs(row_count - baseline_rows) < min_difference, "ok")
        .when(row_count * factor < baseline_rows, "short")
        .when(row_count > baseline_rows * factor, "surge")
        .otherwise("ok")
    )
    return (
        date_spine.join(load_counts, ["table_name", "load_date"], "left")
        .withColumn(
            "usual_rows",
            F.percentile(row_count, 0.5).over(
                weekday_window.rowsBetween(-baseline_weeks, -1)
            ),
        )
        .select(
            "table_name",
            "load_date",
            row_count.alias("row_count"),
            baseline_rows,
            status.alias("status"),
        )
    )


def dq_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag and the number of rows loaded before their parent order, per table and month.

    A row is late if it was loaded more than one day after its event. The 99th percentile of the lag indicates
    the delay that incremental jobs and watermarks must allow for.
    """
    arrivals = _get_transaction_arrivals(open_retail(spark, data_dir))
    # Lags are whole days, so a histogram gives the exact percentile without sorting the input rows.
    lag_histogram = arrivals.groupBy(
        "table_name",
        truncate_to_month("load_date").alias("load_month"),
        F.datediff("load_date", "event_day").alias("lag"),
    ).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("load_date") < F.col("order_loaded")).alias("early_rows"),
    )
    month_window = Window.partitionBy("table_name", "load_month")
    dated_rows = F.sum(F.when(F.isnotnull("lag"), F.col("rows")))
    with_p99_flag = lag_histogram.withColumn(
        "covers_p99",
        dated_rows.over(month_window.orderBy("lag")) * 100
        >= dated_rows.over(month_window) * 99,
    )
    return with_p99_flag.groupBy("table_name", "load_month").agg(
        total("rows").alias("row_count"),
        total(F.when(F.isnull("lag"), F.col("rows"))).alias("undated_rows"),
        total(F.when(F.col("lag") > 1, F.col("rows"))).alias("late_rows"),
        F.min(F.when(F.col("covers_p99"), F.col("lag"))).alias("p99_lag_days"),
        total("early_rows").alias("before_order_rows"),
    )


def _get_transaction_arrivals(retail: RetailModel) -> DataFrame:
    """Return all transaction rows with ``event_day`` and any parent order's load date. Lines use the order date."""

    def select_arrivals(table: SourceTable) -> DataFrame:
        event_day = (
            truncate_to_day(table.date_columns[0])
            if table.date_columns
            else F.lit(None)
        )
        df = retail.bronze(table).withColumn("event_day", event_day)
        return df.select(
            *literal_columns(table_name=table.name),
            "order_id",
            "load_date",
            "event_day",
        )

    orders = select_arrivals(ORDERS)
    parents = orders.select(
        "order_id",
        F.col("event_day").alias("order_day"),
        F.col("load_date").alias("order_loaded"),
    )
    children = lookup(
        union_by_name(map(select_arrivals, (PAYMENTS, RETURNS, ORDER_ITEMS))),
        parents,
        "order_id",
    )
    event_day = F.when(
        F.col("table_name") == ORDER_ITEMS.name, F.col("order_day")
    ).otherwise(F.col("event_day"))
    return union_by_name([children.withColumn("event_day", event_day), orders])


def dq_event_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders, payments, settlements and returns dated before the event they must follow.

    An order follows its customer's signup, a payment or return follows its order, and a settlement follows
    its payment. Many dates have no time component, so only days are compared. Results are deduplicated.
    """
    retail = open_retail(spark, data_dir)
    orders, payments, returns = (
        add_pushdown_barrier(retail.bronze(table), table.date_columns[0])
        for table in (ORDERS, PAYMENTS, RETURNS)
    )

    def select_events(
        df: DataFrame,
        rule: str,
        id_col: str,
        time_col: str,
        reference_time_col: str | None = None,
    ) -> DataFrame:
        reference_cols = (
            [truncate_to_day(reference_time_col).alias("reference_day")]
            if reference_time_col
            else []
        )
        record_id = F.col(id_col).alias("record_id")
        return df.select(
            *literal_columns(rule=rule),
            record_id,
            "order_id",
            truncate_to_day(time_col).alias("event_day"),
            *reference_cols,
        )

    with_signup = lookup(
        orders, retail.current(CUSTOMERS, "signup_date"), "customer_id", "inner"
    )
    post_order_events = select_events(
        payments, "payment_before_order", "payment_id", "payment_date"
    ).union(select_events(returns, "return_before_order", "return_id", "return_date"))
    order_days = orders.select(
        "order_id", truncate_to_day("order_date").alias("reference_day")
    )
    events = union_by_name(
        [
            select_events(
                with_signup,
                "order_before_signup",
                "order_id",
                "order_date",
                "signup_date",
            ),
            select_events(
                payments,
                "settlement_before_payment",
                "payment_id",
                "settle_date",
                "payment_date",
            ),
            lookup(post_order_events, order_days, "order_id", "inner"),
        ]
    ).withColumn("days_early", F.datediff("reference_day", "event_day"))
    return events.filter(F.col("days_early") > 0).distinct()
