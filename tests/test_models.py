"""Tests for model accuracy on holdout data and for leakage of future data into predictions."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice, permutations

import numpy as np
import pandas as pd
import pytest

from tests.patterned import generate_patterned_tables
from tests.support import (
    copy_with_overrides,
    assert_same_rows,
    create_df,
    collect_row_counts,
    prefetch_fixture_results,
    run_sql_definition,
    write_tables,
)
from tillhouse.definitions import build_definition_sql
from tillhouse.models import recommendations
from tillhouse.models.churn import customer_churn_model
from tillhouse.models.demand import demand_forecast, forecast_total
from tillhouse.models.payments import payment_anomaly_scores
from tillhouse.models.recommendations import product_recommendations, recommend
from tillhouse.models.return_risk import return_risk_model
from tillhouse.models.segments import customer_segments
from tillhouse.session import run_concurrently

# Maps each model to its key columns and prediction column.
MODELS = {
    customer_churn_model: (["customer_id"], "churn_probability"),
    customer_segments: (["customer_id"], "segment"),
    demand_forecast: (["category", "region", "forecast_day"], "forecast_units"),
    payment_anomaly_scores: (["payment_id"], "anomaly_score"),
    product_recommendations: (["customer_id", "list_position", "product_id"], "score"),
    return_risk_model: (["order_id"], "return_probability"),
}
# Inject synthetic anomalies by multiplying every 500th payment by 40.
OVERCHARGED_PAYMENTS = """
    SELECT * REPLACE (try_cast(if(payment_id % 500 = 0, amount * 40, amount) AS DECIMAL(12, 2)) AS amount)
    FROM raw_payments
"""


@pytest.fixture(scope="module")
def folders(tmp_path_factory, sample_root, awkward_dir, empty_dir) -> dict[str, str]:
    patterned_dir = write_tables(
        tmp_path_factory.mktemp("patterned"), **generate_patterned_tables(seed=2)
    )
    sample_dirs = {
        scale: str(sample_root / scale) for scale in ("sf0.001", "sf0.01", "sf0.1")
    }
    dataset_dirs = {
        "patterned": patterned_dir,
        "awkward": awkward_dir,
        "empty": empty_dir,
        **sample_dirs,
    }
    for name in ("patterned", "sf0.01"):
        target_dir = tmp_path_factory.mktemp("overcharged")
        dataset_dirs[f"overcharged {name}"] = copy_with_overrides(
            dataset_dirs[name], target_dir, raw_payments=OVERCHARGED_PAYMENTS
        )
    return dataset_dirs


@pytest.fixture(scope="module")
def predictions(request, spark, folders):
    yield from prefetch_fixture_results(
        request, lambda model, exports: model(spark, folders[exports]).toPandas()
    )


def parametrize_model(model, *dataset_names: str):
    """Parametrize a test to run ``model`` on each named dataset in ``folders``."""
    return pytest.mark.parametrize(
        ("model", "exports"), [(model, name) for name in dataset_names]
    )


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def read_purchases(folder: str) -> pd.DataFrame:
    lines = run_sql_definition("fct_order_items", folder)
    orders = run_sql_definition("bronze_orders", folder)
    matched_orders = orders[
        orders.customer_id.isin(
            run_sql_definition("current_customers", folder).customer_id
        )
    ]
    return lines.merge(matched_orders, on="order_id")


@parametrize_model(return_risk_model, "patterned", "sf0.01", "sf0.1")
def test_return_risk_auc_and_calibration_on_holdout_orders(
    predictions, folders, model, exports
):
    scored = predictions(model=model, exports=exports)
    orders = run_sql_definition("fct_orders", folders[exports])
    holdout = orders[orders.order_date >= "2026-05-01"]
    assert_same_rows(
        zip(scored.order_id, scored.was_returned),
        zip(holdout.order_id, holdout.return_count > 0),
    )
    assert roc_auc(scored.was_returned, scored.return_probability) >= (
        0.70 if exports == "sf0.1" else 0.65
    )
    assert scored.return_probability.mean() == pytest.approx(
        scored.was_returned.mean(), abs=0.03
    )


@parametrize_model(customer_churn_model, "patterned", "sf0.01")
def test_churn_auc_and_calibration_on_holdout_quarter(
    predictions, folders, model, exports
):
    scored = predictions(model=model, exports=exports)
    orders = run_sql_definition("orders_enriched", folders[exports])
    orders = orders.dropna(subset="customer_name")
    prior_order_counts = (
        orders[orders.order_date < "2026-06-01"].groupby("customer_id").size()
    )
    retained_ids = set(
        orders[
            orders.order_date.between("2026-06-01", "2026-09-01", inclusive="left")
        ].customer_id
    )
    assert_same_rows(
        zip(scored.customer_id, scored.prior_orders, scored.churned),
        (
            (customer, count, customer not in retained_ids)
            for customer, count in prior_order_counts.items()
        ),
    )
    assert roc_auc(scored.churned, scored.churn_probability) >= 0.78
    assert scored.churn_probability.mean() == pytest.approx(
        scored.churned.mean(), abs=0.1
    )


@parametrize_model(customer_segments, "patterned", "sf0.001")
def test_segments_have_expected_features_and_form_compact_clusters(
    predictions, folders, model, exports
):
    customers = predictions(model=model, exports=exports)
    expected = (
        (
            key,
            rows.order_id.nunique(),
            rows.gross_amount.sum(),
            (rows.discount > 0).mean(),
            rows.online.mean(),
        )
        for key, rows in read_purchases(folders[exports])
        .eval("online = channel == 'online'")
        .groupby("customer_id")
    )
    assert_same_rows(
        customers.drop(columns="segment").itertuples(index=False), expected
    )

    log_features = {
        "order_count": np.log(customers.order_count),
        "spend": np.log1p(customers.gross_amount.astype(float)),
    }
    features = customers[["discount_share", "online_share"]].assign(**log_features)
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(customers.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() >= 0.9
    assert (
        squared_distances[scaled_features.index, customers.segment].sum()
        <= 0.55 * scaled_features.size
    )


@parametrize_model(product_recommendations, "patterned", "sf0.1")
def test_recommendations_beat_popularity_baseline_on_holdout_purchases(
    predictions, folders, model, exports
):
    purchases = read_purchases(folders[exports])
    train = purchases[purchases.order_date < "2026-06-01"]
    holdout = purchases[purchases.order_date >= "2026-06-01"]
    train_items, holdout_items = (
        df.groupby("customer_id").product_id.agg(set).to_dict()
        for df in (train, holdout)
    )
    recommended = (
        predictions(model=model, exports=exports)
        .groupby("customer_id")
        .product_id.agg(set)
        .to_dict()
    )
    assert recommended.keys() == train_items.keys()
    assert all(
        len(recommended[customer] - products) == 10
        for customer, products in train_items.items()
    )

    buyer_counts = train.groupby("product_id").customer_id.nunique().to_dict()
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for customer in train_items.keys() & holdout_items.keys():
        hits += not holdout_items[customer].isdisjoint(recommended[customer])
        baseline_hits += not holdout_items[customer].isdisjoint(
            islice((p for p in best_sellers if p not in train_items[customer]), 10)
        )
    assert hits >= 1.05 * baseline_hits


def test_recommendations_fall_back_to_unpurchased_best_sellers_without_co_purchases(
    shuffling_spark,
):
    purchased = {
        customer: {p for p in range(1, 31) if p % customer == 0 or p < customer}
        for customer in range(1, 30)
    }
    pairs = [
        (customer, product)
        for customer, products in purchased.items()
        for product in products
    ]
    rows = [
        (customer, order, product) for order, (customer, product) in enumerate(pairs)
    ]
    purchases = create_df(
        shuffling_spark,
        "customer_id bigint, order_id bigint, product_id bigint",
        rows + rows[:9],
    )
    buyer_counts = defaultdict(int)
    for _, product in pairs:
        buyer_counts[product] += 1
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    expected = (
        (customer, position, product)
        for customer, products in purchased.items()
        for position, product in enumerate(
            [p for p in best_sellers if p not in products][:3], start=1
        )
    )
    assert_same_rows(
        recommend(purchases, list_length=3).drop("score").collect(), expected
    )


def test_recommendation_scores_include_all_item_pairs_and_association_rules(
    shuffling_spark, monkeypatch
):
    monkeypatch.setattr("tillhouse.models.recommendations._TILE_CANDIDATES", 100)
    rng = random.Random(3)
    baskets = [range(150), range(90), range(20, 100), *[range(12)] * 3, [0]]
    baskets += [rng.sample(range(200), rng.randint(1, 6)) for _ in range(120)]
    rows = [
        (basket_id, basket_id, product)
        for basket_id, basket in enumerate(baskets)
        for product in basket
    ]
    item_counts = Counter(product for basket in baskets for product in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )

    def compute_score(purchased, product: int) -> float:
        gains = (
            (pair_counts[item, product] - 1) / (item_counts[item] + 5)
            - item_counts[product] / len(baskets)
            for item in purchased
        )
        return item_counts[product] / len(rows) + sum(
            gain for gain in gains if gain > 0
        ) / (len(purchased) + 5)

    purchases = create_df(
        shuffling_spark,
        "customer_id bigint, order_id bigint, product_id bigint",
        rows + rows[:9],
    )
    actual = (
        recommend(purchases, list_length=10).toPandas().sort_values("list_position")
    )
    for customer, purchased in enumerate(baskets):
        scores = {
            product: compute_score(purchased, product)
            for product in item_counts
            if product not in purchased
        }
        recommended = actual[actual.customer_id == customer]
        assert list(recommended.score) == pytest.approx(
            sorted(scores.values(), reverse=True)[:10], abs=1e-6
        )
        assert list(recommended.score) == pytest.approx(
            [scores[product] for product in recommended.product_id], abs=1e-6
        )


def test_weak_best_seller_rules_are_scored_without_per_buyer_fan_out(
    spark, monkeypatch
):
    baskets = [
        [0, product]
        for product in range(1, 201)
        for _ in range(2 + max(0, 15 - product))
    ]
    baskets += [[200]] * 4 + [[999]] * 3000
    rows = [
        (basket_id, basket_id, product)
        for basket_id, basket in enumerate(baskets)
        for product in basket
    ]
    candidate_dfs = []
    original_join = recommendations._join_in_tiles

    def capture_candidates(purchased, rules):
        candidate_dfs.append(original_join(purchased, rules))
        return candidate_dfs[-1]

    monkeypatch.setattr(recommendations, "_join_in_tiles", capture_candidates)
    actual = recommend(
        create_df(
            spark, "customer_id bigint, order_id bigint, product_id bigint", rows
        ),
        list_length=14,
    )
    buyer_count = sum(0 in basket for basket in baskets)
    weakest_rule_row = actual.where("customer_id = 0 AND product_id = 200").first()
    assert weakest_rule_row.score == pytest.approx(
        6 / len(rows) + (1 / (buyer_count + 5) - 6 / len(baskets)) / 7, abs=1e-8
    )
    assert sum(df.count() for df in candidate_dfs) < buyer_count * 200 / 4


@parametrize_model(demand_forecast, "patterned", "sf0.1")
def test_demand_forecast_beats_trailing_four_week_mean(
    predictions, folders, model, exports
):
    folder = folders[exports]
    series_keys = ["category", "region"]
    lines = run_sql_definition("fct_order_items", folder).merge(
        run_sql_definition("orders_enriched", folder), on="order_id"
    )
    lines = lines.merge(
        run_sql_definition("current_products", folder)[["product_id", "category"]],
        on="product_id",
    )

    def sum_units(start: str, end: str) -> pd.Series:
        return (
            lines[lines.order_date.between(start, end, inclusive="left")]
            .groupby(series_keys)
            .quantity.sum()
        )

    forecast = predictions(model=model, exports=exports)
    assert forecast.groupby(series_keys).size().to_dict() == dict.fromkeys(
        sum_units("2025-03-01", "2026-08-04").index, 28
    )
    actual = forecast.groupby(series_keys).actual_units.sum()
    assert (
        actual
        == sum_units("2026-08-04", "2026-09-01").reindex(actual.index, fill_value=0)
    ).all()
    baseline = (
        forecast.join(
            sum_units("2026-07-07", "2026-08-04"), on=series_keys
        ).quantity.fillna(0)
        / 28
    )
    assert (forecast.forecast_units - forecast.actual_units).abs().sum() < (
        baseline - forecast.actual_units
    ).abs().sum()


def test_forecast_preserves_weekly_seasonality_despite_outlier():
    days = [date(2025, 1, 6) + timedelta(offset) for offset in range(70)]
    seasonal_units = {day: 300 if day.weekday() >= 5 else 100 for day in days}
    history = {day: seasonal_units[day] for day in days[:63]} | {days[60]: 10_000}
    assert forecast_total(history, days[63:]) == pytest.approx(
        [seasonal_units[day] for day in days[63:]]
    )


@parametrize_model(
    payment_anomaly_scores, "overcharged patterned", "overcharged sf0.01"
)
def test_injected_overcharges_rank_among_top_anomalies(
    predictions, folders, model, exports
):
    payments = predictions(model=model, exports=exports)
    folder = folders[exports]
    assert sorted(payments.payment_id) == sorted(
        run_sql_definition("payments_validated", folder).payment_id.unique()
    )
    assert payments[payments.is_flagged].anomaly_rank.isna().all()
    ranked = payments[~payments.is_flagged]
    assert (
        ranked.anomaly_rank == ranked.anomaly_score.rank(method="min", ascending=False)
    ).all()
    assert roc_auc(ranked.payment_id % 500 == 0, ranked.anomaly_score) >= 0.95


@pytest.mark.parametrize(
    ("model", "table", "first_unseen_day"),
    [
        (return_risk_model, "raw_returns", "2026-05-01"),
        (customer_churn_model, "raw_orders", "2026-06-01"),
        (product_recommendations, "raw_order_items", "2026-06-01"),
        (demand_forecast, "raw_order_items", "2026-08-04"),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, sample_dir, tmp_path, model, table, first_unseen_day
):
    future_orders_sql = f"SELECT order_id FROM ({build_definition_sql('bronze_orders')}) WHERE order_date >= '{first_unseen_day}'"
    truncated_dir = copy_with_overrides(
        sample_dir,
        tmp_path,
        **{table: f"FROM {table} ANTI JOIN ({future_orders_sql}) USING (order_id)"},
    )
    key_cols, prediction_col = MODELS[model]
    actions = (
        lambda folder=folder: collect_row_counts(
            model(spark, folder), *key_cols, prediction_col
        )
        for folder in (sample_dir, truncated_dir)
    )
    with_future, without_future = run_concurrently(spark, actions)
    assert with_future
    assert_same_rows(with_future, without_future)


@pytest.mark.parametrize("model", MODELS)
@pytest.mark.parametrize("exports", ["awkward", "empty"])
def test_predictions_are_finite_for_edge_cases_and_empty_for_empty_input(
    predictions, model, exports
):
    df, (key_cols, prediction_col) = (
        predictions(model=model, exports=exports),
        MODELS[model],
    )
    assert df.empty == (exports == "empty") and not df.duplicated(key_cols).any()
    assert np.isfinite(df[prediction_col]).all() and (df[prediction_col] >= 0).all()
