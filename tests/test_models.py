"""Tests for model accuracy on held-out months, data leakage past the cutoff, and recovery of known effects."""

from collections import Counter, defaultdict
from datetime import date
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, date_sub, log1p

from tests import accuracy
from tests.odd_rows import make_edge_case_tables
from tests.samples import (
    make_df,
    make_line_item,
    order,
    make_product,
    make_purchase,
    make_variant,
    write_tables,
)
from tests.support import assert_same_rows
from tillwise.config import ReportingPeriod
from tillwise.customers.cleaning import clean_purchases
from tillwise.customers.queries import read_clean_purchases
from tillwise.customers.rfm import score_customers
from tillwise.dashboard.queries import read_products, read_sales
from tillwise.dashboard.sales import line_net_revenue, filter_new_products
from tillwise.models import (
    alive,
    clusters,
    effects,
    forecasts,
    offers,
    outlook,
    queries,
)
from tillwise.models.regression import fit_poisson_regression
from tillwise.plans import queries as queries_of_jobs
from tillwise.shop.catalog import get_latest_products
from tillwise.shop.orders import current_orders
from tillwise.sources.tables import read_table

CUTOFF = date(2025, 10, 1)

# Maps each purchase-based model to the output columns that must not depend on data on or after the cutoff.
PREDICTIONS = {
    outlook.churn_prediction: ["email", "churn_probability"],
    outlook.clv_forecast: ["email", "predicted_revenue"],
    forecasts.revenue_forecast: ["product_type", "forecast_date", "predicted_revenue"],
    offers.next_product_recommendations: ["email", "product_name", "offer_rank"],
}


def test_churn_model_beats_rule_based_baseline(spark, large_data):
    predictions = queries.churn_prediction(spark, large_data).toPandas()
    model_auc, baseline_auc = (
        accuracy.roc_auc(predictions.churned, predictions[name])
        for name in ("churn_probability", "rule_flag")
    )
    assert model_auc > baseline_auc + 0.08
    assert abs(predictions.churn_probability.mean() - predictions.churned.mean()) < 0.04


@pytest.mark.parametrize("cutoff", [CUTOFF, date(2025, 5, 20)])
def test_clv_forecast_identifies_high_value_customers(spark, large_data, cutoff):
    forecast = queries.clv_forecast(spark, large_data, cutoff=cutoff).toPandas()
    without_outlier = forecast[forecast.past_revenue < forecast.past_revenue.max()]
    assert accuracy.top_quintile_revenue_share(without_outlier) > 0.65
    assert (
        0.7
        < without_outlier.predicted_revenue.sum()
        / float(without_outlier.actual_revenue.sum())
        < 1.3
    )


def compute_customer_outcomes(purchases: pd.DataFrame, cutoff: date) -> pd.DataFrame:
    """Return churn flags and revenue before and in the 90 days from the cutoff, for customers seen before it."""
    days_from_cutoff = (purchases.purchased_at - pd.Timestamp(cutoff)) / pd.Timedelta(
        days=1
    )
    history = purchases[days_from_cutoff < 0].groupby("email")
    holdout = purchases[(days_from_cutoff >= 0) & (days_from_cutoff < 90)].groupby(
        "email"
    )
    outcomes = pd.DataFrame(
        {
            "rule_flag": days_from_cutoff[days_from_cutoff < 0]
            .groupby(purchases.email)
            .max()
            <= -91
        }
    )
    outcomes["churned"] = ~outcomes.index.isin(holdout.size().index)
    outcomes["past_revenue"] = history.amount.sum()
    outcomes["actual_revenue"] = holdout.amount.sum().reindex(
        outcomes.index, fill_value=0
    )
    return outcomes.reset_index()


def test_customer_outlook_passes_backtest_and_forecasts_beyond_data(spark, large_data):
    outlooks = queries_of_jobs.customer_outlook(spark, large_data).toPandas()
    ground_truth = compute_customer_outcomes(
        read_clean_purchases(spark, large_data)
        .select("email", "purchased_at", "amount")
        .toPandas(),
        date(2025, 8, 15),
    )
    shared_account = ground_truth.email[
        ground_truth.past_revenue.astype(float).idxmax()
    ]
    (_, backtest), (cutoff, forecast) = outlooks[
        outlooks.email != shared_account
    ].groupby("cutoff")
    backtest = backtest.merge(ground_truth, on="email")
    aucs = [
        accuracy.roc_auc(backtest.churned, backtest[name])
        for name in ("churn_probability", "rule_flag")
    ]
    actual_revenue = float(backtest.actual_revenue.sum())
    assert (
        len(backtest) == len(ground_truth) - 1
        and aucs[0] > aucs[1] + 0.08
        and accuracy.top_quintile_revenue_share(backtest) > 0.65
    )
    assert all(
        abs(pdf.churn_probability.mean() - backtest.churned.mean()) < 0.06
        for pdf in (backtest, forecast)
    )
    assert (
        0.7 < backtest.predicted_revenue.sum() / actual_revenue < 1.3
        and 0.8 < forecast.predicted_revenue.sum() / actual_revenue < 2
    )
    assert cutoff == date(2026, 1, 1)


def test_observed_columns_in_model_output_match_ground_truth(spark, small_data):
    clean_df = read_clean_purchases(spark, small_data)
    purchases = clean_df.toPandas()
    ground_truth = compute_customer_outcomes(purchases, CUTOFF)
    for model, *observed_cols in [
        (outlook.churn_prediction, "churned", "rule_flag"),
        (outlook.clv_forecast, *ground_truth.columns[3:]),
    ]:
        assert_same_rows(
            model(clean_df, CUTOFF).select("email", *observed_cols),
            ground_truth[["email", *observed_cols]].values,
        )

    daily_revenue = Counter()
    purchase_dates = defaultdict(set)
    for row in clean_df.collect():
        daily_revenue[
            row.product_type, (row.purchased_at.date() - CUTOFF).days
        ] += row.amount
        purchase_dates[row.email].add(row.purchased_at.date())
    for product_type, forecast_date, actual, naive, _ in forecasts.revenue_forecast(
        clean_df, CUTOFF
    ).collect():
        days_ahead = (forecast_date - CUTOFF).days
        assert (actual, naive) == (
            daily_revenue[product_type, days_ahead],
            daily_revenue[product_type, days_ahead % 7 - 7],
        )
    histories = [
        (email, len(dates) - 1, (max(dates) - min(dates)).days)
        for email, dates in purchase_dates.items()
    ]
    assert_same_rows(
        alive.customer_alive_probability(clean_df).select(
            "email", "repeat_days", "last_day"
        ),
        histories,
    )


def test_demand_forecast_reports_observed_pack_counts(spark, tmp_path):
    packs_by_launch_day = {-1: 1, 0: 2, 29: 4, 30: 8, 89: 16, 90: 32}
    order_rows = [
        order(str(launch_day), 181 + launch_day, [make_line_item("A-6", packs)])
        for launch_day, packs in packs_by_launch_day.items()
    ]
    product_rows = [
        make_product("p", [make_variant("A-6")], 181),
        *(
            make_product(str(day), [make_variant(str(day))], day)
            for day in (180, 272, 273)
        ),
    ]
    forecast_df = queries.launch_demand_forecast(
        spark,
        write_tables(
            tmp_path, {"order_docs": order_rows, "product_docs": product_rows}
        ),
    )
    assert_same_rows(forecast_df.drop("predicted_packs"), [("p", 6, 24), ("272", 0, 0)])


def test_revenue_forecast_beats_seasonal_naive_baseline(spark, large_data):
    forecast = queries.revenue_forecast(spark, large_data).toPandas()
    model_error, baseline_error = (
        accuracy.total_absolute_error(forecast.actual_revenue, forecast[name])
        for name in ("predicted_revenue", "naive_revenue")
    )
    assert model_error < 0.85 * baseline_error


def test_revenue_forecast_is_robust_to_single_purchase_spike(spark):
    steady_rows = [make_purchase("a", day) for day in range(273)]
    spike_rows = [make_purchase("till", 100, 500)] * 5000
    forecast_rows = forecasts.revenue_forecast(
        clean_purchases(make_df(spark, "purchases", steady_rows + spike_rows)), CUTOFF
    ).collect()
    assert [row.predicted_revenue for row in forecast_rows] == [
        pytest.approx(10, rel=0.2)
    ] * 28


def test_demand_forecast_beats_doubled_first_month_baseline(spark, large_data):
    forecast = queries.launch_demand_forecast(spark, large_data).toPandas()
    model_error = accuracy.total_absolute_error(
        forecast.actual_packs, forecast.predicted_packs
    )
    assert model_error < 0.6 * accuracy.total_absolute_error(
        forecast.actual_packs, 2 * forecast.packs_30
    )


def test_recommendations_beat_popularity_baseline(spark, medium_data):
    recommendations = queries.next_product_recommendations(
        spark, medium_data
    ).toPandas()
    hits, baseline_hits = accuracy.count_offer_hits(
        read_clean_purchases(spark, medium_data).toPandas(),
        recommendations,
        str(CUTOFF),
    )
    assert hits > 1.5 * baseline_hits


def test_recommendations_match_brute_force_scoring(spark):
    rng = Random(1)
    product_names = ["", *"abcdefghijk"]
    histories = {
        f"c{n}": rng.choices(product_names, range(1, 13), k=rng.choice([1, 3, 20]))
        for n in range(60)
    }
    histories["all"] = product_names
    rows = [
        make_purchase(email, day, product_name=name)
        for email, history in histories.items()
        for day, name in enumerate([*history, None])
    ]
    owned_products = [name for history in histories.values() for name in set(history)]
    transitions = [
        pair for history in histories.values() for pair in zip(history, history[1:])
    ]

    expected = []
    for email, history in histories.items():
        priors = {
            name: owned_products.count(name)
            * offers.PRIOR_PURCHASES
            / len(owned_products)
            for name in product_names
            if name not in history
        }
        ranked = sorted(
            (-transitions.count((history[-1], name)) - prior, name)
            for name, prior in priors.items()
        )
        expected += [
            (email, rank, name) for rank, (_, name) in enumerate(ranked[:5], 1)
        ]
    assert_same_rows(
        offers.next_product_recommendations(
            clean_purchases(make_df(spark, "purchases", rows)), CUTOFF
        ),
        expected,
    )


def test_clusters_are_compact_and_converged(spark, medium_data):
    clustered = queries.rfm_clusters(spark, medium_data).toPandas()
    nearest_centroid_share, unexplained_variance = accuracy.cluster_quality(clustered)
    assert (
        set(clustered.cluster_id) == set(range(7))
        and nearest_centroid_share > 0.98
        and unexplained_variance < 0.25
    )
    assert np.allclose(
        clustered[list(clusters.FEATURE_COLUMNS)].agg(
            ["mean", lambda z: z.std(ddof=0)]
        ),
        [[0] * 3, [1] * 3],
    )


def test_clusters_do_not_depend_on_partitioning(spark, small_data):
    scored_df = score_customers(read_clean_purchases(spark, small_data))
    assert_same_rows(
        clusters.rfm_clusters(scored_df),
        clusters.rfm_clusters(scored_df.repartition(7, "monetary")),
    )


def test_bg_nbd_fit_maximizes_likelihood(spark, medium_data):
    fitted = queries.customer_alive_probability(spark, medium_data).toPandas()
    r, alpha, a, b = params = (
        fitted[list(alive.PARAMETER_COLUMNS)].iloc[0].to_numpy(float)
    )
    perturbations = np.exp(
        np.random.default_rng(1).normal(size=(60, 4))
        * np.repeat([0.02, 0.2, 1.0], 20)[:, None]
    )
    best_perturbed_log_likelihood = max(
        accuracy.bg_nbd_log_likelihood(fitted, *params * factors)
        for factors in perturbations
    )
    assert (
        accuracy.bg_nbd_log_likelihood(fitted, *params)
        > best_perturbed_log_likelihood - 1e-5
    )

    x = fitted.repeat_days
    t = fitted.last_day
    age = fitted.age_days
    expected = 1 / (
        1 + (x > 0) * a / (b + x - 1) * ((alpha + age) / (alpha + t)) ** (r + x)
    )
    assert np.allclose(fitted.alive_probability, expected)


@pytest.mark.parametrize("model", PREDICTIONS, ids=lambda model: model.__name__)
def test_purchases_on_or_after_cutoff_do_not_leak_into_predictions(spark, model):
    clean_df = clean_purchases(
        make_df(spark, "purchases", make_edge_case_tables(seed=6)["purchases"])
    )
    full_predictions_df, pre_cutoff_predictions_df = (
        model(df, CUTOFF).select(*PREDICTIONS[model])
        for df in (clean_df, clean_df.where(f"purchased_at < '{CUTOFF}'"))
    )
    predictions = full_predictions_df.collect()
    assert_same_rows(pre_cutoff_predictions_df, predictions)
    assert predictions and all(0 <= row[-1] < float("inf") for row in predictions)


def test_later_launch_sales_do_not_leak_into_demand_forecast(spark, medium_data):
    sales_df = read_sales(spark, medium_data)
    launches_df = filter_new_products(read_products(spark, medium_data))
    start = date(2025, 7, 1)
    truncated_sales_df = sales_df.where(
        (col("launch_day") < 30) | (date_sub("created_at", "launch_day") < start)
    )
    assert_same_rows(
        *(
            forecasts.launch_demand_forecast(df, launches_df, start, CUTOFF).drop(
                "actual_packs"
            )
            for df in (sales_df, truncated_sales_df)
        )
    )


@pytest.mark.parametrize(
    "days", [[1], range(0, 270, 2)], ids=["nobody returns", "everybody stays"]
)
def test_models_handle_identical_customers(spark, days):
    clean_df = clean_purchases(
        make_df(
            spark,
            "purchases",
            [make_purchase(f"c{n}", day, -5) for n in range(50) for day in days],
        )
    )
    assert all(
        0 < row.churn_probability < 1
        for row in outlook.churn_prediction(clean_df, CUTOFF).collect()
    )
    assert {
        row.predicted_revenue
        for row in outlook.clv_forecast(clean_df, CUTOFF).collect()
    } == {0}
    assert {
        row[2:] for row in clusters.rfm_clusters(score_customers(clean_df)).collect()
    } == {(0, 0, 0, 0)}
    fitted = alive.customer_alive_probability(clean_df).first()
    assert fitted.alive_probability > 0.9 and all(
        0 < fitted[name] < float("inf") for name in alive.PARAMETER_COLUMNS
    )


def test_bg_nbd_fit_raises_when_not_converged(spark, small_data, monkeypatch):
    monkeypatch.setattr(alive, "MAX_STEPS", 1)
    with pytest.raises(ArithmeticError, match="still rising"):
        alive.customer_alive_probability(read_clean_purchases(spark, small_data))


def test_near_identical_customers_leave_no_empty_clusters(spark):
    rows = [(str(n), "Others", 1000 + n, 1, 1) for n in range(12)] + [
        ("far", "Others", 10**6, 1, 1)
    ]
    scored_df = spark.createDataFrame(
        rows,
        "email string, rfm_segment string, recency long, frequency long, monetary long",
    )
    assert {
        row.cluster_id for row in clusters.rfm_clusters(scored_df).collect()
    } == set(range(7))


def test_poisson_regression_is_stable_on_small_training_sets(spark):
    train_df = spark.range(20, numPartitions=1).selectExpr(
        "id", "int(pow(1.4, id * 7 % 20)) AS packs"
    )
    test_df = spark.createDataFrame([(1,), (500,)], "packs int")
    features = [log1p("packs")] * 3
    prediction_cols = [
        fit_poisson_regression(
            train_df.where(f"id < {train_size}"), features, col("packs")
        )
        for train_size in (5, 19, 20)
    ]
    low_predictions, high_predictions = test_df.select(*prediction_cols).collect()
    assert max(low_predictions) < 10 and high_predictions == pytest.approx(
        [500] * 3, rel=0.25
    )
    assert high_predictions[1] == pytest.approx(high_predictions[2], rel=0.02)


def test_cannibalization_separates_same_type_launches_under_noisy_demand(spark):
    rng = np.random.default_rng(1)
    launches = {"early": (5, 0.2), "later": (200, 0.8)}
    product_rows = [
        make_product(name, [make_variant(name)], published)
        for name, (published, _) in launches.items()
    ]
    product_rows += [
        make_product(
            product_type, [make_variant(product_type)], -400, product_type=product_type
        )
        for product_type in ("Tea", "Oil")
    ]
    product_rows.append(
        make_product(
            "first of its type", [make_variant("soap")], 100, product_type="Soap"
        )
    )
    order_rows = []
    for day in range(-60, 360):
        seasonality = 1.5 + np.sin(day / 40)
        packs = {
            "Tea": rng.poisson(60 * seasonality),
            "Oil": rng.poisson(150 * seasonality),
            "soap": int(day >= 100),
        }
        for name, (published, rate) in launches.items():
            packs[name] = rng.poisson(40 * seasonality * (0 <= day - published < 70))
            packs["Tea"] -= rng.binomial(packs[name], rate)
        order_rows.append(
            order(
                str(day),
                day,
                [
                    make_line_item(sku)
                    for sku, count in packs.items()
                    for _ in range(count)
                ],
            )
        )
    lines_df = line_net_revenue(
        current_orders(make_df(spark, "order_docs", order_rows)),
        ReportingPeriod(date.min),
    )
    estimates = effects.launch_cannibalization(
        lines_df, get_latest_products(make_df(spark, "product_docs", product_rows))
    ).collect()
    for row in estimates:
        if row.product_id in launches:
            assert (
                abs(row.displacement_rate - launches[row.product_id][1])
                < 3 * row.rate_std_error
                < 0.2
            )
            assert row.cannibalized_revenue + row.incremental_revenue == pytest.approx(
                row.net_revenue
            )
        else:
            assert (
                row.displacement_rate
                is row.rate_std_error
                is row.incremental_revenue
                is None
            )
    assert len(estimates) == 3


def test_observational_displacement_rates_agree_with_holdout_experiment(
    spark, large_data
):
    orders_df = current_orders(read_table(spark, large_data, "trial_order_docs"))
    products_df = get_latest_products(
        read_table(spark, large_data, "trial_product_docs")
    )
    treatment_df = orders_df.where("array_contains(tags, 'holdout') IS NOT TRUE")
    estimates = effects.launch_cannibalization(
        line_net_revenue(treatment_df, ReportingPeriod(date.min)), products_df
    ).toPandas()
    joined = estimates.merge(
        queries.launch_trial_effects(spark, large_data).toPandas(), on="product_id"
    ).dropna()
    rate_diffs = joined.displacement_rate_x - joined.displacement_rate_y
    assert (
        len(joined) > 80
        and joined.displacement_rate_x.corr(joined.displacement_rate_y) > 0.6
        and abs(rate_diffs.mean()) < 0.06
    )
