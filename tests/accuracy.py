"""Model evaluation metrics, computed with pandas and NumPy."""

import math

import numpy as np
import pandas as pd


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def total_absolute_error(actual: pd.Series, predicted: pd.Series) -> float:
    return (actual.astype(float) - predicted.astype(float)).abs().sum()


def top_quintile_revenue_share(forecast: pd.DataFrame) -> float:
    top_quintile = forecast.sort_values(
        ["predicted_revenue", "email"], ascending=[False, True]
    ).head(len(forecast) // 5)
    return float(top_quintile.actual_revenue.sum() / forecast.actual_revenue.sum())


def cluster_quality(clustered: pd.DataFrame) -> tuple[float, float]:
    """Return the fraction of customers assigned to their nearest centroid and the fraction of unexplained variance."""
    feature_cols = ["z_recency", "z_frequency", "z_monetary"]
    points = clustered[feature_cols].to_numpy()
    centroids = clustered.groupby("cluster_id")[feature_cols].mean()
    assigned_sq_dist = (
        (points - centroids.loc[clustered.cluster_id].to_numpy()) ** 2
    ).sum(axis=1)
    min_sq_dist = (
        ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2).min(axis=1)
    )
    return (assigned_sq_dist <= min_sq_dist + 1e-12).mean(), assigned_sq_dist.sum() / (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def count_offer_hits(
    purchases: pd.DataFrame, offers: pd.DataFrame, cutoff: str
) -> tuple[int, int]:
    """Count customers who bought a recommended product from the cutoff on, for the offers and a popularity baseline.

    The baseline recommends the five most popular products that the customer had not already bought.
    """
    valid_purchases = purchases.dropna(subset="product_name")
    history = valid_purchases[valid_purchases.purchased_at < cutoff]
    past_products = history.groupby("email").product_name.agg(set)
    future_products = (
        valid_purchases[valid_purchases.purchased_at >= cutoff]
        .groupby("email")
        .product_name.agg(set)
    )
    popular = (
        history.groupby("product_name")
        .email.nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    offered = offers.groupby("email").product_name.agg(set)
    hits = baseline_hits = 0
    for email in past_products.index.intersection(future_products.index):
        owned, bought_later = past_products[email], future_products[email]
        hits += bool(bought_later & offered.get(email, set()))
        baseline_hits += bool(
            bought_later & set([name for name in popular if name not in owned][:5])
        )
    return hits, baseline_hits


def bg_nbd_log_likelihood(
    customers: pd.DataFrame, r: float, alpha: float, a: float, b: float
) -> float:
    """Return the mean BG/NBD log-likelihood, using the formula from the original paper."""
    x, t, age = (
        customers[name].to_numpy(float)
        for name in ("repeat_days", "last_day", "age_days")
    )
    lgamma = np.vectorize(math.lgamma)
    gamma_term = lgamma(r + x) - lgamma(r) + r * np.log(alpha)
    beta_term = lgamma(a + b) + lgamma(b + x) - lgamma(b) - lgamma(a + b + x)
    churn_term = np.where(
        x > 0,
        np.log(a / (b + np.maximum(x, 1) - 1)) - (r + x) * np.log(alpha + t),
        -np.inf,
    )
    return (
        gamma_term
        + beta_term
        + np.logaddexp(-(r + x) * np.log(alpha + age), churn_term)
    ).mean()
