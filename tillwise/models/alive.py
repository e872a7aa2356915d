"""The BG/NBD model of repeat buying (Fader, Hardie and Lee, Marketing Science 2005).

Customers buy at a rate drawn from Gamma(r, alpha), and after each repeat purchase churn permanently with a probability
drawn from Beta(a, b). The parameters are fitted by Newton's method, with one Spark aggregation per step.
"""

from collections.abc import Callable
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, datediff, expr, lit, to_date

from tillwise.session import collect_bounded, materialize

PARAMETER_COLUMNS = ("param_r", "param_alpha", "param_a", "param_b")
HISTORY_COLUMNS = ("repeat_days", "last_day", "age_days")

# The log-odds that a repeat customer churned after their last purchase.
INACTIVE_LOG_ODDS_SQL = """ln(param_a) - ln(param_b + (repeat_days - 1))
    + (param_r + repeat_days) * log1p((age_days - last_day) / (param_alpha + last_day))"""

# A customer's log-likelihood, excluding the gamma function terms, which depend only on repeat_days.
TIMING_LOG_LIKELIHOOD_SQL = """- param_r * log1p(age_days / param_alpha) - repeat_days * ln(param_alpha + age_days)
    + if(repeat_days = 0, 0, greatest(gone, 0) + log1p(exp(-abs(gone))))"""

# Days in 10,000 years: an upper bound on the distinct purchase dates in a history.
MAX_DAYS = 3_660_000

MAX_STEPS = 100
MAX_STEP_SIZE = 2.0
MAX_LOG_PARAMETER = 25.0
CONVERGENCE_TOLERANCE = 1e-6
FINITE_DIFFERENCE_STEP = 1e-3


def customer_alive_probability(purchases: DataFrame) -> DataFrame:
    """Return each customer's history in days, the fitted parameters, and the probability that they are still active."""
    day = to_date("purchased_at")
    purchase_summary = materialize(
        purchases.groupBy("email").agg(
            (count_distinct(day) - 1).alias("repeat_days"),
            F.min(day).alias("first"),
            F.max(day).alias("last"),
        )
    )
    latest_date = lit(purchase_summary.agg(F.max("last")).first()[0]).cast("date")
    customers = purchase_summary.select(
        "email",
        "repeat_days",
        datediff("last", "first").cast("long").alias("last_day"),
        (datediff(latest_date, "first") + 1).cast("long").alias("age_days"),
    )
    fitted = customers.withColumns(
        {name: lit(value) for name, value in fit_bg_nbd(customers).items()}
    )
    return fitted.withColumn(
        "alive_probability",
        expr(f"if(repeat_days = 0, 1, 1 / (1 + exp({INACTIVE_LOG_ODDS_SQL})))"),
    )


def fit_bg_nbd(customers: DataFrame) -> dict[str, float]:
    """Estimate the parameters by maximum likelihood. Customers with identical histories are evaluated once."""
    histories = materialize(
        customers.groupBy(*HISTORY_COLUMNS).agg(count("*").alias("customers"))
    )
    by_repeats = histories.groupBy("repeat_days").agg(
        F.sum("customers"), expr("sum(customers * age_days)")
    )
    rows = collect_bounded(by_repeats, MAX_DAYS)
    if not rows:
        return dict.fromkeys(PARAMETER_COLUMNS, 1.0)
    repeats, counts, age_days = np.array(rows, dtype=np.int64).T
    num_customers = counts.sum()
    # A gamma function ratio expands to one factor per repeat, so only the number of customers reaching each is needed.
    customers_per_repeat = num_customers - np.bincount(repeats, counts).cumsum()
    repeat_index = np.arange(len(customers_per_repeat))

    def mean_log_likelihood(log_points: np.ndarray) -> np.ndarray:
        points = np.exp(log_points)
        gamma_terms = [
            customers_per_repeat
            @ (np.log(r + repeat_index) - np.log1p(a / (b + repeat_index)))
            for r, _, a, b in points
        ]
        return (
            _timing_log_likelihoods(histories, points) + gamma_terms
        ) / num_customers

    initial_point = np.log(
        [0.5, 0.25 * age_days.sum() / max(repeats @ counts, 1), 1.0, 4.0]
    )
    return dict(
        zip(
            PARAMETER_COLUMNS,
            np.exp(_maximize(mean_log_likelihood, initial_point)).tolist(),
        )
    )


def _timing_log_likelihoods(histories: DataFrame, points: np.ndarray) -> np.ndarray:
    """Sum ``TIMING_LOG_LIKELIHOOD_SQL`` over all customers at each parameter point, in a single pass."""
    points_sql = ", ".join(
        f"struct({index}, {', '.join(f'{value!r}D' for value in point)})"
        for index, point in enumerate(points.tolist())
    )
    sums = (
        histories.selectExpr(
            "*",
            f"inline(array({points_sql})) AS (point, {', '.join(PARAMETER_COLUMNS)})",
        )
        .selectExpr("*", f"{INACTIVE_LOG_ODDS_SQL} AS gone")
        .groupBy("point")
        .agg(expr(f"sum(customers * ({TIMING_LOG_LIKELIHOOD_SQL}))"))
    )
    return np.array([value for _, value in sorted(collect_bounded(sums, len(points)))])


def _maximize(
    objective: Callable[[np.ndarray], np.ndarray], point: np.ndarray
) -> np.ndarray:
    """Maximise ``objective`` by Newton's method, with a trust region that shrinks whenever a step fails to improve.

    Raises ``ArithmeticError`` if it does not converge within ``MAX_STEPS``.
    """
    value, gradient, hessian = _estimate_derivatives(objective, point)
    trust_radius = MAX_STEP_SIZE
    for _ in range(MAX_STEPS):
        eigvals, eigvecs = np.linalg.eigh(hessian)
        step = eigvecs @ np.clip(
            eigvecs.T @ gradient / np.maximum(np.abs(eigvals), 1e-8),
            -trust_radius,
            trust_radius,
        )
        candidate = np.clip(point + step, -MAX_LOG_PARAMETER, MAX_LOG_PARAMETER)
        if gradient @ (candidate - point) < CONVERGENCE_TOLERANCE:
            return point
        derivatives = _estimate_derivatives(objective, candidate)
        if derivatives[0] > value:
            point, (value, gradient, hessian), trust_radius = (
                candidate,
                derivatives,
                min(2 * trust_radius, MAX_STEP_SIZE),
            )
        else:
            trust_radius = np.abs(eigvecs.T @ step).max() / 4
    raise ArithmeticError(f"the likelihood is still rising after {MAX_STEPS} steps")


def _estimate_derivatives(
    objective: Callable[[np.ndarray], np.ndarray], point: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the value, gradient and Hessian by central differences, using a single call to ``objective``."""
    num_params = len(point)
    pairs = list(combinations(range(num_params), 2))
    perturbations = FINITE_DIFFERENCE_STEP * np.eye(num_params)
    perturbations = np.vstack(
        [perturbations, *(perturbations[i] + perturbations[j] for i, j in pairs)]
    )
    values = objective(
        point + np.vstack([np.zeros(num_params), perturbations, -perturbations])
    )
    forward, backward = values[1:].reshape(2, -1)
    curvatures = (forward + backward - 2 * values[0]) / FINITE_DIFFERENCE_STEP**2
    hessian = np.diag(curvatures[:num_params])
    for (i, j), curvature in zip(pairs, curvatures[num_params:]):
        hessian[i, j] = hessian[j, i] = (curvature - curvatures[i] - curvatures[j]) / 2
    return (
        values[0],
        (forward - backward)[:num_params] / (2 * FINITE_DIFFERENCE_STEP),
        hessian,
    )
