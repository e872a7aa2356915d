"""Recency, frequency and monetary (RFM) analysis: exact quartile scores, segments, churn and lifetime value."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillwise.config import DEFAULT_RULES, CustomerRules
from tillwise.customers import measures
from tillwise.customers.cleaning import aggregate_by_customer
from tillwise.customers.populations import lookup_by_population, collect_by_population
from tillwise.functions.dates import days, timestamp_ntz_literal, whole_days_between
from tillwise.functions.scoring import (
    churn_flag,
    expected_lifespan,
    lifetime_value,
    quantile_bin,
    rfm_code,
    rfm_segment,
)
from tillwise.operators.grouping import Step, unchanged
from tillwise.operators.ordering import SlicedOrder
from tillwise.operators.quantiles import exact_quantiles
from tillwise.session import materialize_observing, run_concurrently

NUM_BINS = 4

# Include tertiles as well as quartiles: monetary value falls back to fewer bins when it has duplicate quartile edges.
EDGE_QUANTILES = sorted(
    {
        Fraction(i, num_bins)
        for num_bins in range(1, NUM_BINS + 1)
        for i in range(num_bins + 1)
    }
)


@dataclass(frozen=True)
class ScoreEdges:
    """Scoring inputs for one population: its customer count and the inclusive upper bound of every bin but the last."""

    customers: int
    recency: tuple[int, ...]
    monetary: tuple[Decimal, ...]


def customer_metrics(
    purchases: DataFrame,
    by: Sequence[str] = (),
    also: Sequence[Column] = (),
    into_bases: Step = unchanged,
    drawn: DataFrame | None = None,
) -> DataFrame:
    """Return one row per customer with ``recency``, ``frequency``, ``monetary``, ``aov`` and ``last_purchase_date``.

    Purchases are aggregated once, together with any extra aggregates in ``also``. The result is materialized because
    both bin edges and ranks read it. For a single population, the snapshot date comes from a metric observed during
    materialization. When a purchase belongs to several populations, ``into_bases`` replicates it and adds the ``by``
    columns, so that it is shuffled only once.
    """
    aggs = [
        measures.last_purchase_time(),
        measures.frequency(),
        measures.monetary(),
        measures.average_order_value(),
    ]
    totals = aggregate_by_customer(
        purchases,
        lambda df: df.groupBy(*by, "email").agg(*aggs, *also),
        into_bases,
        drawn,
    )
    totals, max_purchase_time = materialize_observing(
        totals, F.max("last_purchase_date").cast("string")
    )
    snapshot = (
        snapshot_date(totals, by)
        if by
        else lit(max_purchase_time).cast("timestamp_ntz") + days(1)
    )
    return totals.withColumn("recency", recency(col("last_purchase_date"), snapshot))


def snapshot_date(customers: DataFrame, by: Sequence[str] = ()) -> Column:
    """Return the reference timestamp for recency, one day after the latest purchase, as a literal per population."""
    latest = collect_by_population(
        customers.groupBy(*by).agg(F.max("last_purchase_date").alias("latest")), by
    )
    snapshots = {
        key: timestamp_ntz_literal(row.latest) + days(1)
        for key, (row,) in latest.items()
        if row.latest
    }
    return lookup_by_population(snapshots, by, "timestamp_ntz")


def recency(last_purchase: Column, snapshot: Column) -> Column:
    """Return the number of full 24-hour periods from the last purchase to the snapshot, which is at least 1."""
    return whole_days_between(last_purchase, snapshot)


def frequency_rank(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a unique 1-based rank ordered by frequency, then email, without a single-partition sort."""
    # Range boundaries sampled by email alone would be identical across populations, and each would be kept for only one.
    ordering = SlicedOrder.of(
        metrics, by, ["frequency", "email"], row_id=[*by, "email"]
    )
    return ordering.row_number(metrics, "frequency_rank")


def compute_score_edges(
    metrics: DataFrame, by: Sequence[str] = ()
) -> dict[tuple, ScoreEdges]:
    """Compute the exact bin edges for each population."""
    unpivoted = metrics.unpivot(list(by), ["recency", "monetary"], "measure", "value")
    quantiles = exact_quantiles(unpivoted, "value", EDGE_QUANTILES, [*by, "measure"])
    return {
        key: _build_score_edges(rows)
        for key, rows in collect_by_population(
            quantiles, by, 2 * len(EDGE_QUANTILES)
        ).items()
    }


def recency_score(edges: ScoreEdges) -> Column:
    """Return the recency quartile, reversed so that 4 is the most recent. Ties get the same score."""
    return NUM_BINS + 1 - quantile_bin(col("recency"), edges.recency)


def frequency_score(edges: ScoreEdges) -> Column:
    """Return the quartile of the frequency rank. Ranks are unique, so tied frequencies can get different scores."""
    rank_edges = [1 + (edges.customers - 1) * i // NUM_BINS for i in range(1, NUM_BINS)]
    return quantile_bin(col("frequency_rank"), rank_edges)


def monetary_score(edges: ScoreEdges) -> Column:
    """Return the monetary value bin, using fewer bins when there are duplicate quartile edges."""
    return quantile_bin(col("monetary"), edges.monetary)


def rfm_scores(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``frequency_rank``, the three scores from 1 to 4, and ``rfm_score``."""
    edges, ranked = run_concurrently(
        [metrics],
        [lambda: compute_score_edges(metrics, by), lambda: frequency_rank(metrics, by)],
    )
    scorers = {
        "r_score": recency_score,
        "f_score": frequency_score,
        "m_score": monetary_score,
    }
    score_cols = {
        name: lookup_by_population(
            {key: scorer(bin_edges) for key, bin_edges in edges.items()}, by, "int"
        )
        for name, scorer in scorers.items()
    }
    return ranked.withColumns(score_cols).withColumn(
        "rfm_score", rfm_code(*map(col, scorers))
    )


def rfm_segments(scores: DataFrame, rules: CustomerRules = DEFAULT_RULES) -> DataFrame:
    """Add ``rfm_segment``, one of seven named segments."""
    input_cols = map(col, ("recency", "frequency", "r_score", "f_score", "m_score"))
    return scores.withColumn("rfm_segment", rfm_segment(*input_cols, rules))


def with_value_metrics(
    metrics: DataFrame, rules: CustomerRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``churn_flag``, ``frequency_count``, ``expected_lifespan_years`` and ``clv``."""
    churned = churn_flag(col("recency"), rules)
    lifespan = expected_lifespan(churned, rules)
    return metrics.withColumns(
        {
            "churn_flag": churned,
            "frequency_count": col("frequency"),
            "expected_lifespan_years": lifespan,
            "clv": lifetime_value(col("aov"), col("frequency"), lifespan),
        }
    )


def score_customers(
    purchases: DataFrame,
    rules: CustomerRules = DEFAULT_RULES,
    by: Sequence[str] = (),
    also: Sequence[Column] = (),
    into_bases: Step = unchanged,
    drawn: DataFrame | None = None,
) -> DataFrame:
    """Return each customer's metrics, scores, segment, churn flag, lifetime value and the aggregates in ``also``."""
    metrics = customer_metrics(purchases, by, also, into_bases, drawn)
    return with_value_metrics(rfm_segments(rfm_scores(metrics, by), rules), rules)


def _build_score_edges(rows: list[Row]) -> ScoreEdges:
    """Build bin edges from each quantile's lower value, which bins customers exactly as the interpolated edge would."""
    rows_by_quantile = {(row.measure, row.fraction): row for row in rows}
    customer_count = rows[0].row_count

    def get_inner_edges(measure: str, num_bins: int) -> list[Decimal]:
        return [
            rows_by_quantile[measure, i / num_bins].lower for i in range(1, num_bins)
        ]

    def interpolate_monetary_quartile(quartile: int) -> Fraction:
        row = rows_by_quantile["monetary", quartile / NUM_BINS]
        weight = Fraction((customer_count - 1) * quartile, NUM_BINS) % 1
        return (1 - weight) * Fraction(row.lower) + weight * Fraction(row.upper)

    num_monetary_bins = max(
        1, len({interpolate_monetary_quartile(i) for i in range(NUM_BINS + 1)}) - 1
    )
    return ScoreEdges(
        customer_count,
        tuple(map(int, get_inner_edges("recency", NUM_BINS))),
        tuple(get_inner_edges("monetary", num_monetary_bins)),
    )
