"""Point-in-time lookup of effective-dated amounts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tillwise.operators.ordering import MIN_SLICE_ROWS, SlicedOrder
from tillwise.session import materialize


def lookup_effective_amount(
    events: DataFrame,
    periods: DataFrame,
    by: Sequence[str],
    at: str,
    event_id: Sequence[str],
    amount: str,
    slice_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Add to each event the decimal ``amount`` in effect for its key at time ``at``; null if no period covers it.

    ``periods`` has the ``by`` columns, ``valid_from``, an exclusive ``valid_to`` (null if open) and the amount. A key's
    periods must not overlap, and null keys never match.

    A range join would compare every event with every period of the same key. Instead, each period adds its amount at
    its start and subtracts it at its end, so a running total over the time-ordered union of both tables gives the
    effective amount.
    """
    valid_periods = periods.dropna(subset=[*by, amount])
    deltas = valid_periods.selectExpr(
        *by, amount, f"stack(2, valid_from, 1, valid_to, -1) AS ({at}, _step)"
    ).dropna(subset=[at])
    timeline = materialize(events.unionByName(deltas, allowMissingColumns=True))
    keyed_rows = timeline.dropna(subset=list(by))
    null_key_rows = timeline.filter(" OR ".join(f"{name} IS NULL" for name in by))

    # Delta rows have a null event id, so they sort before events with the same timestamp.
    time_order = SlicedOrder.of(
        keyed_rows, by, [at, *event_id], [*by, at, *event_id], slice_rows
    )
    totals = time_order.running_totals(
        keyed_rows,
        _open=coalesce("_step", lit(0)),
        _amount=coalesce(col("_step") * col(amount), lit(0)),
    )
    effective_amount = when(col("_open") > 0, col("_amount")).cast(
        periods.schema[amount].dataType
    )
    enriched = totals.filter(col("_step").isNull()).select(
        *events.columns, effective_amount.alias(amount)
    )
    return enriched.unionByName(null_key_rows.select(*enriched.columns))
