"""Finance jobs: refund matching, new product profitability and the month-end close."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwise.config import DEFAULT_PERIOD, ReportingPeriod
from tillwise.dashboard.sales import line_net_revenue, new_variants, build_sku_lookup
from tillwise.finance import ledger
from tillwise.finance.profitability import net_revenue_after_refunds
from tillwise.finance.rates import get_closing_quotes, with_exchange_rate
from tillwise.finance.refunds import MATCHED, flag_over_refunds, match_refunds
from tillwise.session import materialize, run_concurrently
from tillwise.shop.catalog import get_latest_products
from tillwise.shop.orders import current_orders
from tillwise.sources.store import TableStore, replace

ACCOUNTING_ORDER_COLUMNS = (
    "order_id",
    "created_at",
    "cancelled_at",
    "currency",
    "line_count",
    "discounts",
    "line_items",
)


class UnbalancedLedgerError(ArithmeticError):
    """Raised when the stored ledger does not reconcile with the stored monthly totals."""


def write_refund_lines(
    store: TableStore,
    refund_feed: DataFrame,
    order_feed: DataFrame,
    period: ReportingPeriod = DEFAULT_PERIOD,
) -> None:
    """Overwrite ``refund_lines`` with each current refund item and its order line, or the reason it is unmatched."""
    refunds = materialize(
        match_refunds(refund_feed, current_orders(order_feed), period)
    )
    store.commit({"refund_lines": replace(flag_over_refunds(refunds))})


def write_profitability(
    store: TableStore,
    order_feed: DataFrame,
    refund_feed: DataFrame,
    charges: DataFrame,
    quotes: DataFrame,
    product_feed: DataFrame,
    period: ReportingPeriod = DEFAULT_PERIOD,
) -> None:
    """Overwrite ``profitability`` (each new product's margin after refunds and tax) and ``unmatched_refunds``."""
    orders, refunds, closing_quotes = _prepare_accounting_inputs(
        order_feed, refund_feed, charges, quotes, period
    )
    sku_lookup = build_sku_lookup(
        new_variants(get_latest_products(product_feed), period.as_of)
    )
    profitability = net_revenue_after_refunds(
        line_net_revenue(orders, period, keep=["tax_pct"]),
        sku_lookup,
        refunds,
        closing_quotes,
    )
    unmatched = refunds.filter(col("outcome") != MATCHED).drop(
        "sku", "currency", "quantity"
    )
    store.commit(
        {
            "profitability": replace(profitability),
            "unmatched_refunds": replace(unmatched),
        }
    )


def close_months(
    store: TableStore,
    order_feed: DataFrame,
    refund_feed: DataFrame,
    charges: DataFrame,
    quotes: DataFrame,
    period: ReportingPeriod = DEFAULT_PERIOD,
) -> None:
    """Run the month-end close: overwrite ``ledger``, partitioned by booking month, and ``monthly_sales`` in euros.

    ``unconverted_entries`` lists the entries without an exchange rate and ``orders_without_charges`` the booked orders
    whose tax and shipping are unknown. The stored ledger is then read back, and the store's progress is marked
    ``reconciled`` only if the ledger matches the stored monthly totals.
    """
    orders, refunds, closing_quotes = _prepare_accounting_inputs(
        order_feed, refund_feed, charges, quotes, period
    )
    entries = materialize(ledger.build_ledger_entries(orders, refunds, period))
    entries = with_exchange_rate(
        entries, closing_quotes, "currency", "booked_on", "eur_rate"
    )
    orders_without_charges = ledger.filter_booked_orders(orders, period).filter(
        col("charge_id").isNull()
    )
    changes = {
        "ledger": replace(entries, partition_by=["booking_month"]),
        "monthly_sales": replace(ledger.aggregate_monthly_totals(entries)),
        "unconverted_entries": replace(entries.filter(col("eur_rate").isNull())),
        "orders_without_charges": replace(
            orders_without_charges.select("order_id", "created_at", "currency")
        ),
    }
    store.commit(changes, reconciled=False)
    mismatch = ledger.find_unbalanced_months(
        store.read("ledger"), store.read("monthly_sales")
    ).first()
    if mismatch:
        raise UnbalancedLedgerError(
            f"{mismatch.booking_month:%B %Y} is off by {mismatch.balance} {mismatch.currency}"
        )
    store.commit({}, reconciled=True)


def _prepare_accounting_inputs(
    order_feed: DataFrame,
    refund_feed: DataFrame,
    charges: DataFrame,
    quotes: DataFrame,
    period: ReportingPeriod,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialize and return the current orders with their charges, the matched refunds and the closing quotes."""
    orders_with_charges = ledger.with_charges(
        current_orders(order_feed).select(*ACCOUNTING_ORDER_COLUMNS), charges
    )
    inputs = [orders_with_charges, get_closing_quotes(quotes)]
    orders, closing_quotes = run_concurrently(
        inputs, [partial(materialize, df) for df in inputs]
    )
    return (
        orders,
        materialize(match_refunds(refund_feed, orders, period)),
        closing_quotes,
    )
