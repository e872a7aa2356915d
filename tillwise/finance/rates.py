"""Daily euro exchange rates per currency, derived from quotes that arrive at irregular times."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    last,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from tillwise.functions.numbers import MONEY_TYPE
from tillwise.operators.joins import broadcast_if_small, lookup_join

EURO = "EUR"


def get_closing_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest ``quote`` with a positive rate for each non-empty, non-euro ``currency`` and ``rate_date``."""
    valid_quotes = quotes.filter(
        (col("currency") != "") & (col("currency") != EURO) & (col("eur_rate") > 0)
    )
    grouped = valid_quotes.groupBy("currency", to_date("quoted_at").alias("rate_date"))
    return grouped.agg(
        F.max(struct("quoted_at", "quote_id", "eur_rate")).alias("quote")
    )


def get_rates_as_of(currency_dates: DataFrame, closing_quotes: DataFrame) -> DataFrame:
    """As-of join distinct ``currency`` and ``rate_date`` rows to the ``eur_rate`` of the latest closing quote.

    ``quote_id`` and ``age_days`` identify the quote used, however stale. The euro's rate is 1 and needs no quote. Each
    currency's window partition sorts at most two rows per calendar day, regardless of the number of raw quotes.
    """
    timeline = closing_quotes.unionByName(currency_dates, allowMissingColumns=True)
    window = Window.partitionBy("currency").orderBy("rate_date")
    forward_filled = timeline.withColumn(
        "last", last("quote", ignorenulls=True).over(window)
    ).filter("quote IS NULL")
    return forward_filled.select(
        "currency",
        "rate_date",
        when(col("currency") == EURO, 1)
        .otherwise(col("last.eur_rate"))
        .cast(MONEY_TYPE)
        .alias("eur_rate"),
        "last.quote_id",
        datediff("rate_date", "last.quoted_at").alias("age_days"),
    )


def daily_exchange_rates(
    closing_quotes: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return as-of rates for each day from ``start_date`` through ``end_date``, for the euro and all quoted currencies."""
    currencies = (
        closing_quotes.select("currency")
        .distinct()
        .union(closing_quotes.sparkSession.range(1).select(lit(EURO)))
    )
    return get_rates_as_of(
        currencies.withColumn(
            "rate_date", explode(sequence(lit(start_date), lit(end_date)))
        ),
        closing_quotes,
    )


def with_exchange_rate(
    df: DataFrame,
    closing_quotes: DataFrame,
    currency_col: str,
    date_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the euro rate of ``currency_col`` as of ``date_col``. ``df`` is scanned twice."""
    rates = get_rates_as_of(
        df.select(currency_col, date_col).toDF("currency", "rate_date").distinct(),
        closing_quotes,
    )
    rates = rates.select("currency", "rate_date", "eur_rate").toDF(
        currency_col, date_col, output_col
    )
    return lookup_join(df, broadcast_if_small(rates), [currency_col, date_col], "left")
