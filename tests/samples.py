"""Builders for small test inputs. All people, products and responses are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillwise.sources.schemas import EXPORT_HEADINGS, TABLE_SCHEMAS
from tillwise.sources.tables import get_table_path

EXPORT_HEADER = ";".join(EXPORT_HEADINGS)


def day_timestamp(day_offset: float) -> datetime:
    """Return the timestamp ``day_offset`` days after the start of 2025."""
    return datetime(2025, 1, 1) + timedelta(days=day_offset)


def iso_timestamp(day_offset: float) -> str:
    return day_timestamp(day_offset).isoformat() + "Z"


def make_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with an input table's schema. The first column defaults to the 1-based row number."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table])
    return pa.Table.from_pylist(
        [{schema.names[0]: row_number} | row for row_number, row in enumerate(rows, 1)],
        schema,
    )


def make_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), TABLE_SCHEMAS[table])


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Tables not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            get_table_path(str(data_dir), table),
        )
    return str(data_dir)


def make_purchase(
    email: str | None, on: float | str | None, amount: float | str | None = 10, **others
) -> dict:
    purchased_at = (
        day_timestamp(on).strftime("%d.%m.%Y %H:%M:%S")
        if isinstance(on, int | float)
        else on
    )
    decimal_amount = None if amount is None else Decimal(str(amount))
    return {
        "email": email,
        "purchased_at": purchased_at,
        "amount": decimal_amount,
        "exported_at": day_timestamp(400),
    } | others


def make_line_item(
    sku: str | None,
    quantity: int | None = 1,
    price: str | None = "10.00",
    currency: str | None = "EUR",
) -> dict:
    return {
        "sku": sku,
        "quantity": quantity,
        "unit_price": {"amount": price, "currency_code": currency},
    }


def order(
    order_id: str,
    on: float,
    lines: list | None = None,
    fetched: float | None = None,
    total="10.00",
    **others,
) -> dict:
    return {
        "order_id": order_id,
        "fetched_at": day_timestamp(on if fetched is None else fetched),
        "created_at": iso_timestamp(on),
        "total_price": {"amount": total, "currency_code": "EUR"},
        "line_items": lines,
    } | others


def make_variant(
    sku: str | None, stock: int | None = 50, cost: str | None = "4.00", **others
) -> dict:
    unit_cost = {"amount": cost, "currency_code": "EUR"}
    return {
        "variant_id": f"v-{sku}",
        "sku": sku,
        "price": "10.00",
        "inventory_quantity": stock,
        "unit_cost": unit_cost,
    } | others


def make_product(
    product_id: str,
    variants: list | None,
    published: float = 10,
    fetched: float = 0,
    **others,
) -> dict:
    return {
        "product_id": product_id,
        "fetched_at": day_timestamp(fetched),
        "title": product_id.title(),
        "product_status": "ACTIVE",
        "product_type": "Tea",
        "published_at": iso_timestamp(published),
        "variants": variants,
    } | others


def make_refund(
    refund_id: int,
    order_id: str | None,
    on: float,
    items: Iterable[tuple],
    status: str | None = "SUCCESS",
) -> dict:
    """Build a refund document from (line position, quantity, amount, restock type) tuples."""
    base_fields = {
        "refund_id": refund_id,
        "order_id": order_id,
        "fetched_at": day_timestamp(on),
    }
    return base_fields | {
        "refunded_at": iso_timestamp(on),
        "refund_status": status,
        "refund_items": items,
    }


def make_charge(
    order_id: str | None, shipping: int | None, tax_pct: int | None
) -> dict:
    return {"order_id": order_id, "shipping_amount": shipping, "tax_pct": tax_pct}


def make_rate_quote(currency: str | None, on: float, eur_rate: int | None) -> dict:
    return {"currency": currency, "quoted_at": day_timestamp(on), "eur_rate": eur_rate}


def make_connection(nodes: Iterable) -> dict:
    return {"edges": [{"node": node} for node in nodes]}


def response(entity: str, nodes: Iterable = (), next_cursor: str | None = None) -> str:
    page_info = {"hasNextPage": next_cursor is not None, "endCursor": next_cursor}
    return json.dumps(
        {"data": {entity: make_connection(nodes) | {"pageInfo": page_info}}}
    )


def page(
    text: str | None, cursor: str | None = None, extract: int = 1, **others
) -> dict:
    return {
        "extract_id": extract,
        "request_cursor": cursor,
        "fetched_at": day_timestamp(370),
        "response": text,
    } | others


def make_order_node(
    order_id: str | None,
    on: float,
    lines: Iterable[tuple],
    discounts: Iterable[dict] = (),
) -> dict:
    """Build an API order node from (sku, quantity, unit price) tuples."""
    items = (
        {
            "sku": sku,
            "quantity": quantity,
            "originalUnitPriceSet": {
                "shopMoney": {"amount": price, "currencyCode": "EUR"}
            },
        }
        for sku, quantity, price in lines
    )
    return {
        "id": order_id,
        "createdAt": iso_timestamp(on),
        "lineItems": make_connection(items),
        "discountApplications": make_connection(discounts),
    }


def make_product_node(
    product_id: str | None, skus: Iterable[str | None], published: float = 10, **others
) -> dict:
    item = {"unitCost": {"amount": "4.00", "currencyCode": "EUR"}}
    variants = (
        {
            "id": f"v-{sku}",
            "sku": sku,
            "price": "19.90",
            "inventoryQuantity": 5,
            "inventoryItem": item,
        }
        for sku in skus
    )
    return {
        "id": product_id,
        "title": "Tea",
        "publishedAt": iso_timestamp(published),
        "variants": make_connection(variants),
    } | others


def make_export_lines(file_name: str, raw_lines: Iterable[str | None]) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "raw_text": text}
        for line_no, text in enumerate(raw_lines, 1)
    ]
