"""Schemas for all inputs. Timestamps are UTC, stored as TIMESTAMP_NTZ; unparsed timestamps remain strings."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
TIME = TimestampNTZType()
DECIMAL = DecimalType(19, 4)


def build_struct_type(**fields: DataType) -> StructType:
    """Build a struct type with nullable fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def build_edges_type(node_type: DataType) -> ArrayType:
    """Build the type of the shop API's GraphQL ``edges`` array, in which each element wraps a ``node``."""
    return ArrayType(build_struct_type(node=node_type))


PURCHASES = build_struct_type(
    row_key=LONG,
    email=TEXT,
    purchased_at=TEXT,
    amount=DECIMAL,
    order_id=TEXT,
    product_name=TEXT,
    product_type=TEXT,
    product_group=TEXT,
    last_name=TEXT,
    first_name=TEXT,
    country=TEXT,
    payment_status=TEXT,
    exported_at=TIME,
)

# Maps CRM export header names, in file order, to internal column names.
EXPORT_HEADINGS = {
    "E-Mail": "email",
    "Datum": "purchased_at",
    "Erste Zahlung": "amount",
    "Bestell-ID": "order_id",
    "Produktname": "product_name",
    "product_type": "product_type",
    "Produkt-Gruppe": "product_group",
    "Nachname": "last_name",
    "Vorname": "first_name",
    "Land": "country",
    "Zahlungsstatus": "payment_status",
}

EXPORT_LINES = build_struct_type(
    line_id=LONG, file_name=TEXT, line_no=LONG, raw_text=TEXT
)

PAGES = build_struct_type(
    page_id=LONG, extract_id=LONG, request_cursor=TEXT, fetched_at=TIME, response=TEXT
)

PAGE_INFO = build_struct_type(hasNextPage=BooleanType(), endCursor=TEXT)
API_ERRORS = ArrayType(build_struct_type(message=TEXT))

# API response node schemas. Quantities are read as strings to distinguish invalid values from missing ones.
API_MONEY = build_struct_type(amount=TEXT, currencyCode=TEXT)
DISCOUNT_NODE = build_struct_type(
    code=TEXT,
    value=build_struct_type(amount=TEXT, currencyCode=TEXT, percentage=DoubleType()),
)
LINE_NODE = build_struct_type(
    sku=TEXT,
    title=TEXT,
    quantity=TEXT,
    originalUnitPriceSet=build_struct_type(shopMoney=API_MONEY),
)
ORDER_NODE = build_struct_type(
    id=TEXT,
    name=TEXT,
    createdAt=TEXT,
    cancelledAt=TEXT,
    tags=ArrayType(TEXT),
    totalPriceSet=build_struct_type(shopMoney=API_MONEY),
    customer=build_struct_type(email=TEXT),
    discountApplications=build_struct_type(edges=build_edges_type(DISCOUNT_NODE)),
    lineItems=build_struct_type(edges=build_edges_type(LINE_NODE)),
)
VARIANT_NODE = build_struct_type(
    id=TEXT,
    title=TEXT,
    sku=TEXT,
    barcode=TEXT,
    price=TEXT,
    compareAtPrice=TEXT,
    inventoryQuantity=TEXT,
    inventoryItem=build_struct_type(unitCost=API_MONEY),
)
PRODUCT_NODE = build_struct_type(
    id=TEXT,
    title=TEXT,
    status=TEXT,
    productType=TEXT,
    vendor=TEXT,
    tags=ArrayType(TEXT),
    createdAt=TEXT,
    updatedAt=TEXT,
    publishedAt=TEXT,
    variants=build_struct_type(edges=build_edges_type(VARIANT_NODE)),
)

# Change feed schemas. Each row is a full snapshot of an order or product at fetch time.
FEED_MONEY = build_struct_type(amount=TEXT, currency_code=TEXT)
ORDER_DOCS = build_struct_type(
    doc_id=LONG,
    fetched_at=TIME,
    order_id=TEXT,
    order_name=TEXT,
    created_at=TEXT,
    cancelled_at=TEXT,
    tags=ArrayType(TEXT),
    total_price=FEED_MONEY,
    buyer=build_struct_type(email=TEXT),
    discounts=ArrayType(
        build_struct_type(
            code=TEXT, amount=TEXT, currency_code=TEXT, percentage=DoubleType()
        )
    ),
    line_items=ArrayType(
        build_struct_type(sku=TEXT, title=TEXT, quantity=LONG, unit_price=FEED_MONEY)
    ),
)
PRODUCT_DOCS = build_struct_type(
    doc_id=LONG,
    fetched_at=TIME,
    product_id=TEXT,
    title=TEXT,
    product_status=TEXT,
    product_type=TEXT,
    vendor=TEXT,
    tags=ArrayType(TEXT),
    created_at=TEXT,
    updated_at=TEXT,
    published_at=TEXT,
    variants=ArrayType(
        build_struct_type(
            variant_id=TEXT,
            title=TEXT,
            sku=TEXT,
            barcode=TEXT,
            price=TEXT,
            compare_at_price=TEXT,
            inventory_quantity=LONG,
            unit_cost=FEED_MONEY,
        )
    ),
)

REFUND_DOCS = build_struct_type(
    doc_id=LONG,
    fetched_at=TIME,
    refund_id=LONG,
    order_id=TEXT,
    refunded_at=TEXT,
    refund_status=TEXT,
    refund_items=ArrayType(
        build_struct_type(line_pos=LONG, quantity=LONG, amount=TEXT, restock_type=TEXT)
    ),
)

ORDER_CHARGES = build_struct_type(
    charge_id=LONG, order_id=TEXT, shipping_amount=DECIMAL, tax_pct=DECIMAL
)
EXCHANGE_RATES = build_struct_type(
    quote_id=LONG, quoted_at=TIME, currency=TEXT, eur_rate=DECIMAL
)

# Sort key for documents of the same order, product or refund: the highest value is the latest version.
FEED_VERSION_COLUMNS = ("fetched_at", "doc_id")

TABLE_SCHEMAS = {
    "purchases": PURCHASES,
    "purchase_csv": EXPORT_LINES,
    "order_pages": PAGES,
    "product_pages": PAGES,
    "order_docs": ORDER_DOCS,
    "product_docs": PRODUCT_DOCS,
    "refund_docs": REFUND_DOCS,
    "order_charges": ORDER_CHARGES,
    "exchange_rates": EXCHANGE_RATES,
    "trial_order_docs": ORDER_DOCS,
    "trial_product_docs": PRODUCT_DOCS,
}
