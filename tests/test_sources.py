"""Test ingestion of exports and API responses. The corrupted lines and responses are synthetic."""

import csv
import json
import re
from datetime import datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import lit, size

from tests.samples import (
    EXPORT_HEADER,
    make_export_lines,
    make_df,
    make_order_node,
    page,
    make_purchase,
    response,
)
from tests.support import assert_same_rows
from tillwise.customers.cleaning import clean_purchases
from tillwise.customers.journeys import product_sequence
from tillwise.shop.orders import parse_landed_orders
from tillwise.sources import exports, pages
from tillwise.sources.replay import split_into_range_batches
from tillwise.sources.schemas import EXPORT_HEADINGS
from tillwise.sources.tables import MissingColumnsError, read_table, scan_text_lines


def test_every_export_line_is_classified(spark):
    empty_fields = ";;;;;;;;"
    outcomes = {
        EXPORT_HEADER: "header",
        ";".join(f'"{name}"' for name in EXPORT_HEADINGS): "header",
        None: "blank",
        "": "blank",
        f"a@x.example;1.2.2026;-1,50{empty_fields}": "loaded",
        f'" ";"1.2.2026";"1"{empty_fields}': "loaded",
        f'"";1.2.2026;1{empty_fields}': "no_email",
        f"a;;1{empty_fields}": "no_date",
        f"a;2/13/2026;1{empty_fields}": "bad_date",
        f"a;1.2.2026;{empty_fields}": "no_amount",
        f"a;1.2.2026;1.50{empty_fields}": "bad_amount",
        f"a;1.2.2026;1{empty_fields};": "malformed",
        f'a;1.2.2026;1{empty_fields}"open': "malformed",
        f'a;1.2.2026;1{empty_fields}5" disk': "malformed",
        f'a;1.2.2026;1{empty_fields}"x" ': "malformed",
        "Total;3": "malformed",
    }
    parsed = exports.parse_export_lines(
        make_df(spark, "purchase_csv", make_export_lines("a.csv", outcomes))
    )
    assert dict(parsed.select("raw_text", "outcome").collect()) == outcomes


def test_arbitrary_fields_round_trip_through_csv_quoting(spark):
    rng = Random(1)
    records = [
        ["".join(rng.choices('";\\ \t#ä\r,N', k=rng.randrange(4))) for _ in range(8)]
        for _ in range(1500)
    ]

    def serialize_field(field: str) -> str:
        return (
            '"' + field.replace('"', '""') + '"'
            if re.search('[";]', field) or rng.random() < 0.5
            else field
        )

    raw_lines = [
        ";".join(["a", "1.2.2026", "1", *map(serialize_field, record)])
        for record in records
    ]
    loaded = exports.loaded_purchases(
        exports.parse_export_lines(
            make_df(spark, "purchase_csv", make_export_lines("a", raw_lines))
        )
    )
    expected = [
        (line_no, *(field or None for field in record))
        for line_no, record in enumerate(records, 1)
    ]
    assert_same_rows(loaded.select("line_no", *exports.EXPORT_COLUMNS[3:]), expected)


def test_sample_export_parsing_matches_csv_module(spark, medium_data):
    lines = read_table(spark, medium_data, "purchase_csv")
    expected_rows = []
    for line in lines.dropna().collect():
        fields = next(csv.reader([line.raw_text], delimiter=";"), [])
        if (
            len(fields) == 11
            and line.raw_text.count('"') % 2 == 0
            and re.fullmatch(r"-?\d{1,15}(,\d+)?", fields[2])
        ):
            amount = round(Decimal(fields[2].replace(",", ".")), 4)
            expected_rows.append(
                {
                    name: field or None
                    for name, field in zip(exports.EXPORT_COLUMNS, fields)
                }
                | {"amount": amount}
            )
    loaded = exports.loaded_purchases(exports.parse_export_lines(lines))
    assert_same_rows(
        loaded.drop("file_name", "line_no"),
        clean_purchases(make_df(spark, "purchases", expected_rows)).drop("row_key"),
    )


def test_files_with_missing_header_columns_are_reported(spark):
    lines = make_export_lines("good", ["﻿" + EXPORT_HEADER]) + make_export_lines(
        "short", [EXPORT_HEADER.replace(";Land", ""), EXPORT_HEADER]
    )
    assert_same_rows(
        exports.find_incomplete_headers(make_df(spark, "purchase_csv", lines)),
        [("short", ["Land"])],
    )


def test_fields_are_mapped_by_header_name(spark):
    header_names = ["Notiz", *reversed(EXPORT_HEADINGS), "E-Mail"]
    middle_fields = ';"pa""id";;;;;;"a;b";'
    raw_lines = [
        ";".join(f'"{name}"' for name in header_names),
        f'x{middle_fields};1,50;2.1.2026;" A ";other',
        f"{middle_fields};1.5;2.1.2026;a;",
    ]
    lines = make_export_lines(
        "full", [*raw_lines, raw_lines[1] + ";", raw_lines[1] + '"', "", None]
    )
    lines += make_export_lines(
        "short", ["Datum;E-Mail", "2.1.2026;B"]
    ) + make_export_lines("headless", ['"', "a"])
    lines = make_df(spark, "purchase_csv", lines)
    parsed = exports.parse_lines_by_header(lines, exports.parse_file_headers(lines))
    purchased_at = datetime(2026, 1, 2)
    expected = [
        (2, "loaded", "a", purchased_at, Decimal("1.5"), "a;b", 'pa"id'),
        (3, "incomplete", "a", purchased_at, None, "a;b", 'pa"id'),
        (9, "missing_heading", "b", purchased_at, None, None, None),
        *((line_id, "malformed", *[None] * 5) for line_id in (4, 5, 6, 7, 11)),
    ]
    columns = [
        "line_id",
        "outcome",
        "email",
        "purchased_at",
        "amount",
        "product_name",
        "payment_status",
    ]
    assert_same_rows(parsed.select(*columns), expected)


def test_header_and_positional_parsing_agree_on_default_column_order(
    spark, medium_data
):
    lines = read_table(spark, medium_data, "purchase_csv")
    headers = exports.parse_file_headers(lines).filter(size("missing") == 0)
    by_position = exports.parse_export_lines(
        lines.join(headers, "file_name", "left_semi")
    )
    assert_same_rows(
        *map(
            exports.loaded_purchases,
            (exports.parse_lines_by_header(lines, headers), by_position),
        )
    )


def test_csv_export_supports_reordered_and_extra_columns(spark, tmp_path):
    values = dict(
        zip(EXPORT_HEADINGS, ["a", "1.2.2026", "5", "o-1", "Tea", *"bcdefg"])
    ) | {"Notiz": "x"}
    for seed in range(3):
        header_names = Random(seed).sample(list(values), len(values))
        header = ";".join(header_names).replace("Land", "Country")
        record = ";".join(map(values.get, header_names))
        (tmp_path / f"{seed}.csv").write_text(
            "\n".join([header, record, "", header, record]), encoding="utf-8-sig"
        )
    raw_df = exports.scan_purchases(
        spark, str(tmp_path), "csv", columns={"Country": "country"}
    )
    assert_same_rows(
        raw_df.select(*exports.EXPORT_COLUMNS),
        [("a", "1.2.2026", 5, "o-1", "Tea", *"bcdefg")] * 6,
    )


def test_parquet_export_without_row_keys_uses_file_order(spark, tmp_path):
    df = make_df(
        spark,
        "purchases",
        [make_purchase("a", 0, product_type=product_type) for product_type in "zyx"],
    )
    df.drop("row_key", "exported_at").coalesce(1).write.parquet(
        str(tmp_path / "export")
    )
    clean_df = clean_purchases(exports.scan_purchases(spark, str(tmp_path / "export")))
    assert_same_rows(product_sequence(clean_df), [("a", "z > y > x")])


def test_lines_are_numbered_across_file_splits(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for file_name, line_count in {"a": 400, "b": 3, "c": 5}.items():
        (tmp_path / file_name).write_text(
            "".join(f"{file_name}{line_no}\n" for line_no in range(1, line_count + 1))
        )
    lines = sorted(scan_text_lines(spark, str(tmp_path)).collect())
    assert [line.line_id for line in lines] == list(range(1, 409))
    assert all(line.raw_text == f"{line.file_name}{line.line_no}" for line in lines)
    assert lines == sorted(lines, key=lambda line: (line.file_name, line.line_no))


def test_parquet_export_supports_column_mapping_and_timestamp_columns(spark, tmp_path):
    purchased_at = datetime(2025, 3, 9, 2, 30)
    raw_df = make_df(spark, "purchases", [make_purchase("A@x.example", 0, 5)])
    raw_df = raw_df.withColumns(
        {
            "purchased_at": lit(str(purchased_at)).cast("timestamp_ntz"),
            "amount": lit(5.5),
        }
    )
    path = str(tmp_path / "export")
    raw_df.withColumnsRenamed(
        {target: source for source, target in EXPORT_HEADINGS.items()}
    ).write.parquet(path)
    clean_df = clean_purchases(
        exports.scan_purchases(spark, path, columns=EXPORT_HEADINGS)
    )
    assert clean_df.first()[:4] == (1, "a@x.example", purchased_at, Decimal("5.5"))
    with pytest.raises(MissingColumnsError, match="amount, country, email"):
        exports.scan_purchases(spark, path)


def test_every_response_is_classified(spark):
    valid = response("orders", [{"id": "1"}, None], "next")
    outcomes = {
        valid: ("ok", 2, True, "next", None),
        f" {valid}\n": ("ok", 2, True, "next", None),
        '{"data":{"orders":{"edges":[]}},"errors":[{"message":"late"}]}': (
            "ok",
            0,
            None,
            None,
            "late",
        ),
        '{"errors":[{"message":"Throttled"},{}]}': (
            "api_error",
            None,
            None,
            None,
            "Throttled",
        ),
        '{"errors":["text"]}': ("api_error", None, None, None, None),
    }
    invalid_responses = {
        "empty": [None, ""],
        "malformed": [
            " ",
            "null",
            "7",
            f"[{valid}]",
            valid[:-1],
            valid + "]",
            valid + ",1",
            valid * 2,
            valid.replace('"', "'"),
            json.dumps(valid),
            valid + "]}",
            valid + ",{}",
            valid.replace("true", "tru"),
            valid.replace("null", "NaN"),
        ],
        "no_data": [
            "{}",
            '{"errors":"text"}',
            '{"data":{"orders":{"edges":"[]"}}}',
            response("Orders"),
            '{"data":7}',
        ],
    }
    outcomes |= {
        body: (outcome, None, None, None, None)
        for outcome, bodies in invalid_responses.items()
        for body in bodies
    }
    classified = pages.classify_pages(
        make_df(spark, "order_pages", map(page, outcomes)), "orders"
    )
    assert {row.response: tuple(row[5:]) for row in classified.collect()} == outcomes


@pytest.mark.parametrize(
    "wrong_kind", ["", '"tags": 5,'], ids=["alone", "beside a value of the wrong kind"]
)
def test_well_formed_responses_parse_regardless_of_size_or_nesting_depth(
    spark, wrong_kind
):
    field_exprs = [
        '\'"x": 1, "x": 2\'',
        "concat('\"x\": \"', repeat('a', 21000000), '\"')",
        "concat('\"name\": \"', repeat('a', 21000000), '\"')",
        "concat('\"x\": ', repeat('[', 5000), repeat(']', 5000))",
        "concat('\"x\": ', repeat('7', 1200))",
        "concat('\"', repeat('k', 60000), '\": 1')",
    ]
    prefix = '{"data": {"orders": {"edges": [{"node": {' + wrong_kind
    suffix = ', "id": "o"}}, null]}}}'
    raw_pages = spark.range(3 * len(field_exprs), numPartitions=2).selectExpr(
        "id AS page_id",
        "NULL AS fetched_at",
        f"concat('{prefix}', elt(int(1 + id div 3), {', '.join(field_exprs)}), "
        f"elt(int(1 + id % 3), '{suffix}', '{suffix[:-1]}', '{suffix}}}')) AS response",
    )
    decoded = pages.decode_pages(raw_pages, "orders").selectExpr(
        "page_id", "outcome", "edges.node.id"
    )
    outcomes = [("ok", ["o", None]), ("malformed", None), ("malformed", None)] * len(
        field_exprs
    )
    assert_same_rows(
        decoded, [(page_id, *outcome) for page_id, outcome in enumerate(outcomes)]
    )


def test_type_mismatch_does_not_affect_other_fields_or_records(spark):
    mistyped_order = make_order_node("odd", 1, [("A", 1, "2.00")]) | {
        "tags": {"a": 1},
        "customer": [],
        "totalPriceSet": 3,
        "extra": [[]],
    }
    body = json.dumps(
        {
            "data": {
                "orders": {
                    "edges": [
                        5,
                        {"node": mistyped_order},
                        {"node": make_order_node("plain", 1, [])},
                    ]
                }
            }
        }
    )
    orders = parse_landed_orders(make_df(spark, "order_pages", [page(body)]))
    expected = [(0, None, None, 0), (1, "odd", None, 1), (2, "plain", None, 0)]
    assert_same_rows(
        orders.select("edge_pos", "order_id", "tags", "line_count"), expected
    )


def test_jsonl_preserves_ingestion_metadata(spark, tmp_path):
    metadata = {
        "extract_id": 7,
        "request_cursor": "c",
        "fetched_at": "2026-01-02T03:00:00Z",
    }
    raw_lines = [
        json.dumps(json.loads(response("orders", [{"id": "1"}])) | metadata),
        response("orders"),
        "<html>",
    ]
    (tmp_path / "pages.jsonl").write_text("\n".join(raw_lines))
    first, second, third = sorted(
        pages.classify_pages(
            pages.scan_pages(spark, str(tmp_path), "jsonl"), "orders"
        ).collect()
    )
    assert first[:4] == (1, 7, "c", datetime(2026, 1, 2, 3))
    assert second.extract_id == third.extract_id != 7
    assert (first.outcome, second.outcome, third.outcome) == ("ok", "ok", "malformed")


def test_multiple_input_paths_are_read_without_deduplication(spark, small_data):
    path = f"{small_data}/order_pages.parquet"
    assert (
        pages.scan_pages(spark, [path, path]).count()
        == 2 * pages.scan_pages(spark, path).count()
    )


@pytest.mark.parametrize("column", ["exported_at", "row_key"])
def test_range_batches_contain_each_row_exactly_once(spark, small_data, column):
    purchases = read_table(spark, small_data, "purchases").select(column, "email")
    batches = [
        batch.collect() for batch in split_into_range_batches(purchases, column, 4)
    ]
    assert_same_rows(sum(batches, []), purchases)
    values = [[row[column] for row in batch] for batch in batches]
    assert len(values) == 4 and all(max(a) < min(b) for a, b in zip(values, values[1:]))
