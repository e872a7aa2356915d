"""Small tables consisting mostly of edge-case rows. All values, including the corrupted ones, are synthetic."""

import json
from random import Random

from tests import samples
from tests.samples import day_timestamp, iso_timestamp

EMAILS = [
    None,
    "",
    " \t",
    "keine",
    " Ann@X.example ",
    "ann@x.example",
    "\x1cÄNN@x.example　",
    "😀@x.example",
]
EMAILS += ["￮@x.example", *(f"c{number}@x.example" for number in range(60))]
DATES = [
    None,
    "",
    "31.02.2025",
    "02/13/2025",
    "1.2/2025",
    " 01.02.2025",
    "01.02.2025 24:00",
    "3/4/2025 9:05",
]
DATES += [
    "2025-07-01",
    "2025-06-30T23:59:59",
    "01.01.2026",
    "2025-4-3",
    "01-04-2025 00:00:00",
]
AMOUNTS = [None, 0, -5, 10, 10, 10, "19.9999", 250, "999999999.9999"]
LABELS = [None, "", "Tea", "tea", " Tea", 'Ö "x"; y', "a\nb"]
SKUS = [
    None,
    "",
    "A",
    "a",
    " A",
    "B-2",
    "C-007",
    "D-0",
    "E-1.5",
    "F-" + "1" * 22,
    "G-",
    "H-12",
    "12",
    "SHARED",
]
SKUS += [f"S{number}" for number in range(14)]
PRICES = [
    None,
    "",
    "n/a",
    "1,50",
    "1e2",
    "0",
    "-3.00",
    "19.90",
    "19.90",
    "7",
    "0.00005",
    "0.00015",
    "1.000051",
    "9" * 16,
]
CURRENCIES = ["EUR", "EUR", "EUR", "CHF", None]
TIMES = [
    None,
    "soon",
    "2025-02-30T00:00:00Z",
    "2025-01-01T00:30:00+01:00",
    "2024-12-31T23:30:00-01:00",
]
TIMES += [
    "2025-03-09T02:30:00Z",
    "2025-11-02T05:30:00.250Z",
    "2025-12-31T23:59:59Z",
    "2026-01-01T00:00:00Z",
]
TAGS = [None, [], [None], ["New", " new ", "", None, "a, b"], ["sale"]]
MALFORMED_RESPONSES = [
    None,
    "",
    " ",
    "<html>502</html>",
    "[]",
    "null",
    "{}",
    '{"errors":[]}',
    '{"data":{"ORDERS":{"edges":[]}}}',
]
MALFORMED_RESPONSES += [
    '{"errors":[{"message":"Throttled"}],"data":null}',
    '{"data":{"orders":{"edges":{}}}}',
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables with nulls, ties, duplicates and a hot key on a third of the purchases."""
    rng = Random(seed)
    pick = rng.choice

    def random_time(first_day: int = -20, last_day: int = 364) -> str | None:
        return (
            pick(TIMES)
            if rng.random() < 0.2
            else iso_timestamp(rng.randint(first_day, last_day) + pick([0, 0.5]))
        )

    def random_list(factory, max_size: int) -> list | None:
        return (
            None
            if rng.random() < 0.1
            else [factory() for _ in range(rng.randint(0, max_size))]
        )

    def with_duplicates(rows: list[dict]) -> list[dict]:
        rows = [row | {"doc_id": doc_id} for doc_id, row in enumerate(rows)]
        return rng.sample(rows + rows[:10], len(rows) + 10)

    def random_purchase() -> dict:
        return samples.make_purchase(
            "till@x.example" if rng.random() < 1 / 3 else pick(EMAILS),
            (
                pick(DATES)
                if rng.random() < 0.2
                else rng.randrange(-364, 364, 13) + pick([0, 0, 0.5])
            ),
            pick(AMOUNTS) if rng.random() < 0.08 else rng.randint(1, 30),
            order_id=pick([None, "", *(str(rng.randrange(4000)) for _ in range(6))]),
            product_group=pick(
                [None, "AKADEMIE", "akademie", "Akademie 3750 ", "x", "x", "x"]
            ),
            exported_at=day_timestamp(rng.randrange(0, 400, 50)),
            **{
                name: pick(LABELS)
                for name in ("product_name", "product_type", "last_name", "country")
            },
        )

    def random_discount() -> dict | None:
        value = pick(
            [
                {},
                {"amount": pick(PRICES)},
                {"percentage": pick([10.0, 12.5, 13.5, 33.33, 100.0])},
            ]
        )
        return {"code": pick([None, "", "SAVE", "save", "Ölig"])} | value

    def random_line_item() -> dict:
        return samples.make_line_item(
            pick(SKUS),
            pick([None, -1, 0, 1, 1, 2, 3]),
            pick(PRICES + ["12.50"] * 14),
            pick(CURRENCIES),
        )

    def random_order() -> dict:
        return samples.order(
            "hot" if rng.random() < 0.2 else f"o{rng.randrange(300)}",
            0,
            random_list(lambda: pick([None, *[random_line_item()] * 20]), 6),
            rng.randrange(0, 360, 40),
            pick(PRICES),
            created_at=random_time(),
            cancelled_at=random_time() if rng.random() < 0.2 else None,
            buyer=pick([None, {"email": pick(EMAILS)}, {"email": pick(EMAILS)}]),
            discounts=random_list(
                lambda: pick(
                    [None, {"percentage": float("nan")}, *[random_discount()] * 6]
                ),
                2,
            ),
            tags=pick(TAGS),
        )

    def random_product() -> dict:
        product_index = rng.randrange(len(SKUS) // 2)

        def random_variant() -> dict:
            return samples.make_variant(
                pick(["SHARED", *SKUS[2 * product_index : 2 * product_index + 2] * 5]),
                pick([None, -2, 0, 0, 10, 11]),
                variant_id=pick([None, "v1", "v1", "v2", "v2"]),
                price=pick(["5", "5.00", "5.00", pick(PRICES)]),
                unit_cost=pick(
                    [
                        None,
                        *[
                            {
                                "amount": pick(["2", "2.0", "3.5", "x"]),
                                "currency_code": pick(CURRENCIES),
                            }
                        ]
                        * 4,
                    ]
                ),
            )

        return samples.make_product(
            f"p{product_index}",
            random_list(random_variant, 2) or random_list(random_variant, 1),
            fetched=rng.randrange(0, 360, 20),
            published_at=random_time(-20, 300),
            title=pick([None, *"TTTTTTTTT"]),
            product_status=pick(["ACTIVE", "ACTIVE", "ACTIVE", "active", None]),
            product_type=pick(LABELS[:3]),
            vendor=pick(LABELS),
            tags=pick(TAGS),
        )

    def random_order_node() -> dict | None:
        lines = [
            (pick(SKUS), pick([None, 0, 1, 2, 0.5, 2.5, "3", "x", ""]), pick(PRICES))
            for _ in range(pick(range(4)))
        ]
        discounts = [
            pick([{}, {"code": "X", "value": random_discount()}])
            for _ in range(pick([0, 0, 1, 2, 11]))
        ]
        node = samples.make_order_node(
            pick([None, *(f"o{i}" for i in range(60))]), 0, lines, discounts
        )
        node |= {
            "createdAt": random_time(),
            "tags": pick([*TAGS, "no list"]),
            "customer": pick([None, {"email": pick(EMAILS)}]),
        }
        return pick(
            [
                None,
                node | {"lineItems": pick([None, {}])},
                node | {"cancelledAt": random_time()},
                *[node] * 12,
            ]
        )

    def random_product_node() -> dict:
        skus = [pick(SKUS) for _ in range(pick(range(3)))]
        return samples.make_product_node(
            pick([None, *"abcdefghijkl"]),
            skus,
            publishedAt=random_time(),
            title=pick(LABELS),
            tags=pick(TAGS),
        )

    def random_page(entity: str, node_factory) -> dict:
        cursors = [None, "", "a", "b", "c"]
        text = samples.response(
            entity, [node_factory() for _ in range(pick(range(4)))], pick(cursors)
        )
        with_errors = json.dumps(
            json.loads(text) | {"errors": [{"message": "partial"}]}
        )
        text = pick(
            [
                pick(MALFORMED_RESPONSES),
                pick([text[:-1], text[:40], text + "}", text + text]),
                with_errors,
                *[text] * 6,
            ]
        )
        return samples.page(
            text,
            pick(cursors),
            rng.randrange(14),
            fetched_at=day_timestamp(370 + pick(range(3))),
        )

    def random_order_id() -> str | None:
        return pick([None, "hot", *(f"o{rng.randrange(320)}" for _ in range(4))])

    def random_refund() -> dict:
        def random_refund_item() -> tuple | None:
            item = (
                pick([None, -1, 0, 0, 0, 1, 2**40]),
                pick([None, 0, 1, 2]),
                pick(PRICES),
                pick([None, "RETURN"]),
            )
            return pick([None, *[item] * 9])

        status = pick([None, "success", *["SUCCESS"] * 6])
        refund = samples.make_refund(
            rng.randrange(250),
            random_order_id(),
            pick([5, 9]),
            random_list(random_refund_item, 4),
            status,
        )
        return refund | {"refunded_at": random_time(last_day=500)}

    purchases = [random_purchase() for _ in range(500)]
    csv_lines = [
        samples.EXPORT_HEADER,
        None,
        "new@x.example;02.01.2026;5,50;;;;;;;;",
        'c1@x.example;02.01.2026;"5";"x;;;;;;;',
    ]
    return {
        "purchases": purchases + purchases[:20],
        "purchase_csv": samples.make_export_lines("export.csv", csv_lines),
        "order_docs": with_duplicates([random_order() for _ in range(500)]),
        "product_docs": with_duplicates([random_product() for _ in range(150)]),
        "order_pages": [random_page("orders", random_order_node) for _ in range(90)],
        "product_pages": [
            random_page("products", random_product_node) for _ in range(40)
        ],
        "refund_docs": with_duplicates([random_refund() for _ in range(400)]),
        "order_charges": [
            samples.make_charge(
                random_order_id(), pick([None, 0, 5]), pick([None, -5, 0, 7, 19])
            )
            for _ in range(600)
        ],
        "exchange_rates": [
            samples.make_rate_quote(
                pick([*CURRENCIES, "CHF", "chf", ""]),
                rng.randrange(60, 400, 7) / 2,
                pick([None, -1, 0, 2, 3]),
            )
            for _ in range(150)
        ],
    }
