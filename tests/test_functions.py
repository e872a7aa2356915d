"""Tests for column expressions against hand-calculated values, with and without ANSI mode."""

from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, Context, Decimal
from random import Random

import pytest
from pyspark.sql.functions import col

from tillwise.config import CustomerRules, ReportingPeriod
from tillwise.functions import dates, lists, numbers, scoring, text


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark, settings):
    """Return a helper that asserts a column function maps each input, or tuple of inputs, to its expected value."""
    settings({"spark.sql.ansi.enabled": request.param})

    def assert_cases(func, input_types: str, cases) -> None:
        cases = list(cases.items() if isinstance(cases, dict) else cases)
        schema = ", ".join(
            f"c{i} {data_type}" for i, data_type in enumerate(input_types.split())
        )
        df = spark.createDataFrame(
            [inputs if isinstance(inputs, tuple) else (inputs,) for inputs, _ in cases],
            schema,
        )
        results = df.coalesce(1).select(func(*map(col, df.columns))).collect()
        assert [(inputs, row[0]) for (inputs, _), row in zip(cases, results)] == cases

    return assert_cases


def test_normalize_email_lowercases_and_trims_whitespace(check):
    cases = {
        "\t Ann@Example.COM ": "ann@example.com",
        "\xa0\x1fÄ b　\x85": "ä b",
        "  ": "",
        "": "",
        None: None,
    }
    check(
        text.normalize_email, "string", cases | {"​a": "​a", "É": "é", "\x00a": "\x00a"}
    )


def test_product_groups_match_exactly(check):
    cases = {
        "AKADEMIE": True,
        "akademie": False,
        "Akademie 3750 Plus": False,
        None: False,
    }
    check(
        lambda group: text.in_product_groups(group, CustomerRules().target_groups),
        "string",
        cases,
    )


def test_join_tags_skips_null_elements(check):
    check(
        lambda tags: text.join_tags(tags, ", "),
        "array<string>",
        [(["a", None, "b"], "a, b"), ([], ""), (None, None)],
    )


def test_dates_are_parsed_day_first(check):
    date_cases = dict.fromkeys(
        ["03.04.2023", "3/4/2023", "03-4-2023", "2023-04-03"], datetime(2023, 4, 3)
    )
    datetime_cases = dict.fromkeys(
        ["03.04.2023 9:05", "3.4.2023 09:05:00", "2023-04-03T9:05"],
        datetime(2023, 4, 3, 9, 5),
    )
    dst_and_leap_day_cases = {
        "09.03.2025 02:30": datetime(2025, 3, 9, 2, 30),
        "29.02.2024": datetime(2024, 2, 29),
    }
    invalid = [
        "31.02.2023",
        "04/13/2023",
        "3.4/2023",
        "3.4.23",
        " 3.4.2023",
        "3.4.2023\n",
        "3.4.2023T9:05",
        "2023-4-3",
    ]
    invalid += [
        "3.4.2023 24:00",
        "3.4.2023 9:05:60",
        "3.4.2023 9:5",
        "01.01.0000",
        "2023-04-03T09:05:00Z",
        "today",
        None,
    ]
    check(
        dates.parse_day_first,
        "string",
        date_cases | datetime_cases | dst_and_leap_day_cases | dict.fromkeys(invalid),
    )


def test_iso_timestamps_are_converted_to_utc(check):
    equivalent_inputs = [
        "2025-03-09T02:30:00Z",
        "2025-03-09T03:30:00+01:00",
        "2025-03-08T21:30-0500",
        "2025-03-09T04:30:00+02",
    ]
    cases = dict.fromkeys(equivalent_inputs, datetime(2025, 3, 9, 2, 30))
    cases["2025-11-02T05:30:00.250Z"] = datetime(2025, 11, 2, 5, 30, 0, 250000)
    invalid = [
        "2025-03-09T02:30:00",
        "2025-03-09",
        "2025-02-30T00:00:00Z",
        "2025-03-09T02:30:00+25:00",
        "now",
        None,
    ]
    check(dates.parse_iso_timestamp, "string", cases | dict.fromkeys(invalid))


def test_whole_days_between_counts_24_hour_periods(check):
    cases = {
        (datetime(2025, 1, 1, 23), datetime(2025, 1, 3, 1)): 1,
        (datetime(2025, 3, 8, 12), datetime(2025, 3, 9, 12)): 1,
    }
    check(dates.whole_days_between, "timestamp_ntz timestamp_ntz", cases)


def test_parse_money_accepts_only_plain_decimals_within_precision(check):
    valid = {
        "19.99": Decimal("19.99"),
        "-7": Decimal(-7),
        "0" * 50 + "1": Decimal(1),
        "9" * 15: Decimal("9" * 15),
    }
    invalid = [
        "",
        "1e2",
        "1,5",
        " 1",
        "1.",
        "NaN",
        "9" * 16,
        "9" * 15 + ".99995",
        "9" * 60 + ".123456",
        None,
    ]
    check(numbers.parse_money, "string", valid | dict.fromkeys(invalid))
    check(
        lambda value: numbers.parse_money(value, ","),
        "string",
        {"1,00005": 1, "1.5": None, "1.000,50": None},
    )
    check(
        numbers.decimal_comma_text,
        "string",
        {"19.90": "19,90", "n.a.": "n,a,", "": "", None: None},
    )


def test_money_is_rounded_half_to_even(check):
    rng = Random(1)
    suffixes = ["5", "50", "5" + "0" * 40 + "1", "4" + "9" * 40, "49", "51"]
    values = [
        f"{rng.randint(-99, 99)}.{rng.randrange(10_000):04}{rng.choice(suffixes)}"
        for _ in range(200)
    ]
    context = Context(prec=80, rounding=ROUND_HALF_EVEN)
    check(
        numbers.parse_money,
        "string",
        {
            value: context.quantize(Decimal(value), Decimal("0.0001"))
            for value in values
        },
    )


def test_integers_are_rounded_half_to_even(check):
    check(
        numbers.to_int64,
        "double",
        {12.5: 12, 13.5: 14, -0.5: 0, 1e30: None, float("inf"): None},
    )


def test_pack_size_is_parsed_from_numeric_sku_suffix(check):
    units_for_two_packs = {
        "A-3": 6,
        "A-B-12": 24,
        "A-007": 14,
        "A-0": 0,
        "A-XL": 2,
        "A-": 2,
        "12": 2,
        "A-1.5": 2,
        "A-3\n": 2,
        None: 2,
    }
    cases = {
        (sku, 2): units
        for sku, units in (
            units_for_two_packs | {"A-٣": 2, "A-" + "0" * 30 + "4": 8}
        ).items()
    }
    cases |= {
        ("A-" + "9" * 22, 1): None,
        ("A-" + "9" * 50, 0): 0,
        (f"A-{2**62}", 2): None,
        ("A-3", None): None,
    }
    check(numbers.single_units, "string long", cases)
    check(
        lambda sku, packs: numbers.total_quantity(sku, packs.cast("string")),
        "string long",
        cases,
    )


def test_string_quantities_are_multiplied_before_rounding(check):
    cases = {
        ("A-3", "x"): 3,
        ("A-3", ""): 3,
        ("A-6", "0.5"): 3,
        ("A-3", "1.5"): 4,
        ("A", "2.5000000001"): 3,
    }
    check(
        numbers.total_quantity,
        "string string",
        cases | {("A-2", "1e1"): 20, (f"A-{10**19}", "0.5"): 5 * 10**18},
    )


def test_array_length_truncation_and_deduplication(check):
    check(lists.list_length, "array<int>", [(None, 0), ([None], 1)])
    check(
        lambda items: lists.truncate_array(items, 2),
        "array<int>",
        [(None, []), ([1, None, 3], [1, None])],
    )
    variants = [("a", 1), (None, 2), ("b", 3), None, ("a", 4)]
    check(
        lambda items: lists.deduplicate_by_id(items, "id")["n"],
        "array<struct<id:string,n:int>>",
        [(variants, [1, 3])],
    )


def test_rfm_segment_uses_first_matching_rule(check):
    cases = {
        (71, 1, 4, 1, 1): "New Customers",
        (72, 1, 4, 1, 1): "Others",
        (5, 5, 4, 4, 3): "Champions",
        (5, 4, 4, 4, 4): "Loyal Customers",
        (80, 2, 2, 2, 2): "Potential Loyalist",
        (400, 1, 1, 2, 2): "Needs Attention",
        (400, 0, 1, 2, 2): "At Risk",
        (400, 1, 1, 1, 2): "At Risk",
    }
    check(scoring.rfm_segment, "int int int int int", cases)


def test_churn_threshold_is_exclusive(check):
    check(
        lambda recency: scoring.expected_lifespan(scoring.churn_flag(recency)),
        "int",
        {90: 1.5, 91: 0.5},
    )


def test_quarter_start_counts_back_from_last_complete_quarter():
    assert [
        ReportingPeriod().quarter_start(quarters_back) for quarters_back in (0, 1)
    ] == [date(2026, 1, 1), date(2025, 10, 1)]
    assert ReportingPeriod(as_of=date(2026, 3, 30)).quarter_start(2) == date(2025, 7, 1)


def test_customer_rules_reject_invalid_values():
    with pytest.raises(ValueError, match="outlier_quantile"):
        CustomerRules(outlier_quantile=99)
