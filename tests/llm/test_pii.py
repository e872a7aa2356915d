"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, expr, inline, size

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tillwise.llm import pii
from tillwise.llm.boosting import fit_boosted_trees
from tillwise.llm.pii_examples import generate_synthetic_examples


def extract_digits(text: str) -> list[int]:
    return list(map(int, re.findall("[0-9]", text)))


def is_card(text: str) -> bool:
    luhn_terms = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        12 <= len(extract_digits(text)) <= 19
        and sum(term // 10 + term % 10 for term in luhn_terms) % 10 == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def contexts(spark):
    rng = Random(1)
    return make_documents_df(spark, [random_text(rng, 30) for _ in range(3000)])


@pytest.fixture(scope="module")
def model(contexts):
    return pii.fit_span_model(generate_synthetic_examples(contexts))


def test_rule_based_spans_match_reference_regexes(spark, model):
    rng = Random(2)
    fragments = [
        *"a.@+- ()0179é😀\n",
        "255",
        "256",
        "000",
        ".1",
        ".1",
        "x@y.z",
        "4111 1111 1111 1111",
        "+49 30 1234567",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    expected = [
        (doc_id, kind, *match.span())
        for doc_id, text in enumerate(texts)
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    spans_df = pii.detect_pii(make_documents_df(spark, texts), model).select(
        "doc_id", inline("spans")
    )
    assert {row[1] for row in expected} == set(REFERENCE_PII_RULES)
    assert_same_rows(
        spans_df.filter("by_rule").select("doc_id", "kind", "start", "end"), expected
    )


def test_model_recall_and_specificity_on_held_out_examples(contexts, model):
    examples_df = generate_synthetic_examples(contexts, 2000, seed=7)
    labeled_df = examples_df.withColumnRenamed("spans", "marked")
    results = pii.detect_pii(examples_df, model).join(labeled_df, "doc_id").collect()
    is_true_positive = [
        any(
            span.start <= true_span.start and true_span.end <= span.end
            for span in row.spans
        )
        for row in results
        for true_span in row.marked
    ]
    is_true_negative = [not row.spans for row in results if not row.marked]
    assert sum(is_true_positive) > 0.97 * len(is_true_positive) and sum(
        is_true_negative
    ) > 0.95 * len(is_true_negative)


def test_redacts_based_on_format_and_context(spark, model):
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    cases = {
        "😀 ann@x.example, 😀 bob [at] mail [dot] org.": "😀 [EMAIL], 😀 [EMAIL].",
        "ring (202) 555-0143 now": "ring [PHONE] now",
        "+1 (826) 555-4081 190.137.223.204": "[PHONE] [IP]",
        "7536784127813051 4111111111111111 end": "7536784127813051 [CARD] end",
        "to DE89 3704 0044 0532 0130 00 today": "to [IBAN] today",
        "1.2.3.4@x.example": "[EMAIL]",
        f'token = "{key}"': 'token = "[SECRET]"',
    }
    non_pii_texts = [
        f"commit {key}",
        "order 202-555-0143",
        "on 2025-03-14 at 10.30",
        "version 2.0, 1 250 000 km",
        None,
        "",
    ]
    cases |= {text: text for text in non_pii_texts}
    docs = with_conflicting_columns(make_documents_df(spark, cases))
    redacted_df = pii.redact(docs, model)
    assert redacted_df.columns == docs.columns
    assert [row.text for row in sorted(redacted_df.collect())] == list(cases.values())


def test_detects_spans_in_long_edge_case_and_duplicate_rows(spark, model):
    pathological_texts = [
        "1" * 300_000,
        "1 " * 100_000,
        "a." * 100_000,
        "a at " * 50_000,
        "+1" + " " * 200_000,
        "a@" * 100_000,
    ]
    texts = [
        (text or "") + "; z@x.example"
        for text in [*EDGE_CASE_TEXTS, *pathological_texts]
    ]
    duplicate_or_null_id_rows = [
        (99, "a@x.example"),
        (99, "a@x.example"),
        (99, "none"),
        (None, "b@x.example " * 3000),
    ]
    result_df = pii.detect_pii(
        make_documents_df(spark, [*texts, *duplicate_or_null_id_rows]), model
    )
    expected = [(doc_id, 1, len(text)) for doc_id, text in enumerate(texts)]
    expected += [(99, 1, 11), (99, 1, 11), (99, 0, None), (None, 3000, 35_999)]
    assert_same_rows(
        result_df.select("doc_id", size("spans"), array_max("spans.end")), expected
    )


def test_boosted_trees_learn_xor_interaction(spark):
    df = spark.range(3000).selectExpr(
        "int(id % 10) AS a", "int(id div 10 % 7) - 3 AS b"
    )
    df = df.withColumn("label", expr("int((a > 2) != (b > 0))"))
    assert df.filter(
        F.abs(fit_boosted_trees(df).probability() - col("label")) > 0.05
    ).isEmpty()


def test_calibrates_thresholds_to_target_precision(spark):
    rows = (
        [("ip", 0.99, 1)] * 9
        + [("ip", 0.705, 0)] * 5
        + [("card", 0.9, 1), ("card", 0.2, 0), ("phone", 0.9, 0)]
    )
    scored_df = spark.createDataFrame(rows, "kind string, score double, label int")
    assert pii.calibrate_thresholds(scored_df, 0.9) == {"ip": 0.71, "card": 0.5}
