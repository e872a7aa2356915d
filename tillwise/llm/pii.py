"""Detect and redact personally identifiable information (PII) using only DataFrame functions.

High-recall patterns generate candidate spans, boosted trees score them on format and context, and a threshold per kind
selects the spans to redact. Plain emails, IPv4 addresses, valid card numbers and international phone numbers are always
selected.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    element_at,
    exists,
    floor,
    greatest,
    lead,
    lit,
    pmod,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from tillwise.functions.lists import let
from tillwise.llm.boosting import BoostedTrees, fit_boosted_trees
from tillwise.llm.pii_candidates import (
    PII_KINDS,
    find_candidate_spans,
    is_rule_based_match,
    text_hash,
    with_features,
)
from tillwise.operators.joins import lookup_join
from tillwise.session import collect_bounded, materialize

TEXT_KEY = ["doc_id", "text_hash"]
CALIBRATION_FOLDS = 4
THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees and a score threshold per PII kind. Kinds without a threshold are detected by rule only."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]


def fit_span_model(annotated_docs: DataFrame, min_precision: float = 0.98) -> SpanModel:
    """Train a span model on fully annotated texts: ``doc_id``, ``text`` and ``spans`` (kind, start, end).

    A candidate is positive if it covers an annotated span of the same kind. A quarter of the texts are held out for
    calibration, where each kind gets the lowest threshold of at least 0.5 that achieves ``min_precision``.
    """
    annotations = annotated_docs.select("doc_id", text_hash(), "spans").dropDuplicates(
        TEXT_KEY
    )

    def is_covered(span: Column) -> Column:
        return (
            (span["kind"] == col("kind"))
            & (col("start") <= span["start"])
            & (span["end"] <= col("end"))
        )

    label = zeroifnull(exists("spans", is_covered).cast("int")).alias("label")
    is_holdout = (pmod(xxhash64("doc_id"), lit(CALIBRATION_FOLDS)) == 0).alias(
        "held_back"
    )
    candidates = lookup_join(
        with_features(find_candidate_spans(annotated_docs)), annotations, TEXT_KEY
    )
    examples = materialize(candidates.select("features.*", label, "kind", is_holdout))
    trees = fit_boosted_trees(
        examples.filter("NOT held_back").drop("kind", "held_back")
    )
    scored = examples.filter("held_back").withColumn("score", trees.probability())
    return SpanModel(trees, calibrate_thresholds(scored, min_precision))


def calibrate_thresholds(scored: DataFrame, min_precision: float) -> dict[str, float]:
    """Return the lowest ``score`` threshold >= 0.5 that achieves ``min_precision``, for each ``kind`` that has one."""
    score_bins = scored.filter("score >= 0.5").groupBy(
        "kind", floor(col("score") * THRESHOLD_STEPS).alias("step")
    )
    score_bins = score_bins.agg(
        F.sum("label").alias("right"), count("*").alias("selected")
    )
    descending_window = Window.partitionBy("kind").orderBy(desc("step"))
    lowest_equivalent_threshold = (
        coalesce(lead("step").over(descending_window) + 1, lit(THRESHOLD_STEPS // 2))
        / THRESHOLD_STEPS
    )
    precision = F.sum("right").over(descending_window) / F.sum("selected").over(
        descending_window
    )
    valid_thresholds = score_bins.select(
        "kind",
        when(precision >= min_precision, lowest_equivalent_threshold).alias(
            "threshold"
        ),
    ).dropna()
    return dict(
        collect_bounded(
            valid_thresholds.groupBy("kind").min("threshold"), len(PII_KINDS)
        )
    )


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` in its full ``text`` (empty for a null text).

    Each span has ``start`` and ``end`` (zero-based code point offsets, end exclusive), ``kind``, ``score`` and a
    ``by_rule`` flag. Spans are sorted by start, then in ``PII_KINDS`` order. Rule-based spans are always kept, even if
    they overlap; a span detected by the model is dropped if it is contained in another.
    """
    docs_with_spans = lookup_join(
        docs.select("doc_id", text_hash()), _select_spans(docs, model), TEXT_KEY, "left"
    )
    return docs_with_spans.select("doc_id", coalesce("spans", array()).alias("spans"))


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each span found by ``detect_pii`` with a placeholder such as ``[EMAIL]``. Null texts stay null."""
    keyed_docs = docs.select("doc_id", text_hash(), struct("*").alias("doc"))
    docs_with_spans = lookup_join(
        keyed_docs, _select_spans(docs, model), TEXT_KEY, "left"
    )

    def replace_spans(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(
                F.slice(characters, start + 1, greatest(end - start, lit(0))), ""
            )

        def redact_segment(span: Column) -> Column:
            placeholder = when(
                span["end"] > span["covered"],
                concat(lit("["), upper(span["kind"]), lit("]")),
            )
            return concat(slice_text(span["covered"], span["start"]), placeholder)

        suffix = slice_text(array_max("spans.end"), size(characters))
        return concat(array_join(transform("spans", redact_segment), ""), suffix)

    # Slice a character array because, unlike substring, its cost does not grow with the offset into the text.
    redacted_text = when(
        col("spans").isNotNull(), let(split("doc.text", ""), replace_spans)
    )
    return docs_with_spans.select(
        col("doc").withField("text", coalesce(redacted_text, "doc.text")).alias("doc")
    ).select("doc.*")


def _select_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return the ``spans`` of each text that has any. ``covered`` is the maximum end offset of the preceding spans."""
    candidates = with_features(find_candidate_spans(docs))
    candidates = candidates.select(
        *TEXT_KEY,
        "kind",
        "start",
        "end",
        is_rule_based_match().alias("by_rule"),
        "features.*"
    )
    # Materialize the features so that Spark does not inline their expressions into every branch of every tree.
    scored = materialize(candidates).withColumn("score", model.trees.probability())
    kind_rank = array_position(lit(list(PII_KINDS)), col("kind")).cast("int")
    threshold = element_at(
        lit([model.thresholds.get(kind, float("inf")) for kind in PII_KINDS]), kind_rank
    )
    selected = scored.filter(col("by_rule") | (col("score") >= threshold))

    def max_preceding_end(*tiebreakers: Column) -> Column:
        preceding_window = (
            Window.partitionBy(*TEXT_KEY)
            .orderBy("start", *tiebreakers)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return zeroifnull(F.max("end").over(preceding_window))

    with_coverage = selected.withColumn(
        "covered",
        max_preceding_end(desc("by_rule"), desc("end"), desc("score"), kind_rank),
    )
    retained_spans = with_coverage.filter("by_rule OR `end` > covered").withColumn(
        "covered", max_preceding_end(kind_rank, col("end"))
    )
    span = struct("start", "end", "kind", "score", "by_rule", "covered").alias("span")
    sorted_spans = sort_array(collect_list(struct("start", kind_rank, span)))
    return retained_spans.groupBy(*TEXT_KEY).agg(sorted_spans["span"].alias("spans"))
