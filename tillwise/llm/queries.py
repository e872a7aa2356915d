"""Queries that run each operator on the tables in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from tillwise.llm import (
    chats,
    decontamination,
    jaccard,
    mixing,
    pii,
    quality,
    token_files,
    toxicity,
    warc,
)
from tillwise.llm.pii_examples import generate_synthetic_examples
from tillwise.llm.tokenizing import Vocabulary, tokenize
from tillwise.operators.joins import lookup_join
from tillwise.session import materialize, scratch_path
from tillwise.sources.tables import get_table_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}
# Label column -> (number of folds, index of the fold held out from all training).
HELD_OUT_FOLDS = {"quality": (4, 2), "toxic": (5, 0)}


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir`` using its schema in ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        get_table_path(data_dir, table)
    )


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Return ``doc_id`` and ``label`` for the rows outside the held-out fold."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~_is_held_out(label_col)).select(
        "doc_id", col(label_col).alias("label")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read them back and return each record's metadata."""
    path = scratch_path(spark, "warc")
    records = warc.read_records(
        warc.write_archives(read_corpus_table(spark, data_dir, "pages"), path), path
    )
    records = materialize(
        records.withColumn("payload_bytes", length("payload").cast("long")).drop(
            "payload"
        )
    )
    payload_sizes = records.groupBy("payload_digest").agg(
        F.max("payload_bytes").alias("payload_bytes")
    )
    records_with_size = lookup_join(
        records.drop("payload_bytes"), payload_sizes, ["payload_digest"]
    )
    return records_with_size.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of rule-based PII spans, plus all spans including model-detected ones."""
    docs = read_corpus_table(spark, data_dir, "documents")
    detections = pii.detect_pii(
        docs, pii.fit_span_model(generate_synthetic_examples(docs))
    )
    rule_spans = F.filter("spans", lambda span: span["by_rule"])

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_rule_spans(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    count_cols = map(count_rule_spans, ("email", "ip", "card", "phone"))
    digest = sha2(format_spans(rule_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id", *count_cols, digest, format_spans(col("spans")).alias("spans")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label at a 0.7 threshold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(
        docs, read_training_labels(spark, data_dir, "quality")
    )
    return quality.score_quality(docs, model).select(
        "doc_id", _is_held_out("quality"), "score", _predicted_label(0.7)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, classified at both 0.5 and the per-language threshold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = toxicity.classify_toxicity(
        docs, read_training_labels(spark, data_dir, "toxic")
    )
    return predictions.select(
        "doc_id",
        _is_held_out("toxic"),
        "score",
        _predicted_label(0.5),
        "threshold",
        "rejected",
    )


def plan_training_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with cyclic source weights 3, 1, 2, targeting 150% of all words and at most two copies per document."""
    return mixing.plan_mix(
        docs,
        mixing.assign_cyclic_weights(docs, [3, 1, 2]),
        total_share=1.5,
        max_copies=2,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    plan = plan_training_mix(read_corpus_table(spark, data_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicates, linked by at least 90% Jaccard similarity on 3-word shingles."""
    return jaccard.jaccard_components(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, min_percent=90
    )


def round_trip_token_files(docs: DataFrame, path: str) -> DataFrame:
    """Write token files to the new directory ``path``, then read them back and return per-document metadata."""
    vocabulary = Vocabulary.load("word_bpe_49k.json", end_id=2, by_word=True)
    token_files.write_token_files(tokenize(docs, vocabulary), path)
    decoded_df = token_files.read_token_files(docs.sparkSession, path)
    return decoded_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset and length in the corpus token files, and a checksum of its token ids."""
    return round_trip_token_files(
        read_corpus_table(spark, data_dir, "documents"), scratch_path(spark, "tokens")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are contaminated with benchmark text."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(docs, benchmark)


def training_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render logged conversations as ChatML with their loss spans, dropping any that are a prefix of a longer one."""
    return chats.format_chats(read_corpus_table(spark, data_dir, "conversations"))


def _is_held_out(label_col: str) -> Column:
    num_folds, held_out_fold = HELD_OUT_FOLDS[label_col]
    return (crc32(col("doc_id").cast("string")) % num_folds == held_out_fold).alias(
        "held_out"
    )


def _predicted_label(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")
