"""The ready-made corpus queries and the pipeline. The planted texts are made up for the tests."""

import re
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate, product
from random import Random

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tillwise.llm import portable_sql, queries
from tillwise.session import materialize
from tillwise.sources.tables import get_table_path

NATIVE_QUERIES = [queries.personal_data, queries.source_mix, queries.training_chats]
PYTHON_UDF_QUERIES = [
    queries.archived_pages,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.similar_documents,
    queries.tokenized_documents,
    queries.benchmark_leaks,
    corpus_pipeline.run,
]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.archived_pages, portable_sql.PAGE_REVISITS),
        (queries.source_mix, portable_sql.SOURCE_TARGETS),
        (queries.similar_documents, portable_sql.SHINGLE_COMPONENTS),
        (queries.training_chats, portable_sql.MAXIMAL_CHATS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_against_its_sql(spark, medium_data, query, sql):
    with duckdb.connect() as connection:
        for table in queries.TABLE_SCHEMAS:
            connection.read_parquet(get_table_path(medium_data, table)).create_view(
                table
            )
        expected = pa.table(connection.sql(sql))
    assert_same_rows(
        query(spark, medium_data).select(*expected.column_names).toArrow(), expected
    )


def test_empty_tables_give_empty_results(spark, tmp_path):
    for table, schema in queries.TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(
            get_table_path(str(tmp_path), table)
        )

    def run(query) -> None:
        result = query(spark, str(tmp_path))
        if query in NATIVE_QUERIES:
            assert not re.search(
                "Python|Pandas|Arrow|RDD",
                result._jdf.queryExecution().executedPlan().toString(),
            )
        assert result.collect() == [], query.__name__

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(run, [*reversed(PYTHON_UDF_QUERIES), *NATIVE_QUERIES]))


def test_nulls_in_every_column_and_repeated_rows_lose_no_id(spark, tmp_path):
    texts = ["", random_text(Random(2), 30)]
    values = {
        "documents": [[1, 2], texts, ["en"], ["web"], [7]],
        "labels": [[1], [0, 1], [0]],
        "benchmark": [[1], [random_text(Random(3), 30)]],
        "pages": [[1, 2], ["https://shop.example/"], texts],
        "conversations": [[1, 2], [0], ["user"], texts],
    }
    for table, columns in values.items():
        rows = 2 * list(product(*([None, *column] for column in columns)))
        stored = with_conflicting_columns(
            spark.createDataFrame(rows, queries.TABLE_SCHEMAS[table])
        )
        stored.coalesce(1).write.parquet(get_table_path(str(tmp_path), table))

    def run(query) -> None:
        expected = {1} if query is queries.training_chats else {None, 1, 2}
        assert {
            row[0] for row in query(spark, str(tmp_path)).collect()
        } == expected, query.__name__

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(run, [*reversed(PYTHON_UDF_QUERIES), *NATIVE_QUERIES]))


def test_each_stage_acts_on_what_the_one_before_kept(spark, medium_data):
    random = Random(1)
    original = random_text(random, 300)
    item = queries.read_corpus_table(spark, medium_data, "benchmark").first().text
    planted = {
        "toxicity": [
            (
                -1,
                f"{random_text(random, 40)} you stupid worthless idiot {random_text(random, 40)}",
            )
        ],
        "near_duplicates": [
            (-2, original),
            (-3, apply_random_edits(random, original, 2)),
        ],
        "decontamination": [
            (-4, f"{random_text(random, 40)} {item} {random_text(random, 40)}")
        ],
    }
    clean = [
        (-5, original),
        (None, random_text(random, 9)),
        *enumerate(EDGE_CASE_TEXTS[:-1], -20),
    ]
    rows = [(*row, "en", "planted") for row in sum(planted.values(), clean)]
    docs = with_conflicting_columns(
        queries.read_corpus_table(spark, medium_data, "documents").union(
            make_documents_df(spark, rows)
        )
    )

    kept = {"input": docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = materialize(stage(spark, docs, medium_data))
        assert docs.columns == columns or name == "token_files"
        kept[name] = docs.select("doc_id").collect()

    for before, name in zip(kept, planted):
        gone = {row.doc_id for row in set(kept[before]) - set(kept[name])}
        assert {doc_id for doc_id in gone if doc_id < 0} == {
            doc_id for doc_id, _ in planted[name]
        }
        assert len(gone) < 0.2 * len(kept[before])
    assert set(kept["source_mix"]) <= set(kept["decontamination"])
    assert len(kept["source_mix"]) > len(kept["decontamination"])
    assert_same_rows(kept["token_files"], kept["source_mix"])
    written = docs.orderBy("doc_id", "start").collect()
    assert [row.start for row in written] == list(
        accumulate((row.n_tokens for row in written[:-1]), initial=0)
    )
