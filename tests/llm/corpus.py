"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwise.llm.queries import TABLE_SCHEMAS

SYLLABLES = "ka lo mi ne su ta ré vi zo ßa pu dö".split()
# Column names that the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = "score label size copies count shingles set_id spans text_hash doc key row fingerprint threshold ids".split()


def random_text(rng: Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = random_text(rng, 1)
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "a",
    "😀 İ ǅ  x y\x00",
    "z" * 300_000,
    random_text(Random(0), 60_000),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[str | None | tuple]
) -> DataFrame:
    """Build a ``documents`` DataFrame from texts (assigned IDs from 0) or tuples of its leading column values."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        [(*row, None, None, None)[:5] for row in rows], TABLE_SCHEMAS["documents"]
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})
