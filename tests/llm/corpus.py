"""Helpers for building small test corpora. All generated text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimloom.definitions import load_sql_definition
from tests.support import make_df, sort_rows, get_physical_plan, collect_sorted_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "12 + 34",
    "Ünï çödé 漢字 😀 \x00 İK end",
    "z" * 3000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "_block _bytes block count digest distance group held_out key kept n_words others position row score "
    "shard shingle size slot text_hash threshold toxic turn window words x0"
).split()


def generate_text(
    seed: int, length: int, alphabet: str = "abcdefghijklmnop", vocabulary: int = 3000
) -> str:
    """Generate ``length`` random words from a seed-independent vocabulary built from ``alphabet``."""
    rng = random.Random(str(seed))
    word_ids = (rng.randrange(vocabulary) * 7919 + 1000 for _ in range(length))
    base = len(alphabet)
    return " ".join(
        "".join(alphabet[n // base**place % base] for place in range(3 + n % 4))
        for n in word_ids
    )


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with randomly chosen words replaced or deleted."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice([[], ["typo"], [f"typo{seed}"]])
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Sequence[str | None | tuple]
) -> DataFrame:
    """Build a documents DataFrame that also includes ``CONFLICTING_COLUMNS``.

    Each row is either a text, whose index becomes its doc_id, or a (doc_id, text, lang, source)
    tuple in which lang and source are optional.
    """
    partial_rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    full_rows = [row + ("en", "web")[len(row) - 2 :] for row in partial_rows]
    df = make_df(
        spark, "doc_id long, text string, lang string, source string", full_rows
    )
    return with_conflicting_columns(df)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def with_edge_case_rows(texts: Sequence[str]) -> list[tuple]:
    """Number ``texts`` and append edge-case texts, a very long text, a duplicate row and a row with null metadata."""
    rows = [*enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(-1, 30_000)])]
    return [*rows, rows[0], (None, generate_text(-2, 70), None, None)]


def assert_matches_reference_sql(
    result: DataFrame, query_name: str, data_dir: str
) -> None:
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
        )
    expected = connection.sql(load_sql_definition(query_name))
    assert result.columns == expected.columns
    assert collect_sorted_rows(result) == sort_rows(expected.fetchall()) != []


def assert_no_python_udfs_or_cartesian(result: DataFrame) -> None:
    assert not any(
        keyword in get_physical_plan(result)
        for keyword in ("Python", "InArrow", "InPandas", "Cartesian")
    )
