"""Helpers for building small test corpora. All generated text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

SCHEMA = "doc_id bigint, text string, lang string, source string"
_COMMON_WORDS = "the of and to a in is that it for".split()
_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va wé yü".split()
# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "row kept words word place key _key _place _salt count spans term slab bucket document fingerprint recipe "
    "n_words n_tokens block epoch position origin result owner matches payload record_id sha256 windows"
).split()


def generate_prose(seed: int, words: int = 120) -> str:
    """Generate sentences from common English words and random pseudo-words."""
    rng, sentences = random.Random(seed), []

    def generate_word() -> str:
        return (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.35
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )

    for start in range(0, words, 10):
        sentences.append(
            " ".join(
                generate_word() for _ in range(min(10, words - start))
            ).capitalize()
            + rng.choice([". ", ".\n"])
        )
    return "".join(sentences).strip()


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty and very long texts, ties, and duplicate rows and ids."""
    return [
        (1, None, "en", "web"),
        (2, "", None, None),
        (3, " \t\r\n\x0b\x0c", "en", "web"),
        (4, generate_prose(1), "en", None),
        (4, generate_prose(1), "en", None),
        (5, generate_prose(2), None, "web"),
        (5, generate_prose(3), "en", "books"),
        (None, generate_prose(3), "en", "books"),
        (None, generate_prose(4), "en", "web"),
        (None, None, None, None),
        (-6, generate_prose(5, words=40_000), "en", "books"),
        (7, "x" * 30_000, "en", "web"),
        (8, "9" * 30_000, "en", "web"),
        (2**40, "İ ß 😀 漢字 a b \x00 ▁ é ", "xx", "web"),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from tuples, filling missing trailing columns with null."""
    return create_df(spark, SCHEMA, rows)


def create_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    """Create documents with the same language and source, and sequential ids starting at 0."""
    return create_documents_df(
        spark, ((doc_id, text, "en", "web") for doc_id, text in enumerate(texts))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in (*_CONFLICTING_COLUMNS, "dotted.name")}
    )


def read_sample_rows(folder: str) -> list[dict]:
    return pq.read_table(f"{folder}/documents.parquet").to_pylist()


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
