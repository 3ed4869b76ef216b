"""Helpers for joining deduplication results, computed on compact keys, back to the full documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.columns import text_or_empty


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a helper column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def text_sha256() -> Column:
    """Return the SHA-256 digest of the UTF-8 text as lowercase hex."""
    return F.sha2(text_or_empty(), 256)


def select_deduplicated_rows(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each ``doc_id`` and ``text_sha256`` pair in ``selected_keys``.

    The digest distinguishes rows with null or duplicate IDs. Ties are broken on the remaining
    columns, so the result is deterministic. The texts are shuffled once.
    """
    key_col = unique_column_name(docs, "_key")
    row_number_col = unique_column_name(docs, "_place")
    tiebreaker = F.to_json(F.struct("*").dropFields("text"))
    keyed = docs.withColumn(key_col, F.concat_ws(":", "doc_id", text_sha256()))
    # Spark also applies the one-row-per-key limit before the shuffle, so heavily duplicated rows do not cause skew.
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker))
    deduplicated = keyed.withColumn(row_number_col, row_number).filter(
        F.col(row_number_col) == 1
    )
    join_keys = selected_keys.select(
        F.concat_ws(":", "doc_id", "text_sha256").alias(key_col)
    )
    return deduplicated.join(join_keys, key_col, "left_semi").drop(
        key_col, row_number_col
    )
