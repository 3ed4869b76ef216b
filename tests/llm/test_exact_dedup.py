from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_documents_df,
    create_numbered_documents,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import assert_matches_sql, get_query_plan, collect_row_counts
from tillhouse.definitions import build_definition_sql
from tillhouse.llm.exact_dedup import (
    ChunkingConfig,
    build_chunk_store,
    drop_exact_duplicates,
    find_exact_duplicates,
    resolve_chunk_id_collisions,
)
from tillhouse.llm.jobs import exact_duplicates


def test_duplicate_groups_match_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        exact_duplicates(spark, corpus_dir),
        build_definition_sql("exact_duplicates"),
        corpus_dir,
    )


def test_reconstructs_texts_from_recipes_and_chunk_store(odd_docs):
    chunks_by_id = {
        bytes(row.chunk_id): row.chunk
        for row in build_chunk_store(odd_docs, ChunkingConfig()).collect()
    }
    reconstructed = (
        "".join(chunks_by_id[bytes(chunk_id)] for chunk_id in row.recipe)
        for row in find_exact_duplicates(odd_docs).collect()
    )
    assert Counter(reconstructed) == Counter(
        text or "" for _, text, *_ in make_edge_case_rows()
    )


def test_insertion_changes_at_most_one_chunk(spark):
    text = generate_prose(1, words=5000)
    original_chunks, edited_chunks = (
        set(row[0])
        for row in create_numbered_documents(spark, [text, "New. " + text])
        .select(ChunkingConfig().chunks(F.col("text")))
        .collect()
    )
    assert len(original_chunks) > 15 and len(original_chunks - edited_chunks) <= 1


def test_resolves_chunk_id_collisions_with_longer_ids(spark):
    docs = create_numbered_documents(spark, [f"text {i}" for i in range(300)])
    assert resolve_chunk_id_collisions(docs, ChunkingConfig(id_bytes=1)).id_bytes > 1
    assert collect_row_counts(
        find_exact_duplicates(docs, ChunkingConfig(id_bytes=1)), "group_size"
    ) == {(1,): 300}


def test_dedup_is_sensitive_to_order_repetition_case_and_whitespace(spark):
    docs = create_numbered_documents(
        spark, ["a.b.", "b.a.", "a.b.b.", "A.b.", "a.b. ", "é", "é", "a.b."]
    )
    assert collect_row_counts(
        find_exact_duplicates(docs, ChunkingConfig(mean_segments=1)).filter("NOT kept"),
        "doc_id",
        "keep_id",
    ) == {(0, 7): 1}


def test_keeps_one_row_per_edge_case_text_and_preserves_columns(odd_docs):
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [2, 3, 4, 5, 5, None, -6, 7, 8, 2**40]
    )
    assert collect_row_counts(deduped_df) <= collect_row_counts(odd_docs)


def test_breaks_ties_deterministically_for_same_id_and_text(spark):
    rows = [(1, "same", "en", "b"), (1, "same", "en", "a")]
    assert collect_row_counts(
        drop_exact_duplicates(create_documents_df(spark, rows))
    ) == collect_row_counts(
        drop_exact_duplicates(create_documents_df(spark, rows[::-1]))
    )


def test_handles_empty_input_and_uses_no_python_udfs(no_docs, odd_docs):
    assert drop_exact_duplicates(no_docs).isEmpty()
    assert "Python" not in get_query_plan(build_chunk_store(odd_docs, ChunkingConfig()))
