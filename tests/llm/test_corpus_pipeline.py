from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import create_documents_df, generate_prose
from tests.support import collect_row_counts, create_session_with_checkpoint_dir
from tillhouse.llm.pieces import decode, default_model_file
from tillhouse.sources.scratch import materialize


def run_stages(docs) -> list:
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(docs.sparkSession, results[-1], "")))
    return results[1:]


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    long_text = generate_prose(0, words=3000)
    injected_texts = {
        100: "too short",
        101: generate_prose(200).upper(),
        102: generate_prose(1),
        103: long_text,
        104: long_text + " End.",
    }
    texts = {doc_id: generate_prose(doc_id) for doc_id in range(1, 81)} | injected_texts
    docs = create_documents_df(
        spark,
        [
            (doc_id, text, "en", "small" if doc_id % 8 == 3 else "large")
            for doc_id, text in texts.items()
        ],
    )
    *stage_dfs, encoded_df = run_stages(docs)
    filtered, exact_deduped, near_deduped, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert (
        texts.keys() - filtered.keys(),
        set(filtered - exact_deduped),
        set(exact_deduped - near_deduped),
    ) == ({100, 101}, {1}, {104})
    assert set(mixed) < set(near_deduped) and {
        doc_id % 8 for doc_id, count in mixed.items() if count > 1
    } == {3}
    assert collect_row_counts(decode(encoded_df, default_model_file())) == {
        (doc_id, texts[doc_id]): count for doc_id, count in mixed.items()
    }

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    result_df = corpus_pipeline.run(
        create_session_with_checkpoint_dir(spark, tmp_path / "scratch"), str(tmp_path)
    )
    assert Counter(row.doc_id for row in result_df.collect()) == mixed
    assert len(list(tmp_path.glob("scratch/**/_SUCCESS"))) == 1


@pytest.mark.parametrize(
    ("table", "is_empty"), [("odd_docs", False), ("no_docs", True)]
)
def test_stages_preserve_schema_on_edge_case_and_empty_input(request, table, is_empty):
    docs = request.getfixturevalue(table)
    *stage_dfs, encoded_df = run_stages(docs)
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    assert encoded_df.isEmpty() == is_empty
