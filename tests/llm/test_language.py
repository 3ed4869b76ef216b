import zlib

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    create_numbered_documents,
    make_edge_case_rows,
    generate_prose,
    read_sample_rows,
)
from tests.support import collect_row_counts
from tillhouse.llm.jobs import document_languages, read_documents
from tillhouse.llm.language import fit_dictionaries, identify_language


def shift_letters(text: str) -> str:
    """Substitute letters to produce text in a second synthetic language."""
    return text.translate(str.maketrans("aeioutnbdf", "ouaeikmzqx"))


DICTIONARIES = {
    "plain": generate_prose(1, 3000).lower().encode(),
    "shifted": shift_letters(generate_prose(2, 3000).lower()).encode(),
}


def test_identifies_language_of_held_out_documents(spark, corpus_dir):
    predictions = collect_by_doc_id(document_languages(spark, corpus_dir))
    rows = read_sample_rows(corpus_dir)
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for doc_id, row in predictions.items()
    )
    is_correct = [
        predictions[row["doc_id"]].lang_pred == row["lang"]
        for row in rows
        if predictions[row["doc_id"]].held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 100


def test_predictions_ignore_sources_and_held_out_labels(spark, sample_dir, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    overrides = {
        "lang": F.when(is_held_out, "wrong").otherwise(F.col("lang")),
        "source": F.lit("other"),
    }
    read_documents(spark, sample_dir).withColumns(overrides).repartition(
        3
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_row_counts(
        document_languages(spark, str(tmp_path))
    ) == collect_row_counts(document_languages(spark, sample_dir))


def test_classifies_full_text_and_rejects_low_margin_predictions(spark):
    texts = [
        generate_prose(3, 300) + shift_letters(generate_prose(4, 3000)),
        generate_prose(5),
        "漢字",
        "12 + 34",
        None,
    ]
    predictions = collect_by_doc_id(
        identify_language(create_numbered_documents(spark, texts), DICTIONARIES)
    )
    assert [predictions[doc_id].language for doc_id in range(5)] == [
        "shifted",
        "plain",
        "und",
        "und",
        "und",
    ]
    assert [predictions[doc_id][1:3] for doc_id in (2, 3, 4)] == [
        ("plain", 0),
        ("und", 0),
        ("und", 0),
    ]


def test_enforces_sample_size_and_language_count_limits(spark):
    docs = create_documents_df(
        spark,
        [(seed, generate_prose(seed, 500), f"lang {seed % 3}") for seed in range(30)],
    )
    assert all(
        len(dictionary.decode()) <= 5 * 201
        for dictionary in fit_dictionaries(docs, passages=5).values()
    )
    with pytest.raises(ValueError, match="more than 2"):
        fit_dictionaries(docs, max_languages=2)


@pytest.mark.parametrize("sample_documents", [1, 5, 40])
def test_sample_excludes_duplicates_and_texts_without_letters(spark, sample_documents):
    distinct_df = create_numbered_documents(
        spark, [generate_prose(seed, 10) for seed in range(30)]
    )
    noise_df = create_numbered_documents(
        spark,
        [generate_prose(0, 10)] * 2000 + [None] * 2000 + [str(i) for i in range(2000)],
    )
    expected_sample_df = distinct_df.orderBy(F.xxhash64("text")).limit(sample_documents)
    assert (
        fit_dictionaries(distinct_df.union(noise_df), sample_documents)
        == fit_dictionaries(expected_sample_df)
        != {}
    )


def test_handles_edge_case_rows_and_few_languages(odd_docs, no_docs):
    dictionaries = fit_dictionaries(odd_docs)
    assert dictionaries.keys() == {"en", "xx"} and fit_dictionaries(no_docs) == {}
    assert (
        collect_row_counts(identify_language(odd_docs, dictionaries), "nearest")["und",]
        == 5
    )
    assert collect_row_counts(
        identify_language(odd_docs, {"en": dictionaries["en"]}), "nearest"
    ) == {("und",): 5, ("en",): 9}
    assert collect_row_counts(identify_language(odd_docs, {}), "nearest", "margin") == {
        ("und", 0): len(make_edge_case_rows())
    }
    assert identify_language(no_docs, dictionaries).isEmpty()
