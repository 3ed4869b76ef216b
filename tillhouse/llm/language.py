"""Compression-based language identification.

Text compresses best with a dictionary built from the same language. Each language gets a zstandard
raw-content dictionary of sample passages, and every text is compressed with each dictionary. The
language with the smallest output is selected unless its margin over the second best is too small.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.columns import text_or_empty
from tillhouse.llm.workers import prepare_workers

UNDETERMINED = "und"
_PASSAGE_PATTERN = r"\S.{0,199}"
# Compress in blocks to weight all of a long text equally; otherwise its own history soon outweighs the dictionary.
_BLOCK_BYTES = 2048


def fit_dictionaries(
    labelled_df: DataFrame,
    sample_documents: int = 500,
    passages: int = 600,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang`` from passages of its ``text``.

    Sampling is bounded and deterministic. For each language, it takes up to ``sample_documents`` distinct texts
    with the lowest hashes, and from those up to ``passages`` distinct passages of at most 200 characters.
    Rows with a null language or no letters are ignored. More than ``max_languages`` distinct labels raises
    ``ValueError``, which bounds the size of the result.
    """

    def take_lowest_hashes(df: DataFrame, col_name: str, sample_size: int) -> DataFrame:
        hash_rank = F.row_number().over(
            Window.partitionBy("lang").orderBy(F.xxhash64(col_name))
        )
        return df.withColumn("place", hash_rank).filter(F.col("place") <= sample_size)

    texts_df = labelled_df.select("lang", "text").filter(F.isnotnull("lang"))
    if len(texts_df.select("lang").distinct().take(max_languages + 1)) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    texts_df = texts_df.filter(_has_letter(F.col("text")))
    # Shuffle only texts whose hash could be among the lowest, so a large language does not cause skew.
    candidates_df = texts_df.filter(
        _has_low_hash(texts_df, sample_documents)
    ).distinct()

    passage = F.explode(
        F.regexp_extract_all(
            _normalize_letters(F.col("text")), F.lit(_PASSAGE_PATTERN), 0
        )
    )
    passages_df = (
        take_lowest_hashes(candidates_df, "text", sample_documents)
        .select("lang", passage.alias("passage"))
        .distinct()
    )
    content = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "passage"))).passage, " "
    )
    dictionaries_df = (
        take_lowest_hashes(passages_df, "passage", passages)
        .groupBy("lang")
        .agg(content)
    )
    return {lang: text.encode() for lang, text in dictionaries_df.collect()}


def identify_language(
    docs_df: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.02,
    level: int = 5,
) -> DataFrame:
    """Return ``doc_id``, the ``nearest`` language, its ``margin`` and the accepted ``language`` for every row.

    Prediction uses the full text and no other column. The margin, from 0 to 1, is the fraction of bytes the
    best dictionary saves over the second best, or over no dictionary if there is only one. Below ``min_margin``
    the language is ``und``. Ties are broken by language name and have margin 0. Both language columns are
    ``und`` if the text is null or has no letters, or if there are no dictionaries.
    """
    prepare_workers(docs_df.sparkSession)
    languages = sorted(dictionaries)
    broadcast_dictionaries = docs_df.sparkSession.sparkContext.broadcast(
        [dictionaries[lang] for lang in languages]
    )

    @F.arrow_udf("struct<nearest: string, margin: double>")
    def score_languages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        dict_compressors = [
            _create_compressor(content, level)
            for content in broadcast_dictionaries.value
        ]
        compressors = dict_compressors + [_create_compressor(b"", level)] * (
            2 - len(dict_compressors)
        )
        labels = pa.array(languages or [UNDETERMINED])
        for texts in batches:
            sizes = np.empty((len(texts), len(compressors)))
            for row_index, text in enumerate(texts):
                data = text.as_py() or b" "
                blocks = [
                    data[start : start + _BLOCK_BYTES]
                    for start in range(0, len(data), _BLOCK_BYTES)
                ]
                sizes[row_index] = [
                    sum(map(len, map(compressor.compress, blocks)))
                    for compressor in compressors
                ]
            best_size, second_best_size = np.sort(sizes, axis=1)[:, :2].T
            fields = [
                labels.take(sizes[:, : len(labels)].argmin(axis=1)),
                pa.array(1 - best_size / second_best_size),
            ]
            yield pa.StructArray.from_arrays(
                fields, ["nearest", "margin"], mask=texts.is_null()
            )

    normalized_text = F.when(
        _has_letter(text_or_empty()), _normalize_letters(text_or_empty())
    )
    scored_df = docs_df.select(
        "doc_id", score_languages(normalized_text.cast("binary")).alias("result")
    )
    nearest = F.coalesce("result.nearest", F.lit(UNDETERMINED))
    margin = F.coalesce("result.margin", F.lit(0.0))
    language = F.when(margin >= min_margin, nearest).otherwise(UNDETERMINED)
    return scored_df.select(
        "doc_id",
        nearest.alias("nearest"),
        margin.alias("margin"),
        language.alias("language"),
    )


def _has_low_hash(texts_df: DataFrame, sample_size: int) -> Column:
    """Build a predicate matching each language's ``sample_size`` lowest-hash distinct texts, and few others.

    A histogram of distinct hashes by bit length gives the smallest length cutoff that includes enough texts.
    """
    unsigned_hash = F.xxhash64("text").bitwiseXOR(F.lit(-(2**63)))
    hashes_df = texts_df.select("lang", unsigned_hash.alias("hash")).distinct()
    histogram_df = hashes_df.groupBy(
        "lang", F.length(F.bin("hash")).alias("bits")
    ).count()
    num_shorter = F.sum("count").over(
        Window.partitionBy("lang").orderBy("bits")
    ) - F.col("count")
    cutoffs_df = (
        histogram_df.withColumn("shorter", num_shorter)
        .filter(F.col("shorter") < sample_size)
        .groupBy("lang")
        .agg(F.max("bits"))
    )
    cutoff_exprs = (
        F.when(F.col("lang") == lang, bits) for lang, bits in cutoffs_df.collect()
    )
    return F.length(F.bin(unsigned_hash)) <= F.coalesce(*cutoff_exprs, F.lit(0))


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _normalize_letters(text: Column) -> Column:
    """Lowercase text and collapse non-letters to single spaces so case, digits and markup do not bias scores."""
    return F.lower(F.regexp_replace(text, r"[^\p{L}\p{M}]{2,}|[^\p{L}\p{M} ]", " "))


def _create_compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
    if not content:
        return zstandard.ZstdCompressor(level=level)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=level)
    return zstandard.ZstdCompressor(level=level, dict_data=dictionary)
