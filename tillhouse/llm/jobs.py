"""Each operator over a folder that holds ``documents.parquet`` and ``pages.parquet``, with a flat result for audit."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.archive_reader import (
    read_index_entries,
    read_records,
    resolve_revisits,
)
from tillhouse.llm.archive_writer import write_packages
from tillhouse.llm.columns import summarize_spans
from tillhouse.llm.credentials import BASE_KINDS, find_secrets
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.language import UNDETERMINED, fit_dictionaries, identify_language
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.pieces import default_model_file, encode
from tillhouse.llm.pii import PII_KINDS, sanitise
from tillhouse.llm.quality import evaluate_quality
from tillhouse.llm.simhash import find_near_duplicates
from tillhouse.llm.suffix_dedup import remove_duplicate_substrings
from tillhouse.sources.scratch import materialize, scratch_path


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans in each document that contain PII or terms that could reveal it."""
    return sanitise(read_documents(spark, data_dir)).select(
        "doc_id", *summarize_spans(F.col("spans"), PII_KINDS)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to ZIP packages, read them back, and summarize each page's record and payload."""
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet")
    packages_df = write_packages(
        pages_df, scratch_path(spark, "packages"), datetime.now(timezone.utc)
    )
    records_df = read_records(read_index_entries(packages_df)).select(
        F.col("page").cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("sha1"),
        "record_type",
        "record_id",
        "refers_to",
    )
    return resolve_revisits(
        materialize(records_df), ["page_id", "payload_bytes", "sha1"]
    ).select(
        "page_id",
        F.coalesce("response.payload_bytes", "payload_bytes").alias("payload_bytes"),
        _base32(F.coalesce("response.sha1", "sha1")).alias("payload_digest"),
        "record_type",
        F.col("response.page_id").alias("refers_to"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and that group's canonical document."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("recipe")


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets, with counts of those classified as live or example.

    Each source is treated as an owner and each document as a repository.
    """

    def count_verdict(verdict: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda secret: secret.verdict == verdict))
            .cast("long")
            .alias(f"n_{verdict}")
        )

    secrets_df = find_secrets(
        read_documents(spark, data_dir), owner="source", repository="doc_id"
    )
    return secrets_df.select(
        "doc_id",
        *summarize_spans(F.col("secrets"), BASE_KINDS),
        count_verdict("live"),
        count_verdict("example"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on an 80% training split, then predict each document's language and flag low-margin predictions."""
    docs_df = read_documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return identify_language(
        docs_df, fit_dictionaries(docs_df.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("nearest").alias("lang_pred"),
        F.col("margin").alias("score"),
        (F.col("language") == UNDETERMINED).alias("rejected"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, distances from its language's prose baseline, and keep decision."""
    return evaluate_quality(read_documents(spark, data_dir))


def piece_segmentations(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's top four subword segmentations and whether the best decodes to the original text."""
    return encode(read_documents(spark, data_dir), model_file or default_model_file())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings seen in earlier documents; return per-document removal counts and a checksum of the rest."""
    return remove_duplicate_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document occurrence in a source-balanced mixture, with its epoch and position."""
    mixture_df = mix_sources(read_documents(spark, data_dir))
    return mixture_df.select(
        "document.doc_id", "document.source", *mixture_df.drop("document").columns
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = find_near_duplicates(read_documents(spark, data_dir)).drop(
        "text_sha256"
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 base32, five bytes at a time."""
    groups = [
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    ]
    return F.translate(
        F.concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
