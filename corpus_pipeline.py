"""From raw documents to token ids: filter, deduplicate, mix and tokenise.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input schema, including extra columns. The first stage drops rows with null text and the second drops
duplicate rows. Rows with nulls in other columns are processed normally, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.jobs import read_documents
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.pieces import default_model_file, encode
from tillhouse.llm.quality import drop_low_quality
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.sources.scratch import materialize_steps


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or unlike typical prose in their language."""
    return drop_low_quality(docs)


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources, upsample small ones, and return the documents in training order."""
    return mix_sources(docs).orderBy("position").select("document.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row into its n-best segmentations, and decode to verify a lossless round trip."""
    return encode(docs, default_model_file())


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", deduplicate_exactly),
    ("near_dedup", deduplicate_nearly),
    ("mix_sources", mix),
    ("tokenise", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet on shared storage and deleted once the next output is written.
    """
    steps = (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES)
    *_, encoded_df = materialize_steps(read_documents(spark, sf_dir), steps)
    return encoded_df
