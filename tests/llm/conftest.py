from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def corpus_dir(sample_root: Path) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_docs(shuffling_spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(
        create_documents_df(shuffling_spark, make_edge_case_rows())
    )


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return create_documents_df(spark, [])
