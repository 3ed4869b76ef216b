from tillhouse.llm.__main__ import main
from tillhouse.llm.jobs import read_documents


def test_job_writes_one_row_per_document(spark, sample_dir, tmp_path):
    main(["exact_duplicates", sample_dir, str(tmp_path / "groups")])
    assert (
        spark.read.parquet(str(tmp_path / "groups")).count()
        == read_documents(spark, sample_dir).count()
    )
