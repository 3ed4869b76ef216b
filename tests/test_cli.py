import json
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tillhouse.cli import main
from tillhouse.jobs import all_jobs
from tillhouse.sources.catalog import register_views
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import SOURCE_TABLES

pytestmark = pytest.mark.usefixtures("spark")

# Synthetic CSV exports for one nightly load.
CSV_RECORDS = {
    "customers": "1,Ada,Berg,,01/02/2025,{tier},{edited}\n",
    "products": "1,Kettle,kitchen,20.0,2026-08-01\n",
    "stores": "1,Harbour,north,online\n",
    "orders": "1,1,1,2026-08-20 00:00:00,completed,online\n",
    "order_items": "1,1,1,2,19.5,0.1\n2,1,1,-1,5.0,0.0\n",
    "payments": "1,1,2026-08-20,22/08/2026,35.1,card\n",
    "returns": "1,7,2026-08-25,5.0,faulty\n",
}


def run_and_read_output(folder: Path, *args: str) -> list[tuple]:
    assert main([*args, "--save", str(folder)]) == 0
    return [tuple(row.values()) for row in pq.read_table(folder).to_pylist()]


def test_list_shows_every_job_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    )
    assert descriptions.keys() == all_jobs().keys()


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in all_jobs() if f"| `{name}` |" not in readme] == []


def test_precheck_fails_on_empty_dir_and_passes_on_generated_exports(tmp_path):
    assert main(["precheck", str(tmp_path)]) == 1
    assert (
        main(["generate", str(tmp_path), "--orders", "50", "--order-items", "100"]) == 0
    )
    assert main(["precheck", str(tmp_path)]) == 0


def test_consecutive_csv_loads_build_scd2_history(tmp_path, capsys):
    lake_root = str(tmp_path / "lake")
    for run_date, tier, updated_at in (
        ("2026-09-01", "silver", "2026-08-01"),
        ("2026-09-02", "gold", "01/09/2026"),
    ):
        for table in SOURCE_TABLES:
            records = CSV_RECORDS[table.name].format(tier=tier, edited=updated_at)
            (tmp_path / table.file_name).write_text(
                ",".join(table.columns) + "\n" + records
            )
        assert (
            main(
                [
                    "run",
                    str(tmp_path),
                    lake_root,
                    "--run-time",
                    f"{run_date}T03:00",
                    "--strict",
                ]
            )
            == 0
        )
        counts = json.loads(capsys.readouterr().out)["tables"]
        assert counts["silver.order_items_validated"] == {
            "row_count": 2,
            "flagged_rows": 1,
            "unknown_rows": 0,
        }

    query = """
        SELECT loyalty_tier, current_loyalty_tier, string(valid_to), string(order_net_amount), settlement_lag_days
        FROM gold_fct_orders JOIN silver_customers_scd2 USING (customer_id)
        WHERE NOT is_current
    """
    rows = run_and_read_output(tmp_path / "out", "sql", lake_root, query)
    assert rows == [("silver", "gold", "2026-09-01 00:00:00", "35.1000", 2)]


def test_job_parameters_are_exposed_as_cli_options(sample_dir, tmp_path):
    assert (
        len(
            run_and_read_output(
                tmp_path / "peek", "job", "peek_payments", sample_dir, "--rows", "3"
            )
        )
        == 3
    )
    date_range_args = ("--first-day", "2026-01-01", "--last-day", "2026-01-01")
    rows = run_and_read_output(
        tmp_path / "tiers", "job", "tier_members_daily", sample_dir, *date_range_args
    )
    assert {str(row[0]) for row in rows} == {"2026-01-01"}


def test_stream_processes_all_available_input(sample_dir, lake, tmp_path):
    (tmp_path / "payments").mkdir()
    payments = pq.read_table(
        shutil.copy(Path(sample_dir, "raw_payments.parquet"), tmp_path / "payments")
    )
    assert main(["stream", "unique_payments", str(tmp_path), lake.root]) == 0
    assert lake.table("silver", "unique_payments").read().count() == len(
        payments["payment_id"].unique()
    )


def test_catalog_view_is_refreshed_after_stream_batches_and_compaction(
    spark, sample_dir, lake, tmp_path
):
    (tmp_path / "payments").mkdir()
    payments = pq.read_table(Path(sample_dir, "raw_payments.parquet")).sort_by(
        "load_date"
    )
    for num_rows in (5, 10):
        pq.write_table(
            payments[:num_rows], tmp_path / "payments" / f"{num_rows}.parquet"
        )
        assert (
            main(
                [
                    "stream",
                    "unique_payments",
                    str(tmp_path),
                    lake.root,
                    "--catalog-prefix",
                    "live_",
                ]
            )
            == 0
        )
        assert spark.table("live_silver.unique_payments").count() == len(
            payments[:num_rows]["payment_id"].unique()
        )

    other_lake = Lake(spark, str(tmp_path / "elsewhere"))
    register_views(
        other_lake,
        [other_lake.table("silver", "unique_payments").overwrite(spark.range(1))],
        "other_",
    )
    assert main(["compact", lake.root]) == 0 and lake.unused_folders()
    compacted_df = lake.table("silver", "unique_payments").read()
    assert set(spark.table("live_silver.unique_payments").inputFiles()) == set(
        compacted_df.inputFiles()
    )
    assert spark.table("other_silver.unique_payments").count() == 1
