"""Test the CLI workflows documented in the README."""

import shutil

import pytest

from tillwise.cli import main
from tillwise.session import run_concurrently
from tillwise.sources.shop import Shop
from tillwise.sources.stored import UpsertTable
from tillwise.streaming.catalog import JOB_NAMES, create_job


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0) -> str:
        assert main([str(arg) for arg in args]) == status
        output = capsys.readouterr()
        return output.err if status else output.out

    return run_command


def test_end_to_end_workflow_on_generated_data(spark, run, tmp_path):
    shop_dir = tmp_path / "shop"
    warehouse_dir = tmp_path / "warehouse"
    assert "purchases: 300 rows" in run(
        "generate", shop_dir, "--customers", 30, "--purchases", 300
    )
    assert "matrix: 30 buyers" in run("build", shop_dir, warehouse_dir)
    assert "Ten most bought products: 10 rows" in run("reports", warehouse_dir)
    assert "main_cities" in run("segment", warehouse_dir, "-k", 3)
    assert "recommendations_" in run(
        "recommend", warehouse_dir, "--export", tmp_path / "exports"
    )
    statement = "SELECT DISTINCT segment FROM customer_segments"
    assert "Segments: 3 rows" in run(
        "sql", warehouse_dir, statement, "--title", "Segments"
    )
    customer = Shop(spark, str(shop_dir)).customers.first()
    page = run(
        "customer",
        warehouse_dir,
        customer.customer_name,
        "--export",
        tmp_path / "exports",
    )
    assert customer.email in page and "recommendations_" in page
    assert "demo.customer_segments: SELECT" in run("publish", warehouse_dir, "demo")
    assert "stale_count" in run(
        "reconcile", shop_dir, warehouse_dir, tmp_path / "findings"
    )
    run("generate", shop_dir, "--customers", 5, "--purchases", 5)
    assert run("superseded", shop_dir) == ""
    assert len(run("superseded", shop_dir, "--keep", 1).splitlines()) == 6


def test_audit_ingest_and_apply_feed_commands(spark, run, odd_dir, tmp_path):
    assert "hidden_namesake" in run("audit", odd_dir, tmp_path / "audit")
    assert "bad_shape" in run("ingest", odd_dir, tmp_path / "ingested")
    run("apply-feed", odd_dir, tmp_path, "spend")
    assert (
        UpsertTable(spark, f"{tmp_path}/spend/customer_spend", ["customer_id"]).latest()
        == 1
    )
    run("apply-feed", odd_dir, tmp_path, "customers")
    assert (
        UpsertTable(spark, f"{tmp_path}/customers", ["customer_id"]).read().count() > 60
    )


def test_every_streaming_job_processes_available_input(spark, run, odd, tmp_path):
    input_dir = tmp_path / "inbox"
    for table in ("purchases", "purchase_feed", "dashboard_requests"):
        (input_dir / table).mkdir(parents=True)
        shutil.copy(odd.locate(table), input_dir / table)

    def run_job_and_count_rows(job_name: str) -> int:
        job, stream = create_job(
            job_name, odd, str(input_dir), f"{tmp_path}/{job_name}"
        )
        return job.catch_up(stream).count()

    assert all(run_concurrently(spark, run_job_and_count_rows, JOB_NAMES))
    assert "avg_ticket" in run("stream", odd.folder, input_dir, tmp_path, "spend")


def test_query_command_prints_or_writes_results(spark, run, corner_dir, tmp_path):
    assert "Lamp" in run("query", corner_dir, "top_products")
    run("query", corner_dir, "customer_spend", "--output", tmp_path / "spend")
    assert spark.read.parquet(f"{tmp_path}/spend").count() == 4


def test_missing_input_is_reported_without_a_traceback(run, tmp_path):
    assert "no build at" in run("reports", tmp_path, status=1)
    output_dirs = tmp_path / "warehouse", tmp_path / "exports"
    assert "is missing from" in run("refresh", tmp_path, *output_dirs, status=1)
