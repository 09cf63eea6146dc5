"""Shared Spark settings and sample data fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(autouse=True)
def few_tasks(configure) -> None:
    configure("spark.sql.shuffle.partitions", "3")


@pytest.fixture(scope="session")
def sample_corpus(sample_dir) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
