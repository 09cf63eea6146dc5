"""Shared fixtures for the Spark session and test datasets."""

import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import shops
from tillwise.session import build_session
from tillwise.sources import files
from tillwise.sources.scratch import scratch_scope
from tillwise.sources.shop import Shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Tests read stage metrics; past this limit, Spark evicts even the most recent stages.
        "spark.ui.retainedStages": "100000",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    with scratch_scope(session):
        yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure) -> None:
    """Simulate a cluster: disable partition coalescing and auto-broadcast, and shrink batches."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")


@pytest.fixture
def stop_at(monkeypatch) -> Callable[[str], None]:
    """Interrupt a job once, just before it writes the first marker whose path matches a pattern."""
    create_marker, patterns = files.create_marker, []

    def create_marker_or_raise(spark: SparkSession, path: str) -> None:
        if patterns and re.search(patterns[0], path):
            raise InterruptedError(f"stopped at {patterns.pop(0)}")
        create_marker(spark, path)

    monkeypatch.setattr(files, "create_marker", create_marker_or_raise)
    return patterns.append


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture
def rows_read(spark) -> Callable[[], int]:
    """Return a function that counts the rows read from files by all tasks since its last call."""
    context = spark.sparkContext._jsc.sc()
    next_stage_id = [0]

    def count_input_records() -> int:
        context.listenerBus().waitUntilEmpty()
        first_stage_id, next_stage_id[0] = (
            next_stage_id[0],
            context.dagScheduler().nextStageId(),
        )
        stages = map(
            context.statusStore().lastStageAttempt,
            range(first_stage_id, next_stage_id[0]),
        )
        return sum(stage.inputRecords() for stage in stages)

    next_stage_id[0] = context.dagScheduler().nextStageId()
    return count_input_records


@pytest.fixture
def stages_of(spark) -> Callable[[Callable[[], object]], list]:
    """Return a function that runs an action and collects metrics for each executed stage."""
    context = spark.sparkContext._jsc.sc()

    def collect_stage_metrics(action: Callable[[], object]) -> list:
        first_stage_id = context.dagScheduler().nextStageId()
        action()
        context.listenerBus().waitUntilEmpty()
        stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
        stages = map(context.statusStore().lastStageAttempt, stage_ids)
        return [stage for stage in stages if stage.numCompleteTasks()]

    return collect_stage_metrics


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return shops.write_source_tables(
        tmp_path_factory.mktemp("odd"), shops.make_edge_case_dataset()
    )


@pytest.fixture(scope="session")
def corner_dir(tmp_path_factory) -> str:
    return shops.write_source_tables(
        tmp_path_factory.mktemp("corner"), shops.make_small_dataset()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return shops.write_source_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def odd(spark, odd_dir) -> Shop:
    return Shop(spark, odd_dir)


@pytest.fixture(scope="session")
def corner(spark, corner_dir) -> Shop:
    return Shop(spark, corner_dir)
