import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from pitchlake.catalog import QUERIES
from pitchlake.session import ROWS_PER_TASK_SETTING, build_session
from pitchlake.sources.lake import Lake
from pitchlake.sources.leagues import read_leagues
from tests.support.awkward import EdgeCaseTableGenerator
from tests.support.build import TABLE_SCHEMAS, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "pitchlake tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """Return the directory containing the sample snapshots sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_snapshot(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Path:
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseTableGenerator(seed=1).all()
    )


@pytest.fixture
def query(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., DataFrame]:
    """Run a query by name. Keywords that name a table supply its rows; the rest go to the query."""

    def run_query(name: str, **kwargs: object) -> DataFrame:
        tables = {table: kwargs.pop(table) for table in TABLE_SCHEMAS.keys() & kwargs}
        snapshot_dir = write_snapshot(tmp_path_factory.mktemp("snapshot"), **tables)
        return QUERIES[name](spark, str(snapshot_dir), **kwargs)

    return run_query


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake.at(spark, str(tmp_path / "lake"))


@pytest.fixture
def leagues(spark: SparkSession) -> DataFrame:
    return read_leagues(spark)


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold so that small inputs exercise the skew-handling plans."""
    spark.conf.set(ROWS_PER_TASK_SETTING, "8")
    yield
    spark.conf.unset(ROWS_PER_TASK_SETTING)
