from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from penstock.session import get_session
from penstock.sources.tables import Tables
from tests.odd_tables import make_edge_case_tables, write_tables

# Small test queries finish too quickly to benefit from the optimizing JIT compiler.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Use different session and JVM time zones, one with a midnight DST gap, to expose time zone dependencies."""
    work_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        {
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Duser.timezone=Asia/Kolkata -Dderby.system.home={work_dir} {FAST_JIT_OPTIONS}",
            "spark.sql.session.timeZone": "America/Havana",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture
def tables_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Tables]:
    """Return a factory that builds a ``Tables`` source from rows keyed by table name."""
    return lambda **rows_by_table: Tables(
        spark, write_tables(tmp_path_factory.mktemp("tables"), **rows_by_table)
    )
