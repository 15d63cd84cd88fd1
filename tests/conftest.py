import os
from collections.abc import Callable, Iterable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carveout.functions.frames import create_local_df
from carveout.session import build_session
from tests.compare import plans_for_huge_tables
from tests.snapshots import Snapshot, edge_case_rows, generate_dirty_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark) -> Callable[[Iterable[tuple], str], DataFrame]:
    """Return a factory that creates a DataFrame from tuples and a DDL schema."""

    def create_df(rows: Iterable[tuple], schema: str) -> DataFrame:
        column_names = StructType.fromDDL(schema).names
        return create_local_df(
            spark, (dict(zip(column_names, row)) for row in rows), schema
        )

    return create_df


@pytest.fixture
def setting(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for one test and restore them afterward."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(spark) -> Iterator[None]:
    with plans_for_huge_tables(spark):
        yield


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture(scope="session")
def sample() -> Snapshot:
    """The sample snapshot with 5,000 orders."""
    return Snapshot(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> Snapshot:
    """A small random snapshot in which any foreign key may be null, dangling or cross-tenant."""
    return Snapshot.write(
        tmp_path_factory.mktemp("messy"), generate_dirty_snapshot(seed=1)
    )


@pytest.fixture(scope="session")
def by_hand(tmp_path_factory) -> Snapshot:
    """A snapshot of a few dozen edge-case rows whose expected results can be checked by hand."""
    return Snapshot.write(tmp_path_factory.mktemp("by_hand"), edge_case_rows())


@pytest.fixture(scope="session")
def idle(tmp_path_factory) -> Snapshot:
    """A snapshot in which only the ``franchise`` table has rows."""
    return Snapshot.write(
        tmp_path_factory.mktemp("idle"), {"franchise": edge_case_rows()["franchise"]}
    )
