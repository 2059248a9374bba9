import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from streetpulse.plans.scratch import CHECKPOINT_DIR
from streetpulse.session import STATE_STORE, build_session
from streetpulse.settings import HEAVY_KEY_SLICES, MIN_SLICE_ROWS, Setting
from tests import made_up

# This provider starts much faster than RocksDB, which matters when a test restarts its job several times.
_HEAP_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)


@pytest.fixture(scope="session")
def session(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark = build_session(
        "streetpulse tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            STATE_STORE: _HEAP_STATE_STORE,
            "spark.ui.showConsoleProgress": "false",
            HEAVY_KEY_SLICES.key: "1",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.conf.get(CHECKPOINT_DIR, None):
        spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    return spark


@pytest.fixture
def spark(session: SparkSession) -> SparkSession:
    """Return the session in a time zone with a half-hour offset and DST, to expose time zone dependencies."""
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[Setting | str, object], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_values = {}

    def set_conf(setting: Setting | str, value: object) -> None:
        key = setting if isinstance(setting, str) else setting.key
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["whole keys", "cut keys"])
def slicing(request: pytest.FixtureRequest, configure: Callable) -> bool:
    """Run a test twice: with the small-data defaults, and with skewed keys split into slices as they are at scale."""
    is_sliced = request.param == "cut keys"
    if is_sliced:
        configure(MIN_SLICE_ROWS, 4)
    return is_sliced


def _data_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def tables() -> str:
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return _data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_rows()
    )
