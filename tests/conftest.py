import os

import pytest
from pyspark.sql import SparkSession

from basketloom import settings
from basketloom.functions.tokens import Vocabulary
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def configure(spark):
    """Override the session config for the duration of one test."""
    previous_conf = {}

    def apply_overrides(overrides: dict) -> None:
        for key, value in overrides.items():
            previous_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_overrides
    for key, value in previous_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Lower the thresholds so a few hundred rows exercise the code paths for hot keys, long sets and large graphs."""
    configure(
        {
            settings.PAIR_BUCKET_ROWS.key: 3,
            settings.LOOKUP_BUCKET_ROWS.key: 4,
            settings.LONG_SET_ITEMS.key: 6,
            settings.LARGE_BASKET_ITEMS.key: 5,
            settings.EDGES_PER_TASK.key: 150,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
        }
    )


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    """Return a directory of small synthetic tables that cover edge cases."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.edge_case_tables()
    )


@pytest.fixture(params=["small", "awkward"])
def tables(request) -> str:
    """Parametrize over the small tables with default settings and the edge-case tables with lowered thresholds."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.installed()
