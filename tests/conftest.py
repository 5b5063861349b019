import os
from pathlib import Path

import pytest

from tests import odd_capture
from ticksieve.session import build_session, overridden
from ticksieve.tables.catalog import Namespace

# Without Hadoop's native library, the default settings spawn several processes per local file.
LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            **LOCAL_CHECKPOINT_CONF,
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(root / "shared"),
            "spark.sql.warehouse.dir": str(root / "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the recorded captures."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return odd_capture.write(
        tmp_path_factory.mktemp("odd"), odd_capture.generate_tables()
    )


@pytest.fixture
def namespace(spark) -> Namespace:
    return Namespace.scratch(spark, "test")


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing, so that even small inputs span many shuffle partitions."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "7",
    }
    with overridden(spark, conf):
        yield
