import os
import uuid
from pathlib import Path

import pytest

from coinherit.filesystem import FileSystem
from coinherit.session import build_session
from tests.eight_samples import write_files
from tests.made_up import make_tables, write_study
from tests.running import limits


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # The tests run thousands of tiny jobs, so file splitting and JIT optimization don't pay off.
            "spark.sql.files.openCostInBytes": "4m",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xmn256m"
            ),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables():
    return make_tables()


@pytest.fixture(scope="session")
def study(tables, tmp_path_factory) -> str:
    return write_study(tmp_path_factory.mktemp("study"), tables)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(
        os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    )


@pytest.fixture
def work(spark, tmp_path) -> Path:
    return write_files(tmp_path)


@pytest.fixture
def tiny_limits():
    with limits(tiny=True):
        yield


@pytest.fixture(params=[False, True], ids=["usual_limits", "tiny_limits"])
def any_limits(request):
    with limits(tiny=request.param):
        yield


@pytest.fixture
def many_tasks(spark):
    """Use tiny input partitions and disable AQE coalescing so that files span many tasks."""
    settings = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(params=[True, False], ids=["concatenating", "not_concatenating"])
def joins_parts(request, monkeypatch) -> bool:
    """Simulate a file system with concat support and one without, such as an object store."""
    monkeypatch.setattr(
        FileSystem, "can_concatenate", lambda self, folder: request.param
    )
    return request.param


@pytest.fixture
def remote(spark, tmp_path) -> str:
    """Mount `tmp_path` at a ViewFS URI, which only Hadoop can open and which does not support concat."""
    mount_table = f"t{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/data"
