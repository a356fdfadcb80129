"""On a cluster, checkpoints are written to shared storage, never to a node's local disk."""

from types import SimpleNamespace

import pytest

from coinherit.parallel.scratch import get_checkpoint_folder


def make_stub_session(
    master: str, conf: dict, checkpoint_dir: str | None = None
) -> SimpleNamespace:
    folders = [checkpoint_dir]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: folders[-1],
        setCheckpointDir=lambda folder: folders.append(f"{folder}/app{len(folders)}"),
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


@pytest.mark.parametrize("current", [None, "file:/elsewhere/app0"])
def test_checkpoint_dir_config_is_applied_once(current):
    session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}, current
    )
    assert [get_checkpoint_folder(session) for _ in range(2)] == [
        "hdfs:///shared/app1"
    ] * 2


def test_checkpoint_dir_is_required_outside_local_mode():
    assert get_checkpoint_folder(make_stub_session("local[2]", {}))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_stub_session("yarn", {}))
