from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyloom.errors import WarehouseError
from tallyloom.sources.scratch import CHECKPOINT_DIR_CONF, materialize, get_scratch_root


def create_stub_session(master, conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get(CHECKPOINT_DIR_CONF) in path for path in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    assert (
        get_scratch_root(
            create_stub_session(master, {CHECKPOINT_DIR_CONF: "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(WarehouseError, match=CHECKPOINT_DIR_CONF):
        get_scratch_root(create_stub_session(master, {}))


def test_local_session_does_not_require_checkpoint_dir():
    assert Path(get_scratch_root(create_stub_session("local[2]", {}))).is_dir()
