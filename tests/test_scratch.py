"""Tests that intermediate results are written to shared storage, never to a cluster node's local disk."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from marketbars.session import scoped_settings
from marketbars.sources.scratch import materialize, materialized, get_shared_dir


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    get_shared_dir(spark)
    with scoped_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with scoped_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            paths = materialize(spark.range(3)).inputFiles()
    assert paths
    assert all(str(tmp_path) in path for path in paths)


def test_materialized_deletes_only_its_own_files_on_exit(spark):
    retained_df = materialize(spark.range(3))
    with materialized(spark.range(3)) as temp_df:
        path = Path(temp_df.inputFiles()[0].removeprefix("file:"))
        assert path.exists()
    assert not path.parent.exists()
    assert retained_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
