import os

import pytest

from daybook.sources.workspace import checkpoint_root, new_workspace


class StandInContext:
    """Just enough of a SparkContext to exercise the checkpoint-directory choice."""

    def __init__(self, master, configured=None, current=None):
        self.master = master
        self._configured = configured
        self._current = current

    def getCheckpointDir(self):
        return self._current

    def getConf(self):
        return {"spark.checkpoint.dir": self._configured} if self._configured else {}

    def setCheckpointDir(self, path):
        self._current = "file:" + path


class StandInSession:
    def __init__(self, context):
        self.sparkContext = context


def test_session_setting_is_used():
    ctx = StandInContext("spark://cluster:7077", configured="/shared/checkpoints")
    assert checkpoint_root(StandInSession(ctx)) == "file:/shared/checkpoints"


def test_local_mode_without_setting_gets_a_fresh_local_folder():
    ctx = StandInContext("local[4]")
    root = checkpoint_root(StandInSession(ctx))
    assert root.startswith("file:") and os.path.isdir(root[len("file:"):])
    assert new_workspace(StandInSession(ctx), "job") != new_workspace(StandInSession(ctx), "job")


def test_cluster_without_setting_refuses():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(StandInSession(StandInContext("yarn")))
