"""Where jobs put their work folders."""

from __future__ import annotations

import pytest

from judgeframe.session import checkpoint_root


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getConf(self):
        return _Conf({})

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    """A stand-in session (made up for the test) exposing only what
    checkpoint_root reads."""

    def __init__(self, master, conf=None, checkpoint=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, checkpoint)


def test_cluster_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("yarn"))


def test_configured_folder_wins_and_context_folder_is_used():
    assert checkpoint_root(_Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ck"})) == "hdfs:///shared/ck"
    assert checkpoint_root(_Session("yarn", checkpoint="hdfs:///ctx/ck")) == "hdfs:///ctx/ck"


def test_local_session_gets_its_own_folder():
    session = _Session("local[2]")
    root = checkpoint_root(session)
    assert root and session.conf.get("spark.checkpoint.dir") == root
    assert session.sparkContext.getCheckpointDir() == root
