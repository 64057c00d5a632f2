"""Where jobs put intermediate files: the cluster's checkpoint folder, never a guess on a cluster."""

import pytest

from tagwave import session


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self._dir = checkpoint

    def getCheckpointDir(self):
        return self._dir

    def setCheckpointDir(self, path):
        self._dir = path


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Session:
    def __init__(self, master, conf=None, checkpoint=None):
        self.sparkContext = _Context(master, checkpoint)
        self.conf = _Conf(conf or {})


def test_cluster_without_checkpoint_folder_raises():
    with pytest.raises(RuntimeError):
        session.shared_dir(_Session("yarn"))


def test_setting_is_read_from_the_session():
    s = _Session("yarn", conf={"spark.checkpoint.dir": "hdfs:///shared/ck"})
    assert session.shared_dir(s) == "hdfs:///shared/ck"


def test_local_mode_falls_back_to_a_temporary_folder():
    s = _Session("local[4]")
    assert session.shared_dir(s)


def test_existing_checkpoint_folder_wins():
    s = _Session("yarn", conf={"spark.checkpoint.dir": "hdfs:///other"}, checkpoint="hdfs:///shared/ck/")
    assert session.shared_dir(s) == "hdfs:///shared/ck"
