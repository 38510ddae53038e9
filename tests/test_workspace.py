"""Work folders come from the session; a session must name one."""

from __future__ import annotations

import pytest

from tarmac import workspace


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def __init__(self, master):
        self.master = master

    def getCheckpointDir(self):
        return None


class _Session:
    """Made up for the test: just enough of a session to ask for a work folder."""

    def __init__(self, master):
        self.conf = _Conf()
        self.sparkContext = _Context(master)


def test_session_without_checkpoint_folder_fails():
    for master in ("yarn", "local[2]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            workspace.shared_root(_Session(master))


def test_runs_get_distinct_folders_under_the_session_root(spark):
    root = workspace.shared_root(spark)
    first, second = workspace.run_folder(spark, "job"), workspace.run_folder(spark, "job")
    assert first != second and first.startswith(root) and second.startswith(root)
    assert workspace.table_path("/data/", "flight_records") == "/data/flight_records.parquet"
