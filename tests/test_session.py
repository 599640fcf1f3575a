"""Where outputs go when the session names no shared folder."""

from __future__ import annotations

import os

from blotter import session


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def __init__(self):
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = "file:" + path.rstrip("/") + "/0f1e2d3c"


class _Session:
    def __init__(self):
        self.conf = _Conf()
        self.sparkContext = _Context()


def test_local_folder_is_made_once_and_reused():
    fake = _Session()
    first = session.shared_dir(fake)
    assert os.path.isdir(first)
    assert session.shared_dir(fake) == first
    assert session.output_path(fake, "a", "b") == f"{first}/blotter/a/b"


def test_configured_folder_wins(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert session.shared_dir(spark) == configured.rstrip("/")
