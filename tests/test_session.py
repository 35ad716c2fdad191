"""The shared folder of local and cluster sessions."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest

from wayfarer.session import shared_dir


def test_a_cluster_session_needs_a_shared_folder():
    context = SimpleNamespace(getCheckpointDir=lambda: None, getConf=dict, master="yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(sparkContext=context))


def test_a_local_session_gets_a_folder_and_keeps_it(spark):
    folder = shared_dir(spark)
    assert os.path.isdir(folder.removeprefix("file:")) and shared_dir(spark) == folder
