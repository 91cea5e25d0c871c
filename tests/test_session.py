"""Shared folder, per-run workspaces and path helpers."""

import os

from lakeprep.session import local_path, new_workspace, path_exists, shared_root


def test_shared_root_is_the_sessions_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    assert path_exists(spark, root)


def test_workspaces_are_new_and_under_the_shared_root(spark):
    a, b = new_workspace(spark, "job"), new_workspace(spark, "job")
    assert a != b and a.startswith(shared_root(spark) + "/lakeprep/job-")
    assert not path_exists(spark, a)
    os.makedirs(local_path(a))
    assert path_exists(spark, a)


def test_local_path_strips_the_file_scheme():
    assert local_path("file:/tmp/x") == "/tmp/x"
    assert local_path("file:///tmp/x") == "/tmp/x"
    assert local_path("/tmp/x") == "/tmp/x"
    assert local_path("s3a://bucket/x") == "s3a://bucket/x"
