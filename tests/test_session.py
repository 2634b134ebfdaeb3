"""Checkpoint root and scratch folders come from the session setting."""

import os

from tideline.session import checkpoint_root, scratch_path


def test_scratch_folders_are_new_and_below_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert spark.conf.get("spark.checkpoint.dir") == root
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    local_root = root[len("file:"):] if root.startswith("file:") else root
    assert a != b
    for p in (a, b):
        assert os.path.isdir(p) and os.path.dirname(p) == os.path.normpath(local_root)
        assert os.path.basename(p).startswith("job-")
    assert checkpoint_root(spark) == root
