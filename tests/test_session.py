"""Session helpers: shared checkpoint folder, scratch folders, sizing and checked broadcasts."""

from __future__ import annotations

from millrace.session import checkpoint_root, scratch_dir, shuffle_partitions_for


def test_checkpoint_root_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert checkpoint_root(spark) == configured.rstrip("/")


def test_scratch_folders_are_unique_and_under_the_checkpoint_root(spark):
    first, second = scratch_dir(spark, "job"), scratch_dir(spark, "job")
    root = checkpoint_root(spark).replace("file:", "")
    assert first != second and first.startswith(root) and second.startswith(root)


def test_shuffle_partitions_follow_shuffle_bytes():
    assert shuffle_partitions_for(0) == 200
    assert shuffle_partitions_for(10 * 1024**4) == 81920
