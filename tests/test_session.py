"""Tests for resolving job working directories."""

from types import SimpleNamespace

import pytest

from gridcast.session import resolve_output_folder, get_shared_folder


def test_output_defaults_to_unique_path_under_shared_folder(spark):
    first_dir, second_dir = (
        resolve_output_folder(spark, "job", None) for _ in range(2)
    )
    assert first_dir != second_dir
    assert first_dir.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert resolve_output_folder(spark, "job", "chosen/") == "chosen"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
