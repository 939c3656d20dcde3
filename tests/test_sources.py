"""Tests for commits, scratch tables and export targets."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from ratevault.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from ratevault.sources.tables import InputFolder, Table

NOTES = Table(
    "notes",
    {"id": "bigint", "at": "timestamp", "author": "string"},
    key=("id",),
    time="at",
)
OTHER_NOTES = replace(NOTES, name="others")


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        file = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_missing_input_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        InputFolder(spark, str(tmp_path / "misspelt"))
