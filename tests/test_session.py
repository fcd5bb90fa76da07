"""Test checkpoint directory selection, intermediate table cleanup and write failure handling."""

import uuid
from types import SimpleNamespace

import numpy as np
import pytest

from filmroom.errors import StoreError
from filmroom.session import Scratch, shared_folder, stored
from filmroom.sources import folders


def make_fake_session(master: str, conf: dict):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_cluster_requires_configured_checkpoint_dir():
    spark, checkpoint_dirs = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [shared_folder(spark)] == checkpoint_dirs == ["hdfs:///shared"]
    with pytest.raises(StoreError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session("yarn", {})[0])
    spark, checkpoint_dirs = make_fake_session("local[2]", {})
    assert [shared_folder(spark)] == checkpoint_dirs


def count_tables_with_prefix(spark, prefix: str) -> int:
    return sum(
        name.startswith(prefix)
        for name in folders.list_child_names(spark, shared_folder(spark))
    )


def test_scratch_keeps_only_latest_table_and_preserves_input(spark):
    prefix = uuid.uuid4().hex
    input_df = df = stored(spark.range(5), "given")
    with Scratch(prefix) as scratch:
        for _ in range(3):
            df = scratch.store(df.selectExpr("id + 1 AS id"), replacing=[df])
            assert count_tables_with_prefix(spark, prefix) == 1
        assert sorted(row.id for row in df.collect()) == [3, 4, 5, 6, 7]
    assert count_tables_with_prefix(spark, prefix) == 0 and input_df.count() == 5


def test_failed_scratch_write_preserves_previous_table(spark):
    with Scratch("kept") as scratch:
        df = scratch.store(spark.range(5))
        with pytest.raises(Exception, match="no such row"):
            scratch.store(
                df.filter("if(id < 4, true, raise_error('no such row'))"),
                replacing=[df],
            )
        assert df.count() == 5
