"""Tests for caching intermediate results and materializing them to shared cluster storage."""

import tempfile
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from shortlist.sources.scratch import (
    SHARED_FOLDER_SETTING,
    cached,
    materialize,
    materialized,
    get_shared_folder,
)


def make_fake_session(master, **conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_is_read_from_session_conf():
    assert (
        get_shared_folder(
            make_fake_session("yarn", **{SHARED_FOLDER_SETTING: "hdfs:///x"})
        )
        == "hdfs:///x"
    )


def test_shared_folder_defaults_to_temp_dir_only_in_local_mode():
    assert get_shared_folder(make_fake_session("local[2]")) == tempfile.gettempdir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
            get_shared_folder(make_fake_session(master))


def test_materialized_rows_are_read_from_shared_folder(spark):
    df = materialize(spark.range(5), "numbers")
    assert df.count() == 5
    assert all(get_shared_folder(spark) in file for file in df.inputFiles())


def test_materialized_context_cleans_up_on_error(spark):
    retained_df = materialize(spark.range(5), "numbers")
    with pytest.raises(InterruptedError), materialized(
        spark.range(5), "numbers"
    ) as temp_df:
        file = Path(urlparse(temp_df.inputFiles()[0]).path)
        assert file.exists()
        raise InterruptedError
    assert not file.parent.exists() and retained_df.count() == 5


def test_cached_unpersists_only_when_outermost_context_exits(spark):
    df = spark.range(3)
    with cached(df):
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory
