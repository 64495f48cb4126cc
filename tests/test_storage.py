"""Tests for atomic writes, the keyed store and the shared workspace."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from railweave.parallel import run_concurrently
from railweave.storage.folders import list_names, write_parquet_tables
from railweave.storage.store import KeyedStore, append_batch
from railweave.storage.task_files import appearing_at
from railweave.storage.workspace import (
    materialize,
    release_tables,
    retain_in_parent_scope,
    scratch_space,
    get_shared_root,
    replace_materialized,
)
from tests.datasets import make_df, collect_rows


def test_failed_table_write_leaves_no_output_directory(spark, tmp_path):
    tables = {
        "good": spark.range(3),
        "bad": spark.range(3).selectExpr("1 div (id - 1) AS id"),
    }
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write_parquet_tables(tables, f"{tmp_path}/out")
    assert list_names(spark, str(tmp_path)) == []


def test_store_replaces_rows_by_key_in_all_tables_across_compactions(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path), ["key"], compact_every=3)
    expected = {}
    for version, sizes in enumerate(
        [{"a": 2, "b": 1}, {"a": 0}, {"c": 3}, {"b": 2}, {"a": 1, "c": 1}, {}]
    ):
        items = [(key, version) for key, size in sizes.items() for _ in range(size)]
        parent_df = make_df(spark, "key string, size int", list(sizes.items()))
        store.commit(
            version, parent_df, items=make_df(spark, "key string, version int", items)
        )
        expected |= {key: (size, version) for key, size in sizes.items()}
        assert sorted(collect_rows(store.read())) == sorted(
            (key, size) for key, (size, _) in expected.items()
        )
        expected_items = [
            (key, last_version)
            for key, (size, last_version) in expected.items()
            for _ in range(size)
        ]
        assert sorted(collect_rows(store.read("items"))) == sorted(expected_items)
    assert sum(name.endswith("whole") for name in list_names(spark, str(tmp_path))) == 2


def test_commits_and_batch_appends_are_idempotent(spark, tmp_path):
    store = KeyedStore(spark, f"{tmp_path}/store", ["id"])
    for size in (2, 5):
        store.commit(0, spark.range(size))
        append_batch(spark.range(size), f"{tmp_path}/log", 0)
    assert store.read().count() == spark.read.parquet(f"{tmp_path}/log").count() == 2


def test_atomic_file_write_keeps_only_first_successful_attempt(tmp_path):
    target = tmp_path / "file"
    with pytest.raises(KeyError), appearing_at(str(target)) as staging_path:
        Path(staging_path).write_text("half")
        raise KeyError
    for text in ("first", "second"):
        with appearing_at(str(target)) as staging_path:
            Path(staging_path).write_text(text)
    assert [path.read_text() for path in tmp_path.iterdir()] == ["first"]


def test_scratch_scope_cleans_up_only_its_own_tables(spark, tmp_path):
    def exists_on_disk(df) -> bool:
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    spark.range(3).write.parquet(f"{tmp_path}/given")
    source_df = spark.read.parquet(f"{tmp_path}/given")
    with scratch_space():
        with scratch_space():
            replaced_df, thread_df = run_concurrently(
                spark, materialize, [source_df, source_df]
            )
            retained_df = retain_in_parent_scope(
                replace_materialized(replaced_df, replaced_df.filter("id > 0"))
            )
            release_tables(source_df, retained_df.select("id"))
            assert [exists_on_disk(df) for df in (replaced_df, thread_df)] == [
                False,
                True,
            ]
        assert not exists_on_disk(thread_df) and retained_df.count() == 2
    assert not exists_on_disk(retained_df) and source_df.count() == 3


def test_materialize_writes_to_checkpoint_directory(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
