from types import SimpleNamespace

import pytest

from penstock.locations import Location, delete_with_hadoop, rename_with_hadoop
from penstock.session import (
    materialize,
    new_scratch_folder,
    get_scratch_root,
    settings,
    temporary_scratch,
)


def test_materialize_writes_under_scratch_root(spark):
    scratch_path = get_scratch_root(spark).uri.removeprefix("file:").lstrip("/")
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(scratch_path in file for file in files)


def test_temporary_scratch_removes_only_its_own_tables(spark):
    existing_df = materialize(spark.range(3))
    original_entries = get_scratch_root(spark).names()
    with temporary_scratch():
        new_scratch_folder(spark, "never-made")
        assert materialize(existing_df).count() == 3
    assert (
        get_scratch_root(spark).names() == original_entries and existing_df.count() == 3
    )


def test_scratch_root_uses_checkpoint_dir_and_requires_it_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "s3a://bucket/scratch/"},
        sparkContext=cluster_context,
    )
    assert get_scratch_root(configured_session) == Location("s3a://bucket/scratch")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_paths_without_scheme_resolve_to_default_filesystem(
    spark, tmp_path, monkeypatch
):
    monkeypatch.chdir(tmp_path)
    assert Location.of(spark, "out").uri == f"file://{tmp_path}/out"
    with settings(spark, {"fs.defaultFS": "hdfs://cluster:8020/"}):
        assert Location.of(spark, "/data/out/").uri == "hdfs://cluster:8020/data/out"
        with pytest.raises(ValueError, match="absolute"):
            Location.of(spark, "out")


def test_settings_are_restored_after_exception(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "99",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    with pytest.raises(KeyError), settings(spark, overrides):
        raise KeyError
    assert {key: spark.conf.get(key, None) for key in overrides} == original_conf


def test_hadoop_rename_overwrites_target(spark, tmp_path):
    for text in ("first", "second"):
        (tmp_path / ".a b.part").write_text(text)
        rename_with_hadoop(
            spark,
            Location.of(spark, tmp_path / ".a b.part"),
            Location.of(spark, tmp_path / "a b"),
        )
        assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
            "a b": text
        }


def test_hadoop_delete_is_recursive_and_idempotent(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "table"))
    for _ in range(2):
        delete_with_hadoop(spark, Location.of(spark, tmp_path / "table"))
        assert not list(tmp_path.iterdir())
