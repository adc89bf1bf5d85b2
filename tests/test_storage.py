"""Tests for versioned outputs and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from placemill.sources.tables import open_table, stream_parquet
from placemill.storage import files, workspace
from placemill.storage.versions import VersionedFolder
from tests.helpers import another_run, rows, write_text


def test_interrupted_write_leaves_previous_version_current(spark, output):
    store = VersionedFolder(spark, output)
    assert rows(store.read("id bigint")) == []
    store.replace(spark.range(1))
    with pytest.raises(InterruptedError), store.replacement() as uncommitted_dir:
        spark.range(5).write.parquet(uncommitted_dir)
        raise InterruptedError
    assert rows(store.read()) == [(0,)]
    assert store.superseded() == [uncommitted_dir]


def test_latest_version_is_current_and_conflicting_commit_fails(spark, output):
    store = VersionedFolder(spark, output)
    for number in range(1, 20):
        previous_version = store.current()
        store.commit(previous_version, [], label=number)
        assert store.current().facts == {"label": number}
    with pytest.raises(FileExistsError):
        store.commit(previous_version, [])


def test_pruning_removes_only_versions_from_current_run(spark, output):
    def publish(store):
        with store.replacement() as version_dir:
            write_text(Path(version_dir, "part-0"), "x")
        return Path(version_dir)

    with another_run():
        previous_run_dir = publish(VersionedFolder(spark, output))
    store = VersionedFolder(spark, output)
    current_run_dirs = [publish(store) for _ in range(4)]
    store.prune_own(keep_versions=2)
    assert previous_run_dir.exists()
    assert [version_dir.exists() for version_dir in current_run_dirs] == [
        False,
        False,
        True,
        True,
    ]


def test_versioned_folder_rejects_file_path(spark, city_file):
    with pytest.raises(NotADirectoryError):
        VersionedFolder(spark, city_file)


def test_checkpoint_uses_directory_from_session_config(spark, tmp_path):
    configured_dir = Path(spark.conf.get(workspace.CHECKPOINT_SETTING))
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    checkpointed = workspace.checkpoint(spark.range(2))
    scratch_root = Path(workspace.get_scratch_root(spark).removeprefix("file:"))
    assert scratch_root.parent == configured_dir
    assert list(scratch_root.glob("rdd-*/part-*")) and rows(checkpointed) == [
        (0,),
        (1,),
    ]
    assert all(
        str(scratch_root) in path
        for path in workspace.materialize(spark.range(2), "x").inputFiles()
    )


def test_scratch_scope_removes_only_its_own_files(spark):
    other_job_file = files.join_path(
        workspace.get_scratch_root(spark), "of-another-job"
    )
    files.create_small_file(spark, other_job_file, "x")
    with workspace.scratch_scope(spark):
        outer_file = workspace.materialize(spark.range(2), "ids").inputFiles()[0]
        with workspace.scratch_scope(spark):
            inner_file = workspace.materialize(spark.range(2), "ids").inputFiles()[0]
        assert files.exists(spark, outer_file) and not files.exists(spark, inner_file)
    assert not files.exists(spark, outer_file)
    assert files.exists(spark, other_job_file)


def test_output_path_resolves_only_to_latest_committed_version(spark, output):
    store = VersionedFolder(spark, output)
    store.write(spark.range(100))
    with pytest.raises(FileNotFoundError):
        open_table(spark, output)
    store.replace(spark.range(3))
    store.replace(spark.range(2))
    store.write(spark.range(100))
    assert rows(open_table(spark, output)) == [(0,), (1,)]
    assert (
        spark.read.schema("id bigint")
        .parquet(output, recursiveFileLookup=True)
        .isEmpty()
    )
    with pytest.raises(ValueError, match="stream"):
        stream_parquet(spark, output, "id bigint")


def test_scratch_root_does_not_fall_back_to_local_directory_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
