"""Tests for publishing results directly at the output path, and for version retention."""

from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from placemill.sources.sinks import publish_sorted
from placemill.sources.tables import open_table
from placemill.storage import files, ownership
from placemill.storage.publishing import PublishedFolder
from tests.helpers import another_run, get_file_mtimes, rows, write_text


def read_ids_unversioned(folder) -> list[int]:
    """Return the IDs in file order, using a plain Parquet reader that is unaware of versions."""
    return pq.read_table(folder)["id"].to_pylist()


def publish_text(store, *lines, only=None):
    with store.replacement(only=only) as folder:
        for line in lines:
            write_text(Path(folder, f"part-{line}"), line)


def read_published_text(store) -> list[str]:
    paths = [Path(path) for path in store.result_paths()]
    return [
        part.read_text()
        for path in paths
        for part in sorted(path.glob("part-*")) or [path]
    ]


def test_plain_readers_see_only_latest_result_and_one_copy_is_retained(spark, output):
    for num_rows in (30, 20, 10):
        publish_sorted(
            spark.range(num_rows, 0, -1), output, ["id"], num_files=3, keep_versions=1
        )
        assert read_ids_unversioned(output) == list(range(1, num_rows + 1))
    assert spark.read.schema("id bigint").parquet(output).count() == 10
    assert Path(output, "_SUCCESS").exists()
    assert len(get_file_mtimes(output, "*.parquet")) == 3
    assert len(list(Path(output).glob("_versions/data-*"))) == 1


@pytest.mark.parametrize("keep_versions, left", [(None, "abcd"), (2, "acd"), (1, "ad")])
def test_retention_removes_only_versions_published_by_same_run(
    spark, output, keep_versions, left
):
    with another_run():
        publish_text(PublishedFolder(spark, output), "a")
    for line in "bcd":
        publish_text(PublishedFolder(spark, output, keep_versions), line)
    assert (
        "".join(sorted(name[-1] for name in get_file_mtimes(output, "part-*"))) == left
    )
    store = PublishedFolder(spark, output)
    assert (
        read_published_text(store) == ["d"] and len(store.superseded()) == len(left) - 1
    )


def test_carried_over_files_are_deleted_when_replaced(spark, output):
    store = PublishedFolder(spark, output, keep_versions=1)
    publish_text(store, "a", "b")
    publish_text(store, "c", only=["part-a"])
    publish_text(store, "d", only=["part-b"])
    assert sorted(get_file_mtimes(output, "part-*")) == ["part-c", "part-d"]
    with pytest.raises(FileExistsError, match="part-c"):
        publish_text(store, "c")


@pytest.mark.parametrize("moves", range(6))
def test_interruption_at_any_file_move_leaves_complete_result(
    spark, output, monkeypatch, moves
):
    store = PublishedFolder(spark, output)
    original_move_files = files.move_files
    move_counter = count()

    def move_or_interrupt(session, targets):
        for source, target in targets.items():
            if next(move_counter) == moves:
                raise InterruptedError
            original_move_files(session, {source: target})

    publish_text(store, "a", "b", "c")
    monkeypatch.setattr(files, "move_files", move_or_interrupt)
    with pytest.raises(InterruptedError):
        publish_text(store, "d", "e", only=["part-a", "part-b"])
    assert read_published_text(store) == ["c", "d", "e"]
    assert Path(output, "_SUCCESS").exists() == (moves == 0)
    publish_text(store, "f", only=["part-d"])
    assert store.result_paths() == [output] and read_published_text(store) == [
        "c",
        "e",
        "f",
    ]


def test_unmanaged_files_are_neither_read_nor_modified(spark, tmp_path, output):
    publish_sorted(spark.range(3), output, ["id"], keep_versions=1)
    notes_path = write_text(Path(output, "notes.txt"), "mine")
    publish_sorted(spark.range(2), output, ["id"], keep_versions=1)
    assert rows(open_table(spark, output)) == [(0,), (1,)] and Path(notes_path).exists()
    with pytest.raises(FileExistsError, match="not published"):
        publish_sorted(spark.range(1), str(tmp_path), ["id"])
    with pytest.raises(PermissionError):
        ownership.remove_owned_folder(spark, output)
