"""Archives of real folder trees. The files are made up for the tests."""

import subprocess
import sys
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark import cloudpickle

from placemill.jobs.archives import (
    ARCHIVE_SCHEMA,
    archive_tree,
    compare_archive,
    restore_tree,
)
from placemill.sources import trees
from placemill.storage.versions import VersionedFolder
from tests.helpers import part_files, rows, write_text

FILES = {
    "_SUCCESS": b"",
    ".a.crc": b"\xff\x00\r\n\r",
    "_versions/a b/%41 #?é.gz": b"not compressed at all",
    "deep/er/still/large": bytes(range(256)) * 4,
}


def test_restores_every_file_byte_for_byte(spark, tmp_path, output):
    for name, content in FILES.items():
        Path(write_text(tmp_path / "the tree" / name, "")).write_bytes(content)
    archive_tree(spark, [write_text(tmp_path / "_earlier", "x")], output, num_files=1)
    archive_tree(
        spark, [str(tmp_path / "the tree")], output, num_files=2, chunk_bytes=64
    )
    assert len(part_files(output)) <= 2

    target = tmp_path / "restored é"
    restored_df = restore_tree(spark, output, str(target))
    digests = [
        (name, len(content), sha256(content).hexdigest())
        for name, content in FILES.items()
    ]
    assert rows(restored_df) == sorted(digests)
    restored_paths = [path for path in target.rglob("*") if path.is_file()]
    assert {
        str(path.relative_to(target)): path.read_bytes() for path in restored_paths
    } == FILES


def test_compare_reports_only_added_removed_and_rewritten_files(
    spark, tmp_path, output
):
    unchanged = {"_empty": "", ".same": "abcdefghij"}
    old = {
        "flipped": "abcdefgh",
        "grown": "abcd",
        "cut": "abcdefgh",
        "swapped": "aaaabbbb",
    }
    new = {
        "flipped": "abcdefgH",
        "grown": "abcde",
        "cut": "abcd",
        "swapped": "bbbbaaaa",
    }
    states = {
        "older": unchanged | old | {"gone": ""},
        "newer": unchanged | new | {"_x/new": "abcde"},
    }
    for state, contents in states.items():
        for name, content in contents.items():
            write_text(tmp_path / state / name, content)
    archive_tree(spark, [str(tmp_path / "older")], output, num_files=2, chunk_bytes=4)
    expected = dict.fromkeys(old, "rewritten") | {"gone": "removed", "_x/new": "added"}
    assert (
        dict(rows(compare_archive(spark, output, [str(tmp_path / "newer")])))
        == expected
    )


def test_archive_rejects_duplicate_relative_paths(spark, tmp_path, output):
    colliding_paths = [
        write_text(tmp_path / folder / "same", folder) for folder in "ab"
    ]
    with pytest.raises(ValueError, match="same"):
        archive_tree(spark, colliding_paths, output, num_files=1)


def test_restore_rejects_path_traversal(spark, table, tmp_path, output):
    VersionedFolder(spark, output).replace(
        table(ARCHIVE_SCHEMA, [("../outside", 0, b"x")])
    )
    with pytest.raises(ValueError, match="outside"):
        restore_tree(spark, output, str(tmp_path / "target"))


def test_executor_functions_unpickle_without_package_installed(tmp_path):
    pickled = cloudpickle.dumps(
        [trees._list_folders, trees._read_line_blocks, trees.child_uri]
    )
    script = "import pickle, sys; sys.modules['placemill'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )
