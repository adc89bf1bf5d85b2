"""Reading and mirroring real folder trees. The files are made up for the tests."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from placemill.jobs.files import compact_tree
from placemill.jobs.mirrors import TreeMirror
from placemill.sources import trees
from placemill.sources.text import scan_tree
from placemill.storage.publishing import PublishedFolder
from placemill.storage.versions import VersionedFolder
from tests.helpers import (
    get_file_mtimes,
    part_files,
    rows,
    write_text,
    read_output_lines,
)

METADATA_LIKE_PATHS = [
    "x/_versions/g.txt",
    "x/_checkpoint/f.txt",
    "x/_checkpoint/metadata",
    "x/_temporary/e.txt",
    "x/_temporary/0/_temporary/d.txt",
    "x/_SUCCESS",
    "x/big._COPYING_",
    ".notes.crc",
    "_versions/0000000001.json",
    "_versions/data-1/c.txt",
    "plain.txt",
]


def write_file_tree(root: Path, contents: dict[str, str]) -> str:
    for name, content in contents.items():
        write_text(root / name, content)
    return str(root)


@pytest.mark.parametrize("beside", ["x/_spark_metadata/0", "_spark_metadata/0"])
def test_files_with_metadata_like_names_are_read_as_data(
    spark, tmp_path, output, beside
):
    names = [*METADATA_LIKE_PATHS, beside]
    compacted = compact_tree(
        spark, write_file_tree(tmp_path / "tree", dict(zip(names, names))), output, 2
    )
    assert sorted(read_output_lines(output)) == sorted(names)
    assert rows(compacted.skipped) == []


def test_metadata_files_are_reported_as_skipped_unless_requested(spark, tmp_path):
    tree = tmp_path / "tree"
    input_dir = write_file_tree(tmp_path / "inbox", {"a": "streamed"})
    writer = spark.readStream.text(input_dir).writeStream.trigger(availableNow=True)
    writer.start(
        f"{tree}/s", "text", checkpointLocation=f"{tree}/s/_checkpoint"
    ).awaitTermination()
    for content in ("superseded", "current"):
        with VersionedFolder(spark, str(tree / "v")).replacement() as version_dir:
            write_text(Path(version_dir, "part-0"), content)
    write_file_tree(
        tree,
        {"_SUCCESS": "", "_temporary/0/_temporary/attempt_1/part-0": "half written"},
    )

    lines, skipped = scan_tree(spark, str(tree))
    assert rows(lines.select("line")) == [("current",), ("streamed",)]
    (checksum_path,) = (f"s/{path.name}" for path in tree.glob("s/.part-*.crc"))
    assert dict(rows(skipped)) == {
        "_SUCCESS": "success marker",
        "_temporary": "unfinished job",
        checksum_path: "checksum",
        "s/_checkpoint": "stream checkpoint",
        "s/_spark_metadata": "commit log",
        "v/_versions": "versions",
    }
    lines, skipped = scan_tree(spark, str(tree), "ISO-8859-1", everything=True)
    assert {"superseded", "half written", "v1"} < {row.line for row in lines.collect()}
    assert skipped.isEmpty()


@settings(suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.text("a\r\n", max_size=25), st.integers(1, 9))
def test_each_line_is_read_once_for_any_split_size(
    tmp_path, monkeypatch, text, split_size
):
    monkeypatch.setattr(trees, "CHUNK_BYTES", 3)
    monkeypatch.setattr(trees, "_PROBE_BYTES", 2)
    uri = "file:" + write_text(tmp_path / "file", text)
    splits = (
        trees._read_line_blocks(uri, offset, offset + split_size)
        for offset in range(0, len(text), split_size)
    )
    lines = [
        line for blocks in splits for block in blocks for line in block.splitlines()
    ]
    assert lines == text.encode().splitlines()


def test_large_hidden_file_is_split_across_partitions(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": 1000})
    lines = [f"é{number}" for number in range(2000)]
    lines_df = scan_tree(
        spark, write_file_tree(tmp_path, {"_large": "\r\n".join(lines)})
    ).rows
    actual_lines, partition_ids = zip(
        *rows(lines_df.select("line", spark_partition_id()))
    )
    assert list(actual_lines) == sorted(lines) and len(set(partition_ids)) >= 4


def test_mirror_syncs_tree_and_reads_only_changed_files(
    spark, tmp_path, output, configure
):
    configure({"spark.sql.files.maxPartitionBytes": 1000})
    tree = tmp_path / "tree"
    long_file_lines = [str(number) for number in range(900)]
    initial_files = {
        "_versions/a": "\ufeffone\r\rtwo",
        ".b.crc": "old",
        "gone": "x",
        "empty": "",
    }
    mirror = TreeMirror(spark, output)
    assert rows(mirror.update(write_file_tree(tree, initial_files))) == [
        (name, "added") for name in sorted(initial_files)
    ]

    # Change the content but keep the size and mtime, so an unwanted re-read shows in the output.
    mtime_ns = (tree / "_versions/a").stat().st_mtime_ns
    os.utime(
        write_text(tree / "_versions/a", "\ufeffONE\r\rTWO"), ns=(mtime_ns, mtime_ns)
    )
    write_file_tree(
        tree,
        {".b.crc": "new\nnew\n", "x/_long": "\r\n".join(long_file_lines), "_empty": ""},
    )
    for name in ("gone", "empty"):
        (tree / name).unlink()
    mtimes_before = get_file_mtimes(tree)
    assert dict(rows(mirror.update(str(tree)))) == {
        ".b.crc": "rewritten",
        "_empty": "added",
        "empty": "removed",
        "gone": "removed",
        "x/_long": "added",
    }
    assert (
        rows(mirror.update(str(tree))) == [] and get_file_mtimes(tree) == mtimes_before
    )
    assert rows(mirror.read()) == [
        *[(".b.crc", number, "new", 2) for number in (1, 2)],
        *[
            ("_versions/a", n, line, 1)
            for n, line in enumerate(["\ufeffone", "", "two"], start=1)
        ],
        *[
            ("x/_long", number, line, 2)
            for number, line in enumerate(long_file_lines, start=1)
        ],
    ]
    assert len(part_files(output)) == 1 and len(pq.read_table(output)) == 905


def test_mirror_rewrites_only_part_files_with_stale_lines(
    spark, tmp_path, output, monkeypatch
):
    tree = write_file_tree(
        tmp_path / "tree", {f"f{number}": "x" * 99 for number in range(40)}
    )
    mirror = TreeMirror(spark, output, file_bytes=1000)
    mirror.update(tree)
    parts_before = set(part_files(output))
    write_text(Path(tree, "f7"), "revised")
    with monkeypatch.context() as skip_commit_patch:
        skip_commit_patch.setattr(PublishedFolder, "commit", lambda *_, **kwargs: None)
        mirror.update(tree)
    assert rows(mirror.update(tree)) == [("f7", "rewritten")]
    assert len(parts_before) == 4 and len(parts_before & set(part_files(output))) == 3
    assert rows(mirror.read().groupBy("loaded_in").count()) == [(1, 39), (2, 1)]


def test_mirror_by_content_detects_rewrites_with_same_size_and_mtime(
    spark, tmp_path, output
):
    tree = tmp_path / "tree"
    mirror = TreeMirror(spark, output)
    initial_files = {
        "same": "a\na",
        "empty": "",
        "_swapped": "a\nb",
        "twice": "x\nx",
        "gone": "g",
    }
    mirror.update(write_file_tree(tree, initial_files), by_content=True)
    for name, content in {"_swapped": "b\na", "twice": "y\ny"}.items():
        mtime_ns = (tree / name).stat().st_mtime_ns
        os.utime(write_text(tree / name, content), ns=(mtime_ns, mtime_ns))
    (tree / "gone").unlink()
    changes = dict(rows(mirror.update(str(tree), by_content=True)))
    assert changes == {"_swapped": "rewritten", "twice": "rewritten", "gone": "removed"}
    assert rows(mirror.read()) == [
        ("_swapped", 1, "b", 2),
        ("_swapped", 2, "a", 2),
        *[("same", number, "a", 1) for number in (1, 2)],
        *[("twice", number, "y", 2) for number in (1, 2)],
    ]


def test_mirror_rejects_output_inside_source_tree(spark, tmp_path, output):
    with pytest.raises(ValueError, match="outside"):
        TreeMirror(spark, output).update(str(tmp_path))
