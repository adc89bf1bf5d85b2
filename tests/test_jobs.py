"""Tests for the batch jobs on real files. The cities and malformed lines are synthetic."""

import gzip
import json
from collections import Counter
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from placemill.jobs import (
    cleaning,
    clustering,
    files,
    histograms,
    ranking,
    regions,
    tables,
)
from placemill.operators.clustering.steps import TooFewValuesError
from placemill.operators.records import RecordLayout
from placemill.sources import sinks, text, trees
from placemill.sources.tables import read_table
from placemill.storage.versions import VersionedFolder
from tests.gazetteers import CITY_LINES, HEADER
from tests.helpers import part_files, rows, write_text, read_output_lines


def test_cleaning_sorts_as_text_and_counts_each_record_once(
    spark, city_file, output, as_if_large
):
    cleaned = cleaning.clean_cities(spark, city_file, output)
    assert cleaned.counters == {"nb_cities": 9, "nb_pop": 6, "total_pop": 3159}
    assert read_output_lines(output) == [
        ",1.0,1.0\t50",
        "alpha,1.0,2.0\t1000",
        "beta,10.5,0.5\t1000",
        "beta,9.0,1.0\t1000",
        "delta,1.0,1.0\t9",
        "gamma,3.0,4.0\t100",
    ]


def test_load_keeps_all_lines_and_rerun_replaces_table_and_quarantine(
    spark, city_file, output, tmp_path
):
    loaded = cleaning.load_city_table(spark, city_file, output)
    assert rows(loaded.quarantine.select("line_id", "reason")) == [
        (1, "header"),
        (12, "short"),
    ]
    assert rows(loaded.table)[8:] == [
        (10, "cc", "eta", "Eta", None, -5, 1.0, 1.0),
        (11, "cc", "theta", "Theta", "01", None, 1.0, 1.0),
    ]
    reloaded = cleaning.load_city_table(
        spark, write_text(tmp_path / "new", CITY_LINES[1]), output
    )
    assert (reloaded.table.count(), reloaded.quarantine.count()) == (1, 0)
    assert VersionedFolder(spark, output).current().paths == [reloaded.folder]


@pytest.mark.parametrize(
    ("mode", "base", "expected"),
    [
        ("count", None, ["Class\tCount", "10\t1", "100\t1", "1000\t4"]),
        ("count", 2, ["Class\tCount", "16\t1", "64\t1", "128\t1", "1024\t3"]),
        (
            "all",
            1,
            [
                "Class\tCount\t\tAvg\t\tMax\t\tMin",
                "10\t1\t\t9\t\t9\t\t9",
                "100\t1\t\t50\t\t50\t\t50",
                "1000\t4\t\t775\t\t1000\t\t100",
            ],
        ),
    ],
)
def test_histogram_report(spark, city_file, output, as_if_large, mode, base, expected):
    histograms.write_log_histogram(spark, city_file, output, mode, base)
    assert read_output_lines(output) == expected


def test_subdecade_report_puts_zeros_first(spark, city_file, output, as_if_large):
    histograms.write_subdecade_histogram(spark, city_file, output, steps=2)
    assert read_output_lines(output) == [
        "0\t1,0,0,0.0",
        "3\t1,9,9,9.0",
        "31\t1,50,50,50.0",
        "100\t1,100,100,100.0",
        "1000\t3,1000,1000,1000.0",
    ]


@pytest.mark.parametrize("k", [-2, 0, 3])
def test_top_k_cities_report(spark, city_file, output, k):
    ranking.write_top_cities(spark, city_file, output, k)
    assert (
        read_output_lines(output)
        == ["1\tbeta 1000", "2\talpha 1000", "3\tgamma 100"][: max(k, 0)]
    )


def test_left_lookup_normalizes_case_of_city_country_only(
    spark, city_file, region_file, output
):
    regions.write_region_lookup(spark, "left", city_file, region_file, output)
    matched = [
        "North\talpha",
        "North\tbeta",
        "South\tbeta",
        "South bis\tbeta",
        "Blank\teta",
    ]
    unmatched = [
        f"\t{city}" for city in ("gamma", "delta", "", "epsilon", "zeta", "theta")
    ]
    assert sorted(read_output_lines(output)) == sorted(matched + unmatched)


def test_inner_lookup_groups_output_by_join_key(
    spark, city_file, region_file, output, as_if_large
):
    regions.write_region_lookup(spark, "inner", city_file, region_file, output)
    groups = [
        sorted(group)
        for _, group in groupby(read_output_lines(output), lambda line: line[:5])
    ]
    assert sorted(groups) == [
        ["Blank\teta"],
        ["Lower\ttheta", "Lower\tzeta"],
        ["North\talpha", "North\tbeta"],
        ["South\tbeta", "South bis\tbeta"],
    ]


def test_report_formats_statistics_and_writes_joined_rows(
    spark, city_file, region_file, output
):
    report = regions.build_city_report(spark, city_file, region_file, output)
    summary, *histogram_lines, join_summary = regions.format_report(report).splitlines()
    assert summary.startswith(
        "max(1000.0), min(-5.0), sum(3104.0), count(7), mean(443.42"
    )
    assert histogram_lines == [
        "0.0 - 1",
        "1.0 - 1",
        "10.0 - 1",
        "100.0 - 1",
        "1000.0 - 3",
    ]
    assert join_summary == "cities with a region: 8"
    assert len(read_output_lines(output)) == 8
    assert "(BB,A4,(delta,Delta,9,1.0,1.0,Coast))" in read_output_lines(output)


@pytest.mark.parametrize(
    "run",
    [
        cleaning.clean_cities,
        histograms.write_log_histogram,
        histograms.write_subdecade_histogram,
        lambda spark, path, output: ranking.write_top_cities(spark, path, output, 3),
        lambda spark, path, output: regions.write_region_lookup(
            spark, "left", path, path, output
        ),
        lambda spark, path, output: regions.enrich_cities(spark, path, path, output),
        lambda spark, path, output: files.compact_tree(spark, path, output, 1),
    ],
)
def test_existing_output_path_is_rejected(spark, city_file, output, run):
    Path(output).mkdir()
    with pytest.raises(FileExistsError):
        run(spark, city_file, output)


def test_clustering_publishes_sorted_lines_and_every_iteration(
    spark, city_file, output
):
    folder = Path(
        clustering.cluster_field(spark, city_file, output, k=2, field=4).folder
    )
    labelled = [f"{line},{int(',1000,' in line)}" for line in sorted(CITY_LINES[1:-2])]
    assert read_output_lines(output) == [
        line for line in labelled if "epsilon" not in line
    ]
    iterations = [
        json.loads(path.read_text())
        for path in sorted(folder.glob("iterations/*.json"))
    ]
    assert [iteration["centers"] for iteration in iterations] == [
        [50, 1000],
        [50, 1000],
    ]
    assert (folder / "centers.txt").read_text() == "50.0\n1000.0\n"


def test_only_successful_clustering_replaces_previous_result(spark, city_file, output):
    first_result = clustering.cluster_field(spark, city_file, output, 2, 4)
    with pytest.raises(TooFewValuesError):
        clustering.cluster_field(spark, city_file, output, 50, 4)
    assert VersionedFolder(spark, output).current_path() == first_result.folder
    clustering.cluster_field_sum(spark, city_file, output, 1, [4, 5, 6], num_files=1)
    assert len(part_files(output)) == 1
    assert read_output_lines(output) == [
        line if "epsilon" in line or "theta" in line else f"{line},0"
        for line in sorted(CITY_LINES[1:-1])
    ]


def test_compaction_reads_recursively_and_preserves_line_boundaries(
    spark, tmp_path, output
):
    tree = {
        "a": "x\ny",
        "b c/d.txt": "z\r\n\r\nx\r",
        "b c/k=v/f": " y ",
        "b c/empty": "",
    }
    for name, content in tree.items():
        write_text(tmp_path / "tree" / name, content)
    compacted = files.compact_tree(spark, str(tmp_path / "tree"), output, num_files=2)
    assert len(part_files(output)) <= 2
    assert sorted(read_output_lines(output)) == ["", " y ", "x", "x", "y", "z"]
    assert compacted.rows.count() == 6


def test_compaction_includes_files_with_hidden_or_special_names(
    spark, tmp_path, output, caplog
):
    names = [
        "a.txt",
        "_b.txt",
        ".c.txt",
        "_2024/d.txt",
        "sub/__init__.py",
        "_k=v/e",
        "_f=g",
    ]
    names += ["_metadata/h", "sub/_metadata", ".é %41/[i]*"]
    names += ["_SUCCESS", "sub/.gone.crc", "_temporary/0/part-0"]
    for name in names:
        write_text(tmp_path / "tree" / name, name)
    (tmp_path / "tree" / "_j.gz").write_bytes(gzip.compress("\ufeffj\r\n\rk".encode()))
    for content in ("superseded", "current"):
        source = write_text(tmp_path / content, content)
        files.merge_files(spark, [source], str(tmp_path / "tree" / "published"))
    files.compact_tree(spark, str(tmp_path / "tree"), output, num_files=2)
    assert sorted(read_output_lines(output)) == sorted(
        [*names, "j", "", "k", "current"]
    )
    assert "bookkeeping" in caplog.text


def test_hidden_files_merge_in_order_across_chunks(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(trees, "CHUNK_BYTES", 5)
    lines = ["x" * (length % 13 + 1) for length in range(60)]
    hidden = write_text(tmp_path / "_x", "\r\n".join(lines))
    visible = write_text(tmp_path / "y", "y")
    assert read_output_lines(files.merge_files(spark, [hidden], output).folder) == lines
    merged = files.merge_files(spark, [hidden, visible, hidden], output)
    assert read_output_lines(merged.folder) == [*lines, "y", *lines]


def test_byte_order_mark_within_line_survives_round_trip(spark, table, output):
    lines = table("line string", [("\N{BYTE ORDER MARK}a",)] * 3)
    sinks.compact_files(lines, output, 1)
    assert rows(text.scan_lines(spark, output).select("line")) == rows(lines)


def test_merge_files_preserves_input_order_across_splits(
    spark, tmp_path, output, configure
):
    configure({"spark.sql.files.maxPartitionBytes": 500})
    lines = [str(i * 7919 % 1000) for i in range(1000)]
    z_path = write_text(tmp_path / "z [1].txt", "\n".join(lines))
    a_path = write_text(tmp_path / "a%20", "a\r")
    files.merge_files(spark, [a_path], output)
    merged = files.merge_files(
        spark, [z_path, a_path, write_text(tmp_path / "e", ""), z_path], output, 3
    ).folder
    assert read_output_lines(merged) == [*lines, "a", *lines]
    assert VersionedFolder(spark, output).result_paths() == [merged]


def test_line_ids_follow_path_order_across_splits_and_codecs(
    spark, tmp_path, configure
):
    configure(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 1}
    )
    lines = [f"line {i}" for i in range(1, 601)]
    write_text(tmp_path / "a", "\n".join(lines[:3]))
    write_text(tmp_path / "b", "\r\n".join(lines[3:590]))
    (tmp_path / "c.gz").write_bytes(gzip.compress("\n".join(lines[590:]).encode()))
    numbered = text.scan_numbered_lines(spark, str(tmp_path))
    assert rows(numbered.select("line_id", "line")) == list(enumerate(lines, start=1))
    # Spark splits files differently after executors are added or removed.
    configure({"spark.sql.files.maxPartitionBytes": 450})
    assert rows(numbered.select("line_id", "line")) == list(enumerate(lines, start=1))


def test_stored_histogram_ingests_each_file_once(spark, tmp_path, output, monkeypatch):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "first.gz").write_bytes(
        gzip.compress("\n".join(CITY_LINES[:3]).encode())
    )
    assert histograms.merge_batch(spark, str(input_dir), output) == 1
    # Corrupt the already merged file so that any attempt to reread it fails.
    write_text(input_dir / "first.gz", "no longer compressed")
    write_text(input_dir / "second 100%", "\n".join(CITY_LINES[3:6]))
    with monkeypatch.context() as skip_commit_patch:
        skip_commit_patch.setattr(
            VersionedFolder, "commit", lambda *_, **metadata: None
        )
        histograms.merge_batch(spark, str(input_dir), output)
    assert [histograms.merge_batch(spark, str(input_dir), output) for _ in "12"] == [
        1,
        0,
    ]
    assert rows(histograms.StoredHistogram(spark, output).summary()) == [
        ("AA", 20, 1, 100, 100, 100),
        ("AA", 30, 3, 3000, 1000, 1000),
        ("BB", 9, 1, 9, 9, 9),
    ]


def test_exported_files_contain_header_and_exactly_the_returned_lines(
    spark, awkward, output
):
    exported = tables.export_cities(read_table(spark, awkward, "cities"), output)
    assert all(
        path.read_text("utf-8").startswith(HEADER + "\n") for path in part_files(output)
    )
    headers = [HEADER] * len(part_files(output))
    assert sorted(read_output_lines(output)) == sorted(
        headers + [r.line for r in exported.collect()]
    )


def test_export_round_trips_to_same_table(spark, city_file, output):
    cities = text.scan_delimited(spark, city_file)
    tables.export_cities(cities, output)
    assert rows(text.scan_delimited(spark, output)) == rows(cities)


def test_scan_delimited_supports_custom_layout_and_encoding(spark, tmp_path):
    (tmp_path / "old").write_bytes(
        "Name;Size\nBéta;12\nshort\n;2147483648".encode("latin-1")
    )
    layout = RecordLayout(
        {"name": "string", "size": "int"}, ";", ("Name", "Size"), marker="size"
    )
    records = text.scan_delimited(spark, str(tmp_path), layout, encoding="ISO-8859-1")
    assert rows(records) == [(None, None), ("Béta", 12)]


def test_delimited_text_is_neither_quoted_nor_trimmed(table, output):
    records = table("a string, b string", [(' "x\\', None), ("#", "\0 ")]).coalesce(1)
    sinks.write_delimited(records, output, "|", header=True)
    assert read_output_lines(output) == ["a|b", ' "x\\|', "#|\0 "]


def test_published_row_order_is_independent_of_file_count(spark, awkward, output):
    row_orders = []
    for num_files in (1, 5):
        tables.publish_cities(read_table(spark, awkward, "cities"), output, num_files)
        parts = part_files(output)
        assert len(parts) == num_files
        row_orders.append(
            [i for part in parts for i in pq.read_table(part)["row_id"].to_pylist()]
        )
    assert row_orders[0] == row_orders[1]


def test_shards_are_balanced_and_contain_each_row_once(spark, awkward, output):
    cities = read_table(spark, awkward, "cities")
    shards = tables.write_shards(cities, output, 4)
    assert rows(shards.rows.select("row_id")) == rows(cities.select("row_id"))
    assert Counter(row.shard for row in shards.rows.collect()) == dict.fromkeys(
        range(4), 150
    )
    assert (shards.pieces_before, shards.pieces_after) == (3, 4)


def test_upsert_is_idempotent(spark, awkward, output):
    updates = read_table(spark, awkward, "city_updates")
    upserted = tables.upsert_cities(
        read_table(spark, awkward, "cities"), updates, output
    )
    expected = repr(rows(upserted))
    assert repr(rows(tables.upsert_cities(upserted, updates, output))) == expected
