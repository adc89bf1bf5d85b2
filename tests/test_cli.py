"""Tests that every CLI command runs and that invalid arguments are rejected."""

import shlex
from pathlib import Path

import pytest

from placemill import cli
from placemill.plans.cleaning import upsert_city_updates
from placemill.sources.tables import open_table, table_path
from tests.gazetteers import CITY_LINES, HEADER
from tests.helpers import rows, write_text, read_output_lines

# Maps each command line to a substring expected in its stdout.
EXPECTED_OUTPUT_BY_COMMAND = {
    "clean {cities} {out}": "nb_cities=9\nnb_pop=6\ntotal_pop=3159\n",
    "load {cities} {out}": "data-",
    "histogram {cities} {out} all --base 1.5": "",
    "subdecade-histogram {cities} {out} 10": "",
    "merge-histogram {cities} {out}": "merged 1 new files",
    "top {cities} {out} 2": "1\tbeta 1000\n2\talpha 1000\n",
    "lookup inner {cities} {regions} {out}": "",
    "enrich {cities} {regions} {out}": "cities with a region: 8",
    "report {cities} {regions} {out}": "1000.0 - 3",
    "cluster {cities} {out} 2 4 --num-files 1": "converged after 2 iterations at 50.0 1000.0",
    "cluster-sum {cities} {out} 2 4 5 6": "converged",
    "resume-fit {table} population {centers} {out} --max-iter 1": "1 ",
    "compact {cities} {out} 1": "wrote 12 lines",
    "compact {cities} {out} 1 --everything": "wrote 12 lines",
    "sync {cities} {out}": "added\tcities.txt",
    "diff {table} {table} {out}": "",
    "store-by-country {table} {out}": "",
    "replace-regions {cities} {out}": "",
    "hierarchy {table} {out}": "",
    "merge {cities} {regions} {out}": "the output",
    "region-totals {cities} {region_table} {out}": "",
    "export {table} {out}": "",
    "publish {table} {out}": "",
    "sort-by-region {table} {out}": "",
    "shard {table} {out} 2": "pieces before: 3, after: 2",
    "upsert {table} {updates} {out}": "",
    "refresh {table} {updates} {out} {out}-text": "after\tAA\t",
    "history {table} {updates} {out}": "",
    "link {cities} {table} {out}": "of 10 records",
    "outlines {table} {out}": "",
    "archive {cities} {regions} {out} 1": "",
    "random-points {out} 2 10 --seed 7": "",
    "radius-share {table} latitude longitude 30": "n_in",
    "stream-clean {cities} {out}": "",
    "stream-histogram {cities} {out}": "",
    "stream-counters {table} {out}": "",
    "stream-top {table} {out} 3": "",
    "stream-lookup {table} {region_table} {out}": "",
    "stream-adapt {table} {centers} {out} --half-life 50 --files-per-step 2": "",
    "stream-label {updates} {centers} {out}": "",
    "stream-daily {updates} {out}": "",
    "stream-latest {updates} {out}": "",
    "stream-revised-histogram {updates} {table} {out}": "",
    "queries": "top_k\tThe ten most populous cities",
    "query top_k {folder}": "population",
    "query top_k {folder} --output {out}": "",
}


@pytest.fixture
def run(spark, city_file, region_file, awkward, output, tmp_path):
    paths = {
        "cities": city_file,
        "regions": region_file,
        "centers": write_text(tmp_path / "centers.txt", "10\n1e4\n"),
        "table": table_path(awkward, "cities"),
        "region_table": table_path(awkward, "regions"),
        "updates": table_path(awkward, "city_updates"),
        "folder": awkward,
        "out": output,
    }
    return lambda command: cli.main(
        [arg.format(**paths) for arg in shlex.split(command)]
    )


@pytest.mark.parametrize(
    "command", EXPECTED_OUTPUT_BY_COMMAND, ids=lambda command: command.split()[0]
)
def test_command_succeeds_with_expected_output(run, output, capsys, command):
    assert run(command) == 0, capsys.readouterr().err
    assert EXPECTED_OUTPUT_BY_COMMAND[command] in capsys.readouterr().out
    assert Path(output).is_dir() == ("{out}" in command)


def test_versions_lists_current_and_superseded_folders(run, capsys):
    assert [run("load {cities} {out}"), run("load {regions} {out}")] == [0, 0]
    old, new = capsys.readouterr().out.splitlines()
    assert run("versions {out}") == 0
    assert capsys.readouterr().out == f"current\t{new}\nsuperseded\t{old}\n"


def test_verify_fails_only_when_archive_differs(run, capsys):
    assert [run("archive {cities} {out} 1"), run("verify {out} {cities}")] == [0, 0]
    assert capsys.readouterr().out == ""
    assert run("verify {out} {regions}") == 1
    assert capsys.readouterr().out == "added\tregions.txt\nremoved\tcities.txt\n"


def test_snapshot_after_all_updates_matches_upserted_table(spark, run, awkward, output):
    commands = [
        "history {table} {updates} {out}",
        "snapshot {out} 2999-01-01T00:00 {out}-then",
    ]
    assert list(map(run, commands)) == [0, 0]
    snapshot_df = open_table(spark, f"{output}-then")
    upserted_df = upsert_city_updates(spark, awkward)
    id_columns = ["row_id", "update_id"]
    assert rows(snapshot_df.select(id_columns)) == rows(upserted_df.select(id_columns))


def test_command_reads_only_latest_merge_output(run, capsys, tmp_path):
    two_city_file = write_text(tmp_path / "two", "\n".join(CITY_LINES[1:3]))
    for command in (
        "merge {cities} {out}",
        f"merge {two_city_file} {{out}}",
        "clean {out} {out}-once",
    ):
        assert run(command) == 0
    assert "nb_cities=2\n" in capsys.readouterr().out
    assert [run("merge {out} {out} {out}"), run("clean {out} {out}-twice")] == [0, 0]
    assert "nb_cities=4\n" in capsys.readouterr().out


def test_published_table_can_be_upserted_in_place_and_exported(
    spark, run, awkward, output
):
    commands = ["publish {table} {out}"] * 2
    commands += ["upsert {out} {updates} {out}", "export {out} {out}2"]
    assert list(map(run, commands)) == [0] * 4
    lines = [line for line in read_output_lines(f"{output}2") if line != HEADER]
    assert len(lines) == upsert_city_updates(spark, awkward).count()


def test_output_subpaths_can_be_used_as_inputs(spark, run, output, capsys):
    commands = [
        "load {cities} {out}",
        "export {out} {out}-text",
        "load {out}/quarantine {out}-again",
        "cluster {out}-text {out}-model 2 4",
        "resume-fit {out} population {out}-model/centers.txt {out}-journal",
    ]
    assert list(map(run, commands)) == [0] * 5
    assert capsys.readouterr().out.endswith("1 50.0 1000.0\n")
    quarantined_df = open_table(spark, f"{output}-again/quarantine").select("line")
    assert rows(quarantined_df) == [(HEADER,), (CITY_LINES[-1],)]


def test_encoding_option_keeps_latin1_names_distinct(run, capsys, tmp_path):
    (tmp_path / "old").write_bytes(
        "aa,béta,B,01,5,1,1\naa,bèta,B,01,5,1,1".encode("latin-1")
    )
    assert run(f"top {tmp_path}/old {{out}} 5 --encoding ISO-8859-1") == 0
    assert capsys.readouterr().out == "1\tbéta 5\n2\tbèta 5\n"


@pytest.mark.parametrize(
    "command",
    [
        "top {cities} {out} many",
        "subdecade-histogram {cities} {out} 0",
        "lookup sideways {cities} {regions} {out}",
        "cluster-sum {cities} {out} 2",
        "query nothing {folder}",
    ],
)
def test_invalid_arguments_print_usage(run, capsys, command):
    with pytest.raises(SystemExit):
        run(command)
    assert "usage: placemill" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command",
    [
        "clean {cities}.missing {out}",
        "clean {cities} {folder}",
        "cluster {cities} {out} 99 4",
    ],
)
def test_invalid_input_or_output_reports_error(run, capsys, command):
    assert run(command) == 1
    assert "placemill: " in capsys.readouterr().err


def test_readme_example_runs(spark, city_file, capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    example = readme.split("```python\n")[1].split("```")[0]
    exec(example.replace('"cities.txt"', repr(city_file)), {})
    assert "cluster" in capsys.readouterr().out
