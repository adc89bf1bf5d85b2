"""Command-line interface. Each subcommand is a function whose signature defines its arguments."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from placemill import plans
from placemill.jobs import (
    archives,
    cleaning,
    clustering,
    files,
    histograms,
    ranking,
    tables,
)
from placemill.jobs import regions as region_jobs
from placemill.jobs.countries import CountryTable
from placemill.jobs.hierarchy import write_city_hierarchy
from placemill.jobs.history import HistoryTable
from placemill.jobs.matching import link_records
from placemill.jobs.mirrors import TreeMirror
from placemill.jobs.outlines import write_region_outlines
from placemill.operators import sampling
from placemill.operators.clustering import fit
from placemill.operators.clustering.journal import FitJournal, load_centers
from placemill.operators.spatial import radius as radius_operators
from placemill.session import build_session
from placemill.sources.tables import SCHEMAS, open_table, stream_parquet
from placemill.sources.text import read_line_stream
from placemill.storage.versions import VersionedFolder
from placemill.storage.workspace import checkpoint, scratch_scope
from placemill.streaming import cities as city_streams
from placemill.streaming import revisions as revision_streams


def _positive(text: str) -> int:
    number = int(text)
    if number < 1:
        raise argparse.ArgumentTypeError(f"{text} is less than 1")
    return number


# argparse settings by parameter name. Parameters with defaults are options; others are positional.
_ARGUMENTS = {
    "cities": {
        "help": "a city text file, a folder of them, or a .parquet table of lines"
    },
    "regions": {
        "help": "a region text file, a folder of them, or a .parquet table of lines"
    },
    "tree": {"help": "a folder tree of text files, or a .parquet table of whole files"},
    "paths": {"nargs": "+", "help": "text files, in the order to append them"},
    "sources": {"nargs": "+", "help": "folder trees or files"},
    "archive": {"help": "the output of the archive command"},
    "export": {"help": "the folder to publish the city text files in"},
    "replace": {"action": "store_true", "help": "publish, replacing an earlier result"},
    "everything": {
        "action": "store_true",
        "help": "also read checksums and other bookkeeping",
    },
    "by_content": {
        "action": "store_true",
        "help": "also compare files of unchanged size and time",
    },
    "history": {"help": "the output of the history command"},
    "moment": {
        "type": datetime.fromisoformat,
        "help": "as in 2025-03-01T12:00, by default in UTC",
    },
    "table": {"help": "a Parquet table"},
    "older": {"help": "the earlier edition of the city table"},
    "newer": {"help": "the later edition of the city table"},
    "region_table": {"help": "the Parquet table of regions"},
    "updates": {"help": "the Parquet table of revisions"},
    "centers": {"help": "a text file with one centre per line"},
    "folder": {"help": "a folder with the gazetteer's tables"},
    "output": {"help": "the folder to write to"},
    "encoding": {
        "help": "the single-byte encoding of text that isn't UTF-8, as in ISO-8859-1"
    },
    "kind": {"choices": sorted(region_jobs.JOIN_TYPES), "help": "the kind of join"},
    "mode": {"help": "'count', or anything else to add the average and extremes"},
    "base": {
        "type": float,
        "help": "the base of the logarithm; 10 if missing or at most 1",
    },
    "steps": {"type": _positive, "help": "bins per power of ten"},
    "k": {"type": int, "help": "how many"},
    "field": {"type": int, "help": "the position of a field, from 0"},
    "fields": {"type": int, "nargs": "+", "help": "positions of fields, from 0"},
    "num_files": {"type": _positive, "help": "the most files to write"},
    "shards": {"type": _positive, "help": "the number of shards"},
    "splits": {"type": _positive, "help": "the number of splits"},
    "per_split": {"type": _positive, "help": "points in each split"},
    "seed": {"type": int, "help": "the same seed gives the same points"},
    "column": {"help": "the numeric column"},
    "x": {"help": "the column of the first coordinate"},
    "y": {"help": "the column of the second coordinate"},
    "radius": {"type": float, "help": "the radius about the origin"},
    "max_iter": {
        "type": _positive,
        "help": "the most iterations, counting earlier runs",
    },
    "files_per_step": {
        "type": _positive,
        "help": "the files that one step learns from",
    },
    "half_life": {
        "type": float,
        "help": "the number of values after which the past counts half",
    },
    "interval": {"help": "keep running, with a batch this often, as in '1 minute'"},
    "name": {
        "choices": sorted(plans.catalog()),
        "metavar": "name",
        "help": "see 'queries'",
    },
}

_COMMANDS: dict[str, Callable[..., None]] = {}


def _command(run: Callable[..., None]) -> Callable[..., None]:
    _COMMANDS[run.__name__.replace("_", "-")] = run
    return run


@_command
def clean(spark, cities, output, encoding=None):
    """Write the populated places in sorted order and print the data quality metrics."""
    for metric, value in cleaning.clean_cities(
        spark, cities, output, encoding
    ).counters.items():
        print(f"{metric}={value}")


@_command
def load(spark, cities, output, encoding=None):
    """Load city files into a typed table and quarantine the rejected lines."""
    print(cleaning.load_city_table(spark, cities, output, encoding).folder)


@_command
def histogram(spark, cities, output, mode, base=None, encoding=None):
    """Write a logarithmic population histogram."""
    histograms.write_log_histogram(spark, cities, output, mode, base, encoding)


@_command
def subdecade_histogram(spark, cities, output, steps, encoding=None):
    """Write a population summary with several bins per power of ten."""
    histograms.write_subdecade_histogram(spark, cities, output, steps, encoding)


@_command
def merge_histogram(spark, cities, output, encoding=None):
    """Incrementally merge new files into a stored histogram."""
    print(f"merged {histograms.merge_batch(spark, cities, output, encoding)} new files")


@_command
def top(spark, cities, output, k, encoding=None):
    """Write and print the k most populous cities."""
    ranked_df = ranking.write_top_cities(spark, cities, output, k, encoding)
    for row in ranked_df.sort("rank").toLocalIterator():
        print(f"{row.rank}\t{row.city} {row.population}")


@_command
def lookup(spark, kind, cities, regions, output, encoding=None):
    """Write each city with the name of its region."""
    region_jobs.write_region_lookup(spark, kind, cities, regions, output, encoding)


@_command
def enrich(spark, cities, regions, output, encoding=None):
    """Write all city fields joined to the regions on case-insensitive keys."""
    enriched = region_jobs.enrich_cities(spark, cities, regions, output, encoding)
    print(f"cities with a region: {enriched.count}")


@_command
def report(spark, cities, regions, output, encoding=None):
    """Print population statistics and write the cities joined to the regions."""
    statistics = region_jobs.build_city_report(spark, cities, regions, output, encoding)
    print(region_jobs.format_report(statistics))


@_command
def cluster(spark, cities, output, k, field, num_files=None, encoding=None):
    """Cluster city lines on one field and publish them with their labels."""
    result = clustering.cluster_field(
        spark, cities, output, k, field, num_files, encoding
    )
    _print_clustering(result)


@_command
def cluster_sum(spark, cities, output, k, fields, num_files=None, encoding=None):
    """Cluster city lines on the sum of several fields and publish them with their labels."""
    result = clustering.cluster_field_sum(
        spark, cities, output, k, fields, num_files, encoding
    )
    _print_clustering(result)


@_command
def resume_fit(spark, table, column, centers, output, max_iter=fit.MAX_ITERATIONS):
    """Fit clusters from initial centres, resuming after the last iteration saved in the output."""
    df = open_table(spark, table)
    init_centers = load_centers(spark, centers)
    steps = fit.resume_fit(
        df, column, init_centers, FitJournal(spark, output), max_iter=max_iter
    )
    for iteration, step in enumerate(steps, start=1):
        print(iteration, *step.centers)


@_command
def compact(spark, tree, output, num_files, encoding=None, everything=False):
    """Compact a directory tree of small text files into a few large files."""
    lines, skipped = files.compact_tree(
        spark, tree, output, num_files, encoding, everything
    )
    _print_rows(skipped, "skipped")
    print(f"wrote {lines.count()} lines")


@_command
def sync(spark, tree, output, encoding=None, by_content=False):
    """Sync the lines of a directory tree to a table and print the changed files."""
    changes = TreeMirror(spark, output).update(tree, encoding, by_content)
    _print_rows(changes.select("change", "path"))


@_command
def merge(spark, paths, output, num_files=None, encoding=None):
    """Concatenate text files in the given order."""
    print(files.merge_files(spark, paths, output, num_files, encoding=encoding).folder)


@_command
def region_totals(spark, tree, region_table, output, encoding=None, everything=False):
    """Write the city count and total population per region for the files in a directory tree."""
    regions_df = open_table(spark, region_table)
    totals = files.write_region_totals(
        spark, tree, regions_df, output, encoding, everything
    )
    _print_rows(totals.skipped, "skipped")


@_command
def archive(spark, sources, output, num_files):
    """Archive directory trees into a few large files, preserving paths and contents."""
    archives.archive_tree(spark, sources, output, num_files)


@_command
def verify(spark, archive, sources):
    """Compare an archive with directory trees byte for byte and fail if any file differs."""
    changes = checkpoint(archives.compare_archive(spark, archive, sources))
    _print_rows(changes.select("change", "path"))
    if not changes.isEmpty():
        raise ValueError(f"the archive {archive} differs from {', '.join(sources)}")


@_command
def restore(spark, archive, output):
    """Extract an archive into a new directory."""
    print(f"restored {archives.restore_tree(spark, archive, output).count()} files")


@_command
def export(spark, table, output, replace=False):
    """Export the typed city table as city text files."""
    tables.export_cities(open_table(spark, table), output, replace)


@_command
def publish(spark, table, output, num_files=None):
    """Publish the typed city table sorted by name and location."""
    tables.publish_cities(open_table(spark, table), output, num_files)


@_command
def sort_by_region(spark, table, output):
    """Write the typed city table clustered by region, largest cities first."""
    tables.write_clustered_by_region(open_table(spark, table), output)


@_command
def shard(spark, table, output, shards):
    """Distribute a table evenly across shards."""
    result = tables.write_shards(open_table(spark, table), output, shards)
    print(f"pieces before: {result.pieces_before}, after: {result.pieces_after}")


@_command
def upsert(spark, table, updates, output):
    """Upsert a change feed into the typed city table and publish the result."""
    tables.upsert_cities(open_table(spark, table), open_table(spark, updates), output)


@_command
def refresh(spark, table, updates, output, export):
    """Publish, update and export the city table, and print its metrics before and after."""
    cities_df = open_table(spark, table)
    updates_df = open_table(spark, updates)
    metrics_df = tables.refresh_and_report(cities_df, updates_df, output, export)
    print(*metrics_df.columns, sep="\t")
    for row in metrics_df.sort("country", metrics_df.stage.desc()).toLocalIterator():
        print(*row, sep="\t")


@_command
def history(spark, table, updates, output):
    """Merge updates into a history table of all versions, initialized from the given table."""
    history_table = HistoryTable(spark, output)
    history_table.begin(open_table(spark, table))
    history_table.merge(open_table(spark, updates))


@_command
def snapshot(spark, history, moment, output):
    """Write a point-in-time snapshot from a history table."""
    HistoryTable(spark, history).as_of(moment).write.parquet(output)


@_command
def diff(spark, older, newer, output):
    """Write the inserts, updates and deletes between two snapshots and print their counts."""
    _print_rows(
        tables.diff_snapshots(spark, older, newer, output).groupBy("change").count()
    )


@_command
def store_by_country(spark, table, output):
    """Publish the typed city table partitioned by country."""
    CountryTable(spark, output).load(open_table(spark, table))


@_command
def replace_regions(spark, cities, output, encoding=None):
    """Overwrite the regions covered by the city files in a table partitioned by country."""
    CountryTable(spark, output).deliver(cities, encoding)


@_command
def link(spark, cities, table, output, encoding=None):
    """Fuzzy-match raw city records to the typed table and write unmatched places separately."""
    links = link_records(spark, cities, open_table(spark, table), output, encoding)
    print(
        "linked {} of {} records".format(
            *links.selectExpr("count(row_id)", "count(*)").first()
        )
    )


@_command
def outlines(spark, table, output):
    """Write each region's convex hull, with its size and centre of population."""
    write_region_outlines(open_table(spark, table), output)


@_command
def hierarchy(spark, table, output):
    """Write each city's parent (nearest larger city), with its subtree's size and population."""
    write_city_hierarchy(open_table(spark, table), output)


@_command
def random_points(spark, output, splits, per_split, seed=sampling.DEFAULT_SEED):
    """Write a table of uniform random points in the unit square."""
    points = sampling.random_points(
        spark.range(splits).toDF("split_id"), per_split, seed
    )
    points.write.parquet(output)


@_command
def radius_share(spark, table, x, y, radius):
    """Print how many of a table's points lie inside and outside a radius."""
    radius_operators.radius_share(open_table(spark, table), x, y, radius).show()


@_command
def stream_clean(spark, cities, output, interval=None, encoding=None):
    """Append the populated places from a stream of city files to a typed table."""
    lines = read_line_stream(spark, cities, encoding=encoding)
    city_streams.start_cleaning(lines, output, interval).finish()


@_command
def stream_histogram(spark, cities, output, base=None, interval=None, encoding=None):
    """Maintain a population histogram over a stream of city files."""
    lines = read_line_stream(spark, cities, numbered=False, encoding=encoding)
    city_streams.start_log_histogram(lines, output, base, interval).finish()


@_command
def stream_counters(spark, table, output, interval=None):
    """Maintain per-country data quality metrics over a streaming city table."""
    records = stream_parquet(spark, table, SCHEMAS["cities"])
    city_streams.start_quality_counters(records, output, interval).finish()


@_command
def stream_top(spark, table, output, k, interval=None):
    """Keep the k most populous cities of a growing city table current."""
    records = stream_parquet(spark, table, SCHEMAS["cities"])
    city_streams.start_top_cities(records, output, k, interval).finish()


@_command
def stream_lookup(spark, table, region_table, output, interval=None):
    """Enrich a streaming city table with region names and append the records to the output."""
    records = stream_parquet(spark, table, SCHEMAS["cities"])
    regions = open_table(spark, region_table)
    city_streams.start_region_lookup(records, regions, output, interval).finish()


@_command
def stream_adapt(
    spark,
    table,
    centers,
    output,
    files_per_step=city_streams.DEFAULT_FILES_PER_STEP,
    half_life=city_streams.DEFAULT_HALF_LIFE,
    interval=None,
):
    """Incrementally update population cluster centres from a streaming city table."""
    start_stream = city_streams.start_center_adaptation
    init_centers = load_centers(spark, centers)
    start_stream(
        table, init_centers, output, files_per_step, half_life, interval
    ).finish()


@_command
def stream_label(spark, updates, centers, output, interval=None):
    """Deduplicate incoming updates and append each with its population cluster label."""
    feed = stream_parquet(spark, updates, SCHEMAS["city_updates"])
    revision_streams.start_labelling(
        feed, load_centers(spark, centers), output, interval
    ).finish()


@_command
def stream_daily(spark, updates, output, interval=None):
    """Maintain statistics of incoming updates, grouped by change date."""
    feed = stream_parquet(spark, updates, SCHEMAS["city_updates"])
    revision_streams.start_daily_stats(feed, output, interval).finish()


@_command
def stream_latest(spark, updates, output, interval=None):
    """Upsert incoming updates into a table of each record's latest state."""
    feed = stream_parquet(spark, updates, SCHEMAS["city_updates"])
    revision_streams.start_latest_state(feed, output, interval).finish()


@_command
def stream_revised_histogram(spark, updates, table, output, interval=None):
    """Maintain a city table's histogram as updates arrive."""
    cities = open_table(spark, table)
    feed = stream_parquet(spark, updates, SCHEMAS["city_updates"])
    revision_streams.start_revised_histogram(feed, cities, output, interval).finish()


@_command
def queries(spark):
    """List the named queries and their descriptions."""
    for name, named_query in plans.catalog().items():
        print(f"{name}\t{named_query.__doc__.splitlines()[0]}")


@_command
def query(spark, name, folder, output=None):
    """Run a named query and show its first rows, or write the full result as Parquet."""
    result = plans.catalog()[name](spark, folder)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


@_command
def versions(spark, output):
    """List the current and superseded version directories of a published output."""
    store = VersionedFolder(spark, output)
    for state, paths in (
        ("current", store.current().paths),
        ("superseded", store.superseded()),
    ):
        for path in paths:
            print(f"{state}\t{path}")


def _print_rows(df: DataFrame, *prefix: str) -> None:
    for row in df.sort(df.columns).toLocalIterator():
        print(*prefix, *row, sep="\t")


def _print_clustering(result: clustering.ClusteredLines) -> None:
    status = "converged" if result.fit.converged else "stopped"
    print(f"{status} after {len(result.fit.steps)} iterations at", *result.fit.centers)
    print(result.folder)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per registered command."""
    parser = argparse.ArgumentParser(
        prog="placemill", description="Gazetteer jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, run in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        for parameter in list(inspect.signature(run).parameters.values())[1:]:
            settings = _ARGUMENTS[parameter.name]
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **settings)
            else:
                option = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(option, default=parameter.default, **settings)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 0 on success, or 1 if the input or output is invalid."""
    args = vars(build_parser().parse_args(argv))
    spark = build_session()
    try:
        with scratch_scope(spark):
            _COMMANDS[args.pop("command")](spark, **args)
    except (AnalysisException, OSError, ValueError) as exc:
        print(f"placemill: {exc}", file=sys.stderr)
        return 1
    return 0
