"""Record linkage to known places, using fuzzy name matching.

Each distinct name is matched once, by an equi-join on the name with a substring (the gap) masked
out. The gap starts as half of the name, and is narrowed only where many names share the remaining
text. Only the places with the best-matching names are then compared by distance.
"""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    bool_or,
    col,
    collect_list,
    explode,
    expr,
    inline,
    left,
    levenshtein,
    lit,
    make_valid_utf8,
    nullif,
    right,
    sequence,
    shiftright,
    sqrt,
    struct,
    to_json,
    transform,
    trim,
    upper,
    when,
    xxhash64,
)

from placemill.functions.geometry import squared_distance
from placemill.functions.keys import key_part
from placemill.functions.validity import has_valid_coordinates
from placemill.operators.membership import split_by_membership
from placemill.operators.small_tables import (
    skew_safe_join,
    checkpoint_and_measure,
    write_and_measure,
)
from placemill.operators.spatial.nearest import TILE_KEY, partition_into_tiles
from placemill.storage.workspace import materialize

# Approximate limit on same-name places compared with a record. Larger groups are split into tiles.
MAX_PLACES_PER_TILE = 256
# Limit on known names compared with a name per gap. Above it, the gap is bisected.
MAX_NAMES_PER_GAP = 128

_NAME_KEY = ["block", "name"]
# The number of characters of the known name before, inside and after the gap.
_GAP_COLUMNS = ["before", "width", "after"]


def normalize_name(name: str) -> Column:
    """Strip accents from a name column, upper-case it and trim spaces and tabs."""

    def strip_accents(names: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(
            pc.utf8_normalize(names, "NFD"), r"\p{Mn}", ""
        )

    # Marked nondeterministic so the optimizer doesn't repeat the UDF for each filter on its result.
    unaccented = arrow_udf(strip_accents, "string").asNondeterministic()(
        make_valid_utf8(name)
    )
    return trim(upper(unaccented), lit(" \t"))


def link_places(
    records: DataFrame,
    places: DataFrame,
    record_id: str,
    by: Sequence[str],
    tile_places: int = MAX_PLACES_PER_TILE,
    gap_names: int = MAX_NAMES_PER_GAP,
) -> DataFrame:
    """Return the best match's ``row_id, edits, distance`` for each ``record_id`` with a candidate.

    Candidates match on ``by`` case-insensitively, and their ``city`` is non-empty and within edit
    distance 1 after :func:`normalize_name`. They are ranked by ``edits``, ``distance`` and
    ``row_id``, ascending. The distance is null, and ranks last, unless both sides have valid
    coordinates.
    """
    queries = _prepare_for_matching(records, record_id, by)
    known = _prepare_for_matching(places, "row_id", by)
    name_matches = write_and_measure(
        _find_similar_names(queries, known, gap_names), "similar"
    )
    pairs = skew_safe_join(
        _filter_by_name_hash(queries, name_matches.table, "name"),
        name_matches,
        _NAME_KEY,
    )
    pairs = _materialize_sorted_by_name(
        pairs.drop("name").withColumnRenamed("known_name", "name"), "pairs"
    )

    sites = _filter_by_name_hash(
        known.filter("x IS NOT NULL"), name_matches.table, "known_name"
    )
    sites = _materialize_sorted_by_name(
        sites.groupBy(*_NAME_KEY, "x", "y").agg(F.min("id").alias("id")), "sites"
    )
    points, sites = partition_into_tiles(
        pairs.filter("x IS NOT NULL").drop("site"), sites, tile_places, _NAME_KEY
    )
    nearest_matches = _find_nearest_in_tiles(points, sites)
    # If no distance is available, fall back to the place with the lowest id for each name.
    fallback_matches = pairs.select("id", "edits", lit(float("inf")), "site")
    best = F.min(struct("edits", "squared", "site")).alias("best")
    distance = sqrt(nullif(col("best.squared"), lit(float("inf"))))
    links = nearest_matches.union(fallback_matches).groupBy("id").agg(best)
    return links.select("id", "best.site", "best.edits", distance).toDF(
        record_id, "row_id", "edits", "distance"
    )


def _find_nearest_in_tiles(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each point's ``id``, ``edits``, nearest ``site`` in its tile and ``squared`` distance.

    Each point is joined to a single array of its tile's few sites. With one row per site, the task
    would have to sort up to hundreds of times its input to find the minimum.
    """
    tile_key = [*_NAME_KEY, *TILE_KEY]
    sites_by_tile = sites.groupBy(tile_key).agg(
        collect_list(struct("id", "x", "y")).alias("sites")
    )

    def to_sort_key(site: Column) -> Column:
        squared = squared_distance(["x", "y"], [site["x"], site["y"]])
        return struct(squared.alias("squared"), site["id"].alias("site"))

    # Materialize so that no task holds the site arrays while also running the tile assignment joins.
    points = materialize(points, "points")
    joined = skew_safe_join(points, write_and_measure(sites_by_tile, "tiled"), tile_key)
    nearest = array_min(transform("sites", to_sort_key)).alias("nearest")
    return joined.select("id", "edits", nearest).select("id", "edits", "nearest.*")


def _prepare_for_matching(df: DataFrame, id_col: str, by: Sequence[str]) -> DataFrame:
    normalized = df.select(
        col(id_col).alias("id"),
        to_json(array(*map(key_part, by))).alias("block"),
        normalize_name("city").alias("name"),
        when(has_valid_coordinates(), col("latitude")).alias("x"),
        when(has_valid_coordinates(), col("longitude")).alias("y"),
    )
    return _materialize_sorted_by_name(normalized.filter(col("name") != ""), "folded")


def _materialize_sorted_by_name(df: DataFrame, label: str) -> DataFrame:
    """Write a scratch table sorted by name, so that it and its shuffles compress far better."""
    return materialize(df.sortWithinPartitions(_NAME_KEY), label)


def _filter_by_name_hash(df: DataFrame, names: DataFrame, name_col: str) -> DataFrame:
    """Keep the rows whose name hash occurs in ``names``, to avoid shuffling the rest."""
    hashes = checkpoint_and_measure(
        names.select(xxhash64("block", name_col).alias("hash")).distinct()
    )
    return split_by_membership(df.withColumn("hash", xxhash64(*_NAME_KEY)), hashes)[
        0
    ].drop("hash")


def _find_similar_names(
    asked: DataFrame, known: DataFrame, gap_names: int
) -> DataFrame:
    """Match each name in ``asked`` to its exact ``known_name``, or else to all at edit distance 1.

    ``site`` is the lowest place id with that name. A pair that matches on two gaps appears twice.
    """
    occurrences = known.select(*_NAME_KEY, lit(True).alias("is_known"), "id")
    occurrences = occurrences.union(asked.select(*_NAME_KEY, lit(False), lit(None)))
    names = occurrences.groupBy(_NAME_KEY).agg(
        bool_or("is_known").alias("is_known"),
        bool_or(~col("is_known")).alias("is_asked"),
        F.min("id").alias("site"),
    )
    names = _materialize_sorted_by_name(names, "names")
    exact_matches = names.filter("is_asked AND is_known").select(
        *_NAME_KEY, "name", "site", lit(0)
    )

    gaps = _with_gaps(names.drop("is_asked"), gap_names)
    query_gaps = gaps.filter("NOT is_known").alias("new")
    known_gaps = gaps.filter("is_known").alias("listed")
    join_condition = (_gap_join_key("new.") == _gap_join_key("listed.")) & expr(
        "new.block = listed.block"
    )
    fuzzy_matches = (
        query_gaps.join(known_gaps.hint("merge"), join_condition)
        .filter(levenshtein("new.name", "listed.name", threshold=1) == 1)
        .select("new.block", "new.name", "listed.name", "listed.site", lit(1))
    )
    output_cols = [*_NAME_KEY, "known_name", "site", "edits"]
    return exact_matches.toDF(*output_cols).union(fuzzy_matches.toDF(*output_cols))


def _with_gaps(names: DataFrame, gap_names: int) -> DataFrame:
    """Explode names into gaps, so that a query and a known name one edit apart share a join key.

    The gaps of a known name cover all of it, so the edit always falls inside one. A query name is
    split like known names of the same length, one shorter and one longer. A one-character gap is
    never bisected, but the number of known names that share it is bounded by the alphabet size.
    """
    length = F.length("name")
    tolerance = (~col("is_known")).cast("int")
    full_width = names.withColumn(
        "width", explode(sequence(length - tolerance, length + tolerance))
    )
    pending = full_width.withColumns({"before": lit(0), "after": lit(0)})
    completed = []
    while True:
        gaps = _bisect_gaps(pending).withColumn("around", _gap_join_key())
        key_counts = gaps.filter("is_known AND width > 1").groupBy("around").count()
        hot_keys = checkpoint_and_measure(
            key_counts.filter(col("count") > gap_names).select("around")
        )
        if not hot_keys.rows:
            return reduce(DataFrame.unionByName, completed, gaps).drop("around")
        completed.append(skew_safe_join(gaps, hot_keys, ["around"], "anti"))
        pending = materialize(
            skew_safe_join(gaps, hot_keys, ["around"], "semi").drop("around"), "gaps"
        )


def _bisect_gaps(gaps: DataFrame) -> DataFrame:
    before, width, after = map(col, _GAP_COLUMNS)
    half = shiftright(width, 1)
    halves = [
        (before, half, after + width - half),
        (before + half, width - half, after),
    ]
    sub_gaps = array(
        *[
            struct(*[n.alias(name) for n, name in zip(lengths, _GAP_COLUMNS)])
            for lengths in halves
        ]
    )
    return gaps.select(*gaps.drop(*_GAP_COLUMNS).columns, inline(sub_gaps)).filter(
        "width > 0"
    )


def _gap_join_key(qualifier: str = "") -> Column:
    """Hash the block, the gap's position and width, and the text on either side of the gap."""
    block, name, before, width, after = (
        col(qualifier + column) for column in _NAME_KEY + _GAP_COLUMNS
    )
    return xxhash64(block, before, width, left(name, before), right(name, after))
