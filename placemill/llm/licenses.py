"""Detect license names and notices in documents using diagonal voting.

Each ``k``-word n-gram is joined by hash to its positions in the templates. A match votes for its
diagonal: its document position minus its template position. A copied passage puts all its votes on
one diagonal, and each inserted or deleted word shifts the remaining votes to an adjacent one.
Nearby diagonals are therefore merged into bands, votes that cross those of a stronger diagonal are
dropped, and the remaining span is verified against the actual words. Only built-in Spark functions
are used, and the texts are read once and never shuffled.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    exists,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from placemill.llm.groups import text_key
from placemill.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from placemill.llm.text import lower_ascii, sanitize_text
from placemill.operators.small_tables import skew_safe_join, create_local_table
from placemill.storage.workspace import materialize

# Applied after lowercasing. Matches ASCII digits and letters, and all non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_DOCUMENT_COLUMNS = ["id", "text_key"]
_TEMPLATE_COLUMNS = ["template", "label", "template_words", "min_similarity"]
# A vote is checked against the diagonals within this multiple of max_drift from its own.
_COMPETING_DRIFT_FACTOR = 4


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_LICENSES,
    key: str = "doc_id",
    text: str = "text",
    k: int = 2,
    max_drift: int = 8,
) -> DataFrame:
    """Return each row's ``key``, ``n_words`` and the ``spans`` that match a license template.

    A span has a zero-based ``first_word`` and ``last_word``, a ``template`` index, a ``label`` and
    a ``similarity``: the number of words shared with the template, in runs of at least ``k``,
    divided by the longer of the two lengths. Spans are in text order and may overlap. Up to
    ``max_drift`` words may be inserted or deleted at one position, unless the template requires an
    exact match.

    Null and empty texts have no words or spans, and long texts are never truncated. Duplicate rows
    and null ids are preserved. Other columns are ignored, and empty input gives an empty result.
    """
    ngrams_df, metadata_df = _build_template_tables(docs.sparkSession, templates, k)
    joined_df = skew_safe_join(
        _extract_rolling_ngrams(docs, key, text, k), ngrams_df, ["hash"], "left"
    )
    # Keep each row's first n-gram even if unmatched, so every input row appears in the output.
    hits_df = joined_df.filter((col("place") == 0) | col("sites").isNotNull())
    hits_df = materialize(hits_df.drop("hash"), "license-hits")

    votes_df = hits_df.select(*_DOCUMENT_COLUMNS, "place", "gram", inline("sites"))
    bands_df = _group_diagonals_into_bands(
        _count_diagonal_votes(votes_df, metadata_df, k), max_drift
    )
    spans_df = _verify_matches(_align_bands(bands_df, max_drift), k)
    doc_spans_df = spans_df.groupBy(*_DOCUMENT_COLUMNS).agg(
        sort_array(collect_list("span")).alias("spans")
    )
    word_counts_df = hits_df.filter(col("place") == 0).select(
        *_DOCUMENT_COLUMNS, "n_words"
    )
    return skew_safe_join(
        word_counts_df, doc_spans_df, _DOCUMENT_COLUMNS, "left"
    ).select(col("id").alias(key), "n_words", coalesce("spans", array()).alias("spans"))


def _build_template_tables(
    spark: SparkSession, templates: Sequence[LicenseTemplate], k: int
) -> tuple[DataFrame, DataFrame]:
    """Build an index from n-gram ``hash`` to template ``sites``, and a template metadata table."""
    ngram_rows, metadata_rows = [], []
    for template_id, template in enumerate(templates):
        words = re.findall(WORD_PATTERN, template.text.encode().lower().decode())
        if not 1 <= k <= len(words):
            raise ValueError(
                f"k must be from 1 to the {len(words)} words of {template.text!r}"
            )
        metadata_rows.append(
            (template_id, template.label, len(words), template.min_similarity)
        )
        ngram_rows += [
            (template_id, pos, " ".join(words[pos : pos + k]))
            for pos in range(len(words) - k + 1)
        ]
    ngrams_df = (
        create_local_table(
            spark, ngram_rows, "template int, template_place int, template_gram string"
        )
        .groupBy(xxhash64("template_gram").alias("hash"))
        .agg(collect_list(struct("*")).alias("sites"))
    )
    schema = "template int, label string, template_words int, min_similarity double"
    return ngrams_df, create_local_table(spark, metadata_rows, schema)


def _extract_rolling_ngrams(docs: DataFrame, key: str, text: str, k: int) -> DataFrame:
    """Return each ``gram`` with its ``place`` and ``hash``. Short texts yield one partial n-gram."""
    words = col("words")
    positions = sequence(lit(0), greatest(size(words) - k, lit(0)))
    ngrams = transform(
        positions,
        lambda pos: concat_ws(" ", *[get(words, pos + offset) for offset in range(k)]),
    )
    return (
        docs.select(
            col(key).alias("id"),
            text_key(text).alias("text_key"),
            regexp_extract_all(
                lower_ascii(sanitize_text(text)), lit(WORD_PATTERN), 0
            ).alias("words"),
        )
        .select(
            *_DOCUMENT_COLUMNS,
            size(words).cast("bigint").alias("n_words"),
            ngrams.alias("grams"),
        )
        .select(
            *_DOCUMENT_COLUMNS,
            "n_words",
            posexplode_outer("grams").alias("place", "gram"),
        )
        .withColumn("hash", xxhash64("gram"))
    )


def _count_diagonal_votes(
    votes_df: DataFrame, metadata_df: DataFrame, k: int
) -> DataFrame:
    """Return the diagonals that have enough votes, with the voting positions in ``places``.

    Votes are collected as sets, so duplicate rows have no effect. Hash collisions are filtered out.
    """
    diagonal = (col("place") - col("template_place")).alias("diagonal")
    diagonals_df = (
        votes_df.filter(col("gram") == col("template_gram"))
        .groupBy(*_DOCUMENT_COLUMNS, "template", diagonal)
        .agg(collect_set("place").alias("places"))
    )
    min_votes = least(col("template_words") - k + 1, lit(2))
    return skew_safe_join(diagonals_df, metadata_df, ["template"]).filter(
        size("places") >= min_votes
    )


def _group_diagonals_into_bands(diagonals_df: DataFrame, max_drift: int) -> DataFrame:
    """Assign each diagonal a ``band``. A gap larger than the allowed drift starts a new band."""
    window = Window.partitionBy(*_DOCUMENT_COLUMNS, "template").orderBy("diagonal")
    tolerance = (1 - col("min_similarity")) * col("template_words")
    gap = col("diagonal") - lag("diagonal").over(window)
    flagged_df = diagonals_df.withColumn(
        "is_apart", gap > least(tolerance, lit(max_drift))
    )
    return flagged_df.withColumn("band", count_if("is_apart").over(window))


def _align_bands(bands_df: DataFrame, max_drift: int) -> DataFrame:
    """Keep the votes whose document and template order is consistent with stronger diagonals.

    A phrase repeated in a template also votes near the true diagonal, which would inflate the span.
    """
    window = Window.partitionBy(*_DOCUMENT_COLUMNS, "template").orderBy("diagonal")
    drift_window = window.rangeBetween(
        -_COMPETING_DRIFT_FACTOR * max_drift, _COMPETING_DRIFT_FACTOR * max_drift
    )
    strength = struct(size("places").alias("votes"), "diagonal")
    neighbors = collect_list(struct("band", strength.alias("strength"), "places")).over(
        drift_window
    )

    def conflicts_with(pos: Column, neighbor: Column) -> Column:
        # Document position of the same template n-gram on the neighboring diagonal.
        projected_pos = pos - col("diagonal") + neighbor["strength"]["diagonal"]
        low = least(pos, projected_pos)
        high = greatest(pos, projected_pos)
        is_stronger = (neighbor["band"] == col("band")) & (
            neighbor["strength"] > strength
        )
        return is_stronger & exists(
            neighbor["places"], lambda other_pos: other_pos.between(low, high)
        )

    aligned_positions = F.filter(
        "places",
        lambda pos: ~exists("rivals", lambda neighbor: conflicts_with(pos, neighbor)),
    )
    return bands_df.withColumn("rivals", neighbors).withColumn(
        "places", aligned_positions
    )


def _verify_matches(bands_df: DataFrame, k: int) -> DataFrame:
    """Return the ``span`` of each band that meets its template's minimum similarity."""
    word_pos = explode(
        flatten(transform("places", lambda pos: sequence(pos, pos + k - 1)))
    )
    matched_count = least(
        size(collect_set("word")), size(collect_set(col("word") - col("diagonal")))
    )
    max_length = greatest("template_words", F.max("word") - F.min("word") + 1)
    span = struct("first_word", "last_word", "template", "label", "similarity")
    return (
        bands_df.withColumn("word", word_pos)
        .groupBy(*_DOCUMENT_COLUMNS, *_TEMPLATE_COLUMNS, "band")
        .agg(
            F.min("word").cast("bigint").alias("first_word"),
            F.max("word").cast("bigint").alias("last_word"),
            (matched_count / max_length).alias("similarity"),
        )
        .filter(col("similarity") >= col("min_similarity"))
        .select(*_DOCUMENT_COLUMNS, span.alias("span"))
    )
