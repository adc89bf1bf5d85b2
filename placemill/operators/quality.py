"""Data quality metrics and reports for input data."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    size,
    struct,
    when,
)

from placemill.functions.aggregates import quality_metrics, sum_or_zero
from placemill.functions.parsing import parse_integer, parse_number
from placemill.functions.validity import is_valid
from placemill.operators.records import (
    CITY_LAYOUT,
    FIELDS_COLUMN,
    RecordLayout,
    with_fields,
)

# The filters that the jobs apply, as label: (validity rule, whether a name is required).
RULES_IN_USE = {
    "present": ("present", False),
    "positive": ("positive", False),
    "positive_named": ("positive", True),
    "not_sentinel_named": ("not_sentinel", True),
    "above_sentinel": ("above_sentinel", False),
}


def quality_counters(
    df: DataFrame, name_col: str, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``nb_cities``, ``nb_pop`` and ``total_pop``, per group or overall."""
    return df.groupBy(*by).agg(
        count("*").alias("n_rows"), *quality_metrics(name_col, value_col)
    )


def validity_rule_counts(df: DataFrame, name_col: str, value_col: str) -> DataFrame:
    """Count kept and dropped rows and sum kept values for each of ``RULES_IN_USE``, in one scan."""
    rule_metrics = []
    for label, (rule, requires_name) in RULES_IN_USE.items():
        valid_value = when(
            is_valid(value_col, rule, name_col if requires_name else None),
            col(value_col),
        )
        rule_metrics.append(
            struct(
                lit(label).alias("rule"),
                count(valid_value).alias("n_kept"),
                (count("*") - count(valid_value)).alias("n_dropped"),
                sum_or_zero(valid_value).alias("total_pop"),
            )
        )
    return df.agg(array(*rule_metrics).alias("outcomes")).select(inline("outcomes"))


def find_rejected_lines(
    lines: DataFrame, layout: RecordLayout = CITY_LAYOUT
) -> DataFrame:
    """Return non-record lines with their rejection ``reason``: ``empty``, ``header`` or ``short``."""
    return (
        with_fields(lines, layout.sep)
        .filter(~layout.is_record())
        .select(*lines.columns, _rejection_reason(layout).alias("reason"))
    )


def find_invalid_city_lines(lines: DataFrame) -> DataFrame:
    """Return invalid city lines with ``n_fields`` and the first ``reason`` that applies.

    In addition to the lines from :func:`find_rejected_lines`, this includes records that the jobs
    accept but only partially parse: ``long``, ``bad_population`` and ``bad_coordinate``.
    """

    def has_parse_error(parse, *names: str) -> Column:
        fields = [CITY_LAYOUT.field(name) for name in names]
        return reduce(or_, [(field != "") & parse(field).isNull() for field in fields])

    reason = (
        _rejection_reason(CITY_LAYOUT)
        .when(size(FIELDS_COLUMN) > len(CITY_LAYOUT.names), "long")
        .when(has_parse_error(parse_integer, "population"), "bad_population")
        .when(has_parse_error(parse_number, "latitude", "longitude"), "bad_coordinate")
    )
    return (
        with_fields(lines)
        .select(
            *lines.columns,
            size(FIELDS_COLUMN).alias("n_fields"),
            reason.alias("reason"),
        )
        .filter(col("reason").isNotNull())
    )


def summarize_file_quality(lines: DataFrame) -> DataFrame:
    """Count city lines by type and compute record quality metrics for each ``file_name``."""
    is_header = CITY_LAYOUT.is_header()
    is_record = CITY_LAYOUT.is_record()
    classified_lines = with_fields(lines).select(
        "file_name",
        is_header.alias("header"),
        is_record.alias("record"),
        when(is_record, CITY_LAYOUT.field("city")).alias("city"),
        when(is_record, parse_integer(CITY_LAYOUT.field("population"))).alias(
            "population"
        ),
    )
    return classified_lines.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        count_if("header").alias("n_headers"),
        count_if(~col("header") & ~col("record")).alias("n_short"),
        count_if("record").alias("n_records"),
        *quality_metrics("city", "population"),
    )


def _rejection_reason(layout: RecordLayout) -> Column:
    return (
        when(size(FIELDS_COLUMN) == 0, "empty")
        .when(layout.is_header(), "header")
        .when(size(FIELDS_COLUMN) < len(layout.names), "short")
    )
