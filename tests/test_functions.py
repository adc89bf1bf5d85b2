"""Column expressions. The malformed numbers and lines here are made up for the tests."""

import math
import random
import re
from itertools import product

import pytest
from pyspark.sql.functions import count

from placemill.functions import (
    aggregates,
    buckets,
    formatting,
    geometry,
    parsing,
    validity,
)
from placemill.functions.columns import double_array
from placemill.functions.keys import key_part


@pytest.fixture
def evaluate(table):
    """Return a function that evaluates an expression over column ``v``, in input order."""

    def run(expression, values, sql_type="string"):
        input_df = table(f"v {sql_type}", [(value,) for value in values])
        return [row[0] for row in input_df.select(expression).collect()]

    return run


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for n in range(max_length + 1)
        for chars in product(alphabet, repeat=n)
    ]


@pytest.mark.parametrize("sep", [",", "|", "\t", "."])
def test_split_fields_drops_only_trailing_empty_fields(evaluate, sep):
    lines = generate_all_strings(f'a "{sep}', 4)
    expected = [
        line.rstrip(sep).split(sep) if line.strip(sep) else [] for line in lines
    ]
    assert evaluate(parsing.split_fields("v", sep), lines) == expected


def test_split_lines_splits_only_on_lf_crlf_or_cr(evaluate):
    texts = generate_all_strings("é\r\n ", 5)
    expected = [
        [line.decode() for line in text.encode().splitlines()] for text in texts
    ]
    assert evaluate(parsing.split_lines("v"), texts) == expected


def test_parse_integer_accepts_only_ascii_digits_in_bigint_range(evaluate):
    texts = generate_all_strings("+-09. e\n", 4) + ["١٢", "1L", "0" * 30 + "7"]
    texts += [str(bound + offset) for bound in (2**63, -(2**63)) for offset in (-1, 0)]

    def parse_expected(text):
        if re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63:
            return int(text)

    assert evaluate(parsing.parse_integer("v"), texts) == list(
        map(parse_expected, texts)
    )


def test_parse_number_accepts_only_finite_decimals(evaluate):
    texts = generate_all_strings("+-1. eE\td", 4) + [
        "NaN",
        "Infinity",
        "inf",
        "1e309",
        "1e-400",
        "0x1p3",
    ]

    def parse_expected(text):
        try:
            if set(text) <= set("+-0123456789. eE") and math.isfinite(float(text)):
                return float(text)
        except ValueError:
            return None

    assert evaluate(parsing.parse_number("v"), texts) == list(
        map(parse_expected, texts)
    )


def test_fixed_decimals_have_no_exponent_and_no_negative_zero(evaluate):
    rng = random.Random(0)
    values = [rng.uniform(-1, 1) * 10 ** rng.randrange(-9, 9) for _ in range(2000)]
    values += [-0.0, -0.99999996, 9.99999999, 1e20]
    expected = [f"{value:.7f}".replace("-0.0000000", "0.0000000") for value in values]
    invalid_values = [None, math.nan, math.inf, -math.inf]
    formatted = evaluate(
        formatting.format_fixed_decimals("v", 7), values + invalid_values, "double"
    )
    assert formatted == expected + [None] * 4


def test_join_fields_preserves_positions_of_null_fields(table):
    df = table("a string, b bigint, c string", [(None, 5, None)])
    assert df.select(formatting.join_fields("abc", [",", "\t"])).first()[0] == ",5\t"


def test_sanitize_field_replaces_delimiters_and_line_breaks(evaluate):
    assert evaluate(formatting.sanitize_field("v", ","), ['a,"b"\r\n\tc']) == [
        'a "b"  \tc'
    ]


@pytest.mark.parametrize("base", [10, None, 1, 0.5, -3])
def test_log_bucket_returns_upper_bound_and_matches_reports_at_exact_powers(
    evaluate, base
):
    expected = {
        1: 10,
        99: 100,
        100: 1000,
        1000: 1000,
        1001: 10**4,
        10**6: 10**6,
        10**9: 10**9,
    }
    expected |= {0: None, -4: None, None: None}
    assert evaluate(buckets.log_bucket("v", base), expected, "bigint") == list(
        expected.values()
    )


def test_adjacent_bins_can_share_a_lower_bound(evaluate):
    bounds = evaluate(
        buckets.bin_lower_bound(buckets.log_bin("v")), [1, 2, 9, 50, 1000], "bigint"
    )
    assert bounds == [1, 1, 7, 39, 1000]


def test_integer_log10_is_exact_beyond_double_precision(evaluate):
    assert evaluate(
        buckets.integer_log10("v"), [1, 10**18 - 1, 10**18], "bigint"
    ) == [0, 17, 18]


def test_magnitude_cells_are_monotonic_and_bounded(evaluate):
    values = sorted(
        sign * 1.1**power for sign in (-1, 0, 1) for power in range(-7000, 7440, 7)
    )
    cells = evaluate(buckets.magnitude_cell("v", 8), values, "double")
    assert cells == sorted(cells)
    assert cells[-1] - cells[0] < 1420 * 8


@pytest.mark.parametrize(
    ("rule", "kept"),
    [
        ("present", [-5, -1, 0, 1]),
        ("positive", [1]),
        ("not_sentinel", [-5, 0, 1]),
        ("above_sentinel", [0, 1]),
    ],
)
def test_validity_rules(evaluate, rule, kept):
    values = [None, -5, -1, 0, 1]
    valid_flags = evaluate(validity.is_valid("v", rule), values, "bigint")
    assert [value for value, is_valid in zip(values, valid_flags) if is_valid] == kept


def test_key_part_applies_full_unicode_uppercasing_without_trimming(evaluate):
    assert evaluate(key_part("v"), [None, " a4", "ß", "ǆ"]) == ["", " A4", "SS", "Ǆ"]


def test_exact_sum_and_average_do_not_overflow_at_64_bits(table):
    values = [2**63 - 1] * 5 + [-(2**63), 12345, -1]
    total = aggregates.exact_sum("v")
    average = aggregates.integer_quotient(total, count("v"))
    result = table("v bigint", zip(values)).agg(total, average)
    assert tuple(result.first()) == (sum(values), sum(values) // len(values))


def test_double_array_preserves_full_precision(spark):
    values = [0.1, -1 / 3, 5e-324, 1.7976931348623157e308, -math.inf]
    assert spark.range(1).select(double_array(values), double_array([])).first() == (
        values,
        [],
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda: parsing.split_fields("v", "::"),
        lambda: formatting.join_fields(["a", "b"], [",", ","]),
        lambda: formatting.format_fixed_decimals("v", 0),
        lambda: buckets.log_bin("v", 0),
        lambda: validity.is_valid("v", "plausible"),
        lambda: geometry.is_within_radius("x", "y", -1, False),
    ],
)
def test_invalid_arguments_are_rejected(spark, build):
    with pytest.raises(ValueError):
        build()
