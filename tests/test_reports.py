"""Tests for the report operators, using small examples that can be verified by hand."""

import math

import pytest

from placemill.operators import cleaning, histograms, joins, regions, revisions
from placemill.operators.clustering import reports, steps
from tests.helpers import rows

KEY_SCHEMA = "country string, region_code string"
REGION_SCHEMA = f"{KEY_SCHEMA}, region_name string"


def test_join_rule_audit_counts_matches_and_blank_keys_per_rule(table):
    cities = table(
        KEY_SCHEMA, [("aa", "01"), ("bb", "01"), ("cc", "a4"), ("cc", "a4"), (None, "")]
    )
    regions_df = table(
        KEY_SCHEMA, [("AA", "01"), ("AA", "01"), ("bb", "01"), ("CC", "A4"), ("", None)]
    )
    assert rows(joins.audit_join_rules(cities, regions_df, joins.REGION_KEY)) == [
        ("both_countries", 4, 3, 2, 1, 1),
        ("city_country", 3, 2, 3, 1, 2),
        ("whole_key", 5, 4, 1, 1, 1),
    ]


def test_only_unambiguous_key_repairs_are_proposed(table):
    codes = ["04", "00", "7", "07", "9 "]
    regions_df = table(
        REGION_SCHEMA, [("AA", code, f"region {code}") for code in codes]
    )
    repairable_keys = [("aa", "4"), (" aa", "04 "), ("aa", "0")]
    skipped_keys = [("aa", "04"), ("aa", "007"), ("aa", "9"), ("aa", ""), ("bb", "4")]
    assert rows(
        regions.find_key_repairs(
            table(KEY_SCHEMA, repairable_keys + skipped_keys), regions_df
        )
    ) == [
        (" AA", "04 ", "AA", "04", "region 04"),
        ("AA", "0", "AA", "00", "region 00"),
        ("AA", "4", "AA", "04", "region 04"),
    ]


def test_deduplicate_keeps_max_value_and_treats_nan_keys_as_equal(table):
    records = [(math.nan, 1, None), (math.nan, 3, -5), (math.nan, 2, -5)]
    records += [(0.0, 5, None), (-0.0, -4, None), (None, 6, 7)]
    deduplicated_df = cleaning.deduplicate_by_max(
        table("x double, id bigint, v bigint", records), ["x"], "v", "id"
    )
    assert rows(deduplicated_df) == [(-4, None, 2), (2, -5, 3), (6, 7, 1)]


def test_log_histogram_with_small_base_has_integer_labels_and_averages(table):
    histogram = histograms.log_histogram_stats(
        table("v bigint", zip([1, 2, 11, 12])), "v", 1.2
    )
    assert rows(histogram) == [(1, 1, 1, 1, 1), (2, 1, 2, 2, 2), (12, 2, 11, 12, 11)]


def test_histogram_drift_is_fraction_that_changed_bucket(table):
    old = [("same", 5), ("half", 5), ("in thousands", 5000), ("gone", 5)]
    new = [("same", 6), ("same", 7), ("half", 5), ("half", 50), ("in thousands", 5)]
    snapshots = (table("g string, v bigint", records) for records in (old, new))
    assert rows(histograms.histogram_drift(*snapshots, "v", ["g"])) == [
        ("gone", 1, 0, None),
        ("half", 1, 2, 0.5),
        ("in thousands", 1, 1, 1.0),
        ("same", 1, 2, 0.0),
    ]


def test_transitions_count_only_latest_revision_per_row(table):
    base_df = table("row_id bigint, v bigint", [(1, 50), (2, 500), (3, 7)])
    updates = [
        (1, 1, False, 9),
        (1, 2, False, 120),
        (2, 3, True, 500),
        (4, 4, False, 8),
    ]
    schema = "row_id bigint, update_id bigint, is_deleted boolean, v bigint, changed_at timestamp"
    change_feed = table(schema, [(*update, None) for update in updates * 2])
    transitions = revisions.decade_transitions(base_df, change_feed, "v")
    assert rows(transitions) == [(None, 0, 1, 8), (1, 2, 1, 70), (2, None, 1, -500)]


def test_update_centers_assigns_ties_to_lower_center_and_keeps_empty_clusters(table):
    centers = table("center double", zip([0.0, 10.0, 99.0]))
    updated_centers = steps.update_centers(
        table("v bigint", zip([1, 5, 8, 8, 14, None])), "v", centers
    )
    assert rows(updated_centers) == [
        (0, 0, 2, 3, 1),
        (1, 10, 3, 10, 8),
        (2, 99, 0, None, 99),
    ]


def test_silhouette_scores_for_pair_singleton_and_single_cluster(table):
    values = table("v bigint", zip([0, 2, 10, None]))
    centers = table("center double", zip([1.0, 6.0, 10.0]))
    pair_score = pytest.approx(((10 - 2) / 10 + (8 - 2) / 8) / 2)
    assert rows(reports.silhouette_scores(values, "v", centers)) == [
        (0, 2, pair_score),
        (2, 1, 0),
    ]
    assert rows(reports.silhouette_scores(values, "v", centers.limit(1))) == [
        (0, 3, None)
    ]
