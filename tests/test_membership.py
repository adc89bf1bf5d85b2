"""Tests for splitting rows by membership in a set of IDs."""

from placemill.operators.membership import split_by_membership
from placemill.operators.small_tables import checkpoint_and_measure
from tests.helpers import rows


def test_split_by_membership_is_exact_with_saturated_filter(table, as_if_large):
    records = table(
        "row_id int", [(row_id,) for row_id in [None, *range(-900, 900)] * 2]
    )
    ids = checkpoint_and_measure(
        table("row_id bigint", [(row_id,) for row_id in range(-900, 900, 3)])
    )
    matched, unmatched = split_by_membership(records, ids)
    assert rows(matched) == rows(records.filter("row_id % 3 = 0"))
    assert rows(unmatched) == rows(records.filter("row_id % 3 != 0 OR row_id IS NULL"))
