"""The nearest of a list of sites for a block of points, for use inside a task."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# This module runs in tasks, whether or not the executors have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MATCH_SCHEMA = "id bigint, site bigint, distance double"

# Up to this many distances, measuring them all is faster than halving the block again.
_MEASURED_AT_ONCE = 16_384
# Allowances for rounding and underflow, so that sites which tie in doubles all stay candidates.
_SLACK, _LEAST_SLACK = 1e-14, 1e-300


def may_be_nearest(site, anchor, middle, reach, absolute=np.abs):
    """Whether a site is as near as ``anchor`` to any spot of the box ``middle`` +/- ``reach``.

    The difference of the two squared distances is linear in the spot, so a corner decides. Each
    argument is an x and a y, as numbers, as arrays or, with their own ``absolute``, as columns.
    """
    own = _squared_distance(site, middle)
    swing = 2 * sum(
        reach[axis] * absolute(site[axis] - anchor[axis]) for axis in (0, 1)
    )
    slack = _SLACK * (own + _squared_distance(reach, (0, 0))) + _LEAST_SLACK
    return own - _squared_distance(anchor, middle) <= swing + slack


def match_block(points: pa.Table, sites: pa.Table) -> pa.Table:
    """Each point's nearest site, ties to the lower id. Both tables have ``id``, ``x`` and ``y``."""
    sites = sites.sort_by("id")
    spots, targets = (
        [table[axis].to_numpy() for axis in "xy"] for table in (points, sites)
    )
    found = _nearest(spots, targets)
    distance = np.sqrt(_squared_distance(spots, _take_coordinates(targets, found)))
    return pa.table(
        {"id": points["id"], "site": sites["id"].take(found), "distance": distance}
    )


def match_batches(
    batches: Iterable[pa.RecordBatch], sites: pa.Table, block_size: int
) -> Iterator[pa.RecordBatch]:
    """:func:`match_block` for a stream of points, of which about ``block_size`` are held."""
    block, rows = [], 0
    for batch in batches:
        block.append(batch)
        rows += len(batch)
        if rows >= block_size:
            yield from match_block(pa.Table.from_batches(block), sites).to_batches()
            block, rows = [], 0
    if rows:
        yield from match_block(pa.Table.from_batches(block), sites).to_batches()


def _nearest(points: list[np.ndarray], sites: list[np.ndarray]) -> np.ndarray:
    """The index of each point's nearest site: halve the block, and rule sites out for each half."""
    box = [(axis.min(), axis.max()) for axis in points]
    middle = [(low + high) / 2 for low, high in box]
    reach = [max(high - mid, mid - low) for (low, high), mid in zip(box, middle)]
    anchor = _take_coordinates(sites, _squared_distance(sites, middle).argmin())
    kept = np.flatnonzero(may_be_nearest(sites, anchor, middle, reach))
    sites, count = _take_coordinates(sites, kept), len(points[0])
    if count * (len(kept) - 1) <= _MEASURED_AT_ONCE or count == 1:
        return kept[
            _squared_distance(points, [axis[:, None] for axis in sites]).argmin(axis=0)
        ]
    order = points[int(reach[1] > reach[0])].argpartition(count // 2)
    found = np.empty(count, dtype=np.intp)
    for half in (order[: count // 2], order[count // 2 :]):
        found[half] = _nearest(_take_coordinates(points, half), sites)
    return kept[found]


def _squared_distance(one, other):
    dx, dy = one[0] - other[0], one[1] - other[1]
    return dx * dx + dy * dy


def _take_coordinates(coordinates: list[np.ndarray], index) -> list:
    return [axis[index] for axis in coordinates]
