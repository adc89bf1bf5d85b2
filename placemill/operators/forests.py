"""Node depths and subtree totals in a forest of any size and shape.

Nodes are sorted into blocks of bounded size. The edges within a block connect its nodes into
branches, each identified by its root node (``_top``). Only the contracted forest of branches is
traversed in distributed rounds, so the nodes themselves are shuffled a fixed number of times,
regardless of tree depth.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, zeroifnull
from pyspark.sql.types import StructType

from placemill.functions.columns import ColumnOrName
from placemill.operators.ordering import sort_rows
from placemill.operators.small_tables import (
    MeasuredTable,
    skew_safe_join,
    checkpoint_and_measure,
)
from placemill.storage.workspace import materialize

# Pickle by value: part of this module runs on executors, which may not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of nodes a task processes at a time.
NODES_PER_BLOCK = 250_000

# A node's block ID, its branch root, and its distance in edges from that root.
_BRANCH_COLUMNS = ["_block", "_top", "_steps"]


def subtree_totals(
    nodes: DataFrame,
    sum_columns: Sequence[str],
    sort_by: Sequence[ColumnOrName] = ("id",),
    keep: Sequence[str] = (),
    block_nodes: int = NODES_PER_BLOCK,
) -> DataFrame:
    """Return each ``id`` with its ``depth`` and ``sum_columns`` summed over it and its descendants.

    ``nodes`` has a unique ``id`` and a ``parent``, which is null for a root. ``sum_columns`` hold
    integers or doubles, and nulls count as 0. The columns in ``keep`` are passed through unchanged.

    ``sort_by`` affects only performance. The closer it sorts nodes to their parents, the fewer
    branches need distributed traversal.
    """
    labelled_nodes = _with_branches(
        nodes, ["id", "parent", *sum_columns, *keep], sort_by, block_nodes
    )
    branches = materialize(_aggregate_branches(labelled_nodes, sum_columns), "branches")
    totals = _propagate_branch_totals(
        branches.select("id", "above", "depth", *sum_columns), sum_columns
    )
    totals = totals.join(
        branches.select("id", "parent", "_block", "_parent_block"), "id"
    )

    # Send each branch root its depth, and send its subtree totals to its parent in another block.
    zero_totals = [lit(0).alias(name) for name in sum_columns]
    messages = (
        totals.select(col("_block").alias("_to"), "id", "depth", *zero_totals)
        .union(totals.select("_parent_block", "parent", lit(0), *sum_columns))
        .filter("_to IS NOT NULL")
        .groupBy("_to", "id")
        .agg(*[F.sum(name).alias(name) for name in ("depth", *sum_columns)])
    )
    schema = StructType(
        [*messages.drop("_to").schema, *labelled_nodes.select(*keep).schema]
    )
    blocks = labelled_nodes.groupBy("_block").cogroup(messages.groupBy("_to"))
    return blocks.applyInArrow(
        lambda block, block_messages: _compute_block_totals(
            block, block_messages, sum_columns, keep
        ),
        schema,
    )


def _with_branches(
    nodes: DataFrame,
    columns: Sequence[str],
    sort_by: Sequence[ColumnOrName],
    block_nodes: int,
) -> DataFrame:
    """Return ``columns`` and ``_BRANCH_COLUMNS``, materialized because blocks are nondeterministic."""
    sorted_nodes = sort_rows(nodes, sort_by).select(*dict.fromkeys(columns))
    placeholders = dict(
        zip(_BRANCH_COLUMNS, [col("id"), col("id"), lit(0).cast("bigint")])
    )
    find_branches = partial(_find_branches, block_nodes=block_nodes)
    return materialize(
        sorted_nodes.mapInArrow(
            find_branches, sorted_nodes.withColumns(placeholders).schema
        ),
        "placed",
    )


def _aggregate_branches(
    labelled_nodes: DataFrame, sum_columns: Sequence[str]
) -> DataFrame:
    """Return each branch's root, sums, parent branch root (``above``) and ``depth`` below that."""
    parent = F.max(when(col("_steps") == 0, col("parent"))).alias("parent")
    sums = [zeroifnull(F.sum(name)).alias(name) for name in sum_columns]
    branch_roots = labelled_nodes.groupBy("_block", col("_top").alias("id")).agg(
        parent, *sums
    )
    branch_roots = materialize(branch_roots, "tops")
    parents = labelled_nodes.selectExpr(
        "id AS parent",
        "_block AS _parent_block",
        "_top AS above",
        "_steps + 1 AS depth",
    )
    parents = skew_safe_join(
        parents, branch_roots.select("parent").distinct(), ["parent"], "semi"
    )
    depth = coalesce("depth", col("parent").isNotNull().cast("bigint"))
    return skew_safe_join(branch_roots, parents, ["parent"], "left").withColumn(
        "depth", depth
    )


def _propagate_branch_totals(
    branches: DataFrame, sum_columns: Sequence[str]
) -> DataFrame:
    """Compute each branch root's ``depth`` in its tree and its subtree totals by pointer jumping.

    After round ``k``, each branch points to its ancestor ``2**k`` edges up and holds the sums of that
    many levels, starting at its own. The number of rounds is therefore logarithmic in the depth.
    Sums are combined map-side, and an ancestor shared by most branches is salted to avoid skew.
    """
    state, num_active = _checkpoint_state(branches)
    for _ in range(state.rows.bit_length() + 1):
        if not num_active:
            return state.table.drop("above")
        state, num_active = _checkpoint_state(_pointer_jump(state, sum_columns))
    raise ValueError("the parents form a cycle")


def _checkpoint_state(state: DataFrame) -> tuple[MeasuredTable, int]:
    """Checkpoint the state and count the nodes that still point to an ancestor."""
    observation = Observation()
    return (
        checkpoint_and_measure(state.observe(observation, count("above").alias("n"))),
        observation.get["n"],
    )


def _pointer_jump(state: MeasuredTable, sum_columns: Sequence[str]) -> DataFrame:
    active = state.table.filter(col("above").isNotNull())
    ancestors = state.table.selectExpr(
        "id AS above", "above AS _beyond", "depth AS _further"
    )
    advanced = skew_safe_join(
        active, replace(state, table=ancestors), ["above"], "left"
    ).select("id", "_beyond", col("depth") + zeroifnull("_further"), *sum_columns)
    ancestor_contributions = active.select("above", lit(None), lit(0), *sum_columns)
    sums = [F.sum(name).alias(name) for name in ("depth", *sum_columns)]
    return (
        state.table.filter(col("above").isNull())
        .union(advanced)
        .union(ancestor_contributions)
        .groupBy("id")
        .agg(F.max("above").alias("above"), *sums)
    )


def _find_branches(
    batches: Iterator[pa.RecordBatch], block_nodes: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= block_nodes:
            table = pa.Table.from_batches(buffer)
            buffer = table[block_nodes:].to_batches()
            yield from _with_branch_columns(table[:block_nodes]).to_batches()
    if sum(map(len, buffer)):
        yield from _with_branch_columns(pa.Table.from_batches(buffer)).to_batches()


def _with_branch_columns(block: pa.Table) -> pa.Table:
    """Append ``_BRANCH_COLUMNS`` to a block, using the ID of its first node as the block ID."""
    parent_rows = _find_row_indexes(block["parent"], block)
    row_indexes = np.arange(len(block))
    root_rows = np.where(parent_rows < 0, row_indexes, parent_rows)
    distances = (parent_rows >= 0).astype(np.int64)
    for _ in range(len(block).bit_length()):
        root_rows, distances = root_rows[root_rows], distances + distances[root_rows]
    # Nodes that lead into a cycle stay separate branches, so the distributed traversal detects it.
    reaches_cycle = parent_rows[root_rows] >= 0
    root_rows[reaches_cycle], distances[reaches_cycle] = row_indexes[reaches_cycle], 0
    branch_arrays = [
        block["id"].take(np.zeros_like(row_indexes)),
        block["id"].take(root_rows),
        distances,
    ]
    return pa.table(
        [*block.columns, *branch_arrays], [*block.column_names, *_BRANCH_COLUMNS]
    )


def _compute_block_totals(
    block: pa.Table, messages: pa.Table, sum_columns: Sequence[str], keep: Sequence[str]
) -> pa.Table:
    """Compute a block's output rows from its branch root depths and the totals from other blocks."""
    target_rows = _find_row_indexes(messages["id"], block)
    depths = np.zeros(len(block), np.int64)
    depths[target_rows] = messages["depth"].to_numpy()
    result = {
        "depth": depths[_find_row_indexes(block["_top"], block)]
        + block["_steps"].to_numpy()
    }
    for name in sum_columns:
        result[name] = (
            block[name].cast(messages[name].type).fill_null(0).to_numpy().copy()
        )
        result[name][target_rows] += messages[name].to_numpy()
    ancestor_rows = _find_row_indexes(block["parent"], block)
    while len(active_rows := np.flatnonzero(ancestor_rows >= 0)):
        for name in sum_columns:
            np.add.at(
                result[name], ancestor_rows[active_rows], result[name][active_rows]
            )
        ancestor_rows[active_rows] = ancestor_rows[ancestor_rows[active_rows]]
    return pa.table({"id": block["id"]} | result | {name: block[name] for name in keep})


def _find_row_indexes(ids: pa.ChunkedArray, block: pa.Table) -> np.ndarray:
    """Return the row index of each ID in a block, or -1 if it is absent."""
    return pc.index_in(ids, block["id"]).fill_null(-1).to_numpy().astype(np.intp)
