"""Product quantization in exact integer arithmetic, encoding each subvector as one byte.

Each subspace has a codebook, fitted with k-means on all rows. Each iteration is one pass that
updates every subvector's :mod:`placemill.llm.adaptive_bounds` and writes them to shared storage
alongside the vectors. Only per-centroid sums are shuffled, and only codebooks reach the driver.

See H. Jégou, M. Douze and C. Schmid, "Product Quantization for Nearest Neighbor Search", 2011.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, mode, struct, when
from pyspark.sql.types import StructType

from placemill.functions.columns import ColumnOrName
from placemill.llm import adaptive_bounds
from placemill.llm.adaptive_bounds import Bounds
from placemill.llm.text import run_offsets
from placemill.llm.vectors import (
    to_int64_saturating,
    as_matrix,
    choose_exact_dtype,
    select_integer_vectors,
)
from placemill.operators.ordering import coalesce_for_summary
from placemill.storage.workspace import RollingTable

MAX_CODEBOOK_ENTRIES = 256
# Number of vector components that a task processes at a time.
_BLOCK_CELLS = 1 << 18

_STATE_SCHEMA = "entries binary, lower binary, depths binary"
_CODES_SCHEMA = "code binary, error long"


class CompressedVectors(NamedTuple):
    """The encoded rows and the codebooks, shaped ``(parts, entries, subvector dimensions)``."""

    codes: DataFrame
    codebooks: np.ndarray


class _IterationState(NamedTuple):
    """Current and previous codebooks, the bound list length ``b``, and the bounds' step sizes."""

    codebooks: np.ndarray
    earlier: np.ndarray | None
    b: int
    steps: list[float]


def compress_vectors(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    key: str = "vec_id",
    embedding: str = "embedding",
    keep: Sequence[str] = (),
) -> CompressedVectors:
    """Fit codebooks and return each row's ``key``, ``keep`` columns, ``code`` and ``error``.

    ``embedding`` must hold integers, such as the output of ``vectors.quantize``. It is split into
    ``parts`` equal subvectors, zero-padded at the end if needed. Centroids are initialized from the
    ``entries`` rows with the smallest IDs, or from all rows if there are fewer. Each round assigns
    every subvector to its nearest centroid, breaking ties by lowest index, and updates each
    non-empty cluster's centroid to the floor of its mean. ``code`` holds one byte per subvector,
    the index of its final centroid. ``error`` is the squared reconstruction error, saturating at
    the int64 limit.

    Rows with a null vector or component are dropped. Vectors that are empty or differ from the most
    common length get a null code and error. Duplicate rows are all used in training and returned,
    and null IDs sort last during initialization. Other columns are ignored, and empty input
    produces an empty result and empty codebooks.
    """
    if parts < 1 or rounds < 0 or not 1 <= entries <= MAX_CODEBOOK_ENTRIES:
        raise ValueError(
            f"it takes 1 or more parts, 0 or more rounds, 1 to {MAX_CODEBOOK_ENTRIES} entries"
        )
    rows = select_integer_vectors(vectors, embedding, struct(key, *keep).alias("row"))
    length = col("dimensions")
    most_common_length = mode(when(length > 0, length), deterministic=True)
    dimensions, all_same_length = rows.agg(
        most_common_length, F.min(length) == F.max(length)
    ).first()
    null_columns = lit(None).cast("binary").alias("code"), lit(None).cast("long").alias(
        "error"
    )
    if dimensions is None:
        return CompressedVectors(
            rows.select("row.*", *null_columns), np.zeros((parts, 0, 0), np.int64)
        )
    state_df = rows.filter(length == dimensions).select("row", "vector")

    seeds = state_df.orderBy(col("row")[key].asc_nulls_last(), "vector").limit(entries)
    codebooks = _cut(as_matrix(seeds.select("vector").toArrow()[0]), parts)
    b = adaptive_bounds.initial_list_length(codebooks.shape[1])
    current = _IterationState(
        codebooks, None, b, list(map(adaptive_bounds.step_of, codebooks))
    )
    state_table = RollingTable("code-bounds")
    for _ in range(rounds):
        schema = _schema(state_df, ["row", "vector"], _STATE_SCHEMA)
        state_df = state_table.advance(
            state_df.mapInArrow(partial(_update_bounds, current=current), schema)
        )
        current = _update_codebooks(state_df, current)
    schema = _schema(state_df, ["row"], _CODES_SCHEMA)
    codes = state_table.advance(
        state_df.mapInArrow(partial(_encode_batches, current=current), schema)
    )
    if not all_same_length:
        codes = codes.union(
            rows.filter(length != dimensions).select("row", *null_columns)
        )
    return CompressedVectors(codes.select("row.*", "code", "error"), current.codebooks)


def decode_vector(code: ColumnOrName, codebooks: np.ndarray) -> Column:
    """Reconstruct the integer vector for a code, including any zero padding. Nulls propagate."""
    parts, _, subvector_dim = codebooks.shape

    def decode_batch(codes: pa.Array) -> pa.Array:
        components = codebooks[
            np.arange(parts), _unpack_bytes(codes.drop_null()).reshape(-1, parts)
        ]
        offsets = run_offsets(codes.is_valid().to_numpy(False) * parts * subvector_dim)
        return pa.ListArray.from_arrays(
            offsets, components.ravel(), mask=codes.is_null()
        )

    return arrow_udf(decode_batch, "array<bigint>")(code)


def _schema(df: DataFrame, columns: Sequence[str], extra_fields_ddl: str) -> StructType:
    return StructType(
        [*df.select(*columns).schema, *StructType.fromDDL(extra_fields_ddl)]
    ).toNullable()


def _update_codebooks(state_df: DataFrame, current: _IterationState) -> _IterationState:
    """Update centroids to their cluster means and adapt ``b`` to the observed search depths."""
    shape = current.codebooks.shape
    partial_sums_fn = partial(_compute_partial_sums, shape=shape, b=current.b)
    totals_df = (
        coalesce_for_summary(state_df.select("vector", "entries", "depths"))
        .mapInArrow(partial_sums_fn, "cell long, amount decimal(38, 0)")
        .groupBy("cell")
        .agg(F.sum("amount"))
    )
    totals = np.array(
        list(map(int, totals_df.toArrow().sort_by("cell")[1].to_pylist())), object
    )
    depth_counts, cluster_stats = np.split(totals, [current.b + 2])
    sums, counts = np.split(cluster_stats.reshape(*shape[:2], -1), [shape[2]], axis=2)
    means = np.where(counts > 0, sums // np.maximum(counts, 1), current.codebooks)
    b = adaptive_bounds.adapt_list_length(depth_counts.astype(np.int64), shape[1])
    return _IterationState(means.astype(np.int64), current.codebooks, b, current.steps)


def _cut(matrix: np.ndarray, parts: int) -> np.ndarray:
    """Zero-pad and split vectors into an array shaped ``(parts, rows, subvector dimensions)``."""
    padded = np.pad(matrix, [(0, 0), (0, -matrix.shape[1] % parts)])
    return padded.reshape(len(matrix), parts, -1).swapaxes(0, 1).copy()


def _blocks(
    batches: Iterator[pa.RecordBatch], parts: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in filter(len, batches):
        block_size = max(1, _BLOCK_CELLS // len(batch["vector"][0]))
        for block in (
            batch[start : start + block_size]
            for start in range(0, len(batch), block_size)
        ):
            yield block, _cut(as_matrix(block["vector"]), parts)


def _assign_entries(
    block: pa.RecordBatch, subvectors: np.ndarray, current: _IterationState
) -> list[np.ndarray]:
    """Return a block's ``entries``, ``lower`` bounds and ``depths``, by row and subspace."""
    results, b = [], current.b
    if current.earlier is None:
        for points, codebook, step in zip(subvectors, current.codebooks, current.steps):
            bounds = adaptive_bounds.search(points, codebook, b, step)
            results.append((*bounds, np.full(len(points), b + 1)))
    else:
        prev_bounds = map(
            Bounds,
            *(
                _unpack_by_subvector(block[name], len(subvectors))
                for name in Bounds._fields
            ),
        )
        for *subspace_args, step in zip(
            subvectors, prev_bounds, current.earlier, current.codebooks, current.steps
        ):
            bounds, depths = adaptive_bounds.update_bounds(*subspace_args, b, step)
            results.append((*bounds, depths))
    return [np.stack(subspace_arrays, axis=1) for subspace_arrays in zip(*results)]


def _update_bounds(
    batches: Iterator[pa.RecordBatch], current: _IterationState
) -> Iterator[pa.RecordBatch]:
    for block, subvectors in _blocks(batches, len(current.codebooks)):
        columns = [
            block["row"],
            block["vector"],
            *map(_pack_rows, _assign_entries(block, subvectors, current)),
        ]
        yield pa.record_batch(columns, ["row", "vector", "entries", "lower", "depths"])


def _encode_batches(
    batches: Iterator[pa.RecordBatch], current: _IterationState
) -> Iterator[pa.RecordBatch]:
    for block, subvectors in _blocks(batches, len(current.codebooks)):
        codes = _assign_entries(block, subvectors, current)[0][:, :, 0]
        decoded = current.codebooks[np.arange(len(subvectors)), codes].reshape(
            len(block), -1
        )
        errors = to_int64_saturating(
            adaptive_bounds.squared_distances(np.hstack(subvectors), decoded)
        )
        yield pa.record_batch(
            {"row": block["row"], "code": _pack_rows(codes), "error": errors}
        )


def _compute_partial_sums(
    batches: Iterator[pa.RecordBatch], shape: tuple[int, int, int], b: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's depth histogram, then per-centroid sums and counts, keyed by ``cell``."""
    parts, entries, subvector_dim = shape
    depth_counts = np.zeros(b + 2, object)
    cluster_stats = np.zeros((parts * entries, subvector_dim + 1), object)
    for block, subvectors in _blocks(batches, parts):
        depth_counts += np.bincount(_unpack_bytes(block["depths"]), minlength=b + 2)
        assignments = (
            _unpack_by_subvector(block["entries"], parts)[:, :, 0]
            + entries * np.arange(parts)[:, None]
        )
        may_overflow = (
            choose_exact_dtype(np.abs(subvectors.astype(np.float64)).sum()) is object
        )
        sums = np.zeros(
            (subvector_dim, parts * entries), object if may_overflow else np.int64
        )
        for dim_sums, components in zip(
            sums, subvectors.reshape(-1, subvector_dim).T.astype(sums.dtype)
        ):
            np.add.at(dim_sums, assignments.ravel(), components)
        cluster_stats += np.column_stack(
            [*sums, np.bincount(assignments.ravel(), minlength=len(cluster_stats))]
        )
    amounts = pa.array([*depth_counts, *cluster_stats.ravel()], pa.decimal128(38, 0))
    yield pa.record_batch({"cell": np.arange(len(amounts)), "amount": amounts})


def _pack_rows(rows: np.ndarray) -> pa.Array:
    """Pack each row of uint8-range integers into a single binary value."""
    data = pa.py_buffer(np.ascontiguousarray(rows, np.uint8))
    return pa.Array.from_buffers(pa.binary(rows[0].size), len(rows), [None, data]).cast(
        pa.binary()
    )


def _unpack_bytes(values: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_numpy(False)), np.uint8)


def _unpack_by_subvector(values: pa.Array, parts: int) -> np.ndarray:
    return _unpack_bytes(values).reshape(len(values), parts, -1).swapaxes(0, 1)
