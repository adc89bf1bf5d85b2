"""Find near-duplicate embeddings with an exact all-pairs cosine similarity search.

Identical vectors are deduplicated first. The rest are sorted along their leading principal axes and
written once, as :mod:`placemill.llm.tiles`. Two tiles are compared only if their bounding boxes on
those axes are close enough to contain a match. Dot products are then accumulated starting with the
leading axes. The remaining axes contribute at most the product of the two suffix norms, so a vector
is pruned as soon as none of its pairs can reach the threshold. The remaining candidate pairs are
verified by computing their cosine similarity in double precision.

Pairs are never shuffled: each task emits only link counts and a spanning forest. The cost is still
quadratic in the number of distinct vectors, although a fast-decaying spectrum allows more pruning.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    floor,
    lit,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from placemill.llm.groups import assign_duplicate_groups
from placemill.llm.tiles import (
    TILE_BYTES,
    Tiles,
    distribute_stripes,
    read_parquet_folder,
    read_tile,
    write_tiles,
)
from placemill.llm.vectors import as_matrix, max_abs_component
from placemill.operators.small_tables import skew_safe_join
from placemill.operators.spatial.linking import label_components
from placemill.storage.files import file_uri
from placemill.storage.workspace import materialize, scratch_path

# Vectors with more dimensions skip PCA and keep their original axes. Results are unaffected.
MAX_PCA_DIMENSIONS = 4096

# Tiles are compared in blocks of this many rows so that the dot products fit in the CPU cache.
_BLOCK_ROWS = 512
# Number of leading axes used for sorting tiles and for their bounding boxes.
_BOUNDING_BOX_AXES = 4
# Safety margin, well above the rounding error of the single-precision bounds.
_BOUND_TOLERANCE = 1e-3


class _PrincipalAxes(NamedTuple):
    """Principal axes as columns, by descending eigenvalue, and the axis counts to check bounds at."""

    directions: np.ndarray | None
    stops: list[int]

    def turn(self, unit_vectors: np.ndarray, n_axes: int | None = None) -> np.ndarray:
        """Project unit vectors onto the first ``n_axes`` axes, or onto all of them by default."""
        projected = (
            unit_vectors[:, :n_axes]
            if self.directions is None
            else unit_vectors @ self.directions[:, :n_axes]
        )
        return projected.astype(np.float32)


class _Block(NamedTuple):
    """A slice of a tile, with its row indices, projected coordinates and suffix norms."""

    rows: np.ndarray
    coordinates: np.ndarray
    suffix_norms: np.ndarray


class _Tile(NamedTuple):
    """Distinct vectors, each with its node ID and the number of input rows it represents."""

    nodes: np.ndarray
    sizes: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    blocks: list[_Block]


def find_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    key: str = "vec_id",
    embedding: str = "embedding",
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return ``key``, ``n_links``, ``component_id``, ``kept`` and ``group_size`` for each row.

    Two vectors are linked if their cosine similarity is at least ``threshold``. ``n_links`` is the
    number of other rows linked directly. ``component_id`` is the smallest ID in the connected
    component, and the row with that ID is kept.

    Null, empty and zero vectors, and vectors with a null or non-finite element, are never linked.
    Other vectors are only compared with vectors of the same dimension. Duplicate rows are linked to
    each other and are all returned. A null ID is kept only if its group has no non-null ID. Other
    columns are ignored, and empty input produces an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    rows = vectors.select(key, col(embedding).cast("array<double>")).toDF(
        "id", "vector"
    )
    is_valid = max_abs_component(col("vector")) > 0
    # Use a 128-bit hash as the join key back to the input rows, so the join carries no vectors.
    hash_columns = {
        f"hash{n}": when(is_valid, xxhash64(lit(n), "vector")) for n in (1, 2)
    }
    axes_uri = _write_principal_axes(rows.filter(is_valid))
    distinct_vectors = (
        rows.filter(is_valid)
        .groupBy("vector")
        .agg(F.min("id").alias("first_id"), count("*").alias("size"))
        .withColumns(hash_columns | {"dimensions": size("vector")})
    )
    tiles = _write_spatial_tiles(distinct_vectors, axes_uri, threshold, tile_bytes)

    compare = partial(
        _compare_stripes, tiles_uri=tiles.uri, axes_uri=axes_uri, threshold=threshold
    )
    matches = distribute_stripes(tiles, tiles).mapInArrow(
        compare, "node long, links long, root long"
    )
    matches = materialize(matches, "matches")
    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = tiles.rows.select("node", *hash_columns, "first_id", "size")
    groups = assign_duplicate_groups(nodes, matches.select("node", "root").distinct())
    grouped = skew_safe_join(groups, degrees, ["node"], "left").select(
        *hash_columns,
        "component_id",
        "group_size",
        (zeroifnull("links") + col("size") - 1).alias("n_links"),
    )

    component_id = coalesce("component_id", "id")
    hashed_rows = rows.withColumns(hash_columns).drop("vector")
    return skew_safe_join(hashed_rows, grouped, list(hash_columns), "left").select(
        col("id").alias(key),
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        col("id").eqNullSafe(component_id).alias("kept"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def _write_principal_axes(rows: DataFrame) -> str:
    """Write the principal axes, partitioned by vector dimension, and return the directory URI."""
    path = scratch_path(rows.sparkSession, "axes")
    (
        rows.select("vector")
        .filter(size("vector") <= MAX_PCA_DIMENSIONS)
        .mapInArrow(_compute_second_moments, "dimensions long, cell long, sum double")
        .groupBy("dimensions", "cell")
        .agg(F.sum("sum").alias("sum"))
        .groupBy("dimensions")
        .applyInArrow(
            _compute_principal_axes,
            "dimensions long, directions binary, lengths array<double>",
        )
        .write.partitionBy("dimensions")
        .parquet(path)
    )
    return file_uri(rows.sparkSession, path)


def _compute_second_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, unit_vectors in _unit_vectors_by_dimension(batch["vector"]):
            sums = (unit_vectors.T @ unit_vectors).ravel()
            dimensions = np.full(len(sums), unit_vectors.shape[1])
            cells = np.arange(len(sums))
            yield pa.record_batch(
                {"dimensions": dimensions, "cell": cells, "sum": sums}
            )


def _compute_principal_axes(cells: pa.Table) -> pa.Table:
    """Compute uncentered principal axes, so that projecting onto them preserves cosine similarity."""
    dimensions = cells["dimensions"][0].as_py()
    moments = np.bincount(cells["cell"].to_numpy(), cells["sum"].to_numpy())
    eigenvalues, eigenvectors = np.linalg.eigh(moments.reshape(dimensions, dimensions))
    columns = {
        "directions": [eigenvectors[:, ::-1].tobytes()],
        "lengths": [eigenvalues[::-1]],
    }
    return pa.table({"dimensions": [dimensions]} | columns)


def _read_principal_axes(uri: str, dimensions: int, threshold: float) -> _PrincipalAxes:
    directions = None
    eigenvalues = np.ones(dimensions)
    if dimensions <= MAX_PCA_DIMENSIONS:
        (record,) = read_parquet_folder(f"{uri}/dimensions={dimensions}").to_pylist()
        directions = np.frombuffer(record["directions"]).reshape(dimensions, dimensions)
        eigenvalues = np.array(record["lengths"])
    # Unrelated vectors are pruned once the remaining variance ratio is well below the threshold.
    explained_ratio = np.cumsum(eigenvalues) / eigenvalues.sum()
    stops = [
        min(
            dimensions,
            int(explained_ratio.searchsorted(min(0.9, 4 * (1 - threshold)))) + 1,
        )
    ]
    while stops[-1] < dimensions:
        stops.append(min(dimensions, 2 * stops[-1]))
    return _PrincipalAxes(directions, stops)


def _write_spatial_tiles(
    distinct_vectors: DataFrame, axes: str, threshold: float, tile_bytes: int
) -> Tiles:
    """Write tiles with bounding boxes, sorted by grid cells as wide as the maximum link distance."""

    def project(vectors: pa.Array) -> pa.Array:
        positions = np.zeros((len(vectors), _BOUNDING_BOX_AXES), np.float32)
        for rows, unit_vectors in _unit_vectors_by_dimension(vectors):
            leading = _read_principal_axes(axes, unit_vectors.shape[1], threshold).turn(
                unit_vectors, _BOUNDING_BOX_AXES
            )
            positions[rows, : leading.shape[1]] = leading
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * _BOUNDING_BOX_AXES, positions.ravel()
        )

    projected = distinct_vectors.withColumn(
        "position", arrow_udf(project, "array<float>")("vector")
    )
    coordinates = [col("position")[axis] for axis in range(_BOUNDING_BOX_AXES)]
    cells = [
        floor(coordinate / _max_link_distance(threshold))
        for coordinate in coordinates[:-1]
    ]
    low, high = (array(*map(agg_func, coordinates)) for agg_func in (F.min, F.max))
    bounding_box = [low.alias("low"), high.alias("high")]
    return write_tiles(
        projected, [*cells, coordinates[-1], coordinates[0]], bounding_box, tile_bytes
    )


def _max_link_distance(threshold: float) -> float:
    """Return an upper bound on the Euclidean distance between two linked unit vectors."""
    return (2 * (1 - threshold + _BOUND_TOLERANCE)) ** 0.5


def _compare_stripes(
    batches: Iterator[pa.RecordBatch], tiles_uri: str, axes_uri: str, threshold: float
) -> Iterator[pa.RecordBatch]:
    for stripe in (row for batch in batches for row in batch.to_pylist()):
        left_box = stripe["own"]
        if candidates := [
            box["tile"]
            for box in stripe["partners"]
            if _is_candidate_tile_pair(left_box, box, threshold)
        ]:
            axes = _read_principal_axes(axes_uri, stripe["dimensions"], threshold)
            load = partial(_load_tile, tiles_uri, stripe["dimensions"], axes)
            left = load(left_box["tile"])
            for right in (
                left if tile == left_box["tile"] else load(tile) for tile in candidates
            ):
                yield _compare_tiles(left, right, axes.stops, threshold)


def _is_candidate_tile_pair(left: dict, right: dict, threshold: float) -> bool:
    """Check whether two tiles are close enough to link. The lower tile ID handles each pair."""
    gaps = np.subtract([left["low"], right["low"]], [right["high"], left["high"]]).clip(
        0
    )
    return left["tile"] <= right["tile"] and np.linalg.norm(gaps) <= _max_link_distance(
        threshold
    )


def _load_tile(uri: str, dimensions: int, axes: _PrincipalAxes, tile: int) -> _Tile:
    table = read_tile(uri, dimensions, tile, ["size", "vector"])
    vectors = _rescale_rows(as_matrix(table["vector"]))
    norms = np.linalg.norm(vectors, axis=1)
    blocks = []
    for rows in np.split(
        np.arange(len(table)), range(_BLOCK_ROWS, len(table), _BLOCK_ROWS)
    ):
        projected = axes.turn(vectors[rows] / norms[rows, None])
        suffix_norms = [
            np.linalg.norm(projected[:, stop:], axis=1) for stop in axes.stops
        ]
        blocks.append(_Block(rows, projected, np.array(suffix_norms)))
    return _Tile(
        table["node"].to_numpy(), table["size"].to_numpy(), vectors, norms, blocks
    )


def _compare_tiles(
    left: _Tile, right: _Tile, stops: list[int], threshold: float
) -> pa.RecordBatch:
    """Return each linked ``node`` with its ``links`` count and component ``root`` in this tile pair."""
    nodes = left.nodes if left is right else np.append(left.nodes, right.nodes)
    offset = len(nodes) - len(right.nodes)
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left_block, right_block in product(left.blocks, right.blocks):
        if left_block.rows[0] > right_block.rows[0] + offset:
            continue
        rows, columns = _prune_candidates(
            left_block, right_block, stops, threshold - _BOUND_TOLERANCE
        )
        if not len(rows):
            continue
        dot_products = left.vectors[rows] @ right.vectors[columns].T
        cosines = dot_products / np.outer(left.norms[rows], right.norms[columns])
        is_linked = (cosines >= threshold) & (rows[:, None] < columns + offset)
        link_counts[rows] += is_linked @ right.sizes[columns]
        link_counts[columns + offset] += left.sizes[rows] @ is_linked
        row, column = np.nonzero(
            is_linked & (roots[rows, None] != roots[columns + offset])
        )
        if len(row):
            roots = label_components(
                roots, roots[rows[row]], roots[columns[column] + offset]
            )
    return pa.record_batch(
        {"node": nodes, "links": link_counts, "root": nodes[roots]}
    ).filter(link_counts > 0)


def _prune_candidates(
    left: _Block, right: _Block, stops: list[int], min_similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's rows that have a pair whose upper bound reaches ``min_similarity``."""
    rows = np.arange(len(left.rows))
    columns = np.arange(len(right.rows))
    partial_dots = np.zeros((len(rows), len(columns)), np.float32)
    if left is right:
        partial_dots[np.tril_indices_from(partial_dots)] = -np.inf
    for step, (start, stop) in enumerate(pairwise([0, *stops])):
        partial_dots += (
            left.coordinates[rows, start:stop]
            @ right.coordinates[columns, start:stop].T
        )
        suffix_bounds = np.outer(
            left.suffix_norms[step, rows], right.suffix_norms[step, columns]
        )
        is_candidate = (
            np.add(suffix_bounds, partial_dots, out=suffix_bounds) >= min_similarity
        )
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        partial_dots = partial_dots[row_mask][:, column_mask]
        if not len(rows):
            break
    return left.rows[rows], right.rows[columns]


def _rescale_rows(rows: np.ndarray) -> np.ndarray:
    """Scale each row losslessly by a power of two to prevent overflow when squaring."""
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _unit_vectors_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and L2-normalized matrix."""
    lengths = pc.list_value_length(vectors).to_numpy()
    for rows in (np.flatnonzero(lengths == length) for length in np.unique(lengths)):
        scaled = _rescale_rows(as_matrix(vectors.take(rows)))
        yield rows, scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
