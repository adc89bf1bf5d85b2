"""End-to-end cluster fitting on one column or on the sum of several.

Throughout this module, ``order_by`` names a unique integer column that defines the row order used
to pick the initial centers.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get

from placemill.functions.columns import double_array
from placemill.functions.validity import is_finite
from placemill.operators.cleaning import with_row_sum
from placemill.operators.clustering.assignment import (
    MAX_INLINE_CENTERS,
    collect_centers,
    count_below,
    with_cluster,
)
from placemill.operators.clustering.cells import (
    prepare_observations,
    solve_with_refinement,
)
from placemill.operators.clustering.iteration import (
    Cells,
    FitResult,
    IterationStep,
    decision_boundaries,
)
from placemill.operators.clustering.journal import FitJournal
from placemill.operators.clustering.steps import (
    TooFewValuesError,
    validate_cluster_count,
    seed_centers,
    update_centers,
)
from placemill.operators.small_tables import create_local_table
from placemill.storage.workspace import checkpoint, scratch_scope

MAX_ITERATIONS = 100
# A fit on a sum of columns converges once no center moves by more than this.
SUM_TOLERANCE = 0.1
# Each center update that a histogram resolves adds about a hundred cells. To bound its size, a fit
# with many centers rebuilds the histogram after this many updates.
MOVES_PER_HISTOGRAM = 10_000


def fit_model(
    df: DataFrame,
    value: str,
    k: int,
    order_by: str,
    tol: float = 0.0,
    max_iter: int = MAX_ITERATIONS,
    journal: FitJournal | None = None,
) -> FitResult:
    """Fit ``k`` centers seeded with the first distinct values, saving iterations to ``journal``."""
    validate_cluster_count(k)
    if k > MAX_INLINE_CENTERS:
        seeds = collect_centers(seed_centers(df, value, k, order_by))
        return _run_iterations_with_joins(df, value, seeds, tol, max_iter, journal)

    def select_seeds(cells: Cells) -> list[float]:
        seeds = cells.seeds(k)
        if len(seeds) < k and not cells.doubtful.any():
            raise TooFewValuesError(k, len(seeds))
        return seeds

    return _run_iterations(
        prepare_observations(df, value, order_by),
        select_seeds,
        k,
        tol,
        max_iter,
        journal,
    )


def fit_to_dataframe(spark: SparkSession, fit: FitResult) -> DataFrame:
    """Convert a fit to a DataFrame with columns ``cluster, center, n, iterations, converged``."""
    rows = [
        (cluster, center, size, len(fit.steps), fit.converged)
        for cluster, (center, size) in enumerate(zip(fit.centers, fit.sizes))
    ]
    schema = "cluster int, center double, n bigint, iterations int, converged boolean"
    return create_local_table(spark, rows, schema)


def fit_clusters(
    df: DataFrame,
    value: str,
    k: int,
    order_by: str,
    tol: float = 0.0,
    max_iter: int = MAX_ITERATIONS,
) -> DataFrame:
    """Run :func:`fit_model` and convert the result with :func:`fit_to_dataframe`."""
    return fit_to_dataframe(
        df.sparkSession, fit_model(df, value, k, order_by, tol, max_iter)
    )


def fit_sum_clusters(
    df: DataFrame,
    columns: Sequence[str],
    k: int,
    order_by: str,
    tol: float = SUM_TOLERANCE,
    max_iter: int = MAX_ITERATIONS,
) -> DataFrame:
    """Run :func:`fit_clusters` on the sum of ``columns``. See ``points`` for Euclidean distance."""
    return fit_clusters(
        with_row_sum(df, columns), "column_sum", k, order_by, tol, max_iter
    )


def label_sum_clusters(
    df: DataFrame, columns: Sequence[str], centers: Sequence[float]
) -> DataFrame:
    """Add ``column_sum`` and its ``cluster``. Rows without a finite sum are kept with both null."""
    return with_cluster(with_row_sum(df, columns), "column_sum", centers)


def resume_fit(
    df: DataFrame,
    value: str,
    centers: DataFrame,
    journal: FitJournal,
    tol: float = 0.0,
    max_iter: int = MAX_ITERATIONS,
) -> list[IterationStep]:
    """Fit from a stored model, resuming after the iterations already recorded in ``journal``.

    Returns both the recorded and the new iterations; both count toward ``max_iter``. A journal
    created with a different column, initial centers or tolerance is rejected.
    """
    initial_centers = collect_centers(centers)
    journal.claim(column=value, start=initial_centers, tol=tol)
    completed_steps = journal.steps()
    if len(completed_steps) >= max_iter or (
        completed_steps and completed_steps[-1].converged
    ):
        return completed_steps
    start = completed_steps[-1].centers if completed_steps else initial_centers
    if len(start) > MAX_INLINE_CENTERS:
        return _run_iterations_with_joins(
            df, value, start, tol, max_iter, journal, completed_steps
        ).steps
    values_df = prepare_observations(df, value)
    return _run_iterations(
        values_df, lambda _: start, len(start), tol, max_iter, journal, completed_steps
    ).steps


def history_to_dataframe(
    spark: SparkSession, steps: Sequence[IterationStep]
) -> DataFrame:
    """Return the size ``n`` and updated ``center`` for each ``iteration`` and ``cluster``."""
    rows = [
        (iteration, cluster, size, center)
        for iteration, step in enumerate(steps, start=1)
        for cluster, (size, center) in enumerate(zip(step.sizes, step.centers))
    ]
    return create_local_table(
        spark, rows, "iteration int, cluster int, n bigint, center double"
    )


def sweep_k(
    df: DataFrame,
    value: str,
    k_values: Sequence[int],
    order_by: str,
    max_iter: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit a model for each ``k``, skipping any that exceeds the number of distinct values.

    Returns ``k, centers, sse, iterations, converged``. The fits share their scans, and one extra
    scan computes the sum of squared errors for all of them.
    """
    validate_cluster_count(min(k_values))
    values_df = prepare_observations(df, value, order_by)

    def solve(cells: Cells) -> dict[int, FitResult]:
        seeds = {k: cells.seeds(k) for k in k_values}
        return {
            k: cells.fit(seeds[k], 0.0, max_iter)
            for k in k_values
            if len(seeds[k]) == k
        }

    fits = solve_with_refinement(values_df, solve)
    scored_df = values_df
    for k, fit in fits.items():
        error = col("value") - get(double_array(fit.centers), col("cluster"))
        scored_df = with_cluster(scored_df, "value", fit.centers).withColumn(
            f"_{k}", error * error
        )
    sse_values = scored_df.agg(*[F.sum(f"_{k}") for k in fits]).first() if fits else []
    rows = [
        (k, fit.centers, sse, len(fit.steps), fit.converged)
        for (k, fit), sse in zip(fits.items(), sse_values)
    ]
    schema = (
        "k int, centers array<double>, sse double, iterations int, converged boolean"
    )
    return create_local_table(df.sparkSession, rows, schema)


def assign_hierarchical_clusters(
    df: DataFrame, value: str, k: int, order_by: str, max_iter: int = MAX_ITERATIONS
) -> DataFrame:
    """Fit up to ``k`` clusters, refit within each, and add ``cluster`` and ``subcluster``.

    All fits share their scans. Subclusters are adjacent ranges, so one search finds both labels.
    """
    validate_cluster_count(k)

    def solve(cells: Cells) -> tuple[FitResult, list[FitResult]]:
        parent_fit = cells.fit(cells.seeds(k), 0.0, max_iter)
        clusters = cells.members(parent_fit.centers)
        return parent_fit, [
            cluster.fit(cluster.seeds(k), 0.0, max_iter) for cluster in clusters
        ]

    parent_fit, child_fits = solve_with_refinement(
        prepare_observations(df, value, order_by), solve
    )
    boundaries = sorted(
        boundary
        for fit in (parent_fit, *child_fits)
        for boundary in decision_boundaries(fit.centers)
    )
    leaves = [
        (i, j) for i, fit in enumerate(child_fits) for j in range(len(fit.centers))
    ]
    labels = {
        name: get(double_array(leaf[depth] for leaf in leaves), col("_leaf")).cast(
            "int"
        )
        for depth, name in enumerate(("cluster", "subcluster"))
    }
    finite_df = df.filter(is_finite(value))
    value_col = col(value).cast("double")
    indexed_df = count_below(
        finite_df, value_col, double_array(boundaries), len(boundaries), "_leaf"
    )
    return indexed_df.withColumns(labels).drop("_leaf")


def _run_iterations(
    values_df: DataFrame,
    start: Callable[[Cells], list[float]],
    k: int,
    tol: float,
    max_iter: int,
    journal: FitJournal | None,
    completed_steps: Sequence[IterationStep] = (),
) -> FitResult:
    """Continue a fit after ``completed_steps``, recording each new step as soon as it is exact."""
    steps, steps_per_histogram = list(completed_steps), max(
        MOVES_PER_HISTOGRAM // max(k, 1), 1
    )

    def solve(cells: Cells) -> FitResult:
        centers = steps[-1].centers if steps else start(cells)
        attempt = cells.fit(
            centers, tol, min(steps_per_histogram, max_iter - len(steps))
        )
        if journal is not None:
            journal.record(steps + attempt.steps[: attempt.exact_steps])
        return attempt

    while True:
        fit = solve_with_refinement(values_df, solve)
        steps += fit.steps
        if fit.converged or not fit.steps or len(steps) >= max_iter:
            return FitResult(fit.centers, fit.sizes, steps, len(steps))


def _run_iterations_with_joins(
    df: DataFrame,
    value: str,
    centers: list[float],
    tol: float,
    max_iter: int,
    journal: FitJournal | None,
    completed_steps: Sequence[IterationStep] = (),
) -> FitResult:
    """Join-based :func:`_run_iterations`, for more centers than a bounded histogram can resolve."""
    steps = list(completed_steps)
    while True:
        with scratch_scope(df.sparkSession):
            centers_df = checkpoint(
                create_local_table(df.sparkSession, zip(centers), "center double")
            )
            updated = (
                update_centers(df, value, centers_df)
                .toArrow()
                .sort_by("cluster")
                .to_pydict()
            )
        if len(steps) >= max_iter or (steps and steps[-1].converged):
            return FitResult(centers, updated["n"], steps, len(steps))
        converged = all(
            abs(new - old) <= tol for new, old in zip(updated["center"], centers)
        )
        centers = updated["center"]
        steps.append(IterationStep(updated["n"], centers, converged))
        if journal is not None:
            journal.record(steps)
