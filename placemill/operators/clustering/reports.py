"""Profile, evaluate and compare stored clustering models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    least,
    lit,
    try_divide,
    when,
)

from placemill.functions.aggregates import summary_columns
from placemill.functions.validity import has_name
from placemill.operators.clustering.assignment import (
    assign_nearest,
    join_nearest,
    select_valid_centers,
)
from placemill.operators.clustering.steps import weighted_values
from placemill.operators.numbering import cumulative_sums
from placemill.operators.small_tables import skew_safe_join
from placemill.operators.topk import with_top_name


def cluster_profiles(
    df: DataFrame, value: str, name: str, centers: DataFrame
) -> DataFrame:
    """Return statistics per non-empty cluster, with its largest named member as ``top_<name>``."""
    members = assign_nearest(
        df.select(value, name).toDF("value", "name"), "value", centers
    )
    summary = members.groupBy("cluster").agg(
        F.min("center").alias("center"),
        *summary_columns("value"),
        F.max(when(has_name("name"), col("value"))).alias("value"),
    )
    profiles = with_top_name(summary, members, ["cluster"], "value", "name")
    return profiles.drop("sum_value", "value").withColumnRenamed("name", f"top_{name}")


def cluster_distribution(
    df: DataFrame, value: str, by: Sequence[str], centers: DataFrame
) -> DataFrame:
    """Return the row count ``n`` per group and ``cluster``, and its ``share`` of the group."""
    return (
        assign_nearest(df.select(*by, value), value, centers)
        .groupBy(*by, "cluster")
        .agg(count("*").alias("n"))
        .withColumn("share", col("n") / F.sum("n").over(Window.partitionBy(*by)))
    )


def silhouette_scores(df: DataFrame, value: str, centers: DataFrame) -> DataFrame:
    """Return the size ``n`` and exact mean ``silhouette`` per ``cluster`` of an integer column.

    A value's silhouette compares its mean distance to the rest of its cluster with its mean distance
    to the nearest other cluster. It is 0 in a singleton cluster, and null if there is no other
    cluster. No pairwise distances are needed: in one dimension, the first distance follows from
    cumulative sums, and the second is the distance to a neighbouring cluster's mean.
    """
    members = assign_nearest(df.select(col(value).alias("value")), "value", centers)
    v = col("value").cast("double")
    n = col("n")
    cluster_size = col("total_n")
    cluster_window = Window.orderBy("cluster")
    neighbour_means = members.groupBy("cluster").agg(
        lag(avg(v)).over(cluster_window).alias("below"),
        lead(avg(v)).over(cluster_window).alias("above"),
    )
    sums = cumulative_sums(members, "value", {"n": lit(1), "v": v}, by=["cluster"])
    intra_dist_sum = (
        v * (2 * col("running_n") - cluster_size)
        + col("total_v")
        - 2 * col("running_v")
    )
    intra_dist = try_divide(intra_dist_sum, cluster_size - 1)
    inter_dist = least(v - col("below"), col("above") - v)
    score = (inter_dist - coalesce(intra_dist, inter_dist)) / greatest(
        intra_dist, inter_dist
    )
    return (
        skew_safe_join(sums, neighbour_means, ["cluster"])
        .groupBy("cluster")
        .agg(F.sum(n).alias("n"), (F.sum(n * score) / F.sum(n)).alias("silhouette"))
    )


def compare_models(
    df: DataFrame, value: str, centers: DataFrame, model: str
) -> DataFrame:
    """Score every model on all values in a single scan.

    Return, per model, the number of centres ``k``, the number of non-empty clusters ``n_used``, and
    the ``sse``, ``mean_error`` and ``max_error`` of the distances to the nearest centre.
    """
    weight = col("weight")
    error = F.abs(col("value") - col("center"))
    assigned = join_nearest(weighted_values(df, value), "value", centers, by=[model])
    # Append every centre with a null value so that unused centres are counted too.
    per_center = (
        assigned.unionByName(
            select_valid_centers(centers, [model]), allowMissingColumns=True
        )
        .groupBy(model, "center")
        .agg(
            F.sum(weight).alias("n"),
            F.sum(weight * error).alias("error"),
            F.sum(weight * error * error).alias("sse"),
            F.max(error).alias("max_error"),
        )
    )
    return per_center.groupBy(model).agg(
        count("*").cast("int").alias("k"),
        count("n").cast("int").alias("n_used"),
        F.sum("sse").alias("sse"),
        (F.sum("error") / F.sum("n")).alias("mean_error"),
        F.max("max_error").alias("max_error"),
    )
