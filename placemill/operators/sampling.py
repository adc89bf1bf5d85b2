"""Deterministic random sampling.

Randomness comes from hashing a row's id with a seed, never from ``rand``. Samples are therefore
independent of partitioning and stable across task retries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    explode_outer,
    least,
    lit,
    log2,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from placemill.operators.small_tables import skew_safe_join
from placemill.operators.topk import top_k_per_group

DEFAULT_SEED = 42
_POINTS_PER_CHUNK = 65_536
_DOUBLE_BITS = 53


def stratified_sample(
    df: DataFrame, stratum_col: str, id_col: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``size`` rows per stratum without replacement, or all rows of a smaller stratum.

    ``id_col`` must be unique. A row's ``weight`` is the number of input rows that it represents.

    Each row gets a seeded hash, and the rows with the smallest hashes are selected. A histogram of
    hash bit lengths bounds the hashes that can be selected, so only about twice ``size`` rows per
    stratum are ever shuffled or sorted.
    """
    row_hash = shiftrightunsigned(xxhash64(lit(seed), id_col), 1)
    hashed_df = df.withColumns(
        {"_ticket": row_hash, "_digits": ceil(log2(row_hash + 1.0))}
    )
    stratum_window = Window.partitionBy(stratum_col)
    preceding_count = F.sum("count").over(stratum_window.orderBy("_digits")) - col(
        "count"
    )
    eligible_buckets_df = (
        hashed_df.groupBy(stratum_col, "_digits")
        .count()
        .withColumns(
            {"_shorter": preceding_count, "_rows": F.sum("count").over(stratum_window)}
        )
        .filter(col("_shorter") < size)
        .select(stratum_col, "_digits", "_rows")
    )
    candidates_df = skew_safe_join(
        hashed_df, eligible_buckets_df, [stratum_col, "_digits"]
    )
    sample_df = top_k_per_group(
        candidates_df, ["_ticket", id_col], size, by=[stratum_col]
    )
    weight = col("_rows") / least("_rows", lit(size))
    return sample_df.select(*df.columns, weight.alias("weight"))


def random_points(
    splits_df: DataFrame, per_split: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``per_split`` uniform unit-square points per ``split_id``, with a 1-based ``seq``.

    Points are generated in chunks distributed across the cluster, so a split can be of any size.
    """
    if per_split < 1:
        raise ValueError(f"a split needs at least 1 point, not {per_split}")
    max_seq = lit(per_split).cast("bigint")
    chunk_starts = sequence(
        lit(1).cast("bigint"), max_seq, lit(_POINTS_PER_CHUNK).cast("bigint")
    )
    chunk_range = sequence(
        "_start", least(col("_start") + (_POINTS_PER_CHUNK - 1), max_seq)
    )
    # The chunk list is tiny, so AQE would coalesce it into one partition without an explicit count.
    num_partitions = splits_df.sparkSession.sparkContext.defaultParallelism
    return (
        splits_df.select("split_id", explode(chunk_starts).alias("_start"))
        .repartition(num_partitions, "split_id", "_start")
        .select("split_id", explode_outer(chunk_range).alias("seq"))
        .withColumns({axis: _seeded_uniform(seed, axis) for axis in ("x", "y")})
    )


def _seeded_uniform(seed: int, axis: str) -> Column:
    hash_bits = xxhash64(lit(seed), lit(axis), "split_id", "seq")
    return shiftrightunsigned(hash_bits, 64 - _DOUBLE_BITS) / float(1 << _DOUBLE_BITS)
