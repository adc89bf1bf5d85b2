"""Reference SQL for the expected results of the histogram queries."""

from placemill.plans.common_sql import (
    DIGIT_DECADE,
    NORMALIZED_CITIES,
    TYPED_RECORDS,
    bucket,
    bucket_stats,
    with_normalized_keys,
)


def _log_bin(steps: int) -> str:
    return f"CASE WHEN population > 0 THEN floor(log10(population) * {steps})::INT END"


def _subdecade_histogram_sql(table: str) -> str:
    return f"""
        SELECT bin, coalesce(floor(pow(10, bin / 10)), 0)::BIGINT AS lower_bound, count(*) AS n,
               min(population) AS min_value, max(population) AS max_value,
               avg(population) AS avg_value
        FROM (SELECT population, {_log_bin(10)} AS bin FROM {table} WHERE population >= 0)
        GROUP BY bin"""


def _size_class_columns(base: float, steps: int) -> str:
    return f"""
        CASE WHEN population > 0 THEN {bucket(base)} END AS bucket, {_log_bin(steps)} AS bin,
        if(population = 0, 0, floor(pow(10, bin / {steps})))::BIGINT AS bin_lower_bound,
        {_log_bin(1)} AS decade"""


def _bucket_shares_sql(table: str) -> str:
    return f"""(
        SELECT *, n / sum(n) OVER (PARTITION BY country) AS share
        FROM (SELECT country, {bucket(10)} AS bucket, count(*) AS n
              FROM {table} WHERE population >= 1 GROUP BY ALL))"""


LOG_HISTOGRAM_STATS_JOB = bucket_stats(TYPED_RECORDS, 10)

LOG_HISTOGRAM_JOB = f"SELECT bucket, n FROM ({LOG_HISTOGRAM_STATS_JOB})"

SUBDECADE_HISTOGRAM_JOB = _subdecade_histogram_sql(TYPED_RECORDS)

LOG_HISTOGRAM = f"SELECT bucket, n FROM ({bucket_stats('cities', 2)})"

LOG_HISTOGRAM_STATS = bucket_stats("cities", 10)

SUBDECADE_HISTOGRAM = _subdecade_histogram_sql("cities")

HISTOGRAM_BASE_SWEEP = " UNION ALL ".join(
    f"SELECT '{base}' AS base, * FROM ({bucket_stats('cities', base)})"
    for base in (1.2, 2, 10)
)

SIZE_BUCKETS = f"SELECT row_id, {_size_class_columns(10, 10)} FROM cities"

WITH_LOG_BUCKET = (
    f"SELECT update_id, population, {_size_class_columns(2, 3)} FROM city_updates"
)

COUNTRY_SIZE_DISTRIBUTION = f"""
    SELECT *, n / sum(n) OVER (PARTITION BY country) AS city_share,
           sum(total_pop) OVER (PARTITION BY country ORDER BY decade DESC)
               / sum(total_pop) OVER (PARTITION BY country) AS pop_share_at_least
    FROM (SELECT country, {DIGIT_DECADE} AS decade, count(*) AS n,
                 sum(population)::BIGINT AS total_pop
          FROM {NORMALIZED_CITIES} WHERE population >= 1 GROUP BY ALL)"""

DELIVERY_DRIFT = f"""
    SELECT country, coalesce(sum(o.n), 0)::BIGINT AS n_old, coalesce(sum(d.n), 0)::BIGINT AS n_new,
           CASE WHEN n_old > 0 AND n_new > 0
                THEN 1 - sum(least(coalesce(o.share, 0), coalesce(d.share, 0))) END AS drift
    FROM {_bucket_shares_sql(NORMALIZED_CITIES)} o
    FULL JOIN {_bucket_shares_sql(with_normalized_keys(TYPED_RECORDS))} d USING (country, bucket)
    GROUP BY country"""
