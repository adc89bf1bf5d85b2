"""SQL queries that define the expected final results of the streaming queries."""

from placemill.plans.common_sql import (
    COUNTERS,
    DIGIT_DECADE,
    NORMALIZED_CITIES,
    POPULATION_COUNTERS,
    REVISED_CITIES,
    TYPED_RECORDS,
    LATEST_UPDATES,
    with_nearest_center,
    bucket_stats,
    with_normalized_keys,
    top_k_cities,
)

STREAM_CLEAN_CITIES = f"""
    SELECT line_id, nullif(city, '') AS city, latitude, longitude, population
    FROM {TYPED_RECORDS} WHERE population >= 1"""

STREAM_LOG_HISTOGRAM = bucket_stats(TYPED_RECORDS, 10)

STREAM_QUALITY_COUNTERS = f"""
    SELECT country, count(*) AS n_rows, {COUNTERS} FROM {NORMALIZED_CITIES} GROUP BY country"""

STREAM_TOP_CITIES = top_k_cities("cities", 10)

STREAM_REGION_LOOKUP = f"""
    SELECT row_id, city, coalesce(region_name, '') AS region_name, r.country IS NOT NULL AS matched
    FROM {with_normalized_keys("cities", fold_code=False)} c
    LEFT JOIN {with_normalized_keys("regions", fold_code=False)} r USING (country, region_code)"""

STREAM_LABEL_CLUSTERS = f"""
    SELECT DISTINCT update_id, row_id, cluster
    FROM {with_nearest_center("city_updates", "coarse", "LEFT")} WHERE NOT is_deleted"""

STREAM_DAILY_UPDATE_STATS = f"""
    SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_date, count(*) AS n_updates,
           count(*) FILTER (is_deleted) AS n_deleted,
           count(*) FILTER (epoch_us(sent_at) - epoch_us(changed_at) > 86400000000) AS n_late,
           {POPULATION_COUNTERS}
    FROM (SELECT DISTINCT update_id, is_deleted, changed_at, sent_at,
                 if(is_deleted, NULL, population) AS population
          FROM city_updates WHERE changed_at IS NOT NULL)
    GROUP BY change_date"""

STREAM_LATEST_CITY_STATE = f"""
    SELECT row_id, update_id, changed_at, country, city, region_code, population
    FROM {LATEST_UPDATES} WHERE NOT is_deleted"""

STREAM_REVISED_HISTOGRAM = f"""
    SELECT {DIGIT_DECADE} AS decade, count(*) AS n, sum(population)::BIGINT AS total_pop
    FROM {REVISED_CITIES} WHERE population >= 1 GROUP BY decade"""
