"""Reference SQL for the statistics queries."""

from placemill.plans.common_sql import NORMALIZED_CITIES, summary

_POPULATED_CITIES = f"(SELECT * FROM {NORMALIZED_CITIES} WHERE population >= 1)"

COUNT_ROWS = "SELECT count(*) AS n FROM cities WHERE population <> -1 AND city <> ''"

SUMMARY_STATS = f"""
    SELECT {summary("population", "BIGINT")} FROM cities WHERE population <> -1 AND city <> ''"""

DECADE_STATS = f"""
    SELECT decade, coalesce(pow(10, decade), 0) AS lower_bound, {summary("population", "BIGINT")}
    FROM (SELECT population,
                 CASE WHEN population > 0 THEN floor(log10(population))::INT END AS decade
          FROM cities WHERE population >= 0)
    GROUP BY decade ORDER BY decade NULLS FIRST"""

COLUMN_SUMMARY_STATS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {summary("v", "DOUBLE")}
    FROM (SELECT {expr} AS v FROM cities WHERE city <> '') WHERE isfinite(v)"""
    for name, expr in {
        "population": "nullif(population, -1)::DOUBLE",
        "latitude": "latitude",
        "longitude": "longitude",
    }.items()
)

POPULATION_ROLLUP = f"""
    SELECT CASE WHEN country IS NULL THEN 'world' WHEN region_code IS NULL THEN 'country'
                ELSE 'region' END AS level,
           country, region_code, count(*) AS n, sum(population)::BIGINT AS total_pop,
           min(population) AS min_value, max(population) AS max_value, total_pop // n AS avg_value
    FROM {_POPULATED_CITIES} GROUP BY ROLLUP (country, region_code) HAVING count(*) > 0"""

POPULATION_OUTLIERS = f"""
    SELECT row_id, country, population, (log10(population) - mean) / spread AS z
    FROM {_POPULATED_CITIES} JOIN (
        SELECT country, avg(log10(population)) AS mean, stddev_pop(log10(population)) AS spread
        FROM {_POPULATED_CITIES} GROUP BY country HAVING min(population) < max(population)
    ) USING (country)
    WHERE abs(z) > 3"""

POPULATION_PERCENTILES = f"""
    SELECT country, n,
           {", ".join(f"sizes[({p} * n + 99) // 100] AS p{p}" for p in (25, 50, 75, 90, 99))}
    FROM (SELECT country, count(*) AS n, list(population ORDER BY population) AS sizes
          FROM {_POPULATED_CITIES} GROUP BY country)"""

RANK_SIZE_FIT = f"""
    SELECT country, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
           regr_r2(y, x) AS r2
    FROM (SELECT country, population, ln(population) AS y,
                 ln(row_number() OVER (PARTITION BY country ORDER BY population DESC)) AS x
          FROM {_POPULATED_CITIES})
    GROUP BY country HAVING count(*) >= 3 AND count(DISTINCT population) >= 2"""
