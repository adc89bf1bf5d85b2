"""Reference SQL for the region queries."""

from placemill.plans.common_sql import (
    CITY_RECORDS,
    COUNTERS,
    NORMALIZED_CITIES,
    HAS_VALID_COORDINATES,
    REGION_NAMES,
    REGION_RECORDS,
    folded,
    with_normalized_keys,
    number,
    summary,
)

_SAME_COUNTRY = f"{folded('c.country')} = {folded('r.country')}"
_EXACT_CODE = "coalesce(c.region_code, '') = coalesce(r.region_code, '')"
_JOIN_CONDITIONS = {
    "city_country": f"{folded('c.country')} = coalesce(r.country, '') AND {_EXACT_CODE}",
    "both_countries": f"{_SAME_COUNTRY} AND {_EXACT_CODE}",
    "whole_key": f"""{_SAME_COUNTRY} AND {folded("c.region_code")} = {folded("r.region_code")}
        AND concat(c.country, c.region_code) <> ''""",
}


def _left_join_sql(cities: str, regions: str) -> str:
    return f"""
        SELECT coalesce(region_name, '') AS region_name, city
        FROM {cities} c LEFT JOIN {regions} r ON {_JOIN_CONDITIONS["city_country"]}"""


def _inner_join_sql(cities: str, regions: str) -> str:
    return f"""
        SELECT region_name, city FROM {cities} c JOIN {regions} r ON {_JOIN_CONDITIONS["both_countries"]}"""


def _enrich_join_sql(cities: str, regions: str) -> str:
    return f"""
        SELECT {folded("c.country")} AS country, {folded("c.region_code")} AS region_code,
               city, accent_city, population, latitude, longitude, region_name
        FROM {cities} c JOIN {regions} r ON {_JOIN_CONDITIONS["whole_key"]}"""


REGION_LOOKUP_LEFT_JOB = _left_join_sql(CITY_RECORDS, REGION_RECORDS)

REGION_LOOKUP_INNER_JOB = _inner_join_sql(CITY_RECORDS, REGION_RECORDS)

ENRICH_CITIES_JOB = _enrich_join_sql(CITY_RECORDS, REGION_RECORDS)

CITY_REPORT_JOB = f"""
    WITH measured AS (SELECT city, {number("population")} AS v FROM {CITY_RECORDS})
    SELECT 'summary' AS section, NULL::INT AS decade, NULL::DOUBLE AS lower_bound,
           {summary("v", "DOUBLE")}
    FROM measured WHERE city <> '' AND v <> -1
    UNION ALL BY NAME
    SELECT 'decade' AS section, decade, coalesce(pow(10, decade), 0) AS lower_bound,
           {summary("v", "DOUBLE")}
    FROM (SELECT v, CASE WHEN v > 0 THEN floor(log10(v))::INT END AS decade
          FROM measured WHERE v >= 0)
    GROUP BY decade
    UNION ALL BY NAME
    SELECT 'joined' AS section, count(*) AS n FROM ({ENRICH_CITIES_JOB})"""

LOOKUP_LEFT = _left_join_sql("cities", "regions")

LOOKUP_INNER = _inner_join_sql("cities", "regions")

ENRICH_JOIN = _enrich_join_sql("cities", "regions")

NORMALIZE_KEYS = f"SELECT row_id, country, region_code FROM {NORMALIZED_CITIES}"

NORMALIZE_REGION_KEYS = f"""
    SELECT {folded("c.country")} AS country, {folded("c.region_code")} AS region_code,
           count(*) AS n_rows, count(DISTINCT (c.country, c.region_code)) AS n_spellings
    FROM cities c GROUP BY 1, 2"""

TAGGED_UNION = f"""
    SELECT 'city' AS side, country, region_code, city AS payload
    FROM {with_normalized_keys("cities", fold_code=False)}
    UNION ALL
    SELECT 'region', country, region_code, region_name FROM {with_normalized_keys("regions", fold_code=False)}"""

JOIN_RULE_AUDIT = " UNION ALL ".join(f"""(
    WITH pairs AS MATERIALIZED (
        SELECT row_id, listing
        FROM cities c JOIN (SELECT *, row_number() OVER () AS listing FROM regions) r ON {condition})
    SELECT '{rule}' AS rule, count(*) AS n_pairs, count(DISTINCT row_id) AS n_matched,
           (SELECT count(*) FROM cities) - count(DISTINCT row_id) AS n_unmatched,
           (SELECT count(*) FROM (SELECT 1 FROM pairs GROUP BY row_id HAVING count(*) > 1))
               AS n_ambiguous,
           (SELECT count(*) FROM regions) - count(DISTINCT listing) AS n_unused_regions
    FROM pairs)""" for rule, condition in _JOIN_CONDITIONS.items())

REGION_KEY_AUDIT = f"""
    SELECT country, region_code, count(row_id) AS n_cities, count(listed) AS n_region_rows,
           count(DISTINCT nullif(region_name, '')) AS n_names,
           CASE WHEN n_region_rows = 0 THEN 'unlisted' WHEN n_names > 1 THEN 'conflict'
                WHEN n_region_rows > 1 THEN 'repeated' WHEN n_cities = 0 THEN 'unused'
                ELSE 'ok' END AS status
    FROM (SELECT * FROM {NORMALIZED_CITIES}
          UNION ALL BY NAME SELECT *, true AS listed FROM {with_normalized_keys("regions")})
    GROUP BY country, region_code"""

REPAIR_REGION_KEYS = f"""
    SELECT row_id, c.country, c.region_code, r.country AS listed_country,
           r.region_code AS listed_code, region_name
    FROM (SELECT * FROM {NORMALIZED_CITIES} ANTI JOIN {REGION_NAMES} USING (country, region_code)) c
    JOIN {REGION_NAMES} r
      ON trim(c.country, ' ') = r.country AND r.region_code = trim(r.region_code, ' ')
     AND ltrim(trim(c.region_code, ' '), '0') = ltrim(r.region_code, '0')
    WHERE '' NOT IN (r.country, r.region_code, trim(c.region_code, ' '))
    QUALIFY count(*) OVER (PARTITION BY row_id) = 1"""

COUNTRY_QUALITY_REPORT = f"""
    SELECT c.country, count(*) AS n_rows, {COUNTERS}, count(*) FILTER ({HAS_VALID_COORDINATES}) AS n_located,
           count(r.country) AS n_matched
    FROM {NORMALIZED_CITIES} c LEFT JOIN {REGION_NAMES} r USING (country, region_code)
    GROUP BY c.country"""

REGION_POPULATION_STATS = f"""
    SELECT country, region_code, region_name, {summary("population", "BIGINT")}
    FROM {REGION_NAMES}
    LEFT JOIN (SELECT * FROM {NORMALIZED_CITIES} WHERE city <> '' AND population <> -1)
        USING (country, region_code)
    GROUP BY ALL"""

LARGEST_CITY_PER_REGION = f"""
    SELECT country, region_code, region_name, city, population,
           population / sum(population) OVER same_key AS share
    FROM {NORMALIZED_CITIES} JOIN {REGION_NAMES} USING (country, region_code)
    WHERE population >= 1 AND city <> ''
    WINDOW same_key AS (PARTITION BY country, region_code)
    QUALIFY row_number() OVER (same_key ORDER BY population DESC, city DESC) = 1"""

TOP_REGIONS = f"""
    SELECT (row_number() OVER by_size)::INT AS rank, *
    FROM (SELECT country, region_code, region_name, count(*) AS n_cities,
                 sum(population)::BIGINT AS total_pop
          FROM {NORMALIZED_CITIES} JOIN {REGION_NAMES} USING (country, region_code)
          WHERE population >= 1 GROUP BY ALL)
    WINDOW by_size AS (ORDER BY total_pop DESC, country DESC, region_code DESC)
    QUALIFY rank <= 100"""
