"""Reference SQL for the expected results of the cleaning queries."""

from placemill.plans.common_sql import (
    CITY_RECORDS,
    COUNTERS,
    DIGIT_DECADE,
    NORMALIZED_CITIES,
    REVISED_CITIES,
    TYPED_RECORDS,
    parse_integer,
    number,
    with_fields,
)

CLEAN_CITIES_JOB = f"""
    SELECT city, latitude, longitude, {parse_integer("population")} AS population
    FROM {CITY_RECORDS} WHERE {parse_integer("population")} >= 1"""

LOAD_CITY_TABLE = f"""
    SELECT line_id, nullif(country, '') AS country, nullif(city, '') AS city,
           nullif(accent_city, '') AS accent_city, nullif(region_code, '') AS region_code,
           population, latitude, longitude
    FROM {TYPED_RECORDS}"""

DROP_MALFORMED = f"SELECT line_id, file_name, line FROM {CITY_RECORDS}"

COERCE_NUMERIC = f"SELECT line_id, population, latitude, longitude FROM {TYPED_RECORDS}"

VALIDATE_CITY_LINES = f"""
    SELECT line_id, file_name, len(f)::INT AS n_fields,
           CASE WHEN len(f) = 0 THEN 'empty'
                WHEN f[4] = 'Region' THEN 'header'
                WHEN len(f) < 7 THEN 'short'
                WHEN len(f) > 7 THEN 'long'
                WHEN f[5] <> '' AND {parse_integer("f[5]")} IS NULL THEN 'bad_population'
                WHEN f[6] <> '' AND {number("f[6]")} IS NULL THEN 'bad_coordinate'
                WHEN f[7] <> '' AND {number("f[7]")} IS NULL THEN 'bad_coordinate'
           END AS reason
    FROM {with_fields("city_lines")} WHERE reason IS NOT NULL"""

QUALITY_COUNTERS = f"SELECT {COUNTERS} FROM {TYPED_RECORDS}"

FILE_QUALITY_REPORT = f"""
    SELECT l.file_name, count(*) AS n_lines, count(*) FILTER (l.f[4] = 'Region') AS n_headers,
           count(*) FILTER (len(l.f) < 7 AND l.f[4] IS DISTINCT FROM 'Region') AS n_short,
           count(r.line_id) AS n_records, {COUNTERS}
    FROM {with_fields("city_lines")} l LEFT JOIN {TYPED_RECORDS} r ON l.line_id = r.line_id
    GROUP BY ALL"""

VALIDITY_RULE_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{rule}' AS rule, count(*) FILTER ({predicate}) AS n_kept, count(*) - n_kept AS n_dropped,
           coalesce(sum(population) FILTER ({predicate}), 0)::BIGINT AS total_pop
    FROM cities"""
    for rule, predicate in {
        "present": "population IS NOT NULL",
        "positive": "population >= 1",
        "positive_named": "population >= 1 AND city <> ''",
        "not_sentinel_named": "population <> -1 AND city <> ''",
        "above_sentinel": "population > -1",
    }.items()
)

FILTER_VALID = (
    "SELECT row_id, city, population FROM cities WHERE population <> -1 AND city <> ''"
)

CLEAN_RECORDS = (
    "SELECT city, latitude, longitude, population FROM cities WHERE population >= 1"
)

DISTINCT_ROWS = "SELECT DISTINCT country, city FROM cities"

DISTINCT_NAME_POPULATION = (
    "SELECT city, population, count(*) AS n_rows FROM cities GROUP BY ALL"
)

DEDUPE_CITIES = f"""
    SELECT row_id, population, count(*) OVER place AS n_copies FROM {NORMALIZED_CITIES}
    WINDOW place AS (PARTITION BY country, region_code, city, latitude, longitude)
    QUALIFY row_number() OVER (place ORDER BY population DESC NULLS LAST, row_id) = 1"""

REPEATED_CITY_NAMES = f"""
    SELECT city, count(*) AS n_rows, count(DISTINCT (country, region_code)) AS n_regions,
           count(DISTINCT country) AS n_countries,
           max(population) FILTER (population >= 1) AS max_population
    FROM {NORMALIZED_CITIES} WHERE city <> '' GROUP BY city HAVING count(*) >= 2"""

UPSERT_CITY_UPDATES = f"SELECT * FROM {REVISED_CITIES}"

SIZE_CLASS_TRANSITIONS = f"""
    SELECT o.decade AS old_decade, r.decade AS new_decade, count(*) AS n,
           sum(coalesce(r.population, 0) - coalesce(o.population, 0))::BIGINT AS net_change
    FROM (SELECT DISTINCT row_id FROM city_updates)
    LEFT JOIN (SELECT *, {DIGIT_DECADE} AS decade FROM cities WHERE population >= 1) o
        USING (row_id)
    LEFT JOIN (SELECT *, {DIGIT_DECADE} AS decade FROM {REVISED_CITIES} WHERE population >= 1) r
        USING (row_id)
    GROUP BY ALL"""
