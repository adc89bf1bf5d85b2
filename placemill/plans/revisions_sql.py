"""Reference SQL for the queries in :mod:`placemill.plans.revisions`."""

from placemill.plans.common_sql import (
    COUNTERS,
    HAS_VALID_COORDINATES,
    POPULATION_COUNTERS,
    REVISED_CITIES,
    TYPED_RECORDS,
    folded,
    with_normalized_keys,
)


def _export_counters_sql(stage: str, table: str) -> str:
    country = folded(r"regexp_replace(country, '[,\r\n]', ' ', 'g')")
    return f"""
        SELECT '{stage}' AS stage, {country} AS country, count(*) AS n_records, {COUNTERS}
        FROM {table} WHERE isfinite(longitude + 0) AND region_code IS DISTINCT FROM 'Region'
        GROUP BY ALL"""


def _with_normalized_name(table: str) -> str:
    normalized_name = f"trim({folded('strip_accents(city)')}, ' ' || chr(9))"
    return f"""(
        SELECT *, nullif({normalized_name}, '') AS name, if({HAS_VALID_COORDINATES}, latitude, NULL) AS x, longitude AS y
        FROM {with_normalized_keys(table)})"""


REFRESH_AND_REPORT_JOB = f"""
    {_export_counters_sql("before", "cities")}
    UNION ALL {_export_counters_sql("after", REVISED_CITIES)}"""

POPULATION_TIMELINE = f"""
    WITH messages AS (
        SELECT *, make_timestamp(epoch_us(changed_at))::DATE AS day FROM city_updates
    ), days AS (SELECT DISTINCT day AS as_of FROM messages WHERE day IS NOT NULL
    ), versions AS (FROM messages UNION ALL BY NAME SELECT *, false AS is_deleted FROM cities
    ), snapshots AS (
        SELECT * FROM days JOIN versions ON day IS NULL OR day <= as_of
        QUALIFY row_number() OVER (
            PARTITION BY as_of, row_id
            ORDER BY changed_at DESC NULLS LAST, update_id DESC NULLS LAST) = 1
    )
    SELECT as_of, {folded("country")} AS country, count(*) AS n_rows, {POPULATION_COUNTERS}
    FROM snapshots WHERE NOT is_deleted GROUP BY ALL"""

CITY_SNAPSHOT_JOB = """
    WITH versions AS (FROM city_updates UNION ALL BY NAME SELECT *, false AS is_deleted FROM cities
    ), latest AS (
        SELECT * FROM versions
        WHERE changed_at IS NULL OR epoch_us(changed_at) <= epoch_us(TIMESTAMP '2025-03-01')
        QUALIFY row_number() OVER (
            PARTITION BY row_id ORDER BY changed_at DESC NULLS LAST, update_id DESC NULLS LAST) = 1
    )
    SELECT row_id, update_id, country, city, accent_city, region_code,
           population, latitude, longitude
    FROM latest WHERE NOT is_deleted"""

# DuckDB's built-in edit distance counts bytes, so check for a single edit explicitly: at the first
# mismatch, skip one character in either or both names and compare the remaining suffixes.
LINK_DELIVERY_JOB = f"""
    WITH records AS MATERIALIZED {_with_normalized_name(TYPED_RECORDS)}, pairs AS (
        SELECT line_id, row_id, r.name AS a, c.name AS b,
               (r.x - c.x) * (r.x - c.x) + (r.y - c.y) * (r.y - c.y) AS squared
        FROM records r JOIN {_with_normalized_name("cities")} c USING (country, region_code)
        WHERE abs(length(r.name) - length(c.name)) <= 1
    ), compared AS (
        SELECT *, list_position([a[n] = b[n] FOR n IN range(1, length(a) + 2)], false) AS i
        FROM pairs
    ), best AS (
        SELECT line_id, row_id, (a <> b)::INT AS edits, sqrt(squared) AS distance FROM compared
        WHERE a = b OR a[i + 1:] IN (b[i + 1:], b[i:]) OR a[i:] = b[i + 1:]
        QUALIFY row_number() OVER (
            PARTITION BY line_id ORDER BY edits, squared NULLS LAST, row_id) = 1
    )
    SELECT line_id, row_id, edits, distance FROM records LEFT JOIN best USING (line_id)"""


REPLACE_REGIONS_JOB = f"""
    WITH records AS MATERIALIZED {TYPED_RECORDS}
    SELECT 'cities' AS source, row_id AS source_id, c.* EXCLUDE (row_id)
    FROM cities c ANTI JOIN {with_normalized_keys("records")} r
        ON r.country = {folded("c.country")} AND r.region_code = {folded("c.region_code")}
    UNION ALL
    SELECT 'delivery', line_id, nullif(country, ''), nullif(city, ''), nullif(accent_city, ''),
           nullif(region_code, ''), population, latitude, longitude
    FROM records"""
