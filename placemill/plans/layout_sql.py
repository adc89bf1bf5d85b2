"""Reference SQL for the layout queries."""

from placemill.plans.common_sql import with_normalized_keys

SORT_ROWS = "SELECT city, population, row_id FROM cities ORDER BY ALL NULLS FIRST"

SORT_WITHIN_GROUPS = "SELECT row_id, sent_at, update_id FROM city_updates ORDER BY ALL"

PUBLISH_SORTED = """
    SELECT row_number() OVER (
               ORDER BY city NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, row_id
           ) AS position, row_id, city
    FROM cities"""

SORT_WITHIN_REGIONS = f"""
    SELECT row_id, country, region_code, population,
           row_number() OVER (
               PARTITION BY country, region_code ORDER BY population DESC NULLS LAST, row_id
           ) AS position
    FROM {with_normalized_keys("cities", fold_code=False)}"""
