"""Reference SQL for the ranking queries."""

from placemill.plans.common_sql import NORMALIZED_CITIES, TYPED_RECORDS, top_k_cities

TOP_CITIES_JOB = top_k_cities(TYPED_RECORDS, 100)

TOP_K = f"SELECT city, population FROM ({top_k_cities('cities', 10)})"

RANKED_TOP_K = top_k_cities("cities", 1000)

TOP_CITIES_PER_COUNTRY = f"""
    SELECT country, (row_number() OVER by_size)::INT AS rank, city, population
    FROM (SELECT DISTINCT country, city, population FROM {NORMALIZED_CITIES}
          WHERE population >= 1 AND city <> '')
    WINDOW by_size AS (PARTITION BY country ORDER BY population DESC, city DESC)
    QUALIFY rank <= 10"""

POPULATION_RANKS = """
    SELECT row_number() OVER by_size AS rank, city, population,
           (sum(population) OVER by_size)::BIGINT AS running_pop
    FROM (SELECT DISTINCT city, population FROM cities WHERE population >= 1 AND city <> '')
    WINDOW by_size AS (ORDER BY population DESC, city DESC)"""
