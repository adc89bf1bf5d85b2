"""Reference SQL for the spatial queries."""

from placemill.plans.common_sql import HAS_VALID_COORDINATES, POPULATION_COUNTERS

_NEAR_ORIGIN = "latitude * latitude + longitude * longitude <= 65 * 65"
_SQUARED_DISTANCE = """(a.latitude - b.latitude) * (a.latitude - b.latitude)
    + (a.longitude - b.longitude) * (a.longitude - b.longitude)"""


def _share_columns(condition: str) -> str:
    return f"""
        count(*) FILTER ({condition}) AS n_in, count(*) - n_in AS n_out, count(*) AS n,
        n_in / nullif(n, 0) AS share"""


POINTS_WITHIN_RADIUS = "SELECT split_id, seq, x, y FROM points WHERE x * x + y * y < 1"

RADIUS_SHARE_JOB = f"""
    SELECT false AS inclusive, {_share_columns("x * x + y * y < 1")} FROM points
    UNION ALL
    SELECT true AS inclusive, {_share_columns("x * x + y * y <= 1")} FROM points"""

RUNNING_RADIUS_SHARE = """
    SELECT *, n_in / n AS share, 4 * n_in / n AS pi_estimate
    FROM (SELECT DISTINCT split_id, count(*) OVER so_far AS n,
                 count(*) FILTER (x * x + y * y < 1) OVER so_far AS n_in
          FROM points WINDOW so_far AS (ORDER BY split_id))"""

WITHIN_RADIUS = f"SELECT row_id, latitude, longitude FROM cities WHERE {_NEAR_ORIGIN}"

RADIUS_SHARE = f"SELECT {_share_columns(_NEAR_ORIGIN)} FROM cities"

POPULATION_GRID = f"""
    SELECT floor(latitude)::INT AS lat_cell, floor(longitude)::INT AS lon_cell, count(*) AS n_rows,
           {POPULATION_COUNTERS}, max(population) FILTER (population >= 1) AS max_value
    FROM cities WHERE {HAS_VALID_COORDINATES} GROUP BY ALL"""

SETTLED_AREAS = f"""
    WITH RECURSIVE cells AS (
        SELECT floor(4 * latitude)::INT AS x, floor(4 * longitude)::INT AS y, min(row_id) AS id,
               count(*) AS n, sum(population) AS total
        FROM cities WHERE population >= 1 AND {HAS_VALID_COORDINATES} GROUP BY ALL HAVING total >= 10000),
    touches AS MATERIALIZED (
        SELECT a.id, b.id AS neighbour
        FROM cells a, range(-1, 2) h(dx), range(-1, 2) v(dy), cells b
        WHERE b.x = a.x + dx AND b.y = a.y + dy),
    reached(origin, id) AS (
        SELECT id, id FROM touches GROUP BY id HAVING id = min(neighbour)
        UNION
        SELECT origin, neighbour FROM reached JOIN touches USING (id) WHERE neighbour > origin)
    SELECT first_row_id, count(*) AS n_cells, sum(n)::BIGINT AS n_cities,
           sum(total)::BIGINT AS total_pop
    FROM cells JOIN (SELECT id, min(origin) AS first_row_id FROM reached GROUP BY id) USING (id)
    GROUP BY first_row_id"""

POPULATION_AROUND_TOP_CITIES = f"""
    WITH places AS (SELECT * FROM cities WHERE population >= 1 AND {HAS_VALID_COORDINATES})
    SELECT a.row_id, a.population, count(*) AS n_near, sum(b.population)::BIGINT AS pop_near
    FROM (SELECT * FROM places ORDER BY population DESC, row_id LIMIT 100) a
    JOIN places b ON {_SQUARED_DISTANCE} < 1
    GROUP BY ALL"""

NEAREST_MAJOR_CITY = f"""
    WITH places AS (SELECT * FROM cities WHERE {HAS_VALID_COORDINATES})
    SELECT a.row_id, arg_min(b.row_id, ({_SQUARED_DISTANCE}, b.row_id)) AS major_row_id,
           sqrt(min({_SQUARED_DISTANCE})) AS distance
    FROM places a LEFT JOIN (SELECT * FROM places WHERE population >= 1000000) b ON true
    GROUP BY a.row_id"""

CITY_HIERARCHY_JOB = f"""
    WITH RECURSIVE places AS MATERIALIZED (
        SELECT row_id, population, row_number() OVER (ORDER BY population DESC, row_id) AS rank,
               cos(radians(latitude)) * cos(radians(longitude)) AS x,
               cos(radians(latitude)) * sin(radians(longitude)) AS y, sin(radians(latitude)) AS z
        FROM cities WHERE population >= 1 AND {HAS_VALID_COORDINATES} AND (latitude <> 0 OR longitude <> 0)
    ), pairs AS NOT MATERIALIZED (
        SELECT a.row_id, b.row_id AS parent, b.rank, 2 * 6371 * atan2(
            sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z)),
            sqrt((a.x + b.x) * (a.x + b.x) + (a.y + b.y) * (a.y + b.y) + (a.z + b.z) * (a.z + b.z))
        ) AS km
        FROM places a JOIN places b ON b.rank < a.rank
    ), links AS MATERIALIZED (
        SELECT row_id, arg_min(parent, rank) AS parent, arg_min(km, rank) AS km
        FROM pairs
        JOIN (SELECT row_id, min(km) AS least_km FROM pairs GROUP BY row_id) USING (row_id)
        WHERE km <= least_km + 1e-6 GROUP BY row_id
    ), chains (row_id, population, above) AS (
        SELECT row_id, population, row_id FROM places
        UNION ALL
        SELECT c.row_id, c.population, parent FROM chains c JOIN links ON links.row_id = c.above
    )
    SELECT row_id, parent AS parent_row_id, if(km < 1e-6, 0, km) AS distance_km, depth, n_places,
           total_pop
    FROM (SELECT row_id, (count(*) - 1)::INT AS depth FROM chains GROUP BY row_id)
    JOIN (SELECT above AS row_id, count(*) AS n_places, sum(population)::BIGINT AS total_pop
          FROM chains GROUP BY above) USING (row_id)
    LEFT JOIN links USING (row_id)"""
