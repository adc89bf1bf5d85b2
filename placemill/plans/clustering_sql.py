"""Reference SQL for the clustering queries. Models are fitted by brute-force recursive CTEs."""

from placemill.plans.common_sql import (
    CITY_RECORDS,
    NORMALIZED_CITIES,
    HAS_VALID_COORDINATES,
    REGION_NAMES,
    ROW_SUM,
    with_nearest_center,
    model,
    number,
)


def _kmeans_cte(
    values_sql: str, k: str = "5", tol: float = 0, seeds: str | None = None
) -> str:
    """Build a ``WITH`` clause that clusters values ``v`` per group ``g``, in row order ``pos``.

    Defines the CTEs ``history`` (all iterations), ``labels`` (per distinct value) and ``fitted``.
    """
    default_seeds = f"SELECT g, v FROM vals QUALIFY row_number() OVER (PARTITION BY g ORDER BY pos) <= {k}"
    return f"""
    WITH RECURSIVE vals AS MATERIALIZED (
        SELECT g, v::DOUBLE AS v, count(*) AS w, min(pos) AS pos
        FROM ({values_sql}) t(g, v, pos) WHERE v IS NOT NULL GROUP BY 1, 2),
    history(g, iteration, center, n, shift) AS (
        SELECT g, 0, v, 0::BIGINT, 'inf'::DOUBLE FROM ({seeds or default_seeds}) t(g, v)
        UNION ALL (
        WITH running AS (
            SELECT g, iteration, center FROM history WHERE shift > {tol} AND iteration < 100),
        members AS (
            SELECT g, v, w, arg_min(center, (abs(v - center), center)) AS center
            FROM vals JOIN running USING (g) GROUP BY g, v, w),
        means AS (
            SELECT g, center, sum(w)::BIGINT AS n, sum(v * w) / sum(w) AS mean
            FROM members GROUP BY g, center),
        moves AS (
            SELECT g, center, n, arg_min(v, (abs(v - mean), v)) AS moved
            FROM members JOIN means USING (g, center) GROUP BY g, center, n)
        SELECT g, iteration + 1, coalesce(moved, center), coalesce(n, 0),
               max(abs(coalesce(moved, center) - center)) OVER (PARTITION BY g)
        FROM running LEFT JOIN moves USING (g, center))),
    finals AS MATERIALIZED (
        SELECT g, center, iteration AS iterations, shift <= {tol} AS converged,
               (row_number() OVER (PARTITION BY g, iteration ORDER BY center) - 1)::INT AS cluster
        FROM history QUALIFY iteration = max(iteration) OVER (PARTITION BY g)),
    labels AS MATERIALIZED (
        SELECT g, v, w, arg_min(cluster, (abs(v - center), center)) AS cluster
        FROM vals JOIN finals USING (g) GROUP BY g, v, w),
    fitted AS (
        SELECT g, cluster, center, sum(w)::BIGINT AS n, iterations, converged,
               sum(w * (v - center) * (v - center)) AS sse
        FROM finals JOIN labels USING (g, cluster) GROUP BY ALL)"""


_POPULATIONS = "SELECT 0, population, row_id FROM cities"
_MODEL_COLUMNS = "SELECT cluster, center, n, iterations, converged FROM fitted"
_LINE_POPULATIONS = (
    f"(SELECT line_id, line, {number('population')} AS v FROM {CITY_RECORDS})"
)
_LINE_SUMS = f"""(
    SELECT line_id, line, {ROW_SUM} AS v
    FROM (SELECT line_id, line, {number("population")} AS population,
                 {number("latitude")} AS latitude, {number("longitude")} AS longitude
          FROM {CITY_RECORDS}))"""

CLUSTER_POPULATION_JOB = f"""
    {_kmeans_cte(f"SELECT 0, v, line_id FROM {_LINE_POPULATIONS}")}
    SELECT line_id, line, cluster FROM {_LINE_POPULATIONS} JOIN labels USING (v)"""

CLUSTER_COLUMN_SUM_JOB = f"""
    {_kmeans_cte(f"SELECT 0, v, line_id FROM {_LINE_SUMS}", tol=0.1)}
    SELECT line_id, line, v AS column_sum, cluster FROM {_LINE_SUMS} LEFT JOIN labels USING (v)"""

WITH_ROW_SUM = f"SELECT row_id, {ROW_SUM} AS column_sum FROM cities"

SEED_CENTERS = """
    SELECT (row_number() OVER (ORDER BY center) - 1)::INT AS cluster, *
    FROM (SELECT population::DOUBLE AS center, min(row_id) AS first_row_id FROM cities
          WHERE population IS NOT NULL GROUP BY center ORDER BY first_row_id LIMIT 5)"""

ASSIGN_NEAREST = f"""
    SELECT row_id, population, cluster, center FROM {with_nearest_center("cities", "coarse", "LEFT")}"""

ASSIGN_NEAREST_CENTER = (
    f"SELECT row_id, cluster, center FROM {with_nearest_center('cities', 'fine')}"
)

UPDATE_CENTERS = f"""
    SELECT cluster, m.center AS old_center, count(v) AS n, min(member_mean) AS mean,
           coalesce(arg_min(v, (abs(v - member_mean), v)), m.center) AS center
    FROM {model("coarse")} m LEFT JOIN (
        SELECT cluster, population::DOUBLE AS v,
               avg(population) OVER (PARTITION BY cluster) AS member_mean
        FROM {with_nearest_center("cities", "coarse")}) USING (cluster)
    GROUP BY cluster, m.center"""

FIT_CLUSTERS = (
    _kmeans_cte(f"SELECT 0, latitude, row_id FROM cities WHERE {HAS_VALID_COORDINATES}")
    + _MODEL_COLUMNS
)

FIT_POPULATION_CLUSTERS = _kmeans_cte(_POPULATIONS) + _MODEL_COLUMNS

FIT_SUM_CLUSTERS = (
    _kmeans_cte(f"SELECT 0, {ROW_SUM}, row_id FROM cities", tol=0.1) + _MODEL_COLUMNS
)

LABEL_CLUSTERS = f"""
    {_kmeans_cte(_POPULATIONS)}
    SELECT row_id, population, cluster FROM cities JOIN labels ON population::DOUBLE = v"""

LABEL_SUM_CLUSTERS = f"""
    {_kmeans_cte(f"SELECT 0, {ROW_SUM}, row_id FROM cities", tol=0.1)}
    SELECT row_id, column_sum, cluster FROM ({WITH_ROW_SUM}) LEFT JOIN labels ON column_sum = v"""

RESUME_CLUSTER_FIT = f"""
    {_kmeans_cte(_POPULATIONS, seeds=f"SELECT 0, center FROM {model('coarse')}")}
    SELECT iteration,
           (row_number() OVER (PARTITION BY iteration ORDER BY center) - 1)::INT AS cluster,
           n, center
    FROM history WHERE iteration > 0"""

CLUSTER_K_SWEEP = f"""
    {_kmeans_cte("SELECT k, population, row_id FROM cities, range(2, 7) ks(k)", k="g")}
    SELECT g::INT AS k, list(center ORDER BY center) AS centers, sum(sse) AS sse, iterations,
           converged
    FROM fitted GROUP BY g, iterations, converged HAVING count(*) = g"""

HIERARCHICAL_CLUSTERS = f"""
    WITH outer_labels AS MATERIALIZED ({LABEL_CLUSTERS})
    SELECT * FROM (
        {_kmeans_cte("SELECT cluster, population, row_id FROM outer_labels")}
        SELECT row_id, g AS cluster, labels.cluster AS subcluster
        FROM outer_labels JOIN labels ON population::DOUBLE = v)"""

CLUSTERS_PER_COUNTRY = f"""
    {_kmeans_cte(f"SELECT country, population, row_id FROM {NORMALIZED_CITIES}", k="3")}
    SELECT g AS country, cluster, center, n, iterations FROM fitted"""

CLUSTER_COORDINATES = f"""
    WITH RECURSIVE spots AS MATERIALIZED (
        SELECT latitude AS x, longitude AS y, count(*) AS w, min(row_id) AS pos
        FROM cities WHERE {HAS_VALID_COORDINATES} GROUP BY ALL),
    history(iteration, c, changed) AS (
        SELECT 0, {{'x': x, 'y': y}}, true FROM (SELECT * FROM spots ORDER BY pos LIMIT 5)
        UNION ALL (
        WITH members AS (
            SELECT iteration, x, y, w,
                   arg_min(c, ((x - c.x) * (x - c.x) + (y - c.y) * (y - c.y), c)) AS c
            FROM spots, history WHERE changed AND iteration < 100 GROUP BY ALL),
        means AS (
            SELECT c, sum(x * w) / sum(w) AS mx, sum(y * w) / sum(w) AS my FROM members GROUP BY c),
        moves AS (
            SELECT iteration, c,
                   arg_min({{'x': x, 'y': y}}, ((x - mx) * (x - mx) + (y - my) * (y - my), x, y))
                       AS moved
            FROM members JOIN means USING (c) GROUP BY ALL)
        SELECT iteration + 1, moved, bool_or(moved <> c) OVER () FROM moves)),
    finals AS (SELECT * FROM history QUALIFY iteration = max(iteration) OVER ())
    SELECT (row_number() OVER (ORDER BY c) - 1)::INT AS cluster, c.x AS latitude, c.y AS longitude,
           sum(w)::BIGINT AS n, iteration AS iterations
    FROM (SELECT iteration, x, y, w,
                 arg_min(c, ((x - c.x) * (x - c.x) + (y - c.y) * (y - c.y), c)) AS c
          FROM spots, finals GROUP BY ALL)
    GROUP BY c, iteration"""

CLUSTER_PROFILES = f"""
    SELECT cluster, center, count(*) AS n, min(population) AS min_value,
           max(population) AS max_value, avg(population) AS mean, var_pop(population) AS variance,
           arg_max(city, (population, city)) FILTER (city <> '') AS top_city
    FROM {with_nearest_center("cities", "coarse")} GROUP BY ALL"""

CLUSTER_SILHOUETTES = f"""
    WITH vals AS MATERIALIZED (
        SELECT cluster, population::DOUBLE AS v, count(*) AS w
        FROM {with_nearest_center("cities", "coarse")} GROUP BY ALL),
    distances AS (
        SELECT a.*, a.cluster = b.cluster AS own,
               sum(b.w * abs(a.v - b.v)) / nullif(sum(b.w) - own::INT, 0) AS mean
        FROM vals a, vals b GROUP BY a.cluster, a.v, a.w, b.cluster),
    sides AS (
        SELECT cluster, v, w, min(mean) FILTER (own) AS a, min(mean) FILTER (NOT own) AS b
        FROM distances GROUP BY ALL)
    SELECT cluster, sum(w)::BIGINT AS n,
           sum(w * coalesce((b - a) / greatest(a, b), 0 * b)) / sum(w) AS silhouette
    FROM sides GROUP BY cluster"""

REGION_CLUSTER_MIX = f"""
    SELECT *, n / sum(n) OVER (PARTITION BY country, region_code) AS share
    FROM (SELECT country, region_code, region_name, cluster, count(*) AS n
          FROM {with_nearest_center(NORMALIZED_CITIES, "coarse")} JOIN {REGION_NAMES} USING (country, region_code)
          GROUP BY ALL)"""

COMPARE_CENTER_MODELS = """
    WITH models AS (SELECT DISTINCT model_name, center FROM centers WHERE isfinite(center)),
    nearest AS (
        SELECT model_name, v, w, arg_min(center, (abs(v - center), center)) AS center
        FROM models, (SELECT population::DOUBLE AS v, count(*) AS w FROM cities
                      WHERE population IS NOT NULL GROUP BY v)
        GROUP BY ALL)
    SELECT model_name, count(DISTINCT center)::INT AS k,
           (count(DISTINCT center) FILTER (v IS NOT NULL))::INT AS n_used,
           sum(w * (v - center) * (v - center)) AS sse,
           sum(w * abs(v - center)) / sum(w) AS mean_error, max(abs(v - center)) AS max_error
    FROM models LEFT JOIN nearest USING (model_name, center) GROUP BY model_name"""
