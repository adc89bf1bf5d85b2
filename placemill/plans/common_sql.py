"""SQL fragments shared by the reference queries."""


def parse_integer(expr: str) -> str:
    """Return SQL that parses a string as a 64-bit integer, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


def number(expr: str) -> str:
    """Return SQL that parses a string as a finite double, or null if invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"TRY_CAST({expr} AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{pattern}') AND isfinite({value}), {value}, NULL)"


def folded(expr: str) -> str:
    """Return SQL that uppercases a key column. DuckDB's ``upper`` doesn't expand a sharp s."""
    return f"upper(replace(coalesce({expr}, ''), 'ß', 'SS'))"


def with_fields(lines_table: str) -> str:
    """Return a subquery that splits each line into a list column ``f`` of its fields."""
    return f"""(
        SELECT *, coalesce(string_split(nullif(rtrim(line, ','), ''), ','), []) AS f
        FROM {lines_table})"""


def city_records(lines_table: str) -> str:
    """Return a subquery that parses raw lines into city records with string fields."""
    return f"""(
        SELECT *, f[1] AS country, f[2] AS city, f[3] AS accent_city, f[4] AS region_code,
               f[5] AS population, f[6] AS latitude, f[7] AS longitude
        FROM {with_fields(lines_table)} WHERE len(f) >= 7 AND f[4] <> 'Region')"""


def typed_records(lines_table: str) -> str:
    """Return the :func:`city_records` subquery with the three numeric fields parsed."""
    return f"""(
        SELECT * REPLACE ({parse_integer("population")} AS population, {number("latitude")} AS latitude,
                          {number("longitude")} AS longitude)
        FROM {city_records(lines_table)})"""


def with_normalized_keys(table: str, fold_code: bool = True) -> str:
    """Return a subquery that uppercases the country and, if ``fold_code``, the region code."""
    region_code_expr = (
        folded("region_code") if fold_code else "coalesce(region_code, '')"
    )
    return f"""(
        SELECT * REPLACE ({folded("country")} AS country, {region_code_expr} AS region_code) FROM {table})"""


def bucket(base: float) -> str:
    """Return SQL for the logarithmic bucket of ``population``."""
    return f"floor(pow({base}::DOUBLE, 1 + floor(ln(population) / ln({base}::DOUBLE))))::BIGINT"


def bucket_stats(table: str, base: float) -> str:
    """Return a query for the count, integer average, max and min per :func:`bucket`."""
    return f"""
        SELECT {bucket(base)} AS bucket, count(*) AS n,
               (sum(population) // count(*))::BIGINT AS avg_value,
               max(population) AS max_value, min(population) AS min_value
        FROM {table} WHERE population >= 1 GROUP BY ALL"""


def summary(expr: str, sum_type: str) -> str:
    """Return SQL for the count, min, max, sum, mean and variance of an expression."""
    return f"""
        count({expr}) AS n, min({expr}) AS min_value, max({expr}) AS max_value,
        sum({expr})::{sum_type} AS sum_value, avg({expr}) AS mean, var_pop({expr}) AS variance"""


def top_k_cities(table: str, k: int) -> str:
    """Return a query for the top ``k`` distinct (population, city) pairs and their ranks."""
    return f"""
        SELECT (row_number() OVER (ORDER BY population DESC, city DESC))::INT AS rank, *
        FROM (SELECT DISTINCT city, population FROM {table} WHERE population >= 1 AND city <> '')
        QUALIFY rank <= {k}"""


def model(model_name: str) -> str:
    """Return a subquery for the centers of a stored model and their cluster IDs."""
    return f"""(
        SELECT (row_number() OVER (ORDER BY center) - 1)::INT AS cluster, center
        FROM (SELECT DISTINCT center FROM centers
              WHERE model_name = '{model_name}' AND isfinite(center)))"""


def with_nearest_center(table: str, model_name: str, how: str = "INNER") -> str:
    """Return a subquery adding the model's ``cluster`` and ``center`` nearest to ``population``."""
    return f"""(
        SELECT * FROM {table} {how} JOIN (
            SELECT population, cluster, center
            FROM (SELECT DISTINCT population FROM {table}), {model(model_name)}
            QUALIFY row_number() OVER (
                PARTITION BY population ORDER BY abs(population - center), center) = 1
        ) USING (population))"""


CITY_RECORDS = city_records("city_lines")
TYPED_RECORDS = typed_records("city_lines")
NORMALIZED_CITIES = with_normalized_keys("cities")

REGION_RECORDS = f"""(
    SELECT f[1] AS country, f[2] AS region_code, f[3] AS region_name
    FROM {with_fields("region_lines")} WHERE len(f) >= 3)"""

REGION_NAMES = f"""(
    SELECT country, region_code, min(nullif(region_name, '')) AS region_name
    FROM {with_normalized_keys("regions")} GROUP BY ALL)"""

LATEST_UPDATES = """(
    SELECT * FROM city_updates
    QUALIFY row_number() OVER (
        PARTITION BY row_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1)"""

REVISED_CITIES = f"""(
    SELECT *, NULL::BIGINT AS update_id FROM cities ANTI JOIN city_updates USING (row_id)
    UNION ALL
    SELECT row_id, country, city, accent_city, region_code, population, latitude, longitude,
           update_id
    FROM {LATEST_UPDATES} WHERE NOT is_deleted)"""

# DuckDB can evaluate a range predicate from Parquet statistics, which ignore NaN.
HAS_VALID_COORDINATES = (
    "isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180"
)
DIGIT_DECADE = "(length(population::VARCHAR) - 1)::INT"
ROW_SUM = """CASE WHEN isfinite(population::DOUBLE + latitude + longitude)
    THEN population::DOUBLE + latitude + longitude END"""

POPULATION_COUNTERS = """
    count(*) FILTER (population >= 1) AS nb_pop,
    coalesce(sum(population) FILTER (population >= 1), 0)::BIGINT AS total_pop"""

COUNTERS = f"count(*) FILTER (city <> '') AS nb_cities, {POPULATION_COUNTERS}"
