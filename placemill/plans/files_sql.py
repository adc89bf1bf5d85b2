"""Reference SQL for the expected results of the file queries."""

from placemill.plans.common_sql import REGION_NAMES, with_normalized_keys, typed_records

_FILE_LINES = r"""(
    SELECT file_id, generate_subscripts(lines, 1) AS line_index,
           rtrim(unnest(lines), chr(13) || chr(10)) AS line
    FROM (SELECT file_id, regexp_extract_all(file_text, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+') AS lines
          FROM source_files))"""


def _sanitize_text(column: str, sep: str) -> str:
    return rf"coalesce(regexp_replace({column}, '[{sep}\r\n]', ' ', 'g'), '')"


def _format_coordinate(column: str) -> str:
    formatted = f"regexp_replace(printf('%.7f', {column}), '^-0[.]0+$', '0.0000000')"
    return f"CASE WHEN isfinite({column}) THEN {formatted} ELSE '' END"


COMPACT_FILE_TREE = f"SELECT line, count(*) AS n FROM {_FILE_LINES} GROUP BY line"

COMPACT_FILES = """
    SELECT count(*) AS n_lines, coalesce(sum(strlen(line) + 1), 0)::BIGINT AS n_bytes
    FROM city_lines"""

MERGE_FILES_IN_ORDER = f"""
    SELECT row_number() OVER (ORDER BY file_id, line_index) AS line_no, file_id, line
    FROM {_FILE_LINES}"""

SMALL_FILES_TO_REGION_TOTALS = f"""
    SELECT country, region_code, region_name, count(*) AS n_cities,
           count(DISTINCT file_id) AS n_files, sum(population)::BIGINT AS total_pop
    FROM {with_normalized_keys(typed_records(_FILE_LINES))} LEFT JOIN {REGION_NAMES} USING (country, region_code)
    WHERE population >= 1 GROUP BY ALL"""

EXPORT_DELIMITED = f"""
    SELECT row_id, concat_ws(',', {_sanitize_text("country", ",")}, {_sanitize_text("city", ",")},
        {_sanitize_text("accent_city", ",")}, {_sanitize_text("region_code", ",")}, coalesce(population::VARCHAR, ''),
        {_format_coordinate("latitude")}, {_format_coordinate("longitude")}) AS line
    FROM cities"""

FORMAT_LINES = f"""
    SELECT row_id, concat(city, ',', {_format_coordinate("latitude")}, ',', {_format_coordinate("longitude")},
                          chr(9), population) AS line
    FROM cities"""

WRITE_DELIMITED = f"""
    SELECT concat(row_id, chr(9), {_sanitize_text("city", chr(9))}, chr(9), population) AS line
    FROM cities"""
