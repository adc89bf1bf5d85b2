"""DuckDB equivalents of the queries in :mod:`placemill.llm.queries` that SQL can express."""

from string import ascii_lowercase, ascii_uppercase

_ASCII_LOWER_ARGS = f"'{ascii_uppercase}', '{ascii_lowercase}'"

URL_VERDICTS = f"""
WITH urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_ASCII_LOWER_ARGS}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules (site, folder, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), judged AS (
    SELECT *,
        (SELECT arg_max(site || folder, length(site || folder)) FROM rules
         WHERE ends_with('.' || host, '.' || site) AND starts_with(path, folder)) AS rule,
        (SELECT '*^' || arg_max(word, (length(word), word)) || '^*'
         FROM unnest(['adult', 'casino', 'pills', 'porn', 'spam', 'xxx']) AS spam (word)
         WHERE list_contains(regexp_extract_all(host, '[a-z0-9]+'), word)) AS mark
    FROM urls
)
SELECT page_id, host, path, rule,
    coalesce(verdict, if(mark IS NULL, 'allow', 'block')) AS verdict,
    coalesce(rule, mark) AS pattern
FROM judged LEFT JOIN rules ON rule = site || folder
"""

EXACT_DUPLICATES = f"""
WITH texts AS (SELECT doc_id, translate(coalesce(text, ''), {_ASCII_LOWER_ARGS}) AS content FROM documents)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(content) AS text_sha256
FROM texts
WINDOW copies AS (PARTITION BY content)
"""

SIMILAR_EMBEDDINGS = """
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS node, vec_id, embedding::DOUBLE[] AS v FROM embeddings
), usable AS MATERIALIZED (
    SELECT * FROM vectors
    WHERE list_count(v) = len(v) AND list_bool_and([isfinite(x) FOR x IN v])
        AND list_bool_or([x <> 0 FOR x IN v])
), links AS MATERIALIZED (
    SELECT a.node, b.node AS other FROM usable a, usable b
    WHERE a.node <> b.node
        AND CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.9 END
), reached (node, id) AS (
    SELECT node, vec_id FROM vectors
    UNION
    SELECT links.other, reached.id FROM reached JOIN links USING (node)
)
SELECT vec_id,
    (SELECT count(*) FROM links WHERE links.node = vectors.node) AS n_links,
    least_id AS component_id, vec_id IS NOT DISTINCT FROM least_id AS kept
FROM vectors JOIN (SELECT node, min(id) AS least_id FROM reached GROUP BY node) USING (node)
"""

INFILLING_SAMPLES = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, length(whole) AS n,
        sha256(concat('1:', doc_id)) AS digest,
        [('0x' || digest[8 * i + 1:8 * i + 8])::BIGINT FOR i IN range(4)] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a,
        greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
        CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
             WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
    if(form = 'plain', NULL, a) AS prefix_chars, if(form = 'plain', NULL, b - a) AS middle_chars,
    sha256(CASE form
        WHEN 'psm' THEN concat('<P>', whole[:a], '<S>', whole[b + 1:], '<M>', whole[a + 1:b])
        WHEN 'spm' THEN concat('<S>', whole[b + 1:], '<P>', whole[:a], '<M>', whole[a + 1:b])
        ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
"""

_INTEGER_VECTORS = """(
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE list_count(embedding) = len(embedding)
        AND len([x FOR x IN embedding IF NOT isfinite(x)]) = 0)"""

BEST_MATCHES = f"""
WITH vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS node, vec_id, v || [0] AS v FROM {_INTEGER_VECTORS}
), scored AS (
    SELECT q.node, q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON len(q.v) = len(c.v) AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY node ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""


def _assign_centroids_sql(codebooks: str) -> str:
    return f"""(
    SELECT *, list_sum([(x[i] - c[i]) ** 2 FOR i IN range(1, len(x) + 1)]) AS squared
    FROM parts JOIN {codebooks} USING (part)
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY squared, entry) = 1)"""


def _update_centroids_sql(codebooks: str) -> str:
    return f"""(
    SELECT part, entry, list(coalesce(mean, old) ORDER BY i) AS c
    FROM (SELECT part, entry, generate_subscripts(c, 1) AS i, unnest(c) AS old FROM {codebooks})
    LEFT JOIN (
        SELECT part, entry, i, floor(sum(x[i]) / count(*)) AS mean
        FROM (SELECT *, generate_subscripts(x, 1) AS i FROM {_assign_centroids_sql(codebooks)}) GROUP BY ALL
    ) USING (part, entry, i)
    GROUP BY ALL)"""


# Assumes unique ids and that all vectors have the same dimension, a multiple of 16.
COMPRESSED_EMBEDDINGS = f"""
WITH parts AS MATERIALIZED (
    SELECT vec_id, label, part, v[part * len(v) // 16 + 1:(part + 1) * len(v) // 16] AS x
    FROM {_INTEGER_VECTORS}, range(16) AS positions (part)
), seeds AS MATERIALIZED (
    SELECT part, row_number() OVER (PARTITION BY part ORDER BY vec_id) - 1 AS entry, x AS c
    FROM parts QUALIFY entry < 64
), halfway AS MATERIALIZED {_update_centroids_sql("seeds")}, fitted AS MATERIALIZED {_update_centroids_sql("halfway")}
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
    sum(squared)::BIGINT AS error,
    (sum(sum(squared)) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(array_to_string(c::BIGINT[], ','), ',' ORDER BY part, entry))
     FROM fitted) AS codebooks_sha256
FROM {_assign_centroids_sql("fitted")} GROUP BY vec_id, label
"""
