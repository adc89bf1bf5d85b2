"""Allow or block URLs using pattern rules, scaling to millions of rules.

Each rule is indexed by the literal token of its pattern that occurs in the fewest URLs. URLs are
joined to candidate rules on their tokens, and only those rules' regular expressions are evaluated.
A rule with no whole token, such as ``*casino*``, is indexed by its rarest character n-gram instead.

Patterns have the form ``host/path``. A pattern matches that host and all its subdomains when its
path is a prefix of the URL's path; a pattern without a slash matches any path. Hosts are ASCII
case-insensitive and paths are case-sensitive. ``*`` matches any characters within the host or the
path, and ``^`` matches a token boundary::

    example.com/en/         www.example.com/en/news, but not myexample.com/en/
    *^casino^*              best-casino.example.org, but not casinos.example.org
    */*^wp-login.php        that page, in any directory on any host
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    explode,
    format_string,
    least,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from placemill.functions.columns import ColumnOrName
from placemill.llm.text import lower_ascii, sanitize_text
from placemill.operators.small_tables import skew_safe_join
from placemill.storage.workspace import checkpoint, materialize

RULE_SCHEMA = "pattern string, verdict string, priority int"

_TOKEN_CHARACTER = "A-Za-z0-9"
_TOKEN_REGEX = f"[{_TOKEN_CHARACTER}]+"
# Exclude tokens adjacent to a wildcard, since they may match only part of a URL token.
_WHOLE_TOKEN_REGEX = (
    f"(?<![*{_TOKEN_CHARACTER}]){_TOKEN_REGEX}(?![*{_TOKEN_CHARACTER}])"
)
_TOKEN_BOUNDARY_REGEX = f"(?:(?<![{_TOKEN_CHARACTER}])|(?![{_TOKEN_CHARACTER}]))"
# Maximum length of a fallback n-gram. N-grams get a "*" prefix to distinguish them from tokens.
_MAX_NGRAM_LENGTH = 4
_HOST_AND_PATH_REGEX = "://([^/?#]*)([^?#]*)"


def extract_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return lower_ascii(regexp_extract(sanitize_text(url), _HOST_AND_PATH_REGEX, 1))


def extract_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(sanitize_text(url), _HOST_AND_PATH_REGEX, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    key: str = "page_id",
    url: str = "url",
    default: str = "allow",
) -> DataFrame:
    """Return each row's ``key``, ``host``, ``path``, best-matching ``pattern`` and ``verdict``.

    ``rules`` must follow ``RULE_SCHEMA``. Matching rules are ranked by highest priority, then
    longest pattern, then ``block`` over ``allow``, then the pattern that sorts last. If no rule
    matches, the pattern is null and the verdict is ``default``. Rules with a null pattern or
    verdict are ignored, and a null priority is treated as 0.

    A URL that is null or has no ``://`` gets an empty host and path. Long URLs are matched without
    truncation. Duplicate rows and null IDs are preserved. Other columns are ignored, and empty
    input produces an empty result.
    """
    urls = pages.select(
        col(key).alias("id"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    urls = materialize(urls, "urls").withColumn("address", concat("host", "path"))
    # Only generate address n-grams of the lengths that the rule index uses.
    ngram_lengths = (
        rules.filter(size(_extract_whole_tokens()) == 0)
        .select(_pattern_ngram_length())
        .distinct()
        .collect()
    )
    ngrams = [
        _extract_ngrams(col("address"), lit(length)) for (length,) in ngram_lengths
    ]
    address_tokens = concat(
        regexp_extract_all("address", lit(_TOKEN_REGEX), 0), *ngrams
    )
    tokens = urls.select(
        "address", explode(array_distinct(address_tokens)).alias("token")
    )

    precedence = struct(
        "priority", F.length("pattern"), col("verdict") == "block", "pattern", "verdict"
    )
    best_matches = (
        skew_safe_join(tokens, index_rules(rules, tokens), ["token"])
        .filter(regexp_like("address", "regex"))
        .groupBy("address")
        .agg(F.max(precedence).alias("rule"))
        .select("address", "rule.pattern", "rule.verdict")
    )
    verdict = coalesce("verdict", lit(default)).alias("verdict")
    joined = skew_safe_join(urls, best_matches, ["address"], "left")
    return joined.select(col("id").alias(key), "host", "path", "pattern", verdict)


def index_rules(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Deduplicate rules, adding each one's ``regex`` and its rarest ``token`` in ``tokens``."""
    host, path = _split_pattern()
    regex = concat(
        lit(r"(?s)^(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]*"),
        lit(r"(?=/|\z)"),
        _wildcard_to_regex(path, ".*"),
    )
    ngrams = _extract_ngrams(concat(host, path), _pattern_ngram_length())
    candidate_tokens = when(
        size(_extract_whole_tokens()) > 0, _extract_whole_tokens()
    ).otherwise(ngrams)
    rule_tokens = checkpoint(
        rules.dropna(subset=["pattern", "verdict"]).select(
            "pattern",
            "verdict",
            zeroifnull("priority").alias("priority"),
            explode(candidate_tokens).alias("token"),
        )
    )
    distinct_tokens = rule_tokens.select("token").distinct()
    token_counts = (
        skew_safe_join(tokens.select("token"), distinct_tokens, ["token"], "semi")
        .groupBy("token")
        .count()
    )
    sort_key = struct(zeroifnull("count"), -F.length("token"), "token")
    return (
        skew_safe_join(rule_tokens, token_counts, ["token"], "left")
        .groupBy("pattern", "verdict", "priority")
        .agg(min_by("token", sort_key).alias("token"))
        .withColumn("regex", regex)
    )


def _split_pattern() -> tuple[Column, Column]:
    host = lower_ascii(substring_index("pattern", "/", 1))
    return host, substr("pattern", F.length(host) + 1)


def _extract_whole_tokens() -> Column:
    host, path = _split_pattern()
    # Paths match by prefix, so treat them as ending in a wildcard.
    normalized_pattern = concat(host, lit("/"), path, lit("*"))
    return regexp_extract_all(normalized_pattern, lit(_WHOLE_TOKEN_REGEX), 0)


def _pattern_ngram_length() -> Column:
    """Return the length of the pattern's longest literal, capped at ``_MAX_NGRAM_LENGTH``.

    A length of 0 gives the empty n-gram, which matches every address.
    """
    max_literal_length = array_max(
        transform(split("pattern", "[*^]"), lambda literal: F.length(literal))
    )
    return least(max_literal_length, lit(_MAX_NGRAM_LENGTH))


def _extract_ngrams(text: Column, length: Column) -> Column:
    """Extract all wildcard-free character n-grams of ``length``, each prefixed with ``*``."""
    ngrams = regexp_extract_all(text, format_string("(?=([^*^]{%d}))", length), 1)
    return transform(ngrams, lambda ngram: concat(lit("*"), ngram))


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    with_boundaries = replace(escaped, lit("^"), lit(_TOKEN_BOUNDARY_REGEX))
    return replace(with_boundaries, lit("*"), lit(wildcard_regex))
