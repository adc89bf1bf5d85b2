"""URL rules. All addresses are made up for the tests."""

import random
from fnmatch import fnmatchcase

import pytest

from placemill.llm import queries
from placemill.llm.url_rules import RULE_SCHEMA, index_rules, apply_url_rules
from tests.helpers import sort_nulls_first, rows
from tests.llm.corpora import make_edge_case_rows


@pytest.fixture
def decide(table):
    """Return a function that applies rules and returns each URL's matched pattern and verdict."""

    def run(urls, rules):
        pages = table("page_id bigint, url string", enumerate(urls))
        return [
            row[3:] for row in rows(apply_url_rules(pages, table(RULE_SCHEMA, rules)))
        ]

    return run


def test_wildcards_boundaries_and_literal_punctuation(decide):
    expected = {
        "http://best-casino.example.org/": "*^casino^*",
        "http://casinos.example.org/casino": None,
        "http://a.b/x/wp-login.php?next": "*/*^wp-login.php",
        "http://a.b/x/wp-loginXphp": None,
        "http://cdn.ADS.test": "Ads.test",
        "http://roads.test/": None,
        "http://ads.test.org/": None,
        "http://a.b/c++(1)[2]\\$/more": "a.b/c++(1)[2]\\$",
        "http://x.y/download2": "x.y/down",
    }
    rules = [(pattern, "block", None) for pattern in expected.values()]
    assert [pattern for pattern, _ in decide(expected, rules)] == list(
        expected.values()
    )


def test_rule_precedence_is_priority_then_length_then_block(decide):
    rules = [("a.org/x/y", "allow", 0), ("a.org/x", "block", 0), ("org/z", "allow", 1)]
    rules += [
        ("a.org/z/long", "block", 0),
        ("b.org", "allow", 0),
        ("b.org", "block", 0),
    ]
    rules += [("b.org", "block", 0), ("c.org", None, 9)]
    urls = [
        "x://a.org/x/y",
        "x://a.org/x",
        "x://a.org/z/long",
        "x://b.org",
        "x://c.org",
        None,
    ]
    verdicts = [verdict for _, verdict in decide(urls, rules)]
    assert verdicts == ["allow", "block", "allow", "block", "allow", "allow"]
    assert decide(urls[:1], []) == [(None, "allow")]


def test_indexes_rules_by_rarest_full_token_with_ngram_fallback(table):
    tokens = table(
        "token string", [("com",)] * 5 + [("en",)] * 3 + [("shop",), ("*casi",)]
    )
    patterns = ("shop.com/en/", "*shop.com/en", "*a*/b", "*Casin*", "*")
    rules = [(pattern, "block", 0) for pattern in patterns]
    index = index_rules(table(RULE_SCHEMA, rules), tokens)
    assert rows(index.select("pattern", "token")) == [
        ("*", "*"),
        ("*Casin*", "*asin"),
        ("*a*/b", "*/b"),
        ("*shop.com/en", "com"),
        ("shop.com/en/", "shop"),
    ]


def test_rules_without_a_full_token_still_match(decide):
    expected = {
        "x://myCasinos.org": "*casino*",
        "x://a/\U0001f600é": "*/*\U0001f600é",
        None: "*",
    }
    rules = [(pattern, "block", 0) for pattern in expected.values()]
    assert [pattern for pattern, _ in decide(expected, rules)] == list(
        expected.values()
    )


def test_site_rules_match_plain_string_comparisons(spark, awkward_corpus):
    expected = []
    for page_id, url, _ in make_edge_case_rows()["pages"]:
        address = (url or "").partition("://")[2].partition("?")[0].partition("#")[0]
        host, slash, rest = address.partition("/")
        host, path = host.encode().lower().decode(), slash + rest
        matches = [
            rule
            for rule in queries.SITE_RULES
            for domain, _, path_prefix in [rule.partition("/")]
            if f".{host}".endswith(f".{domain}") and path.startswith(f"/{path_prefix}")
        ]
        rule = max(matches, key=len, default=None)
        expected.append((page_id, host, path, rule, queries.SITE_RULES.get(rule)))
    actual = rows(queries.url_verdicts(spark, awkward_corpus))
    assert [(*row[:4], row[3] and row[4]) for row in actual] == sort_nulls_first(
        expected
    )


def test_index_lookup_misses_no_matches(decide, as_if_large):
    rng = random.Random(1)

    def join_random(parts, separator):
        return separator.join(rng.choices(parts, k=rng.randint(1, 3)))

    literals = ["a", "ab", "b-a", "c", "d"]
    globs = [*literals, *literals, "a*", "*b"]
    patterns = {
        (f"{join_random(globs, '.')}.{rng.choice(globs)}", join_random(globs, "/"))
        for _ in range(200)
    }
    urls = [
        (join_random(literals, "."), join_random(literals, "/")) for _ in range(400)
    ]

    def find_longest_match(host, path):
        matches = [
            f"{domain}/{path_prefix}"
            for domain, path_prefix in patterns
            if fnmatchcase(f".{host}", f"*.{domain}")
            and fnmatchcase(path, f"{path_prefix}*")
        ]
        return max(matches, key=lambda pattern: (len(pattern), pattern), default=None)

    rules = [("/".join(pattern), "block", 0) for pattern in patterns]
    actual = [
        pattern for pattern, _ in decide([f"x://{h}/{p}" for h, p in urls], rules)
    ]
    assert actual == [find_longest_match(*url) for url in urls]
    assert 30 < actual.count(None) < 370
