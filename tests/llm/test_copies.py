"""Tests for exact deduplication and SimHash near-duplicate detection."""

import random
from hashlib import sha256
from itertools import combinations

import pytest

from placemill.llm import exact_copies, queries, simhash
from tests.brute_force import components
from tests.helpers import executed_plan, sort_nulls_first, rows
from tests.llm import brute_force
from tests.llm.corpora import prose


def test_exact_dedup_keeps_min_id_and_is_case_sensitive_by_default(texts):
    result_df = exact_copies.find_exact_copies(texts(["a", "A", "a", None, ""]))
    assert rows(result_df.drop("text_sha256")) == [
        (0, 0, 2, True),
        (1, 1, 1, True),
        (2, 0, 2, False),
        (3, 3, 2, True),
        (4, 3, 2, False),
    ]


@pytest.mark.parametrize("corpus", ["sample_corpus", "awkward_corpus"])
def test_exact_duplicates_match_in_memory_grouping(request, spark, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    groups = {}
    expected = []
    for doc_id, text in brute_force.load_documents(corpus_dir):
        groups.setdefault((text or "").encode().lower(), []).append(doc_id)
    for content, ids in groups.items():
        max_id, digest = (
            max(set(ids) - {None}, default=None),
            sha256(content).hexdigest(),
        )
        expected += [
            (doc_id, max_id, len(ids), doc_id == max_id, digest) for doc_id in ids
        ]
    assert rows(queries.exact_copies(spark, corpus_dir)) == sort_nulls_first(expected)


def test_hash_collisions_do_not_merge_distinct_texts(texts, monkeypatch):
    monkeypatch.setattr(exact_copies, "HASH_DIGITS", 1)
    docs_df = texts([str(doc_id % 100) for doc_id in range(150)])
    result_df = exact_copies.find_exact_copies(docs_df).select(
        "doc_id", "keep_id", "group_size"
    )
    assert rows(result_df) == [
        (n, n % 100, 2 if n % 100 < 50 else 1) for n in range(150)
    ]
    assert rows(exact_copies.drop_exact_copies(docs_df)) == [
        (n, str(n)) for n in range(100)
    ]


@pytest.mark.parametrize(
    "drop", [exact_copies.drop_exact_copies, simhash.drop_near_copies]
)
def test_dedup_keeps_exactly_one_row_per_group(table, as_if_large, drop):
    a, b, c, d = map(prose, range(4))
    documents = [
        (1, a),
        (1, a),
        (2, a),
        (None, a),
        (2, b),
        (None, c),
        (None, c),
        (None, d),
        (3, None),
    ]
    documents += [(4, "")] + [(doc_id, a) for doc_id in range(10, 500)]
    deduped_df = drop(table("doc_id bigint, text string", documents))
    assert rows(deduped_df) == sort_nulls_first(
        [(1, a), (2, b), (None, c), (None, d), (3, None)]
    )


@pytest.mark.parametrize(
    "drop", [exact_copies.drop_exact_copies, simhash.drop_near_copies]
)
def test_dedup_uses_single_join_when_ids_are_unique(texts, as_if_large, drop):
    deduped_df = drop(texts([prose(doc_id % 3) for doc_id in range(9)]))
    assert executed_plan(deduped_df).count("SortMergeJoin") == 1
    assert rows(deduped_df) == [(doc_id, prose(doc_id)) for doc_id in range(3)]


@pytest.mark.parametrize("corpus", ["sample_corpus", "awkward_corpus"])
def test_near_duplicates_match_brute_force(request, spark, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    doc_fingerprints = [
        (n, brute_force.simhash(text))
        for n, text in brute_force.load_documents(corpus_dir)
    ]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    edges = [
        (a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 2
    ]
    groups = components(fingerprints, edges)

    def get_min_doc_id(fingerprint):
        return min(
            {n for n, other in doc_fingerprints if other in groups[fingerprint]}
            - {None},
            default=None,
        )

    expected = [
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    ]
    assert rows(
        queries.near_copies(spark, corpus_dir).drop("group_size", "kept")
    ) == sort_nulls_first(expected)


def test_long_texts_differing_by_one_word_are_near_duplicates(texts):
    text = prose(1, 50_000)
    result_df = simhash.find_near_copies(
        texts([prose(2, 50_000), f"{text} more", text.upper()])
    )
    assert rows(result_df.select("doc_id", "component_id")) == [(0, 0), (1, 1), (2, 1)]


@pytest.mark.parametrize(
    "distance, bucket", [(0, 256), (1, 2), (2, 256), (2, 3), (3, 1), (4, 8)]
)
def test_multi_index_search_finds_every_pair(table, monkeypatch, distance, bucket):
    monkeypatch.setattr(simhash, "MAX_BUCKET", bucket)
    rng = random.Random(distance)
    flippable_bits = [0, 3, 7, 8, 15, 16, 24, 31, 32, 33, 40, 47, 48, 62, 63]
    fingerprints = {
        base ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(5)))
        for base in (0, rng.getrandbits(64))
        for _ in range(150)
    }
    fingerprints_df = table(
        "value bigint", [(value - (value >> 63 << 64),) for value in fingerprints]
    )
    pairs = simhash.find_hamming_pairs(fingerprints_df, distance).collect()
    assert {frozenset(value % 2**64 for value in pair) for pair in pairs} == {
        frozenset([a, b])
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    }
