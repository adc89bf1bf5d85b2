"""Tests for license scanning."""

import random
import re
from difflib import SequenceMatcher

import pytest

from placemill.llm import queries
from placemill.llm.license_templates import NOTICES, LicenseTemplate
from placemill.llm.licenses import scan_licenses
from tests.helpers import sort_nulls_first, rows
from tests.llm.brute_force import load_documents
from tests.llm.corpora import prose

LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def collect_spans(scanned):
    return [
        [(span.label, *span[:2], span.similarity) for span in row[2]]
        for row in rows(scanned)
    ]


@pytest.mark.parametrize("corpus", ["sample_corpus", "awkward_corpus"])
def test_base_phrases_match_brute_force_search(request, spark, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    expected = []
    for doc_id, text in load_documents(corpus_dir):
        words = re.findall(
            "[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
        )
        matches = {
            pos: label
            for phrase, label in LICENSE_PHRASES.items()
            for pos in range(len(words))
            if words[pos : pos + phrase.count(" ") + 1] == phrase.split()
        }
        bounds = min(matches, default=None), max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        expected.append((doc_id, len(words), len(matches), *bounds, labels))
    assert rows(
        queries.license_labels(spark, corpus_dir).drop("labels", "score")
    ) == sort_nulls_first(expected)


def test_each_exact_phrase_occurrence_is_a_separate_span(texts, as_if_large):
    near_misses = ["general public x public license", "émit license"]
    docs = texts(["MIT license,mit\nLICENSE mit", *near_misses])
    assert collect_spans(scan_licenses(docs.union(docs))) == [
        *[[("mit", 0, 1, 1.0), ("mit", 2, 3, 1.0)]] * 2,
        *[[]] * 4,
    ]


def test_finds_edited_notice_across_adjacent_diagonals(texts):
    words = NOTICES[3].text.split()
    edited = [*words[:10], "by", "Some", "Company", *words[10:20], *words[22:]]
    split_notice = [*words[:20], prose(1, 50), *words[20:]]
    docs = [prose(2, 30_000), *edited], split_notice, sorted(words), words + words
    (span,), split_spans, shuffled_spans, repeated_spans = collect_spans(
        scan_licenses(texts(map(" ".join, docs)))
    )
    assert span == ("bsd", 30_000, 30_000 + len(words), (len(words) - 2) / len(edited))
    assert split_spans == shuffled_spans == []
    assert [span[1] for span in repeated_spans] == [0, len(words)]


def test_notice_spans_match_difflib_word_alignment(texts):
    rng, docs, expected = random.Random(1), [], []
    for notice in NOTICES:
        words = re.findall("[0-9a-z]+", notice.text.lower())
        docs.append(words * 2)
        expected.append(
            [(notice.label, pos, pos + len(words) - 1, 1.0) for pos in (0, len(words))]
        )
        for _ in range(5):
            pos, num_deleted = rng.randrange(5, len(words) - 8), rng.randrange(4)
            inserted = ["y"] * rng.randrange(4)
            docs.append(
                ["x", *words[:pos], *inserted, *words[pos + num_deleted :], "z"]
            )
            blocks = SequenceMatcher(
                None, docs[-1], words, autojunk=False
            ).get_matching_blocks()[:-1]
            start = blocks[0].a
            stop = blocks[-1].a + blocks[-1].size
            similarity = sum(block.size for block in blocks) / max(
                stop - start, len(words)
            )
            expected.append([(notice.label, start, stop - 1, similarity)])
    assert collect_spans(scan_licenses(texts(map(" ".join, docs)), NOTICES)) == expected


def test_custom_templates_and_ngram_sizes(texts):
    templates = [LicenseTemplate("own", "a b c d")]
    scanned = scan_licenses(texts(["x A b c d", "a b"]), templates, k=3)
    assert collect_spans(scanned) == [[("own", 1, 4, 1)], []]
    with pytest.raises(ValueError):
        scan_licenses(texts([]), templates, k=5)
