"""Tests for cross-entropy difference scoring."""

import re
from collections import Counter
from math import log2

import pytest

from placemill.llm import queries
from placemill.llm.cross_entropy import cross_entropy_difference
from tests.helpers import recorded_plans, rows
from tests.llm.corpora import prose

DOCUMENT_SCHEMA = "doc_id bigint, text string, chosen boolean"


def leave_one_out_losses(documents, order, smoothing):
    """Return each document's token count and losses, retraining both models with it held out."""
    tokenized = [re.findall(r"\w+", (text or "").lower()) for _, text, _ in documents]
    target_ids = [doc_id for doc_id, _, is_target in documents if is_target]
    vocabulary = {
        w
        for w, n in Counter(
            w for doc_id in target_ids for w in tokenized[doc_id]
        ).items()
        if n > 1
    }
    tokenized = [
        ["."] * order + [w if w in vocabulary else "?" for w in tokens] + ["."]
        for tokens in tokenized
    ]
    doc_ngrams = [
        [tuple(t[i - order + 1 : i + 1]) for i in range(order, len(t))]
        for t in tokenized
    ]

    def compute_loss(doc_id, train_ids):
        scale = sum(len(doc_ngrams[n]) for n in target_ids) / sum(
            len(doc_ngrams[n]) for n in train_ids
        )
        train_ngrams = [
            g[start:]
            for n in train_ids
            if n != doc_id
            for g in doc_ngrams[n]
            for start in range(order)
        ]
        ngram_counts = Counter(train_ngrams)
        context_counts = Counter(ngram[:-1] for ngram in train_ngrams)
        bits = 0
        for full_ngram in doc_ngrams[doc_id]:
            probability = 1 / (len(vocabulary) + 2)
            for ngram in (full_ngram[-length:] for length in range(1, order + 1)):
                probability = scale * ngram_counts[ngram] + smoothing * probability
                probability /= scale * context_counts[ngram[:-1]] + smoothing
            bits -= log2(probability)
        return bits / len(doc_ngrams[doc_id])

    return [
        (
            len(ngrams),
            compute_loss(n, target_ids),
            compute_loss(n, range(len(tokenized))),
        )
        for n, ngrams in enumerate(doc_ngrams)
    ]


@pytest.mark.parametrize("order, fan_out", [(1, 5), (2, 4), (3, 100)])
def test_losses_match_brute_force_for_any_fan_out(table, as_if_large, order, fan_out):
    doc_texts = [prose(n, 40, "aa" if n % 2 else "cc") for n in range(40)] + [
        None,
        "",
        prose(1, 40),
    ]
    documents = [
        (n, text, [True, False, None][n % 3]) for n, text in enumerate(doc_texts)
    ]
    docs_df = table(DOCUMENT_SCHEMA, documents).repartition(5)
    settings = {"order": order, "smoothing": 3, "shard_ngrams": 90, "fan_out": fan_out}
    scored_rows = rows(cross_entropy_difference(docs_df, "chosen", **settings))
    for row, expected in zip(
        scored_rows, leave_one_out_losses(documents, order, 3), strict=True
    ):
        assert row[2:] == pytest.approx((*expected, expected[1] - expected[2]))


@pytest.mark.parametrize("order", [1, 3])
def test_small_windows_and_target_id_table_match_brute_force(table, as_if_large, order):
    doc_texts = [
        *(prose(n % 9, 3 * n) for n in range(14)),
        None,
        " " * 99 + "ka" + ", " * 50 + "lo",
    ]
    documents = [(n, text, n % 2 == 1) for n, text in enumerate(doc_texts)]
    target_ids_df = table("doc_id bigint", [(n,) for n in (*range(1, 99, 2), 1, None)])
    docs_df = table(DOCUMENT_SCHEMA, documents)
    settings = {"order": order, "smoothing": 3}
    scored_rows = rows(
        cross_entropy_difference(docs_df, target_ids_df, window_bytes=25, **settings)
    )
    for row, expected in zip(
        scored_rows, leave_one_out_losses(documents, order, 3), strict=True
    ):
        assert row[1] == row[0] % 2 and row[2:5] == pytest.approx(expected)


def test_texts_are_scanned_once_without_shuffle(spark, awkward_corpus, as_if_large):
    with recorded_plans() as plans:
        queries.quality_likeness(spark, awkward_corpus).collect()
    (scan_plan,) = [plan for plan in plans if "text#" in plan]
    assert "Exchange" not in scan_plan


def test_large_target_vocabulary_keeps_every_repeated_word(table):
    long_text = " ".join(f"w{n}" for n in range(2**20 + 1000))
    documents = [
        (0, long_text, True),
        (1, f"{long_text} once", True),
        (2, "w7 w8 w3 once never", False),
    ]
    scored_rows = rows(
        cross_entropy_difference(table(DOCUMENT_SCHEMA, documents), "chosen")
    )
    for row, expected in zip(
        scored_rows, leave_one_out_losses(documents, 2, 1000), strict=True
    ):
        assert row[2:5] == pytest.approx(expected)


def test_hashed_ngrams_match_brute_force(table, monkeypatch):
    monkeypatch.setattr("placemill.llm.cross_entropy._MAX_NGRAM", 1000)
    documents = [(n, prose(n % 25, 40), n % 2 == 0) for n in range(30)]
    settings = {"order": 3, "smoothing": 3, "shard_ngrams": 500, "fan_out": 4}
    scored_rows = rows(
        cross_entropy_difference(
            table(DOCUMENT_SCHEMA, documents), "chosen", **settings
        )
    )
    for row, expected in zip(
        scored_rows, leave_one_out_losses(documents, 3, 3), strict=True
    ):
        assert row[2:5] == pytest.approx(expected)


def test_unseen_in_domain_documents_score_lowest(table):
    documents = [
        (n, prose(n, 200, "aa" if n < 60 else "bb"), n < 30) for n in range(120)
    ]
    scored_df = cross_entropy_difference(table(DOCUMENT_SCHEMA, documents), "chosen")
    scores = [row[-1] for row in rows(scored_df)]
    assert max(scores[30:60]) < 0 < min(scores[60:])


def test_scores_are_zero_when_target_is_empty(table):
    docs_df = table(DOCUMENT_SCHEMA, [(1, "some words", False), (2, None, None)])
    scored_df = cross_entropy_difference(docs_df, "chosen")
    assert rows(scored_df.select("n_tokens", "score")) == [(1, 0), (3, 0)]
