"""Tests that windowed processing of long texts preserves results and uses bounded memory."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from placemill.llm import language, simhash, token_blocks, toxicity
from placemill.llm.hashing import hash_ranges
from placemill.llm.text import split_words, iter_text_windows
from tests.helpers import rows
from tests.llm import brute_force, corpora

WINDOW = 1 << 16


@pytest.fixture(scope="module")
def model(labelled):
    return language.fit_language_model(labelled)


def words_in(texts: pa.Array) -> list[str]:
    words = split_words(texts, "LMN")
    return words.vocabulary.take(words.codes).to_pylist()


@given(st.text("ab1 \n,ö日。\u0301\U0001f600", max_size=40), st.integers(1, 12))
def test_windows_cover_full_text_without_splitting_words(text, window_size):
    text_array = pa.array(["before", text])[1:]
    windows = list(iter_text_windows(text_array, window_size))
    assert "".join(window[0].as_py() for window in windows) == text
    assert sum(map(words_in, windows), []) == words_in(text_array)


def test_hash_ranges_matches_xxhash_for_all_lengths():
    data = np.random.default_rng(1).integers(0, 256, 300, np.uint8)
    sizes = np.arange(150)
    expected = [xxhash.xxh64_intdigest(data[size : 2 * size], 42) for size in sizes]
    assert hash_ranges(data, sizes, 2 * sizes, seed=42).tolist() == expected


@given(
    st.lists(st.text("aBé, \t\r\x1c\x85", max_size=40), min_size=1), st.integers(1, 9)
)
def test_fingerprints_with_small_windows_match_brute_force(texts, window_size):
    fingerprints = simhash._compute_fingerprints(
        pa.array(texts), 3, window_size
    ).to_pylist()
    assert [value % 2**64 for value in fingerprints] == list(
        map(brute_force.simhash, texts)
    )


def test_scores_with_small_windows_match_full_text_scores(texts, model, tagger):
    toxic_text = (
        "É \U0001f600 "
        + " ".join(corpora.TOXIC_WORDS * 2)
        + " , , , , , dweezle 123 kalo snarfwit"
    )
    mixed = [
        corpora.inject_toxic_words(corpora.prose(n, 9, "bb") + corpora.prose(n, 9), n)
        for n in (1, 2)
    ]
    docs = texts([toxic_text, *mixed, *corpora.EDGE_CASE_TEXTS]).coalesce(2)

    def score_docs(window_size):
        prediction = language.identify_language("text", model, window_size)
        return rows(
            docs.select(
                "doc_id",
                prediction,
                toxicity.score_toxicity("text", tagger, window_size),
            )
        )

    for (_, prediction, rating), (_, full_prediction, full_rating) in zip(
        score_docs(5), score_docs(WINDOW)
    ):
        assert tuple(prediction) == (
            full_prediction.language,
            pytest.approx(full_prediction.score),
        )
        assert rating.score == pytest.approx(full_rating.score)
        np.testing.assert_allclose(rating.spans, full_rating.spans)


@pytest.mark.parametrize("name", ["simhash", "language", "toxicity", "tokens"])
def test_peak_memory_is_under_half_the_text_size(model, tagger, name):
    process = {
        "simhash": lambda text: simhash._compute_fingerprints(text, 3, WINDOW),
        "language": lambda text: language._predict_languages(text, model, WINDOW),
        "toxicity": lambda text: toxicity._score_texts(text, tagger, WINDOW),
        "tokens": lambda text: sum(
            1 for _ in token_blocks._iter_windows_with_context(text, 2, WINDOW)
        ),
    }[name]
    text = pa.array([corpora.inject_toxic_words(corpora.prose(1, 2000), 1) * 1600])
    tracemalloc.start()
    try:
        process(text)
        assert tracemalloc.get_traced_memory()[1] < text.nbytes / 2
    finally:
        tracemalloc.stop()
