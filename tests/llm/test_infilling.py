"""Tests for the fill-in-the-middle (FIM) transform and its underlying UTF-8 offset index."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from placemill.llm.infilling import FimMarkers, fill_in_middle, restore_text
from placemill.llm.offsets import Utf8OffsetIndex
from tests.helpers import executed_plan, rows
from tests.llm import brute_force, corpora

TEXTS = [
    *corpora.EDGE_CASE_TEXTS,
    "a<P>b",
    "<S>",
    "x<M>",
    "<<P<S<M" * 3,
    "é",
    "P>S>M>" * 2,
] * 20


@pytest.fixture
def cut(texts):
    def apply_fim(doc_texts, markers=FimMarkers(), **options):
        sample_col = fill_in_middle("text", "doc_id", markers=markers, **options).alias(
            "sample"
        )
        samples_df = (
            texts(doc_texts).select("doc_id", sample_col).select("doc_id", "sample.*")
        )
        result_rows = rows(
            samples_df.withColumn("restored", restore_text("output", "form", markers))
        )
        assert [row[-1] for row in result_rows] == [text or "" for text in doc_texts]
        return [row[1:-1] for row in result_rows]

    return apply_fim


@given(st.text("a é日\U0001f600", max_size=30), st.integers(1, 200))
def test_index_converts_between_char_and_byte_offsets(text, window_bytes):
    index = Utf8OffsetIndex(np.frombuffer(text.encode(), np.uint8), window_bytes)
    byte_offsets = [len(text[:i].encode()) for i in range(len(text) + 1)]
    char_offsets = [
        i for i, character in enumerate(text + " ") for _ in character.encode()
    ]
    assert index.to_bytes(np.arange(len(byte_offsets))).tolist() == byte_offsets
    assert index.to_chars(np.arange(len(char_offsets))).tolist() == char_offsets


@pytest.mark.parametrize("window_bytes", [7, 1 << 20])
def test_samples_match_string_slicing(cut, window_bytes):
    expected = [brute_force.fill_in_middle(*row) for row in enumerate(TEXTS)]
    assert cut(TEXTS, window_bytes=window_bytes) == expected
    assert {form for _, form, *_ in expected} == {"plain", "psm", "spm"}


def test_very_long_text_is_transformed_as_one_sample(cut):
    text = "жа 日本 \U0001f600 plain " * 500_000
    assert cut([text]) == [brute_force.fill_in_middle(0, text)]


def test_rates_seed_and_markers_are_configurable(cut):
    doc_texts = ["a <P> text"] * 1000
    markers = FimMarkers("[pre]", "[mid]", "[suf]")
    first, second = (
        cut(doc_texts, markers, seed=seed, percent=50, spm_percent=50)
        for seed in (1, 2)
    )
    expected_counts = {"plain": 500, "psm": 250, "spm": 250}
    assert Counter(form for _, form, *_ in first) == pytest.approx(
        expected_counts, abs=50
    )
    assert first != second


def test_byte_sampled_split_points_respect_character_boundaries(cut):
    samples = cut(["\U0001f600" * 5 + "abcde"] * 1000, percent=100, unit="bytes")
    # Both split points fall within the last 6 of 26 byte offsets about 5% of the time.
    assert sum(
        prefix_length >= 5 for _, _, prefix_length, *_ in samples
    ) == pytest.approx(53, abs=25)


@pytest.mark.parametrize(
    "markers", [("<a>", "<a>", "<b>"), ("ab", "bc", "d"), ("", "a", "b")]
)
def test_rejects_ambiguous_markers(spark, markers):
    with pytest.raises(ValueError, match="overlap"):
        fill_in_middle("text", "doc_id", markers=FimMarkers(*markers))


def test_fim_udf_runs_once_without_shuffle(texts):
    samples_df = texts(TEXTS).select(fill_in_middle("text", "doc_id").alias("sample"))
    plan = executed_plan(samples_df.select("sample.*").filter("form = 'psm'"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
