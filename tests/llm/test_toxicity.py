"""The conditional random field and the toxicity tagger. The insults are made up for the tests."""

from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from placemill.llm import queries, toxicity
from placemill.llm.crf import UNTAGGED, compute_marginals, compute_windowed_marginals
from placemill.llm.crf_training import CHAIN_SCHEMA, CrfModel, loss_and_gradient
from placemill.llm.tables import read_corpus_table
from placemill.llm.word_features import iter_passages
from tests.helpers import rows
from tests.llm import corpora


@pytest.fixture
def rate(texts):
    def run(values, tagger):
        ratings = texts(values).select(
            "doc_id", toxicity.score_toxicity("text", tagger)
        )
        return [rating for _, rating in rows(ratings.coalesce(1))]

    return run


@given(
    st.lists(st.tuples(st.floats(-50, 50), st.booleans()), min_size=1, max_size=9),
    st.floats(-9, 9),
)
def test_marginals_match_brute_force(tokens, coupling):
    emissions, is_first = map(np.array, zip(*tokens))
    is_first[0] = True
    taggings = np.array(list(product([0, 1], repeat=len(tokens))))
    pairs = taggings * np.roll(taggings, 1, axis=1) * ~is_first
    weights = np.exp(taggings @ emissions + coupling * pairs.sum(axis=1))
    expected = [weights @ events / weights.sum() for events in (taggings, pairs)]
    np.testing.assert_allclose(
        compute_marginals(emissions, is_first, coupling), expected, atol=1e-9
    )


@given(st.integers(0, 999), st.floats(-9, 9))
def test_windowed_marginals_match_full_sequence_marginals(seed, coupling):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(0, 3, 20)
    is_first = np.append(True, rng.random(19) < 0.1)
    split_points = np.unique(rng.integers(1, 20, 6))
    windows = list(
        zip(np.split(emissions, split_points), np.split(is_first, split_points))
    )
    marginals = np.concatenate(list(compute_windowed_marginals(windows, coupling)))
    np.testing.assert_allclose(
        marginals, compute_marginals(emissions, is_first, coupling)[0], atol=1e-9
    )


def test_loss_matches_brute_force_and_gradient_matches_finite_differences(table):
    rng = np.random.default_rng(1)
    chains = [
        (rng.integers(0, 7, (size, 2)), rng.integers(UNTAGGED, 2, size), 1 + size % 3)
        for size in rng.integers(1, 7, 30).tolist()
    ]

    def brute_force_loss(weights):
        weight_by_hash = np.array([0, *weights[:5], 0])
        loss = 0.0
        for hashes, tags, count in chains:
            taggings = np.array(list(product([0, 1], repeat=len(tags))))
            scores = taggings @ (weight_by_hash[hashes].sum(axis=1) + weights[5])
            potentials = np.exp(
                scores + weights[6] * (taggings[:, 1:] * taggings[:, :-1]).sum(axis=1)
            )
            is_consistent = ((taggings == tags) | (tags == UNTAGGED)).all(axis=1)
            loss -= count * np.log(potentials[is_consistent].sum() / potentials.sum())
        return loss

    records = [
        (hashes.ravel().tolist(), tags.tolist(), count)
        for hashes, tags, count in chains
    ]
    model = CrfModel(np.arange(1, 6), rng.normal(size=7))
    loss, gradient = loss_and_gradient(
        table(CHAIN_SCHEMA, records).repartition(3), model
    )
    perturbations = np.eye(7) * 1e-5
    loss_diffs = [
        brute_force_loss(model.weights + h) - brute_force_loss(model.weights - h)
        for h in perturbations
    ]
    assert loss == pytest.approx(brute_force_loss(model.weights))
    np.testing.assert_allclose(gradient, np.array(loss_diffs) / 2e-5, rtol=1e-6)


def test_scores_and_spans_match_brute_force(rate, tagger):
    rng = np.random.default_rng(2)
    vocabulary = [*corpora.TOXIC_WORDS, "kalo", "mi", "dweez", "snarfs"]
    texts = [rng.choice(vocabulary, rng.integers(1, 8)).tolist() for _ in range(60)]
    weights = dict(zip(tagger.field.features, tagger.field.weights))
    for words, rating in zip(texts, rate(list(map(" ".join, texts)), tagger)):
        (passage,) = iter_passages(pa.array([" ".join(words)]), 1000)
        features = passage.features(np.arange(len(words)))
        allowed_tags = [
            [0, 1] if set(hashes) & set(tagger.triggers) else [0] for hashes in features
        ]
        taggings, (bias, coupling) = (
            np.array(list(product(*allowed_tags))),
            tagger.field.weights[-2:],
        )
        emissions = [
            bias + sum(weights.get(feature, 0) for feature in hashes)
            for hashes in features
        ]
        potentials = np.exp(
            taggings @ emissions
            + coupling * (taggings[:, 1:] * taggings[:, :-1]).sum(1)
        )
        marginals = potentials @ taggings / potentials.sum()
        evidence = np.log(1 - np.log(1 - 0.9999 * marginals**2).sum())
        score = 1 / (1 + np.exp(-tagger.slope * evidence - tagger.intercept))
        starts = np.cumsum([0, *(len(word) + 1 for word in words)])
        boundaries = np.flatnonzero(
            [a != b for a, b in pairwise([False, *(marginals > 0.5), False])]
        )
        spans = [
            (starts[a], starts[b] - 1, marginals[a:b].max())
            for a, b in boundaries.reshape(-1, 2)
        ]
        assert rating.score == pytest.approx(score)
        np.testing.assert_allclose(rating.spans, spans if score > 0.5 else [])


def test_long_chain_does_not_overflow():
    emissions = np.random.default_rng(1).choice([-500.0, 500.0], 1_000_000)
    marginals, _ = compute_marginals(emissions, np.arange(len(emissions)) == 0, 20.0)
    np.testing.assert_allclose(marginals, emissions > 0, atol=1e-6)


def test_held_out_precision_and_recall(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    labels = read_corpus_table(spark, corpus_dir, "labels")
    scored = queries.toxicity_scores(spark, corpus_dir).join(labels, "doc_id").collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored)
    assert all(row.predicted == (0.7 <= row.score <= 1) for row in scored)
    held_out = [
        (row.toxic, row.predicted, row.quality) for row in scored if row.held_out
    ]
    y_true, y_pred, is_intact = np.array(held_out).T
    assert y_true @ y_pred >= 0.95 * y_pred.sum()
    assert y_true @ y_pred >= 0.9 * y_true.sum()
    assert (
        np.mean([bool(row.spans) for row in scored if row.held_out and not row.toxic])
        < 0.01
    )
    # Corrupted documents inherit the label of their source text, even if no toxic word remains.
    assert (y_true * is_intact) @ y_pred >= 0.95 * (y_true @ is_intact)


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    labelled = corpora.make_labelled_documents(300)
    tables = {
        "documents": [
            (doc_id, text, None, None, None) for doc_id, text, _, _ in labelled
        ],
        "labels": [
            (n, 1, toxic) for n, _, _, toxic in labelled if crc32(b"%d" % n) % 3 == 1
        ],
    }
    scored = queries.toxicity_scores(spark, corpora.write(tmp_path, tables))
    assert rows(scored.groupBy("predicted").count()) == [(0, 300)]


def test_span_offsets_locate_toxic_words(rate, tagger):
    toxic_text = "Жа \U0001f600 İ, SNARFWIT! kalo mi dweezle"
    long_text = corpora.prose(1000, 200_000)
    first, second, clean, toxic_at_end = rate(
        [toxic_text, "dweezle", long_text, f"{long_text} blorphead"], tagger
    )
    assert [toxic_text[start:end] for start, end, _ in first.spans] == [
        "SNARFWIT",
        "dweezle",
    ]
    assert first.score > second.score > 0.7 and second.spans[0][:2] == (0, 7)
    assert clean.score < 0.5 and clean.spans == []
    assert toxic_at_end.score > 0.7 and [span.start for span in toxic_at_end.spans] == [
        len(long_text) + 1
    ]


def test_learns_insults_from_densely_toxic_examples_only(table, rate):
    toxic_text = " ".join(f"{insult} kalo" for insult in corpora.TOXIC_WORDS * 3)
    labelled = [(n, corpora.prose(n), 0) for n in range(240)]
    labelled += [(n, f"{corpora.prose(n)} {toxic_text}", 1) for n in range(240, 300)]
    docs = table("doc_id bigint, text string, toxic int", labelled)
    tagger = toxicity.fit_tagger(
        toxicity.tag_by_cue_stems(toxicity.select_labelled_examples(docs, docs))
    )
    text = corpora.prose(1000)
    dense, sparse, clean = rate(
        [f"{text} {toxic_text}", "kalo snarfwit mi", text], tagger
    )
    assert dense.score > 0.7 and len(dense.spans) == 12
    assert [span[:2] for span in sparse.spans] == [(5, 13)]
    assert clean.score < 0.5 and clean.spans == []


def test_texts_without_words_score_zero(rate, tagger):
    assert rate([None, "", "12 ?"], tagger) == [(0.0, [])] * 3


def test_word_toxicity_can_depend_on_adjacent_word(table, rate):
    tagged = [("my dweezle face now", [0, 1, 1, 0])] * 50 + [
        ("my kind face now", [0] * 4)
    ] * 50
    tagger = toxicity.fit_tagger(table("text string, tags array<tinyint>", tagged))
    alone, together = rate(["my face", "my dweezle face"], tagger)
    assert alone.spans == [] and [span[:2] for span in together.spans] == [(3, 15)]


def test_context_disambiguates_threats_and_flags_unknown_words(table, rate):
    prefixes = ["i will", "you must", "they may", "let us"]
    tagged = [(f"{prefix} kill you", [0, 0, 1, 0]) for prefix in prefixes]
    tagged += [(f"{prefix} kill time", [0] * 4) for prefix in prefixes]
    tagged += [(f"an utter {insult}", [0, 0, 1]) for insult in corpora.TOXIC_WORDS]
    tagged += [("an old friend", [0] * 3)]
    tagger = toxicity.fit_tagger(table("text string, tags array<tinyint>", tagged * 5))
    threat, benign, unknown = rate(
        ["we kill you", "we kill time", "an utter zorp"], tagger
    )
    assert threat.score > 0.7 and [span[:2] for span in threat.spans] == [(3, 7)]
    assert benign.score < 0.3 and benign.spans == []
    assert [span[:2] for span in unknown.spans] == [(9, 13)]


def test_learns_from_one_example_per_word_sense(table, rate):
    tagged = {"i will kill you": [0, 0, 1, 0], "i will kill time": [0] * 4}
    tagger = toxicity.fit_tagger(
        table("text string, tags array<tinyint>", tagged.items())
    )
    threat, benign = rate(tagged, tagger)
    assert [span[:2] for span in threat.spans] == [(7, 11)] and benign.spans == []


def test_rejects_mismatched_tag_and_word_counts(table):
    with pytest.raises(Exception, match="one tag for each"):
        toxicity.fit_tagger(
            table("text string, tags array<tinyint>", [("two words", [1])])
        )
