"""Tests for language identification."""

import random
import string
from zlib import crc32

import pytest
from pyspark.sql.functions import desc

import corpus_pipeline
from placemill.llm import queries
from placemill.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language_score,
)
from placemill.llm.sampling import sample_per_label
from placemill.llm.tables import read_corpus_table
from tests.helpers import rows
from tests.llm import brute_force, corpora

EXAMPLE_SCHEMA = "lang string, text string"


@pytest.fixture
def identify(texts):
    def run(values, model):
        predictions = texts(values).select("doc_id", identify_language("text", model))
        return [tuple(prediction) for _, prediction in rows(predictions)]

    return run


def test_held_out_accuracy(spark, sample_corpus):
    docs = read_corpus_table(spark, sample_corpus, "documents").select("doc_id", "lang")
    predictions = (
        queries.predicted_languages(spark, sample_corpus).join(docs, "doc_id").collect()
    )
    assert all(
        row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    is_correct = [row.lang_pred == row.lang for row in predictions if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


@pytest.mark.parametrize("is_broadcast", [True, False])
def test_predictions_for_200_languages_match_brute_force(
    request, spark, tmp_path, is_broadcast
):
    if not is_broadcast:
        request.getfixturevalue("as_if_large")
    # Synthetic languages, each generated from its own set of syllables.
    rng = random.Random(3)
    letters = string.ascii_lowercase
    syllables = [
        ["".join(rng.choices(letters, k=2)) for _ in range(12)] for _ in range(200)
    ]
    documents = []
    for doc_id in range(2400):
        words = (
            rng.choices(syllables[doc_id // 12], k=rng.randint(1, 3)) for _ in range(30)
        )
        documents.append(
            (doc_id, " ".join(map("".join, words)), f"l{doc_id // 12}", None, None)
        )
    random_texts = ("".join(rng.choices(letters + " ", k=25)) for _ in range(200))
    documents += [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate(random_texts, 2400)
    ]
    corpus_dir = corpora.write(tmp_path, {"documents": documents})

    train_examples = [
        (lang, t) for n, t, lang, *_ in documents if lang and crc32(b"%d" % n) % 4 != 2
    ]
    predict = brute_force.train_language_detector(train_examples)
    predictions = queries.predicted_languages(spark, corpus_dir).select(
        "doc_id", "lang_pred"
    )
    assert rows(predictions) == [
        (doc_id, predict(text)) for doc_id, text, *_ in documents
    ]
    labelled = read_corpus_table(spark, corpus_dir, "documents").filter(
        "lang IS NOT NULL"
    )
    assert corpus_pipeline.filter_language(spark, labelled, corpus_dir).count() == 2400


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    documents = [
        (
            doc_id,
            text,
            "secret" if crc32(b"%d" % doc_id) % 4 == 2 else language,
            None,
            None,
        )
        for doc_id, text, language, _ in corpora.make_labelled_documents(60)
    ]
    predictions = queries.predicted_languages(
        spark, corpora.write(tmp_path, {"documents": documents})
    )
    assert [row[2] for row in rows(predictions)] == list(corpora.SYLLABLES) * 20


def test_backs_off_from_words_to_shorter_ngrams(table, identify):
    model = fit_language_model(
        table(EXAMPLE_SCHEMA, [("x", "abcde " + "q " * 99), ("y", "abcdef zabcde z")])
    )
    unseen = [
        "ABCDE",
        "abcdefg",
        "qqqqqqqdef",
        "mqm",
        "mzm",
        "abcdef " + "q " * 200_000,
    ]
    assert [language for language, _ in identify(unseen, model)] == list("xyyxyx")


def test_ties_and_texts_without_letters(table, texts, identify):
    examples = [
        ("y", "same"),
        ("x", "same"),
        ("z", "same other"),
        (None, "a"),
        ("w", None),
    ]
    model = fit_language_model(table(EXAMPLE_SCHEMA, examples))
    edge_cases = ["same", None, "", "12 ?", "\u0301", "other"]
    assert identify(edge_cases, model)[:-1] == [
        ("x", pytest.approx(0.4, abs=1e-3)),
        *[("und", 0.0)] * 4,
    ]
    assert rows(filter_by_language_score(texts(edge_cases), model)) == [(5, "other")]


def test_rejects_texts_in_unknown_languages(table, texts):
    known = {"en": "the cat sat on the mat", "de": "die katze sitzt auf der matte"}
    model = fit_language_model(
        table(EXAMPLE_SCHEMA, [(lang, f"{text} " * 9) for lang, text in known.items()])
    )
    # Randomly generated gibberish.
    letters = random.Random(1).choices(string.ascii_lowercase + "    ", k=4000)
    unknown = ["kissa istuu matolla ja katselee ulos ikkunasta " * 20, "".join(letters)]
    clean = ["katzen", "the cats and kittens sat on the mats all day long", known["de"]]
    assert [
        text
        for _, text in rows(filter_by_language_score(texts(unknown + clean), model))
    ] == clean


def test_language_without_repeated_words_is_identified_by_ngrams(table, texts):
    # Synthetic clauses without spaces.
    rng = random.Random(2)
    clauses = ["".join(rng.choices("山川田中村上下大小月日", k=12)) for _ in range(300)]
    examples = [("zh", "。".join(clauses[:200])), ("en", "the cat sat on the mat " * 9)]
    model = fit_language_model(table(EXAMPLE_SCHEMA, examples))
    assert (
        filter_by_language_score(texts(["。".join(clauses[200:])]), model).count() == 1
    )


def test_empty_model_predicts_undetermined_and_filters_nothing(table, texts, identify):
    model = fit_language_model(table(EXAMPLE_SCHEMA, [(None, "words")]))
    assert identify(["words"], model) == [("und", 0.0)]
    assert filter_by_language_score(texts(["words"]), model).count() == 1


def test_sample_is_bounded_deterministic_and_keeps_all_rows_of_rare_labels(table):
    examples = [("many", str(n)) for n in range(3000)] + [
        ("few", "a"),
        ("few", "b"),
        (None, "c"),
    ]
    examples = table(EXAMPLE_SCHEMA, examples + [("many", "flood")] * 1000)
    sample = rows(sample_per_label(examples, "lang", 100))
    assert sample[:2] == [("few", "a"), ("few", "b")] and len(set(sample[2:])) == 100
    assert sample == rows(sample_per_label(examples.orderBy(desc("text")), "lang", 100))


def test_duplicates_do_not_reduce_sample_size(table):
    distinct = [("rare", str(i)) for i in range(10)]
    with_duplicates = table(EXAMPLE_SCHEMA, distinct + distinct[:1] * 5000)
    assert rows(sample_per_label(with_duplicates, "lang", 20)) == distinct
