"""Word-based language identification with backoff to progressively shorter character n-grams.

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word is scored by the average of its known 5-grams, falling back to 4-grams, and
so on. A text is assigned the language with the highest total over all its words. Since some
language always ranks first, the confidence is also reduced when a text has far fewer known words
than expected for that language.

The model is sparse: it stores only the (feature, language) pairs seen in training. If it fits the
broadcast limit, it is broadcast to the executors. Otherwise it is written to shared storage, and
each task reads only the pairs its texts need. The scores are the same either way.

See T. Jauhiainen, K. Lindén and H. Jauhiainen, "HeLI, a Word-Based Backoff Method for Language
Identification", VarDial 2016.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, log1p

from placemill.functions.columns import ColumnOrName
from placemill.llm.hashing import hash_strings
from placemill.llm.sampling import sample_per_label
from placemill.llm.text import (
    HASH_BASE,
    SLICE_BYTES,
    TokenizedTexts,
    apply_in_slices,
    slice_by_size,
    run_offsets,
    code_points,
    run_indices,
    positions_in_runs,
    slice_by_bytes,
    split_words,
    sanitize_text,
    iter_text_windows,
)
from placemill.operators.small_tables import get_broadcast_limit, create_local_table
from placemill.sources.trees import locate
from placemill.storage.files import file_uri
from placemill.storage.workspace import materialize, scratch_path

UNDETERMINED = "und"

# Order 0 denotes the whole word.
_BACKOFF_ORDERS = (0, 5, 4, 3, 2, 1)
# Smoothing frequency for a feature that was seen only in other languages.
_UNSEEN_FREQUENCY = 1e-7
# A text is not penalized if it has at least this fraction of the expected number of known words.
_MIN_KNOWN_WORD_RATIO = 0.5
# Pseudo-count of known words added to every text, so short texts are not penalized by chance.
_PRIOR_WORD_COUNT = 3
# Size of a feature hash, a language index and a score.
_PAIR_BYTES = 8 + 2 + 4
# Number of scores that a task accumulates at a time.
_SCORES_PER_BLOCK = 1 << 18

# Parallel arrays of sorted feature hashes, language indices and scores.
_FeatureScores = tuple[np.ndarray, np.ndarray, np.ndarray]


class LanguageModel(NamedTuple):
    """Sparse per-language feature log frequencies, relative to that of an unseen feature."""

    languages: list[str]
    coverage: (
        np.ndarray
    )  # per language, the expected fraction of known words in a new text
    pairs: Callable[
        [int, np.ndarray], _FeatureScores
    ]  # lookup by order and features; may return extras


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    max_documents: int = 5_000,
) -> LanguageModel:
    """Fit on all words and n-grams of up to ``max_documents`` distinct full texts per language.

    Rows with a null language or no words are ignored. If no rows remain, the model has no
    languages.
    """
    spark = docs.sparkSession
    labelled_df = docs.select(col(language).cast("string"), sanitize_text(text))
    counts_df = materialize(
        sample_per_label(
            labelled_df.toDF("language", "text"), "language", max_documents
        )
        .mapInArrow(_count_features, "language string, order int, feature long, n long")
        .groupBy("language", "order", "feature")
        .agg(F.sum("n").alias("n")),
        "feature-counts",
    )
    # Estimate the unseen-word rate from the words seen exactly once, as in Good-Turing.
    agg_exprs = "sum(n) AS total", "count_if(n = 1) AS once", "count(*) AS pairs"
    totals = sorted(
        counts_df.groupBy("language", "order").agg(*map(expr, agg_exprs)).collect()
    )
    coverage = {
        row.language: 1 - row.once / row.total for row in totals if row.order == 0
    }
    language_ids = {name: index for index, name in enumerate(coverage)}

    # Only six rows per language, one for each backoff order.
    order_totals = [
        (row.language, row.order, language_ids[row.language], row.total)
        for row in totals
    ]
    order_totals = create_local_table(
        spark, order_totals, "language string, order int, number smallint, total long"
    )
    score = log1p(col("n") / col("total") / _UNSEEN_FREQUENCY).cast("float")
    scores_df = counts_df.join(broadcast(order_totals), ["language", "order"]).select(
        col("order").cast("tinyint"), "feature", "number", score.alias("score")
    )
    can_broadcast = _PAIR_BYTES * sum(
        row.pairs for row in totals
    ) <= get_broadcast_limit(spark)
    lookup = (
        _make_broadcast_lookup(scores_df)
        if can_broadcast
        else _make_parquet_lookup(scores_df)
    )
    return LanguageModel(list(coverage), np.array(list(coverage.values())), lookup)


def identify_language(
    text: ColumnOrName, model: LanguageModel, window_bytes: int = SLICE_BYTES
) -> Column:
    """Return a struct of the full text's ``language`` and a confidence ``score`` from 0 to 1.

    A text in an unknown language gets the closest known one, with a score that approaches 0 as the
    text gets longer. Ties go to the language that sorts first. The result is ``und`` with score 0
    if the text is null or has no letters, or if the model has no languages. Long texts are scored
    in windows of about ``window_bytes``. As a column function, it preserves all rows, including
    duplicates, and all other columns. Empty input gives an empty result.
    """
    predict = partial(_predict_languages, model=model, window_bytes=window_bytes)
    return_type = "struct<language: string, score: double>"
    return apply_in_slices(predict, sanitize_text(text), return_type, window_bytes)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, text: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose language score is at least ``min_score``, with all their columns.

    If the model has no languages, there is nothing to filter on and all rows are kept.
    """
    if not model.languages:
        return docs
    return docs.where(identify_language(text, model)["score"] >= min_score)


def _hash_features(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the words or their n-grams, and the word index of each hash."""
    if order == 0:
        return hash_strings(words), np.arange(len(words))
    # Pad each word with spaces so that n-grams capture word boundaries.
    chars = code_points(f" {'  '.join(words.to_numpy(False))} ")
    padded_lengths = pc.utf8_length(words).to_numpy() + 2
    ngram_counts = np.maximum(padded_lengths - order + 1, 0)
    starts = np.repeat(
        run_offsets(padded_lengths)[:-1], ngram_counts
    ) + positions_in_runs(ngram_counts)
    hashes = np.ones(len(starts), np.uint64)
    for offset in range(order):
        hashes = hashes * HASH_BASE + chars[offset:][starts]
    return hashes.view(np.int64), run_indices(ngram_counts)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for text_slice in slice_by_bytes(texts):
                for window in iter_text_windows(texts[text_slice], SLICE_BYTES):
                    yield from _extract_language_features(split_words(window), language)


def _extract_language_features(
    words: TokenizedTexts, language: pa.Scalar
) -> Iterator[pa.RecordBatch]:
    word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
    for order in _BACKOFF_ORDERS:
        hashes, word_indices = _hash_features(words.vocabulary, order)
        codes, features = pd.factorize(hashes)
        columns = {
            "language": pa.repeat(language, len(features)),
            "order": np.full(len(features), order, np.int32),
            "feature": features,
            "n": np.bincount(codes, word_counts[word_indices]).astype(np.int64),
        }
        yield pa.record_batch(columns)


def _make_broadcast_lookup(
    scores_df: DataFrame,
) -> Callable[[int, np.ndarray], _FeatureScores]:
    table = scores_df.toArrow()
    by_order = {
        n: _sort_by_feature(table.filter(pc.field("order") == n))
        for n in _BACKOFF_ORDERS
    }
    broadcast_scores = scores_df.sparkSession.sparkContext.broadcast(by_order)
    return lambda order, _: broadcast_scores.value[order]


def _make_parquet_lookup(
    scores_df: DataFrame,
) -> Callable[[int, np.ndarray], _FeatureScores]:
    path = scratch_path(scores_df.sparkSession, "language-model")
    scores_df.write.partitionBy("order").parquet(path)
    return partial(_read_feature_scores, file_uri(scores_df.sparkSession, path))


def _read_feature_scores(uri: str, order: int, features: np.ndarray) -> _FeatureScores:
    filesystem, path = locate(uri)
    predicate = (pc.field("order") == order) & pc.field("feature").isin(
        pd.unique(features)
    )
    dataset = ds.dataset(path, filesystem=filesystem, partitioning="hive")
    return _sort_by_feature(dataset.to_table(filter=predicate, use_threads=False))


def _sort_by_feature(table: pa.Table) -> _FeatureScores:
    sort_indices = np.argsort(table["feature"].to_numpy())
    return tuple(
        table[name].to_numpy()[sort_indices] for name in ("feature", "number", "score")
    )


def _find_feature_ranges(
    features: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index and the match count of each hash in the sorted ``features``."""
    # Search in sorted order for CPU cache locality.
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    starts = features.searchsorted(unique_hashes)
    return (
        starts[inverse],
        (features.searchsorted(unique_hashes, "right") - starts)[inverse],
    )


def _accumulate_scores(
    words: TokenizedTexts,
    model: LanguageModel,
    totals: np.ndarray,
    known_counts: np.ndarray,
) -> None:
    """Add each text's per-language word scores and known-word counts to its row, in place."""
    # Build an inverted index: each word has a run of postings, one per text, with a term frequency.
    keys = words.codes.astype(np.int64) * len(totals) + run_indices(words.counts)
    keys, term_freqs = np.unique(keys, return_counts=True)
    doc_freqs = np.bincount(keys // len(totals))
    row_offsets = keys % len(totals) * totals.shape[1]
    posting_starts = run_offsets(doc_freqs)
    unscored = np.arange(len(words.vocabulary))
    for order in _BACKOFF_ORDERS:
        if not len(unscored):
            return
        hashes, word_indices = _hash_features(words.vocabulary.take(unscored), order)
        features, languages, scores = model.pairs(order, hashes)
        pair_starts, pair_counts = _find_feature_ranges(features, hashes)
        hit_counts = np.bincount(word_indices, pair_counts > 0, len(unscored))
        sizes = doc_freqs[unscored[word_indices]] * pair_counts
        for block in slice_by_size(sizes, _SCORES_PER_BLOCK):
            feature = block.start + run_indices(sizes[block])
            posting, pair = np.divmod(
                positions_in_runs(sizes[block]), pair_counts[feature]
            )
            posting = posting + posting_starts[unscored[word_indices[feature]]]
            pair = pair + pair_starts[feature]
            flat_indices = row_offsets[posting] + languages[pair]
            weights = term_freqs[posting] / hit_counts[word_indices[feature]]
            np.add.at(totals.ravel(), flat_indices, weights * scores[pair])
            if order == 0:
                np.add.at(known_counts.ravel(), flat_indices, weights)
        unscored = unscored[hit_counts == 0]


def _predict_languages(
    texts: pa.Array, model: LanguageModel, window_bytes: int
) -> pa.Array:
    label_ids = np.zeros(len(texts), np.int64)
    confidence = np.zeros(len(texts))
    if model.languages:
        (totals, known_counts), word_counts = (
            np.zeros((2, len(texts), len(model.languages))),
            0,
        )
        for words in map(split_words, iter_text_windows(texts, window_bytes)):
            _accumulate_scores(words, model, totals, known_counts)
            word_counts = word_counts + words.counts
        best = np.arange(len(texts)), totals.argmax(axis=1)
        # Words are not independent, so evidence grows only with the square root of the word count.
        normalizer = np.exp(
            (totals.T - totals[best]) / np.sqrt(np.maximum(word_counts, 1))
        ).sum(axis=0)
        min_known = _MIN_KNOWN_WORD_RATIO * model.coverage[best[1]] * word_counts
        coverage_factor = np.minimum(
            (known_counts[best] + _PRIOR_WORD_COUNT) / (min_known + _PRIOR_WORD_COUNT),
            1,
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(False)
        label_ids = has_letter * (best[1] + 1)
        confidence = has_letter * coverage_factor / normalizer
    labels = pa.array([UNDETERMINED, *model.languages]).take(label_ids)
    return pa.StructArray.from_arrays(
        [labels, pa.array(confidence)], ["language", "score"]
    )
