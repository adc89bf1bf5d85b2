"""Toxic span detection with a word-level conditional random field (CRF).

:func:`fit_tagger` trains on word-level tags. If only document-level labels are available,
:func:`tag_by_cue_stems` derives the tags first. :func:`score_toxicity` then runs forward-backward
over each full text and converts the marginals into a score and toxic span offsets.

The CRF's features are each word's stems and neighbours; see :mod:`placemill.llm.word_features`. A
word that shares no informative feature with a toxic word is constrained to tag 0. This splits a
text into short sequences of candidate words, and inference only needs to run on those.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    count,
    count_if,
    log,
    try_divide,
    when,
)

from placemill.functions.columns import ColumnOrName
from placemill.llm.crf import UNTAGGED, compute_windowed_marginals
from placemill.llm.crf_training import CHAIN_SCHEMA, NO_FEATURE, CrfModel, fit_crf
from placemill.llm.sampling import sample_per_label
from placemill.llm.text import (
    SLICE_BYTES,
    WINDOW_BYTES,
    apply_in_slices,
    run_offsets,
    slice_by_bytes,
    sanitize_text,
)
from placemill.llm.word_features import (
    FEATURES_PER_WORD,
    WHOLE_WORD_INDEX,
    Passage,
    lookup_hash_indexes,
    iter_passages,
)
from placemill.operators.small_tables import skew_safe_join
from placemill.storage.workspace import materialize

# Cap on a document's votes for a stem. Each distinct word with that stem counts as one vote.
_MAX_VOTES = 3
# Minimum ratio of a cue's frequency in toxic documents to its frequency in clean ones.
_MIN_CUE_RATIO = 8
# Minimum log-likelihood ratio for a cue. Only a few stems per million reach it by chance.
_MIN_CUE_STRENGTH = 10.0
# A word is tagged toxic if its cue strength exceeds this fraction of the document's maximum.
_MIN_CUE_FRACTION = 0.25
# A stem or neighbour is a trigger if it has tag 1 at least twice and in this fraction of cases.
_MIN_SUSPECT_FRACTION = 0.1

_PENALTY = 0.1
_NEWTON_STEPS = 80
# Spans that reach this probability are reported even if the text's overall score is low.
_CONFIDENT_SPAN_THRESHOLD = 0.95
# Upper bound on the probability that any single word can contribute.
_MAX_PROBABILITY = 0.9999

_TOXICITY_SCHEMA = (
    "struct<score: double, spans: array<struct<start: long, end: long, score: double>>>"
)


class ToxicityTagger(NamedTuple):
    """A fitted CRF and the logistic calibration that maps its evidence to a text-level score."""

    triggers: np.ndarray  # simple features that mark a word as a candidate
    field: CrfModel
    slope: float = 0.0
    intercept: float = -np.inf


class _CandidateWords(NamedTuple):
    """The candidate toxic words in one passage."""

    emissions: np.ndarray
    is_first: np.ndarray  # whether each word starts a sequence
    owners: np.ndarray
    spans: np.ndarray


def select_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_documents: int = 20_000,
) -> DataFrame:
    """Return ``text`` and ``is_toxic`` for up to ``max_documents`` distinct documents per class.

    This is the only limit on the training set size. Label 1 means toxic. Null labels and null IDs
    are ignored, and a document with both labels counts towards both classes. Labels are sampled
    before the join to avoid shuffling the text of unsampled documents.
    """
    valid_labels = (
        labels.select(col(key), col(label).cast("int") == 1)
        .toDF("id", "is_toxic")
        .dropna()
    )
    texts = docs.select(col(key), sanitize_text(text)).toDF("id", "text")
    examples = skew_safe_join(
        texts, sample_per_label(valid_labels, "is_toxic", max_documents), ["id"]
    )
    return sample_per_label(examples.drop("id"), "is_toxic", max_documents)


def tag_by_cue_stems(examples: DataFrame) -> DataFrame:
    """Derive word-level ``tags`` for each ``text`` from :func:`select_labelled_examples`.

    Cues are stems that are significantly overrepresented in toxic documents. Every word in a clean
    document gets tag 0. In a toxic document, all words whose cue strength is comparable to the
    document's strongest get tag 1. Words with weaker cues stay ``UNTAGGED`` for the CRF to infer
    during training, and the rest get tag 0.
    """
    class_counts = dict(examples.groupBy("is_toxic").count().collect())
    toxic, clean = col("toxic"), col("clean")
    toxic_rate = class_counts.get(True, 0) / max(sum(class_counts.values()), 1)
    is_overrepresented = (
        toxic * (1 - toxic_rate) >= _MIN_CUE_RATIO * (clean + 0.5) * toxic_rate
    )
    strength = _log_likelihood_ratio_term(
        toxic, toxic + clean, toxic_rate
    ) + _log_likelihood_ratio_term(clean, toxic + clean, 1 - toxic_rate)
    cues = (
        examples.mapInArrow(_count_stem_votes, "stem long, toxic long, clean long")
        .groupBy("stem")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .where(is_overrepresented & (strength >= _MIN_CUE_STRENGTH))
        .select("stem", strength.alias("strength"))
        .toArrow()
    )
    return examples.mapInArrow(
        partial(_tag_batches, cues=cues), "text string, tags array<tinyint>"
    )


def fit_tagger(
    tagged: DataFrame, tolerance: float = 5e-3, max_steps: int = 100
) -> ToxicityTagger:
    """Fit a tagger on all rows of ``text`` and ``tags`` (0, 1 or ``UNTAGGED`` per word).

    Every feature of every candidate word gets a weight, so the model grows with the training data.
    A final pass calibrates evidence to the probability that a text contains tag 1. If no word has
    tag 1, the resulting tagger detects nothing.
    """
    tagged = materialize(
        tagged.select(sanitize_text("text").alias("text"), "tags"), "tagged"
    )
    triggers = _find_triggers(tagged)
    if not len(triggers):
        return ToxicityTagger(triggers, CrfModel(triggers, np.zeros(2)))
    sequences = tagged.mapInArrow(
        partial(_build_training_sequences, triggers=triggers), CHAIN_SCHEMA
    )
    return _calibrate(
        tagged, ToxicityTagger(triggers, fit_crf(sequences, tolerance, max_steps))
    )


def score_toxicity(
    text: ColumnOrName, tagger: ToxicityTagger, window_bytes: int = WINDOW_BYTES
) -> Column:
    """Return a struct with the text's toxicity ``score`` (0 to 1) and its toxic ``spans``.

    The score increases with the combined evidence of all marginals. Clean words neither raise nor
    dilute it. A span is a run of words with marginals above 0.5. It has zero-based character
    offsets ``start`` and ``end`` (exclusive), and its ``score`` is its highest marginal. For texts
    that score 0.5 or less, only high-confidence spans are returned.

    Null and empty texts score 0 and have no spans. Long texts are processed in windows of about
    ``window_bytes``, retaining only a few values per candidate word. As a column expression, this
    preserves all rows (including duplicates) and other columns, and empty input stays empty.
    """
    score_fn = partial(_score_texts, tagger=tagger, window_bytes=window_bytes)
    return apply_in_slices(
        score_fn, sanitize_text(text), _TOXICITY_SCHEMA, window_bytes
    )


def drop_toxic(
    docs: DataFrame, tagger: ToxicityTagger, text: str = "text", threshold: float = 0.7
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, unmodified."""
    return docs.where(score_toxicity(text, tagger)["score"] < threshold)


def _log_likelihood_ratio_term(
    observed: Column, trials: Column, expected_rate: float
) -> Column:
    """Return one class's log-likelihood ratio term, with ``expected_rate`` as the null model."""
    return when(
        observed > 0, observed * log(try_divide(observed, trials * expected_rate))
    ).otherwise(0.0)


def _slice_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], slice_bytes)
    )


def _count_stem_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each stem's votes from toxic and clean documents, per slice."""
    for rows in _slice_batches(batches, SLICE_BYTES):
        is_toxic, (stems, word_ids, text_ids) = rows["is_toxic"].to_numpy(
            False
        ), _get_stems_and_word_text_pairs(rows)
        codes, unique_stems = pd.factorize(stems.ravel())
        votes = np.zeros((2, len(unique_stems)), np.int64)
        for stem_codes in codes.reshape(stems.shape):
            pairs, counts = np.unique(
                stem_codes[word_ids] * len(rows) + text_ids, return_counts=True
            )
            flat_indices = (
                pairs // len(rows) + len(unique_stems) * is_toxic[pairs % len(rows)]
            )
            np.add.at(votes.ravel(), flat_indices, np.minimum(counts, _MAX_VOTES))
        vote_counts = pa.record_batch(
            {"stem": unique_stems, "toxic": votes[1], "clean": votes[0]}
        )
        yield vote_counts.filter(unique_stems != NO_FEATURE)


def _get_stems_and_word_text_pairs(
    rows: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stems of a slice's vocabulary and its distinct (word, text) index pairs."""
    stems = np.zeros((WHOLE_WORD_INDEX + 1, 0), np.int64)
    pairs = np.zeros(0, np.int64)
    for passage in iter_passages(rows["text"], SLICE_BYTES):
        if len(rows) > 1:
            codes = passage.words.codes.astype(np.int64)
            stems = passage.stems
            pairs = pd.unique(codes * len(rows) + passage.owners)
        else:
            is_new = (
                lookup_hash_indexes(
                    passage.stems[WHOLE_WORD_INDEX], stems[WHOLE_WORD_INDEX]
                )
                < 0
            )
            stems = np.hstack([stems, passage.stems[:, is_new]])
            pairs = np.arange(stems.shape[1])
    return stems, *np.divmod(pairs, len(rows))


def _tag_batches(
    batches: Iterator[pa.RecordBatch], cues: pa.Table
) -> Iterator[pa.RecordBatch]:
    stems = cues["stem"].to_numpy()
    strengths = np.append(cues["strength"].to_numpy(), 0.0)
    for rows in _slice_batches(batches, WINDOW_BYTES):
        word_counts = np.zeros(len(rows), np.int64)
        max_strength = np.zeros(len(rows))
        cue_matches = []
        for passage in iter_passages(rows["text"], WINDOW_BYTES):
            strength = strengths[lookup_hash_indexes(passage.stems, stems)].max(axis=0)[
                passage.words.codes
            ]
            positions = np.flatnonzero(
                strength * rows["is_toxic"].to_numpy(False)[passage.owners]
            )
            cue_matches.append(
                (
                    passage.first_word + positions,
                    passage.owners[positions],
                    strength[positions],
                )
            )
            np.maximum.at(max_strength, passage.owners[positions], strength[positions])
            word_counts += passage.words.counts
        tags = np.zeros(word_counts.sum(), np.int8)
        for positions, text_ids, strength in cue_matches:
            tags[positions] = np.where(
                strength > _MIN_CUE_FRACTION * max_strength[text_ids], 1, UNTAGGED
            )
        tags = pa.ListArray.from_arrays(run_offsets(word_counts), tags)
        yield pa.record_batch({"text": rows["text"], "tags": tags})


def _iter_tagged_passages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Passage, np.ndarray]]:
    for rows in _slice_batches(batches, WINDOW_BYTES):
        tags = (
            rows["tags"]
            .flatten()
            .fill_null(UNTAGGED)
            .to_numpy()
            .astype(np.int8, copy=False)
        )
        remaining_tags = pc.list_value_length(rows["tags"]).fill_null(0).to_numpy()
        for passage in iter_passages(rows["text"], WINDOW_BYTES):
            remaining_tags = remaining_tags - passage.words.counts
            if remaining_tags.min() >= 0:
                yield passage, tags[passage.first_word :][: len(passage.owners)]
        if remaining_tags.any():
            raise ValueError("a text needs one tag for each of its words")


def _find_triggers(tagged: DataFrame) -> np.ndarray:
    """Return the hashes of all words with tag 1, and of stems and neighbours that often have it."""

    def count_toxic_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for passage, tags in _iter_tagged_passages(batches):
            for feature_index, (hashes, codes) in enumerate(passage.simple_features()):
                features, counts = np.unique(
                    hashes[codes[tags == 1]], return_counts=True
                )
                is_word = np.full(len(features), feature_index == WHOLE_WORD_INDEX)
                yield pa.record_batch(
                    {"feature": features, "is_word": is_word, "n": counts}
                )

    def count_clean_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(features) + 1, np.int64)
        for passage, tags in _iter_tagged_passages(batches):
            for hashes, codes in passage.simple_features():
                occurrences = np.bincount(codes[tags == 0], minlength=len(hashes))
                np.add.at(counts, lookup_hash_indexes(hashes, features), occurrences)
        yield pa.record_batch({"index": np.arange(len(features)), "n": counts[:-1]})

    toxic_features = (
        tagged.where(array_max("tags") == 1)
        .mapInArrow(count_toxic_features, "feature long, is_word boolean, n long")
        .where(col("feature") != NO_FEATURE)
        .groupBy("feature")
        .agg(F.max("is_word"), F.sum("n"))
    )
    features, is_word, toxic_counts = (
        column.to_numpy() for column in toxic_features.toArrow().columns
    )
    if not len(features):
        return features
    clean_counts = (
        tagged.mapInArrow(count_clean_occurrences, "index long, n long")
        .groupBy("index")
        .sum("n")
    )
    clean_counts = clean_counts.toArrow().sort_by("index")[1].to_numpy()
    is_informative = (toxic_counts > 1) & (
        toxic_counts >= _MIN_SUSPECT_FRACTION * (toxic_counts + clean_counts)
    )
    return np.sort(features[is_word | is_informative])


def _build_training_sequences(
    batches: Iterator[pa.RecordBatch], triggers: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each run of candidate words as a training sequence.

    The remaining clean words collapse into one weighted, featureless sequence that sets the bias.
    """
    for passage, tags in _iter_tagged_passages(batches):
        candidates = passage.having(triggers)
        starts = np.flatnonzero(passage.begins_run(candidates))
        offsets = np.append(starts, [len(candidates), len(candidates) + 1])
        hashes = np.append(
            passage.features(candidates), [NO_FEATURE] * FEATURES_PER_WORD
        )
        non_candidate_count = (tags == 0).sum() - (tags[candidates] == 0).sum()
        columns = {
            "features": pa.ListArray.from_arrays(offsets * FEATURES_PER_WORD, hashes),
            "tags": pa.ListArray.from_arrays(
                offsets, np.append(tags[candidates], np.int8(0))
            ),
            "n": np.append(np.ones_like(starts), non_candidate_count),
        }
        yield pa.record_batch(columns)


def _calibrate(tagged: DataFrame, tagger: ToxicityTagger) -> ToxicityTagger:
    """Fit the logistic calibration with Newton's method on a histogram of per-text evidence.

    Texts with untagged words but no tag 1 are ambiguous and are excluded.
    """

    def compute_evidence(texts: pa.Array) -> pa.Array:
        return pa.array(_compute_evidence_and_spans(texts, tagger, WINDOW_BYTES)[0])

    is_toxic = array_max("tags") == 1
    histogram = (
        tagged.where(is_toxic | (array_min("tags") == 0))
        .select(
            apply_in_slices(compute_evidence, col("text"), "double", WINDOW_BYTES),
            is_toxic,
        )
        .toDF("evidence", "is_toxic")
        .groupBy(F.round("evidence", 2))
        .agg(count_if("is_toxic"), count("*"))
    )
    evidence, toxic_counts, total_counts = np.array(sorted(histogram.collect())).T
    inputs = np.array([evidence, np.ones_like(evidence)])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(coefficients @ inputs)
        hessian = (
            inputs * total_counts * probs * (1 - probs)
        ) @ inputs.T + _PENALTY * np.eye(2)
        coefficients += np.linalg.solve(
            hessian,
            inputs @ (toxic_counts - total_counts * probs) - _PENALTY * coefficients,
        )
    return tagger._replace(slope=coefficients[0], intercept=coefficients[1])


def _score_texts(
    texts: pa.Array, tagger: ToxicityTagger, window_bytes: int
) -> pa.Array:
    evidence, (text_ids, starts, ends, span_scores) = _compute_evidence_and_spans(
        texts, tagger, window_bytes
    )
    has_word = pc.match_substring_regex(texts, r"[\pL\pM]").to_numpy(False)
    scores = _sigmoid(tagger.slope * evidence + tagger.intercept) * has_word
    is_reported = (scores[text_ids.astype(np.intp)] > 0.5) | (
        span_scores >= _CONFIDENT_SPAN_THRESHOLD
    )
    fields = {
        "start": starts.astype(np.int64),
        "end": ends.astype(np.int64),
        "score": span_scores,
    }
    spans = pa.ListArray.from_arrays(
        text_ids[is_reported].searchsorted(np.arange(len(texts) + 1)),
        pa.StructArray.from_arrays(fields.values(), list(fields)).filter(is_reported),
    )
    return pa.StructArray.from_arrays([pa.array(scores), spans], ["score", "spans"])


def _iter_candidate_words(
    texts: pa.Array, tagger: ToxicityTagger, window_bytes: int
) -> Iterator[_CandidateWords]:
    prev_ends_with_candidate = False
    for passage in iter_passages(texts, window_bytes):
        candidates = passage.having(tagger.triggers)
        if len(candidates):
            is_first = passage.begins_run(candidates)
            is_first[0] = not (prev_ends_with_candidate and candidates[0] == 0)
            spans = (passage.words.spans[candidates] + passage.first_char).astype(
                np.int32
            )
            emissions = tagger.field.emissions(passage.features(candidates))
            yield _CandidateWords(
                emissions, is_first, passage.owners[candidates].astype(np.int32), spans
            )
        prev_ends_with_candidate = len(passage.owners) - 1 in candidates[-1:]


def _compute_evidence_and_spans(
    texts: pa.Array, tagger: ToxicityTagger, window_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text evidence and a span matrix with rows: text index, start, end, max marginal.

    Evidence is based on a noisy-OR of the marginals, squared so that weak ones don't accumulate.
    """
    windows = list(_iter_candidate_words(texts, tagger, window_bytes))
    marginals = compute_windowed_marginals(
        [window[:2] for window in windows], tagger.field.coupling
    )
    surprisal = np.zeros(len(texts))
    fragments = [np.zeros((5, 0))]
    prev_is_toxic = False
    for window, probs in zip(windows, marginals):
        surprisal -= np.bincount(
            window.owners, np.log1p(-_MAX_PROBABILITY * probs**2), len(texts)
        )
        is_toxic = probs > 0.5
        starts_span = window.is_first | ~np.append(prev_is_toxic, is_toxic[:-1])
        fragments.append(
            _merge_spans(
                np.array([starts_span, window.owners, *window.spans.T, probs])[
                    :, is_toxic
                ]
            )
        )
        prev_is_toxic = is_toxic[-1]
    return np.log1p(surprisal), _merge_spans(np.hstack(fragments))[1:]


def _merge_spans(fragments: np.ndarray) -> np.ndarray:
    """Merge span fragments. The rows are: span-start flag, text index, start, end, max marginal."""
    if not fragments.size:
        return fragments
    first_indices = np.append(0, np.flatnonzero(fragments[0, 1:]) + 1)
    return np.vstack(
        [
            fragments[:3, first_indices],
            np.maximum.reduceat(fragments[3:], first_indices, axis=1),
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
