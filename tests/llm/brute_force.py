"""Brute-force reference implementations of the corpus operators."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from operator import mul

import numpy as np
import pyarrow.parquet as pq
import xxhash

from placemill.sources.tables import table_path


def load_documents(corpus_dir: str) -> list[tuple]:
    """Load the ID and text of each document."""
    table = pq.read_table(table_path(corpus_dir, "documents"))
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def pack_token_ids(token_ids: Iterable[int]) -> bytes:
    return b"".join(token_id.to_bytes(4, "little") for token_id in token_ids)


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def min_bin_count(
    sizes: list[int], capacity: int, free_space: tuple[int, ...] = ()
) -> int:
    """Return the minimum number of bins needed to pack the items, by exhaustive search."""
    if not sizes:
        return len(free_space)
    size, *rest = sizes
    next_states = {(*free_space, capacity - size)} | {
        tuple(sorted((*free_space[:i], available - size, *free_space[i + 1 :])))
        for i, available in enumerate(free_space)
        if available >= size
    }
    return min(min_bin_count(rest, capacity, state) for state in next_states)


def fill_in_middle(key: int | None, text: str | None) -> tuple:
    """Return the text length, FIM format, prefix length, middle length and output text."""
    text, digest = (
        text or "",
        hashlib.sha256(f"1:{'' if key is None else key}".encode()).digest(),
    )
    draws = [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]
    start, end = sorted(draw % (len(text) + 1) for draw in draws[:2])
    if (
        not text
        or "<P>" in text
        or "<S>" in text
        or "<M>" in text
        or draws[2] % 100 >= 90
    ):
        return len(text), "plain", None, None, text
    if draws[3] % 100 < 20:
        return (
            len(text),
            "spm",
            start,
            end - start,
            f"<S>{text[end:]}<P>{text[:start]}<M>{text[start:end]}",
        )
    return (
        len(text),
        "psm",
        start,
        end - start,
        f"<P>{text[:start]}<S>{text[end:]}<M>{text[start:end]}",
    )


def load_quantized_embeddings(corpus_dir: str) -> list[tuple]:
    """Load the ID, components (quantized to steps of 1/256) and label of each finite vector."""
    return [
        (row["vec_id"], [math.floor(256 * x) for x in vector], row["label"])
        for row in pq.read_table(table_path(corpus_dir, "embeddings")).to_pylist()
        if (vector := row["embedding"]) is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]


def top_k_inner_products(
    vectors: list[tuple], queries: list[tuple], k: int
) -> list[tuple]:
    """Return the query ID, rank, vector ID and score of the top k matches, scoring all pairs."""
    matches = []
    for query_id, query in queries:
        scored = [
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scored)[:k], start=1)
        matches += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in ranked
        ]
    return sorted(matches)


def product_quantize(
    vectors: list[list[int]],
    num_subspaces: int,
    codebook_size: int,
    num_iterations: int,
) -> tuple:
    """Return codes, errors and codebooks for vectors in ID order, using exhaustive centroid search."""
    codes, errors, codebooks = [], 0, []
    for subvectors in np.split(np.array(vectors, object), num_subspaces, axis=1):
        codebook = subvectors[:codebook_size].copy()
        for iterations_left in range(num_iterations, -1, -1):
            squared_distances = ((subvectors[:, None] - codebook) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            for centroid_id in set(assignments) if iterations_left else ():
                members = subvectors[assignments == centroid_id]
                codebook[centroid_id] = members.sum(axis=0) // len(members)
        codes.append(assignments.tolist())
        codebooks.append(codebook.tolist())
        errors += squared_distances.min(axis=1)
    return list(map(bytes, zip(*codes))), errors.tolist(), codebooks


def train_language_detector(
    examples: Iterable[tuple[str, str]],
) -> Callable[[str], str]:
    """Train a detector on (language, text) pairs that backs off from words to character n-grams."""

    def extract_features(word: str, order: int) -> list[str]:
        starts = range(len(word) + 3 - order)
        return [f" {word} "[i : i + order] for i in starts] if order else [word]

    orders = (0, 5, 4, 3, 2, 1)
    counts = defaultdict(Counter)
    scores = defaultdict(dict)
    for language, text in set(examples):
        for order in orders:
            counts[language, order].update(
                f for w in tokenize_words(text) for f in extract_features(w, order)
            )
    for (language, order), feature_counts in counts.items():
        total = feature_counts.total()
        for feature, count in feature_counts.items():
            scores[order, feature][language] = math.log1p(count / total / 1e-7)

    def predict(text: str) -> str:
        totals = {language: 0.0 for language, _ in sorted(counts)}
        for word in tokenize_words(text):
            scores_by_order = (
                [scores.get((n, f)) for f in extract_features(word, n)] for n in orders
            )
            matches = list(filter(None, next(filter(any, scores_by_order), [])))
            for language, score in (
                pair for language_scores in matches for pair in language_scores.items()
            ):
                totals[language] += score / len(matches)
        return max(totals, key=totals.get) if tokenize_words(text) else "und"

    return predict


def tokenize_words(text: str | None) -> list[str]:
    """Split text into lowercase alphabetic tokens."""
    return re.findall(r"[^\W\d_]+", (text or "").lower())
