"""Tests for byte-level BPE, using ``tiktoken`` and ``tokenizers`` as reference implementations."""

import base64
import random
import unicodedata
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from placemill.llm import bpe, queries
from placemill.llm.merge_tree import Merges, merge_words
from tests.helpers import sort_nulls_first, get_physical_plan, rows
from tests.llm.brute_force import load_documents, pack_token_ids, unpack_token_ids
from tests.llm.corpora import EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def rank_file(vocabularies):
    return bpe.get_tokenizer_path(queries.MULTILINGUAL_RANKS, vocabularies)


@pytest.fixture(scope="module")
def ranked_ids(rank_file):
    """A reference encoder that returns a text's token IDs using ``tiktoken``."""
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def hard_texts():
    """Texts covering whitespace boundaries, a sample of assigned code points and very long words."""
    rng = random.Random(1)
    fragments = [*" \n\t\r\xa0\x85\u3000'.!s1aéЯ語", "  ", "'ll", " the", "\U0001f600"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)
    ]
    assigned_chars = [
        c
        for c in map(chr, range(0x20000))
        if unicodedata.category(c) not in ("Cn", "Cs")
    ]
    long_texts = [
        "a" * 20_001,
        " " * 5_000 + "x",
        "".join(rng.choices("etaoinsh", k=20_000)),
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *long_texts,
        "".join(f"{c}'s {c} " for c in assigned_chars[::3]),
    ]


def encode_documents(docs_df, vocabulary):
    return [
        unpack_token_ids(ids)
        for _, ids in rows(docs_df.select("doc_id", bpe.encode("text", vocabulary)))
    ]


def test_rank_file_encoding_matches_tiktoken(texts, hard_texts, rank_file, ranked_ids):
    vocabulary = bpe.read_ranks(rank_file)
    assert encode_documents(texts(hard_texts), vocabulary) == list(
        map(ranked_ids, hard_texts)
    )


def test_tokenizer_json_encoding_matches_tokenizers(
    texts, hard_texts, packing_vocabulary, library_ids
):
    assert encode_documents(texts(hard_texts), packing_vocabulary) == list(
        map(library_ids, hard_texts)
    )


@pytest.mark.parametrize("corpus", ["sample_corpus", "awkward_corpus"])
def test_round_trip(request, spark, ranked_ids, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    assert rows(queries.token_round_trip(spark, corpus_dir)) == sort_nulls_first(
        (
            doc_id,
            len(ids),
            sha256(pack_token_ids(ids)).hexdigest(),
            sha256((text or "").encode()).hexdigest(),
        )
        for doc_id, text in load_documents(corpus_dir)
        for ids in [ranked_ids(text)]
    )


def test_round_trip_encodes_once_without_shuffle(spark, awkward_corpus, vocabularies):
    plan = get_physical_plan(queries.token_round_trip(spark, awkward_corpus))
    assert plan.count("by_slice(") == 1
    assert "Exchange" not in plan


def test_unknown_ids_and_invalid_utf8_decode_to_replacement_characters(
    table, packing_vocabulary
):
    ids_df = table("ids binary", [(None,), (pack_token_ids([64, 4_000_000_000]),)])
    decoded_df = ids_df.select(bpe.decode("ids", packing_vocabulary))
    assert rows(decoded_df) == [(b"",), ("a\ufffd".encode(),)]
    # The input is deliberately invalid UTF-8.
    invalid_utf8_ids = bpe.encode(lit(b"a\xff").cast("string"), packing_vocabulary)
    assert (
        ids_df.select(bpe.decode(invalid_utf8_ids, packing_vocabulary)).first()[0]
        == "a\ufffd".encode()
    )


def test_rejects_unsupported_tokenizer_type(vocabularies):
    with pytest.raises(ValueError):
        bpe.read_tokenizer_json(
            bpe.get_tokenizer_path("word_bpe_49k.json", vocabularies)
        )


@given(st.lists(st.integers(0, 1), min_size=1, max_size=40), st.sampled_from([1, 20]))
def test_both_tree_variants_merge_leftmost_lowest_rank_pair(word, num_copies):
    rules = [(0, 0, 1, 2), (0, 1, 1, 3), (2, 0, 0, 4), (1, 2, 2, 5), (3, 3, 3, 0)]
    rules_by_pair = {rule[:2]: rule[2:] for rule in rules}
    expected = list(word)
    while candidates := [
        (rules_by_pair[pair][0], i, rules_by_pair[pair][1])
        for i, pair in enumerate(zip(expected, expected[1:]))
        if pair in rules_by_pair
    ]:
        _, i, token = min(candidates)
        expected[i : i + 2] = [token]
    merged = merge_words(
        np.array(word * num_copies), np.full(num_copies, len(word)), Merges.of(rules)
    )
    assert merged[merged >= 0].tolist() == expected * num_copies
