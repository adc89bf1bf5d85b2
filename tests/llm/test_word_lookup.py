"""Tests for mapping blocks of words to token IDs using a partitioned vocabulary."""

import pytest

from placemill.llm.token_blocks import store_blocks
from placemill.llm.word_lookup import look_up_words, read_tokens
from placemill.operators.small_tables import checkpoint_and_measure
from tests.helpers import get_physical_plan

# Synthetic data: a word shared by all blocks, varied word lengths and scripts, and wordless texts.
TEXTS = [f"the {'é' * n}x {'字' * n} w{n % 7} the" for n in range(1, 60)] + ["", "?"]


@pytest.mark.parametrize(
    "entries, group_words, fan_out",
    [(0, 50, 2), (1, 20, 2), (40, 200, 2), (90, 10**6, 512)],
)
def test_tokens_match_dictionary_lookup(table, entries, group_words, fan_out):
    words = dict.fromkeys(" ".join(TEXTS).split())
    token_ids = dict(zip(words, range(3, 3 + entries)))
    texts = [(doc_id, text, False) for doc_id, text in enumerate(TEXTS)]
    texts = table("id long, text string, in_target boolean", texts)
    stored_blocks = store_blocks(
        texts.filter("id < 59").union(texts.filter("id >= 59")), 0, 1000
    )
    vocabulary = checkpoint_and_measure(
        table("word string, token long", token_ids.items())
    )

    tokenized_df = look_up_words(stored_blocks, vocabulary, 2, group_words, fan_out)
    blocks = tokenized_df.toArrow()
    assert "Broadcast" not in get_physical_plan(tokenized_df)
    assert sorted(sum(blocks["ids"].to_pylist(), [])) == list(range(len(TEXTS)))
    for row, ids in enumerate(blocks["ids"].to_pylist()):
        block_words = [
            word for doc_id in ids for word in TEXTS[doc_id].strip("?").split()
        ]
        assert read_tokens(blocks, row).tolist() == [
            token_ids.get(word, 2) for word in block_words
        ]
