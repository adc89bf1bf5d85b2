"""Corpus and vocabulary fixtures."""

import os

import pytest

from placemill.llm import bpe, queries, toxicity
from tests.llm import corpora


@pytest.fixture(scope="session")
def sample_corpus(data_dir):
    """A sample corpus of 1,000 documents."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_corpus(spark, tmp_path_factory):
    return corpora.write(
        tmp_path_factory.mktemp("awkward-corpus"), corpora.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return corpora.write(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(scope="session")
def texts(table):
    """A factory that creates a documents DataFrame from texts, with sequential IDs from 0."""
    return lambda values: table("doc_id bigint, text string", enumerate(values))


@pytest.fixture(scope="session")
def labelled(table):
    """Labelled documents in three languages. Every fifth document is toxic."""
    schema = "doc_id bigint, text string, lang string, toxic int"
    return table(schema, corpora.make_labelled_documents(300))


@pytest.fixture(scope="session")
def tagger(labelled):
    return toxicity.fit_tagger(
        toxicity.tag_by_cue_stems(toxicity.select_labelled_examples(labelled, labelled))
    )


@pytest.fixture(scope="session")
def vocabularies():
    """The directory containing the tokenizer vocabulary files."""
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


@pytest.fixture(scope="session")
def packing_vocabulary(vocabularies):
    return bpe.read_tokenizer_json(
        bpe.get_tokenizer_path(queries.PACKING_TOKENIZER, vocabularies)
    )


@pytest.fixture(scope="session")
def library_ids(vocabularies):
    """A reference encoder that returns a text's token IDs using the ``tokenizers`` library."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(
        bpe.get_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
