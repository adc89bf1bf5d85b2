"""Tests for the corpus pipeline, stage by stage and end to end."""

import pytest

import corpus_pipeline
from placemill.llm.tables import read_corpus_table
from placemill.sources.tables import open_table
from tests.helpers import rows
from tests.llm import corpora
from tests.llm.brute_force import unpack_token_ids

FILTER_STAGES = [stage for _, stage in corpus_pipeline.STAGES[:-1]]


def test_drops_bad_documents_and_packs_clean_ones_in_full(spark, tmp_path, library_ids):
    labelled = corpora.make_labelled_documents(200)
    clean_docs = {doc_id: text for doc_id, text, _, toxic in labelled if not toxic}
    clean_docs |= {500: corpora.prose(500, 30_000), 502: corpora.prose(501).upper()}
    bad_docs = {
        501: corpora.prose(501),
        503: clean_docs[500] + " kalo",
        504: corpora.inject_toxic_words(corpora.prose(504), 1),
        505: "1234 5678",
        506: None,
        507: "words of quite another tongue than those that were learned " * 30,
    }
    languages = {doc_id: language for doc_id, _, language, _ in labelled}
    texts = {doc_id: text for doc_id, text, _, _ in labelled} | clean_docs | bad_docs
    tables = {
        "documents": [
            (n, text, languages.get(n), "web", 0) for n, text in texts.items()
        ],
        "labels": [(doc_id, 1, toxic) for doc_id, _, _, toxic in labelled[:150]],
    }
    packed = {}
    for doc_id, *_, ids in rows(
        corpus_pipeline.run(spark, corpora.write(tmp_path, tables))
    ):
        packed[doc_id] = packed.get(doc_id, []) + unpack_token_ids(ids)
    assert packed == {
        doc_id: [*library_ids(text), 2] for doc_id, text in clean_docs.items()
    }


@pytest.mark.parametrize("stage", FILTER_STAGES)
def test_filter_stage_returns_unmodified_subset_of_edge_case_rows(
    spark, awkward_corpus, stage
):
    docs = corpora.with_conflicting_columns(
        read_corpus_table(spark, awkward_corpus, "documents")
    )
    result = stage(spark, docs, awkward_corpus)
    output_rows, input_rows = rows(result), rows(docs)
    assert result.dtypes == docs.dtypes
    assert set(output_rows) < set(input_rows)
    assert {None, 1, 2, 400} <= {row[0] for row in output_rows}


def test_packing_handles_edge_case_rows(spark, awkward_corpus, vocabularies):
    docs = corpora.with_conflicting_columns(
        read_corpus_table(spark, awkward_corpus, "documents")
    )
    packed = corpus_pipeline.pack(spark, docs, awkward_corpus)
    assert rows(packed.filter("piece = 0").select("doc_id")) == rows(
        docs.select("doc_id")
    )


def test_empty_corpus_passes_through_all_stages(spark, empty_corpus, vocabularies):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


def test_cli_publishes_sequences(spark, tmp_path, output, library_ids, capsys, caplog):
    texts = [corpora.prose(doc_id % 2, 30) for doc_id in range(3)]
    documents = [(doc_id, text, None, "web", 0) for doc_id, text in enumerate(texts)]
    corpus_pipeline.main([corpora.write(tmp_path, {"documents": documents}), output])
    (sequence,) = open_table(spark, output).collect()
    assert sorted(sequence["keys"]) == [1, 2]
    expected_ids = [[*library_ids(texts[doc_id]), 2] for doc_id in sequence["keys"]]
    assert unpack_token_ids(sequence["ids"]) == expected_ids[0] + expected_ids[1]
    assert spark.read.parquet(capsys.readouterr().out.strip()).count() == 1
    assert "exact_dedup left 2 rows" in caplog.messages
