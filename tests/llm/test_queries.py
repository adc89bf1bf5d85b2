"""Tests for invariants shared by all corpus queries and operators."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from pathlib import Path
from pkgutil import iter_modules

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from placemill import llm
from placemill.llm import bpe, queries, queries_sql, tables
from placemill.llm.cross_entropy import cross_entropy_difference
from placemill.llm.embeddings import find_similar_vectors
from placemill.llm.exact_copies import find_exact_copies
from placemill.llm.infilling import fill_in_middle
from placemill.llm.licenses import scan_licenses
from placemill.llm.retrieval import top_inner_products
from placemill.llm.simhash import find_near_copies
from placemill.llm.url_rules import RULE_SCHEMA, apply_url_rules
from placemill.llm.vector_codes import compress_vectors
from placemill.llm.vectors import quantize
from tests.comparison import assert_same_table, run_sql
from tests.helpers import executors_lost, sort_nulls_first, recorded_plans, rows
from tests.llm import corpora

QUERIES = [
    queries.url_verdicts,
    queries.license_labels,
    queries.packed_pieces,
    queries.similar_embeddings,
    queries.exact_copies,
    queries.token_round_trip,
    queries.near_copies,
    queries.predicted_languages,
    queries.quality_likeness,
    queries.toxicity_scores,
    queries.infilling_samples,
    queries.best_matches,
    queries.compressed_embeddings,
]
SQL_BY_QUERY = {
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.similar_embeddings: queries_sql.SIMILAR_EMBEDDINGS,
    queries.exact_copies: queries_sql.EXACT_DUPLICATES,
    queries.infilling_samples: queries_sql.INFILLING_SAMPLES,
    queries.best_matches: queries_sql.BEST_MATCHES,
}


@pytest.fixture(scope="module")
def awkward_results(spark, awkward_corpus, vocabularies):
    """Run all queries and the pipeline concurrently and return their results by function."""
    all_queries = [corpus_pipeline.run, *reversed(QUERIES)]
    with ThreadPoolExecutor(6) as pool:
        results = pool.map(
            lambda query: query(spark, awkward_corpus).toArrow(), all_queries
        )
        return dict(zip(all_queries, results))


@pytest.mark.parametrize("query", SQL_BY_QUERY)
@pytest.mark.parametrize("corpus", ["sample_corpus", "awkward_corpus"])
def test_query_matches_reference_sql(request, spark, corpus, query):
    if corpus == "awkward_corpus":
        request.getfixturevalue("as_if_large")
    corpus_dir = request.getfixturevalue(corpus)
    expected = run_sql(SQL_BY_QUERY[query], corpus_dir, tables.SCHEMAS)
    assert_same_table(query(spark, corpus_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "query",
    [queries.predicted_languages, queries.quality_likeness, queries.toxicity_scores],
)
def test_scores_every_edge_case_row(awkward_results, query):
    results = awkward_results[query].to_pylist()
    scored = sort_nulls_first(
        (row["doc_id"], abs(row["score"]) < 100) for row in results
    )
    assert scored == sort_nulls_first(
        (row[0], True) for row in corpora.make_edge_case_rows()["documents"]
    )


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, empty_corpus, vocabularies, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("query", [queries.license_labels, queries.exact_copies])
def test_plans_contain_no_python_udfs(spark, awkward_corpus, query):
    with recorded_plans() as plans:
        query(spark, awkward_corpus).collect()
    assert len(plans) > 1
    assert not [plan for plan in plans if "Python" in plan or "InArrow" in plan]


@pytest.mark.parametrize(
    "name",
    "urls licenses vectors exact near ids entropy infilling matches codes".split(),
)
def test_conflicting_column_names_do_not_affect_results(
    table, packing_vocabulary, name
):
    rules = table(RULE_SCHEMA, [("b", "block", 0)])
    operator = {
        "urls": lambda df: apply_url_rules(df, rules, "doc_id", "text"),
        "licenses": scan_licenses,
        "vectors": lambda df: find_similar_vectors(df, key="doc_id"),
        "exact": find_exact_copies,
        "near": find_near_copies,
        "ids": lambda df: df.select(bpe.encode("text", packing_vocabulary)),
        "entropy": lambda df: cross_entropy_difference(df, col("doc_id") < 3),
        "infilling": lambda df: df.select(fill_in_middle("text", "doc_id")),
        "matches": lambda df: top_inner_products(
            df, df, key="doc_id", embedding="steps"
        ),
        "codes": lambda df: compress_vectors(
            df, 2, 2, key="doc_id", embedding="steps"
        ).codes,
    }[name]
    values = [
        (doc_id, "a://b/ MIT License", [1.0, 9.0 + doc_id]) for doc_id in (1, 2, 3)
    ]
    docs = table("doc_id bigint, text string, embedding array<double>", values)
    docs = docs.withColumn("steps", quantize("embedding"))
    assert rows(operator(corpora.with_conflicting_columns(docs))) == rows(
        operator(docs)
    )


def test_guide_examples_run(spark, awkward_corpus, vocabularies):
    modules = [module.name for module in iter_modules(llm.__path__)]
    namespace = {name: import_module(f"{llm.__name__}.{name}") for name in modules}
    input_tables = {
        "docs": "documents",
        "labels": "labels",
        "pages": "pages",
        "embedded": "embeddings",
    }
    for name, table_name in input_tables.items():
        namespace[name] = tables.read_corpus_table(spark, awkward_corpus, table_name)
    guide = (Path(__file__).parents[2] / "docs" / "corpus.md").read_text("utf-8")
    exec(
        "".join(re.findall("```python\n(.*?)```", guide, re.DOTALL)),
        namespace | {"spark": spark},
    )


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_shuffle_data_loss_does_not_affect_results(
    spark, awkward_corpus, awkward_results, query
):
    with executors_lost(spark):
        # Scores nested in spans can differ by rounding, which is only tolerated in scalar columns.
        result = query(spark, awkward_corpus).drop("spans").toArrow()
    assert_same_table(result, awkward_results[query].select(result.column_names))
