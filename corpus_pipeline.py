"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Filter stages preserve the input schema and row values, and return an empty DataFrame for empty
input. Texts are evaluated without truncation, and ids may be null or duplicated.

``spark-submit corpus_pipeline.py CORPUS OUTPUT`` runs all stages and publishes the sequences.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from placemill.llm import bpe, queries
from placemill.llm.exact_copies import drop_exact_copies
from placemill.llm.language import fit_language_model, filter_by_language_score
from placemill.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from placemill.llm.simhash import drop_near_copies
from placemill.llm.tables import read_corpus_table
from placemill.llm.toxicity import (
    drop_toxic,
    fit_tagger,
    select_labelled_examples,
    tag_by_cue_stems,
)
from placemill.session import build_session
from placemill.storage.files import read_parquet
from placemill.storage.publishing import PublishedFolder
from placemill.storage.workspace import scratch_path, scratch_scope

log = logging.getLogger(__name__)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a tagger trained on the labelled documents in ``sf_dir``.

    Null and empty texts are kept. If no document is labelled toxic, all rows are kept.
    """
    corpus, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    tagger = fit_tagger(tag_by_cue_stems(select_labelled_examples(corpus, labels)))
    return drop_toxic(docs, tagger, threshold=queries.TOXICITY_THRESHOLD)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or don't confidently match a known language.

    The model is trained on rows that have a ``lang``. If there are none, all rows are kept.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id.

    Null and empty texts are treated as equal. If rows tie on the largest id, only one is kept.
    """
    return drop_exact_copies(docs, keep="largest", ignore_case=True)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each SimHash cluster.

    Texts without words form one cluster. If rows tie on the smallest id, only one is kept.
    """
    return drop_near_copies(
        docs, shingle_words=queries.SHINGLE_WORDS, max_distance=queries.MAX_BIT_DISTANCE
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a sequence.

    A null or empty text yields only the end-of-document token. Use ``assemble_sequences`` to
    concatenate the chunks.
    """
    vocabulary = bpe.read_tokenizer_json(
        bpe.get_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    chunks = chunk_documents(
        docs, vocabulary, queries.SEQUENCE_TOKENS, queries.END_OF_DOCUMENT
    )
    packed = pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")), queries.SEQUENCE_TOKENS
    )
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("toxicity", filter_toxicity),
    ("language_id", filter_language),
    ("exact_dedup", dedup_exact),
    ("simhash_near_dedup", dedup_near),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = read_parquet(spark, result.schema, path)
        log.info("%s left %d rows", name, docs.count())
    return docs


def publish_sequences(spark: SparkSession, corpus_dir: str, output: str) -> str:
    """Publish a corpus as one row per training sequence and return the output directory.

    Any previous output is replaced atomically, and intermediate tables are cleaned up.
    """
    with scratch_scope(spark), PublishedFolder(
        spark, output
    ).replacement() as write_dir:
        assemble_sequences(run(spark, corpus_dir)).write.parquet(write_dir)
    return output


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline, log the row count after each stage, and print the output directory."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="where the sequences are published")
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    print(publish_sequences(build_session(), args.corpus, args.output))


if __name__ == "__main__":
    main()
