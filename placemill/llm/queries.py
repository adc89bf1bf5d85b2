"""Queries that run each corpus operator on its full table with production parameters.

The queries take ``(spark, folder)``, like those in :mod:`placemill.plans`. Queries that tokenize
text load their vocabulary from ``TOKENIZER_DIR``. Equivalent SQL, where it exists, is in
:mod:`placemill.llm.queries_sql`.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    try_sum,
    when,
    zeroifnull,
)

from placemill.llm import bpe
from placemill.llm.cross_entropy import cross_entropy_difference
from placemill.llm.embeddings import find_similar_vectors
from placemill.llm.exact_copies import find_exact_copies
from placemill.llm.infilling import fill_in_middle, restore_text
from placemill.llm.language import fit_language_model, identify_language
from placemill.llm.license_templates import BASE_PHRASES, COMMON_LICENSES
from placemill.llm.licenses import scan_licenses
from placemill.llm.packing import chunk_documents, pack_pieces
from placemill.llm.retrieval import top_inner_products
from placemill.llm.sampling import in_fold
from placemill.llm.simhash import find_near_copies
from placemill.llm.tables import read_corpus_table
from placemill.llm.toxicity import (
    fit_tagger,
    select_labelled_examples,
    score_toxicity,
    tag_by_cue_stems,
)
from placemill.llm.url_rules import RULE_SCHEMA, apply_url_rules
from placemill.llm.vector_codes import compress_vectors
from placemill.llm.vectors import quantize
from placemill.operators.small_tables import skew_safe_join, create_local_table

# Site rules take priority. The spam and adult host patterns apply only when no site rule matches.
SITE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
SPAM_PATTERNS = (
    "*^adult^*",
    "*^casino^*",
    "*^pills^*",
    "*^porn^*",
    "*^spam^*",
    "*^xxx^*",
)

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
MIN_COSINE = 0.9
TOXICITY_THRESHOLD = 0.7

# Scale factor for quantizing vectors to integers before search and compression.
VECTOR_SCALE = 256


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page. ``rule`` holds the winning pattern if it is a site rule."""
    rules = [(pattern, verdict, 1) for pattern, verdict in SITE_RULES.items()]
    rules += [(pattern, "block", 0) for pattern in SPAM_PATTERNS]
    pages = read_corpus_table(spark, folder, "pages")
    site_rule = when(col("pattern").isin(*SITE_RULES), col("pattern")).alias("rule")
    verdicts = apply_url_rules(pages, create_local_table(spark, rules, RULE_SCHEMA))
    return verdicts.select("page_id", "host", "path", site_rule, "verdict", "pattern")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses each document names or quotes, counting base phrases separately."""

    def format_labels(spans: Column) -> Column:
        return array_join(array_sort(array_distinct(spans["label"])), ",")

    spans = col("spans")
    base_spans = F.filter(spans, lambda span: span["template"] < len(BASE_PHRASES))
    return scan_licenses(
        read_corpus_table(spark, folder, "documents"), COMMON_LICENSES
    ).select(
        "doc_id",
        "n_words",
        size(base_spans).cast("bigint").alias("n_base"),
        array_min(base_spans["first_word"]).alias("first_word"),
        array_max(base_spans["first_word"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        zeroifnull(array_max(spans["similarity"])).alias("score"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into 1024-token sequences, returning their positions and checksums."""
    vocabulary = bpe.read_tokenizer_json(bpe.get_tokenizer_path(PACKING_TOKENIZER))
    docs = read_corpus_table(spark, folder, "documents")
    chunks = chunk_documents(docs, vocabulary, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's neighbor count at cosine similarity >= 0.9 and its canonical vector."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return find_similar_vectors(vectors, MIN_COSINE).drop("group_size")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the newest (largest id) as kept."""
    docs = read_corpus_table(spark, folder, "documents")
    return find_exact_copies(docs, keep="largest", ignore_case=True)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    vocabulary = bpe.read_ranks(bpe.get_tokenizer_path(MULTILINGUAL_RANKS))
    docs = read_corpus_table(spark, folder, "documents")
    return docs.select(
        "doc_id", bpe.round_trip("text", vocabulary).alias("trip")
    ).select(
        "doc_id",
        bpe.count_ids("trip.ids").alias("n_tokens"),
        sha2("trip.ids", 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and its connected component at Hamming distance <= 2."""
    docs = read_corpus_table(spark, folder, "documents")
    groups = find_near_copies(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding a quarter out of training to measure accuracy."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = in_fold("doc_id", 2, folds=4)
    prediction = identify_language("text", fit_language_model(docs.filter(~held_out)))
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    ).select(
        "doc_id", "held_out", col("guess.language").alias("lang_pred"), "guess.score"
    )


def quality_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents by cross-entropy difference between the high-quality set and the corpus."""
    high_quality = read_corpus_table(spark, folder, "labels").filter("quality = 1")
    return cross_entropy_difference(
        read_corpus_table(spark, folder, "documents"), high_quality
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding a third out of training."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = in_fold("doc_id", 1, folds=3)
    labels = read_corpus_table(spark, folder, "labels").filter(~held_out)
    toxicity = score_toxicity(
        "text", fit_tagger(tag_by_cue_stems(select_labelled_examples(docs, labels)))
    )
    predicted = (
        (col("rating.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    return docs.select(
        "doc_id", held_out.alias("held_out"), toxicity.alias("rating")
    ).select("doc_id", "held_out", "rating.score", predicted, "rating.spans")


def infilling_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with output and restored text digests."""
    docs = read_corpus_table(spark, folder, "documents")
    sample = fill_in_middle("text", "doc_id", seed=1, percent=90, spm_percent=20)
    samples = docs.select("doc_id", sample.alias("sample")).select("doc_id", "sample.*")
    digests = {
        "output_sha256": sha2("output", 256),
        "restored_sha256": sha2(restore_text("output", "form"), 256),
    }
    return samples.withColumns(digests).drop("output")


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 5 neighbors by inner product of each vector whose id is divisible by 50."""
    vectors = _read_quantized_embeddings(spark, folder)
    return top_inner_products(vectors, vectors.filter(col("vec_id") % 50 == 0), k=5)


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's hex code, quantization error, per-label error and codebook digest."""
    vectors = _read_quantized_embeddings(spark, folder)
    codes, codebooks = compress_vectors(
        vectors, parts=16, entries=64, rounds=2, keep=["label"]
    )
    label_errors = codes.groupBy("label").agg(try_sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    return skew_safe_join(codes, label_errors, ["label"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def _read_quantized_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    vectors = read_corpus_table(spark, folder, "embeddings")
    return vectors.withColumn("embedding", quantize("embedding", VECTOR_SCALE))
