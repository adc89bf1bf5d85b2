"""Small test corpora. All languages, toxic words and URLs are synthetic."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placemill.llm.tables import SCHEMAS

SYLLABLES = {
    "aa": "ka lo mi tu sa ne ri po ve da".split(),
    "bb": "schö ber ung keit ach lich ste ver zü ne".split(),
    "cc": "жа ло ми ту се ны ря по ве да".split(),
}
TOXIC_WORDS = ["grumbnork", "snarfwit", "blorphead", "dweezle"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two  WORDS",
    "1234 ?!",
    "É é İ ǅ ß K\u212a",
    "nul\0byte \x1c\x85\xa0\u2028 e\u0301 \U0001f600\U0001f600 日本語のテキスト",
    "it's  they'll\n\n <|endoftext|> \r\n end ",
]


def prose(seed: int, words: int = 80, language: str = "aa") -> str:
    """Generate text from words of one to three syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    syllable_counts = (rng.randint(1, 3) for _ in range(words))
    return (
        " ".join(
            "".join(rng.choices(syllables, k=count)) for count in syllable_counts
        ).capitalize()
        + "."
    )


def inject_toxic_words(text: str, seed: int) -> str:
    """Insert two toxic words at random positions in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for toxic_word in rng.choices(TOXIC_WORDS, k=2):
        words.insert(rng.randrange(len(words)), toxic_word)
    return " ".join(words)


def make_labelled_documents(count: int) -> list[tuple[int, str, str, int]]:
    """Generate (ID, text, language, label) rows. Every fifth document is toxic."""
    documents = []
    for doc_id in range(count):
        language = list(SYLLABLES)[doc_id % 3]
        is_toxic = doc_id % 5 == 0
        text = prose(doc_id, language=language)
        text = inject_toxic_words(text, doc_id) if is_toxic else text
        documents.append((doc_id, text, language, int(is_toxic)))
    return documents


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Build tables with nulls in every column, duplicate rows and IDs, skew and a very long text."""
    labelled_docs = make_labelled_documents(150)
    documents = [
        (n, text, language, "web", len(text)) for n, text, language, _ in labelled_docs
    ]
    documents += [
        (200 + n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    skewed_texts = [prose(300), prose(300).swapcase()] * 40
    documents += [
        (300 + n, text, "aa", "hot", 1) for n, text in enumerate(skewed_texts)
    ]
    documents += [
        (400, prose(400, 60_000), "aa", "web", 0),
        (None, prose(401), "aa", None, 0),
    ]
    documents += [
        documents[1],
        documents[1],
        (2, prose(402), "aa", "web", 0),
        (None,) * 5,
    ]
    labels = [(doc_id, doc_id % 2, toxic) for doc_id, _, _, toxic in labelled_docs]
    labels += [labels[0], (None, 1, 1), (7, None, None), (999, 1, 1)]

    hosts = [
        "example.com",
        "WWW.Example.com",
        "a.www.example.com",
        "myexample.com",
        "com",
        "x.net",
    ]
    hosts += ["spam-farm.example.org", "spammer.org", "xxx.casino.net"]
    hosts += ["example.com:80", "É.net", ""]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/a",
        "/es/1?x=/en/",
        "?/en/",
        "#/fr/",
        "/fr/a://b.com/",
    ]
    urls = [f"https://{host}{path}" for host in hosts for path in paths]
    urls += [None, "", "example.com/en/", "://", "http://x.net/es/" + "a\n" * 50_000]
    pages = [(page_id, url, None) for page_id, url in enumerate(urls)]
    pages += [pages[3]] * 50 + [(None, urls[3], ""), (3, urls[4], "")]

    noise = np.random.default_rng(1).normal(size=(120, 8))
    vectors = [
        *noise[:60].tolist(),
        *(noise[:60:3].repeat(3, axis=0) + noise[60:] / 3).tolist(),
    ]
    vectors += [
        None,
        [],
        [0.0] * 8,
        [None] + [1.0] * 7,
        [float("nan")] * 8,
        [float("inf")] * 8,
    ] * 2
    vectors += [vectors[0]] * 40 + [[1.0, 2.0], [2.0, 4.1], [-1.0]]
    embeddings = [(vec_id, vector, vec_id % 2) for vec_id, vector in enumerate(vectors)]
    embeddings += [embeddings[5], (None, vectors[7], None), (8, vectors[10], None)]
    return {
        "documents": documents,
        "labels": labels,
        "pages": pages,
        "embeddings": embeddings,
    }


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate and output columns."""
    column_names = """id row text_key hash content count group group_size kept keep_id component_id node
        size fingerprint score spans words place label host path token pattern verdict vector piece
        start length ids offset sequence_id language toxic tags in_target block _salt _draw a.b
        n form output query_id rank tile dimensions code error entries lower digest"""
    return df.select("*", *[lit("extra").alias(name) for name in column_names.split()])


def write(corpus_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write a corpus with three Parquet files per table. Omitted tables are written empty."""
    for table_name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row)) for row in rows_by_table.get(table_name, [])
        ]
        (corpus_dir / f"{table_name}.parquet").mkdir()
        for part in range(3):
            path = corpus_dir / f"{table_name}.parquet" / f"part-{part}.parquet"
            pq.write_table(pa.Table.from_pylist(records[part::3], schema), path)
    return str(corpus_dir)
