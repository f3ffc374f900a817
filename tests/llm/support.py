"""Synthetic documents and pure-Python reference implementations for testing the operators."""

import itertools
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import expr, lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "doc_order",
    "text_hash",
    "node",
    "root",
    "first",
    "line",
    "size",
    "count",
    "rank",
    "_0",
    "_1",
    "a.b `c`",
)


def document_rows(rows):
    """Build document records from (doc_id, text) or (doc_id, text, source) tuples."""
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en",
            "source": (*optional_source, "web")[0],
            "n_chars": len(text or "") or None,
        }
        for doc_id, text, *optional_source in rows
    ]


def documents(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(document_rows(rows), DOCUMENTS_SCHEMA)
    )


def write_corpus(folder, rows, labels=(), benchmark=()):
    """Write the documents, labels and benchmark tables as Parquet and return the folder path.

    Inputs are tuples: documents as in `document_rows`, labels (doc_id, quality, toxic), benchmark (item_id, text).
    """
    pq.write_table(
        pa.Table.from_pylist(document_rows(rows), DOCUMENTS_SCHEMA),
        folder / "documents.parquet",
    )
    for table_name, table_rows, schema in (
        (
            "labels",
            labels,
            pa.schema(
                [("doc_id", pa.int64()), ("quality", pa.int32()), ("toxic", pa.int32())]
            ),
        ),
        (
            "benchmark",
            benchmark,
            pa.schema([("item_id", pa.int64()), ("text", pa.string())]),
        ),
    ):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in table_rows], schema
        )
        pq.write_table(table, folder / f"{table_name}.parquet")
    return str(folder)


def with_conflicting_columns(docs_df):
    return docs_df.select(
        "*",
        *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS],
        expr("map('a', 1) AS tags"),
    )


def assert_input_columns_preserved(result_df):
    rows = result_df.collect()
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )
    assert all(row["tags"] == {"a": 1} for row in rows)


def generate_text(num_words, seed):
    """Generate a text of `num_words` random pseudo-words."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_random_words(text, num_words, seed):
    """Return the text with `num_words` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), num_words):
        tokens[index] = generate_text(1, rng.random())
    return " ".join(tokens)


def edge_case_rows():
    """Return rows covering nulls, blanks, duplicate rows and IDs, special characters and a very long text."""
    duplicate_row_text = generate_text(30, "twice")
    shared_text = generate_text(30, "shared")
    return [
        (900, None, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (903, "one"),
        (904, "ONE"),
        (905, duplicate_row_text),
        (905, duplicate_row_text),
        (906, shared_text, None),
        (906, generate_text(30, "other")),
        (None, shared_text),
        (None, generate_text(30, "nameless")),
        (None, None, None),
        (-(2**63), "a\0b \0 naïve Ünï 😀 " + generate_text(20, "signs")),
        (2**62, "a\0b \0 naïve Ünï 😀 " + generate_text(20, "signs")),
        (907, "x" * 5_000 + " " + generate_text(30_000, "long")),
    ]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def id_order(doc_id):
    return float("inf") if doc_id is None else doc_id


def similarity_components(sets, threshold_percent):
    """Return each set's connected component in the Jaccard similarity graph, as a set of indices."""
    components = [{index} for index in range(len(sets))]
    for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2):
        overlap = len(a & b)
        if (
            overlap
            and 100 * overlap >= threshold_percent * (len(a) + len(b) - overlap)
            and components[i] is not components[j]
        ):
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    return components
