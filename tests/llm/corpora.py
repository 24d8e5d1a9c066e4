"""Synthetic documents and helpers for the corpus tests."""

import os
import random
import re

import duckdb
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimwright.sources.tables import create_small_dataframe
from tests.support import assert_same_rows

# Column names that operators use internally. Input columns with the same names must be preserved.
CONFLICTING_COLUMNS = (
    "row",
    "note",
    "block",
    "key",
    "id",
    "size",
    "digest",
    "shard",
    "words",
    "given",
    "pieces",
    "toxic",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "\n\n",
    "one",
    "ONE",
    "no\xa0break and wide \x1c\x85spaces",
    "İstanbul ΟΔΟΣ Straße é 😀 漢字",
    "nul\0inside\r\n",
]


def generate_words(seed, n_words, vocabulary=5_000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def apply_random_edits(words, seed, n_edits):
    rng, words = random.Random(seed), list(words)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"x{rng.randrange(4)}"
    return words


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text)`` tuples or auto-numbered texts, adding ``CONFLICTING_COLUMNS``."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    df = create_small_dataframe(spark, rows, "doc_id long, text string").coalesce(2)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def assert_input_columns_preserved(rows):
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}


def assert_matches_corpus_sql(df, data_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(query)
        assert df.columns == expected.columns
        assert_same_rows(df.collect(), expected.fetchall())


def tokenizer_path(name="word_bpe_49k.json"):
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def load_reference_tokenizer(name="word_bpe_49k.json"):
    return Tokenizer.from_file(tokenizer_path(name))
