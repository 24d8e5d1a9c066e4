"""Convert raw documents into packed training sequences: ``python corpus_pipeline.py DATA_DIR OUT_DIR``.

``DATA_DIR`` contains ``documents.parquet`` and ``labels.parquet``. Each stage reads the previous stage's full output,
which is persisted in the shared directory. All stages but the last preserve the input schema and update ``n_chars``
when the text changes. Stages that rewrite text replace nulls with empty strings. Empty input produces empty output.

Intermediate output written before redaction still contains PII, so secure the shared directory like the input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.llm.jaccard_join import drop_near_duplicates
from claimwright.llm.line_dedup import drop_repeated_lines
from claimwright.llm.packing import chunk_documents, pack_pieces
from claimwright.llm.pii import redact_personal_data
from claimwright.llm.queries import read_corpus_table, train_toxicity_model
from claimwright.llm.tasks import rewrite_text
from claimwright.session import build_session
from claimwright.sources.workspace import store


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on the labels and drop the documents it flags. Identical texts get the same prediction."""
    return train_toxicity_model(spark, docs, sf_dir).drop_toxic(docs)


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines found in ten or more rows, keeping the first occurrence, and drop rows left blank.

    For a heavily duplicated text, the copy with the smallest id stays intact. Exact duplicate rows get the same result.
    """
    return rewrite_text(docs, partial(drop_repeated_lines, keep_first=True)).filter(
        F.col("text").rlike(r"\S")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each near-duplicate cluster to one row with the smallest id, also dropping its exact duplicates.

    Rows with a null id or no words are never treated as near duplicates.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders naming their type. All rows are kept, including duplicates."""
    return rewrite_text(docs, redact_personal_data)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ids and sequence position. All rows are packed, including duplicates."""
    return pack_pieces(chunk_documents(docs))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("jaccard_join", drop_near_copies),
    ("pii", redact),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. The caller is responsible for writing the final result."""
    docs = read_corpus_table(spark, sf_dir)
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    for stage in upstream_stages:
        docs = store(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("out_dir", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.out_dir)
