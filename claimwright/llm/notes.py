"""Join per-document annotations (notes) back onto the document rows.

Notes are a materialized table ``(row, note)`` with at most one row per ``tasks.row_key``.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.llm.bloom import (
    MAX_FILTER_BYTES,
    fits_one_filter,
    might_contain,
    build_bloom_filter,
)
from claimwright.llm.tasks import (
    make_batch_udf,
    row_key,
    unique_column_name,
    with_struct_fields,
)


def with_note(
    docs: DataFrame, notes: DataFrame, apply: Callable[[Column], Column]
) -> DataFrame:
    """Left join each document's note (null if it has none) and add the fields of ``apply(note)`` as columns."""
    key_col = unique_column_name()
    note_col = unique_column_name()
    # Avoid a broadcast join: notes grow with the corpus and compress so well that Spark would underestimate their size.
    notes = notes.select("row", "note").toDF(key_col, note_col).hint("merge")
    joined = docs.withColumn(key_col, row_key()).join(notes, key_col, "left")
    return with_struct_fields(joined, apply(F.col(note_col))).drop(key_col, note_col)


def with_sparse_note(
    docs: DataFrame,
    notes: DataFrame,
    apply: Callable[[Column], Column],
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Join sparse notes like ``with_note``, using a Bloom filter so that documents without one can skip the shuffle.

    Falls back to joining all documents if there are too many notes for a filter of ``max_filter_bytes``.
    """
    n_notes = notes.count()
    if not fits_one_filter(n_notes, max_filter_bytes):
        return with_note(docs, notes, apply)
    bloom_filter = build_bloom_filter(
        notes.select(F.xxhash64("row")), n_notes, max_filter_bytes
    )
    might_match = make_batch_udf(
        partial(
            _might_have_note, docs.sparkSession.sparkContext.broadcast(bloom_filter)
        ),
        pa.bool_(),
    )
    null_note = F.lit(None).cast(notes.schema["note"].dataType)
    unmatched_docs = with_struct_fields(
        docs.filter(~might_match(F.xxhash64(row_key()))), apply(null_note)
    )
    return with_note(
        docs.filter(might_match(F.xxhash64(row_key()))), notes, apply
    ).union(unmatched_docs)


def _might_have_note(noted: Broadcast, hashes: pa.Array) -> pa.Array:
    return pa.array(might_contain(noted.value, hashes.to_numpy().view(np.uint64)))
