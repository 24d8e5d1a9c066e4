"""Remove boilerplate lines shared by many documents, such as menus, cookie notices and footers.

Most lines occur once. Two Bloom filters exclude those map-side, so only candidate duplicates are shuffled and then
verified by their text. A line's key is the line with leading and trailing ASCII whitespace stripped and A-Z lowercased.
Blank lines have no key and are always kept. Only documents that lose a line are shuffled to join the lines to drop.
"""

from collections import defaultdict
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from claimwright.llm.bloom import (
    MAX_FILTER_BYTES,
    fits_one_filter,
    map_with_sharded_filters,
    might_contain,
    build_duplicate_filter,
)
from claimwright.llm.exchange import Lookup
from claimwright.llm.fingerprints import hash_each
from claimwright.llm.notes import with_sparse_note
from claimwright.llm.tasks import make_row_udf, row_key, text_bytes, sanitized_text
from claimwright.sources.workspace import store

MIN_DOCUMENTS = 10

# Per-line memory overhead in a task, excluding the text itself.
LINE_OVERHEAD_BYTES = 32

CANDIDATE_FIELDS = {"key": pa.binary(), "line_numbers": pa.list_(pa.int32())}
CANDIDATES_TYPE = pa.list_(pa.struct(CANDIDATE_FIELDS))


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    keep_first: bool = False,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Drop ``text`` lines whose key is in at least ``min_documents`` documents; add ``n_lines`` and ``n_dropped``.

    With ``keep_first``, the first occurrence of each key is kept, ordered by document id (nulls first) and then line
    number. Every row counts as a document regardless of its id, and identical rows get identical results. Null text
    becomes an empty string, which counts as one blank line. Empty input gives empty output. ``max_filter_bytes`` caps
    the broadcast filter size; a corpus with too many lines falls back to sharded filters, with the same result.
    """
    if min_documents < 2:
        raise ValueError(
            f"a repeated line is in at least 2 documents, not {min_documents}"
        )
    candidates = store(find_candidate_lines(docs, max_filter_bytes))
    position = F.struct("row", F.col("line_numbers")[0].alias("line_number"))
    first_position_agg = [F.min(position).alias("first")] if keep_first else []
    repeated_keys = candidates.groupBy("key").agg(
        F.count("*").alias("n_documents"), *first_position_agg
    )
    repeated_keys = store(repeated_keys.where(F.col("n_documents") >= min_documents))

    lines = candidates.join(repeated_keys, "key").withColumn(
        "line_number", F.explode("line_numbers")
    )
    if keep_first:
        lines = lines.where(F.struct("row", "line_number") != F.col("first"))
    lines_to_drop = store(
        lines.groupBy("row").agg(F.collect_set("line_number").alias("note"))
    )
    return with_sparse_note(docs, lines_to_drop, _drop_lines, max_filter_bytes)


def find_candidate_lines(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``(row, key, line_numbers)`` for each document and line key that may also occur in another document."""
    texts = docs.select(row_key().alias("row"), text_bytes().alias("text"))
    line_breaks = F.octet_length("text") - F.octet_length(
        F.replace("text", F.lit("\n"))
    )
    n_lines, n_bytes = docs.agg(
        F.sum(line_breaks + 1), F.sum(F.octet_length("text"))
    ).first()
    n_lines = n_lines or 0
    if not fits_one_filter(n_lines, max_filter_bytes):
        schema = pa.schema(
            {"row": to_arrow_type(texts.schema["row"].dataType.toNullable())}
            | CANDIDATE_FIELDS
        )
        total_bytes = n_bytes + LINE_OVERHEAD_BYTES * n_lines
        return map_with_sharded_filters(
            texts,
            _hash_line_keys,
            total_bytes,
            partial(_find_block_candidates, schema),
            schema,
        )
    duplicate_filter = build_duplicate_filter(
        texts.select("text"), _hash_line_keys, n_lines, max_filter_bytes
    )
    candidates_udf = make_row_udf(
        partial(
            _find_text_candidates,
            docs.sparkSession.sparkContext.broadcast(duplicate_filter),
        ),
        CANDIDATES_TYPE,
    )
    return texts.select("row", candidates_udf("text").alias("suspects")).select(
        "row", F.inline("suspects")
    )


def _group_lines_by_key(text: bytes) -> dict[bytes, list[int]]:
    lines = defaultdict(list)
    for line_number, line in enumerate(text.lower().split(b"\n")):
        if key := line.strip():
            lines[key].append(line_number)
    return lines


def _hash_line_keys(batch: pa.RecordBatch) -> np.ndarray:
    return hash_each(
        [key for text in batch["text"].to_pylist() for key in _group_lines_by_key(text)]
    )


def _find_text_candidates(
    twice: Broadcast, text: bytes
) -> list[tuple[bytes, list[int]]]:
    lines = _group_lines_by_key(text)
    return [
        line
        for line, is_candidate in zip(
            lines.items(), might_contain(twice.value, hash_each(lines))
        )
        if is_candidate
    ]


def _find_block_candidates(
    schema: pa.Schema, block: pa.Table, is_suspected: Lookup
) -> pa.Table:
    documents = zip(block["row"].to_pylist(), block["text"].to_pylist())
    lines = [
        (row, *line)
        for row, text in documents
        for line in _group_lines_by_key(text).items()
    ]
    candidates = compress(lines, is_suspected(hash_each([key for _, key, _ in lines])))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, candidate)) for candidate in candidates], schema
    )


def _drop_lines(line_numbers: Column) -> Column:
    def build_result(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        kept_lines = F.when(line_numbers.isNull(), lines).otherwise(
            F.transform(kept_indices, lambda i: lines[i])
        )
        return F.struct(
            F.array_join(kept_lines, "\n").alias("text"),
            F.size(lines).cast("long").alias("n_lines"),
            F.coalesce(F.array_size(line_numbers), F.lit(0))
            .cast("long")
            .alias("n_dropped"),
        )

    # Bind the lines to a lambda argument so the text is split once rather than once per kept line.
    return F.transform(F.array(F.split(sanitized_text(), "\n")), build_result)[0]
