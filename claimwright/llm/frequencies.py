"""Compute the corpus-wide document frequency of each document's fingerprints.

A corpus has about one fingerprint per word, too many to explode into rows. Documents are hash-partitioned into
blocks, which send their local counts through an ``exchange`` in packed rows and receive the totals of repeated
fingerprints. The texts are shuffled once. Frequencies are never underestimated, are rarely overestimated, and are
identical for identical fingerprints.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.llm.exchange import Lookup, build_exchange

ROW_OVERHEAD_BYTES = 64

Fingerprints = Callable[[bytes], np.ndarray]
FrequencyLookup = Lookup


def map_with_frequencies(
    docs: DataFrame,
    fingerprint_fn: Fingerprints,
    map_fn: Callable[[pa.Table, FrequencyLookup], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Call ``map_fn`` with each block of documents and a lookup from their fingerprints to document frequencies.

    ``docs`` must have a ``doc_id`` and a binary ``text`` column; rows with the same id go to the same block.
    ``fingerprint_fn`` returns the distinct 64-bit fingerprints of one text.
    """
    n_bytes = (
        docs.agg(F.sum(F.octet_length("text") + ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    exchange = build_exchange(docs.sparkSession, n_bytes)
    partitioned = docs.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.lit(exchange.n_blocks)).cast("int")
    )

    def fingerprint_block(block: pa.Table) -> np.ndarray:
        return np.concatenate(
            [fingerprint_fn(text) for text in block["text"].to_pylist()]
        )

    def process_block(block: pa.Table, lookup_totals: Lookup) -> pa.Table:
        return map_fn(
            block, lambda fingerprints: np.maximum(lookup_totals(fingerprints), 1)
        )

    return exchange.map_with_answers(
        partitioned.groupBy("block"),
        fingerprint_block,
        _sum_duplicate_counts,
        process_block,
        schema,
    )


def _sum_duplicate_counts(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    _, inverse = np.unique(keys, return_inverse=True)
    totals = np.bincount(inverse, counts)
    return np.where(totals > 1, totals, 0)[inverse]
