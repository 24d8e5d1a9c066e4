"""Near-duplicate detection with SimHash (Charikar, 2002), by Hamming distance between 64-bit fingerprints.

Texts are read once and never shuffled, and fingerprints are deduplicated before comparison. Matches are found with
pivot distance tables, which prune nearly all pairs in a cell and leave a few candidates to verify.

Partitioning into cells avoids an all-pairs comparison. The bits are split into ``max_distance + 1`` bands, so a
matching pair agrees on at least one whole band and shares that band's cell. An oversized cell, whether caused by a
large corpus or a cluster of near duplicates, is split recursively on its remaining bits. No match is lost, and every
cell fits in a single task.

Each row is treated as a document regardless of its id, so duplicate rows get the same result. Text that is null or has
no words gets fingerprint 0, which is matched like any other. Text shorter than a shingle forms a single shingle, and
a bit set in exactly half of the shingle hashes is 0. Long texts are tokenized and hashed in fixed-size batches. Empty
input produces empty output.
"""

import re
from collections.abc import Iterator
from functools import cache, partial
from itertools import batched, chain, islice, repeat, tee

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.llm.cells import map_cells, split_oversized_cells
from claimwright.llm.components import connected_components, contract_edges
from claimwright.llm.pivot_tables import BITS, find_pairs_within_radius
from claimwright.llm.tasks import make_batch_udf, make_row_udf, text_bytes
from claimwright.operators.joins import lookup_join
from claimwright.sources.workspace import store

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_DISTANCE = 3

# Above this distance, the bands are too narrow to distinguish fingerprints.
LARGEST_DISTANCE = 7

# Matches a chunk of about 64 KB of text, extended to the end of a word.
STRETCH = re.compile(rb".{1,65536}\S*", re.DOTALL)

SHINGLES_PER_STEP = 32_768
MAX_CELL_FINGERPRINTS = 2_048

LINKS = pa.schema({"left": pa.int64(), "right": pa.int64()})


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint`` (long): the bitwise majority of the word shingles' XXH64 hashes, with A-Z lowercased."""
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    return docs.withColumn(
        "fingerprint",
        make_row_udf(partial(_compute_simhash, shingle_words), pa.int64())(
            text_bytes()
        ),
    )


def find_simhash_groups(
    docs: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row; other columns are ignored."""
    doc_fingerprints = store(
        with_fingerprint(docs, shingle_words).select("doc_id", "fingerprint")
    )
    return group_fingerprints(doc_fingerprints, max_distance)


def group_fingerprints(docs: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Add ``component_id``, the smallest id in the connected component, to materialized ``docs(doc_id, fingerprint)``.

    Rows with a null id are matched like any other. If all ids in a component are null, so is its ``component_id``.
    """
    if not 0 <= max_distance <= LARGEST_DISTANCE:
        raise ValueError(
            f"the distance must be from 0 to {LARGEST_DISTANCE} bits, not {max_distance}"
        )
    fingerprints = store(
        docs.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")
        )
    )
    roots = connected_components(store(_build_links(fingerprints, max_distance))).toDF(
        "fingerprint", "root"
    )
    with_roots = store(
        fingerprints.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    components = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.sum("n_rows").alias("size")
    )
    labels = lookup_join(
        with_roots, store(components.filter(F.col("size") > 1)), ["root"]
    ).select("fingerprint", "component_id")
    labeled = lookup_join(
        docs.select("doc_id", "fingerprint"), store(labels), ["fingerprint"], "left"
    )
    return labeled.select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def _iter_shingles(shingle_words: int, text: bytes) -> Iterator[bytes]:
    words = chain.from_iterable(
        chunk[0].lower().split() for chunk in STRETCH.finditer(text)
    )
    first_words = list(islice(words, shingle_words))
    word_iters = tee(chain(first_words, words), len(first_words))
    return map(
        b" ".join,
        zip(
            *(
                islice(word_iter, offset, None)
                for offset, word_iter in enumerate(word_iters)
            )
        ),
    )


def _compute_simhash(shingle_words: int, text: bytes) -> int:
    bit_votes = np.zeros(BITS, np.int64)
    for batch in batched(_iter_shingles(shingle_words, text), SHINGLES_PER_STEP):
        hashes = np.frombuffer(
            b"".join(map(xxhash.xxh64_digest, batch, repeat(HASH_SEED))), np.uint8
        )
        set_bit_counts = (
            np.unpackbits(hashes).reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
        )
        bit_votes += 2 * set_bit_counts.astype(np.int64) - len(batch)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)


def _build_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges between fingerprints that give the same connected components as the full set of matching pairs."""

    def assign_cells(df: DataFrame, masks: Column) -> DataFrame:
        with_masks = df.select("fingerprint", masks.alias("choices"))
        with_masks = with_masks.select(
            "fingerprint", F.explode("choices").alias("free")
        )
        cell_key = F.xxhash64(
            "free", F.col("fingerprint").bitwiseAND(F.bitwise_not("free"))
        )
        return with_masks.withColumns(
            {"cell": cell_key, "is_final": F.bit_count("free") <= max_distance}
        )

    def split_cells(df: DataFrame) -> DataFrame:
        return assign_cells(
            df,
            make_batch_udf(partial(_split_masks, max_distance), pa.list_(pa.int64()))(
                "free"
            ),
        )

    initial_masks = F.array(
        *(F.lit(mask).cast("long") for mask in _split_mask(max_distance, -1))
    )
    cells = split_oversized_cells(
        assign_cells(fingerprints, initial_masks), split_cells, MAX_CELL_FINGERPRINTS
    )
    return map_cells(
        cells.select("cell", "fingerprint"), partial(_link_bucket, max_distance), LINKS
    )


def _split_mask(max_distance: int, free: int) -> list[int]:
    """Split ``free``, the bits that may differ within a cell, into bands; return the mask with each cleared in turn."""
    bits = [
        (1 << position) * (-1 if position == BITS - 1 else 1)
        for position in range(BITS)
        if free >> position & 1
    ]
    return [
        free - sum(bits[band :: max_distance + 1]) for band in range(max_distance + 1)
    ]


def _split_masks(max_distance: int, masks: pa.Array) -> pa.Array:
    return pa.array(
        list(map(cache(partial(_split_mask, max_distance)), masks.to_pylist())),
        pa.list_(pa.int64()),
    )


def _link_bucket(max_distance: int, bucket: pa.Table) -> pa.Table:
    """Find a bucket's edges, contracting them incrementally so at most one per fingerprint is retained or returned."""
    fingerprints = bucket["fingerprint"].to_numpy()
    _, cell_indices = np.unique(bucket["cell"].to_numpy(), return_inverse=True)
    edges = np.empty((2, 0), np.int64)
    for pairs in find_pairs_within_radius(
        fingerprints.view(np.uint64), cell_indices, max_distance
    ):
        edges = contract_edges(np.hstack([edges, fingerprints[pairs]]))
    return pa.table(list(edges), LINKS)
