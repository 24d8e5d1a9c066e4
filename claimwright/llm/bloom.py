"""Distributed detection of possible duplicate hashes using a pair of Bloom filters.

Each hash sets a few bits in one 64-bit word. A bit is set in the seen-once filter on its first occurrence and in the
seen-twice filter on any later one. Filters from different tasks can therefore be merged word by word, in any order,
and still detect a hash that occurs once in each task.

The seen-twice filter is broadcast if it fits within a size limit. Otherwise both filters stay on the executors, sharded
according to data size, and row blocks send them only hashes through an ``exchange``.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.llm.arrays import pack, find_run_starts, unpack
from claimwright.llm.exchange import MAX_FAN_OUT, Lookup, build_exchange
from claimwright.llm.fingerprints import mix_hashes
from claimwright.llm.tasks import limit_arrow_batch_size, make_group_function
from claimwright.sources.workspace import store

BITS_PER_HASH = 4

# Three hashes per word give a false positive rate of about 1 in 400.
HASHES_PER_WORD = 3

# At this load a broadcast filter's false positive rate is about 1 in 6. Above it, sharded filters are used.
FULL_HASHES_PER_WORD = 16

MAX_FILTER_BYTES = 64 * 1024**2

ENTRY = np.dtype([("word", np.uint32), ("once", np.uint64), ("twice", np.uint64)])

BatchHashes = Callable[[pa.RecordBatch | pa.Table], np.ndarray]


def fits_one_filter(n_hashes: int, max_bytes: int = MAX_FILTER_BYTES) -> bool:
    return n_hashes <= FULL_HASHES_PER_WORD * (max_bytes // 8)


def build_duplicate_filter(
    df: DataFrame,
    hashes_of: BatchHashes,
    n_hashes: int,
    max_bytes: int = MAX_FILTER_BYTES,
) -> np.ndarray:
    """Build the seen-twice filter for about ``n_hashes`` hashes, as a word array of at most ``max_bytes``.

    An undersized filter has more false positives, eventually matching every hash, but never has false negatives.
    """
    n_words = max(1, min(math.ceil(n_hashes / HASHES_PER_WORD), max_bytes // 8))
    limit_arrow_batch_size(df.sparkSession)
    n_shards = min(
        MAX_FAN_OUT, build_exchange(df.sparkSession, n_hashes * ENTRY.itemsize).n_blocks
    )
    shard_words = math.ceil(n_words / n_shards)
    parts = df.mapInArrow(
        partial(_build_batch_filters, hashes_of, n_words, shard_words),
        "shard int, entries binary",
    )
    shards = parts.groupBy("shard").applyInArrow(
        make_group_function(_merge_shard, shard_words), "shard int, twice binary"
    )
    seen_twice = np.zeros((math.ceil(n_words / shard_words), shard_words), np.uint64)
    for shard, words in shards.collect():
        seen_twice[shard] = np.frombuffer(words, np.uint64)
    return seen_twice.ravel()[:n_words]


def build_bloom_filter(
    hashes_df: DataFrame, n_hashes: int, max_bytes: int = MAX_FILTER_BYTES
) -> np.ndarray:
    """Build a standard Bloom filter from a DataFrame with a single long column by inserting each hash twice."""
    return build_duplicate_filter(
        hashes_df,
        lambda batch: batch[0].to_numpy().view(np.uint64).repeat(2),
        n_hashes,
        max_bytes,
    )


def map_with_sharded_filters(
    df: DataFrame,
    hashes_of: BatchHashes,
    n_bytes: int,
    process_block: Callable[[pa.Table, Lookup], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Call ``process_block`` with each block of ``df`` (about ``n_bytes`` in total) and a possible-duplicate lookup.

    Nothing is broadcast or collected. Rows are partitioned by position, which also spreads out identical rows, and
    materialized so that a retried task sees the same block assignment.
    """
    exchange = build_exchange(df.sparkSession, n_bytes)
    block_id = F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), F.lit(exchange.n_blocks)
    ).cast("int")
    blocks = store(df.withColumn("block", block_id)).groupBy("block")
    return exchange.map_with_answers(
        blocks, hashes_of, _flag_shard_duplicates, process_block, schema
    )


def might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    word_indices, masks = _hash_to_slots(hashes, len(bloom_filter))
    return bloom_filter[word_indices] & masks == masks


def _hash_to_slots(hashes: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index (from its upper 32 bits) and bit mask (from its lower 32 bits)."""
    shifts = 6 * np.arange(BITS_PER_HASH, dtype=np.uint64)
    bits = np.uint64(1) << (hashes[:, None] >> shifts & 63)
    return (hashes >> 32) * n_words >> 32, np.bitwise_or.reduce(bits, axis=1)


def _merge(entries: np.ndarray) -> np.ndarray:
    """Merge entries into one per word, sorted by word index. A bit set in two entries is marked as seen twice."""
    entries = entries[np.argsort(entries["word"])]
    while len(starts := find_run_starts(entries["word"])) < len(entries):
        run_positions = np.arange(len(entries)) - np.repeat(
            starts, np.diff(starts, append=len(entries))
        )
        right = np.flatnonzero(run_positions % 2)
        seen_once = entries["once"]
        seen_twice = entries["twice"]
        seen_twice[right - 1] |= seen_twice[right] | (
            seen_once[right - 1] & seen_once[right]
        )
        seen_once[right - 1] |= seen_once[right]
        entries = entries[run_positions % 2 == 0]
    return entries


def _build_filter_entries(hashes: np.ndarray, n_words: int) -> np.ndarray:
    """Build sparse entries for the words that ``hashes`` set in a pair of filters of ``n_words`` words each."""
    entries = np.zeros(len(hashes), ENTRY)
    entries["word"], entries["once"] = _hash_to_slots(hashes, n_words)
    return _merge(entries)


def _build_batch_filters(
    hashes_of: BatchHashes,
    n_words: int,
    shard_words: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's sparse filter entries, grouped by shard."""
    for batch in batches:
        entries = _build_filter_entries(hashes_of(batch), n_words)
        shards = (entries["word"] // shard_words).astype(np.int32)
        starts = find_run_starts(shards)
        yield pa.record_batch(
            {
                "shard": shards[starts],
                "entries": pack(entries, np.append(starts, len(entries))),
            }
        )


def _merge_shard(shard_words: int, parts: pa.Table) -> pa.Table:
    entries = _merge(unpack(parts["entries"], ENTRY)[0])
    seen_twice = np.zeros(shard_words, np.uint64)
    seen_twice[entries["word"] % shard_words] = entries["twice"]
    return pa.table({"shard": parts["shard"][:1], "twice": [seen_twice.tobytes()]})


def _flag_shard_duplicates(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build one shard's filter pair and test each key against the seen-twice filter."""
    hashes = mix_hashes(keys.astype(np.uint64))
    seen_twice = np.zeros(math.ceil(len(hashes) / HASHES_PER_WORD), np.uint64)
    entries = _build_filter_entries(
        np.concatenate([hashes, hashes[counts > 1]]), len(seen_twice)
    )
    seen_twice[entries["word"]] = entries["twice"]
    return might_contain(seen_twice, hashes)
