"""Deduplicate passages that repeat an earlier document, using sharded Aho-Corasick automata.

A window is a fixed number of consecutive words, and its anchor is the minimum hash of its short word n-grams (a
minimizer). Identical windows have the same anchor, so sharding by anchor routes each window to the only automaton that
can match it, and no document has to be scanned by every automaton.

1. Stream all documents and split them into excerpts: runs of windows that share an anchor. Skip windows whose hash
   appears in no other document, and deduplicate the excerpts.
2. In each shard, split the excerpts into passages (maximal runs of windows that always occur together) and compare
   their text to confirm which ones appear in multiple documents.
3. In each shard, build an automaton from the passages and scan the excerpts to locate every occurrence.

Hashes only generate candidates; text is removed only after an exact word-for-word match.
"""

import math
from collections.abc import Iterable
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from claimwright.llm.arrays import distinct, lengths_to_offsets
from claimwright.llm.fingerprints import hash_each, window_hashes, window_minima
from claimwright.llm.frequencies import FrequencyLookup, map_with_frequencies
from claimwright.llm.notes import with_sparse_note
from claimwright.llm.tasks import make_group_function, make_row_udf, row_key, text_bytes
from claimwright.session import get_shuffle_partitions
from claimwright.sources.workspace import store

WINDOW_WORDS = 50
ANCHOR_WORDS = 6

MAX_EXCERPT_WINDOWS = 128
SHARD_BYTES = 8 * 1024**2

# Anchors with more distinct excerpts than this are considered skewed and are resharded by individual window.
MAX_EXCERPTS_PER_ANCHOR = 2_000

ROW_KEY = pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()})
EXCERPTS = pa.schema(
    {"row": ROW_KEY, "start": pa.int64(), "anchor": pa.int64(), "words": pa.binary()}
)
PASSAGES = pa.schema(
    {"shard": pa.int32(), "words": pa.binary(), "first_doc_id": pa.int64()}
)
MATCH = pa.struct(
    {"offset": pa.int64(), "n_words": pa.int64(), "first_doc_id": pa.int64()}
)
MATCHES = pa.schema({"digest": pa.binary(), "matches": pa.list_(MATCH)})
CUT_TEXT = pa.struct(
    {"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}
)


def locate_repeats(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Return ``(doc_id, start, n_words, first_doc_id)`` for each occurrence of a passage found in multiple documents.

    ``start`` is a word offset. Passages overlap, and together contain exactly the windows shared between documents.
    """
    return _find_occurrences(docs, window_words).select(
        "row.doc_id", "start", "n_words", "first_doc_id"
    )


def remove_repeats(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by a window that also appears in an input document with a smaller ID.

    Replaces ``text`` with the remaining words joined by single spaces, and adds ``n_words`` and ``n_removed``. Null
    text becomes an empty string. Duplicates within a document, or between rows with the same ID, are kept. Rows with a
    null ID cannot be ordered, so they keep all their words. Empty input produces empty output.
    """
    duplicates = _find_occurrences(docs, window_words).where(
        F.col("first_doc_id") < F.col("row.doc_id")
    )
    span = F.array("start", F.col("start") + F.col("n_words"))
    spans = store(duplicates.groupBy("row").agg(F.collect_set(span).alias("note")))
    remove_spans_udf = make_row_udf(_remove_word_spans, CUT_TEXT)
    return with_sparse_note(
        docs,
        spans,
        lambda note: remove_spans_udf(text_bytes(), F.flatten(F.array_sort(note))),
    )


def _find_occurrences(docs: DataFrame, width: int) -> DataFrame:
    if width < 1:
        raise ValueError(f"a window needs at least one word, not {width}")
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", row_key().alias("row"), text_bytes().alias("text")
    )
    excerpts = map_with_frequencies(
        texts,
        partial(_distinct_window_hashes, width),
        partial(_extract_excerpts, width),
        EXCERPTS,
    )
    excerpts = _split_skewed_anchors(store(_with_digest(excerpts)), width)

    n_bytes = excerpts.agg(F.sum("n_bytes")).first()[0] or 0
    n_shards = max(
        get_shuffle_partitions(docs.sparkSession), math.ceil(n_bytes / SHARD_BYTES)
    )
    shard = F.pmod(F.xxhash64("anchor"), F.lit(n_shards)).cast("int")
    unique_excerpts = excerpts.groupBy(shard.alias("shard"), "digest", "words").agg(
        F.min("row.doc_id").alias("first_doc_id"),
        F.max("row.doc_id").alias("last_doc_id"),
    )
    shards = store(unique_excerpts).groupBy("shard")
    passages = shards.applyInArrow(
        make_group_function(_confirm_passages, width), from_arrow_schema(PASSAGES)
    )
    matches = shards.cogroup(passages.groupBy("shard")).applyInArrow(
        _match_passages, from_arrow_schema(MATCHES)
    )

    occurrences = (
        excerpts.select("row", "start", "digest")
        .join(matches, "digest")
        .select("*", F.inline("matches"))
    )
    return occurrences.select(
        "row",
        (F.col("start") + F.col("offset")).alias("start"),
        "n_words",
        "first_doc_id",
    )


def _distinct_window_hashes(width: int, text: bytes) -> np.ndarray:
    return distinct(window_hashes(hash_each(text.split()), width))


def _extract_excerpts(
    width: int, block: pa.Table, frequency_of: FrequencyLookup
) -> pa.Table:
    ngram_size = min(ANCHOR_WORDS, width)
    row_indices = []
    starts = []
    anchors = []
    excerpts = []
    for row_index, text in enumerate(block["text"].to_pylist()):
        words = text.split()
        hashes = hash_each(words)
        candidates = np.flatnonzero(frequency_of(window_hashes(hashes, width)) > 1)
        if not len(candidates):
            continue
        anchor = window_minima(
            window_hashes(hashes, ngram_size), width - ngram_size + 1
        )[candidates].view(np.int64)
        breaks = (
            np.flatnonzero((np.diff(candidates) > 1) | (anchor[1:] != anchor[:-1])) + 1
        ).tolist()
        for run_start, run_end in zip([0, *breaks], [*breaks, len(candidates)]):
            for chunk_start in range(run_start, run_end, MAX_EXCERPT_WINDOWS):
                start = int(candidates[chunk_start])
                n_windows = min(MAX_EXCERPT_WINDOWS, run_end - chunk_start)
                row_indices.append(row_index)
                starts.append(start)
                anchors.append(int(anchor[chunk_start]))
                excerpts.append(b" ".join(words[start : start + n_windows + width - 1]))
    return pa.table(
        [
            block["row"].take(pa.array(row_indices, pa.int64())),
            starts,
            anchors,
            excerpts,
        ],
        EXCERPTS,
    )


def _with_digest(excerpts: DataFrame) -> DataFrame:
    return excerpts.withColumns(
        {"digest": F.unhex(F.sha2("words", 256)), "n_bytes": F.octet_length("words")}
    )


def _split_skewed_anchors(excerpts: DataFrame, width: int) -> DataFrame:
    """Split the excerpts of skewed anchors into single windows, each using its own hash as the anchor."""
    anchor_counts = excerpts.groupBy("anchor").agg(
        F.count_distinct("digest").alias("n_excerpts")
    )
    skewed = store(anchor_counts.where(F.col("n_excerpts") > MAX_EXCERPTS_PER_ANCHOR))
    if skewed.isEmpty():
        return excerpts
    split = excerpts.join(skewed, "anchor", "left_semi")
    split = split.withColumn("words", F.split(F.col("words").cast("string"), " "))
    starts = F.sequence(F.lit(1), F.size("words") - width + 1)
    windows = F.transform(
        starts,
        lambda start: F.array_join(F.slice("words", start, width), " ").cast("binary"),
    )
    split = split.select("row", "start", F.posexplode(windows).alias("offset", "words"))
    split = split.withColumns(
        {"start": F.col("start") + F.col("offset"), "anchor": F.xxhash64("words")}
    )
    return store(
        excerpts.join(skewed, "anchor", "left_anti").unionByName(
            _with_digest(split.drop("offset"))
        )
    )


def _confirm_passages(width: int, shard: pa.Table) -> pa.Table:
    """Return the shard's passages that appear in multiple documents, each with its smallest document ID."""
    excerpts = shard["words"].to_pylist()
    passage_bounds = _find_passage_bounds(
        [window_hashes(hash_each(excerpt.split()), width) for excerpt in excerpts]
    )
    id_ranges = {}
    first_ids = shard["first_doc_id"].to_pylist()
    last_ids = shard["last_doc_id"].to_pylist()
    for excerpt, bounds, first_id, last_id in zip(
        excerpts, passage_bounds, first_ids, last_ids
    ):
        words = excerpt.split()
        for start, end in zip(bounds, bounds[1:]):
            passage = b" ".join(words[start : end + width - 1])
            min_id, max_id = id_ranges.get(passage, (first_id, last_id))
            id_ranges[passage] = min(min_id, first_id), max(max_id, last_id)
    confirmed = {
        passage: first_id
        for passage, (first_id, last_id) in id_ranges.items()
        if first_id < last_id
    }
    return pa.table(
        [
            pa.repeat(shard["shard"][0], len(confirmed)),
            list(confirmed),
            list(confirmed.values()),
        ],
        PASSAGES,
    )


def _find_passage_bounds(excerpts: list[np.ndarray]) -> Iterable[list[int]]:
    """Return the passage boundaries of each excerpt, splitting between window hashes that are not always adjacent."""
    offsets = lengths_to_offsets([len(hashes) for hashes in excerpts])
    _, window_ids, window_counts = np.unique(
        np.concatenate(excerpts), return_inverse=True, return_counts=True
    )
    is_boundary = np.zeros(len(window_ids) + 1, bool)
    is_boundary[offsets] = True
    interior = np.flatnonzero(~is_boundary)
    left = window_ids[interior - 1]
    right = window_ids[interior]
    _, pair_ids, pair_counts = np.unique(
        left * len(window_counts) + right, return_inverse=True, return_counts=True
    )
    is_boundary[interior] = pair_counts[pair_ids] < np.maximum(
        window_counts[left], window_counts[right]
    )
    return (
        np.flatnonzero(is_boundary[start : end + 1]).tolist()
        for start, end in zip(offsets, offsets[1:])
    )


def _encode_words_as_chars(words: list[bytes]) -> str:
    """Hash each word to one character, making the automaton several times smaller than one built on the raw text."""
    return (hash_each(words) >> 57).astype(np.uint8).tobytes().decode("ascii")


def _match_passages(excerpts: pa.Table, passages: pa.Table) -> pa.Table:
    """Find all occurrences of a shard's passages in each of its excerpts."""
    if not passages.num_rows:
        return MATCHES.empty_table()
    first_doc_ids = dict(
        zip(passages["words"].to_pylist(), passages["first_doc_id"].to_pylist())
    )
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for passage in first_doc_ids:
        automaton.add_word(_encode_words_as_chars(passage.split()))
    automaton.make_automaton()

    matches = []
    for excerpt in excerpts["words"].to_pylist():
        words, excerpt_matches = excerpt.split(), []
        for last_index, n_words in automaton.iter(_encode_words_as_chars(words)):
            offset = last_index + 1 - n_words
            # Different words can hash to the same character, so verify the match against the actual words.
            first_doc_id = first_doc_ids.get(b" ".join(words[offset : last_index + 1]))
            if first_doc_id is not None:
                excerpt_matches.append((offset, n_words, first_doc_id))
        matches.append(excerpt_matches)
    return pa.table([excerpts["digest"], pa.array(matches, pa.list_(MATCH))], MATCHES)


def _remove_word_spans(text: bytes, bounds: list[int] | None) -> tuple[bytes, int, int]:
    """Remove the words covered by sorted spans, given as a flat ``[start, end, start, end, ...]`` list."""
    words, bounds = text.split(), bounds or []
    kept_words, position = [], 0
    for start, end in zip(bounds[::2], bounds[1::2]):
        kept_words += words[position:start]
        position = max(position, end)
    kept_words += words[position:]
    return b" ".join(kept_words), len(words), len(words) - len(kept_words)
