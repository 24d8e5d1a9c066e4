"""Cross-tokenizer alignment: find ids from two vocabularies that cover the same bytes, and their document frequency.

1. The first pass aligns all documents, and each task emits its id pairs with partial document counts.
2. A minimal perfect hash is built over the distinct pairs. Tasks write their counts to dense vectors indexed by the
   hash, and the vectors are summed by tree aggregation.
3. The second pass realigns the documents and looks up their links in the broadcast counts, verifying each key.

Neither texts nor tokens are shuffled or materialized. The number of pairs is bounded by the vocabulary sizes, not the
corpus size. Pairs are counted before they are collected, and if there are too many for one broadcast, they are sharded
by A id, with a separate hash and second pass per shard.

Special tokens are treated as plain text. Every row is a document regardless of its id, so duplicate rows are each
counted and get identical results. A text that is null, empty, or does not round-trip through tokenization has no
tokens. Long texts are aligned in parts and never truncated. Empty input produces empty output.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.llm.arrays import distinct, concat_ranges, batch_slices_by_size
from claimwright.llm.notes import with_note
from claimwright.llm.perfect_hash import ABSENT, PerfectHash, build_perfect_hash
from claimwright.llm.tasks import (
    limit_arrow_batch_size,
    make_batch_udf,
    row_key,
    text_bytes,
    unique_column_name,
    with_struct_fields,
)
from claimwright.llm.token_aligner import (
    Alignment,
    TokenOverlaps,
    TokenAligner,
    load_aligner,
)
from claimwright.sources.workspace import store

# At 17 bytes per pair, this limits a shard to about 70 MB.
MAX_SHARD_PAIRS = 4_000_000

# Maximum number of input vectors per task in the tree aggregation.
FAN_IN = 16

MAX_HELD_PAIRS = 1_000_000
SEGMENTS_PER_STEP = 100_000

SIZES = ("n_a", "n_b", "n_groups", "n_links")
LOOKED_UP = ("n_best", "count_sum")
DESCRIPTION = pa.struct(
    dict.fromkeys([*SIZES, *LOOKED_UP], pa.int64()) | {"groups": pa.string()}
)


class PairCounts(NamedTuple):
    """One shard: the perfect hash of its pairs, document ``counts`` by slot, and the ``highest`` count per A id."""

    hash: PerfectHash
    counts: np.ndarray
    highest: np.ndarray

    def of(self, links: TokenOverlaps) -> np.ndarray:
        slots = self.hash.slots(_pair_keys(links))
        counts = np.zeros(len(slots), np.int64)
        counts[slots != ABSENT] = self.counts[slots[slots != ABSENT]]
        return counts


@dataclass(frozen=True)
class LinkCounts:
    """The document frequency of each linked id pair in a corpus, as broadcast ``PairCounts`` shards."""

    aligner: TokenAligner
    shards: list[Broadcast]

    def describe(self, docs: DataFrame) -> DataFrame:
        """Add each text's alignment and link frequency statistics. Pairs not in the corpus have a count of 0.

        ``groups`` lists the ids between token boundaries shared by both tokenizers, e.g. ``a1,a2|b1;a3|b2,b3``.
        ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and overlapping token pairs. ``count_sum``
        sums the links' counts, and ``n_best`` counts the links with the highest count for their A id, including ties.
        """

        def with_summary(df: DataFrame, shard: Broadcast) -> DataFrame:
            return with_struct_fields(
                df,
                make_batch_udf(
                    partial(_summarize_texts, self.aligner, shard), DESCRIPTION
                )(text_bytes()),
            )

        first_shard, *other_shards = self.shards
        if not other_shards:
            return with_summary(docs, first_shard)
        keyed_df = docs.select(row_key().alias("row"), "text")
        totals_col = unique_column_name()
        shard_dfs = (
            store(with_summary(keyed_df, shard).select("row", *LOOKED_UP).distinct())
            for shard in other_shards
        )
        sums = F.struct(*(F.sum(name).alias(name) for name in LOOKED_UP)).alias("note")
        totals_df = store(reduce(DataFrame.union, shard_dfs).groupBy("row").agg(sums))
        summary_df = with_summary(
            with_note(docs, totals_df, lambda note: F.struct(note.alias(totals_col))),
            first_shard,
        )
        return summary_df.withColumns(
            {name: F.col(name) + F.col(totals_col)[name] for name in LOOKED_UP}
        ).drop(totals_col)


def align_documents(
    docs: DataFrame,
    aligner: TokenAligner | None = None,
    max_shard_pairs: int = MAX_SHARD_PAIRS,
) -> DataFrame:
    """Count links across the corpus, then add each document's alignment summary based on those counts."""
    return count_links(docs, aligner, max_shard_pairs).describe(docs)


def count_links(
    docs: DataFrame,
    aligner: TokenAligner | None = None,
    max_shard_pairs: int = MAX_SHARD_PAIRS,
) -> LinkCounts:
    """Count documents per linked id pair. A shard exceeds ``max_shard_pairs`` only if it holds a single A id."""
    aligner = aligner or load_aligner()
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(text_bytes().alias("text"))
    partial_counts = store(
        texts.mapInArrow(
            partial(_count_partition_pairs, aligner), "pair long, n_documents long"
        )
    )
    pairs = store(partial_counts.select("pair").distinct())
    pairs_per_a_id = (
        pairs.groupBy(F.shiftright("pair", 32).alias("a_id")).count().toArrow()
    )
    n_pairs = np.zeros(len(aligner.a_lengths), np.int64)
    n_pairs[pairs_per_a_id["a_id"].to_numpy()] = pairs_per_a_id["count"].to_numpy()
    shards = []
    for a_ids in batch_slices_by_size(n_pairs, max_shard_pairs):
        in_shard = F.col("pair").between(a_ids.start << 32, (a_ids.stop << 32) - 1)
        shards.append(
            _count_shard(
                pairs.filter(in_shard), partial_counts.filter(in_shard), len(n_pairs)
            )
        )
    return LinkCounts(aligner, shards)


def parse_group_ids(groups: Column | str = "groups") -> Column:
    """Parse a ``groups`` string into an array of ``(a_ids, b_ids)`` structs."""

    def parse_group(group: Column) -> Column:
        a_ids, b_ids = (
            F.split(F.substring_index(group, "|", side), ",").cast("array<int>")
            for side in (1, -1)
        )
        return F.struct(a_ids.alias("a_ids"), b_ids.alias("b_ids"))

    return F.transform(F.array_remove(F.split(groups, ";"), ""), parse_group)


def _count_shard(
    pairs: DataFrame, partial_counts: DataFrame, n_a_ids: int
) -> Broadcast:
    sc = pairs.sparkSession.sparkContext
    perfect_hash = build_perfect_hash(pairs.toArrow()["pair"].to_numpy())
    vectors = partial_counts.mapInArrow(
        partial(_build_dense_counts, sc.broadcast(perfect_hash)), "counts binary"
    )
    n_vectors = partial_counts.rdd.getNumPartitions()
    while n_vectors > 1:
        n_vectors = math.ceil(n_vectors / FAN_IN)
        vectors = vectors.repartition(n_vectors).mapInArrow(
            _sum_count_vectors, vectors.schema
        )
    counts = np.zeros(len(perfect_hash.keys), np.int64)
    max_counts = np.zeros(n_a_ids, np.int64)
    for row in vectors.collect():
        counts += np.frombuffer(row.counts, np.int64)
    np.maximum.at(max_counts, perfect_hash.keys >> 32, counts)
    return sc.broadcast(PairCounts(perfect_hash, counts, max_counts))


def _pair_keys(links: TokenOverlaps) -> np.ndarray:
    return links.a_ids.astype(np.int64) << 32 | links.b_ids


def _count_partition_pairs(
    aligner: TokenAligner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for parts in (
        parts for batch in batches for parts in aligner.align_in_parts(batch["text"])
    ):
        pair_counts = reduce(_merge_part_pairs, map(_count_pair_documents, parts))
        combined = pa.concat_tables([*buffer, pair_counts])
        sums = combined.group_by("pair", use_threads=False).aggregate(
            [("n_documents", "sum")]
        )
        buffer = [sums.rename_columns({"n_documents_sum": "n_documents"})]
        if sums.num_rows >= MAX_HELD_PAIRS:
            yield from buffer.pop().to_batches()
    for table in buffer:
        yield from table.to_batches()


def _count_pair_documents(alignment: Alignment) -> pa.Table:
    """Count how many texts in a batch contain each id pair."""
    encoded = pa.array(_pair_keys(alignment.links)).dictionary_encode()
    pair_codes = encoded.indices.to_numpy()
    counts = np.zeros(len(encoded.dictionary), np.int64)
    offsets = alignment.text_offsets
    n_links = np.diff(alignment.link_offsets)
    for text_slice in batch_slices_by_size(np.diff(offsets), SEGMENTS_PER_STEP):
        segments = alignment.segments[
            offsets[text_slice.start] : offsets[text_slice.stop]
        ]
        text_indices = np.arange(text_slice.stop - text_slice.start).repeat(
            np.diff(offsets)[text_slice]
        )
        segment_text_keys = distinct(segments.astype(np.int64) << 32 | text_indices)
        segments = segment_text_keys >> 32
        text_indices = segment_text_keys & 0xFFFFFFFF
        slice_codes = pair_codes[
            concat_ranges(alignment.link_offsets[segments], n_links[segments])
        ].astype(np.int64)
        pair_text_keys = distinct(
            slice_codes << 32 | text_indices.repeat(n_links[segments])
        )
        counts += np.bincount(pair_text_keys >> 32, minlength=len(counts))
    return pa.table({"pair": encoded.dictionary, "n_documents": counts}).filter(
        counts > 0
    )


def _merge_part_pairs(first: pa.Table, second: pa.Table) -> pa.Table:
    """Merge and deduplicate the pairs from two parts of a text. The result is empty if either part has no tokens."""
    if not (first.num_rows and second.num_rows):
        return first[:0]
    return (
        pa.concat_tables([first, second])
        .group_by(first.column_names, use_threads=False)
        .aggregate([])
    )


def _build_dense_counts(
    perfect: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(perfect.value.keys), np.int64)
    for batch in batches:
        np.add.at(
            counts,
            perfect.value.slots(batch["pair"].to_numpy()),
            batch["n_documents"].to_numpy(),
        )
    yield pa.record_batch({"counts": [counts.tobytes()]})


def _sum_count_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    vectors = (
        np.frombuffer(vector.as_py(), np.int64)
        for batch in batches
        for vector in batch["counts"]
    )
    for first in vectors:
        yield pa.record_batch({"counts": [sum(vectors, first).tobytes()]})


def _summarize_texts(
    aligner: TokenAligner, shard: Broadcast, texts: pa.Array
) -> pa.Array:
    summaries = (
        [_summarize_alignment(shard.value, part) for part in parts]
        for parts in aligner.align_in_parts(texts)
    )
    return pa.concat_arrays(
        [pa.array([], DESCRIPTION), *map(_merge_part_summaries, summaries)]
    )


def _merge_part_summaries(parts: list[pa.StructArray]) -> pa.StructArray:
    """Merge the summaries of a text's parts. If any part has no tokens, the whole text is treated as having none."""
    smallest_part = min(parts, key=lambda part: part.field("n_groups")[0].as_py())
    if len(parts) == 1 or not smallest_part.field("n_groups")[0].as_py():
        return smallest_part
    sums = (
        sum(part.field(name).to_numpy() for part in parts)
        for name in (*SIZES, *LOOKED_UP)
    )
    groups = pc.binary_join_element_wise(*(part.field("groups") for part in parts), ";")
    return pa.StructArray.from_arrays([*sums, groups], type=DESCRIPTION)


def _summarize_alignment(shard: PairCounts, alignment: Alignment) -> pa.StructArray:
    links = alignment.links
    counts = shard.of(links)
    is_best = (counts > 0) & (counts == shard.highest[links.a_ids])
    starts_a = links.starts_a
    starts_b = links.starts_b
    sums = map(
        alignment.per_text,
        (starts_a, starts_b, starts_a & starts_b, starts_a | starts_b, is_best, counts),
    )
    return pa.StructArray.from_arrays([*sums, alignment.listings()], type=DESCRIPTION)
