import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from claimwright.llm.bin_completion import (
    best_fit_decreasing,
    complete_bins,
    bin_count_lower_bound,
)
from claimwright.llm.packing import (
    STEPS_PER_PIECE,
    assemble_sequences,
    chunk_documents,
    pack_pieces,
)
from claimwright.llm.queries import packed_pieces, read_corpus_table
from claimwright.sources.tables import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, load_reference_tokenizer


def brute_force_min_bins(sizes, capacity):
    """Return the optimal bin count by minimising (bin count, last bin's load) for each subset of the items."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(sizes)):
        prev_states = [
            (*best[subset ^ 1 << item], size)
            for item, size in enumerate(sizes)
            if subset >> item & 1
        ]
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for n, load, size in prev_states
            )
        )
    return best[-1][0]


def assert_valid_packing(bins, sizes, capacity):
    assert sorted(size for items in bins for size in items) == sorted(sizes)
    assert all(0 < sum(items) <= capacity for items in bins)


def get_validated_sequence_lengths(rows, capacity):
    """Return the length of each sequence, asserting that its pieces are contiguous and fit within capacity."""
    lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id] <= capacity - row.length
        lengths[row.sequence_id] += row.length
    return lengths


def reference_token_chunks(docs, capacity):
    tokenizer = load_reference_tokenizer()
    for doc in docs.collect():
        token_ids = np.array(
            [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc.doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def test_bin_completion_finds_optimal_packing():
    rng, n_improved = random.Random(0), 0
    for _ in range(400):
        low, high = rng.choice([(1, 30), (5, 15), (7, 12)])
        sizes = [rng.randint(low, high) for _ in range(rng.randint(0, 10))]
        packing = complete_bins(sizes, 30, 1_000_000)
        assert_valid_packing(packing.bins, sizes, 30)
        assert packing.is_optimal and bin_count_lower_bound(sizes, 30) <= len(
            packing.bins
        ) == brute_force_min_bins(sizes, 30)
        n_improved += len(packing.bins) < len(best_fit_decreasing(sizes, 30))
    assert n_improved


@pytest.mark.parametrize(
    "lengths, saving", [(range(400, 1_000), 0.005), (range(300, 700), 0.04)]
)
def test_bin_completion_improves_on_best_fit_only_with_search_budget(lengths, saving):
    sizes = random.Random(0).choices(lengths, k=3_000)
    assert complete_bins(sizes, 2_048, 0) == (best_fit_decreasing(sizes, 2_048), False)
    bins = complete_bins(sizes, 2_048, STEPS_PER_PIECE * len(sizes)).bins
    assert_valid_packing(bins, sizes, 2_048)
    assert len(bins) < (1 - saving) * len(best_fit_decreasing(sizes, 2_048))


def test_edge_case_rows_are_chunked_packed_and_assembled(spark):
    docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *["a " * n for n in (15, 16, 31, 5_000)],
            (None, "twice"),
            (None, "twice"),
        ],
    )
    pieces = chunk_documents(docs, capacity=16).selectExpr(
        "*", "'old' AS offset", "'mine' AS note"
    )
    packed = pack_pieces(pieces, capacity=16, group_pieces=100)
    rows = packed.collect()
    assert Counter(row[:5] for row in rows) == Counter(reference_token_chunks(docs, 16))
    assert {row.note for row in rows} == {"mine"}
    sequences = {
        sequence.sequence_id: sequence
        for sequence in assemble_sequences(packed).collect()
    }
    assert {
        key: sequence.n_tokens for key, sequence in sequences.items()
    } == get_validated_sequence_lengths(rows, 16)
    for row in rows:
        assert (
            sequences[row.sequence_id]
            .token_bytes[4 * row.offset :]
            .startswith(row.token_bytes)
        )


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            create_small_dataframe(
                spark,
                [(1, 0, 2_049), (2, 0, None)],
                "doc_id long, piece int, length long",
            )
        )


def test_query_matches_reference_tokenizer_and_packs_near_optimally(spark, small_dir):
    rows = packed_pieces(spark, small_dir).collect()
    expected = reference_token_chunks(read_corpus_table(spark, small_dir), 2_048)
    assert sorted(row[:5] for row in rows) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    lengths = get_validated_sequence_lengths(rows, 2_048)
    assert len(lengths) <= math.ceil(lengths.total() / 2_048) + 1


def test_empty_input_returns_no_sequences(spark):
    assert (
        assemble_sequences(pack_pieces(chunk_documents(documents(spark, [])))).collect()
        == []
    )
