import random
import tracemalloc
from itertools import combinations

import numpy as np
import pytest
import xxhash

from claimwright.llm import pivot_tables, simhash
from claimwright.llm.pivot_tables import (
    find_pairs_within_radius,
    build_distance_table,
    find_candidate_pairs,
)
from claimwright.llm.queries import read_corpus_table, simhash_components
from claimwright.llm.simhash import (
    group_fingerprints,
    find_simhash_groups,
    with_fingerprint,
)
from claimwright.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_input_columns_preserved,
    documents,
    apply_random_edits,
    generate_words,
    find_connected_components,
    split_words,
)
from tests.support import assert_same_rows


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(rows, radius=3):
    """Return ``(doc_id, fingerprint, component_id)`` for each ``(doc_id, unsigned fingerprint)`` row."""
    fingerprints = {value for _, value in rows}
    roots = find_connected_components(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (a ^ b).bit_count() <= radius
        ),
    )
    rows_with_id = sorted((row for row in rows if row[0] is not None), reverse=True)
    min_doc_ids = {roots[value]: doc_id for doc_id, value in rows_with_id}
    return [(doc_id, value, min_doc_ids.get(roots[value])) for doc_id, value in rows]


def collect_unsigned_fingerprints(groups):
    return [
        (doc_id, value % 2**64, component_id)
        for doc_id, value, component_id in groups.collect()
    ]


def flip_random_bits(value, rng, n_bits, bit_positions=range(64)):
    return value ^ sum(1 << bit for bit in rng.sample(bit_positions, n_bits))


@pytest.mark.parametrize("radius", [0, 3, 7])
def test_pivot_filter_keeps_all_matches_and_prunes_most_other_pairs(
    monkeypatch, radius
):
    monkeypatch.setattr(pivot_tables, "PAIRS_PER_STEP", 1_000)
    rng = random.Random(radius)
    values = [
        flip_random_bits(center, rng, n)
        for center in map(rng.getrandbits, [64] * 100)
        for n in range(8)
    ]
    fingerprints = np.array(values, np.uint64)
    cells = np.arange(len(values)) % 3 == 0
    same_cell_pairs = [
        (a, b) for a, b in combinations(range(len(values)), 2) if cells[a] == cells[b]
    ]
    actual = np.sort(
        np.hstack(list(find_pairs_within_radius(fingerprints, cells, radius))), axis=0
    )
    assert sorted(zip(*actual)) == [
        (a, b)
        for a, b in same_cell_pairs
        if (values[a] ^ values[b]).bit_count() <= radius
    ]
    left_idx, right_idx = np.hstack(
        list(find_candidate_pairs(build_distance_table(fingerprints), cells, radius))
    )
    assert len(left_idx) < len(same_cell_pairs) / 100 and all(
        np.bitwise_count(fingerprints[left_idx] ^ fingerprints[right_idx]) <= radius**2
    )


def test_edge_case_rows_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHINGLES_PER_STEP", 100)
    texts = [
        " ".join(apply_random_edits(generate_words("crowd", 400), seed, seed % 5))
        for seed in range(60)
    ]
    texts += [
        "two words",
        "a tie of two",
        "A\tTIE  of\ntwo",
        "again " * 70_000,
        *EDGE_CASE_TEXTS,
    ]
    rows = list(enumerate(texts, -3))
    rows += [
        rows[4],
        (rows[5][0], "a second text under one id"),
        (None, rows[6][1]),
        (None, "no id at all"),
    ]
    expected = reference_components(
        [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    )
    assert_same_rows(
        collect_unsigned_fingerprints(find_simhash_groups(documents(spark, rows))),
        expected,
    )
    assert_input_columns_preserved(
        with_fingerprint(documents(spark, EDGE_CASE_TEXTS)).collect()
    )


@pytest.mark.parametrize("radius", [1, 3])
def test_splitting_oversized_cells_preserves_components(
    spark, monkeypatch, as_if_large, radius
):
    monkeypatch.setattr(simhash, "MAX_CELL_FINGERPRINTS", 12)
    cell_sizes = []
    original_map_cells = simhash.map_cells

    def map_cells_spy(cells, *args):
        cell_sizes.extend(
            row["count"] for row in cells.groupBy("cell").count().collect()
        )
        return original_map_cells(cells, *args)

    monkeypatch.setattr(simhash, "map_cells", map_cells_spy)
    rng, values = random.Random(radius), [2**63]
    for _ in range(80):
        values.append(
            flip_random_bits(values[-1], rng, rng.choice([radius] * 5 + [radius + 1]))
        )
    values += [
        flip_random_bits(2**64 - 1, rng, 3 + n % 4, range(64 - 8 * radius - 4, 64))
        for n in range(500)
    ]
    rows = list(enumerate(rng.sample(values, len(values)) + [values[7]] * 300))
    df = create_small_dataframe(
        spark,
        [(n, value - (value >> 63 << 64)) for n, value in rows],
        "doc_id long, fingerprint long",
    )
    assert_same_rows(
        collect_unsigned_fingerprints(group_fingerprints(df, radius)),
        reference_components(rows, radius),
    )
    assert max(cell_sizes) <= 12 and sum(cell_sizes) > (radius + 1) * len(set(values))


def test_peak_memory_does_not_grow_with_text_length():
    text = " ".join(generate_words("long", 100_000)).upper()
    peaks = []
    for encoded in (text.encode(), text.encode() * 5):
        tracemalloc.start()
        simhash._compute_simhash(3, encoded)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.2 * peaks[0]
    assert (
        list(simhash._iter_shingles(1, text.encode())) == text.lower().encode().split()
    )
    assert simhash._compute_simhash(
        3, text.encode()
    ) % 2**64 == reference_fingerprint(text)


def test_empty_input_returns_no_rows(spark):
    assert find_simhash_groups(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    rows = [
        (row.doc_id, reference_fingerprint(row.text))
        for row in read_corpus_table(spark, small_dir).collect()
    ]
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in reference_components(rows)
    ]
    assert_same_rows(simhash_components(spark, small_dir).collect(), expected)
