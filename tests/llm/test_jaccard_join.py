import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimwright.llm import jaccard_join
from claimwright.llm.components import connected_components
from claimwright.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from claimwright.llm.queries import near_duplicate_components
from claimwright.llm.queries_sql import NEAR_DUPLICATE_COMPONENTS_SQL
from claimwright.llm.suffix_filter import may_link, compute_signature
from claimwright.sources.tables import create_small_dataframe
from claimwright.sources.workspace import store
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_matches_corpus_sql,
    assert_input_columns_preserved,
    documents,
    apply_random_edits,
    generate_words,
    find_connected_components,
    split_words,
)


def make_edge_case_rows():
    texts = [
        apply_random_edits(generate_words("crowd", 90), seed, seed % 4)
        for seed in range(70)
    ]
    texts += [
        generate_words("chain", 200)[start : start + 60] for start in range(0, 120, 6)
    ]
    texts += [generate_words(seed, 4 + seed % 9, vocabulary=2) for seed in range(80)]
    texts += [
        generate_words(seed, seed % 7) + generate_words("footer", 20)
        for seed in range(30)
    ]
    texts += [
        generate_words("exactly three quarters", n_words) for n_words in (16, 13, 10)
    ]
    texts += [
        apply_random_edits(generate_words("book", 30_000), seed, 50)
        for seed in range(2)
    ]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, -5))
    return [
        *rows,
        rows[7],
        (rows[8][0], "a second text under one id"),
        (None, rows[9][1]),
    ]


def build_shingle_sets(rows):
    shingle_sets = defaultdict(frozenset)
    for doc_id, text in rows:
        words = split_words(ascii_lower(text))
        if doc_id is not None:
            shingle_sets[doc_id] |= {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
    return shingle_sets


def reference_similar_pairs(shingle_sets, threshold_percent=75):
    pairs = combinations(
        sorted(doc_id for doc_id in shingle_sets if shingle_sets[doc_id]), 2
    )
    overlaps = (
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a]) + len(shingle_sets[b]),
        )
        for a, b in pairs
    )
    return {
        (a, b): n / (total - n)
        for a, b, n, total in overlaps
        if 100 * n >= threshold_percent * (total - n)
    }


@pytest.fixture
def verified_pairs(monkeypatch):
    pairs = []
    original_verify = jaccard_join._verified

    def verify_spy(candidates, *args):
        pairs.extend(candidates.collect())
        return original_verify(candidates, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    return pairs


def test_groups_match_brute_force_and_no_pair_is_verified_twice(
    spark, monkeypatch, verified_pairs, deep_exchange
):
    monkeypatch.setattr(jaccard_join, "TILE_SIZE", 4)
    monkeypatch.setattr(jaccard_join, "CROWD_SIZE", 2)
    monkeypatch.setattr(jaccard_join, "LEADER_PASSES", 1)
    shingle_sets = build_shingle_sets(make_edge_case_rows())
    components = find_connected_components(
        shingle_sets, reference_similar_pairs(shingle_sets)
    )
    actual = find_near_duplicate_groups(
        documents(spark, make_edge_case_rows())
    ).collect()
    assert sorted(actual) == sorted(
        (doc_id, len(shingle_sets[doc_id]), components[doc_id])
        for doc_id in shingle_sets
    )
    assert len(set(verified_pairs)) == len(verified_pairs)


@pytest.mark.parametrize("percent", [75, 40])
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, monkeypatch, percent):
    monkeypatch.setattr(jaccard_join, "TILE_SIZE", 7)
    shingles = build_shingle_sets(make_edge_case_rows())
    canonical_ids = {
        a: min(
            b for b in shingles if b == a or shingles[a] and shingles[a] == shingles[b]
        )
        for a in shingles
    }
    pairs, members = find_similar_pairs(
        documents(spark, make_edge_case_rows()), percent / 100
    )
    assert sorted(members.collect()) == sorted(canonical_ids.items())
    expected = reference_similar_pairs(
        {doc_id: shingles[doc_id] for doc_id in canonical_ids.values()}, percent
    )
    assert sorted(pairs.collect()) == sorted(
        (*pair, jaccard) for pair, jaccard in expected.items()
    )


def test_large_near_duplicate_cluster_needs_few_comparisons_per_document(
    spark, verified_pairs
):
    texts = [
        " ".join(apply_random_edits(generate_words("crowd", 300), seed, 2))
        for seed in range(1_000)
    ]
    assert {
        row.component_id
        for row in find_near_duplicate_groups(documents(spark, texts)).collect()
    } == {0}
    assert len(verified_pairs) < 10 * len(texts)


def test_query_matches_sql(spark, small_dir):
    assert_matches_corpus_sql(
        near_duplicate_components(spark, small_dir),
        small_dir,
        NEAR_DUPLICATE_COMPONENTS_SQL,
    )


def test_connected_components_handles_long_chains_across_tasks(spark):
    nodes = random.Random(1).sample(range(-100, 100), 90)
    edges = [
        *zip(nodes[:30], nodes[1:31]),
        *zip(nodes[40:60], nodes[41:61]),
        *((500, node) for node in nodes[70:]),
    ]
    stored_edges = store(
        create_small_dataframe(
            spark, [*edges, edges[0], (7_000, 7_000)], "a long, b long"
        ).repartition(3)
    )
    expected = find_connected_components([*nodes, 500], edges)
    actual = connected_components(stored_edges, links_per_task=10).collect()
    assert sorted(actual) == sorted(
        (node, component_id)
        for node, component_id in expected.items()
        if component_id != node
    )


@pytest.mark.parametrize("n_paragraphs, paragraph_words", [(12, 40), (20, 150)])
def test_dissimilar_pairs_with_shared_paragraphs_are_pruned_before_verification(
    spark, verified_pairs, n_paragraphs, paragraph_words
):
    paragraphs = [
        " ".join(generate_words(f"paragraph {number}", paragraph_words))
        for number in range(40)
    ]
    samples = [
        random.Random(seed).sample(paragraphs, n_paragraphs) for seed in range(150)
    ]
    rows = list(
        enumerate(map("\n".join, samples + [sample[1:] for sample in samples[:10]]))
    )
    shingle_sets = build_shingle_sets(rows)
    components = find_connected_components(
        shingle_sets, reference_similar_pairs(shingle_sets)
    )
    actual = find_near_duplicate_groups(documents(spark, rows)).collect()
    assert {row.doc_id: row.component_id for row in actual} == components and len(
        set(components.values())
    ) <= 150
    assert len(verified_pairs) < 0.01 * len(rows) * (len(rows) - 1) / 2


def test_keeps_one_copy_of_exact_duplicate_rows(spark):
    rows = [(2, "same text")] * 3 + [
        (3, "Same  text"),
        (4, "one id"),
        (4, "two texts"),
        (5, None),
        (5, None),
    ]
    deduplicated = drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted((row.doc_id, row.text) for row in deduplicated) == [
        rows[0],
        *rows[4:7],
    ]
    assert_input_columns_preserved(deduplicated)


@given(*[st.sets(st.integers(0, 2_000), max_size=60)] * 3, st.integers(0, 9))
def test_suffix_filter_accepts_pairs_exactly_at_threshold(
    left, right, common, n_unique
):
    def make_signature(shared_shingles):
        shingles = np.array(sorted(shared_shingles), np.uint64)
        return pa.array(
            [
                compute_signature(
                    len(shared_shingles) + n_unique,
                    shingles,
                    shingles.astype(np.uint32) // 7,
                )
            ]
        )

    left = left | common | {0}
    right = right | common | {0}
    similarity = Fraction(len(left & right), len(left | right) + 2 * n_unique)
    assert may_link(
        similarity, make_signature(left), make_signature(right)
    ).to_pylist() == [True]
