# All words and misspellings in this file are synthetic test data.
import random
import re
from collections import Counter
from itertools import product

import pytest

from claimwright.llm import spelling
from claimwright.llm.queries import read_corpus_table, spelling_variants
from claimwright.llm.spelling import group_variants, extract_words
from claimwright.sources.tables import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, ascii_lower, documents


def is_one_edit(a, b):
    if len(a) == len(b):
        return sum(map(str.__ne__, a, b)) == 1
    shorter, longer = sorted([a, b], key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def reference_spelling_variants(counts, min_length=6, min_count=5):
    counts = {
        word: n
        for word, n in counts.items()
        if len(word or "") >= min_length and n >= min_count
    }
    ranked = sorted(counts, key=lambda word: (-counts[word], word))
    neighbours = {
        word: [other for other in ranked if is_one_edit(word, other)] for word in counts
    }
    corrections = {
        word: candidates[0]
        for word, candidates in neighbours.items()
        if candidates and counts[candidates[0]] >= 5 * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return {
        w: (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    }


def make_word_occurrences(spark, counts):
    counts_df = create_small_dataframe(spark, counts.items(), "word string, n int")
    return counts_df.selectExpr(
        "explode(array_repeat(word, n)) AS word",
        "n",
        "1 AS cell",
        "'mine' AS form",
        "0 AS root",
    )


def index_by_word(variants):
    rows = variants.collect()
    assert len({row.word for row in rows}) == len(rows)
    return {row.word: tuple(row) for row in rows}


@pytest.fixture
def cell_sizes(monkeypatch):
    sizes, original_map_cells = [], spelling.map_cells

    def map_cells_spy(cells, *args):
        sizes.extend(row["count"] for row in cells.groupBy("cell").count().collect())
        return original_map_cells(cells, *args)

    monkeypatch.setattr(spelling, "map_cells", map_cells_spy)
    return sizes


@pytest.mark.parametrize("max_cell_words, block_words", [(4_096, 192), (6, 4)])
def test_dense_vocabulary_matches_brute_force(
    spark, monkeypatch, cell_sizes, max_cell_words, block_words
):
    monkeypatch.setattr(spelling, "MAX_CELL_WORDS", max_cell_words)
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    rng = random.Random(0)
    words = [
        "".join(letters)
        for length in range(1, 7)
        for letters in product("aé😀", repeat=length)
    ]
    words = rng.sample(words, 500) + [
        f"sharedbeginning{word}" for word in rng.sample(words, 250)
    ]
    counts = {word: rng.choice([1, 2, 2, 9, 10, 10, 50, 260]) for word in words}
    actual = group_variants(
        make_word_occurrences(spark, counts), min_length=1, min_count=2
    )
    assert index_by_word(actual) == reference_spelling_variants(counts, 1, 2)
    assert max(cell_sizes) <= max_cell_words


def test_handles_thresholds_ties_chains_and_very_long_words(spark):
    chain = {"chain" + "s" * length: 5**length for length in range(1, 8)}
    ties = {
        "battle": 5,
        "bottle": 25,
        "bättle": 25,
        "cattle": 24,
        "rattle": 4,
        "attle": 99,
        "abttle": 5,
    }
    long_words = {
        "x" * 3_000: 5,
        "x" * 3_001: 25,
        "x" * 1_500 + "y" + "x" * 1_499: 6,
        "y" + "x" * 2_998 + "y": 5,
    }
    counts = chain | ties | long_words | {None: 9, "": 9}
    actual = index_by_word(group_variants(make_word_occurrences(spark, counts)))
    assert actual == reference_spelling_variants(counts)
    assert actual["chains"] == ("chains", "chainss", "chainsssssss", 5, 1, 25)
    assert actual["battle"] == ("battle", "bottle", "bottle", 5, 3, 25)
    assert actual["abttle"] == ("abttle", None, "abttle", 5, 0, None)


def test_extracts_words_from_edge_case_rows(spark):
    row = (None, "ÉCLAIRS, short 6×seven_ĀBCDEFG")
    actual = extract_words(
        documents(spark, [row, row, (-1, "Repeat " * 20_000), *EDGE_CASE_TEXTS])
    ).collect()
    expected = {"Éclairs": 2, "×seven": 2, "bcdefg": 2, "repeat": 20_000}
    assert Counter(word_row.word for word_row in actual) == expected | dict.fromkeys(
        ["spaces", "stanbul", "straße", "inside"], 1
    )


def test_empty_input_returns_no_words(spark):
    assert group_variants(extract_words(documents(spark, []))).collect() == []


def test_rejects_form_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="ratio"):
        group_variants(make_word_occurrences(spark, {}), form_ratio=1)


def test_query_matches_brute_force(spark, small_dir):
    texts = (
        ascii_lower(row.text) for row in read_corpus_table(spark, small_dir).collect()
    )
    counts = Counter(
        word for text in texts for word in re.findall("[a-z\xc0-\xff]+", text)
    )
    assert index_by_word(
        spelling_variants(spark, small_dir)
    ) == reference_spelling_variants(counts)
