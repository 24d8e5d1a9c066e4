import random

import pytest

from claimwright.llm import substring_dedup
from claimwright.llm.queries import repeated_passage_report
from claimwright.llm.queries_sql import REPEATED_PASSAGE_REPORT_SQL
from claimwright.llm.substring_dedup import locate_repeats, remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    assert_input_columns_preserved,
    documents,
    apply_random_edits,
    generate_words,
    split_words,
)
from tests.support import assert_same_rows


def make_edge_case_rows():
    passage = generate_words("passage", 160)
    texts = [
        generate_words(n, n) + passage[n : 2 * n + 30] + generate_words(-n, 9)
        for n in range(15, 45)
    ]
    texts += [
        apply_random_edits(generate_words("near", 300), seed, seed % 4)
        for seed in range(12)
    ]
    texts += [["la"] * n for n in (49, 50, 51, 700)] + [
        ["a", "b", "c"] * n for n in (17, 60)
    ]
    texts += [generate_words(seed, 80, vocabulary=2) for seed in range(20)]
    texts += [
        generate_words("only here", 60) * 2,
        [word.upper() for word in passage],
        generate_words("book", 20_000)[5_000:],
    ]
    texts += [generate_words("book", 20_000)]
    texts = [
        " \n\t"[i % 3].join(words) for i, words in enumerate(texts)
    ] + EDGE_CASE_TEXTS * 2
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, -5))
    return [
        *rows,
        *rows[:9],
        (rows[20][0], " ".join(passage)),
        (None, " ".join(passage)),
    ]


def reference_substring_dedup(rows, width):
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if row[0] is not None and row[1]):
        words = split_words(text)
        for start in range(len(words) - width + 1):
            first_doc_ids.setdefault(tuple(words[start : start + width]), doc_id)
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - width + 1):
            if (
                doc_id is not None
                and first_doc_ids[tuple(words[start : start + width])] < doc_id
            ):
                removed_positions.update(range(start, start + width))
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, deduplicated_text, len(words), len(removed_positions)


@pytest.mark.parametrize(
    "width, excerpts_per_anchor", [(50, 2_000), (50, 2), (7, 5), (1, 2_000)]
)
def test_remove_repeats_matches_brute_force(
    spark, monkeypatch, width, excerpts_per_anchor
):
    monkeypatch.setattr(substring_dedup, "MAX_EXCERPTS_PER_ANCHOR", excerpts_per_anchor)
    rows = remove_repeats(documents(spark, make_edge_case_rows()), width).collect()
    actual = [(row.doc_id, row.text, row.n_words, row.n_removed) for row in rows]
    assert_same_rows(actual, reference_substring_dedup(make_edge_case_rows(), width))
    assert_input_columns_preserved(rows)


def test_remove_repeats_matches_brute_force_with_multilevel_exchange(
    spark, deep_exchange
):
    result_df = remove_repeats(documents(spark, make_edge_case_rows())).select(
        "doc_id", "text", "n_words", "n_removed"
    )
    assert_same_rows(
        result_df.collect(), reference_substring_dedup(make_edge_case_rows(), 50)
    )


def test_locate_repeats_returns_all_occurrences_including_first(spark):
    docs = documents(spark, ["x a b c y", "a b c z a b c", "a b", "q r s q r s"])
    assert sorted(locate_repeats(docs, 3).collect()) == [
        (0, 1, 3, 0),
        (1, 0, 3, 0),
        (1, 4, 3, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_repeated_passage_report_matches_sql(spark, small_dir):
    assert_matches_corpus_sql(
        repeated_passage_report(spark, small_dir),
        small_dir,
        REPEATED_PASSAGE_REPORT_SQL,
    )
