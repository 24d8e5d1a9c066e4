from collections import Counter

import pytest

from claimwright.llm import notes
from claimwright.llm.line_dedup import drop_repeated_lines, find_candidate_lines
from claimwright.llm.queries import repeated_line_report
from claimwright.llm.queries_sql import REPEATED_LINE_REPORT_SQL
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_matches_corpus_sql,
    assert_input_columns_preserved,
    documents,
    generate_words,
)
from tests.support import assert_same_rows


def make_edge_case_rows():
    texts = ["\n".join(generate_words(seed, 12, vocabulary=60)) for seed in range(40)]
    texts += [f"own {n}\n \n{' ' * n}In Ten\r\nÉ\n\xa0" for n in range(5)] + [
        "in ten\né\nin nine\n\xa0"
    ] * 5
    texts += ["in nine\n" * 30] * 4 + ["in ten\nkept\n" * 20_000] + EDGE_CASE_TEXTS
    rows = list(enumerate(texts))
    return [
        *rows,
        rows[0],
        (1, "w1\nw2\nw3"),
        (None, "IN TEN"),
        (None, "other\nin ten"),
    ]


def reference_line_dedup(rows):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_counts = Counter(
        key for _, text in rows for key in set(map(normalize, (text or "").split("\n")))
    )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not normalize(line) or doc_counts[normalize(line)] < 10
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("max_filter_bytes", [1_000_000, 8])
def test_line_dedup_matches_brute_force_for_any_filter_size(
    spark, deep_exchange, max_filter_bytes
):
    actual = drop_repeated_lines(
        documents(spark, make_edge_case_rows()), max_filter_bytes=max_filter_bytes
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.text, row.n_lines, row.n_dropped) for row in actual],
        reference_line_dedup(make_edge_case_rows()),
    )
    assert_input_columns_preserved(actual)


def test_keep_first_retains_first_occurrence(spark):
    docs = documents(
        spark, [(9, "menu\nown\nown"), (2, "intro\nMenu\nmenu"), (5, "intro\n\nmenu")]
    )
    deduplicated = drop_repeated_lines(docs, min_documents=2, keep_first=True).select(
        "doc_id", "text"
    )
    assert dict(deduplicated.collect()) == {2: "intro\nMenu", 5: "", 9: "own\nown"}


@pytest.mark.parametrize("max_filter_bytes", [1_000_000, 8])
def test_candidate_lines_have_few_false_positives_and_no_false_negatives(
    spark, max_filter_bytes
):
    texts = [
        "\n".join([f"pair {n % 50}", *(f"line {n} {k}" for k in range(100))])
        for n in range(100)
    ]
    candidates = find_candidate_lines(
        documents(spark, texts), max_filter_bytes
    ).collect()
    counts_by_prefix = Counter(bytes(row.key[:4]) for row in candidates)
    assert counts_by_prefix[b"pair"] == 100 and counts_by_prefix[b"line"] < 100


@pytest.mark.parametrize("texts", [[], [None, "", " \n\n"], ["only one"]])
def test_sharded_filters_return_no_candidates_without_duplicates(spark, texts):
    assert (
        find_candidate_lines(documents(spark, texts), max_filter_bytes=0).collect()
        == []
    )


def test_documents_without_dropped_lines_bypass_join(spark, monkeypatch):
    join_counts = []
    original_with_note = notes.with_note
    monkeypatch.setattr(
        notes,
        "with_note",
        lambda docs, *args: join_counts.append(docs.count())
        or original_with_note(docs, *args),
    )
    texts = [f"own line {n}" + "\nfooter" * (n < 50) for n in range(1_000)]
    actual = drop_repeated_lines(documents(spark, texts)).select(
        "doc_id", "text", "n_dropped"
    )
    assert sorted(actual.collect()) == [
        (n, f"own line {n}", n < 50) for n in range(1_000)
    ]
    assert 50 <= sum(join_counts) < 70


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []


def test_query_matches_sql(spark, medium_dir):
    assert_matches_corpus_sql(
        repeated_line_report(spark, medium_dir), medium_dir, REPEATED_LINE_REPORT_SQL
    )
