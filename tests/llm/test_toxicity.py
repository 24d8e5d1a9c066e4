import math
import tracemalloc
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimwright.llm import sparse_logistic, toxicity
from claimwright.llm.fingerprints import MULTIPLIER
from claimwright.llm.queries import (
    is_held_out,
    read_corpus_table,
    train_toxicity_model,
    toxicity_scores,
)
from claimwright.llm.sparse_logistic import minimise
from claimwright.llm.toxicity import ToxicityModel, fit_toxicity_model, hash_ngrams
from claimwright.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    generate_words,
)
from tests.support import pairwise_auc

LABELS_SCHEMA = "doc_id long, toxic int"

# Made-up word used as a placeholder for a toxic term.
TOXIC_WORD = "Snarglewort"


@cache
def plain_hash(ngram):
    value = 0
    for character in ngram:
        value = (value + ord(character)) * MULTIPLIER % 2**64
    return value >> 42


def plain_ngrams(text):
    padded = f" {text or ''} ".lower().replace("ς", "σ").replace("\n", " ")
    return set(
        map(
            plain_hash,
            {padded[i : i + n] for n in (3, 4, 5) for i in range(len(padded) - n + 1)},
        )
    )


def fit_reference_model(labels_by_text):
    """Fit logistic regression on dense n-gram log-count ratios with Newton's method and return a scoring function."""
    counts = [Counter(), Counter()]
    for text, label in labels_by_text.items():
        counts[label].update(plain_ngrams(text))
    totals = [class_counts.total() for class_counts in counts]
    priors = [total / sum(totals) for total in totals]
    log_ratios = {}
    for ngram in counts[0] | counts[1]:
        observed = [class_counts[ngram] for class_counts in counts]
        if (
            2
            * sum(
                n * math.log(n / (sum(observed) * prior))
                for n, prior in zip(observed, priors)
                if n
            )
            > 10.83
        ):
            log_ratios[ngram] = math.log(
                (observed[1] + priors[1])
                / totals[1]
                / ((observed[0] + priors[0]) / totals[0])
            )

    def build_design_matrix(texts):
        ngram_sets = map(plain_ngrams, texts)
        return np.array(
            [
                [1, *(ratio * (ngram in ngrams) for ngram, ratio in log_ratios.items())]
                for ngrams in ngram_sets
            ]
        )

    matrix = build_design_matrix(labels_by_text)
    labels = np.array(list(labels_by_text.values()))
    ridge, weights = np.diag([0.01] + [1] * len(log_ratios)), np.zeros(
        1 + len(log_ratios)
    )
    for _ in range(80):
        fitted = 1 / (1 + np.exp(-matrix @ weights))
        gradient = matrix.T @ (fitted - labels) + ridge @ weights
        weights -= 0.5 * np.linalg.solve(
            matrix.T * (fitted * (1 - fitted)) @ matrix + ridge, gradient
        )
    assert np.abs(gradient).max() < 1e-9
    return lambda texts: 1 / (1 + np.exp(-build_design_matrix(texts) @ weights))


def test_toxicity_scores_match_dense_reference_model(spark, medium_dir):
    texts = dict(
        read_corpus_table(spark, medium_dir).select("doc_id", "text").collect()
    )
    votes = Counter()
    for row in read_corpus_table(spark, medium_dir, "labels").collect():
        if zlib.crc32(str(row.doc_id).encode()) % 5:
            votes[texts[row.doc_id]] += 2 * row.toxic - 1
    expected = fit_reference_model(
        {text: int(net_votes >= 0) for text, net_votes in votes.items()}
    )(texts.values())
    scores = dict(
        toxicity_scores(spark, medium_dir).select("doc_id", "score").collect()
    )
    assert scores == pytest.approx(dict(zip(texts, expected)), abs=1e-5)


def test_minimise_raises_when_not_converged(monkeypatch):
    curvatures = np.geomspace(1, 1e4, 30)

    def quadratic_objective(point):
        return 1e6 + curvatures @ (point - 3) ** 2 / 2, curvatures * (point - 3)

    assert minimise(quadratic_objective, 30) == pytest.approx(3, abs=1e-5)
    monkeypatch.setattr(sparse_logistic, "MAX_PASSES", 5)
    with pytest.raises(RuntimeError, match="after 5 passes"):
        minimise(quadratic_objective, 30)


@given(st.text("aBΣςİ😀é \n", max_size=30), st.integers(4, 12))
def test_ngram_hashes_are_independent_of_chunk_boundaries(text, chunk_bytes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(toxicity, "CHUNK_BYTES", chunk_bytes)
        assert {
            value for chunk in hash_ngrams(text.encode()) for value in chunk.tolist()
        } == plain_ngrams(text)


def test_large_document_is_fully_scored_in_bounded_memory():
    page = " ".join(generate_words("page", 2_000)) + " "
    ngrams = np.array(sorted(plain_ngrams(f"{page}{page}{TOXIC_WORD}")))
    model = ToxicityModel(ngrams, np.full(len(ngrams), 1 / len(ngrams)), 0.0)
    batch = pa.array([page * (20_000_000 // len(page) + 1) + TOXIC_WORD])
    tracemalloc.start()
    [score], (_, peak_bytes) = (
        model.score_batch(batch).to_pylist(),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    assert (
        score == pytest.approx(1 / (1 + math.exp(-1)), abs=1e-12)
        and peak_bytes < 20 * 1024**2
    )


def test_score_at_threshold_is_classified_as_toxic(spark):
    model = ToxicityModel(np.empty(0, np.int64), np.empty(0), 0.0)
    docs = documents(spark, ["any text"])
    assert (
        model.score(docs).select("score", "predicted").collect() == [(0.5, 1)]
        and model.drop_toxic(docs).isEmpty()
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        fit_toxicity_model(docs, create_small_dataframe(spark, [(0, 1)], LABELS_SCHEMA))
        .score(docs)
        .collect()
        == []
    )


def test_detects_toxic_word_at_end_of_long_text_despite_dirty_training_data(spark):
    rows = [
        (n, " ".join(generate_words(n, 40) + [TOXIC_WORD] * (n % 4 == 0)))
        for n in range(300)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(300)]
    docs = documents(spark, [*rows, *rows[:5], (None, TOXIC_WORD), (300, None)])
    labels = create_small_dataframe(
        spark,
        [
            *label_rows,
            *label_rows[:5],
            (0, 0),
            (None, 1),
            (1, None),
            (2, 7),
            (300, 0),
            (999, 1),
        ],
        LABELS_SCHEMA,
    )
    model = fit_toxicity_model(docs, labels, max_training_rows=200)
    long_text = " ".join(generate_words("book", 50_000, vocabulary=40))
    scored = model.score(
        documents(
            spark, [f"{long_text} {TOXIC_WORD.upper()}", long_text, *EDGE_CASE_TEXTS]
        )
    ).collect()
    assert [row.predicted for row in scored] == [1, 0] + [0] * len(EDGE_CASE_TEXTS)
    assert all(0 <= row.score <= 1 for row in scored)
    assert_input_columns_preserved(scored)


@pytest.mark.parametrize("marks", [[], [(0, 0), (1, 0)]])
def test_drops_no_documents_when_trained_without_toxic_examples(spark, marks):
    docs = documents(spark, ["some text", "", None])
    assert (
        fit_toxicity_model(docs, create_small_dataframe(spark, marks, LABELS_SCHEMA))
        .drop_toxic(docs)
        .collect()
        == docs.collect()
    )


def test_held_out_accuracy(spark, medium_dir):
    rows = (
        toxicity_scores(spark, medium_dir)
        .join(read_corpus_table(spark, medium_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    test_rows = [row for row in rows if row.held_out]
    assert (
        pairwise_auc([row.toxic for row in test_rows], [row.score for row in test_rows])
        >= 0.9
    )
    assert np.mean([row.predicted == row.toxic for row in test_rows]) >= 0.95


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    docs = read_corpus_table(spark, small_dir)
    labels = read_corpus_table(spark, small_dir, "labels")
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    baseline_model = train_toxicity_model(spark, docs, small_dir)
    flipped_model = train_toxicity_model(spark, docs.repartition(3), str(tmp_path))
    assert (
        len(baseline_model.weights)
        and baseline_model.weights.tolist() == flipped_model.weights.tolist()
    )


def test_every_significant_ngram_gets_a_weight(spark):
    # Synthetic toxic content: a long nonsense passage shared by many toxic texts, and a rarer toxic term.
    toxic_passage = " ".join(f"z{word[1:]}q" for word in generate_words("rant", 800))
    suffixes = [toxic_passage] * 30 + [TOXIC_WORD] * 30 + [""] * 240
    docs = documents(
        spark,
        [
            " ".join([*generate_words(n, 150), suffix])
            for n, suffix in enumerate(suffixes)
        ],
    )
    model = fit_toxicity_model(
        docs,
        create_small_dataframe(
            spark, [(n, int(n < 60)) for n in range(300)], LABELS_SCHEMA
        ),
    )
    assert plain_ngrams(TOXIC_WORD) <= set(model.ngrams[model.weights > 0])
    assert np.count_nonzero(model.weights) > 5_000
    test_docs = documents(
        spark,
        [
            " ".join([*generate_words("new", 150), suffix])
            for suffix in (toxic_passage, TOXIC_WORD, "")
        ],
    )
    assert [row.predicted for row in model.score(test_docs).collect()] == [1, 1, 0]


def test_deduplicates_texts_with_majority_label_before_sampling(spark):
    texts = [
        " ".join(generate_words(n, 40) + [TOXIC_WORD] * (n % 4 == 0))
        for n in range(120)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(240)] + [
        (n, int(n % 4 != 0)) for n in range(240, 360)
    ]
    labels = create_small_dataframe(spark, label_rows, LABELS_SCHEMA)
    baseline_model, duplicates_model = (
        fit_toxicity_model(documents(spark, texts * n), labels, max_training_rows=100)
        for n in (1, 3)
    )
    assert (
        len(baseline_model.weights)
        and baseline_model.weights.tolist() == duplicates_model.weights.tolist()
    )


@pytest.mark.parametrize("toxic", [0, 1])
def test_held_out_accuracy_with_one_third_duplicate_rows(spark, medium_dir, toxic):
    labelled_df = read_corpus_table(spark, medium_dir).join(
        read_corpus_table(spark, medium_dir, "labels"), "doc_id"
    )
    labelled_df = labelled_df.select("doc_id", "text", "toxic")
    longest_doc = (
        labelled_df.filter(~is_held_out() & (F.col("toxic") == toxic))
        .orderBy(F.length("text").desc(), "doc_id")
        .first()
    )
    duplicated_df = labelled_df.union(
        spark.range(-(labelled_df.count() // 2), 0).select(
            "id", F.lit(longest_doc.text), F.lit(toxic)
        )
    )
    model = fit_toxicity_model(
        duplicated_df.drop("toxic"), duplicated_df.drop("text").filter(~is_held_out())
    )
    test_rows = model.score(labelled_df.filter(is_held_out())).collect()
    assert (
        pairwise_auc([row.toxic for row in test_rows], [row.score for row in test_rows])
        >= 0.9
    )
    assert np.mean([row.predicted == row.toxic for row in test_rows]) >= 0.95


def test_fit_is_independent_of_partitioning_and_block_size(spark, monkeypatch):
    docs = documents(
        spark,
        [
            " ".join(generate_words(n, 40) + [TOXIC_WORD] * (n % 4 == 0))
            for n in range(200)
        ]
        + EDGE_CASE_TEXTS,
    )
    labels = create_small_dataframe(
        spark,
        [(n, int(n % 4 == 0)) for n in range(200 + len(EDGE_CASE_TEXTS))],
        LABELS_SCHEMA,
    )
    expected = fit_toxicity_model(docs, labels)
    monkeypatch.setattr(sparse_logistic, "BLOCK_BYTES", 1_000)
    monkeypatch.setattr(sparse_logistic, "FAN_IN", 3)
    actual = fit_toxicity_model(docs.repartition(3), labels)
    assert len(expected.weights)
    assert (actual.intercept, actual.weights.tolist()) == (
        expected.intercept,
        expected.weights.tolist(),
    )
