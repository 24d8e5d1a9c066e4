import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimwright.llm.label_model import (
    ABSTAIN,
    BAD,
    GOOD,
    PRIOR_DOCUMENTS,
    PRIOR_VOTES,
    LabelModel,
    fit_label_model,
)
from claimwright.llm.quality import (
    assess_quality,
    with_signals,
    with_quality_prediction,
)
from claimwright.llm.queries import quality_verdicts, read_corpus_table
from claimwright.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    generate_words,
    split_words,
)


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_signals_match_reference_counts(spark):
    texts = [
        " ".join(generate_words(seed, seed, vocabulary=3)) for seed in range(30)
    ] + [" ".join(generate_words(0, 60_000, 50))]
    texts += [
        "a a a a",
        "x\n \nx\nx \n \nX\nx",
        "<b>#1 | 50% & $*</b>",
        *EDGE_CASE_TEXTS,
    ]
    rows = with_signals(
        documents(spark, texts).withColumn("n_words", F.lit("old"))
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert reference_quality_counts(row.text).items() <= row.asDict().items()
    assert_input_columns_preserved(rows)


def test_label_model_recovers_accuracies_and_outperforms_majority_vote(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.9, 0.65, 0.6, 0.6])
    is_good = rng.random(20_000) < 0.7
    votes = np.where(
        (rng.random((20_000, 5)) < accuracies) == is_good[:, None], GOOD, BAD
    )
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    votes_df = create_small_dataframe(
        spark, votes.tolist(), "a int, b int, c int, d int, e int"
    )
    model = fit_label_model(votes_df, {name: F.col(name) for name in votes_df.columns})
    assert list(model.accuracies().values()) == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    predictions = np.array(
        votes_df.select(model.probability() >= 0.5).collect()
    ).ravel()
    majority = votes.mean(axis=1) >= ABSTAIN
    unanimous = (votes != BAD).all(axis=1)
    assert (
        (predictions == is_good).mean()
        > (majority == is_good).mean() + 0.05
        > (unanimous == is_good).mean()
    )


def reference_posteriors(rows):
    """Compute P(good) for each row with expectation-maximisation, looping over individual rows and rules."""
    posteriors = [float(BAD not in row) for row in rows]
    for _ in range(400):
        class_counts, vote_counts = PRIOR_DOCUMENTS.tolist(), [
            PRIOR_VOTES.tolist() for _ in rows[0]
        ]
        for row, posterior in zip(rows, posteriors):
            for label, weight in enumerate([1 - posterior, posterior]):
                class_counts[label] += weight
                for counts, vote in zip(vote_counts, row):
                    counts[label][vote] += weight

        def likelihood(row, label):
            return class_counts[label] * math.prod(
                counts[label][vote] / sum(counts[label])
                for counts, vote in zip(vote_counts, row)
            )

        posteriors = [
            likelihood(row, 1) / (likelihood(row, 0) + likelihood(row, 1))
            for row in rows
        ]
    return posteriors


def test_fit_on_vote_patterns_matches_row_wise_reference(spark):
    rng = np.random.default_rng(1)
    rows = [
        rng.choice(3, 3, p=[0.1, 0.2, 0.7] if n % 3 else [0.6, 0.2, 0.2]).tolist()
        for n in range(150)
    ]
    votes_df = create_small_dataframe(spark, rows, "a int, b int, c int")
    model = fit_label_model(votes_df, {name: F.col(name) for name in votes_df.columns})
    assert [
        row[0] for row in votes_df.select(model.probability()).collect()
    ] == pytest.approx(reference_posteriors(rows))


def test_probability_threshold_is_inclusive(spark):
    uniform_model = LabelModel(
        {"silent": F.lit(ABSTAIN)}, 0.5, np.full((1, 2, 3), 1 / 3)
    )
    assert with_quality_prediction(spark.range(1), uniform_model).collect() == [
        (0, 0.5, True)
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    assessed, _ = assess_quality(
        documents(spark, [(None, None), (1, ""), (1, ""), (2, "$$$ " * 99)])
    )
    assert [row.kept for row in assessed.collect()] == [False] * 4
    assessed, model = assess_quality(documents(spark, []))
    assert assessed.collect() == [] and min(model.accuracies().values()) > 0.5


def test_query_agrees_with_held_out_labels(spark, medium_dir):
    rows = (
        quality_verdicts(spark, medium_dir)
        .join(read_corpus_table(spark, medium_dir, "labels"), "doc_id")
        .collect()
    )
    for row in rows:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    assert (
        np.mean([row.kept for row in rows if row.quality and not row.base_failed])
        >= 0.98
    )
    assert np.mean([row.kept for row in rows if not row.quality]) <= 0.05
