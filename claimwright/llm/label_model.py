"""Weak supervision: estimate the accuracy of labeling rules from their agreement, without labeled documents.

Each rule votes that a document is good or bad, or abstains. The model (Dawid and Skene, 1979) treats the true class as
latent and the votes as conditionally independent. Documents with the same votes are interchangeable, so Spark counts
each vote pattern over the whole corpus, and expectation-maximization runs on those counts.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.llm.sparse_logistic import sigmoid

BAD, ABSTAIN, GOOD = 0, 1, 2

# At most 3**11 = 177,147 patterns are collected to the driver, regardless of corpus size.
MAX_RULES = 11

# Pseudo-counts for each rule's votes (bad, abstain, good) on bad and on good documents, and for each class.
# They assume rules are better than chance, which makes the classes identifiable, and they dominate on tiny corpora.
PRIOR_VOTES = np.array([[8.0, 4.0, 8.0], [0.1, 2.0, 17.9]])
PRIOR_DOCUMENTS = np.array([4.0, 16.0])

MAX_ITERATIONS = 1_000
TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """Fitted model: the fraction of good documents, and ``vote_rates[rule, class, vote]`` with the bad class first."""

    rules: Mapping[str, Column]
    good_share: float
    vote_rates: np.ndarray

    def probability(self) -> Column:
        """Return the posterior probability that a row is good."""
        log_ratios = np.log(self.vote_rates[:, 1] / self.vote_rates[:, 0]).tolist()
        log_odds = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for vote, rule_log_ratios in zip(self.rules.values(), log_ratios):
            log_odds += F.lit(rule_log_ratios)[vote]
        return 1 / (1 + F.exp(-log_odds))

    def accuracies(self) -> dict[str, float]:
        """Return the estimated accuracy of each rule, excluding abstentions."""
        joint = (
            self.vote_rates * np.array([1 - self.good_share, self.good_share])[:, None]
        )
        correct = joint[:, 0, BAD] + joint[:, 1, GOOD]
        incorrect = joint[:, 0, GOOD] + joint[:, 1, BAD]
        return dict(zip(self.rules, (correct / (correct + incorrect)).tolist()))


def make_labeling_rule(bad: Column, good: Column) -> Column:
    """Build a vote column: ``BAD`` if ``bad`` is true, else ``GOOD`` if ``good`` is true, else ``ABSTAIN``."""
    return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def fit_label_model(df: DataFrame, rules: Mapping[str, Column]) -> LabelModel:
    """Estimate each rule's vote rates from its votes on all rows. Empty input falls back to the priors."""
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(
            f"a label model takes 1 to {MAX_RULES} rules, not {len(rules)}"
        )
    patterns = df.groupBy(
        *(vote.alias(f"vote_{n}") for n, vote in enumerate(rules.values()))
    ).count()
    pattern_counts = np.array(sorted(patterns.collect()), np.int64).reshape(
        -1, len(rules) + 1
    )
    votes = np.eye(3)[pattern_counts[:, :-1]]
    counts = pattern_counts[:, -1]

    # Initialize a pattern as good only if no rule votes bad.
    p_good = 1 - votes[:, :, BAD].max(axis=1)
    for _ in range(MAX_ITERATIONS):
        weights = np.stack([1 - p_good, p_good]) * counts
        class_counts = weights.sum(axis=1) + PRIOR_DOCUMENTS
        vote_counts = np.einsum("cp,prv->rcv", weights, votes) + PRIOR_VOTES
        rates = vote_counts / vote_counts.sum(axis=2, keepdims=True)
        log_ratios = np.einsum("prv,rv->p", votes, np.log(rates[:, 1] / rates[:, 0]))
        prev_p_good = p_good
        p_good = sigmoid(math.log(class_counts[1] / class_counts[0]) + log_ratios)
        if np.abs(p_good - prev_p_good).max(initial=0) < TOLERANCE:
            break
    return LabelModel(rules, float(class_counts[1] / class_counts.sum()), rates)
