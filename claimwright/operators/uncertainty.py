"""Standard errors for testing whether the ROC-AUC difference between two models is significant.

Implements the paired method of DeLong, DeLong and Clarke-Pearson (Biometrics 44, 1988). A member's placement value
is the fraction of the opposite class that a model ranks correctly relative to that member. The mean placement value
is the ROC-AUC, and the variance of the differences between two models' values gives the standard error. Placement
values are computed from cumulative counts over distinct scores, which avoids comparing members pairwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.operators.evaluation import score_steps, with_model_pairs
from claimwright.operators.joins import lookup_join
from claimwright.sources.workspace import materialize

_MODEL_PAIR_COLUMNS = ["model_a", "model_b"]


def _pair_member_scores(scored: DataFrame) -> DataFrame:
    """Return one row per model pair and member scored by both. Assumes one score per member and model."""
    model_scores = F.sort_array(F.collect_list(F.struct("model", "score")))
    per_member = scored.groupBy("member_id", "label").agg(model_scores.alias("scores"))
    return with_model_pairs(per_member, "scores").selectExpr(
        "a.model AS model_a",
        "b.model AS model_b",
        "label",
        "a.score AS score_a",
        "b.score AS score_b",
    )


def _placement_values(paired_scores: DataFrame) -> DataFrame:
    """Compute positive- and negative-class placement values per model pair, side and score."""
    unpivoted = paired_scores.unpivot(
        [*_MODEL_PAIR_COLUMNS, "label"], ["score_a", "score_b"], "side", "score"
    )
    counts = (
        score_steps(unpivoted, [*_MODEL_PAIR_COLUMNS, "side"])
        .with_running_totals("positives", "negatives")
        .rows()
    )

    def fraction_above(count_column: str) -> Column:
        return F.try_divide(
            F.col(f"{count_column}_so_far") - F.col(count_column) / 2,
            F.col(f"{count_column}_total"),
        )

    return counts.select(
        *_MODEL_PAIR_COLUMNS,
        "side",
        "score",
        (1 - fraction_above("negatives")).alias("if_positive"),
        fraction_above("positives").alias("if_negative"),
    )


def paired_auc_standard_errors(scored: DataFrame) -> DataFrame:
    """Compute each model pair's ROC-AUCs on the members scored by both, and the standard error of the difference."""
    paired = materialize(_pair_member_scores(scored))
    placements = materialize(_placement_values(paired))
    is_positive = F.col("label") == 1
    for side in "ab":
        score_column = f"score_{side}"
        lookup = (
            placements.filter(F.col("side") == score_column)
            .drop("side")
            .withColumnRenamed("score", score_column)
        )
        paired = (
            lookup_join(paired, lookup, [*_MODEL_PAIR_COLUMNS, score_column])
            .withColumn(
                f"placement_{side}",
                F.when(is_positive, F.col("if_positive")).otherwise(
                    F.col("if_negative")
                ),
            )
            .drop(score_column, "if_positive", "if_negative")
        )

    def variance_of_mean(in_class: Column) -> Column:
        difference = F.when(in_class, F.col("placement_a") - F.col("placement_b"))
        return F.try_divide(F.var_samp(difference), F.count(difference))

    return paired.groupBy(*_MODEL_PAIR_COLUMNS).agg(
        F.count("*").alias("n_members"),
        F.avg("placement_a").alias("auc_a"),
        F.avg("placement_b").alias("auc_b"),
        F.sqrt(variance_of_mean(is_positive) + variance_of_mean(~is_positive)).alias(
            "std_error"
        ),
    )
