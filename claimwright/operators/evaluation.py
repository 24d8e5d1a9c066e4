"""Exact ranking metrics for member scores.

A scored table has ``member_id``, a finite ``score``, a 0/1 ``label`` and grouping columns ``by``, usually the
model. Metrics use one of two orderings, each computed once and reused: ``rank_members`` assigns every member
a rank, and ``score_steps`` sorts the distinct scores for cumulative class counts at each threshold.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.functions.numeric import budget_size, floor_share, is_finite
from claimwright.operators.ordering import OrderedFrame
from claimwright.operators.outcomes import OUTCOME_CENTS

BY_MODEL = ("model",)

# Outreach budgets, in percent of the scored population.
REPORT_BUDGETS = (5, 10, 20)
GAIN_BUDGETS = tuple(range(2, 51, 2))


def join_scored_members(scores: DataFrame, members: DataFrame) -> DataFrame:
    """Join finite scores to the member roster to get each model's scored population."""
    return scores.filter(is_finite("score")).join(members, "member_id")


def score_steps(scored: DataFrame, by: Sequence[str] = BY_MODEL) -> OrderedFrame:
    """Count ``positives`` and ``negatives`` per group and distinct score, sorted by descending score."""
    counts = scored.groupBy(*by, "score").agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )
    return OrderedFrame.sort(counts, by, [F.desc("score")])


def with_model_pairs(df: DataFrame, models_col: str) -> DataFrame:
    """Explode an array with one entry per model into all pairs ``a`` and ``b``, where ``a`` precedes ``b``."""
    later_models = F.slice(models_col, F.col("place") + 2, F.size(models_col))
    return df.select("*", F.posexplode(models_col).alias("place", "a")).withColumn(
        "b", F.explode(later_models)
    )


def _is_hit(budget_pct: Column | int) -> Column:
    return (F.col("label") == 1) & (
        F.col("rank") <= budget_size(F.col("population"), budget_pct)
    )


def compute_ranking_metrics(
    ranked: DataFrame, by: Sequence[str] = BY_MODEL, budgets: Sequence[int] = ()
) -> DataFrame:
    """Compute class counts, ``roc_auc`` and ``capture_at_<budget>pct`` for each group of a ranked table.

    ROC-AUC comes from the rank sum of the positives (Mann-Whitney). Tied members share their mean rank, so a
    tied pair counts as 0.5. ROC-AUC is null unless both classes are present.
    """
    ties = ranked.groupBy(*by, "score").agg(
        F.count("*").alias("members"),
        F.sum("label").alias("positives"),
        ((F.min("rank") + F.max("rank")) / 2).alias("mean_rank"),
        *(F.count_if(_is_hit(budget)).alias(f"hits_{budget}") for budget in budgets),
    )
    positives = F.sum("positives")
    negatives = F.sum("members") - F.sum("positives")
    pairs = positives.cast("double") * negatives
    discordant_pairs = F.sum(F.col("positives") * F.col("mean_rank")) - positives * (
        (positives + 1) / 2
    )
    return ties.groupBy(*by).agg(
        F.sum("members").alias("n_members"),
        positives.alias("positives"),
        negatives.alias("negatives"),
        F.try_divide(pairs - discordant_pairs, pairs).alias("roc_auc"),
        *(
            F.try_divide(F.sum(f"hits_{budget}"), positives).alias(
                f"capture_at_{budget}pct"
            )
            for budget in budgets
        ),
    )


def compute_lift_and_capture(
    ranked: DataFrame, budgets: Sequence[int], by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute members ``targeted``, true positives (``hits``), ``lift`` and ``capture`` per group and budget."""
    hit_rate = F.col("hits") / F.col("targeted")
    base_rate = F.col("positives") / F.col("population")
    return (
        # Only positives can be hits. Also keep each group's first row so groups with no positives are not dropped.
        ranked.filter((F.col("label") == 1) | (F.col("rank") == 1))
        .withColumn("budget_pct", F.explode(F.lit(list(budgets))))
        .groupBy(*by, "budget_pct", "population")
        .agg(
            F.count_if(_is_hit(F.col("budget_pct"))).alias("hits"),
            F.sum("label").alias("positives"),
        )
        .withColumn("targeted", budget_size(F.col("population"), F.col("budget_pct")))
        .select(
            *by,
            "budget_pct",
            "targeted",
            "hits",
            F.try_divide(hit_rate, base_rate).alias("lift"),
            F.try_divide("hits", "positives").alias("capture"),
        )
    )


def compute_gain_curve(ranked: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute the percentage of positives captured at each budget, with a random-targeting baseline."""
    return compute_lift_and_capture(ranked, GAIN_BUDGETS, by).select(
        *by,
        "budget_pct",
        "targeted",
        (100 * F.col("capture")).alias("capture_pct"),
        F.col("budget_pct").cast("double").alias("random_pct"),
    )


def decile_outcomes(ranked: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Aggregate observed outcomes by risk decile. Deciles are near-equal in size, with the highest scores first."""
    decile = 1 + floor_share(F.col("rank") - 1, 10, F.col("population"))
    return ranked.groupBy(*by, decile.cast("int").alias("decile")).agg(
        F.count("*").alias("n_members"),
        F.sum("label").alias("positives"),
        F.avg("score").alias("mean_score"),
        F.avg("label").alias("high_cost_rate"),
        (F.sum(OUTCOME_CENTS) / (100 * F.count("*"))).alias("mean_y2_paid"),
    )


def compute_calibration_bins(
    scored: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute predicted risk, observed risk and Brier score in ten equal-width bins. Scores must be probabilities."""
    bin_start = F.least(F.floor(F.col("score") * 10), F.lit(9)) * 10
    return scored.groupBy(*by, bin_start.cast("int").alias("from_pct")).agg(
        F.count("*").alias("n_members"),
        F.avg("score").alias("mean_score"),
        F.avg("label").alias("high_cost_rate"),
        F.avg((F.col("score") - F.col("label")) ** 2).alias("brier_score"),
    )


def compute_roc_auc(
    score_counts: OrderedFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute ROC-AUC from per-score class counts as the fraction of concordant pairs, counting ties as 0.5."""
    concordant_pairs = F.sum(
        F.col("negatives") * (F.col("positives_so_far") - F.col("positives") / 2)
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    auc = F.try_divide(concordant_pairs, positives.cast("double") * negatives)
    cumulative = score_counts.with_running_totals("positives").rows()
    return cumulative.groupBy(*by).agg(
        positives.alias("positives"), negatives.alias("negatives"), auc.alias("roc_auc")
    )


def compute_average_precision(
    score_counts: OrderedFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute non-interpolated average precision: the mean of the precision at each positive's score."""
    precision = F.col("positives_so_far") / (
        F.col("positives_so_far") + F.col("negatives_so_far")
    )
    return (
        score_counts.with_running_totals("positives", "negatives")
        .rows()
        .groupBy(*by)
        .agg(
            F.sum(F.col("positives") + F.col("negatives")).alias("n_members"),
            F.sum("positives").alias("positives"),
            F.try_divide(
                F.sum(F.col("positives") * precision), F.sum("positives")
            ).alias("avg_precision"),
        )
    )


def compute_roc_curve(
    score_counts: OrderedFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute the ROC curve starting at the origin, dropping intermediate points between two equal steps."""
    step = F.struct("positives", "negatives")
    keep_point = F.col("is_first") | ~step.eqNullSafe(F.col("next"))
    cumulative = (
        score_counts.with_neighbours(step)
        .with_column("kept", keep_point.cast("int"))
        .with_running_totals("positives", "negatives", "kept")
    )
    point = F.struct(
        F.col("kept_so_far").alias("point_no"),
        F.col("score").alias("threshold"),
        F.try_divide("negatives_so_far", "negatives_total").alias("fpr"),
        F.try_divide("positives_so_far", "positives_total").alias("tpr"),
    )
    origin = F.expr(
        "struct(0L AS point_no, double(NULL) AS threshold, 0D AS fpr, 0D AS tpr)"
    )
    points = F.when(F.col("is_first"), F.array(origin, point)).otherwise(F.array(point))
    return cumulative.rows().filter(F.col("kept") == 1).select(*by, F.inline(points))
