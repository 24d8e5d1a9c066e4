"""Approximate metrics with known error bounds, for monitoring when exact computation is too expensive."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwright.functions.claims import cents_to_dollars, has_service_date, week_number
from claimwright.functions.numeric import constant_array, double_array
from claimwright.operators.joins import lookup_join
from claimwright.operators.outcomes import HIGH_COST_QUANTILE
from claimwright.operators.spend import member_years, plan_scope
from claimwright.operators.totals import with_default_rows
from claimwright.sources.workspace import materialize
from claimwright.vocabulary import PLAN_YEARS, SERVICE_CATEGORIES

# A quantile sketch with accuracy A has a relative rank error of at most 1/A.
THRESHOLD_ACCURACY = 2_000
KNOT_ACCURACY = 1_000
SCORE_ACCURACY = 4_000

# If each bin contains at most a fraction d of the members, the ROC-AUC error is at most d. Here d is
# 1/SCORE_BINS + 2/SCORE_ACCURACY = 0.0015.
SCORE_BINS = 1_000
MAX_BROADCAST_MODELS = 2_000

# 2**14 HyperLogLog registers have a relative standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def estimate_thresholds(
    members: DataFrame, claims: DataFrame, quantile: float = HIGH_COST_QUANTILE
) -> DataFrame:
    """Estimate each year's high-cost threshold, overall and per plan."""
    thresholds = (
        member_years(members.select("member_id", "plan_type"), claims)
        .groupingSets(
            [("plan_year", "plan_type"), ("plan_year",)], "plan_year", "plan_type"
        )
        .agg(
            plan_scope(),
            F.count("*").alias("n_members"),
            cents_to_dollars(
                F.percentile_approx("cents", quantile, THRESHOLD_ACCURACY)
            ).alias("threshold"),
        )
        .select("plan_year", "scope", "plan_type", "n_members", "threshold")
    )
    default_rows = ((year, "all", None, 0, None) for year in PLAN_YEARS)
    return with_default_rows(
        thresholds, ["plan_year", "scope", "plan_type"], default_rows
    )


def estimate_knots(
    members: DataFrame, features: Sequence[str], levels: Sequence[Fraction]
) -> DataFrame:
    """Estimate each feature's quantiles at the given levels in a single pass."""
    probabilities = constant_array([float(level) for level in levels], "double")
    return (
        members.select(
            F.posexplode(double_array(features)).alias("feature_index", "value")
        )
        .groupBy("feature_index")
        .agg(
            F.count("*").alias("n_members"),
            F.percentile_approx("value", probabilities, KNOT_ACCURACY).alias("knots"),
        )
        .select(
            "feature_index", "n_members", F.posexplode("knots").alias("place", "knot")
        )
        .select(
            constant_array(features, "string")[F.col("feature_index")].alias("feature"),
            (F.col("place") + 1).alias("level_no"),
            "n_members",
            "knot",
        )
    )


def _with_score_bin(df: DataFrame) -> DataFrame:
    """Add ``bin`` by binary search in each row's ``edges``. A score equal to an edge gets its own bin."""
    df = df.withColumn("edges_below", F.lit(0))
    for bit in reversed(range(SCORE_BINS.bit_length())):
        probe = f"edges_below + {2**bit}"
        df = df.withColumn(
            "edges_below",
            F.expr(f"if(get(edges, {probe} - 1) < score, {probe}, edges_below)"),
        )
    return df.withColumn(
        "bin", F.expr("2 * edges_below + int(get(edges, edges_below) <=> score)")
    )


def estimate_score_metrics(scored_df: DataFrame) -> DataFrame:
    """Estimate each model's ROC-AUC and top-5% cutoff from an equal-frequency histogram, without sorting members."""
    scored_df = materialize(scored_df.select("model", "score", "label"))
    levels = constant_array(
        [step / SCORE_BINS for step in range(1, SCORE_BINS)], "double"
    )
    edges = scored_df.groupBy("model").agg(
        F.percentile_approx("score", levels, SCORE_ACCURACY).alias("edges")
    )
    edges = materialize(edges).withColumn(
        "cutoff_5pct", F.element_at("edges", SCORE_BINS * 95 // 100)
    )
    histogram = (
        _with_score_bin(
            lookup_join(
                scored_df, edges, ["model"], max_broadcast_rows=MAX_BROADCAST_MODELS
            )
        )
        .groupBy("model", "cutoff_5pct", "bin")
        .agg(
            F.sum("label").alias("positives"),
            F.count_if(F.col("label") == 0).alias("negatives"),
        )
    )
    negatives_below = (
        F.sum("negatives").over(Window.partitionBy("model").orderBy("bin"))
        - F.col("negatives") / 2
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return (
        histogram.withColumn("pairs_won", F.col("positives") * negatives_below)
        .groupBy("model")
        .agg(
            (positives + negatives).alias("n_members"),
            positives.alias("positives"),
            F.try_divide(
                F.sum("pairs_won"), positives.cast("double") * negatives
            ).alias("roc_auc"),
            F.max("cutoff_5pct").alias("cutoff_5pct"),
        )
    )


def estimate_distinct_claimants(claims: DataFrame) -> DataFrame:
    """Count lines and estimate distinct claimants per year, category and week. Subtotals merge the weekly sketches."""
    category = F.col("service_category")
    # Pivot categories into columns to leave 106 groups; above 128, Spark falls back to sort-based aggregation
    # for sketches. Hash member IDs because the sketch ignores empty strings.
    category_aggs = (
        F.struct(
            F.lit(name).alias("service_category"),
            F.count_if(category == name).alias("n_lines"),
            F.hll_sketch_agg(
                F.when(category == name, F.col("claimant")), DISTINCT_SKETCH_BITS
            ).alias("sketch"),
        )
        for name in SERVICE_CATEGORIES
    )
    weekly_sketches = (
        claims.filter(
            F.col("member_id").isNotNull()
            & has_service_date()
            & category.isin(*SERVICE_CATEGORIES)
        )
        .withColumn("claimant", F.xxhash64("member_id"))
        .groupBy("plan_year", week_number().alias("week_no"))
        .agg(F.array(*category_aggs).alias("categories"))
        .select("plan_year", "week_no", F.inline("categories"))
        .filter(F.col("n_lines") > 0)
    )
    group_cols = ("plan_year", "service_category", "week_no")
    return weekly_sketches.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(
        F.sum("n_lines").alias("n_lines"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("claimants"),
    )
