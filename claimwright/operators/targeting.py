"""Care-management target lists: select each model's top-ranked members and report on them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.functions.claims import (
    sum_cents_sql,
    cents_to_dollars,
    has_service_date,
    paid_cents,
    quarter_number,
)
from claimwright.functions.numeric import as_fraction, budget_size, is_finite
from claimwright.operators.evaluation import BY_MODEL, with_model_pairs
from claimwright.operators.measures import CHRONIC_PHARMACY, measure_rules
from claimwright.operators.ordering import rank_members
from claimwright.operators.outcomes import HISTORY_CENTS, OUTCOME_CENTS, TARGET
from claimwright.operators.utilization import (
    filter_claims,
    join_to_roster,
    visit_matrix,
)
from claimwright.sources.workspace import materialize
from claimwright.vocabulary import OUTCOME_YEAR, PLAN_YEARS

BUDGET_SHARE = 0.05
SCORE_DECIMALS = 9
BACKTEST_PERMILLES = (5, 10, 50, 100, 200)
QUARTERS = tuple((year, quarter) for year in PLAN_YEARS for quarter in (1, 2, 3, 4))


def is_targeted(budget_share: float = BUDGET_SHARE) -> Column:
    """Return whether a member's rank is within the budget. The cutoff can split members with tied scores."""
    budget = as_fraction(budget_share)
    return F.col("rank") <= budget_size(
        F.col("population"), budget.numerator, budget.denominator
    )


def rank_by_score(scores: DataFrame) -> DataFrame:
    """Rank each model's finite scores, compared at nine decimals so that floating-point noise cannot break ties."""
    finite_scores = materialize(scores.select("model", "member_id", "score")).filter(
        is_finite("score")
    )
    return rank_members(
        finite_scores.withColumn("rounded", F.round("score", SCORE_DECIMALS)),
        BY_MODEL,
        "rounded",
    )


def list_movements(
    initial: DataFrame,
    refreshed: DataFrame,
    enrolled: DataFrame,
    budget_share: float = BUDGET_SHARE,
) -> DataFrame:
    """Return both ranks, both scores and the ``movement`` for each model and member on either target list.

    Members on the refreshed list are marked 'stayed' or 'entered'. The rest are 'dropped' if still in ``enrolled``,
    and 'disenrolled' otherwise. A rank is null if the member is not on that list; scores are included where available.
    """

    def select_rank_and_score(ranked: DataFrame, prefix: str) -> DataFrame:
        list_rank = F.when(is_targeted(budget_share), F.col("rank")).alias(
            f"{prefix}_rank"
        )
        return ranked.select(
            "model", "member_id", list_rank, F.col("score").alias(f"{prefix}_score")
        )

    joined = select_rank_and_score(initial, "first").join(
        select_rank_and_score(refreshed, "refreshed"), ["model", "member_id"], "full"
    )
    targeted = joined.dropna("all", subset=["first_rank", "refreshed_rank"])
    movement = (
        F.when(F.col("first_rank").isNull(), "entered")
        .when(F.col("refreshed_rank").isNotNull(), "stayed")
        .when(F.col("is_enrolled"), "dropped")
        .otherwise("disenrolled")
    )
    with_enrollment = targeted.join(
        enrolled.select("member_id", F.lit(True).alias("is_enrolled")),
        "member_id",
        "left",
    )
    value_columns = ("first_rank", "refreshed_rank", "first_score", "refreshed_score")
    return with_enrollment.select(
        "model", "member_id", movement.alias("movement"), *value_columns
    )


def evaluate_target_lists(
    ranked: DataFrame, budget_share: float = BUDGET_SHARE
) -> DataFrame:
    """Compute each model's ``lift`` and ``capture`` of the positive class (``label`` 1) at the given budget."""
    targeted_label = F.when(is_targeted(budget_share), F.col("label"))
    return ranked.groupBy("model").agg(
        F.count(targeted_label).alias("targeted"),
        F.sum(targeted_label).alias("hits"),
        F.try_divide(F.avg(targeted_label), F.avg("label")).alias("lift"),
        F.try_divide(F.sum(targeted_label), F.sum("label")).alias("capture"),
    )


def backtest(
    scored: DataFrame, budget_permilles: Sequence[int] = BACKTEST_PERMILLES
) -> DataFrame:
    """Compare each model's target list with a baseline ranked by prior-year cost, at budgets given in thousandths.

    ``scored`` must contain the label and paid cents for both years. Scores are compared at nine decimals so that
    floating-point noise cannot break ties. A single sort produces all model and baseline rankings.
    """
    rounded = F.round("score", SCORE_DECIMALS)
    stacked = F.stack(
        F.lit(2), F.lit(False), rounded, F.lit(True), HISTORY_CENTS
    ).alias("is_prior", "score")
    ranked = rank_members(
        scored.select("model", "member_id", TARGET, OUTCOME_CENTS, stacked),
        ["model", "is_prior"],
    )
    budgeted = ranked.withColumn(
        "budget_permille", F.explode(F.lit(sorted(set(budget_permilles))))
    )
    budgeted = budgeted.withColumn(
        "targeted", budget_size(F.col("population"), F.col("budget_permille"), 1000)
    )

    def sum_targeted(column: str, is_prior: bool) -> Column:
        return F.sum(
            F.when(
                (F.col("is_prior") == is_prior) & (F.col("rank") <= F.col("targeted")),
                F.col(column),
            )
        )

    hits = sum_targeted(TARGET, False)
    positives = F.sum(F.when(F.col("is_prior"), F.col(TARGET)))
    return (
        budgeted.groupBy("model", "budget_permille", "targeted", "population")
        .agg(
            hits.alias("hits"),
            F.try_divide(
                hits / F.col("targeted"), positives / F.col("population")
            ).alias("lift"),
            F.try_divide(hits, positives).alias("capture"),
            cents_to_dollars(sum_targeted(OUTCOME_CENTS, False)).alias("y2_paid"),
            sum_targeted(TARGET, True).alias("prior_hits"),
            cents_to_dollars(sum_targeted(OUTCOME_CENTS, True)).alias("prior_y2_paid"),
        )
        .drop("population")
    )


def filter_adherence_gaps(targeted_members: DataFrame, claims: DataFrame) -> DataFrame:
    """Return targeted members with a gap in the chronic-pharmacy measure, with their ``pharmacy`` line count."""
    matrix = visit_matrix(
        targeted_members, filter_claims(claims, OUTCOME_YEAR, "pharmacy")
    )
    return matrix.filter(measure_rules()[CHRONIC_PHARMACY].gap)


def quarterly_costs(
    ranked: DataFrame, claims: DataFrame, budget_share: float = BUDGET_SHARE
) -> DataFrame:
    """Aggregate quarterly spend for each model's scored members, split by whether they are targeted."""
    per_claimant = (
        claims.filter(has_service_date())
        .withColumns({"cents": paid_cents(), "quarter_no": quarter_number()})
        .groupBy("member_id")
        .agg(
            *(
                F.expr(
                    sum_cents_sql(f"plan_year = {year} AND quarter_no = {quarter}")
                ).alias(f"y{year}q{quarter}")
                for year, quarter in QUARTERS
            )
        )
    )
    quarter_structs = (
        F.struct(
            F.lit(year).alias("plan_year"),
            F.lit(quarter).alias("quarter_no"),
            F.count("*").alias("n_members"),
            cents_to_dollars(F.sum(f"y{year}q{quarter}")).alias("paid"),
        )
        for year, quarter in QUARTERS
    )
    cohorts = ranked.select(
        "model", "member_id", is_targeted(budget_share).alias("targeted")
    )
    return (
        join_to_roster(cohorts, per_claimant)
        .groupBy("model", "targeted")
        .agg(F.array(*quarter_structs).alias("quarters"))
        .select("model", "targeted", F.inline("quarters"))
        .withColumn("paid_per_member", F.col("paid") / F.col("n_members"))
    )


def compute_list_overlap(
    ranked: DataFrame, budget_share: float = BUDGET_SHARE
) -> DataFrame:
    """For each model pair, count the members and high-cost members on both target lists and on only one.

    Members are pre-aggregated by the set of lists they are on, so pairs are generated from only a few rows.
    """
    membership_counts = materialize(
        ranked.filter(is_targeted(budget_share))
        .groupBy("member_id", "label")
        .agg(F.sort_array(F.collect_list("model")).alias("models"))
        .groupBy("models")
        .agg(F.count("*").alias("members"), F.sum("label").alias("hits"))
    )
    aggregates = [F.sum("members").alias("members"), F.sum("hits").alias("hits")]
    pair_keys = [F.col("a").alias("model_a"), F.col("b").alias("model_b")]
    overlap_counts = (
        with_model_pairs(membership_counts, "models")
        .groupBy(*pair_keys)
        .agg(*aggregates)
    )
    model_totals = (
        membership_counts.withColumn("model", F.explode("models"))
        .groupBy("model")
        .agg(*aggregates)
    )
    all_totals = model_totals.agg(
        F.sort_array(F.collect_list(F.struct("model", "members", "hits"))).alias(
            "lists"
        )
    )
    return (
        with_model_pairs(all_totals, "lists")
        .selectExpr("a.model AS model_a", "b.model AS model_b", "a", "b")
        .join(overlap_counts, ["model_a", "model_b"], "left")
        .fillna(0, ["members", "hits"])
        .selectExpr(
            "model_a",
            "model_b",
            "members AS on_both",
            "a.members - members AS only_a",
            "b.members - members AS only_b",
            "hits AS hits_both",
            "a.hits - hits AS hits_only_a",
            "b.hits - hits AS hits_only_b",
        )
    )
