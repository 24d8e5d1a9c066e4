"""Care quality measures: eligible populations, numerators and rates.

The measures are illustrative proxies built from claim line counts, not certified measures. All five are computed
in a single aggregation over the visit matrix, regardless of the grouping columns.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.functions.members import has_condition, is_chronic
from claimwright.functions.numeric import finite_or_null, percent
from claimwright.operators.areas import with_area_indices
from claimwright.operators.quantiles import exact_quantiles
from claimwright.operators.totals import with_default_rows
from claimwright.operators.utilization import (
    filter_claims,
    line_count_aggregates,
    join_to_roster,
    visit_matrix,
)
from claimwright.vocabulary import HISTORY_YEAR, OUTCOME_YEAR, PLAN_YEARS

# The published measure names, in report order.
DIABETES_CARE = "Diabetes care engagement (proxy CDC measure)"
INPATIENT_FOLLOWUP = "Follow-up after inpatient stay (FUH-style)"
NOT_ED_RELIANT = "Members not ED-reliant (EDU-style, inverse)"
BEHAVIORAL_HEALTH = "Behavioral health engagement (AMM-style proxy)"
CHRONIC_PHARMACY = "Chronic pharmacy engagement (PDC-inspired proxy)"
MEASURE_NAMES = (
    DIABETES_CARE,
    INPATIENT_FOLLOWUP,
    NOT_ED_RELIANT,
    BEHAVIORAL_HEALTH,
    CHRONIC_PHARMACY,
)

QUINTILE_LEVELS = (0.2, 0.4, 0.6, 0.8)


@dataclass(frozen=True)
class Rule:
    """A measure's eligibility condition and the number of additional claim lines needed to meet it."""

    eligible: Column
    lines_short: Column

    @property
    def met(self) -> Column:
        return self.eligible & (self.lines_short <= 0)

    @property
    def gap(self) -> Column:
        return self.eligible & (self.lines_short > 0)

    def among(self, condition: Column) -> "Rule":
        return Rule(condition & self.eligible, self.lines_short)


def measure_rules(column_template: str = "{}") -> dict[str, Rule]:
    """Return the rules by measure name. ``column_template`` formats a category into its line count column name."""
    emergency, inpatient, pharmacy, primary_care, specialist = (
        F.col(column_template.format(category))
        for category in (
            "emergency",
            "inpatient",
            "pharmacy",
            "primary_care",
            "specialist",
        )
    )
    visits = primary_care + specialist
    return {
        DIABETES_CARE: Rule(eligible=has_condition("diabetes"), lines_short=2 - visits),
        INPATIENT_FOLLOWUP: Rule(eligible=inpatient > 0, lines_short=1 - visits),
        NOT_ED_RELIANT: Rule(
            eligible=emergency + primary_care > 0, lines_short=emergency - primary_care
        ),
        BEHAVIORAL_HEALTH: Rule(
            eligible=has_condition("depression"), lines_short=1 - visits
        ),
        CHRONIC_PHARMACY: Rule(eligible=is_chronic(), lines_short=4 - pharmacy),
    }


def _measure_structs(build_metrics: Callable[[str], dict[str, Column]]) -> Column:
    """Build an array with one struct per measure, containing its name and metrics."""
    return F.array(
        *(
            F.struct(
                F.lit(name).alias("measure"),
                *(expr.alias(field) for field, expr in build_metrics(name).items()),
            )
            for name in MEASURE_NAMES
        )
    )


def _aggregate_measures(
    df: DataFrame, by: Sequence[str], build_metrics: Callable[[str], dict[str, Column]]
) -> DataFrame:
    """Aggregate the given metrics into one row per segment and measure."""
    return (
        df.groupBy(*by)
        .agg(_measure_structs(build_metrics).alias("measures"))
        .select(*by, F.inline("measures"))
    )


def compute_measure_counts(
    visit_counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the eligible population and numerator per segment and measure from a visit matrix."""
    rules = measure_rules()

    def build_metrics(name: str) -> dict[str, Column]:
        return {
            "eligible_population": F.count_if(rules[name].eligible),
            "numerator": F.count_if(rules[name].met),
        }

    return _aggregate_measures(visit_counts, by, build_metrics)


def compute_count_deltas(visit_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the change in ``compute_measure_counts`` for a visit matrix with prior counts in ``<category>_before``."""
    prior_rules = measure_rules("{}_before")
    current_rules = measure_rules()

    def build_metrics(name: str) -> dict[str, Column]:
        return {
            "eligible_population": F.count_if(current_rules[name].eligible)
            - F.count_if(prior_rules[name].eligible),
            "numerator": F.count_if(current_rules[name].met)
            - F.count_if(prior_rules[name].met),
        }

    return _aggregate_measures(visit_counts, by, build_metrics)


def with_rate(counts: DataFrame) -> DataFrame:
    """Add ``rate_pct`` to measure counts; it is null when the eligible population is zero."""
    return counts.withColumn(
        "rate_pct", percent(F.col("numerator"), F.col("eligible_population"))
    )


def compute_measure_rates(
    members: DataFrame,
    claims: DataFrame,
    by: Sequence[str] = (),
    plan_year: int = OUTCOME_YEAR,
) -> DataFrame:
    """Compute all five measure rates per roster segment, including measures with no eligible members."""
    return with_rate(
        compute_measure_counts(visit_matrix(members, claims, plan_year), by)
    )


def roll_up_rates(partial_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum partial counts, such as those of finer-grained segments, and recompute the rates."""
    sum_exprs = (
        F.sum(name).alias(name) for name in ("eligible_population", "numerator")
    )
    return with_rate(partial_counts.groupBy(*by, "measure").agg(*sum_exprs))


def sort_for_report(rates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sort by segment ascending, then by published measure order."""
    return rates.orderBy(
        *by, F.array_position(F.lit(list(MEASURE_NAMES)), F.col("measure"))
    )


def rates_with_subtotals(
    members: DataFrame, claims: DataFrame, plan_year: int = OUTCOME_YEAR
) -> DataFrame:
    """Compute rates by plan and area, by each alone, and overall. Subtotals roll up pre-aggregated counts."""
    counts = compute_measure_counts(
        visit_matrix(members, claims, plan_year), ["plan_type", "zip3"]
    )
    levels = [("plan_type", "zip3"), ("plan_type",), ("zip3",), ()]
    level_name = F.lit(["plan_zip3", "plan", "zip3", "all"])[
        2 * F.grouping("plan_type") + F.grouping("zip3")
    ]
    totals = counts.groupingSets(
        [("measure", *level) for level in levels], "measure", "plan_type", "zip3"
    ).agg(
        level_name.alias("level"),
        F.sum("eligible_population").alias("eligible_population"),
        F.sum("numerator").alias("numerator"),
    )
    key_cols = ["level", "plan_type", "zip3", "measure"]
    default_rows = (("all", None, None, name, 0, 0) for name in MEASURE_NAMES)
    return with_rate(
        with_default_rows(
            totals.select(*key_cols, "eligible_population", "numerator"),
            key_cols,
            default_rows,
        )
    )


def rates_by_deprivation(
    members: DataFrame,
    claims: DataFrame,
    sdoh: DataFrame,
    plan_year: int = OUTCOME_YEAR,
) -> DataFrame:
    """Compute rates per area deprivation quintile. Quintiles are computed over members and never split an area."""
    enriched_members = with_area_indices(members, sdoh).withColumn(
        "adi_proxy", finite_or_null("adi_proxy")
    )
    cutoffs = exact_quantiles(enriched_members, ["adi_proxy"], QUINTILE_LEVELS)[
        "adi_proxy"
    ]
    deprivation = F.col("adi_proxy")
    quintile = sum(
        ((deprivation > cutoff).cast("int") for cutoff in cutoffs),
        F.when(deprivation.isNotNull(), 1),
    )
    return compute_measure_rates(
        enriched_members.withColumn("quintile", quintile),
        claims,
        ["quintile"],
        plan_year,
    )


def find_care_gaps(
    members: DataFrame, claims: DataFrame, plan_year: int = OUTCOME_YEAR
) -> DataFrame:
    """Return one row per eligible member and unmet measure, with the number of claim lines needed to close the gap."""
    rules = measure_rules()
    shortfalls = _measure_structs(
        lambda name: {
            "lines_short": F.when(rules[name].eligible, rules[name].lines_short)
        }
    )
    return (
        visit_matrix(members, claims, plan_year)
        .select("member_id", "plan_type", F.inline(shortfalls))
        .filter(F.col("lines_short") > 0)
        .select("member_id", "measure", "plan_type", "lines_short")
    )


def open_gaps(
    members: DataFrame, claims: DataFrame, plan_year: int = OUTCOME_YEAR
) -> DataFrame:
    """Return every member with an ``open_gaps`` array of their unmet measure names, in report order."""
    gap_names = F.array(
        *(F.when(rule.gap, name) for name, rule in measure_rules().items())
    )
    return visit_matrix(members, claims, plan_year).select(
        "member_id", F.array_compact(gap_names).alias("open_gaps")
    )


def _rate_aggregates(prefix: str, rule: Rule) -> dict[str, Column]:
    eligible = F.count_if(rule.eligible)
    numerator = F.count_if(rule.met)
    return {
        f"{prefix}_eligible": eligible,
        f"{prefix}_numerator": numerator,
        f"{prefix}_rate_pct": percent(numerator, eligible),
    }


def compare_year_over_year(
    members: DataFrame, claims: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compare both years' rates and count the care gaps closed and opened, in a single scan of claims."""
    counts = (
        claims.filter(F.col("plan_year").isin(*PLAN_YEARS))
        .groupBy("member_id")
        .agg(
            *line_count_aggregates(f"plan_year = {HISTORY_YEAR}", "{}_before"),
            *line_count_aggregates(f"plan_year = {OUTCOME_YEAR}"),
        )
    )
    prior_rules = measure_rules("{}_before")
    current_rules = measure_rules()

    def build_metrics(name: str) -> dict[str, Column]:
        return {
            **_rate_aggregates("y1", prior_rules[name]),
            **_rate_aggregates("y2", current_rules[name]),
            "gaps_closed": F.count_if(prior_rules[name].gap & current_rules[name].met),
            "gaps_opened": F.count_if(prior_rules[name].met & current_rules[name].gap),
        }

    return _aggregate_measures(join_to_roster(members, counts), by, build_metrics)


def compare_restated_rates(
    original_roster: DataFrame,
    restated_roster: DataFrame,
    history: DataFrame,
    by: Sequence[str] = (),
    plan_year: int = OUTCOME_YEAR,
) -> DataFrame:
    """Compare the originally reported rates with rates that use the restated roster and include late-arriving claims.

    ``history`` is a ``claim_history`` and is scanned once. A segment missing from a roster has zero counts for it.
    """
    on_time_aggs = line_count_aggregates("source = 'claims'", "{}_before")
    counts = (
        filter_claims(history, plan_year)
        .groupBy("member_id")
        .agg(*on_time_aggs, *line_count_aggregates())
    )
    rosters = original_roster.withColumn("is_first", F.lit(True)).unionByName(
        restated_roster.select(*original_roster.columns, F.lit(False).alias("is_first"))
    )
    original_rules = measure_rules("{}_before")
    restated_rules = measure_rules()
    is_original = F.col("is_first")

    def build_metrics(name: str) -> dict[str, Column]:
        return {
            **_rate_aggregates("first", original_rules[name].among(is_original)),
            **_rate_aggregates("restated", restated_rules[name].among(~is_original)),
        }

    return _aggregate_measures(join_to_roster(rosters, counts), by, build_metrics)
