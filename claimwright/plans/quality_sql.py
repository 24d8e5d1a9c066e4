"""DuckDB reference queries for the quality jobs, run against views named after the input tables."""

from claimwright.plans.inputs_sql import (
    CLAIM_CSV_LOAD_SQL,
    CLAIMS_UNION_SQL,
    CONDITION_COUNT_SQL,
    MEMBER_CSV_LOAD_SQL,
    ROSTER_UPSERT_SQL,
)


def _build_visit_counts_sql(
    members: str = "members", claims: str = "claims", plan_year: int = 2
) -> str:
    return f"""
    SELECT m.member_id,
           count(*) FILTER (service_category = 'emergency') AS emergency,
           count(*) FILTER (service_category = 'inpatient') AS inpatient,
           count(*) FILTER (service_category = 'outpatient') AS outpatient,
           count(*) FILTER (service_category = 'pharmacy') AS pharmacy,
           count(*) FILTER (service_category = 'primary_care') AS primary_care,
           count(*) FILTER (service_category = 'specialist') AS specialist
    FROM {members} m LEFT JOIN {claims} c ON c.member_id = m.member_id AND c.plan_year = {plan_year}
    GROUP BY m.member_id
    """


def _build_member_measures_sql(
    members: str = "members", claims: str = "claims", plan_year: int = 2
) -> str:
    """Build a query that returns one row per member and measure, with ``eligible`` and ``met`` flags."""
    return f"""
    SELECT member_id, plan_type, zip3, r.measure, r.eligible IS TRUE AS eligible,
           (r.eligible AND r.goal) IS TRUE AS met, r.short
    FROM (
        SELECT *, primary_care + specialist AS visits, unnest([
            {{measure: 'Diabetes care engagement (proxy CDC measure)',
              eligible: cond_diabetes = 1, goal: visits >= 2, short: 2 - visits}},
            {{measure: 'Follow-up after inpatient stay (FUH-style)',
              eligible: inpatient >= 1, goal: visits >= 1, short: 1}},
            {{measure: 'Members not ED-reliant (EDU-style, inverse)',
              eligible: emergency > 0 OR primary_care > 0, goal: emergency <= primary_care,
              short: emergency - primary_care}},
            {{measure: 'Behavioral health engagement (AMM-style proxy)',
              eligible: cond_depression = 1, goal: visits >= 1, short: 1}},
            {{measure: 'Chronic pharmacy engagement (PDC-inspired proxy)',
              eligible: {CONDITION_COUNT_SQL} >= 1, goal: pharmacy >= 4, short: 4 - pharmacy}}
        ]) AS r
        FROM {members} JOIN ({_build_visit_counts_sql(members, claims, plan_year)}) USING (member_id)
    )
    """


def _build_rate_sql(numerator: str, denominator: str) -> str:
    return f"round_even(1000 * {numerator} / nullif({denominator}, 0), 0) / 10"


_RATE_COLUMNS = f"""
count(*) FILTER (eligible) AS eligible_population, count(*) FILTER (met) AS numerator,
{_build_rate_sql("numerator", "eligible_population")} AS rate_pct
"""

VISIT_MATRIX_SQL = _build_visit_counts_sql()

COHORT_FILTER_SQL = f"""
SELECT *, {CONDITION_COUNT_SQL} AS condition_count FROM members JOIN ({VISIT_MATRIX_SQL}) USING (member_id)
WHERE condition_count >= 1 AND emergency >= 1 AND primary_care = 0
"""

QUALITY_MEASURES_SQL = f"SELECT measure, {_RATE_COLUMNS} FROM ({_build_member_measures_sql()}) GROUP BY measure"

QUALITY_MEASURES_BY_PLAN_SQL = f"""
SELECT plan_type, measure, {_RATE_COLUMNS} FROM ({_build_member_measures_sql()}) GROUP BY plan_type, measure
"""

RAW_EXTRACT_MEASURES_SQL = f"""
WITH roster AS MATERIALIZED (SELECT * FROM ({MEMBER_CSV_LOAD_SQL}) WHERE status = 'ok'),
lines AS MATERIALIZED (SELECT * FROM ({CLAIM_CSV_LOAD_SQL}) WHERE status = 'ok')
SELECT plan_type, measure, {_RATE_COLUMNS} FROM ({_build_member_measures_sql("roster", "lines")}) GROUP BY plan_type, measure
"""

MEMBER_CARE_GAPS_SQL = f"""
SELECT member_id, measure, plan_type, short AS lines_short FROM ({_build_member_measures_sql()}) WHERE eligible AND NOT met
"""

MEASURE_TREND_SQL = f"""
SELECT a.plan_type, measure,
       count(*) FILTER (a.eligible) AS y1_eligible, count(*) FILTER (a.met) AS y1_numerator,
       {_build_rate_sql("y1_numerator", "y1_eligible")} AS y1_rate_pct,
       count(*) FILTER (b.eligible) AS y2_eligible, count(*) FILTER (b.met) AS y2_numerator,
       {_build_rate_sql("y2_numerator", "y2_eligible")} AS y2_rate_pct,
       count(*) FILTER (a.eligible AND NOT a.met AND b.met) AS gaps_closed,
       count(*) FILTER (a.met AND b.eligible AND NOT b.met) AS gaps_opened
FROM ({_build_member_measures_sql(plan_year=1)}) a JOIN ({_build_member_measures_sql()}) b USING (member_id, measure)
GROUP BY a.plan_type, measure
"""

MEASURE_ROLLUP_SQL = f"""
SELECT ['plan_zip3', 'plan', 'zip3', 'all'][1 + grouping(plan_type, zip3)] AS level, plan_type, zip3, measure,
       {_RATE_COLUMNS}
FROM ({_build_member_measures_sql()}) GROUP BY measure, CUBE (plan_type, zip3)
"""

MEASURES_BY_DEPRIVATION_SQL = f"""
WITH located AS (SELECT member_id, adi_proxy FROM members JOIN sdoh USING (zip3) WHERE isfinite(adi_proxy)),
quintiles AS (
    SELECT member_id, 1 + len(list_filter(cuts, lambda cut: cut < adi_proxy))::INT AS quintile
    FROM (SELECT *, quantile_cont(adi_proxy, [0.2, 0.4, 0.6, 0.8]) OVER () AS cuts FROM located)
)
SELECT quintile, measure, {_RATE_COLUMNS}
FROM ({_build_member_measures_sql()}) LEFT JOIN quintiles USING (member_id) GROUP BY quintile, measure
"""

MEASURE_RESTATEMENT_SQL = f"""
WITH roster AS ({ROSTER_UPSERT_SQL}), lines AS ({CLAIMS_UNION_SQL})
SELECT plan_type, measure,
       count(*) FILTER (eligible AND is_first) AS first_eligible,
       count(*) FILTER (met AND is_first) AS first_numerator,
       {_build_rate_sql("first_numerator", "first_eligible")} AS first_rate_pct,
       count(*) FILTER (eligible AND NOT is_first) AS restated_eligible,
       count(*) FILTER (met AND NOT is_first) AS restated_numerator,
       {_build_rate_sql("restated_numerator", "restated_eligible")} AS restated_rate_pct
FROM (
    SELECT *, true AS is_first FROM ({_build_member_measures_sql()})
    UNION ALL
    SELECT *, false FROM ({_build_member_measures_sql("roster", "lines")})
)
GROUP BY plan_type, measure
"""

INPATIENT_FOLLOWUP_TIMING_SQL = """
WITH days AS (
    SELECT member_id, 365 * (plan_year - 1) + service_day AS day, service_category = 'inpatient' AS is_stay,
           count(*) AS lines
    FROM claims JOIN members USING (member_id)
    WHERE plan_year IN (1, 2) AND service_day BETWEEN 1 AND 365
      AND service_category IN ('inpatient', 'primary_care', 'specialist')
    GROUP BY ALL
)
SELECT s.member_id, s.day AS stay_day, s.lines AS inpatient_lines, min(v.day - s.day) AS days_to_visit,
       coalesce(sum(v.lines) FILTER (v.day <= s.day + 30), 0)::BIGINT AS visits_30d
FROM days s LEFT JOIN days v ON v.member_id = s.member_id AND NOT v.is_stay AND v.day > s.day
WHERE s.is_stay
GROUP BY s.member_id, s.day, s.lines
"""
