"""Reference DuckDB SQL for the expectation jobs. Queries run against views named after the input tables."""

from claimwright.plans.costs_sql import MEMBER_YEARS_SQL

EXPECTED_COST_SQL = """
SELECT member_id,
       1200 + 45 * if(age <= 40, 0, age::DOUBLE - 40) AS base_cost,
       1::DOUBLE * if(cond_diabetes = 1, 1.9, 1) * if(cond_chf = 1, 3.2, 1) * if(cond_copd = 1, 2.4, 1)
           * if(cond_ckd = 1, 2.8, 1) * if(cond_depression = 1, 1.5, 1) * if(cond_hypertension = 1, 1.3, 1)
           AS condition_factor,
       if(isfinite(adi_proxy), 1 + 0.6 * adi_proxy, NULL) AS area_factor,
       base_cost * condition_factor * area_factor AS expected_cost
FROM members LEFT JOIN sdoh USING (zip3)
"""

EXPECTED_UTILIZATION_SQL = f"""
SELECT member_id, plan_year,
       if(plan_year = 1, expected_cost * months_enrolled_y1 / 12, expected_cost) AS expected_paid,
       CASE WHEN expected_paid < 450 THEN 0.5 WHEN expected_paid > 54000 THEN 60 ELSE expected_paid / 900 END
           AS expected_lines
FROM (SELECT *, unnest([1, 2]) AS plan_year FROM members JOIN ({EXPECTED_COST_SQL}) USING (member_id))
"""

EXPECTED_PREVALENCE_SQL = """
SELECT member_id, condition_name,
       if(age IS NULL, NULL, least(0.85, base * (0.4 + 1.6 * least(1, greatest(0, (age::DOUBLE - 20) / 70)))))
           AS probability,
       recorded_flag
FROM (
    SELECT member_id, age,
           unnest(['diabetes', 'chf', 'copd', 'ckd', 'depression', 'hypertension']) AS condition_name,
           unnest([0.12, 0.04, 0.06, 0.05, 0.15, 0.30]) AS base,
           unnest([cond_diabetes, cond_chf, cond_copd, cond_ckd, cond_depression, cond_hypertension]) AS recorded_flag
    FROM members
)
"""

ACTUAL_VS_EXPECTED_COST_SQL = f"""
SELECT m.plan_type, zip3, count(*) AS n_members, sum(expected_cost) AS expected_paid,
       sum(total)::DOUBLE AS actual_paid, actual_paid / nullif(expected_paid, 0) AS actual_to_expected
FROM members m JOIN ({EXPECTED_COST_SQL}) USING (member_id) JOIN ({MEMBER_YEARS_SQL}) USING (member_id)
WHERE plan_year = 2 AND expected_cost IS NOT NULL
GROUP BY m.plan_type, zip3
"""

PREVALENCE_VS_EXPECTED_SQL = f"""
SELECT zip3, condition_name, count(*) AS n_members, count(*) FILTER (recorded_flag = 1) AS observed,
       sum(probability) AS expected, observed / expected AS observed_to_expected, adi_proxy
FROM ({EXPECTED_PREVALENCE_SQL}) JOIN members USING (member_id) LEFT JOIN sdoh USING (zip3)
WHERE probability IS NOT NULL AND recorded_flag IS NOT NULL
GROUP BY zip3, condition_name, adi_proxy
"""
