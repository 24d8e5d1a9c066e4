"""DuckDB reference queries for the targeting jobs, run against views named after the input tables."""

from claimwright.plans.evaluation_sql import RANKED_SQL
from claimwright.plans.inputs_sql import CONDITION_COUNT_SQL
from claimwright.plans.quality_sql import VISIT_MATRIX_SQL

LISTED_SQL = f"SELECT * FROM ({RANKED_SQL}) WHERE rank <= greatest(1, n // 20)"

TARGETING_LIST_SQL = (
    f"SELECT model, member_id, rank, score, plan_type FROM ({LISTED_SQL})"
)

ADHERENCE_GAP_OUTREACH_SQL = f"""
SELECT model, member_id, rank, score, {CONDITION_COUNT_SQL}::INT AS condition_count, pharmacy AS pharmacy_lines
FROM ({LISTED_SQL}) JOIN ({VISIT_MATRIX_SQL}) USING (member_id)
WHERE condition_count >= 1 AND pharmacy < 4
"""

TARGETED_COST_TRAJECTORY_SQL = f"""
WITH quarters AS (
    SELECT model, member_id, rank <= greatest(1, n // 20) AS targeted,
           unnest([1, 1, 1, 1, 2, 2, 2, 2]) AS plan_year, unnest([1, 2, 3, 4, 1, 2, 3, 4]) AS quarter_no
    FROM ({RANKED_SQL})
),
lines AS (
    SELECT *, 1 + (service_day > 91)::INT + (service_day > 182)::INT + (service_day > 273)::INT AS quarter_no
    FROM claims WHERE service_day BETWEEN 1 AND 365
)
SELECT model, targeted, plan_year, quarter_no, count(DISTINCT member_id) AS n_members,
       coalesce(sum(paid_amount), 0)::DOUBLE AS paid, paid / n_members AS paid_per_member
FROM quarters LEFT JOIN lines USING (member_id, plan_year, quarter_no)
GROUP BY model, targeted, plan_year, quarter_no
"""

TARGETING_OVERLAP_SQL = f"""
WITH lists AS (
    SELECT model, list(member_id) AS everyone, coalesce(list(member_id) FILTER (label = 1), []) AS costly
    FROM ({LISTED_SQL}) GROUP BY model
)
SELECT a.model AS model_a, b.model AS model_b,
       len(list_intersect(a.everyone, b.everyone)) AS on_both,
       len(a.everyone) - on_both AS only_a, len(b.everyone) - on_both AS only_b,
       len(list_intersect(a.costly, b.costly)) AS hits_both,
       len(a.costly) - hits_both AS hits_only_a, len(b.costly) - hits_both AS hits_only_b
FROM lists a JOIN lists b ON a.model < b.model
"""
