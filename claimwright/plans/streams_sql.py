"""DuckDB reference queries for the streaming jobs' results once all claim lines in the input tables are processed."""

from claimwright.plans.costs_sql import (
    CATEGORY_SQL,
    MEMBER_YEARS_SQL,
    UTILIZATION_SUMMARY_SQL,
)
from claimwright.plans.quality_sql import (
    INPATIENT_FOLLOWUP_TIMING_SQL,
    QUALITY_MEASURES_BY_PLAN_SQL,
)
from claimwright.plans.scoring_sql import STORED_MODEL_SCORES_SQL

STREAM_CLAIM_INTAKE_SQL = """
SELECT DISTINCT l.*,
       CASE WHEN l.member_id IS NULL THEN 'no_member' WHEN m.member_id IS NULL THEN 'unknown_member' ELSE 'ok' END
           AS status,
       plan_type
FROM late_claims l LEFT JOIN members m ON m.member_id = l.member_id
"""

STREAM_MEMBER_UTILIZATION_SQL = f"""
SELECT member_id, plan_year, total_paid, claim_count, avg_claim, max_claim, er_visits, ip_admits
FROM ({UTILIZATION_SUMMARY_SQL})
"""

STREAM_QUALITY_MEASURES_SQL = QUALITY_MEASURES_BY_PLAN_SQL

STREAM_WEEKLY_SPEND_SQL = f"""
SELECT plan_type, plan_year, (service_day + 6) // 7 AS week_no, {CATEGORY_SQL} AS category,
       count(*) AS n_lines, coalesce(sum(paid_amount), 0)::DOUBLE AS paid
FROM claims JOIN members USING (member_id)
WHERE plan_year IN (1, 2) AND service_day BETWEEN 1 AND 365
GROUP BY ALL
"""

STREAM_HIGH_COST_ALERTS_SQL = f"""
SELECT member_id, min(service_day) AS alert_day, arg_min(to_date, service_day) AS paid_to_date, threshold
FROM (
    SELECT member_id, service_day, threshold,
           (sum(paid_amount) OVER (PARTITION BY member_id ORDER BY service_day))::DOUBLE AS to_date
    FROM claims c JOIN ({MEMBER_YEARS_SQL}) y USING (member_id)
    WHERE y.plan_year = 1 AND c.plan_year = 2 AND paid_amount IS NOT NULL AND service_day BETWEEN 1 AND 365
)
WHERE to_date >= threshold
GROUP BY member_id, threshold
"""

STREAM_OPEN_FOLLOWUPS_SQL = f"""
SELECT member_id, stay_day, inpatient_lines, plan_type
FROM ({INPATIENT_FOLLOWUP_TIMING_SQL}) JOIN members USING (member_id)
WHERE visits_30d = 0
"""

STREAM_RISK_SCORES_SQL = f"""
SELECT model, member_id, claim_count AS y1_claim_count, score
FROM ({STORED_MODEL_SCORES_SQL}) JOIN ({UTILIZATION_SUMMARY_SQL}) USING (member_id)
WHERE plan_year = 1
"""
