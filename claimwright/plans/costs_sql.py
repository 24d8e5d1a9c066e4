"""DuckDB reference queries for the cost jobs, run against views named after the input tables."""

# Total paid per member and plan year, with that year's high-cost threshold and whether the member meets it.
MEMBER_YEARS_SQL = """
SELECT *, (total::DOUBLE >= threshold)::INT AS is_high
FROM (
    SELECT *, quantile_cont(total::DOUBLE, 0.9) OVER (PARTITION BY plan_year) AS threshold
    FROM (
        SELECT m.member_id, m.plan_type, m.plan_year, coalesce(sum(c.paid_amount), 0) AS total
        FROM (SELECT *, unnest([1, 2]) AS plan_year FROM members) m
        LEFT JOIN claims c ON c.member_id = m.member_id AND c.plan_year = m.plan_year
        GROUP BY ALL
    )
)
"""

CATEGORY_SQL = """
CASE WHEN service_category IN ('emergency', 'inpatient', 'outpatient', 'pharmacy', 'primary_care', 'specialist')
     THEN service_category ELSE 'other' END
"""

UTILIZATION_SUMMARY_SQL = f"""
SELECT member_id, plan_year,
       coalesce(sum(paid_amount), 0)::DOUBLE AS total_paid,
       count(*) AS claim_count,
       coalesce((100 * sum(paid_amount))::BIGINT / (100 * count(paid_amount)), 0) AS avg_claim,
       coalesce(max(paid_amount), 0)::DOUBLE AS max_claim,
       coalesce(sum(paid_amount) FILTER (category = 'emergency'), 0)::DOUBLE AS paid_emergency,
       coalesce(sum(paid_amount) FILTER (category = 'inpatient'), 0)::DOUBLE AS paid_inpatient,
       coalesce(sum(paid_amount) FILTER (category = 'outpatient'), 0)::DOUBLE AS paid_outpatient,
       coalesce(sum(paid_amount) FILTER (category = 'pharmacy'), 0)::DOUBLE AS paid_pharmacy,
       coalesce(sum(paid_amount) FILTER (category = 'primary_care'), 0)::DOUBLE AS paid_primary_care,
       coalesce(sum(paid_amount) FILTER (category = 'specialist'), 0)::DOUBLE AS paid_specialist,
       coalesce(sum(paid_amount) FILTER (category = 'other'), 0)::DOUBLE AS paid_other,
       count(*) FILTER (category = 'emergency') AS er_visits,
       count(*) FILTER (category = 'inpatient') AS ip_admits
FROM (SELECT *, {CATEGORY_SQL} AS category FROM claims)
WHERE member_id IS NOT NULL AND plan_year IS NOT NULL
GROUP BY member_id, plan_year
"""

HIGH_COST_LABEL_SQL = f"""
SELECT member_id, total::DOUBLE AS y2_total_paid, threshold, is_high AS target_high_cost_y2
FROM ({MEMBER_YEARS_SQL})
WHERE plan_year = 2
"""

COST_THRESHOLD_SQL = f"""
SELECT plan_year, unnest([0.5, 0.75, 0.9, 0.95, 0.99])::DOUBLE AS quantile,
       unnest(quantile_cont(total::DOUBLE, [0.5, 0.75, 0.9, 0.95, 0.99])) AS threshold
FROM ({MEMBER_YEARS_SQL}) GROUP BY plan_year
"""

POPULATION_SUMMARY_SQL = f"""
SELECT if(grouping(plan_type) = 1, 'all', 'plan') AS scope, plan_type,
       count(*) AS n_members,
       coalesce(sum(lines), 0)::BIGINT AS n_lines,
       count(*) FILTER (lines IS NULL) AS n_claimless,
       sum(is_high)::BIGINT AS n_high_cost,
       avg(is_high) AS base_rate
FROM ({MEMBER_YEARS_SQL})
LEFT JOIN (SELECT member_id, count(*) AS lines FROM claims GROUP BY member_id) USING (member_id)
WHERE plan_year = 2
GROUP BY ROLLUP (plan_type)
"""

PAID_PER_MEMBER_MONTH_SQL = f"""
WITH enrolled AS (SELECT * FROM members WHERE months_enrolled_y1 BETWEEN 1 AND 12),
cells AS (
    SELECT plan_type, sum(months_enrolled_y1)::BIGINT AS member_months,
           unnest(['emergency', 'inpatient', 'outpatient', 'pharmacy', 'primary_care', 'specialist', 'other'])
               AS category
    FROM enrolled GROUP BY plan_type
),
lines AS (
    SELECT plan_type, {CATEGORY_SQL} AS category, paid_amount
    FROM claims JOIN enrolled USING (member_id) WHERE plan_year = 1
)
SELECT c.plan_type, c.category, member_months, count(l.category) AS n_lines,
       coalesce(sum(paid_amount), 0)::DOUBLE AS paid, paid / member_months AS paid_per_month
FROM cells c LEFT JOIN lines l ON c.plan_type IS NOT DISTINCT FROM l.plan_type AND c.category = l.category
GROUP BY c.plan_type, c.category, member_months
"""

COST_CONCENTRATION_SQL = f"""
WITH ranked AS (
    SELECT plan_year, total, row_number() OVER (PARTITION BY plan_year ORDER BY total DESC) AS place,
           count(*) OVER (PARTITION BY plan_year) AS n
    FROM ({MEMBER_YEARS_SQL})
),
cuts AS (
    SELECT *, greatest(1, n * top_pct // 100) AS n_members
    FROM (SELECT *, unnest([1, 5, 10, 20, 50]) AS top_pct FROM ranked)
)
SELECT plan_year, top_pct, n_members,
       (sum(total) FILTER (place <= n_members))::DOUBLE AS paid,
       (min(total) FILTER (place <= n_members))::DOUBLE AS lowest_total,
       paid / nullif(sum(total), 0)::DOUBLE AS share_of_paid
FROM cuts GROUP BY plan_year, top_pct, n_members
"""

HIGH_COST_PERSISTENCE_SQL = f"""
WITH years AS ({MEMBER_YEARS_SQL})
SELECT a.plan_type, a.is_high AS y1_high, b.is_high AS y2_high, count(*) AS n_members,
       sum(a.total)::DOUBLE AS y1_paid, sum(b.total)::DOUBLE AS y2_paid
FROM years a JOIN years b ON a.member_id = b.member_id AND a.plan_year = 1 AND b.plan_year = 2
GROUP BY ALL
"""
