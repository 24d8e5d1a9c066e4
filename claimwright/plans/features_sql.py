"""Reference DuckDB SQL for the feature jobs. Queries run against views named after the input tables."""

from claimwright.plans.costs_sql import HIGH_COST_LABEL_SQL, UTILIZATION_SUMMARY_SQL
from claimwright.plans.inputs_sql import CONDITION_COUNT_SQL

MEMBER_FEATURES_SQL = f"""
SELECT member_id, age, months_enrolled_y1,
       cond_diabetes, cond_chf, cond_copd, cond_ckd, cond_depression, cond_hypertension,
       coalesce(total_paid, 0) AS y1_total_paid, coalesce(claim_count, 0) AS y1_claim_count,
       coalesce(avg_claim, 0) AS y1_avg_claim, coalesce(max_claim, 0) AS y1_max_claim,
       coalesce(paid_emergency, 0) AS y1_paid_emergency, coalesce(paid_inpatient, 0) AS y1_paid_inpatient,
       coalesce(paid_outpatient, 0) AS y1_paid_outpatient, coalesce(paid_pharmacy, 0) AS y1_paid_pharmacy,
       coalesce(paid_primary_care, 0) AS y1_paid_primary_care, coalesce(paid_specialist, 0) AS y1_paid_specialist,
       coalesce(er_visits, 0) AS y1_er_visits, coalesce(ip_admits, 0) AS y1_ip_admits,
       adi_proxy, food_insecurity_rate, transport_barrier_rate, broadband_access_rate,
       {CONDITION_COUNT_SQL}::INT AS condition_count,
       if(sex = 'F', 1, 0) AS sex_f,
       if(plan_type = 'HMO', 1, 0) AS plan_HMO,
       if(plan_type = 'Medicaid MCO', 1, 0) AS "plan_Medicaid MCO",
       if(plan_type = 'Medicare Advantage', 1, 0) AS "plan_Medicare Advantage",
       if(plan_type = 'PPO', 1, 0) AS plan_PPO,
       y2_total_paid, target_high_cost_y2
FROM members
JOIN ({HIGH_COST_LABEL_SQL}) USING (member_id)
LEFT JOIN (SELECT * FROM ({UTILIZATION_SUMMARY_SQL}) WHERE plan_year = 1) USING (member_id)
LEFT JOIN sdoh USING (zip3)
"""

FEATURE_NAMES_SQL = """
['age', 'months_enrolled_y1', 'cond_diabetes', 'cond_chf', 'cond_copd', 'cond_ckd', 'cond_depression',
 'cond_hypertension', 'y1_total_paid', 'y1_claim_count', 'y1_avg_claim', 'y1_max_claim', 'y1_paid_emergency',
 'y1_paid_inpatient', 'y1_paid_outpatient', 'y1_paid_pharmacy', 'y1_paid_primary_care', 'y1_paid_specialist',
 'y1_er_visits', 'y1_ip_admits', 'adi_proxy', 'food_insecurity_rate', 'transport_barrier_rate',
 'broadband_access_rate', 'condition_count', 'sex_f', 'plan_HMO', 'plan_Medicaid MCO', 'plan_Medicare Advantage',
 'plan_PPO']
"""

# One feature vector per member, including vectors with missing values.
ALL_VECTORS_SQL = f"""
SELECT member_id,
       list_value(*COLUMNS(* EXCLUDE (member_id, y2_total_paid, target_high_cost_y2)))::DOUBLE[] AS features,
       target_high_cost_y2 AS label
FROM ({MEMBER_FEATURES_SQL})
"""

FEATURE_VECTORS_SQL = f"SELECT * FROM ({ALL_VECTORS_SQL}) WHERE len(list_filter(features, lambda x: isfinite(x))) = 30"

# Long format: one row per member and feature, for members with complete features.
FEATURE_VALUES_SQL = f"""
SELECT member_id, label, unnest(range(30))::INT AS feature_index, unnest({FEATURE_NAMES_SQL}) AS feature,
       unnest(features) AS x
FROM ({FEATURE_VECTORS_SQL})
"""

FEATURE_CORRELATIONS_SQL = f"""
WITH variables AS (
    SELECT member_id, unnest(range(31)) AS place, unnest({FEATURE_NAMES_SQL} || ['target_high_cost_y2']) AS name,
           unnest(features || [label]) AS x
    FROM ({FEATURE_VECTORS_SQL})
)
SELECT a.name AS variable_a, b.name AS variable_b, count(*) AS n_members,
       if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
FROM variables a JOIN variables b ON a.member_id = b.member_id AND a.place < b.place
GROUP BY a.name, b.name
"""

# The seven quantile levels are 3/30, 7/30, ..., 27/30, so positions can be computed with integer arithmetic.
KNOT_GRID_SQL = f"""
WITH sorted AS (SELECT feature_index, feature, list(x ORDER BY x) AS xs FROM ({FEATURE_VALUES_SQL}) GROUP BY ALL),
neighbours AS (
    SELECT feature_index, feature, thirtieths % 30 / 30 AS fraction,
           xs[1 + thirtieths // 30] AS low, xs[1 + (thirtieths + 29) // 30] AS high
    FROM (SELECT *, unnest(range(3, 28, 4)) * (len(xs) - 1) AS thirtieths FROM sorted)
),
knots AS (SELECT DISTINCT feature_index, feature, low + (high - low) * fraction AS knot FROM neighbours)
SELECT feature_index, feature, (row_number() OVER (PARTITION BY feature ORDER BY knot))::INT AS knot_no, knot
FROM knots QUALIFY count(*) OVER (PARTITION BY feature) > 1
"""

RISK_BY_KNOT_SQL = f"""
SELECT feature, knot_no, knot, count(*) FILTER (x > knot) AS n_above, count(*) FILTER (x <= knot) AS n_rest,
       avg(label) FILTER (x > knot) AS rate_above, avg(label) FILTER (x <= knot) AS rate_rest
FROM ({KNOT_GRID_SQL}) JOIN ({FEATURE_VALUES_SQL}) USING (feature)
GROUP BY feature, knot_no, knot
"""

DISCOVERED_FEATURE_NAMES_SQL = f"""
WITH names AS (
    SELECT * FROM (SELECT unnest(range(30)) AS place, unnest({FEATURE_NAMES_SQL}) AS feature)
    WHERE place < 12 OR place BETWEEN 18 AND 25
    UNION
    SELECT 12, 'y1_paid_' || service_category FROM claims WHERE plan_year = 1 AND member_id IS NOT NULL
    UNION
    SELECT 26, 'plan_' || plan_type FROM members
)
SELECT (row_number() OVER (ORDER BY place, feature) - 1)::INT AS feature_index, feature
FROM names WHERE feature IS NOT NULL
"""

DISCOVERED_FEATURES_SQL = f"""
WITH cells AS (
    SELECT member_id, feature, value
    FROM (SELECT member_id, unnest({FEATURE_NAMES_SQL}) AS feature, unnest(features) AS value FROM ({ALL_VECTORS_SQL}))
    WHERE NOT regexp_matches(feature, '^(y1_paid_|plan_)')
    UNION ALL
    SELECT member_id, 'y1_paid_' || service_category, coalesce(sum(paid_amount), 0)::DOUBLE
    FROM claims JOIN members USING (member_id) WHERE plan_year = 1 GROUP BY ALL
    UNION ALL
    SELECT member_id, 'plan_' || plan_type, 1 FROM members
)
SELECT member_id, feature_index, feature, value
FROM cells JOIN ({DISCOVERED_FEATURE_NAMES_SQL}) USING (feature) WHERE value IS DISTINCT FROM 0
"""

# The scoring set reuses the training query, with the roster and claims rolled forward one year.
FEATURE_DRIFT_SQL = f"""
WITH aged AS (SELECT * REPLACE (age + 1 AS age, 12 AS months_enrolled_y1) FROM members),
later AS (SELECT * REPLACE (plan_year - 1 AS plan_year) FROM claims),
cells AS (
    SELECT feature, x, 1 AS training, 0 AS scoring FROM ({FEATURE_VALUES_SQL})
    UNION ALL
    SELECT feature, x, 0, 1 FROM (WITH members AS (FROM aged), claims AS (FROM later) {FEATURE_VALUES_SQL})
),
shares AS (
    SELECT *, sum(training) OVER up_to / sum(training) OVER whole - sum(scoring) OVER up_to / sum(scoring) OVER whole
               AS gap,
           x NOT BETWEEN min(x) FILTER (training = 1) OVER whole AND max(x) FILTER (training = 1) OVER whole AS outside
    FROM cells WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY x)
)
SELECT feature, sum(training)::BIGINT AS n_training, sum(scoring)::BIGINT AS n_scoring,
       avg(x) FILTER (training = 1) AS training_mean, avg(x) FILTER (scoring = 1) AS scoring_mean,
       max(abs(gap)) AS distance, count(*) FILTER (outside) AS n_outside
FROM shares GROUP BY feature
"""
