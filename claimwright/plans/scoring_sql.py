"""DuckDB reference queries for the scoring jobs, run against views named after the input tables."""

from claimwright.plans.features_sql import (
    ALL_VECTORS_SQL,
    FEATURE_NAMES_SQL,
    MEMBER_FEATURES_SQL,
)
from claimwright.plans.inputs_sql import CLAIMS_UNION_SQL, ROSTER_UPSERT_SQL

# One row per member and stored term, with the term's value.
TERM_VALUES_SQL = f"""
SELECT member_id, term.*, features[list_position({FEATURE_NAMES_SQL}, term.feature)] AS x,
       CASE WHEN term.feature = 'intercept' THEN 1
            WHEN isfinite(x) THEN greatest(0, (x - term.knot) * term.direction) END AS value
FROM (SELECT *, unnest((SELECT list(t) FROM hinge_terms t)) AS term FROM ({ALL_VECTORS_SQL}))
"""

HINGE_BASIS_SQL = f"""
SELECT model, member_id, list(value ORDER BY term_id) AS hinge_values
FROM ({TERM_VALUES_SQL}) WHERE feature <> 'intercept' GROUP BY model, member_id
"""

STORED_MODEL_SCORES_SQL = f"""
SELECT model, member_id, if(count(value) = count(*), 1 / (1 + exp(-sum(weight * value))), NULL) AS score,
       (score > 0.5)::INT AS predicted
FROM ({TERM_VALUES_SQL}) GROUP BY model, member_id
"""

STORED_MODEL_REASONS_SQL = f"""
SELECT model, member_id, score,
       (row_number() OVER (
           PARTITION BY model, member_id ORDER BY log_odds DESC, list_position({FEATURE_NAMES_SQL}, feature)
       ))::INT AS reason_no,
       feature, x AS feature_value, log_odds
FROM (SELECT model, member_id, feature, x, sum(weight * value) AS log_odds FROM ({TERM_VALUES_SQL}) GROUP BY ALL)
JOIN ({STORED_MODEL_SCORES_SQL}) USING (model, member_id)
WHERE predicted = 1 AND feature <> 'intercept' AND log_odds > 0
QUALIFY reason_no <= 3
"""

STORED_MODEL_CALIBRATION_SQL = f"""
SELECT model, 10 * least(floor(10 * score), 9)::INT AS from_pct, count(*) AS n_members, avg(score) AS mean_score,
       avg(label) AS high_cost_rate, avg((score - label) * (score - label)) AS brier_score
FROM ({STORED_MODEL_SCORES_SQL}) JOIN ({ALL_VECTORS_SQL}) USING (member_id)
WHERE score IS NOT NULL
GROUP BY model, from_pct
"""

STORED_MODEL_BACKTEST_SQL = f"""
WITH ranked AS (
    SELECT model, target_high_cost_y2 AS label, y2_total_paid::DECIMAL(18, 2) AS paid,
           count(*) OVER (PARTITION BY model) AS n,
           row_number() OVER (PARTITION BY model ORDER BY round(score, 9) DESC, member_id) AS place,
           row_number() OVER (PARTITION BY model ORDER BY y1_total_paid DESC, member_id) AS prior_place
    FROM ({STORED_MODEL_SCORES_SQL}) JOIN ({MEMBER_FEATURES_SQL}) USING (member_id)
    WHERE isfinite(score)
),
budgets AS (
    SELECT *, greatest(1, n * budget_permille // 1000) AS targeted
    FROM (SELECT *, unnest([5, 10, 50, 100, 200]) AS budget_permille FROM ranked)
)
SELECT model, budget_permille, targeted, (sum(label) FILTER (place <= targeted))::BIGINT AS hits,
       hits / targeted / nullif(avg(label), 0) AS lift, hits / nullif(sum(label), 0) AS capture,
       (sum(paid) FILTER (place <= targeted))::DOUBLE AS y2_paid,
       (sum(label) FILTER (prior_place <= targeted))::BIGINT AS prior_hits,
       (sum(paid) FILTER (prior_place <= targeted))::DOUBLE AS prior_y2_paid
FROM budgets GROUP BY model, budget_permille, targeted
"""

# All finite stored-model scores. The rank (``place``) is null for members not on the model's outreach list.
LIST_PLACES_SQL = f"""
SELECT model, member_id, score, if(place <= greatest(1, n // 20), place, NULL) AS place
FROM (
    SELECT *, count(*) OVER (PARTITION BY model) AS n,
           row_number() OVER (PARTITION BY model ORDER BY round(score, 9) DESC, member_id) AS place
    FROM ({STORED_MODEL_SCORES_SQL}) WHERE isfinite(score)
)
"""

OUTREACH_LIST_REFRESH_SQL = f"""
WITH enrolled AS ({ROSTER_UPSERT_SQL}), history AS ({CLAIMS_UNION_SQL}), earlier AS ({LIST_PLACES_SQL}),
later AS (WITH members AS (FROM enrolled), claims AS (FROM history) {LIST_PLACES_SQL})
SELECT model, member_id,
       CASE WHEN earlier.place IS NOT NULL AND later.place IS NOT NULL THEN 'stayed'
            WHEN later.place IS NOT NULL THEN 'entered'
            WHEN member_id NOT IN (SELECT member_id FROM enrolled) THEN 'disenrolled'
            ELSE 'dropped' END AS movement,
       earlier.place AS first_rank, later.place AS refreshed_rank,
       earlier.score AS first_score, later.score AS refreshed_score
FROM earlier FULL JOIN later USING (model, member_id)
WHERE coalesce(earlier.place, later.place) IS NOT NULL
"""
