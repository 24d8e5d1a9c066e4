"""DuckDB reference queries for the evaluation jobs, run against views named after the input tables."""

from claimwright.plans.costs_sql import HIGH_COST_LABEL_SQL

# Each model's scored members, with their label, rank and the population size n.
RANKED_SQL = f"""
SELECT model, m.*, score, y2_total_paid, target_high_cost_y2 AS label,
       row_number() OVER (PARTITION BY model ORDER BY score DESC, member_id) AS rank,
       count(*) OVER (PARTITION BY model) AS n
FROM external_scores JOIN members m USING (member_id) JOIN ({HIGH_COST_LABEL_SQL}) USING (member_id)
WHERE isfinite(score)
"""

# Positive (p) and negative (q) counts per distinct score, with cumulative counts at or above it and model totals.
SCORE_STEPS_SQL = f"""
SELECT *, sum(p) OVER descending AS p_above, sum(q) OVER descending AS q_above,
       sum(p) OVER (PARTITION BY model) AS p_all, sum(q) OVER (PARTITION BY model) AS q_all
FROM (SELECT model, score, sum(label) AS p, sum(1 - label) AS q FROM ({RANKED_SQL}) GROUP BY model, score)
WINDOW descending AS (PARTITION BY model ORDER BY score DESC)
"""

ROC_AUC_SQL = f"""
SELECT model, sum(p)::BIGINT AS positives, sum(q)::BIGINT AS negatives,
       sum(q * (p_above - p / 2)) / nullif(positives * negatives, 0) AS roc_auc
FROM ({SCORE_STEPS_SQL}) GROUP BY model
"""

AVERAGE_PRECISION_SQL = f"""
SELECT model, count(*) AS n_members, sum(label)::BIGINT AS positives,
       avg(precision_here) FILTER (label = 1) AS avg_precision
FROM (SELECT *, avg(label) OVER (PARTITION BY model ORDER BY score DESC) AS precision_here FROM ({RANKED_SQL}))
GROUP BY model
"""

ROC_CURVE_SQL = f"""
WITH kept AS (
    SELECT * FROM ({SCORE_STEPS_SQL})
    WINDOW descending AS (PARTITION BY model ORDER BY score DESC)
    QUALIFY row_number() OVER descending = 1
         OR p IS DISTINCT FROM lead(p) OVER descending OR q IS DISTINCT FROM lead(q) OVER descending
)
SELECT model, row_number() OVER (PARTITION BY model ORDER BY score DESC) AS point_no, score AS threshold,
       q_above / nullif(q_all, 0) AS fpr, p_above / nullif(p_all, 0) AS tpr
FROM kept
UNION ALL
SELECT DISTINCT model, 0, NULL, 0, 0 FROM kept
"""


def _build_lift_and_capture_sql(budgets_sql: str) -> str:
    return f"""
    SELECT model, budget_pct, targeted, count(*) FILTER (label = 1 AND rank <= targeted) AS hits,
           hits / targeted / nullif(avg(label), 0) AS lift, hits / nullif(sum(label), 0) AS capture
    FROM (
        SELECT *, greatest(1, n * budget_pct // 100) AS targeted
        FROM (SELECT *, unnest({budgets_sql})::INT AS budget_pct FROM ({RANKED_SQL}))
    )
    GROUP BY model, budget_pct, targeted
    """


LIFT_AND_CAPTURE_SQL = _build_lift_and_capture_sql("[5, 10, 20]")

GAIN_CURVE_SQL = f"""
SELECT model, budget_pct, targeted, 100 * capture AS capture_pct, budget_pct::DOUBLE AS random_pct
FROM ({_build_lift_and_capture_sql("range(2, 51, 2)")})
"""

SCORE_DECILES_SQL = f"""
SELECT model, (1 + 10 * (rank - 1) // n)::INT AS decile, count(*) AS n_members, sum(label)::BIGINT AS positives,
       avg(score) AS mean_score, avg(label) AS high_cost_rate, avg(y2_total_paid) AS mean_y2_paid
FROM ({RANKED_SQL}) GROUP BY model, decile
"""


def _build_placement_sql(partition_keys: str, score_column: str) -> str:
    """Build the SQL expression for a member's DeLong placement value.

    This is the fraction of the partition's opposite class ranked correctly relative to the member. Ties count as half.
    """
    return f"""
    if(label = 1,
       (sum(1 - label) OVER (PARTITION BY {partition_keys} ORDER BY {score_column})
        - sum(1 - label) OVER (PARTITION BY {partition_keys}, {score_column}) / 2)
           / nullif(sum(1 - label) OVER (PARTITION BY {partition_keys}), 0),
       (sum(label) OVER (PARTITION BY {partition_keys} ORDER BY {score_column} DESC)
        - sum(label) OVER (PARTITION BY {partition_keys}, {score_column}) / 2)
           / nullif(sum(label) OVER (PARTITION BY {partition_keys}), 0))
    """


SEGMENT_SCORE_METRICS_SQL = f"""
SELECT model, plan_type, thin_history, count(*) AS n_members, sum(label)::BIGINT AS positives,
       avg(placement) FILTER (label = 1) AS roc_auc, avg(is_targeted::INT) FILTER (label = 1) AS capture_at_20pct
FROM (
    SELECT *, {_build_placement_sql("model, plan_type, thin_history", "score")} AS placement,
           row_number() OVER (segment ORDER BY rank) <= greatest(1, count(*) OVER segment // 5) AS is_targeted
    FROM (SELECT *, months_enrolled_y1 < 6 AS thin_history FROM ({RANKED_SQL}))
    WINDOW segment AS (PARTITION BY model, plan_type, thin_history)
)
GROUP BY model, plan_type, thin_history
"""

AUC_DIFFERENCE_UNCERTAINTY_SQL = f"""
WITH ranked AS ({RANKED_SQL}),
shared AS (
    SELECT a.model AS model_a, b.model AS model_b, a.label, a.score AS score_a, b.score AS score_b
    FROM ranked a JOIN ranked b ON a.member_id = b.member_id AND a.model < b.model
),
placed AS (
    SELECT *, {_build_placement_sql("model_a, model_b", "score_a")} AS a, {_build_placement_sql("model_a, model_b", "score_b")} AS b
    FROM shared
)
SELECT model_a, model_b, count(*) AS n_members, avg(a) FILTER (label = 1) AS auc_a, avg(b) FILTER (label = 1) AS auc_b,
       sqrt(var_samp(a - b) FILTER (label = 1) / sum(label) + var_samp(a - b) FILTER (label = 0) / sum(1 - label))
           AS std_error
FROM placed GROUP BY model_a, model_b
"""
