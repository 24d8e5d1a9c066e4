"""Reference DuckDB SQL for the input jobs. Queries run against views named after the input tables."""

CONDITION_COUNT_SQL = """
(coalesce(cond_diabetes, 0)::BIGINT + coalesce(cond_chf, 0) + coalesce(cond_copd, 0) + coalesce(cond_ckd, 0)
 + coalesce(cond_depression, 0) + coalesce(cond_hypertension, 0))
"""

INPUT_CSV_EXPORT_SQL = """
SELECT nullif(member_id, '') AS member_id, plan_year, nullif(service_category, '') AS service_category,
       paid_amount, service_day
FROM claims
"""

# Parse a raw CSV line into unquoted fields; null if the quoting is malformed.
FIELDS_SQL = """
CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),)*') THEN list_transform(
    regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
    lambda raw: nullif(if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw), '')
) END
"""

CLAIM_CSV_LOAD_SQL = rf"""
WITH split AS (
    SELECT record_id, file_name, {FIELDS_SQL} AS f FROM claim_csv_lines
    WHERE line NOT IN ('', 'member_id,plan_year,service_category,paid_amount,service_day')
),
checked AS (
    SELECT record_id, file_name,
           CASE WHEN f IS NULL OR len(f) <> 5 THEN 'bad_layout'
                WHEN f[1] IS NULL THEN 'no_member'
                WHEN NOT regexp_full_match(f[2], '-?[0-9]{{1,9}}') OR NOT regexp_full_match(f[5], '-?[0-9]{{1,9}}')
                     OR NOT regexp_full_match(f[4], '-?[0-9]{{1,16}}(\.[0-9][0-9]?)?') THEN 'bad_number'
                ELSE 'ok' END AS status,
           if(status = 'ok', f, NULL) AS v
    FROM split
)
SELECT record_id, file_name, status, v[1] AS member_id, v[2]::INT AS plan_year, v[3] AS service_category,
       v[4]::DECIMAL(18, 2) AS paid_amount, v[5]::INT AS service_day
FROM checked
"""

MEMBER_CSV_LOAD_SQL = f"""
WITH split AS (
    SELECT record_id, file_name, {FIELDS_SQL} AS f FROM member_csv_lines
    WHERE line NOT IN ('', 'member_id,age,sex,plan_type,zip3,months_enrolled_y1,cond_diabetes,cond_chf,'
                           || 'cond_copd,cond_ckd,cond_depression,cond_hypertension')
),
checked AS (
    SELECT *, CASE WHEN f IS NULL OR len(f) <> 12 THEN 'bad_layout'
                   WHEN f[1] IS NULL THEN 'no_member'
                   WHEN len(list_filter([f[2]] || f[6:], lambda x: NOT regexp_full_match(x, '-?[0-9]{{1,9}}'))) > 0
                        THEN 'bad_number' END AS fault
    FROM split
),
decided AS (
    SELECT *, CASE WHEN fault IS NOT NULL THEN fault
                   WHEN record_id < max(record_id) OVER (PARTITION BY f[1], fault) THEN 'superseded'
                   ELSE 'ok' END AS status
    FROM checked
)
SELECT record_id, file_name, status, v[1] AS member_id, v[2]::INT AS age, v[3] AS sex, v[4] AS plan_type,
       v[5] AS zip3, v[6]::INT AS months_enrolled_y1, v[7]::INT AS cond_diabetes, v[8]::INT AS cond_chf,
       v[9]::INT AS cond_copd, v[10]::INT AS cond_ckd, v[11]::INT AS cond_depression, v[12]::INT AS cond_hypertension
FROM (SELECT *, if(status = 'ok', f, NULL) AS v FROM decided)
"""

INPUT_AUDIT_SQL = """
WITH member_checks AS (
    SELECT 'members' AS table_name, count(*) AS checked,
           count(*) FILTER (age BETWEEN 0 AND 120) AS age,
           count(*) FILTER (sex IN ('F', 'M')) AS sex,
           count(*) FILTER (plan_type IN ('HMO', 'PPO', 'Medicaid MCO', 'Medicare Advantage')) AS plan_type,
           count(*) FILTER (zip3 IN (SELECT zip3 FROM sdoh)) AS zip3,
           count(*) FILTER (months_enrolled_y1 BETWEEN 1 AND 12) AS months_enrolled_y1,
           count(*) FILTER (cond_diabetes IN (0, 1) AND cond_chf IN (0, 1) AND cond_copd IN (0, 1)
               AND cond_ckd IN (0, 1) AND cond_depression IN (0, 1) AND cond_hypertension IN (0, 1)) AS flags
    FROM members
),
claim_checks AS (
    SELECT 'claims' AS table_name, count(*) AS checked,
           count(*) FILTER (member_id IN (SELECT member_id FROM members)) AS member_id,
           count(*) FILTER (plan_year IN (1, 2)) AS plan_year,
           count(*) FILTER (service_category IN
               ('emergency', 'inpatient', 'outpatient', 'pharmacy', 'primary_care', 'specialist')) AS service_category,
           count(*) FILTER (paid_amount >= 0) AS paid_amount,
           count(*) FILTER (service_day BETWEEN 1 AND 365) AS service_day,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM claims)) AS repeats
    FROM claims
),
area_checks AS (
    SELECT 'sdoh' AS table_name, count(*) AS checked,
           count(*) FILTER (adi_proxy BETWEEN 0 AND 1 AND food_insecurity_rate BETWEEN 0 AND 1
               AND transport_barrier_rate BETWEEN 0 AND 1 AND broadband_access_rate BETWEEN 0 AND 1) AS indices
    FROM sdoh
),
all_checks AS (FROM member_checks UNION ALL BY NAME FROM claim_checks UNION ALL BY NAME FROM area_checks)
SELECT table_name, check_name, checked, checked - passed AS failed
FROM (UNPIVOT all_checks ON COLUMNS(* EXCLUDE (table_name, checked)) INTO NAME check_name VALUE passed)
"""

CSV_DELIVERY_AUDIT_SQL = f"""
WITH roster AS ({MEMBER_CSV_LOAD_SQL}),
lines AS ({CLAIM_CSV_LOAD_SQL}),
verdicts AS (
    SELECT 'members' AS table_name, file_name, record_id, status,
           record_id = min(record_id) OVER (PARTITION BY file_name) AS is_first, MAP {{
        'header': line = 'member_id,age,sex,plan_type,zip3,months_enrolled_y1,cond_diabetes,cond_chf,'
                         || 'cond_copd,cond_ckd,cond_depression,cond_hypertension',
        'bad_layout': status <> 'bad_layout', 'no_member': status <> 'no_member',
        'bad_number': status <> 'bad_number', 'superseded': status <> 'superseded',
        'age': age BETWEEN 0 AND 120,
        'sex': sex IN ('F', 'M'),
        'plan_type': plan_type IN ('HMO', 'PPO', 'Medicaid MCO', 'Medicare Advantage'),
        'zip3': zip3 IN (SELECT zip3 FROM sdoh),
        'months_enrolled_y1': months_enrolled_y1 BETWEEN 1 AND 12,
        'flags': cond_diabetes IN (0, 1) AND cond_chf IN (0, 1) AND cond_copd IN (0, 1)
            AND cond_ckd IN (0, 1) AND cond_depression IN (0, 1) AND cond_hypertension IN (0, 1)
    }} AS passes
    FROM member_csv_lines LEFT JOIN roster USING (record_id, file_name)
    UNION ALL
    SELECT 'claims', file_name, record_id, status, record_id = min(record_id) OVER (PARTITION BY file_name), MAP {{
        'header': line = 'member_id,plan_year,service_category,paid_amount,service_day',
        'bad_layout': status <> 'bad_layout', 'no_member': status <> 'no_member', 'bad_number': status <> 'bad_number',
        'member_id': member_id IN (SELECT member_id FROM roster),
        'plan_year': plan_year IN (1, 2),
        'service_category': service_category IN
            ('emergency', 'inpatient', 'outpatient', 'pharmacy', 'primary_care', 'specialist'),
        'paid_amount': paid_amount >= 0,
        'service_day': service_day BETWEEN 1 AND 365,
        'repeats': record_id =
            min(record_id) OVER (PARTITION BY member_id, plan_year, service_category, paid_amount, service_day)
    }}
    FROM claim_csv_lines LEFT JOIN lines USING (record_id, file_name)
),
checks AS (
    SELECT *, CASE WHEN key = 'header' THEN is_first
                   WHEN key IN ('bad_layout', 'no_member', 'bad_number', 'superseded') THEN status IS NOT NULL
                   ELSE status = 'ok' END AS applies,
           applies AND value IS NOT TRUE AS fails
    FROM (SELECT *, unnest(map_entries(passes), recursive := true) FROM verdicts)
)
SELECT table_name, file_name, key AS check_name, count(*) FILTER (applies) AS checked,
       count(*) FILTER (fails) AS failed, min(record_id) FILTER (fails) AS first_failed_id
FROM checks GROUP BY ALL
"""

DISTINCT_SEGMENTS_SQL = """
SELECT column_name, value, count(*) AS n_rows, list_contains(declared, value) IS TRUE AS is_declared
FROM (
    SELECT 'plan_type', plan_type, ['HMO', 'PPO', 'Medicaid MCO', 'Medicare Advantage'] FROM members
    UNION ALL
    SELECT 'sex', sex, ['F', 'M'] FROM members
    UNION ALL
    SELECT 'service_category', service_category,
           ['emergency', 'inpatient', 'outpatient', 'pharmacy', 'primary_care', 'specialist']
    FROM claims
) codes(column_name, value, declared)
GROUP BY ALL
"""

SDOH_ENRICH_SQL = "SELECT * FROM members LEFT JOIN sdoh USING (zip3)"

CLAIMS_UNION_SQL = """
SELECT 'claims' AS source, * FROM claims
UNION ALL
SELECT 'late_claims', member_id, plan_year, service_category, paid_amount, service_day
FROM (SELECT DISTINCT ON (line_id) * FROM late_claims)
"""

COHORT_CLAIMS_SQL = f"""
SELECT * FROM claims
WHERE plan_year = 2 AND service_category = 'pharmacy'
  AND member_id IN (SELECT member_id FROM members WHERE {CONDITION_COUNT_SQL} >= 1)
"""

PLAN_CLAIM_EXTRACTS_SQL = (
    "SELECT plan_type, claims.* FROM claims JOIN members USING (member_id)"
)

ROSTER_UPSERT_SQL = """
WITH deciding AS (
    SELECT * FROM member_updates WHERE member_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT *, NULL::BIGINT AS last_update_id FROM members WHERE member_id NOT IN (SELECT member_id FROM deciding)
UNION ALL
SELECT * EXCLUDE (update_id, changed_at, change_type), update_id FROM deciding WHERE change_type <> 'delete'
"""
