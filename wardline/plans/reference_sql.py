"""Reference SQL (DuckDB dialect) stating what some of the jobs return.

Each statement reads the landed extracts as views named after the tables and
is an independent second implementation used by the tests to check the Spark
jobs of the same name.
"""

from __future__ import annotations

from wardline.functions.text import NULL_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


# Unicode white space plus the ASCII separator controls.
_SPACE = r"[\s\p{Z}\x0b\x85\x1c-\x1f]"


def _clean(c: str) -> str:
    return (
        f"(CASE WHEN {c} IS NULL OR {c} IN ({_TOKENS}) THEN NULL "
        f"ELSE regexp_replace({c}, '^{_SPACE}+|{_SPACE}+$', '', 'g') END)"
    )


def _key(c: str) -> str:
    return f"nullif({_clean(c)}, '')"


TOTAL_ENCOUNTERS = f"""
SELECT count(DISTINCT {_key('encounter_id')})::BIGINT AS total_encounters FROM encounters
"""

COERCE_BOOLEANS = f"""
SELECT run_date, line_no,
       CASE WHEN {_clean('readmitted_flag')} IN ('Y', 'Yes', '1', 'TRUE', 'True') THEN true
            WHEN {_clean('readmitted_flag')} IN ('N', 'No', '0', 'FALSE', 'False') THEN false END AS readmitted_flag
FROM encounters
"""

LOG_ERRORS_BY_MODULE = f"""
SELECT module, count(*)::BIGINT AS errors FROM run_log
WHERE upper({_clean('level')}) = 'ERROR'
GROUP BY module
"""

CHECK_UNIQUE = " UNION ALL ".join(
    f"""
SELECT '{t}' AS table_name, '{c}' AS column_name,
       coalesce(sum(n), 0)::BIGINT AS element_count,
       coalesce(sum(CASE WHEN n > 1 THEN n END), 0)::BIGINT AS unexpected_rows,
       count(*) FILTER (WHERE n > 1)::BIGINT AS duplicate_groups,
       count(*) FILTER (WHERE n > 1) = 0 AS success
FROM (SELECT {_key(c)} AS v, count(*) AS n FROM {t} WHERE {_key(c)} IS NOT NULL GROUP BY 1)
"""
    for t, c in (("claims_and_billing", "billing_id"), ("denials", "denial_id"), ("encounters", "encounter_id"))
)

ORPHAN_ROWS = f"""
SELECT billing_id, {_key('encounter_id')} AS encounter_id, run_date, line_no
FROM claims_and_billing c
WHERE {_key('encounter_id')} IS NOT NULL
  AND {_key('encounter_id')} NOT IN (SELECT {_key('encounter_id')} FROM encounters WHERE {_key('encounter_id')} IS NOT NULL)
"""

DEDUP_EXACT = "SELECT DISTINCT * FROM lab_tests"

HIGH_WATER_MARK = """
SELECT billing_id, run_date, line_no FROM claims_and_billing
WHERE (SELECT max(run_date) FROM claims_and_billing WHERE run_date <= DATE '2025-03-31') IS NULL
   OR run_date > (SELECT max(run_date) FROM claims_and_billing WHERE run_date <= DATE '2025-03-31')
"""

SCAN_SNAPSHOT = """
SELECT billing_id, encounter_id, claim_status, billed_amount, paid_amount, run_date, line_no
FROM claims_and_billing WHERE run_date = DATE '2025-03-03'
"""

VOLUME_DRIFT = """
WITH counts AS (
  SELECT 'patients' AS table_name, run_date, count(*) AS rows FROM patients GROUP BY 2
  UNION ALL SELECT 'encounters', run_date, count(*) FROM encounters GROUP BY 2
  UNION ALL SELECT 'diagnoses', run_date, count(*) FROM diagnoses GROUP BY 2
  UNION ALL SELECT 'procedures', run_date, count(*) FROM procedures GROUP BY 2
  UNION ALL SELECT 'medications', run_date, count(*) FROM medications GROUP BY 2
  UNION ALL SELECT 'lab_tests', run_date, count(*) FROM lab_tests GROUP BY 2
  UNION ALL SELECT 'claims_and_billing', run_date, count(*) FROM claims_and_billing GROUP BY 2
  UNION ALL SELECT 'providers', run_date, count(*) FROM providers GROUP BY 2
  UNION ALL SELECT 'denials', run_date, count(*) FROM denials GROUP BY 2
), lagged AS (
  SELECT table_name, run_date, rows::BIGINT AS rows,
         (lag(rows) OVER (PARTITION BY table_name ORDER BY run_date))::BIGINT AS previous_rows
  FROM counts
)
SELECT table_name, run_date, rows, previous_rows,
       (rows - previous_rows) * 100.0 / previous_rows AS change_percent,
       coalesce(abs((rows - previous_rows) * 100.0 / previous_rows) > 20, false) AS flagged
FROM lagged
"""

TOP_MEDICATIONS = f"""
WITH ev AS (
  SELECT {_clean('medication_id')} AS m, {_clean('encounter_id')} AS e, {_clean('drug_name')} AS drug_name,
         row_number() OVER (PARTITION BY {_clean('medication_id')}, {_clean('encounter_id')}, {_clean('drug_name')}
                            ORDER BY run_date DESC, line_no) AS rn
  FROM medications
)
SELECT drug_name, count(*)::BIGINT AS prescriptions FROM ev
WHERE rn = 1 AND drug_name IS NOT NULL
GROUP BY drug_name ORDER BY prescriptions DESC, drug_name LIMIT 20
"""

TABLE_CENSUS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count, "
    f"CASE WHEN count(*) > 0 THEN 'ok' ELSE 'warn' END AS status FROM {t}"
    for t in (
        "patients", "encounters", "diagnoses", "procedures", "medications", "lab_tests",
        "claims_and_billing", "providers", "denials", "run_log",
    )
)

SLOW_OPERATIONS = """
WITH m AS (
  SELECT log_id, ts, task_id, try(json_extract(metadata, '$.execution_time_seconds')) AS v FROM run_log
)
SELECT log_id, ts, task_id, CAST(v AS DOUBLE) AS execution_time FROM m
WHERE json_type(v) IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND CAST(v AS DOUBLE) > 60
"""



def _date(c: str) -> str:
    """Day-month-year text to a date; a time after a blank is ignored."""
    head = f"split_part({_clean(c)}, ' ', 1)"
    return f"CASE WHEN regexp_full_match({head}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') THEN try_strptime({head}, '%d-%m-%Y')::DATE END"


READMISSIONS_30_DAY = f"""
WITH visits AS (
  SELECT {_key('encounter_id')} AS encounter_id, {_key('patient_id')} AS patient_id, {_clean('visit_type')} AS visit_type,
         {_clean('status')} AS status, {_date('visit_date')} AS visit_date, {_date('discharge_date')} AS discharge_date,
         row_number() OVER (PARTITION BY {_key('encounter_id')} ORDER BY run_date DESC, line_no) AS rn
  FROM encounters
), stays AS (
  SELECT * FROM visits
  WHERE rn = 1 AND encounter_id IS NOT NULL AND upper(visit_type) = 'INPATIENT' AND patient_id IS NOT NULL
    AND coalesce(status NOT IN ('Cancelled', 'No Show'), true)
), paired AS (
  SELECT a.encounter_id, a.patient_id, a.discharge_date,
         (SELECT min(b.visit_date) FROM stays b WHERE b.patient_id = a.patient_id AND b.visit_date > a.discharge_date) AS next_date
  FROM stays a WHERE a.discharge_date >= a.visit_date
)
SELECT encounter_id, patient_id, discharge_date, (next_date - discharge_date)::INTEGER AS days_to_readmission,
       coalesce(next_date - discharge_date <= 30, false) AS readmitted
FROM paired
"""



def _money(c: str) -> str:
    """Number text rounded to two places."""
    return f"CASE WHEN regexp_full_match({_clean(c)}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast({_clean(c)} AS DECIMAL(18,2)) END"


RECEIVABLES_AGING = f"""
WITH ends AS (
  SELECT unnest([DATE '2025-01-31', DATE '2025-02-28', DATE '2025-03-31', DATE '2025-04-30', DATE '2025-05-31', DATE '2025-06-30']) AS as_of
), claims AS (
  SELECT as_of, {_clean('claim_id')} AS claim_id, {_clean('insurance_provider')} AS insurance_provider,
         {_date('claim_billing_date')} AS billed_on, {_money('billed_amount')} AS billed, {_money('paid_amount')} AS paid
  FROM ends JOIN claims_and_billing ON run_date <= as_of
  WHERE {_key('billing_id')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY as_of, {_key('billing_id')} ORDER BY run_date DESC, line_no) = 1
), denied AS (
  SELECT as_of, claim_id, sum(amount) AS amount
  FROM (
    SELECT as_of, {_clean('claim_id')} AS claim_id, {_money('denied_amount')} AS amount
    FROM ends JOIN denials ON run_date <= as_of
    WHERE {_key('denial_id')} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY as_of, {_key('denial_id')} ORDER BY run_date DESC, line_no) = 1)
  GROUP BY ALL
), owed AS (
  SELECT c.as_of, insurance_provider, c.as_of - billed_on AS days, billed - paid - coalesce(amount, 0) AS amount
  FROM claims c LEFT JOIN denied d ON c.as_of = d.as_of AND c.claim_id = d.claim_id
)
SELECT as_of, insurance_provider,
       CASE WHEN days IS NULL THEN 'Undated' WHEN days <= 30 THEN '0-30' WHEN days <= 60 THEN '31-60'
            WHEN days <= 90 THEN '61-90' ELSE 'Over 90' END AS age_band,
       count(*)::BIGINT AS claims, sum(amount)::DECIMAL(38,2) AS outstanding
FROM owed WHERE amount > 0 GROUP BY ALL
"""


def _drift_of(table: str, column: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, m.month,
       (SELECT count(*) FILTER (WHERE {_clean(column)} IS NULL) * 100.0 / count(*) FROM {table} WHERE date_trunc('month', run_date) = m.month)::DOUBLE AS missing_percent,
       CASE WHEN m.earlier IS NOT NULL THEN (
         SELECT count(DISTINCT {_clean(column)}) FROM {table} WHERE date_trunc('month', run_date) = m.month
           AND {_clean(column)} NOT IN (SELECT {_clean(column)} FROM {table} WHERE run_date < m.month AND {_clean(column)} IS NOT NULL)) END::BIGINT AS new_values,
       CASE WHEN m.earlier IS NOT NULL THEN (
         SELECT sum(abs(here::DOUBLE / (sum_here) - there::DOUBLE / (sum_there))) / 2 FROM (
           SELECT count(*) FILTER (WHERE date_trunc('month', run_date) = m.month) AS here,
                  count(*) FILTER (WHERE date_trunc('month', run_date) = m.earlier) AS there,
                  sum(here) OVER () AS sum_here, sum(there) OVER () AS sum_there
           FROM {table} GROUP BY {_clean(column)})) END AS distance
FROM (SELECT month, lag(month) OVER (ORDER BY month) AS earlier
      FROM (SELECT DISTINCT date_trunc('month', run_date)::DATE AS month FROM {table})) m
"""


VALUE_DRIFT = " UNION ALL ".join(_drift_of(table, column) for table, columns in (
    ("patients", ("gender", "ethnicity", "insurance_type", "marital_status")),
    ("providers", ("department", "specialty", "inhouse")),
    ("encounters", ("visit_type", "department", "admission_type", "status", "readmitted_flag")),
    ("diagnoses", ("primary_flag", "chronic_flag")),
    ("medications", ("route", "frequency")),
    ("lab_tests", ("specimen_type", "test_result", "status")),
    ("claims_and_billing", ("insurance_provider", "payment_method", "claim_status")),
    ("denials", ("denial_reason_code", "appeal_filed", "appeal_status", "final_outcome")),
) for column in columns)


def _trail_of(table: str, first: str, others: str = "") -> str:
    key = f"{first} AS k, {others or 'NULL'} AS rest"
    return f"""
SELECT '{table}' AS table_name, run_date, line_no,
       CASE WHEN k IS NULL THEN 'rejected' WHEN place > 1 THEN 'duplicate' WHEN run_date < newest THEN 'superseded' ELSE 'loaded' END AS fate,
       CASE WHEN k IS NOT NULL THEN number END::BIGINT AS fact_key, CASE WHEN k IS NOT NULL THEN newest END AS loaded_run_date
FROM (
  SELECT run_date, line_no, k, row_number() OVER (PARTITION BY k, rest, run_date ORDER BY line_no) AS place,
         max(run_date) OVER (PARTITION BY k, rest) AS newest,
         dense_rank() OVER (ORDER BY k IS NULL, k, rest NULLS FIRST) AS number
  FROM (SELECT run_date, line_no, {key} FROM {table}))
"""


RECORD_LINEAGE = " UNION ALL ".join((
    _trail_of("encounters", _key("encounter_id")),
    _trail_of("claims_and_billing", _key("billing_id")),
    # false sorts before true, so that nulls come first
    _trail_of("lab_tests", _clean("lab_id"), "{" + ", ".join(
        f"'has_{c}': {_clean(c)} IS NOT NULL, '{c}': {_clean(c)}" for c in ("encounter_id", "test_code")) + "}"),
    _trail_of("denials", _key("denial_id")),
))

STREAM_RUN_STATUS = f"""
WITH seen AS (
  SELECT run_id, task_id, ts, log_id, coalesce(upper({_clean('level')}) = 'ERROR', false) AS failed,
         NOT failed AND coalesce(CASE WHEN json_valid(metadata) THEN
           json_type(metadata, '$.execution_time_seconds') IN ('DOUBLE', 'BIGINT', 'UBIGINT') END, false) AS completed
  FROM run_log
)
SELECT run_id, task_id, count(*)::BIGINT AS events, count(*) FILTER (WHERE failed)::BIGINT AS failures,
       count(*) FILTER (WHERE completed)::BIGINT AS completions, max(ts) AS last_event_at,
       coalesce(arg_max(CASE WHEN failed THEN 'failed' ELSE 'completed' END, (ts, log_id)) FILTER (WHERE failed OR completed), 'open') AS status
FROM seen GROUP BY run_id, task_id
"""

QUERIES = {
    "stream_run_status": STREAM_RUN_STATUS,
    "readmissions_30_day": READMISSIONS_30_DAY,
    "table_census": TABLE_CENSUS,
    "total_encounters": TOTAL_ENCOUNTERS,
    "coerce_booleans": COERCE_BOOLEANS,
    "check_unique": CHECK_UNIQUE,
    "orphan_rows": ORPHAN_ROWS,
    "dedup_exact": DEDUP_EXACT,
    "high_water_mark": HIGH_WATER_MARK,
    "top_medications": TOP_MEDICATIONS,
}
