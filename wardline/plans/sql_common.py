"""Equivalent SQL (DuckDB dialect) for the silver layer, shared by the gold queries.

These statements restate in plain SQL what the Spark jobs compute, over the
landed tables registered as views under their own names. Tests compare the
jobs with them.
"""

# Landed files with their landing day and header verdict, and the accepted
# lines of each feed; then the dimensions (first version per key), the current
# visit lines (last version per id plus NULL-id lines) and the enriched fact.
SILVER_CTES = r"""
files AS (
  SELECT file_name, feed, header_line, modified_at,
         CAST(try_strptime(regexp_extract(file_name, '_([0-9]{8})_[^/]*$', 1), '%Y%m%d') AS DATE) AS landing_day,
         coalesce(list_transform(string_split(header_line, ','), lambda x: lower(trim(x))) =
           CASE feed
             WHEN 'visit' THEN ['visit_id','patient_id','hospital_id','admission_date','discharge_date','diagnosis_code','cost']
             WHEN 'patient' THEN ['patient_id','first_name','last_name','gender','dob','city']
             WHEN 'hospital' THEN ['hospital_id','hospital_name','city','bed_count']
             WHEN 'diagnosis' THEN ['diagnosis_code','diagnosis_desc']
           END, false) AS accepted
  FROM landed_files
),
acc_visit AS (
  SELECT v.*, f.landing_day FROM visit_feed v JOIN files f ON v.src_file = f.file_name AND f.feed = 'visit' AND f.accepted
),
acc_patient AS (
  SELECT p.*, f.landing_day FROM patient_feed p JOIN files f ON p.src_file = f.file_name AND f.feed = 'patient' AND f.accepted
),
acc_hospital AS (
  SELECT h.*, f.landing_day FROM hospital_feed h JOIN files f ON h.src_file = f.file_name AND f.feed = 'hospital' AND f.accepted
),
acc_diagnosis AS (
  SELECT d.*, f.landing_day FROM diagnosis_feed d JOIN files f ON d.src_file = f.file_name AND f.feed = 'diagnosis' AND f.accepted
),
dim_p AS (
  SELECT patient_id, first_name, last_name, gender,
         CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(dob, '%Y-%m-%d') AS DATE) END AS dob,
         city, sha256(concat_ws('|', first_name, last_name)) AS patient_first_last_name_masked
  FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY landing_day, src_file, src_line) AS rn FROM acc_patient)
  WHERE rn = 1
),
dim_h AS (
  SELECT hospital_id, hospital_name, city,
         CASE WHEN regexp_full_match(bed_count, '[+-]?[0-9]+') THEN TRY_CAST(bed_count AS INTEGER) END AS bed_count
  FROM (SELECT *, row_number() OVER (PARTITION BY hospital_id ORDER BY landing_day, src_file, src_line) AS rn FROM acc_hospital)
  WHERE rn = 1
),
dim_d AS (
  SELECT diagnosis_code, diagnosis_desc
  FROM (SELECT *, row_number() OVER (PARTITION BY diagnosis_code ORDER BY landing_day, src_file, src_line) AS rn FROM acc_diagnosis)
  WHERE rn = 1
),
cur_visit AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY landing_day DESC, src_file DESC, src_line DESC) AS rn
    FROM acc_visit WHERE visit_id IS NOT NULL) WHERE rn = 1
  UNION ALL
  SELECT * FROM acc_visit WHERE visit_id IS NULL
),
fact AS (
  SELECT v.diagnosis_code, v.hospital_id, v.patient_id, v.visit_id,
         CASE WHEN regexp_full_match(v.admission_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(v.admission_date, '%Y-%m-%d') AS DATE) END AS admission_date,
         CASE WHEN regexp_full_match(v.discharge_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(v.discharge_date, '%Y-%m-%d') AS DATE) END AS discharge_date,
         CASE WHEN regexp_full_match(v.cost, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(v.cost AS DECIMAL(18,2)) END AS cost,
         p.first_name, p.last_name, p.gender, p.dob, p.city AS patient_city, p.patient_first_last_name_masked,
         h.hospital_name, h.city AS hospital_city, h.bed_count, d.diagnosis_desc
  FROM cur_visit v
  LEFT JOIN dim_p p ON v.patient_id = p.patient_id
  LEFT JOIN dim_h h ON v.hospital_id = h.hospital_id
  LEFT JOIN dim_d d ON v.diagnosis_code = d.diagnosis_code
),
flags AS (
  SELECT visit_id, patient_id, hospital_id, hospital_name, diagnosis_desc, admission_date, discharge_date, cost,
         previous_discharge,
         CAST(admission_date - previous_discharge AS INTEGER) AS days_since_last_visit,
         CASE WHEN admission_date - previous_discharge <= 30 THEN 1 ELSE 0 END AS is_readmission_30d
  FROM (
    SELECT *, lag(discharge_date) OVER (PARTITION BY patient_id
             ORDER BY admission_date ASC NULLS FIRST, discharge_date ASC NULLS FIRST, visit_id ASC NULLS FIRST) AS previous_discharge
    FROM fact)
),
flagged AS (
  SELECT *, CAST(admission_date - previous_discharge AS INTEGER) AS days_since_last_visit,
         CASE WHEN admission_date - previous_discharge <= 30 THEN 1 ELSE 0 END AS is_readmission_30d
  FROM (
    SELECT fact.*, lag(discharge_date) OVER w AS previous_discharge,
           lag(hospital_id) OVER w AS prev_hospital_id, lag(diagnosis_desc) OVER w AS prev_diagnosis_desc,
           lead(admission_date) OVER w AS next_admission_date,
           row_number() OVER w AS position, count(*) OVER (PARTITION BY patient_id) AS sequence_length
    FROM fact
    WINDOW w AS (PARTITION BY patient_id ORDER BY admission_date ASC NULLS FIRST, discharge_date ASC NULLS FIRST, visit_id ASC NULLS FIRST))
),
kpi AS (
  SELECT hospital_id, hospital_name, diagnosis_desc,
         count(*)::BIGINT AS total_visits,
         sum(is_readmission_30d)::BIGINT AS total_readmissions,
         ((2000 * sum(is_readmission_30d) + count(*)) // (2 * count(*))) / 1000.0 AS readmission_rate,
         CAST(sum(cost) AS DECIMAL(28,2)) AS total_cost,
         CAST(sum(cost) AS DOUBLE) / count(cost) AS avg_cost
  FROM flags GROUP BY ALL
)
"""


_ACC_VISIT = "f.feed = 'visit' AND f.accepted\n),"


def with_silver(select: str, visit_condition: str | None = None) -> str:
    """A full statement: the shared CTEs, then ``select``.

    ``visit_condition`` restricts accepted visit lines (columns of the landed
    file are under ``f``, for example ``f.landing_day < DATE '2025-01-01'``).
    """
    ctes = SILVER_CTES.strip()
    if visit_condition:
        ctes = ctes.replace(_ACC_VISIT, f"f.feed = 'visit' AND f.accepted AND ({visit_condition})\n),", 1)
    body = select.strip()
    joiner = "\n" if not body.startswith(",") else ""
    return "WITH " + ctes + joiner + "\n" + body + "\n"


def rate_sql(readmissions: str, visits: str) -> str:
    """Half-up rate to three places in whole-number arithmetic."""
    return f"((2000 * ({readmissions}) + ({visits})) // (2 * ({visits}))) / 1000.0"
