"""Equivalent DuckDB statements for the jobs in ``loads``."""

from wardline.plans.sql_common import with_silver
from wardline.sources.landing import FEED_COLUMNS

_VALUES = "patient_id, hospital_id, admission_date, discharge_date, diagnosis_code, cost"

VISIT_UPSERT_HISTORY_SQL = with_silver(
    f"""
, ranked AS (
  SELECT *, year(landing_day) AS landing_year,
         row_number() OVER (PARTITION BY visit_id, year(landing_day) ORDER BY landing_day DESC, src_file DESC, src_line DESC) AS place
  FROM acc_visit),
sent AS (SELECT *, row({_VALUES}) AS sent_values FROM ranked WHERE visit_id IS NOT NULL AND place = 1),
compared AS (
  SELECT landing_year, sent_values, lag(sent_values) OVER w AS stored, row_number() OVER w AS load FROM sent
  WINDOW w AS (PARTITION BY visit_id ORDER BY landing_year)),
keyed AS (
  SELECT landing_year, count(*) FILTER (WHERE load = 1) AS inserted,
         count(*) FILTER (WHERE load > 1 AND sent_values IS DISTINCT FROM stored) AS updated,
         count(*) FILTER (WHERE load > 1 AND sent_values IS NOT DISTINCT FROM stored) AS unchanged
  FROM compared GROUP BY 1),
years AS (SELECT landing_year, count(*) AS lines, count(*) FILTER (WHERE visit_id IS NULL) AS without_id FROM ranked GROUP BY 1),
loads AS (
  SELECT landing_year, lines, coalesce(inserted, 0) + without_id AS inserted, coalesce(updated, 0) AS updated, coalesce(unchanged, 0) AS unchanged
  FROM years LEFT JOIN keyed USING (landing_year))
SELECT *, lines - inserted - updated - unchanged AS superseded,
       CAST(sum(inserted) OVER (ORDER BY landing_year) AS BIGINT) AS table_rows
FROM loads
"""
)

_DATE_OK = "{c} IS NULL OR regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL"
_COST_OK = r"cost IS NULL OR regexp_full_match(cost, '-?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(cost AS DECIMAL(18, 2)) IS NOT NULL"

STRICT_VISIT_LOAD_SQL = with_silver(
    f"""
, checked AS (
  SELECT src_file, src_line, admission_date, discharge_date, cost,
         CASE WHEN NOT ({_DATE_OK.format(c="admission_date")}) THEN 'admission_date'
              WHEN NOT ({_DATE_OK.format(c="discharge_date")}) THEN 'discharge_date'
              WHEN NOT ({_COST_OK}) THEN 'cost' END AS bad_column
  FROM acc_visit),
firsts AS (
  SELECT src_file, src_line AS bad_line, bad_column,
         CASE bad_column WHEN 'admission_date' THEN admission_date WHEN 'discharge_date' THEN discharge_date ELSE cost END AS bad_value
  FROM checked WHERE bad_column IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY src_file ORDER BY src_line) = 1),
sizes AS (SELECT src_file, count(*) AS lines, count(bad_column) AS bad_lines FROM checked GROUP BY 1)
SELECT f.file_name, coalesce(lines, 0) AS lines, coalesce(bad_lines, 0) AS bad_lines, coalesce(bad_lines, 0) = 0 AS loaded,
       bad_line, bad_column, bad_value
FROM files f LEFT JOIN sizes s ON s.src_file = f.file_name LEFT JOIN firsts b ON b.src_file = f.file_name
WHERE f.feed = 'visit' AND f.accepted
"""
)

REFUSED_VISIT_RECOVERY_SQL = with_silver(
    f"""
, mendable AS (
  SELECT file_name, landing_day FROM files
  WHERE feed = 'visit' AND NOT accepted AND list_sort(list_transform(string_split(header_line, ','), lambda x: lower(trim(x))))
    = ['admission_date', 'cost', 'diagnosis_code', 'discharge_date', 'hospital_id', 'patient_id', 'visit_id']),
every_line AS (
  SELECT * EXCLUDE (landing_day), landing_day, false AS recovered FROM acc_visit
  UNION ALL BY NAME
  SELECT v.*, m.landing_day, true AS recovered FROM visit_feed v JOIN mendable m ON v.src_file = m.file_name),
blanked AS (
  SELECT nullif(visit_id, '') AS visit_id, nullif(patient_id, '') AS patient_id, nullif(hospital_id, '') AS hospital_id,
         nullif(admission_date, '') AS admission_date, nullif(discharge_date, '') AS discharge_date,
         nullif(diagnosis_code, '') AS diagnosis_code, nullif(cost, '') AS cost, src_file, src_line, landing_day, recovered
  FROM every_line),
after_all AS (SELECT * FROM blanked WHERE visit_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY landing_day DESC, src_file DESC, src_line DESC) = 1),
without AS (SELECT * FROM blanked WHERE visit_id IS NOT NULL AND NOT recovered
  QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY landing_day DESC, src_file DESC, src_line DESC) = 1)
SELECT a.visit_id, CASE WHEN w.visit_id IS NULL THEN 'added' ELSE 'changed' END AS change, a.patient_id, a.hospital_id,
       a.admission_date, a.discharge_date, a.diagnosis_code, a.cost, a.src_file
FROM after_all a LEFT JOIN without w ON a.visit_id = w.visit_id
WHERE w.visit_id IS NULL OR row(a.patient_id, a.hospital_id, a.admission_date, a.discharge_date, a.diagnosis_code, a.cost)
  IS DISTINCT FROM row(w.patient_id, w.hospital_id, w.admission_date, w.discharge_date, w.diagnosis_code, w.cost)
"""
)

_CELLS = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, landing_day, src_file, {n} AS position, '{column}' AS column_name, nullif({column}, '') AS value FROM acc_{feed}"
    for feed, columns in FEED_COLUMNS.items()
    for n, column in enumerate(columns, 1)
)

FEED_SCHEMA_INFERENCE_SQL = with_silver(
    rf"""
, cells AS ({_CELLS}),
placed AS (
  SELECT *, dense_rank() OVER (PARTITION BY feed ORDER BY landing_day NULLS FIRST, src_file) AS place,
         regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL AS is_bigint,
         regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?') AS is_double,
         regexp_full_match(value, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(value, '%Y-%m-%d') IS NOT NULL AS is_date
  FROM cells),
types AS (
  SELECT feed, position, column_name,
         CASE WHEN count(value) = 0 THEN 'string'
              WHEN bool_and(is_bigint) FILTER (value IS NOT NULL) THEN 'bigint'
              WHEN bool_and(is_double) FILTER (value IS NOT NULL) THEN 'double'
              WHEN bool_and(is_date) FILTER (value IS NOT NULL) THEN 'date'
              ELSE 'string' END AS inferred_type
  FROM placed WHERE place = 1 GROUP BY ALL),
judged AS (
  SELECT *, place > 1 AND value IS NOT NULL AND NOT
         CASE inferred_type WHEN 'bigint' THEN is_bigint WHEN 'double' THEN is_double WHEN 'date' THEN is_date ELSE true END AS misfit
  FROM placed JOIN types USING (feed, position, column_name))
SELECT feed, position, column_name, inferred_type, count(*) FILTER (misfit) AS misfits,
       arg_min(src_file, place) FILTER (misfit) AS first_misfit_file
FROM judged GROUP BY feed, position, column_name, inferred_type
"""
)
