"""Equivalent SQL (DuckDB dialect) for the retention report."""

from wardline.plans.sql_common import with_silver

EXPIRED_PATIENT_PURGE_SQL = with_silver(
    """
, gone AS (SELECT patient_id, greatest(max(admission_date), max(discharge_date)) AS last_seen, count(*)::BIGINT AS fact_rows
           FROM fact WHERE patient_id IS NOT NULL GROUP BY patient_id
           HAVING bool_and(admission_date IS NOT NULL AND discharge_date IS NOT NULL)
              AND greatest(max(admission_date), max(discharge_date)) < DATE '2023-01-01'),
line AS (SELECT v.src_file, v.src_line, v.patient_id FROM acc_visit v
         UNION SELECT v.src_file, v.src_line, f.patient_id FROM acc_visit v JOIN fact f USING (visit_id))
SELECT g.*, (SELECT count(*) FROM line WHERE line.patient_id = g.patient_id)::BIGINT AS visit_lines,
       (SELECT count(*) FROM acc_patient p WHERE p.patient_id = g.patient_id)::BIGINT AS patient_lines
FROM gone g
"""
)
