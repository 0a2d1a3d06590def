"""Equivalent DuckDB statements for the jobs in ``outcomes``."""

from wardline.plans.sql_common import with_silver

READMISSION_COST_IMPACT_SQL = with_silver(
    """
, usual AS (SELECT diagnosis_desc, avg(CAST(cost AS DOUBLE)) AS usual FROM flagged WHERE is_readmission_30d = 0 GROUP BY 1),
compared AS (
  SELECT f.hospital_id, CASE WHEN u.usual IS NOT NULL THEN f.cost END AS cost, CASE WHEN f.cost IS NOT NULL THEN u.usual END AS usual
  FROM flagged f LEFT JOIN usual u ON f.diagnosis_desc IS NOT DISTINCT FROM u.diagnosis_desc WHERE f.is_readmission_30d = 1)
SELECT hospital_id, count(*)::BIGINT AS readmissions, count(cost)::BIGINT AS compared,
       CAST(sum(cost) AS DECIMAL(28, 2)) AS readmission_cost, sum(usual) AS first_visit_cost,
       CAST(sum(cost) AS DOUBLE) - sum(usual) AS extra_cost
FROM compared GROUP BY hospital_id
"""
)

HOSPITAL_EXCESS_READMISSIONS_SQL = with_silver(
    """
, risk AS (SELECT diagnosis_desc, avg(is_readmission_30d) AS p FROM flagged GROUP BY 1),
totals AS (
  SELECT f.hospital_id, count(*)::BIGINT AS visits, sum(f.is_readmission_30d)::BIGINT AS readmissions, sum(p) AS expected, sum(p * (1 - p)) AS variance
  FROM flagged f JOIN risk r ON f.diagnosis_desc IS NOT DISTINCT FROM r.diagnosis_desc GROUP BY 1)
SELECT hospital_id, visits, readmissions, expected, CASE WHEN expected > 0 THEN readmissions / expected END AS ratio,
       CASE WHEN variance > 0 THEN round((readmissions - expected) / sqrt(variance), 3) END AS z_score
FROM totals
"""
)

TIME_TO_RETURN_CURVE_SQL = with_silver(
    """
, ending AS (SELECT max(admission_date) AS last FROM flagged),
stays AS (
  SELECT diagnosis_desc, position < sequence_length AS returned,
         CASE WHEN position < sequence_length THEN greatest(0, next_admission_date - discharge_date) ELSE last - discharge_date END AS days
  FROM flagged, ending WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL AND discharge_date <= last),
back AS (SELECT DISTINCT diagnosis_desc, days FROM stays WHERE returned),
counts AS (
  SELECT b.diagnosis_desc, b.days AS day, count(*) AS at_risk, count(CASE WHEN s.returned AND s.days = b.days THEN 1 END) AS returned
  FROM back b JOIN stays s ON s.diagnosis_desc IS NOT DISTINCT FROM b.diagnosis_desc AND s.days >= b.days GROUP BY 1, 2)
SELECT diagnosis_desc, CAST(day AS INTEGER) AS day, at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY diagnosis_desc ORDER BY day) AS not_returned_share
FROM counts
"""
)
