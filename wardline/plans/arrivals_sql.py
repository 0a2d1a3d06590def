"""Equivalent SQL (DuckDB dialect) for the jobs over arriving lines: what the whole history leads to."""

from wardline.plans.sql_common import with_silver

WAITING_VISIT_COMPLETION_SQL = with_silver(
    """
, first_p AS (SELECT patient_id, arg_min(struct_pack(landing_day, city), struct_pack(landing_day, src_file, src_line)) AS p FROM acc_patient GROUP BY 1),
first_h AS (SELECT hospital_id, arg_min(struct_pack(landing_day, hospital_name), struct_pack(landing_day, src_file, src_line)) AS h FROM acc_hospital GROUP BY 1),
first_d AS (SELECT diagnosis_code, arg_min(struct_pack(landing_day, diagnosis_desc), struct_pack(landing_day, src_file, src_line)) AS d FROM acc_diagnosis GROUP BY 1),
latest AS (SELECT max(landing_day) AS today FROM (SELECT landing_day FROM acc_visit UNION ALL SELECT landing_day FROM acc_patient
           UNION ALL SELECT landing_day FROM acc_hospital UNION ALL SELECT landing_day FROM acc_diagnosis)),
met AS (SELECT v.*, v.landing_day + 90 AS until, CASE WHEN p.landing_day <= v.landing_day + 90 THEN p END AS p,
               CASE WHEN h.landing_day <= v.landing_day + 90 THEN h END AS h, CASE WHEN d.landing_day <= v.landing_day + 90 THEN d END AS d
        FROM acc_visit v LEFT JOIN first_p USING (patient_id) LEFT JOIN first_h USING (hospital_id) LEFT JOIN first_d USING (diagnosis_code)),
judged AS (SELECT *, (patient_id IS NULL OR p IS NOT NULL) AND (hospital_id IS NULL OR h IS NOT NULL) AND (diagnosis_code IS NULL OR d IS NOT NULL) AS complete FROM met)
SELECT src_file, src_line::INTEGER AS src_line, visit_id, complete,
       CASE WHEN complete THEN greatest(landing_day, p.landing_day, h.landing_day, d.landing_day) ELSE until END AS released_on,
       p.city AS patient_city, h.hospital_name AS hospital_name, d.diagnosis_desc AS diagnosis_desc
FROM judged, latest WHERE complete OR until < today
"""
)

OPEN_STAY_ALERTS_SQL = with_silver(
    """
, line AS (SELECT *, lead(landing_day) OVER (PARTITION BY visit_id ORDER BY landing_day, src_file, src_line) AS next_day,
                  max(landing_day) OVER () AS today,
                  CASE WHEN regexp_full_match(admission_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(admission_date, '%Y-%m-%d') AS DATE) END AS admitted
           FROM acc_visit WHERE visit_id IS NOT NULL),
due AS (SELECT *, greatest(landing_day, admitted + 30) AS alert_day FROM line WHERE admitted IS NOT NULL AND discharge_date IS NULL)
SELECT visit_id, alert_day, patient_id, hospital_id, admitted AS admission_date
FROM due WHERE alert_day <= least(next_day - 1, today)
QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY landing_day, src_file, src_line) = 1
"""
)
