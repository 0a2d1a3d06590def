"""Equivalent SQL (DuckDB) for the silver rebuild, the flags, the KPI table and the BI answers."""

from wardline.plans.sql_common import with_silver

VISIT_ENRICHMENT_REBUILD_SQL = with_silver("SELECT * FROM fact")

READMISSION_FLAGS_SQL = with_silver("SELECT * FROM flags")

HOSPITAL_DISEASE_KPI_SQL = with_silver("SELECT *, current_timestamp AS gold_load_timestamp FROM kpi")

HOSPITAL_READMISSION_KPI_SQL = with_silver(
    """
SELECT hospital_id, hospital_name, count(*)::BIGINT AS total_visits,
       sum(is_readmission_30d)::BIGINT AS total_readmissions,
       ((2000 * sum(is_readmission_30d) + count(*)) // (2 * count(*))) / 1000.0 AS readmission_rate,
       CAST(sum(cost) AS DECIMAL(28,2)) AS total_cost,
       CAST(sum(cost) AS DOUBLE) / count(cost) AS avg_cost
FROM flags GROUP BY ALL
"""
)

BI_READMISSION_RATE_RANKING_SQL = with_silver(
    "SELECT hospital_name, readmission_rate FROM kpi ORDER BY readmission_rate DESC"
)

BI_READMISSIONS_BY_DIAGNOSIS_SQL = with_silver(
    "SELECT diagnosis_desc, sum(total_readmissions)::BIGINT AS readm FROM kpi GROUP BY ALL ORDER BY readm DESC"
)

BI_WORST_HOSPITALS_FOR_DIAGNOSIS_SQL = with_silver(
    """
SELECT * FROM kpi
WHERE diagnosis_desc IN (SELECT diagnosis_desc FROM dim_d WHERE diagnosis_code = 'DG0001')
ORDER BY readmission_rate DESC
"""
)

BI_COST_RANKING_SQL = with_silver(
    "SELECT hospital_name, diagnosis_desc, total_cost FROM kpi ORDER BY total_cost DESC NULLS LAST"
)

VISIT_LATEST_VERSION_SQL = with_silver(
    """
SELECT visit_id, patient_id, hospital_id, admission_date, discharge_date, diagnosis_code, cost, src_file, src_line,
       lines
FROM (SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY landing_day DESC, src_file DESC, src_line DESC) AS rn,
             count(*) OVER (PARTITION BY visit_id) AS lines
      FROM acc_visit WHERE visit_id IS NOT NULL)
WHERE rn = 1
"""
)

VISIT_TYPED_LENIENT_SQL = with_silver(
    """
SELECT visit_id, patient_id, hospital_id, diagnosis_code, adm AS admission_date, dis AS discharge_date,
       CASE WHEN regexp_full_match(cost, '-?[0-9]+(\\.[0-9]{1,2})?') THEN TRY_CAST(cost AS DECIMAL(18,2)) END AS cost,
       CAST(dis - adm AS INTEGER) AS length_of_stay
FROM (SELECT *,
             CASE WHEN regexp_full_match(admission_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(admission_date, '%Y-%m-%d') AS DATE) END AS adm,
             CASE WHEN regexp_full_match(discharge_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(discharge_date, '%Y-%m-%d') AS DATE) END AS dis
      FROM cur_visit WHERE visit_id IS NOT NULL)
"""
)

PATIENT_NAME_DIGEST_SQL = """
SELECT src_file, src_line, patient_id, sha256(concat_ws('|', first_name, last_name)) AS name_digest FROM patient_feed
"""
