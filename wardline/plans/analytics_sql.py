"""Equivalent SQL (DuckDB) for the analyses in ``wardline.plans.analytics``."""

from wardline.plans.analytics import CATEGORY_WORDS
from wardline.plans.sql_common import rate_sql, with_silver

_RATE = rate_sql("sum(is_readmission_30d)", "count(*)")
_AGE = (
    "year(admission_date) - year(dob) - CASE WHEN month(admission_date) < month(dob) OR "
    "(month(admission_date) = month(dob) AND day(admission_date) < day(dob)) THEN 1 ELSE 0 END"
)

AGE_BAND_OF_VISIT = f"""CASE WHEN {_AGE} IS NULL OR {_AGE} < 0 THEN NULL WHEN {_AGE} <= 17 THEN '0-17' WHEN {_AGE} <= 34 THEN '18-34'
                  WHEN {_AGE} <= 49 THEN '35-49' WHEN {_AGE} <= 64 THEN '50-64' WHEN {_AGE} <= 79 THEN '65-79' ELSE '80+' END"""

AGE_BAND_READMISSION_SQL = with_silver(
    f"""
SELECT age_band, count(*)::BIGINT AS visits, sum(is_readmission_30d)::BIGINT AS readmissions, {_RATE} AS readmission_rate
FROM (SELECT is_readmission_30d,
             {AGE_BAND_OF_VISIT} AS age_band
      FROM flagged)
GROUP BY ALL
"""
)

GENDER_READMISSION_SQL = with_silver(
    f"""
SELECT NULLIF(upper(trim(gender)), '') AS gender_code, count(*)::BIGINT AS visits,
       sum(is_readmission_30d)::BIGINT AS readmissions, {_RATE} AS readmission_rate
FROM flagged GROUP BY ALL
"""
)

PATIENT_TRAVEL_SHARE_SQL = with_silver(
    """
SELECT hospital_id, count(*)::BIGINT AS visits, count(*) FILTER (WHERE pc IS NOT NULL AND hc IS NOT NULL)::BIGINT AS known,
       count(*) FILTER (WHERE pc IS NOT NULL AND hc IS NOT NULL AND pc <> hc)::BIGINT AS travelling,
       CAST(count(*) FILTER (WHERE pc IS NOT NULL AND hc IS NOT NULL AND pc <> hc) AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE pc IS NOT NULL AND hc IS NOT NULL), 0) AS travel_share
FROM (SELECT hospital_id, lower(trim(patient_city)) AS pc, lower(trim(hospital_city)) AS hc FROM fact WHERE hospital_id IS NOT NULL)
GROUP BY ALL
"""
)

_HOSPITAL_KPI = f"""
hk AS (SELECT hospital_id, hospital_name, count(*)::BIGINT AS total_visits, sum(is_readmission_30d)::BIGINT AS total_readmissions,
              {_RATE} AS readmission_rate FROM flagged GROUP BY ALL)
"""

HOSPITAL_RANK_WITHIN_CITY_SQL = with_silver(
    f"""
, {_HOSPITAL_KPI.strip()}
SELECT d.city AS hospital_city, hk.hospital_id, hk.readmission_rate, hk.total_visits,
       CAST(rank() OVER (PARTITION BY d.city ORDER BY hk.readmission_rate DESC) AS INTEGER) AS city_rank
FROM hk JOIN dim_h d ON hk.hospital_id = d.hospital_id WHERE d.city IS NOT NULL
"""
)

TOP_HOSPITALS_BY_READMISSION_SQL = with_silver(
    f"""
, {_HOSPITAL_KPI.strip()}
SELECT CAST(row_number() OVER (ORDER BY total_readmissions / total_visits DESC, total_visits DESC, hospital_id) AS INTEGER) AS rank_no,
       hospital_id, hospital_name, total_visits, readmission_rate
FROM hk WHERE hospital_id IS NOT NULL AND total_visits >= 100
ORDER BY total_readmissions / total_visits DESC, total_visits DESC, hospital_id LIMIT 20
"""
)

HOSPITAL_COST_PER_BED_SQL = with_silver(
    """
SELECT hospital_id, CAST(year(admission_date) AS INTEGER) AS admission_year, count(*)::BIGINT AS visits,
       CAST(sum(cost) AS DECIMAL(28,2)) AS total_cost, max(bed_count) AS bed_count,
       CASE WHEN max(bed_count) > 0 THEN CAST(sum(cost) AS DOUBLE) / max(bed_count) END AS cost_per_bed
FROM fact WHERE hospital_id IS NOT NULL AND admission_date IS NOT NULL GROUP BY ALL
"""
)

COST_ROLLUP_HOSPITAL_MONTH_SQL = with_silver(
    """
SELECT CASE grouping(hospital_id, admission_month) WHEN 0 THEN 'month' WHEN 1 THEN 'hospital' ELSE 'all' END AS level,
       hospital_id, admission_month, count(*)::BIGINT AS visits, CAST(sum(cost) AS DECIMAL(28,2)) AS total_cost
FROM (SELECT hospital_id, CAST(date_trunc('month', admission_date) AS DATE) AS admission_month, cost FROM fact)
GROUP BY ROLLUP (hospital_id, admission_month)
"""
)

DISTINCT_PATIENTS_PER_HOSPITAL_SQL = with_silver(
    """
SELECT hospital_id, count(*)::BIGINT AS visits, count(DISTINCT patient_id)::BIGINT AS patients,
       count(*) FILTER (WHERE patient_id IS NULL)::BIGINT AS visits_without_patient
FROM fact GROUP BY ALL
"""
)

NEW_VS_RETURNING_PATIENTS_MONTHLY_SQL = with_silver(
    """
SELECT admission_month, count(*)::BIGINT AS patients, count(*) FILTER (WHERE first_month = admission_month)::BIGINT AS new_patients,
       count(*) FILTER (WHERE first_month < admission_month)::BIGINT AS returning_patients
FROM (SELECT DISTINCT patient_id, CAST(date_trunc('month', admission_date) AS DATE) AS admission_month,
             CAST(min(date_trunc('month', admission_date)) OVER (PARTITION BY patient_id) AS DATE) AS first_month
      FROM fact WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL)
GROUP BY ALL
"""
)

COST_OUTLIER_VISITS_SQL = with_silver(
    """
, ranked AS (SELECT *, row_number() OVER (PARTITION BY diagnosis_desc ORDER BY cost) AS rn,
                    count(*) OVER (PARTITION BY diagnosis_desc) AS n
             FROM fact WHERE visit_id IS NOT NULL AND cost IS NOT NULL),
med AS (SELECT diagnosis_desc,
               CAST((min(cost) FILTER (WHERE rn = (n + 1) // 2) + min(cost) FILTER (WHERE rn = n // 2 + 1)) / 2 AS DECIMAL(19,3)) AS group_median
        FROM ranked GROUP BY diagnosis_desc)
SELECT r.visit_id, r.hospital_id, r.diagnosis_desc, r.cost, m.group_median,
       CASE WHEN m.group_median <> 0 THEN CAST(r.cost AS DOUBLE) / CAST(m.group_median AS DOUBLE) END AS ratio
FROM ranked r JOIN med m ON r.diagnosis_desc IS NOT DISTINCT FROM m.diagnosis_desc
WHERE r.cost > 3 * m.group_median
"""
)

READMISSION_BY_LENGTH_OF_STAY_SQL = with_silver(
    f"""
SELECT los_band, count(*)::BIGINT AS discharges, sum(r)::BIGINT AS readmitted, {rate_sql("sum(r)", "count(*)")} AS rate
FROM (SELECT CASE WHEN los = 0 THEN '0' WHEN los <= 2 THEN '1-2' WHEN los <= 6 THEN '3-6' WHEN los <= 13 THEN '7-13' ELSE '14+' END AS los_band,
             CASE WHEN position < sequence_length AND next_admission_date - discharge_date <= 30 THEN 1 ELSE 0 END AS r
      FROM (SELECT *, discharge_date - admission_date AS los FROM flagged
            WHERE admission_date IS NOT NULL AND discharge_date IS NOT NULL AND discharge_date >= admission_date))
GROUP BY ALL
"""
)

READMISSION_GAP_HISTOGRAM_SQL = with_silver(
    """
SELECT CAST(floor(days_since_last_visit / 7) AS BIGINT) AS gap_week, count(*)::BIGINT AS visits,
       sum(is_readmission_30d)::BIGINT AS readmissions
FROM flagged GROUP BY ALL
"""
)

MONTHLY_READMISSION_TREND_SQL = with_silver(
    f"""
SELECT hospital_id, CAST(date_trunc('month', admission_date) AS DATE) AS admission_month, count(*)::BIGINT AS visits,
       sum(is_readmission_30d)::BIGINT AS readmissions, {_RATE} AS readmission_rate
FROM flagged GROUP BY ALL
"""
)

ROLLING_90D_READMISSION_RATE_SQL = with_silver(
    """
, daily AS (SELECT hospital_id, admission_date AS day, count(*) AS v, sum(is_readmission_30d) AS r
            FROM flagged WHERE hospital_id IS NOT NULL AND admission_date IS NOT NULL GROUP BY ALL)
SELECT hospital_id, day, visits_90d, readmissions_90d, CAST(readmissions_90d AS DOUBLE) / visits_90d AS rate_90d
FROM (SELECT hospital_id, day,
             sum(v) OVER w::BIGINT AS visits_90d, sum(r) OVER w::BIGINT AS readmissions_90d
      FROM daily WINDOW w AS (PARTITION BY hospital_id ORDER BY day RANGE BETWEEN INTERVAL 89 DAYS PRECEDING AND CURRENT ROW))
"""
)

LENGTH_OF_STAY_STATS_SQL = with_silver(
    """
SELECT hospital_id, diagnosis_desc, count(*)::BIGINT AS visits,
       count(*) FILTER (WHERE stay)::BIGINT AS stays,
       avg(los) FILTER (WHERE stay) AS avg_los,
       CAST(max(los) FILTER (WHERE stay) AS INTEGER) AS max_los,
       count(*) FILTER (WHERE admission_date IS NOT NULL AND discharge_date IS NULL)::BIGINT AS open_stays,
       count(*) FILTER (WHERE discharge_date < admission_date)::BIGINT AS bad_stays
FROM (SELECT *, discharge_date - admission_date AS los,
             coalesce(admission_date IS NOT NULL AND discharge_date IS NOT NULL AND discharge_date >= admission_date, false) AS stay
      FROM fact)
GROUP BY ALL
"""
)

BED_OCCUPANCY_DAILY_SQL = with_silver(
    """
, spans AS (
  SELECT hospital_id, greatest(admission_date, DATE '2021-01-01') AS s,
         least(CASE WHEN discharge_date IS NULL THEN DATE '2026-01-01'
                    WHEN discharge_date = admission_date THEN admission_date + 1
                    WHEN discharge_date > admission_date THEN discharge_date END, DATE '2026-01-01') AS e
  FROM fact WHERE hospital_id IS NOT NULL AND admission_date IS NOT NULL
   AND (discharge_date IS NULL OR discharge_date >= admission_date)),
days AS (SELECT hospital_id, CAST(unnest(generate_series(s, e - 1, INTERVAL 1 DAY)) AS DATE) AS day FROM spans WHERE e IS NOT NULL AND s < e),
beds AS (SELECT hospital_id, max(bed_count) AS bed_count FROM fact WHERE hospital_id IS NOT NULL GROUP BY 1)
SELECT d.hospital_id, d.day, count(*)::BIGINT AS occupied, b.bed_count,
       CASE WHEN b.bed_count > 0 THEN count(*) / b.bed_count END AS occupancy
FROM days d LEFT JOIN beds b USING (hospital_id) GROUP BY d.hospital_id, d.day, b.bed_count
"""
)

OVERLAPPING_STAYS_SQL = with_silver(
    """
, stays AS (SELECT * FROM fact WHERE visit_id IS NOT NULL AND patient_id IS NOT NULL AND admission_date IS NOT NULL
            AND discharge_date IS NOT NULL AND discharge_date >= admission_date)
SELECT a.patient_id, a.visit_id AS first_visit_id, b.visit_id AS second_visit_id,
       coalesce(a.hospital_id = b.hospital_id, false) AS same_hospital,
       CAST(least(a.discharge_date, b.discharge_date) - b.admission_date AS INTEGER) AS overlap_days
FROM stays a JOIN stays b ON a.patient_id = b.patient_id
 AND (a.admission_date < b.admission_date OR (a.admission_date = b.admission_date AND a.visit_id < b.visit_id))
 AND b.admission_date < a.discharge_date
"""
)

CROSS_HOSPITAL_READMISSIONS_SQL = with_silver(
    """
SELECT prev_hospital_id AS from_hospital_id, hospital_id AS to_hospital_id, count(*)::BIGINT AS readmissions
FROM flagged WHERE is_readmission_30d = 1 AND hospital_id IS NOT NULL AND prev_hospital_id IS NOT NULL AND hospital_id <> prev_hospital_id
GROUP BY ALL
"""
)

READMISSION_DIAGNOSIS_TRANSITIONS_SQL = with_silver(
    """
SELECT prev_diagnosis_desc AS from_desc, diagnosis_desc AS to_desc, count(*)::BIGINT AS readmissions,
       prev_diagnosis_desc IS NOT DISTINCT FROM diagnosis_desc AS same_diagnosis
FROM flagged WHERE is_readmission_30d = 1 GROUP BY ALL
"""
)

FREQUENT_READMITTERS_SQL = with_silver(
    """
SELECT CAST(row_number() OVER (ORDER BY readmissions DESC, visits DESC, patient_id) AS INTEGER) AS rank_no, patient_id, visits, readmissions
FROM (SELECT patient_id, count(*)::BIGINT AS visits, sum(is_readmission_30d)::BIGINT AS readmissions FROM flagged
      WHERE patient_id IS NOT NULL GROUP BY 1)
ORDER BY readmissions DESC, visits DESC, patient_id LIMIT 100
"""
)

CARE_EPISODES_SQL = with_silver(
    """
SELECT patient_id, CAST(episode_no AS INTEGER) AS episode_no, count(*)::BIGINT AS visits,
       arg_min_null(admission_date, position) AS first_admission, arg_max_null(discharge_date, position) AS last_discharge,
       CAST(sum(cost) AS DECIMAL(28,2)) AS total_cost
FROM (SELECT *, sum(1 - is_readmission_30d) OVER (PARTITION BY patient_id ORDER BY position ROWS UNBOUNDED PRECEDING) AS episode_no
      FROM flagged WHERE patient_id IS NOT NULL)
GROUP BY patient_id, episode_no
"""
)

KPI_CONTROL_TOTALS_SQL = with_silver(
    """
SELECT (SELECT count(*) FROM flags)::BIGINT AS fact_rows,
       (SELECT sum(total_visits) FROM kpi)::BIGINT AS kpi_visits,
       (SELECT count(*) FROM kpi)::BIGINT AS kpi_rows,
       (SELECT count(*) FILTER (WHERE days_since_last_visit IS NULL) FROM flags)::BIGINT AS null_gaps,
       (SELECT count(*) FILTER (WHERE days_since_last_visit < 0) FROM flags)::BIGINT AS negative_gaps,
       (SELECT count(*) FILTER (WHERE days_since_last_visit = 0) FROM flags)::BIGINT AS gap_0,
       (SELECT count(*) FILTER (WHERE days_since_last_visit = 30) FROM flags)::BIGINT AS gap_30,
       (SELECT count(*) FILTER (WHERE days_since_last_visit = 31) FROM flags)::BIGINT AS gap_31,
       (SELECT sum(is_readmission_30d) FROM flags)::BIGINT AS readmissions,
       (SELECT CAST(sum(cost) AS DECIMAL(28,2)) FROM flags) AS total_cost
"""
)

HOSPITAL_QUARTER_KPI_TREND_SQL = with_silver(
    f"""
, q AS (SELECT hospital_id, CAST(date_trunc('quarter', admission_date) AS DATE) AS quarter_start, count(*)::BIGINT AS visits,
               sum(is_readmission_30d)::BIGINT AS readmissions, {_RATE} AS readmission_rate
        FROM flagged WHERE hospital_id IS NOT NULL AND admission_date IS NOT NULL GROUP BY ALL)
SELECT hospital_id, quarter_start, visits, readmissions, readmission_rate,
       CASE WHEN lag(quarter_start) OVER w = quarter_start - INTERVAL 3 MONTH THEN lag(readmission_rate) OVER w END AS previous_rate,
       CASE WHEN lag(quarter_start) OVER w = quarter_start - INTERVAL 3 MONTH THEN readmission_rate - lag(readmission_rate) OVER w END AS rate_change
FROM q WINDOW w AS (PARTITION BY hospital_id ORDER BY quarter_start)
"""
)

PATIENT_VISIT_TIMELINE_SQL = with_silver(
    """
SELECT patient_id, count(*)::BIGINT AS visits, list(visit_id ORDER BY position) AS visit_ids,
       list(days_since_last_visit ORDER BY position) AS gaps, sum(is_readmission_30d)::BIGINT AS readmissions
FROM flagged WHERE patient_id IS NOT NULL GROUP BY patient_id
"""
)

_CATEGORY_OF = {word: name for name, words in CATEGORY_WORDS.items() for word in words}
_WORD = r"regexp_extract(lower(diagnosis_desc), '(^|[^\p{L}])(" + "|".join(_CATEGORY_OF) + r")($|[^\p{L}])', 2)"
_CATEGORY = f"CASE {_WORD} " + " ".join(f"WHEN '{word}' THEN '{name}'" for word, name in _CATEGORY_OF.items()) + " ELSE 'Other' END"

READMISSIONS_BY_DIAGNOSIS_CATEGORY_SQL = with_silver(
    f"SELECT {_CATEGORY} AS diagnosis_category, sum(is_readmission_30d)::BIGINT AS readm FROM flagged GROUP BY 1"
)
