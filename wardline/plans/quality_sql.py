"""Equivalent SQL (DuckDB) for the data-quality and landing reports."""

from wardline.plans.sql_common import with_silver
from wardline.sources.landing import FEED_COLUMNS, FEED_TABLES

REJECTED_LANDING_FILES_SQL = with_silver("SELECT file_name, feed, header_line, modified_at FROM files WHERE NOT accepted")

BACKDATED_LANDING_FILES_SQL = with_silver(
    """
SELECT file_name, feed, modified_at, newest_earlier_at,
       CAST(floor((epoch_us(newest_earlier_at) - epoch_us(modified_at)) / 3600000000) AS BIGINT) AS hours_older
FROM (SELECT *, max(modified_at) OVER (PARTITION BY feed ORDER BY landing_day, file_name
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_earlier_at FROM files)
WHERE epoch_us(newest_earlier_at) - epoch_us(modified_at) > 168 * 3600000000
"""
)

MALFORMED_VISIT_LINES_SQL = "SELECT src_file, src_line, visit_id, extra_fields FROM visit_feed WHERE extra_fields IS NOT NULL"

_ALL_LINES = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, src_file, src_line, {cols[0]} AS key FROM {FEED_TABLES[feed]}"
    for feed, cols in FEED_COLUMNS.items()
)

LANDING_FILE_AUDIT_SQL = with_silver(
    f"""
, all_lines AS ({_ALL_LINES}),
per_key AS (SELECT feed, src_file, key, count(*) AS n FROM all_lines WHERE key IS NOT NULL GROUP BY ALL),
counts AS (SELECT feed, src_file, count(*) AS data_lines, count(*) FILTER (WHERE key IS NULL) AS null_key_lines FROM all_lines GROUP BY ALL),
repeats AS (SELECT feed, src_file, sum(n - 1) AS repeated_key_lines FROM per_key GROUP BY ALL)
SELECT f.file_name, f.feed, f.accepted, coalesce(c.data_lines, 0)::BIGINT AS data_lines,
       coalesce(c.null_key_lines, 0)::BIGINT AS null_key_lines, coalesce(r.repeated_key_lines, 0)::BIGINT AS repeated_key_lines
FROM files f
LEFT JOIN counts c ON c.feed = f.feed AND c.src_file = f.file_name
LEFT JOIN repeats r ON r.feed = f.feed AND r.src_file = f.file_name
"""
)

_PROFILE_PARTS = []
for _feed, _table in FEED_TABLES.items():
    _cols = FEED_COLUMNS[_feed] + (["extra_fields"] if _feed == "visit" else [])
    for _c in _cols:
        _PROFILE_PARTS.append(
            f"SELECT '{_table}' AS feed_table, '{_c}' AS column_name, count(*)::BIGINT AS lines, "
            f"count(*) FILTER (WHERE {_c} IS NULL)::BIGINT AS nulls, "
            f"count(*) FILTER (WHERE {_c} IS NOT NULL AND trim({_c}, ' ' || chr(9) || chr(13) || chr(10)) = '')::BIGINT AS blanks, "
            f"count(DISTINCT {_c})::BIGINT AS distinct_values FROM {_table}"
        )
FEED_NULL_PROFILE_SQL = "\nUNION ALL\n".join(_PROFILE_PARTS)

_VISIT_OTHERS = [c for c in FEED_COLUMNS["visit"] if c != "visit_id"]
_PACK = "struct_pack(" + ", ".join(_VISIT_OTHERS) + ")"

REPEATED_VISIT_IDS_IN_FILE_SQL = f"""
SELECT src_file, visit_id, count(*)::BIGINT AS lines, count(DISTINCT {_PACK})::BIGINT AS versions,
       min(src_line) AS first_line, max(src_line) AS last_line
FROM visit_feed WHERE visit_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
"""

LANDING_VOLUME_BY_DAY_SQL = with_silver(
    f"""
, all_lines AS ({_ALL_LINES}),
per_file AS (SELECT feed, src_file, count(*) AS n FROM all_lines GROUP BY ALL),
back AS (SELECT file_name FROM (
  SELECT *, max(modified_at) OVER (PARTITION BY feed ORDER BY landing_day, file_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM files) WHERE epoch_us(newest) - epoch_us(modified_at) > 168 * 3600000000)
SELECT f.feed, f.landing_day, count(*)::BIGINT AS files, coalesce(sum(p.n), 0)::BIGINT AS lines,
       count(*) FILTER (WHERE NOT f.accepted)::BIGINT AS rejected_files,
       count(*) FILTER (WHERE f.file_name IN (SELECT file_name FROM back))::BIGINT AS backdated_files
FROM files f LEFT JOIN per_file p ON p.feed = f.feed AND p.src_file = f.file_name
GROUP BY f.feed, f.landing_day
"""
)

_DATE = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
_MONEY_OK = r"regexp_full_match(cost, '-?[0-9]+(\.[0-9]{1,2})?')"

VISIT_QUARANTINE_SQL = with_silver(
    f"""
SELECT src_file, src_line, visit_id, reasons FROM (
  SELECT src_file, src_line, visit_id, list_sort(list_filter([
    CASE WHEN visit_id IS NULL THEN 'null_visit_id' END,
    CASE WHEN patient_id IS NULL THEN 'null_patient_id' END,
    CASE WHEN adm IS NULL THEN 'bad_admission_date' END,
    CASE WHEN discharge_date IS NOT NULL AND dis IS NULL THEN 'bad_discharge_date' END,
    CASE WHEN adm IS NOT NULL AND dis IS NOT NULL AND dis < adm THEN 'discharge_before_admission' END,
    CASE WHEN cost IS NOT NULL AND NOT {_MONEY_OK} THEN 'bad_cost' END,
    CASE WHEN {_MONEY_OK} AND TRY_CAST(cost AS DECIMAL(18,2)) < 0 THEN 'negative_cost' END,
    CASE WHEN extra_fields IS NOT NULL THEN 'extra_fields' END], lambda x: x IS NOT NULL)) AS reasons
  FROM (SELECT *, {_DATE.format(c="admission_date")} AS adm, {_DATE.format(c="discharge_date")} AS dis FROM acc_visit))
WHERE len(reasons) > 0
"""
)

_CHANGED = ", ".join(
    f"CASE WHEN count(DISTINCT struct_pack({c})) >= 2 THEN '{c}' END" for c in sorted(_VISIT_OTHERS)
)

VISIT_CORRECTIONS_REPORT_SQL = with_silver(
    f"""
SELECT visit_id, count(DISTINCT {_PACK})::BIGINT AS versions,
       list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed_fields,
       min(landing_day) AS first_landing, max(landing_day) AS last_landing
FROM acc_visit WHERE visit_id IS NOT NULL GROUP BY visit_id HAVING count(DISTINCT {_PACK}) >= 2
"""
)

ORPHAN_VISITS_SQL = with_silver(
    """
SELECT visit_id, 'patient' AS dimension, patient_id AS key_value FROM fact
WHERE visit_id IS NOT NULL AND patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM acc_patient WHERE patient_id IS NOT NULL)
UNION ALL
SELECT visit_id, 'hospital', hospital_id FROM fact
WHERE visit_id IS NOT NULL AND hospital_id IS NOT NULL AND hospital_id NOT IN (SELECT hospital_id FROM acc_hospital WHERE hospital_id IS NOT NULL)
UNION ALL
SELECT visit_id, 'diagnosis', diagnosis_code FROM fact
WHERE visit_id IS NOT NULL AND diagnosis_code IS NOT NULL AND diagnosis_code NOT IN (SELECT diagnosis_code FROM acc_diagnosis WHERE diagnosis_code IS NOT NULL)
"""
)

LATE_DIMENSION_BACKFILL_SQL = with_silver(
    """
, v AS (SELECT * FROM cur_visit WHERE visit_id IS NOT NULL)
SELECT v.visit_id, 'patient' AS dimension, v.patient_id AS key_value, v.landing_day AS visit_landing, d.first_day AS dimension_landing
FROM v JOIN (SELECT patient_id, min(landing_day) AS first_day FROM acc_patient GROUP BY 1) d ON v.patient_id = d.patient_id
WHERE d.first_day > v.landing_day
UNION ALL
SELECT v.visit_id, 'hospital', v.hospital_id, v.landing_day, d.first_day
FROM v JOIN (SELECT hospital_id, min(landing_day) AS first_day FROM acc_hospital GROUP BY 1) d ON v.hospital_id = d.hospital_id
WHERE d.first_day > v.landing_day
UNION ALL
SELECT v.visit_id, 'diagnosis', v.diagnosis_code, v.landing_day, d.first_day
FROM v JOIN (SELECT diagnosis_code, min(landing_day) AS first_day FROM acc_diagnosis GROUP BY 1) d ON v.diagnosis_code = d.diagnosis_code
WHERE d.first_day > v.landing_day
"""
)
