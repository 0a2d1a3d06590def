"""Equivalent SQL (DuckDB dialect) for the delivery jobs."""

from wardline.plans.sql_common import SILVER_CTES, with_silver

_REPORT = """
line AS (SELECT 'visit' AS feed, src_file FROM visit_feed UNION ALL SELECT 'patient', src_file FROM patient_feed
         UNION ALL SELECT 'hospital', src_file FROM hospital_feed UNION ALL SELECT 'diagnosis', src_file FROM diagnosis_feed),
landed AS (SELECT f.*, (SELECT count(*) FROM line WHERE src_file = file_name AND line.feed = f.feed) AS lines FROM files f),
report AS (SELECT coalesce(l.file_name, m.file_name) AS file_name, CASE WHEN l.file_name IS NOT NULL THEN l.feed ELSE m.feed END AS feed,
                  declared_lines::BIGINT AS declared_lines, lines::BIGINT AS landed_lines,
                  CASE WHEN l.file_name IS NULL THEN 'missing' WHEN NOT accepted THEN 'refused' WHEN m.file_name IS NULL THEN 'unannounced'
                       WHEN declared_lines IS NULL THEN 'uncounted' WHEN lines < declared_lines THEN 'short'
                       WHEN lines > declared_lines THEN 'long' ELSE 'complete' END AS status
           FROM landed l FULL JOIN delivery_manifest m ON l.file_name = m.file_name)
"""

DELIVERY_RECONCILIATION_SQL = with_silver(f", {_REPORT} SELECT * FROM report")


def _without(files: str) -> str:
    """The shared CTEs once more, under names that start with ``kept_``, without some files."""
    names = ["files", "acc_visit", "acc_patient", "acc_hospital", "acc_diagnosis", "dim_p", "dim_h", "dim_d", "cur_visit", "fact"]
    ctes = SILVER_CTES[: SILVER_CTES.index("flags AS (")].strip().rstrip(",")
    ctes = ctes.replace("FROM landed_files", f"FROM landed_files WHERE file_name NOT IN ({files})")
    for name in names:
        for before, after in ((f"{name} AS (", f"kept_{name} AS ("), (f"FROM {name}", f"FROM kept_{name}"), (f"JOIN {name} ", f"JOIN kept_{name} ")):
            ctes = ctes.replace(before, after)
    return ctes


_FIELDS = """admission_date bed_count cost diagnosis_code diagnosis_desc discharge_date dob first_name gender hospital_city hospital_id
hospital_name last_name patient_city patient_first_last_name_masked patient_id""".split()
_DIFFERING = ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in _FIELDS)

WITHDRAWN_FILE_ROLLBACK_SQL = with_silver(
    f"""
, {_REPORT}, {_without("SELECT file_name FROM report WHERE status = 'short'")},
compared AS (SELECT o.visit_id, n.visit_id IS NULL AS gone, list_filter([{_DIFFERING}], lambda c: c IS NOT NULL) AS fields
             FROM fact o LEFT JOIN kept_fact n ON o.visit_id = n.visit_id WHERE o.visit_id IS NOT NULL)
SELECT visit_id, CASE WHEN gone THEN 'removed' ELSE 'changed' END AS change, CASE WHEN NOT gone THEN fields END AS changed_fields
FROM compared WHERE gone OR len(fields) > 0
"""
)
