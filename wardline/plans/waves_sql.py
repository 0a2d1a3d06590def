"""Equivalent SQL (DuckDB) for the before-and-after wave comparisons."""

from wardline.plans.sql_common import with_silver

_BEFORE = "f.landing_day < DATE '2025-01-01'"
_KEYS = ["hospital_id", "hospital_name", "diagnosis_desc"]
_ON = " AND ".join(f"a.{k} IS NOT DISTINCT FROM b.{k}" for k in _KEYS)

KPI_CHANGE_BETWEEN_WAVES_SQL = f"""
SELECT {", ".join(f"coalesce(a.{k}, b.{k}) AS {k}" for k in _KEYS)},
       coalesce(b.total_visits, 0)::BIGINT AS visits_before, coalesce(a.total_visits, 0)::BIGINT AS visits_after,
       b.readmission_rate AS rate_before, a.readmission_rate AS rate_after,
       (coalesce(a.total_readmissions, 0) - coalesce(b.total_readmissions, 0))::BIGINT AS readmissions_delta
FROM ({with_silver("SELECT * FROM kpi", _BEFORE)}) b
FULL OUTER JOIN ({with_silver("SELECT * FROM kpi")}) a ON {_ON}
"""

LATE_VISIT_REFLAG_SQL = f"""
SELECT a.visit_id, a.patient_id, b.is_readmission_30d AS flag_before, a.is_readmission_30d AS flag_after,
       b.days_since_last_visit AS gap_before, a.days_since_last_visit AS gap_after
FROM ({with_silver("SELECT * FROM flags WHERE visit_id IS NOT NULL", _BEFORE)}) b
JOIN ({with_silver("SELECT * FROM flags WHERE visit_id IS NOT NULL")}) a USING (visit_id)
WHERE a.is_readmission_30d <> b.is_readmission_30d OR a.days_since_last_visit IS DISTINCT FROM b.days_since_last_visit
"""
