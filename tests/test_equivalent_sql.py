"""Jobs compared with their equivalent SQL on the smallest landed tables."""

import pytest

from tests.compare import assert_same
from wardline.plans import (
    gold,
    gold_sql,
    loads,
    silver,
)

CASES = [
    ("visit_enrichment_rebuild", silver.visit_enrichment_rebuild, gold_sql.VISIT_ENRICHMENT_REBUILD_SQL, None),
    ("visit_latest_version", silver.visit_latest_version, gold_sql.VISIT_LATEST_VERSION_SQL, None),
    ("visit_typed_lenient", silver.visit_typed_lenient, gold_sql.VISIT_TYPED_LENIENT_SQL, None),
    ("patient_name_digest", silver.patient_name_digest, gold_sql.PATIENT_NAME_DIGEST_SQL, None),
    ("readmission_flags", gold.readmission_flags, gold_sql.READMISSION_FLAGS_SQL, None),
    ("hospital_disease_kpi", gold.hospital_disease_kpi, gold_sql.HOSPITAL_DISEASE_KPI_SQL, None),
    ("hospital_readmission_kpi", gold.hospital_readmission_kpi, gold_sql.HOSPITAL_READMISSION_KPI_SQL, None),
    ("bi_readmission_rate_ranking", gold.bi_readmission_rate_ranking, gold_sql.BI_READMISSION_RATE_RANKING_SQL, "readmission_rate"),
    ("bi_readmissions_by_diagnosis", gold.bi_readmissions_by_diagnosis, gold_sql.BI_READMISSIONS_BY_DIAGNOSIS_SQL, "readm"),
    ("bi_worst_hospitals_for_diagnosis", gold.bi_worst_hospitals_for_diagnosis, gold_sql.BI_WORST_HOSPITALS_FOR_DIAGNOSIS_SQL, "readmission_rate"),
    ("bi_cost_ranking", gold.bi_cost_ranking, gold_sql.BI_COST_RANKING_SQL, "total_cost"),
]


@pytest.mark.parametrize("name,job,sql,ordered_by", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, small_folder, name, job, sql, ordered_by):
    assert assert_same(job(spark, small_folder), sql, small_folder, ordered_by=ordered_by) > 0


def _paired(jobs, statements):
    """(name, job, sql) for every NAME_SQL constant with a job function of the same name."""
    out = []
    for const in sorted(n for n in dir(statements) if n.endswith("_SQL")):
        name = const[: -len("_SQL")].lower()
        if hasattr(jobs, name):
            out.append((name, getattr(jobs, name), getattr(statements, const)))
    return out
