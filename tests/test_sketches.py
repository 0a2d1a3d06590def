"""Approximate jobs within their allowed error, against exact answers in SQL."""

import math

from tests.compare import duck
from wardline.plans import sketches
from wardline.plans.sql_common import with_silver


def test_distinct_patients_estimate(spark, small_folder):
    got = {r.hospital_id: (r.visits, r.patients_estimate) for r in sketches.approx_distinct_patients_per_hospital(spark, small_folder).collect()}
    exact = duck(small_folder).execute(
        with_silver("SELECT hospital_id, count(*) AS v, count(DISTINCT patient_id) AS p FROM fact GROUP BY 1")
    ).fetchall()
    assert len(got) == len(exact)
    for h, v, p in exact:
        visits, est = got[h]
        assert visits == v and est >= 0 and abs(est - p) <= 0.05 * p + 2


def test_cost_quantiles_within_rank_error(spark, small_folder):
    got = sketches.approx_cost_quantiles_by_diagnosis(spark, small_folder).collect()
    con = duck(small_folder)
    costs = {}
    for desc, cost in con.execute(with_silver("SELECT diagnosis_desc, CAST(cost AS DOUBLE) FROM fact WHERE cost IS NOT NULL")).fetchall():
        costs.setdefault(desc, []).append(cost)
    assert len(got) == len(costs)
    for r in got:
        values = sorted(costs[r.diagnosis_desc])
        n = len(values)
        assert r.visits == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_respect_thresholds(spark, small_folder):
    got = {(r.hospital_id, r.diagnosis_desc): r.visits_estimate for r in sketches.approx_top_diagnoses_per_hospital(spark, small_folder).collect()}
    rows = duck(small_folder).execute(
        with_silver(
            "SELECT hospital_id, diagnosis_desc, count(*) AS c, sum(count(*)) OVER (PARTITION BY hospital_id) AS n "
            "FROM fact WHERE hospital_id IS NOT NULL AND diagnosis_desc IS NOT NULL GROUP BY 1, 2"
        )
    ).fetchall()
    for h, d, c, n in rows:
        if c >= 0.05 * n:
            assert abs(got[(h, d)] - c) <= 0.005 * n
        if c < 0.04 * n:
            assert (h, d) not in got


def test_sample_is_reproducible_and_sized(spark, small_folder):
    a = sorted(r.visit_id for r in sketches.stratified_visit_sample(spark, small_folder, fraction=0.2, seed=5).collect())
    b = sorted(r.visit_id for r in sketches.stratified_visit_sample(spark, small_folder, fraction=0.2, seed=5).collect())
    c = sorted(r.visit_id for r in sketches.stratified_visit_sample(spark, small_folder, fraction=0.2, seed=6).collect())
    n = duck(small_folder).execute(with_silver("SELECT count(*) FROM fact WHERE visit_id IS NOT NULL")).fetchall()[0][0]
    assert a == b and a != c
    assert len(set(a)) == len(a)
    assert abs(len(a) - 0.2 * n) <= 4 * math.sqrt(0.2 * n * 0.8)
