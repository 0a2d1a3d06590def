"""A wave of visits applied to stored tables. All ids and names are made up for the test."""

import os

from wardline.operators.readmission import FLAG_COLUMNS, FLAG_INPUTS, flag_readmissions
from wardline.plans.waves import _costed_kpis, apply_wave

VISITS = "visit_id string, patient_id string, hospital_id string, hospital_name string, diagnosis_desc string, admission_date string, discharge_date string, cost decimal(18,2)"


def _visits(spark, *rows):
    rows = spark.createDataFrame([(v, p, h, h, "flu", a, d, None) for v, p, h, a, d in rows], VISITS)
    return rows.withColumns({c: rows[c].cast("date") for c in ("admission_date", "discharge_date")}).select(*FLAG_INPUTS)


def _rows(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


def test_waves_rewrite_only_what_they_touch(spark, scratch):
    fact = _visits(
        spark,
        ("a", "p1", "h1", "2024-01-01", "2024-01-02"),
        ("b", "p1", "h1", "2024-03-10", "2024-03-12"),
        ("c", "p2", "h2", "2024-01-01", "2024-01-02"),
        ("d", "p3", "h3", "2024-01-01", "2024-01-02"),
        (None, None, "h2", "2024-01-01", "2024-01-02"),
    )
    flags = flag_readmissions(fact).select(*FLAG_COLUMNS)
    kpi = _costed_kpis(flags)
    # A late visit makes b a readmission; d moves to another patient and hospital, so h3 is left without visits.
    first = _visits(spark, ("e", "p1", "h1", "2024-03-01", "2024-03-02"), ("d", "p4", "h1", "2024-01-01", "2024-01-02"))
    fact, flags, kpi = apply_wave(fact, flags, kpi, first, f"{scratch}/1")
    assert {r.patient_id for r in spark.read.parquet(f"{scratch}/1/flags").collect()} == {"p1", "p4"}
    assert [r.hospital_id for r in spark.read.parquet(f"{scratch}/1/kpis").collect()] == ["h1"]
    second = _visits(spark, ("f", "p4", "h3", "2024-01-09", None), (None, None, "h2", "2024-01-05", None))
    fact, flags, kpi = apply_wave(fact, flags, kpi, second, f"{scratch}/2")
    assert fact.count() == 8 and os.path.isdir(f"{scratch}/2/visits")
    anew = flag_readmissions(fact).select(*FLAG_COLUMNS)
    assert _rows(flags) == _rows(anew)
    assert _rows(kpi) == _rows(_costed_kpis(anew).select(*kpi.columns))
