"""Readmission flags and KPIs on a twelve-visit fixture of edge cases.

Hospitals, diagnoses and visits are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest

from wardline.operators.enrich import enrich_visits
from wardline.operators.readmission import flag_readmissions
from wardline.schemas import DIAGNOSIS_DIM_SCHEMA, HOSPITAL_DIM_SCHEMA, PATIENT_DIM_SCHEMA

D = dt.date.fromisoformat

VISITS = [
    # visit, patient, hospital, admitted, discharged, code, cost, expected gap, expected flag
    ("e01", "a", "h1", "2024-01-01", "2024-01-10", "d1", "100", None, 0),
    ("e02", "a", "h1", "2024-02-09", "2024-02-10", "d1", "200", 30, 1),
    ("e03", "a", "h1", "2024-03-12", "2024-03-13", "d1", None, 31, 0),
    ("e04", "b", "h1", "2024-01-01", "2024-03-01", "d2", "500", None, 0),
    ("e05", "b", "h2", "2024-01-05", "2024-01-06", "d1", "50", -56, 1),
    ("e06", "b", "h2", "2024-03-02", "2024-03-03", "d1", "70", 56, 0),
    ("e07", "c", "h2", "2024-05-01", None, "d2", "10", None, 0),
    ("e08", "c", "h2", "2024-05-03", "2024-05-04", "d2", "30", None, 0),
    ("e09", "d", "h9", "2024-06-01", "2024-06-01", "d9", "5", None, 0),
    ("e10", "d", "h9", "2024-06-01", "2024-06-02", "d9", "15", 0, 1),
    ("e11", None, "h1", "2024-07-01", "2024-07-02", "d3", "40", None, 0),
    ("e12", None, "h1", "2024-07-04", "2024-07-05", "d3", "60", 2, 1),
]


@pytest.fixture()
def fact(spark):
    visits = spark.createDataFrame(
        [
            (v, p, h, D(a), D(d) if d else None, c, Decimal(cost) if cost else None)
            for v, p, h, a, d, c, cost, _, _ in VISITS
        ],
        "visit_id string, patient_id string, hospital_id string, admission_date date, discharge_date date, "
        "diagnosis_code string, cost decimal(18,2)",
    )
    patients = spark.createDataFrame([], PATIENT_DIM_SCHEMA)
    hospitals = spark.createDataFrame([("h1", "North", None, None), ("h2", "South", None, None)], HOSPITAL_DIM_SCHEMA)
    diagnoses = spark.createDataFrame([("d1", "Flu"), ("d2", "Angina"), ("d3", "Angina")], DIAGNOSIS_DIM_SCHEMA)
    return enrich_visits(visits, patients, hospitals, diagnoses)


def test_flags(fact):
    got = {r.visit_id: (r.days_since_last_visit, r.is_readmission_30d) for r in flag_readmissions(fact).collect()}
    assert got == {v[0]: (v[7], v[8]) for v in VISITS}


def test_flags_do_not_depend_on_chunking(fact):
    """Many chunks split sequences across tasks; results stay the same."""
    from wardline.operators.sequence import sequence_scan

    order = ["admission_date", "discharge_date", "visit_id"]
    few = sequence_scan(fact, "patient_id", order, lag=["discharge_date"], chunks=1, hot_rows=0)
    many = sequence_scan(fact, "patient_id", order, lag=["discharge_date"], chunks=7, hot_rows=0)
    assert _pairs(few) == _pairs(many)


def _pairs(df):
    return sorted((r.visit_id, r.prev_discharge_date) for r in df.collect())
