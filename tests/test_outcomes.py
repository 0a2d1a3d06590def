"""Occupancy and readmission outcomes on hand-written visits with hand-checked results."""

from datetime import date
from decimal import Decimal

import pytest

from wardline.plans.analytics import occupied_beds
from wardline.plans.outcomes import cost_impact, excess_readmissions, return_curve


def test_occupied_beds(spark):
    day = lambda n: date(2024, 1, n)
    stays = [
        ("H1", 4, day(1), day(3)),  # takes days 1 and 2
        ("H1", 4, day(2), day(2)),  # same day: day 2
        ("H1", 4, day(3), None),  # open: from day 3 to the end
        ("H1", 4, day(4), day(1)),  # discharged before admission: no bed
        ("H2", None, day(4), day(9)),  # lasts beyond the calendar
        (None, 4, day(1), day(3)),
    ]
    fact = spark.createDataFrame(stays, "hospital_id string, bed_count int, admission_date date, discharge_date date")
    got = {(r.hospital_id, r.day.day): (r.occupied, r.occupancy) for r in occupied_beds(fact, "2024-01-01", "2024-01-05").collect()}
    assert got == {
        ("H1", 1): (1, 0.25), ("H1", 2): (2, 0.5), ("H1", 3): (1, 0.25), ("H1", 4): (1, 0.25), ("H1", 5): (1, 0.25),
        ("H2", 4): (1, None), ("H2", 5): (1, None),
    }


def test_cost_impact(spark):
    rows = [
        ("H1", "a", Decimal("100.00"), 0), ("H2", "a", Decimal("200.00"), 0), ("H2", "a", None, 0),
        ("H1", "a", Decimal("180.00"), 1), ("H1", "a", None, 1), ("H1", "b", Decimal("50.00"), 1),
        (None, None, Decimal("-10.00"), 1), ("H3", None, Decimal("30.00"), 0),
    ]
    flags = spark.createDataFrame(rows, "hospital_id string, diagnosis_desc string, cost decimal(12,2), is_readmission_30d int")
    got = {r[0]: tuple(r[1:]) for r in cost_impact(flags).collect()}
    assert got == {"H1": (3, 1, Decimal("180.00"), 150.0, 30.0), None: (1, 1, Decimal("-10.00"), 30.0, -40.0)}


def test_excess_readmissions(spark):
    rows = [("H1", "a", 1), ("H1", "a", 0), ("H2", "a", 0), ("H2", "a", 0), ("H2", None, 0)]
    got = {r[0]: tuple(r[1:]) for r in excess_readmissions(spark.createDataFrame(rows, "hospital_id string, diagnosis_desc string, is_readmission_30d int")).collect()}
    assert got == {"H1": (2, 1, 0.5, 2.0, 0.816), "H2": (3, 0, 0.5, 0.0, -0.816)}


def test_return_curve(spark):
    rows = [("a", 0, True), ("a", 2, True), ("a", 2, False), ("a", 5, True), ("b", 3, False)]
    got = [tuple(r) for r in return_curve(spark.createDataFrame(rows, "diagnosis_desc string, days int, returned boolean")).orderBy("day").collect()]
    assert [r[:4] for r in got] == [("a", 0, 4, 1), ("a", 2, 3, 1), ("a", 5, 1, 1)]
    assert [r[4] for r in got] == pytest.approx([0.75, 0.5, 0.0])
