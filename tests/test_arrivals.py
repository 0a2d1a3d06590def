"""Waiting visits, open-stay alerts and as-of joins on made-up rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from wardline.operators import sequence
from wardline.operators.asof import as_of_join
from wardline.plans.analytics import diagnosis_category
from wardline.sources.tables import Feeds

DAY = dt.date(2024, 1, 1)
VISIT = "visit_id string, patient_id string, hospital_id string, admission_date string, discharge_date string, diagnosis_code string, cost string, src_file string, src_line int"


def _file(feed, day):
    return f"landing/{feed}/{feed}_{DAY + dt.timedelta(days=day):%Y%m%d}_p0.csv"


def _feeds(spark, visits, patients):
    """Feeds of (day landed, values...) rows; one hospital and one diagnosis land on the first day."""
    from wardline.sources.landing import FEED_COLUMNS

    names = {_file("visit", v[0]) for v in visits} | {_file("patient", p[0]) for p in patients} | {_file("hospital", 0), _file("diagnosis", 0)}
    files = [(n, n.split("/")[1], ",".join(FEED_COLUMNS[n.split("/")[1]]), None) for n in names]
    return Feeds(
        visit=spark.createDataFrame([(v, p, h, a, d, "D1", "1", _file("visit", day), n) for n, (day, v, p, h, a, d) in enumerate(visits)], VISIT),
        patient=spark.createDataFrame([(p, "A", "B", "F", None, city, _file("patient", day), 2) for day, p, city in patients], "patient_id string, first_name string, last_name string, gender string, dob string, city string, src_file string, src_line int"),
        hospital=spark.createDataFrame([("H1", "North", "Oslo", "9", _file("hospital", 0), 2)], "hospital_id string, hospital_name string, city string, bed_count string, src_file string, src_line int"),
        diagnosis=spark.createDataFrame([("D1", "Renal", _file("diagnosis", 0), 2)], "diagnosis_code string, diagnosis_desc string, src_file string, src_line int"),
        landed_files=spark.createDataFrame(files, "file_name string, feed string, header_line string, modified_at timestamp"),
    )


def _day(n):
    return DAY + dt.timedelta(days=n)


@pytest.mark.parametrize("hot", [1_000_000, 5])
def test_as_of_join_matches_a_plain_search(spark, monkeypatch, hot):
    monkeypatch.setattr(sequence, "HOT_ROWS", hot)
    draw = random.Random(8)
    key = lambda: draw.choice(["hot", "hot", "a", "b", "c", None])
    versions = []
    for k in ["hot", "a", "b"]:
        times = sorted(draw.randrange(20) for _ in range(6))
        versions += [(k, t, n + 1, f"{k}{n}") for n, t in enumerate(times)]
    rows = [(i, key(), draw.choice([None, *range(-2, 25)])) for i in range(200)]
    left = spark.createDataFrame(rows, "id int, k string, t int")
    right = spark.createDataFrame([*versions, (None, 1, 1, "x")], "k string, since int, n int, value string")
    got = {r.id: (r.k, r.t, r.n, r.value) for r in as_of_join(left, right, "k", "t", "since", "n", ["value"]).collect()}
    want = {}
    for i, k, t in rows:
        held = [v for v in versions if v[0] == k and t is not None and v[1] <= t]
        want[i] = (k, t, *(held[-1][2:] if held else (None, None)))
    assert got == want


def test_diagnosis_categories(spark):
    texts = {
        "Acute RENAL failure": "Nephrology", "adrenal": "Endocrinology", "renal2 pain": "Nephrology", "renally": "Other", "érenal": "Other",
        "urinary and cardiac": "Urology", "otic": "Otology", "": "Other", None: "Other", "nototic, then otic": "Otology",
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", diagnosis_category(F.col("t")).alias("c"))
    assert {r.t: r.c for r in rows.collect()} == texts
    own = rows.select(diagnosis_category(F.lit("C++ pain"), {"Software": ["c++"]}).alias("c")).first()
    assert own.c == "Software"
