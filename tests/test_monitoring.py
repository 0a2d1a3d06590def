"""Monthly monitoring, care pathways and stored layouts against plain versions. All visits are made up for the tests."""

import datetime as dt
import itertools
import random
from collections import defaultdict
from fractions import Fraction

from tests.compare import duck
from wardline.plans import layout, monitoring, pathways, sketches
from wardline.plans.sql_common import with_silver

START = dt.date(2023, 1, 1)


def _month(n):
    return dt.date(2022 + n // 12, n % 12 + 1, 1)


def _replay(months):
    """The control chart, month by month with exact fractions."""
    base = [(n, r) for m, n, r in months if m < START]
    rows, flagged = sum(n for n, _ in base), sum(r for _, r in base)
    if rows < 30:
        return None
    of_month, total, began = {m: (n, r) for m, n, r in months}, Fraction(0), START
    for i in range(12, 48):
        n, r = of_month.get(_month(i), (0, 0))
        total = max(Fraction(0), total + r - Fraction(12, 10) * Fraction(flagged, rows) * n)
        if total >= 10:
            return flagged / rows, began, _month(i), float(total)
        if total == 0:
            began = _month(i + 1)
    return None


def test_rises_equal_a_replay(spark):
    draw, rows, want = random.Random(3), [], {}
    for h in range(60):
        risen = draw.randrange(12, 48)
        months = []
        for i in range(48):
            n = draw.choice([0, 5, 20, 40]) if h else 1
            share = 0.2 if i < risen or h % 3 == 0 else 0.5
            if n:
                months.append((_month(i), n, 0 if h == 1 and i < 12 else sum(draw.random() < share for _ in range(n))))
        rows += [(f"H{h}", *m) for m in months]
        want[f"H{h}"] = _replay(months)
    df = spark.createDataFrame(rows, "hospital_id string, month date, rows long, flagged long")
    got = {r.hospital_id: tuple(r)[1:] for r in monitoring.lasting_rises(df, START, 20, 10, 30).collect()}
    want = {h: w for h, w in want.items() if w}
    assert got.keys() == want.keys() and len(got) > 30
    for h, (rate, began, alarm, excess) in want.items():
        assert got[h][1:3] == (began, alarm) and abs(got[h][0] - rate) < 1e-12 and abs(got[h][3] - excess) < 1e-9


def test_pathways_equal_all_subsequences(spark):
    draw = random.Random(5)
    histories = {f"P{p}": [draw.choice("abcd") for _ in range(draw.randrange(1, 7))] for p in range(140)}
    day = dt.date(2024, 1, 1)
    rows = [(p, day + dt.timedelta(i), None, f"V{i}", d) for p, h in histories.items() for i, d in enumerate(h)]
    draw.shuffle(rows)
    visits = spark.createDataFrame(rows, "patient_id string, admission_date date, discharge_date date, visit_id string, diagnosis_desc string")
    followed = defaultdict(int)
    for h in histories.values():
        for pathway in {s for n in range(2, len(h) + 1) for s in itertools.combinations(h, n)}:
            followed[pathway] += 1
    # 5% of 140 patients are exactly 7.
    for share, fewest, least in (("0.05", 1, 7), ("0.01", 10, 10)):
        got = {tuple(r.pathway): r.patients for r in pathways.frequent_pathways(visits, share, fewest).collect()}
        assert got == {k: n for k, n in followed.items() if n >= least}
    assert pathways.frequent_pathways(visits.limit(0)).count() == 0


def test_reading_visits_by_patient_moves_no_data(spark, small_folder, scratch):
    df = layout.visits_stored_by_patient(spark, small_folder, location=scratch)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Bucketed: true" in plan
    want = duck(small_folder).execute(
        with_silver(
            """SELECT patient_id, visit_id, position, days_since_last_visit, patient_city FROM flagged
               WHERE patient_id IS NOT NULL ORDER BY ALL"""
        )
    ).fetchall()
    got = [(r.patient_id, r.visit_id, r.visit_no, r.days_since_last_visit, r.city) for r in df.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_patients_of_periods_within_allowed_error(spark, small_folder):
    got = {tuple(r)[:3]: r.patients_estimate for r in sketches.active_patients_by_period(spark, small_folder).collect()}
    exact = duck(small_folder).execute(
        with_silver(
            """, ends AS (SELECT CAST(unnest(range(DATE '2021-01-01', DATE '2026-01-01', INTERVAL 1 MONTH)) AS DATE) AS m),
            period AS (SELECT CAST(m - INTERVAL 11 MONTH AS DATE) AS a, last_day(m) AS b FROM ends)
            SELECT a, b, hospital_id, count(DISTINCT patient_id) FROM period JOIN fact ON admission_date BETWEEN a AND b
            WHERE patient_id IS NOT NULL GROUP BY ALL"""
        )
    ).fetchall()
    assert len(got) == len(exact) > 0
    assert all(abs(got[a, b, h] - n) <= 0.05 * n + 2 for a, b, h, n in exact)
