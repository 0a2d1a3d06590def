"""Incremental ingest and loaders on landed files built by the test.

Every file, id and name here is made up for the test.
"""

import os
import time


from wardline.functions.parsing import landing_day_of
from wardline.streaming import ingest
from wardline.streaming.ingest import ingest_csv, read_raw, read_typed

HOSPITAL = ["hospital_id", "hospital_name", "city", "bed_count"]
VISIT = ["visit_id", "patient_id", "hospital_id", "admission_date", "discharge_date", "diagnosis_code", "cost"]


def _land(folder, name, lines, age_days=0):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    stamp = time.time() - age_days * 86400
    os.utime(path, (stamp, stamp))
    return path


def test_ingest_accepts_checks_headers_and_reads_each_file_once(spark, scratch):
    land = f"{scratch}/landing"
    raw, ckpt = f"{scratch}/raw", f"{scratch}/ckpt"
    _land(land, "hospital_20240101_p000.csv", ["hospital_id,hospital_name,city,bed_count", "H1, North ,Oslo,10", 'H2,"South, East",Bergen,unknown'])
    _land(land, "hospital_20240102_p000.csv", ["HOSPITAL_ID,HOSPITAL_NAME,CITY,BED_COUNT", "H3,West,,5,surplus", "H4"])
    _land(land, "hospital_20240103_p000.csv", ["hospital_id,city,hospital_name,bed_count", "H5,Oslo,Wrong,1"])
    ingest_csv(spark, land, raw, ckpt, HOSPITAL)
    rows = sorted(tuple(r) for r in read_raw(spark, raw, HOSPITAL).collect())
    assert rows == [
        ("H1", " North ", "Oslo", "10"),
        ("H2", "South, East", "Bergen", "unknown"),
        ("H3", "West", None, "5"),
        ("H4", None, None, None),
    ]
    rejected = [r.src_file for r in spark.read.parquet(f"{raw}_rejected").collect()]
    assert len(rejected) == 1 and rejected[0].endswith("hospital_20240103_p000.csv")
    # A back-dated file landing later still loads; a rerun with nothing new changes nothing.
    _land(land, "hospital_20240201_p000.csv", ["hospital_id,hospital_name,city,bed_count", "H1,Renamed,Oslo,11"], age_days=40)
    ingest_csv(spark, land, raw, ckpt, HOSPITAL)
    ingest_csv(spark, land, raw, ckpt, HOSPITAL)
    assert read_raw(spark, raw, HOSPITAL).count() == 5
    # A loaded file edited in place is not read again: landed files are immutable.
    _land(land, "hospital_20240101_p000.csv", ["hospital_id,hospital_name,city,bed_count", "H9,Edited,Oslo,1"])
    ingest_csv(spark, land, raw, ckpt, HOSPITAL)
    assert read_raw(spark, raw, HOSPITAL).count() == 5


def test_only_refused_files_are_reported(spark, scratch):
    land, header = f"{scratch}/landing", "hospital_id,hospital_name,city,bed_count"
    for day, head in enumerate([header, header, "city,hospital_id", header], 1):
        _land(land, f"hospital_2024010{day}_p000.csv", [head, f"H{day},North,Oslo,10"], age_days=10 - day)
    assert ingest_csv(spark, land, f"{scratch}/raw", f"{scratch}/c", HOSPITAL).batches == 4
    assert spark.read.parquet(f"{scratch}/raw_rejected").count() == 1
    # The first micro-batch creates the table; after it only the refused file adds to it.
    assert sorted(n for n in os.listdir(f"{scratch}/raw_rejected") if n.startswith("batch=")) == ["batch=0000000000", "batch=0000000002"]


def test_expressions_are_built_once_for_all_files(spark, scratch, monkeypatch):
    built = []
    monkeypatch.setattr(ingest, "landing_day_of", lambda path: built.append(path) or landing_day_of(path))
    for day in (1, 2, 3):
        _land(f"{scratch}/landing", f"hospital_2024010{day}_p000.csv", [",".join(HOSPITAL), f"H{day},North,Oslo,10"])
    assert ingest_csv(spark, f"{scratch}/landing", f"{scratch}/raw", f"{scratch}/c", HOSPITAL).batches == 3
    assert sorted(r.hospital_id for r in read_raw(spark, f"{scratch}/raw", HOSPITAL).collect()) == ["H1", "H2", "H3"]
    assert len(built) == 1


def test_quoted_values_stay_as_landed(spark, scratch):
    land, raw = f"{scratch}/landing", f"{scratch}/raw"
    lines = ["hospital_id,hospital_name,city,bed_count", 'H1,"The ""Old"" House, North",Oslo,10', 'H2,"x, y\\",Bergen,5', "H3,back\\,Oslo,7"]
    _land(land, "hospital_20240101_p000.csv", lines)
    assert ingest_csv(spark, land, raw, f"{scratch}/c", HOSPITAL).batches == 1
    rows = sorted(tuple(r) for r in read_raw(spark, raw, HOSPITAL).collect())
    assert rows == [("H1", 'The "Old" House, North', "Oslo", "10"), ("H2", "x, y\\", "Bergen", "5"), ("H3", "back\\", "Oslo", "7")]


def test_inferred_types_stay_as_first_seen(spark, scratch):
    land, raw, ckpt = f"{scratch}/landing", f"{scratch}/raw", f"{scratch}/c"
    _land(land, "hospital_20240102_p000.csv", ["hospital_id,hospital_name,city,bed_count", "1,North,Oslo,10", "2,South,,"])
    ingest_csv(spark, land, raw, ckpt, HOSPITAL)
    typed = read_typed(spark, raw, ckpt, HOSPITAL)
    assert [kind for _, kind in typed.dtypes] == ["bigint", "string", "string", "bigint"]
    _land(land, "hospital_20240101_p000.csv", ["hospital_id,hospital_name,city,bed_count", "H3,West,Oslo,5"])
    ingest_csv(spark, land, raw, ckpt, HOSPITAL)
    rows = {r.hospital_name: (r.hospital_id, r.bed_count) for r in read_typed(spark, raw, ckpt, HOSPITAL).collect()}
    assert rows == {"North": (1, 10), "South": (2, None), "West": (None, 5)}


def test_refresh_then_ask_in_sql(spark, scratch):
    from wardline.streaming.refresh import refresh
    from wardline.streaming.views import RATE_RANKING_SQL, READMISSIONS_BY_DIAGNOSIS_SQL, register_views

    land = f"{scratch}/landing"
    _land(f"{land}/hospital", "hospital_20240101_p000.csv", ["hospital_id,hospital_name,city,bed_count", "H1,North,Oslo,10", "H2,South,Bergen,20"])
    _land(f"{land}/diagnosis", "diagnosis_20240101_p000.csv", ["diagnosis_code,diagnosis_desc", 'D1,"Flu, seasonal"'])
    _land(f"{land}/patient", "patient_20240101_p000.csv", ["patient_id,first_name,last_name,gender,dob,city", "P1,Ann,Lee,F,1980-02-03,Oslo"])
    _land(
        f"{land}/visit",
        "visit_20240301_p000.csv",
        [",".join(VISIT), "V1,P1,H1,2024-01-01,2024-01-03,D1,100", "V2,P1,H1,2024-01-10,2024-01-11,D1,50.5", "V3,P1,H2,2024-03-01,2024-03-02,D1,N/A"],
    )
    kpi = refresh(spark, land, f"{scratch}/warehouse")
    rows = {(r.hospital_id, r.diagnosis_desc): (r.total_visits, r.total_readmissions, str(r.total_cost)) for r in kpi.collect()}
    assert rows == {("H1", "Flu, seasonal"): (2, 1, "150.50"), ("H2", "Flu, seasonal"): (1, 0, "None")}
    names = register_views(spark, f"{scratch}/warehouse")
    assert "gold_hospital_disease_kpi" in names and "silver_fact_visit" in names
    ranking = [(r.hospital_name, r.readmission_rate) for r in spark.sql(RATE_RANKING_SQL).collect()]
    assert ranking == [("North", 0.5), ("South", 0.0)]
    assert [tuple(r) for r in spark.sql(READMISSIONS_BY_DIAGNOSIS_SQL).collect()] == [("Flu, seasonal", 1)]
