"""Loading visits from files built by the test. All files, ids and values are made up."""

import pytest
from pyspark.errors import PySparkException

from wardline.plans import loads
from wardline.plans.release import shared_traits

HEADER = "visit_id,patient_id,hospital_id,admission_date,discharge_date,diagnosis_code,cost"
LINES = "src_file string, src_line int, visit_id string, patient_id string, hospital_id string, admission_date string, discharge_date string, diagnosis_code string, cost string, extra_fields string"


def _folder(spark, scratch, files, lines):
    """A folder of feed tables with the given visit files and lines and no other feeds."""
    landed = [(f"visit_{day}_p0.csv", "visit", header) for day, header in files]
    landed = spark.createDataFrame(landed, "file_name string, feed string, header_line string")
    landed.selectExpr("*", "timestamp '2024-01-01' modified_at").write.parquet(f"{scratch}/landed_files.parquet")
    rows = [(f"visit_{day}_p0.csv", n, *values, None) for day, n, *values in lines]
    spark.createDataFrame(rows, LINES).write.parquet(f"{scratch}/visit_feed.parquet")
    for feed, columns in {
        "patient": "patient_id string, first_name string, last_name string, gender string, dob string, city string",
        "hospital": "hospital_id string, hospital_name string, city string, bed_count string",
        "diagnosis": "diagnosis_code string, diagnosis_desc string",
    }.items():
        spark.createDataFrame([], f"src_file string, src_line int, {columns}").write.parquet(f"{scratch}/{feed}_feed.parquet")
    return scratch


def test_refused_files_load_by_column_name_once(spark, scratch):
    swapped = HEADER.replace("visit_id,patient_id", " Patient_id,visit_id")
    folder = _folder(
        spark,
        scratch,
        [("20240101", HEADER), ("20240201", swapped), ("20240301", HEADER), ("20240401", HEADER + ",visit_id")],
        [
            ("20240101", 1, "a", "p1", "h", "2024-01-01", None, "d", "1"),
            ("20240101", 2, "b", "p1", "h", "2024-01-01", None, "d", "1"),
            ("20240201", 1, "a", "p1", "h", "2024-01-01", "", "d", "2"),
            ("20240201", 2, "b", "p1", "h", "2024-01-01", None, "d", "2"),
            ("20240201", 3, "c", "p1", "h", "2024-01-01", None, "d", "3"),
            ("20240301", 1, "b", "p1", "h", "2024-01-01", None, "d", "4"),
            ("20240401", 1, "x", "p1", "h", "2024-01-01", None, "d", "5"),
        ],
    )
    for _ in range(2):
        found = loads.refused_visit_recovery(spark, folder, f"{scratch}/raw").collect()
        assert sorted((r.visit_id, r.change, r.discharge_date, r.cost) for r in found) == [("a", "changed", None, "2"), ("c", "added", None, "3")]
    assert spark.read.parquet(f"{scratch}/raw").count() == 3
    refused = loads.still_refused(spark.read.parquet(f"{folder}/landed_files.parquet")).collect()
    assert [r.file_name for r in refused] == ["visit_20240401_p0.csv"]


def test_files_with_a_bad_value_are_refused_whole(spark, scratch):
    folder = _folder(
        spark,
        scratch,
        [("20240101", HEADER), ("20240201", HEADER), ("20240301", HEADER)],
        [
            ("20240101", 1, "a", "p", "h", "2024-01-01", None, "d", None),
            ("20240201", 1, "b", "p", "h", "2024-01-01", None, "d", "1"),
            ("20240201", 2, "c", "p", "h", "2024-02-30", "soon", "d", "1"),
            ("20240201", 3, "d", "p", "h", "2024-01-01", None, "d", "1,5"),
        ],
    )
    report = loads.strict_visit_load(spark, folder, f"{scratch}/typed").collect()
    assert sorted(tuple(r)[1:] for r in report) == [
        (0, 0, True, None, None, None),
        (1, 0, True, None, None, None),
        (3, 2, False, 2, "admission_date", "2024-02-30"),
    ]
    assert [r.visit_id for r in spark.read.parquet(f"{scratch}/typed").collect()] == ["a"]
    with pytest.raises(PySparkException, match="bad (admission_date: 2024-02-30|cost: 1,5)"):
        loads.typed_or_fail(spark.read.parquet(f"{folder}/visit_feed.parquet")).collect()


def test_upsert_history_counts_each_line_once(spark, scratch):
    folder = _folder(
        spark,
        scratch,
        [("20230101", HEADER), ("20240201", HEADER)],
        [
            ("20230101", 1, "a", "p", "h", "2023-01-01", None, "d", "1"),
            ("20230101", 2, "a", "p", "h", "2023-01-01", None, "d", "2"),
            ("20230101", 3, None, "p", "h", "2023-01-01", None, "d", "2"),
            ("20240201", 1, "a", "p", "h", "2023-01-01", None, "d", "2"),
            ("20240201", 2, "b", "p", "h", "2024-01-01", None, "d", "1"),
            ("20240201", 3, None, "p", "h", "2023-01-01", None, "d", "2"),
        ],
    )
    history = loads.visit_upsert_history(spark, folder, f"{scratch}/visits").collect()
    assert [tuple(r) for r in history] == [(2023, 3, 2, 0, 0, 1, 2), (2024, 3, 2, 0, 1, 0, 4)]
    again = loads.visit_upsert_history(spark, folder, f"{scratch}/visits").collect()
    assert all(r.inserted == 0 and r.updated == 0 and r.table_rows == 4 for r in again)


def test_traits_need_enough_patients_not_rows(spark):
    rows = spark.createDataFrame([("p1", "h"), ("p1", "h"), ("p1", None), ("p2", None)], "patient_id string, hospital_id string")
    shared, rest = shared_traits(rows, 2, traits=["hospital_id"])
    assert sorted(r.patient_id for r in shared.collect()) == ["p1", "p2"] and rest.count() == 2


def test_types_come_from_the_first_file(spark, scratch):
    folder = _folder(
        spark,
        scratch,
        [("20240101", HEADER), ("20240201", HEADER), ("20240301", HEADER)],
        [
            ("20240201", 1, "1", "p", "", "2024-01-01", None, "7", "1.5"),
            ("20240201", 2, "-2", "3", None, "2024-01-02", None, "8", "2"),
            ("20240301", 1, "99999999999999999999", "p", "h", "2024-02-30", "x", "9", "1,5"),
            ("20240301", 2, "3.0", "p", "h", "2024-02-03", "x", "", "-7"),
        ],
    )
    found = {r.column_name: (r.position, r.inferred_type, r.misfits, (r.first_misfit_file or "")[6:14]) for r in loads.feed_schema_inference(spark, folder).collect()}
    assert found == {
        "visit_id": (1, "bigint", 2, "20240301"),
        "patient_id": (2, "string", 0, ""),
        "hospital_id": (3, "string", 0, ""),
        "admission_date": (4, "date", 1, "20240301"),
        "discharge_date": (5, "string", 0, ""),
        "diagnosis_code": (6, "bigint", 0, ""),
        "cost": (7, "double", 1, "20240301"),
    }
