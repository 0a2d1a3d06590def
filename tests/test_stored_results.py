"""Jobs that write their result to a folder of the caller's choice."""

from wardline.operators.sequence import sequence_scan
from wardline.plans.analytics import cost_outlier_visits
from wardline.plans.release import shared_traits
from wardline.session import store
from wardline.streaming.storage import SnapshotTable


def test_a_target_can_be_written_again(spark, scratch):
    target = f"{scratch}/table"
    first = store(spark.range(3), "numbers", target)
    second = store(first.where("id > 0"), "numbers", target)
    assert second.count() == 2 and first.count() == 3
    assert SnapshotTable(spark, target).read().count() == 2


def test_a_sequence_reads_its_stored_input(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 5)], "entity string, day int")
    found = sequence_scan(rows, "entity", ["day"], lag=["day"])
    assert found.inputFiles() and all("/sequence-" in file for file in found.inputFiles())
    assert sorted((r.entity, r.day, r.prev_day) for r in found.collect()) == [("a", 1, None), ("a", 2, 1), ("b", 5, None)]


def test_cost_outliers_read_stored_visits_and_medians(spark, small_folder):
    files = cost_outlier_visits(spark, small_folder).inputFiles()
    assert {name for name in ("visit-costs", "median-costs") if any(f"/{name}-" in file for file in files)} == {"visit-costs", "median-costs"}
    assert all("/visit-costs-" in file or "/median-costs-" in file for file in files)


def test_shared_traits_are_stored(spark):
    rows = spark.createDataFrame([("p1", "x"), ("p2", "x"), ("p3", None)], "patient_id string, trait string")
    shared, others = shared_traits(rows, 2, ["trait"])
    assert any("/shared-traits-" in file for file in shared.inputFiles())
    assert sorted(r.patient_id for r in shared.collect()) == ["p1", "p2"] and [r.patient_id for r in others.collect()] == ["p3"]
