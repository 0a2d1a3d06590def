"""Reading the accepted lines of landed files. All visits are made up for the tests."""

from dataclasses import replace

import pytest
from wardline.sources.landing import FEED_COLUMNS
from wardline.sources.tables import Feeds

HEADER = ",".join(FEED_COLUMNS["visit"])


@pytest.fixture()
def folder(spark, scratch):
    """Two visits a day in files of 300 days, and one in a file without a day; the last file changes V0."""
    names = [f"landing/visit/visit_{2020 + n // 100}{n // 28 % 4 + 1:02d}{n % 28 + 1:02d}_p{n:03d}.csv" for n in range(300)] + ["landing/visit/other.csv"]
    lines = [(f"V{2 * n + i}", "P1", "H1", "2020-01-01", None, "D1", "5", None, name, i + 1) for n, name in enumerate(names) for i in range(2)]
    lines.append(("V0", "P1", "H2", "2020-01-01", None, "D1", None, None, max(names[:-1]), 9))
    schema = "visit_id string, patient_id string, hospital_id string, admission_date string, discharge_date string, diagnosis_code string, cost string, extra_fields string, src_file string, src_line int"
    spark.createDataFrame(lines, schema).coalesce(1).write.parquet(f"{scratch}/visit_feed.parquet")
    files = [(name, "visit", HEADER) for name in names]
    spark.createDataFrame(files, "file_name string, feed string, header_line string").selectExpr("*", "timestamp'2024-01-01' AS modified_at").coalesce(1).write.parquet(
        f"{scratch}/landed_files.parquet"
    )
    for feed in ("patient", "hospital", "diagnosis"):
        empty = ", ".join(f"{c} string" for c in [*FEED_COLUMNS[feed], "src_file"])
        spark.createDataFrame([], f"{empty}, src_line int").write.parquet(f"{scratch}/{feed}_feed.parquet")
    return scratch


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_meet_the_list_of_files_without_a_shuffle(spark, folder):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "256k")
    try:
        feeds = Feeds.read(spark, folder)
        # Rows of unknown size count as a large table.
        lines = replace(feeds, visit=spark.createDataFrame(feeds.visit.rdd, feeds.visit.schema)).accepted("visit")
        assert "hashpartitioning(src_file" not in _plan(lines)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    rows = lines.orderBy("arrival").select("landing_day", "src_file", "src_line", "arrival").collect()
    assert len(rows) == 603 and len({r.arrival for r in rows}) == 603
    # Lines of a file without a day come first, all others by day, file name and line.
    assert [r.src_file for r in rows[:2]] == ["landing/visit/other.csv"] * 2
    assert rows[2:] == sorted(rows[2:], key=lambda r: (r.landing_day, r.src_file, r.src_line))
