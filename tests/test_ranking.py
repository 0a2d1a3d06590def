"""Row numbers over a whole table."""

from pyspark.sql import functions as F

from wardline.operators.ranking import numbered


def test_numbers_follow_the_order_across_partitions(spark):
    rows = [((i * 37) % 101 if i % 10 else None, i) for i in range(300)]
    df = spark.createDataFrame(rows, "v int, i int").repartition(5)
    got = numbered(df, F.col("v").asc_nulls_last(), F.col("i")).orderBy("position").collect()
    assert [r.position for r in got] == list(range(300))
    assert [(r.v, r.i) for r in got] == sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))


def test_empty_table(spark):
    assert numbered(spark.createDataFrame([], "v int"), F.col("v")).count() == 0
