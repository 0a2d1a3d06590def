"""Parsers, the name digest and half-up rates."""

from fractions import Fraction

from pyspark.sql import functions as F

from wardline.functions import half_up_rate, name_digest, parse_date_strict, parse_money, parse_whole_number


def test_name_digest_skips_null_names(spark):
    rows = [("Ann", "Lee"), (None, "Lee"), ("Lee", None), (None, None), (" Ann", "Lee")]
    df = spark.createDataFrame(rows, "first string, last string")
    got = [r[0] for r in df.select(name_digest("first", "last")).collect()]
    assert got[0] == "86b01938ff012a6e91810b1ff8001cc281f2e704b34f1cd590ba5361b85a05bd"
    assert got[1] == got[2] == "e7da824a74f63dca52274274faf0c2f71513636bb3d1d741d79ff107407836e6"
    assert got[3] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert got[4] != got[0]


def test_strict_parsers(spark):
    rows = [("2024-02-29", "12.5", "42"), ("2024-02-30", "N/A", "unknown"), ("03/02/2024", "-7", "-6"), ("2024-2-3", "1.234", "+3"), (None, None, None)]
    df = spark.createDataFrame(rows, "d string, m string, n string")
    got = df.select(parse_date_strict("d"), parse_money("m").cast("string"), parse_whole_number("n")).collect()
    assert [str(r[0]) if r[0] else None for r in got] == ["2024-02-29", None, None, None, None]
    assert [r[1] for r in got] == ["12.50", None, "-7.00", None, None]
    assert [r[2] for r in got] == [42, None, -6, 3, None]


def test_half_up_rate_is_exact(spark):
    pairs = [(r, n) for n in range(1, 60) for r in range(0, n + 1)] + [(201, 400), (1, 8), (5, 16), (2005, 4000)]
    df = spark.createDataFrame(pairs, "r long, n long")
    got = df.select("r", "n", half_up_rate("r", "n").alias("x")).collect()
    for r, n, x in got:
        q = Fraction(r, n) * 1000
        want = (q.numerator * 2 + q.denominator) // (2 * q.denominator) / 1000
        assert x == want, (r, n, x, want)
    assert spark.range(1).select(half_up_rate(F.lit(1), F.lit(0))).first()[0] is None


def test_pseudonymize_adds_digest_and_can_drop_names(spark):
    from wardline.functions.digest import pseudonymize

    # Names made up for the test.
    df = spark.createDataFrame([("P1", "Ann", "Lee"), ("P2", None, None)], "patient_id string, first string, last string")
    kept = pseudonymize(df, ["first", "last"], "digest")
    assert kept.columns == ["patient_id", "first", "last", "digest"]
    dropped = pseudonymize(df, ["first", "last"], "digest", drop_inputs=True)
    assert dropped.columns == ["patient_id", "digest"]
    assert [r.digest for r in dropped.orderBy("patient_id").collect()] == [
        "86b01938ff012a6e91810b1ff8001cc281f2e704b34f1cd590ba5361b85a05bd",
        "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855",
    ]
