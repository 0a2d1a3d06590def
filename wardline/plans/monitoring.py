"""Watching hospitals month by month: lasting rises in readmissions, and visits that are still to land."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions.parsing import parse_date_strict
from wardline.operators.versions import first_per_key
from wardline.plans.analytics import flagged_fact
from wardline.sources.tables import Feeds

FIRST_MONITORED_MONTH = dt.date(2023, 1, 1)
REPORT_DAY = dt.date(2025, 7, 1)


def lasting_rises(months: DataFrame, first_month: dt.date, rise_percent: int, limit: int, fewest_rows: int) -> DataFrame:
    """Hospitals whose share of flagged rows rose lastingly, by a cumulative-sum control chart.

    ``months`` has hospital_id, month, rows and flagged, one row per hospital
    and month. From ``first_month`` on, a sum grows by the flagged rows above
    what the earlier share, raised by ``rise_percent``, would give, and never
    falls below zero. It raises the alarm when it reaches ``limit``.

    Such a sum is the running total less its lowest value so far, so no state
    is carried from row to row. It is kept as a whole number, 100 times the
    hospital's baseline rows too large, which makes all comparisons exact.
    """
    whole = "decimal(38,0)"
    hospital = Window.partitionBy("hospital_id")
    so_far = hospital.orderBy("month")
    early = F.col("month") < F.lit(first_month)

    def baseline(column: str) -> Column:
        return F.coalesce(F.sum(F.when(early, F.col(column))).over(hospital), F.lit(0))

    based = months.withColumns({"_rows": baseline("rows"), "_flagged": baseline("flagged")})
    based = based.where(~early & (F.col("_rows") >= fewest_rows))
    above = F.col("flagged").cast("decimal(19,0)") * 100 * F.col("_rows") - F.col("rows").cast("decimal(19,0)") * (100 + rise_percent) * F.col("_flagged")
    totals = based.withColumn("_total", F.sum(above.cast(whole)).over(so_far))
    sums = totals.withColumn("_sum", F.col("_total") - F.least(F.min("_total").over(so_far), F.lit(0).cast(whole)))
    started = F.when((F.col("_sum") > 0) & (F.lag("_sum", 1, 0).over(so_far) == 0), F.col("month"))
    runs = sums.withColumn("_began", F.last(started, ignorenulls=True).over(so_far))
    scale = F.col("_rows").cast("decimal(19,0)") * 100
    first = F.min(F.struct("month", "_began", "_sum", "_rows", "_flagged")).alias("_first")
    alarms = runs.where(F.col("_sum") >= scale * limit).groupBy("hospital_id").agg(first).select("hospital_id", "_first.*")
    return alarms.select(
        "hospital_id",
        (F.col("_flagged") / F.col("_rows")).alias("baseline_rate"),
        F.col("_began").alias("rise_began"),
        F.col("month").alias("alarm_month"),
        (F.col("_sum").cast("double") / scale.cast("double")).alias("excess"),
    )


def readmission_rise_onset(
    spark: SparkSession,
    folder: str,
    first_month: dt.date = FIRST_MONITORED_MONTH,
    rise_percent: int = 20,
    limit: int = 10,
    fewest_rows: int = 30,
) -> DataFrame:
    """Hospitals whose readmission rate rose lastingly above their earlier one, and since which month."""
    flags = flagged_fact(Feeds.read(spark, folder), columns=["hospital_id"])
    dated = flags.where(F.col("hospital_id").isNotNull() & F.col("admission_date").isNotNull())
    months = dated.groupBy("hospital_id", F.trunc("admission_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("is_readmission_30d").cast("long").alias("flagged")
    )
    return lasting_rises(months, first_month, rise_percent, limit, fewest_rows)


def _months(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def expected_visits(visits: DataFrame, report_day: dt.date) -> DataFrame:
    """Per admission month: visits landed before the report day, how many to expect in all, and how many landed later.

    ``visits`` has admission_date and landing_day. Chain ladder: the growth
    from one month of delay to the next is learned from all admission months
    old enough to show it, and applied to the younger ones.

    A visit's delay is never above its month's age. So the visits known at a
    delay of k - 1, in months at least k old, are those with less delay than k
    without those of months younger than k. Two counts, by delay and by age,
    thus give every growth factor.
    """
    age = _months(F.lit(report_day)) - 1 - _months(F.col("admission_date"))
    delay = F.greatest(F.lit(0), _months(F.col("landing_day")) - _months(F.col("admission_date")))
    early = F.col("landing_day") < F.lit(report_day)
    past = visits.where(F.col("admission_date") < F.lit(report_day))
    # One row per admission month and month of delay, however many visits there are.
    counts = past.groupBy(F.trunc("admission_date", "month").alias("admission_month"), age.alias("age"), delay.alias("delay"), early.alias("early")).agg(
        F.count(F.lit(1)).alias("visits")
    )
    months = counts.groupBy("admission_month", "age").agg(
        F.coalesce(F.sum(F.when(F.col("early"), F.col("visits"))), F.lit(0)).alias("landed"),
        F.coalesce(F.sum(F.when(~F.col("early"), F.col("visits"))), F.lit(0)).alias("landed_later"),
    )
    by_delay = counts.where("early").select(F.col("delay").alias("k"), F.col("visits").alias("delayed"), F.lit(0).alias("aged"))
    by_age = counts.where("early").select(F.col("age").alias("k"), F.lit(0).alias("delayed"), F.col("visits").alias("aged"))
    steps = by_delay.unionByName(by_age).groupBy("k").agg(F.sum("delayed").alias("delayed"), F.sum("aged").alias("aged"))
    before = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    known = F.coalesce(F.sum(F.col("delayed") - F.col("aged")).over(before), F.lit(0))
    growth = F.when(known > 0, 1 + F.col("delayed") / known).otherwise(F.lit(1.0))
    after = Window.orderBy("k").rowsBetween(1, Window.unboundedFollowing)
    factors = steps.withColumn("growth", growth).select("k", F.coalesce(F.product("growth").over(after), F.lit(1.0)).alias("factor"))
    landed = months.where("landed > 0").join(factors, F.col("age") == F.col("k"))
    return landed.select("admission_month", "landed", (F.col("landed") * F.col("factor")).alias("expected"), "landed_later")


def late_visit_estimate(spark: SparkSession, folder: str, report_day: dt.date = REPORT_DAY) -> DataFrame:
    """How many visits of each month are still to land on the report day, the first of a month."""
    lines = Feeds.read(spark, folder).accepted("visit").where(F.col("visit_id").isNotNull())
    firsts = first_per_key(lines, "visit_id", values=["admission_date", "landing_day"])
    return expected_visits(firsts.select(parse_date_strict("admission_date").alias("admission_date"), "landing_day"), report_day)
