"""Readmission and cost analyses over the rebuilt visit fact and its flags.

Every job here is a declarative DataFrame plan. Groupings aggregate map-side
before shuffling, so a hospital holding a large share of visits costs one
partial row per input partition; per-patient sequences use the range-chunked
sequence operator, so no patient (nor the sequence of visits without one)
is pinned to a single task.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions.rates import half_up_rate
from wardline.operators.kpi import readmission_kpis
from wardline.operators.readmission import SEQUENCE_ORDER, flag_readmissions
from wardline.operators.sequence import sequence_scan
from wardline.plans.silver import hospital_dimension, rebuild_fact
from wardline.session import store
from wardline.sources.tables import Feeds

# Age bands at admission, as (label, lowest age, highest age or None).
AGE_BANDS = [("0-17", 0, 17), ("18-34", 18, 34), ("35-49", 35, 49), ("50-64", 50, 64), ("65-79", 65, 79), ("80+", 80, None)]
# Length-of-stay bands in days, as (label, shortest, longest or None).
LOS_BANDS = [("0", 0, 0), ("1-2", 1, 2), ("3-6", 3, 6), ("7-13", 7, 13), ("14+", 14, None)]
# Last day that open stays occupy a bed, and the calendar the occupancy covers.
OCCUPANCY_FIRST_DAY = "2021-01-01"
OCCUPANCY_LAST_DAY = "2025-12-31"


# Fact columns every readmission sequence needs.
SEQUENCE_INPUTS = ["visit_id", "patient_id", "admission_date", "discharge_date"]


def flagged_fact(feeds: Feeds, columns=(), lag=(), lead=()) -> DataFrame:
    """The rebuilt fact's ``columns`` (plus the sequence inputs) with the readmission columns.

    The sequence is written out once, so only the columns a job reads are
    passed in; the rest of the fact is then never computed.
    """
    keep = list(dict.fromkeys([*SEQUENCE_INPUTS, *columns, *lag, *lead]))
    return flag_readmissions(rebuild_fact(feeds, keep), lag=lag, lead=lead)


def _rate_table(df: DataFrame, by: list[str] | str) -> DataFrame:
    return (
        df.groupBy(by)
        .agg(F.count(F.lit(1)).alias("visits"), F.sum("is_readmission_30d").cast("long").alias("readmissions"))
        .withColumn("readmission_rate", half_up_rate("readmissions", "visits"))
    )


def _banded(value: Column, bands) -> Column:
    expr = None
    for label, lo, hi in bands:
        cond = value >= lo if hi is None else value.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def completed_years(born: Column, on: Column) -> Column:
    """Whole years from ``born`` to ``on``; a birthday on ``on`` counts."""
    before_birthday = (F.month(on) < F.month(born)) | ((F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born)))
    return F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)


def age_band() -> Column:
    """Band of the patient's age at admission, NULL before birth or without a date."""
    age = completed_years(F.col("dob"), F.col("admission_date"))
    return F.when(age >= 0, _banded(age, AGE_BANDS))


def gender_code() -> Column:
    """The gender in upper case without outer spaces, NULL if nothing is left."""
    code = F.upper(F.trim("gender"))
    return F.when(code != "", code)


def age_band_readmission(spark: SparkSession, folder: str) -> DataFrame:
    """Readmission rate by the patient's age band at admission."""
    f = flagged_fact(Feeds.read(spark, folder), columns=["dob"])
    return _rate_table(f.withColumn("age_band", age_band()), "age_band")


def gender_readmission(spark: SparkSession, folder: str) -> DataFrame:
    """Readmission rate by gender code, cleaned of case and spaces."""
    f = flagged_fact(Feeds.read(spark, folder), columns=["gender"])
    return _rate_table(f.withColumn("gender_code", gender_code()), "gender_code")


def patient_travel_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per hospital, the share of visits by patients from another city."""
    fact = rebuild_fact(Feeds.read(spark, folder)).where(F.col("hospital_id").isNotNull())
    pc, hc = F.lower(F.trim("patient_city")), F.lower(F.trim("hospital_city"))
    known = pc.isNotNull() & hc.isNotNull()
    agg = fact.groupBy("hospital_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count(F.when(known, 1)).alias("known"),
        F.count(F.when(known & (pc != hc), 1)).alias("travelling"),
    )
    return agg.withColumn("travel_share", F.when(F.col("known") > 0, F.col("travelling") / F.col("known")))


def hospital_kpis(feeds: Feeds) -> DataFrame:
    flags = flagged_fact(feeds, columns=["hospital_id", "hospital_name", "cost"])
    return readmission_kpis(flags, by=["hospital_id", "hospital_name"]).drop("gold_load_timestamp")


def hospital_rank_within_city(spark: SparkSession, folder: str) -> DataFrame:
    """Hospitals ranked within their city by readmission rate, worst first."""
    feeds = Feeds.read(spark, folder)
    kpi = hospital_kpis(feeds).where(F.col("hospital_id").isNotNull())
    cities = hospital_dimension(feeds).select("hospital_id", F.col("city").alias("hospital_city"))
    joined = kpi.join(cities, "hospital_id").where(F.col("hospital_city").isNotNull())
    w = Window.partitionBy("hospital_city").orderBy(F.col("readmission_rate").desc())
    return joined.select(
        "hospital_city", "hospital_id", "readmission_rate", "total_visits", F.rank().over(w).alias("city_rank")
    )


def top_hospitals_by_readmission(spark: SparkSession, folder: str, k: int = 20, min_visits: int = 100) -> DataFrame:
    """The k hospitals with the highest readmission rate among those with enough visits."""
    kpi = hospital_kpis(Feeds.read(spark, folder)).where(
        F.col("hospital_id").isNotNull() & (F.col("total_visits") >= min_visits)
    )
    order = [
        (F.col("total_readmissions") / F.col("total_visits")).desc(),
        F.col("total_visits").desc(),
        F.col("hospital_id").asc(),
    ]
    # orderBy + limit plans as a per-partition top-k followed by one small merge.
    top = kpi.withColumn("_rate", F.col("total_readmissions") / F.col("total_visits")).orderBy(*order).limit(k)
    w = Window.orderBy(F.col("_rate").desc(), F.col("total_visits").desc(), F.col("hospital_id").asc())
    return top.select(
        F.row_number().over(w).alias("rank_no"), "hospital_id", "hospital_name", "total_visits", "readmission_rate"
    )


def hospital_cost_per_bed(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly spending per bed for each hospital."""
    fact = rebuild_fact(Feeds.read(spark, folder), ["hospital_id", "admission_date", "cost", "bed_count"]).where(
        F.col("hospital_id").isNotNull() & F.col("admission_date").isNotNull()
    )
    agg = fact.groupBy("hospital_id", F.year("admission_date").alias("admission_year")).agg(
        F.count(F.lit(1)).alias("visits"), F.sum("cost").alias("total_cost"), F.max("bed_count").alias("bed_count")
    )
    return agg.withColumn(
        "cost_per_bed", F.when(F.col("bed_count") > 0, F.col("total_cost").cast("double") / F.col("bed_count"))
    )


def cost_rollup_hospital_month(spark: SparkSession, folder: str) -> DataFrame:
    """Visits and cost rolled up from hospital and month to hospital to all."""
    fact = rebuild_fact(Feeds.read(spark, folder), ["hospital_id", "admission_date", "cost"]).withColumn("admission_month", F.trunc("admission_date", "month"))
    rolled = fact.rollup("hospital_id", "admission_month").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("visits"), F.sum("cost").alias("total_cost")
    )
    level = F.when(F.col("_g") == 0, "month").when(F.col("_g") == 1, "hospital").otherwise("all")
    return rolled.select(level.alias("level"), "hospital_id", "admission_month", "visits", "total_cost")


def distinct_patients_per_hospital(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct patients and visits per hospital."""
    fact = rebuild_fact(Feeds.read(spark, folder), ["hospital_id", "patient_id"])
    return fact.groupBy("hospital_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("patient_id").alias("patients"),
        F.count(F.when(F.col("patient_id").isNull(), 1)).alias("visits_without_patient"),
    )


def new_vs_returning_patients_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Per admission month, first-time and returning patients."""
    fact = rebuild_fact(Feeds.read(spark, folder), ["patient_id", "admission_date"]).where(
        F.col("patient_id").isNotNull() & F.col("admission_date").isNotNull()
    )
    months = fact.select("patient_id", F.trunc("admission_date", "month").alias("admission_month")).distinct()
    # A patient has at most one row per month here, so the window is small per patient.
    first = months.withColumn("_first", F.min("admission_month").over(Window.partitionBy("patient_id")))
    return first.groupBy("admission_month").agg(
        F.count(F.lit(1)).alias("patients"),
        F.count(F.when(F.col("_first") == F.col("admission_month"), 1)).alias("new_patients"),
        F.count(F.when(F.col("_first") < F.col("admission_month"), 1)).alias("returning_patients"),
    )


def group_medians(values: DataFrame, group: str, value: str) -> DataFrame:
    """Exact median of ``value`` per ``group`` (mean of the two middle values when even).

    Values are counted per (group, value) first, then a cumulative count over
    each group's sorted distinct values finds the middle ranks; a large group
    spans several chunks of the sequence operator instead of one task.
    """
    counts = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    cum = sequence_scan(counts, group, [value], running_sum=["_n"])
    totals = counts.groupBy(group).agg(F.sum("_n").alias("_total"))
    ranked = cum.join(totals, group_eq(cum, totals, group))
    lo = F.floor((F.col("_total") + 1) / 2)
    hi = F.floor(F.col("_total") / 2) + 1
    start = F.col("cum__n") - F.col("_n")
    picked = ranked.select(
        cum[group].alias(group),
        F.when((start < lo) & (lo <= F.col("cum__n")), F.col(value)).alias("_lo"),
        F.when((start < hi) & (hi <= F.col("cum__n")), F.col(value)).alias("_hi"),
    )
    agg = picked.groupBy(group).agg(F.max("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
    median = ((F.col("_lo") + F.col("_hi")).cast("decimal(22,3)") / F.lit(2)).cast("decimal(19,3)")
    return agg.select(group, median.alias("group_median"))


def group_eq(left: DataFrame, right: DataFrame, key: str) -> Column:
    return left[key].eqNullSafe(right[key])


def cost_outlier_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visits costing more than three times their diagnosis description's median cost."""
    # Read twice (medians and the final comparison), so written once.
    fact = store(
        rebuild_fact(Feeds.read(spark, folder), ["visit_id", "hospital_id", "diagnosis_desc", "cost"])
        .where(F.col("visit_id").isNotNull() & F.col("cost").isNotNull())
        .select("visit_id", "hospital_id", "diagnosis_desc", "cost"),
        "visit-costs",
    )
    # Once stored, the medians have a known size. A short list is sent to the visits, so no diagnosis gathers its visits in one task.
    medians = store(group_medians(fact.select("diagnosis_desc", "cost"), "diagnosis_desc", "cost"), "median-costs")
    joined = fact.join(medians, group_eq(fact, medians, "diagnosis_desc"))
    out = joined.where(F.col("cost") > F.col("group_median") * 3)
    return out.select(
        "visit_id",
        "hospital_id",
        fact["diagnosis_desc"],
        "cost",
        "group_median",
        F.when(F.col("group_median") != 0, F.col("cost").cast("double") / F.col("group_median").cast("double")).alias("ratio"),
    )


def readmission_by_length_of_stay(spark: SparkSession, folder: str) -> DataFrame:
    """Readmission rate by the length of the stay that preceded it."""
    f = flagged_fact(Feeds.read(spark, folder), lead=["admission_date"])
    valid = f.where(
        F.col("admission_date").isNotNull()
        & F.col("discharge_date").isNotNull()
        & (F.col("discharge_date") >= F.col("admission_date"))
    )
    los = F.datediff("discharge_date", "admission_date")
    # The successor's flag: its admission at most 30 days after this discharge.
    readmitted = F.col("has_next") & (F.datediff("next_admission_date", "discharge_date") <= 30)
    banded = valid.select(_banded(los, LOS_BANDS).alias("los_band"), F.when(readmitted, 1).otherwise(0).alias("_r"))
    agg = banded.groupBy("los_band").agg(F.count(F.lit(1)).alias("discharges"), F.sum("_r").cast("long").alias("readmitted"))
    return agg.withColumn("rate", half_up_rate("readmitted", "discharges"))


def _positioned_flags(feeds: Feeds, lag=()) -> DataFrame:
    """Flags with each row's position in its patient's sequence (1, 2, ...)."""
    flagged = flagged_fact(feeds, lag=lag).withColumn("_one", F.lit(1))
    return sequence_scan(flagged, "patient_id", SEQUENCE_ORDER, running_sum=["_one"]).withColumnRenamed("cum__one", "position")


def patient_visit_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """One row per patient with the ordered visit ids and gaps."""
    f = _positioned_flags(Feeds.read(spark, folder)).where(F.col("patient_id").isNotNull())
    agg = f.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.array_sort(F.collect_list(F.struct("position", "visit_id", "days_since_last_visit"))).alias("_items"),
        F.sum("is_readmission_30d").cast("long").alias("readmissions"),
    )
    return agg.select(
        "patient_id",
        "visits",
        F.transform("_items", lambda x: x["visit_id"]).alias("visit_ids"),
        F.transform("_items", lambda x: x["days_since_last_visit"]).alias("gaps"),
        "readmissions",
    )


def readmission_gap_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Visits and readmissions per weekly bucket of the gap since the last discharge."""
    f = flagged_fact(Feeds.read(spark, folder))
    week = F.floor(F.col("days_since_last_visit") / 7).cast("long")
    return f.groupBy(week.alias("gap_week")).agg(
        F.count(F.lit(1)).alias("visits"), F.sum("is_readmission_30d").cast("long").alias("readmissions")
    )


def monthly_readmission_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly readmission counts and rate per hospital."""
    f = flagged_fact(Feeds.read(spark, folder), columns=["hospital_id"]).withColumn(
        "admission_month", F.trunc("admission_date", "month")
    )
    return _rate_table(f, ["hospital_id", "admission_month"])


def rolling_90d_readmission_rate(spark: SparkSession, folder: str, days: int = 90) -> DataFrame:
    """Trailing 90-day readmission rate per hospital for each admission day."""
    f = flagged_fact(Feeds.read(spark, folder), columns=["hospital_id"]).where(
        F.col("hospital_id").isNotNull() & F.col("admission_date").isNotNull()
    )
    daily = f.groupBy("hospital_id", F.col("admission_date").alias("day")).agg(
        F.count(F.lit(1)).alias("_v"), F.sum("is_readmission_30d").alias("_r")
    )
    # One row per hospital and admission day, so each window partition is bounded by the calendar.
    w = (
        Window.partitionBy("hospital_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-(days - 1), 0)
    )
    out = daily.select(
        "hospital_id",
        "day",
        F.sum("_v").over(w).cast("long").alias("visits_90d"),
        F.sum("_r").over(w).cast("long").alias("readmissions_90d"),
    )
    return out.withColumn("rate_90d", F.col("readmissions_90d") / F.col("visits_90d"))


def length_of_stay_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Length-of-stay statistics per hospital and diagnosis description."""
    fact = rebuild_fact(Feeds.read(spark, folder), ["hospital_id", "diagnosis_desc", "admission_date", "discharge_date"])
    adm, dis = F.col("admission_date"), F.col("discharge_date")
    los = F.datediff(dis, adm)
    stay = adm.isNotNull() & dis.isNotNull() & (dis >= adm)
    return fact.groupBy("hospital_id", "diagnosis_desc").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count(F.when(stay, 1)).alias("stays"),
        F.avg(F.when(stay, los)).alias("avg_los"),
        F.max(F.when(stay, los)).alias("max_los"),
        F.count(F.when(adm.isNotNull() & dis.isNull(), 1)).alias("open_stays"),
        F.count(F.when(dis < adm, 1)).alias("bad_stays"),
    )


def bed_occupancy_daily(
    spark: SparkSession, folder: str, first_day: str = OCCUPANCY_FIRST_DAY, last_day: str = OCCUPANCY_LAST_DAY
) -> DataFrame:
    """Occupied beds and occupancy rate per hospital and day.

    Each stay adds +1 on its first day and -1 on the day after its last, these
    changes are summed per hospital and day, and a running sum over each
    hospital's change days gives the occupancy between them. The work grows
    with the number of stays plus hospital-days, not with stay lengths.
    """
    return occupied_beds(rebuild_fact(Feeds.read(spark, folder), ["hospital_id", "bed_count", "admission_date", "discharge_date"]), first_day, last_day)


def occupied_beds(fact: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Occupancy of a visit fact's stays from ``first_day`` to ``last_day``.

    A bed is taken from the admission to the day before the discharge, at least
    for the day of admission. Open stays last to the end; a stay discharged
    before its admission takes no bed.
    """
    fact = fact.where(F.col("hospital_id").isNotNull() & F.col("admission_date").isNotNull())
    lo, end = F.to_date(F.lit(first_day)), F.date_add(F.to_date(F.lit(last_day)), 1)
    adm, dis = F.col("admission_date"), F.col("discharge_date")
    stop = (
        F.when(dis.isNull(), end)
        .when(dis == adm, F.date_add(adm, 1))
        .when(dis > adm, dis)
    )
    # least() skips NULLs, so stays without an end are left out first.
    spans = fact.where(stop.isNotNull()).select(
        "hospital_id", "bed_count", F.greatest(adm, lo).alias("s"), F.least(stop, end).alias("e")
    ).where(F.col("s") < F.col("e"))
    changes = spans.select("hospital_id", F.col("s").alias("day"), F.lit(1).alias("d")).unionByName(
        spans.select("hospital_id", F.col("e").alias("day"), F.lit(-1).alias("d"))
    )
    daily = changes.groupBy("hospital_id", "day").agg(F.sum("d").alias("d"))
    w = Window.partitionBy("hospital_id").orderBy("day")
    level = daily.select(
        "hospital_id",
        "day",
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("occupied"),
        F.lead("day").over(w).alias("_next"),
    ).where((F.col("occupied") > 0) & F.col("_next").isNotNull())
    days = level.select(
        "hospital_id",
        F.explode(F.sequence("day", F.date_sub("_next", 1))).alias("day"),
        F.col("occupied").cast("long").alias("occupied"),
    )
    # A hospital's bed count is the same on all its rows; every hospital with an
    # occupied day has a span, so the spans carry it and the fact is read once.
    beds = spans.groupBy("hospital_id").agg(F.max("bed_count").alias("bed_count"))
    out = days.join(beds, "hospital_id", "left")
    return out.withColumn(
        "occupancy", F.when(F.col("bed_count") > 0, F.col("occupied") / F.col("bed_count"))
    ).select("hospital_id", "day", "occupied", "bed_count", "occupancy")


def _week(d: Column) -> Column:
    return F.floor(F.unix_date(d) / 7).cast("long")


def overlapping_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of one patient's stays that overlap in time.

    A range join by week buckets: each stay is listed under every week in which
    a later stay could be admitted while it lasts, and later stays are matched
    in the week of their admission. Candidates are only stays admitted in a
    covered week, so the join stays close to the number of true overlaps.
    """
    fact = rebuild_fact(Feeds.read(spark, folder), ["patient_id", "visit_id", "hospital_id", "admission_date", "discharge_date"]).where(
        F.col("visit_id").isNotNull()
        & F.col("patient_id").isNotNull()
        & F.col("admission_date").isNotNull()
        & F.col("discharge_date").isNotNull()
        & (F.col("discharge_date") >= F.col("admission_date"))
    ).select("patient_id", "visit_id", "hospital_id", "admission_date", "discharge_date")
    a = fact.where(F.col("discharge_date") > F.col("admission_date")).select(
        "patient_id",
        F.col("visit_id").alias("a_visit"),
        F.col("hospital_id").alias("a_hospital"),
        F.col("admission_date").alias("a_adm"),
        F.col("discharge_date").alias("a_dis"),
        F.explode(F.sequence(_week(F.col("admission_date")), _week(F.date_sub("discharge_date", 1)))).alias("_week"),
    )
    b = fact.select(
        "patient_id",
        F.col("visit_id").alias("b_visit"),
        F.col("hospital_id").alias("b_hospital"),
        F.col("admission_date").alias("b_adm"),
        F.col("discharge_date").alias("b_dis"),
        _week(F.col("admission_date")).alias("_week"),
    )
    before = (F.col("a_adm") < F.col("b_adm")) | ((F.col("a_adm") == F.col("b_adm")) & (F.col("a_visit") < F.col("b_visit")))
    pairs = a.join(b, ["patient_id", "_week"]).where(before & (F.col("b_adm") < F.col("a_dis")))
    return pairs.select(
        "patient_id",
        F.col("a_visit").alias("first_visit_id"),
        F.col("b_visit").alias("second_visit_id"),
        F.coalesce(F.col("a_hospital") == F.col("b_hospital"), F.lit(False)).alias("same_hospital"),
        F.datediff(F.least("a_dis", "b_dis"), "b_adm").alias("overlap_days"),
    )


def cross_hospital_readmissions(spark: SparkSession, folder: str) -> DataFrame:
    """Readmissions at a different hospital from the previous visit, per hospital pair."""
    f = flagged_fact(Feeds.read(spark, folder), lag=["hospital_id"])
    moved = f.where(
        (F.col("is_readmission_30d") == 1)
        & F.col("hospital_id").isNotNull()
        & F.col("prev_hospital_id").isNotNull()
        & (F.col("hospital_id") != F.col("prev_hospital_id"))
    )
    return moved.groupBy(F.col("prev_hospital_id").alias("from_hospital_id"), F.col("hospital_id").alias("to_hospital_id")).agg(
        F.count(F.lit(1)).alias("readmissions")
    )


def readmission_diagnosis_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Readmissions by the previous visit's diagnosis and the readmission's diagnosis."""
    f = flagged_fact(Feeds.read(spark, folder), lag=["diagnosis_desc"]).where(F.col("is_readmission_30d") == 1)
    agg = f.groupBy(F.col("prev_diagnosis_desc").alias("from_desc"), F.col("diagnosis_desc").alias("to_desc")).agg(
        F.count(F.lit(1)).alias("readmissions")
    )
    return agg.withColumn("same_diagnosis", F.col("from_desc").eqNullSafe(F.col("to_desc")))


def frequent_readmitters(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k patients with the most 30-day readmissions."""
    f = flagged_fact(Feeds.read(spark, folder)).where(F.col("patient_id").isNotNull())
    per = f.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("is_readmission_30d").cast("long").alias("readmissions")
    )
    order = [F.col("readmissions").desc(), F.col("visits").desc(), F.col("patient_id").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank_no"), "patient_id", "visits", "readmissions")


def care_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Chains of visits linked by 30-day readmissions, one row per episode."""
    f = flagged_fact(Feeds.read(spark, folder), columns=["cost"]).where(F.col("patient_id").isNotNull())
    starts = f.withColumn("_start", 1 - F.col("is_readmission_30d"))
    numbered = sequence_scan(starts, "patient_id", SEQUENCE_ORDER, running_sum=["_start"])
    order = F.struct(*[F.col(c) for c in SEQUENCE_ORDER])
    return numbered.groupBy("patient_id", F.col("cum__start").cast("int").alias("episode_no")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.min_by("admission_date", order).alias("first_admission"),
        F.max_by("discharge_date", order).alias("last_discharge"),
        F.sum("cost").alias("total_cost"),
    )


def kpi_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One row of control totals reconciling the KPI table with the fact."""
    feeds = Feeds.read(spark, folder)
    flags = flagged_fact(feeds, columns=["hospital_id", "hospital_name", "diagnosis_desc", "cost"])
    kpi = readmission_kpis(flags)
    gap = F.col("days_since_last_visit")
    zero = F.lit(0).cast("long")
    from_flags = flags.select(
        F.lit(1).cast("long").alias("fact_rows"),
        zero.alias("kpi_visits"),
        zero.alias("kpi_rows"),
        F.when(gap.isNull(), 1).otherwise(0).cast("long").alias("null_gaps"),
        F.when(gap < 0, 1).otherwise(0).cast("long").alias("negative_gaps"),
        F.when(gap == 0, 1).otherwise(0).cast("long").alias("gap_0"),
        F.when(gap == 30, 1).otherwise(0).cast("long").alias("gap_30"),
        F.when(gap == 31, 1).otherwise(0).cast("long").alias("gap_31"),
        F.col("is_readmission_30d").cast("long").alias("readmissions"),
        F.col("cost").alias("total_cost"),
    )
    from_kpi = kpi.select(
        zero.alias("fact_rows"),
        F.col("total_visits").alias("kpi_visits"),
        F.lit(1).cast("long").alias("kpi_rows"),
        *[zero.alias(c) for c in ["null_gaps", "negative_gaps", "gap_0", "gap_30", "gap_31", "readmissions"]],
        F.lit(None).cast("decimal(18,2)").alias("total_cost"),
    )
    both = from_flags.unionByName(from_kpi)
    sums = [F.sum(c).cast("long").alias(c) for c in both.columns if c != "total_cost"]
    return both.agg(*sums, F.sum("total_cost").alias("total_cost"))


# Words of diagnosis descriptions that tell the clinical category.
CATEGORY_WORDS = {
    "Cardiology": ["cardiac", "vascular"],
    "Dermatology": ["dermal"],
    "Endocrinology": ["thyroid", "adrenal"],
    "Gastroenterology": ["gastric", "hepatic", "pancreatic", "biliary", "colonic"],
    "Haematology": ["lymphatic"],
    "Nephrology": ["renal"],
    "Neurology": ["cerebral", "spinal"],
    "Ophthalmology": ["ocular"],
    "Orthopaedics": ["skeletal"],
    "Otology": ["otic"],
    "Pulmonology": ["pulmonary", "bronchial"],
    "Urology": ["urinary"],
}


def diagnosis_category(desc: Column, words: dict[str, list[str]] = CATEGORY_WORDS) -> Column:
    """The category of the first listed word in a description, in any case; 'Other' when there is none.

    A word counts if no letter stands directly before or after it.
    """
    category = {word.lower(): name for name, own in words.items() for word in own}
    listed = "|".join(re.escape(word) for word in sorted(category, key=len, reverse=True))
    found = F.lower(F.regexp_extract(desc, rf"(?i)(?<!\p{{L}})({listed})(?!\p{{L}})", 1))
    mapping = F.create_map(*[F.lit(x) for pair in category.items() for x in pair])
    return F.coalesce(F.element_at(mapping, found), F.lit("Other"))


def readmissions_by_diagnosis_category(spark: SparkSession, folder: str, words: dict[str, list[str]] = CATEGORY_WORDS) -> DataFrame:
    """Readmissions per clinical diagnosis category, most first."""
    f = flagged_fact(Feeds.read(spark, folder), columns=["diagnosis_desc"])
    by = f.groupBy(diagnosis_category(F.col("diagnosis_desc"), words).alias("diagnosis_category"))
    return by.agg(F.sum("is_readmission_30d").cast("long").alias("readm")).orderBy(F.desc("readm"), "diagnosis_category")


def hospital_quarter_kpi_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per hospital and admission quarter: visits, readmissions, rate and change against the previous quarter.

    Rows are first aggregated per (hospital, quarter), so each hospital's
    window holds at most one row per quarter however many visits it has.
    """
    f = flagged_fact(Feeds.read(spark, folder), columns=["hospital_id"]).where(
        F.col("hospital_id").isNotNull() & F.col("admission_date").isNotNull()
    )
    q = _rate_table(f.withColumn("quarter_start", F.trunc("admission_date", "quarter")), ["hospital_id", "quarter_start"])
    w = Window.partitionBy("hospital_id").orderBy("quarter_start")
    prev = F.lag("readmission_rate").over(w)
    prev_q = F.lag("quarter_start").over(w)
    consecutive = prev_q == F.add_months(F.col("quarter_start"), -3)
    return q.select(
        "hospital_id",
        "quarter_start",
        "visits",
        "readmissions",
        "readmission_rate",
        F.when(consecutive, prev).alias("previous_rate"),
        F.when(consecutive, F.col("readmission_rate") - prev).alias("rate_change"),
    )
