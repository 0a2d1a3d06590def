"""What readmissions cost, how many a hospital's patients would lead one to expect, and how soon patients return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.plans.analytics import flagged_fact
from wardline.session import materialize
from wardline.sources.tables import Feeds


def cost_impact(flags: DataFrame) -> DataFrame:
    """Per hospital, its readmissions' cost against first visits for the same diagnoses.

    ``flags`` has hospital_id, diagnosis_desc, cost and is_readmission_30d. A
    diagnosis's usual cost is the mean over its first visits everywhere; a
    missing description is a diagnosis of its own.
    """
    returned = F.col("is_readmission_30d") == 1
    usual = flags.where(~returned).groupBy(F.col("diagnosis_desc").alias("_desc")).agg(F.avg(F.col("cost").cast("double")).alias("usual"))
    joined = flags.where(returned).join(usual, F.col("diagnosis_desc").eqNullSafe(F.col("_desc")), "left")
    known = F.col("cost").isNotNull() & F.col("usual").isNotNull()
    totals = joined.groupBy("hospital_id").agg(
        F.count(F.lit(1)).alias("readmissions"),
        F.count(F.when(known, 1)).alias("compared"),
        F.sum(F.when(known, F.col("cost"))).cast("decimal(28,2)").alias("readmission_cost"),
        F.sum(F.when(known, F.col("usual"))).alias("first_visit_cost"),
    )
    return totals.withColumn("extra_cost", F.col("readmission_cost").cast("double") - F.col("first_visit_cost"))


def readmission_cost_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Extra cost of readmissions per hospital."""
    flags = flagged_fact(Feeds.read(spark, folder), columns=["hospital_id", "diagnosis_desc", "cost"])
    return cost_impact(materialize(flags.select("hospital_id", "diagnosis_desc", "cost", "is_readmission_30d")))


def excess_readmissions(flags: DataFrame) -> DataFrame:
    """Per hospital, its readmissions against the sum of its visits' risks.

    A visit's risk is the share of readmissions among all visits with its
    diagnosis. Visits are counted per hospital and diagnosis first, so the
    risks are joined to these counts and not to the visits.
    """
    counts = flags.groupBy("hospital_id", "diagnosis_desc").agg(F.count(F.lit(1)).alias("n"), F.sum("is_readmission_30d").alias("r"))
    counts = materialize(counts)
    risk = counts.groupBy(F.col("diagnosis_desc").alias("_desc")).agg((F.sum("r") / F.sum("n")).alias("p"))
    joined = counts.join(risk, F.col("diagnosis_desc").eqNullSafe(F.col("_desc")))
    totals = joined.groupBy("hospital_id").agg(
        F.sum("n").alias("visits"),
        F.sum("r").cast("long").alias("readmissions"),
        F.sum(F.col("n") * F.col("p")).alias("expected"),
        F.sum(F.col("n") * F.col("p") * (1 - F.col("p"))).alias("_variance"),
    )
    score = (F.col("readmissions") - F.col("expected")) / F.sqrt("_variance")
    return totals.select(
        "hospital_id",
        "visits",
        "readmissions",
        "expected",
        F.when(F.col("expected") > 0, F.col("readmissions") / F.col("expected")).alias("ratio"),
        F.when(F.col("_variance") > 0, F.round(score, 3)).alias("z_score"),
    )


def hospital_excess_readmissions(spark: SparkSession, folder: str) -> DataFrame:
    """Each hospital's readmissions against what its mix of diagnoses would lead one to expect."""
    return excess_readmissions(flagged_fact(Feeds.read(spark, folder), columns=["hospital_id", "diagnosis_desc"]))


def return_curve(stays: DataFrame) -> DataFrame:
    """Share of patients not yet back by day (Kaplan-Meier), per diagnosis.

    ``stays`` has diagnosis_desc, days and returned: the days until the return
    or, without one, until the end of follow-up. Both are counted per diagnosis
    and day before any ordering, so a window holds one row per day.
    """
    days = stays.groupBy("diagnosis_desc", F.col("days").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("returned"), 1)).alias("returned")
    )
    by_day = Window.partitionBy("diagnosis_desc").orderBy("day")
    at_risk = F.sum("n").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    kept = F.product(1 - F.col("returned") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    curve = days.withColumn("at_risk", at_risk).where("returned > 0").withColumn("not_returned_share", kept)
    return curve.select("diagnosis_desc", "day", "at_risk", "returned", "not_returned_share")


def time_to_return_curve(spark: SparkSession, folder: str) -> DataFrame:
    """How many discharged patients are not yet back after each number of days, per diagnosis.

    Follow-up ends with the latest admission. A patient's next visit is the
    return, also when it begins before the discharge (day 0).
    """
    flags = flagged_fact(Feeds.read(spark, folder), columns=["diagnosis_desc"], lead=["admission_date"])
    flags = materialize(flags.select("patient_id", "diagnosis_desc", "admission_date", "discharge_date", "has_next", "next_admission_date"))
    last = F.lit(flags.agg(F.max("admission_date")).first()[0]).cast("date")
    followed = flags.where(F.col("patient_id").isNotNull() & F.col("admission_date").isNotNull() & (F.col("discharge_date") <= last))
    until = F.when(F.col("has_next"), F.greatest(F.lit(0), F.datediff("next_admission_date", "discharge_date")))
    days = until.otherwise(F.datediff(last, "discharge_date"))
    return return_curve(followed.select("diagnosis_desc", days.alias("days"), F.col("has_next").alias("returned")))
