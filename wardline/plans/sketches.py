"""Approximate answers that stay cheap at any scale, and a reproducible sample."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.plans.silver import rebuild_fact
from wardline.session import store
from wardline.sources.tables import Feeds

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Daily patient summaries have 2 to this power registers: a standard error of about 1.1%.
SUMMARY_BITS = 13
# Accuracy of the quantile sketch: rank error about n / accuracy.
QUANTILE_ACCURACY = 10_000
# Heavy-hitter share of a hospital's visits.
HEAVY_SHARE = 0.05
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def approx_distinct_patients_per_hospital(spark: SparkSession, folder: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact visits and a HyperLogLog estimate of distinct patients per hospital.

    The sketch merges map-side, so a hospital with a huge share of visits
    shuffles one small sketch per partition instead of its patient ids.
    """
    fact = rebuild_fact(Feeds.read(spark, folder), ["hospital_id", "patient_id"])
    return fact.groupBy("hospital_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.approx_count_distinct("patient_id", rsd).cast("long").alias("patients_estimate"),
    )


def daily_patients(visits: DataFrame, bits: int = SUMMARY_BITS) -> DataFrame:
    """(hospital_id, day, patients): a mergeable summary of each hospital's patients for each admission day."""
    return visits.groupBy("hospital_id", F.col("admission_date").alias("day")).agg(F.hll_sketch_agg("patient_id", bits).alias("patients"))


def patients_by_period(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimated distinct patients per hospital and period, from daily summaries alone.

    ``periods`` has period_start and period_end, both included. Days that lie
    in the same periods are merged first, so a day isn't merged anew for each
    of the many periods that it may belong to.
    """
    day = F.explode(F.sequence("period_start", "period_end")).alias("day")
    days = periods.where("period_start <= period_end").distinct().select("period_start", "period_end", day)
    calendar = days.groupBy("day").agg(F.sort_array(F.collect_list(F.struct("period_start", "period_end"))).alias("periods"))
    stretches = summaries.join(calendar, "day").groupBy("hospital_id", "periods").agg(F.hll_union_agg("patients").alias("patients"))
    merged = stretches.select("hospital_id", "patients", F.explode("periods").alias("period")).groupBy("period", "hospital_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("patients_estimate")
    )
    return merged.select("period.*", "hospital_id", "patients_estimate")


def active_patients_by_period(
    spark: SparkSession, folder: str, periods: Sequence[tuple[dt.date, dt.date]] | None = None, target: str | None = None
) -> DataFrame:
    """Distinct patients of each hospital in any period, without reading the visits again.

    By default the periods are the twelve months up to each month of 2021 to
    2025. The daily summaries are written to ``target`` (default: a new folder
    in the checkpoint folder); ``patients_by_period`` answers more periods from them.
    """
    visits = rebuild_fact(Feeds.read(spark, folder), ["hospital_id", "patient_id", "admission_date"]).dropna(subset=["patient_id", "admission_date"])
    summaries = store(daily_patients(visits), "daily-patients", target)
    if periods is None:
        month = F.explode(F.sequence(F.lit(dt.date(2021, 1, 1)), F.lit(dt.date(2025, 12, 1)), F.expr("INTERVAL 1 MONTH"))).alias("month")
        asked = spark.range(1).select(month).select(F.add_months("month", -11).alias("period_start"), F.last_day("month").alias("period_end"))
    else:
        asked = spark.createDataFrame(list(periods), "period_start date, period_end date")
    return patients_by_period(summaries, asked)


def approx_cost_quantiles_by_diagnosis(
    spark: SparkSession, folder: str, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median, 90th and 99th percentile cost per diagnosis description."""
    fact = rebuild_fact(Feeds.read(spark, folder), ["diagnosis_desc", "cost"]).where(F.col("cost").isNotNull())
    q = F.percentile_approx(F.col("cost").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = fact.groupBy("diagnosis_desc").agg(F.count(F.lit(1)).alias("visits"), q.alias("_q"))
    return agg.select("diagnosis_desc", "visits", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_top_diagnoses_per_hospital(spark: SparkSession, folder: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Diagnosis descriptions holding at least ``share`` of a hospital's visits.

    Counts per (hospital, description) combine map-side, so the shuffled data
    is bounded by hospitals x descriptions whatever the visit volume; the
    counts reported are therefore exact, well inside the allowed error.
    """
    fact = rebuild_fact(Feeds.read(spark, folder), ["hospital_id", "diagnosis_desc"]).where(
        F.col("hospital_id").isNotNull() & F.col("diagnosis_desc").isNotNull()
    )
    pairs = fact.groupBy("hospital_id", "diagnosis_desc").agg(F.count(F.lit(1)).alias("visits_estimate"))
    # Hospital totals from the pair counts: rows with a description are all counted there.
    totals = pairs.groupBy("hospital_id").agg(F.sum("visits_estimate").alias("_n"))
    return (
        pairs.join(totals, "hospital_id")
        .where(F.col("visits_estimate") >= F.col("_n") * F.lit(share))
        .select("hospital_id", "diagnosis_desc", "visits_estimate")
    )


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows kept independently with probability ``fraction``, decided by a hash of key and seed.

    Unlike ``rand(seed)``, the choice does not depend on how rows are
    partitioned, so the same seed on the same data gives the same sample.
    """
    u = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return df.where(u < F.lit(fraction))


def stratified_visit_sample(
    spark: SparkSession, folder: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """A 1% sample of visits within each hospital, reproducible by seed."""
    fact = rebuild_fact(Feeds.read(spark, folder), ["visit_id", "hospital_id", "admission_date", "cost"]).where(F.col("visit_id").isNotNull())
    return bernoulli_sample(fact, "visit_id", fraction, seed).select("visit_id", "hospital_id", "admission_date", "cost")
