"""Gold layer: readmission flags, the KPI table and the BI answers built on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.kpi import readmission_kpis
from wardline.operators.readmission import FLAG_INPUTS
from wardline.operators.readmission import readmission_flags as flag_table
from wardline.plans.silver import diagnosis_dimension, rebuild_fact
from wardline.session import store
from wardline.sources.tables import Feeds

# Diagnosis code whose description the "worst hospitals" answer uses by default.
DEFAULT_DIAGNOSIS_CODE = "DG0001"


def flags_of(feeds: Feeds) -> DataFrame:
    return flag_table(rebuild_fact(feeds, FLAG_INPUTS))


def kpis_of(feeds: Feeds, loaded_at: Column | None = None) -> DataFrame:
    return readmission_kpis(flags_of(feeds), loaded_at=loaded_at)


def readmission_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per-visit 30-day readmission flags over the rebuilt fact."""
    return flags_of(Feeds.read(spark, folder))


def hospital_disease_kpi(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Readmission and cost KPIs per hospital and diagnosis description.

    Every run writes the whole table anew, to ``target`` (default: a new folder
    in the checkpoint folder), and returns what it wrote.
    """
    return store(kpis_of(Feeds.read(spark, folder)), "hospital-disease-kpi", target)


def hospital_readmission_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Readmission and cost KPIs per hospital over all diagnoses."""
    flags = flags_of(Feeds.read(spark, folder))
    return readmission_kpis(flags, by=["hospital_id", "hospital_name"]).drop("gold_load_timestamp")


def rank_by_readmission_rate(kpi: DataFrame) -> DataFrame:
    """Every hospital-diagnosis pair's rate, highest first (names repeat)."""
    return kpi.select("hospital_name", "readmission_rate").orderBy(F.col("readmission_rate").desc_nulls_last())


def readmissions_by_diagnosis(kpi: DataFrame, by: str = "diagnosis_desc") -> DataFrame:
    """Readmissions summed per diagnosis description, highest first."""
    return (
        kpi.groupBy(by)
        .agg(F.sum("total_readmissions").cast("long").alias("readm"))
        .orderBy(F.col("readm").desc_nulls_last())
    )


def worst_for_diagnosis(kpi: DataFrame, descriptions: DataFrame, by: str = "diagnosis_desc") -> DataFrame:
    """KPI rows whose description equals one in ``descriptions``, worst rate first.

    ``descriptions`` is a one-column DataFrame (usually one row), so the value
    stays in the plan instead of passing through the driver.
    """
    wanted = descriptions.select(F.col(by).alias("_wanted")).distinct()
    return (
        kpi.join(F.broadcast(wanted), kpi[by] == wanted["_wanted"], "left_semi")
        .drop("gold_load_timestamp")
        .orderBy(F.col("readmission_rate").desc_nulls_last())
    )


def rank_by_cost(kpi: DataFrame, by: str = "diagnosis_desc") -> DataFrame:
    """Total cost of every hospital-diagnosis pair, highest first, NULL totals last."""
    return kpi.select("hospital_name", by, "total_cost").orderBy(F.col("total_cost").desc_nulls_last())


def bi_readmission_rate_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Which hospital has the highest readmission rate."""
    return rank_by_readmission_rate(kpis_of(Feeds.read(spark, folder)))


def bi_readmissions_by_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Which diagnosis causes the most readmissions."""
    return readmissions_by_diagnosis(kpis_of(Feeds.read(spark, folder)))


def bi_worst_hospitals_for_diagnosis(
    spark: SparkSession, folder: str, diagnosis_code: str = DEFAULT_DIAGNOSIS_CODE
) -> DataFrame:
    """Which hospital performs worst for one diagnosis (by default that of DG0001)."""
    feeds = Feeds.read(spark, folder)
    wanted = diagnosis_dimension(feeds).where(F.col("diagnosis_code") == diagnosis_code).select("diagnosis_desc")
    return worst_for_diagnosis(kpis_of(feeds), wanted)


def bi_cost_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Which hospital spends most, per hospital-diagnosis pair."""
    return rank_by_cost(kpis_of(Feeds.read(spark, folder)))


