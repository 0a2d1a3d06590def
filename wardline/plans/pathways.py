"""Care pathways: sequences of diagnoses that many patients go through."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.readmission import SEQUENCE_ORDER
from wardline.plans.silver import rebuild_fact
from wardline.session import materialize
from wardline.sources.tables import Feeds

# No pathway is cut off for its length.
ANY_LENGTH = 2**31 - 1


def frequent_pathways(visits: DataFrame, share: str = "0.01", fewest: int = 10) -> DataFrame:
    """(pathway, visits, patients): lists of two or more descriptions that enough patients follow.

    A patient follows a pathway if their visits hold its descriptions in this
    order, whatever lies between. Enough are ``share`` (a decimal as text, so
    that it is exact) of all patients, and ``fewest``. ``visits`` has
    patient_id, diagnosis_desc and the columns that order a patient's visits.
    A patient's history is one row, so it must fit into a task's memory.
    """
    row = F.struct(*SEQUENCE_ORDER, "diagnosis_desc")
    histories = visits.groupBy("patient_id").agg(F.sort_array(F.collect_list(row))["diagnosis_desc"].alias("history"))
    histories = materialize(histories.select(F.transform("history", lambda d: F.array(d)).alias("sequence")))
    patients = histories.count()
    enough = max(fewest, 1, -(-patients * Fraction(share) // 1))
    # Half a patient less, as the miner rounds the share of patients up again.
    support = min(1.0, float((enough - Fraction(1, 2)) / max(patients, 1)))
    miner = PrefixSpan(minSupport=support, maxPatternLength=ANY_LENGTH)
    found = miner.findFrequentSequentialPatterns(histories)
    pathways = found.select(F.flatten("sequence").alias("pathway"), F.size("sequence").alias("visits"), F.col("freq").alias("patients"))
    return pathways.where((F.col("visits") >= 2) & (F.col("patients") >= int(enough)))


def common_care_pathways(spark: SparkSession, folder: str, share: str = "0.01", fewest: int = 10) -> DataFrame:
    """Sequences of diagnoses followed by at least 1% of all patients."""
    fact = rebuild_fact(Feeds.read(spark, folder), ["patient_id", "diagnosis_desc", *SEQUENCE_ORDER])
    known = fact.dropna(subset=["patient_id", "visit_id", "admission_date", "diagnosis_desc"])
    return frequent_pathways(known, share, fewest)
