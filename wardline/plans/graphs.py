"""Graph jobs: hospital ranking by readmission transfers, patient record linkage."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.functions.parsing import parse_date_strict
from wardline.operators.graph import connected_components, pagerank
from wardline.plans.analytics import cross_hospital_readmissions
from wardline.sources.tables import Feeds


def hospital_transfer_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of hospitals over readmissions that move from one hospital to another."""
    edges = cross_hospital_readmissions(spark, folder)
    ranks = pagerank(edges, src="from_hospital_id", dst="to_hospital_id", weight="readmissions")
    return ranks.select(F.col("node").alias("hospital_id"), "rank")


@F.pandas_udf(T.StringType())
def nfc_lower(s: pd.Series) -> pd.Series:
    """Unicode NFC normalisation then lower-casing (Spark has no built-in NFC)."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).lower())


def match_keys(patients: DataFrame) -> DataFrame:
    """(patient_id, match key) for lines with an id, both names and a valid dob."""
    dob = parse_date_strict("dob")
    usable = patients.where(
        F.col("patient_id").isNotNull() & F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & dob.isNotNull()
    )
    key = F.struct(
        nfc_lower(F.trim("first_name")).alias("first"), nfc_lower(F.trim("last_name")).alias("last"), dob.alias("dob")
    )
    return usable.select("patient_id", key.alias("match_key"))


def patient_record_linkage(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of patient ids linked through equal normalised names and birth date."""
    keys = match_keys(Feeds.read(spark, folder).accepted("patient")).distinct()
    comps = connected_components(keys, node="patient_id", group="match_key")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        comps.join(sizes, "component")
        .where(F.col("cluster_size") >= 2)
        .select("patient_id", F.col("component").alias("cluster_id"), "cluster_size")
    )
