"""Releasing visits to people who may not know the patients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.digest import keyed_digest
from wardline.plans.analytics import age_band, flagged_fact, gender_code
from wardline.plans.silver import rebuild_fact
from wardline.session import store
from wardline.sources.tables import Feeds

TRAITS = ["hospital_id", "admission_quarter", "age_band", "gender_code"]
FEWEST_PATIENTS = 5
# Keys for trial runs. Everyone can read them here, so a real release must bring its own.
TRIAL_KEY, EARLIER_TRIAL_KEY = "trial-key-2", "trial-key-1"


def shared_traits(rows: DataFrame, k: int, traits: list[str] = TRAITS, patient: str = "patient_id") -> tuple[DataFrame, DataFrame]:
    """(rows whose traits at least ``k`` patients share, all others); null is a value like any other."""
    rows = rows.withColumn("_traits", F.struct(*traits))
    common = rows.groupBy("_traits").agg(F.count_distinct(patient).alias("_n")).where(F.col("_n") >= k)
    shared = store(common.select("_traits"), "shared-traits")
    return tuple(rows.join(shared, "_traits", how).drop("_traits") for how in ("left_semi", "left_anti"))


def anonymised_visit_extract(spark: SparkSession, folder: str, k: int = FEWEST_PATIENTS, target: str | None = None) -> DataFrame:
    """Visits without ids, names and exact dates, each alike in its traits for at least ``k`` patients.

    Where too few patients share a visit's traits, its hospital is left out;
    where that isn't enough, the visit is withheld. The extract is written to
    ``target`` (default: a new folder in the checkpoint folder).
    """
    visits = flagged_fact(Feeds.read(spark, folder), columns=["hospital_id", "diagnosis_desc", "gender", "dob"])
    visits = store(
        visits.where(F.col("patient_id").isNotNull()).select(
            "patient_id",
            "hospital_id",
            F.trunc("admission_date", "quarter").alias("admission_quarter"),
            age_band().alias("age_band"),
            gender_code().alias("gender_code"),
            "diagnosis_desc",
            F.datediff("discharge_date", "admission_date").alias("length_of_stay"),
            "is_readmission_30d",
        ),
        "visit-traits",
    )
    whole, rest = shared_traits(visits, k)
    rest = store(rest.withColumn("hospital_id", F.lit(None).cast("string")), "blurred-visits")
    blurred, _ = shared_traits(rest, k)
    return store(whole.unionByName(blurred).drop("patient_id"), "visit-extract", target)


def pseudonymised_visit_release(
    spark: SparkSession, folder: str, current_key: str = TRIAL_KEY, previous_key: str | None = EARLIER_TRIAL_KEY, target: str | None = None
) -> DataFrame:
    """All visits under patient pseudonyms that can't be guessed without the key.

    A patient has the same pseudonym in every release under one key. When the
    key changes, the pseudonym under the previous one lets holders of an
    earlier release carry their links over. The release is written to
    ``target`` (default: a new folder in the checkpoint folder).
    """
    released = ["hospital_id", "diagnosis_desc", "admission_date", "discharge_date", "cost"]
    visits = rebuild_fact(Feeds.read(spark, folder), ["patient_id", *released])
    previous = keyed_digest("patient_id", previous_key) if previous_key is not None else F.lit(None).cast("string")
    named = visits.select(keyed_digest("patient_id", current_key).alias("pseudonym"), previous.alias("previous_pseudonym"), *released)
    return store(named, "visit-release", target)
