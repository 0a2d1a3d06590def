"""Enriching visits with the patient, hospital and diagnosis dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.schemas import FACT_COLUMNS


def enrich_visits(
    visits: DataFrame,
    patients: DataFrame,
    hospitals: DataFrame,
    diagnoses: DataFrame,
    keep: tuple[str, ...] = (),
    columns: Sequence[str] = FACT_COLUMNS,
) -> DataFrame:
    """Left-joins typed visits to the three dimensions by exact key text.

    A visit whose key is NULL or unknown keeps NULL attributes; dimensions hold
    one row per key, so the joins never add or drop visits. The colliding
    ``city`` columns become ``patient_city`` and ``hospital_city``. Hospitals
    and diagnoses are small and bounded; Spark broadcasts them when their
    estimated size is under the broadcast threshold (and AQE re-checks at run
    time), while the patient join, which grows with the data, shuffles.
    ``keep`` names extra visit columns (such as lineage) to carry through;
    ``columns`` are the fact columns wanted. A dimension none of whose
    attributes is wanted isn't joined, as the join would change nothing.
    """
    p = patients.select(
        "patient_id",
        "first_name",
        "last_name",
        "gender",
        "dob",
        F.col("city").alias("patient_city"),
        "patient_first_last_name_masked",
    ).where(F.col("patient_id").isNotNull())
    h = hospitals.select(
        "hospital_id", "hospital_name", F.col("city").alias("hospital_city"), "bed_count"
    ).where(F.col("hospital_id").isNotNull())
    d = diagnoses.select("diagnosis_code", "diagnosis_desc").where(F.col("diagnosis_code").isNotNull())
    for dimension, key in ((p, "patient_id"), (h, "hospital_id"), (d, "diagnosis_code")):
        if (set(dimension.columns) - {key}) & set(columns):
            visits = visits.join(dimension, key, "left")
    return visits.select(*columns, *keep)
