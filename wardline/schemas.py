"""Typed shapes of the silver and gold tables and the casts that produce them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.functions.digest import name_digest
from wardline.functions.parsing import parse_date_strict, parse_money, parse_whole_number

PATIENT_DIM_COLUMNS = [
    "patient_id",
    "first_name",
    "last_name",
    "gender",
    "dob",
    "city",
    "patient_first_last_name_masked",
]
HOSPITAL_DIM_COLUMNS = ["hospital_id", "hospital_name", "city", "bed_count"]
DIAGNOSIS_DIM_COLUMNS = ["diagnosis_code", "diagnosis_desc"]

# Column order of the enriched visit fact: the join keys first, as a join by
# column name places them, then visit values and the copied attributes.
FACT_COLUMNS = [
    "diagnosis_code",
    "hospital_id",
    "patient_id",
    "visit_id",
    "admission_date",
    "discharge_date",
    "cost",
    "first_name",
    "last_name",
    "gender",
    "dob",
    "patient_city",
    "patient_first_last_name_masked",
    "hospital_name",
    "hospital_city",
    "bed_count",
    "diagnosis_desc",
]

FACT_SCHEMA = T.StructType(
    [
        T.StructField("diagnosis_code", T.StringType()),
        T.StructField("hospital_id", T.StringType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("visit_id", T.StringType()),
        T.StructField("admission_date", T.DateType()),
        T.StructField("discharge_date", T.DateType()),
        T.StructField("cost", T.DecimalType(18, 2)),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("dob", T.DateType()),
        T.StructField("patient_city", T.StringType()),
        T.StructField("patient_first_last_name_masked", T.StringType()),
        T.StructField("hospital_name", T.StringType()),
        T.StructField("hospital_city", T.StringType()),
        T.StructField("bed_count", T.IntegerType()),
        T.StructField("diagnosis_desc", T.StringType()),
    ]
)

PATIENT_DIM_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("dob", T.DateType()),
        T.StructField("city", T.StringType()),
        T.StructField("patient_first_last_name_masked", T.StringType()),
    ]
)
HOSPITAL_DIM_SCHEMA = T.StructType(
    [
        T.StructField("hospital_id", T.StringType()),
        T.StructField("hospital_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("bed_count", T.IntegerType()),
    ]
)
DIAGNOSIS_DIM_SCHEMA = T.StructType(
    [
        T.StructField("diagnosis_code", T.StringType()),
        T.StructField("diagnosis_desc", T.StringType()),
    ]
)


def typed_patients(raw: DataFrame) -> DataFrame:
    """Patient lines typed for the dimension, with the name digest."""
    return raw.withColumns(
        {
            "dob": parse_date_strict("dob"),
            "patient_first_last_name_masked": name_digest("first_name", "last_name"),
        }
    )


def typed_hospitals(raw: DataFrame) -> DataFrame:
    """Hospital lines typed for the dimension."""
    return raw.withColumn("bed_count", parse_whole_number("bed_count"))


def typed_visits(raw: DataFrame) -> DataFrame:
    """Visit lines with dates and cost parsed; unparseable values become NULL."""
    return raw.withColumns(
        {
            "admission_date": parse_date_strict("admission_date"),
            "discharge_date": parse_date_strict("discharge_date"),
            "cost": parse_money("cost"),
        }
    )


def empty_like(spark, schema: T.StructType) -> DataFrame:
    """An empty DataFrame with the given schema, for a missing table."""
    return spark.createDataFrame([], schema)


def cast_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast the schema's columns, in its order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
