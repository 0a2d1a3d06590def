"""30-day readmission flags.

A visit is a readmission when its admission comes at most ``days`` days after
the discharge of the previous visit of the same patient. There is no lower
bound, so same-day returns and overlapping stays count; the gap is measured
from the previous row, not from the latest discharge so far; it spans
hospitals and diagnoses and is credited to the later visit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.sequence import sequence_scan

# Visits of a patient are ordered by admission, then discharge, then visit id.
SEQUENCE_ORDER = ["admission_date", "discharge_date", "visit_id"]

FLAG_COLUMNS = [
    "visit_id",
    "patient_id",
    "hospital_id",
    "hospital_name",
    "diagnosis_desc",
    "admission_date",
    "discharge_date",
    "cost",
    "previous_discharge",
    "days_since_last_visit",
    "is_readmission_30d",
]


def flag_readmissions(
    visits: DataFrame,
    entity: str = "patient_id",
    start: str = "admission_date",
    end: str = "discharge_date",
    tiebreak: Sequence[str] = ("discharge_date", "visit_id"),
    days: int = 30,
    lag: Sequence[str] = (),
    lead: Sequence[str] = (),
) -> DataFrame:
    """Adds previous_discharge, days_since_last_visit and is_readmission_30d.

    Extra ``lag`` / ``lead`` columns expose the neighbouring visits' values as
    ``prev_<c>`` / ``next_<c>`` for reports built on the same sequence.
    """
    order = [start, *[c for c in tiebreak if c != start]]
    seq = sequence_scan(visits, entity, order, lag=[end, *lag], lead=list(lead))
    return (
        seq.withColumn("previous_discharge", F.col(f"prev_{end}"))
        .withColumn("days_since_last_visit", F.datediff(F.col(start), F.col("previous_discharge")))
        .withColumn(
            "is_readmission_30d",
            F.when(F.col("days_since_last_visit") <= days, 1).otherwise(0),
        )
    )


# Fact columns the flag table is computed from.
FLAG_INPUTS = [c for c in FLAG_COLUMNS if c not in ("previous_discharge", "days_since_last_visit", "is_readmission_30d")]


def readmission_flags(fact: DataFrame, days: int = 30) -> DataFrame:
    """The per-visit flag table over an enriched visit fact.

    Only the columns the table needs enter the sequence, which is written out
    once; the rest of the fact (patient names, digests) is never computed.
    """
    return flag_readmissions(fact.select(*FLAG_INPUTS), days=days).select(*FLAG_COLUMNS)
