"""Column types inferred from text values.

Types are tried from the narrowest to the widest: whole numbers, numbers, days
and text. A column has the first type whose form all its values have.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.functions.parsing import parse_date_strict

TYPES = ("bigint", "double", "date", "string")


def parse_as(column: str, kind: str) -> Column:
    """A text column as one of ``TYPES``; values without its form are NULL."""
    value = F.col(column)
    if kind == "bigint":
        return F.when(value.rlike(r"^-?[0-9]+\z"), value.try_cast("bigint"))
    if kind == "double":
        return F.when(value.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), value.try_cast("double"))
    return parse_date_strict(value) if kind == "date" else value


def type_counts(column: str) -> Column:
    """An aggregate: how many values have the form of each type. All have that of text."""
    return F.struct(*[F.count(parse_as(column, kind)).alias(kind) for kind in TYPES])


def inferred_type(counts: Column) -> Column:
    """The first type that all values of some ``type_counts`` fit; text if there are none."""
    kind = F.when(counts["string"] == 0, "string")
    for name in TYPES:
        kind = kind.when(counts[name] == counts["string"], name)
    return kind
