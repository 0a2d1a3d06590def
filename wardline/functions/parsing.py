"""Strict, lenient-by-NULL parsers for the text values that feeds land.

Feeds arrive as text. Silver types them with these expressions: a value that
does not match the expected shape becomes NULL instead of failing the run, so
one bad line never blocks a micro-batch. All of them are built-in Spark
expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes accepted by the parsers. They end with \z, as $ would let a line break follow.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+\z"
# Landed file names carry their landing day: <feed>_<yyyymmdd>_<suffix>.csv
LANDING_DAY_PATTERN = r"_([0-9]{8})_[^/]*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_strict(c: str | Column) -> Column:
    """A date from text shaped exactly yyyy-MM-dd that names a real day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_money(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """A decimal from an optional '-', digits and up to two decimals, else NULL."""
    c = _col(c)
    return F.when(c.rlike(MONEY_PATTERN), c.try_cast(f"decimal({precision},{scale})"))


def parse_whole_number(c: str | Column) -> Column:
    """An int from an optionally signed whole number that fits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER_PATTERN), c.try_cast("int"))


def landing_day_of(file_name: str | Column) -> Column:
    """The landing day encoded in a landed file's name, NULL when absent."""
    day = F.regexp_extract(_col(file_name), LANDING_DAY_PATTERN, 1)
    return F.when(day != "", F.try_to_date(day, "yyyyMMdd"))
