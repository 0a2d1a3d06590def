"""Column expressions shared by the operators: strict parsers, digests, rates."""

from wardline.functions.parsing import (
    parse_date_strict,
    parse_money,
    parse_whole_number,
    landing_day_of,
)
from wardline.functions.digest import name_digest
from wardline.functions.rates import half_up_rate

__all__ = [
    "parse_date_strict",
    "parse_money",
    "parse_whole_number",
    "landing_day_of",
    "name_digest",
    "half_up_rate",
]
