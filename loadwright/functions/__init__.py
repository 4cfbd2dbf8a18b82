"""Column expressions built only from Spark's built-in functions.

They stay inside whole-stage code generation, so they cost no Python round trip.
"""

from loadwright.functions.dates import age_in_365_day_periods, parse_mdy_date
from loadwright.functions.money import money_to_long

__all__ = [
    "age_in_365_day_periods",
    "parse_mdy_date",
    "money_to_long",
]
