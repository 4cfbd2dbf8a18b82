"""Money text as the claim exports write it ("$12,345", "$0")."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A dollar sign, then either plain digits or digits grouped in threes by commas.
MONEY_PATTERN = r"^\$([0-9]+|[0-9]{1,3}(,[0-9]{3})+)\z"


def money_to_long(col: Column | str) -> Column:
    """Whole-dollar amount of a money text, as bigint.

    Surrounding spaces are ignored.  NULL, empty text, text without the dollar
    sign, badly grouped digits and amounts beyond bigint all give NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c)
    return F.when(
        t.rlike(MONEY_PATTERN),
        F.regexp_replace(t, r"[$,]", "").try_cast("bigint"),
    )
