"""Money amounts written as text with a decimal comma."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicledger.functions.text import col_of

MONEY = "decimal(18,2)"

_NUMBER = r"[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)"


def _pointed(c: Column | str) -> Column:
    return F.translate(col_of(c), ",", ".")


def parse_amount(c: Column | str) -> Column:
    """Amount from text: commas become points, then the longest leading signed
    decimal is read and rounded half away from zero to 2 places; text with no
    leading number reads as 0. Null stays null.

    `1.234,56` reads as 1.234 (the thousands dot ends the number); callers flag
    such rows with `is_partial_amount`.
    """
    c = col_of(c)
    prefix = F.regexp_extract(_pointed(c), rf"^({_NUMBER})", 1)
    value = F.round(prefix.try_cast("decimal(38,10)"), 2).cast(MONEY)
    return F.when(c.isNotNull(), F.coalesce(value, F.lit(0).cast(MONEY)))


def is_partial_amount(c: Column | str) -> Column:
    """True when non-null amount text is not wholly a number once commas are points."""
    c = col_of(c)
    return c.isNotNull() & ~_pointed(c).rlike(rf"^{_NUMBER}$")


def per_inhabitant(amount: Column | str, population: Column | str) -> Column:
    """amount / population rounded half away from zero to 2 places; null without population."""
    pop = col_of(population).cast("decimal(20,0)")
    return F.round(F.try_divide(col_of(amount), pop), 2).cast(MONEY)
