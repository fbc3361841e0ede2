"""Date parsing for the text date styles found in municipal exports.

Every parser returns null for text it cannot read instead of failing the job.
Dates are built from numeric parts and checked by `try_to_date`, so impossible
calendar dates (31 February) become null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicledger.functions.text import col_of, lookup, strip
from civicledger import lookups


# Day, month token and year without leading zeros; text may follow the day's and the year's digits.
_DAY_MONTH_YEAR = r"(?s)\A0*+([0-9]{1,2})(?:[^0-9-][^-]*)?-([^-]*)-0*+([0-9]{0,4})(?:[^0-9].*)?\z"


def month_token_date(
    c: Column | str,
    months: Sequence[Sequence[str]] = (lookups.MONTHS_CA, lookups.MONTHS_EN),
) -> Column:
    """`day-MONTH-year` text with case-sensitive month tokens.

    Day and year are the leading digits of the first and third parts (none -> 0),
    the stripped second part must be a month token. Years are not widened, so
    `24` is year 24.
    """
    part = lambda i: F.regexp_extract(col_of(c), _DAY_MONTH_YEAR, i)
    month = lookup([(token, f"{i + 1:02}") for tokens in months for i, token in enumerate(tokens)], strip(part(2)))
    return F.try_to_date(F.concat(F.lpad(part(3), 4, "0"), F.lit("-"), month, F.lit("-"), F.lpad(part(1), 2, "0")), "yyyy-MM-dd")


def _matched_date(text: Column, pattern: str, ymd: str) -> Column:
    """Date in text that fits `pattern`, whose groups `ymd` puts in the order year, month, day.

    The text is used twice only, which keeps generated code small where several styles are tried."""
    return F.when(text.rlike(pattern), F.try_to_date(F.regexp_replace(text, pattern, ymd), "yyyy-M-d"))


def day_first_date(c: Column | str, separators: str = "/") -> Column:
    """`d/m/yyyy` text (one or two digit day and month, four digit year).

    Each character of `separators` is accepted, the same one on both sides.
    """
    pattern = r"^\s*([0-9]{{1,2}})\{0}([0-9]{{1,2}})\{0}([0-9]{{4}})\s*$"
    parsed = [_matched_date(col_of(c), pattern.format(s), "$3-$2-$1") for s in separators]
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


def iso_date(c: Column | str) -> Column:
    """`yyyy-mm-dd` text."""
    return _matched_date(col_of(c), r"^\s*([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\s*$", "$1-$2-$3")


def flexible_date(c: Column | str) -> Column:
    """ISO first, then day-first with `/` or `-` separators."""
    return F.coalesce(iso_date(c), day_first_date(c, "/-"))
