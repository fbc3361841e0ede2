"""Text expressions shared by every job.

All helpers return Spark Column expressions built from built-in functions, so
they stay inside whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace removed by strip: space, tab, line feed, vertical tab, form feed,
# carriage return and NUL.
WHITESPACE = " \t\n\u000b\f\r\u0000"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (tabs and line breaks too)."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True for null, empty or whitespace-only text."""
    c = col_of(c)
    return c.isNull() | (strip(c) == "")


def not_blank(c: Column | str) -> Column:
    """True for text with a character that `strip` would keep."""
    c = col_of(c)
    # Whitespace sorts before "!", so most texts need only the first comparison.
    return c.isNotNull() & ((c >= "!") | (strip(c) != ""))


def leading_int(c: Column | str) -> Column:
    """Integer value of the leading digits of a text; null when there are none."""
    digits = F.regexp_extract(col_of(c), r"^([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("long"))


def lookup(pairs: Iterable[tuple[str, str]], key: Column | str) -> Column:
    """Look a text up in a small literal dictionary; null when absent."""
    flat: list[Column] = []
    for k, v in pairs:
        flat += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*flat), col_of(key))


def _accented_letters() -> dict[str, str]:
    """Lower-case Latin letters with marks, and the ASCII letter that each is built on."""
    letters = map(chr, (*range(0xC0, 0x250), *range(0x1E00, 0x1F00)))
    bases = {c: unicodedata.normalize("NFD", c)[0] for c in letters if c == c.lower()}
    struck = dict(zip("øłđħŧ", "oldht"))  # Unicode doesn't take these apart
    return {c: base for c, base in bases.items() if base != c and base.isascii() and base.isalpha()} | struck


ACCENTED = _accented_letters()


def slug(c: Column | str) -> Column:
    """URL slug: fold accented Latin letters, lower-case, other runs -> '-'."""
    lowered = F.regexp_replace(F.lower(col_of(c)), r"\p{M}+", "")  # marks that follow their letter
    folded = F.translate(lowered, "".join(ACCENTED), "".join(ACCENTED.values()))
    dashed = F.regexp_replace(folded, r"[^a-z0-9_-]+", "-")
    return F.regexp_replace(F.regexp_replace(dashed, r"-{2,}", "-"), r"^-+|-+$", "")


def content_hash(*cols: Column | str) -> Column:
    """Stable SHA-256 of several text values; nulls and separators are kept distinct."""
    parts = [F.coalesce(F.concat(F.lit("v"), col_of(c).cast("string")), F.lit("n")) for c in cols]
    return F.sha2(F.to_json(F.array(*parts)), 256)
