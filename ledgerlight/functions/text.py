"""Column expressions for text: numbers stored as text, address parts,
white space, years and case-insensitive matching.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space, including line breaks and no-break spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove all leading and trailing white space (not only blanks)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def text_to_long(c) -> Column:
    """Read an integer stored as text.

    Surrounding white space is ignored and ``''`` reads as 0, as database
    casts of text to integers commonly do; text that is not an optional minus
    and digits, or that overflows 64 bits, is NULL. NULL stays NULL.
    """
    s = strip_space(c)
    return (F.when(s == "", F.lit(0).cast("long"))
            .when(s.rlike(r"^-?[0-9]+$"), s.try_cast("long")))


def text_to_double(c) -> Column:
    """Read a number stored as text; ``''`` is 0 and bad text is NULL."""
    s = strip_space(c)
    return F.when(s == "", F.lit(0.0)).otherwise(s.try_cast("double"))


def lower_rtrim(c) -> Column:
    """Key for comparisons that ignore case and trailing blanks."""
    return F.lower(F.rtrim(_col(c)))


def equals_loosely(c, value: str) -> Column:
    """``c = value`` ignoring case and trailing blanks."""
    return lower_rtrim(c) == value.rstrip(" ").lower()


def in_loosely(c, values: Iterable[str]) -> Column:
    """``c IN values`` ignoring case and trailing blanks; NULL never matches."""
    return lower_rtrim(c).isin([v.rstrip(" ").lower() for v in values])


def split_first_comma(c) -> tuple[Column, Column]:
    """Text before the first comma, and all text after it (NULL without a comma)."""
    parts = F.split(_col(c), ",", 2)
    return F.element_at(parts, 1), F.try_element_at(parts, F.lit(2))


def parts_from_right(c, count: int = 3, max_parts: int = 4) -> list[Column]:
    """Split at every comma or dot and return the last ``count`` parts, left to right.

    A part that does not exist or is empty is NULL, and text with more than
    ``max_parts`` parts gives NULL for all of them.
    """
    parts = F.split(F.regexp_replace(_col(c), ",", "."), r"\.", -1)
    n = F.size(parts)
    out = []
    for k in range(count - 1, -1, -1):
        idx = n - F.lit(k)
        part = F.when((n <= max_parts) & (idx >= 1),
                      F.try_element_at(parts, idx.cast("int")))
        out.append(F.nullif(part, F.lit("")))
    return out


def first_year(c) -> Column:
    """First run of four ASCII digits as an integer; NULL when there is none."""
    found = F.regexp_extract(_col(c), "[0-9]{4}", 0)
    return F.when(found != "", found.cast("int"))


def flatten_lines(c) -> Column:
    """Strip the text, then turn each line feed into ``'. '`` to keep one line."""
    return F.replace(strip_space(c), F.lit("\n"), F.lit(". "))
