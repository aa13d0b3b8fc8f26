"""Typing of text fields: plain integers, finite numbers and split lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain integer: optional sign, decimal digits, nothing else.
PLAIN_INT_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal number with an optional sign and fraction, allowing white space
# around it.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*\z"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """True when a text value is null or the empty string."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def plain_int(c) -> Column:
    """The 32-bit integer a text value spells exactly, else null.

    Leading zeros are allowed ('007' is 7); white space, letters or a value
    outside the signed 32-bit range give null.
    """
    c = _col(c)
    return F.when(c.rlike(PLAIN_INT_PATTERN), c.try_cast("int"))


def finite_number(c) -> Column:
    """The double a text value spells once trimmed of surrounding white space.

    Null unless the trimmed text is a plain decimal number within a double's
    range, so 'NaN', 'Infinity', '4,5', exponents and words give null.
    """
    c = _col(c)
    number = c.try_cast("double")
    return F.when(c.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def split_plain(c, sep: str) -> Column:
    """Split on every separator with no quoting; trailing empty fields are kept."""
    return F.split(_col(c), _escape(sep), -1)


def field(parts: Column, pos: int) -> Column:
    """Field `pos` (from 0) of a split line, or null when the line is shorter."""
    return F.get(parts, pos)


def _escape(sep: str) -> str:
    return "".join("\\" + ch if ch in r".[]{}()\*+?^$|" else ch for ch in sep)
