"""Price text → number.

Feed prices arrive as text such as ``5,500``, ``-``, ``''``, ``1 234`` or ``1234d``.
A value is kept only when the cleaned text is a plain decimal number; ``try_cast``
alone would accept ``1d``, ``nan`` or ``1e5``, so a regex guards the cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake.functions.text import _col, trim_ws

PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def plain_number(c: Column | str) -> Column:
    """The text as a double when it is a plain decimal number, else NULL."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))


def clean_price(c: Column | str) -> Column:
    """Trim outer white space, delete commas, then a plain number (inner spaces → NULL)."""
    return plain_number(F.regexp_replace(trim_ws(c), ",", ""))


def normalize_price(c: Column | str) -> Column:
    """Delete commas and every white space character anywhere, then a plain number."""
    return plain_number(F.regexp_replace(_col(c), r"(?U)[,\s]", ""))


def round_whole(c: Column | str) -> Column:
    """Round half to even to a whole number as a long; NULL stays NULL."""
    return F.bround(_col(c), 0).cast("long")
