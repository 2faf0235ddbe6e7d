"""Text expressions: trimming, code padding, name splitting, channel and outlet types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake import labels

# Leading or trailing Unicode white space (tabs and no-break spaces included).
_OUTER_WS = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove outer Unicode white space; NULL stays NULL (``trim`` keeps tabs)."""
    return F.regexp_replace(_col(c), _OUTER_WS, "")


def trim_text(c: Column | str) -> Column:
    """Outer white space removed, NULL/absent becomes the empty string."""
    return F.coalesce(trim_ws(c), F.lit(""))


def pad_code(c: Column | str, width: int = 2) -> Column:
    """Zero-fill a code shorter than ``width`` on the left; never cut a longer one."""
    c = _col(c)
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def split_product_name(c: Column | str) -> tuple[Column, Column]:
    """Split ``item/kind`` at the first slash; no slash gives a NULL kind."""
    parts = F.split(_col(c), "/", 2)
    return F.get(parts, 0), F.get(parts, 1)


def market_category(c: Column | str) -> Column:
    """Outlet type of an eco market name ``chain-outlet``.

    With a hyphen: the text between the first and second hyphen (or the end),
    outer white space trimmed.  Without one: the name unchanged.  NULL stays NULL.
    """
    c = _col(c)
    return F.when(F.instr(c, "-") > 0, trim_ws(F.split_part(c, F.lit("-"), F.lit(2)))) \
        .otherwise(c)


def channel_type(c: Column | str) -> Column:
    """'유통' (large retailer) when the market name ends with '-유통', else '전통'."""
    return F.when(_col(c).endswith(labels.RETAIL_SUFFIX), F.lit(labels.RETAIL_CHANNEL)) \
        .otherwise(F.lit(labels.TRADITIONAL_CHANNEL))


def blank_region_to_all(c: Column | str) -> Column:
    """A blank region code stands for the nationwide request ``all``."""
    c = _col(c)
    return F.when(c == "", F.lit(labels.NATIONWIDE_CODE)).otherwise(c)


def codes_as_text(df, suffix: str = "_cd"):
    """Every ``*_cd`` column as text; NULL stays NULL (never the text 'None')."""
    return df.withColumns({c: F.col(c).cast("string") for c in df.columns if c.endswith(suffix)})
