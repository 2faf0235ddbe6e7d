"""Display texts of the dashboard cards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake.functions.text import _col


def whole_price_text(c: Column | str) -> Column:
    """Price truncated toward zero with comma thousands separators: 5500.9 → '5,500'."""
    return F.format_number(_col(c).cast("long"), 0)


def product_label(item: Column | str, kind: Column | str) -> Column:
    """``item(kind)``; NULL when either part is NULL."""
    return F.concat(_col(item), F.lit("("), _col(kind), F.lit(")"))


def price_change_text(arrow: str, pct: Column | str) -> Column:
    """Arrow, space, percent with one decimal and '%': '▲ 10.0%'; NULL percent → NULL."""
    p = _col(pct)
    return F.when(p.isNotNull(), F.concat(F.lit(arrow + " "), F.format_string("%.1f", p), F.lit("%")))
