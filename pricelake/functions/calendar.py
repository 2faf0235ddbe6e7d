"""Calendar expressions: survey days, calendar attributes and partition columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake import labels
from pricelake.functions.text import _col


def _weekday_names() -> Column:
    return F.array(*[F.lit(n) for n in labels.WEEKDAY_NAMES])


def parse_survey_day(year: Column | str, regday: Column | str) -> Column:
    """Date from a year text and a ``M/D`` day text (leading zeros optional).

    Blank, malformed or impossible days (``2/30``, ``1217``) give NULL.
    """
    y, r = _col(year), _col(regday)
    m = F.regexp_extract(r, r"^([0-9]{1,2})/([0-9]{1,2})$", 1)
    d = F.regexp_extract(r, r"^([0-9]{1,2})/([0-9]{1,2})$", 2)
    ok = y.rlike(r"^[0-9]{4}$") & (m != "")
    return F.when(ok, F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-M-d"))


def add_calendar_columns(df: DataFrame, date_col: str = "res_dt") -> DataFrame:
    """Add ISO ``week_of_year``, ``weekday_num`` (Monday 0), ``weekday_nm`` and ``weekend_yn``.

    A NULL date gives NULL numbers, the unknown-day name and ``weekend_yn`` false.
    """
    d = F.col(date_col)
    wd = F.weekday(d)
    return df.withColumns({
        "week_of_year": F.weekofyear(d),
        "weekday_num": wd,
        "weekday_nm": F.coalesce(F.get(_weekday_names(), wd), F.lit(labels.UNKNOWN_WEEKDAY)),
        "weekend_yn": F.coalesce(wd >= 5, F.lit(False)),
    })


def yyyymmdd(c: Column | str) -> Column:
    """A date as the integer yyyymmdd."""
    c = _col(c)
    return F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)


def add_partition_columns(df: DataFrame, date_col: str = "res_dt") -> DataFrame:
    """Add the partition columns ``year``, ``month``, ``dt`` (yyyymmdd) of a date column."""
    d = F.col(date_col)
    return df.withColumns({"year": F.year(d), "month": F.month(d), "dt": yyyymmdd(d)})


def month_of_yyyymmdd(c: Column | str) -> Column:
    """Month digits of an integer yyyymmdd partition value."""
    return F.substring(_col(c).cast("string"), 5, 2).try_cast("int")
