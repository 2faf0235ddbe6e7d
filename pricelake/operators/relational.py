"""Filters, snapshots, latest-landing selection and day replacement."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake import labels


def filter_day_category(df: DataFrame, day: str | _dt.date | None = None,
                        category: str | None = None) -> DataFrame:
    """Keep ``res_dt = day`` when a day is given and ``category_nm = category`` when a
    category is given; NULL, '' or '전체' (all) mean no category filter."""
    if day is not None:
        df = df.filter(F.col("res_dt") == F.lit(day).cast("date"))
    if category not in (None, "", labels.ALL_CATEGORIES):
        df = df.filter(F.col("category_nm") == F.lit(category))
    return df


def filter_region(df: DataFrame, region: str | None = None) -> DataFrame:
    """Keep ``country_nm = region`` when a region name is given."""
    if region not in (None, ""):
        df = df.filter(F.col("country_nm") == F.lit(region))
    return df


def latest_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` equals the greatest ``col`` of the whole DataFrame.

    Written as a scalar subquery so that, on a table partitioned by ``col``, the
    predicate reaches the scan as a partition filter and only the newest
    partition is read.
    """
    return df.filter(F.col(col) == df.agg(F.max(col)).scalar())


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order`` (e.g. latest landing wins).

    ``row_number() == 1`` is planned with a partial group limit before the
    shuffle, so a key landed many times is reduced map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


def replace_days(existing: DataFrame, new_rows: DataFrame, date_col: str = "res_dt") -> DataFrame:
    """Existing rows of days not present in ``new_rows`` plus all of ``new_rows``.

    The set of replaced days is a small distinct list; the anti join removes old
    rows of those days wherever they were filed.
    """
    days = new_rows.select(date_col).filter(F.col(date_col).isNotNull()).distinct()
    kept = existing.join(days, date_col, "left_anti")
    return kept.unionByName(new_rows.select(*existing.columns))


def union_batches(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack DataFrames by column name, keeping duplicates; a column missing from
    one frame is NULL there."""
    if not frames:
        raise ValueError("union_batches needs at least one DataFrame")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
