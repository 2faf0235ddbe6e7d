"""Ranking and numbering.

``top_n_per_group`` numbers rows within groups and keeps the first n; Spark
plans it with a partial per-partition group limit, so a hot group is cut down
before the shuffle.  ``number_rows`` numbers a whole DataFrame in a total
order without moving all rows into one task: rows are range-partitioned on the
order, each partition is numbered locally and shifted by the row counts of the
partitions before it (the counts are one small row per partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.session import work_folder


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "ranking") -> DataFrame:
    """``row_number()`` within each group by ``order``; keep numbers ``<= n``."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position",
                limit: int | None = None, kind: str = "int") -> DataFrame:
    """Number rows 1, 2, … in ``order`` (column ``name`` of type ``kind``); keep the first ``limit``.

    With a limit, Spark's ordered top-k keeps only ``limit`` rows per partition
    before merging, and the few survivors are numbered in one small task.
    """
    if limit is not None:
        top = df.orderBy(*order).limit(limit)
        return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast(kind))
    # All columns follow the order as tie-breakers, so a re-run task numbers
    # tied rows the same way.
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order, *df.columns)
    part = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    # Range bounds are sampled anew each time the rows are computed, so both the
    # counts and the numbers come from one written copy.
    folder = work_folder(df.sparkSession, "numbered")
    ranged.withColumns({"_part": part, "_local": local}).write.parquet(folder)
    tagged = df.sparkSession.read.parquet(folder)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One offset row per partition: bounded by the partition count.
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast(kind))
            .drop("_part", "_local", "_offset"))
