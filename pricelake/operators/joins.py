"""Joins to small dimensions.

A dimension is broadcast only after its row count has been checked against a
bound; a larger one falls back to an ordinary shuffle join, so a dimension that
grows unexpectedly slows the job down instead of failing executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) that is broadcast to every executor.
BROADCAST_ROW_LIMIT = 200_000


_proven_rows: dict[tuple[str, int, int], list[tuple[DataFrame, int]]] = {}


def _row_count_upto(df: DataFrame, limit: int) -> int:
    """Rows of ``df``, counted up to ``limit``; remembered per logical plan.

    A remembered count is reused only for a DataFrame with the same semantics;
    it can then change a later join's strategy, never its result.
    """
    app = df.sparkSession.sparkContext.applicationId
    entries = _proven_rows.setdefault((app, df.semanticHash(), limit), [])
    for seen, n in entries:
        if df.sameSemantics(seen):
            return n
    n = df.limit(limit).count()
    entries.append((df, n))
    return n


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = _row_count_upto(df, max_rows + 1)
    return F.broadcast(df) if n <= max_rows else df


def label_codes(df: DataFrame, codes: DataFrame, code_type: str, code_col: str,
                name_col: str, default: str | Column) -> DataFrame:
    """Add ``name_col`` = name of ``code_col`` in the code table, else ``default``.

    ``codes`` has columns ``code_type, code, name``; a code listed twice keeps one
    name, so the join never multiplies rows.
    """
    names = (codes.filter(F.col("code_type") == code_type)
             .groupBy("code").agg(F.min("name").alias("_label_name"))
             .withColumnRenamed("code", "_label_code"))
    joined = df.join(bounded_broadcast(names), F.col(code_col) == F.col("_label_code"), "left")
    default_col = default if isinstance(default, Column) else F.lit(default)
    return joined.withColumn(name_col, F.coalesce(F.col("_label_name"), default_col)) \
        .drop("_label_code", "_label_name")
