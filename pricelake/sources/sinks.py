"""Writers.

* Silver tables are partitioned by ``year, month, dt`` and written with
  *dynamic* partition overwrite: only the days present in the batch are
  replaced, other days stay, an empty batch changes nothing and re-running a day
  gives the same table.
* Marts are rebuilt in full (*static* overwrite of the whole folder).
* A batch that must read the partitions it replaces is first written to a
  staging folder and read back, so no task reads a file that is being replaced.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.session import work_folder

#: Partition folders that a task writes at once; with more of them it sorts the rest of its rows.
OPEN_FOLDERS = 64
OPEN_FOLDERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-supported scheme)."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``, hidden ones left out; none if it doesn't exist."""
    fs, hpath = _fs(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return [n for n in names if not n.startswith(("_", "."))]


def remove_own_staging(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that the calling job created earlier in the same run.

    Only for folders a job made itself (never a path given by a caller).
    """
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def read_parquet_if_exists(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``; an empty table only when the path does not exist.

    Any other read error propagates: a damaged table must never be mistaken for
    an empty one and then overwritten.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_unsorted(spark: SparkSession) -> None:
    """Let tasks write into several partition folders at once, unless the session has a setting for it.

    Otherwise Spark sorts all rows of a task by folder first, which holds them in memory
    at many times their compressed size.
    """
    if spark.conf.get(OPEN_FOLDERS_CONF, None) is None:
        spark.conf.set(OPEN_FOLDERS_CONF, str(OPEN_FOLDERS))


def write_days(df: DataFrame, path: str, partitions: Sequence[str] = ("year", "month", "dt"),
               rebalance: bool = False) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic overwrite).

    With ``rebalance``, rows are clustered by the partition columns first (the
    ``rebalance`` hint): a partition folder then gets few files whatever the
    number of upstream tasks, and adaptive execution splits an oversized
    partition over several tasks instead of one.
    """
    write_unsorted(df.sparkSession)
    if rebalance:
        df = df.hint("rebalance", *partitions)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


def write_full(df: DataFrame, path: str, partitions: Sequence[str] | None = None) -> None:
    """Rebuild the table at ``path`` from scratch (static overwrite).

    A partitioned table is clustered by its partition columns first (``rebalance``
    hint), so each partition folder gets few, well-sized files.
    """
    if partitions:
        write_unsorted(df.sparkSession)
        df = df.hint("rebalance", *partitions)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partitions:
        writer = writer.partitionBy(*partitions)
    writer.parquet(path)


def partitions_of(df: DataFrame, partitions: Sequence[str]) -> list[tuple]:
    """The partitions that rows of ``df`` belong to: one small value each."""
    return [tuple(r) for r in df.select(*partitions).distinct().collect()]


def in_partitions(partitions: Sequence[str], values: Iterable[tuple]) -> Column:
    """Whether a row lies in one of the given partitions; a scan then opens only those.

    There is one condition per outer value, with a list of its inner ones, so its
    depth doesn't grow with the number of days.
    """
    *outer, inner = partitions
    lists: dict[tuple, list] = {}
    for *head, last in values:
        lists.setdefault(tuple(head), []).append(last)
    match = F.lit(False)
    for head, some in lists.items():
        condition = F.col(inner).isin([v for v in some if v is not None])
        if None in some:
            condition = condition | F.col(inner).isNull()
        for name, value in zip(outer, head):
            condition = condition & F.col(name).eqNullSafe(F.lit(value))
        match = match | condition
    return F.coalesce(match, F.lit(False))


def stage(df: DataFrame, staging_path: str) -> DataFrame:
    """Write ``df`` to ``staging_path`` and return the written copy (cuts lineage)."""
    df.write.mode("overwrite").parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(staging_path)


def merge_store_keys(rows: DataFrame, store_path: str, staging_path: str,
                     partitions: Sequence[str] = ("feed", "dt"), written: bool = False) -> None:
    """Write raw documents into the store, replacing only the same keys.

    ``rows`` holds the store's columns with one row per ``object_key``.  The day
    partitions it touches are rewritten with their other keys kept, so landing
    one key never drops its neighbours; re-landing the same rows changes nothing.
    Rows are copied first, unless they come from a ``written`` table outside the store.
    """
    from pricelake import schemas

    spark = rows.sparkSession
    staged = rows.select(*schemas.RAW_STORE.fieldNames())
    if not written:
        staged = stage(staged, f"{staging_path}/new")
    touched = partitions_of(staged, partitions)
    if not touched:
        return
    existing = read_parquet_if_exists(spark, store_path, schemas.RAW_STORE)
    kept = existing.filter(in_partitions(partitions, touched)).join(staged.select("object_key"), "object_key", "left_anti")
    kept = stage(kept, f"{staging_path}/kept")
    write_days(kept.unionByName(staged), store_path, partitions, rebalance=True)


def export_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as one CSV file with a header and no index, replacing an earlier export.

    The rows are computed in parallel and written to the work folder first; only
    copying them into the file is a single task.  White space around values is
    kept.  Returns the number of data lines.
    """
    rows = stage(df, work_folder(df.sparkSession, "csv-export"))
    (rows.coalesce(1).write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return rows.count()
