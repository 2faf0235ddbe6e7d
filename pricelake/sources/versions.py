"""Tables of survey days kept in versions, with an index of the days in each partition.

A change writes only the partitions it touches, into a folder of its own, and then
the index of the whole table as it now stands.  The new version counts from the moment
its index is complete, so a run that dies halfway leaves the table as it was, and
earlier versions stay readable::

    <root>/rows/version=3/year=…/month=…/dt=…   rows that version 3 wrote
    <root>/index/3                              every partition: the version that wrote it,
                                                its survey days and its number of rows

Rows can be filed under another day than their own.  The index tells which partitions
hold a day, wherever it was filed, so a merge opens those and no others.  It has one row
per partition, a number that follows the calendar and not the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.session import work_folder
from pricelake.sources.sinks import (
    file_names, in_partitions, partitions_of, path_exists, read_parquet_if_exists, stage, write_days,
    write_unsorted)


def _folder(partitions: Sequence[str], values: Sequence) -> str:
    return "/".join(f"{p}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for p, v in zip(partitions, values))


class VersionedTable:
    """The table below ``root``; ``day`` is the column that holds a row's own survey day."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 partitions: Sequence[str] = ("year", "month", "dt"), day: str = "res_dt"):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.partitions, self.day = tuple(partitions), day

    def versions(self) -> list[int]:
        """The complete versions, oldest first."""
        return sorted(int(n) for n in file_names(self.spark, f"{self.root}/index")
                      if path_exists(self.spark, f"{self.root}/index/{n}/_SUCCESS"))

    def index(self, version: int | None = None) -> list[Row]:
        """Each partition's values with ``version, days, row_count``; the newest version's by default."""
        known = self.versions()
        if version is None:
            version = known[-1] if known else 0
        elif version not in known:
            raise ValueError(f"{self.root} has no version {version}")
        return self.spark.read.parquet(f"{self.root}/index/{version}").collect() if version else []

    def _open(self, entries: Iterable[Row]) -> DataFrame:
        folders = [f"{self.root}/rows/version={e.version}/{_folder(self.partitions, [e[p] for p in self.partitions])}"
                   for e in entries]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return (self.spark.read.schema(self.schema).option("basePath", f"{self.root}/rows").parquet(*folders)
                .select(*self.schema.fieldNames()))

    def read(self, version: int | None = None) -> DataFrame:
        """All rows of a version, the newest by default."""
        return self._open(self.index(version))

    def holding(self, days: Iterable, partitions: Iterable[tuple] = ()) -> tuple[DataFrame, list[tuple]]:
        """Rows of the partitions that hold one of ``days``, and of the ``partitions`` named; also their list."""
        days, named = set(days), set(partitions)
        found = [e for e in self.index() if days.intersection(e.days) or tuple(e[p] for p in self.partitions) in named]
        return self._open(found), [tuple(e[p] for p in self.partitions) for e in found]

    def replace(self, rows: DataFrame, partitions: Iterable[tuple] = ()) -> int:
        """Write the next version, where ``rows`` take the place of their own and the named ``partitions``.

        ``rows`` may be read from this table: the files they come from stay.  Returns
        the number of the new version.
        """
        begun = [int(n) for n in file_names(self.spark, f"{self.root}/index")]
        begun += [int(n.split("=")[1]) for n in file_names(self.spark, f"{self.root}/rows")]
        version = max(begun, default=0) + 1
        path = f"{self.root}/rows/version={version}"
        write_unsorted(self.spark)
        (rows.select(*self.schema.fieldNames()).hint("rebalance", *self.partitions)
         .write.partitionBy(*self.partitions).parquet(path))
        written = self.spark.read.schema(self.schema).parquet(path).groupBy(*self.partitions).agg(
            F.lit(version).alias("version"), F.collect_set(self.day).alias("days"), F.count("*").alias("row_count")).collect()
        gone = set(partitions) | {tuple(e[p] for p in self.partitions) for e in written}
        kept = [e for e in self.index() if tuple(e[p] for p in self.partitions) not in gone]
        fields = [self.schema[p] for p in self.partitions] + [
            T.StructField("version", T.IntegerType()), T.StructField("days", T.ArrayType(self.schema[self.day].dataType)),
            T.StructField("row_count", T.LongType())]
        (self.spark.createDataFrame([tuple(e) for e in [*kept, *written]], T.StructType(fields)).coalesce(1)
         .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(f"{self.root}/index/{version}"))
        return version


class DayFolder:
    """A plain partitioned folder with the methods that a merge needs, changed in place.

    It keeps no versions and no index: to find the partitions that hold a day, the
    column of survey days is scanned, where statistics skip most files.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 partitions: Sequence[str] = ("year", "month", "dt"), day: str = "res_dt"):
        self.spark, self.path, self.schema = spark, path, schema
        self.partitions, self.day = tuple(partitions), day

    def read(self) -> DataFrame:
        """All rows."""
        return read_parquet_if_exists(self.spark, self.path, self.schema)

    def holding(self, days: Iterable, partitions: Iterable[tuple] = ()) -> tuple[DataFrame, list[tuple]]:
        """Rows of the partitions that hold one of ``days``, and of the ``partitions`` named; also their list."""
        rows = self.read()
        found = {*partitions, *partitions_of(rows.filter(F.col(self.day).isin(list(days))), self.partitions)}
        return rows.filter(in_partitions(self.partitions, found)), list(found)

    def replace(self, rows: DataFrame, partitions: Iterable[tuple] = ()) -> None:
        """Put ``rows`` in place of their own and the named ``partitions``, through a written copy."""
        staged = stage(rows.select(*self.schema.fieldNames()), work_folder(self.spark, "replace"))
        write_days(staged, self.path, self.partitions, rebalance=True)
        empty = self.spark.createDataFrame([], staged.drop(*self.partitions).schema)
        for gone in set(partitions).difference(partitions_of(staged, self.partitions)):
            folder = f"{self.path}/{_folder(self.partitions, gone)}"
            if path_exists(self.spark, folder):
                empty.write.mode("overwrite").parquet(folder)


def merge_rows(table: VersionedTable | DayFolder, new_rows: DataFrame, covers: Sequence[str]) -> None:
    """Put ``new_rows`` in place of the rows that agree with one of them in ``covers``, NULLs being equal.

    ``covers`` contains the survey day.  Only partitions that hold a new row's day, or
    get one, are opened and written.  ``new_rows`` is read several times, so pass a
    written table.  Without new rows nothing happens.
    """
    from pricelake.plans.silver import without_matches

    targets = partitions_of(new_rows, table.partitions)
    if not targets:
        return
    days = [d for (d,) in partitions_of(new_rows, (table.day,))]
    held, partitions = table.holding(days, targets)
    table.replace(without_matches(held, new_rows, covers).unionByName(
        new_rows.select(*table.schema.fieldNames())), partitions)

