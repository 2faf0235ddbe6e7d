"""Which object files of the raw store a job has read, so that it reads only changed ones.

A manifest lists a feed's object files with their times and sizes.  A run lists the
store again, without opening a file, and compares: objects with another file, time or
size than before are new or overwritten.  Only those are opened.  The new list counts
once the run accepts it, after it has stored its results; a run that dies before
leaves the manifest as it was, and the next one reads the same objects again::

    manifest = ObjectManifest(spark, store_root, "api-1", manifest_root)
    changes = manifest.compare()
    clean_and_store(changes.objects())
    changes.accept()
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.session import work_folder
from pricelake.sources import raw_files
from pricelake.sources.sinks import file_names, path_exists, read_parquet_if_exists, stage

FILE_SCHEMA = "object_key string, day_folder string, landing_id long, modified timestamp, size long"


class ObjectManifest:
    """The accepted file lists of one feed below ``root``, numbered from 1."""

    def __init__(self, spark: SparkSession, store_root: str, feed: str, root: str):
        self.spark, self.feed = spark, feed
        self.store, self.root = store_root.rstrip("/"), f"{root.rstrip('/')}/{feed}"

    def accepted(self) -> int:
        """The number of the newest complete list, 0 without any."""
        return max((int(n) for n in file_names(self.spark, self.root)
                    if path_exists(self.spark, f"{self.root}/{n}/_SUCCESS")), default=0)

    def files(self) -> DataFrame:
        """The object files of the newest accepted list."""
        schema = self.spark.createDataFrame([], FILE_SCHEMA).schema
        return read_parquet_if_exists(self.spark, f"{self.root}/{self.accepted()}", schema)

    def _listing(self) -> DataFrame:
        base = f"{self.store}/raw/{self.feed}"
        if not path_exists(self.spark, base):
            return self.spark.createDataFrame([], FILE_SCHEMA)
        # This source opens files only for their content, which isn't asked for here.
        found = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(base)
        path, time = F.col("_metadata.file_path"), F.col("_metadata.file_modification_time")
        return found.select(
            raw_files.object_key().alias("object_key"),
            F.regexp_extract(path, rf"/raw/{self.feed}/([^/]+)/", 1).alias("day_folder"),
            F.xxhash64(path, time).alias("landing_id"), time.alias("modified"), F.col("_metadata.file_size").alias("size"))

    def compare(self) -> ObjectChanges:
        """List the store as it is now, and find what changed since the accepted list."""
        return ObjectChanges(self, stage(self._listing(), work_folder(self.spark, "listing")))


class ObjectChanges:
    """The store at one moment against the manifest."""

    def __init__(self, manifest: ObjectManifest, listing: DataFrame):
        self.manifest, self.listing = manifest, listing
        known = manifest.files()
        keys = known.select("object_key", F.lit(True).alias("_known")).distinct()
        changed = listing.join(known, ["object_key", "landing_id", "size"], "left_anti").join(keys, "object_key", "left")
        #: Changed files with ``change``: new or overwritten.
        self.files = changed.withColumn("change", F.when(F.col("_known"), "overwritten").otherwise("new")).drop("_known")
        #: Keys that the store no longer has.
        self.removed = known.join(listing, "object_key", "left_anti").select("object_key").distinct()

    def objects(self) -> DataFrame:
        """Landing-log rows of the new and overwritten objects, with ``change``.

        Opens files of changed days and times only.  An object that is written again
        after the listing is left to the next run.
        """
        m = self.manifest
        # One row per day of the calendar, however many objects there are.
        days = self.files.groupBy("day_folder").agg(F.min("modified").alias("first"), F.max("modified").alias("last")).collect()
        if not days:
            rows = raw_files.read_raw_objects(m.spark, m.store, m.feed).limit(0)
        else:
            rows = raw_files.read_object_files(
                m.spark, [f"{m.store}/raw/{m.feed}/{d.day_folder}" for d in days], m.feed,
                (min(d.first for d in days), max(d.last for d in days)))
        return rows.join(self.files.select("landing_id", "object_key", "change"), ["landing_id", "object_key"])

    def accept(self) -> int:
        """Make this listing the manifest; returns its number."""
        m = self.manifest
        number = max((int(n) for n in file_names(m.spark, m.root)), default=0) + 1
        (self.listing.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
         .parquet(f"{m.root}/{number}"))
        return number
