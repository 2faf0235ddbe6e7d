"""Raw JSON objects stored as files, and the small metadata files.

The raw store of a deployment may hold one JSON object per key as a file
(``raw/api-N/dt=…/…/data.json``).  ``read_raw_objects`` turns a feed's folder
(optionally one day) into landing-log rows: each file is read whole (the line
end a text writer adds after the object is dropped), its key is its path below
the store root, and the Hive-style path segments become
string columns (``product_cls=01`` stays text).
``write_raw_objects`` writes documents back in the same layout, one object
per key folder, replacing only the keys present.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.functions.documents import key_segment

# Path segments of each feed's object keys, outermost first.
FEED_SEGMENTS = {
    "api-1": ("dt", "product_cls", "country", "category"),
    "api-10": ("dt", "product_cls", "country"),
    "api-13": ("dt", "product_cls", "country", "category", "item", "kind", "product_rank"),
    "api-17": ("dt", "product_cls", "country", "category", "item", "kind", "product_rank"),
}


def read_raw_objects(spark: SparkSession, store_root: str, feed: str,
                     day: str | None = None) -> DataFrame:
    """Landing-log rows (``object_key``, segments, ``body``, ``landed_at``) of one feed.

    With ``day`` only that ``dt=`` folder is listed.  A feed without files gives
    an empty result.  ``landed_at`` is the file's modification time.
    """
    base = f"{store_root.rstrip('/')}/raw/{feed}"
    pattern = f"{base}/dt={day}" if day else base
    from pricelake.sources.sinks import path_exists
    if not path_exists(spark, pattern):
        return spark.createDataFrame([], _landing_schema(FEED_SEGMENTS[feed]))
    return read_object_files(spark, [pattern], feed)


def object_key() -> Column:
    """The key of the object that a file holds: its folder below the store root.

    The file itself may be called data.json or be a part file.
    """
    return F.concat(F.regexp_extract("_metadata.file_path", r"(raw/api-[0-9]+/.*)/[^/]+$", 1), F.lit("/data.json"))


def read_object_files(spark: SparkSession, folders: Sequence[str], feed: str,
                      modified: tuple[dt.datetime, dt.datetime] | None = None) -> DataFrame:
    """Landing-log rows of the object files below ``folders``.

    With ``modified`` (earliest and latest time) no other file is opened.
    """
    # Keys may differ in depth, so the segments are read from the key, not found as partitions.
    files = spark.read.text(list(folders), wholetext=True, recursiveFileLookup=True)
    time = F.col("_metadata.file_modification_time")
    if modified:
        files = files.filter(time.between(*(F.lit(t) for t in modified)))
    key = object_key()
    return files.select(
        F.xxhash64("_metadata.file_path", time).alias("landing_id"), key.alias("object_key"),
        *[key_segment(key, s).alias(s) for s in FEED_SEGMENTS[feed]],
        F.regexp_replace("value", r"\n\z", "").alias("body"), time.cast("timestamp_ntz").alias("landed_at"))


def _landing_schema(segments: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField("landing_id", T.LongType()),
                         T.StructField("object_key", T.StringType())]
                        + [T.StructField(s, T.StringType()) for s in segments]
                        + [T.StructField("body", T.StringType()),
                           T.StructField("landed_at", T.TimestampNTZType())])


def write_raw_objects(docs: DataFrame, store_root: str, feed: str) -> None:
    """Write ``body`` texts under their key folders, replacing only the keys present.

    ``docs`` holds one row per key with the feed's segment columns.
    """
    segments = list(FEED_SEGMENTS[feed])
    (docs.select(*segments, "body").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*segments)
     .text(f"{store_root.rstrip('/')}/raw/{feed}"))


def read_code_map(spark: SparkSession, path: str, code_type: str) -> DataFrame:
    """A JSON object file ``{code: name}`` as rows (``code_type``, ``code``, ``name``).

    A missing file is an error.
    """
    text = spark.read.text(path, wholetext=True)
    pairs = F.explode(F.from_json("value", "map<string,string>"))
    return text.select(pairs.alias("code", "name")).select(
        F.lit(code_type).alias("code_type"), "code", "name")


def read_dimension_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A header CSV dimension (a leading byte-order mark is dropped) with a declared schema."""
    return (spark.read.schema(schema).option("header", True).option("encoding", "UTF-8")
            .csv(path))
