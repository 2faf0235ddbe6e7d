"""Continuous validation and cleaning of market survey landings.

Landings arrive as Parquet files of the landing log (``landing_id``,
``object_key``, key segments, ``body``, ``landed_at``) in a folder.  The file
source reads new files oldest first, and each stream keeps its progress in a
checkpoint folder, so a restarted stream resumes where it stopped.

* ``start_validation`` appends one verdict per landing to a Parquet sink.  The
  file sink commits each micro-batch exactly once, so a replayed batch never
  duplicates verdicts.
* ``start_market_silver`` merges each micro-batch into a market price table:
  per key, the latest landing recorded so far wins (whatever the arrival
  order), its cleaned rows replace the key's earlier rows, and only the day
  partitions holding replaced keys are rewritten.  A replayed batch gives the
  same table.  Reading the table is a plain scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelake import schemas
from pricelake.operators import latest_per_key
from pricelake.plans import raw, silver
from pricelake.sources import sinks

VERDICT_SCHEMA = "landing_id long, verdict string, n_items long"
LANDING_IDENTITY = ("object_key", "landing_id", "landed_at")
DAILY_DT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def landing_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
                   ) -> DataFrame:
    """The landing log folder as a stream, oldest files first."""
    reader = spark.readStream.schema(schemas.MARKET_DOCS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def start_validation(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str,
                     files_per_batch: int | None = None, available_now: bool = True
                     ) -> StreamingQuery:
    """Start the validation stream: verdict and entry count per landing."""
    verdict, n_items = raw.market_verdict("body")
    out = landing_stream(spark, landing_dir, files_per_batch).select(
        "landing_id", verdict.alias("verdict"), n_items.alias("n_items"))
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("path", sink_dir).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def validation_results(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Verdicts committed so far (the sink's commit log hides partial batches)."""
    return spark.read.schema(VERDICT_SCHEMA).parquet(sink_dir)


LANDING_LOG = schemas.struct(("object_key", schemas.S), ("landing_id", schemas.L),
                             ("landed_at", schemas.TS_NTZ), ("doc_dt", schemas.S),
                             ("batch_id", schemas.L))
TABLE_ROWS = schemas.struct(*[(f.name, f.dataType) for f in schemas.MARKET_PRICES.fields],
                            ("object_key", schemas.S), ("landing_id", schemas.L),
                            ("landed_at", schemas.TS_NTZ), ("doc_dt", schemas.S))


def apply_landings(batch: DataFrame, batch_id: int, table_dir: str, price_codes: DataFrame,
                   dimension: DataFrame) -> dict:
    """Merge one micro-batch of landings into the market price table at ``table_dir``.

    * Every landing's identity is recorded in ``landings/`` (partitioned by the
      document's day and the batch id, so a replayed batch rewrites its own part).
    * Per key of the batch, the winner is the latest landing recorded so far
      (arrival order does not matter).  Keys whose winner is in this batch get
      their rows replaced by the winner's cleaned rows; others are untouched.
    * Rows live in ``rows/`` partitioned by the document's day, so all rows of a
      key sit in one partition and only the partitions of replaced keys are
      rewritten (through a staging copy).
    """
    spark = batch.sparkSession
    staging = f"{table_dir}/_staging/batch-{batch_id}"
    docs = sinks.stage(batch.filter(F.col("dt").rlike(DAILY_DT)).withColumnRenamed("dt", "doc_dt"),
                       f"{staging}/docs")
    sinks.write_days(docs.select(*LANDING_IDENTITY, "doc_dt", F.lit(batch_id).alias("batch_id")),
                     f"{table_dir}/landings", ["doc_dt", "batch_id"])
    days = [r[0] for r in docs.select("doc_dt").distinct().collect()]
    if not days:
        sinks.remove_own_staging(spark, staging)
        return {"replaced_keys": 0}
    log = sinks.read_parquet_if_exists(spark, f"{table_dir}/landings", LANDING_LOG) \
        .filter(F.col("doc_dt").isin(days))
    keys = docs.select("object_key").distinct()
    winners = latest_per_key(log.join(keys, "object_key", "left_semi"), ["object_key"],
                             raw.latest_first())
    replace = sinks.stage(winners.filter(F.col("batch_id") == batch_id)
                          .select("object_key", "landing_id", "doc_dt"), f"{staging}/replace")
    touched = [r[0] for r in replace.select("doc_dt").distinct().collect()]
    replaced = replace.count()
    if not touched:
        sinks.remove_own_staging(spark, staging)
        return {"replaced_keys": 0}
    winning = docs.join(replace.select("object_key", "landing_id"), ["object_key", "landing_id"],
                        "left_semi")
    fresh = silver.clean_market_entries(silver.market_entries(winning), price_codes, dimension,
                                        carry=(*LANDING_IDENTITY, "doc_dt"))
    current = sinks.read_parquet_if_exists(spark, f"{table_dir}/rows", TABLE_ROWS) \
        .filter(F.col("doc_dt").isin(touched))
    kept = current.join(replace.select("object_key"), "object_key", "left_anti")
    merged = sinks.stage(kept.unionByName(fresh.select(*TABLE_ROWS.fieldNames())),
                         f"{staging}/merged")
    sinks.write_days(merged, f"{table_dir}/rows", ["doc_dt"])
    filled = {r[0] for r in merged.select("doc_dt").distinct().collect()}
    empty = spark.createDataFrame([], schemas.struct(*[(f.name, f.dataType) for f in
                                                       TABLE_ROWS.fields if f.name != "doc_dt"]))
    for day in sorted(set(touched) - filled):
        empty.write.mode("overwrite").parquet(f"{table_dir}/rows/doc_dt={day}")
    sinks.remove_own_staging(spark, staging)
    return {"replaced_keys": replaced, "days": len(touched)}


def start_market_silver(spark: SparkSession, landing_dir: str, table_dir: str,
                        checkpoint_dir: str, price_codes: DataFrame, product_catalog: DataFrame,
                        files_per_batch: int | None = None, available_now: bool = True
                        ) -> StreamingQuery:
    """Start the cleaning stream that keeps the market price table at ``table_dir`` current."""
    dimension = silver.conform_product_dimension(product_catalog)

    def process(batch: DataFrame, batch_id: int) -> None:
        apply_landings(batch, batch_id, table_dir, price_codes, dimension)

    writer = (landing_stream(spark, landing_dir, files_per_batch).writeStream
              .foreachBatch(process).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def current_market_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The market price rows the stream has built so far (latest landing of every key)."""
    return sinks.read_parquet_if_exists(spark, f"{table_dir}/rows", TABLE_ROWS) \
        .select(*silver.MARKET_COLUMNS)
