"""Upkeep of the market price history: repairs, and refreshes that clean only what changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake import labels, schemas
from pricelake.functions import add_partition_columns
from pricelake.operators import bounded_broadcast, union_batches
from pricelake.plans import silver
from pricelake.session import work_folder
from pricelake.sources.sinks import stage
from pricelake.sources.versions import VersionedTable

DAY = ("year", "month", "dt")


# ------------------------------------------------------------------------ repair

def _repaired(market_prices: DataFrame, price_codes: DataFrame) -> DataFrame:
    """Every row with its region name and its own day's partition; ``restored``, ``moved``
    and the ``was_`` columns say what changed."""
    regions = price_codes.filter(F.col("code_type") == "region").groupBy(F.col("code").alias("country_cd")).agg(
        F.min("name").alias("region"))
    lost = (F.col("country_nm") == labels.OTHER_REGION) & F.col("region").isNotNull()
    rows = market_prices.join(bounded_broadcast(regions), "country_cd", "left").withColumns({
        "restored": F.coalesce(lost & (F.col("region") != F.col("country_nm")), F.lit(False)),
        "country_nm": F.when(lost, F.col("region")).otherwise(F.col("country_nm")),
        **{f"was_{c}": F.col(c) for c in DAY}})
    moved = ~(F.struct(*DAY).eqNullSafe(F.struct(*(F.col(f"was_{c}").alias(c) for c in DAY))))
    return add_partition_columns(rows.drop(*DAY)).withColumn("moved", moved)


def repair_market_history(market_prices: DataFrame, price_codes: DataFrame, table: VersionedTable) -> DataFrame:
    """Write the repaired history as the next version of ``table``; earlier versions stay readable.

    Lost region names come back from the code table, each row is filed under its own
    survey day, and of rows that are then equal in every column one stays.  A second
    repair changes nothing.  ``market_prices`` may be the table's own rows.

    Returns one row per partition before or after: ``rows_before``, ``rows_after``,
    ``names_restored`` and ``moved_out`` (of the rows that were there), ``moved_in`` and
    ``repeats_removed`` (of those that belong there).
    """
    rows = _repaired(market_prices, price_codes)
    table.replace(rows.select(*silver.MARKET_COLUMNS).distinct(), [tuple(e[c] for c in DAY) for e in table.index()])
    after = table.spark.createDataFrame([(e.year, e.month, e.dt, e.row_count) for e in table.index()],
                                        "year int, month int, dt int, rows_after long")
    before = rows.groupBy(*(F.col(f"was_{c}").alias(c) for c in DAY)).agg(
        F.count("*").alias("rows_before"), F.count_if("restored").alias("names_restored"),
        F.count_if("moved").alias("moved_out"))
    arrived = rows.filter("moved").groupBy(*DAY).agg(F.count("*").alias("moved_in"))
    counts = ("rows_before", "rows_after", "names_restored", "moved_out", "moved_in")
    return union_batches([before, arrived, after]).groupBy(*DAY).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts)).withColumn(
        "repeats_removed", F.expr("rows_before - moved_out + moved_in - rows_after"))


# ----------------------------------------------------------- incremental refresh

class MarketRefresh:
    """Cleaned market rows below ``root``, kept current from landings that overlap day by day.

    Beside the rows it remembers a digest of every document's last body.  Both are
    partitioned by the document's day, so a refresh opens only the days that landed.
    """

    def __init__(self, spark: SparkSession, root: str):
        day = T.StructField("document_day", T.StringType())
        rows = T.StructType([*schemas.MARKET_PRICES, T.StructField("object_key", T.StringType()), day])
        seen = schemas.struct(("object_key", T.StringType()), ("digest", T.StringType()), ("row_count", T.LongType()),
                              ("document_day", T.StringType()))
        self.rows = VersionedTable(spark, f"{root}/rows", rows, ["document_day"], "document_day")
        self.seen = VersionedTable(spark, f"{root}/seen", seen, ["document_day"], "document_day")

    def read(self) -> DataFrame:
        """The cleaned rows, as a cleaning of all documents gives them."""
        return self.rows.read().select(*silver.MARKET_COLUMNS)

    def _compared(self, landings: DataFrame) -> DataFrame:
        """Each landing with the digest of its body and of the same document's one before."""
        by_key = Window.partitionBy("object_key").orderBy("landed_at", "landing_id")
        digests = landings.select("landing_id", "object_key", "landed_at", F.col("dt").alias("document_day"),
                                  F.sha2(F.col("body").cast("binary"), 256).alias("digest"))
        days = [d for (d,) in digests.select("document_day").distinct().collect()]
        known, _ = self.seen.holding(days)
        known = known.select("object_key", F.col("digest").alias("known"), F.col("row_count").alias("known_rows"))
        return (digests.withColumn("before", F.lag("digest").over(by_key)).join(known, "object_key", "left")
                .withColumn("before", F.coalesce("before", "known")))

    def refresh(self, landings: DataFrame, price_codes: DataFrame, product_catalog: DataFrame) -> DataFrame:
        """Take in the landings since the last refresh, of one day or several.

        Only documents that are new or whose body changed are cleaned, and a changed
        one's rows replace its old ones.  Running it again with the same landings
        changes nothing.  Returns one row per landing day: ``new_documents``,
        ``changed_documents`` and ``unchanged_documents``, ``days_cleaned`` and
        ``total_rows``, the size of the table after that day.
        """
        spark = self.rows.spark
        landings = landings.filter(F.col("dt").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"))
        total = sum(e.row_count for e in self.rows.index())
        work = work_folder(spark, "market-refresh")
        compared = stage(self._compared(landings), f"{work}/compared")
        differs = F.col("before").isNull() | (F.col("before") != F.col("digest"))
        fresh = landings.join(compared.filter(differs).select("landing_id"), "landing_id", "left_semi")
        carried = ("landing_id", "object_key", "dt")
        cleaned = stage(silver.clean_market_entries(
            silver.market_entries(fresh.select(*carried, *silver.MARKET_KEY_SEGMENTS, "body")).withColumn(
                "document_day", F.col("dt")), price_codes, silver.conform_product_dimension(product_catalog),
            ("landing_id", "object_key", "document_day")), f"{work}/cleaned")

        by_key = Window.partitionBy("object_key").orderBy("landed_at", "landing_id")
        sizes = cleaned.groupBy("landing_id").agg(F.count("*").alias("row_count"))
        documents = (compared.filter(differs).join(sizes, "landing_id", "left")
                     .withColumn("row_count", F.coalesce("row_count", F.lit(0)))
                     .withColumn("replaced", F.coalesce(F.lag("row_count").over(by_key), "known_rows", F.lit(0)))
                     .withColumn("newest", F.lead("landing_id").over(by_key).isNull()))
        documents = stage(documents, f"{work}/documents")
        newest = documents.filter("newest")
        days = [d for (d,) in newest.select("document_day").distinct().collect()]
        if days:
            for table, rows in ((self.rows, cleaned.join(newest.select("landing_id"), "landing_id", "left_semi")),
                                (self.seen, newest)):  # last, so that a stopped refresh starts over
                held, partitions = table.holding(days)
                kept = held.join(newest.select("object_key"), "object_key", "left_anti")
                names = table.schema.fieldNames()
                table.replace(kept.select(*names).unionByName(rows.select(*names)), partitions)

        run_day = F.to_date("landed_at").alias("run_day")
        kind = (F.when(F.col("before").isNull(), "new").when(differs, "changed").otherwise("unchanged"))
        counted = compared.withColumn("kind", kind).groupBy(run_day).agg(
            *(F.count_if(F.col("kind") == k).alias(f"{k}_documents") for k in ("new", "changed", "unchanged")),
            F.count_distinct(F.when(F.col("kind") != "unchanged", F.col("document_day"))).alias("days_cleaned"))
        grown = documents.groupBy(run_day).agg(F.sum(F.col("row_count") - F.col("replaced")).alias("grown"))
        so_far = Window.orderBy("run_day").rowsBetween(Window.unboundedPreceding, 0)  # one row per day
        return counted.join(grown, "run_day", "left").select(
            "run_day", "new_documents", "changed_documents", "unchanged_documents", "days_cleaned",
            (F.lit(total) + F.coalesce(F.sum("grown").over(so_far), F.lit(0))).cast("long").alias("total_rows"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the repair's report.

REPAIR_MARKET_HISTORY_SQL = """
WITH r AS (SELECT m.* REPLACE (CASE WHEN m.country_nm = '기타' THEN coalesce(c.name, m.country_nm) ELSE m.country_nm END
                               AS country_nm, year(res_dt) AS year, month(res_dt) AS month,
                               year(res_dt) * 10000 + month(res_dt) * 100 + day(res_dt) AS dt),
                  m.year AS y, m.month AS m, m.dt AS d, m.country_nm = '기타' AND c.name <> '기타' AS restored
           FROM market_prices m LEFT JOIN (SELECT code, min(name) AS name FROM price_codes
                                           WHERE code_type = 'region' GROUP BY code) c ON c.code = m.country_cd),
u AS (SELECT year, month, dt, count(*) AS n
      FROM (SELECT DISTINCT * EXCLUDE (y, m, d, restored) FROM r) GROUP BY ALL),
p AS (SELECT y AS year, m AS month, d AS dt, count(*) AS rows_before, 0 AS rows_after,
             count(*) FILTER (WHERE restored) AS names_restored,
             count(*) FILTER (WHERE (y, m, d) <> (year, month, dt)) AS moved_out, 0 AS moved_in FROM r GROUP BY y, m, d
      UNION ALL SELECT year, month, dt, 0, n, 0, 0, 0 FROM u
      UNION ALL SELECT year, month, dt, 0, 0, 0, 0, count(*) FROM r WHERE (y, m, d) <> (year, month, dt) GROUP BY year, month, dt)
SELECT year, month, dt, CAST(sum(rows_before) AS BIGINT) AS rows_before, CAST(sum(rows_after) AS BIGINT) AS rows_after,
       CAST(sum(names_restored) AS BIGINT) AS names_restored, CAST(sum(moved_out) AS BIGINT) AS moved_out,
       CAST(sum(moved_in) AS BIGINT) AS moved_in,
       CAST(sum(rows_before - moved_out + moved_in - rows_after) AS BIGINT) AS repeats_removed
FROM p GROUP BY year, month, dt"""
