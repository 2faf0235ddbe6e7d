"""Run each report, mart and job over a folder of stored tables.

Every function takes ``(spark, root)``, where ``root`` holds the tables as
``<table>.parquet``, reads the tables it needs lazily and returns the result
DataFrame without collecting it.  Parameters take their defaults: no day or
category filter, the latest month, the wholesale cities.

Functions ending in ``_written`` run the job's writes as well -- into a fresh
folder below the session's checkpoint directory -- and return what was
written, read back; their plain namesakes only compute the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.operators import union_batches
from pricelake.plans import (
    collect, gold, history, jobs, price_levels, products, quality, raw, recollect, rejected, reports, silver,
    stored_statistics)
from pricelake.session import work_folder
from pricelake.sources import sinks
from pricelake.sources.tables import TableFolder, table_path
from pricelake.sources.versions import VersionedTable


def _marts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    t = TableFolder(spark, root)
    return gold.all_marts(t.region_prices, t.region_points, t.season_calendar, t.market_prices,
                          t.eco_prices)


# ------------------------------------------------------------------ gold marts

def latest_price_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Newest region snapshot (greatest dt of the whole table) with its day, month and year comparisons."""
    return gold.latest_price_comparison(TableFolder(spark, root).region_prices)


def price_rise_top3(spark: SparkSession, root: str) -> DataFrame:
    """Per region, the three largest day-on-day rises of the newest snapshot."""
    return gold.price_rise_top3(latest_price_comparison(spark, root))


def price_drop_top3(spark: SparkSession, root: str) -> DataFrame:
    """Per region, the three largest day-on-day drops of the newest snapshot."""
    return gold.price_drop_top3(latest_price_comparison(spark, root))


def seasonal_region_prices(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot products in season in the snapshot's month, with coordinates and last year's price."""
    t = TableFolder(spark, root)
    return gold.seasonal_region_prices(gold.latest_price_comparison(t.region_prices),
                                       t.region_points, t.season_calendar)


def channel_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily market price statistics per product and channel (large retailer or traditional market)."""
    return gold.channel_daily_stats(TableFolder(spark, root).market_prices)


def region_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily market price statistics per product and region."""
    return gold.region_daily_stats(TableFolder(spark, root).market_prices)


def eco_with_market_category(spark: SparkSession, root: str) -> DataFrame:
    """Eco prices with a date res_dt and the outlet type read from the market name."""
    return gold.eco_with_market_category(TableFolder(spark, root).eco_prices)


def eco_category_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily eco price statistics per item and outlet type."""
    return gold.eco_category_stats(TableFolder(spark, root).eco_prices)


# -------------------------------------------------------------------- reports

def channel_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per product and channel: mean of daily means, extreme prices, record total (all days, all categories)."""
    return reports.channel_stats(channel_daily_stats(spark, root))


def channel_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Products sold in both channels with rounded channel means and gap."""
    return reports.channel_comparison(channel_daily_stats(spark, root))


def largest_channel_gaps(spark: SparkSession, root: str) -> DataFrame:
    """All compared products numbered by absolute gap, largest first."""
    return reports.largest_channel_gaps(channel_daily_stats(spark, root))


def retail_cheaper_top3(spark: SparkSession, root: str) -> DataFrame:
    """Three products most clearly cheaper at large retailers."""
    return reports.retail_cheaper_top3(channel_daily_stats(spark, root))


def traditional_cheaper_top3(spark: SparkSession, root: str) -> DataFrame:
    """Three products most clearly cheaper at traditional markets."""
    return reports.traditional_cheaper_top3(channel_daily_stats(spark, root))


def channel_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row: mean retail price, mean traditional price and mean gap over compared products."""
    return reports.channel_summary(channel_daily_stats(spark, root))


def eco_latest_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Eco statistics of the newest survey day."""
    return reports.eco_latest_statistics(eco_category_stats(spark, root))


def eco_spread_top5(spark: SparkSession, root: str) -> DataFrame:
    """The five items of the newest eco day with the widest spread between outlet types."""
    return reports.eco_spread_top5(eco_latest_statistics(spark, root))


def eco_outlet_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Outlet prices of the five widest-spread eco items, cheapest first."""
    return reports.eco_outlet_breakdown(eco_latest_statistics(spark, root))


def eco_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row: newest eco day, statistic rows, distinct items, mean average price."""
    return reports.eco_summary(eco_latest_statistics(spark, root))


def region_movers(spark: SparkSession, root: str) -> DataFrame:
    """Risers of all regions in rank order (direction 'rise', no region filter)."""
    return reports.region_movers(price_rise_top3(spark, root), "rise")


def region_movers_drop(spark: SparkSession, root: str) -> DataFrame:
    """Fallers of all regions in rank order."""
    return reports.region_movers(price_drop_top3(spark, root), "drop")


def price_card_labels(spark: SparkSession, root: str) -> DataFrame:
    """Display texts of the rise and drop cards."""
    comparison = latest_price_comparison(spark, root)
    return reports.price_card_labels(gold.price_rise_top3(comparison),
                                     gold.price_drop_top3(comparison))


def region_list(spark: SparkSession, root: str) -> DataFrame:
    """Region names offered by the region selector (from the drop mart)."""
    return reports.region_list(price_drop_top3(spark, root))


def region_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per region and product: rounded mean of daily means, rounded extremes, record total."""
    return reports.region_stats(region_daily_stats(spark, root))


def region_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Mean price per wholesale city for products seen in at least two regions."""
    t = TableFolder(spark, root)
    return reports.region_comparison(gold.region_daily_stats(t.market_prices), t.region_points)


def item_region_prices(spark: SparkSession, root: str) -> DataFrame:
    """Drill-down for the first product (by item and kind name) of the region stats."""
    stats = region_stats(spark, root)
    first = stats.filter(F.col("item_nm").isNotNull() & F.col("kind_nm").isNotNull()).agg(
        F.min(F.struct("item_nm", "kind_nm")).alias("p")).scalar()
    return reports.item_region_prices(stats, first.getField("item_nm"), first.getField("kind_nm"))


def region_price_bands(spark: SparkSession, root: str) -> DataFrame:
    """Map markers: each region's price banded against the product's cheapest and dearest region."""
    return reports.region_price_bands(region_stats(spark, root),
                                      TableFolder(spark, root).region_points)


# ---------------------------------------------------------------------- checks

def _marts_to_check(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    t = TableFolder(spark, root)
    comparison = sinks.stage(gold.latest_price_comparison(t.region_prices), work_folder(spark, "checks"))
    return gold.marts_to_check(comparison, t.region_points, t.season_calendar, t.market_prices, t.eco_prices)


def mart_not_null_check(spark: SparkSession, root: str) -> DataFrame:
    """NULLs where the top-3 and seasonal marts promise values."""
    return quality.mart_not_null_check(_marts_to_check(spark, root))


def top3_unique_rank_check(spark: SparkSession, root: str) -> DataFrame:
    """Regions where a top-3 mart holds the same rank twice."""
    return quality.top3_unique_rank_check(_marts_to_check(spark, root))


def season_month_check(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal rows whose snapshot month differs from the matched season month."""
    return quality.season_month_check(seasonal_region_prices(spark, root))


def mart_not_empty_check(spark: SparkSession, root: str) -> DataFrame:
    """Marts that came out empty."""
    return quality.mart_not_empty_check(_marts_to_check(spark, root))


def latest_count_check(spark: SparkSession, root: str) -> DataFrame:
    """Newest-snapshot row counts of silver and mart, when they differ."""
    t = TableFolder(spark, root)
    return quality.latest_count_check(t.region_prices, gold.latest_price_comparison(t.region_prices))


def gold_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Five rows: each check with its violation count and pass flag."""
    return quality.quality_report(TableFolder(spark, root).region_prices, _marts_to_check(spark, root))


# --------------------------------------------------------------- raw documents

def _logs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    t = TableFolder(spark, root)
    return {"category": t.category_docs, "region": t.region_docs, "market": t.market_docs}


def validate_category_response(spark: SparkSession, root: str) -> DataFrame:
    """Verdict and kept flag of every landed category document."""
    return raw.validate_category_response(TableFolder(spark, root).category_docs)


def validate_region_response(spark: SparkSession, root: str) -> DataFrame:
    """Kept flag of every landed region document."""
    return raw.validate_region_response(TableFolder(spark, root).region_docs)


def validate_market_response(spark: SparkSession, root: str) -> DataFrame:
    """Verdict and entry count of every landed market document."""
    return raw.validate_market_response(TableFolder(spark, root).market_docs)


def response_metadata(spark: SparkSession, root: str) -> DataFrame:
    """The request each category document echoes."""
    return raw.response_metadata(TableFolder(spark, root).category_docs).drop("object_key")


def raw_object_key(spark: SparkSession, root: str) -> DataFrame:
    """Each category document's rebuilt store key and whether it matches."""
    return raw.raw_object_key(TableFolder(spark, root).category_docs)


def split_market_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Yearly backfill market documents split into one document per survey day."""
    return raw.split_market_backfill(TableFolder(spark, root).market_docs)


def landing_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and landing day: first landings and overwrites."""
    return raw.landing_audit(_logs(spark, root))


def latest_raw_documents(spark: SparkSession, root: str) -> DataFrame:
    """The current raw store: latest landing of every key of all feeds."""
    return raw.latest_raw_documents(_logs(spark, root)).select(
        "feed", "object_key", "landing_id", "landed_at", "body")


# ---------------------------------------------------------------------- silver

def silver_category_prices(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned category price rows of all landed category documents."""
    t = TableFolder(spark, root)
    return silver.silver_category_prices(t.category_docs, t.price_codes)


def silver_region_prices(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned region price rows (main categories) of the newest landed day."""
    t = TableFolder(spark, root)
    return silver.silver_region_prices(t.region_docs, t.product_catalog)


def region_price_routes(spark: SparkSession, root: str) -> DataFrame:
    """Retail rows of the newest region day with their route."""
    t = TableFolder(spark, root)
    return silver.region_price_routes(t.region_docs, t.product_catalog)


def silver_market_prices(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned market price rows of all landed daily market documents."""
    t = TableFolder(spark, root)
    return silver.silver_market_prices(t.market_docs, t.price_codes, t.product_catalog)


def conform_product_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The product catalog with zero-filled class, kind and grade codes."""
    return silver.conform_product_dimension(TableFolder(spark, root).product_catalog)


def upsert_market_prices(spark: SparkSession, root: str) -> DataFrame:
    """Market history with every survey day present in the landed documents replaced."""
    t = TableFolder(spark, root)
    fresh = silver.silver_market_prices(t.market_docs, t.price_codes, t.product_catalog)
    return silver.upsert_market_prices(t.market_prices, fresh)


def channel_daily_stats_refreshed(spark: SparkSession, root: str) -> DataFrame:
    """Channel statistics over the merged market history."""
    return gold.channel_daily_stats(upsert_market_prices(spark, root))


def movers_from_raw(spark: SparkSession, root: str) -> DataFrame:
    """Rise and drop top-3 lists straight from the newest landed region documents."""
    t = TableFolder(spark, root)
    rows = silver.silver_region_prices(t.region_docs, t.product_catalog)
    return gold.movers(rows)


def item_record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Category price rows per day, class and item for the latest month."""
    t = TableFolder(spark, root)
    return reports.item_record_counts(silver.silver_category_prices(t.category_docs, t.price_codes))


# ------------------------------------------------------------------------ jobs

def _counts_frame(spark: SparkSession, counts: dict[str, int], key: str = "mart_name") -> DataFrame:
    return spark.createDataFrame(sorted(counts.items()), f"{key} string, row_count long")


def gold_build(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild all marts into a fresh folder below the checkpoint root, run the
    checks, and report each mart's size."""
    t = TableFolder(spark, root)
    jobs.refresh_tables(spark, [table_path(root, n) for n in
                                ("region_prices", "market_prices", "eco_prices")])
    build = jobs.build_gold(t.region_prices, t.region_points, t.season_calendar, t.market_prices,
                            t.eco_prices, work_folder(spark, "gold"))
    return _counts_frame(spark, build.row_counts)


def publish_checked_marts(spark: SparkSession, root: str) -> DataFrame:
    """Build all marts, publish those that pass their checks, and report each one."""
    t = TableFolder(spark, root)
    work = work_folder(spark, "publish")
    marts = jobs.publish_checked_marts(t.region_prices, t.region_points, t.season_calendar, t.market_prices,
                                       t.eco_prices, f"{work}/build", f"{work}/published")
    return spark.createDataFrame(marts, "mart_name string, row_count long, violations long, published boolean")


def export_mart_csv(spark: SparkSession, root: str, mart: str = "price_rise_top3") -> DataFrame:
    """Export one mart (default the rise top-3) as CSV into a fresh folder."""
    if mart not in gold.MART_NAMES:
        raise ValueError(f"unknown mart {mart!r}")
    df = _marts(spark, root)[mart]
    n = jobs.export_mart(df, f"{work_folder(spark, 'export')}/{mart}")
    return _counts_frame(spark, {mart: n})


def silver_partition_listing(spark: SparkSession, root: str) -> DataFrame:
    """Stored (year, month) partitions of each silver table with their row counts."""
    t = TableFolder(spark, root)
    parts = [t.read(name).groupBy("year", "month").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "year", "month", "row_count")
             for name in ("market_prices", "region_prices", "eco_prices")]
    return union_batches(parts)


def latest_raw_documents_written(spark: SparkSession, root: str) -> DataFrame:
    """Compact the landing logs into a raw store folder and read the store back."""
    path = f"{work_folder(spark, 'raw')}/store"
    jobs.compact_raw_store(raw.latest_raw_documents(_logs(spark, root)), path)
    return spark.read.schema(schemas.RAW_STORE).parquet(path).select(
        "feed", "object_key", "landing_id", "landed_at", "body")


def silver_category_prices_written(spark: SparkSession, root: str) -> DataFrame:
    """Load the category documents into a fresh silver table and read it back."""
    t = TableFolder(spark, root)
    path = f"{work_folder(spark, 'silver')}/category_prices"
    jobs.load_category_prices(t.category_docs, t.price_codes, path)
    return sinks.read_parquet_if_exists(spark, path, schemas.CATEGORY_PRICES)


def movers_from_raw_written(spark: SparkSession, root: str) -> DataFrame:
    """Load the newest region day into a silver table, then rank it and write both marts."""
    t = TableFolder(spark, root)
    work = work_folder(spark, "movers")
    jobs.load_region_prices(t.region_docs, t.product_catalog, f"{work}/region_prices",
                            f"{work}/staging")
    rows = sinks.read_parquet_if_exists(spark, f"{work}/region_prices", schemas.REGION_PRICES)
    ranked = gold.movers(rows)
    for direction, name in (("rise", "price_rise_top3"), ("drop", "price_drop_top3")):
        sinks.write_full(ranked.filter(F.col("direction") == direction).drop("direction"),
                         f"{work}/{name}")
    return ranked


# ------------------------------------------------------------------ collection

def category_request_grid(spark: SparkSession, root: str) -> DataFrame:
    """Daily category price requests: categories x (wholesale cities + nationwide)."""
    t = TableFolder(spark, root)
    return collect.category_request_grid(t.price_codes, t.region_points)


def region_request_grid(spark: SparkSession, root: str) -> DataFrame:
    """Daily all-product requests: one per coded region."""
    t = TableFolder(spark, root)
    return collect.region_request_grid(t.price_codes, t.region_points)


def product_request_grid(spark: SparkSession, root: str) -> DataFrame:
    """Daily market survey requests: retail products x wholesale cities."""
    t = TableFolder(spark, root)
    return collect.product_request_grid(t.product_catalog, t.price_codes, t.region_points, "daily")


def eco_request_grid(spark: SparkSession, root: str) -> DataFrame:
    """Eco requests for the newest survey day, one per eco product surveyed so far."""
    eco = TableFolder(spark, root).eco_prices
    sets = eco.select(F.col("category_cd").alias("p_itemcategorycode"),
                      F.col("item_cd").alias("p_itemcode"), F.col("kind_cd").alias("p_kindcode"),
                      F.col("rank_cd").alias("p_productrankcode")).distinct()
    latest_day = eco.agg(F.max("res_dt")).scalar()
    return collect.eco_request_grid(sets, collect.ECO_COMMON_PARAMS, latest_day)


def recollection_plan(spark: SparkSession, root: str) -> DataFrame:
    """Day ranges without a usable landed document, per feed and expected request."""
    t = TableFolder(spark, root)
    return recollect.recollection_plan(_logs(spark, root), t.price_codes, t.region_points, t.product_catalog)


def channel_comparison_for_day(spark: SparkSession, root: str) -> DataFrame:
    """Retail against traditional prices on the newest survey day, overall and per category."""
    return reports.channel_comparison_for_day(channel_daily_stats(spark, root))


def market_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every survey day's mean price against the previous day, a month and a year earlier."""
    return reports.market_price_changes(TableFolder(spark, root).market_prices)


def ordered_reports(spark: SparkSession, root: str) -> DataFrame:
    """The five price reports of the dashboard in reading order."""
    return reports.ordered_reports({
        "eco_category_stats": eco_category_stats(spark, root),
        "eco_latest_statistics": eco_latest_statistics(spark, root),
        "channel_stats": channel_stats(spark, root), "region_stats": region_stats(spark, root),
        "region_comparison": region_comparison(spark, root)})


def silver_eco_prices(spark: SparkSession, root: str) -> DataFrame:
    """Load the eco documents into a fresh silver table and read it back."""
    t = TableFolder(spark, root)
    work = work_folder(spark, "eco")
    jobs.load_eco_prices(t.eco_docs, t.price_codes, f"{work}/eco_prices", f"{work}/staging")
    return sinks.read_parquet_if_exists(spark, f"{work}/eco_prices", schemas.ECO_PRICES)


def upsert_market_prices_written(spark: SparkSession, root: str) -> DataFrame:
    """Write the market history with every landed survey day replaced, and read it back."""
    t = TableFolder(spark, root)
    work = work_folder(spark, "upsert")
    fresh = sinks.stage(silver.silver_market_prices(t.market_docs, t.price_codes, t.product_catalog), f"{work}/new")
    sinks.write_days(silver.upsert_market_prices(t.market_prices, fresh), f"{work}/market_prices",
                     jobs.DAY_PARTITIONS, rebalance=True)
    return sinks.read_parquet_if_exists(spark, f"{work}/market_prices", schemas.MARKET_PRICES) \
        .select(*silver.MARKET_COLUMNS)


def channel_daily_stats_refreshed_written(spark: SparkSession, root: str) -> DataFrame:
    """Merge the landed documents into the written history, then compute the channel statistics over it."""
    return gold.channel_daily_stats(upsert_market_prices_written(spark, root))


def backfill_market_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the market history with the yearly backfill documents merged in, and read it back."""
    t = TableFolder(spark, root)
    path = f"{work_folder(spark, 'history')}/market_prices"
    new = silver.backfilled_market_prices(t.market_docs, t.price_codes, t.product_catalog)
    sinks.write_days(silver.backfill_market_history(t.market_prices, new), path,
                     jobs.DAY_PARTITIONS, rebalance=True)
    return sinks.read_parquet_if_exists(spark, path, schemas.MARKET_PRICES)


def repair_market_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the repaired market history as a versioned table, and report on each partition."""
    t = TableFolder(spark, root)
    table = VersionedTable(spark, f"{work_folder(spark, 'repair')}/market_prices", schemas.MARKET_PRICES)
    return history.repair_market_history(t.market_prices, t.price_codes, table)


def incremental_market_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Clean the landed market documents, each day's new and changed ones only, and report on each day."""
    t = TableFolder(spark, root)
    refresh = history.MarketRefresh(spark, work_folder(spark, "market-refresh"))
    return refresh.refresh(t.market_docs, t.price_codes, t.product_catalog)


def channel_filter_choices(spark: SparkSession, root: str) -> DataFrame:
    """Write the channel statistics of every choice of day and category, and read them back."""
    path = f"{work_folder(spark, 'choices')}/channel"
    table = stored_statistics.filter_choices(channel_daily_stats(spark, root), "channel")
    sinks.write_full(table, path, ["every_day", "every_category"])
    return spark.read.schema(table.schema).parquet(path).select(*table.columns)


def product_label_history(spark: SparkSession, root: str) -> DataFrame:
    """Names and sales unit of every product with the period they were valid."""
    return products.product_label_history(TableFolder(spark, root).region_prices)


def labelled_market_prices(spark: SparkSession, root: str) -> DataFrame:
    """The market history with the product names and units of each row's own day."""
    return products.with_labels_of_their_day(TableFolder(spark, root).market_prices, product_label_history(spark, root))


def audit_product_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Where every product number occurs, and what the catalog lacks."""
    t = TableFolder(spark, root)
    return products.audit_product_catalog(t.product_catalog, t.season_calendar, t.market_prices, t.region_prices,
                                          region_price_routes(spark, root))


def compare_price_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Published regional prices against the prices surveyed in the markets."""
    t = TableFolder(spark, root)
    return price_levels.compare_price_feeds(t.market_prices, t.region_prices)


def category_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Monthly like-for-like price index of every food category."""
    return price_levels.category_price_index(TableFolder(spark, root).market_prices)


def market_price_levels(spark: SparkSession, root: str) -> DataFrame:
    """Markets of every region from cheap to dear."""
    return price_levels.market_price_levels(TableFolder(spark, root).market_prices)


def rejected_market_entries(spark: SparkSession, root: str) -> DataFrame:
    """Faults of the landed market documents and their entries."""
    t = TableFolder(spark, root)
    return rejected.rejected_market_entries(t.market_docs, t.product_catalog)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the listing and of the gold build's mart sizes.

SILVER_PARTITION_LISTING_SQL = """
SELECT 'market_prices' AS table_name, year, month, CAST(count(*) AS BIGINT) AS row_count
FROM market_prices GROUP BY year, month
UNION ALL SELECT 'region_prices', year, month, count(*) FROM region_prices GROUP BY year, month
UNION ALL SELECT 'eco_prices', year, month, count(*) FROM eco_prices GROUP BY year, month"""

GOLD_BUILD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS mart_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"
    for name, sql in (("channel_daily_stats", gold.CHANNEL_DAILY_STATS_SQL),
                      ("eco_category_stats", gold.ECO_CATEGORY_STATS_SQL),
                      ("latest_price_comparison", gold.LATEST_PRICE_COMPARISON_SQL),
                      ("price_drop_top3", gold.PRICE_DROP_TOP3_SQL),
                      ("price_rise_top3", gold.PRICE_RISE_TOP3_SQL),
                      ("region_daily_stats", gold.REGION_DAILY_STATS_SQL),
                      ("seasonal_region_prices", gold.SEASONAL_REGION_PRICES_SQL)))

PUBLISH_CHECKED_MARTS_SQL = f"""
SELECT mart_name, row_count, coalesce(violations, 0) AS violations, coalesce(violations, 0) = 0 AS published
FROM ({GOLD_BUILD_SQL}) LEFT JOIN ({quality.MART_VIOLATIONS_SQL}) USING (mart_name)"""

EXPORT_RISE_TOP3_SQL = ("SELECT 'price_rise_top3' AS mart_name, CAST(count(*) AS BIGINT) AS row_count "
                        f"FROM ({gold.PRICE_RISE_TOP3_SQL})")


def silver_region_prices_written(spark: SparkSession, root: str) -> DataFrame:
    """Load the newest region day into a fresh silver table and read it back."""
    t = TableFolder(spark, root)
    work = work_folder(spark, "silver")
    jobs.load_region_prices(t.region_docs, t.product_catalog, f"{work}/region_prices",
                            f"{work}/staging", other_paths={
                                r: f"{work}/region_prices_{r}" for r in ("livestock", "grocery")})
    return sinks.read_parquet_if_exists(spark, f"{work}/region_prices", schemas.REGION_PRICES) \
        .select(*silver.REGION_COLUMNS)


def region_price_routes_written(spark: SparkSession, root: str) -> DataFrame:
    """Write each route of the newest region day as its own table and read all back."""
    t = TableFolder(spark, root)
    work = work_folder(spark, "routes")
    counts = jobs.load_region_routes(t.region_docs, t.product_catalog, work)
    parts = [sinks.read_parquet_if_exists(spark, f"{work}/{route}", schemas.REGION_PRICES)
             .select(*silver.REGION_COLUMNS).withColumn("route", F.lit(route)) for route in counts]
    return union_batches(parts)


def eco_price_pivot(spark: SparkSession, root: str) -> DataFrame:
    """The newest eco survey day with one price column per outlet type and the spread."""
    return reports.eco_price_pivot(eco_latest_statistics(spark, root))


def split_market_backfill_written(spark: SparkSession, root: str) -> DataFrame:
    """Land every survey day of the yearly backfill documents as its own object in a
    fresh raw store, and return the per-day summary."""
    import datetime as dt

    docs = TableFolder(spark, root).market_docs
    store = f"{work_folder(spark, 'backfill')}/raw"
    jobs.land_backfill_days(raw.market_backfill_day_documents(docs), store,
                            dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    return raw.split_market_backfill(docs)
