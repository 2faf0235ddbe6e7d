"""Gold marts built from the silver tables.

Each mart is a pure ``DataFrame -> DataFrame`` function; ``build_marts`` in
``pricelake.plans.jobs`` writes them.  The newest region snapshot is selected
with a scalar-subquery filter on ``dt`` so that, over a table partitioned by
``dt``, only the newest partition is scanned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions import (
    channel_type, market_category, month_of_yyyymmdd, plain_number, trim_ws,
)
from pricelake.operators import bounded_broadcast, latest_rows, top_n_per_group

RISE, DROP = "1", "0"

COMPARISON_COLUMNS = [
    "product_no", "category_nm", "item_nm", "kind_nm", "product_cls_unit", "country_cd",
    "country_nm", "res_dt", "dt", "base_dt", "base_pr", "prev_1d_dt", "prev_1d_pr",
    "prev_1d_dir_tp", "prev_1d_dir_pct", "prev_1m_dt", "prev_1m_pr", "prev_1y_dt", "prev_1y_pr",
]

TOP3_COLUMNS = [
    "item_nm", "kind_nm", "product_cls_unit", "country_cd", "country_nm", "res_dt", "base_dt",
    "base_pr", "prev_1d_dt", "prev_1d_pr", "prev_1d_dir_pct", "ranking",
]

DAILY_KEYS_HEAD = ["res_dt", "year", "month", "week_of_year", "weekday_nm", "weekend_yn"]
DAILY_KEYS_TAIL = ["category_nm", "item_nm", "kind_nm", "rank_nm"]


def build_time(built_at: str | None = None) -> Column:
    """``created_at`` text: the given build time, else the current timestamp."""
    if built_at is not None:
        return F.lit(built_at)
    return F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss.SSSSSS")


def with_direction_columns(snapshot: DataFrame) -> DataFrame:
    """Rename the direction code and read the percent text as a number (junk → NULL)."""
    return snapshot.withColumns({
        "prev_1d_dir_tp": F.col("direction_tp"),
        "prev_1d_dir_pct": plain_number(trim_ws("direction_pct")),
    })


def latest_price_comparison(region_prices: DataFrame) -> DataFrame:
    """Rows of the newest ``dt`` of the whole table (not per region), with the day,
    month and year comparisons; repeated rows stay repeated."""
    snapshot = latest_rows(region_prices, "dt")
    return with_direction_columns(snapshot).select(*COMPARISON_COLUMNS)


def _top3(comparison: DataFrame, direction_code: str) -> DataFrame:
    rows = comparison.filter(F.col("prev_1d_dir_tp") == direction_code)
    ranked = top_n_per_group(
        rows, ["country_cd"],
        [F.col("prev_1d_dir_pct").desc_nulls_last(), F.col("product_no").asc_nulls_last()], 3)
    return ranked.withColumn("ranking", F.col("ranking").cast("long")).select(*TOP3_COLUMNS)


def price_rise_top3(comparison: DataFrame) -> DataFrame:
    """Per region, the three largest day-on-day rises of the snapshot.

    The percent is an unsigned size, so larger is a bigger rise; NULL percents
    rank last and ties are broken by ``product_no``.
    """
    return _top3(comparison, RISE)


def price_drop_top3(comparison: DataFrame) -> DataFrame:
    """Per region, the three largest day-on-day drops (percent read as a size)."""
    return _top3(comparison, DROP)


def seasonal_region_prices(comparison: DataFrame, region_points: DataFrame,
                           season_calendar: DataFrame) -> DataFrame:
    """Snapshot products that are in season in the snapshot's month, with the
    region's coordinates and last year's price."""
    points = bounded_broadcast(
        region_points.select("country_cd", "latitude", "longitude").dropDuplicates(["country_cd"]))
    seasons = bounded_broadcast(
        season_calendar.select("product_no", F.col("month").alias("season_month"), "season")
        .dropDuplicates(["product_no", "season_month"]))
    rows = comparison.withColumn("present_month", month_of_yyyymmdd("dt"))
    rows = rows.join(points, "country_cd", "left")
    rows = rows.join(seasons, (rows.product_no == seasons.product_no)
                     & (rows.present_month == seasons.season_month), "inner").drop(seasons.product_no)
    return rows.select(
        "product_no", "category_nm", "item_nm", "kind_nm", "country_nm", "latitude", "longitude",
        "base_dt", "base_pr", "prev_1y_dt", "prev_1y_pr", "present_month", "season",
        "season_month")


def _daily_stats(rows: DataFrame, middle_keys: list[str], distinct_markets: Column,
                 built_at: str | None) -> DataFrame:
    keys = DAILY_KEYS_HEAD + middle_keys + DAILY_KEYS_TAIL
    # Nearly every row is a market of its own, so grouping before the exchange would only hold and send more.
    # A product's day lies in one partition, which serves both steps of the distinct count.
    # The number is given, as adaptive execution would merge partitions by their compressed size,
    # and a task keeps its rows twice in a much larger form.
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(partitions, "res_dt", "item_nm", "kind_nm", "rank_nm").groupBy(*keys).agg(
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count(F.lit(1)).alias("record_count"),
        F.count_distinct(distinct_markets).alias("market_count"),
    ).withColumn("created_at", build_time(built_at))


def channel_daily_stats(market_prices: DataFrame, built_at: str | None = None) -> DataFrame:
    """Daily price statistics per product and channel (large retailer vs. traditional).

    Rows need a price and a market name; ``year`` and ``month`` are the stored
    partition values.  ``market_count`` is the exact number of distinct names.
    """
    rows = channel_rows(market_prices).withColumn("channel_type", channel_type("market_nm"))
    return _daily_stats(rows, ["channel_type"], F.col("market_nm"), built_at)


def channel_rows(market_prices: DataFrame) -> DataFrame:
    """The price rows that the channel statistics group."""
    return market_prices.filter(F.col("price").isNotNull() & F.col("market_nm").isNotNull())


def region_rows(market_prices: DataFrame) -> DataFrame:
    """The price rows that the region statistics group."""
    return market_prices.filter(F.col("price").isNotNull() & F.col("country_nm").isNotNull())


def region_daily_stats(market_prices: DataFrame, built_at: str | None = None) -> DataFrame:
    """Daily price statistics per product and region (code and name as stored).

    Rows with a NULL market count as records but not as markets.
    """
    return _daily_stats(region_rows(market_prices), ["country_cd", "country_nm"], F.col("market_nm"), built_at)


ECO_COLUMNS = [
    "product_cls_cd", "product_cls_nm", "category_cd", "category_nm", "item_cd", "item_nm",
    "kind_cd", "kind_nm", "product_cls_unit", "rank_cd", "rank_nm", "country_cd", "market_nm",
    "price", "res_dt", "week_of_year", "weekday_num", "weekday_nm", "weekend_yn", "year",
    "month", "market_category",
]


def eco_with_market_category(eco_prices: DataFrame) -> DataFrame:
    """Eco prices with ``res_dt`` as a date and the outlet type read from the market name."""
    return eco_prices.withColumns({
        "res_dt": F.try_to_date(F.col("res_dt"), "yyyy-MM-dd"),
        "market_category": market_category("market_nm"),
    }).select(*ECO_COLUMNS)


def eco_category_stats(eco_prices: DataFrame, built_at: str | None = None) -> DataFrame:
    """Daily eco price statistics per item and outlet type; kinds, grades and units pooled."""
    rows = eco_with_market_category(eco_prices).filter(F.col("price").isNotNull())
    return rows.groupBy("res_dt", "item_cd", "item_nm", "market_category", "year", "month").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ).withColumn("created_at", build_time(built_at)).select(
        "res_dt", "item_cd", "item_nm", "market_category", "record_count", "avg_price",
        "min_price", "max_price", "year", "month", "created_at")


# Each mart's storage partitioning (None: unpartitioned).
MART_PARTITIONS: dict[str, list[str] | None] = {
    "latest_price_comparison": ["dt"],
    "price_rise_top3": None,
    "price_drop_top3": None,
    "seasonal_region_prices": None,
    "channel_daily_stats": ["year", "month"],
    "region_daily_stats": ["year", "month"],
    "eco_category_stats": ["year", "month"],
}

MART_NAMES = tuple(MART_PARTITIONS)


def all_marts(region_prices: DataFrame, region_points: DataFrame, season_calendar: DataFrame,
              market_prices: DataFrame, eco_prices: DataFrame,
              built_at: str | None = None) -> dict[str, DataFrame]:
    """Every gold mart as a lazy DataFrame, keyed by mart name."""
    comparison = latest_price_comparison(region_prices)
    return {
        "latest_price_comparison": comparison,
        "price_rise_top3": price_rise_top3(comparison),
        "price_drop_top3": price_drop_top3(comparison),
        "seasonal_region_prices": seasonal_region_prices(comparison, region_points, season_calendar),
        "channel_daily_stats": channel_daily_stats(market_prices, built_at),
        "region_daily_stats": region_daily_stats(market_prices, built_at),
        "eco_category_stats": eco_category_stats(eco_prices, built_at),
    }


def marts_to_check(comparison: DataFrame, region_points: DataFrame, season_calendar: DataFrame,
                   market_prices: DataFrame, eco_prices: DataFrame) -> dict[str, DataFrame]:
    """What the mart checks need of every mart, without building the statistics.

    A mart of statistics is empty exactly when the rows it groups are, so those rows
    stand for it.  ``comparison`` is read several times, so pass a written one.
    """
    return {
        "latest_price_comparison": comparison,
        "price_rise_top3": price_rise_top3(comparison),
        "price_drop_top3": price_drop_top3(comparison),
        "seasonal_region_prices": seasonal_region_prices(comparison, region_points, season_calendar),
        "channel_daily_stats": channel_rows(market_prices),
        "region_daily_stats": region_rows(market_prices),
        "eco_category_stats": eco_prices.filter(F.col("price").isNotNull()),
    }


__all__ = [
    "latest_price_comparison", "price_rise_top3", "price_drop_top3", "seasonal_region_prices",
    "channel_daily_stats", "region_daily_stats", "eco_with_market_category",
    "eco_category_stats", "all_marts", "marts_to_check", "MART_NAMES", "MART_PARTITIONS",
]


MOVERS_COLUMNS = ["direction", *TOP3_COLUMNS]


def movers(region_rows: DataFrame) -> DataFrame:
    """Rise and drop top-3 lists of the newest day of freshly cleaned region rows."""
    comparison = with_direction_columns(latest_rows(region_rows, "dt"))
    return price_rise_top3(comparison).withColumn("direction", F.lit("rise")).select(
        *MOVERS_COLUMNS).unionByName(
        price_drop_top3(comparison).withColumn("direction", F.lit("drop")).select(*MOVERS_COLUMNS))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).  Tests
# compare each mart with its statement; ``created_at`` is left out.

# Outer white space of Unicode text (the characters Java's (?U)\s matches).
WS_CLASS = (r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
            r"\x{202F}\x{205F}\x{3000}]")
PLAIN_NUMBER_RE = r"[+-]?[0-9]+(\.[0-9]+)?"

LATEST_PRICE_COMPARISON_SQL = rf"""
SELECT product_no, category_nm, item_nm, kind_nm, product_cls_unit, country_cd, country_nm,
       res_dt, dt, base_dt, base_pr, prev_1d_dt, prev_1d_pr, direction_tp AS prev_1d_dir_tp,
       CASE WHEN regexp_full_match(regexp_replace(direction_pct, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g'),
                                   '{PLAIN_NUMBER_RE}')
            THEN CAST(regexp_replace(direction_pct, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g') AS DOUBLE)
       END AS prev_1d_dir_pct,
       prev_1m_dt, prev_1m_pr, prev_1y_dt, prev_1y_pr
FROM region_prices
WHERE dt = (SELECT max(dt) FROM region_prices)
"""


def _top3_sql(code: str) -> str:
    return f"""
WITH c AS ({LATEST_PRICE_COMPARISON_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY country_cd
                                   ORDER BY prev_1d_dir_pct DESC NULLS LAST,
                                            product_no ASC NULLS LAST) AS ranking
      FROM c WHERE prev_1d_dir_tp = '{code}')
SELECT item_nm, kind_nm, product_cls_unit, country_cd, country_nm, res_dt, base_dt, base_pr,
       prev_1d_dt, prev_1d_pr, prev_1d_dir_pct, CAST(ranking AS BIGINT) AS ranking
FROM r WHERE ranking <= 3
"""


PRICE_RISE_TOP3_SQL = _top3_sql(RISE)
PRICE_DROP_TOP3_SQL = _top3_sql(DROP)

SEASONAL_REGION_PRICES_SQL = f"""
WITH c AS ({LATEST_PRICE_COMPARISON_SQL})
SELECT c.product_no, c.category_nm, c.item_nm, c.kind_nm, c.country_nm, p.latitude, p.longitude,
       c.base_dt, c.base_pr, c.prev_1y_dt, c.prev_1y_pr,
       CAST(substr(CAST(c.dt AS VARCHAR), 5, 2) AS INTEGER) AS present_month,
       s.season, s.month AS season_month
FROM c
LEFT JOIN region_points p ON p.country_cd = c.country_cd
JOIN (SELECT DISTINCT product_no, month, season FROM season_calendar) s
  ON s.product_no = c.product_no
 AND s.month = CAST(substr(CAST(c.dt AS VARCHAR), 5, 2) AS INTEGER)
"""

CHANNEL_DAILY_STATS_SQL = """
SELECT res_dt, year, month, week_of_year, weekday_nm, weekend_yn,
       CASE WHEN market_nm LIKE '%-유통' THEN '유통' ELSE '전통' END AS channel_type,
       category_nm, item_nm, kind_nm, rank_nm,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
       CAST(count(*) AS BIGINT) AS record_count,
       CAST(count(DISTINCT market_nm) AS BIGINT) AS market_count
FROM market_prices
WHERE price IS NOT NULL AND market_nm IS NOT NULL
GROUP BY ALL
"""

REGION_DAILY_STATS_SQL = """
SELECT res_dt, year, month, week_of_year, weekday_nm, weekend_yn, country_cd, country_nm,
       category_nm, item_nm, kind_nm, rank_nm,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
       CAST(count(*) AS BIGINT) AS record_count,
       CAST(count(DISTINCT market_nm) AS BIGINT) AS market_count
FROM market_prices
WHERE price IS NOT NULL AND country_nm IS NOT NULL
GROUP BY ALL
"""

ECO_WITH_MARKET_CATEGORY_SQL = f"""
SELECT product_cls_cd, product_cls_nm, category_cd, category_nm, item_cd, item_nm, kind_cd,
       kind_nm, product_cls_unit, rank_cd, rank_nm, country_cd, market_nm, price,
       try_strptime(res_dt, '%Y-%m-%d')::DATE AS res_dt,
       week_of_year, weekday_num, weekday_nm, weekend_yn, year, month,
       CASE WHEN strpos(market_nm, '-') > 0
            THEN regexp_replace(split_part(market_nm, '-', 2), '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')
            ELSE market_nm END AS market_category
FROM eco_prices
"""

ECO_CATEGORY_STATS_SQL = f"""
SELECT res_dt, item_cd, item_nm, market_category, CAST(count(*) AS BIGINT) AS record_count,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price, year, month
FROM ({ECO_WITH_MARKET_CATEGORY_SQL}) e
WHERE price IS NOT NULL
GROUP BY res_dt, item_cd, item_nm, market_category, year, month
"""
