"""Prices compared like with like: between feeds, over months and between markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions import channel_type


def compare_price_feeds(market_prices: DataFrame, region_prices: DataFrame) -> DataFrame:
    """Each product's published regional price against the mean price surveyed in that region's markets.

    One row per product, region and day of either feed; ``ratio`` is published by surveyed.
    """
    keys = ["product_no", "country_cd", "res_dt"]
    none = F.lit(None).cast("double")
    rows = market_prices.select(*keys, F.col("price").alias("surveyed"), none.alias("published")).unionByName(
        region_prices.select(*keys, none.alias("surveyed"), F.col("base_pr").alias("published")))
    rows = rows.filter(F.col("product_no").isNotNull() & F.coalesce("surveyed", "published").isNotNull())
    return rows.groupBy(*keys).agg(
        F.avg("surveyed").alias("surveyed_pr"), F.count("surveyed").alias("surveyed_rows"),
        F.avg("published").alias("published_pr"), F.count("published").alias("published_rows")).withColumn(
        "ratio", F.when(F.col("surveyed_pr") != 0, F.col("published_pr") / F.col("surveyed_pr")))


def category_price_index(market_prices: DataFrame) -> DataFrame:
    """Monthly price index of each category over products priced in the same region in both months.

    A month is compared with the category's latest earlier one.  ``month_ratio`` is the
    geometric mean over these series; the index starts at 100 where there is none.
    """
    rows = market_prices.filter((F.col("price") > 0) & F.col("product_no").isNotNull())
    series = ["category_cd", "product_no", "country_cd"]
    monthly = rows.groupBy(*series, F.trunc("res_dt", "month").alias("month_start")).agg(F.avg("price").alias("price"))
    by_month = Window.partitionBy("category_cd").orderBy("month_start")  # one row per month
    months = monthly.select("category_cd", "month_start").distinct().withColumn("earlier", F.lag("month_start").over(by_month))
    in_series = Window.partitionBy(*series).orderBy("month_start")
    steps = (monthly.withColumns({"last_month": F.lag("month_start").over(in_series), "last_price": F.lag("price").over(in_series)})
             .join(months, ["category_cd", "month_start"]))
    change = F.when(F.col("last_month") == F.col("earlier"), F.log(F.col("price") / F.col("last_price")))
    changes = steps.groupBy("category_cd", "month_start").agg(F.count(change).alias("matched_series"), F.avg(change).alias("change"))
    chained = changes.withColumn("chain", F.count_if(F.col("change").isNull()).over(by_month))
    since_start = Window.partitionBy("category_cd", "chain").orderBy("month_start")
    return chained.select("category_cd", "month_start", "matched_series", F.exp("change").alias("month_ratio"),
                          (100 * F.exp(F.coalesce(F.sum("change").over(since_start), F.lit(0.0)))).alias("price_index"))


def market_price_levels(market_prices: DataFrame) -> DataFrame:
    """Markets of each region from cheap to dear, each price against the region's mean of the same product and day.

    Products that only one market of the region prices on a day say nothing and are left
    out.  Prices are summed per market first, so a busy day meets as one row per market.
    """
    rows = market_prices.filter(F.col("price").isNotNull() & F.col("market_nm").isNotNull() & F.col("product_no").isNotNull())
    group = ["product_no", "country_cd", "res_dt"]
    sums = rows.groupBy(*group, "market_nm").agg(F.sum("price").alias("total"), F.count("*").alias("n"))
    whole = Window.partitionBy(*group)
    level = F.col("total") / F.col("mean")
    levels = (sums.withColumns({"mean": F.sum("total").over(whole) / F.sum("n").over(whole), "markets": F.count("*").over(whole)})
              .filter((F.col("markets") > 1) & (F.col("mean") != 0))
              .groupBy("country_cd", "market_nm", "product_no").agg(F.sum(level).alias("level"), F.sum("n").alias("n"))
              .groupBy("country_cd", "market_nm").agg(
                  F.round(F.sum("level") / F.sum("n"), 6).alias("price_level"), F.sum("n").alias("price_count"),
                  F.count("*").alias("product_count")))
    position = F.row_number().over(Window.partitionBy("country_cd").orderBy("price_level", "market_nm"))
    return levels.select("country_cd", "market_nm", channel_type("market_nm").alias("channel_type"), "price_level",
                         "price_count", "product_count", position.alias("position"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

COMPARE_PRICE_FEEDS_SQL = """
WITH s AS (SELECT product_no, country_cd, res_dt, avg(price) AS p, count(*) AS n FROM market_prices
           WHERE price IS NOT NULL AND product_no IS NOT NULL GROUP BY ALL),
r AS (SELECT product_no, country_cd, res_dt, avg(base_pr) AS p, count(*) AS n FROM region_prices
      WHERE base_pr IS NOT NULL AND product_no IS NOT NULL GROUP BY ALL)
SELECT product_no, country_cd, res_dt, s.p AS surveyed_pr, coalesce(s.n, 0) AS surveyed_rows, r.p AS published_pr,
       coalesce(r.n, 0) AS published_rows, CASE WHEN s.p <> 0 THEN r.p / s.p END AS ratio
FROM s FULL JOIN r USING (product_no, country_cd, res_dt)"""

CATEGORY_PRICE_INDEX_SQL = """
WITH RECURSIVE s AS (SELECT category_cd, product_no, country_cd, CAST(date_trunc('month', res_dt) AS DATE) AS m, avg(price) AS p
           FROM market_prices WHERE price > 0 AND product_no IS NOT NULL GROUP BY ALL),
c AS (SELECT category_cd, m, lag(m) OVER w AS e, row_number() OVER w AS i FROM (SELECT DISTINCT category_cd, m FROM s)
      WINDOW w AS (PARTITION BY category_cd ORDER BY m)),
r AS (SELECT c.category_cd, c.m, c.i, count(b.p) AS n, exp(avg(ln(a.p / b.p))) AS ratio
      FROM c JOIN s a USING (category_cd, m) LEFT JOIN s b ON b.category_cd = a.category_cd AND b.product_no = a.product_no
           AND b.country_cd = a.country_cd AND b.m = c.e GROUP BY ALL),
x AS (SELECT *, 100.0::DOUBLE AS price_index FROM r WHERE i = 1
      UNION ALL SELECT r.*, CASE WHEN r.ratio IS NULL THEN 100.0 ELSE x.price_index * r.ratio END
      FROM x JOIN r ON r.category_cd = x.category_cd AND r.i = x.i + 1)
SELECT category_cd, m AS month_start, n AS matched_series, ratio AS month_ratio, price_index FROM x"""

MARKET_PRICE_LEVELS_SQL = """
WITH m AS (SELECT * FROM market_prices WHERE price IS NOT NULL AND market_nm IS NOT NULL AND product_no IS NOT NULL),
g AS (SELECT product_no, country_cd, res_dt, avg(price) AS mean FROM m GROUP BY ALL
      HAVING count(DISTINCT market_nm) > 1 AND avg(price) <> 0),
l AS (SELECT country_cd, market_nm, round(avg(price / mean), 6) AS price_level, count(*) AS price_count,
             count(DISTINCT product_no) AS product_count FROM m JOIN g USING (product_no, country_cd, res_dt) GROUP BY ALL)
SELECT country_cd, market_nm, CASE WHEN market_nm LIKE '%-유통' THEN '유통' ELSE '전통' END AS channel_type, price_level,
       price_count, product_count,
       CAST(row_number() OVER (PARTITION BY country_cd ORDER BY price_level, market_nm) AS INTEGER) AS position FROM l"""
