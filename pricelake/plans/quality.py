"""Data-quality checks on the gold marts.

Each check returns its violating rows (an empty result passes) and is lazy, so
``quality_report`` evaluates all of them in one job and every check runs even
when another one fails.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators import latest_rows, union_batches
from pricelake.plans import gold

# Columns each mart promises to fill.
NOT_NULL_COLUMNS = {
    "price_rise_top3": ("country_cd", "ranking"),
    "price_drop_top3": ("country_cd", "ranking"),
    "seasonal_region_prices": ("latitude", "longitude"),
}


def mart_not_null_check(marts: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (mart, column) holding NULLs, with the number of NULL rows."""
    parts = []
    for mart, columns in NOT_NULL_COLUMNS.items():
        counts = marts[mart].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count"))
            for c in columns])).alias("s"))
        parts.append(stacked.select(F.lit(mart).alias("mart_name"), "s.column_name",
                                    "s.null_count"))
    return union_batches(parts).filter(F.col("null_count") > 0)


def top3_unique_rank_check(marts: Mapping[str, DataFrame]) -> DataFrame:
    """(mart, region, rank) combinations held by more than one row of a top-3 mart."""
    parts = [
        marts[m].groupBy("country_cd", "ranking").agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select(F.lit(m).alias("mart_name"), "country_cd", "ranking", "n")
        for m in ("price_rise_top3", "price_drop_top3")
    ]
    return union_batches(parts)


def season_month_check(seasonal: DataFrame) -> DataFrame:
    """Seasonal rows whose snapshot month differs from the matched season month."""
    return seasonal.filter(F.col("present_month") != F.col("season_month")).select(
        "product_no", "country_nm", "present_month", "season_month")


def mart_not_empty_check(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Names of the marts that came out empty (each mart is probed for one row only)."""
    parts = [
        marts[name].limit(1).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == 0)
        .select(F.lit(name).alias("mart_name"))
        for name in marts
    ]
    return union_batches(parts)


def latest_count_check(region_prices: DataFrame, comparison: DataFrame) -> DataFrame:
    """Silver and gold row counts of the newest snapshot, as one row when they differ."""
    tagged = latest_rows(region_prices, "dt").select(F.lit(1).alias("_s"), F.lit(0).alias("_g")) \
        .unionByName(comparison.select(F.lit(0).alias("_s"), F.lit(1).alias("_g")))
    counts = tagged.agg(F.count_if(F.col("_s") == 1).alias("silver_count"),
                        F.count_if(F.col("_g") == 1).alias("gold_count"))
    return counts.filter(F.col("silver_count") != F.col("gold_count"))


def quality_report(region_prices: DataFrame, marts: Mapping[str, DataFrame]) -> DataFrame:
    """Five rows, one per check: violation count and pass flag."""
    def summary(name: str, violations) -> DataFrame:
        return violations.select(F.lit(name).alias("check_name"),
                                 F.col("v").cast("long").alias("violations"))
    checks = [
        summary("mart_not_null", mart_not_null_check(marts).agg(
            F.coalesce(F.sum("null_count"), F.lit(0)).alias("v"))),
        summary("top3_unique_rank", top3_unique_rank_check(marts).agg(F.count(F.lit(1)).alias("v"))),
        summary("season_month", season_month_check(marts["seasonal_region_prices"]).agg(
            F.count(F.lit(1)).alias("v"))),
        summary("mart_not_empty", mart_not_empty_check(marts).agg(F.count(F.lit(1)).alias("v"))),
        summary("latest_count", latest_count_check(
            region_prices, marts["latest_price_comparison"]).agg(F.count(F.lit(1)).alias("v"))),
    ]
    return union_batches(checks).withColumn("passed", F.col("violations") == 0)


def mart_violations(region_prices: DataFrame, marts: Mapping[str, DataFrame]) -> DataFrame:
    """``mart_name, violations`` of every mart that a check reports."""
    one = F.lit(1).cast("long").alias("n")
    found = union_batches([
        mart_not_null_check(marts).select("mart_name", F.col("null_count").alias("n")),
        top3_unique_rank_check(marts).select("mart_name", one),
        season_month_check(marts["seasonal_region_prices"]).select(
            F.lit("seasonal_region_prices").alias("mart_name"), one),
        mart_not_empty_check(marts).select("mart_name", one),
        latest_count_check(region_prices, marts["latest_price_comparison"]).select(
            F.lit("latest_price_comparison").alias("mart_name"), one),
    ])
    return found.groupBy("mart_name").agg(F.sum("n").alias("violations"))


class QualityCheckFailed(RuntimeError):
    """Raised after all checks ran when at least one of them found violations."""


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the checks over the marts as their queries define them.

def _marts_with() -> str:
    return (f"WITH rise AS ({gold.PRICE_RISE_TOP3_SQL}), drop_ AS ({gold.PRICE_DROP_TOP3_SQL}), "
            f"seasonal AS ({gold.SEASONAL_REGION_PRICES_SQL}), "
            f"comparison AS ({gold.LATEST_PRICE_COMPARISON_SQL}), "
            f"channel AS ({gold.CHANNEL_DAILY_STATS_SQL}), region AS ({gold.REGION_DAILY_STATS_SQL}), "
            f"eco AS ({gold.ECO_CATEGORY_STATS_SQL})\n")


MART_NOT_NULL_CHECK_SQL = _marts_with() + """
SELECT * FROM (
  SELECT 'price_rise_top3' AS mart_name, 'country_cd' AS column_name,
         CAST(count(*) FILTER (WHERE country_cd IS NULL) AS BIGINT) AS null_count FROM rise
  UNION ALL SELECT 'price_rise_top3', 'ranking', count(*) FILTER (WHERE ranking IS NULL) FROM rise
  UNION ALL SELECT 'price_drop_top3', 'country_cd', count(*) FILTER (WHERE country_cd IS NULL) FROM drop_
  UNION ALL SELECT 'price_drop_top3', 'ranking', count(*) FILTER (WHERE ranking IS NULL) FROM drop_
  UNION ALL SELECT 'seasonal_region_prices', 'latitude', count(*) FILTER (WHERE latitude IS NULL) FROM seasonal
  UNION ALL SELECT 'seasonal_region_prices', 'longitude', count(*) FILTER (WHERE longitude IS NULL) FROM seasonal
) WHERE null_count > 0"""

TOP3_UNIQUE_RANK_CHECK_SQL = _marts_with() + """
SELECT 'price_rise_top3' AS mart_name, country_cd, ranking, CAST(count(*) AS BIGINT) AS n
FROM rise GROUP BY country_cd, ranking HAVING count(*) > 1
UNION ALL
SELECT 'price_drop_top3', country_cd, ranking, count(*) FROM drop_
GROUP BY country_cd, ranking HAVING count(*) > 1"""

SEASON_MONTH_CHECK_SQL = _marts_with() + """
SELECT product_no, country_nm, present_month, season_month FROM seasonal
WHERE present_month <> season_month"""

MART_NOT_EMPTY_CHECK_SQL = _marts_with() + """
SELECT mart_name FROM (
  SELECT 'latest_price_comparison' AS mart_name, (SELECT count(*) FROM comparison) AS n
  UNION ALL SELECT 'price_rise_top3', (SELECT count(*) FROM rise)
  UNION ALL SELECT 'price_drop_top3', (SELECT count(*) FROM drop_)
  UNION ALL SELECT 'seasonal_region_prices', (SELECT count(*) FROM seasonal)
  UNION ALL SELECT 'channel_daily_stats', (SELECT count(*) FROM channel)
  UNION ALL SELECT 'region_daily_stats', (SELECT count(*) FROM region)
  UNION ALL SELECT 'eco_category_stats', (SELECT count(*) FROM eco)
) WHERE n = 0"""

LATEST_COUNT_CHECK_SQL = _marts_with() + """
SELECT * FROM (
  SELECT CAST((SELECT count(*) FROM region_prices
               WHERE dt = (SELECT max(dt) FROM region_prices)) AS BIGINT) AS silver_count,
         CAST((SELECT count(*) FROM comparison) AS BIGINT) AS gold_count)
WHERE silver_count <> gold_count"""

GOLD_QUALITY_REPORT_SQL = f"""
SELECT check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM (
  SELECT 'mart_not_null' AS check_name,
         (SELECT coalesce(sum(null_count), 0) FROM ({MART_NOT_NULL_CHECK_SQL})) AS violations
  UNION ALL SELECT 'top3_unique_rank', (SELECT count(*) FROM ({TOP3_UNIQUE_RANK_CHECK_SQL}))
  UNION ALL SELECT 'season_month', (SELECT count(*) FROM ({SEASON_MONTH_CHECK_SQL}))
  UNION ALL SELECT 'mart_not_empty', (SELECT count(*) FROM ({MART_NOT_EMPTY_CHECK_SQL}))
  UNION ALL SELECT 'latest_count', (SELECT count(*) FROM ({LATEST_COUNT_CHECK_SQL})))"""

MART_VIOLATIONS_SQL = f"""
SELECT mart_name, CAST(sum(n) AS BIGINT) AS violations FROM (
  SELECT mart_name, null_count AS n FROM ({MART_NOT_NULL_CHECK_SQL})
  UNION ALL SELECT mart_name, 1 FROM ({TOP3_UNIQUE_RANK_CHECK_SQL})
  UNION ALL SELECT 'seasonal_region_prices', 1 FROM ({SEASON_MONTH_CHECK_SQL})
  UNION ALL SELECT mart_name, 1 FROM ({MART_NOT_EMPTY_CHECK_SQL})
  UNION ALL SELECT 'latest_price_comparison', 1 FROM ({LATEST_COUNT_CHECK_SQL})) GROUP BY mart_name"""
