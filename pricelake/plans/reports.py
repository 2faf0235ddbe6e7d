"""Dashboard reports over the gold marts.

Second-level averages are unweighted means of the daily means: every daily row
counts once, whatever its ``record_count``.  Where a page shows whole numbers
the values are rounded half to even, after the means are taken.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake import labels
from pricelake.functions import price_change_text, product_label, round_whole, whole_price_text
from pricelake.operators import (
    bounded_broadcast, filter_day_category, filter_region, latest_rows, number_rows,
    union_batches,
)
from pricelake.plans import gold

Day = str | _dt.date | None

COMPARISON_OUT = ["item_nm", "kind_nm", "retail_avg_price", "traditional_avg_price", "price_gap",
                  "retail_records", "traditional_records"]


# ---------------------------------------------------------------- channel page

def channel_stats(channel_daily: DataFrame, day: Day = None, category: str | None = None) -> DataFrame:
    """Per product and channel: mean of daily means, extremes and the record total."""
    rows = filter_day_category(channel_daily, day, category)
    return rows.groupBy("item_nm", "kind_nm", "channel_type").agg(
        F.avg("avg_price").alias("avg_price"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.sum("record_count").cast("long").alias("total_records"),
    )


def channel_comparison_unrounded(channel_daily: DataFrame, day: Day = None,
                                 category: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Products sold in both channels with the unrounded channel means and gap.

    One aggregation pass: conditional means and sums per channel, then the
    products lacking either channel are dropped.  Columns named in ``by`` split
    the comparison and come first.
    """
    rows = filter_day_category(channel_daily, day, category).filter(F.col("item_nm").isNotNull())
    retail = F.col("channel_type") == labels.RETAIL_CHANNEL
    traditional = F.col("channel_type") == labels.TRADITIONAL_CHANNEL
    grouped = rows.groupBy(*by, "item_nm", "kind_nm").agg(
        F.avg(F.when(retail, F.col("avg_price"))).alias("retail_avg_price"),
        F.avg(F.when(traditional, F.col("avg_price"))).alias("traditional_avg_price"),
        F.sum(F.when(retail, F.col("record_count"))).cast("long").alias("retail_records"),
        F.sum(F.when(traditional, F.col("record_count"))).cast("long").alias("traditional_records"),
        F.count_if(retail).alias("_retail_rows"),
        F.count_if(traditional).alias("_traditional_rows"),
    )
    both = grouped.filter((F.col("_retail_rows") > 0) & (F.col("_traditional_rows") > 0))
    return both.withColumn(
        "price_gap", F.col("retail_avg_price") - F.col("traditional_avg_price")
    ).select(*by, *COMPARISON_OUT)


def round_comparison(df: DataFrame) -> DataFrame:
    """Round the two means and the gap half to even (each on its own value)."""
    return df.withColumns({c: round_whole(c) for c in
                           ("retail_avg_price", "traditional_avg_price", "price_gap")})


def channel_comparison(channel_daily: DataFrame, day: Day = None,
                       category: str | None = None) -> DataFrame:
    """Each product's price at large retailers vs. traditional markets, with the gap."""
    return round_comparison(channel_comparison_unrounded(channel_daily, day, category)) \
        .select(*COMPARISON_OUT)


def channel_comparison_for_day(channel_daily: DataFrame, day: Day = None) -> DataFrame:
    """The comparison on one survey day (default: the newest), once over all products
    (category '전체') and once within each category."""
    rows = latest_rows(channel_daily, "res_dt") if day is None else filter_day_category(channel_daily, day)
    named = F.when(~F.col("category_nm").isin("", labels.ALL_CATEGORIES), F.col("category_nm"))
    rows = rows.withColumn("category", F.explode(F.array_compact(
        F.array(F.lit(labels.ALL_CATEGORIES), named))))
    return round_comparison(channel_comparison_unrounded(rows, by=["category"]))


def largest_channel_gaps(channel_daily: DataFrame, day: Day = None, category: str | None = None,
                         n: int | None = None) -> DataFrame:
    """Products by absolute unrounded gap, largest first; ``n`` None or 0 keeps all."""
    unrounded = channel_comparison_unrounded(channel_daily, day, category)
    order = [F.abs(F.col("price_gap")).desc_nulls_last(), F.col("item_nm").asc_nulls_last(),
             F.col("kind_nm").asc_nulls_last()]
    numbered = number_rows(unrounded, order, "position", limit=n or None)
    return round_comparison(numbered).select(*COMPARISON_OUT, "position")


def _cheaper_top3(channel_daily: DataFrame, day: Day, category: str | None,
                  retail_cheaper: bool) -> DataFrame:
    rows = channel_comparison(channel_daily, day, category)
    gap = F.col("price_gap")
    rows = rows.filter(gap < 0 if retail_cheaper else gap > 0)
    order = [gap.asc() if retail_cheaper else gap.desc(), F.col("item_nm").asc_nulls_last(),
             F.col("kind_nm").asc_nulls_last()]
    top = number_rows(rows, order, "position", limit=3)
    return top.withColumn("saving", F.abs(gap)).select(*COMPARISON_OUT, "saving", "position")


def retail_cheaper_top3(channel_daily: DataFrame, day: Day = None,
                        category: str | None = None) -> DataFrame:
    """Three products most clearly cheaper at large retailers (rounded gap < 0)."""
    return _cheaper_top3(channel_daily, day, category, retail_cheaper=True)


def traditional_cheaper_top3(channel_daily: DataFrame, day: Day = None,
                             category: str | None = None) -> DataFrame:
    """Three products most clearly cheaper at traditional markets (rounded gap > 0)."""
    return _cheaper_top3(channel_daily, day, category, retail_cheaper=False)


def channel_summary(channel_daily: DataFrame, day: Day = None,
                    category: str | None = None) -> DataFrame:
    """One row: plain means of the rounded retail price, traditional price and gap."""
    rows = channel_comparison(channel_daily, day, category)
    return rows.agg(
        F.avg("retail_avg_price").alias("mean_retail_price"),
        F.avg("traditional_avg_price").alias("mean_traditional_price"),
        F.avg("price_gap").alias("mean_price_gap"),
    )


# -------------------------------------------------------------------- eco page

def eco_latest_statistics(eco_stats: DataFrame) -> DataFrame:
    """Eco statistics of the newest survey day (all items and outlet types)."""
    return latest_rows(eco_stats, "res_dt").select(
        "res_dt", "item_cd", "item_nm", "market_category", "record_count", "avg_price",
        "min_price", "max_price")


def eco_summary(eco_latest: DataFrame) -> DataFrame:
    """One row: newest day, number of statistic rows, distinct items, mean average price."""
    return eco_latest.agg(
        F.max("res_dt").alias("latest_date"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("item_nm").alias("item_count"),
        F.avg("avg_price").alias("mean_avg_price"),
    )


def eco_price_pivot(eco_latest: DataFrame) -> DataFrame:
    """One row per (res_dt, item_cd, item_nm), one ``avg_price`` column per outlet type.

    Outlet types come from the data (a short list Spark collects for the pivot);
    NULL types are left out so that no column is named ``null``.  ``spread`` is
    the row's greatest minus least outlet price, NULLs skipped (0 with a single
    outlet).
    """
    keys = ["res_dt", "item_cd", "item_nm"]
    cells = eco_latest.filter(F.col("market_category").isNotNull())
    pivoted = cells.groupBy(*keys).pivot("market_category").agg(F.first("avg_price"))
    outlets = [f"`{c}`" for c in sorted(pivoted.columns) if c not in keys]
    if len(outlets) > 1:
        spread = F.greatest(*outlets) - F.least(*outlets)
    else:
        spread = F.when(F.col(outlets[0]).isNotNull(), F.lit(0.0)) if outlets else F.lit(None)
    return pivoted.select(*keys, *outlets, spread.cast("double").alias("spread"))


def eco_spread_top5(eco_latest: DataFrame) -> DataFrame:
    """The five items of the newest day with the widest spread between outlet types."""
    cells = eco_latest.filter(F.col("market_category").isNotNull() & F.col("avg_price").isNotNull())
    spreads = cells.groupBy("res_dt", "item_cd", "item_nm").agg(
        (F.max("avg_price") - F.min("avg_price")).alias("spread"),
        F.count(F.lit(1)).alias("outlet_count"))
    order = [F.col("spread").desc(), F.col("res_dt").asc_nulls_last(),
             F.col("item_cd").asc_nulls_last(), F.col("item_nm").asc_nulls_last()]
    return number_rows(spreads, order, "position", limit=5)


def eco_outlet_breakdown(eco_latest: DataFrame) -> DataFrame:
    """For each of the five widest-spread items, its outlet prices cheapest first."""
    top = eco_spread_top5(eco_latest)
    cells = eco_latest.filter(F.col("market_category").isNotNull() & F.col("avg_price").isNotNull())
    cond = (top.res_dt.eqNullSafe(cells.res_dt) & top.item_cd.eqNullSafe(cells.item_cd)
            & top.item_nm.eqNullSafe(cells.item_nm))
    # ``top`` holds at most five rows (an ordered limit), so broadcasting it is safe.
    rows = cells.join(F.broadcast(top.select("res_dt", "item_cd", "item_nm", "position")), cond)
    rows = rows.select(top.position.alias("item_position"), cells.item_cd, cells.item_nm,
                       cells.market_category, cells.avg_price)
    w = Window.partitionBy("item_position").orderBy(F.col("avg_price").asc(),
                                                    F.col("market_category").asc())
    return rows.withColumn("rank_in_item", F.row_number().over(w).cast("int"))


# ------------------------------------------------------------------- main page

MOVER_COLUMNS = ["item_nm", "kind_nm", "product_cls_unit", "base_dt", "base_pr", "prev_1d_dt",
                 "prev_1d_pr", "prev_1d_dir_pct"]


def region_movers(top3_mart: DataFrame, direction: str, region: str | None = None) -> DataFrame:
    """Rows of a top-3 mart (optionally one region) numbered by rank, then region code."""
    rows = filter_region(top3_mart, region)
    order = [F.col("ranking").asc_nulls_last(), F.col("country_cd").asc_nulls_last()]
    numbered = number_rows(rows, order, "position")
    return numbered.select(F.lit(direction).alias("direction"), "position", *MOVER_COLUMNS)


def price_card_labels(rise_mart: DataFrame, drop_mart: DataFrame) -> DataFrame:
    """Display texts of the mover cards for both directions."""
    def texts(mart: DataFrame, direction: str, arrow: str) -> DataFrame:
        return mart.select(
            F.lit(direction).alias("direction"), "country_cd", "ranking",
            product_label("item_nm", "kind_nm").alias("name_text"),
            whole_price_text("base_pr").alias("price_text"),
            whole_price_text("prev_1d_pr").alias("prev_text"),
            price_change_text(arrow, "prev_1d_dir_pct").alias("change_text"),
        )
    return texts(rise_mart, "rise", labels.RISE_ARROW).unionByName(
        texts(drop_mart, "drop", labels.DROP_ARROW))


def region_list(drop_mart: DataFrame) -> DataFrame:
    """Region names offered by the region selector (from the drop mart)."""
    return drop_mart.select("country_nm").filter(F.col("country_nm").isNotNull()).distinct()


# -------------------------------------------------------------- price history

def market_price_changes(market_prices: DataFrame) -> DataFrame:
    """Mean price per product, region and survey day, with the price of the previous
    survey day and of the latest ones at least a month and a year earlier.

    One shuffle on product and region; each group holds one row per survey day.
    """
    keys = ["product_no", "country_cd", "res_dt"]
    priced = market_prices.dropna(subset=["price", "product_no", "res_dt"])
    daily = priced.groupBy(*keys).agg(F.avg("price").alias("avg_price"))
    columns = []
    for name, step in (("prev_1d", "'1' DAY"), ("prev_1m", "'1' MONTH"), ("prev_1y", "'1' YEAR")):
        daily = daily.withColumn(name, F.expr(
            "last(struct(res_dt, avg_price)) OVER (PARTITION BY product_no, country_cd ORDER BY res_dt "
            f"RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL {step} PRECEDING)"))
        price = F.col(name)["avg_price"]
        columns += [F.col(name)["res_dt"].alias(f"{name}_on"), price.alias(f"{name}_pr"),
                    (F.col("avg_price") / F.nullif(price, F.lit(0.0))).alias(f"{name}_ratio")]
    return daily.select(*keys, "avg_price", *columns)


MARKET_PRICE_CHANGES_SQL = """
WITH d AS (SELECT product_no, country_cd, res_dt, avg(price) AS avg_price FROM market_prices
           WHERE price IS NOT NULL AND product_no IS NOT NULL AND res_dt IS NOT NULL GROUP BY ALL),
p AS (SELECT *, (SELECT max(e.res_dt) FROM d e WHERE e.product_no = d.product_no
                 AND e.country_cd IS NOT DISTINCT FROM d.country_cd AND e.res_dt < d.res_dt) AS d1,
             (SELECT max(e.res_dt) FROM d e WHERE e.product_no = d.product_no
                 AND e.country_cd IS NOT DISTINCT FROM d.country_cd
                 AND e.res_dt <= d.res_dt - INTERVAL 1 MONTH) AS d2,
             (SELECT max(e.res_dt) FROM d e WHERE e.product_no = d.product_no
                 AND e.country_cd IS NOT DISTINCT FROM d.country_cd
                 AND e.res_dt <= d.res_dt - INTERVAL 1 YEAR) AS d3 FROM d)
SELECT p.product_no, p.country_cd, p.res_dt, p.avg_price,
       d1 AS prev_1d_on, a.avg_price AS prev_1d_pr, p.avg_price / nullif(a.avg_price, 0) AS prev_1d_ratio,
       d2 AS prev_1m_on, b.avg_price AS prev_1m_pr, p.avg_price / nullif(b.avg_price, 0) AS prev_1m_ratio,
       d3 AS prev_1y_on, c.avg_price AS prev_1y_pr, p.avg_price / nullif(c.avg_price, 0) AS prev_1y_ratio
FROM p
LEFT JOIN d a ON a.product_no = p.product_no AND a.country_cd IS NOT DISTINCT FROM p.country_cd AND a.res_dt = d1
LEFT JOIN d b ON b.product_no = p.product_no AND b.country_cd IS NOT DISTINCT FROM p.country_cd AND b.res_dt = d2
LEFT JOIN d c ON c.product_no = p.product_no AND c.country_cd IS NOT DISTINCT FROM p.country_cd AND c.res_dt = d3"""


# -------------------------------------------------------------- reading order

#: Reading order of each report; a minus sign means descending.  NULLs come last.
REPORT_ORDERS = {
    "eco_category_stats": ("-res_dt", "item_nm", "avg_price", "item_cd", "market_category", "year", "month"),
    "eco_latest_statistics": ("item_nm", "market_category", "avg_price", "item_cd"),
    "channel_stats": ("item_nm", "kind_nm", "channel_type"),
    "region_stats": ("country_nm", "item_nm", "kind_nm"),
    "region_comparison": ("item_nm", "kind_nm", "country_nm"),
}
_GROUP_NAMES = ("market_category", "channel_type", "country_nm")


def ordered_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """The given reports stacked, every row numbered in its report's reading order."""
    parts = []
    for name, order in REPORT_ORDERS.items():
        rows = reports[name]
        by = [F.desc_nulls_last(c[1:]) if c[0] == "-" else F.asc_nulls_last(c) for c in order]
        numbered = number_rows(rows, by, "position", kind="long")
        group = next(c for c in _GROUP_NAMES if c in rows.columns)
        text = {c: (F.col(c) if c in rows.columns else F.lit(None)).cast("string").alias(c)
                for c in ("item_cd", "item_nm", "kind_nm")}
        day = F.col("res_dt") if "res_dt" in rows.columns else F.lit(None)
        parts.append(numbered.select(
            F.lit(name).alias("report"), "position", day.cast("date").alias("res_dt"), *text.values(),
            F.col(group).alias("group_nm"), F.col("avg_price").cast("double").alias("avg_price")))
    return union_batches(parts)


# ----------------------------------------------------------------- region page

def region_stats(region_daily: DataFrame, day: Day = None, category: str | None = None) -> DataFrame:
    """Per region and product: rounded mean of daily means, rounded extremes, record total."""
    rows = filter_day_category(region_daily, day, category)
    return rows.groupBy("country_nm", "item_nm", "kind_nm").agg(
        round_whole(F.avg("avg_price")).alias("avg_price"),
        round_whole(F.min("min_price")).alias("min_price"),
        round_whole(F.max("max_price")).alias("max_price"),
        F.sum("record_count").cast("long").alias("total_records"),
    )


def region_comparison(region_daily: DataFrame, region_points: DataFrame, day: Day = None,
                      category: str | None = None,
                      regions: Sequence[str] | None = None) -> DataFrame:
    """Mean price of each product in each requested region, for products seen in at
    least two regions (unrequested regions count towards the two).

    ``regions`` defaults to the wholesale cities of ``region_points``.
    """
    rows = filter_day_category(region_daily, day, category).filter(F.col("item_nm").isNotNull())
    per_region = rows.groupBy("item_nm", "kind_nm", "country_nm").agg(
        F.avg("avg_price").alias("avg_price"))
    # One row per (product, region) here, so a window count is the number of
    # distinct regions of the product; a product has at most one row per region.
    product = Window.partitionBy("item_nm", "kind_nm")
    qualified = per_region.withColumn("_regions", F.count(F.lit(1)).over(product)) \
        .filter(F.col("_regions") >= 2).drop("_regions")
    if regions is None:
        requested = region_points.filter(F.col("wholesale_yn")).select("country_nm").distinct()
        qualified = qualified.join(bounded_broadcast(requested), "country_nm", "left_semi")
    else:
        qualified = qualified.filter(F.col("country_nm").isin(list(regions)))
    return qualified.select("item_nm", "kind_nm", "country_nm", "avg_price")


def item_region_prices(region_stats_rows: DataFrame, item_nm: str, kind_nm: str) -> DataFrame:
    """Drill-down of one product: mean of its rounded region prices per region."""
    rows = region_stats_rows.filter((F.col("item_nm") == item_nm) & (F.col("kind_nm") == kind_nm))
    return rows.groupBy("country_nm").agg(F.avg("avg_price").alias("avg_price"))


def region_price_bands(region_stats_rows: DataFrame, region_points: DataFrame) -> DataFrame:
    """Map markers: each region's rounded price banded against the product's cheapest
    and dearest region (taken before coordinates are matched), with a marker size."""
    product = Window.partitionBy("item_nm", "kind_nm")
    p = F.col("avg_price")
    rows = region_stats_rows.withColumns({"_lo": F.min(p).over(product),
                                          "_hi": F.max(p).over(product)})
    span = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(F.col("_hi") - F.col("_lo"))
    n = (p - F.col("_lo")).cast("double") / span
    band = (F.when(p.isNull(), F.lit(labels.BAND_GRAY))
            .when(n < 0.33, F.lit(labels.BAND_GREEN))
            .when(n < 0.67, F.lit(labels.BAND_ORANGE))
            .otherwise(F.lit(labels.BAND_RED)))
    weight = F.when(p.isNull(), F.lit(None).cast("double")) \
        .when(F.col("_hi") > 0, F.lit(12.0) + p.cast("double") / F.col("_hi") * 15.0) \
        .otherwise(F.lit(12.0))
    rows = rows.withColumns({"band": band, "weight": weight})
    points = bounded_broadcast(region_points.select("country_nm", "latitude", "longitude")
                               .dropDuplicates(["country_nm"]))
    return rows.join(points, "country_nm", "inner").select(
        "item_nm", "kind_nm", "country_nm", "latitude", "longitude", "avg_price", "band", "weight")


def item_record_counts(category_prices: DataFrame, year: int | None = None,
                       month: int | None = None, limit: int = 100) -> DataFrame:
    """Category price rows per day, class name and item for one month (default: the
    latest month present), first ``limit`` groups in day, class, item order."""
    rows = category_prices
    if year is None or month is None:
        ym = F.col("year") * 100 + F.col("month")
        latest = rows.agg(F.max(ym)).scalar()
        rows = rows.filter(ym == latest)
    else:
        rows = rows.filter((F.col("year") == year) & (F.col("month") == month))
    counts = rows.groupBy("res_dt", "year", "month", "product_cls_nm", "item_nm").agg(
        F.count(F.lit(1)).alias("record_count"))
    return counts.orderBy(F.col("res_dt").asc_nulls_last(), F.col("product_cls_nm").asc_nulls_last(),
                          F.col("item_nm").asc_nulls_last()).limit(limit)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports with default parameters: no day or
# category filter, direction 'rise' and all regions, the wholesale cities.

def _over(cte_name: str, cte_sql: str, body: str) -> str:
    return f"WITH {cte_name} AS ({cte_sql})\n{body}"


def _daily(name: str) -> str:
    return {"channel": gold.CHANNEL_DAILY_STATS_SQL, "region": gold.REGION_DAILY_STATS_SQL}[name]


def _comparison_unrounded_sql() -> str:
    return _over("d", _daily("channel"), """
SELECT item_nm, kind_nm, r AS retail_avg_price, t AS traditional_avg_price, r - t AS price_gap,
       CAST(rr AS BIGINT) AS retail_records, CAST(tr AS BIGINT) AS traditional_records
FROM (SELECT item_nm, kind_nm,
             avg(CASE WHEN channel_type = '유통' THEN avg_price END) AS r,
             avg(CASE WHEN channel_type = '전통' THEN avg_price END) AS t,
             sum(CASE WHEN channel_type = '유통' THEN record_count END) AS rr,
             sum(CASE WHEN channel_type = '전통' THEN record_count END) AS tr,
             count(*) FILTER (WHERE channel_type = '유통') AS rn,
             count(*) FILTER (WHERE channel_type = '전통') AS tn
      FROM d WHERE item_nm IS NOT NULL GROUP BY item_nm, kind_nm) g
WHERE rn > 0 AND tn > 0""")


_ROUNDED = """item_nm, kind_nm, CAST(round_even(retail_avg_price, 0) AS BIGINT) AS retail_avg_price,
       CAST(round_even(traditional_avg_price, 0) AS BIGINT) AS traditional_avg_price,
       CAST(round_even(price_gap, 0) AS BIGINT) AS price_gap, retail_records, traditional_records"""

CHANNEL_STATS_SQL = _over("d", _daily("channel"), """
SELECT item_nm, kind_nm, channel_type, avg(avg_price) AS avg_price, min(min_price) AS min_price,
       max(max_price) AS max_price, CAST(sum(record_count) AS BIGINT) AS total_records
FROM d GROUP BY item_nm, kind_nm, channel_type""")

CHANNEL_COMPARISON_SQL = _over("u", _comparison_unrounded_sql(), f"SELECT {_ROUNDED} FROM u")

LARGEST_CHANNEL_GAPS_SQL = _over("u", _comparison_unrounded_sql(), f"""
SELECT {_ROUNDED},
       CAST(row_number() OVER (ORDER BY abs(price_gap) DESC, item_nm ASC NULLS LAST,
                                        kind_nm ASC NULLS LAST) AS INTEGER) AS position
FROM u""")


def _cheaper_sql(where: str, order: str) -> str:
    return _over("c", CHANNEL_COMPARISON_SQL, f"""
SELECT *, abs(price_gap) AS saving,
       CAST(row_number() OVER (ORDER BY {order}, item_nm ASC NULLS LAST, kind_nm ASC NULLS LAST)
            AS INTEGER) AS position
FROM c WHERE {where}
QUALIFY position <= 3""")


RETAIL_CHEAPER_TOP3_SQL = _cheaper_sql("price_gap < 0", "price_gap ASC")
TRADITIONAL_CHEAPER_TOP3_SQL = _cheaper_sql("price_gap > 0", "price_gap DESC")

CHANNEL_SUMMARY_SQL = _over("c", CHANNEL_COMPARISON_SQL, """
SELECT avg(retail_avg_price) AS mean_retail_price, avg(traditional_avg_price) AS mean_traditional_price,
       avg(price_gap) AS mean_price_gap FROM c""")


def _eco_stats() -> str:
    return gold.ECO_CATEGORY_STATS_SQL


ECO_LATEST_STATISTICS_SQL = _over("s", _eco_stats(), """
SELECT res_dt, item_cd, item_nm, market_category, record_count, avg_price, min_price, max_price
FROM s WHERE res_dt = (SELECT max(res_dt) FROM s)""")

ECO_SUMMARY_SQL = _over("l", ECO_LATEST_STATISTICS_SQL, """
SELECT max(res_dt) AS latest_date, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT item_nm) AS BIGINT) AS item_count, avg(avg_price) AS mean_avg_price
FROM l""")

ECO_SPREAD_TOP5_SQL = _over("l", ECO_LATEST_STATISTICS_SQL, """
SELECT res_dt, item_cd, item_nm, max(avg_price) - min(avg_price) AS spread,
       CAST(count(*) AS BIGINT) AS outlet_count,
       CAST(row_number() OVER (ORDER BY max(avg_price) - min(avg_price) DESC, res_dt ASC NULLS LAST,
                                        item_cd ASC NULLS LAST, item_nm ASC NULLS LAST) AS INTEGER)
           AS position
FROM l WHERE market_category IS NOT NULL AND avg_price IS NOT NULL
GROUP BY res_dt, item_cd, item_nm
QUALIFY position <= 5""")

ECO_OUTLET_BREAKDOWN_SQL = f"""
WITH l AS ({ECO_LATEST_STATISTICS_SQL}), t AS ({ECO_SPREAD_TOP5_SQL})
SELECT t.position AS item_position, l.item_cd, l.item_nm, l.market_category, l.avg_price,
       CAST(row_number() OVER (PARTITION BY t.position ORDER BY l.avg_price, l.market_category)
            AS INTEGER) AS rank_in_item
FROM l JOIN t ON l.res_dt IS NOT DISTINCT FROM t.res_dt AND l.item_cd IS NOT DISTINCT FROM t.item_cd
             AND l.item_nm IS NOT DISTINCT FROM t.item_nm
WHERE l.market_category IS NOT NULL AND l.avg_price IS NOT NULL"""


def _rise_sql() -> str:
    return gold.PRICE_RISE_TOP3_SQL


def _drop_sql() -> str:
    return gold.PRICE_DROP_TOP3_SQL


REGION_MOVERS_SQL = _over("m", _rise_sql(), """
SELECT 'rise' AS direction,
       CAST(row_number() OVER (ORDER BY ranking ASC NULLS LAST, country_cd ASC NULLS LAST) AS INTEGER)
           AS position,
       item_nm, kind_nm, product_cls_unit, base_dt, base_pr, prev_1d_dt, prev_1d_pr, prev_1d_dir_pct
FROM m""")


def _labels_sql(mart_sql: str, direction: str, arrow: str) -> str:
    return f"""
SELECT '{direction}' AS direction, country_cd, ranking,
       item_nm || '(' || kind_nm || ')' AS name_text,
       format('{{:,}}', CAST(trunc(base_pr) AS BIGINT)) AS price_text,
       format('{{:,}}', CAST(trunc(prev_1d_pr) AS BIGINT)) AS prev_text,
       '{arrow} ' || printf('%.1f', prev_1d_dir_pct) || '%' AS change_text
FROM ({mart_sql}) m"""


PRICE_CARD_LABELS_SQL = (_labels_sql(_rise_sql(), "rise", "▲") + "\nUNION ALL\n"
                         + _labels_sql(_drop_sql(), "drop", "▼"))

REGION_LIST_SQL = _over("m", _drop_sql(),
                        "SELECT DISTINCT country_nm FROM m WHERE country_nm IS NOT NULL")

REGION_STATS_SQL = _over("d", _daily("region"), """
SELECT country_nm, item_nm, kind_nm,
       CAST(round_even(avg(avg_price), 0) AS BIGINT) AS avg_price,
       CAST(round_even(min(min_price), 0) AS BIGINT) AS min_price,
       CAST(round_even(max(max_price), 0) AS BIGINT) AS max_price,
       CAST(sum(record_count) AS BIGINT) AS total_records
FROM d GROUP BY country_nm, item_nm, kind_nm""")

REGION_COMPARISON_SQL = _over("d", _daily("region"), """
, q AS (SELECT item_nm, kind_nm FROM d WHERE item_nm IS NOT NULL
        GROUP BY item_nm, kind_nm HAVING count(DISTINCT country_nm) >= 2)
SELECT d.item_nm, d.kind_nm, d.country_nm, avg(d.avg_price) AS avg_price
FROM d JOIN q ON d.item_nm = q.item_nm AND d.kind_nm IS NOT DISTINCT FROM q.kind_nm
WHERE d.country_nm IN (SELECT country_nm FROM region_points WHERE wholesale_yn)
GROUP BY d.item_nm, d.kind_nm, d.country_nm""")

ITEM_REGION_PRICES_SQL = _over("s", REGION_STATS_SQL, """
, pick AS (SELECT item_nm, kind_nm FROM s WHERE item_nm IS NOT NULL AND kind_nm IS NOT NULL
           ORDER BY item_nm, kind_nm LIMIT 1)
SELECT s.country_nm, avg(s.avg_price) AS avg_price
FROM s JOIN pick ON s.item_nm = pick.item_nm AND s.kind_nm = pick.kind_nm
GROUP BY s.country_nm""")

REGION_PRICE_BANDS_SQL = _over("s", REGION_STATS_SQL, """
, b AS (SELECT *, min(avg_price) OVER (PARTITION BY item_nm, kind_nm) AS lo,
               max(avg_price) OVER (PARTITION BY item_nm, kind_nm) AS hi FROM s)
SELECT b.item_nm, b.kind_nm, b.country_nm, p.latitude, p.longitude, b.avg_price,
       CASE WHEN b.avg_price IS NULL THEN 'gray'
            WHEN (b.avg_price - lo) / CASE WHEN hi = lo THEN 1 ELSE hi - lo END < 0.33 THEN 'green'
            WHEN (b.avg_price - lo) / CASE WHEN hi = lo THEN 1 ELSE hi - lo END < 0.67 THEN 'orange'
            ELSE 'red' END AS band,
       CASE WHEN b.avg_price IS NULL THEN NULL
            WHEN hi > 0 THEN 12 + b.avg_price / hi * 15 ELSE 12 END::DOUBLE AS weight
FROM b JOIN (SELECT DISTINCT country_nm, latitude, longitude FROM region_points) p
  ON p.country_nm = b.country_nm""")


def _item_record_counts_sql() -> str:
    from pricelake.plans import silver
    return f"""
WITH s AS ({silver.SILVER_CATEGORY_PRICES_SQL}),
m AS (SELECT * FROM s WHERE year * 100 + month = (SELECT max(year * 100 + month) FROM s))
SELECT res_dt, year, month, product_cls_nm, item_nm, CAST(count(*) AS BIGINT) AS record_count
FROM m GROUP BY res_dt, year, month, product_cls_nm, item_nm
ORDER BY res_dt ASC NULLS LAST, product_cls_nm ASC NULLS LAST, item_nm ASC NULLS LAST
LIMIT 100"""


ITEM_RECORD_COUNTS_SQL = _item_record_counts_sql()

_ECO_CELLS = (f"SELECT res_dt, item_cd, item_nm, market_category, avg_price "
              f"FROM ({ECO_LATEST_STATISTICS_SQL}) WHERE market_category IS NOT NULL")

ECO_PRICE_PIVOT_SQL = f"""
SELECT p.*, s.spread
FROM (PIVOT ({_ECO_CELLS}) ON market_category USING first(avg_price)
      GROUP BY res_dt, item_cd, item_nm) p
JOIN (SELECT res_dt, item_cd, item_nm, max(avg_price) - min(avg_price) AS spread
      FROM ({_ECO_CELLS}) GROUP BY res_dt, item_cd, item_nm) s
  ON p.res_dt IS NOT DISTINCT FROM s.res_dt AND p.item_cd IS NOT DISTINCT FROM s.item_cd
 AND p.item_nm IS NOT DISTINCT FROM s.item_nm"""
