"""Products over time: their names and units, and what the catalog lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions import pad_code
from pricelake.operators import union_batches

LABEL = ("item_nm", "kind_nm", "product_cls_unit")


def product_label_history(region_prices: DataFrame) -> DataFrame:
    """Each product's names and sales unit with the period they were valid.

    A survey day has the label that most of its rows carry; of equals the one that
    sorts first counts, NULL last.  An unbroken run of days with one label makes a row.
    ``valid_to`` is the day before the next one starts, NULL for the last.
    """
    rows = region_prices.filter(F.col("product_no").isNotNull() & F.col("item_nm").isNotNull()
                                & F.col("product_cls_unit").isNotNull())
    carried = rows.groupBy("product_no", "res_dt", *LABEL).agg((-F.count("*")).alias("n"))
    order = F.struct("n", "item_nm", F.col("kind_nm").isNull().alias("unnamed"), "kind_nm", "product_cls_unit")
    daily = carried.groupBy("product_no", "res_dt").agg(F.min(order).alias("most"))
    by_day = Window.partitionBy("product_no").orderBy("res_dt")  # one row per day
    label = F.struct(*(F.col(f"most.{c}") for c in LABEL))
    runs = (daily.select("product_no", "res_dt", label.alias("label"))
            .withColumn("begins", ~F.col("label").eqNullSafe(F.lag("label").over(by_day)))
            .withColumn("run", F.count_if("begins").over(by_day))
            .groupBy("product_no", "run").agg(F.min("res_dt").alias("valid_from"), F.first("label").alias("label"),
                                              F.count("*").alias("survey_days")))
    following = F.lead("valid_from").over(Window.partitionBy("product_no").orderBy("run"))
    return runs.select("product_no", "valid_from", F.date_sub(following, 1).alias("valid_to"), "label.*", "survey_days")


def with_labels_of_their_day(prices: DataFrame, history: DataFrame) -> DataFrame:
    """Price rows with the names and unit that their product had on ``res_dt``.

    Days before a product's first period take its first label.  Rows of products
    without a history keep the label they have.
    """
    first = F.row_number().over(Window.partitionBy("product_no").orderBy("valid_from")) == 1
    periods = history.select(
        F.col("product_no").alias("_no"), F.when(~first, F.col("valid_from")).alias("_from"),
        F.col("valid_to").alias("_to"), F.struct(*LABEL).alias("_label"))
    day = F.col("res_dt")
    valid = ((F.col("product_no") == F.col("_no")) & (F.col("_from").isNull() | (day >= F.col("_from")))
             & (F.col("_to").isNull() | (day <= F.col("_to"))))
    labelled = prices.join(periods, valid, "left")
    return labelled.withColumns({c: F.when(F.col("_label").isNull(), F.col(c)).otherwise(F.col(f"_label.{c}"))
                                 for c in LABEL}).select(*prices.columns)


def audit_product_catalog(product_catalog: DataFrame, season_calendar: DataFrame, market_prices: DataFrame,
                          region_prices: DataFrame, newest_region_rows: DataFrame) -> DataFrame:
    """Where each product number occurs: in the catalog, the seasons and the price feeds.

    ``same_codes`` is the number of other catalog products with the same five codes;
    ``last_seen`` the newest survey day of any feed.
    """
    codes = [pad_code(c) if c in ("product_cls_cd", "kind_cd", "rank_cd") else F.col(c)
             for c in ("product_cls_cd", "category_cd", "item_cd", "kind_cd", "rank_cd")]
    known = product_catalog.select("product_no", F.concat_ws("\x1f", *codes).alias("codes"),
                                   F.when(F.greatest(*(c.isNull() for c in codes)), False).otherwise(True).alias("coded"))
    shared = known.filter("coded").groupBy("codes").agg((F.count("*") - 1).alias("others"))
    parts = [known.join(shared, "codes", "left").select(
        "product_no", F.lit(1).alias("in_catalog"), F.when(F.col("coded"), F.col("others")).alias("same_codes"))]
    parts.append(season_calendar.groupBy("product_no").agg(F.count("*").alias("season_months")))
    for name, rows in (("market_rows", market_prices), ("region_rows", region_prices), ("newest_rows", newest_region_rows)):
        parts.append(rows.groupBy("product_no").agg(F.count("*").alias(name), F.max("res_dt").alias("last_seen")))
    counts = ("same_codes", "season_months", "market_rows", "region_rows", "newest_rows")
    return union_batches(parts).filter(F.col("product_no").isNotNull()).groupBy("product_no").agg(
        (F.count("in_catalog") > 0).alias("in_catalog"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts),
        F.max("last_seen").alias("last_seen"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

PRODUCT_LABEL_HISTORY_SQL = """
WITH c AS (SELECT product_no, res_dt, item_nm, kind_nm, product_cls_unit, count(*) AS n FROM region_prices
           WHERE product_no IS NOT NULL AND item_nm IS NOT NULL AND product_cls_unit IS NOT NULL GROUP BY ALL),
d AS (SELECT *, (item_nm, coalesce('=' || kind_nm, ''), product_cls_unit) AS label FROM c
      QUALIFY row_number() OVER (PARTITION BY product_no, res_dt
                                 ORDER BY n DESC, item_nm, kind_nm NULLS LAST, product_cls_unit) = 1),
b AS (SELECT *, coalesce(label <> lag(label) OVER (PARTITION BY product_no ORDER BY res_dt), true) AS begins FROM d),
r AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY product_no ORDER BY res_dt) AS run FROM b),
g AS (SELECT product_no, run, min(res_dt) AS valid_from, any_value(item_nm) AS item_nm, any_value(kind_nm) AS kind_nm,
             any_value(product_cls_unit) AS product_cls_unit, count(*) AS survey_days FROM r GROUP BY product_no, run)
SELECT product_no, valid_from, CAST(lead(valid_from) OVER (PARTITION BY product_no ORDER BY run) - 1 AS DATE) AS valid_to,
       item_nm, kind_nm, product_cls_unit, survey_days FROM g"""

LABELLED_MARKET_PRICES_SQL = f"""
WITH h AS (SELECT *, row_number() OVER (PARTITION BY product_no ORDER BY valid_from) = 1 AS first
           FROM ({PRODUCT_LABEL_HISTORY_SQL}))
SELECT m.* REPLACE (CASE WHEN h.product_no IS NULL THEN m.item_nm ELSE h.item_nm END AS item_nm,
                    CASE WHEN h.product_no IS NULL THEN m.kind_nm ELSE h.kind_nm END AS kind_nm,
                    CASE WHEN h.product_no IS NULL THEN m.product_cls_unit ELSE h.product_cls_unit END AS product_cls_unit)
FROM market_prices m LEFT JOIN h ON h.product_no = m.product_no AND (h.first OR m.res_dt >= h.valid_from)
     AND (h.valid_to IS NULL OR m.res_dt <= h.valid_to)"""


def audit_product_catalog_sql(newest_rows_sql: str) -> str:
    """The audit over the rows that ``newest_rows_sql`` selects from the newest region documents."""
    def padded(c: str) -> str:
        return f"CASE WHEN length({c}) < 2 THEN lpad({c}, 2, '0') ELSE {c} END"
    codes = f"{padded('product_cls_cd')}, category_cd, item_cd, {padded('kind_cd')}, {padded('rank_cd')}"
    return f"""
WITH newest AS ({newest_rows_sql}),
k AS (SELECT product_no, [{codes}] AS codes FROM product_catalog),
s AS (SELECT k.product_no, CASE WHEN list_contains(list_transform(codes, lambda x: x IS NULL), true) THEN 0
                                ELSE count(*) OVER (PARTITION BY codes) - 1 END AS n FROM k),
u AS (SELECT product_no, 'catalog' AS t, NULL::DATE AS d FROM product_catalog
      UNION ALL SELECT product_no, 'season', NULL FROM season_calendar
      UNION ALL SELECT product_no, 'market', res_dt FROM market_prices
      UNION ALL SELECT product_no, 'region', res_dt FROM region_prices
      UNION ALL SELECT product_no, 'newest', res_dt FROM newest)
SELECT product_no, bool_or(t = 'catalog') AS in_catalog, coalesce(any_value(s.n), 0) AS same_codes,
       count(*) FILTER (WHERE t = 'season') AS season_months, count(*) FILTER (WHERE t = 'market') AS market_rows,
       count(*) FILTER (WHERE t = 'region') AS region_rows, count(*) FILTER (WHERE t = 'newest') AS newest_rows,
       max(d) AS last_seen
FROM u LEFT JOIN s USING (product_no) WHERE product_no IS NOT NULL GROUP BY product_no"""
