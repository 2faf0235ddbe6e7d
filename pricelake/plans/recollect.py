"""What to collect again: days for which an expected request has no usable document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake import labels
from pricelake.operators import bounded_broadcast, union_batches
from pricelake.plans import collect, raw

#: Request codes and the key segment of a landed document that holds each.
SEGMENTS = {"product_cls_cd": "product_cls", "country_cd": "country", "category_cd": "category",
            "item_cd": "item", "kind_cd": "kind", "rank_cd": "product_rank"}
NATIONWIDE = "all"


def _segment_day(pattern: str, form: str) -> Column:
    """The ``dt`` segment as a date, NULL when it has another form (such as a year)."""
    return F.when(F.col("dt").rlike(pattern), F.try_to_date("dt", form))


def uncovered_days(docs: DataFrame, requests: DataFrame, day: Column, usable: Column) -> DataFrame:
    """Unbroken runs of days without a usable document, per request.

    ``requests`` holds some of the codes in ``SEGMENTS``.  Days run from the least
    to the greatest ``day`` of ``docs``; the latest landing of a request's day
    decides whether it is covered.  Days are never listed one by one: each
    covered day is compared with the one before, and a request's first and last
    day are closed by a bound on either side.
    """
    codes = [c for c in SEGMENTS if c in requests.columns]
    dated = docs.select(*[F.col(SEGMENTS[c]).alias(c) for c in codes], day.alias("day"), "landed_at",
                        "landing_id", usable.alias("usable")).filter(F.col("day").isNotNull())
    # Only codes and verdicts are shuffled, and one row per request and day and task.
    covered = (dated.groupBy(*codes, "day")
               .agg(F.max(F.struct("landed_at", "landing_id", "usable")).alias("latest"))
               .filter("latest.usable").select(*codes, "day")
               .join(bounded_broadcast(requests), codes, "left_semi"))
    span = dated.agg(F.struct(F.min("day").alias("first"), F.max("day").alias("last"))).scalar()
    bounds = F.array(F.date_sub(span.getField("first"), 1), F.date_add(span.getField("last"), 1))
    ends = requests.select(*codes, F.explode(bounds).alias("day")).filter(F.col("day").isNotNull())
    before = F.lag("day").over(Window.partitionBy(*codes).orderBy("day"))
    return (covered.unionByName(ends).withColumn("before", before)
            .filter(F.datediff("day", "before") > 1)
            .select(*codes, F.date_add("before", 1).alias("first_day"), F.date_sub("day", 1).alias("last_day"),
                    (F.datediff("day", "before") - 1).cast("long").alias("n_days")))


def recollection_plan(logs: dict[str, DataFrame], price_codes: DataFrame, region_points: DataFrame,
                      product_catalog: DataFrame) -> DataFrame:
    """Day ranges to ask for again, per feed and request of the daily grids.

    ``logs`` holds the landing logs ``category``, ``region`` and ``market``.  Codes
    that a feed's requests lack are NULL; a nationwide request has region 'all'.
    """
    dashed, plain = (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"), (r"^\d{8}$", "yyyyMMdd")
    regions = collect.region_request_grid(price_codes, region_points).select(
        F.lit(labels.RETAIL_CLASS).alias("product_cls_cd"), "country_cd")
    feeds = {
        "category": (collect.category_request_grid(price_codes, region_points), dashed,
                     raw.category_verdict("body")[1]),
        "region": (regions, plain, raw.region_kept("body")),
        "market": (collect.product_request_grid(product_catalog, price_codes, region_points), dashed,
                   raw.market_verdict("body")[0].isin("ok", "empty")),
    }
    parts = []
    for feed, (grid, day, usable) in feeds.items():
        requests = grid.withColumn("country_cd", F.coalesce("country_cd", F.lit(NATIONWIDE))).distinct()
        runs = uncovered_days(logs[feed], requests, _segment_day(*day), usable)
        parts.append(runs.select(F.lit(feed).alias("feed"),
                                 *[F.col(c) if c in runs.columns else F.lit(None).cast("string").alias(c)
                                   for c in SEGMENTS], "first_day", "last_day", "n_days"))
    return union_batches(parts)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): every expected day listed, then grouped into runs.

_KEY = ("concat_ws('/', product_cls, country, coalesce(category, '-'), coalesce(item, '-'), "
        "coalesce(kind, '-'), coalesce(product_rank, '-'))")


def _landings(feed: str, verdicts: str, usable: str, pattern: str, form: str, absent: str) -> str:
    return (f"SELECT '{feed}' AS feed, product_cls, country, {absent}, landed_at, landing_id, {usable} AS usable, "
            f"CASE WHEN regexp_full_match(dt, '{pattern}') THEN CAST(try_strptime(dt, '{form}') AS DATE) END AS day "
            f"FROM {feed}_docs JOIN ({verdicts}) USING (landing_id)")


_NO_PRODUCT = "NULL AS item, NULL AS kind, NULL AS product_rank"
_DASHED = (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d")

RECOLLECTION_PLAN_SQL = f"""
WITH landings AS (
  {_landings('category', raw.VALIDATE_CATEGORY_RESPONSE_SQL, 'kept', *_DASHED, 'category, ' + _NO_PRODUCT)}
  UNION ALL
  {_landings('region', raw.VALIDATE_REGION_RESPONSE_SQL, 'kept', r'\d{8}', '%Y%m%d', 'NULL AS category, ' + _NO_PRODUCT)}
  UNION ALL
  {_landings('market', raw.VALIDATE_MARKET_RESPONSE_SQL, "verdict IN ('ok', 'empty')", *_DASHED,
             'category, item, kind, product_rank')}),
covered AS (
  SELECT feed, day, {_KEY} AS key FROM (
    SELECT * FROM landings WHERE day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed, day, {_KEY} ORDER BY landed_at DESC, landing_id DESC) = 1)
  WHERE usable),
requests AS (
  SELECT DISTINCT 'category' AS feed, product_cls_cd AS product_cls, coalesce(country_cd, 'all') AS country,
         category_cd AS category, {_NO_PRODUCT} FROM ({collect.CATEGORY_REQUEST_GRID_SQL})
  UNION ALL SELECT DISTINCT 'region', '01', country_cd, NULL, NULL, NULL, NULL FROM ({collect.REGION_REQUEST_GRID_SQL})
  UNION ALL SELECT DISTINCT 'market', product_cls_cd, coalesce(country_cd, 'all'), category_cd, item_cd, kind_cd, rank_cd
  FROM ({collect.PRODUCT_REQUEST_GRID_SQL})),
days AS (
  SELECT feed, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM landings WHERE day IS NOT NULL GROUP BY feed),
missing AS (
  SELECT e.*, e.day - CAST(row_number() OVER (PARTITION BY e.feed, e.key ORDER BY e.day) AS INTEGER) AS run
  FROM (SELECT requests.*, day, {_KEY} AS key FROM requests JOIN days USING (feed)) e
  ANTI JOIN covered c ON c.feed = e.feed AND c.day = e.day AND c.key = e.key)
SELECT feed, product_cls AS product_cls_cd, country AS country_cd, category AS category_cd, item AS item_cd,
       kind AS kind_cd, product_rank AS rank_cd, min(day) AS first_day, max(day) AS last_day,
       CAST(count(*) AS BIGINT) AS n_days
FROM missing GROUP BY feed, product_cls, country, category, item, kind, product_rank, run"""
