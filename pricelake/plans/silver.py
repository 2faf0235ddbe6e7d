"""Raw documents → silver tables.

Each cleaner takes the landing log of one feed (and small dimensions), keeps
the latest landing of each key, parses each body once -- ``from_json`` into
typed structs where the shape allows, VARIANT where values are union-shaped --
explodes the entries and derives typed, labelled columns with native
expressions.  Dimensions are joined with a size-checked broadcast.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake import labels, schemas
from pricelake.functions import (
    add_calendar_columns, add_partition_columns, clean_price, normalize_price, pad_code,
    parse_survey_day, split_product_name, trim_text, trim_ws,
)
from pricelake.functions import documents as J
from pricelake.operators import bounded_broadcast, label_codes
from pricelake.plans.raw import latest_landings, market_backfill_entries

# ----------------------------------------------------------- product dimension

PADDED_CODES = ("product_cls_cd", "kind_cd", "rank_cd")


def conform_product_dimension(catalog: DataFrame, patches: DataFrame | None = None) -> DataFrame:
    """Product dimension as the cleaners join it: class, kind and grade codes
    zero-filled to two characters, and patch rows added for products the
    catalog lacks (a patch never duplicates a product)."""
    cols = schemas.PRODUCT_CATALOG.fieldNames()
    dim = catalog.select(*cols)
    if patches is not None:
        missing = patches.select(*cols).join(dim.select("product_no"), "product_no", "left_anti")
        dim = dim.unionByName(missing)
    return dim.withColumns({c: pad_code(c) for c in PADDED_CODES})


def _label_classes(df: DataFrame, codes: DataFrame) -> DataFrame:
    df = label_codes(df, codes, "product_cls", "product_cls_cd", "product_cls_nm",
                     labels.UNCLASSIFIED)
    return label_codes(df, codes, "category", "category_cd", "category_nm", labels.UNCLASSIFIED)


def _label_region(df: DataFrame, codes: DataFrame, nationwide: bool) -> DataFrame:
    default: str | Column = labels.OTHER_REGION
    if nationwide:
        default = F.when(F.col("country_cd") == labels.NATIONWIDE_CODE,
                         F.lit(labels.NATIONWIDE)).otherwise(F.lit(labels.OTHER_REGION))
    return label_codes(df, codes, "region", "country_cd", "country_nm", default)


# ------------------------------------------------------------ category prices

_CATEGORY_TEXT = {
    "item_name": "item_nm", "item_code": "item_cd", "kind_name": "kind_nm",
    "kind_code": "kind_cd", "rank": "rank_nm", "rank_code": "rank_cd", "unit": "unit",
    "day1": "base_dt", "day2": "prev_1d_dt", "day3": "prev_1w_dt", "day4": "prev_2w_dt",
    "day5": "prev_1m_dt", "day6": "prev_1y_dt", "day7": "avg_tp",
}
_CATEGORY_PRICES = {
    "dpr1": "base_pr", "dpr2": "prev_1d_pr", "dpr3": "prev_1w_pr", "dpr4": "prev_2w_pr",
    "dpr5": "prev_1m_pr", "dpr6": "prev_1y_pr", "dpr7": "avg_pr",
}
_CATEGORY_ITEM = "struct<" + ",".join(f"{k}:string" for k in
                                      [*_CATEGORY_TEXT, *_CATEGORY_PRICES]) + ">"


def within_days(docs: DataFrame, first_day: str | _dt.date | None = None,
                last_day: str | _dt.date | None = None) -> DataFrame:
    """Landings whose ``dt`` segment (``yyyy-MM-dd`` text) lies in the given day range.

    The bounds are compared as text, which orders these days correctly, so the
    predicate reaches the scan (and prunes ``dt=`` folders of a partitioned store).
    """
    if first_day is not None:
        docs = docs.filter(F.col("dt") >= F.lit(str(first_day)))
    if last_day is not None:
        docs = docs.filter(F.col("dt") <= F.lit(str(last_day)))
    return docs


def category_price_rows(category_docs: DataFrame, price_codes: DataFrame,
                        first_day: str | _dt.date | None = None,
                        last_day: str | _dt.date | None = None) -> DataFrame:
    """All cleaned category price rows, before the NULL ``base_pr`` rows are dropped.

    ``data`` and ``data.item`` are union-shaped: ``data`` is read as an object
    (a list gives no items) with ``item`` kept as raw JSON text, which is then
    parsed as an array of items (a lone item object becomes one element; elements
    that are no objects are left out).
    """
    docs = latest_landings(within_days(category_docs, first_day, last_day))
    # ``data`` comes out NULL unless it is an object; ``item`` stays raw JSON text.
    item = F.from_json(J.valid_text("body"), "struct<data:struct<item:string>>")["data"]["item"]
    items = J.objects_of(item, _CATEGORY_ITEM)
    rows = docs.select(
        F.col("product_cls").alias("product_cls_cd"), F.col("country").alias("country_cd"),
        F.col("category").alias("category_cd"),
        F.try_to_date(F.col("dt"), "yyyy-MM-dd").alias("res_dt"),
        F.explode(items).alias("it"))
    rows = rows.select(
        "res_dt", "product_cls_cd", "country_cd", "category_cd",
        *[trim_text(F.col("it")[k]).alias(n) for k, n in _CATEGORY_TEXT.items()],
        *[clean_price(F.col("it")[k]).alias(n) for k, n in _CATEGORY_PRICES.items()])
    rows = _label_region(_label_classes(rows, price_codes), price_codes, nationwide=True)
    rows = add_partition_columns(add_calendar_columns(rows))
    return rows.select(*schemas.CATEGORY_PRICES.fieldNames())


def silver_category_prices(category_docs: DataFrame, price_codes: DataFrame,
                           first_day: str | _dt.date | None = None,
                           last_day: str | _dt.date | None = None) -> DataFrame:
    """Category price table: one row per priced item with seven horizons, labelled
    codes and calendar columns; rows without a base price are dropped."""
    return category_price_rows(category_docs, price_codes, first_day, last_day) \
        .filter(F.col("base_pr").isNotNull())


# -------------------------------------------------------------- region prices

_REGION_FIELDS = {
    "product_cls_code": "product_cls_cd", "product_cls_name": "product_cls_nm",
    "county_code": "country_cd", "county_name": "country_nm",
    "category_code": "category_cd", "category_name": "category_nm",
    "productno": "product_no_text", "productName": "product_name",
    "lastest_day": "latest_day", "unit": "product_cls_unit",
    "day1": "base_dt", "day2": "prev_1d_dt", "day3": "prev_1m_dt", "day4": "prev_1y_dt",
    "dpr1": "base_pr_text", "dpr2": "prev_1d_pr_text", "dpr3": "prev_1m_pr_text",
    "dpr4": "prev_1y_pr_text", "direction": "direction_tp", "value": "direction_pct",
}
_REGION_ENTRY = "struct<" + ",".join(f"{k}:variant" for k in _REGION_FIELDS) + ">"

REGION_COLUMNS = schemas.REGION_PRICES.fieldNames()


def latest_region_day(region_docs: DataFrame) -> str:
    """Greatest ``dt`` (text order) among retail region documents; fails when none."""
    latest = region_docs.filter(F.col("product_cls") == labels.RETAIL_CLASS) \
        .agg(F.max("dt")).first()[0]
    if latest is None:
        raise ValueError("no retail region documents have landed")
    return latest


def region_price_rows(region_docs: DataFrame, day: str | None = None) -> DataFrame:
    """Cleaned retail rows of the newest day of region documents (all categories)."""
    if day is None:
        day = latest_region_day(region_docs)
    docs = latest_landings(region_docs.filter((F.col("product_cls") == labels.RETAIL_CLASS)
                                              & (F.col("dt") == day)))
    # Entries as JSON text first, so that one odd element costs only itself.
    prices = F.when(J.top_level_char("body") == "{",
                    F.from_json(J.valid_text("body"), "price array<string>")["price"])
    rows = (docs.select(F.explode(prices).alias("e")).filter(J.top_level_char("e") == "{")
            .select(F.from_json("e", _REGION_ENTRY).alias("e")))
    rows = rows.select(*[J.text_or_first(F.col("e")[k]).alias(n) for k, n in _REGION_FIELDS.items()])
    item_nm, kind_nm = split_product_name("product_name")
    rows = rows.withColumns({
        "item_nm": item_nm, "kind_nm": kind_nm,
        "base_pr": normalize_price("base_pr_text"),
        "prev_1d_pr": normalize_price("prev_1d_pr_text"),
        "prev_1m_pr": normalize_price("prev_1m_pr_text"),
        "prev_1y_pr": normalize_price("prev_1y_pr_text"),
        "product_no": F.when(F.col("product_no_text").rlike(r"^[+-]?[0-9]+$"),
                             F.col("product_no_text").try_cast("long")),
        "res_dt": F.try_to_date(F.col("latest_day"), "yyyy-MM-dd"),
        "item_cd": F.lit(None).cast("string"), "kind_cd": F.lit(None).cast("string"),
    }).filter(F.col("product_cls_cd") == labels.RETAIL_CLASS)
    return add_partition_columns(add_calendar_columns(rows)).select(*REGION_COLUMNS)


def _with_catalog_codes(rows: DataFrame, dimension: DataFrame) -> DataFrame:
    codes = bounded_broadcast(dimension.select(
        "product_no", pad_code("item_cd").alias("_item_cd"), pad_code("kind_cd").alias("_kind_cd"))
        .dropDuplicates(["product_no"]))
    joined = rows.join(codes, "product_no", "left")
    return joined.withColumns({"item_cd": F.col("_item_cd"), "kind_cd": F.col("_kind_cd")}) \
        .drop("_item_cd", "_kind_cd")


def region_price_routes(region_docs: DataFrame, product_catalog: DataFrame,
                        day: str | None = None) -> DataFrame:
    """Retail rows of the newest region day with their route: 'main' (categories
    100–400, 600), 'livestock' (500) or 'grocery' (800); other categories dropped.
    Catalog codes are added to main rows only."""
    rows = region_price_rows(region_docs, day)
    cat = F.col("category_cd")
    route = (F.when(cat.isin(*labels.MAIN_CATEGORIES), F.lit("main"))
             .when(cat == labels.LIVESTOCK_CATEGORY, F.lit("livestock"))
             .when(cat == labels.GROCERY_CATEGORY, F.lit("grocery")))
    rows = rows.withColumn("route", route).filter(F.col("route").isNotNull())
    dim = conform_product_dimension(product_catalog)
    main = _with_catalog_codes(rows.filter(F.col("route") == "main"), dim)
    others = rows.filter(F.col("route") != "main")
    return main.select(*REGION_COLUMNS, "route").unionByName(others.select(*REGION_COLUMNS, "route"))


def silver_region_prices(region_docs: DataFrame, product_catalog: DataFrame,
                         day: str | None = None) -> DataFrame:
    """Region price table rows (main categories) of the newest landed day."""
    rows = region_price_rows(region_docs, day).filter(
        F.col("category_cd").isin(*labels.MAIN_CATEGORIES))
    return _with_catalog_codes(rows, conform_product_dimension(product_catalog)) \
        .select(*REGION_COLUMNS)


# ----------------------------------------------------------------- eco prices

_ECO_TEXT = {"item_name": "item_nm", "kind_name": "kind_nm", "rank": "rank_nm", "unit": "product_cls_unit"}
_ECO_ITEM = "struct<" + ",".join(f"{k}:string" for k in [*_ECO_TEXT, "market_name", "price"]) + ">"


def silver_eco_prices(eco_docs: DataFrame, price_codes: DataFrame) -> DataFrame:
    """Eco price table: one row per outlet price of the latest landed documents.

    Documents that are invalid or hold no ``data`` object give nothing; a row whose
    price can't be read stays with a NULL price.
    """
    item = F.from_json(J.valid_text("body"), "struct<data:struct<item:string>>")["data"]["item"]
    rows = latest_landings(eco_docs).select(
        F.col("dt").alias("res_dt"),
        *[F.col(segment).alias(name) for segment, name in MARKET_KEY_SEGMENTS.items()],
        F.explode(J.objects_of(item, _ECO_ITEM)).alias("it"))
    given = F.when(F.col("res_dt").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                   F.try_to_date("res_dt", "yyyy-MM-dd"))
    rows = rows.withColumns({
        **{name: trim_ws(F.col("it")[field]) for field, name in _ECO_TEXT.items()},
        "market_nm": F.col("it.market_name"), "price": normalize_price(F.col("it.price")), "_day": given})
    rows = add_partition_columns(add_calendar_columns(_label_classes(rows, price_codes), "_day"), "_day")
    return rows.select(*schemas.ECO_PRICES.fieldNames())


# -------------------------------------------------------------- market prices

_MARKET_FIELDS = ("countyname", "marketname", "yyyy", "regday", "price")
_MARKET_ENTRY = "struct<" + ",".join(f"{k}:string" for k in _MARKET_FIELDS) + ">"
MARKET_COLUMNS = schemas.MARKET_PRICES.fieldNames()
MARKET_KEY_SEGMENTS = {"product_cls": "product_cls_cd", "country": "country_cd",
                       "category": "category_cd", "item": "item_cd", "kind": "kind_cd",
                       "product_rank": "rank_cd"}
PRODUCT_CODES = ["product_cls_cd", "category_cd", "item_cd", "kind_cd", "rank_cd"]
# Year of a survey entry that carries no year.
DEFAULT_SURVEY_YEAR = "2025"


def market_entries(docs: DataFrame) -> DataFrame:
    """Market survey entries of the given documents, one row per entry with the
    document's key columns; pseudo-region summary entries removed.

    A body that is an array gives its objects; a lone object is one entry;
    invalid JSON gives nothing.  Values are read as text (numbers included).
    """
    entries = J.objects_of(J.valid_text("body"), _MARKET_ENTRY)
    keep = [c for c in docs.columns if c != "body"]
    rows = docs.select(*keep, F.explode(entries).alias("e"))
    return _without_summaries(rows)


def _without_summaries(entries: DataFrame) -> DataFrame:
    county = F.col("e.countyname")
    return entries.filter(county.isNull() | ~county.isin(*labels.PSEUDO_REGIONS))


def clean_market_entries(entries: DataFrame, price_codes: DataFrame, dimension: DataFrame,
                         carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed market price rows from exploded entries: survey day, price, labels,
    catalog attributes (every catalog row with the same five codes) and calendar.
    Columns named in ``carry`` (e.g. the landing identity) are passed through."""
    text = {k: F.col(f"e.{k}") for k in _MARKET_FIELDS}
    rows = entries.select(
        *[F.col(seg).alias(col) for seg, col in MARKET_KEY_SEGMENTS.items()],
        parse_survey_day(F.coalesce(text["yyyy"], F.lit(DEFAULT_SURVEY_YEAR)), text["regday"])
        .alias("res_dt"),
        normalize_price(text["price"]).alias("price"),
        text["marketname"].alias("market_nm"),
        *carry)
    rows = _label_region(_label_classes(rows, price_codes), price_codes, nationwide=False)
    products = bounded_broadcast(dimension.select(
        *PRODUCT_CODES, "product_no", "item_nm", "kind_nm", "rank_nm", "product_cls_unit"))
    rows = rows.join(products, PRODUCT_CODES, "left")
    rows = add_partition_columns(add_calendar_columns(rows))
    return rows.select(*MARKET_COLUMNS, *carry)


def silver_market_prices(market_docs: DataFrame, price_codes: DataFrame,
                         product_catalog: DataFrame, first_day: str | _dt.date | None = None,
                         last_day: str | _dt.date | None = None) -> DataFrame:
    """Market price rows of the daily documents (``dt`` a day) in the given range."""
    daily = within_days(market_docs, first_day, last_day) \
        .filter(F.col("dt").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"))
    docs = latest_landings(daily)
    entries = market_entries(docs)
    return clean_market_entries(entries, price_codes, conform_product_dimension(product_catalog)) \
        .select(*MARKET_COLUMNS)


#: What one backfilled series covers on a day.
SERIES_DAY = ("res_dt", "country_cd", *PRODUCT_CODES)
#: What tells one market observation from another.
OBSERVATION = (*SERIES_DAY, "market_nm")


def backfilled_market_prices(market_docs: DataFrame, price_codes: DataFrame,
                             product_catalog: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Market price rows of the yearly backfill documents; entries without a full,
    possible survey day are left out.  ``carry`` passes document columns through."""
    entries = market_backfill_entries(market_docs).filter(F.col("day").isNotNull())
    entries = entries.withColumn("e", F.from_json("entry", _MARKET_ENTRY))
    return clean_market_entries(_without_summaries(entries), price_codes,
                                conform_product_dimension(product_catalog), carry)


def without_matches(rows: DataFrame, others: DataFrame, keys: Sequence[str],
                    how: str = "left_anti") -> DataFrame:
    """Rows whose ``keys`` no row of ``others`` has, NULLs being equal
    (``left_semi``: rows whose keys one has)."""
    taken = others.select(*[F.col(k).alias(f"_r_{k}") for k in keys]).distinct()
    same = [rows[k].eqNullSafe(taken[f"_r_{k}"]) for k in keys]
    return rows.join(taken, reduce(lambda a, b: a & b, same), how)


def backfill_market_history(existing: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The history with backfilled rows merged in.

    Old rows of a covered series day (product codes, region and day) go wherever
    they were filed; other products and regions of that day stay.
    """
    kept = without_matches(existing.select(*MARKET_COLUMNS), new_rows, SERIES_DAY)
    return kept.unionByName(new_rows.select(*MARKET_COLUMNS))


def upsert_market_prices(existing: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Merge cleaned rows into the history, replacing whole survey days.

    Existing rows whose ``res_dt`` is among the new rows' days are removed wherever
    they were filed; new rows without a day are not written.
    """
    fresh = new_rows.filter(F.col("res_dt").isNotNull()).select(*MARKET_COLUMNS)
    days = fresh.select("res_dt").distinct()
    kept = existing.select(*MARKET_COLUMNS).join(days, "res_dt", "left_anti")
    return kept.unionByName(fresh)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB JSON functions) of the cleaners over all landed days.

_WS = (r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
       r"\x{202F}\x{205F}\x{3000}]")
_NUM = r"[+-]?[0-9]+(\.[0-9]+)?"


def _sql_trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _sql_number(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '{_NUM}') THEN CAST({x} AS DOUBLE) END"


def _sql_calendar(d: str) -> str:
    return (f"weekofyear({d}) AS week_of_year, isodow({d}) - 1 AS weekday_num, "
            f"coalesce(['월요일','화요일','수요일','목요일','금요일','토요일','일요일'][isodow({d})], "
            f"'알수없음') AS weekday_nm, coalesce(isodow({d}) >= 6, false) AS weekend_yn")


def _sql_parts(d: str) -> str:
    return (f"year({d}) AS year, month({d}) AS month, "
            f"year({d}) * 10000 + month({d}) * 100 + day({d}) AS dt")


def _sql_latest(table: str, where: str) -> str:
    return (f"SELECT * FROM {table} WHERE {where} QUALIFY row_number() OVER "
            f"(PARTITION BY object_key ORDER BY landed_at DESC, landing_id DESC) = 1")


_SQL_DIM = """(SELECT product_no, CASE WHEN length(product_cls_cd) < 2 THEN lpad(product_cls_cd, 2, '0')
                          ELSE product_cls_cd END AS product_cls_cd, product_cls_nm, product_cls_unit,
              category_cd, category_nm, item_cd, item_nm,
              CASE WHEN length(kind_cd) < 2 THEN lpad(kind_cd, 2, '0') ELSE kind_cd END AS kind_cd,
              kind_nm,
              CASE WHEN length(rank_cd) < 2 THEN lpad(rank_cd, 2, '0') ELSE rank_cd END AS rank_cd,
              rank_nm FROM product_catalog)"""


def _sql_codes(code_type: str) -> str:
    return (f"(SELECT code, min(name) AS name FROM price_codes WHERE code_type = '{code_type}' "
            f"GROUP BY code)")


SILVER_MARKET_PRICES_SQL = f"""
WITH d AS ({_sql_latest('market_docs', "regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')")}),
v AS (SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
                     THEN CAST(json_extract(body, '$[*]') AS JSON[])
                     WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN [CAST(body AS JSON)]
                END AS entries FROM d),
e AS (SELECT product_cls, country, category, item, kind, product_rank, unnest(entries) AS e
      FROM v WHERE len(list_filter(entries, lambda x: json_type(x) <> 'OBJECT')) = 0),
f AS (SELECT product_cls AS product_cls_cd, country AS country_cd, category AS category_cd,
             item AS item_cd, kind AS kind_cd, product_rank AS rank_cd,
             json_extract_string(e, '$.countyname') AS county,
             json_extract_string(e, '$.marketname') AS market_nm,
             coalesce(json_extract_string(e, '$.yyyy'), '2025') AS yyyy,
             json_extract_string(e, '$.regday') AS regday,
             regexp_replace(json_extract_string(e, '$.price'), '[,{_WS[1:-1]}]', '', 'g')
                 AS price_text
      FROM e),
g AS (SELECT *, CASE WHEN regexp_full_match(yyyy, '[0-9]{{4}}')
                          AND regexp_full_match(regday, '[0-9]{{1,2}}/[0-9]{{1,2}}')
                     THEN try_strptime(yyyy || '-' || split_part(regday, '/', 1) || '-'
                                       || split_part(regday, '/', 2), '%Y-%m-%d')::DATE END AS res_dt
      FROM f WHERE county IS NULL OR county NOT IN ('평균', '평년'))
SELECT g.res_dt, {_sql_calendar('g.res_dt')}, g.product_cls_cd,
       coalesce(c1.name, '미분류') AS product_cls_nm, p.product_cls_unit, g.category_cd,
       coalesce(c2.name, '미분류') AS category_nm, g.country_cd,
       coalesce(c3.name, '기타') AS country_nm, g.market_nm, p.item_nm, g.item_cd, p.kind_nm,
       g.kind_cd, p.rank_nm, g.rank_cd, {_sql_number('g.price_text')} AS price, p.product_no,
       {_sql_parts('g.res_dt')}
FROM g
LEFT JOIN {_sql_codes('product_cls')} c1 ON c1.code = g.product_cls_cd
LEFT JOIN {_sql_codes('category')} c2 ON c2.code = g.category_cd
LEFT JOIN {_sql_codes('region')} c3 ON c3.code = g.country_cd
LEFT JOIN {_SQL_DIM} p ON p.product_cls_cd = g.product_cls_cd AND p.category_cd = g.category_cd
     AND p.item_cd = g.item_cd AND p.kind_cd = g.kind_cd AND p.rank_cd = g.rank_cd
"""



def _sql_field(k: str) -> str:
    return f"json_extract_string(it, '$.{k}')"


_CAT_TEXT = ", ".join(f"coalesce({_sql_trim(_sql_field(k))}, '') AS {n}"
                      for k, n in _CATEGORY_TEXT.items())


def _sql_price(k: str) -> str:
    return _sql_number(f"replace({_sql_trim(_sql_field(k))}, ',', '')")


_CAT_PRICES = ", ".join(f"{_sql_price(k)} AS {n}" for k, n in _CATEGORY_PRICES.items())

CATEGORY_PRICE_ROWS_SQL = f"""
WITH d AS ({_sql_latest('category_docs', 'true')}),
v AS (SELECT product_cls, country, category, try_strptime(dt, '%Y-%m-%d')::DATE AS res_dt,
             CASE WHEN json_type(body, '$.data.item') = 'ARRAY'
                  THEN CAST(json_extract(body, '$.data.item[*]') AS JSON[])
                  WHEN json_type(body, '$.data.item') = 'OBJECT'
                  THEN [json_extract(body, '$.data.item')] END AS items
      FROM d WHERE json_valid(body) AND json_type(body, '$.data') = 'OBJECT'),
e AS (SELECT product_cls, country, category, res_dt, unnest(items) AS it FROM v
      WHERE len(list_filter(items, lambda x: json_type(x) <> 'OBJECT')) = 0),
f AS (SELECT res_dt, product_cls AS product_cls_cd, country AS country_cd, category AS category_cd,
             {_CAT_TEXT}, {_CAT_PRICES} FROM e)
SELECT f.res_dt, f.product_cls_cd, coalesce(c1.name, '미분류') AS product_cls_nm, f.category_cd,
       coalesce(c2.name, '미분류') AS category_nm, f.country_cd,
       coalesce(c3.name, CASE WHEN f.country_cd = 'all' THEN '전국' ELSE '기타' END) AS country_nm,
       item_nm, item_cd, kind_nm, kind_cd, rank_nm, rank_cd, unit, base_dt, prev_1d_dt, prev_1w_dt,
       prev_2w_dt, prev_1m_dt, prev_1y_dt, avg_tp, base_pr, prev_1d_pr, prev_1w_pr, prev_2w_pr,
       prev_1m_pr, prev_1y_pr, avg_pr, {_sql_calendar('f.res_dt')}, {_sql_parts('f.res_dt')}
FROM f
LEFT JOIN {_sql_codes('product_cls')} c1 ON c1.code = f.product_cls_cd
LEFT JOIN {_sql_codes('category')} c2 ON c2.code = f.category_cd
LEFT JOIN {_sql_codes('region')} c3 ON c3.code = f.country_cd
"""

SILVER_CATEGORY_PRICES_SQL = f"SELECT * FROM ({CATEGORY_PRICE_ROWS_SQL}) WHERE base_pr IS NOT NULL"

CONFORM_PRODUCT_DIMENSION_SQL = f"SELECT * FROM {_SQL_DIM}"


def _sql_first(field: str) -> str:
    """A region entry field as text: an array gives its first element."""
    return (f"CASE WHEN json_type(e, '$.{field}') = 'ARRAY' "
            f"THEN json_extract_string(e, '$.{field}[0]') "
            f"ELSE json_extract_string(e, '$.{field}') END")


REGION_PRICE_ROWS_SQL = f"""
WITH day AS (SELECT max(dt) AS dt FROM region_docs WHERE product_cls = '01'),
d AS ({_sql_latest('region_docs', "product_cls = '01' AND dt = (SELECT dt FROM day)")}),
v AS (SELECT CASE WHEN json_valid(body) AND json_type(body, '$.price') = 'ARRAY'
                  THEN CAST(json_extract(body, '$.price[*]') AS JSON[]) END AS entries FROM d),
e AS (SELECT unnest(entries) AS e FROM v
      WHERE len(list_filter(entries, lambda x: json_type(x) <> 'OBJECT')) = 0),
f AS (SELECT {_sql_first('product_cls_code')} AS product_cls_cd,
             {_sql_first('product_cls_name')} AS product_cls_nm,
             {_sql_first('county_code')} AS country_cd, {_sql_first('county_name')} AS country_nm,
             {_sql_first('category_code')} AS category_cd,
             {_sql_first('category_name')} AS category_nm,
             {_sql_first('productno')} AS product_no_text, {_sql_first('productName')} AS pname,
             try_strptime({_sql_first('lastest_day')}, '%Y-%m-%d')::DATE AS res_dt,
             {_sql_first('unit')} AS product_cls_unit,
             {_sql_first('day1')} AS base_dt, {_sql_first('day2')} AS prev_1d_dt,
             {_sql_first('day3')} AS prev_1m_dt, {_sql_first('day4')} AS prev_1y_dt,
             {_sql_first('direction')} AS direction_tp, {_sql_first('value')} AS direction_pct,
             regexp_replace({_sql_first('dpr1')}, '[,{_WS[1:-1]}]', '', 'g') AS p1,
             regexp_replace({_sql_first('dpr2')}, '[,{_WS[1:-1]}]', '', 'g') AS p2,
             regexp_replace({_sql_first('dpr3')}, '[,{_WS[1:-1]}]', '', 'g') AS p3,
             regexp_replace({_sql_first('dpr4')}, '[,{_WS[1:-1]}]', '', 'g') AS p4
      FROM e)
SELECT res_dt, {_sql_calendar('res_dt')}, product_cls_cd, product_cls_nm, product_cls_unit,
       category_cd, category_nm, CAST(NULL AS VARCHAR) AS item_cd,
       CASE WHEN strpos(pname, '/') > 0 THEN pname[1:strpos(pname, '/') - 1] ELSE pname END
           AS item_nm,
       CAST(NULL AS VARCHAR) AS kind_cd,
       CASE WHEN strpos(pname, '/') > 0 THEN pname[strpos(pname, '/') + 1:] END AS kind_nm,
       base_dt, prev_1d_dt, prev_1m_dt, prev_1y_dt, direction_tp, direction_pct, country_cd,
       country_nm, {_sql_number('p1')} AS base_pr, {_sql_number('p2')} AS prev_1d_pr,
       {_sql_number('p3')} AS prev_1m_pr, {_sql_number('p4')} AS prev_1y_pr,
       CASE WHEN regexp_full_match(product_no_text, '[+-]?[0-9]+')
            THEN CAST(product_no_text AS BIGINT) END AS product_no,
       {_sql_parts('res_dt')}
FROM f WHERE product_cls_cd = '01'
"""

_SQL_CODES_BY_PRODUCT = f"""(SELECT product_no, any_value(CASE WHEN length(item_cd) < 2
                                      THEN lpad(item_cd, 2, '0') ELSE item_cd END) AS c_item,
                          any_value(kind_cd) AS c_kind
                   FROM {_SQL_DIM} GROUP BY product_no)"""


def _region_select(route_expr: str, only_main: bool) -> str:
    cols = ", ".join(f"r.{c}" if c not in ("item_cd", "kind_cd") else
                     (f"CASE WHEN {route_expr} = 'main' THEN k.c_{c[:-3]} END AS {c}")
                     for c in REGION_COLUMNS)
    route = "" if only_main else f", {route_expr} AS route"
    return f"SELECT {cols}{route} FROM ({REGION_PRICE_ROWS_SQL}) r " \
           f"LEFT JOIN {_SQL_CODES_BY_PRODUCT} k ON k.product_no = r.product_no"


_ROUTE = ("CASE WHEN r.category_cd IN ('100', '200', '300', '400', '600') THEN 'main' "
          "WHEN r.category_cd = '500' THEN 'livestock' WHEN r.category_cd = '800' THEN 'grocery' END")

SILVER_REGION_PRICES_SQL = f"SELECT * FROM ({_region_select(_ROUTE, True)}) WHERE category_cd IN ('100', '200', '300', '400', '600')"
REGION_PRICE_ROUTES_SQL = f"SELECT * FROM ({_region_select(_ROUTE, False)}) WHERE route IS NOT NULL"

UPSERT_MARKET_PRICES_SQL = f"""
WITH n AS (SELECT * FROM ({SILVER_MARKET_PRICES_SQL}) WHERE res_dt IS NOT NULL)
SELECT * FROM market_prices WHERE res_dt NOT IN (SELECT res_dt FROM n) OR res_dt IS NULL
UNION ALL SELECT * FROM n
"""

MOVERS_FROM_RAW_SQL = f"""
WITH r AS ({SILVER_REGION_PRICES_SQL}),
c AS (SELECT *, CASE WHEN regexp_full_match({_sql_trim('direction_pct')}, '{_NUM}')
                     THEN CAST({_sql_trim('direction_pct')} AS DOUBLE) END AS pct
      FROM r WHERE dt = (SELECT max(dt) FROM r)),
k AS (SELECT CASE direction_tp WHEN '1' THEN 'rise' ELSE 'drop' END AS direction, *,
             row_number() OVER (PARTITION BY direction_tp, country_cd
                                ORDER BY pct DESC NULLS LAST, product_no ASC NULLS LAST) AS ranking
      FROM c WHERE direction_tp IN ('1', '0'))
SELECT direction, item_nm, kind_nm, product_cls_unit, country_cd, country_nm, res_dt, base_dt, base_pr,
       prev_1d_dt, prev_1d_pr, pct AS prev_1d_dir_pct, CAST(ranking AS BIGINT) AS ranking
FROM k WHERE ranking <= 3"""


def _channel_stats_over(table_sql: str) -> str:
    from pricelake.plans import gold
    return gold.CHANNEL_DAILY_STATS_SQL.replace("FROM market_prices", f"FROM ({table_sql}) m")


CHANNEL_DAILY_STATS_REFRESHED_SQL = _channel_stats_over(UPSERT_MARKET_PRICES_SQL)
