"""Explicit schemas of every stored table.

One StructType per table is used by readers, writers and catalog DDL, so that
types never depend on inference.  Codes are strings (leading zeros matter),
prices are doubles, ``product_no`` is a long and calendar parts are ints.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()
DATE, TS_NTZ = T.DateType(), T.TimestampNTZType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    """A StructType of nullable fields."""
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


def strings(*names: str) -> list[tuple[str, T.DataType]]:
    """String fields."""
    return [(n, S) for n in names]


def doubles(*names: str) -> list[tuple[str, T.DataType]]:
    """Double fields."""
    return [(n, D) for n in names]


CALENDAR = [("week_of_year", I), ("weekday_num", I), ("weekday_nm", S), ("weekend_yn", B)]
PARTITIONS = [("year", I), ("month", I), ("dt", I)]

PRICE_CODES = struct(*strings("code_type", "code", "name"))

REGION_POINTS = struct(("country_cd", S), ("country_nm", S), ("latitude", D), ("longitude", D),
                       ("wholesale_yn", B))

PRODUCT_CATALOG = struct(("product_no", L), *strings(
    "product_cls_cd", "product_cls_nm", "product_cls_unit", "category_cd", "category_nm",
    "item_cd", "item_nm", "kind_cd", "kind_nm", "rank_cd", "rank_nm"))

SEASON_CALENDAR = struct(("season", S), ("month", I), ("item_nm", S), ("kind_nm", S),
                         ("product_no", L), ("category_nm", S))

MARKET_PRICES = struct(("res_dt", DATE), *CALENDAR, *strings(
    "product_cls_cd", "product_cls_nm", "product_cls_unit", "category_cd", "category_nm",
    "country_cd", "country_nm", "market_nm", "item_nm", "item_cd", "kind_nm", "kind_cd",
    "rank_nm", "rank_cd"), ("price", D), ("product_no", L), *PARTITIONS)

REGION_PRICES = struct(("res_dt", DATE), *CALENDAR, *strings(
    "product_cls_cd", "product_cls_nm", "product_cls_unit", "category_cd", "category_nm",
    "item_cd", "item_nm", "kind_cd", "kind_nm", "base_dt", "prev_1d_dt", "prev_1m_dt",
    "prev_1y_dt", "direction_tp", "direction_pct", "country_cd", "country_nm"),
    *doubles("base_pr", "prev_1d_pr", "prev_1m_pr", "prev_1y_pr"), ("product_no", L),
    *PARTITIONS)

ECO_PRICES = struct(*strings(
    "product_cls_cd", "product_cls_nm", "product_cls_unit", "category_cd", "category_nm",
    "item_cd", "item_nm", "kind_cd", "kind_nm", "rank_cd", "rank_nm", "country_cd",
    "market_nm"), ("price", D), ("res_dt", S), *CALENDAR, ("year", I), ("month", I))

CATEGORY_PRICES = struct(("res_dt", DATE), *strings(
    "product_cls_cd", "product_cls_nm", "category_cd", "category_nm", "country_cd",
    "country_nm", "item_nm", "item_cd", "kind_nm", "kind_cd", "rank_nm", "rank_cd", "unit",
    "base_dt", "prev_1d_dt", "prev_1w_dt", "prev_2w_dt", "prev_1m_dt", "prev_1y_dt",
    "avg_tp"), *doubles("base_pr", "prev_1d_pr", "prev_1w_pr", "prev_2w_pr", "prev_1m_pr",
                        "prev_1y_pr", "avg_pr"), *CALENDAR, *PARTITIONS)

_LANDING = [("landing_id", L), ("object_key", S)]
_LANDED = [("body", S), ("landed_at", TS_NTZ)]

MARKET_DOCS = struct(*_LANDING, *strings("dt", "product_cls", "country", "category", "item",
                                         "kind", "product_rank"), *_LANDED)
ECO_DOCS = MARKET_DOCS
CATEGORY_DOCS = struct(*_LANDING, *strings("dt", "product_cls", "country", "category"),
                       *_LANDED)
REGION_DOCS = struct(*_LANDING, *strings("dt", "product_cls", "country"), *_LANDED)

TABLES: dict[str, T.StructType] = {
    "price_codes": PRICE_CODES,
    "region_points": REGION_POINTS,
    "product_catalog": PRODUCT_CATALOG,
    "season_calendar": SEASON_CALENDAR,
    "market_prices": MARKET_PRICES,
    "region_prices": REGION_PRICES,
    "eco_prices": ECO_PRICES,
    "category_prices": CATEGORY_PRICES,
    "market_docs": MARKET_DOCS,
    "eco_docs": ECO_DOCS,
    "category_docs": CATEGORY_DOCS,
    "region_docs": REGION_DOCS,
}

# Partition columns of the stored silver tables.
SILVER_PARTITIONS: dict[str, list[str]] = {
    "market_prices": ["year", "month", "dt"],
    "region_prices": ["year", "month", "dt"],
    "category_prices": ["year", "month", "dt"],
    "eco_prices": ["year", "month"],
}

# The compacted raw store: one row per key, partitioned by feed and day segment
# (the segment is text: 'yyyy-MM-dd', 'yyyyMMdd' or a year, depending on the feed).
RAW_STORE = struct(("object_key", S), ("landing_id", L), ("landed_at", TS_NTZ), ("body", S),
                   ("feed", S), ("dt", S))
TABLES["raw_store"] = RAW_STORE
