"""Days to collect again, from landing logs that the tests make up."""

from __future__ import annotations

import datetime as dt

from pricelake import schemas
from pricelake.plans.recollect import recollection_plan

GOOD = '{"price": [{"productno": "1"}]}'


def plan(spark, landings):
    """Missing runs of the region feed for regions 1 and 2; a landing is (day, region, body, hour)."""
    docs = spark.createDataFrame(
        [(i, f"k{i}", day, "01", region, body, dt.datetime(2025, 1, 9, hour))
         for i, (day, region, body, hour) in enumerate(landings)], schemas.REGION_DOCS)
    codes = spark.createDataFrame([("region", "1", "a"), ("region", "2", "b"), ("category", "100", "c")],
                                  schemas.PRICE_CODES)
    rows = recollection_plan(
        {"category": spark.createDataFrame([], schemas.CATEGORY_DOCS), "region": docs,
         "market": spark.createDataFrame([], schemas.MARKET_DOCS)},
        codes, spark.createDataFrame([], schemas.REGION_POINTS), spark.createDataFrame([], schemas.PRODUCT_CATALOG))
    return sorted((r.country_cd, r.first_day.day, r.last_day.day, r.n_days) for r in rows.collect())


def test_runs_lie_between_covered_days(spark):
    got = plan(spark, [("20250101", "1", GOOD, 1), ("20250104", "1", GOOD, 1), ("20250105", "1", GOOD, 1),
                       ("20250108", "1", "[]", 1), ("2025", "1", GOOD, 1)])
    assert got == [("1", 2, 3, 2), ("1", 6, 8, 3), ("2", 1, 8, 8)]


def test_the_latest_landing_decides(spark):
    got = plan(spark, [("20250101", "1", GOOD, 1), ("20250101", "1", "{", 2),
                       ("20250102", "1", "{", 1), ("20250102", "1", GOOD, 2), ("20250102", "9", GOOD, 2)])
    assert got == [("1", 1, 1, 1), ("2", 1, 2, 2)]


def test_no_documents_no_days(spark):
    assert plan(spark, []) == []
