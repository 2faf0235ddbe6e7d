"""Collection with an in-process fake transport (no network)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.plans import collect


class FakeService:
    """Answers by region code: 'ok' regions answer, 'busy' fails twice then answers,
    'gone' is a client error, 'junk' returns a body that is not JSON.  Made up for the test."""

    def __init__(self):
        self.attempts = {}

    def __call__(self, request, action, timeout):
        region = request["p_country_code"]
        n = self.attempts[region] = self.attempts.get(region, 0) + 1
        if region == "gone":
            return 404, None, "http 404"
        if region == "busy" and n < 3:
            return 503, None, "http 503"
        if region == "junk":
            return 200, "<html>", None
        body = ('{"condition": [{"p_regday": "2025-01-02", "p_product_cls_code": "01", '
                f'"p_country_code": "{region}", "p_category_code": "100"}}], '
                '"data": {"error_code": "000", "item": [{"item_name": "쌀", "dpr1": "1,000"}]}}')
        return 200, body, None


def test_outcome_rules():
    assert collect.classify_outcome(200, None, "{}") == "ok"
    assert collect.classify_outcome(404, None, None) == "skip"
    assert collect.classify_outcome(429, None, None) == "retry"
    assert collect.classify_outcome(503, None, None) == "retry"
    assert collect.classify_outcome(None, "timeout", None) == "retry"
    assert collect.classify_outcome(200, None, "{bad") == "retry"


def test_fetch_and_land_category(spark, scratch_dir):
    requests = spark.createDataFrame(
        [("2025-01-02", "01", r, "100") for r in ("ok", "busy", "gone", "junk")],
        "p_regday string, p_product_cls_code string, p_country_code string, p_category_code string")
    fetched = {r.p_country_code: (r.status, r.attempts, r.outcome) for r in
               collect.fetch_responses(requests, FakeService(), collect.CATEGORY_ACTION).collect()}
    assert fetched == {"ok": (200, 1, "ok"), "busy": (200, 3, "ok"), "gone": (404, 1, "skip"),
                       "junk": (200, 3, "retry")}
    store = f"{scratch_dir}/raw"
    t = dt.datetime(2025, 1, 3)
    audit = collect.collect_category_prices(requests, FakeService(), store, t).first()
    assert (audit.new_count, audit.overwrite_count) == (2, 0)
    again = collect.collect_category_prices(requests, FakeService(), store, t).first()
    assert (again.new_count, again.overwrite_count) == (0, 2)
    keys = sorted(r.object_key for r in spark.read.schema(schemas.RAW_STORE).parquet(store)
                  .filter(F.col("feed") == "category").collect())
    assert keys == ["raw/api-1/dt=2025-01-02/product_cls=01/country=busy/category=100/data.json",
                    "raw/api-1/dt=2025-01-02/product_cls=01/country=ok/category=100/data.json"]


def test_request_grids(spark):
    codes = spark.createDataFrame([("category", "100", "a"), ("category", "200", "b"),
                                   ("region", "1", "r1"), ("region", "2", "r2")], schemas.PRICE_CODES)
    points = spark.createDataFrame([("1", "r1", 0.0, 0.0, True), ("2", "r2", 0.0, 0.0, False)],
                                   schemas.REGION_POINTS)
    grid = [tuple(r) for r in collect.category_request_grid(codes, points).collect()]
    assert len(grid) == 4
    assert set(grid) == {("01", c, r) for c in ("100", "200") for r in ("1", None)}
    assert collect.region_request_grid(codes, points, wholesale_only=True).count() == 1
    catalog = spark.createDataFrame(
        [(1, "1", "", "", "100", "", "111", "", "1", "", "4", ""),
         (2, "01", "", "", "100", "", "111", "", "01", "", "04", ""),
         (3, "01", "", "", "900", "", "9", "", "01", "", "04", "")], schemas.PRODUCT_CATALOG)
    daily = [tuple(r) for r in collect.product_request_grid(catalog, codes, points, "daily").collect()]
    assert daily == [("01", "100", "111", "01", "04", "1")]
    assert collect.product_request_grid(catalog, codes, points, "backfill").count() == 2


class DayService:
    """Answers every feed for one day with one made-up item; made up for the test."""

    def __call__(self, request, action, timeout):
        if action == collect.CATEGORY_ACTION:
            region = request.get("p_country_code") or ""
            return 200, ('{"condition": [{"p_regday": "' + request["p_regday"] + '", '
                         '"p_product_cls_code": "01", "p_country_code": "' + region + '", '
                         '"p_category_code": "' + request["p_item_category_code"] + '"}], '
                         '"data": {"error_code": "000", "item": [{"item_name": "쌀", "dpr1": "1,000"}]}}'), None
        if action == collect.REGION_ACTION:
            return 200, ('{"condition": [["' + request["p_regday"].replace("-", "") + '"]], '
                         '"price": [{"product_cls_code": "01", "county_code": "' + request["p_countycode"]
                         + '", "category_code": "100", "productno": "1", "productName": "쌀/일반", '
                         '"lastest_day": "' + request["p_regday"] + '", "dpr1": "1,000", '
                         '"direction": "1", "value": "1.0"}]}'), None
        if action == collect.MARKET_ACTION:
            regday = request["p_endday"][5:].replace("-", "/")
            return 200, ('{"data": {"error_code": "000", "item": [{"countyname": "서울", '
                         '"marketname": "A-유통", "yyyy": "2025", "regday": "' + regday + '", '
                         '"price": "2,000"}]}}'), None
        return 200, ('{"condition": [{"p_regday": "' + request["p_regday"] + '"}], "data": {"error_code": "000", '
                     '"item": [{"item_name": "쌀", "market_name": "A-생협", "price": "3,000"}]}}'), None


def test_daily_refresh_with_collection(spark, scratch_dir):
    from pricelake.plans import jobs, quality

    codes = spark.createDataFrame([("product_cls", "01", "소매"), ("category", "100", "식량작물"),
                                   ("region", "1101", "서울")], schemas.PRICE_CODES)
    points = spark.createDataFrame([("1101", "서울", 37.5, 127.0, True)], schemas.REGION_POINTS)
    catalog = spark.createDataFrame([(1, "01", "소매", "1kg", "100", "식량작물", "111", "쌀", "01",
                                      "일반", "04", "상품")], schemas.PRODUCT_CATALOG)
    seasons = spark.createDataFrame([("겨울", 1, "쌀", "일반", 1, "식량작물")], schemas.SEASON_CALENDAR)
    eco = spark.createDataFrame([], schemas.ECO_PRICES)
    eco.write.parquet(f"{scratch_dir}/env/silver/eco_prices")
    tables = {"price_codes": codes, "region_points": points, "product_catalog": catalog,
              "season_calendar": seasons}
    steps = jobs.run_daily_refresh(tables, f"{scratch_dir}/env", transport=DayService(),
                                   run_day=dt.date(2025, 1, 3), built_at="t")
    got = {(s, t): n for s, t, n in steps}
    assert got[("collect", "category")] == 2 and got[("collect", "region")] == 1
    assert got[("collect", "market")] == 1
    assert got[("silver", "category_prices")] == 2 and got[("silver", "market_prices")] == 1
    assert got[("gold", "price_rise_top3")] == 1 and got[("gold", "channel_daily_stats")] == 1
    # The mart of price drops is empty here, so a run that must fail on checks does.
    with pytest.raises(quality.QualityCheckFailed, match="mart_not_empty"):
        jobs.run_daily_refresh(tables, f"{scratch_dir}/env", transport=DayService(),
                               run_day=dt.date(2025, 1, 3), built_at="t", fail_on_check=True)
    products = spark.createDataFrame([("100", "111", "01", "04")], "p_itemcategorycode string, p_itemcode string, "
                                     "p_kindcode string, p_productrankcode string")
    steps = jobs.run_daily_refresh(tables, f"{scratch_dir}/env", transport=DayService(), run_day=dt.date(2025, 1, 3),
                                   built_at="t", eco_products=products)
    got = {(s, t): n for s, t, n in steps}
    assert got[("collect", "eco")] == got[("silver", "eco_prices")] == got[("gold", "eco_category_stats")] == 1


def test_landing_one_key_keeps_the_days_other_keys(spark, scratch_dir):
    requests = spark.createDataFrame(
        [("2025-01-02", "01", r, "100") for r in ("ok", "busy")],
        "p_regday string, p_product_cls_code string, p_country_code string, p_category_code string")
    store = f"{scratch_dir}/raw"
    collect.collect_category_prices(requests, FakeService(), store, dt.datetime(2025, 1, 3))
    collect.collect_category_prices(requests.limit(1), FakeService(), store, dt.datetime(2025, 1, 4))
    rows = spark.read.schema(schemas.RAW_STORE).parquet(store).filter(F.col("feed") == "category")
    assert rows.count() == 2
    assert sorted(str(r.landed_at.date()) for r in rows.collect()) == ["2025-01-03", "2025-01-04"]
