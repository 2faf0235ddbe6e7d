"""Backfill, windowed merges, region routes, odd JSON elements, eco rows and numbering."""

import datetime as dt

from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.operators import number_rows
from pricelake.plans import from_folder, jobs, raw, reports, silver
from pricelake.sources import sinks
from tests.conftest import table_dir

T0 = dt.datetime(2026, 1, 5)


def table(spark, schema, rows):
    """Rows given as dicts; absent columns are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def market(day, market_nm, price=1.0, item="111"):
    return {"res_dt": day, "market_nm": market_nm, "price": price, "item_cd": item, "product_cls_cd": "01",
            "country_cd": "1101", "year": day.year, "month": day.month,
            "dt": day.year * 10000 + day.month * 100 + day.day}


def test_days_outside_the_window_lose_no_rows(spark, scratch_dir):
    old, new, path = dt.date(2025, 1, 5), dt.date(2026, 1, 5), f"{scratch_dir}/history"
    window = (dt.date(2026, 1, 1), new)
    history = [market(old, f"m{i}") for i in range(5)] + [market(new, "gone")]
    jobs.merge_market_history(table(spark, schemas.MARKET_PRICES, history), path, f"{scratch_dir}/a")
    batch = table(spark, schemas.MARKET_PRICES, [market(old, "late"), market(old, "m1", 7.0), market(new, "n")])
    for run in ("b", "c"):
        jobs.merge_market_history(batch, path, f"{scratch_dir}/{run}", window)
        got = sorted((str(r.res_dt), r.market_nm, r.price) for r in
                     sinks.read_parquet_if_exists(spark, path, schemas.MARKET_PRICES).collect())
        assert got == [("2025-01-05", "late", 1.0), ("2025-01-05", "m0", 1.0), ("2025-01-05", "m1", 7.0),
                       ("2025-01-05", "m2", 1.0), ("2025-01-05", "m3", 1.0), ("2025-01-05", "m4", 1.0),
                       ("2026-01-05", "n", 1.0)]


def test_region_load_keeps_stale_days_undated_rows_and_all_routes(spark, scratch_dir):
    def load(segment, entries, run):
        # Made-up region document.
        body = '{"price": ["x",' + ",".join(
            f'{{"product_cls_code":"01","county_code":"1101","category_code":"{cat}","productno":"{no}",'
            f'"lastest_day":"{day}","dpr1":"{price}"}}' for cat, no, day, price in entries) + "]}"
        docs = spark.createDataFrame([(1, f"dt={segment}", segment, "01", "1101", body, T0)], schemas.REGION_DOCS)
        others = {r: f"{scratch_dir}/{r}" for r in ("livestock", "grocery")}
        return jobs.load_region_prices(docs, spark.createDataFrame([], schemas.PRODUCT_CATALOG),
                                       f"{scratch_dir}/main", f"{scratch_dir}/s{run}", other_paths=others)

    load("20260103", [("100", 1, "2026-01-03", 10), ("100", 2, "2026-01-03", 20)], 1)
    stale = [("100", 1, "2026-01-03", 11), ("100", 3, "", 5), ("500", 4, "2026-01-05", 9)]
    for run in (2, 3):
        assert load("20260105", stale, run)["by_route"] == {"main": 2, "livestock": 1, "grocery": 0}
    rows = sinks.read_parquet_if_exists(spark, f"{scratch_dir}/main", schemas.REGION_PRICES).collect()
    assert sorted((r.product_no, r.base_pr) for r in rows) == [(1, 11.0), (2, 20.0), (3, 5.0)]
    assert spark.read.parquet(f"{scratch_dir}/livestock").count() == 1
    assert not sinks.path_exists(spark, f"{scratch_dir}/grocery")


def test_odd_market_bodies(spark):
    # Deliberately odd bodies, made up for the test: verdict and prices of the entries.
    bodies = {'[{"price":"1"},"x",{"price":2},null]': ("ok", [1.0, 2.0]), "[{'price':1}]": ("corrupt", []),
              '[{"price":"1"}] junk': ("corrupt", []), '[{"price":"1","price":"2"}]': ("ok", [2.0]),
              '{"price":"3"}': ("ok", [3.0]), "[]": ("empty", []), "3": ("skip", []), '["{}"]': ("ok", [])}
    docs = table(spark, schemas.MARKET_DOCS, [{"landing_id": i, "object_key": str(i), "dt": "2025-01-01", "body": b}
                                              for i, b in enumerate(bodies)])
    verdicts = {r.landing_id: r.verdict for r in raw.validate_market_response(docs).collect()}
    entries = silver.market_entries(docs).select("landing_id", F.col("e.price").cast("double").alias("p")).collect()
    for i, expected in enumerate(bodies.values()):
        assert (verdicts[i], sorted(r.p for r in entries if r.landing_id == i)) == expected


def test_backfill_replaces_covered_series_only(spark):
    day = dt.date(2024, 3, 1)
    history = table(spark, schemas.MARKET_PRICES, [
        {**market(day, "old"), "category_cd": "100", "kind_cd": "01", "rank_cd": "04"}, market(day, "other", item="222")])
    # Made-up yearly document with a summary entry and an impossible day.
    body = ('[{"countyname":"서울","marketname":"new","yyyy":"2024","regday":"03/01","price":"1,500"},'
            '{"countyname":"평균","yyyy":"2024","regday":"03/02","price":"1"},'
            '{"countyname":"서울","yyyy":"2024","regday":"02/30","price":"1"}]')
    docs = table(spark, schemas.MARKET_DOCS, [{
        "landing_id": 1, "object_key": "dt=2024", "dt": "2024", "product_cls": "01", "country": "1101",
        "category": "100", "item": "111", "kind": "01", "product_rank": "04", "body": body, "landed_at": T0}])
    new = silver.backfilled_market_prices(docs, spark.createDataFrame([], schemas.PRICE_CODES),
                                          spark.createDataFrame([], schemas.PRODUCT_CATALOG))
    got = silver.backfill_market_history(history, new)
    assert sorted((r.market_nm, r.price, r.dt) for r in got.collect()) == [("new", 1500.0, 20240301), ("other", 1.0, 20240301)]
    assert silver.backfill_market_history(got, new).count() == 2


def test_eco_rows_load_twice(spark, scratch_dir):
    def doc(day, item):
        return {"landing_id": 1, "object_key": f"dt={day}", "dt": day, "item": "1", "landed_at": T0,
                "body": '{"data":{"error_code":"000","item":' + item + "}}"}

    docs = table(spark, schemas.ECO_DOCS, [
        doc("2025-09-19", '[{"item_name":" a ","market_name":" m ","price":" 1,990 "},"x",{"price":"-"}]'),
        doc("2025-09-20", '{"item_name":"b"}'), doc("never", '{"item_name":"c"}'), doc("2025-09-21", "3")])
    codes, path = spark.createDataFrame([], schemas.PRICE_CODES), f"{scratch_dir}/eco"
    expected = [("2025-09-19", "a", " m ", 1990.0, 9), ("2025-09-19", None, None, None, 9),
                ("2025-09-20", "b", None, None, 9), ("never", "c", None, None, None)]
    for part in (docs, docs, docs.filter("dt = '2025-09-20'"), docs.limit(0)):
        jobs.load_eco_prices(part, codes, path, f"{scratch_dir}/staging")
        rows = sinks.read_parquet_if_exists(spark, path, schemas.ECO_PRICES).collect()
        assert sorted(((r.res_dt, r.item_nm, r.market_nm, r.price, r.month) for r in rows), key=str) == expected


def test_positions_without_exchange_reuse(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.exchange.reuse": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        numbered = number_rows(spark.range(200_000).withColumn("k", F.xxhash64("id")), [F.col("k").asc()])
        found = numbered.agg(F.count_distinct("position"), F.min("position"), F.max("position")).first()
        assert tuple(found) == (200_000, 1, 200_000)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_comparison_of_a_day_by_category(spark):
    rows = [("a", "k", "x", "유통", 10.0), ("a", "k", "y", "전통", 4.0), ("b", "k", "x", "유통", 8.0),
            ("b", "k", "x", "전통", 9.0), ("c", "k", None, "유통", 1.0), ("c", "k", "", "전통", 1.0)]
    daily = spark.createDataFrame(rows, "item_nm string, kind_nm string, category_nm string, channel_type string, "
                                  "avg_price double").withColumns({"res_dt": F.lit(dt.date(2025, 1, 1)),
                                                                   "record_count": F.lit(1)})
    got = sorted((r.category, r.item_nm, r.price_gap) for r in reports.channel_comparison_for_day(daily).collect())
    assert got == [("x", "b", -1), ("전체", "a", 6), ("전체", "b", -1), ("전체", "c", 0)]


def test_reports_are_numbered_without_gaps(spark):
    rows = from_folder.ordered_reports(spark, table_dir("odd")).collect()
    for name in reports.REPORT_ORDERS:
        mine = sorted((r.position, r.item_nm) for r in rows if r.report == name)
        assert [p for p, _ in mine] == list(range(1, len(mine) + 1))
    items = [r.item_nm for r in sorted((r for r in rows if r.report == "channel_stats"), key=lambda r: r.position)]
    assert items == sorted(items, key=lambda x: (x is None, x))
