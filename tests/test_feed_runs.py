"""Runs of one feed against made-up services."""

from __future__ import annotations

import datetime as dt
import time

from pricelake import schemas
from pricelake.plans import collect, feed_runs
from pricelake.sources import sinks
from pricelake.sources.versions import VersionedTable
from tests.test_history_and_orders import market, table

T0 = dt.datetime(2026, 1, 5)


def flaky(request, action, timeout):
    """Answers the n-th call of request ``kn``; ``k9`` never answers.  Made up for the test."""
    if request["call"] < int(request["object_key"][1:]) or request["object_key"] == "k9":
        return 200, "<busy>", None
    return 200, f'["{request["object_key"]}"]', None


def test_a_stopped_run_goes_on_without_repeating_calls(spark, scratch_dir):
    requests = spark.createDataFrame([(f"k{n}", "2025-01-01") for n in (1, 2, 3, 9)], "object_key string, dt string")
    ledger, store = f"{scratch_dir}/ledger", f"{scratch_dir}/raw"

    def run(**limits):
        return feed_runs.run_with_ledger(requests, flaky, "a", "market", ledger, store, T0, 1000, wave_calls=3, **limits)

    assert run(waves=1) == 3 and run(waves=1) == 3
    assert run() == 3 and run() == 0
    got = {r.object_key: (r.calls, r.state) for r in feed_runs.ledger_states(spark, ledger).collect()}
    assert got == {"k1": (1, "answered"), "k2": (2, "answered"), "k3": (3, "answered"), "k9": (3, "failed")}
    landed = spark.read.schema(schemas.RAW_STORE).parquet(store).collect()
    assert sorted((r.object_key, r.body) for r in landed) == [(f"k{n}", f'["k{n}"]') for n in (1, 2, 3)]


def test_calls_keep_their_pace(spark):
    requests = spark.createDataFrame([(f"k{n}", 1) for n in (1,) * 12], "object_key string, call int")
    fetched = collect.fetch_responses(requests, flaky, "a", concurrency=2, calls_per_second=6)
    fetched.count()  # starts the workers
    begun = time.monotonic()
    assert fetched.filter("outcome = 'ok'").count() == 12
    assert time.monotonic() - begun > 1.3  # 12 calls take (12 - 2) / 6 seconds if spread evenly


def yearly(request, action, timeout):
    """One priced day of 2024 for region 1101, other answers without use.  Made up for the test."""
    if request["country_cd"] == "gone":
        return 404, None, "http 404"
    items = {"1101": '[{"countyname":"서울","marketname":"new","yyyy":"2024","regday":"03/01","price":"1,500"}]',
             "none": "[]"}.get(request["country_cd"], "3")
    return 200, '{"data":{"error_code":"000","item":' + items + "}}", None


def test_backfill_merges_in_place_and_reports(spark, scratch_dir):
    codes = spark.createDataFrame([("category", "100", "a"), ("region", "1101", "서울"), ("region", "none", "x"),
                                   ("region", "odd", "y"), ("region", "gone", "z")], schemas.PRICE_CODES)
    catalog = spark.createDataFrame([(1, "01", "", "", "100", "", "111", "", "01", "", "04", "")], schemas.PRODUCT_CATALOG)
    history = VersionedTable(spark, f"{scratch_dir}/history", schemas.MARKET_PRICES)
    row = {"category_cd": "100", "kind_cd": "01", "rank_cd": "04"}
    day, other = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    history.replace(table(spark, schemas.MARKET_PRICES, [
        {**market(day, "old"), **row}, {**market(day, "old"), **row}, {**market(day, "kept", item="222"), **row},
        {**market(other, "kept"), **row}]))
    requests = feed_runs.backfill_requests(catalog, codes, [2024])
    assert {(r.p_startday, r.p_endday) for r in requests.collect()} == {("2024-01-01", "2024-12-31")}
    for replaced in (2, 1):
        report = feed_runs.run_market_backfill(requests, yearly, codes, catalog, f"{scratch_dir}/raw", history, T0, retry_wait=0)
        assert sorted((r.country_cd, r.outcome, r.rows_added, r.rows_replaced) for r in report.collect()) == [
            ("1101", "loaded", 1, replaced), ("gone", "missing", 0, 0), ("none", "empty", 0, 0), ("odd", "unusable", 0, 0)]
        assert sorted((str(r.res_dt), r.market_nm) for r in history.read().collect()) == [
            ("2024-03-01", "kept"), ("2024-03-01", "new"), ("2024-03-02", "kept")]
    assert [e.version for e in history.index() if e.dt == 20240302] == [1]
    assert spark.read.schema(schemas.RAW_STORE).parquet(f"{scratch_dir}/raw").filter("dt = '2024'").count() == 2


def weekly(request, action, timeout):
    """One outlet price, and an echoed survey day of its own.  Made up for the test."""
    return 200, ('{"condition":[{"p_regday":"2025-01-03"}],"data":{"error_code":"000","item":'
                 '{"item_name":"a","market_name":"m-생협","price":"1,000"}}}'), None


def test_eco_week_lands_under_the_echoed_day(spark, scratch_dir):
    codes = spark.createDataFrame([], schemas.PRICE_CODES)
    prices = VersionedTable(spark, f"{scratch_dir}/eco", schemas.ECO_PRICES, ("year", "month"))
    prices.replace(table(spark, schemas.ECO_PRICES, [
        {"res_dt": d, "year": 2025, "month": 1, "price": 5.0} for d in ("2025-01-03", "2025-01-10")]))
    sets = spark.createDataFrame([("100", "1", "01", "04")], "p_itemcategorycode string, p_itemcode string, "
                                 "p_kindcode string, p_productrankcode string")
    requests = collect.eco_request_grid(sets, {}, "2025-01-04")
    for week, expected in enumerate(({"new": 1, "overwritten": 0, "rows": 1}, {"new": 0, "overwritten": 1, "rows": 1})):
        assert feed_runs.run_eco_week(requests, weekly, codes, f"{scratch_dir}/raw", prices, f"{scratch_dir}/stats",
                                      T0 + dt.timedelta(week), retry_wait=0) == expected
        assert sorted((r.res_dt, r.price) for r in prices.read().collect()) == [("2025-01-03", 1000.0), ("2025-01-10", 5.0)]
    assert spark.read.parquet(f"{scratch_dir}/stats").count() == 2
    assert sinks.file_names(spark, f"{scratch_dir}/raw/feed=eco") == ["dt=2025-01-03"]


def test_long_requests_reach_the_service_in_small_steps(spark, monkeypatch):
    """Answers leave a task before all of its requests are in memory as Python objects."""
    monkeypatch.setattr(collect, "FETCH_BYTES", 4_000)
    requests = spark.range(40).selectExpr("concat('k', id) AS object_key", "1 AS call", "repeat('x', 1000) AS note")
    steps = []
    monkeypatch.setattr(type(requests), "mapInArrow", lambda self, run, schema: steps.extend(run(iter(self.toArrow().to_batches()))))
    collect.fetch_responses(requests, flaky, "a", concurrency=1)
    assert sum(s.num_rows for s in steps) == 40 and max(s.num_rows for s in steps) <= 4


def test_a_wave_is_cut_without_gathering_its_requests(spark, scratch_dir, monkeypatch):
    """The requests themselves never pass through the one task of a global limit."""
    plans, fetch = [], collect.fetch_responses

    def seen(due, *args, **options):
        plans.append(due._jdf.queryExecution().optimizedPlan().toString())
        return fetch(due, *args, **options)
    monkeypatch.setattr(collect, "fetch_responses", seen)
    requests = spark.range(1, 6).selectExpr("concat('k', id) AS object_key", "'2025-01-01' AS dt")
    made = feed_runs.run_with_ledger(requests, flaky, "a", "market", f"{scratch_dir}/ledger", f"{scratch_dir}/raw", T0, 1000,
                                     wave_calls=2, waves=1)
    assert made == 2 and plans and not any("Limit" in p for p in plans)
