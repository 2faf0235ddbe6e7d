"""Repairs of the market history and refreshes that clean only new and changed documents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.plans import silver
from pricelake.plans.history import MarketRefresh, repair_market_history
from pricelake.sources.versions import VersionedTable
from tests.conftest import table_dir
from tests.test_history_and_orders import market, table


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_repair_names_filing_and_repeats(spark, scratch_dir):
    codes = spark.createDataFrame([("region", "1101", "서울")], schemas.PRICE_CODES)
    day = dt.date(2025, 1, 1)
    row = {**market(day, "m"), "country_nm": "서울"}
    rows = [row, {**row, "country_nm": "기타"}, {**row, "dt": 20250111}, {**row, "price": 2.0}, {**row, "market_nm": None},
            {**row, "country_cd": "9", "country_nm": "기타"}]
    prices = VersionedTable(spark, f"{scratch_dir}/prices", schemas.MARKET_PRICES)
    prices.replace(table(spark, schemas.MARKET_PRICES, rows))
    got = sorted(tuple(r) for r in repair_market_history(prices.read(), codes, prices).collect())
    assert got == [(2025, 1, 20250101, 5, 4, 1, 0, 1, 2), (2025, 1, 20250111, 1, 0, 0, 1, 0, 0)]
    repaired = rows_of(prices.read())
    again = repair_market_history(prices.read(), codes, prices).collect()
    assert [tuple(r) for r in again] == [(2025, 1, 20250101, 4, 4, 0, 0, 0, 0)] and rows_of(prices.read()) == repaired
    assert prices.read(1).count() == 6


def test_refreshes_equal_a_full_cleaning(spark, scratch_dir):
    folder = table_dir("odd")
    docs, codes, catalog = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("market_docs", "price_codes", "product_catalog"))
    whole = MarketRefresh(spark, f"{scratch_dir}/whole")
    report = {r.run_day: r for r in whole.refresh(docs, codes, catalog).collect()}
    full = rows_of(silver.silver_market_prices(docs, codes, catalog))
    assert rows_of(whole.read()) == full and report[max(report)].total_rows == len(full)
    assert sum(r.unchanged_documents for r in report.values()) > 0

    middle = sorted(report)[len(report) // 2]
    early = F.to_date("landed_at") <= F.lit(middle)
    parts = MarketRefresh(spark, f"{scratch_dir}/parts")
    first = parts.refresh(docs.filter(early), codes, catalog).collect()
    assert rows_of(parts.read()) == rows_of(silver.silver_market_prices(docs.filter(early), codes, catalog))
    second = parts.refresh(docs.filter(~early), codes, catalog).collect()
    assert {r.run_day: r for r in first + second} == report and rows_of(parts.read()) == full


def test_a_changed_document_loses_its_old_rows(spark, scratch_dir):
    def landing(n, body):  # made-up documents of one key
        return {"landing_id": n, "object_key": "k", "dt": "2025-01-01", "body": body, "landed_at": dt.datetime(2025, 1, n)}

    codes, catalog = spark.createDataFrame([], schemas.PRICE_CODES), spark.createDataFrame([], schemas.PRODUCT_CATALOG)
    state = MarketRefresh(spark, f"{scratch_dir}/s")
    for n, body, expected in ((1, '[{"price":"1"},{"price":"2"}]', (1, 0, 0, 1, 2)), (2, '[{"price":"1"},{"price":"2"}]', (0, 0, 1, 0, 2)),
                              (3, "[]", (0, 1, 0, 1, 0)), (4, '[{"price":"3"}]', (0, 1, 0, 1, 1))):
        docs = table(spark, schemas.MARKET_DOCS, [landing(n, body)])
        assert tuple(state.refresh(docs, codes, catalog).first())[1:] == expected
        assert state.read().count() == expected[-1]
    assert state.refresh(docs.limit(0), codes, catalog).count() == 0
