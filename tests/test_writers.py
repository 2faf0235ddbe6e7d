"""Writers: day replacement is idempotent, other days survive, merges replace whole days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.functions import add_calendar_columns, add_partition_columns
from pricelake.plans import jobs, silver
from pricelake.sources import sinks


def market_rows(spark, rows):
    """(res_dt, market_nm, price) rows with the market table's columns; partitions from res_dt."""
    df = spark.createDataFrame(rows, "res_dt date, market_nm string, price double")
    for c in silver.MARKET_COLUMNS:
        if c not in df.columns and c not in ("week_of_year", "weekday_num", "weekday_nm",
                                             "weekend_yn", "year", "month", "dt"):
            df = df.withColumn(c, F.lit(None).cast(schemas.MARKET_PRICES[c].dataType))
    return add_partition_columns(add_calendar_columns(df)).select(*silver.MARKET_COLUMNS)


def test_day_overwrite_is_idempotent(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    day1 = market_rows(spark, [(d1, "a", 1.0), (d1, "b", 2.0)])
    sinks.write_days(day1, path)
    sinks.write_days(day1, path)
    sinks.write_days(market_rows(spark, [(d2, "c", 3.0)]), path)
    sinks.write_days(market_rows(spark, [(d2, "c", 3.0)]).limit(0), path)
    got = sorted((r.res_dt, r.market_nm) for r in spark.read.parquet(path).collect())
    assert got == [(d1, "a"), (d1, "b"), (d2, "c")]


def test_merge_replaces_whole_days_wherever_filed(spark, scratch_dir):
    path = f"{scratch_dir}/history"
    d1, d2, d3 = dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 11)
    history = market_rows(spark, [(d1, "old", 1.0), (d2, "keep", 2.0), (d3, "keep3", 3.0)])
    # One stale row of day 1 filed under day 11's partition.
    stale = market_rows(spark, [(d1, "stale", 9.0)]).withColumns(
        {"year": F.lit(2025), "month": F.lit(1), "dt": F.lit(20250111)})
    sinks.write_days(history.unionByName(stale), path)
    fresh = market_rows(spark, [(d1, "new", 5.0), (None, "undated", 6.0)])
    jobs.merge_market_history(fresh, path, f"{scratch_dir}/stage1")
    jobs.merge_market_history(fresh, path, f"{scratch_dir}/stage2")
    got = sorted((str(r.res_dt), r.market_nm, r.dt) for r in
                 sinks.read_parquet_if_exists(spark, path, schemas.MARKET_PRICES).collect())
    assert got == [("2025-01-01", "new", 20250101), ("2025-01-02", "keep", 20250102),
                   ("2025-01-11", "keep3", 20250111)]


def test_merge_into_missing_table(spark, scratch_dir):
    path = f"{scratch_dir}/none"
    jobs.merge_market_history(market_rows(spark, [(dt.date(2025, 2, 1), "a", 1.0)]), path,
                              f"{scratch_dir}/stage")
    assert spark.read.parquet(path).count() == 1


def test_pure_upsert_matches_merge(spark):
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    history = market_rows(spark, [(d1, "old", 1.0), (d2, "keep", 2.0)])
    fresh = market_rows(spark, [(d1, "new", 5.0), (None, "x", 1.0)])
    got = sorted((str(r.res_dt), r.market_nm) for r in silver.upsert_market_prices(history, fresh).collect())
    assert got == [("2025-01-01", "new"), ("2025-01-02", "keep")]


def test_csv_export_reads_back(spark, scratch_dir):
    import duckdb

    df = spark.createDataFrame([("a", "", 1.5e7, dt.date(2025, 1, 1)), (None, "x,y", None, None)],
                               "s string, t string, d double, day date")
    n = sinks.export_csv(df, f"{scratch_dir}/export")
    back = duckdb.sql(f"SELECT * FROM read_csv('{scratch_dir}/export/*.csv', header = true, allow_quoted_nulls = false, "
                      "columns = {'s': 'VARCHAR', 't': 'VARCHAR', 'd': 'DOUBLE', 'day': 'DATE'})")
    assert n == 2
    assert sorted(back.fetchall(), key=str) == sorted((tuple(r) for r in df.collect()), key=str)


def _region_doc(day_segment, entries):
    body = ('{"condition": [["' + day_segment + '"]], "price": ['
            + ",".join('{"product_cls_code": "01", "county_code": "1101", "category_code": "100", '
                       f'"productno": "{no}", "productName": "쌀/일반", "lastest_day": "{day}", '
                       f'"dpr1": "{price}"}}' for no, day, price in entries) + "]}")
    return body


def test_region_load_replaces_only_stale_keys(spark, scratch_dir):
    from pricelake.plans import jobs as job_module

    catalog = spark.createDataFrame([], schemas.PRODUCT_CATALOG)
    path, t0 = f"{scratch_dir}/region", dt.datetime(2025, 1, 5)

    def docs(day_segment, entries):
        return spark.createDataFrame(
            [(1, f"raw/api-10/dt={day_segment}/product_cls=01/country=1101/data.json", day_segment,
              "01", "1101", _region_doc(day_segment, entries), t0)], schemas.REGION_DOCS)

    first = docs("20250103", [(1, "2025-01-03", "100"), (2, "2025-01-03", "200")])
    job_module.load_region_prices(first, catalog, path, f"{scratch_dir}/s1")
    second = docs("20250105", [(1, "2025-01-05", "110"), (1, "2025-01-03", "105")])
    job_module.load_region_prices(second, catalog, path, f"{scratch_dir}/s2")
    job_module.load_region_prices(second, catalog, path, f"{scratch_dir}/s3")
    got = sorted((str(r.res_dt), r.product_no, r.base_pr) for r in
                 sinks.read_parquet_if_exists(spark, path, schemas.REGION_PRICES).collect())
    assert got == [("2025-01-03", 1, 105.0), ("2025-01-03", 2, 200.0), ("2025-01-05", 1, 110.0)]


def test_category_load_counts_dropped_rows(spark, scratch_dir):
    from pricelake.plans import jobs as job_module

    body = ('{"data": {"error_code": "000", "item": [{"item_name": "a", "dpr1": "1,000"}, '
            '{"item_name": "b", "dpr1": "-"}]}}')
    docs = spark.createDataFrame(
        [(1, "raw/api-1/dt=2025-01-02/product_cls=01/country=1101/category=100/data.json",
          "2025-01-02", "01", "1101", "100", body, dt.datetime(2025, 1, 3))], schemas.CATEGORY_DOCS)
    codes = spark.createDataFrame([], schemas.PRICE_CODES)
    path = f"{scratch_dir}/category"
    counts = job_module.load_category_prices(docs, codes, path)
    assert counts == {"written": 1, "dropped_null_base_pr": 1}
    job_module.load_category_prices(docs, codes, path)
    assert spark.read.parquet(path).count() == 1
    job_module.load_category_prices(docs.limit(0), codes, path)
    assert spark.read.parquet(path).count() == 1


def test_partitioned_writes_need_no_sort(spark, scratch_dir):
    """Sorting by folder would hold all rows of a task in memory."""
    session = spark.newSession()
    days = session.range(6).selectExpr("id", "CAST(id % 3 AS INT) AS dt")
    sinks.write_days(days, f"{scratch_dir}/days", ("dt",), rebalance=True)
    assert sorted(map(tuple, session.read.parquet(f"{scratch_dir}/days").collect())) == [(i, i % 3) for i in range(6)]
    session.sql(f"CREATE TABLE unsorted_days (id LONG, dt INT) USING parquet PARTITIONED BY (dt) LOCATION '{scratch_dir}/table'")
    plan = session.sql("EXPLAIN INSERT INTO unsorted_days SELECT id, CAST(id % 3 AS INT) FROM range(6)").first()[0]
    session.sql("DROP TABLE unsorted_days")
    assert "Insert" in plan and "Sort" not in plan
