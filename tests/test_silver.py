"""Silver cleaners on small made-up landings."""

from __future__ import annotations

import datetime as dt

from pricelake import schemas
from pricelake.plans import silver

T0 = dt.datetime(2025, 1, 2, 3)


def codes(spark):
    return spark.createDataFrame([("product_cls", "01", "소매"), ("category", "100", "식량작물"),
                                  ("region", "1101", "서울")], schemas.PRICE_CODES)


def category_docs(spark, bodies):
    rows = [(i, f"raw/api-1/dt=2025-01-02/product_cls=01/country={c}/category={cat}/k{i}/data.json",
             "2025-01-02", "01", c, cat, b, T0) for i, (c, cat, b) in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.CATEGORY_DOCS)


def test_category_items_by_shape(spark):
    item = '{"item_name": " 쌀 ", "kind_name": "일반", "dpr1": "5,500", "dpr2": "1 234", "dpr3": "-"}'
    docs = category_docs(spark, [
        ("1101", "100", '{"data": ["001"]}'),
        ("1101", "100", f'{{"data": {{"error_code": "000", "item": {item}}}}}'),
        ("all", "999", f'{{"data": {{"error_code": "000", "item": [{item}, {{"dpr1": ""}}]}}}}'),
        ("2222", "100", '{"data": {"item": [{"dpr1": "1'),  # truncated on purpose for the test
    ])
    rows = silver.category_price_rows(docs, codes(spark)).collect()
    assert len(rows) == 3
    kept = silver.silver_category_prices(docs, codes(spark)).collect()
    assert len(kept) == 2
    first = sorted(kept, key=lambda r: r.country_cd)[0]
    assert (first.item_nm, first.base_pr, first.prev_1d_pr, first.prev_1w_pr) == ("쌀", 5500.0, None, None)
    assert (first.country_nm, first.category_nm, first.product_cls_nm) == ("서울", "식량작물", "소매")
    other = sorted(kept, key=lambda r: r.country_cd)[1]
    assert (other.country_cd, other.country_nm, other.category_nm, other.unit) == ("all", "전국", "미분류", "")


def test_market_entries_drop_summary_rows(spark):
    body = ('[{"countyname": "서울", "marketname": "A-유통", "yyyy": "2025", "regday": "1/2", "price": "1,000"},'
            ' {"countyname": "평균", "yyyy": "2025", "regday": "1/2", "price": "900"},'
            ' {"countyname": "평년", "yyyy": "2025", "regday": "1/2", "price": "800"},'
            ' {"countyname": null, "marketname": "B", "regday": "1/3", "price": "1 200"},'
            ' {"countyname": "서울", "marketname": "C", "yyyy": "2025", "regday": "2/30", "price": "7d"}]')
    docs = spark.createDataFrame(
        [(1, "raw/api-17/dt=2025-01-02/product_cls=01/country=9999/category=100/item=111/kind=01/product_rank=04/data.json",
          "2025-01-02", "01", "9999", "100", "111", "01", "04", body, T0)], schemas.MARKET_DOCS)
    catalog = spark.createDataFrame(
        [(7, "01", "소매", "1kg", "100", "식량작물", "111", "쌀", "1", "일반", "4", "상품"),
         (8, "01", "소매", "2kg", "100", "식량작물", "111", "쌀", "01", "일반", "04", "상품")],
        schemas.PRODUCT_CATALOG)
    rows = silver.silver_market_prices(docs, codes(spark), catalog).collect()
    got = sorted((r.market_nm or "", str(r.res_dt), r.price, r.product_no, r.country_nm) for r in rows)
    assert got == [("A-유통", "2025-01-02", 1000.0, 7, "기타"), ("A-유통", "2025-01-02", 1000.0, 8, "기타"),
                   ("B", "2025-01-03", 1200.0, 7, "기타"), ("B", "2025-01-03", 1200.0, 8, "기타"),
                   ("C", "None", None, 7, "기타"), ("C", "None", None, 8, "기타")]


def test_region_routes(spark):
    def entry(cat, no):
        return (f'{{"product_cls_code": "01", "county_code": "1101", "county_name": "서울", '
                f'"category_code": "{cat}", "productno": ["{no}"], "productName": "쌀/일반", '
                f'"lastest_day": "2025-01-02", "unit": [], "dpr1": "1,000", "dpr2": [], '
                f'"direction": "1", "value": "2.5"}}')
    body = ('{"condition": [["20250102"]], "price": [' + ",".join(
        entry(c, n) for c, n in (("100", 1), ("500", 2), ("800", 3), ("700", 4))) + "]}")
    docs = spark.createDataFrame(
        [(1, "raw/api-10/dt=20250102/product_cls=01/country=1101/data.json", "20250102", "01",
          "1101", body, T0)], schemas.REGION_DOCS)
    catalog = spark.createDataFrame(
        [(1, "01", "", "", "100", "", "111", "쌀", "1", "일반", "04", "")], schemas.PRODUCT_CATALOG)
    routes = sorted((r.route, r.product_no, r.item_cd, r.kind_cd, r.product_cls_unit, r.base_pr,
                     r.prev_1d_pr) for r in silver.region_price_routes(docs, catalog).collect())
    assert routes == [("grocery", 3, None, None, None, 1000.0, None),
                      ("livestock", 2, None, None, None, 1000.0, None),
                      ("main", 1, "111", "01", None, 1000.0, None)]
    main = silver.silver_region_prices(docs, catalog).collect()
    assert [(r.item_nm, r.kind_nm, r.direction_pct) for r in main] == [("쌀", "일반", "2.5")]


def test_market_documents_round_trip(spark):
    """Rows rendered as survey documents (one per day x region x product) come back unchanged."""
    from pyspark.sql import functions as F

    rows = [(dt.date(2025, 1, d), "1101", "111", "01", "04", m, p)
            for d in (2, 3) for m, p in (("A-유통", 1000.0), ("B시장", 1250.0), ("C시장", 980.0))]
    rows += [(dt.date(2025, 1, 2), "2200", "112", "02", "05", "D시장", 43210.0)]
    src = spark.createDataFrame(rows, "res_dt date, country_cd string, item_cd string, kind_cd string, "
                                      "rank_cd string, market_nm string, price double")
    entry = F.struct(
        F.lit("쌀").alias("itemname"), F.lit("일반").alias("kindname"),
        F.col("country_cd").alias("countyname"), F.col("market_nm").alias("marketname"),
        F.date_format("res_dt", "yyyy").alias("yyyy"), F.date_format("res_dt", "M/d").alias("regday"),
        F.format_number("price", 0).alias("price"))
    day = F.date_format("res_dt", "yyyy-MM-dd")
    key = F.concat(F.lit("raw/api-17/dt="), day, F.lit("/product_cls=01/country="), F.col("country_cd"),
                   F.lit("/category=100/item="), F.col("item_cd"), F.lit("/kind="), F.col("kind_cd"),
                   F.lit("/product_rank="), F.col("rank_cd"), F.lit("/data.json"))
    docs = (src.groupBy(key.alias("object_key"), day.alias("dt"), "country_cd", "item_cd", "kind_cd",
                        "rank_cd")
            .agg(F.to_json(F.collect_list(entry)).alias("body"))
            .select(F.monotonically_increasing_id().alias("landing_id"), "object_key", "dt",
                    F.lit("01").alias("product_cls"), F.col("country_cd").alias("country"),
                    F.lit("100").alias("category"), F.col("item_cd").alias("item"),
                    F.col("kind_cd").alias("kind"), F.col("rank_cd").alias("product_rank"), "body",
                    F.lit(T0).cast("timestamp_ntz").alias("landed_at")))
    cleaned = silver.silver_market_prices(docs, codes(spark), spark.createDataFrame([], schemas.PRODUCT_CATALOG))
    back = sorted(tuple(r) for r in cleaned.select(*src.columns).collect())
    assert back == sorted(rows)
