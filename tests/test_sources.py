"""Raw object files, code maps, dimension CSVs, key segments and request days."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.functions.documents import key_segment
from pricelake.functions.text import codes_as_text
from pricelake.plans import collect
from pricelake.sources import raw_files


def test_raw_objects_round_trip(spark, scratch_dir):
    docs = spark.createDataFrame(
        [("2025-01-02", "01", "1101", "100", '{"a": 1}'), ("2025-01-02", "01", "all", "200", "[]"),
         ("2025-01-03", "01", "1101", "100", '{"b": 2}')],
        "dt string, product_cls string, country string, category string, body string")
    raw_files.write_raw_objects(docs, scratch_dir, "api-1")
    back = raw_files.read_raw_objects(spark, scratch_dir, "api-1")
    got = sorted((r.object_key, r.product_cls, r.country, r.body) for r in back.collect())
    assert got[0] == ("raw/api-1/dt=2025-01-02/product_cls=01/country=1101/category=100/data.json",
                      "01", "1101", '{"a": 1}')
    assert len(got) == 3
    one_day = raw_files.read_raw_objects(spark, scratch_dir, "api-1", day="2025-01-03")
    assert one_day.count() == 1
    assert raw_files.read_raw_objects(spark, scratch_dir, "api-17").count() == 0


def test_code_map_and_dimension_csv(spark, scratch_dir):
    path = os.path.join(scratch_dir, "codes.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write('{"100": "식량작물", "200": "채소류"}')
    codes = sorted(tuple(r) for r in raw_files.read_code_map(spark, path, "category").collect())
    assert codes == [("category", "100", "식량작물"), ("category", "200", "채소류")]
    csv = os.path.join(scratch_dir, "points.csv")
    with open(csv, "w", encoding="utf-8-sig") as f:
        f.write("country_cd,country_nm,latitude,longitude,wholesale_yn\n1101,서울,37.5,127.0,true\n")
    rows = raw_files.read_dimension_csv(spark, csv, schemas.REGION_POINTS).collect()
    assert tuple(rows[0]) == ("1101", "서울", 37.5, 127.0, True)


def test_key_segments_and_code_text(spark):
    df = spark.createDataFrame([("raw/api-17/dt=2025-01-02/product_cls=01/country=1101/data.json", 7)],
                               "k string, kind_cd int")
    row = df.select(key_segment("k", "dt"), key_segment("k", "country"),
                    key_segment("k", "item")).first()
    assert tuple(row) == ("2025-01-02", "1101", None)
    assert codes_as_text(df).schema["kind_cd"].dataType.simpleString() == "string"


def test_request_days(spark):
    req = spark.range(1).select(F.lit("x").alias("p_itemcode"))
    run = dt.date(2025, 12, 17)
    assert collect.with_request_days(req, "category", run).first().p_regday == "2025-12-16"
    m = collect.with_request_days(req, "market", run).first()
    assert (m.p_startday, m.p_endday) == ("2025-12-16", "2025-12-17")
    y = collect.with_request_days(req, "market", run, backfill_year=2024).first()
    assert (y.p_startday, y.p_endday) == ("2024-01-01", "2024-12-31")
    assert collect.silver_window(run) == dt.date(2025, 12, 7)
