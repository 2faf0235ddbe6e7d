"""Column functions on hand-written edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pricelake.functions import (
    add_calendar_columns, channel_type, clean_price, market_category, normalize_price, pad_code,
    parse_survey_day, price_change_text, product_label, round_whole, split_product_name,
    trim_text, whole_price_text,
)
from pricelake.functions import documents as J


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_clean_price_keeps_only_plain_numbers(spark):
    # Junk price texts below are made up for the test.
    got = one_col(spark, ["5,500", "-", "", None, "1d", " 7,100 ", "1 200", "nan", "1e5"],
                  clean_price)
    assert got == [5500.0, None, None, None, None, 7100.0, None, None, None]


def test_normalize_price_drops_inner_white_space(spark):
    got = one_col(spark, ["1 200", "1 234", "5,500\t", "1234d", "-"], normalize_price)
    assert got == [1200.0, 1234.0, 5500.0, None, None]


def test_calendar_columns(spark):
    df = spark.createDataFrame([(dt.date(2025, 12, 29),), (dt.date(2025, 12, 27),), (None,)],
                               "res_dt date")
    rows = add_calendar_columns(df).collect()
    assert tuple(rows[0])[1:] == (1, 0, "월요일", False)
    assert tuple(rows[1])[1:] == (52, 5, "토요일", True)
    assert tuple(rows[2])[1:] == (None, None, "알수없음", False)


def test_parse_survey_day(spark):
    df = spark.createDataFrame([("2025", "1/5"), ("2025", "2/30"), ("2025", "1217"),
                                ("2025", "12/31"), ("2025", ""), (None, "1/5")], "y string, r string")
    got = [r[0] for r in df.select(parse_survey_day("y", "r")).collect()]
    assert got == [dt.date(2025, 1, 5), None, None, dt.date(2025, 12, 31), None, None]


def test_split_product_name(spark):
    df = spark.createDataFrame([("a/b/c",), ("a",), (None,)], "x string")
    item, kind = split_product_name("x")
    assert [tuple(r) for r in df.select(item, kind).collect()] == [("a", "b/c"), ("a", None),
                                                                   (None, None)]


def test_text_or_first(spark):
    # The last body lacks the field on purpose.
    df = spark.createDataFrame([('{"v": []}',), ('{"v": ["x", "y"]}',), ('{"v": "x"}',),
                                ('{"v": 12}',), ('{}',)], "body string")
    got = [r[0] for r in df.select(J.text_or_first(J.field(J.parse("body"), "$.v"))).collect()]
    assert got == [None, "x", "x", "12", None]


def test_pad_code_never_cuts(spark):
    assert one_col(spark, ["1", "04", "123", None, ""], pad_code) == ["01", "04", "123", None, "00"]


def test_market_category(spark):
    got = one_col(spark, ["A- 생협 -B", "생협", "A-", "A-대형마트\t", None], market_category)
    assert got == ["생협", "생협", "", "대형마트", None]


def test_channel_type(spark):
    got = one_col(spark, ["A-유통", "유통", "A-유통점", "B -유통"], channel_type)
    assert got == ["유통", "전통", "전통", "유통"]


def test_round_half_even(spark):
    assert one_col(spark, [2.5, 3.5, -2.5, None, 0.4], round_whole, "double") == [2, 4, -2, None, 0]


def test_trim_text(spark):
    assert one_col(spark, ["  a ", " b\t", None], trim_text) == ["a", "b", ""]


def test_card_texts(spark):
    df = spark.createDataFrame([("배추", "월동", 5500.9, 10.0), ("무", None, None, None)],
                               "i string, k string, p double, pct double")
    rows = df.select(product_label("i", "k"), whole_price_text("p"),
                     price_change_text("▲", "pct")).collect()
    assert tuple(rows[0]) == ("배추(월동)", "5,500", "▲ 10.0%")
    assert tuple(rows[1]) == (None, None, None)
