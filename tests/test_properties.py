"""Column functions against brute-force Python versions of the same rules, on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pricelake.functions import clean_price, normalize_price, parse_survey_day

WS = "\t\n\x0b\x0c\r \x85\xa0        　"
PRICE_TEXT = st.text(alphabet="0123456789,.-+ d" + "\xa0\t", max_size=9)
NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def plain(text):
    return float(text) if NUMBER.fullmatch(text) else None


def py_clean(v):
    return None if v is None else plain(v.strip(WS).replace(",", ""))


def py_normalize(v):
    return None if v is None else plain("".join(c for c in v if c != "," and c not in WS))


def py_survey_day(year, regday):
    if year is None or regday is None or not re.fullmatch(r"[0-9]{4}", year):
        return None
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})", regday)
    if not m:
        return None
    try:
        return dt.date(int(year), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), PRICE_TEXT), min_size=1, max_size=60))
def test_price_cleaning_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    rows = df.select(clean_price("x"), normalize_price("x")).collect()
    assert [r[0] for r in rows] == [py_clean(v) for v in values]
    assert [r[1] for r in rows] == [py_normalize(v) for v in values]


DAY_TEXT = st.one_of(st.none(), st.text(alphabet="0123456789/", max_size=6),
                     st.builds(lambda m, d: f"{m}/{d}", st.integers(0, 13), st.integers(0, 32)))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.tuples(st.sampled_from(["2024", "2025", "25", None, "20x5"]), DAY_TEXT),
                       min_size=1, max_size=60))
def test_survey_day_matches_python(spark, values):
    df = spark.createDataFrame(values, "y string, r string")
    got = [r[0] for r in df.select(parse_survey_day("y", "r")).collect()]
    assert got == [py_survey_day(y, r) for y, r in values]


MARKET_TEXT = st.text(alphabet=["A", "B", "-", " ", "\t", "유", "통", "점", "생", "협"], max_size=8)


def py_market_category(name):
    if name is None:
        return None
    if "-" not in name:
        return name
    parts = name.split("-")
    return parts[1].strip(WS)


def py_channel(name):
    return "유통" if name.endswith("-유통") else "전통"


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(MARKET_TEXT, min_size=1, max_size=60))
def test_outlet_and_channel_rules_match_python(spark, values):
    from pricelake.functions import channel_type, market_category

    df = spark.createDataFrame([(v,) for v in values], "x string")
    rows = df.select(market_category("x"), channel_type("x")).collect()
    assert [r[0] for r in rows] == [py_market_category(v) for v in values]
    assert [r[1] for r in rows] == [py_channel(v) for v in values]
