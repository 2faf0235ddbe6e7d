"""Stored statistics equal those computed from scratch."""

from __future__ import annotations

import pytest

from pricelake import schemas
from pricelake.plans import gold, reports
from pricelake.plans.stored_statistics import DailyStatistics, chosen, filter_choices
from pricelake.sources import sinks
from pricelake.sources.versions import VersionedTable, merge_rows
from tests.compare import rows_of
from tests.conftest import table_dir
from tests.test_history_and_orders import market, table


def same(a, b):
    assert rows_of(map(tuple, a.collect())) == rows_of(map(tuple, b.select(*a.columns).collect())) != []


@pytest.mark.parametrize("by", ["channel", "region"])
def test_only_changed_days_are_computed(spark, scratch_dir, by):
    full = gold.channel_daily_stats if by == "channel" else gold.region_daily_stats
    prices = VersionedTable(spark, f"{scratch_dir}/prices", schemas.MARKET_PRICES)
    given = spark.read.parquet(f"{table_dir('odd')}/market_prices.parquet")
    prices.replace(given)
    stats = DailyStatistics(prices, f"{scratch_dir}/stats", by)
    assert len(stats.refresh()) == len(prices.index()) and stats.refresh() == []
    same(stats.read("t"), full(prices.read(), "t"))

    day = given.agg({"res_dt": "max"}).first()[0]
    new = sinks.stage(table(spark, schemas.MARKET_PRICES, [{**market(day, "m", 7.0), "country_nm": "서울"}]), f"{scratch_dir}/new")
    held = [e for e in prices.index() if day in e.days]
    merge_rows(prices, new, ["res_dt"])
    assert {p[2] for p in stats.refresh()} == {e.dt for e in held} | {day.year * 10000 + day.month * 100 + day.day}
    same(stats.read("t"), full(prices.read(), "t"))


def test_every_filter_choice_equals_the_direct_report(spark, scratch_dir):
    root = table_dir("sf0.001")
    prices, points = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("market_prices", "region_points"))
    channel, region = (sinks.stage(f(prices), f"{scratch_dir}/{n}") for n, f in (
        ("c", gold.channel_daily_stats), ("r", gold.region_daily_stats)))
    day, category = channel.agg({"res_dt": "max", "category_nm": "max"}).first()
    choices = {by: sinks.stage(filter_choices(daily, by), f"{scratch_dir}/{by}") for by, daily in
               (("channel", channel), ("region", region))}
    for choice in ((None, None), (day, "전체"), (None, category), (day, category)):
        c, r = (chosen(choices[by], *choice) for by in ("channel", "region"))
        same(reports.channel_stats(c), reports.channel_stats(channel, *choice))
        same(reports.channel_comparison(c), reports.channel_comparison(channel, *choice))
        same(reports.region_stats(r), reports.region_stats(region, *choice))
        same(reports.region_comparison(r, points), reports.region_comparison(region, points, *choice))
