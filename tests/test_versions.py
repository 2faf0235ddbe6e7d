"""Versioned tables: merges open few partitions, and an interrupted write changes nothing."""

from __future__ import annotations

import datetime as dt

import pytest

from pricelake import schemas
from pricelake.sources import sinks
from pricelake.sources.versions import DayFolder, VersionedTable, merge_rows
from tests.test_history_and_orders import market, table


def rows_of(df):
    return sorted((str(r.res_dt), r.dt, r.market_nm, r.price) for r in df.collect())


def days(*numbers):
    return [dt.date(2025, 1, n) for n in numbers]


def test_merge_opens_only_partitions_that_hold_the_day(spark, scratch_dir):
    prices = VersionedTable(spark, f"{scratch_dir}/prices", schemas.MARKET_PRICES)
    assert prices.read().count() == 0 and prices.versions() == []
    late = {**market(days(3)[0], "late"), "dt": 20250113}  # filed ten days after its own day
    prices.replace(table(spark, schemas.MARKET_PRICES, [*(market(d, "old") for d in days(*range(1, 21))), late]))
    new = sinks.stage(table(spark, schemas.MARKET_PRICES, [market(days(3)[0], "new", 2.0)]), f"{scratch_dir}/new")
    held, partitions = prices.holding(days(3))
    assert sorted(partitions) == [(2025, 1, 20250103), (2025, 1, 20250113)]
    assert len(held.inputFiles()) == 2

    for version in (2, 3):  # the second merge changes nothing
        merge_rows(prices, new, ["res_dt"])
        assert prices.versions()[-1] == version
        got = rows_of(prices.read())
        assert len(got) == 20 and [r for r in got if r[0] == "2025-01-03"] == [("2025-01-03", 20250103, "new", 2.0)]
    assert {e.version for e in prices.index() if e.dt not in (20250103, 20250113)} == {1}
    assert prices.read(1).count() == 21
    merge_rows(prices, new.limit(0), ["res_dt"])
    assert prices.versions() == [1, 2, 3]


def test_merge_into_a_plain_folder(spark, scratch_dir):
    prices = DayFolder(spark, f"{scratch_dir}/prices", schemas.MARKET_PRICES)
    stale = {**market(days(3)[0], "stale"), "dt": 20250113}
    prices.replace(table(spark, schemas.MARKET_PRICES, [market(days(3)[0], "old"), market(days(4)[0], "old"), stale]))
    new = sinks.stage(table(spark, schemas.MARKET_PRICES, [market(days(3)[0], "new")]), f"{scratch_dir}/new")
    for _ in range(2):
        merge_rows(prices, new, ["res_dt"])
        assert [r[1:3] for r in rows_of(prices.read())] == [(20250103, "new"), (20250104, "old")]


def test_partition_that_loses_all_rows_is_gone(spark, scratch_dir):
    prices = VersionedTable(spark, f"{scratch_dir}/prices", schemas.MARKET_PRICES)
    stale = {**market(days(1)[0], "stale"), "dt": 20250111}
    prices.replace(table(spark, schemas.MARKET_PRICES, [stale]))
    new = sinks.stage(table(spark, schemas.MARKET_PRICES, [market(days(1)[0], "new")]), f"{scratch_dir}/new")
    merge_rows(prices, new, ["res_dt"])
    assert [e.dt for e in prices.index()] == [20250101] and prices.read().count() == 1


def test_interrupted_write_leaves_the_old_version(spark, scratch_dir):
    root = f"{scratch_dir}/prices"
    prices = VersionedTable(spark, root, schemas.MARKET_PRICES)
    prices.replace(table(spark, schemas.MARKET_PRICES, [market(days(1)[0], "old")]))
    # What a run leaves that stops while it writes rows, and one that stops while it writes the index.
    table(spark, schemas.MARKET_PRICES, [market(days(1)[0], "half")]).write.parquet(f"{root}/rows/version=2/year=2025")
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/index/3")
    assert prices.versions() == [1] and rows_of(prices.read())[0][2] == "old"
    with pytest.raises(ValueError, match="no version 3"):
        prices.read(3)
    assert prices.replace(table(spark, schemas.MARKET_PRICES, [market(days(1)[0], "new")])) == 4
    assert [r[2] for r in rows_of(prices.read())] == ["new"]


def test_undated_rows_and_text_days(spark, scratch_dir):
    eco = VersionedTable(spark, f"{scratch_dir}/eco", schemas.ECO_PRICES, ("year", "month"))
    rows = [{"res_dt": "2025-01-03", "year": 2025, "month": 1, "item_nm": "a"}, {"res_dt": "never", "item_nm": "b"}]
    eco.replace(table(spark, schemas.ECO_PRICES, rows))
    new = sinks.stage(table(spark, schemas.ECO_PRICES, [{**rows[1], "item_nm": "c"}]), f"{scratch_dir}/new")
    merge_rows(eco, new, ["res_dt"])
    assert sorted((r.res_dt, r.month, r.item_nm) for r in eco.read().collect()) == [("2025-01-03", 1, "a"), ("never", None, "c")]
