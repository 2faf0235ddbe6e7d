"""Marts, reports and checks on small rows built by the tests."""

from __future__ import annotations

import datetime as dt

from pricelake.plans import gold, quality, reports

DAY = dt.date(2025, 1, 6)


def snapshot(spark, rows):
    """Comparison rows: (product_no, country_cd, dir_tp, dir_pct)."""
    full = [(p, "c", "i", f"k{p}", "u", cc, f"n{cc}", DAY, 20250106, "b", 10.0, "p", 9.0, tp, pct,
             "m", 8.0, "y", 7.0) for p, cc, tp, pct in rows]
    cols = ("product_no long, category_nm string, item_nm string, kind_nm string, "
            "product_cls_unit string, country_cd string, country_nm string, res_dt date, dt int, "
            "base_dt string, base_pr double, prev_1d_dt string, prev_1d_pr double, "
            "prev_1d_dir_tp string, prev_1d_dir_pct double, prev_1m_dt string, prev_1m_pr double, "
            "prev_1y_dt string, prev_1y_pr double")
    return spark.createDataFrame(full, cols)


def test_rise_ties_break_on_product_and_nulls_last(spark):
    comp = snapshot(spark, [(4, "A", "1", 5.0), (2, "A", "1", 5.0), (3, "A", "1", 5.0),
                            (1, "A", "1", 5.0), (9, "A", "1", None), (5, "B", "1", None),
                            (6, "B", "0", 50.0)])
    got = sorted((r.country_cd, r.ranking, r.kind_nm) for r in gold.price_rise_top3(comp).collect())
    assert got == [("A", 1, "k1"), ("A", 2, "k2"), ("A", 3, "k3"), ("B", 1, "k5")]
    drop = gold.price_drop_top3(comp).collect()
    assert [(r.country_cd, r.ranking) for r in drop] == [("B", 1)]


def channel_daily(spark, rows):
    """Daily channel rows: (item, kind, channel, avg_price, record_count)."""
    full = [(DAY, 2025, 1, 2, "월요일", False, ch, "cat", i, k, "상품", p, p, p, n, n, "t")
            for i, k, ch, p, n in rows]
    cols = ("res_dt date, year int, month int, week_of_year int, weekday_nm string, "
            "weekend_yn boolean, channel_type string, category_nm string, item_nm string, "
            "kind_nm string, rank_nm string, avg_price double, min_price double, max_price double, "
            "record_count long, market_count long, created_at string")
    return spark.createDataFrame(full, cols)


def test_channel_comparison_is_a_mean_of_daily_means(spark):
    daily = channel_daily(spark, [("a", "x", "유통", 100.0, 1), ("a", "x", "유통", 200.0, 9),
                                  ("a", "x", "전통", 150.4, 3), ("b", "y", "유통", 10.0, 1)])
    rows = [tuple(r) for r in reports.channel_comparison(daily).collect()]
    assert rows == [("a", "x", 150, 150, 0, 10, 3)]
    assert reports.retail_cheaper_top3(daily).count() == 0
    assert reports.traditional_cheaper_top3(daily).count() == 0
    summary = reports.channel_summary(daily).first()
    assert (summary.mean_retail_price, summary.mean_price_gap) == (150.0, 0.0)


def test_cheaper_lists_and_gaps_order(spark):
    daily = channel_daily(spark, [("a", "x", "유통", 100.0, 1), ("a", "x", "전통", 130.0, 1),
                                  ("b", "y", "유통", 200.0, 1), ("b", "y", "전통", 150.0, 1),
                                  ("c", "z", "유통", 90.0, 1), ("c", "z", "전통", 100.0, 1)])
    retail = [(r.item_nm, r.saving, r.position) for r in reports.retail_cheaper_top3(daily).collect()]
    assert retail == [("a", 30, 1), ("c", 10, 2)]
    trad = [(r.item_nm, r.saving, r.position) for r in reports.traditional_cheaper_top3(daily).collect()]
    assert trad == [("b", 50, 1)]
    gaps = [(r.item_nm, r.position) for r in reports.largest_channel_gaps(daily).orderBy("position").collect()]
    assert gaps == [("b", 1), ("a", 2), ("c", 3)]
    assert reports.largest_channel_gaps(daily, n=2).count() == 2


def test_region_comparison_counts_unrequested_regions(spark):
    rows = [(DAY, 2025, 1, 2, "월요일", False, cd, nm, "cat", "a", "x", "상품", p, p, p, 1, 1, "t")
            for cd, nm, p in [("1", "서울", 100.0), ("2", "기타시", 120.0)]]
    daily = spark.createDataFrame(rows, (
        "res_dt date, year int, month int, week_of_year int, weekday_nm string, weekend_yn boolean, "
        "country_cd string, country_nm string, category_nm string, item_nm string, kind_nm string, "
        "rank_nm string, avg_price double, min_price double, max_price double, record_count long, "
        "market_count long, created_at string"))
    points = spark.createDataFrame([("1", "서울", 37.5, 127.0, True)],
                                   "country_cd string, country_nm string, latitude double, "
                                   "longitude double, wholesale_yn boolean")
    got = [tuple(r) for r in reports.region_comparison(daily, points).collect()]
    assert got == [("a", "x", "서울", 100.0)]


def test_price_bands(spark):
    stats = spark.createDataFrame(
        [(f"r{i}", "a", "x", p, p, p, 1) for i, p in enumerate([0, 33, 67, 100])]
        + [(f"r{i}", "b", "y", 5, 5, 5, 1) for i in range(2)] + [("r9", "c", "z", None, None, None, 1)],
        "country_nm string, item_nm string, kind_nm string, avg_price long, min_price long, "
        "max_price long, total_records long")
    points = spark.createDataFrame([(f"c{i}", f"r{i}", 1.0, 2.0, False) for i in range(10)],
                                   "country_cd string, country_nm string, latitude double, "
                                   "longitude double, wholesale_yn boolean")
    got = {(r.item_nm, r.country_nm): (r.band, r.weight)
           for r in reports.region_price_bands(stats, points).collect()}
    assert [got[("a", f"r{i}")][0] for i in range(4)] == ["green", "orange", "red", "red"]
    assert got[("a", "r3")][1] == 27.0 and got[("a", "r0")][1] == 12.0
    assert got[("b", "r0")] == ("green", 27.0)
    assert got[("c", "r9")] == ("gray", None)


def test_not_empty_check_fails_only_when_empty(spark):
    full = spark.range(3)
    empty = spark.range(0)
    got = [r.mart_name for r in quality.mart_not_empty_check({"full": full, "empty": empty}).collect()]
    assert got == ["empty"]


def test_eco_pivot_spread_agrees_with_top5(spark):
    from pricelake.plans import from_folder
    from tests.conftest import table_dir
    root = table_dir("sf0.01")
    pivot = {(r.item_cd, r.item_nm): r.spread for r in from_folder.eco_price_pivot(spark, root).collect()}
    top = from_folder.eco_spread_top5(spark, root).collect()
    assert top and all(abs(pivot[(r.item_cd, r.item_nm)] - r.spread) < 1e-6 for r in top)
    assert sorted(pivot.values(), reverse=True)[:len(top)] == [r.spread for r in top]


def test_daily_statistics_move_price_rows_once(spark):
    from pricelake import schemas

    stats = gold.channel_daily_stats(spark.createDataFrame([], schemas.MARKET_PRICES).repartition(2))
    plan = stats._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_daily_statistics_keep_their_partitions_small(spark):
    """Partitions merged by compressed size would take many times that in memory."""
    from pricelake import schemas

    stats = gold.channel_daily_stats(spark.createDataFrame([], schemas.MARKET_PRICES).repartition(2))
    plan = stats._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and "REPARTITION_BY_COL" not in plan
