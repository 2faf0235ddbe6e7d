"""Physical plans: the properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from pricelake import schemas
from pricelake.plans import from_folder, gold
from pricelake.sources import sinks
from tests.conftest import table_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["price_rise_top3", "silver_market_prices",
                                  "latest_raw_documents"])
def test_per_key_limits_run_before_the_shuffle(spark, name):
    plan = executed_plan(getattr(from_folder, name)(spark, table_dir("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("name", ["silver_market_prices", "silver_category_prices",
                                  "seasonal_region_prices", "region_price_bands"])
def test_dimensions_are_broadcast(spark, name):
    plan = executed_plan(getattr(from_folder, name)(spark, table_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("name", ["channel_daily_stats", "silver_market_prices",
                                  "silver_region_prices", "validate_market_response",
                                  "region_comparison", "largest_channel_gaps"])
def test_no_python_in_transforms(spark, name):
    plan = executed_plan(getattr(from_folder, name)(spark, table_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_newest_snapshot_prunes_partitions(spark, scratch_dir):
    source = spark.read.schema(schemas.REGION_PRICES).parquet(f"{table_dir('sf0.01')}/region_prices.parquet")
    sinks.write_days(source, f"{scratch_dir}/region_prices", ["dt"])
    table = spark.read.parquet(f"{scratch_dir}/region_prices")
    plan = executed_plan(gold.latest_price_comparison(table))
    assert "PartitionFilters: [isnotnull(dt" in plan and "dt#" in plan and "subquery" in plan.lower()


def test_market_scan_reads_only_needed_columns(spark):
    df = from_folder.channel_daily_stats(spark, table_dir("sf0.01"))
    plan = executed_plan(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "product_no" not in scan and "kind_cd" not in scan and "price" in scan


def test_checks_read_prices_without_grouping_them(spark):
    plan = from_folder.mart_not_empty_check(spark, table_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("market_nm") and "avg(price" not in plan and "count(distinct" not in plan
    report = from_folder.gold_quality_report(spark, table_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert report.count("region_prices.parquet") <= 4
