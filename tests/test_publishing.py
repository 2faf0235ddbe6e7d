"""Publishing of checked marts, and partition lists of registered tables."""

from __future__ import annotations

import os
import uuid

import pytest

from pricelake.plans import jobs, quality
from pricelake.sources import catalog
from pricelake.sources.tables import TableFolder
from tests.conftest import table_dir


def test_a_failing_mart_keeps_its_earlier_copy(spark, scratch_dir):
    t = TableFolder(spark, table_dir("sf0.01"))

    def publish(points, run):
        return jobs.publish_checked_marts(
            t.region_prices, points, t.season_calendar, t.market_prices, t.eco_prices,
            f"{scratch_dir}/{run}", f"{scratch_dir}/published", built_at=run, fail_on_check=True)

    first = publish(t.region_points.fillna(1.0), "first")
    assert len(first) == 7 and all(ok for *_, ok in first)
    seasonal = f"{scratch_dir}/published/seasonal_region_prices"
    before = sorted(os.listdir(seasonal))
    # One region has no coordinates, which the seasonal mart promises.
    with pytest.raises(quality.QualityCheckFailed, match="seasonal_region_prices"):
        publish(t.region_points, "second")
    assert sorted(os.listdir(seasonal)) == before
    stats = spark.read.parquet(f"{scratch_dir}/published/channel_daily_stats")
    assert [r.created_at for r in stats.select("created_at").distinct().collect()] == ["second"]


def test_partition_sync_leaves_the_table_as_it_is(spark, scratch_dir):
    database = f"sync_{uuid.uuid4().hex[:8]}"
    path = f"{scratch_dir}/t"
    spark.createDataFrame([(1, 2024), (2, 2024), (3, 2025)], "x int, year int").write.partitionBy("year").parquet(path)
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch_dir}/database'")
    spark.sql(f"CREATE TABLE {database}.t (x int, year int) USING parquet PARTITIONED BY (year) LOCATION '{path}' "
              "COMMENT 'kept' TBLPROPERTIES ('owner_team' = 'prices')")
    for year in (2023, 2024):
        spark.sql(f"ALTER TABLE {database}.t ADD PARTITION (year = {year})")
    os.rmdir(f"{path}/year=2023")

    def sync(mode):
        return sorted(tuple(r)[1:] for r in catalog.sync_partitions(spark, database, "t", mode).collect())

    assert sync("add") == [(2023, "kept", 0), (2024, "kept", 2), (2025, "added", 1)]
    assert sync("full") == [(2023, "dropped", 0), (2024, "kept", 2), (2025, "kept", 1)]
    assert sync("full") == [(2024, "kept", 2), (2025, "kept", 1)]
    about = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {database}.t").collect()}
    assert about["Comment"] == "kept" and "owner_team=prices" in about["Table Properties"]
    with pytest.raises(ValueError):
        sync("drop")
