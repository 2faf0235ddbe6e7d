"""Work folders come from the session's checkpoint setting."""

from __future__ import annotations

from pricelake.session import CHECKPOINT_CONF, checkpoint_root, work_folder


def test_work_folders_live_under_the_checkpoint_dir(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get(CHECKPOINT_CONF).rstrip("/")
    a, b = work_folder(spark, "gold"), work_folder(spark, "gold")
    assert a.startswith(root + "/gold-") and b.startswith(root + "/gold-") and a != b


def test_views_and_command_line(spark, capsys, scratch_dir):
    from pricelake.__main__ import main
    from pricelake.sources.tables import register_views
    from tests.conftest import table_dir

    names = register_views(spark, table_dir("sf0.001"))
    assert "market_prices" in names and "raw_store" not in names
    n = spark.sql("SELECT count(*) FROM market_prices WHERE price IS NOT NULL").first()[0]
    assert n > 0
    assert main(["export", "--tables", table_dir("sf0.001"), "--mart", "price_rise_top3",
                 "--out", f"{scratch_dir}/rise"]) == 0
    assert capsys.readouterr().out.strip().isdigit()


def test_tables_written_by_jobs_read_back(spark, scratch_dir):
    from pricelake.sources import sinks
    from pricelake.sources.tables import TableFolder
    from tests.conftest import table_dir

    src = TableFolder(spark, table_dir("sf0.001")).market_prices
    sinks.write_days(src, f"{scratch_dir}/market_prices")
    back = TableFolder(spark, scratch_dir).market_prices
    assert back.count() == src.count() and back.columns == src.columns
