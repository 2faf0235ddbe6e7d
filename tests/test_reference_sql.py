"""Each query over the test tables equals its reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from pricelake.plans import (
    collect, from_folder, gold, history, price_levels, products, quality, raw, recollect, rejected, reports, silver,
    stored_statistics)
from tests.compare import assert_same_rows
from tests.conftest import duck_for, table_dir

CASES = {
    "channel_filter_choices": stored_statistics.CHANNEL_FILTER_CHOICES_SQL,
    "repair_market_history": history.REPAIR_MARKET_HISTORY_SQL,
    "product_label_history": products.PRODUCT_LABEL_HISTORY_SQL,
    "labelled_market_prices": products.LABELLED_MARKET_PRICES_SQL,
    "audit_product_catalog": products.audit_product_catalog_sql(silver.REGION_PRICE_ROUTES_SQL),
    "compare_price_feeds": price_levels.COMPARE_PRICE_FEEDS_SQL,
    "category_price_index": price_levels.CATEGORY_PRICE_INDEX_SQL,
    "market_price_levels": price_levels.MARKET_PRICE_LEVELS_SQL,
    "rejected_market_entries": rejected.REJECTED_MARKET_ENTRIES_SQL,
    "latest_price_comparison": gold.LATEST_PRICE_COMPARISON_SQL,
    "price_rise_top3": gold.PRICE_RISE_TOP3_SQL,
    "price_drop_top3": gold.PRICE_DROP_TOP3_SQL,
    "seasonal_region_prices": gold.SEASONAL_REGION_PRICES_SQL,
    "channel_daily_stats": gold.CHANNEL_DAILY_STATS_SQL,
    "region_daily_stats": gold.REGION_DAILY_STATS_SQL,
    "eco_with_market_category": gold.ECO_WITH_MARKET_CATEGORY_SQL,
    "eco_category_stats": gold.ECO_CATEGORY_STATS_SQL,
    "channel_stats": reports.CHANNEL_STATS_SQL,
    "channel_comparison": reports.CHANNEL_COMPARISON_SQL,
    "largest_channel_gaps": reports.LARGEST_CHANNEL_GAPS_SQL,
    "retail_cheaper_top3": reports.RETAIL_CHEAPER_TOP3_SQL,
    "traditional_cheaper_top3": reports.TRADITIONAL_CHEAPER_TOP3_SQL,
    "channel_summary": reports.CHANNEL_SUMMARY_SQL,
    "eco_latest_statistics": reports.ECO_LATEST_STATISTICS_SQL,
    "eco_summary": reports.ECO_SUMMARY_SQL,
    "eco_spread_top5": reports.ECO_SPREAD_TOP5_SQL,
    "eco_price_pivot": reports.ECO_PRICE_PIVOT_SQL,
    "eco_outlet_breakdown": reports.ECO_OUTLET_BREAKDOWN_SQL,
    "region_movers": reports.REGION_MOVERS_SQL,
    "price_card_labels": reports.PRICE_CARD_LABELS_SQL,
    "region_list": reports.REGION_LIST_SQL,
    "region_stats": reports.REGION_STATS_SQL,
    "region_comparison": reports.REGION_COMPARISON_SQL,
    "item_region_prices": reports.ITEM_REGION_PRICES_SQL,
    "region_price_bands": reports.REGION_PRICE_BANDS_SQL,
    "mart_not_null_check": quality.MART_NOT_NULL_CHECK_SQL,
    "top3_unique_rank_check": quality.TOP3_UNIQUE_RANK_CHECK_SQL,
    "season_month_check": quality.SEASON_MONTH_CHECK_SQL,
    "mart_not_empty_check": quality.MART_NOT_EMPTY_CHECK_SQL,
    "latest_count_check": quality.LATEST_COUNT_CHECK_SQL,
    "gold_quality_report": quality.GOLD_QUALITY_REPORT_SQL,
    "validate_market_response": raw.VALIDATE_MARKET_RESPONSE_SQL,
    "validate_region_response": raw.VALIDATE_REGION_RESPONSE_SQL,
    "validate_category_response": raw.VALIDATE_CATEGORY_RESPONSE_SQL,
    "response_metadata": raw.RESPONSE_METADATA_SQL,
    "raw_object_key": raw.RAW_OBJECT_KEY_SQL,
    "landing_audit": raw.LANDING_AUDIT_SQL,
    "latest_raw_documents": raw.LATEST_RAW_DOCUMENTS_SQL,
    "silver_market_prices": silver.SILVER_MARKET_PRICES_SQL,
    "silver_category_prices": silver.SILVER_CATEGORY_PRICES_SQL,
    "conform_product_dimension": silver.CONFORM_PRODUCT_DIMENSION_SQL,
    "silver_region_prices": silver.SILVER_REGION_PRICES_SQL,
    "region_price_routes": silver.REGION_PRICE_ROUTES_SQL,
    "upsert_market_prices": silver.UPSERT_MARKET_PRICES_SQL,
    "channel_daily_stats_refreshed": silver.CHANNEL_DAILY_STATS_REFRESHED_SQL,
    "movers_from_raw": silver.MOVERS_FROM_RAW_SQL,
    "split_market_backfill": raw.SPLIT_MARKET_BACKFILL_SQL,
    "item_record_counts": reports.ITEM_RECORD_COUNTS_SQL,
    "category_request_grid": collect.CATEGORY_REQUEST_GRID_SQL,
    "region_request_grid": collect.REGION_REQUEST_GRID_SQL,
    "product_request_grid": collect.PRODUCT_REQUEST_GRID_SQL,
    "eco_request_grid": collect.ECO_REQUEST_GRID_SQL,
    "silver_partition_listing": from_folder.SILVER_PARTITION_LISTING_SQL,
    "gold_build": from_folder.GOLD_BUILD_SQL,
    "publish_checked_marts": from_folder.PUBLISH_CHECKED_MARTS_SQL,
    "recollection_plan": recollect.RECOLLECTION_PLAN_SQL,
    "market_price_changes": reports.MARKET_PRICE_CHANGES_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, folder, name):
    root = table_dir(folder)
    result = getattr(from_folder, name)(spark, root)
    assert_same_rows(result, duck_for(root).sql(CASES[name]))
