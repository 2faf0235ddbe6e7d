"""Column expressions.  Each returns a native Spark ``Column`` (JVM side, codegen)."""

from pricelake.functions.calendar import (
    add_calendar_columns, add_partition_columns, month_of_yyyymmdd, parse_survey_day,
    yyyymmdd,
)
from pricelake.functions.display import price_change_text, product_label, whole_price_text
from pricelake.functions.prices import clean_price, normalize_price, plain_number, round_whole
from pricelake.functions.text import (
    channel_type, blank_region_to_all, market_category, pad_code, split_product_name,
    trim_text, trim_ws,
)

__all__ = [
    "add_calendar_columns", "add_partition_columns", "month_of_yyyymmdd", "parse_survey_day",
    "yyyymmdd", "price_change_text", "product_label", "whole_price_text", "clean_price",
    "normalize_price", "plain_number", "round_whole", "channel_type", "blank_region_to_all",
    "market_category", "pad_code", "split_product_name", "trim_text", "trim_ws",
]
