"""Korean literals that occur as data values in the price feeds and marts.

They must be kept exactly as written: they are compared with feed values and
written into output columns.
"""

# Channel of a market survey row: large retailer vs. traditional market.
RETAIL_CHANNEL = "유통"
TRADITIONAL_CHANNEL = "전통"
# A market name ending in this suffix belongs to a large retailer.
RETAIL_SUFFIX = "-유통"

# Defaults when a code has no name: unclassified class/category, other region,
# and the name of the nationwide pseudo-region whose code is "all".
UNCLASSIFIED = "미분류"
OTHER_REGION = "기타"
NATIONWIDE = "전국"
NATIONWIDE_CODE = "all"

# Summary rows ("average", "normal year") that the market feed mixes into its
# per-market entries.
PSEUDO_REGIONS = ("평균", "평년")

# Category filter value meaning "all categories".
ALL_CATEGORIES = "전체"

# Weekday names Monday..Sunday, and the name used for an unknown date.
WEEKDAY_NAMES = ("월요일", "화요일", "수요일", "목요일", "금요일", "토요일", "일요일")
UNKNOWN_WEEKDAY = "알수없음"

# Arrows of the price mover cards.
RISE_ARROW = "▲"
DROP_ARROW = "▼"

# Retail and wholesale product classes.
RETAIL_CLASS = "01"
WHOLESALE_CLASS = "02"

# Category routes of the region feed: main categories, livestock, grocery.
MAIN_CATEGORIES = ("100", "200", "300", "400", "600")
LIVESTOCK_CATEGORY = "500"
GROCERY_CATEGORY = "800"

# Outlet-type bands of the region price map.
BAND_GREEN = "green"
BAND_ORANGE = "orange"
BAND_RED = "red"
BAND_GRAY = "gray"
