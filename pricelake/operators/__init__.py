"""Generic DataFrame operators used by the domain jobs."""

from pricelake.operators.joins import bounded_broadcast, label_codes
from pricelake.operators.ordering import number_rows, top_n_per_group
from pricelake.operators.relational import (
    filter_day_category, filter_region, latest_per_key, latest_rows, replace_days, union_batches,
)

__all__ = [
    "bounded_broadcast", "label_codes", "number_rows", "top_n_per_group",
    "filter_day_category", "filter_region", "latest_per_key", "latest_rows", "replace_days",
    "union_batches",
]
