"""Table operators: cleaning rules, surrogate keys, lookups, exact percentiles and top-k."""

from starmart.operators.cleaning import (
    add_sale_attributes,
    area_ok,
    clean_transactions,
    dedupe_dispositions,
    drop_non_positive_price,
    drop_residential_without_area,
    first_per_key,
    price_ok,
)
from starmart.operators.keys import assign_dense_key, bounded_broadcast, lookup
from starmart.operators.quantiles import exact_median, exact_percentiles
from starmart.operators.ranking import top_k, top_k_per_group

__all__ = [
    "add_sale_attributes",
    "area_ok",
    "assign_dense_key",
    "bounded_broadcast",
    "clean_transactions",
    "dedupe_dispositions",
    "drop_non_positive_price",
    "drop_residential_without_area",
    "exact_median",
    "exact_percentiles",
    "first_per_key",
    "lookup",
    "price_ok",
    "top_k",
    "top_k_per_group",
]
