"""Reusable DataFrame operators: dedupe, as-of lookup, quality checks, ranking."""

from ordergrain.operators.asof import as_of_join, resolve_versions
from ordergrain.operators.dedup import latest_per_key, newest_first
from ordergrain.operators.enrich import (
    count_rejects,
    enrich_with_customers,
    enrich_with_products,
    lookup_join,
    stamp_processing_time,
)
from ordergrain.operators.quality import (
    any_null,
    drop_rejects,
    null_key_rows,
)

__all__ = [
    "any_null", "as_of_join", "count_rejects", "enrich_with_customers", "enrich_with_products",
    "lookup_join", "stamp_processing_time", "drop_rejects",
    "latest_per_key", "newest_first", "null_key_rows", "resolve_versions",
]
