"""Reusable DataFrame operators (filters, projections, joins, dedup,
aggregations, ordering and set operations)."""

from carelake.operators.summaries import (
    count_by,
    mean_by,
    null_profile,
    null_profile_long,
    profile_table,
    rate_by,
    repeated_keys,
    row_count,
    word_count,
)
from carelake.operators.tables import (
    add_constants,
    dedup_by_key,
    derive_columns,
    drop_columns,
    drop_empty_rows,
    filter_numeric_code,
    filter_ordered,
    filter_ordered_or_open,
    filter_range,
    flatten_fields,
    keep_first_by_key,
    lookup_join,
    next_within_key,
    numeric_code_pattern,
    preview,
    rename_columns,
    repartition_rows,
    replicate_rows,
    require_columns,
    select_columns,
    sort_desc,
    top_k,
    union_all,
    union_by_name,
)

__all__ = [
    "add_constants", "count_by", "dedup_by_key", "derive_columns",
    "drop_columns", "drop_empty_rows", "filter_numeric_code", "filter_ordered",
    "filter_ordered_or_open", "filter_range", "flatten_fields",
    "keep_first_by_key", "lookup_join", "mean_by", "next_within_key", "null_profile",
    "null_profile_long", "numeric_code_pattern", "preview", "profile_table",
    "rate_by", "rename_columns", "repartition_rows", "repeated_keys",
    "replicate_rows", "require_columns", "row_count", "select_columns",
    "sort_desc", "top_k", "union_all", "union_by_name", "word_count",
]
