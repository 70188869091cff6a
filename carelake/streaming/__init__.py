"""Structured Streaming jobs over arriving lab and admission deliveries."""

from carelake.streaming.admissions import (
    admissions_upsert_stream,
    merge_admissions,
    read_current,
)
from carelake.streaming.labs import (
    cleanse_lab_stream,
    lab_hourly_counts_stream,
    lab_item_counts_stream,
    read_hourly_counts,
    raw_stream,
)

__all__ = [
    "admissions_upsert_stream", "cleanse_lab_stream", "lab_hourly_counts_stream",
    "lab_item_counts_stream", "merge_admissions", "raw_stream", "read_current", "read_hourly_counts",
]
