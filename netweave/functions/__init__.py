"""Column expressions shared by the operators."""

from netweave.functions.columns import (
    calendar_day,
    hash_keep,
    is_clean_edge,
    is_present,
    parse_event_time,
    salt_bucket,
    unit_hash,
    valid_event_time_text,
)

__all__ = [
    "calendar_day",
    "hash_keep",
    "is_clean_edge",
    "is_present",
    "parse_event_time",
    "salt_bucket",
    "unit_hash",
    "valid_event_time_text",
]
