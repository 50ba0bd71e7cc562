"""Column expressions used by the reconciliation operators; all are built-in Spark expressions."""

from reconcile.functions.text import (
    canonical_decimal,
    fill,
    is_blank,
    is_missing_text,
    is_plain_decimal,
    timestamp_sort_key,
    strip_ws,
)

__all__ = [
    "canonical_decimal",
    "fill",
    "is_blank",
    "is_missing_text",
    "is_plain_decimal",
    "timestamp_sort_key",
    "strip_ws",
]
