"""Column builders shared by the jobs; all are JVM-side expressions."""

from revlake.functions.columns import (
    NULL_KEY_TOKEN,
    category_counts,
    count_when,
    joined_distinct,
    key_bytes,
    month_diff,
    safe_ratio,
    surrogate_key,
)

__all__ = [
    "NULL_KEY_TOKEN", "category_counts", "count_when", "joined_distinct", "key_bytes",
    "month_diff", "safe_ratio", "surrogate_key",
]
