"""Column expressions used across the warehouse and KPI jobs.

Everything here returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for a NULL part of a surrogate key before hashing, so
# that keys stay stable and comparable with the warehouse's published keys.
NULL_KEY_TOKEN = "_dbt_utils_surrogate_key_null_"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: str | Column) -> Column:
    """Hex MD5 of the parts cast to text and joined by ``-``.

    A NULL part is replaced by ``NULL_KEY_TOKEN`` first, because
    ``concat_ws`` would otherwise skip it and make distinct inputs collide.
    Dates render as ``YYYY-MM-DD``.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_TOKEN)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def key_bytes(key: str | Column) -> Column:
    """The bytes that a hex key stands for: half as long to shuffle, and equal when the keys are."""
    return F.unhex(_col(key))


def month_diff(end: str | Column, start: str | Column) -> Column:
    """Month boundaries crossed from ``start`` to ``end``, as a long.

    Jan 31 to Feb 1 is one month and Jan 1 to Jan 31 is zero; the result is
    negative when ``end`` precedes ``start`` and NULL when either is NULL.
    """
    e, s = _col(end), _col(start)
    return ((F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)).cast("long")


def count_when(cond: Column) -> Column:
    """Rows where ``cond`` is true; NULL conditions count as false."""
    return F.count_if(cond)


def category_counts(col: str, values: Iterable[str], name: str) -> list[Column]:
    """One count per value of a fixed domain, named ``name.format(value)``.

    Values compare exactly; rows with any other value count nowhere.
    """
    return [count_when(F.col(col) == F.lit(v)).alias(name.format(v)) for v in values]


def joined_distinct(col: str | Column, sep: str = ", ") -> Column:
    """Distinct non-NULL values joined by ``sep`` in ascending order.

    NULL when the group has no non-NULL value; an empty string is a value of
    its own. Uses ``collect_set``, which combines map-side before the shuffle.
    """
    values = F.array_sort(F.collect_set(_col(col)))
    return F.when(F.size(values) > 0, F.array_join(values, sep))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or either is NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
