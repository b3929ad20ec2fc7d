"""Latest row per key, as a combinable aggregate rather than a window.

``max(struct(order..., payload...))`` picks the row with the greatest order
values; map tasks keep only their local winner per key before the shuffle,
so a key holding a large share of all rows costs one row per task. A window
with ``row_number`` would instead sort every row of that key in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   earliest: bool = False) -> DataFrame:
    """One row per ``keys``: the row with the greatest (or least) ``order``.

    Ties on ``order`` are broken by the remaining columns, in their order,
    so the choice is deterministic whatever order rows are read in. NULL
    order values rank below every value. Columns keep their order.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(f"_p{i}") for i, c in enumerate(rest)])
    pick = F.min(packed) if earliest else F.max(packed)
    agg = df.groupBy(*keys).agg(pick.alias("_w"))
    names = {c: f"_w._o{i}" for i, c in enumerate(order)}
    names.update({c: f"_w._p{i}" for i, c in enumerate(rest)})
    return agg.select(*[F.col(c) if c in keys else F.col(names[c]).alias(c)
                        for c in df.columns])
