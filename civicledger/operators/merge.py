"""Merging a freshly built table into a stored one.

Parquet has no MERGE, so a merge is a full outer join on the key that labels
each row insert, update, unchanged or kept; the caller writes the result as a
new snapshot. Values are compared null-safely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType


def _same(a: Column, b: Column, dtype: DataType) -> Column:
    """Null-safe equality; maps compare by their sorted entries."""
    if isinstance(dtype, MapType):
        a, b = F.array_sort(F.map_entries(a)), F.array_sort(F.map_entries(b))
    return a.eqNullSafe(b)


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    compare: Sequence[str] | None = None,
    drop_unmatched_target: Column | None = None,
) -> DataFrame:
    """Merge `source` into `target` on `keys`.

    Every key of either side gives one row carrying the source values when the
    key is in the source, else the target values. `action` is insert (source
    only), update (both, some compared column differs), unchanged (both, equal)
    or kept (target only). `drop_unmatched_target`, evaluated on the output
    columns (the target's values for target-only rows), removes target-only
    rows instead of keeping them.
    """
    values = [c for c in source.columns if c not in keys]
    compare = list(compare) if compare is not None else values
    t = target.select(*keys, *(F.col(c).alias(f"__t_{c}") for c in target.columns if c not in keys), F.lit(True).alias("__in_t"))
    s = source.select(*keys, *(F.col(c).alias(f"__s_{c}") for c in values), F.lit(True).alias("__in_s"))
    joined = t.join(s, list(keys), "full_outer")
    in_s = F.coalesce(F.col("__in_s"), F.lit(False))
    in_t = F.coalesce(F.col("__in_t"), F.lit(False))
    types = {f.name: f.dataType for f in source.schema.fields}
    differs = F.lit(False)
    for c in compare:
        differs = differs | ~_same(F.col(f"__s_{c}"), F.col(f"__t_{c}"), types[c])
    action = (
        F.when(in_s & ~in_t, "insert")
        .when(in_s & in_t & differs, "update")
        .when(in_s & in_t, "unchanged")
        .otherwise("kept")
    )
    out = joined.select(
        *keys,
        *(F.when(in_s, F.col(f"__s_{c}")).otherwise(F.col(f"__t_{c}")).alias(c) for c in values),
        action.alias("action"),
    )
    if drop_unmatched_target is not None:
        out = out.where((F.col("action") != "kept") | ~drop_unmatched_target)
    return out.select(*keys, *values, "action")
