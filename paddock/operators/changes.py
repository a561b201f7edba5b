"""Row-level changes as DataFrame transforms: update, delete, upsert,
insert-only merge and an audited merge.

Parquet tables cannot be changed in place, so each change is a transform of
the table's rows; ``paddock.sinks`` stores the result by rewriting only the
partitions the change touched.  Semantics kept throughout:

* a NULL condition neither updates nor deletes;
* every assignment of an update reads the row's old values;
* keys compare with ``=``, so a NULL key never matches (callers reject them);
* target rows missing from the source survive every merge.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _holds(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Rows where ``cond`` holds get the assigned values (cast to the column's
    type); other rows, and rows where ``cond`` is NULL, are unchanged."""
    types = dict(df.dtypes)
    holds = _holds(cond)
    return df.select(
        *[
            F.when(holds, assignments[c].cast(types[c])).otherwise(F.col(c)).alias(c)
            if c in assignments
            else F.col(c)
            for c in df.columns
        ]
    )


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Rows where ``cond`` holds are removed; a NULL condition keeps the row."""
    return df.filter(~_holds(cond))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows replace target rows with the same key; new keys are added
    and target rows absent from the source stay.

    The target side is an anti join against the source's keys only, so the
    large side is read once and never compared column by column.
    """
    source = source.select(*target.columns)
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source)


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add source rows whose key is not stored; stored rows never change."""
    source = source.select(*target.columns)
    fresh = source.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(fresh)


class MergeKeyError(ValueError):
    """A merge source has a NULL key part or repeats a key."""


def check_merge_keys(source: DataFrame, keys: Sequence[str], what: str) -> None:
    """Raise before anything is written if a source key is NULL or repeated
    (a merge source may update each target row at most once).

    One aggregation with map-side partial counts, so a hot key costs no more
    than any other; only one flag row reaches the driver.
    """
    null_key = F.greatest(*[F.col(k).isNull().cast("int") for k in keys]) if len(keys) > 1 else F.col(
        keys[0]
    ).isNull().cast("int")
    per_key = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    flags = per_key.agg(
        F.max(null_key).alias("null_key"), F.max((F.col("_n") > 1).cast("int")).alias("repeated")
    ).first()
    if flags is not None and flags.null_key:
        raise MergeKeyError(f"{what}: NULL in merge key {', '.join(keys)}")
    if flags is not None and flags.repeated:
        raise MergeKeyError(f"{what}: a merge key appears more than once in the source")


def audited_merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    insert_columns: Sequence[str],
    stamp: Column,
    created_column: str,
    updated_column: str,
    delete_unmatched_source_keys: DataFrame | None = None,
) -> DataFrame:
    """Merge with audit stamps, in one full outer join.

    * matched keys take the source's ``update_columns`` and ``updated_column``
      = ``stamp``; their other columns keep the target's values;
    * new keys are inserted with ``insert_columns`` from the source,
      ``created_column`` = ``stamp``, ``updated_column`` NULL and every other
      column NULL;
    * target keys absent from the source stay as they are, unless listed in
      ``delete_unmatched_source_keys`` (keys reprocessed that no longer
      qualify), which are removed.
    """
    cols = target.columns
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in cols], F.lit(True).alias("_in_t"))
    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in source.columns], F.lit(True).alias("_in_s"))
    cond = [F.col(f"_t_{k}") == F.col(f"_s_{k}") for k in keys]
    joined = t.join(s, cond, "full")
    if delete_unmatched_source_keys is not None:
        gone = delete_unmatched_source_keys.select(*[F.col(k).alias(f"_d_{k}") for k in keys]).withColumn(
            "_gone", F.lit(True)
        )
        joined = joined.join(gone, [F.col(f"_t_{k}") == F.col(f"_d_{k}") for k in keys], "left")
        joined = joined.filter(~(F.col("_gone").isNotNull() & F.col("_in_s").isNull()))
    types = dict(target.dtypes)
    matched = F.col("_in_t").isNotNull() & F.col("_in_s").isNotNull()
    inserted = F.col("_in_t").isNull()

    def value(c: str) -> Column:
        if c == updated_column:
            new = F.when(matched, stamp).when(inserted, F.lit(None)).otherwise(F.col(f"_t_{c}"))
        elif c == created_column:
            new = F.when(inserted, stamp).otherwise(F.col(f"_t_{c}"))
        else:
            from_source = F.col(f"_s_{c}") if f"{c}" in source.columns else F.lit(None)
            new = F.col(f"_t_{c}")
            if c in update_columns:
                new = F.when(matched, from_source).otherwise(new)
            new = F.when(inserted, from_source if c in insert_columns else F.lit(None)).otherwise(new)
        return new.cast(types[c]).alias(c)

    return joined.select(*[value(c) for c in cols])
