"""Keyed-row operators: key checks, de-duplication and latest-row-per-key.

Every operator here is one shuffle on the full key (never on a prefix of it),
so a hot value in one key column - a driver holding a third of all lap rows -
still spreads over all tasks; rows that the caller has gathered by a part of the
key stay where they are.  Checks are expressed with ``raise_error`` inside
the plan, so they cost no extra pass over the data and fail the job before its
write commits.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def any_null(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def require_keys(df: DataFrame, keys: Sequence[str], what: str) -> DataFrame:
    """Fail the job when any key part is NULL; rows pass through unchanged."""
    message = f"{what}: NULL in key column(s) {', '.join(keys)}"
    return df.filter(F.when(any_null(keys), F.raise_error(F.lit(message))).otherwise(F.lit(True)))


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
) -> DataFrame:
    """Keep the first row per key under ``order``.

    ``row_number() = 1`` lets Spark insert a partial per-task group limit
    before the shuffle, so repeated keys are thinned map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def resolve_drops(
    df: DataFrame,
    keys: Sequence[str],
    what: str,
    drop_col: str = "file_date",
    prefer: Sequence[Column] = (),
    fail_on_conflict: bool = True,
) -> DataFrame:
    """State of a keyed table after applying every drop in ``df`` in date order.

    Each drop replaces the rows of the keys it delivers, so the state is the row
    of the latest drop per key.  Within one drop identical rows collapse; rows
    that differ under one key are resolved by ``prefer`` (e.g. lowest result
    id) or, with ``fail_on_conflict``, fail the job.  NULL key parts fail too.

    This equals replaying the drops one at a time, but costs one shuffle and
    one sort however many drops there are.
    """
    df = require_keys(df, keys, what)
    rest = [c for c in df.columns if c not in keys and c != drop_col]
    order = [F.col(drop_col).desc(), *prefer, *[F.col(c).asc_nulls_first() for c in rest]]
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = F.row_number().over(w)
    if fail_on_conflict:
        # All rows of one key and drop must be equal: compare the smallest and
        # largest whole row of the group.  Both sides are window outputs, so a
        # later filter's constants can never be folded into the check.  The
        # second window reuses the first one's shuffle (same key prefix).
        row = F.struct(*[F.col(c) for c in rest])
        group = Window.partitionBy(*keys, drop_col)
        conflict = ~F.min(row).over(group).eqNullSafe(F.max(row).over(group))
        message = f"{what}: differing rows share a key ({', '.join(keys)}) within one drop"
        ranked = F.when(conflict, F.raise_error(F.lit(message))).otherwise(ranked)
    return df.withColumn("_rn", ranked).filter(F.col("_rn") == 1).drop("_rn")


def collapse_repeats(df: DataFrame, keys: Sequence[str], what: str) -> DataFrame:
    """One drop's rows with identical repeats collapsed; differing rows under
    one key, or NULL key parts, fail the job."""
    marker = "_one_drop"
    return resolve_drops(df.withColumn(marker, F.lit(0)), keys, what, drop_col=marker).drop(marker)
