"""Join helpers: broadcast a side only behind a check of its size.

Catalyst estimates sizes after windows, aggregates and joins pessimistically,
so a dimension derived from a few kilobytes of files can still be planned as
a sort-merge join, shuffling the large side once per dimension.  Here the
check is made on what the side actually reads: the total size of the files
behind its relations, known from the file listing Spark already made (no
Spark job).  Below the limit the side is broadcast; above it the hint is left
off and Spark's shuffle joins apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_LIMIT = 10 * 1024 * 1024  # bytes of input files, like Spark's own threshold


def input_bytes(df: DataFrame) -> int | None:
    """Total size of the relations ``df`` reads, from its analysed plan: each
    file-based leaf knows the size of its listed files, so no extra planning
    pass and no file-system call is needed.  None when a leaf is not a file
    relation (e.g. rows built in memory)."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    total = 0
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() != "LogicalRelation":
            return None
        size = leaf.stats().sizeInBytes()
        total += int(size if isinstance(size, int) else size.toString())
    return total if leaves.size() else None


def broadcast_limit(df: DataFrame) -> int:
    value = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", str(DEFAULT_LIMIT))
    try:
        limit = int(str(value).rstrip("bB"))
    except ValueError:
        limit = DEFAULT_LIMIT
    return limit if limit > 0 else 0


def small_side(df: DataFrame, limit: int | None = None) -> DataFrame:
    """``df`` marked for broadcast if its input files total at most ``limit``
    bytes (default: the session's broadcast threshold); otherwise unchanged."""
    limit = broadcast_limit(df) if limit is None else limit
    size = input_bytes(df)
    if size is not None and 0 < limit and size <= limit:
        return F.broadcast(df)
    return df

