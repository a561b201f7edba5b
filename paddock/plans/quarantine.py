"""Setting bad rows aside, so that the rest of every drop loads.

A raw row is held back for any of three reasons: a part of its key is missing
(``null_key``), another row of its drop has the same key but other values
(``conflicting_key``), or it refers to a race, driver, team or circuit that no
drop has delivered (``orphan``).  The first two would make its load fail; the
third would never join to anything.  Exact repeats are no fault, as every load
collapses them.

Conflicting keys come from a partial aggregation, so a key repeated very often is
never gathered in one place.  They are stored before they are joined back: then
Spark knows how few they are and leaves the rows of a large table where they are.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.operators.joins import small_side
from paddock.operators.tasks import side_by_side
from paddock.plans.quality import FOREIGN_KEYS, ID_COLUMN
from paddock.sources.schemas import DATASETS

NULL_KEY, CONFLICTING_KEY, ORPHAN = "null_key", "conflicting_key", "orphan"


def key_parts(name: str) -> list[Column]:
    """The key by which a raw table is loaded; qualifying ids come under either of two names."""
    return [F.coalesce("qualifyingId", "qualifyId") if part == "qualifyingId" else F.col(part) for part in DATASETS[name].key]


def _conflict_key(name: str) -> Column:
    """What differing rows must not share.

    Results keep the lowest result id of a race and driver, so there only rows
    with one result id conflict.  The key is one value, so that NULL result ids equal each other.
    """
    return F.struct("file_date", *key_parts(name), *(["resultId"] if name == "results" else []))


def _row_hash(rows: DataFrame) -> Column:
    """64 bits that tell different rows apart, fixed in size so that groups of them need no sort.

    Hashing passes over NULL, so which values are NULL is hashed, too, parts of names included.
    """
    parts = [f"{c.name}.{part}" for c in rows.schema if isinstance(c.dataType, T.StructType) for part in c.dataType.names]
    return F.xxhash64(*rows.columns, *[F.col(c).isNull() for c in [*rows.columns, *parts]])


def conflicting_keys(rows: DataFrame, name: str) -> DataFrame:
    """Keys (_key) that differing rows of one drop share."""
    per_key = rows.groupBy(_conflict_key(name).alias("_key")).agg(F.min(_row_hash(rows)).alias("_low"), F.max(_row_hash(rows)).alias("_high"))
    return per_key.where("_low <> _high").select("_key")


def _with_references(rows: DataFrame, raw: dict[str, DataFrame], name: str) -> tuple[DataFrame, Column]:
    """Rows with a marker for each reference, and the condition that one of them leads nowhere.

    A race counts from the drop that first delivered it; the other tables are full
    snapshots, so an id must be in the drop itself.
    """
    missing = [F.lit(False)]
    for column, target in FOREIGN_KEYS.get(name, {}).items():
        known, marker = raw[target].select(F.col(ID_COLUMN[target]).alias(column), "file_date"), f"_{column}_from"
        if target == "races":
            first = known.groupBy(column).agg(F.min("file_date").alias(marker))
            rows = rows.join(small_side(first), column, "left")
            missing.append(F.col(marker).isNull() | (F.col(marker) > F.col("file_date")))
        else:
            there = known.distinct().withColumn(marker, F.lit(True))
            rows = rows.join(small_side(there), [column, "file_date"], "left")
            missing.append(F.col(marker).isNull())
    return rows, reduce(Column.__or__, missing)


def with_reasons(raw: dict[str, DataFrame], name: str, conflicts: DataFrame) -> DataFrame:
    """Every row of a raw table with the reasons to hold it back, an empty array if there are none.

    ``raw`` holds the rows of all drops; references are looked up among all of them,
    held back or not.  ``conflicts`` are the table's conflicting_keys.
    """
    columns = raw[name].columns
    marked = conflicts.withColumn("_conflict", F.lit(True))
    rows = raw[name].withColumn("_own_key", _conflict_key(name)).join(marked, F.col("_own_key").eqNullSafe(F.col("_key")), "left").drop("_own_key", "_key")
    rows, orphan = _with_references(rows, raw, name)
    null_key = reduce(Column.__or__, [part.isNull() for part in key_parts(name)])
    conflict = F.col("_conflict").isNotNull() & ~null_key
    found = F.array(*[F.when(holds, F.lit(reason)) for holds, reason in ((null_key, NULL_KEY), (conflict, CONFLICTING_KEY), (orphan, ORPHAN))])
    return rows.select(*columns, F.array_compact(found).alias("reasons"))


class Quarantine:
    """Checked drops in storage: for each raw table the rows held back, with their reasons, and the rest."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def store(self, raw: dict[str, DataFrame]) -> None:
        """Check all rows and store each with what its table holds back or what remains."""

        def check(name: str) -> None:
            found = f"{self.folder}/_conflicts/{name}"
            conflicting_keys(raw[name], name).write.parquet(found)
            checked = with_reasons(raw, name, self.spark.read.parquet(found)).withColumn("held_back", F.size("reasons") > 0)
            checked.write.partitionBy("held_back").parquet(f"{self.folder}/{name}")

        side_by_side([partial(check, name) for name in DATASETS])

    def _stored(self, name: str, held_back: bool) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}").where(F.col("held_back") == held_back).drop("held_back")

    def held_back(self, name: str) -> DataFrame:
        """Rows set aside, with all their columns and ``reasons``."""
        return self._stored(name, True)

    def remaining(self, name: str) -> DataFrame:
        """Rows that load, as they came."""
        return self._stored(name, False).drop("reasons")

    def summary(self) -> DataFrame:
        """Rows held back per drop, table, key and reason; a row with several reasons counts for each."""
        part = lambda value: F.coalesce(value.cast("string"), F.lit(""))
        counts = [
            self.held_back(name).select("file_date", F.concat_ws("|", *map(part, key_parts(name))).alias("row_key"), F.explode("reasons").alias("reason"))
            .groupBy("file_date", F.lit(name).alias("table_name"), "row_key", "reason").agg(F.count(F.lit(1)).alias("row_count"))
            for name in DATASETS
        ]
        return reduce(DataFrame.unionByName, counts)


# ------------------------------------------------- expected-result SQL (DuckDB)


def _held_back_sql(name: str) -> str:
    key = ["coalesce(qualifyingId, qualifyId)" if part == "qualifyingId" else part for part in DATASETS[name].key]
    group = ", ".join(["file_date", *key, *(["resultId"] if name == "results" else [])])
    missing = " OR ".join(
        f"NOT EXISTS (SELECT 1 FROM {target} o WHERE o.{ID_COLUMN[target]} = t.{column} AND o.file_date {'<=' if target == 'races' else '='} t.file_date)"
        for column, target in FOREIGN_KEYS.get(name, {}).items()
    )
    null_key = " OR ".join(f"{part} IS NULL" for part in key)
    row_key = " || '|' || ".join(f"coalesce(CAST({part} AS VARCHAR), '')" for part in key)
    return f"""SELECT * FROM (
  SELECT file_date, '{name}' AS table_name, {row_key} AS row_key, unnest([
    CASE WHEN {null_key} THEN 'null_key' END,
    CASE WHEN NOT ({null_key}) AND count(DISTINCT t) OVER (PARTITION BY {group}) > 1 THEN 'conflicting_key' END,
    CASE WHEN {missing or 'false'} THEN 'orphan' END]) AS reason
  FROM {name} t) WHERE reason IS NOT NULL"""


QUARANTINE_BAD_ROWS_SQL = (
    "SELECT file_date, table_name, row_key, reason, count(*) AS row_count FROM (\n"
    + "\nUNION ALL\n".join(_held_back_sql(name) for name in DATASETS)
    + "\n) GROUP BY ALL"
)
