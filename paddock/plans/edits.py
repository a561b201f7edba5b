"""Edits of the stored results table: rescoring, pruning and insert-only loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import position_score
from paddock.operators.changes import delete_where, update_where
from paddock.operators.keys import latest_per_key
from paddock.plans import processed as P
from paddock.plans.processed import PROCESSED_RESULTS_CTE

EDIT_COLUMNS = ["result_id", "race_id", "driver_id", "position", "points"]


def rescore_top_ten(results: DataFrame, base: int = 11) -> DataFrame:
    """Top-ten finishers get ``base - position`` points; every other row,
    NULL positions included, keeps its points."""
    updated = update_where(results, F.col("position") <= 10, {"points": position_score(base, F.col("position"))})
    return updated.select(*EDIT_COLUMNS)


def prune_results(results: DataFrame) -> DataFrame:
    """Delete rows placed below tenth, then rows with zero points (NULLs survive both)."""
    kept = delete_where(delete_where(results, F.col("position") > 10), F.col("points") == 0)
    return kept.select(*EDIT_COLUMNS)


def first_deliveries(results_raw: DataFrame) -> DataFrame:
    """Results loaded insert-only drop by drop: each key keeps the row of the
    earliest drop that delivered it (later corrections are ignored)."""
    per_drop = P.shape_results(P.results_per_drop(results_raw)).drop("ingestion_date")
    first = latest_per_key(per_drop, ["race_id", "driver_id"], [F.col("file_date").asc()])
    return first.select(*EDIT_COLUMNS, "file_date")


# ------------------------------------------------- expected-result SQL (DuckDB)

RESCORE_TOP_TEN_SQL = "WITH " + PROCESSED_RESULTS_CTE + """
SELECT result_id, race_id, driver_id, position,
       CASE WHEN position <= 10 THEN CAST(11 - position AS FLOAT) ELSE points END AS points
FROM processed_results"""

PRUNE_RESULTS_SQL = "WITH " + PROCESSED_RESULTS_CTE + """
SELECT result_id, race_id, driver_id, position, points FROM processed_results
WHERE NOT coalesce(position > 10, false) AND NOT coalesce(points = 0, false)"""

INSERT_NEW_RESULTS_SQL = """WITH per_drop AS (
  SELECT * FROM results
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, file_date ORDER BY resultId) = 1
)
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, position, points, file_date
FROM per_drop QUALIFY row_number() OVER (PARTITION BY raceId, driverId ORDER BY file_date) = 1"""
