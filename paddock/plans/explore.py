"""Filters and joins over processed races and circuits.

These are the everyday questions an analyst asks of the processed layer:
races of a season up to a round, races in several season ranges, and the
circuits of a season paired with their races under each join type.  Every
predicate stays a column expression, so it reaches the Parquet scan of a
stored table as a pushed filter.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.plans.processed import PROCESSED_CIRCUITS_CTE, PROCESSED_RACES_CTE

PAIR_COLUMNS = ["circuit_id", "circuit_name", "location", "country", "race_id", "race_name", "round"]
CIRCUIT_COLUMNS = ["circuit_id", "circuit_name", "location", "country"]


def races_in_early_rounds(races: DataFrame, season: int = 2019, last_round: int = 5) -> DataFrame:
    """Races of one season up to a round; a NULL in either column never passes."""
    return races.filter((F.col("race_year") == season) & (F.col("round") <= last_round)).select(
        "race_id", "race_year", "round", "circuit_id", "name"
    )


def races_in_year_ranges(races: DataFrame, ranges: Sequence[tuple[int, int]]) -> DataFrame:
    """Races whose season lies in any inclusive range (each row once)."""
    if not ranges:
        return races.filter(F.lit(False)).select("race_id", "race_year", "round", "name")
    cond = reduce(lambda a, b: a | b, [F.col("race_year").between(lo, hi) for lo, hi in ranges])
    return races.filter(cond).select("race_id", "race_year", "round", "name")


def season_sides(circuits: DataFrame, races: DataFrame, max_circuit_id: int = 70, season: int = 2019):
    """The two join inputs: circuits passing the id filter, and one season's races."""
    c = circuits.filter(F.col("circuit_id") < max_circuit_id).select(
        "circuit_id", F.col("name").alias("circuit_name"), "location", "country"
    )
    r = races.filter(F.col("race_year") == season).select(
        F.col("circuit_id").alias("race_circuit_id"), "race_id", F.col("name").alias("race_name"), "round"
    )
    return c, r


def circuits_with_their_races(circuits: DataFrame, races: DataFrame, how: str, **filters) -> DataFrame:
    """Circuits and one season's races joined on circuit id with ``how``
    (inner, left, right or full); unmatched sides come back NULL."""
    c, r = season_sides(circuits, races, **filters)
    joined = c.join(r, c.circuit_id == r.race_circuit_id, how)
    return joined.select(*PAIR_COLUMNS)


def circuits_hosting(circuits: DataFrame, races: DataFrame, hosted: bool = True, **filters) -> DataFrame:
    """Filtered circuits that hosted (semi join) or did not host (anti join) a race."""
    c, r = season_sides(circuits, races, **filters)
    how = "left_semi" if hosted else "left_anti"
    return c.join(r, c.circuit_id == r.race_circuit_id, how).select(*CIRCUIT_COLUMNS)


def first_rows(races: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` races with the smallest id (a top-n; Spark keeps n rows per task)."""
    return races.orderBy("race_id").limit(n).select(
        "race_id", "race_year", "round", "circuit_id", "name", "race_timestamp"
    )


# ------------------------------------------------- expected-result SQL (DuckDB)

_SIDES = "WITH " + PROCESSED_CIRCUITS_CTE + ",\n" + PROCESSED_RACES_CTE + """,
c AS (SELECT circuit_id, name AS circuit_name, location, country FROM processed_circuits WHERE circuit_id < 70),
r AS (SELECT circuit_id AS race_circuit_id, race_id, name AS race_name, round FROM processed_races WHERE race_year = 2019)
"""

RACES_IN_EARLY_ROUNDS_SQL = "WITH " + PROCESSED_RACES_CTE + """
SELECT race_id, race_year, round, circuit_id, name FROM processed_races WHERE race_year = 2019 AND round <= 5"""

RACES_IN_YEAR_RANGES_SQL = "WITH " + PROCESSED_RACES_CTE + """
SELECT race_id, race_year, round, name FROM processed_races
WHERE race_year BETWEEN 1998 AND 2001 OR race_year BETWEEN 2011 AND 2020"""


def _pair_sql(join: str) -> str:
    return _SIDES + f"SELECT {', '.join(PAIR_COLUMNS)} FROM c {join} JOIN r ON c.circuit_id = r.race_circuit_id"


CIRCUITS_RACES_INNER_SQL = _pair_sql("INNER")
CIRCUITS_RACES_LEFT_SQL = _pair_sql("LEFT")
CIRCUITS_RACES_RIGHT_SQL = _pair_sql("RIGHT")
CIRCUITS_RACES_FULL_SQL = _pair_sql("FULL")
CIRCUITS_WITH_RACES_SQL = _SIDES + (
    "SELECT circuit_id, circuit_name, location, country FROM c "
    "WHERE EXISTS (SELECT 1 FROM r WHERE r.race_circuit_id = c.circuit_id)"
)
CIRCUITS_WITHOUT_RACES_SQL = _SIDES + (
    "SELECT circuit_id, circuit_name, location, country FROM c "
    "WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.race_circuit_id = c.circuit_id)"
)
FIRST_ROWS_SQL = "WITH " + PROCESSED_RACES_CTE + """
SELECT race_id, race_year, round, circuit_id, name, race_timestamp FROM processed_races ORDER BY race_id LIMIT 100"""
