"""Presentation layer: denormalised race results, season standings and scores.

``race_results`` is upserted once per drop from that drop's results, joined to
races, circuits, drivers and constructors *as stored after that drop*.  A row
therefore carries the dimension values of the drop that last delivered its
result, and a result whose dimension rows are missing in its drop drops out
(leaving any earlier row for its key in place).

``race_results_state`` computes the stored table after a run of drops in one
plan: every drop's results are joined to the dimension rows valid at that drop
(by id, within the range of drops for which a row is current), and the latest
surviving candidate per key wins.  These ranges come from the dimension alone,
so its side stays small however many results there are; it is broadcast only
when its input files fit under the broadcast threshold
(``operators.joins.small_side``), else Spark's sort-merge join applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import load_time, position_score
from paddock.operators.joins import small_side
from paddock.operators.keys import latest_per_key
from paddock.plans import processed as P
from paddock.sources.drops import up_to

RACE_RESULTS_COLUMNS = [
    "race_id",
    "race_year",
    "race_name",
    "race_date",
    "circuit_location",
    "driver_id",
    "driver_name",
    "driver_number",
    "driver_nationality",
    "team",
    "grid",
    "fastest_lap",
    "race_time",
    "points",
    "position",
    "file_date",
    "created_date",
]


def denormalise(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    loaded_at: Column | None = None,
) -> DataFrame:
    """Join processed results to processed dimensions (inner joins, fact first).

    All inputs are processed tables as stored after one drop; ``results`` is
    usually restricted to that drop's rows.
    """
    r = results.select(
        "race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
        F.col("time").alias("race_time"), "points", "position", "file_date",
    )
    ra = races.select(
        "race_id", "race_year", F.col("name").alias("race_name"),
        F.col("race_timestamp").alias("race_date"), F.col("circuit_id").alias("_circuit_id"),
    )
    ci = circuits.select(F.col("circuit_id").alias("_circuit_id"), F.col("location").alias("circuit_location"))
    dr = drivers.select(
        "driver_id", F.col("name").alias("driver_name"), F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality"),
    )
    co = constructors.select("constructor_id", F.col("name").alias("team"))
    joined = (
        r.join(small_side(ra), "race_id")
        .join(small_side(ci), "_circuit_id")
        .join(small_side(dr), "driver_id")
        .join(small_side(co), "constructor_id")
    )
    return joined.select(
        *[c for c in RACE_RESULTS_COLUMNS if c != "created_date"],
        (loaded_at if loaded_at is not None else load_time()).alias("created_date"),
    )


def _dimension_versions(raw: DataFrame, dataset: str) -> DataFrame:
    """Processed dimension rows with the drops from (_from) and before (_until) which they are current.

    A snapshot stays current until the dimension's next one.  Only the list of
    its drop dates, a handful of rows, is put in order.
    """
    dates = raw.select("file_date").distinct()
    ranges = dates.withColumn("_until", F.lead("file_date").over(Window.orderBy("file_date")))
    shaped = P.shape(dataset, P.drop_rows_all_drops(raw, dataset)).drop("ingestion_date")
    return shaped.join(F.broadcast(ranges), "file_date").withColumnRenamed("file_date", "_from")  # one row per drop


def _race_versions(races_raw: DataFrame) -> DataFrame:
    """Processed races with the drops from (_from) and before (_until) which they are current: until delivered again."""
    races = P.shape_races(P.drop_rows_all_drops(races_raw, "races")).select(
        "race_id", "race_year", F.col("name").alias("race_name"), F.col("race_timestamp").alias("race_date"),
        F.col("circuit_id").alias("_circuit_id"), F.col("file_date").alias("_from"),
    )
    return races.withColumn("_until", F.lead("_from").over(Window.partitionBy("race_id").orderBy("_from")))


def _current(facts: DataFrame, versions: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join each fact to the version of its key that is current at the fact's drop."""
    v = small_side(versions).alias("v")
    at = F.col("f.file_date")
    valid = (F.col("v._from") <= at) & (F.col("v._until").isNull() | (at < F.col("v._until")))
    joined = facts.alias("f").join(v, (F.col(f"f.{key}") == F.col(f"v.{key}")) & valid, how)
    return joined.select("f.*", *[F.col(f"v.{c}") for c in versions.columns if c not in (key, "_from", "_until")])


def race_results_state(
    results_raw: DataFrame,
    races_raw: DataFrame,
    circuits_raw: DataFrame,
    drivers_raw: DataFrame,
    constructors_raw: DataFrame,
    upto: str | None = None,
    loaded_at: Column | None = None,
) -> DataFrame:
    """The stored ``race_results`` table after the drops up to ``upto``."""
    results_raw = up_to(results_raw, upto)
    races_raw = up_to(races_raw, upto)
    # Each drop's own results: lowest result id per race and driver in the drop.
    per_drop = P.shape_results(P.results_per_drop(results_raw)).drop("ingestion_date")

    races = _race_versions(races_raw)
    circuits = _dimension_versions(up_to(circuits_raw, upto), "circuits").select(
        F.col("circuit_id").alias("_circuit_id"), F.col("location").alias("circuit_location"), "_from", "_until"
    )
    drivers = _dimension_versions(up_to(drivers_raw, upto), "drivers").select(
        "driver_id", F.col("name").alias("driver_name"), F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality"), "_from", "_until",
    )
    constructors = _dimension_versions(up_to(constructors_raw, upto), "constructors").select(
        "constructor_id", F.col("name").alias("team"), "_from", "_until"
    )
    candidates = per_drop.select(
        "race_id", "driver_id", "constructor_id", "grid", "fastest_lap", F.col("time").alias("race_time"),
        "points", "position", "file_date",
    )
    for versions, key in ((races, "race_id"), (circuits, "_circuit_id"), (drivers, "driver_id"), (constructors, "constructor_id")):
        candidates = _current(candidates, versions, key)
    latest = latest_per_key(candidates, ["race_id", "driver_id"], [F.col("file_date").desc()])
    return latest.select(
        *[c for c in RACE_RESULTS_COLUMNS if c != "created_date"],
        (loaded_at if loaded_at is not None else load_time()).alias("created_date"),
    )


# ------------------------------------------------------------- standings


def driver_standings(race_results: DataFrame) -> DataFrame:
    """Per season, driver name and nationality: points, wins and rank.

    Rank orders drivers within a season by total points, then wins, both
    descending; equal pairs share a rank and the next rank skips.  The rank
    window runs over aggregated rows only (one per driver and season).
    """
    totals = race_results.groupBy("race_year", "driver_name", "driver_nationality").agg(
        F.sum("points").cast("double").alias("total_points"),
        F.count_if(F.col("position") == 1).cast("bigint").alias("wins"),
    )
    w = Window.partitionBy("race_year").orderBy(F.col("total_points").desc(), F.col("wins").desc())
    return totals.withColumn("rank", F.rank().over(w))


def constructor_standings(race_results: DataFrame) -> DataFrame:
    """Per season and team: points of every car, wins and rank (points, then wins)."""
    totals = race_results.groupBy("race_year", "team").agg(
        F.sum("points").cast("double").alias("total_points"),
        F.count_if(F.col("position") == 1).cast("bigint").alias("wins"),
    )
    w = Window.partitionBy("race_year").orderBy(F.col("total_points").desc(), F.col("wins").desc())
    return totals.withColumn("rank", F.rank().over(w))


def touched_seasons(race_results: DataFrame, file_date: str) -> DataFrame:
    """Distinct seasons of the race results one drop delivered (a DataFrame)."""
    return race_results.filter(F.col("file_date") == F.lit(file_date)).select("race_year").distinct()


def refresh_standings(
    stored: DataFrame | None, race_results: DataFrame, file_date: str, standings=driver_standings
) -> DataFrame:
    """Standings after one drop: touched seasons recomputed from all their rows,
    stored rows of other seasons kept.  The seasons stay a DataFrame and reach
    the recomputation through a semi join, never through the driver."""
    seasons = touched_seasons(race_results, file_date)
    fresh = standings(race_results.join(seasons, "race_year", "left_semi"))
    if stored is None:
        return fresh
    kept = stored.join(seasons, "race_year", "left_anti")
    return kept.unionByName(fresh)


# ----------------------------------------------------------- scored finishes

CALCULATED_COLUMNS = [
    "race_year", "team_name", "driver_id", "driver_name", "race_id",
    "position", "points", "calculated_points", "created_date", "updated_date",
]


def scored_finishes(
    results: DataFrame, drivers: DataFrame, constructors: DataFrame, races: DataFrame, base: int = 11
) -> DataFrame:
    """Top-ten finishes scored ``base - position`` (processed inputs, inner joins).

    ``points`` is the result's points truncated toward zero to an integer.
    """
    r = results.filter(F.col("position") <= 10).select("race_id", "driver_id", "constructor_id", "position", "points")
    joined = (
        r.join(small_side(drivers.select("driver_id", F.col("name").alias("driver_name"))), "driver_id")
        .join(small_side(constructors.select("constructor_id", F.col("name").alias("team_name"))), "constructor_id")
        .join(small_side(races.select("race_id", "race_year")), "race_id")
    )
    return joined.select(
        "race_year", "team_name", "driver_id", "driver_name", "race_id", "position",
        F.col("points").cast("int").alias("points"),
        position_score(base, F.col("position")).cast("int").alias("calculated_points"),
    )


def calculated_race_results_state(
    results_raw: DataFrame,
    drivers_raw: DataFrame,
    constructors_raw: DataFrame,
    races_raw: DataFrame,
    upto: str | None = None,
    loaded_at: Column | None = None,
) -> DataFrame:
    """Scored finishes after the drops up to ``upto``, with audit stamps, as merging drop by drop leaves them.

    A finish is stored by the first drop that delivers it in the top ten, with the
    season and names of that drop.  Later deliveries change only its position and
    points and stamp it as updated; one that no longer qualifies removes it.  A
    finish whose race, driver or team came later than its result is stored when they
    are there.
    """
    keys = ["race_id", "driver_id"]
    drivers = _dimension_versions(up_to(drivers_raw, upto), "drivers").select("driver_id", F.col("name").alias("driver_name"), F.col("_from").alias("_driver"), "_from", "_until")
    teams = _dimension_versions(up_to(constructors_raw, upto), "constructors").select("constructor_id", F.col("name").alias("team_name"), F.col("_from").alias("_team"), "_from", "_until")
    races = _race_versions(up_to(races_raw, upto)).select("race_id", "race_year", F.col("_from").alias("_race"), "_from", "_until")
    rows = P.shape_results(P.results_per_drop(up_to(results_raw, upto))).select(*keys, "constructor_id", "position", "points", "file_date")
    for versions, key in ((races, "race_id"), (drivers, "driver_id"), (teams, "constructor_id")):
        rows = _current(rows, versions, key, "left")
    known = F.col("_race").isNotNull() & F.col("_driver").isNotNull() & F.col("_team").isNotNull()
    rows = rows.withColumn("_scored", known & F.coalesce(F.col("position") <= 10, F.lit(False)))

    removed = F.max(F.when(~F.col("_scored"), F.col("file_date"))).over(Window.partitionBy(*keys))
    stored_by = F.when(F.col("_scored") & (removed.isNull() | (F.col("file_date") > removed)), F.col("file_date"))
    merged = rows.withColumn("_stored_by", stored_by).groupBy(*keys).agg(
        F.min_by(F.struct("race_year", "team_name", "driver_name"), "_stored_by").alias("first"),
        F.max_by(F.struct("constructor_id", "position", "points", "_scored"), "file_date").alias("last"),
        F.count("_stored_by").alias("_merges"),
    )
    now = loaded_at if loaded_at is not None else load_time()
    stamps = [now.alias("created_date"), F.when(F.col("_merges") > 1, now).cast("timestamp").alias("updated_date")]
    scored = merged.where("last._scored").select(*keys, "first.*", "last.position", "last.points", "_merges").select(
        "race_year", "team_name", "driver_id", "driver_name", "race_id", "position", F.col("points").cast("int").alias("points"),
        position_score(11, F.col("position")).cast("int").alias("calculated_points"), *stamps,
    )
    waiting = merged.where("NOT last._scored AND last.position <= 10").select(*keys, "last.*")
    late = scored_finishes(
        waiting, P.processed_state(drivers_raw, "drivers", upto), P.processed_state(constructors_raw, "constructors", upto), P.processed_state(races_raw, "races", upto)
    )
    return scored.unionByName(late.select("*", now.alias("created_date"), F.lit(None).cast("timestamp").alias("updated_date")))


# ------------------------------------------------- expected-result SQL (DuckDB)
# The stored race_results after every drop, over the raw drop tables: each
# drop's results joined to the race version and dimension drop current at that
# drop, the latest surviving candidate per key kept.  created_date is a load
# time and is left out.

RACE_RESULTS_CTE = """res_drop AS (
  SELECT * FROM results
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, file_date ORDER BY resultId) = 1
),
race_version AS (SELECT DISTINCT raceId, year, name, date, time, circuitId, file_date AS race_drop FROM races),
res_race AS (
  SELECT r.*, v.year AS race_year, v.name AS race_name, v.circuitId AS race_circuit_id,
         try_strptime(strftime(v.date, '%Y-%m-%d') || ' ' || v.time, '%Y-%m-%d %H:%M:%S') AS race_date
  FROM res_drop r JOIN race_version v ON v.raceId = r.raceId AND v.race_drop <= r.file_date
  QUALIFY row_number() OVER (PARTITION BY r.raceId, r.driverId, r.file_date ORDER BY v.race_drop DESC) = 1
),
fact_drop AS (SELECT DISTINCT file_date FROM results),
circuit_drop AS (SELECT f.file_date, max(c.file_date) AS dim_drop FROM fact_drop f JOIN (SELECT DISTINCT file_date FROM circuits) c ON c.file_date <= f.file_date GROUP BY 1),
driver_drop AS (SELECT f.file_date, max(c.file_date) AS dim_drop FROM fact_drop f JOIN (SELECT DISTINCT file_date FROM drivers) c ON c.file_date <= f.file_date GROUP BY 1),
constructor_drop AS (SELECT f.file_date, max(c.file_date) AS dim_drop FROM fact_drop f JOIN (SELECT DISTINCT file_date FROM constructors) c ON c.file_date <= f.file_date GROUP BY 1),
candidate AS (
  SELECT r.raceId AS race_id, r.race_year, r.race_name, r.race_date, c.location AS circuit_location,
         r.driverId AS driver_id, d.name.forename || ' ' || d.name.surname AS driver_name,
         d.number AS driver_number, d.nationality AS driver_nationality, k.name AS team,
         r.grid, r.fastestLap AS fastest_lap, r.time AS race_time, r.points, r.position, r.file_date
  FROM res_race r
  JOIN circuit_drop cd ON cd.file_date = r.file_date
  JOIN (SELECT DISTINCT circuitId, location, file_date FROM circuits) c
    ON c.circuitId = r.race_circuit_id AND c.file_date = cd.dim_drop
  JOIN driver_drop dd ON dd.file_date = r.file_date
  JOIN (SELECT DISTINCT driverId, name, number, nationality, file_date FROM drivers) d
    ON d.driverId = r.driverId AND d.file_date = dd.dim_drop
  JOIN constructor_drop kd ON kd.file_date = r.file_date
  JOIN (SELECT DISTINCT constructorId, name, file_date FROM constructors) k
    ON k.constructorId = r.constructorId AND k.file_date = kd.dim_drop
),
race_results AS (
  SELECT * FROM candidate
  QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY file_date DESC) = 1
)"""

DRIVER_STANDINGS_SQL = "WITH " + RACE_RESULTS_CTE + """,
totals AS (
  SELECT race_year, driver_name, driver_nationality, sum(points)::DOUBLE AS total_points,
         count(*) FILTER (WHERE position = 1) AS wins
  FROM race_results GROUP BY ALL
)
SELECT race_year, driver_name, driver_nationality, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS INTEGER) AS rank
FROM totals"""

CONSTRUCTOR_STANDINGS_SQL = "WITH " + RACE_RESULTS_CTE + """,
totals AS (
  SELECT race_year, team, sum(points)::DOUBLE AS total_points,
         count(*) FILTER (WHERE position = 1) AS wins
  FROM race_results GROUP BY ALL
)
SELECT race_year, team, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS INTEGER) AS rank
FROM totals"""
