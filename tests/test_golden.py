"""Two seasons over three drops, worked by hand.

Drivers 1 and 2 race for Red, 3 and 4 for Blue; driver 99 has no driver row.
Race 1 (2020) arrives in the first drop, race 2 (2021) in the second, race 3
(2021) in the third.  Result 5 repeats driver 1 in race 1 under a later id,
result 10 has no position, result 1 scores a half point.  All rows are made
up for the test.
"""

import pytest
from pyspark.sql import functions as F
from paddock.plans import presentation as PR
from paddock.plans import processed as P
from paddock.plans import reports as R

D1, D2, D3 = "2021-03-21", "2021-03-28", "2021-04-18"

RESULTS = [  # (result_id, race, driver, position, points, drop)
    (1, 1, 1, 1, 12.5, D1), (2, 1, 2, 2, 9.0, D1), (3, 1, 3, 11, 0.0, D1), (4, 1, 4, None, 0.0, D1),
    (5, 1, 1, 12, 0.0, D1),
    (6, 2, 1, 1, 25.0, D2), (7, 2, 2, 3, 15.0, D2), (8, 2, 3, 2, 18.0, D2), (9, 2, 4, 10, 1.0, D2),
    (10, 3, 1, None, 0.0, D3), (11, 3, 2, 5, 10.0, D3), (12, 3, 3, 1, 25.0, D3), (13, 3, 4, 2, 18.0, D3),
    (14, 3, 99, 3, 15.0, D3),
]
TEAM = {1: 1, 2: 1, 3: 2, 4: 2, 99: 1}


@pytest.fixture(scope="module")
def raw(spark):
    results = spark.createDataFrame(
        [
            (rid, race, drv, TEAM[drv], None, 1, pos, str(pos) if pos else "R", 1, pts, 50, "\\N", None, None,
             None, "\\N", "\\N", 1, drop)
            for rid, race, drv, pos, pts, drop in RESULTS
        ],
        "resultId bigint, raceId bigint, driverId bigint, constructorId bigint, number int, grid int, "
        "position int, positionText string, positionOrder int, points float, laps int, time string, "
        "milliseconds int, fastestLap int, rank int, fastestLapTime string, fastestLapSpeed string, "
        "statusId bigint, file_date string",
    )
    races = spark.createDataFrame(
        [(1, 2020, 1, 1, "First GP", "2020-05-01", "14:00:00", "u", D1),
         (2, 2021, 1, 1, "Second GP", "2021-05-01", "\\N", "u", D2),
         (3, 2021, 2, 1, "Third GP", "2021-06-01", "25:61:00", "u", D3)],
        "raceId bigint, year int, round int, circuitId bigint, name string, date string, time string, "
        "url string, file_date string",
    ).withColumn("date", F.to_date("date"))
    circuits = spark.createDataFrame(
        [(1, "ring", "Ring", "Town", "Land", 1.0, 2.0, None, "u", D1)],
        "circuitId bigint, circuitRef string, name string, location string, country string, lat double, "
        "lng double, alt int, url string, file_date string",
    )
    drivers = spark.createDataFrame(
        [(i, f"d{i}", None, None, (f"D{i}", "X"), None, "N", "u", D1) for i in (1, 2, 3, 4)],
        "driverId bigint, driverRef string, number int, code string, "
        "name struct<forename:string,surname:string>, dob date, nationality string, url string, file_date string",
    )
    constructors = spark.createDataFrame(
        [(1, "red", "Red", "N", "u", D1), (2, "blue", "Blue", "N", "u", D1)],
        "constructorId bigint, constructorRef string, name string, nationality string, url string, file_date string",
    )
    return dict(results=results, races=races, circuits=circuits, drivers=drivers, constructors=constructors)


def _race_results(raw, upto=None):
    return PR.race_results_state(raw["results"], raw["races"], raw["circuits"], raw["drivers"],
                                 raw["constructors"], upto)


def _standings(df, key):
    return sorted((r.race_year, r[key], r.total_points, r.wins, r.rank) for r in df.collect())


def test_race_results_drop_duplicates_and_orphans(raw):
    rr = _race_results(raw)
    assert rr.count() == 12
    assert rr.filter("race_id = 1 AND driver_id = 1").first().position == 1
    starts = {r.race_id: r.race_date for r in rr.select("race_id", "race_date").distinct().collect()}
    assert starts[1] is not None and starts[2] is None and starts[3] is None


def test_driver_standings(raw):
    got = _standings(PR.driver_standings(_race_results(raw)), "driver_name")
    assert got == sorted([
        (2020, "D1 X", 12.5, 1, 1), (2020, "D2 X", 9.0, 0, 2), (2020, "D3 X", 0.0, 0, 3), (2020, "D4 X", 0.0, 0, 3),
        (2021, "D3 X", 43.0, 1, 1), (2021, "D1 X", 25.0, 1, 2), (2021, "D2 X", 25.0, 0, 3), (2021, "D4 X", 19.0, 0, 4),
    ])


def test_constructor_standings(raw):
    got = _standings(PR.constructor_standings(_race_results(raw)), "team")
    assert got == sorted([(2020, "Red", 21.5, 1, 1), (2020, "Blue", 0.0, 0, 2),
                          (2021, "Blue", 62.0, 1, 1), (2021, "Red", 50.0, 1, 2)])


def test_third_drop_refreshes_only_its_season(raw):
    stored = PR.driver_standings(_race_results(raw, D2))
    refreshed = PR.refresh_standings(stored, _race_results(raw, D3), D3)
    assert _standings(refreshed, "driver_name") == _standings(PR.driver_standings(_race_results(raw)), "driver_name")
    assert PR.touched_seasons(_race_results(raw), D3).collect()[0].race_year == 2021
    assert PR.touched_seasons(_race_results(raw), D3).count() == 1


def test_scored_finishes_and_dominance(raw):
    scored = PR.scored_finishes(
        P.processed_state(raw["results"], "results"), P.processed_state(raw["drivers"], "drivers"),
        P.processed_state(raw["constructors"], "constructors"), P.processed_state(raw["races"], "races"),
    )
    assert scored.count() == 9
    assert scored.filter("race_id = 1 AND driver_id = 1").first().points == 12
    got = sorted((r.driver_name, r.total_races, r.total_points, round(r.avg_points, 3))
                 for r in R.dominance(scored, "driver_name", 2).collect())
    assert got == sorted([("D1 X", 2, 20, 10.0), ("D3 X", 2, 19, 9.5), ("D2 X", 3, 23, 7.667), ("D4 X", 2, 10, 5.0)])


def test_tie_at_rank_k_keeps_all(raw, spark):
    # Two drivers tie for first on average; k = 1 keeps both.
    scored = spark.createDataFrame(
        [(2020, "T", 1, "A", 1, 1, 10, 10), (2020, "T", 2, "B", 1, 2, 9, 10), (2020, "T", 3, "C", 1, 3, 8, 5)],
        "race_year int, team_name string, driver_id bigint, driver_name string, race_id bigint, "
        "position int, points int, calculated_points int",
    )
    chosen = {r.driver_name for r in R.top_trend(scored, "driver_name", 1, 1, "driver_rank").collect()}
    assert chosen == {"A", "B"}


def test_correction_out_of_top_ten_leaves_scores(raw, spark):
    fix = spark.createDataFrame(
        [(9, 2, 4, 2, None, 1, 11, "11", 1, 0.0, 50, "\\N", None, None, None, "\\N", "\\N", 1, "2021-05-01")],
        raw["results"].schema,
    )
    results = raw["results"].unionByName(fix)
    scored = PR.scored_finishes(
        P.processed_state(results, "results"), P.processed_state(raw["drivers"], "drivers"),
        P.processed_state(raw["constructors"], "constructors"), P.processed_state(raw["races"], "races"),
    )
    assert scored.filter("race_id = 2 AND driver_id = 4").count() == 0
    assert scored.count() == 8


def test_scores_keep_the_names_of_their_first_drop(raw):
    """Driver 2 is renamed in the second drop and the red team in the third; race 1's second place is sent again."""
    again = raw["results"].filter("resultId = 2").withColumn("file_date", F.lit(D3)).withColumn("points", F.lit(8.5).cast("float"))
    unplaced = raw["results"].filter("resultId = 9").withColumn("file_date", F.lit(D3)).withColumn("position", F.lit(None).cast("int"))
    results = raw["results"].unionAll(again).unionAll(unplaced)
    renamed = F.when(F.col("driverId") == 2, F.struct(F.lit("New").alias("forename"), F.lit("Name").alias("surname"))).otherwise(F.col("name"))
    drivers = raw["drivers"].unionAll(raw["drivers"].withColumn("name", renamed).withColumn("file_date", F.lit(D2)))
    teams = raw["constructors"]
    teams = teams.unionAll(teams.withColumn("name", F.upper("name")).withColumn("file_date", F.lit(D3)))
    scored = PR.calculated_race_results_state(results, drivers, teams, raw["races"])
    found = {(r.race_id, r.driver_id): (r.driver_name, r.team_name, r.points, r.updated_date is not None) for r in scored.collect()}
    assert found[1, 2] == ("D2 X", "Red", 8, True)
    assert found[2, 2] == ("New Name", "Red", 15, False)
    assert found[3, 2] == ("New Name", "RED", 10, False)
    assert (2, 4) not in found and len(found) == 8
