"""Filter, join, quality and lap jobs against expected-result SQL run in DuckDB (sf0.01)."""

import math

import pytest

from paddock.jobs import explore as JE
from paddock.jobs import quality as JQ
from paddock.plans import explore as E
from paddock.plans import laps as L
from paddock.plans import quality as Q
from tests.conftest import assert_same_rows

CASES = [
    (JE.races_in_early_rounds, E.RACES_IN_EARLY_ROUNDS_SQL),
    (JE.races_in_year_ranges, E.RACES_IN_YEAR_RANGES_SQL),
    (JE.circuits_races_inner, E.CIRCUITS_RACES_INNER_SQL),
    (JE.circuits_races_left, E.CIRCUITS_RACES_LEFT_SQL),
    (JE.circuits_races_right, E.CIRCUITS_RACES_RIGHT_SQL),
    (JE.circuits_races_full, E.CIRCUITS_RACES_FULL_SQL),
    (JE.circuits_with_races, E.CIRCUITS_WITH_RACES_SQL),
    (JE.circuits_without_races, E.CIRCUITS_WITHOUT_RACES_SQL),
    (JE.first_rows, E.FIRST_ROWS_SQL),
    (JQ.results_per_race_inventory, Q.RESULTS_PER_RACE_INVENTORY_SQL),
    (JQ.reconcile_counts, Q.RECONCILE_COUNTS_SQL),
    (JQ.describe_circuits, Q.DESCRIBE_CIRCUITS_SQL),
    (JQ.drop_change_report, Q.DROP_CHANGE_REPORT_SQL),
    (JQ.lap_coverage_check, Q.LAP_COVERAGE_CHECK_SQL),
    (JQ.pit_stop_summary, L.PIT_STOP_SUMMARY_SQL),
    (JQ.fastest_lap_per_race, L.FASTEST_LAP_PER_RACE_SQL),
    (JQ.lap_time_consistency, L.LAP_TIME_CONSISTENCY_SQL),
    (JQ.race_gap_trace, L.RACE_GAP_TRACE_SQL),
    (JQ.overtakes, L.OVERTAKES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, duck_sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck_sf001, sql)


def test_with_and_without_races_partition_the_circuits(spark, sf001):
    hosted = {r.circuit_id for r in JE.circuits_with_races(spark, sf001).collect()}
    idle = {r.circuit_id for r in JE.circuits_without_races(spark, sf001).collect()}
    left = {r.circuit_id for r in JE.circuits_races_left(spark, sf001).collect()}
    assert hosted.isdisjoint(idle) and hosted | idle == left


def test_first_rows_zero(spark, sf001):
    assert JE.first_rows(spark, sf001, n=0).count() == 0


def test_median_rank_within_one_percent(spark, sf001, duck_sf001):
    got = {r.race_id: (r.laps_counted, r.median_ms) for r in JQ.approx_lap_time_median(spark, sf001).collect()}
    sql = "WITH " + L.PROCESSED_LAP_TIMES_CTE + """
      SELECT race_id, list(milliseconds ORDER BY milliseconds) FROM processed_lap_times
      WHERE milliseconds IS NOT NULL GROUP BY race_id"""
    exact = dict(duck_sf001.execute(sql).fetchall())
    assert set(got) == set(exact)
    for race, values in exact.items():
        n, median = got[race]
        assert n == len(values)
        target = math.ceil(n / 2)
        slack = max(1, int(0.01 * n))
        ranks = [i + 1 for i, v in enumerate(values) if v == median]
        assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_distinct_drivers_estimate(spark, sf001, duck_sf001):
    got = {r.race_year: (r.result_rows, r.approx_drivers) for r in JQ.approx_distinct_drivers_per_season(spark, sf001).collect()}
    from paddock.plans.processed import PROCESSED_RACES_CTE, PROCESSED_RESULTS_CTE
    sql = "WITH " + PROCESSED_RESULTS_CTE + "," + PROCESSED_RACES_CTE + """
      SELECT race_year, count(*), count(DISTINCT driver_id) FROM processed_results p
      JOIN processed_races r USING (race_id) GROUP BY race_year"""
    exact = {y: (n, d) for y, n, d in duck_sf001.execute(sql).fetchall()}
    assert set(got) == set(exact)
    for year, (rows, drivers) in exact.items():
        assert got[year][0] == rows
        if drivers < 100:
            assert got[year][1] == drivers
        else:
            assert abs(got[year][1] - drivers) <= 0.05 * drivers


def test_overtakes_on_track_and_by_pit_stop(spark):
    laps = spark.createDataFrame(  # 1 falls behind 2 by a stop, then 3 passes both; 2 has no lap 4; race 9 records no stops
        [(5, 1, 1, 1), (5, 2, 1, 2), (5, 3, 1, 3), (5, 1, 2, 2), (5, 2, 2, 1), (5, 3, 2, 3),
         (5, 1, 3, 3), (5, 2, 3, 2), (5, 3, 3, 1), (5, 1, 4, 2), (5, 3, 4, 1), (5, 2, 5, 1), (5, 1, 5, 2), (9, 1, 1, 1)],
        "race_id bigint, driver_id bigint, lap int, position int",
    )
    stops = spark.createDataFrame([(5, 1, 2), (5, 1, 2)], "race_id bigint, driver_id bigint, lap int")
    got = sorted(tuple(r) for r in L.overtakes(laps, stops).collect())
    assert got == [(5, 1, 0, 2, 0, 2), (5, 2, 1, 1, 1, 0), (5, 3, 2, 0, 1, 0), (9, 1, 0, 0, None, None)]
