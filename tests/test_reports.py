"""Presentation and report jobs against expected-result SQL run in DuckDB (sf0.01)."""

import pytest
from paddock.jobs import reports as JR
from paddock.plans import insights as I


def test_parameter_is_bound_not_pasted(spark, sf001):
    with pytest.raises(Exception):
        JR.season_results_by_parameter(spark, sf001, "2020 OR 1=1").collect()


def test_empty_season_list_keeps_nothing(spark, sf001):
    assert JR.results_for_listed_seasons(spark, sf001, seasons=()).count() == 0
    assert JR.driver_season_points_rank(spark, sf001, seasons=()).count() == 0


def test_season_counts_one_row_for_missing_season(spark, sf001):
    rows = JR.season_result_counts(spark, sf001, season=1800).collect()
    assert len(rows) == 1 and rows[0].result_rows == 0 and rows[0].total_points is None


def test_progression_ends_at_season_total(spark, sf001):
    from pyspark.sql import functions as F
    prog = JR.season_points_progression(spark, sf001)
    last = prog.groupBy("race_year", "driver_id").agg(
        F.max_by("cumulative_points", F.struct("round", "race_id")).alias("final"), F.sum("points").alias("total")
    )
    assert last.filter(F.abs(F.col("final") - F.col("total")) > 1e-6).count() == 0
