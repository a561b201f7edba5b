"""Crossed effects against a dense solution; podium forecasts against their own rules."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.jobs.common import RaceData
from paddock.operators.effects import crossed_effects
from paddock.plans import forecast as FC
from tests.conftest import data_dir


def test_effects_equal_the_dense_solution(spark):
    draw = np.random.default_rng(4)
    rows = [(int(d), f"team {t}", float(v)) for d, t, v in zip(draw.integers(0, 40, 900) ** 2 // 40, draw.integers(0, 9, 900), draw.integers(1, 11, 900))]
    rows += [(99, "alone", 7.0)] * 3 + [(None, "team 1", 5.0), (1, "team 1", None)]
    sides = crossed_effects(spark.createDataFrame(rows, "driver int, team string, value double"), "driver", "team", "value", 10.0)
    found = {row.entity: row for side in sides for row in side.collect()}
    known = [row for row in rows if None not in row]
    names = sorted({row[0] for row in known}) + sorted({row[1] for row in known})
    design = np.array([[name in row[:2] for name in names] for row in known], float)
    values = np.array([row[2] for row in known])
    dense = np.linalg.solve(design.T @ design + 10 * np.eye(len(names)), design.T @ (values - values.mean()))
    assert list(found) and set(found) == set(names)
    assert max(abs(found[name].effect - effect) for name, effect in zip(names, dense)) < 1e-8
    assert all(found[name].finishes == n for name, n in zip(names, design.sum(0)))


@pytest.fixture(scope="module")
def inputs(spark):
    data = RaceData(spark, data_dir("sf0.01"))
    return data.processed("results"), data.processed("races")


def test_forecast_beats_the_average_share(inputs):
    features = FC.podium_features(*inputs)
    rows = FC.podium_forecast(features, 2015).collect()
    share = features.where("race_year < 2015").agg(F.avg(F.col("podium").cast("int"))).first()[0]
    loss = lambda chance: -sum(math.log(chance(row) if row.podium else 1 - chance(row)) for row in rows) / len(rows)
    assert len(rows) > 500 and loss(lambda row: row.podium_probability) <= 0.98 * loss(lambda row: share)


def test_outcomes_move_no_forecast_of_that_race_or_an_earlier_one(inputs):
    results, races = inputs
    changed = races.where("race_year = 2018 AND round >= 2").orderBy("round").first()
    turned = results.withColumn("position", F.when(F.col("race_id") == changed.race_id, 12 - F.col("position")).otherwise(F.col("position")))
    chances = lambda rows: {(row.race_id, row.driver_id): row.podium_probability for row in FC.podium_forecast(FC.podium_features(rows, races), 2015).collect()}
    before, after = chances(results), chances(turned)
    moved = {race for race, driver in before if abs(before[race, driver] - after[race, driver]) > 1e-12}
    when = {row.race_id: (row.race_year, row["round"]) for row in races.collect()}
    assert moved and all(when[race] > (changed.race_year, changed["round"]) for race in moved)
