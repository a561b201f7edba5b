"""Podium forecasts from what is known before a race starts.

A driver's chance follows from the size of the field and from how often the driver
and the team reached the podium in earlier races, compared with what the fields of
those races let expect.  A logistic regression, fitted on the seasons before the
first forecast one, weighs the three.  The record before a race adds up whole earlier
seasons and the season's earlier rounds, so no driver's career is gathered in one task.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["field", "driver_record", "team_record"]
PRIOR = 10.0  # expected podiums that a newcomer is taken to have reached


def record_before(entries: DataFrame, by: str) -> DataFrame:
    """For each race of a driver or team: podiums reached, against those expected, in all earlier races."""
    names = ["podiums", "expected"]
    rounds = entries.groupBy(by, "race_year", "round").agg(F.sum(F.col("podium").cast("int")).alias("podiums"), F.sum("share").alias("expected"))
    season = Window.partitionBy(by, "race_year").orderBy("round").rowsBetween(Window.unboundedPreceding, -1)
    career = Window.partitionBy(by).orderBy("race_year").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda name, window: F.coalesce(F.sum(name).over(window), F.lit(0.0))
    seasons = rounds.groupBy(by, "race_year").agg(*[F.sum(name).alias(name) for name in names])
    seasons = seasons.select(by, "race_year", *[before(name, career).alias(f"earlier_{name}") for name in names])
    in_season = rounds.select(by, "race_year", "round", *[before(name, season).alias(name) for name in names])
    reached, expected = (F.col(name) + F.col(f"earlier_{name}") + PRIOR for name in names)
    return in_season.join(seasons, [by, "race_year"]).select(by, "race_year", "round", F.log(reached / expected).alias("record"))


def podium_features(results: DataFrame, races: DataFrame) -> DataFrame:
    """One row per result of a known race, with its features and whether it was a podium."""
    known = results.join(races.select("race_id", "race_year", "round"), "race_id")
    fields = known.groupBy("race_id").agg(F.count(F.lit(1)).alias("entries"))
    podium = F.coalesce(F.col("position").between(1, 3), F.lit(False))
    # Even a field of three may see a retirement.
    share = F.least(3 / F.col("entries"), F.lit(0.95))
    entries = known.join(fields, "race_id").select(
        "race_id", "driver_id", "constructor_id", "race_year", "round", podium.alias("podium"), share.alias("share"), F.log(share / (1 - share)).alias("field")
    )
    for by, name in (("driver_id", "driver_record"), ("constructor_id", "team_record")):
        entries = entries.join(record_before(entries, by).withColumnRenamed("record", name), [by, "race_year", "round"], "left").fillna(0.0, [name])
    return entries.select("race_id", "driver_id", "race_year", "podium", *FEATURES)


def fitted_chance(learned: DataFrame) -> Column:
    """The chance of a podium as an expression of the features; without both outcomes to learn from, the field's share."""
    if learned.select("podium").distinct().count() < 2:
        return 1 / (1 + F.exp(-F.col("field")))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(learned.withColumn("label", F.col("podium").cast("double")))
    model = LogisticRegression(regParam=1e-3, maxIter=30).fit(rows.select("features", "label"))
    score = sum((float(weight) * F.col(name) for name, weight in zip(FEATURES, model.coefficients, strict=True)), F.lit(float(model.intercept)))
    return 1 / (1 + F.exp(-score))


def podium_forecast(features: DataFrame, first_season: int) -> DataFrame:
    """Podium chances of every entrant from a season on, learned from the seasons before it."""
    chance = fitted_chance(features.where(F.col("race_year") < first_season))
    return features.where(F.col("race_year") >= first_season).select("race_id", "driver_id", "race_year", chance.alias("podium_probability"), "podium")
