"""Separating two crossed influences on a value, such as driver and team on a score.

Every value is modelled as the overall mean plus one effect for each side.  The
effects minimise the squared errors plus a penalty on their own squares, so each has
exactly one value, however the two sides are connected.

The conditions for the minimum are linear.  One side is eliminated, the other solved
by conjugate gradients; each step is two joins and sums over the observed pairs, with
no table of all pairs and nothing but a few sums on Spark's driver.  The penalty bounds the
smallest eigenvalue, which turns the remaining residual into a bound on the error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.session import scratch_folder

TOLERANCE = 1e-9  # largest error of the solved side's effects
RESTART = 50


def _total(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0.0))


def crossed_effects(rows: DataFrame, one: str, other: str, value: str, penalty: float) -> tuple[DataFrame, DataFrame]:
    """Effects of both sides on a value: for each a table (entity, finishes, average, effect).

    ``finishes`` counts an entity's rows and ``average`` is their mean value.  ``other``
    should be the side with fewer entities.  The penalty must be positive; rows with a
    missing value or side take no part, and no rows give no effects.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive")
    spark, folder = rows.sparkSession, scratch_folder(rows.sparkSession, "effects")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    known = rows.select(F.col(one).alias("a"), F.col(other).alias("b"), F.col(value).cast("double").alias("value")).dropna()
    pairs = stored(known.groupBy("a", "b").agg(F.count("value").alias("n"), F.sum("value").alias("total")), "pairs")
    mean = pairs.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    side = lambda key: pairs.groupBy(key).agg(F.sum("n").alias("rows"), F.sum("total").alias("sum"), F.sum(F.col("total") - mean * F.col("n")).alias("excess"))
    eliminated, solved = stored(side("a"), "a"), stored(side("b"), "b")
    links = stored(pairs.join(eliminated, "a").select("a", "b", "n", (F.col("n") / (F.col("rows") + penalty)).alias("share")), "links")

    def through(vector: DataFrame, name: str) -> DataFrame:
        """For each b, what a column of the solved side sends back to it through the eliminated one."""
        sent = links.join(vector.select("b", F.col(name).alias("x")), "b").groupBy("a").agg(F.sum(F.col("n") * F.col("x")).alias("sent"))
        return links.join(sent, "a").groupBy("b").agg(F.sum(F.col("share") * F.col("sent")).alias("back"))

    told = links.join(eliminated, "a").groupBy("b").agg(F.sum(F.col("share") * F.col("excess")).alias("told"))
    target = solved.join(told, "b").select("b", (F.col("rows") + penalty).alias("weight"), (F.col("excess") - F.col("told")).alias("wanted"), F.lit(0.0).alias("effect"))
    state, step = stored(target, "start"), 0
    while True:
        # The true residual, then up to RESTART conjugate steps from it.
        residual = F.col("wanted") - F.col("weight") * F.col("effect") + F.col("back")
        state = stored(state.join(through(state, "effect"), "b").select("b", "weight", "wanted", "effect", residual.alias("left"), (residual / F.col("weight")).alias("way")), f"residual{step}")
        size, slope = state.agg(_total(F.col("left") ** 2), _total(F.col("left") ** 2 / F.col("weight"))).first()
        if size**0.5 <= TOLERANCE * penalty:
            break
        for _ in range(RESTART):
            step += 1
            state = stored(state.join(through(state, "way"), "b").withColumn("sent", F.col("weight") * F.col("way") - F.col("back")).drop("back"), f"step{step}")
            length = slope / state.agg(_total(F.col("way") * F.col("sent"))).first()[0]
            left = F.col("left") - length * F.col("sent")
            size, steeper = state.agg(_total(left**2), _total(left**2 / F.col("weight"))).first()
            turn, slope = steeper / slope, steeper
            state = state.select(
                "b", "weight", "wanted", (F.col("effect") + length * F.col("way")).alias("effect"), left.alias("left"), (left / F.col("weight") + turn * F.col("way")).alias("way")
            )
            if size**0.5 <= TOLERANCE * penalty / 10:
                break

    effects = state.select("b", "effect")
    explained = links.join(effects, "b").groupBy("a").agg(F.sum(F.col("n") * F.col("effect")).alias("explained"))
    first = eliminated.join(explained, "a").withColumn("effect", (F.col("excess") - F.col("explained")) / (F.col("rows") + penalty))
    shown = lambda table, key: table.select(F.col(key).alias("entity"), F.col("rows").alias("finishes"), (F.col("sum") / F.col("rows")).alias("average"), "effect")
    return shown(first, "a"), shown(solved.join(effects, "b"), "b")
