"""Column expressions shared by the plans.  All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.sources.schemas import NO_VALUE


def snake_case(name: str) -> str:
    """``fastestLapSpeed`` -> ``fastest_lap_speed``; ``raceId`` -> ``race_id``."""
    return re.sub(r"(?<=[a-z0-9])([A-Z])", r"_\1", name).lower()


def renamed(df: DataFrame, mapping: dict[str, str] | None = None, drop: tuple[str, ...] = ()) -> DataFrame:
    """One projection that renames every column to snake_case (or per ``mapping``)
    and removes ``drop``; a single ``select`` keeps the plan to one Project."""
    mapping = mapping or {}
    return df.select(
        *[F.col(c).alias(mapping.get(c, snake_case(c))) for c in df.columns if c not in drop]
    )


def full_name(forename: Column, surname: Column) -> Column:
    """Forename, one space, surname, untrimmed; NULL if either part is NULL."""
    return F.concat(forename, F.lit(" "), surname)


def start_timestamp(date: Column, time: Column) -> Column:
    """A race date plus its 'HH:mm:ss' start time as a UTC timestamp.

    The no-value marker and times that do not parse ('2pm', '25:61:00') give
    NULL instead of failing the load, as ANSI mode would with ``to_timestamp``.
    """
    text = F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit(" "), time)
    return F.when(time == F.lit(NO_VALUE), F.lit(None).cast("timestamp")).otherwise(
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))
    )


def position_score(base: int, position: Column) -> Column:
    """Score of a classified finish: ``base - position`` (11 or 21 in practice)."""
    return F.lit(base) - position


def load_time(when: str | None = None) -> Column:
    """The load timestamp: ``current_timestamp()`` unless a fixed time is given."""
    return F.current_timestamp() if when is None else F.lit(when).cast("timestamp")
