"""Declared schemas and keys of the eight raw datasets.

Each drop folder ``<raw root>/<file_date>/`` holds the files named here.  CSV
columns bind by position, so the order of every schema is significant.  Ids
are 64-bit throughout.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class DatasetSpec:
    """How one raw dataset is stored in a drop and how its rows are keyed."""

    name: str
    path: str  # file or folder name inside a drop folder
    fmt: str  # "csv" or "json"
    ddl: str  # declared schema, in file column order
    key: tuple[str, ...]  # raw key columns used by the ingest jobs
    options: dict[str, str] = field(default_factory=dict)
    dimension: bool = False  # full snapshot per drop, replaced on load

    @property
    def schema(self) -> T.StructType:
        return T._parse_datatype_string(self.ddl)  # type: ignore[attr-defined]


# In the source's CSV files a quote inside a quoted field is doubled.
CIRCUITS = DatasetSpec(
    "circuits",
    "circuits.csv",
    "csv",
    "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
    "lat DOUBLE, lng DOUBLE, alt INT, url STRING",
    ("circuitId",),
    {"header": "true", "escape": '"'},
    dimension=True,
)
RACES = DatasetSpec(
    "races",
    "races.csv",
    "csv",
    "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, "
    "time STRING, url STRING",
    ("raceId",),
    {"header": "true", "escape": '"'},
)
CONSTRUCTORS = DatasetSpec(
    "constructors",
    "constructors.json",
    "json",
    "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING",
    ("constructorId",),
    dimension=True,
)
DRIVERS = DatasetSpec(
    "drivers",
    "drivers.json",
    "json",
    "driverId BIGINT, driverRef STRING, number INT, code STRING, "
    "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING",
    ("driverId",),
    dimension=True,
)
RESULTS = DatasetSpec(
    "results",
    "results.json",
    "json",
    "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
    "grid INT, position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, "
    "time STRING, milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, "
    "fastestLapSpeed STRING, statusId BIGINT",
    ("raceId", "driverId"),
)
PIT_STOPS = DatasetSpec(
    "pit_stops",
    "pit_stops.json",
    "json",
    "raceId BIGINT, driverId BIGINT, stop STRING, lap INT, time STRING, duration STRING, "
    "milliseconds INT",
    ("raceId", "driverId", "stop"),
    {"multiLine": "true"},
)
LAP_TIMES = DatasetSpec(
    "lap_times",
    "lap_times",
    "csv",
    "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT",
    ("raceId", "driverId", "lap"),
    {"escape": '"'},
)
QUALIFYING = DatasetSpec(
    "qualifying",
    "qualifying",
    "json",
    "qualifyingId BIGINT, qualifyId BIGINT, raceId BIGINT, driverId BIGINT, "
    "constructorId BIGINT, number INT, position INT, q1 STRING, q2 STRING, q3 STRING",
    ("qualifyingId", "raceId"),
    {"multiLine": "true"},
)

DATASETS: dict[str, DatasetSpec] = {
    spec.name: spec
    for spec in (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
}

# The text the source system writes for "no value" in string fields.
NO_VALUE = "\\N"
