"""Stops in the middle of a write, drops that arrive in parts, and quoted raw files.  All rows are made up."""

from __future__ import annotations

import json
import shutil

import pytest
from pyspark.sql import functions as F

from paddock import loads as PL
from paddock.plans import quality as Q
from paddock.sinks import tables as S
from paddock.sources.drops import read_raw
from paddock.sources.scans import read_csv_inferred, read_csv_untyped, register_raw_tables

LAPS = "raceId bigint, driverId bigint, lap int, position int, time string, milliseconds int, file_date string"


def laps(spark, day, numbers):
    return spark.createDataFrame([(1, 1, lap, 1, "1:30.000", 90000 + lap, day) for lap in numbers], LAPS)


def stop_while_publishing(monkeypatch, partitions_of):
    """The next publication loses the old partitions and stops before the new ones arrive."""
    publish = S.publish_staged

    def stop(spark, staging, target, *args, **kwargs):
        monkeypatch.setattr(S, "publish_staged", publish)
        for folder in partitions_of(target):
            shutil.rmtree(folder)
        raise RuntimeError("stopped")

    monkeypatch.setattr(S, "publish_staged", stop)


def test_plain_retry_repairs_an_interrupted_write(spark, tmp_path, monkeypatch):
    layers = PL.Layers(str(tmp_path), "processed_retry", "presentation_retry")
    days = {"2024-01-01": laps(spark, "2024-01-01", range(1, 6)), "2024-01-08": laps(spark, "2024-01-08", range(5, 8))}
    load = lambda day: PL.run_job(PL.Run(spark, layers, lambda _, d: days[d], day), "ingest_lap_times")
    load("2024-01-01")
    stop_while_publishing(monkeypatch, lambda target: (tmp_path / "processed/lap_times").glob("race_bucket=*"))
    with pytest.raises(RuntimeError):
        load("2024-01-08")
    PL.repair_staged_writes(spark, layers)
    load("2024-01-08")
    assert S.read_stored(spark, layers.path("lap_times")).count() == 7
    # A second repair finds nothing to do, so an old copy cannot replace newer rows.
    S.overwrite_staged(spark, spark.read.parquet(layers.path("lap_times")).where("lap > 1").checkpoint(), layers.path("lap_times"), ["race_bucket"])
    PL.repair_staged_writes(spark, layers)
    assert S.read_stored(spark, layers.path("lap_times")).count() == 6


def test_reset_forgets_the_drops_before_it(spark, tmp_path):
    layers = PL.Layers(str(tmp_path), "processed_reset", "presentation_reset")
    PL.Run(spark, layers, lambda *_: None, "2024-01-01").log("*", "drop_done")
    assert PL.completed_drops(spark, layers) == {"2024-01-01"}
    PL.reset_layers(spark, layers)
    assert PL.completed_drops(spark, layers) == set()


def test_a_missing_stored_row_shows_in_the_count_check(spark):
    source = spark.range(10)
    assert Q.reconcile_counts(source, source.where("id > 0")).first().difference == 1


def test_raw_files_with_doubled_quotes(spark, tmp_path):
    day = tmp_path / "2024-01-01"
    for folder in ("lap_times", "qualifying"):
        (day / folder).mkdir(parents=True)
    (day / "circuits.csv").write_text('circuitId,circuitRef,name,location,country,lat,lng,alt,url\n7,old,"The ""Old"", Ring",Town,Land,1.5,2.5,30,u\n')
    (day / "races.csv").write_text('raceId,year,round,circuitId,name,date,time,url\n3,2024,1,7,"""Grand"" Prix, One",2024-05-01,14:00:00,u\n')
    (day / "lap_times/1.csv").write_text('3,1,1,2,"1:30.000",90000\n')
    write = lambda path, rows: path.write_text("\n".join(json.dumps(row) for row in rows))
    write(day / "constructors.json", [{"constructorId": 1, "constructorRef": "t", "name": 'The "T"', "nationality": "N", "url": "u"}])
    write(day / "drivers.json", [{"driverId": 1, "name": {"forename": "A", "surname": "B"}, "number": "\\N"}])
    write(day / "results.json", [{"resultId": 1, "raceId": 3, "driverId": 1, "position": "\\N", "points": 1.5}])
    (day / "pit_stops.json").write_text('[\n{"raceId": 3, "driverId": 1,\n "stop": "1", "lap": 9}]')
    (day / "qualifying/a.json").write_text('[{"qualifyId": 4, "raceId": 3,\n "driverId": 1, "q1": "1:20.1"}]')
    read = lambda name: read_raw(spark, str(tmp_path), name, "2024-01-01").first()
    assert (read("circuits").name, read("circuits").location, read("circuits").alt) == ('The "Old", Ring', "Town", 30)
    assert (read("races").name, str(read("races").date)) == ('"Grand" Prix, One', "2024-05-01")
    assert (read("lap_times").time, read("lap_times").milliseconds) == ("1:30.000", 90000)
    assert read("constructors").name == 'The "T"' and read("drivers").name.surname == "B" and read("drivers").number is None
    assert (read("results").position, read("results").points) == (None, 1.5)
    assert (read("pit_stops").lap, read("qualifying").qualifyId, read("qualifying").q1) == (9, 4, "1:20.1")
    assert read_csv_untyped(spark, str(day / "circuits.csv")).where(F.col("_c0") == "7").first()._c3 == "Town"
    assert read_csv_inferred(spark, str(day / "circuits.csv")).first().location == "Town"
    counts = register_raw_tables(spark, str(tmp_path), "2024-01-01", "raw_quoted").collect()
    assert len(counts) == 8 and all(row.row_count == 1 for row in counts)
    assert spark.table("raw_quoted.circuits").first().location == "Town"
