"""Ingest, presentation and storage jobs: expected-result SQL where results are
fixed, and the stored copies equal what they were written from."""

import pytest

from paddock.jobs import ingest as JI
from paddock.jobs import quality as JQ
from paddock.jobs import storage as JS
from paddock.plans import processed as P
from paddock.plans import quality as Q
from tests.conftest import assert_same_rows

STAMPS = ("ingestion_date", "created_date", "updated_date")


def _without_stamps(df):
    return df.drop(*[c for c in STAMPS if c in df.columns])


INGEST = [
    (JI.ingest_circuits, P.PROCESSED_CIRCUITS_CTE, "processed_circuits",
     "circuit_id, circuit_ref, name, location, country, latitude, longitude, altitude, '' AS data_source, file_date"),
    (JI.ingest_races, P.PROCESSED_RACES_CTE, "processed_races", "*"),
    (JI.ingest_constructors, P.PROCESSED_CONSTRUCTORS_CTE, "processed_constructors", "*"),
    (JI.ingest_drivers, P.PROCESSED_DRIVERS_CTE, "processed_drivers", "*"),
    (JI.ingest_results, P.PROCESSED_RESULTS_CTE, "processed_results", "*"),
    (JI.ingest_pit_stops, P.PROCESSED_PIT_STOPS_CTE, "processed_pit_stops", "*"),
    (JI.ingest_lap_times, P.PROCESSED_LAP_TIMES_CTE, "processed_lap_times", "*"),
    (JI.ingest_qualifying, P.PROCESSED_QUALIFYING_CTE, "processed_qualifying", "*"),
]


@pytest.mark.parametrize("job,cte,name,cols", INGEST, ids=[c[0].__name__ for c in INGEST])
def test_ingest_matches_expected_sql(spark, sf001, duck_sf001, job, cte, name, cols):
    assert_same_rows(_without_stamps(job(spark, sf001)), duck_sf001, f"WITH {cte} SELECT {cols} FROM {name}")


def test_ingest_columns_and_types(spark, sf001):
    df = JI.ingest_results(spark, sf001)
    assert df.columns[-2:] == ["ingestion_date", "file_date"]
    types = dict(df.dtypes)
    assert types["result_id"] == "bigint" and types["points"] == "float" and "status_id" not in types


CASES = [
    (JS.overwrite_race_partitions, JS.OVERWRITE_RACE_PARTITIONS_SQL),
    (JS.reload_drop_partitions, JS.RELOAD_DROP_PARTITIONS_SQL),
    (JS.publish_views, JS.PUBLISH_VIEWS_SQL),
    (JQ.validate_drop, Q.VALIDATE_DROP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, duck_sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck_sf001, sql)


def test_external_table_files_survive_drop(spark, sf001, tmp_path):
    location = str(tmp_path / "ext")
    name = "default.race_results_ext_test"
    first = JS.register_external_table(spark, sf001, name=name, location=location).count()
    spark.sql(f"DROP TABLE {name}")
    from paddock.sinks.tables import register_location
    again = register_location(spark, name, location, partitioned=True)
    assert again.filter("race_year = 2020").count() == first
    spark.sql(f"DROP TABLE {name}")


def test_append_races_keeps_every_raw_row(spark, sf001, duck_sf001):
    n = duck_sf001.execute("SELECT count(*) FROM races").fetchone()[0]
    assert JS.append_races_unchecked(spark, sf001).count() == n


def test_process_drop_counts(spark, sf001, duck_sf001):
    assert_same_rows(JS.process_drop(spark, sf001), duck_sf001, JS.PROCESS_DROP_SQL)
