"""The drop tables of one folder and the layers derived from them."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from paddock import loads as PL
from paddock.plans import presentation as PR
from paddock.plans import processed as P
from paddock.session import scratch_folder
from paddock.sinks.tables import bucket_width
from paddock.sources.drops import drop_table
from paddock.sources.schemas import DATASETS


def new_layers(spark: SparkSession, data: RaceData | None = None, folder: str | None = None) -> PL.Layers:
    """Empty layers, by default in a new folder below the shared checkpoint folder; given the drops, sized for their races."""
    suffix = uuid.uuid4().hex[:8]
    layers = PL.Layers(folder or scratch_folder(spark, "layers"), f"processed_{suffix}", f"presentation_{suffix}")
    if data is not None:
        layers.bucket_width = bucket_width(data.raw("races"))
    return layers


def store(data: RaceData, table: str, rows: DataFrame) -> DataFrame:
    """Store rows as a table of new layers, partitioned as the pipeline expects, and return the stored rows."""
    layers = new_layers(data.spark, data if PL.TABLES[table].bucketed else None)
    return PL.store_table(data.spark, layers, table, rows)


class RaceData:
    """Lazy access to the eight drop tables in ``tables_dir`` and their layers."""

    def __init__(self, spark: SparkSession, tables_dir: str, raw: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self._raw = dict(raw or {})  # tables given here are not read from the folder

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = drop_table(self.spark, self.tables_dir, name)
        return self._raw[name]

    @cached_property
    def drops(self) -> list[str]:
        """Every drop date in the eight tables, ascending.  Only these few
        partition values are brought to the driver."""
        dates = None
        for name in DATASETS:
            part = self.raw(name).select("file_date")
            dates = part if dates is None else dates.union(part)
        return sorted(r.file_date for r in dates.distinct().collect())

    @property
    def last_drop(self) -> str:
        return self.drops[-1]

    def before(self, file_date: str) -> str | None:
        earlier = [d for d in self.drops if d < file_date]
        return earlier[-1] if earlier else None

    def processed(self, name: str, upto: str | None = None) -> DataFrame:
        return P.processed_state(self.raw(name), name, upto)

    def race_results(self, upto: str | None = None) -> DataFrame:
        return PR.race_results_state(
            self.raw("results"), self.raw("races"), self.raw("circuits"),
            self.raw("drivers"), self.raw("constructors"), upto,
        )

    def scored(self, upto: str | None = None) -> DataFrame:
        """Scored top-ten finishes as the merges store them, names as first stored."""
        return self.calculated(upto).drop("created_date", "updated_date")

    def calculated(self, upto: str | None = None) -> DataFrame:
        return PR.calculated_race_results_state(
            self.raw("results"), self.raw("drivers"), self.raw("constructors"), self.raw("races"), upto
        )
