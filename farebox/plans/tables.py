"""The study's tables, derived lazily from one data folder.

A ``TripTables`` names the input tables of a folder (``yellow_trips``,
``green_trips``, ``zone_lookup``, ``zone_shapes``, ``tip_requests``, each a
Parquet file or folder) and builds every derived table as a Spark plan:
scan -> clean -> features -> capped sample -> zone names -> model table.

Two small facts are collected to the driver, both bounded by the number of
delivery files rather than the number of trips: the file listing (for the
month position) and clean rows per file (for the sampling cut-offs). The model
table feeds many outputs and model fits, so it is written once per folder.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.config import FLEETS, MODEL_TABLE_COLUMNS, SEED, TRAIN_MONTHS, VALID_MONTHS
from farebox.operators import cleaning, enrich, sampling
from farebox.session import written
from farebox.sources import trips as trip_source
from farebox.sources import zones as zone_source
from farebox.sources.requests import read_requests


@dataclass
class TripTables:
    spark: SparkSession
    data_dir: str
    caps: dict[str, int] = field(default_factory=lambda: {f.name: f.sample_cap for f in FLEETS})
    seed: int = SEED
    _file_rows: list | None = None
    _model: DataFrame | None = None
    #: Models fitted on these tables, by fleet and settings.
    models: dict = field(default_factory=dict)
    #: All test trips with their scores, once written.
    scored: DataFrame | None = None

    def path(self, table: str) -> str:
        return f"{self.data_dir.rstrip('/')}/{table}.parquet"

    def fleet_paths(self) -> dict[str, str]:
        return {f.name: self.path(f.table) for f in FLEETS}

    # Raw and standardised trips ------------------------------------------------
    def raw(self, fleet_name: str) -> DataFrame:
        fleet = next(f for f in FLEETS if f.name == fleet_name)
        return trip_source.read_raw(self.spark, self.path(fleet.table), fleet, with_ids=False)

    def scan(self, keep_ids: bool = False) -> DataFrame:
        return trip_source.scan_trips(self.spark, self.fleet_paths(), keep_ids=keep_ids)

    def file_month_table(self) -> DataFrame:
        delivered = [(fleet, name) for fleet, path in self.fleet_paths().items()
                     for name in trip_source.delivered_names(self.spark, path)]
        return trip_source.file_months(self.scan(), delivered)

    def file_rows(self) -> list:
        if self._file_rows is None:
            self._file_rows = self.file_month_table().collect()
        return self._file_rows

    def with_month(self, df: DataFrame) -> DataFrame:
        return trip_source.with_file_month(df, self.file_rows())

    def scan_with_month(self, keep_ids: bool = False) -> DataFrame:
        return self.with_month(self.scan(keep_ids=keep_ids))

    def clean(self, keep_ids: bool = True) -> DataFrame:
        pushed = trip_source.scan_trips(self.spark, self.fleet_paths(), clean_only=True, keep_ids=keep_ids)
        return self.with_month(cleaning.clean_trips(pushed))

    def features(self, keep_ids: bool = True) -> DataFrame:
        return cleaning.trip_features(self.clean(keep_ids=keep_ids), keep_ids=keep_ids)

    def test_features(self) -> DataFrame:
        """Features of the test months. The filter on file names reaches the Parquet scan."""
        fitted = (*TRAIN_MONTHS, *VALID_MONTHS)
        files = [r["source_file"] for r in self.file_rows() if r["source_file"] and r["pickup_month"] not in fitted]
        name = F.col("source_file")
        wanted = self.clean(keep_ids=False).where(name.isin(files) | name.isNull())
        return cleaning.trip_features(wanted, keep_ids=False).where(F.col("month_split") == "test")

    # Zones ---------------------------------------------------------------------
    def lookup(self) -> DataFrame:
        return zone_source.read_zone_lookup(self.spark, self.path("zone_lookup"))

    def shapes(self) -> DataFrame:
        return zone_source.read_zone_shapes(self.spark, self.path("zone_shapes"))

    def enriched(self, keep_ids: bool = False) -> DataFrame:
        """Every clean trip with its features and zone names (no sampling)."""
        return enrich.zone_enrich(self.features(keep_ids=keep_ids), self.lookup())

    # Model table ---------------------------------------------------------------
    def sampled_features(self) -> DataFrame:
        return sampling.capped_sample(
            self.features(keep_ids=False), ["taxi_type", "source_file"], self.caps, self.seed, cap_col="taxi_type")

    def model_rows(self) -> DataFrame:
        """The model table with the file name kept (written once for the folder's tables)."""
        if self._model is None:
            rows = enrich.zone_enrich(self.sampled_features(), self.lookup())
            keep = list(MODEL_TABLE_COLUMNS) + ["source_file"]
            self._model = written(rows.select(*keep), "model-rows")
        return self._model

    def model_table(self) -> DataFrame:
        return self.model_rows().select(*MODEL_TABLE_COLUMNS)

    # Requests ------------------------------------------------------------------
    def requests(self) -> DataFrame:
        return read_requests(self.spark, self.path("tip_requests"))


_OPEN: dict[tuple[str, str], tuple[frozenset, TripTables]] = {}


def _input_files(spark: SparkSession, tables: TripTables) -> frozenset:
    """Path, size and time of every trip and lookup file, read from the listing alone."""
    paths = [*tables.fleet_paths().values(), tables.path("zone_lookup")]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return frozenset(tuple(r) for r in files.select("path", "length", "modificationTime").collect())


def tables_for(spark: SparkSession, data_dir: str) -> TripTables:
    """The folder's tables, kept for the application while its input files stay the same.

    A new, changed or removed file gives fresh tables.
    """
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"))
    for old in [k for k in _OPEN if k[0] != key[0]]:
        del _OPEN[old]
    try:
        files = _input_files(spark, TripTables(spark, data_dir))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return TripTables(spark, data_dir)  # a read names the table that is missing
    if key not in _OPEN or _OPEN[key][0] != files:
        _OPEN[key] = files, TripTables(spark, data_dir)
    return _OPEN[key][1]


def without_ids(df: DataFrame) -> DataFrame:
    """Drop the internal identity columns before a result leaves the library."""
    return df.drop(*[c for c in trip_source.ID_COLUMNS if c in df.columns])
