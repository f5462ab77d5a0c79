"""Reading the fleets' monthly trip files with one declared schema.

Each fleet is read with its own declared raw schema (no inference, so a file
whose footer drifts is cast, not guessed), then standardised to one layout:
``pickup_datetime``/``dropoff_datetime`` replace the fleet's own timestamp
names, NaN in any double column becomes null, and fleet extras are dropped.

Every row also carries its identity in the input: the file name and the row's
position in that file (``_file_name``, ``_row_index``). Trips have no key, and
exact repeats occur, so this identity is what lets sampling pick each physical
row copy at most once, repeatably and independently of partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.config import FLEETS, Fleet
from farebox.session import checked_broadcast, run_together

D = T.DoubleType()
I = T.IntegerType()
L = T.LongType()
S = T.StringType()
NTZ = T.TimestampNTZType()


def _schema(fields: Iterable[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "yellow": _schema([
        ("VendorID", I), ("tpep_pickup_datetime", NTZ), ("tpep_dropoff_datetime", NTZ),
        ("passenger_count", D), ("trip_distance", D), ("RatecodeID", D),
        ("store_and_fwd_flag", S), ("PULocationID", I), ("DOLocationID", I),
        ("payment_type", L), ("fare_amount", D), ("extra", D), ("mta_tax", D),
        ("tip_amount", D), ("tolls_amount", D), ("improvement_surcharge", D),
        ("total_amount", D), ("congestion_surcharge", D), ("Airport_fee", D),
        ("source_file", S),
    ]),
    "green": _schema([
        ("VendorID", I), ("lpep_pickup_datetime", NTZ), ("lpep_dropoff_datetime", NTZ),
        ("store_and_fwd_flag", S), ("RatecodeID", D), ("PULocationID", I),
        ("DOLocationID", I), ("passenger_count", D), ("trip_distance", D),
        ("fare_amount", D), ("extra", D), ("mta_tax", D), ("tip_amount", D),
        ("tolls_amount", D), ("ehail_fee", D), ("improvement_surcharge", D),
        ("total_amount", D), ("payment_type", L), ("trip_type", D),
        ("congestion_surcharge", D), ("source_file", S),
    ]),
}

# Columns of the standardised trip table, in order.
SCAN_COLUMNS = (
    "taxi_type", "source_file", "pickup_datetime", "dropoff_datetime", "VendorID",
    "passenger_count", "trip_distance", "RatecodeID", "store_and_fwd_flag",
    "PULocationID", "DOLocationID", "payment_type", "fare_amount", "tip_amount",
    "total_amount",
)
ID_COLUMNS = ("_file_name", "_row_index")

SCAN_SCHEMA = _schema([
    ("taxi_type", S), ("source_file", S), ("pickup_datetime", NTZ), ("dropoff_datetime", NTZ),
    ("VendorID", I), ("passenger_count", D), ("trip_distance", D), ("RatecodeID", D),
    ("store_and_fwd_flag", S), ("PULocationID", I), ("DOLocationID", I), ("payment_type", L),
    ("fare_amount", D), ("tip_amount", D), ("total_amount", D),
])


def read_raw(spark: SparkSession, path: str, fleet: Fleet, with_ids: bool = True) -> DataFrame:
    """Raw rows of one fleet, declared schema, plus the row identity columns.

    A table that names each row's delivery file is read in one scan. Monthly files
    as delivered do not; there the row's own file gives the name.
    """
    listed = spark.read.parquet(path)
    if "source_file" in listed.columns:
        df = spark.read.schema(RAW_SCHEMAS[fleet.name]).parquet(path)
        ids = (F.col("_metadata.file_name").alias("_file_name"), F.col("_metadata.row_index").alias("_row_index"))
        return df.select("*", *ids) if with_ids else df
    df = read_delivered(spark, listed.inputFiles(), fleet)
    return df if with_ids else df.drop(*ID_COLUMNS)


def delivered_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the monthly files under ``path``, empty ones too; none if the rows name their files."""
    listed = spark.read.parquet(path)
    return [] if "source_file" in listed.columns else sorted(file_name(f) for f in listed.inputFiles())


def file_name(path: str) -> str:
    return unquote(path.rstrip("/").rpartition("/")[2])


def read_delivered(spark: SparkSession, files: list[str], fleet: Fleet) -> DataFrame:
    """Monthly files whose column types may differ: equal ones are read together, then cast.

    A row without the name of its delivery file gets that of the file it lies in.
    """
    groups: dict[str, list[str]] = {}
    # Each file's footer is a short job of its own.
    schemas = run_together(spark, lambda file: spark.read.parquet(file).schema.json(), sorted(files), threads=8)
    for file, schema in zip(sorted(files), schemas):
        groups.setdefault(schema, []).append(file)
    declared = [f for f in RAW_SCHEMAS[fleet.name].fields if f.name != "source_file"]
    frames = []
    for members in groups.values():
        part = spark.read.parquet(*members)
        lies_in = F.col("_metadata.file_name")
        name = F.coalesce("source_file", lies_in) if "source_file" in part.columns else lies_in
        frames.append(part.select(
            *[(F.col(f.name) if f.name in part.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in declared],
            name.alias("source_file"), lies_in.alias("_file_name"), F.col("_metadata.row_index").alias("_row_index")))
    return reduce(DataFrame.unionByName, frames)


def raw_clean_predicate(fleet: Fleet) -> Column:
    """The cleaning rule on raw column names, so Parquet can skip row groups.

    Card payment, positive fare and distance, both timestamps present and the
    dropoff strictly after the pickup. NaN compares greater than every number
    in Spark, so it is excluded explicitly.
    """
    pu, do = F.col(fleet.pickup_col), F.col(fleet.dropoff_col)
    return (
        (F.col("payment_type") == 1)
        & (F.col("fare_amount") > 0) & ~F.isnan("fare_amount")
        & (F.col("trip_distance") > 0) & ~F.isnan("trip_distance")
        & pu.isNotNull() & do.isNotNull() & (do > pu)
    )


def _nan_to_null(name: str) -> Column:
    return F.nanvl(F.col(name), F.lit(None).cast(D)).alias(name)


def standardize(raw: DataFrame, fleet: Fleet, keep_ids: bool = True) -> DataFrame:
    """One fleet's raw rows in the shared trip layout (see ``SCAN_COLUMNS``)."""
    doubles = {f.name for f in RAW_SCHEMAS[fleet.name].fields if isinstance(f.dataType, T.DoubleType)}
    cols: list[Column] = [F.lit(fleet.name).alias("taxi_type"), F.col("source_file")]
    cols.append(F.col(fleet.pickup_col).alias("pickup_datetime"))
    cols.append(F.col(fleet.dropoff_col).alias("dropoff_datetime"))
    for name in SCAN_COLUMNS[4:]:
        cols.append(_nan_to_null(name) if name in doubles else F.col(name))
    if keep_ids:
        cols.extend(F.col(c) for c in ID_COLUMNS)
    return raw.select(*cols)


def scan_fleet(
    spark: SparkSession,
    path: str,
    fleet: Fleet,
    clean_only: bool = False,
    keep_ids: bool = True,
) -> DataFrame:
    raw = read_raw(spark, path, fleet, with_ids=keep_ids)
    if clean_only:
        raw = raw.where(raw_clean_predicate(fleet))
    return standardize(raw, fleet, keep_ids=keep_ids)


def scan_trips(
    spark: SparkSession,
    paths: dict[str, str],
    clean_only: bool = False,
    keep_ids: bool = True,
) -> DataFrame:
    """Both fleets' trips as one table (UNION ALL; repeats stay repeated).

    ``paths`` maps a fleet name to its trip files (a file, folder or glob).
    Fails clearly when a fleet's path matches no files.
    """
    frames = []
    for fleet in FLEETS:
        if fleet.name not in paths:
            continue
        try:
            frames.append(scan_fleet(spark, paths[fleet.name], fleet, clean_only, keep_ids))
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                raise FileNotFoundError(f"No trip files for fleet {fleet.name!r} at {paths[fleet.name]}") from exc
            raise
    if not frames:
        raise FileNotFoundError("No trip files were given for any fleet")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def file_months(trips: DataFrame, delivered: list[tuple[str, str]] | None = None) -> DataFrame:
    """Each fleet's delivery files numbered 1.. in binary name order, with row counts.

    The number is the position in the listing, not the month of any timestamp:
    a missing file shifts every later one down. ``delivered`` lists (fleet, file)
    as they were found, so that a file without rows keeps its place too.
    """
    keys = ["taxi_type", "source_file"]
    files = trips.groupBy(*keys).agg(F.count(F.lit(1)).alias("raw_rows"))
    if delivered:
        listed = trips.sparkSession.createDataFrame(delivered, "taxi_type string, source_file string")
        files = listed.join(files, keys, "full").select(*keys, F.coalesce("raw_rows", F.lit(0)).cast("long").alias("raw_rows"))
    w = Window.partitionBy("taxi_type").orderBy("source_file")
    return files.select(*keys, F.dense_rank().over(w).cast("int").alias("pickup_month"), "raw_rows")


def with_file_month(trips: DataFrame, file_month_rows: list) -> DataFrame:
    """Adds pickup_month from the file list, which has one row per delivery file."""
    months = [(r["taxi_type"], r["source_file"], int(r["pickup_month"])) for r in file_month_rows]
    listed = trips.sparkSession.createDataFrame(months, "taxi_type string, source_file string, pickup_month int")
    return (trips.join(checked_broadcast(listed), ["taxi_type", "source_file"], "left")
            .select(*trips.columns, "pickup_month"))
