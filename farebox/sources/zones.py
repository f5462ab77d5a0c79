"""Zone lookup and zone outline readers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.config import NA_TOKENS

LOOKUP_RAW_SCHEMA = T.StructType([
    T.StructField("LocationID", T.IntegerType(), True),
    T.StructField("Borough", T.StringType(), True),
    T.StructField("Zone", T.StringType(), True),
    T.StructField("service_zone", T.StringType(), True),
])

SHAPES_SCHEMA = T.StructType([
    T.StructField("feature_pos", T.LongType(), True),
    T.StructField("properties", T.StructType([
        T.StructField("zone", T.StringType(), True),
        T.StructField("LocationID", T.IntegerType(), True),
        T.StructField("borough", T.StringType(), True),
    ]), True),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType(), True),
        T.StructField("coordinates", T.StringType(), True),
    ]), True),
])


def _null_na(c: str) -> Column:
    col = F.col(c)
    return F.when(col.isin(*NA_TOKENS), F.lit(None).cast("string")).otherwise(col)


def clean_lookup(raw: DataFrame) -> DataFrame:
    """Renamed lookup columns with exact placeholder tokens turned into null.

    ``Unknown`` is a real value and stays; other text is kept byte for byte.
    """
    return raw.select(
        F.col("LocationID").cast("int").alias("location_id"),
        _null_na("Borough").alias("borough"),
        _null_na("Zone").alias("zone"),
        _null_na("service_zone").alias("service_zone"),
    )


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup from Parquet, or from a CSV export when the path ends in .csv."""
    if path.endswith(".csv"):
        # Read every field as text: the empty string must reach the token rule,
        # not be turned into null by the CSV reader on its own terms.
        raw = (spark.read.option("header", True).option("nullValue", "\u0001")
               .option("emptyValue", "").schema(
                   T.StructType([T.StructField(f.name, T.StringType(), True) for f in LOOKUP_RAW_SCHEMA.fields])
               ).csv(path))
    else:
        raw = spark.read.schema(LOOKUP_RAW_SCHEMA).parquet(path)
    return clean_lookup(raw)


def read_zone_shapes(spark: SparkSession, path: str) -> DataFrame:
    """Zone outline features as rows of position, properties and geometry.

    Parquet tables already hold one row per feature. A GeoJSON FeatureCollection
    (``.geojson``/``.json``) is split into features with ``posexplode``; the
    coordinates stay raw JSON text because their nesting depth depends on the
    geometry type.
    """
    if path.endswith(".geojson") or path.endswith(".json"):
        feature = T.StructType([
            T.StructField("properties", SHAPES_SCHEMA["properties"].dataType, True),
            T.StructField("geometry", T.StructType([
                T.StructField("type", T.StringType(), True),
                T.StructField("coordinates", T.StringType(), True),
            ]), True),
        ])
        doc = spark.read.option("multiLine", True).schema(
            T.StructType([T.StructField("features", T.ArrayType(feature), True)])
        ).json(path)
        return doc.select(F.posexplode("features").alias("feature_pos", "f")).select(
            F.col("feature_pos").cast("long"), "f.properties", "f.geometry"
        )
    return spark.read.schema(SHAPES_SCHEMA).parquet(path)
