"""Zone outlines to map points and a metric-scaled marker layer.

Coordinates arrive as raw JSON text whose depth depends on the geometry type
(three levels for a Polygon, four for a MultiPolygon), so they are parsed per
type with ``from_json``. Everything is a column expression on one feature row;
only the final "last feature wins" step groups by zone name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from farebox.session import checked_broadcast
from farebox.config import METRIC_TIP_RATE

POSITIONS = T.ArrayType(T.ArrayType(T.DoubleType()))
POLYGON = T.ArrayType(POSITIONS)
MULTI_POLYGON = T.ArrayType(POLYGON)


def outer_ring_list(geometry_type: Column, coordinates: Column) -> Column:
    """The outer ring of a Polygon, or of each MultiPolygon part in order, as an array of rings.

    Holes (rings after the first) never contribute; other types give null.
    """
    parts = (F.when(geometry_type == "Polygon", F.array(F.from_json(coordinates, POLYGON)))
             .when(geometry_type == "MultiPolygon", F.from_json(coordinates, MULTI_POLYGON)))
    return F.filter(F.transform(parts, lambda p: F.get(p, 0)), lambda r: r.isNotNull())


def outer_rings(geometry_type: Column, coordinates: Column) -> Column:
    """The positions of all outer rings, one ring after the other."""
    return F.flatten(outer_ring_list(geometry_type, coordinates))


def feature_points(shapes: DataFrame) -> DataFrame:
    """Features with a zone name and at least one outer-ring vertex, as a points array."""
    pts = outer_rings(F.col("geometry.type"), F.col("geometry.coordinates"))
    return (shapes.where(F.col("properties").isNotNull() & F.col("properties.zone").isNotNull()
                         & F.col("geometry").isNotNull())
            .select("feature_pos", F.col("properties.zone").alias("zone"), pts.alias("points"))
            .where(F.col("points").isNotNull() & (F.size("points") > 0)))


def outer_ring_points(shapes: DataFrame) -> DataFrame:
    """One row per outer-ring vertex; closing vertices are kept."""
    return feature_points(shapes).select(
        "feature_pos", "zone", F.posexplode("points").alias("vertex_pos", "p")).select(
        "feature_pos", "zone", F.col("vertex_pos").cast("int"),
        F.get(F.col("p"), 0).alias("lon"), F.get(F.col("p"), 1).alias("lat"))


def zone_centroids(shapes: DataFrame) -> DataFrame:
    """One point per zone name: the plain mean of its outer-ring vertices.

    This is a vertex mean, not an area centroid (a closed square 0..4 gives
    1.6). When several features share a name, the one with the largest
    ``feature_pos`` wins.
    """
    pts = feature_points(shapes)
    n = F.size("points").cast("double")
    lon = F.aggregate("points", F.lit(0.0), lambda acc, p: acc + F.get(p, 0)) / n
    lat = F.aggregate("points", F.lit(0.0), lambda acc, p: acc + F.get(p, 1)) / n
    per_feature = pts.select("zone", "feature_pos", lat.alias("lat"), lon.alias("lon"))
    best = per_feature.groupBy("zone").agg(
        F.max_by(F.struct("lat", "lon", "feature_pos"), "feature_pos").alias("b"))
    return best.select("zone", "b.lat", "b.lon", "b.feature_pos")


def zones_with_centroids(zones: DataFrame, centroids: DataFrame) -> DataFrame:
    """Zones that have a map point, with its position; others are dropped."""
    pos = checked_broadcast(centroids.select(F.col("zone").alias("pickup_zone"), "lat", "lon"))
    return zones.join(pos, "pickup_zone", "inner")


def metric_column(metric: str) -> str:
    """'Tip Rate' selects tip_rate; any other name selects avg_tip_amount."""
    return "tip_rate" if metric == METRIC_TIP_RATE else "avg_tip_amount"


def scale_metric(rows: DataFrame, metric: str, partition: list[str]) -> DataFrame:
    """t = (v - min) / max(max - min, 1e-6) within each partition; all equal gives 0."""
    v = F.col(metric_column(metric))
    w = Window.partitionBy(*partition) if partition else Window.partitionBy(F.lit(1))
    lo, hi = F.min(v).over(w), F.max(v).over(w)
    return rows.withColumn("value", v).withColumn(
        "t", (v - lo) / F.greatest(hi - lo, F.lit(0.000001)))


def marker_layer(scaled: DataFrame, metric: str) -> DataFrame:
    """Radius, colour and label for each scaled zone."""
    t = F.col("t")
    r = F.floor(30 + 80 * (1 - t)).cast("int")
    g = F.floor(110 + 130 * t).cast("int")
    b = F.floor(200 - 150 * t).cast("int")
    if metric_column(metric) == "tip_rate":
        label = F.concat(F.format_number(F.col("tip_rate") * 100, 1), F.lit("%"))
    else:
        label = F.concat(F.lit("$"), F.format_number(F.col("avg_tip_amount"), 2))
    return scaled.select(
        "pickup_zone", "lat", "lon", "trips", "tip_rate", "avg_tip_amount", "t",
        F.floor(8 + 12 * t).cast("int").alias("radius"),
        F.format_string("#%02x%02x%02x", r, g, b).alias("color"),
        F.regexp_replace(label, ",", "").alias("label"))
