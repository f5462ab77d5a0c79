"""Map jobs: zone outlines, centroids and the metric-scaled marker layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import checked_broadcast
from farebox.config import FLEETS, MAP_BOROUGH, METRIC_TIP_RATE
from farebox.operators import adjacency, geo, summaries
from farebox.plans.summaries import zone_summary
from farebox.plans.tables import tables_for


def outer_ring_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone outline flattened to the vertices of its outer rings."""
    return geo.outer_ring_points(tables_for(spark, data_dir).shapes())


def zone_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One map point per zone name, the last feature winning on repeated names."""
    return geo.zone_centroids(tables_for(spark, data_dir).shapes())


def zones_with_centroids(spark: SparkSession, data_dir: str, taxi_type: str = "yellow",
                         borough: str = MAP_BOROUGH) -> DataFrame:
    """One fleet's borough zones that have a map point, with its position."""
    zones = summaries.borough_zones(zone_summary(spark, data_dir), taxi_type, borough)
    return geo.zones_with_centroids(zones, zone_centroids(spark, data_dir)).select(
        "pickup_zone", "trips", "tip_rate", "avg_tip_amount", "lat", "lon")


def map_geometry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary zones that cannot be drawn because no outline carries their name."""
    cents = checked_broadcast(zone_centroids(spark, data_dir).select(F.col("zone").alias("pickup_zone")))
    return (zone_summary(spark, data_dir).join(cents, "pickup_zone", "left_anti")
            .select("taxi_type", "pickup_borough", "pickup_zone", "trips"))


def metric_scale(spark: SparkSession, data_dir: str, metric: str = METRIC_TIP_RATE) -> DataFrame:
    """The chosen metric scaled to 0..1 within each fleet and borough, over zones with a map point."""
    zones = geo.zones_with_centroids(zone_summary(spark, data_dir), zone_centroids(spark, data_dir))
    return geo.scale_metric(zones, metric, ["taxi_type", "pickup_borough"]).select(
        "taxi_type", "pickup_borough", "pickup_zone", "value", "t")


def build_zone_map_layer(spark: SparkSession, data_dir: str, taxi_type: str = "yellow",
                         borough: str = MAP_BOROUGH, metric: str = METRIC_TIP_RATE) -> DataFrame:
    """One marker per zone of a borough that has a map point, sized and coloured by the metric."""
    placed = zones_with_centroids(spark, data_dir, taxi_type, borough)
    return geo.marker_layer(geo.scale_metric(placed, metric, []), metric)


def borough_ranking(spark: SparkSession, data_dir: str, taxi_type: str = "yellow",
                    borough: str = MAP_BOROUGH, metric: str = METRIC_TIP_RATE) -> DataFrame:
    """The borough's zones ranked by the chosen metric as a display table (no geometry needed)."""
    return summaries.borough_ranking(zone_summary(spark, data_dir), taxi_type, borough, metric)


def neighbor_zone_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tip rate of every mapped zone and of the zones around it, per fleet, before the test months.

    A model can use the neighbours' rate as a feature where a zone itself has few trips.
    """
    t = tables_for(spark, data_dir)
    shapes = t.shapes()
    mapped = geo.feature_points(shapes).select("zone").distinct()
    fitted = t.enriched().where(F.col("month_split") != "test")
    return adjacency.neighbor_rates(mapped, adjacency.neighbor_zones(shapes), fitted, [f.name for f in FLEETS])
