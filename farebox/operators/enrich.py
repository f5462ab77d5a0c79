"""Attaching zone names to trips and resolving boroughs of zone names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.config import UNKNOWN
from farebox.session import checked_broadcast


def zone_enrich(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Pickup and dropoff borough and zone names, 'Unknown' where the lookup has none.

    The lookup is a dimension of a few hundred rows keyed by a unique id, so it
    is broadcast (after a count proves its size) and no trip row multiplies.
    Each of the four names falls back to 'Unknown' on its own.
    """
    dim = lookup.select("location_id", "borough", "zone")
    dim = checked_broadcast(dim)
    pu = dim.select(
        F.col("location_id").alias("_pu_id"),
        F.col("borough").alias("pickup_borough"),
        F.col("zone").alias("pickup_zone"),
    )
    do = dim.select(
        F.col("location_id").alias("_do_id"),
        F.col("borough").alias("dropoff_borough"),
        F.col("zone").alias("dropoff_zone"),
    )
    out = (
        trips.join(pu, trips["PULocationID"] == pu["_pu_id"], "left")
        .join(do, F.col("DOLocationID") == do["_do_id"], "left")
        .drop("_pu_id", "_do_id")
    )
    return out.fillna(UNKNOWN, subset=["pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone"])


def first_borough_by_zone(options: DataFrame) -> DataFrame:
    """For each zone name of the options, the smallest borough in binary order."""
    return options.groupBy("zone").agg(F.min("borough").alias("borough"))


def resolve_boroughs(requests: DataFrame, options: DataFrame) -> DataFrame:
    """Borough of each request's pickup and dropoff zone name, exact match only.

    Both names are looked up among the pickup-zone options (the only zone list a
    request is offered). No match, or a null name, gives 'Unknown'. The option
    table is bounded by the zone lookup, so it is broadcast; a hot zone name in
    the requests costs nothing extra.
    """
    first = checked_broadcast(first_borough_by_zone(options))
    pu = first.select(F.col("zone").alias("_pz"), F.col("borough").alias("pickup_borough"))
    do = first.select(F.col("zone").alias("_dz"), F.col("borough").alias("dropoff_borough"))
    out = (
        requests.join(pu, requests["pickup_zone"] == pu["_pz"], "left")
        .join(do, F.col("dropoff_zone") == do["_dz"], "left")
        .drop("_pz", "_dz")
    )
    return out.fillna(UNKNOWN, subset=["pickup_borough", "dropoff_borough"])
