"""Which zones lie next to each other, and what their surroundings say about them.

Two zones are neighbours if the areas inside their outer rings share a point. Either their
outlines touch or cross, or one ring lies wholly inside the other. Both are joins on the
cells of a grid, so an edge only meets edges close by, and an outline is never compared as
a whole:

* edges that pass through the same cell are tested for a common point;
* one corner of every ring is looked up in the rings around it, and a ring contains it if a
  line from the corner to the east crosses an odd number of its edges.

Positions are whole numbers of ten-millionths of a degree (about a centimetre), so shared
borders are found exactly and not up to rounding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.operators.geo import outer_ring_list
from farebox.session import checked_broadcast, written

UNITS_PER_DEGREE = 10_000_000
#: Width of a grid cell in degrees. It decides how much work is done, never the result.
CELL_DEGREES = 0.005


def ring_edges(shapes: DataFrame) -> DataFrame:
    """One row per edge of every outer ring: zone, feature_pos, ring_pos, edge_pos, x1, y1, x2, y2.

    Rings are closed if the last position does not repeat the first. Positions without both
    coordinates are left out.
    """
    def unit(position: Column, axis: int) -> Column:
        return F.round(F.get(position, axis) * UNITS_PER_DEGREE).cast("long")

    rings = (shapes.where(F.col("properties.zone").isNotNull())
             .select(F.col("properties.zone").alias("zone"), "feature_pos",
                     F.posexplode(outer_ring_list(F.col("geometry.type"), F.col("geometry.coordinates"))).alias("ring_pos", "ring")))
    corners = F.filter(F.transform("ring", lambda p: F.struct(unit(p, 0).alias("x"), unit(p, 1).alias("y"))),
                       lambda p: p["x"].isNotNull() & p["y"].isNotNull())
    cornered = rings.select("zone", "feature_pos", "ring_pos", corners.alias("c")).where(F.size("c") > 0)
    following = F.concat(F.slice("c", 2, F.size("c")), F.slice("c", 1, 1))
    return (cornered.select("zone", "feature_pos", "ring_pos", F.posexplode(F.arrays_zip(F.col("c").alias("a"), following.alias("b"))).alias("edge_pos", "e"))
            .select("zone", "feature_pos", "ring_pos", "edge_pos", F.col("e.a.x").alias("x1"), F.col("e.a.y").alias("y1"),
                    F.col("e.b.x").alias("x2"), F.col("e.b.y").alias("y2")))


def _steps(low: Column, high: Column, cell: int) -> Column:
    return F.sequence(F.floor(low / cell), F.floor(high / cell))


def _side(p: str, q: str, r: str, s: str, x: str, y: str) -> Column:
    """The side of the line from (p, q) to (r, s) on which (x, y) lies: -1, 0 or 1."""
    c = F.col
    return F.sign((c(r) - c(p)) * (c(y) - c(q)) - (c(s) - c(q)) * (c(x) - c(p)))


def touching_zones(edges: DataFrame, cell: int) -> DataFrame:
    """Pairs (zone, other) of different zones whose outlines have a point in common; zone < other."""
    boxed = edges.select(
        "zone", "x1", "y1", "x2", "y2", F.least("x1", "x2").alias("west"), F.greatest("x1", "x2").alias("east"),
        F.least("y1", "y2").alias("south"), F.greatest("y1", "y2").alias("north"))
    placed = boxed.withColumn("column", F.explode(_steps(F.col("west"), F.col("east"), cell))).withColumn(
        "line", F.explode(_steps(F.col("south"), F.col("north"), cell)))
    others = placed.select(*[F.col(c).alias(c if c in ("column", "line") else f"o_{c}") for c in placed.columns])
    near = ((F.col("west") <= F.col("o_east")) & (F.col("o_west") <= F.col("east"))
            & (F.col("south") <= F.col("o_north")) & (F.col("o_south") <= F.col("north")))
    ours, theirs = ("x1", "y1", "x2", "y2"), ("o_x1", "o_y1", "o_x2", "o_y2")
    meet = ((_side(*ours, "o_x1", "o_y1") * _side(*ours, "o_x2", "o_y2") <= 0)
            & (_side(*theirs, "x1", "y1") * _side(*theirs, "x2", "y2") <= 0))
    return (placed.join(others, ["column", "line"]).where((F.col("zone") < F.col("o_zone")) & near & meet)
            .select("zone", F.col("o_zone").alias("other")).distinct())


def enclosing_zones(edges: DataFrame, cell: int) -> DataFrame:
    """Pairs (zone, other) where the first corner of one of zone's rings lies inside a ring of other."""
    ring = ["feature_pos", "ring_pos"]
    boxes = edges.groupBy("zone", *ring).agg(
        F.min("x1").alias("west"), F.max("x1").alias("east"), F.min("y1").alias("south"), F.max("y1").alias("north"))
    around = (boxes.withColumn("column", F.explode(_steps(F.col("west"), F.col("east"), cell)))
              .withColumn("line", F.explode(_steps(F.col("south"), F.col("north"), cell))))
    corners = edges.where("edge_pos = 0").select(
        F.col("zone").alias("inner_zone"), F.col("x1").alias("x"), F.col("y1").alias("y"),
        F.floor(F.col("x1") / cell).alias("column"), F.floor(F.col("y1") / cell).alias("line"))
    candidates = corners.join(around, ["column", "line"]).where(
        (F.col("inner_zone") != F.col("zone")) & F.col("x").between(F.col("west"), F.col("east"))
        & F.col("y").between(F.col("south"), F.col("north"))).select("inner_zone", "x", "y", "line", *ring)
    # Only edges that reach the corner's line of cells can cross the way east.
    lined = edges.withColumn("line", F.explode(_steps(F.least("y1", "y2"), F.greatest("y1", "y2"), cell)))
    crossed = (((F.col("y1") > F.col("y")) != (F.col("y2") > F.col("y")))
               & (_side("x1", "y1", "x2", "y2", "x", "y") == F.when(F.col("y2") > F.col("y1"), 1.0).otherwise(-1.0)))
    return (candidates.join(lined, [*ring, "line"]).where(crossed).groupBy("inner_zone", "x", "y", "zone", *ring).count()
            .where("count % 2 = 1").select(F.col("inner_zone").alias("zone"), F.col("zone").alias("other")).distinct())


def neighbor_zones(shapes: DataFrame, cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """All pairs (zone, other) of zone names whose areas share a point, in both directions.

    Holes are ignored, and all features of a name count. Zones without an outer ring have
    no neighbours.
    """
    edges, cell = ring_edges(shapes), max(1, round(cell_degrees * UNITS_PER_DEGREE))
    found = touching_zones(edges, cell).unionByName(enclosing_zones(edges, cell))
    return found.unionByName(found.select(F.col("other").alias("zone"), F.col("zone").alias("other"))).distinct()


def neighbor_rates(zones: DataFrame, neighbors: DataFrame, trips: DataFrame, fleets: list[str]) -> DataFrame:
    """Trips and tip rate of each zone and of its neighbours together, one row per fleet and zone.

    ``trips`` has taxi_type, pickup_zone and tip_given. Trips are counted per zone first, so
    what meets the neighbours is one row per fleet and zone. Without trips the count is 0
    and the rate null.
    """
    counts = trips.groupBy("taxi_type", F.col("pickup_zone").alias("zone")).agg(
        F.count("*").alias("trips"), F.sum("tip_given").alias("tipped"))
    counts = checked_broadcast(written(counts, "zone-counts"))
    fleet = F.explode(F.array(*[F.lit(f) for f in fleets])).alias("taxi_type")
    around = (neighbors.select(fleet, "zone", "other").join(counts.withColumnRenamed("zone", "other"), ["taxi_type", "other"], "left")
              .groupBy("taxi_type", "zone").agg(F.count("*").cast("int").alias("neighbors"), F.sum("trips").alias("neighbor_trips"),
                                                F.sum("tipped").alias("neighbor_tipped")))
    return (zones.select(fleet, "zone").join(counts, ["taxi_type", "zone"], "left").join(around, ["taxi_type", "zone"], "left")
            .select("taxi_type", "zone", F.coalesce("neighbors", F.lit(0)).alias("neighbors"),
                    F.coalesce("trips", F.lit(0)).cast("long").alias("trips"), (F.col("tipped") / F.col("trips")).alias("tip_rate"),
                    F.coalesce("neighbor_trips", F.lit(0)).cast("long").alias("neighbor_trips"),
                    (F.col("neighbor_tipped") / F.col("neighbor_trips")).alias("neighbor_tip_rate")))
