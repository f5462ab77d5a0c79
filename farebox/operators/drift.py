"""How much of what is asked lies outside of what a model has learned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import checked_broadcast

ZONES = ("pickup_zone", "dropoff_zone")
CATEGORIES = ("vendor_id", "passenger_bucket", "ratecode", "store_and_fwd_flag")


def unseen_shares(requests: DataFrame, seen: DataFrame) -> DataFrame:
    """Per fleet and UTC day: requests, those with an unseen zone or category, and the share of both together.

    ``seen`` has taxi_type, feature and value. Values must match exactly; a missing value is
    unseen. Requests are not shuffled before they are counted.
    """
    values = checked_broadcast(seen)
    marked = requests.withColumn("request_date", F.date_from_unix_date(F.floor(F.unix_seconds("requested_at") / 86_400).cast("int")))
    for c in ZONES + CATEGORIES:
        known = values.where(F.col("feature") == c).select("taxi_type", F.col("value").alias(c), F.lit(True).alias(f"{c}_seen"))
        marked = marked.join(known, ["taxi_type", c], "left")
    zone, category = (~(F.coalesce(F.expr(" AND ".join(f"{c}_seen" for c in group)), F.lit(False))) for group in (ZONES, CATEGORIES))
    return marked.groupBy("taxi_type", "request_date").agg(
        F.count("*").alias("requests"), F.count_if(zone).alias("unseen_zone"), F.count_if(category).alias("unseen_category"),
        (F.count_if(zone | category) / F.count("*")).alias("unseen_share"))
