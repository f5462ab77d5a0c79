"""The range that a tipped trip's tip most likely falls in.

The boosted trees of the second stage give the middle of the range on the log scale. How
far tips stray from it differs between trips, so a small tree sorts trips by the size of
the error to expect. In each of its leaves, the errors on a month that the middle was not
fitted on give the range: its ends are the quantiles that the share outside asks for.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.modeling import hurdle
from farebox.session import written

#: Depth of the tree of errors and the rows that each of its leaves needs at least.
SPREAD_DEPTH = 4
LEAF_ROWS = 300


@dataclass
class TipRanges:
    middle: PipelineModel
    spread: DecisionTreeRegressionModel
    #: leaf, below, above: at most 2 ** SPREAD_DEPTH rows.
    errors: DataFrame

    def add_to(self, rows: DataFrame) -> DataFrame:
        """Adds tip_low and tip_high in dollars; they depend on the features only."""
        placed = self.spread.transform(self.middle.transform(rows)).join(F.broadcast(self.errors), "leaf")

        def dollars(error: str):
            return F.greatest(F.expm1(F.col("predicted_log_tip") + F.col(error)), F.lit(0.0))

        return placed.select(*rows.columns, dollars("below").alias("tip_low"), dollars("above").alias("tip_high"))


def fit_ranges(rows: DataFrame, outside: float = 0.1, settings: hurdle.BoostSettings = hurdle.BoostSettings()) -> TipRanges:
    """Fits ranges that a tip falls below, and above, with probability ``outside`` each.

    ``rows`` are one fleet's enriched trips. The training months' tipped trips give the
    middle, those of the validation month the errors.
    """
    middle = hurdle.fit_stage(rows.where("month_split = 'train'"), hurdle.REGRESSOR, settings)
    error = F.col("log_tip_amount") - F.col("predicted_log_tip")
    held_out = middle.transform(rows.where("month_split = 'valid' AND tip_given = 1")).select(
        "features", error.alias("error"), F.abs(error).alias("size"), *hurdle.ROW_CONTENT)
    n = held_out.count()
    if n == 0:
        raise ValueError("Tip ranges need tipped trips in the validation month")
    held_out = hurdle.in_fit_order(held_out, n)
    spread = DecisionTreeRegressor(
        featuresCol="features", labelCol="size", predictionCol="expected_size", leafCol="leaf", maxDepth=SPREAD_DEPTH,
        minInstancesPerNode=LEAF_ROWS, maxBins=settings.max_bins, seed=settings.seed).fit(held_out)
    ends = F.percentile_approx("error", [outside, 1 - outside], 10_000)
    errors = spread.transform(held_out).groupBy("leaf").agg(ends.alias("ends")).select(
        "leaf", F.col("ends")[0].alias("below"), F.col("ends")[1].alias("above"))
    return TipRanges(middle, spread, written(errors, "tip-errors"))
