"""Exact, repeatable sampling that depends on what rows hold, not on where they lie.

A row's columns are hashed with the seed into a number ``u`` in [0, 1). "The first
``cap`` rows by ``u``" is a choice that stays the same when the input is partitioned
anew or rewritten in other files. Rows that repeat exactly have one ``u``; they are
added up to one row with a count, of which as many copies are taken as there is room.

A plain ``row_number()`` over ``Window.partitionBy(file)`` would send a whole
file's rows to one task, which fails when one file holds a large share of the
data. Instead, per-group row counts (one small aggregate) give each over-cap
group a cut-off slightly above ``cap / n``. Rows below the cut-off are the
only ones that reach the window, so each window task sees about ``cap`` rows,
whatever the group's size. They are written to the work folder, so the input is
read once for them, however often the sample is used. If a group comes up short
the cut-off is widened and the step repeated, so the result is always exactly
``min(n, cap)`` rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farebox.functions.features import uniform_hash
from farebox.session import written
from farebox.sources.trips import ID_COLUMNS

GROUP_SEP = "\u0000"


def _group_key(cols: list[str]) -> Column:
    return F.concat_ws(GROUP_SEP, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def _literal_map(values: dict[str, float]) -> Column:
    pairs: list[Column] = []
    for k, v in values.items():
        pairs.extend([F.lit(k), F.lit(float(v))])
    return F.create_map(*pairs)


def capped_sample(
    df: DataFrame,
    group_cols: list[str],
    caps: dict[str, int] | int,
    seed: int,
    cap_col: str | None = None,
) -> DataFrame:
    """At most ``cap`` rows per group, without replacement, exactly ``min(n, cap)``.

    ``caps`` is one cap for every group, or a mapping from the value of
    ``cap_col`` (for example the fleet) to its cap. Each copy of a repeated row
    counts as a row.
    """
    u = uniform_hash(*[F.col(c) for c in df.columns], seed=seed)
    keyed = df.withColumn("_u", u).withColumn("_g", _group_key(group_cols))

    counts = keyed.groupBy("_g", *([cap_col] if cap_col else [])).count().collect()

    def cap_of(row) -> int:
        if isinstance(caps, int):
            return caps
        return int(caps[row[cap_col]])

    over = {r["_g"]: (r["count"], cap_of(r)) for r in counts if r["count"] > cap_of(r)}
    if not over:
        return keyed.drop("_g", "_u")

    margin = 1.0
    while True:
        cutoffs = {}
        for g, (n, cap) in over.items():
            frac = cap / n
            slack = margin * (6.0 / math.sqrt(cap) + 0.001)
            cutoffs[g] = min(1.0, frac * (1.0 + slack) + 1.0 / n)
        # The widest cut-off needs no look at the group, so most rows of a large input end there.
        widest = max(cutoffs.values()) if len(over) == len(counts) else 1.0
        below = keyed.where((F.col("_u") < widest) & (F.col("_u") < F.coalesce(_literal_map(cutoffs)[F.col("_g")], F.lit(1.0))))
        candidates = written(below.groupBy("_g", "_u", *df.columns).agg(F.count("*").alias("_copies")), "sample-candidates")
        got = {r["_g"]: r["n"] for r in candidates.groupBy("_g").agg(F.sum("_copies").alias("n")).collect()}
        if all(got.get(g, 0) >= cap for g, (_, cap) in over.items()):
            break
        margin *= 4.0

    cap_expr = _literal_map({g: cap for g, (_, cap) in over.items()})
    earlier = Window.partitionBy("_g").orderBy("_u", *df.columns).rowsBetween(Window.unboundedPreceding, -1)
    room = cap_expr[F.col("_g")] - F.coalesce(F.sum("_copies").over(earlier), F.lit(0))
    return (
        candidates.withColumn("_taken", F.least(F.col("_copies"), room).cast("long"))  # no cap, no limit: least() skips nulls
        .where("_taken > 0")
        .select(*df.columns, F.explode(F.sequence(F.lit(1).cast("long"), "_taken")).alias("_copy"))
        .drop("_copy")
    )


def preview_rows(df: DataFrame, n: int, seed: int, id_cols: tuple[str, ...] = ID_COLUMNS) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct row copies, the same for the same seed and input.

    With the columns of the result as ``id_cols``, rows that tie are equal, so the
    choice does not depend on how the input is laid out in files either.
    Planned as a distributed top-k (each task keeps ``n`` rows), so nothing
    larger than ``n`` rows per task is ever gathered.
    """
    u = uniform_hash(*[F.col(c) for c in id_cols], seed=seed)
    return df.withColumn("_p", u).orderBy("_p", *id_cols).limit(n).drop("_p")


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, id_cols: tuple[str, ...] = ID_COLUMNS) -> DataFrame:
    """Keep each row independently with probability ``fraction``, repeatably.

    A filter on the hashed identity, so it runs inside the scan stage with no
    shuffle and the same rows are kept however the input is split.
    """
    return df.where(uniform_hash(*[F.col(c) for c in id_cols], seed=seed) < fraction)
