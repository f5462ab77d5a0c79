"""Column expressions for the model's derived features.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.config import MAX_DURATION_MINUTES, TRAIN_MONTHS, UNKNOWN, VALID_MONTHS


def duration_minutes(pickup: str = "pickup_datetime", dropoff: str = "dropoff_datetime") -> Column:
    """Exact minutes between two wall-clock timestamps (no daylight-saving shift)."""
    return F.expr(f"timestampdiff(MICROSECOND, {pickup}, {dropoff})").cast("double") / 60_000_000.0


def capped_duration(cap: float = MAX_DURATION_MINUTES) -> Column:
    """Duration in minutes, at most ``cap``; null stays null (``least`` would drop it)."""
    d = duration_minutes()
    return F.when(d > cap, F.lit(float(cap))).otherwise(d)


def pickup_hour(ts: str = "pickup_datetime") -> Column:
    return F.hour(ts).cast("int")


def pickup_weekday(ts: str = "pickup_datetime") -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(ts).cast("int")


def vendor_code(c: str = "VendorID") -> Column:
    return F.coalesce(F.col(c).cast("int"), F.lit(-1)).cast("string")


def ratecode(c: str = "RatecodeID") -> Column:
    """Rate code truncated to an integer, as text; '99' when missing."""
    return F.coalesce(F.col(c).cast("int"), F.lit(99)).cast("string")


def store_flag(c: str = "store_and_fwd_flag") -> Column:
    col = F.col(c)
    return F.when(col.isNull() | (col == ""), F.lit(UNKNOWN)).otherwise(col)


def passenger_bucket(c: str = "passenger_count") -> Column:
    """'Unknown' for missing or below one, '6+' for six or more, else the whole count."""
    n = F.col(c).try_cast("double")
    return (
        F.when(n.isNull() | F.isnan(n) | (n < 1), F.lit(UNKNOWN))
        .when(n >= 6, F.lit("6+"))
        .otherwise(F.floor(n).cast("int").cast("string"))
    )


def tip_given(c: str = "tip_amount") -> Column:
    return F.when(F.col(c) > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def log_tip(c: str = "tip_amount") -> Column:
    """ln(1 + max(tip, 0)); a null tip stays null."""
    tip = F.col(c)
    return F.log1p(F.when(tip < 0, F.lit(0.0)).otherwise(tip))


def month_split(c: str = "pickup_month") -> Column:
    m = F.col(c)
    return (
        F.when(m.isin(*TRAIN_MONTHS), F.lit("train"))
        .when(m.isin(*VALID_MONTHS), F.lit("valid"))
        .otherwise(F.lit("test"))
    )


def rint_round(c: Column | str, digits: int) -> Column:
    """Round half to even on ``x * 10^d`` in double arithmetic, as NumPy does.

    Spark's ``round`` and ``bround`` work on the decimal value, so 1.015 gives
    1.02 there; here it gives 1.01 because 1.015 * 100 is just below 101.5.
    """
    scale = float(10 ** digits)
    col = F.col(c) if isinstance(c, str) else c
    return F.rint(col * scale) / scale


def uniform_hash(*cols: Column | str, seed: int) -> Column:
    """A repeatable number in [0, 1) from a row's identity columns and a seed."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)
