"""Session-level helpers: the shared work folder, checked broadcasts and jobs run at the same time."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

A = TypeVar("A")
B = TypeVar("B")

# A side is broadcast only when a count proves it holds at most this many rows.
MAX_BROADCAST_ROWS = 1_000_000


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the folder the cluster names in ``spark.checkpoint.dir`` (or the one
    set on the context). The library never invents a machine-local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "No shared work folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)."
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_id() -> str:
    """A sortable, unique id for one run of a writing job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under the work folder, never used before."""
    return f"{work_dir(spark)}/{purpose}/{new_run_id()}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new table in the work folder and read it back.

    For results that several later steps read: they are computed once, and a lost
    executor loses none of them.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after counting it; otherwise leave the join to a shuffle."""
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def run_together(spark: SparkSession, job: Callable[[A], B], items: Iterable[A], threads: int) -> list[B]:
    """``job`` of every item, in the items' order, with up to ``threads`` of them running at a time.

    Each call gets its own copy of the session's local properties. Spark keeps the id of the running
    query there; calls that shared one copy would have their tasks and input counted as one query's.
    """
    calls = [(inheritable_thread_target(spark)(job), item) for item in items]
    with ThreadPoolExecutor(threads) as pool:
        return list(pool.map(lambda call: call[0](call[1]), calls))
