"""Writing outputs so that a rerun replaces them and a stop leaves them readable.

Nothing is ever deleted or overwritten in place. Each run (or each streaming
micro-batch) writes into a folder of its own, then records a one-line commit
marker. Readers only look at committed folders:

* ``latest`` gives the newest committed run, so a rerun replaces the visible
  output as a whole, and a run that stops half-way leaves the previous one in
  view. Old and new outputs are never mixed.
* ``committed_batches`` gives one committed attempt per batch id, so a
  micro-batch that is replayed after a failure is counted once.

Markers are written and read with the DataFrame API only, so the same code
works on any file system Spark can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from farebox.session import new_run_id


class VersionedStore:
    """A folder of runs ``run=<id>/...`` with commit markers in ``_commits``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_run(self) -> tuple[str, str]:
        run_id = new_run_id()
        return run_id, f"{self.root}/run={run_id}"

    def commit(self, run_id: str) -> None:
        (self.spark.createDataFrame([(run_id,)], "value string").coalesce(1)
         .write.mode("errorifexists").text(f"{self.root}/_commits/{run_id}"))

    def committed(self) -> list[str]:
        try:
            rows = self.spark.read.text(f"{self.root}/_commits/*").collect()
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted({r["value"] for r in rows})

    def latest(self) -> str | None:
        runs = self.committed()
        return f"{self.root}/run={runs[-1]}" if runs else None


class BatchStore:
    """Exactly-once writes keyed by a micro-batch id.

    ``write(batch_id, frames)`` puts each named frame under
    ``batch=<id>/attempt=<uuid>/<name>`` and then commits the attempt. A batch
    whose id is already committed is skipped, so a replay after a restart adds
    nothing. Uncommitted attempts are never read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def committed(self, batch_id: int | None = None) -> dict[int, str]:
        """batch id -> the first committed attempt folder of that batch (of one batch, if given)."""
        marks = f"{self.root}/_commits/{'' if batch_id is None else f'{batch_id}-'}*"
        try:
            rows = self.spark.read.schema("value string").text(marks).collect()
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        attempts = sorted((int(b), a) for b, a in (r["value"].split("/") for r in rows))
        return {b: f"{self.root}/batch={b}/attempt={a}" for b, a in reversed(attempts)}

    def is_committed(self, batch_id: int) -> bool:
        return bool(self.committed(batch_id))

    def write(self, batch_id: int, frames: dict[str, DataFrame]) -> bool:
        if self.is_committed(batch_id):
            return False
        attempt = uuid.uuid4().hex
        base = f"{self.root}/batch={batch_id}/attempt={attempt}"
        for name, df in frames.items():
            df.write.mode("errorifexists").parquet(f"{base}/{name}")
        (self.spark.createDataFrame([(f"{batch_id}/{attempt}",)], "value string").coalesce(1)
         .write.mode("errorifexists").text(f"{self.root}/_commits/{batch_id}-{attempt}"))
        return True

    def read_all(self, name: str, schema: T.StructType) -> DataFrame:
        paths = [f"{p}/{name}" for _, p in sorted(self.committed().items())]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_latest(self, name: str, schema: T.StructType) -> DataFrame:
        done = self.committed()
        if not done:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{done[max(done)]}/{name}")


def write_json_document(per_key: DataFrame, key: str, fields: list[str], out_dir: str) -> str:
    """Write rows as one JSON object ``{key value: {field: number, ...}, ...}``.

    The rows are one per fleet, so the single document is bounded by the number
    of fleets. Null values are written as JSON null, not dropped.
    """
    entry = F.struct(F.col(key).alias("key"), F.struct(*[F.col(f).cast("double").alias(f) for f in fields]).alias("value"))
    doc = per_key.agg(F.map_from_entries(F.collect_list(entry)).alias("doc")).select(
        F.to_json("doc", {"ignoreNullFields": "false"}).alias("value"))
    path = f"{out_dir.rstrip('/')}/metrics.json"
    doc.coalesce(1).write.mode("errorifexists").text(path)
    return path


def read_json_document(spark: SparkSession, path: str, fields: list[str]) -> DataFrame:
    """Read a document written by ``write_json_document`` as (key, metric, value) rows."""
    inner = T.StructType([T.StructField(f, T.DoubleType(), True) for f in fields])
    doc = spark.read.text(path).select(F.from_json("value", T.MapType(T.StringType(), inner)).alias("doc"))
    flat = doc.select(F.explode("doc").alias("taxi_type", "m"))
    pairs = F.array(*[F.struct(F.lit(f).alias("metric"), F.col("m")[f].alias("value")) for f in fields])
    return flat.select("taxi_type", F.inline(pairs))


def write_model_table(spark: SparkSession, model: DataFrame, output_dir: str) -> DataFrame:
    """Store the model table partitioned by fleet and month in a new committed run."""
    store = VersionedStore(spark, output_dir)
    run_id, run_dir = store.new_run()
    model.write.mode("errorifexists").partitionBy("taxi_type", "pickup_month").parquet(f"{run_dir}/model_table")
    store.commit(run_id)
    return spark.read.parquet(f"{run_dir}/model_table").select(*model.columns)
