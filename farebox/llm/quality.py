"""Quality classifier: boosted trees over document statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.boosting import Trees, fit_trees
from farebox.llm.statistics import FEATURES, feature_matrix
from farebox.llm.tables import read_table
from farebox.llm.words import slices, texts_of

#: The classifier is fitted on at most this many labelled rows, those with the lowest hash of their id.
SAMPLE_ROWS = 20_000
THRESHOLD = 0.3


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, never used for fitting. A missing id counts as the empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        matrix = feature_matrix(texts_of(batch.column("text")))
        rows = pa.FixedSizeListArray.from_arrays(pa.array(matrix.ravel()), matrix.shape[1])
        yield pa.RecordBatch.from_arrays(
            [rows.cast(pa.list_(pa.float64())), batch.column("quality")], ["features", "quality"])


def fit_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Fits the trees on a bounded sample of labelled documents outside the held-out fifth.

    Labels without a document, or without a quality, are ignored. With no labels at
    all every text scores 0.5.
    """
    sample = (labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
              .select("doc_id", F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows))
    # The sample's size is bounded, so it can be sent to the texts.
    rows = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .mapInArrow(_labelled, "features array<double>, quality int").toPandas())
    x = np.array(rows["features"].tolist(), float).reshape(len(rows), len(FEATURES))
    y = rows["quality"].to_numpy(float)
    order = np.lexsort((y, *x.T))
    return fit_trees(x[order], y[order])


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores every document from 0 to 1; predicted is 1 from THRESHOLD upwards.

    Only statistics of the text are inputs. Null, empty and blank texts have the
    statistics of a text without words. One row comes back per input row, also for
    repeated and missing ids.
    """
    trees = fit_quality(documents, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            chance = trees.probability(feature_matrix(texts_of(batch.column("text"))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(chance)], ["doc_id", "score"])

    return (documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document, learnt from the labelled ones."""
    return quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def accepted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, with all their columns."""
    trees = fit_quality(documents, labels)

    def accept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            good = trees.probability(feature_matrix(texts_of(batch.column("text")))) >= THRESHOLD
            yield batch.filter(pa.array(good))

    return documents.mapInArrow(accept, documents.schema)
