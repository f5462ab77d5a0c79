"""Quality rules: plain text rules, then a likelihood ratio of hashed word groups.

Words, runs of punctuation and pairs of neighbours are hashed into a fixed number
of buckets. Their shares in trusted documents and in the whole corpus form two
multinomials. A document's score is the mean log ratio of the two over its own
word groups, so long and short texts compare; low scores read unlike the trusted
text. The threshold is a constant, so equal texts always get equal verdicts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.statistics import basic_statistics
from farebox.llm.tables import read_table
from farebox.llm.words import ALPHANUMERIC, NOT_SPACE, Texts, Words, find_words, hash_windows, hash_words, slices, texts_of, windows

BUCKETS = 16_384
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Mean log ratio a document needs to be kept.
THRESHOLD = -0.25

_PUNCTUATION = NOT_SPACE & ~ALPHANUMERIC


def word_groups(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The bucket and the text of every token and every pair of neighbouring tokens."""
    kinds = [find_words(texts, letters) for letters in (ALPHANUMERIC, _PUNCTUATION)]
    starts = np.concatenate([k.starts for k in kinds])
    order = np.argsort(starts, kind="stable")
    starts, lengths = starts[order], np.concatenate([k.lengths for k in kinds])[order]
    tokens = Words(starts, lengths, np.searchsorted(starts, texts.offsets))
    hashes, pairs = hash_words(texts, tokens), windows(tokens, 2)
    groups = np.concatenate([hashes, hash_windows(hashes, pairs, 2)])
    rows = tokens.rows
    return (groups % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([rows, rows[pairs]])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per bucket and task: groups in all texts and in trusted ones."""
    corpus, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in slices(batches):
        buckets, rows = word_groups(texts_of(batch.column("text")))
        trusted = batch.column("trusted").to_numpy(zero_copy_only=False).astype(bool)
        corpus += np.bincount(buckets, minlength=BUCKETS)
        target += np.bincount(buckets[trusted[rows]], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(BUCKETS)), pa.array(corpus), pa.array(target)], ["bucket", "corpus", "target"])


def log_ratios(documents: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Per bucket, the log of its share in trusted documents over its share in all.

    ``trusted`` holds the doc_id of trusted documents. Every bucket counts once
    more than it occurs, so none is impossible; without trusted text all are 0.
    """
    # Trusted ids grow with the corpus, so they are merged with it at any size, never broadcast.
    ids = trusted.select("doc_id", F.lit(True).alias("trusted")).distinct().hint("merge")
    marked = (documents.select("doc_id", "text").join(ids, "doc_id", "left")
              .select("text", F.coalesce("trusted", F.lit(False)).alias("trusted")))
    counts = (marked.mapInArrow(_counted, "bucket long, corpus long, target long")
              .groupBy("bucket").agg(F.sum("corpus"), F.sum("target")).collect())
    table = np.ones((BUCKETS, 2))
    for bucket, corpus, target in counts:
        table[bucket] += corpus, target
    if table[:, 1].sum() == BUCKETS:
        return np.zeros(BUCKETS)
    return np.log(table[:, 1] / table[:, 1].sum()) - np.log(table[:, 0] / table[:, 0].sum())


def _ruled(ratios: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = texts_of(batch.column("text"))
            columns = basic_statistics(texts)
            buckets, rows = word_groups(texts)
            columns["score"] = (np.bincount(rows, ratios[buckets], len(texts))
                                / np.maximum(np.bincount(rows, minlength=len(texts)), 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *map(pa.array, columns.values())], ["doc_id", *columns])

    return run


def quality_rules(documents: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Rule counts, likelihood-ratio score and verdict of every document.

    A document fails the plain rules if it has fewer than LEAST_WORDS words, or if
    more than MOST_REPEATED_PERCENT of its words lie in three-word windows that the
    text repeats. Others are kept from ``threshold`` upwards. Null, empty and blank
    texts have no words, score 0 and fail. Repeated rows each get the same verdict.
    """
    ruled = documents.select("doc_id", "text").mapInArrow(
        _ruled(log_ratios(documents, trusted)),
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, score double")
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return ruled.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("score") >= threshold)).alias("kept"), "score")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules over every document; well-rated, harmless documents are the trusted ones."""
    labels = read_table(spark, data_dir, "labels")
    return quality_rules(read_table(spark, data_dir, "documents"), labels.where("quality = 1 and toxic = 0"))
