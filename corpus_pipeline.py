"""From raw documents to sampled token pieces, in five stages.

Each stage takes what the one before it kept. In between, the documents are written
to the session's shared work folder and read again, so a stage can be looked at by
itself and a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.llm.decontaminate import uncontaminated_documents
from farebox.llm.neardup import without_near_duplicates
from farebox.llm.personal import without_personal_data
from farebox.llm.quality import accepted_documents
from farebox.llm.segment import model_path, sampled_pieces
from farebox.llm.tables import read_table, stored


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return accepted_documents(docs, read_table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that repeat a passage of a benchmark item."""
    return uncontaminated_documents(docs, read_table(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return without_personal_data(docs)


def pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts the texts into sampled SentencePiece pieces."""
    return sampled_pieces(docs, model_path())


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("pieces", pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; returns the last one's pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
