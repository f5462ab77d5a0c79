"""Packing documents into training sequences of a fixed length.

Every document becomes token ids with an end mark. A document longer than a sequence
is cut into pieces as long as a sequence; what is left over is its first piece. Spark
deals the pieces to tasks of bounded size, and each task packs its own with best fit:
a piece goes into the open sequence that it leaves the least room in. A fixed number of
sequences is open at a time. A bitset of the amounts of free space in use finds the best
one with two bit operations, and beyond the limit the fullest closes first. Pieces come
longest first, so short ones fill what the long ones leave: about one sequence in 5,000
more than the tokens need.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.tables import read_table, stored
from farebox.llm.tokens import encoder_for
from farebox.llm.words import slices, texts_of

SEQUENCE_TOKENS = 1024
END_ID = 2
#: Sequences that a task keeps open.
OPEN_SEQUENCES = 1 << 16
#: Pieces that one task packs.
TASK_PIECES = 100_000

_Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _piece_cutter(tokenizer_file: str, size: int, end_id: int, with_ids: bool) -> _Task:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer_file)
        for batch in slices(batches):
            ids, bounds = encoder.encode(texts_of(batch.column("text")))
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            first = bounds[:-1] + np.arange(len(batch))  # each document's place in ids
            n_tokens = np.diff(first, append=len(ids))
            n_pieces = -(-n_tokens // size)
            doc = np.repeat(np.arange(len(batch)), n_pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
            stop = n_tokens[doc] - (n_pieces[doc] - 1 - piece) * size
            start = np.maximum(stop - size, 0)
            at, to = first[doc] + start, first[doc] + stop
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(doc)), "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start), "length": pa.array(stop - start),
                "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(at.tolist(), to.tolist())], pa.int64()),
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    pa.array(np.append(at, len(ids)), pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_pydict(columns)

    return run


def token_pieces(documents: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                 with_ids: bool = False) -> DataFrame:
    """The pieces of at most ``size`` tokens that documents (doc_id, text) are cut into.

    Returns doc_id, piece (from 0), start (the document's tokens before it), length,
    ids_crc32 (of its ids as little-endian 32-bit integers) and, if asked for, ids. Null
    and empty texts have the end mark alone. Rows without a doc_id and repeated rows are
    documents like any other; other columns are left out.
    """
    kind = dict(documents.dtypes)["doc_id"]
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return documents.select("doc_id", "text").mapInArrow(_piece_cutter(tokenizer_file, size, end_id, with_ids), schema)


class OpenSequences:
    """A bounded number of sequences with room left, found by the room they have."""

    def __init__(self, size: int, most: int):
        self.size, self.most = size, most
        self.by_room: list[list[int]] = [[] for _ in range(size + 1)]
        self.rooms = 0  # bit r is set if a sequence with room r is open
        self.n_open = self.n_begun = 0

    def _take(self, room: int) -> int:
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            self.rooms ^= 1 << room
        self.n_open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Puts a piece where it leaves the least room; returns the sequence and the place in it."""
        fitting = self.rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self.size, self.n_begun
            self.n_begun += 1
        left = room - length
        if left:
            self.by_room[left].append(sequence)
            self.rooms |= 1 << left
            self.n_open += 1
            if self.n_open > self.most:
                self._take((self.rooms & -self.rooms).bit_length() - 1)
        return sequence, self.size - room


def _packer(size: int, most_open: int) -> _Task:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, task = OpenSequences(size, most_open), TaskContext.get().partitionId() << 33
        for batch in batches:
            places = np.array([opened.place(n) for n in batch.column("length").to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(places[:, 0] + task), pa.array(places[:, 1])],
                [*batch.schema.names, "sequence_id", "offset"])

    return run


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES,
                task_pieces: int = TASK_PIECES) -> DataFrame:
    """Adds sequence_id and offset to pieces (of ``token_pieces``): where each one lies.

    The pieces of a sequence follow one another from offset 0 without gaps and hold at
    most ``size`` tokens. Pieces are dealt evenly whatever their document, so neither
    long documents nor many copies gather in one task. No pieces give no sequences.
    """
    held = stored(pieces, "pieces")
    tasks = max(1, -(-held.count() // task_pieces))
    ties = [c for c in held.columns if c not in ("length", "ids")]
    dealt = held.repartition(tasks).sortWithinPartitions(F.desc("length"), *ties)
    schema = ", ".join(f"{name} {kind}" for name, kind in held.dtypes) + ", sequence_id long, offset long"
    return dealt.mapInArrow(_packer(size, most_open), schema)


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence (sequence_id, ids), from packed pieces that carry their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def document_packing(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens: one row for each piece."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_pieces(token_pieces(read_table(spark, data_dir, "documents"), tokenizer))
