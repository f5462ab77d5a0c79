"""Token files: flat unsigned token ids with 64-bit document offsets.

Documents are put in order of doc_id and written shard by shard. A shard is three
flat little-endian files: ``.ids`` (16 bits a token if the vocabulary allows it,
else 32), ``.offsets`` (64 bits: where each document's tokens begin in the shard,
and where the last one's end) and ``.docs`` (64 bits: the doc_ids). The manifest
table lists the shards; the tokens before a shard are the prefix sum of the sizes
before it. Readers map the files into memory.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.arrays import new_name, open_output, read_array
from farebox.llm.tables import read_table, stored
from farebox.llm.words import ALPHANUMERIC, Texts, hash_spans, slices, texts_of
from farebox.session import fresh_dir

#: Stands in the files for a document without an id.
NO_ID = np.iinfo(np.int64).min
END_ID = 0
#: Distinct text pieces whose ids a worker remembers.
REMEMBERED = 3 << 20

_BYTES = np.arange(256)
_LETTERS = ALPHANUMERIC & (_BYTES > 0x39) & (_BYTES < 0x80)
_MARKS = (_BYTES > 0x20) & (_BYTES < 0x7F) & ~ALPHANUMERIC

MANIFEST = "shard long, path string, width long, n_docs long, n_tokens long"


class PieceEncoder:
    """Encodes whole texts with a byte-level BPE tokenizer, each distinct piece only once.

    Such a tokenizer never joins a word with the white space or the punctuation after
    it. A text may therefore be cut before ASCII white space that follows another
    character and before ASCII punctuation that follows a letter, and the ids of the
    pieces, one after the other, are those of the text. Only the tokenizer's own marks,
    which have an id as a whole, are never cut. Most pieces of a corpus repeat, so their
    ids are looked up instead of encoded again.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.marks = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.size = max(vocabulary.values()) + 1
        self.token_bytes = np.zeros(self.size, np.int64)
        for token, number in vocabulary.items():
            self.token_bytes[number] = len(token)
        self._forget()

    def _forget(self) -> None:
        self.keys, self.starts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.counts, self.ids = np.zeros(0, np.int32), np.zeros(0, np.int32)

    def _cuts(self, texts: Texts) -> np.ndarray:
        data = texts.data
        space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        # Characters led by C3 to DF are letters and marks; others beyond ASCII may be white space.
        solid = (data > 0x20) & (data < 0x7F)
        solid[1:] |= (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = space[1:] & solid[:-1] | _MARKS[data[1:]] & _LETTERS[data[:-1]]
        raw = data.tobytes()
        for mark in self.marks:
            at = raw.find(mark)
            while at >= 0:
                cut[at + 1 : at + len(mark)] = False
                at = raw.find(mark, at + len(mark))
        cut[texts.offsets] = True
        return np.flatnonzero(cut[:-1])

    def _learn(self, data: np.ndarray, keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        raw = data.tobytes()
        pieces = [raw[a : a + n] for a, n in zip(starts.tolist(), lengths.tolist())]
        # Pieces that begin with white space and end without may stand in one string.
        joined = np.array([p[0] <= 0x20 and 0x20 < p[-1] < 0x7F for p in pieces], bool)
        order = np.concatenate([np.flatnonzero(joined), np.flatnonzero(~joined)])
        alone = [pieces[k].decode() for k in order[joined.sum():]]
        groups = [order[k : k + 4096] for k in range(0, int(joined.sum()), 4096)]
        groups = [g[joined[g]] for g in groups]
        texts = [b"".join(pieces[k] for k in g).decode() for g in groups] + alone
        encoded = [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, np.int32), *encoded])
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum(lengths[order])) + 1
        counts = np.diff(ends, prepend=0).astype(np.int32)
        begins = len(self.ids) + ends - counts
        all_keys = np.concatenate([self.keys, keys[order]])
        place = np.argsort(all_keys, kind="stable")  # merges sorted runs
        self.keys = all_keys[place]
        self.starts = np.concatenate([self.starts, begins])[place]
        self.counts = np.concatenate([self.counts, counts])[place]
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin and the last one's end."""
        if not len(texts.data):
            return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
        starts = self._cuts(texts)
        lengths = np.diff(starts, append=len(texts.data))
        keys, first, which = np.unique(hash_spans(texts.data, starts, lengths), return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self._forget()
        new = ~np.isin(keys, self.keys, assume_unique=True)
        if new.any():
            self._learn(texts.data, keys[new], starts[first[new]], lengths[first[new]])
        at = np.searchsorted(self.keys, keys)[which]
        counts = self.counts[at]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(self.starts[at] - ends[:-1], counts) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(starts, texts.offsets)]


_ENCODERS: dict[str, PieceEncoder] = {}


def encoder_for(path: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer file; it stays for the worker's later tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = PieceEncoder(path)
    return _ENCODERS[path]


def _shard_writer(folder: str, tokenizer_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer_file)
        width = 2 if encoder.size <= 1 << 16 else 4
        path = f"{folder}/{new_name('shard')}"
        docs = total = 0
        with open_output(path + ".ids") as ids_out, open_output(path + ".offsets") as offsets_out, \
                open_output(path + ".docs") as docs_out:
            for batch in slices(batches):
                ids, bounds = encoder.encode(texts_of(batch.column("text")))
                closed = np.insert(ids, bounds[1:], END_ID)
                ids_out.write(closed.astype(f"<u{width}"))
                offsets_out.write((total + bounds[:-1] + np.arange(len(batch))).astype("<i8"))
                docs_out.write(batch.column("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy().astype("<i8"))
                docs, total = docs + len(batch), total + len(closed)
            offsets_out.write(np.array([total], "<i8"))
        shard = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pylist(
            [{"shard": shard, "path": path, "width": width, "n_docs": docs, "n_tokens": total}] if docs else [],
            pa.schema([("shard", pa.int64()), ("path", pa.string()), ("width", pa.int64()),
                       ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    return run


def write_tokens(documents: DataFrame, folder: str, tokenizer_file: str) -> DataFrame:
    """Writes the token files of all documents in ascending order of doc_id.

    Each document's ids are followed by END_ID. Null and empty texts have END_ID
    alone. Missing ids come first; repeated ids are ordered by their text's hash.
    Returns the manifest: one row per shard with its path, sizes and the tokens
    before it (base). Files of a lost or repeated task are not listed there.
    """
    ordered = (documents.select("doc_id", "text", F.xxhash64("text").alias("tie"))
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text"))
    manifest = stored(ordered.mapInArrow(_shard_writer(folder, tokenizer_file), MANIFEST), "manifest")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _shard_reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_pylist():
            ids = read_array(shard["path"] + ".ids", f"<u{shard['width']}")
            offsets = read_array(shard["path"] + ".offsets", "<i8")
            docs = read_array(shard["path"] + ".docs", "<i8")
            for k in range(0, len(docs), 10_000):
                part = offsets[k : k + 10_001]
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(part, part[1:])]
                names = docs[k : k + len(sums)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(names, mask=names == NO_ID), pa.array(shard["base"] + part[:-1]),
                    pa.array(np.diff(part)), pa.array(sums, pa.int64()),
                ], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_index(manifest: DataFrame) -> DataFrame:
    """Reads token files back: every document's place, size and checksum of its 32-bit ids."""
    return (manifest.repartition(max(1, manifest.count()))
            .mapInArrow(_shard_reader, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents as token files and returns what the files hold for each."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = read_table(spark, data_dir, "documents")
    return token_index(write_tokens(documents, fresh_dir(spark, "tokens"), tokenizer))
