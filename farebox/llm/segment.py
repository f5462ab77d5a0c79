"""Sampled SentencePiece segmentations that decode to the exact text.

A text's pieces form a lattice: every way to spell it with the vocabulary is a
path. Forward filtering gives each place in the text the total weight of all paths
that reach it; backward sampling then walks from the end, choosing each piece with
the share of paths that end with it. So every segmentation comes up exactly as
often as its weight says. The random numbers are hashes of the seed, the row's key
and the place, so a row is always cut alike, whatever partition it is in.

No piece spans certain pairs of neighbouring bytes (a letter and a space, for one).
There the lattice has a single node and the text falls apart into units, most of
which a corpus repeats. Each distinct unit is filtered once and then only sampled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from farebox.llm.tables import read_table
from farebox.llm.words import Texts, hash_spans, mix, slices, texts_of

SPACE = "▁"
#: Edges that a worker remembers before it starts anew, at 8 bytes each; a unit has some 30.
REMEMBERED = 1 << 22
#: Bytes of text that are cut at once. They take some hundred times that while they are cut.
PART_BYTES = 1 << 18
_PRIME = np.uint64(0x100000001B3)


def _behind(held: np.ndarray, used: int, new: np.ndarray) -> np.ndarray:
    """``held`` with ``new`` after its first ``used`` values. It is only copied where it has no room left."""
    if used + len(new) > len(held):
        roomy = np.empty(used + max(len(new), REMEMBERED * 5 // 4), held.dtype)
        roomy[:used] = held[:used]
        held = roomy
    held[used : used + len(new)] = new
    return held


class Lattice:
    """The vocabulary of a SentencePiece model, as a source of weighted segmentations.

    A piece weighs 1 / (1 + rank) to the power of ``sharpness``, by its rank in the
    model's order. Single bytes weigh next to nothing; they spell what no piece can.
    """

    def __init__(self, path: str, sharpness: float = 1.0):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.spelling = [b""] * size
        self.byte_ids = np.zeros(256, np.int64)
        pieces = {}
        for k in range(size):
            if model.is_byte(k):
                value = int(model.id_to_piece(k)[3:5], 16)
                self.spelling[k], self.byte_ids[value] = bytes([value]), k
            elif not (model.is_control(k) or model.is_unknown(k) or model.is_unused(k)):
                # The sign for a space is spelt as the space it stands for.
                self.spelling[k] = model.id_to_piece(k).replace(SPACE, " ").encode()
                pieces[self.spelling[k]] = k
        order = sorted(pieces.values(), key=lambda k: (-model.get_score(k), k))
        self.weights = np.full(size, -sharpness * np.log(size + 1.0) - 15)
        self.weights[order] = -sharpness * np.log1p(np.arange(len(order)))
        self.joined = np.zeros((256, 256), bool)
        prefixes: dict[int, int] = {}
        for spelling, k in pieces.items():
            hashed = 0
            for n, byte in enumerate(spelling):
                hashed = (hashed * int(_PRIME) + byte + 1) % 2**64
                if n:
                    self.joined[spelling[n - 1], byte] = True
                prefixes.setdefault(hashed, -1)
            prefixes[hashed] = k
        self.prefixes = np.array(sorted(prefixes), np.uint64)
        self.pieces = np.array([prefixes[int(h)] for h in self.prefixes], np.int64)
        self.lengths = np.array([len(s) for s in self.spelling], np.int64)
        self.letters = np.frombuffer(b"".join(self.spelling), np.uint8)
        # The edges into node i begin at first[i]; share sums up to 1 over them.
        self.first = np.zeros(0, np.int64)
        self.share, self.piece = np.zeros(0, np.float32), np.zeros(0, np.int32)
        self._forget()

    def _forget(self) -> None:
        """Forgets all units. The arrays keep their room for the next ones."""
        self.keys, self.ends = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.n_nodes = self.n_edges = 0

    def _edges(self, data: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places where a piece begins, and the piece; ``room`` is what is left of the unit."""
        at = np.arange(len(data))
        starts, found = [at], [self.byte_ids[data]]
        hashed, length = np.zeros(len(data), np.uint64), 0
        while len(at):
            hashed = hashed * _PRIME + data[at + length].astype(np.uint64) + np.uint64(1)
            near = np.minimum(np.searchsorted(self.prefixes, hashed), len(self.prefixes) - 1)
            known = self.prefixes[near] == hashed
            at, hashed, piece = at[known], hashed[known], self.pieces[near[known]]
            starts.append(at[piece >= 0])
            found.append(piece[piece >= 0])
            length += 1
            more = room[at] > length
            at, hashed = at[more], hashed[more]
        return np.concatenate(starts), np.concatenate(found)

    def _learn(self, units: list[bytes], keys: np.ndarray) -> None:
        """Forward filtering of new units, all at once from their first bytes to their last."""
        lengths = np.array([len(u) for u in units], np.int64)
        stops = np.cumsum(lengths)
        data = np.frombuffer(b"".join(units), np.uint8)
        begin = np.repeat(stops - lengths, lengths)
        starts, pieces = self._edges(data, np.repeat(stops, lengths) - np.arange(len(data)))
        ends = starts + self.lengths[pieces] - 1  # a node is named by the byte before it
        depth = ends - begin[ends]
        order = np.lexsort((ends, depth))
        starts, pieces, ends = starts[order], pieces[order], ends[order]
        groups = np.flatnonzero(np.diff(ends, prepend=-1))
        levels = np.searchsorted(depth[order][groups], np.arange(lengths.max() + 1))
        borders = np.append(groups, len(ends))
        total = np.zeros(len(data) + 1)
        is_first = np.zeros(len(data) + 1, bool)
        is_first[stops - lengths] = True
        weight = self.weights[pieces]
        for a, b in zip(levels, levels[1:]):
            span = slice(borders[a], borders[b])
            weight[span] += np.where(is_first[starts[span]], 0.0, total[starts[span] - 1])
            total[ends[groups[a:b]]] = np.logaddexp.reduceat(weight[span], groups[a:b] - borders[a])
        order = np.argsort(ends, kind="stable")
        ends, pieces = ends[order], pieces[order]
        share = np.cumsum(np.exp(weight[order] - total[ends]))
        first = np.searchsorted(ends, np.arange(len(data)))
        share -= np.concatenate([[0.0], share])[first][ends]
        share[np.append(first[1:], len(ends)) - 1] = 2.0  # the last edge takes what rounding leaves
        place = np.argsort(np.concatenate([self.keys, keys]), kind="stable")
        self.ends = np.concatenate([self.ends, self.n_nodes + stops - 1])[place]
        self.keys = np.concatenate([self.keys, keys])[place]
        self.first = _behind(self.first, self.n_nodes, self.n_edges + first)
        self.share = _behind(self.share, self.n_edges, share)
        self.piece = _behind(self.piece, self.n_edges, pieces)
        self.n_nodes += len(first)
        self.n_edges += len(share)

    def sample(self, texts: Texts, row_keys: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """The sampled pieces of all texts in a row, and where each text's begin and the last one's end."""
        full = np.diff(texts.offsets) > 0
        # As SentencePiece does, every text that is not empty begins with an extra space.
        data = np.insert(texts.data, texts.offsets[:-1][full], 0x20)
        offsets = texts.offsets + np.concatenate([[0], np.cumsum(full)])
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        cut = np.ones(len(data), bool)
        cut[1:] = ~self.joined[data[:-1], data[1:]]
        cut[offsets[:-1][full]] = True
        starts = np.flatnonzero(cut)
        lengths = np.diff(starts, append=len(data))
        keys, first, which = np.unique(hash_spans(data, starts, lengths), return_index=True, return_inverse=True)
        if self.n_edges > REMEMBERED:
            self._forget()
        new = np.flatnonzero(~np.isin(keys, self.keys, assume_unique=True))
        if len(new):
            raw = data.tobytes()
            spans = zip(starts[first[new]].tolist(), lengths[first[new]].tolist())
            self._learn([raw[a : a + n] for a, n in spans], keys[new])
        node = self.ends[np.searchsorted(self.keys, keys)][which]
        at = starts + lengths  # just after the next piece, going backwards
        left = lengths.copy()
        row = np.repeat(mix(row_keys.astype(np.uint64) + np.uint64(seed)) - offsets[:-1].astype(np.uint64),
                        np.diff(np.searchsorted(starts, offsets)))
        out = np.full(len(data), -1, np.int32)
        while len(at):
            draw = ((mix(row + at.astype(np.uint64)) >> np.uint64(40)) / 2.0**24).astype(np.float32)
            edge = self.first[node]
            passed = np.flatnonzero(self.share[edge] <= draw)
            while len(passed):
                edge[passed] += 1
                passed = passed[self.share[edge[passed]] <= draw[passed]]
            piece = self.piece[edge]
            length = self.lengths[piece]
            at = at - length
            out[at] = piece
            left = left - length
            more = np.flatnonzero(left)
            at, left, row, node = at[more], left[more], row[more], (node - length)[more]
        chosen = np.flatnonzero(out >= 0)
        return out[chosen], np.searchsorted(chosen, offsets)

    def decode(self, pieces: np.ndarray, bounds: np.ndarray) -> Texts:
        """The texts that the pieces spell, without the extra space before each."""
        lengths = self.lengths[pieces]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        begin = (np.cumsum(self.lengths) - self.lengths)[pieces]
        data = self.letters[np.repeat(begin - ends[:-1], lengths) + np.arange(ends[-1])]
        offsets = ends[bounds]
        full = np.diff(offsets) > 0
        return Texts(np.delete(data, offsets[:-1][full]), offsets - np.concatenate([[0], np.cumsum(full)]))


_LATTICES: dict[tuple[str, float], Lattice] = {}


def lattice_for(path: str, sharpness: float = 1.0) -> Lattice:
    """The worker's lattice for a model file; it stays for the worker's later tasks."""
    if (path, sharpness) not in _LATTICES:
        _LATTICES[path, sharpness] = Lattice(path, sharpness)
    return _LATTICES[path, sharpness]


def sampled_pieces(documents: DataFrame, model_file: str, seed: int = 0, sharpness: float = 1.0) -> DataFrame:
    """Samples one segmentation per document and decodes it again.

    Returns doc_id, n_pieces, pieces (the model's piece ids) and lossless (whether
    they decode to the very bytes of the text). Null and empty texts have no pieces.
    Rows that repeat a doc_id and its text are cut alike; rows without a doc_id share
    one key.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = lattice_for(model_file, sharpness)
        for batch in slices(batches, size=PART_BYTES):
            texts = texts_of(batch.column("text"))
            names = batch.column("doc_id").cast(pa.int64())
            pieces, bounds = lattice.sample(texts, names.fill_null(-1).to_numpy().view(np.uint64), seed)
            back = lattice.decode(pieces, bounds)
            wrong = np.zeros(len(texts.data), bool)
            if np.array_equal(back.offsets, texts.offsets):
                wrong = back.data != texts.data
            else:
                wrong[:] = True
            yield pa.RecordBatch.from_arrays([
                names, pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(pieces)),
                pa.array(texts.total(wrong) == 0),
            ], ["doc_id", "n_pieces", "pieces", "lossless"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_pieces long, pieces array<int>, lossless boolean")


def decoded_texts(segmented: DataFrame, model_file: str) -> DataFrame:
    """The text of every row of ``pieces``; null pieces give an empty text. Returns doc_id and text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = lattice_for(model_file)
        for batch in batches:
            rows = [np.array(p.as_py() or [], np.int64) for p in batch.column("pieces")]
            bounds = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int64)
            texts = lattice.decode(np.concatenate([np.zeros(0, np.int64), *rows]), bounds)
            raw = texts.data.tobytes()
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()),
                pa.array([raw[a:b].decode() for a, b in zip(texts.offsets, texts.offsets[1:])], pa.string()),
            ], ["doc_id", "text"])

    return segmented.select("doc_id", "pieces").mapInArrow(run, "doc_id long, text string")


def model_path(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """A sampled, reproducible segmentation of every document."""
    return sampled_pieces(read_table(spark, data_dir, "documents"), model_path(tokenizer_dir))
