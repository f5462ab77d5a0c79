"""Benchmark decontamination: search benchmark passages in suffix arrays of the corpus.

Each slice of the corpus gets a word-level suffix array: the positions of its
words, sorted by the words that follow. Binary search finds, for every window of
benchmark words, the range of positions that begin with it, so one lookup gives
all verbatim places. Two things keep the arrays small and change no answer:
positions followed by a word that no benchmark item has are left out, since no
window can match there, and the order looks no further than the window's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.tables import read_table
from farebox.llm.words import ALPHANUMERIC, Texts, Words, find_words, hash_words, slices, texts_of, windows

WINDOW = 10
#: Benchmark characters that one pass over the corpus looks for. More are split over several passes.
PASS_CHARS = 50_000_000

FOUND = ("doc_id long, text string, n_words long, spans array<struct<start:long,stop:long>>, "
         "items array<string>, more array<string>")


def _keys(ids: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` word numbers from each position on, as byte strings that sort in word order."""
    rows = np.stack([ids[at + k] for k in range(size)], axis=1).astype(">u4")
    return np.ascontiguousarray(rows).view(f"S{4 * size}").ravel()


@dataclass
class Passages:
    """Benchmark windows, ready to be looked up. Items are numbered by their sorted names."""

    names: list[str]
    vocabulary: np.ndarray
    #: Per window length: sorted distinct windows, then the items of window i at bounds[i]:bounds[i + 1].
    by_size: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=dict)

    @classmethod
    def of(cls, item_ids: list, texts: list, window: int) -> Passages:
        texts = texts_of(pa.array(texts, pa.string())).lower()
        words = find_words(texts, ALPHANUMERIC)
        hashes = hash_words(texts, words)
        ids = ["" if x is None else str(x) for x in item_ids]
        names = sorted(set(ids))
        number = {name: k for k, name in enumerate(names)}
        item_of = np.array([number[x] for x in ids], np.int64)
        out = cls(names, np.unique(hashes))
        known = np.searchsorted(out.vocabulary, hashes) + 1
        sizes = np.minimum(words.counts, window)
        for size in np.unique(sizes[sizes > 0]).tolist():
            at = windows(words, size)
            rows = words.rows[at]
            at, rows = at[sizes[rows] == size], rows[sizes[rows] == size]
            distinct, which = np.unique(_keys(known, at, size), return_inverse=True)
            pairs = np.unique(np.stack([which, item_of[rows]], axis=1), axis=0)
            out.by_size[size] = distinct, np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1)), pairs[:, 1]
        return out

    def search(self, texts: Texts) -> tuple[Words, np.ndarray, np.ndarray]:
        """The texts' words, whether each lies in an occurrence, and distinct (text, item) pairs."""
        texts = texts.lower()
        words = find_words(texts, ALPHANUMERIC)
        edges, found = np.zeros(len(words) + 1, np.int64), [np.zeros((0, 2), np.int64)]
        if len(self.vocabulary) and len(words):
            hashes, rows = hash_words(texts, words), words.rows
            near = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
            ids = np.where(self.vocabulary[near] == hashes, near + 1, 0)
            known = np.concatenate([[0], np.cumsum(ids > 0)])
            for size, (wanted, bounds, items) in self.by_size.items():
                at = windows(words, size)
                at = at[known[at + size] - known[at] == size]
                keys = _keys(ids, at, size)
                order = np.argsort(keys, kind="stable")
                suffixes = keys[order]
                low, high = (np.searchsorted(suffixes, wanted, side) for side in ("left", "right"))
                hit = np.flatnonzero(high > low)
                counts = (high - low)[hit]
                which = np.repeat(hit, counts)
                places = at[order[np.repeat(low[hit], counts) + _counting(counts)]]
                np.add.at(edges, places, 1)
                np.add.at(edges, places + size, -1)
                seen = np.unique(np.stack([rows[places], which], axis=1), axis=0)
                many = np.diff(bounds)[seen[:, 1]]
                item = items[np.repeat(bounds[seen[:, 1]], many) + _counting(many)]
                found.append(np.stack([np.repeat(seen[:, 0], many), item], axis=1))
        return words, np.cumsum(edges)[:-1] > 0, np.unique(np.concatenate(found), axis=0)


def _counting(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... count - 1 for each count in turn."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _runs(hit: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unbroken runs of hit words within a text: first word, word after the last, and bounds per text."""
    first = np.zeros(len(hit) + 1, bool)
    first[words.bounds] = True
    begins = hit.copy()
    begins[1:] &= ~hit[:-1] | first[1:-1]
    ends = hit.copy()
    ends[:-1] &= ~hit[1:] | first[1:-1]
    start, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return start, stop, np.searchsorted(start, words.bounds)


def _located(passages: Passages):
    names = np.array([*passages.names, ""], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, hit, pairs = passages.search(texts_of(batch.column("text")))
            earlier = batch.column("spans")
            base = words.bounds[pc.list_parent_indices(earlier).to_numpy()]
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, base + pc.struct_field(earlier.flatten(), "start").to_numpy(), 1)
            np.add.at(edges, base + pc.struct_field(earlier.flatten(), "stop").to_numpy(), -1)
            start, stop, bounds = _runs(hit | (np.cumsum(edges)[:-1] > 0), words)
            base = np.repeat(words.bounds[:-1], np.diff(bounds))
            spans = pa.StructArray.from_arrays([pa.array(start - base), pa.array(stop - base)], ["start", "stop"])
            of_text = np.searchsorted(pairs[:, 0], np.arange(len(batch) + 1))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()), batch.column("text"), pa.array(words.counts),
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans), batch.column("items"),
                pa.ListArray.from_arrays(pa.array(of_text, pa.int32()), pa.array(names[pairs[:, 1]], pa.string())),
            ], ["doc_id", "text", "n_words", "spans", "items", "more"])

    return run


def _untouched(passages: Passages):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, _, pairs = passages.search(texts_of(batch.column("text")))
            keep = np.ones(len(batch), bool)
            keep[pairs[:, 0]] = False
            yield batch.filter(pa.array(keep))

    return run


def passages_of(benchmark: DataFrame, window: int = WINDOW, pass_chars: int = PASS_CHARS) -> Iterator[Passages]:
    """The benchmark's windows in parts of about ``pass_chars`` characters, whole items each."""
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = chars // pass_chars + 1
    for k in range(parts):
        rows = (benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k)
                .select(F.col("item_id").cast("string"), "text").collect())
        yield Passages.of([r[0] for r in rows], [r[1] for r in rows], window)


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                      pass_chars: int = PASS_CHARS) -> DataFrame:
    """Finds every verbatim occurrence of a window of benchmark words in the documents.

    An item of fewer than ``window`` words is one window; one without words has
    none. Returns per document: doc_id, n_words, spans (the runs of words inside an
    occurrence, start included, stop not) and items (distinct item ids as sorted
    strings). Null and empty texts have no words. An item without an id is named by
    the empty string. Repeated documents each get their row. An empty benchmark
    touches nothing.
    """
    found = documents.select(
        "doc_id", "text", F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<start:long,stop:long>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"))
    for part in passages_of(benchmark, window, pass_chars):
        found = found.mapInArrow(_located(part), FOUND).select(
            "doc_id", "text", "n_words", "spans", F.array_sort(F.array_union("items", "more")).alias("items"))
    return found.drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words lie in benchmark passages and which items they come from."""
    found = benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"), "spans")


def uncontaminated_documents(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    for part in passages_of(benchmark, window):
        documents = documents.mapInArrow(_untouched(part), documents.schema)
    return documents
