"""An interpolated, modified Kneser-Ney word-pair model, counted in Spark.

Counting is two passes over the training texts. The first counts words; their
hashes, sorted, number them. The second counts pairs of neighbours by number. Each
pass ends in flat sorted arrays in the shared folder, cut into parts by number or
hash. Scoring tasks map the arrays into memory and look all words of a slice of
texts up at once, so no task ever holds the model and no model passes the driver.

The arrays hold counts, not probabilities: discounts need totals over the whole
corpus, which are a handful of numbers and travel with the scoring tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.arrays import new_name, read_array, write_array
from farebox.llm.tables import read_table, stored
from farebox.llm.words import NOT_SPACE, find_words, hash_words, slices, texts_of
from farebox.session import fresh_dir

#: The hash of the token that ends every text. Word hashes are shifted to 63 bits.
END = 1
#: Words or pairs that a task gathers before it counts and hands them on.
GATHER = 6_000_000
#: Counts are stored in a byte; larger ones stand in a list of their own.
LARGE = 255


def held_out(doc_id: Column) -> Column:
    """A seventh of all ids, never learnt from. A missing id counts as the empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 7 == 2


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text closed by END, and where each text's begin."""
    texts = texts_of(batch.column("text")).lower()
    words = find_words(texts, NOT_SPACE)
    hashes = (hash_words(texts, words) >> np.uint64(1)).view(np.int64)
    return np.insert(hashes, words.bounds[1:], END), words.bounds + np.arange(len(words.bounds))


def _counted(keys_of, part_of):
    """Yields (part, key, n) for the keys of all slices, counted over GATHER keys at a time."""
    def count(gathered: list) -> pa.RecordBatch:
        keys = np.sort(np.concatenate(gathered))
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        columns = part_of(keys[first]), keys[first], np.diff(first, append=len(keys))
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["part", "key", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [np.zeros(0, np.int64)], 0
        for batch in slices(batches):
            gathered.append(keys_of(batch))
            size += len(gathered[-1])
            if size > GATHER:
                yield count(gathered)
                gathered, size = [np.zeros(0, np.int64)], 0
        yield count(gathered)

    return run


def _written(folder: str, write):
    """Adds up the counts of equal keys, part by part, and lets ``write`` store each part.

    Rows come sorted by part and key. ``write`` gets the part's keys, their counts and
    a path, and returns numbers for the part's row in the manifest.
    """
    def part_of(part: int, keys: list, counts: list) -> pa.RecordBatch:
        keys, counts = np.concatenate(keys), np.concatenate(counts)
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        path = f"{folder}/{new_name()}"
        totals = write(part, keys[first], np.add.reduceat(counts, first), path)
        return pa.RecordBatch.from_pylist([{"part": part, "path": path, "totals": [int(t) for t in totals]}], schema)

    schema = pa.schema([("part", pa.int64()), ("path", pa.string()), ("totals", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, keys, counts = None, [], []
        for batch in batches:
            parts = batch.column("part").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)]
            for a, b in zip(cuts, cuts[1:]):
                if b == a:
                    continue
                if parts[a] != now and keys:
                    yield part_of(now, keys, counts)
                    keys, counts = [], []
                now = int(parts[a])
                keys.append(batch.column("key").to_numpy()[a:b])
                counts.append(batch.column("n").to_numpy()[a:b])
        if keys:
            yield part_of(now, keys, counts)

    return run


COUNTS = "part long, key long, n long"


def _store(counts: DataFrame, folder: str, write) -> list:
    """Writes rows of COUNTS as arrays; returns (part, path, totals) for each part in order."""
    ordered = counts.repartition("part").sortWithinPartitions("part", "key")
    manifest = stored(ordered.mapInArrow(_written(folder, write), "part long, path string, totals array<long>"), "manifest")
    return sorted(tuple(row) for row in manifest.collect())


def _write_words(part, keys, counts, path):
    write_array(path + ".keys", keys)
    write_array(path + ".counts", counts)
    return len(keys), counts.sum()


def _write_pairs(low: np.ndarray):
    """Per context: where its followers begin, and how many came once and twice."""
    def write(part, keys, counts, path):
        contexts = (keys >> 32) - low[part]
        size = low[part + 1] - low[part]
        write_array(path + ".starts", np.searchsorted(contexts, np.arange(size + 1)))
        write_array(path + ".words", (keys & 0xFFFFFFFF).astype(np.uint32))
        write_array(path + ".counts", np.minimum(counts, LARGE).astype(np.uint8))
        large = np.flatnonzero(counts >= LARGE)
        write_array(path + ".large", np.stack([large, counts[large]]))
        for n, name in ((1, ".once"), (2, ".twice")):
            write_array(path + name, np.bincount(contexts[counts == n], minlength=size).astype(np.uint32))
        return [(counts == n).sum() for n in (1, 2, 3, 4)]

    return write


def _write_continuations(low: np.ndarray):
    """Per word: after how many different contexts it came."""
    def write(part, keys, counts, path):
        after = np.zeros(low[part + 1] - low[part], np.uint32)
        after[keys - low[part]] = counts
        write_array(path + ".after", after)
        return [*((counts == n).sum() for n in (1, 2, 3, 4)), len(counts), counts.sum()]

    return write


def _discounts(n: np.ndarray) -> np.ndarray:
    """Discounts for counts of 0, 1, 2 and 3 or more, from how many keys came 1, 2, 3 and 4 times."""
    n = np.maximum(n.astype(float), 1)
    y = n[0] / (n[0] + 2 * n[1])
    ideal = np.array([k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)])
    return np.concatenate([[0], np.clip(ideal, 0.1, [0.9, 1.8, 2.7])])


@dataclass
class PairModel:
    """Where the arrays are, and the totals over the corpus.

    Words are numbered from 1 in the order of their hashes. Number 0 is the beginning
    of a text, the number after the last word an unknown one. The words of part i are
    those from low[i] to before low[i + 1]; part 0 also has number 0.
    """

    bits: int
    words: list
    low: np.ndarray
    n_documents: int = 0
    n_tokens: int = 0
    pairs: dict = field(default_factory=dict)
    after: dict = field(default_factory=dict)
    pair_discounts: np.ndarray | None = None
    after_discounts: np.ndarray | None = None
    after_total: int = 0
    after_rest: float = 1.0

    @property
    def vocabulary(self) -> int:
        return int(self.low[-1]) - 1

    def part_of(self, numbers: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.low[1:], numbers, "right")

    def numbers(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and training count of sorted word hashes."""
        number, count = np.full(len(keys), self.low[-1]), np.zeros(len(keys), np.int64)
        part_of_key = keys >> (63 - self.bits)
        for part, path, _ in self.words:
            a, b = np.searchsorted(part_of_key, [part, part + 1])
            if b > a:
                known_keys = read_array(path + ".keys", np.int64)
                near = np.minimum(np.searchsorted(known_keys, keys[a:b]), len(known_keys) - 1)
                known = known_keys[near] == keys[a:b]
                number[a:b][known] = max(self.low[part], 1) + near[known]
                count[a:b][known] = read_array(path + ".counts", np.int64)[near[known]]
        return number, count

    def continuation(self, numbers: np.ndarray) -> np.ndarray:
        """Probability of each word by the variety of contexts it follows."""
        order = np.argsort(numbers, kind="stable")
        ordered, count = numbers[order], np.zeros(len(numbers), np.int64)
        bounds = np.searchsorted(ordered, self.low)
        for part, (a, b) in enumerate(zip(bounds, bounds[1:])):
            if b > a and part in self.after:
                count[order[a:b]] = read_array(self.after[part] + ".after", np.uint32)[ordered[a:b] - self.low[part]]
        if not self.after_total:
            return np.full(len(numbers), 1 / (self.vocabulary + 1))
        share = (count - self.after_discounts[np.minimum(count, 3)]) / self.after_total
        return share + self.after_rest / (self.vocabulary + 1)

    def probability(self, pairs: np.ndarray, totals: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Probability of sorted (context << 32 | word) pairs.

        totals: how often each context came; lower: the word's own probability.
        """
        out = lower.copy()
        context, word = pairs >> 32, pairs & 0xFFFFFFFF
        bounds = np.searchsorted(context, self.low)
        for part, (a, b) in enumerate(zip(bounds, bounds[1:])):
            if b == a or part not in self.pairs:
                continue
            path, at = self.pairs[part], context[a:b] - self.low[part]
            starts, words = read_array(path + ".starts", np.int64), read_array(path + ".words", np.uint32)
            first, last = starts[at], starts[at + 1]
            place = _search(words, first, last, word[a:b])
            found = place < last
            found[found] = words[place[found]] == word[a:b][found]
            count = np.zeros(b - a, np.int64)
            count[found] = read_array(path + ".counts", np.uint8)[place[found]]
            large = read_array(path + ".large", np.int64).reshape(2, -1)
            is_large = np.flatnonzero(count == LARGE)
            count[is_large] = large[1][np.searchsorted(large[0], place[is_large])]
            once, twice = (read_array(path + n, np.uint32)[at].astype(np.int64) for n in (".once", ".twice"))
            d = self.pair_discounts
            rest = d[1] * once + d[2] * twice + d[3] * (last - first - once - twice)
            seen = (last > first) & (totals[a:b] > 0)
            total = np.maximum(totals[a:b], 1)
            mixed = (count - d[np.minimum(count, 3)]) / total + rest / total * lower[a:b]
            out[a:b] = np.where(seen, mixed, lower[a:b])
        return out


def _search(values: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The first place in values[low:high] that is not below ``wanted``, for all rows at once."""
    low, high = low.copy(), high.copy()
    rows = np.flatnonzero(low < high)
    while len(rows):
        middle = (low[rows] + high[rows]) >> 1
        below = values[middle] < wanted[rows]
        low[rows[below]] = middle[below] + 1
        high[rows[~below]] = middle[~below]
        rows = rows[low[rows] < high[rows]]
    return low


def fit_pair_model(training: DataFrame) -> PairModel:
    """Counts the words and neighbouring words of all training texts (column text).

    Null and empty texts are an end token alone. An empty table gives a model to
    which every word is equally unknown. Up to 2**31 distinct words can be numbered.
    """
    spark = training.sparkSession
    folder = fresh_dir(spark, "language-model")
    training = training.select("text")
    bits = max(1, (2 * int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())

    counts = training.mapInArrow(_counted(lambda batch: _tokens(batch)[0], lambda keys: keys >> (63 - bits)), COUNTS)
    words = _store(counts, folder, _write_words)
    sizes = np.zeros(1 << bits, np.int64)
    for part, _, totals in words:
        sizes[part] = totals[0]
    low = np.concatenate([[0], 1 + np.cumsum(sizes)])
    model = PairModel(bits, words, low, training.count(), sum(totals[1] for _, _, totals in words))
    if not words:
        return model

    def numbered(batch: pa.RecordBatch) -> np.ndarray:
        tokens, bounds = _tokens(batch)
        keys, which = np.unique(tokens, return_inverse=True)
        number = model.numbers(keys)[0][which]
        return _contexts(number, bounds, 0) << 32 | number

    counts = training.mapInArrow(_counted(numbered, lambda keys: model.part_of(keys >> 32)), COUNTS)
    pairs = _store(counts, folder, _write_pairs(low))

    def followers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                numbers, n = np.unique(read_array(path + ".words", np.uint32), return_counts=True)
                numbers = numbers.astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(model.part_of(numbers)), pa.array(numbers), pa.array(n)], ["part", "key", "n"])

    paths = spark.createDataFrame([(path,) for _, path, _ in pairs], "path string").repartition(len(pairs))
    after = _store(paths.mapInArrow(followers, COUNTS), folder, _write_continuations(low))
    model.pairs, model.after = ({part: path for part, path, _ in rows} for rows in (pairs, after))
    model.pair_discounts = _discounts(np.sum([totals for _, _, totals in pairs], axis=0))
    totals = np.sum([totals for _, _, totals in after], axis=0)
    model.after_discounts, model.after_total = _discounts(totals[:4]), int(totals[5])
    kinds = np.array([totals[0], totals[1], totals[4] - totals[0] - totals[1]])
    model.after_rest = float(model.after_discounts[1:] @ kinds) / model.after_total
    return model


def _contexts(values: np.ndarray, bounds: np.ndarray, begin) -> np.ndarray:
    """Each token's predecessor's value; ``begin`` for the first token of a text."""
    before = np.concatenate([[begin], values[:-1]])
    before[bounds[:-1]] = begin
    return before


def score_texts(documents: DataFrame, model: PairModel) -> DataFrame:
    """Log10 probability of every text under the model, and under smoothed word counts.

    Returns doc_id, n_tokens (words and one end), n_known (those seen in training),
    base_score (word counts, each one more than it is) and score (the model). Null and
    empty texts are an end token alone. Repeated rows each get their scores.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            tokens, bounds = _tokens(batch)
            keys, which = np.unique(tokens, return_inverse=True)
            number, count = model.numbers(keys)
            lower = model.continuation(number)
            base = np.log10((count + 1) / (model.n_tokens + model.vocabulary + 1))
            pairs, first, pair = np.unique(
                _contexts(number[which], bounds, 0) << 32 | number[which], return_index=True, return_inverse=True)
            totals = _contexts(count[which], bounds, model.n_documents)[first]
            score = np.log10(model.probability(pairs, totals, lower[which][first]))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()), pa.array(np.diff(bounds)),
                *(pa.array(np.add.reduceat(v, bounds[:-1])) for v in ((count > 0).astype(np.int64)[which], base[which], score[pair])),
            ], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document with a model learnt from those that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_pair_model(documents.where(~held_out(F.col("doc_id"))))
    return score_texts(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
