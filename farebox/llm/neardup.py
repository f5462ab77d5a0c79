"""Near-duplicate documents: SetSketch registers, banded, estimated, then verified.

A document is the set of its distinct shingles (runs of words). A SetSketch keeps,
per register, the smallest of one exponential draw per shingle, as a whole number
on a logarithmic scale. Registers of a union are the larger registers of its
parts, and two sets agree on a register about as often as they overlap.

1. Every text is read once and becomes a row of registers. Equal sets become one
   node, so exact copies never meet each other.
2. Bands of registers put nodes into buckets. A small bucket yields all its pairs.
   In a larger one every node is first paired with the bucket's hub, the node that
   shares most buckets with others: the text that near copies were made from.
3. A joint likelihood over the registers drops pairs that are clearly apart; the
   rest are compared on their full shingle sets, and connected links form groups.
4. A large bucket may still hold several groups. Its nodes outside the largest one
   are compared, on full sets and in blocks of bounded size, with the whole bucket,
   so no link is lost; only links that join two groups leave a block.
5. The smallest doc_id of a group stands for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.components import connected_components
from farebox.llm.tables import read_table, stored
from farebox.llm.words import (
    NOT_SPACE, Texts, find_words, hash_windows, hash_words, mix, slices, texts_of, windows,
)

BANDS, ROWS = 30, 5
#: Registers are floor(1 - log(draw / RATE) / log(BASE)), cut off at 0 and TOP.
BASE, RATE, TOP = 1.001, 20.0, 65_535
#: In buckets of up to this many nodes, every pair is compared at once.
SMALL_BUCKET = 8
#: About how many shingles each side of a block holds when a large bucket is searched again.
BLOCK_SHINGLES = 1_000_000
#: How far an estimate may fall short of the wanted similarity and still be verified.
MARGIN = 0.15

_FACTORS = np.random.default_rng(7).integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, and where each text's begin.

    A text of fewer than ``size`` words has its whole word sequence as one shingle;
    a text without words has none.
    """
    texts = texts.lower()
    words = find_words(texts, NOT_SPACE)
    hashes, counts = hash_words(texts, words), words.counts
    at = windows(words, size)
    values, rows = [hash_windows(hashes, at, size)], [words.rows[at]]
    for k in range(1, size):
        short = np.flatnonzero(counts == k)
        values.append(hash_windows(hashes, words.bounds[short], k))
        rows.append(short)
    values, rows = np.concatenate(values), np.concatenate(rows)
    order = np.argsort(rows, kind="stable")
    values, rows = values[order], rows[order]
    bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    for a, b in zip(bounds, bounds[1:]):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    return values[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def registers_of(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """SetSketch registers, one row per (non-empty) set that begins at ``starts``."""
    least = np.stack([np.minimum.reduceat(values * f, starts) for f in _FACTORS], axis=1)
    draw = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64)
    return np.clip(np.floor(1 - np.log(draw / RATE) / np.log(BASE)), 0, TOP).astype(np.uint16)


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The Jaccard similarity under which the two register rows are most probable."""
    above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    equal = a.shape[1] - above - below
    u = (size_a / (size_a + size_b))[:, None]
    # A similarity above the ratio of the sizes is impossible; the clip gives it no chance.
    grid = np.linspace(0, 1, 101)[None, :]

    def wins(x):
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)

    more, less = wins(u - (1 - u) * grid), wins((1 - u) - u * grid)
    same = np.clip(1 - more - less, 1e-9, 1)
    return grid[0][np.argmax(above * np.log(more) + below * np.log(less) + equal * np.log(same), axis=1)]


def node_keys(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One 64-bit key per non-empty shingle set; equal sets have equal keys."""
    return mix(np.add.reduceat(mix(values), starts) + counts.astype(np.uint64)).view(np.int64)


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, bounds = shingle_sets(texts_of(batch.column("text")), size)
            counts = np.diff(bounds)
            full = np.flatnonzero(counts)
            node = np.zeros(len(batch), np.int64)
            bands = np.zeros((len(batch), BANDS), np.int64)
            registers = np.zeros((len(batch), BANDS * ROWS), np.uint16)
            if len(full):
                starts = bounds[full]
                node[full] = node_keys(values, starts, counts[full])
                registers[full] = registers_of(values, starts)
                rows = registers[full].reshape(len(full), BANDS, ROWS).astype(np.uint64)
                key = mix(np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2]))
                for k in range(ROWS):
                    key = mix(key + rows[:, :, k])
                bands[full] = key.view(np.int64)
            empty = counts == 0
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()),
                batch.column("text_key"),
                pa.array(counts),
                pa.array(node, mask=empty),
                pa.FixedSizeListArray.from_arrays(pa.array(bands.ravel()), BANDS).cast(pa.list_(pa.int64())),
                pa.array([r.tobytes() for r in registers], pa.binary()),
            ], ["doc_id", "text_key", "n_shingles", "node", "bands", "registers"])

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, bounds = shingle_sets(texts_of(batch.column("text")), size)
            full = np.flatnonzero(np.diff(bounds))
            if len(full):
                node = node_keys(values, bounds[full], np.diff(bounds)[full])
                # A repeated doc_id may carry another text than the one asked for.
                asked = node == batch.column("node").to_numpy()[full]
                shingles = [values[bounds[i]:bounds[i + 1]].tobytes() for i in full[asked]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[asked]), pa.array(shingles, pa.binary())], ["node", "shingles"])

    return run


def _promising(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(len(batch), -1)
                    for c in ("registers_a", "registers_b"))
            sizes = [batch.column(c).to_numpy().astype(float) for c in ("size_a", "size_b")]
            keep = likely_similarity(a, b, *sizes) >= least
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


def _confirmed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([a, b]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _joining(percent: int):
    def run(outside: pa.Table, bucket: pa.Table) -> pa.Table:
        links = []
        if len(outside) and len(bucket):
            sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in bucket.column("shingles")]
            nodes, roots = bucket.column("node").to_numpy(), bucket.column("root").to_numpy()
            sizes = np.array([len(s) for s in sets])
            starts = np.cumsum(sizes) - sizes
            known, codes = np.unique(np.concatenate(sets), return_inverse=True)
            for node, root, own in zip(outside.column("node").to_pylist(), outside.column("root").to_pylist(),
                                       outside.column("shingles")):
                own = np.frombuffer(own.as_buffer(), np.uint64)
                at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                has = np.zeros(len(known), np.int32)
                has[at[known[at] == own]] = 1
                shared = np.add.reduceat(has[codes], starts)
                near = np.flatnonzero((100 * shared >= percent * (len(own) + sizes - shared)) & (roots != root))
                # One link to a group is enough to join it.
                links.extend((node, nodes[near[i]]) for i in np.unique(roots[near], return_index=True)[1])
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return run


def joining_links(shared: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between nodes of one large bucket that are in different groups so far.

    ``shared`` has a row per bucket and node, ``roots`` the group of every linked node.
    Both sides of a comparison are cut into blocks by the number of their shingles.
    """
    inside = (shared.where(f"members > {SMALL_BUCKET}").join(roots, "node", "left")
              .select("band", "node", "n_shingles", F.coalesce("root", "node").alias("root")))
    groups = inside.groupBy("band", "root").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    mixed = (groups.groupBy("band").agg(
                F.max_by("root", F.struct("n", "root")).alias("largest"), F.sum("size").alias("all"),
                F.max_by("size", F.struct("n", "root")).alias("inner"), F.count("*").alias("groups"))
             .where("groups > 1").select(
                 "band", "largest", F.ceil(F.col("all") / BLOCK_SHINGLES).alias("columns"),
                 F.ceil((F.col("all") - F.col("inner")) / BLOCK_SHINGLES).alias("rows")))
    members = stored(inside.join(mixed, "band"), "mixed-buckets")

    def blocks(side: DataFrame, own: str, other: str) -> DataFrame:
        placed = side.select("band", "node", "root", F.pmod(F.xxhash64("node"), F.col(own)).alias(own),
                             F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)).join(sets, "node")
        # New names for the columns, as both sides come from the same tables.
        return placed.select(*[F.col(c).alias(c) for c in ("band", "rows", "columns", "node", "root", "shingles")])

    key = ["band", "rows", "columns"]
    outside = blocks(members.where("root <> largest"), "rows", "columns").groupBy(*key)
    bucket = blocks(members, "columns", "rows").groupBy(*key)
    return outside.cogroup(bucket).applyInArrow(_joining(percent), "a long, b long")


def shared_buckets(nodes: DataFrame) -> DataFrame:
    """One row per node and bucket that holds other nodes too, with the bucket's number of nodes."""
    return (nodes.select("node", "n_shingles", F.explode("bands").alias("band"))
            .withColumn("members", F.count("*").over(Window.partitionBy("band"))).where("members > 1"))


def candidate_pairs(shared: DataFrame) -> DataFrame:
    """Distinct pairs (a < b): all of small buckets, those with the hub of large ones."""
    central = shared.groupBy("node").agg(F.sum("members").alias("weight"))
    hubs = (shared.where(f"members > {SMALL_BUCKET}").join(central, "node")
            .groupBy("band").agg(F.max_by("node", F.struct("weight", "node")).alias("hub")))
    small = shared.where(f"members <= {SMALL_BUCKET}")
    pairs = (small.select("band", F.col("node").alias("x"))
             .join(small.select("band", F.col("node").alias("y")), "band").where("x < y")
             .select("x", "y")
             .union(shared.join(hubs, "band").where("node <> hub").select("node", "hub")))
    return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def grouped_rows(documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """One row per input row: doc_id, text_key (a hash of the text), n_shingles, root (its group) and component_id.

    Rows without words or without a doc_id have no root; their component_id is their doc_id.
    """
    sketches = stored(
        documents.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
            _sketch(shingle_words),
            "doc_id long, text_key long, n_shingles long, node long, bands array<long>, registers binary"),
        "sketches")
    # The first document of each set of shingles stands for all its exact copies.
    firsts = sketches.where("node is not null and doc_id is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    nodes = stored(sketches.join(firsts, ["node", "doc_id"]).dropDuplicates(["node"]), "nodes")

    shared = stored(shared_buckets(nodes), "buckets")
    pairs = candidate_pairs(shared)
    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(
            F.col("node").alias(side), F.col("registers").alias(f"registers_{side}"),
            F.col("n_shingles").alias(f"size_{side}")), side)
    pairs = stored(pairs.mapInArrow(_promising(percent / 100 - MARGIN), "a long, b long"), "pairs")

    wanted = (pairs.select(F.explode(F.array("a", "b")).alias("node"))
              .union(shared.where(f"members > {SMALL_BUCKET}").select("node")).distinct()
              .join(nodes.select("node", "doc_id", "n_shingles"), "node"))
    sets = (documents.select("doc_id", "text").join(wanted, "doc_id")
            .select("node", "text").mapInArrow(_sets(shingle_words), "node long, shingles binary"))
    sets = stored(sets.dropDuplicates(["node"]), "sets")
    compared = pairs
    for side in ("a", "b"):
        compared = compared.join(
            sets.select(F.col("node").alias(side), F.col("shingles").alias(f"shingles_{side}")), side)
    links = compared.mapInArrow(_confirmed(percent), "a long, b long")

    roots = connected_components(links)
    roots = connected_components(roots.toDF("a", "b").union(joining_links(shared, roots, sets, percent)))
    rooted = firsts.join(roots, "node", "left").select(
        "node", "doc_id", F.coalesce("root", "node").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    labels = rooted.join(groups, "root").select("node", "root", "component_id")
    alone = F.col("node").isNull() | F.col("doc_id").isNull()
    return (sketches.select("doc_id", "text_key", "n_shingles", "node").join(labels, "node", "left")
            .select("doc_id", "text_key", "n_shingles", F.when(~alone, F.col("root")).alias("root"),
                    F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose shingle sets overlap by ``percent`` of their union or more.

    Needs columns doc_id (a whole number) and text; others are ignored. Returns one
    row per input row: doc_id, n_shingles, component_id (the smallest doc_id of the
    group) and kept (whether doc_id is that one). Null, empty and blank texts are
    linked with nothing. Rows that repeat a doc_id share its group if their texts do.
    Rows without a doc_id belong to no group (component_id is null) and are kept.
    An empty table gives no rows.
    """
    return (grouped_rows(documents, shingle_words, percent).select("doc_id", "n_shingles", "component_id")
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by shingles of four words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4)


def without_near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Keeps one row of each near-duplicate group, and all rows without words or without a doc_id.

    Rows are told apart by doc_id and text, so ids may repeat. Of a group, the row with
    the smallest doc_id stays; if several have it, one of those.
    """
    rows = stored(grouped_rows(documents, shingle_words, percent).where("root is not null")
                  .select("doc_id", "text_key", "root", "component_id"), "grouped-rows")
    extra = rows.where("doc_id <> component_id").select("doc_id", "text_key")
    heads = rows.where("doc_id = component_id").groupBy("root", "doc_id").agg(
        F.min("text_key").alias("text_key"), F.count("*").alias("n"))
    repeated = stored(heads.where("n > 1"), "repeated-heads")

    def joined(found: DataFrame, how: str) -> DataFrame:
        same = (documents["doc_id"] == found["doc_id"]) & (F.xxhash64(documents["text"]) == found["text_key"])
        return documents.join(found, same, how)

    if repeated.isEmpty():
        return joined(extra.distinct(), "left_anti")
    extra = extra.union(rows.join(repeated.select("root", "doc_id"), ["root", "doc_id"]).select("doc_id", "text_key"))
    return joined(extra.distinct(), "left_anti").union(joined(repeated, "left_semi").dropDuplicates(["doc_id", "text"]))
