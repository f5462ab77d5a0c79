"""A Merkle manifest of a dataset that keeps its earlier versions.

Every document is a leaf: a digest of its recorded columns. The leaves of a language, in
order of doc_id, are put together eight at a time until one digest is left, the
language's; the languages' digests give the dataset's root in the same way.

The tree is persistent. A document that was found changed makes a version of its own: a
new leaf and new ancestors up to a new root. All other nodes are those of the original
tree. Aligned blocks of 4,096 leaves are built, and versions begun, in one task each; the
levels above the blocks are ordinary grouped tables, from which every block gets the runs
of nodes that its versions go on through.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.tables import stored
from farebox.session import checked_broadcast

#: Nodes that have one parent, as a power of two.
FAN_BITS = 3
#: Levels of the tree that are built within one task.
BLOCK_LEVELS = 4
RECORDED = ("doc_id", "source", "lang", "n_chars", "text")

_FAN = 1 << FAN_BITS
_RUN = "array<struct<index:long,digest:string>>"
_STEPS = "array<struct<place:int,run:array<string>>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 in hex of values written one after the other: size in bytes, colon, text; a null is a dash."""
    def entry(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[entry(v) for v in values]), 256)


def _width(size: Column, level: int) -> Column:
    """Nodes that a tree of ``size`` leaves has on a level."""
    return F.shiftright(size + ((1 << FAN_BITS * level) - 1), FAN_BITS * level)


def _digest(nodes: list[bytes]) -> bytes:
    return sha256(b"".join(nodes)).hexdigest().encode()


def _placed(leaves: DataFrame) -> DataFrame:
    """Adds tree (the language's number), size (its leaves) and place (the leaf's, from 0)."""
    order = ["lang", "doc_id", "leaf", "found"]
    rows = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("row", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("row", 33).alias("part")
    tree, earlier = Window.partitionBy("lang"), Window.partitionBy("lang").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each language in each part of the ordered rows.
    spans = stored(rows.groupBy("lang", part).agg(F.min("row").alias("first"), F.count("*").alias("n")).select(
        F.col("lang").alias("span_lang"), F.col("part").alias("span_part"), F.sum("n").over(tree).alias("size"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        (F.dense_rank().over(Window.orderBy("lang")) - 1).cast("long").alias("tree")), "spans")
    here = F.col("lang").eqNullSafe(F.col("span_lang")) & (F.shiftright("row", 33) == F.col("span_part"))
    return rows.join(checked_broadcast(spans), here).select(
        "doc_id", "leaf", "found", "tree", "size", (F.col("row") + F.col("shift")).alias("place"))


def _levels(leaves: list[bytes], size: int, block_levels: int) -> list[list[bytes]]:
    """A block's nodes level by level, up to the one that stands for the block."""
    levels = [leaves]
    while len(levels) <= block_levels and size > 1:
        below, size = levels[-1], -(-size // _FAN)
        levels.append([_digest(below[k : k + _FAN]) for k in range(0, len(below), _FAN)])
    return levels


def _block_levels(block: pa.Table, block_levels: int) -> list[list[bytes]]:
    return _levels([d.encode() for d in block["leaf"].to_pylist()], block["size"][0].as_py(), block_levels)


def _block_node(block_levels: int) -> Callable[[pa.Table], pa.Table]:
    def run(block: pa.Table) -> pa.Table:
        top = _block_levels(block.sort_by("place"), block_levels)[-1][0]
        return pa.table({"tree": block["tree"][:1], "size": block["size"][:1], "index": block["block"][:1], "digest": [top.decode()]})

    return run


def _climbed(nodes: DataFrame, level: int, largest: int) -> DataFrame:
    """Adds top (the tree's last digest) and steps (the runs on the way there) to nodes of one level.

    Needs tree, size, index and digest. Levels are built from below and the steps handed
    down from above, so a node only ever meets its parent and its siblings.
    """
    finished = nodes.where(_width(F.col("size"), level) == 1).select(
        "tree", "index", "digest", F.col("digest").alias("top"), F.expr(f"cast(array() as {_STEPS})").alias("steps"))
    if largest <= 1 << FAN_BITS * level:
        return finished
    node = F.struct("index", "digest")
    runs = stored(nodes.where(_width(F.col("size"), level) > 1)
                  .groupBy("tree", "size", F.shiftright("index", FAN_BITS).alias("parent"))
                  .agg(F.array_sort(F.collect_list(node)).cast(_RUN).alias("nodes")), "runs")
    digests = F.transform("nodes", lambda n: n["digest"])
    parents = runs.select("tree", "size", F.col("parent").alias("index"), F.sha2(F.array_join(digests, ""), 256).alias("digest"))
    above = _climbed(parents, level + 1, largest).select("tree", F.col("index").alias("parent"), "top", "steps")
    step = F.struct((F.col("index") % _FAN).cast("int").alias("place"), F.col("run"))
    climbed = (runs.join(above, ["tree", "parent"]).select("tree", digests.alias("run"), "top", "steps", F.inline("nodes"))
               .select("tree", "index", "digest", "top", F.concat(F.array(step), "steps").cast(_STEPS).alias("steps")))
    return finished.unionByName(climbed)


def _block_versions(block_levels: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Every leaf's siblings up to the root, and the nodes that its version makes anew."""
    def run(block: pa.Table, heads: pa.Table) -> pa.Table:
        block, head = block.sort_by("place"), heads.to_pylist()[0]
        levels = _block_levels(block, block_levels)
        above = [(s["place"], [d.encode() for d in s["run"]]) for s in head["steps"]]
        # What stands beside each node and beside all its ancestors.
        beside = [b"".join(d for place, run in above for k, d in enumerate(run) if k != place)]
        for level in reversed(levels[:-1]):
            beside = [b"".join(d for j, d in enumerate(level[k - k % _FAN : k - k % _FAN + _FAN]) if j != k % _FAN) + beside[k // _FAN]
                      for k in range(len(level))]
        folded, copies = [], []
        for k, found in enumerate(block["found"].to_pylist()):
            path = [found.encode() if found else levels[0][k]]
            for level in levels[:-1]:
                first = k - k % _FAN
                path.append(_digest([*level[first:k], path[-1], *level[k + 1 : first + _FAN]]))
                k //= _FAN
            for place, run in above:
                path.append(_digest([*run[:place], path[-1], *run[place + 1 :]]))
            folded.append(path[-1].decode())
            copies.append([d.decode() for d in path] if found else [])
        n = len(block)
        return pa.table({
            "doc_id": block["doc_id"], "leaf": block["leaf"], "subroot": [head["subroot"]] * n, "root": [head["root"]] * n,
            "proof_sha256": [sha256(b).hexdigest() for b in beside], "folded_root": folded,
            "copied_nodes": pa.array(copies, pa.list_(pa.string())),
        })

    return run


def manifest_versions(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The manifest of all leaves, and the version that each changed leaf makes.

    Needs doc_id, lang, leaf (a digest) and found (the digest of the leaf as found now,
    null if unchanged). Returns one row per leaf: doc_id, leaf, subroot (the language's
    digest), root, proof_sha256 (of the digests beside the leaf and its ancestors),
    folded_root (the root that the leaf as found now leads to) and copied_nodes (the new
    nodes of its version from the leaf to the root, none if unchanged).

    A missing language comes first and is one of its own. Rows without a doc_id come
    first; repeated ids are ordered by their digests. No leaves give no rows.
    """
    placed = _placed(leaves).withColumn("block", F.shiftright("place", FAN_BITS * block_levels))
    kind = dict(leaves.dtypes)["doc_id"]
    blocks = stored(placed.select("tree", "size", "block", "place", "leaf").groupBy("tree", "block")
                    .applyInArrow(_block_node(block_levels), "tree long, size long, index long, digest string"), "blocks")
    largest, trees = blocks.agg(F.max("size"), F.countDistinct("tree")).first()
    climbed = stored(_climbed(blocks, block_levels, largest or 0), "climbed")
    languages = climbed.where("index = 0").select(
        F.lit(0).cast("long").alias("tree"), F.lit(trees).cast("long").alias("size"), F.col("tree").alias("index"), F.col("top").alias("digest"))
    joined = _climbed(languages, 0, trees).select(
        F.col("index").alias("tree"), F.col("digest").alias("subroot"), F.col("top").alias("root"), F.col("steps").alias("last_steps"))
    heads = climbed.join(joined, "tree").select(
        "tree", F.col("index").alias("block"), "subroot", "root", F.concat("steps", "last_steps").alias("steps"))
    schema = (f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
              "copied_nodes array<string>")
    return placed.groupBy("tree", "block").cogroup(heads.groupBy("tree", "block")).applyInArrow(_block_versions(block_levels), schema)


def verify_documents(documents: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Checks documents as found now against the manifest of what was recorded.

    Needs the recorded columns (doc_id, source, lang, n_chars, text) and found_text, the
    text as it is now. Returns the columns of ``manifest_versions`` and verified: whether
    the document still leads to the recorded root.
    """
    recorded = [F.col(c) for c in RECORDED]
    leaves = documents.select(
        "doc_id", "lang", leaf_digest(*recorded).alias("leaf"),
        F.when(~F.col("text").eqNullSafe(F.col("found_text")), leaf_digest(*recorded[:-1], F.col("found_text"))).alias("found"))
    return manifest_versions(stored(leaves, "digests"), block_levels).withColumn("verified", F.col("folded_root") == F.col("root"))
