"""The manifest against a plain recursive Merkle tree."""

import random
from hashlib import sha256

import pytest

from farebox.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def fold(nodes, at, new=None):
    """(last digest, siblings on the way) of the node at a place, possibly replaced."""
    nodes, beside = list(nodes), []
    if new is not None:
        nodes[at] = new
    while len(nodes) > 1:
        first = at - at % 8
        beside += [d for k, d in enumerate(nodes[first : first + 8], first) if k != at]
        nodes = [digest(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)]
        at //= 8
    return nodes[0], beside


def expected(rows):
    """By brute force: every version's whole tree is built again."""
    trees = {}
    for r in rows:
        trees.setdefault(r[2], []).append((r[0], leaf_of(*r[:5]), None if r[4] == r[5] else leaf_of(*r[:4], r[5])))
    names = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    for t in trees.values():
        t.sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2] is not None, x[2] or ""))
    tops = [fold([x[1] for x in trees[n]], 0)[0] for n in names]
    root = fold(tops, 0)[0]
    for k, name in enumerate(names):
        leaves = [x[1] for x in trees[name]]
        for at, (doc, leaf, found) in enumerate(trees[name]):
            low, high = fold(leaves, at), fold(tops, k)
            changed = fold(tops, k, fold(leaves, at, found)[0])[0] if found else root
            yield doc, leaf, tops[k], root, digest(*low[1], *high[1]), changed, changed == root


@pytest.mark.parametrize("block_levels", [1, 2, 4])
def test_versions_lead_to_the_roots_of_whole_trees(spark, block_levels):
    rng = random.Random(block_levels)
    sizes = {None: 1, "de": 8, "en": 150, "fr": 65, "É": 9} | {f"x{k}": 1 for k in range(6)}
    rows = []
    for lang, n in sizes.items():
        for _ in range(n):
            text = rng.choice([None, "", "Ab é", "abc", "Long " * 50])
            found = text.lower() if text and rng.random() < 0.4 else text
            rows.append((len(rows), rng.choice([None, "web"]), lang, rng.choice([None, 7]), text, found))
    rows += [(None, None, "en", None, None, None), (3, "web", "en", 1, "same", "other"), (3, "web", "en", 1, "same", "other")]
    rng.shuffle(rows)
    df = spark.createDataFrame(
        [(*r, "x") for r in rows], "doc_id long, source string, lang string, n_chars long, text string, found_text string, leaf string")
    got = manifest.verify_documents(df.repartition(5), block_levels).collect()
    assert sorted(map(str, expected(rows))) == sorted(str((
        r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root, r.verified)) for r in got)
    for r in got:
        assert r.verified == (not r.copied_nodes) and (r.verified or r.copied_nodes[-1] == r.folded_root)


def test_a_single_leaf_and_no_leaves(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string, found_text string"
    row, = manifest.verify_documents(spark.createDataFrame([(1, None, None, None, "a", "a")], schema)).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == sha256(b"").hexdigest()
    assert manifest.verify_documents(spark.createDataFrame([], schema)).count() == 0
