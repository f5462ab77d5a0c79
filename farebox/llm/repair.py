"""Repairing conversations whose messages were lost, repeated, cut off or given the wrong role.

A sound conversation has an optional system message and then pairs of a user's and an
assistant's message. The repair edits the messages at the least cost: keep one, change its
role, delete it, or insert an empty one.

What an edit costs depends on a message's role and fault only, so a conversation is first
written as a signature of one letter a message. Signatures that end alike need the same
edits from there on. All distinct signatures together form an automaton that shares their
endings: read from the end and in order, each one continues from the longest ending it has
in common with the one before. For each node and state of the grammar, the least cost of
the rest and the first letter of its best audit are worked out once; the rest of the audit
is that of the next node.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.tables import stored

#: What edits cost; an undeleted message that was cut off costs more.
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: Messages whose letters are put together at a time.
SIGNATURE_PART = 1 << 16

_SPACE = " \t\n\v\f\r"
#: The grammar: state -> {role: next state}. 0: nothing yet, 1: after the system, 2: after a user, 3: after an assistant.
_NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
_FINAL = (0, 3)
_NEVER = 1 << 60
#: Letters of a signature: one for messages that must go, else one for each role, large if cut off.
_MUST_GO = "x"


def _letter(initial: Column, fault: Column) -> Column:
    known = F.when(initial.isin(*ROLES), initial).otherwise("o")
    return F.when(fault.isin("blank", "duplicate"), _MUST_GO).when(fault == "truncated", F.upper(known)).otherwise(known)


def message_faults(messages: DataFrame) -> DataFrame:
    """Numbers each conversation's messages and names the first fault of each.

    Needs conv_id, turn, role and text. Returns conv_id, turn, n (from 1), initial (the
    role's first character) and fault: blank (nothing but white space), duplicate (role and
    text came earlier), truncated (no closing mark at the end) or null. Order: turn, missing
    ones first, then role, then the text's digest. Missing roles and texts count as empty.
    Texts are not shuffled, only their digests.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    last = F.right(F.rtrim(text, F.lit(_SPACE)), F.lit(1))
    seen = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "digest")
    fault = (F.when(F.col("last") == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    return (messages.select("conv_id", "turn", role.alias("role"), F.sha2(text, 256).alias("digest"), last.alias("last"))
            .repartition("conv_id").withColumn("copy", F.row_number().over(seen)).withColumn("n", F.row_number().over(ordered))
            .select("conv_id", "turn", "n", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault")))


def conversation_signatures(faults: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, signature, gaps, blank, duplicate, truncated and illegal.

    Needs the columns of ``message_faults``. gaps are the turns missing between the first
    and the last one; illegal counts neighbours whose roles may not follow each other.
    """
    before = Window.partitionBy("conv_id").orderBy("n")
    pair = F.concat(F.lag("initial").over(before), "initial")
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(before))
    counted = faults.withColumns({"illegal": ~pair.isin("su", "ua", "au"), "new_turn": new_turn})
    part = F.floor(F.col("n") / SIGNATURE_PART).alias("part")
    letters = F.array_sort(F.collect_list(F.struct("n", _letter(F.col("initial"), F.col("fault")).alias("letter"))))
    parts = counted.groupBy("conv_id", part).agg(
        F.array_join(F.transform(letters, lambda x: x["letter"]), "").alias("letters"),
        F.min("turn").alias("first"), F.max("turn").alias("last"), F.count_if("new_turn").alias("turns"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"))
    joined = F.array_sort(F.collect_list(F.struct("part", "letters")))
    return parts.groupBy("conv_id").agg(
        F.array_join(F.transform(joined, lambda x: x["letters"]), "").alias("signature"),
        F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("turns"), F.lit(0)).cast("long").alias("gaps"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")])


class SharedEndings:
    """The nodes of the signature at hand, from its end: costs and best edits in each state of the grammar."""

    def __init__(self) -> None:
        self.signature = ""  # reversed
        self.costs, self.edits, self.states = array("q"), bytearray(), bytearray()
        self._add(None)

    def _add(self, letter: str | None) -> None:
        """A node before the last one; ``letter`` None is the end of all conversations."""
        after = self.costs[-4:]
        best = [(_NEVER, "", 0)] * 4
        for state, follow in _NEXT.items():
            if letter is None:
                best[state] = (0, "", state) if state in _FINAL else best[state]
                continue
            best[state] = (after[state] + DELETE, "D", state)
            if letter == _MUST_GO:
                continue
            more = CUT_OFF if letter.isupper() else 0
            for role, to in follow.items():
                if role == letter.lower():
                    best[state] = min(best[state], (after[to] + more, "K", to))
                elif role != "s":
                    best[state] = min(best[state], (after[to] + more + REROLE, "R", to))
        for _ in _NEXT:  # inserted messages lead on within the node
            for state, follow in _NEXT.items():
                for role, to in follow.items():
                    if role != "s":
                        best[state] = min(best[state], (best[to][0] + INSERT, "I", to))
        for cost, edit, to in best:
            self.costs.append(min(cost, _NEVER))
            self.edits += edit.encode() or b" "
            self.states.append(to)

    def read(self, backwards: str) -> tuple[int, str, str]:
        """The least cost, its audit and the roles that each edit leaves ("-" where deleted)."""
        a, b = (np.frombuffer(x.encode(), np.uint8) for x in (self.signature, backwards))
        n = min(len(a), len(b))
        differ = np.flatnonzero(a[:n] != b[:n])
        shared = int(differ[0]) if len(differ) else n
        del self.costs[4 * shared + 4 :], self.edits[4 * shared + 4 :], self.states[4 * shared + 4 :]
        for letter in backwards[shared:]:
            self._add(letter)
        self.signature = backwards
        node, state, audit, roles = len(backwards), 0, bytearray(), []
        while node or state not in _FINAL:
            at = 4 * node + state
            edit, to = self.edits[at], self.states[at]
            audit.append(edit)
            roles.append("-" if edit == 68 else next(r for r, s in _NEXT[state].items() if s == to))
            node -= edit != 73
            state = to
        return self.costs[4 * len(backwards)], audit.decode(), "".join(roles)


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = SharedEndings()
    for batch in batches:
        found = [automaton.read(s) for s in batch.column("backwards").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([s[::-1] for s in batch.column("backwards").to_pylist()], pa.string()), pa.array([f[0] for f in found], pa.int64()),
             pa.array([f[1] for f in found], pa.string()), pa.array([f[2] for f in found], pa.string())],
            ["signature", "cost", "audit", "roles"])


def cheapest_repairs(signatures: DataFrame) -> DataFrame:
    """Adds cost, audit and roles to conversations with a signature.

    audit has the edits in order: K keep, R change the role, D delete, I insert. Among
    equally cheap ones it is the least in ASCII order. roles has the initial that each edit
    leaves, or "-". Each distinct signature is solved once, next to those that end alike.
    """
    distinct = stored(signatures.select(F.reverse("signature").alias("backwards")).distinct(), "signatures")
    solved = stored(distinct.repartitionByRange("backwards").sortWithinPartitions("backwards")
                    .mapInArrow(_solve, "signature string, cost long, audit string, roles string"), "repairs")
    return signatures.join(solved, "signature")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[dict]]]:
    rows = (row for batch in batches for k in range(0, len(batch), 1000) for row in batch.slice(k, 1000).to_pylist())
    return groupby(rows, itemgetter("conv_id"))


def _edited(plan: dict, messages: Iterator[dict]) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of every message that stays or comes in, in order."""
    for edit, initial in zip(plan["audit"], plan["roles"]):
        message = None if edit == "I" else next(messages)
        if edit == "K":
            yield edit, message["role"], message["text"]
        elif edit != "D":
            yield edit, ROLES[initial], message["text"] if message else ""


def _write_messages(schema: pa.Schema, rows_at_once: int = 1000):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for conv_id, rows in _conversations(batches):
            for place, (edit, role, text) in enumerate(_edited(next(rows), rows)):
                held.append({"conv_id": conv_id, "place": place, "edit": edit, "role": role, "text": text})
                if len(held) == rows_at_once:
                    yield pa.RecordBatch.from_pylist(held, schema)
                    held = []
        yield pa.RecordBatch.from_pylist(held, schema)

    return run


def _write_digests(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for conv_id, rows in _conversations(batches):
            digest, mark = sha256(), ""
            for _, role, text in _edited(next(rows), rows):
                digest.update(f"{mark}{role}:{text}".encode())
                mark = "\n"
            held.append({"conv_id": conv_id, "repaired_sha256": digest.hexdigest()})
            if len(held) == 10_000:
                yield pa.RecordBatch.from_pylist(held, schema)
                held = []
        yield pa.RecordBatch.from_pylist(held, schema)

    return run


def _planned(messages: DataFrame, repairs: DataFrame) -> DataFrame:
    """Each conversation's plan and then its messages in order, in one run of rows.

    A task reads them one after the other, so it never holds a whole conversation.
    """
    none = F.lit(None).cast("string")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    plans = repairs.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), none.alias("role"), none.alias("text"),
                           none.alias("digest"), "audit", "roles")
    rows = messages.select("conv_id", F.lit(1).alias("kind"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"),
                           F.sha2(text, 256).alias("digest"), none.alias("audit"), none.alias("roles"))
    return (plans.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "digest")
            .select("conv_id", "role", "text", "audit", "roles"))


def plan_repairs(messages: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that make it sound.

    Needs conv_id, turn, role and text. Returns conv_id, signature, gaps, blank, duplicate,
    truncated, illegal, cost, audit and roles. Messages without a conv_id are one
    conversation; other columns are left out; no messages give no rows.
    """
    return stored(cheapest_repairs(stored(conversation_signatures(message_faults(messages)), "conversations")), "plans")


def repaired_messages(messages: DataFrame, repairs: DataFrame) -> DataFrame:
    """The messages after the repairs of ``plan_repairs``: conv_id, place, edit, role and text."""
    kind = dict(messages.dtypes)["conv_id"]
    out = f"conv_id {kind}, place long, edit string, role string, text string"
    planned = _planned(messages, repairs)
    fields = [("conv_id", _arrow(planned)), ("place", pa.int64()), *((c, pa.string()) for c in ("edit", "role", "text"))]
    return planned.mapInArrow(_write_messages(pa.schema(fields)), out)


def repaired_digests(messages: DataFrame, repairs: DataFrame) -> DataFrame:
    """conv_id and repaired_sha256, the digest of the repaired ``role:text`` lines."""
    planned = _planned(messages, repairs)
    fields = [("conv_id", _arrow(planned)), ("repaired_sha256", pa.string())]
    return planned.mapInArrow(_write_digests(pa.schema(fields)), f"conv_id {dict(messages.dtypes)['conv_id']}, repaired_sha256 string")


def _arrow(planned: DataFrame) -> pa.DataType:
    return planned.limit(0).toArrow().schema.field("conv_id").type


def repair_report(messages: DataFrame) -> DataFrame:
    """The repairs of all conversations together with the digests of what they leave."""
    repairs = plan_repairs(messages)
    digests = repaired_digests(messages, repairs).withColumnRenamed("conv_id", "repaired_id")
    return (repairs.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired_id")))
            .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"))
