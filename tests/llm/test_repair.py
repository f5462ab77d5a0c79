"""Repairs against an enumeration of all edits, and whole conversations against plain Python."""

import random
import re
from functools import cache
from hashlib import sha256
from itertools import product

from farebox.llm import repair

SOUND = re.compile("(s?(ua)+)?")


def enumerated(letters):
    """The cheapest (cost, audit) of all edits of a short signature."""
    def edits(letter):
        yield 2, "D", ""
        if letter != "x":
            more = 5 if letter.isupper() else 0
            yield more, "K", letter.lower()
            yield from ((more + 1, "R", r) for r in "ua")

    inserts = [(5 * n, "I" * n, "".join(r)) for n in range(3) for r in product("ua", repeat=n)]
    choices = [inserts]
    for letter in letters:
        choices += [list(edits(letter)), inserts]
    found = ((sum(c for c, _, _ in way), "".join(e for _, e, _ in way)) for way in product(*choices)
             if SOUND.fullmatch("".join(r for _, _, r in way)))
    return min(found)


def solved(faults):
    """The cheapest (cost, audit, roles) of a signature, comparing whole audits."""
    @cache
    def best(at, state):
        ways = [(0, "", "")] if at == len(faults) and state in "0a" else []
        if at < len(faults):
            letter, more = faults[at].lower(), 5 if faults[at].isupper() else 0
            cost, audit, roles = best(at + 1, state)
            ways.append((cost + 2, "D" + audit, "-" + roles))
            if letter != "x":
                for role in {"0": "su", "s": "u", "u": "a", "a": "u"}[state]:
                    if role == letter or role != "s":
                        cost, audit, roles = best(at + 1, role)
                        edit = "K" if role == letter else "R"
                        ways.append((cost + more + (edit == "R"), edit + audit, role + roles))
        return min(ways + inserted(at, state), default=(10**9, "", ""))

    def inserted(at, state, left=2):
        role = "a" if state == "u" else "u"
        ways = [(0, "", "")] if at == len(faults) and role == "a" else []
        if at < len(faults) and left:
            cost, audit, roles = best_without_insert(at, role)
            ways.append((cost, audit, roles))
        if left > 1:
            ways += inserted(at, role, left - 1)
        return [(c + 5, "I" + a, role + r) for c, a, r in ways]

    def best_without_insert(at, state):
        letter, more = faults[at].lower(), 5 if faults[at].isupper() else 0
        cost, audit, roles = best(at + 1, state)
        ways = [(cost + 2, "D" + audit, "-" + roles)]
        role = {"s": "u", "u": "a", "a": "u"}[state]
        if letter != "x":
            cost, audit, roles = best(at + 1, role)
            ways.append((cost + more + (role != letter), ("K" if role == letter else "R") + audit, role + roles))
        return min(ways)

    for at in range(len(faults), 0, -1):  # keeps the recursion flat
        for state in "0sua":
            best(at, state)
    return best(0, "0")


def expected(rows):
    """Faults, cheapest repair and digest of one conversation's (turn, role, text) rows."""
    order = lambda r: (r[0] is not None, r[0] or 0, r[1], sha256(r[2].encode()).hexdigest())
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=order)
    faults, letters, seen = [], "", set()
    for _, role, text in rows:
        last = text.rstrip(" \t\n\v\f\r")[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
        letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
        letters += "x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
    turns = {t for t, _, _ in rows if t is not None}
    cost, audit, roles = solved(letters)
    lines, messages = [], iter(rows)
    for edit, initial in zip(audit, roles):
        _, role, text = (None, "", "") if edit == "I" else next(messages)
        if edit != "D":
            lines.append(f"{role if edit == 'K' else repair.ROLES[initial]}:{text}")
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, faults.count("blank"), faults.count("duplicate"),
            faults.count("truncated"), sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, sha256("\n".join(lines).encode()).hexdigest())


def test_repairs_are_the_cheapest_of_all():
    automaton = repair.SharedEndings()
    letters = "suaoSUAOx"
    for n in range(3):
        for signature in map("".join, product(letters, repeat=n)):
            cost, audit, _ = automaton.read(signature[::-1])
            assert (cost, audit) == enumerated(signature) == solved(signature)[:2], signature


def test_shared_endings_do_not_change_a_repair():
    rng = random.Random(4)
    signatures = {"".join(rng.choices("suaoUAx", k=rng.randrange(12))) for _ in range(2_000)}
    automaton = repair.SharedEndings()
    for backwards in sorted(s[::-1] for s in signatures):
        assert automaton.read(backwards) == solved(backwards[::-1])


def test_conversations_are_repaired_whole(spark):
    # Made-up chats with lost, repeated, cut and misattributed messages.
    rng = random.Random(8)
    chats = {k: [(rng.choice([None, t, t, t]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
                  rng.choice(["Yes.", "No", "Why?", "", " \n", None, f"Fine {t}!", "Été. "])) for t in range(rng.randrange(1, 9))] for k in range(150)}
    chats[150] = [(t, ("user", "assistant")[t % 2], f"Line {t}.") for t in range(3_000)]
    chats[151] = [(0, "user", "word " * 40_000), (1, "assistant", "So.")]
    chats[None] = [(1, "user", "Hello."), (2, "assistant", "Hello.")]
    rows = [(k, *m, "x") for k, messages in chats.items() for m in messages]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(6)
    got = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(df).collect()}
    assert got == {k: expected(messages) for k, messages in chats.items()}
    plans = repair.plan_repairs(df)
    texts = {}
    for r in repair.repaired_messages(df, plans).collect():
        texts.setdefault(r.conv_id, []).append((r.place, f"{r.role}:{r.text}"))
    for k in chats:
        joined = "\n".join(line for _, line in sorted(texts.get(k, [])))
        assert sha256(joined.encode()).hexdigest() == got[k][-1]
    assert repair.repair_report(df.limit(0)).count() == 0
