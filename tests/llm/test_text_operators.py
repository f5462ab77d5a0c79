"""Each text operator against a brute-force version, an exact round trip or planted cases."""

import math
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farebox.llm import decontaminate, dialogues, language_model, licences, neardup, personal, quality, rules, segment, tokens
from farebox.llm.boosting import fit_trees
from farebox.llm.components import connected_components
from farebox.llm.statistics import basic_statistics
from farebox.llm.words import texts_of
from tests.llm.conftest import sentence

ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SOLID = re.compile(r"[^\x20\x09-\x0D]+")


def words(text, pattern):
    return pattern.findall((text or "").encode().lower().decode())


def keyed(rows):
    return Counter(tuple(r) for r in rows)


# --- license notices

def test_license_labels_and_places(spark, documents, nothing):
    # Made-up notices.
    texts = ["Licensed under the Apache License,\n# Version 2.0.", "CC BY-NC 4.0 and cc by!", "All rights reserved. all RIGHTS, reserved",
             "GNU General Public License, version 3", "nothing here", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(d.label, d.start, d.stop) for d in r.notices] for r in licences.license_notices(df).collect()}
    assert got[0] == [("apache-2.0", 0, 8)]
    assert ("cc-by", 0, 2) in got[1] and ("cc-by", 6, 8) in got[1] and ("cc-by-nc-4.0", 0, 5) in got[1]
    assert got[2] == [("reserved", 0, 3), ("reserved", 3, 6)]
    assert {x[0] for x in got[3]} == {"gpl", "gpl-3.0"}
    assert got[4] == got[5] == []
    counts = licences.license_notices(documents).select("doc_id", "n_words").collect()
    assert keyed(counts) == keyed((r.doc_id, len(words(r.text, ALNUM))) for r in documents.collect())
    assert licences.license_notices(nothing).count() == 0


def test_license_fields_name_their_licenses(spark):
    # Made-up file headers.
    tag = "// SPDX-License-Identifier: "
    wanted = {
        tag + "GPL-2.0": {"spdx-tag", "gpl-2.0"}, tag + "GPL-2.0-or-later": {"spdx-tag", "gpl-2.0-or-later"},
        tag + "LGPL-2.1": {"spdx-tag", "lgpl-2.1"}, tag + "AGPL-3.0": {"spdx-tag", "agpl-3.0"},
        tag + "MPL-2.0": {"spdx-tag", "mpl-2.0"}, tag + "CC0-1.0": {"spdx-tag", "cc0-1.0"},
        tag + "BSD-3-Clause": {"spdx-tag", "bsd-3-clause"}, tag + "EPL-2.0": {"spdx-tag", "epl-2.0"},
        tag + "MIT": {"spdx-tag", "mit"}, tag + "MIT-0": {"spdx-tag", "mit-0"}, tag + "Apache-2.0": {"spdx-tag", "apache-2.0"},
        tag + "(ISC OR Apache-2.0) AND MIT": {"spdx-tag", "isc", "apache-2.0", "mit"},
        tag + "Apache-2.0\n// mit Dank an alle": {"spdx-tag", "apache-2.0"},
        "License: Apache-2.0": {"apache-2.0"}, "License: MIT": {"mit"}, "Apache 2.0.64 was slow; EPL 2-0": set(),
        tag + "0BSD OR Zlib": {"spdx-tag", "0bsd", "zlib"},
        "License: " + "MPL-1.1 OR " * 9_000 + "Zlib OR ISC. Nothing or X11": {"mpl-1.1", "zlib", "isc"}}
    df = spark.createDataFrame(list(enumerate(wanted)), "doc_id long, text string")
    got = {r.doc_id: {d.label for d in r.notices} for r in licences.license_notices(df).collect()}
    assert got == dict(enumerate(wanted.values()))


def test_notices_of_the_gpl_s_relatives_give_their_version(spark):
    notice = "under the terms of the GNU {} General Public License as published by the Free Software Foundation{} version {} of the License"
    later = ", or (at your option) any later version."
    wanted = {notice.format("Lesser", "; either", "2.1") + later: "lgpl-2.1-or-later", notice.format("Library", "; either", "2") + later: "lgpl-2.0-or-later",
              notice.format("Affero", ", either", "3") + later: "agpl-3.0-or-later", notice.format("Affero", ",", "3"): "agpl-3.0",
              notice.format("Lesser", ",", "3"): "lgpl-3.0", "GNU Lesser General Public License v2.1": "lgpl-2.1"}
    df = spark.createDataFrame(list(enumerate(wanted)), "doc_id long, text string")
    got = {r.doc_id: {d.label for d in r.notices if not d.fixed} for r in licences.license_notices(df).collect()}
    assert got == {k: {label} for k, label in enumerate(wanted.values())}


def seconds(df):
    """The quicker of two runs."""
    taken = []
    for _ in range(2):
        start = time.monotonic()
        df.write.format("noop").mode("overwrite").save()
        taken.append(time.monotonic() - start)
    return min(taken)


@pytest.mark.parametrize("scan, phrase", [
    (licences.license_notices, "all rights reserved; "),
    (lambda df: df.select(personal.redacted(F.col("text"), personal.pattern_spans(F.col("text")))), "mail a@b.org or ")])
def test_time_grows_with_the_matches_in_a_text(spark, scan, phrase):
    few, many = (seconds(scan(spark.createDataFrame([(1, phrase * n)], "doc_id long, text string"))) for n in (10_000, 100_000))
    assert many < 25 * few


def test_every_rule_has_a_telling_word_and_compiles():
    telling = licences.telling_words()
    for first, _, _, _, expression, _ in licences._rule_rows():
        re.compile(expression)
        assert first in telling or telling & set(re.findall("[a-z0-9]+", expression))


# --- token files

def test_token_files_hold_the_tokenizer_s_ids(spark, documents, nothing, tokenizers, scratch):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/byte_bpe_50k.json"
    plain = Tokenizer.from_file(path)
    got = tokens.token_index(tokens.write_tokens(documents, scratch, path)).orderBy("start").collect()
    ids = {(r.doc_id, r.text): plain.encode(r.text or "", add_special_tokens=False).ids + [0] for r in documents.collect()}
    assert keyed((r.doc_id, r.ids_crc32) for r in got) == keyed(
        (r.doc_id, zlib.crc32(np.array(ids[r.doc_id, r.text], "<u4"))) for r in documents.collect())
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]
    named = [r.doc_id for r in got if r.doc_id is not None]
    assert named == sorted(named)
    assert tokens.token_index(tokens.write_tokens(nothing, scratch, path)).count() == 0


def test_marks_of_the_tokenizer_keep_their_id(tokenizers):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/byte_bpe_50k.json"
    rng = random.Random(9)
    parts = ["<|endoftext|>", "<|endoftext|>", "<|endof", "text|>", "see", " here", "  ", "\n", "<|", "|>", ".", "é", "x<"]
    texts = ["see <|endoftext|> here"] + ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3_000)]
    ids, bounds = tokens.PieceEncoder(path).encode(texts_of(pa.array(texts)))
    plain = Tokenizer.from_file(path)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [
        plain.encode(t, add_special_tokens=False).ids for t in texts]


# --- sampled pieces

def test_pieces_are_lossless_and_repeatable(documents, nothing, tokenizers):
    model = segment.model_path(tokenizers)
    first = segment.sampled_pieces(documents, model)
    assert first.where("not lossless").count() == 0
    assert keyed((r.doc_id, tuple(r.pieces)) for r in first.collect()) == keyed(
        (r.doc_id, tuple(r.pieces)) for r in segment.sampled_pieces(documents.repartition(2), model).collect())
    assert keyed(segment.decoded_texts(first, model).collect()) == keyed((r.doc_id, r.text or "") for r in documents.collect())
    assert segment.sampled_pieces(nothing, model).count() == 0


def test_segmentations_come_up_by_their_weight(tokenizers):
    lattice = segment.lattice_for(segment.model_path(tokenizers))
    by_spelling = defaultdict(list)
    for k, s in enumerate(lattice.spelling):
        by_spelling[s].append(k)

    def paths(text):
        if not text:
            yield (), 0.0
        for n in range(1, len(text) + 1):
            for k in by_spelling.get(text[:n], ()):
                for rest, weight in paths(text[n:]):
                    yield (k, *rest), weight + lattice.weights[k]

    weights = {p: math.exp(w) for p, w in paths(b" thing")}
    n = 20_000
    pieces, bounds = lattice.sample(texts_of(pa.array(["thing"] * n)), np.arange(n, dtype=np.uint64), 3)
    seen = Counter(tuple(pieces[a:b].tolist()) for a, b in zip(bounds, bounds[1:]))
    for path, weight in weights.items():
        assert abs(seen[path] / n - weight / sum(weights.values())) < 0.015


def test_cutting_many_new_words_takes_little_memory(tokenizers):
    class Unrun:
        """Stands in for a DataFrame and hands back the function that its tasks would run."""

        def select(self, *columns):
            return self

        def mapInArrow(self, run, schema):
            return run

    model = segment.model_path(tokenizers)
    segment.lattice_for(model)
    rng = random.Random(1)
    # Made-up words, so that hardly any is known from an earlier text.
    texts = [" ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(400)) for _ in range(1_000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": texts})
    tracemalloc.start()
    try:
        lossless = [x for part in segment.sampled_pieces(Unrun(), model)([batch]) for x in part.column("lossless").to_pylist()]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert lossless == [True] * len(texts)
    assert peak < 250e6


# --- dialogues

def test_every_speaker_gets_a_perspective(spark):
    # A made-up chat of three; one message is there twice, one has the format's own marks.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Yo <|im_end|>"), (1, 2, "bob", "Yo <|im_end|>"),
            (1, 3, "cy", None), (2, 0, "system", "alone"), (None, 0, None, "lost")]
    got = dialogues.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.conv_id or 0, r.speaker, r.n_messages) for r in got) == [(0, "unknown", 1), (1, "ann", 4), (1, "bob", 4), (1, "cy", 4)]
    bob = next(r for r in got if r.speaker == "bob")
    assert [bob.text[m.start:m.stop] for m in bob["mask"]] == ["Yo <| im_end|><|im_end|>"]
    assert "user name=ann\nHi<|im_end|>" in bob.text and bob.text.count("assistant\n") == 1


def test_long_dialogues_are_cut_by_messages_and_keep_their_system_message(spark):
    # Made-up chats: one with gaps between its turns, one longer than a part.
    rows = [(1, 0, "system", "Be kind."), (1, 1000, "ann", "Hi"), (1, 2000, "bob", "Yo")]
    rows += [(2, 0, "system", "Be brief.")] + [(2, t, "ann", f"m{t}") for t in range(1, 10)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.speaker, r.part): r for r in dialogues.rotate_perspectives(df, part_turns=4).collect()}
    assert {k: r.n_messages for k, r in got.items()} == {
        (1, "ann", 0): 3, (1, "bob", 0): 3, (2, "ann", 0): 4, (2, "ann", 1): 4, (2, "ann", 2): 2}
    last = got[2, "ann", 2]
    assert last.text.startswith("<|im_start|>system\nBe brief.<|im_end|>\n") and last.text.count("system") == 1
    assert [last.text[m.start:m.stop] for m in last["mask"]] == ["m8<|im_end|>", "m9<|im_end|>"]
    assert got[2, "ann", 0].text.count("Be brief.") == 1


def test_a_dialogue_stays_whole_however_long(spark):
    # A made-up chat of 2,000 messages between two.
    df = spark.range(2000).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'ann', 'bob') role", "concat('m', id) text")
    got = dialogues.rotate_perspectives(df).collect()
    assert sorted((r.speaker, r.part, r.n_messages) for r in got) == [("ann", 0, 2000), ("bob", 0, 2000)]
    for r in got:
        first = 0 if r.speaker == "ann" else 1
        assert [r.text[m.start:m.stop] for m in r["mask"]] == [f"m{t}<|im_end|>" for t in range(first, 2000, 2)]


# --- benchmark passages

@pytest.mark.parametrize("pass_chars", [50_000_000, 300])
def test_benchmark_overlap_equals_brute_force(spark, documents, nothing, pass_chars):
    rng = random.Random(2)
    texts = [r.text for r in documents.collect() if r.text and 40 < len(r.text) < 5000]
    items = [(i, " ".join(t.split()[5:5 + rng.randrange(3, 25)]).upper()) for i, t in enumerate(rng.sample(texts, 8))]
    items += [(90, "one; TWO"), (91, None), (92, "..."), (None, "word word word"), (93, items[0][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    wanted = defaultdict(set)
    for name, text in items:
        w = words(text, ALNUM)
        for i in range(max(1, len(w) - 9) if w else 0):
            wanted[tuple(w[i:i + 10])].add("" if name is None else str(name))

    def brute(text):
        w, hit, found = words(text, ALNUM), set(), set()
        for size in {len(k) for k in wanted}:
            for i in range(len(w) - size + 1):
                if names := wanted.get(tuple(w[i:i + size])):
                    hit |= set(range(i, i + size))
                    found |= names
        return len(w), len(hit), tuple(sorted(found))

    got = decontaminate.benchmark_overlap(documents, benchmark, pass_chars=pass_chars).collect()
    assert keyed((r.doc_id, r.n_words, sum(s.stop - s.start for s in r.spans), tuple(r["items"])) for r in got) == keyed(
        (r.doc_id, *brute(r.text)) for r in documents.collect())
    clean = decontaminate.uncontaminated_documents(documents, benchmark)
    assert keyed(clean.collect()) == keyed(r for r in documents.collect() if not brute(r.text)[1])
    assert decontaminate.benchmark_overlap(nothing, benchmark).count() == 0
    assert decontaminate.uncontaminated_documents(documents, benchmark.limit(0)).count() == documents.count()


# --- personal data

def test_fixed_patterns_equal_a_plain_search(spark):
    # Made-up fragments that nearly are, or are, personal data.
    rng = random.Random(4)
    parts = ["a", "b.c", "@", "d-e", ".", "1", "22", "+1", " ", "(", "-", "4111 1111 1111 1111", "10.0.0.1", "300.1.1.1", "😀", "_", "x@y.zz", "+49 30 1234567"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(25))) for _ in range(800)] + ["1" * 20_000, "a" * 50_000, ""]

    def digits(v):
        return [int(c) for c in v if c.isdigit()]

    def luhn(v):
        return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits(v)[::-1])) % 10 == 0

    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: max(map(int, v.split("."))) <= 255),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= len(digits(v)) <= 19 and luhn(v)),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15)}
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in df.select("text", personal.pattern_spans(F.col("text")).alias("spans")).collect():
        assert [(s.start, s.rank, s.stop, s.kind) for s in r.spans] == sorted(
            (m.start(), k, m.end(), kind) for k, (kind, (p, ok)) in enumerate(kinds.items()) for m in re.finditer(p, r.text) if ok(m[0]))


def test_context_finds_unseen_identifiers_and_redaction_removes_them(spark, documents, nothing):
    # Made-up contacts: after "contact" stand known emails, and identifiers that no pattern knows.
    rows = [(i, f"please contact user{i}@mail.example.com today", "x") for i in range(60)] + [(99, "please contact QX77-2041-ZZ9 today", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, row string")
    out = {r.doc_id: r.text for r in personal.without_personal_data(df.union(documents)).collect()}
    assert out[99] == "please contact <id> today"
    assert personal.without_personal_data(df).where("text = 'please contact <email> today'").count() == 60
    assert personal.without_personal_data(nothing).count() == 0
    assert personal.without_personal_data(documents).count() == documents.count()


def test_context_takes_phone_numbers_and_grouped_cards_as_seeds(spark):
    # Made-up phone and card numbers; those after ids 900 and up fit no fixed pattern.
    rows = [(i, f"Please call +1 415 555 {1000 + i} today") for i in range(60)]
    rows += [(100 + i, f"Tel.: +49 (30) 1234{100 + i}") for i in range(60)]
    cards = [f"{n:016d}" for n in range(4111_1111_1111_0000, 4111_1111_1111_1000)
             if sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, str(n)))) % 10 == 0][:60]
    rows += [(200 + i, "visa " + " ".join(c[k:k + 4] for k in range(0, 16, 4))) for i, c in enumerate(cards)]
    unseen = {900: ("call 415-555-0123 now", "call <id> now"), 901: ("call (415) 555-0123, or write", "call <id>, or write"),
              902: ("Tel. 030 1234567 2 times", "Tel. <id> 2 times"), 903: ("visa 4111 1111 1111 1112.", "visa <id>."),
              904: ("room 415-555-0199 now", "room 415-555-0199 now"), 905: ("call 415 555 0123 10.0.0.1", "call <id> <ip>")}
    df = spark.createDataFrame(rows + [(k, text) for k, (text, _) in unseen.items()], "doc_id long, text string")
    out = {r.doc_id: r.text for r in personal.without_personal_data(df).collect()}
    assert {k: out[k] for k in unseen} == {k: text for k, (_, text) in unseen.items()}
    assert out[0] == "Please call <phone> today" and out[100] == "Tel.: <phone>" and out[200] == "visa <card>"


def test_context_finds_identifiers_of_any_length(spark):
    # Made-up access tokens; "someuser@" is no identifier, as nothing follows its sign.
    token = "tk-" + "a1B2c3D4" * 40
    rows = [(i, f"contact user{i}@mail.example.com today") for i in range(60)]
    rows += [(100, f"contact {token} today"), (101, "contact someuser@ x 1-2"), (102, "a contact: b@c.de +49 30 1234567, 10.0.0.1@x.org é " * 700)]
    out = {r.doc_id: r.text for r in personal.without_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[100] == "contact <id> today" and out[101] == "contact someuser@ x 1-2"
    assert out[102] == "a contact: <email> <phone>, <email> é " * 700


def test_frequent_keys_join_as_others_do(spark):
    rows = spark.range(3000).selectExpr("if(id % 3 = 0, 'hot', concat('w', id % 700)) word", "id number", "1L n")
    scores = spark.range(0, 700, 2).selectExpr("concat('w', id) word", "id score").union(spark.sql("select 'hot', -1L"))
    frequent = personal._frequent(rows, "word")
    assert [r.word for r in frequent.collect()] == ["hot"]
    got = personal._spread_join(rows, scores, "word", frequent, by="number").select("word", "number", "score")
    assert keyed(got.collect()) == keyed(rows.join(scores, "word").select("word", "number", "score").collect())


# --- language model

def test_pair_model_equals_a_plain_count(documents, nothing):
    rows = documents.select("doc_id", "text").collect()
    texts = [words(r.text, SOLID) + [None] for r in rows]
    single, pairs = Counter(w for t in texts for w in t), Counter(p for t in texts for p in zip([0, *t], t))
    after, n, v = Counter(w for _, w in pairs), sum(map(len, texts)), len(set(w for t in texts for w in t))

    def discounts(counts):
        return language_model._discounts(np.array([sum(c == k for c in counts) for k in (1, 2, 3, 4)]))

    dp, da = discounts(pairs.values()), discounts(after.values())
    rest = sum(da[min(c, 3)] for c in after.values()) / len(pairs)
    total, held = Counter(), Counter()
    for (c, w), k in pairs.items():
        total[c] += k
        held[c] += dp[min(k, 3)]

    def chance(c, w):
        lower = (after[w] - da[min(after[w], 3)]) / len(pairs) + rest / (v + 1)
        k = pairs[c, w]
        return (k - dp[min(k, 3)]) / total[c] + held[c] / total[c] * lower

    got = language_model.score_texts(documents, language_model.fit_pair_model(documents)).collect()
    want = [(r.doc_id, len(t), sum(math.log10((single[w] + 1) / (n + v + 1)) for w in t),
             sum(math.log10(chance(c, w)) for c, w in zip([0, *t], t))) for r, t in zip(rows, texts)]
    order = lambda x: (x[0] is None, x[0] or 0, x[1], round(x[3], 6))
    for a, b in zip(sorted(((r.doc_id, r.n_tokens, r.base_score, r.score) for r in got), key=order), sorted(want, key=order), strict=True):
        assert a[:2] == b[:2] and a[2:] == pytest.approx(b[2:])
    empty = language_model.score_texts(documents, language_model.fit_pair_model(nothing)).collect()
    assert all(r.n_known == 0 and math.isfinite(r.score) for r in empty)


# --- quality rules and classifier

def test_rule_counts_equal_a_plain_count():
    rng = random.Random(8)
    texts = ["\n".join(" ".join(rng.choice("a b c# |d é".split()) for _ in range(rng.randrange(6))) for _ in range(rng.randrange(12))) for _ in range(300)]
    got = basic_statistics(texts_of(pa.array([*texts, None, ""])))
    for k, text in enumerate([*texts, "", ""]):
        w, lines = SOLID.findall(text), [x for x in text.split("\n") if SOLID.search(x)]
        seen, inside = Counter(zip(w, w[1:], w[2:])), set()
        for i in range(len(w) - 2):
            if seen[tuple(w[i:i + 3])] > 1:
                inside |= {i, i + 1, i + 2}
        assert [int(c[k]) for c in got.values()] == [
            len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside)]


def _labelled(spark, n):
    rng = random.Random(6)
    texts = [sentence(rng, 80) for _ in range(n)]
    junk = [" ".join(w + rng.choice(["###", "***"]) for w in t.split()) for t in texts]
    docs = spark.createDataFrame([(i, (junk if i % 3 == 0 else texts)[i], "x") for i in range(n)], "doc_id long, text string, row string")
    return docs, docs.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"), F.lit(0).alias("toxic"))


def test_junk_is_rejected_and_clean_text_kept(spark, documents, nothing):
    docs, labels = _labelled(spark, 600)
    scored = quality.quality_scores(docs, labels).join(labels, "doc_id")
    assert scored.where("held_out and predicted <> quality").count() == 0 and scored.where("held_out").count() > 50
    assert quality.accepted_documents(docs, labels).count() == 400
    ruled = rules.quality_rules(docs, labels.where("quality = 1")).join(labels, "doc_id")
    assert ruled.where("kept <> (quality = 1)").count() == 0
    assert quality.quality_scores(documents, labels).count() == rules.quality_rules(documents, labels).count() == documents.count()
    assert [r.score for r in quality.quality_scores(documents, labels.limit(0)).select("score").distinct().collect()] == [0.5]
    assert quality.quality_scores(nothing, labels).count() == rules.quality_rules(nothing, labels).count() == 0


def test_trees_do_not_depend_on_row_order():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(2000, 4))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0)).astype(float)
    one, other = fit_trees(x, y), fit_trees(x[::-1], y[::-1])
    assert np.allclose(one.probability(x), other.probability(x)) and ((one.probability(x) > 0.5) == y).mean() > 0.95


# --- near duplicates

def _groups(rows, size, percent):
    sets = []
    for _, text in rows:
        w = words(text, SOLID)
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(rows)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    best = {}
    for k, (name, _) in enumerate(rows):
        best[find(k)] = min(best.get(find(k), name), name)
    return {name: (len(sets[k]), best[find(k)]) for k, (name, _) in enumerate(rows)}


def test_near_duplicates_equal_brute_force(spark, documents, nothing):
    rng = random.Random(9)
    rows = [(r.doc_id, r.text) for r in documents.dropDuplicates(["doc_id"]).collect() if r.doc_id is not None]
    for group in range(6):
        base = sentence(rng, 120).split()
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(0, 9)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
            rows.append((1000 + len(rows), " ".join(copy)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    want = _groups(rows, 4, 80)
    got = neardup.near_duplicates(df, shingle_words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert neardup.near_duplicates(nothing).count() == 0
    kept = neardup.without_near_duplicates(documents)
    assert kept.columns and kept.where("doc_id is null").count() == 2 and kept.where("doc_id = 67").count() == 0


def test_repeated_ids_lose_no_text_and_leave_no_copies(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    rows = [(1, one), (1, one), (1, one), (2, one), (2, two), (3, three), (3, three + " end"), (4, None), (4, None)]
    kept = neardup.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 5
    assert {(r.doc_id, (r.text or "-")[0]) for r in kept} == {(1, "a"), (2, "b"), (3, "c"), (4, "-")}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(300, 200), (5, 5)], "a long, b long")
    assert {r.node: r.root for r in connected_components(links).collect()} == {**{i: 0 for i in range(1, 101)}, 300: 200}


def test_large_groups_lose_no_link(spark, monkeypatch):
    """Copies with so many changes that most are linked with each other, not with their source."""
    monkeypatch.setattr(neardup, "BLOCK_SHINGLES", 2_000)
    rng = random.Random(11)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for family in range(40):
        changed = {at: f"f{family}" for at in rng.sample(range(120), 5)}
        for copy in range(3):
            mine = changed | {rng.randrange(120): f"c{family}x{copy}"}
            texts.append(" ".join(mine.get(i, w) for i, w in enumerate(base)))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    sets = [{tuple(t.split()[i:i + 4]) for i in range(117)} for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert len(set(root)) > 10
    assert {r.doc_id: r.component_id for r in neardup.near_duplicates(df, shingle_words=4).collect()} == dict(enumerate(root))
