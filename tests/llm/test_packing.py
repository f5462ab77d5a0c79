"""Packed sequences against the plain tokenizer, and the open sequences against a search of all of them."""

import random
import zlib
from collections import defaultdict

import numpy as np

from farebox.llm import packing


def check_packing(rows, texts, plain, size):
    """Every document's ids come back from its pieces, and every sequence is filled without gaps."""
    by_sequence = defaultdict(list)
    by_document = defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4"))
        by_sequence[r.sequence_id].append((r.offset, r.length))
        by_document[r.doc_id].append(r)
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert 0 < at <= size
    assert by_document.keys() == texts.keys()
    for doc, parts in by_document.items():
        parts.sort(key=lambda r: r.piece)
        wanted = plain.encode(texts[doc] or "", add_special_tokens=False).ids + [packing.END_ID]
        assert [i for r in parts for i in r.ids] == wanted
        assert [r.piece for r in parts] == list(range(-(-len(wanted) // size)))
        assert all(r.length == size for r in parts[1:])
        assert [r.start for r in parts] == [0, *np.cumsum([r.length for r in parts])[:-1]]
    return by_sequence


def test_packing_keeps_every_token(spark, tokenizers, nothing):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/byte_bpe_50k.json"
    rng = random.Random(5)
    texts = {i: " ".join(rng.choice(["alpha", "Été", "x1,", "zeta\n"]) for _ in range(rng.randrange(1, 90))) for i in range(300)}
    texts |= {300: None, 301: "", 302: "word " * 5_000, 303: "see <|endoftext|> here", 304: " \n", 305: "x" * 40_000, 306: texts[1]}
    df = spark.createDataFrame([(k, v, "x") for k, v in texts.items()], "doc_id long, text string, piece string").repartition(4)
    pieces = packing.token_pieces(df, path, 64, with_ids=True)
    packed = packing.pack_pieces(pieces, 64)
    rows = packed.collect()
    by_sequence = check_packing(rows, texts, Tokenizer.from_file(path), 64)
    least = -(-sum(r.length for r in rows) // 64)
    assert least <= len(by_sequence) <= 1.01 * least + 1
    whole = {r.sequence_id: r.ids for r in packing.packed_sequences(packed).collect()}
    assert all(whole[r.sequence_id][r.offset : r.offset + r.length] == r.ids for r in rows)
    check_packing(packing.pack_pieces(pieces, 64, most_open=3, task_pieces=50).collect(), texts, Tokenizer.from_file(path), 64)
    assert packing.pack_pieces(packing.token_pieces(nothing, path)).count() == 0


def test_rows_without_an_id_and_repeated_rows_are_packed(spark, tokenizers, documents):
    rows = packing.pack_pieces(packing.token_pieces(documents, f"{tokenizers}/byte_bpe_50k.json")).collect()
    assert sum(r.piece == 0 for r in rows) == documents.count()


def test_open_sequences_choose_the_best_fit():
    rng = random.Random(2)
    opened, rooms = packing.OpenSequences(100, 5), {}
    for _ in range(3_000):
        length = rng.randrange(1, 101)
        fits = [room for room in rooms.values() if room >= length]
        sequence, offset = opened.place(length)
        room = rooms.pop(sequence, 100)
        assert room == min(fits, default=100) and offset == 100 - room
        if room > length:
            rooms[sequence] = room - length
        if len(rooms) > 5:  # one of the fullest has closed
            least = min(rooms.values())
            closed = [s for s, r in rooms.items() if r == least and s not in opened.by_room[least]]
            assert len(closed) == 1
            del rooms[closed[0]]
