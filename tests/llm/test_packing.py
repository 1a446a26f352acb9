"""Packing of documents into sequences.  All texts are made up."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from weft.llm import packing
from weft.llm.packing import assign, cost, pack_documents, pieces, rooms
from weft.llm.token_files import tokenizer_path


@pytest.mark.parametrize("seed", range(5))
def test_all_tokens_find_room_and_costs_are_even(seed):
    lengths = np.random.default_rng(seed).lognormal(5, 1.5, 800).astype(np.int64) + 1
    room = rooms(int(lengths.sum()), 2048, last=True)
    assert room.sum() == lengths.sum() and all(n & (n - 1) == 0 for n in room.tolist())
    taken, used, spent = defaultdict(list), defaultdict(list), np.zeros(len(room))
    for sequence, offset, document, start, n in assign(lengths, room):
        taken[document].append((start, n))
        used[sequence].append((offset, n))
        spent[sequence] += cost(n)
    for total, parts in [*((lengths[k], taken[k]) for k in range(len(lengths))), *((room[k], used[k]) for k in range(len(room)))]:
        at = 0
        for start, n in sorted(parts):
            assert start == at
            at += n
        assert at == total
    assert sum(map(len, taken.values())) < len(lengths) + 2 * len(room)
    # sequences that hold no whole-length piece cost about the same
    mixed = [spent[k] for k in range(len(room)) if room[k] == 2048 and len(used[k]) > 1]
    assert np.std(mixed) < 0.12 * np.mean(mixed)


def test_documents_come_back_from_sequences(spark, monkeypatch):
    texts = ["", None, "one two three", "long words here " * 2000, "a b", "a b", "é!"]
    docs = spark.createDataFrame([(k, t, 5) for k, t in enumerate(texts)] + [(None, "x", 1)], "doc_id long, text string, start int")
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    sequences = pack_documents(docs.coalesce(1), tokenizer_path("word_bpe_49k.json"), 1, length=256)
    ids = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in sequences.collect()}
    assert all(len(i) & (len(i) - 1) == 0 and len(i) <= 256 for i in ids.values())
    rows = pieces(sequences).collect()
    for doc_id, text in [*enumerate(texts), (None, "x")]:
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        got = np.concatenate([ids[r.sequence_id][r.offset : r.offset + r.length] for r in own]).tolist()
        assert got == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert {r.doc_tokens for r in own} == {len(got)}
        assert all(r.ids_crc32 == zlib.crc32(ids[r.sequence_id][r.offset : r.offset + r.length].tobytes()) for r in own)
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    assert pieces(pack_documents(docs.limit(0), tokenizer_path("word_bpe_49k.json"), 1)).collect() == []


def test_what_finds_no_room_waits_for_the_next_sequences(monkeypatch):
    packer = packing._Packer(16, 0)
    want = {}
    rows = []
    for k in range(50):
        want[k] = np.arange(k * 100, k * 100 + 1 + k % 23, dtype=np.uint32)
        packer.add(k, want[k])
        if k % 7 == 6:
            rows += [r for b in packer.pack(last=False) for r in b.to_pylist()]
            assert packer.held < 16
    rows += [r for b in packer.pack(last=True) for r in b.to_pylist()]
    assert sum(len(r["ids"]) < 64 for r in rows) <= 4
    got = defaultdict(list)
    for r in rows:
        for p in r["pieces"]:
            got[p["doc_id"]].append((p["start"], np.frombuffer(r["ids"], "<u4")[p["offset"] : p["offset"] + p["length"]].tolist()))
    assert {k: [i for _, part in sorted(v) for i in part] for k, v in got.items()} == {k: v.tolist() for k, v in want.items()}
    assert len({r["sequence_id"] for r in rows}) == len(rows)
