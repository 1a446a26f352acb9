"""Token files, coder and counts against the tokenizer itself.  All texts are made up."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from weft.llm.coder import decode_block, encode_block
from weft.llm.token_counts import attribute, line_tokens
from weft.llm.token_files import token_records, tokenizer_path
from weft.llm.tokens import WordTokenizer

TEXTS = [
    "", None, "a", "It's we'll \t\n x\x0b\x0cé É ﬁ ́b 12345   z", "<|endoftext|> x<|startoftext|>y", "漢字 かな\nthe end\n",
    "don't!!! ...", "x\x1cy\x85z", "word " * 3000, "\n\n",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize("size", [0, 1, 2, 255, 256, 257, 5000])
@pytest.mark.parametrize("top", [1, 2, 300, 49408])
def test_blocks_come_back(size, top):
    ids = np.random.default_rng(size).integers(0, top, size)
    assert (decode_block(encode_block(ids)) == ids).all()


def test_repetition_is_small_and_damage_is_found():
    block = encode_block(np.tile(np.arange(50), 2000))
    assert len(block) < 20_000
    broken = bytearray(block)
    broken[len(block) // 2] ^= 1
    with pytest.raises(ValueError):
        decode_block(bytes(broken))


def test_word_by_word_ids_and_spans_equal_whole_texts(tokenizer):
    encoder = WordTokenizer(tokenizer_path("word_bpe_49k.json"))
    for text in [*filter(None, TEXTS), "İstanbul ǅ ß ﬁn plain words", "\u0301 é a\u0301b \u3000 x", "ªº don't stop", "Ends. ends, a.b. É. x!? A: 'S. I'M."]:
        whole, own = tokenizer.encode(text, add_special_tokens=False), encoder.encode(pa.array([text]))
        assert own.ids.tolist() == whole.ids
        assert list(zip(*(x.tolist() for x in own.spans()), strict=True)) == whole.offsets


def test_files_hold_all_ids_in_order(spark, tokenizer):
    docs = spark.createDataFrame([(9 - k, t, 0) for k, t in enumerate(TEXTS)], "doc_id long, text string, shard int")
    got, start = [tuple(r) for r in token_records(spark, docs).orderBy("doc_id").collect()], 0
    for row, (doc_id, text) in zip(got, enumerate(reversed(TEXTS)), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert row == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_lines_share_out_all_tokens(spark, tokenizer):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = line_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).collect()
    for k, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.section)
        assert "".join((text or "")[r.start : r.end] for r in own) == (text or "")
        assert sum(r.n_tokens for r in own) == len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert len(own) == max(1, len((text or "").split("\n")) - (text or "").endswith("\n"))


def test_a_token_across_an_edge_goes_where_most_of_it_is():
    first, last = np.array([0, 3, 8]), np.array([3, 8, 12])
    assert attribute(first, last, np.array([0, 4, 10, 12])).tolist() == [0, 1, 1]
