"""Alignment of two tokenizers against whole-text encodings.  All texts are made up."""

import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from weft.llm.alignment import align_documents, byte_level_entries, common_ends, piece_entries, rate_links
from weft.llm.token_files import tokenizer_path

TEXTS = [
    "", None, " ", "hello  world", "a\nb\n\n  c \n", "It's 12345 we'll\tgo\r\n", "naïve Straße 漢字 かな 🎈", "x   y  z \x1c q",
    "a▁b is lost", "<s>hi</s><|endoftext|>", "trailing   ", "word " * 2500, "hello  world", "tab\t\t x\x00y", "́ é ﬁ",
]


@pytest.mark.parametrize("seed", range(20))
def test_common_ends_of_lists_of_any_length(seed):
    rng = random.Random(seed)
    a, b = (sorted(rng.sample(range(400), rng.randint(0, n))) for n in (rng.choice([3, 40, 300]), 200))
    assert common_ends(a, b) == [(a.index(x), b.index(x)) for x in sorted(set(a) & set(b))]


def expected(texts):
    """Each text's tokens from one encoding of all of it, links found through sets of ends."""
    a, b = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")), SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    a.encode_special_tokens = True
    bytes_a, bytes_b = byte_level_entries(a), piece_entries(b)
    found = []
    for text in texts:
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        whole = (" " + text).encode() if text else b""
        if b"".join(bytes_a[t] for t in ids[0]) != whole or b"".join(bytes_b[t] for t in ids[1]) != whole:
            ids = [[], []]
        ends = [{}, {}]
        for side, own in enumerate((bytes_a, bytes_b)):
            at = 0
            for t in ids[side]:
                at += len(own[t])
                ends[side][at] = t
        cuts = sorted(ends[0].keys() & ends[1].keys())
        groups = [
            "|".join(",".join(str(t) for end, t in side.items() if low < end <= high) for side in ends)
            for low, high in zip([0, *cuts], cuts, strict=False)
        ]
        found.append((len(ids[0]), len(ids[1]), groups, [(ends[0][c], ends[1][c]) for c in cuts]))
    counts = Counter(link for _, _, _, links in found for link in links)
    top = {}
    for (_, t), n in counts.items():
        top[t] = max(top.get(t, 0), n)
    return [
        (n_a, n_b, len(groups), len(links), sum(counts[k] == top[k[1]] for k in links), sum(counts[k] for k in links), ";".join(groups))
        for n_a, n_b, groups, links in found
    ]


def test_groups_and_counts_equal_those_of_whole_texts(spark):
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(TEXTS)], "doc_id long, text string, n_a int")
    paths = tokenizer_path("byte_bpe_50k.json"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    aligned = align_documents(docs, *paths)
    got = {r.doc_id: r for r in rate_links(aligned, 50257, 32000).collect()}
    for k, want in enumerate(expected(TEXTS)):
        r = got[k]
        assert (r.n_a, r.n_b, r.n_groups, r.n_groups, r.n_best, r.count_sum, r.groups) == want, TEXTS[k]
    assert rate_links(align_documents(docs.limit(0), *paths), 50257, 32000).collect() == []
