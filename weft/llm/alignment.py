"""Aligning the tokens of two tokenizers over the same bytes.

Both tokenizations of a text are lists of byte offsets at which tokens end.  The
shorter list is walked, and each of its ends is looked for in the longer one by
exponential and then binary search from the last hit on.  Offsets in both lists
cut the tokens into groups that cover the same bytes; the difference between
neighbouring hits says how many tokens of either side a group has.  The last
tokens of a group end together: they are linked.

Neither tokenizer lets a token run on from a word into the space after it, so
texts are cut there and each distinct word is encoded and aligned once.

How often two ids are linked in all texts is counted too.  Of two linked tokens
one ends with all bytes of the other, so there are at most as many linked pairs
as the entries of both vocabularies have suffixes, however many texts there are:
the table of counts is small enough to go to every task.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from weft.llm.arrays import slices, utf8
from weft.llm.store import keep
from weft.llm.token_files import tokenizer_path
from weft.session import read_table, ship_package

#: Distinct words remembered by one worker before it starts afresh.
MEMORY = 600_000
#: Words encoded as one text, and such texts at a time.
RUN, RUNS = 1000, 20
#: Bytes of text aligned at a time.
SLICE_BYTES = 1 << 21
#: The number of words whose bytes do not come back.
LOST = -1

#: White space before a space: both belong to the same word.
_RUN = re.compile(r"\s ")
#: A space after anything but white space ends a word.
_EDGE = re.compile(r"(?<=\S) ")

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary"


def common_ends(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """Where equal values stand in two rising lists."""
    if len(a) > len(b):
        return [(i, j) for j, i in common_ends(b, a)]
    found, at, n = [], 0, len(b)
    for i, end in enumerate(a):
        if at < n and b[at] < end:
            step = 1
            while at + step < n and b[at + step] < end:
                step *= 2
            at = bisect_left(b, end, at + step // 2 + 1, min(at + step, n))
        if at == n:
            break
        if b[at] == end:
            found.append((i, at))
    return found


def byte_level_entries(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary.

    Printable bytes stand for themselves; the others, in rising order, are written
    as the characters from U+0100 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    written = {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in own)}
    entries = [b""] * tokenizer.get_vocab_size()
    for token, number in tokenizer.get_vocab().items():
        entries[number] = bytes(written[c] for c in token) if all(c in written for c in token) else token.encode()
    return entries


def piece_entries(pieces: SentencePieceProcessor) -> list[bytes]:
    """The bytes of each id of a vocabulary of pieces, in which U+2581 is a space."""
    return [
        bytes([int(pieces.id_to_piece(k)[3:5], 16)]) if pieces.is_byte(k) else pieces.id_to_piece(k).replace("▁", " ").encode()
        for k in range(pieces.get_piece_size())
    ]


def words_of(text: str | None) -> list[str]:
    """The words of a text with a space before it, each without the space it starts with."""
    if not text:
        return []
    return _EDGE.split(text) if text[0] == " " or _RUN.search(text) else text.split(" ")


def link_type(size_a: int, size_b: int) -> np.dtype:
    """The smallest type that holds any link between vocabularies of these sizes."""
    return np.dtype(np.uint32 if size_a * size_b <= 1 << 32 else np.int64)


class Aligner:
    """Aligns words in a byte-level vocabulary (a) and one of pieces (b).

    Words have numbers; ``groups``, ``sizes`` (tokens in a and b) and ``links`` (from
    ``ends[k]`` to ``ends[k + 1]``) tell what is known of each.
    """

    def __init__(self, a: str, b: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a, self.b = Tokenizer.from_file(a), SentencePieceProcessor(model_file=b)
        self.a.encode_special_tokens = True
        self.entries_a, self.entries_b = byte_level_entries(self.a), piece_entries(self.b)
        self.lengths_a, self.lengths_b = (np.array([len(x) for x in e], np.int64) for e in (self.entries_a, self.entries_b))
        self.written = [f"{k}{sign}" for k in range(max(len(self.entries_a), len(self.entries_b))) for sign in ",|;\n"]
        self.link = link_type(len(self.entries_a), len(self.entries_b))
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes, self.links, self.ends = array("q"), array("q"), array("q", [0])

    def words(self, texts: list[str | None]) -> list[list[int]]:
        """The numbers of each text's words, with a space before the text.

        Empty texts have none, nor have those whose bytes do not all come back.
        """
        parts = [words_of(text) for text in texts]
        self._learn(set(chain.from_iterable(parts)))
        found = [list(map(self.known.__getitem__, words)) for words in parts]
        return [[] if LOST in numbers else numbers for numbers in found]

    def _learn(self, words: set[str]) -> None:
        if len(self.known) > MEMORY:
            self._forget()
        new = sorted(words.difference(self.known))
        # white space at the end of a word would run on into the next one
        joined = [w for w in new if w and not w[-1].isspace()]
        runs = [joined[k : k + RUN] for k in range(0, len(joined), RUN)] + [[w] for w in new if not w or w[-1].isspace()]
        while runs:
            some, runs = runs[-RUNS:], runs[:-RUNS]
            texts = [" ".join(run) for run in some]
            tokens_a = self.a.encode_batch_fast([" " + text for text in texts], add_special_tokens=False)
            # pieces get a space put before them, but not before nothing
            tokens_b = [ids or [self.b.piece_to_id("▁")] for ids in self.b.encode(texts, num_threads=1)]
            for run, text, a, b in zip(some, texts, tokens_a, tokens_b, strict=True):
                if not self._align(run, b" " + text.encode(), a.ids, b):
                    if len(run) == 1:
                        self.known[run[0]] = LOST
                    else:
                        runs += [run[: len(run) // 2], run[len(run) // 2 :]]

    def _align(self, run: list[str], text: bytes, a: list[int], b: list[int]) -> bool:
        """Aligns words that were encoded as one text; False if its bytes do not come back."""
        if b"".join([self.entries_a[t] for t in a]) != text or b"".join([self.entries_b[t] for t in b]) != text:
            return False
        a, b = np.array(a), np.array(b)
        ends = np.cumsum(self.lengths_a[a])
        i, j = np.array(common_ends(ends.tolist(), np.cumsum(self.lengths_b[b]).tolist())).T
        edges = np.cumsum(np.fromiter(map(len, map(str.encode, run)), np.int64, len(run)) + 1)
        upto = np.searchsorted(ends[i], edges, side="right")  # groups up to the end of each word
        sizes = np.diff(np.column_stack([i, j])[upto - 1] + 1, axis=0, prepend=0)
        self.known.update(zip(run, range(len(self.groups), len(self.groups) + len(run)), strict=True))
        self.sizes.frombytes(sizes.tobytes())
        self.ends.frombytes((upto + len(self.links)).tobytes())
        self.links.frombytes((a[i] * len(self.entries_b) + b[j]).tobytes())
        # each id as text with the sign that follows it, a group's ids of a before those of b
        follows_a, follows_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        follows_a[i], follows_b[j], follows_b[j[upto - 1]] = 1, 2, 3
        written = np.concatenate([4 * a + follows_a, 4 * b + follows_b])
        group = np.concatenate([2 * np.searchsorted(i, np.arange(len(a))), 2 * np.searchsorted(j, np.arange(len(b))) + 1])
        order = np.argsort(group, kind="stable")
        self.groups += "".join([self.written[k] for k in written[order].tolist()]).split("\n")[:-1]
        return True

    def links_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The links of these words one after another, and how many each has."""
        ends = np.frombuffer(self.ends, np.int64)
        n = ends[numbers + 1] - ends[numbers]
        return np.frombuffer(self.links, np.int64)[np.arange(n.sum()) + np.repeat(ends[numbers] - np.cumsum(n) + n, n)], n


@lru_cache(maxsize=1)
def aligner(a: str, b: str) -> Aligner:
    """Tasks that follow each other in one worker share its words."""
    return Aligner(a, b)


def _align_texts(a: str, b: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(a, b)
        for batch in batches:
            for low, high in slices(utf8(batch["text"])[1], SLICE_BYTES):
                rows = batch.slice(low, high - low)
                texts = own.words(rows["text"].to_pylist())
                numbers, first = np.fromiter(chain.from_iterable(texts), np.int64), np.cumsum([0, *map(len, texts)])
                links, n = own.links_of(numbers)
                upto = np.concatenate([[0], np.cumsum(n)])[first]
                sizes = np.frombuffer(own.sizes, np.int64).reshape(-1, 2)[numbers] if len(numbers) else np.zeros((0, 2), np.int64)
                sums = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(sizes, axis=0)])[first]
                groups = [";".join([own.groups[k] for k in text]) for text in texts]
                raw, width = links.astype(own.link).tobytes(), own.link.itemsize
                packed = [raw[width * x : width * y] for x, y in zip(upto, upto[1:], strict=False)]
                columns = [*np.diff(sums, axis=0).T, np.diff(upto)]
                yield pa.record_batch(
                    [rows["doc_id"], *(pa.array(np.ascontiguousarray(x)) for x in columns), pa.array(groups, pa.string()), pa.array(packed, pa.binary())],
                    names=[c.split()[0] for c in ALIGNED.split(", ")],
                )

    return run


def align_documents(docs: DataFrame, a: str, b: str) -> DataFrame:
    """The tokens of each text in a byte-level vocabulary ``a`` and one of pieces ``b``, in groups of equal bytes.

    Gives doc_id, n_a and n_b (tokens), n_groups, ``groups`` (their ids:
    ``a1,a2|b1;a3|b2,b3``) and ``links``: a number for each pair of tokens that end
    together, id of ``a`` times the size of ``b`` plus id of ``b``, as ``link_type``.

    A space stands before each text.  Null and empty texts, and those that hold
    bytes which a vocabulary cannot give back, have no tokens.  Repeated rows and null
    ids are aligned like others; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_align_texts(a, b), ALIGNED)


def _count(kind: np.dtype):
    """Links of all texts of a task, summed up as they come."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts = np.zeros(0, kind), np.zeros(0, np.int64)
        for batch in batches:
            data, offsets = _binary(batch["links"])
            for low, high in slices(offsets, SLICE_BYTES):
                new, n = np.unique(data[offsets[low] : offsets[high]].view(kind), return_counts=True)
                links, place = np.unique(np.concatenate([links, new]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([counts, n]), len(links)).astype(np.int64)
        yield pa.record_batch([pa.array(links.astype(np.int64)), pa.array(counts)], names=["link", "n"])

    return run


def _binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column, copied to where any number may start, and each row's place in them."""
    rows = column.cast(pa.large_binary())
    offsets = np.frombuffer(rows.buffers()[1], np.int64)[rows.offset : rows.offset + len(rows) + 1]
    data = np.frombuffer(rows.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]].copy()
    return data, offsets - offsets[0]


def _rate(kind: np.dtype, links: np.ndarray, counts: np.ndarray, best: np.ndarray, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _binary(batch["links"])
            sums = np.zeros((len(batch), 2), np.int64)
            for low, high in slices(offsets, SLICE_BYTES):
                at = np.searchsorted(links, data[offsets[low] : offsets[high]].view(kind))
                upto = (offsets[low : high + 1] - offsets[low]) // kind.itemsize
                for k, values in enumerate((best, counts)):
                    sums[low:high, k] = np.diff(np.concatenate([[0], np.cumsum(values[at])])[upto])
            columns = [*(batch[c] for c in names), *(pa.array(np.ascontiguousarray(x)) for x in sums.T)]
            yield pa.record_batch(columns, names=[*names, "n_best", "count_sum"])

    return run


def rate_links(aligned: DataFrame, size_a: int, size_b: int) -> DataFrame:
    """Replaces ``links`` by what they are worth: n_best and count_sum.

    ``n_best`` is how many of a text's links are the most frequent one of their id of
    b in all texts, and ``count_sum`` adds up how often each occurs in all texts.
    """
    kind = link_type(size_a, size_b)
    counted = aligned.select("links").mapInArrow(_count(kind), "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
    counts = counted.orderBy("link").toPandas()
    best = counts["n"] == counts["n"].groupby(counts["link"] % size_b).transform("max")
    others = [f for f in aligned.schema if f.name != "links"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), "n_best long, count_sum long"])
    tables = counts["link"].to_numpy(kind), counts["n"].to_numpy(np.int64), best.to_numpy(np.int64)
    return aligned.mapInArrow(_rate(kind, *tables, [f.name for f in others]), schema)


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment of all documents in two public vocabularies, with a digest of each one's groups."""
    a, b = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    aligned = align_documents(read_table(spark, tables_dir, "documents"), a, b).withColumn("groups_sha256", digest)
    stored = keep(spark, aligned.drop("groups"), "aligned_documents")
    rated = rate_links(stored, Tokenizer.from_file(a).get_vocab_size(), SentencePieceProcessor(model_file=b).get_piece_size())
    return rated.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
