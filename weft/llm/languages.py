"""Language identification of words, spans and whole texts.

Each word gets a score per language from its character pairs and triples
(a smoothed naive Bayes model fitted to a bounded sample).  The word's script
first narrows the languages to those written in it.  The Viterbi algorithm then
labels all words of a text, paying a penalty for each change of language, so
that a stray foreign word stays part of its surroundings and a quoted sentence
becomes a span of its own.  A text's language is the one with most letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.arrays import mix
from weft.llm.sampling import sample_by_class
from weft.session import read_table, ship_package

#: Unicode ranges of scripts (first and last code point).
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0x8A0, 0x8FF)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x9FFF), (0x20000, 0x323AF)],
}

GRAMS = 1 << 17
#: Characters scored at a time, divided by the number of languages.
SLICE_CHARS = 1 << 22
_TOP = 0x33000

SPANS = "array<struct<start:int,end:int,lang:string>>"


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: is it a letter, and the number of its script (0: another)."""
    letters = np.fromiter((chr(c).isalpha() for c in range(_TOP)), bool, _TOP)
    scripts = np.zeros(_TOP, np.uint8)
    for k, ranges in enumerate(SCRIPTS.values(), 1):
        for a, b in ranges:
            scripts[a : b + 1] = k
    return letters, scripts


def _flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code points of all texts, each followed by a line feed, and where each text starts."""
    texts = pc.utf8_lower(texts.fill_null(""))
    lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    joined = "\n".join([*texts.to_pylist(), ""])
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.minimum(points, _TOP - 1), np.concatenate([[0], np.cumsum(lengths + 1)])


def _grams(points: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table cells of the character pair and the triple that end at each position of a word or just after it."""
    c = np.where(letter, points, 0).astype(np.uint64)
    b = np.concatenate([np.zeros(1, np.uint64), c[:-1]])
    a = np.where(b > 0, np.concatenate([np.zeros(2, np.uint64), c[:-2]])[: len(c)], 0)
    pair = b * np.uint64(1 << 21) + c
    half = np.uint64(GRAMS // 2)
    return (mix(pair) % half).astype(np.int64), (mix(a * np.uint64(1 << 42) + pair + np.uint64(1)) % half + half).astype(np.int64)


def _words(letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of letters; the array ends with a non-letter."""
    edge = np.diff(letter.astype(np.int8), prepend=0)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letters, scripts = _tables()
    for batch in batches:
        langs = pc.dictionary_encode(batch["lang"])
        for k, lang in enumerate(langs.dictionary.to_pylist()):
            rows = batch["text"].filter(pc.equal(langs.indices, k))
            seen = np.zeros(GRAMS + 256, np.int64)
            for start in range(0, len(rows), 200):
                points, _ = _flat(rows.slice(start, 200))
                letter = letters[points]
                used = letter | np.concatenate([[False], letter[:-1]])
                pair, triple = _grams(points, letter)
                seen[:GRAMS] += np.bincount(pair[used], minlength=GRAMS) + np.bincount(triple[used], minlength=GRAMS)
                seen[GRAMS:] += np.bincount(scripts[points[letter]], minlength=256)
            cells = np.flatnonzero(seen)
            yield pa.record_batch([pa.array([lang] * len(cells), pa.string()), pa.array(cells), pa.array(seen[cells])], names=["lang", "cell", "n"])


class LanguageModel:
    """Log probabilities of character pairs and triples per language, and the languages of each script."""

    def __init__(self, languages: list[str], scores: np.ndarray, written: np.ndarray):
        self.languages, self.scores, self.written = languages, scores, written

    @classmethod
    def fit(cls, labelled: DataFrame, sample: int = 1_000) -> LanguageModel:
        """Fits to whole texts of about ``sample`` rows per language at most (columns doc_id, text, lang)."""
        ship_package(labelled.sparkSession)
        rows = sample_by_class(labelled.where(F.col("text").isNotNull()), "lang", sample)
        counts = rows.select("text", "lang").mapInArrow(_count, "lang string, cell long, n long")
        # at most GRAMS cells per language
        table = counts.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
        languages = sorted(table["lang"].unique())
        seen = np.zeros((GRAMS + 256, len(languages)))
        seen[table["cell"].to_numpy(np.int64), np.searchsorted(languages, table["lang"])] = table["n"]
        grams, scripts = seen[:GRAMS], seen[GRAMS:]
        smooth = grams + 0.3
        logs = np.log(smooth / smooth.sum(axis=0))
        common = logs.mean(axis=1, keepdims=True)
        written = scripts > 0.01 * scripts.sum(axis=0)
        written[~written.any(axis=1)] = True  # a script that no language is written in rules nothing out
        return cls(languages, (logs - common).astype(np.float32), written)

    def word_scores(self, points: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, ...]:
        """Start, end and score per language of each word."""
        letters, scripts = tables
        letter = letters[points]
        start, end = _words(letter)
        if not len(start):
            return start, end, np.zeros((0, len(self.languages)), np.float32)
        pair, triple = _grams(points, letter)
        used = np.flatnonzero(letter | np.concatenate([[False], letter[:-1]]))
        by_char = self.scores[pair[used]] + self.scores[triple[used]]
        out = np.add.reduceat(by_char, np.searchsorted(used, start), axis=0)
        out[~self.written[scripts[points[start]]]] -= 30
        return start, end, out


def viterbi(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word; row k of texts has words first[k] to first[k + 1].

    All texts advance together, one word at a time, longest first.
    """
    count = np.diff(first)
    order = np.argsort(-count, kind="stable")
    begin, count = first[:-1][order], count[order]
    came = np.zeros(scores.shape, np.uint8)
    state = np.arange(scores.shape[1], dtype=np.uint8)
    steps = int(count[0]) if len(count) else 0
    active = np.searchsorted(-count, -np.arange(steps), side="left")
    value = np.zeros((len(count), scores.shape[1]), np.float32)
    for t in range(steps):
        n = active[t]
        at, now = begin[:n] + t, value[:n]
        best = now.argmax(axis=1)
        other = now[np.arange(n), best][:, None] - penalty
        came[at] = np.where(now >= other, state, best[:, None])
        np.maximum(now, other, out=now)
        now += scores[at]
    path = np.zeros(len(scores), np.uint8)
    label = value.argmax(axis=1)
    for t in range(steps - 1, -1, -1):
        n = active[t]
        at = begin[:n] + t
        path[at] = label[:n]
        label[:n] = came[at, label[:n]]
    return path


def _labels(model: LanguageModel, penalty: float, spans: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _tables()
        names = pa.array([*model.languages, "und"])
        most = SLICE_CHARS // max(4, len(model.languages))
        for batch in batches:
            starts, ends, scores, first, row = [], [], [], [0], 0
            texts = batch["text"]
            sizes = np.concatenate([[0], np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False))])
            while row < len(texts):
                top = max(row + 1, int(np.searchsorted(sizes, sizes[row] + most, side="right")) - 1)
                points, begin = _flat(texts.slice(row, top - row))
                start, end, score = model.word_scores(points, tables)
                cut = np.searchsorted(start, begin)
                shift = np.repeat(begin[:-1], np.diff(cut))
                starts.append(start - shift)
                ends.append(end - shift)
                scores.append(score)
                first.extend(first[-1] + cut[1:])
                row = top
            first = np.array(first)
            start, end = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (starts, ends))
            path = viterbi(np.concatenate(scores), first, penalty) if scores else np.zeros(0, np.uint8)
            n = len(model.languages)
            text_of = np.repeat(np.arange(len(texts)), np.diff(first))
            letters = np.bincount(text_of * n + path, weights=end - start, minlength=len(texts) * n).reshape(-1, n)
            total = letters.sum(axis=1)
            main = np.where(total > 0, letters.argmax(axis=1), n)
            share = letters.max(axis=1, initial=0) / np.maximum(total, 1)
            columns = [batch[c] for c in batch.schema.names if c != "text"]
            columns += [names.take(pa.array(main)), pa.array(share)]
            labels = [*(c for c in batch.schema.names if c != "text"), "lang_pred", "score"]
            if spans:
                new = np.flatnonzero(np.concatenate([[True], (path[1:] != path[:-1]) | (text_of[1:] != text_of[:-1])])[: len(path)])
                last = np.append(new[1:], len(path))[: len(new)] - 1
                each = pa.StructArray.from_arrays(
                    [pa.array(start[new].astype(np.int32)), pa.array(end[last].astype(np.int32)), names.take(pa.array(path[new]))],
                    names=["start", "end", "lang"],
                )
                columns.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(new, first).astype(np.int32)), each))
                labels.append("spans")
            yield pa.record_batch(columns, names=labels)

    return run


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = 8.0, spans: bool = True) -> DataFrame:
    """Language of every row: doc_id, lang_pred, score and, if asked, its spans (character positions).

    ``score`` is the share of the text's letters in that language.  Null texts and
    texts without a letter are ``und`` with score 0 and have no spans.
    """
    if not model.languages:
        none = F.array().cast(SPANS).alias("spans")
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), *([none] if spans else []))
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, lang_pred string, score double" + f", spans {SPANS}" * spans
    return docs.select("doc_id", "text").mapInArrow(_labels(model, penalty, spans), schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of them, by checksum of the id, is never learned from."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(True))
    model = LanguageModel.fit(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans"))
