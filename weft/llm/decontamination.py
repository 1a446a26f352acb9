"""Finding documents that contain benchmark questions, re-parameterised ones included.

Texts become templates: numbers, names and units turn into typed placeholders,
all other words are lower-cased and stripped of punctuation.  Every window of
``size`` template words is hashed and joined with the benchmark's windows, so a
question is found although its numbers and names were changed.  A question of
fewer words is one window of its own length; one of only a few words is found
where it stands as a sentence or line of its own.  Because a
template alone would also match unrelated text of the same form, the slots must
be consistent: where the benchmark repeats a value, the document must too, and
where values differ, they must differ.

Names are told by their capitals, which a copy in capitals, title case or lower
case does not keep.  So each text is read several times: word by word, with
placeholders for numbers and units only, and with placeholders for names too.
A capital at the start of a sentence may or may not be a name's: one reading takes
such words as they are, another has a placeholder for each.

A text's windows pass a small fixed-size filter of the benchmark's hashes first;
only the few that may match leave the task that reads the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.arrays import hash_spans, slices, utf8, windows, word_spans
from weft.llm.store import keep, key_filter, may_hold
from weft.session import read_table, ship_package

#: Units of measure and currency that become placeholders after a number, lower case.
UNITS = """
    mm cm m km inch inches foot feet yard yards mile miles g kg gram grams kilogram kilograms ounce ounces pound pounds
    ton tons ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days
    week weeks month months year years percent % degrees degree dollar dollars euro euros cent cents usd eur
""".split()

SIZE = 13
#: Words of a window with placeholders that must be ordinary words.
LITERAL = 7
#: Items of fewer words, such as "Yes.", must be whole sentences of a document.
PHRASE = 8

WINDOWS = "id long, place int, length int, hash long, slots array<long>"

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".!?:;")] = True
_NUMBER, _NAME, _UNIT = (np.uint64(k) for k in (1, 2, 3))
#: Letters that do not come back when upper case is lowered again, and what does.
_FOLDED = {"ß": "ss", "ẞ": "SS", "ς": "σ"}


def _cores(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Word spans, where texts start, and the spans without punctuation around words; a word of punctuation alone keeps it."""
    starts, ends, first = word_spans(data, offsets)
    core = _LETTER | _DIGIT
    inner = np.concatenate([[0], np.cumsum(core[data])])
    at = np.flatnonzero(core[data])
    some = inner[ends] > inner[starts]
    begin, end = starts.copy(), ends.copy()
    begin[some] = at[inner[starts[some]]]
    end[some] = at[inner[ends[some]] - 1] + 1
    return starts, ends, first, begin, end


def _width(lead: np.ndarray) -> np.ndarray:
    """Bytes of the characters that start with these bytes."""
    return 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)


def _differ(data: np.ndarray, at: np.ndarray, other: np.ndarray, there: np.ndarray) -> np.ndarray:
    """Whether the characters at these places of two texts differ."""
    out = np.zeros(len(at), bool)
    width = _width(data[at])
    for k in range(4):
        more = np.flatnonzero(width > k)
        out[more] |= data[at[more] + k] != other[np.minimum(there[more] + k, len(other) - 1)]
    return out


def templates(
    data: np.ndarray, offsets: np.ndarray, lower: np.ndarray, lower_offsets: np.ndarray
) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """The readings of some texts, where each text's words start, and whether each word starts a sentence, with True at the end.

    ``lower`` has the same texts in lower case.  A reading has the template words
    and the value each placeholder stands for (0 for ordinary words).  A number is
    a word with a digit; a unit is a unit word right after a number.  A name is a
    capitalised word, not all in capitals; only the last reading has names that
    start a text or line or follow the end of a sentence.
    """
    starts, ends, first, begin, end = _cores(data, offsets)
    if not len(starts):
        return [], first, np.ones(1, bool)
    *_, lower_begin, lower_end = _cores(lower, lower_offsets)
    words = hash_spans(lower, lower_begin, lower_end)
    digits = np.concatenate([[0], np.cumsum(_DIGIT[data])])
    number = digits[end] > digits[begin]
    units, unit_ends = utf8(pa.array(UNITS))
    unit = np.isin(words, hash_spans(units, unit_ends[:-1], unit_ends[1:]))
    unit[1:] &= number[:-1]
    unit[0] = False
    capital = _differ(data, begin, lower, lower_begin)
    second, lower_second = begin + _width(data[begin]), lower_begin + _width(lower[lower_begin])
    longer = np.flatnonzero((second < end) & (lower_second < lower_end))
    shouted = np.zeros(len(words), bool)
    shouted[longer] = _differ(data, second[longer], lower, lower_second[longer])
    opens = np.ones(len(words), bool)  # starts a text, a line or a sentence
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    opens[1:] = _STOP[data[ends[:-1] - 1]] | (breaks[starts[1:]] > breaks[ends[:-1]])
    opens[first[:-1][first[:-1] < len(words)]] = True
    plain = np.zeros(len(words), np.uint64)
    counted = np.where(number, _NUMBER, np.where(unit, _UNIT, plain))
    name = capital & ~shouted & ~number
    readings = [plain, counted, np.where(name & ~opens, _NAME, counted), np.where(name, _NAME, counted)]
    return [(np.where(kind > 0, kind, words), np.where(kind > 0, words, plain)) for kind in readings], first, np.append(opens, True)


def _template_windows(lengths: list[int], literal: int, bitmap: np.ndarray | None):
    """The windows of each text that ``bitmap`` may hold.

    Without a bitmap: all windows of the last length, and texts that are as short
    as one of the others as a whole.
    """

    def cut(readings, first: np.ndarray, opens: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        for length in lengths:
            before = None
            for words, values in readings:
                hashes = windows(words, length).view(np.int64)
                start = np.arange(len(hashes))
                row = np.searchsorted(first, start, side="right") - 1
                good = start + length <= first[row + 1]
                if length < PHRASE:
                    good &= opens[start] & opens[start + length]
                if before is not None:  # a window without new placeholders is there already
                    plain = np.concatenate([[0], np.cumsum(values == 0)])
                    good &= (hashes != before) & (plain[start + length] - plain[start] >= literal)
                before = hashes
                if bitmap is not None:
                    good &= may_hold(bitmap, hashes)
                elif length < lengths[-1]:
                    good &= first[row + 1] - first[row] == length
                yield length, start[good], row[good], hashes[good], values

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_string())
            for letter, folded in _FOLDED.items():
                texts = pc.replace_substring(texts, letter, folded)
            (data, offsets), (lower, lowered) = utf8(texts), utf8(pc.utf8_lower(texts))
            for a, b in slices(offsets, 1 << 21):
                readings, first, opens = templates(
                    data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a],
                    lower[lowered[a] : lowered[b]], lowered[a : b + 1] - lowered[a],
                )
                for length, start, row, hashes, values in cut(readings, first, opens):
                    slots = [values[k : k + length] for k in start.tolist()]
                    yield pa.record_batch(
                        [
                            batch["id"].take(pa.array(a + row)), pa.array((start - first[row]).astype(np.int32)),
                            pa.array(np.full(len(start), length, np.int32)), pa.array(hashes),
                            pa.array([x[x > 0].view(np.int64) for x in slots], pa.list_(pa.int64())),
                        ],
                        names=["id", "place", "length", "hash", "slots"],
                    )

    return run


def _pattern(slots) -> F.Column:
    """Which slots are equal: for each, the place of the first with its value."""
    return F.transform(slots, lambda value: F.array_position(slots, value))


def template_matches(
    docs: DataFrame, benchmark: DataFrame, size: int = SIZE, literal: int = LITERAL
) -> DataFrame:
    """Documents that share a template window with a benchmark item: doc_id, item_id, n_windows, first_word.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored.  Documents without a match have no row.  A window that several items
    share counts for the smallest item_id, so a question that a benchmark asks in
    a thousand variants matches once for each reading at most.  Placeholders are
    used in windows with at least ``literal`` ordinary words.  Null and empty texts match nothing;
    repeated rows of a document count once.  An item of fewer than ``size`` words
    matches where all of it stands, and one of fewer than PHRASE words only where
    it is one or more whole sentences or lines.
    """
    spark = docs.sparkSession
    ship_package(spark)
    cut = lambda rows, key, lengths, bitmap: rows.select(F.col(key).cast("long").alias("id"), F.make_valid_utf8("text").alias("text")).mapInArrow(
        _template_windows(lengths, literal, bitmap), WINDOWS
    )
    items = cut(benchmark, "item_id", [*range(1, size + 1)], None).groupBy("hash", "length", _pattern(F.col("slots")).alias("pattern"))
    items = keep(spark, items.agg(F.min("id").alias("item_id")), "benchmark_windows")
    lengths = sorted(r.length for r in items.select("length").distinct().collect())
    found = cut(docs, "doc_id", lengths, key_filter(items, "hash")).withColumn("pattern", _pattern(F.col("slots")))
    return (
        found.join(items, ["hash", "length", "pattern"])
        .groupBy(F.col("id").alias("doc_id"), "item_id")
        .agg(F.countDistinct("place").alias("n_windows"), F.min("place").alias("first_word"))
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark questions, with the items they hold."""
    return template_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without those that hold a benchmark question."""
    found = template_matches(docs, read_table(spark, tables_dir, "benchmark"))
    found = keep(spark, found.select("doc_id").distinct(), "contaminated")
    row = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("_row"), docs["doc_id"].alias("_id"))
    return row.join(found, F.col("_id").eqNullSafe(found["doc_id"]), "left_anti").select("_row.*")
