"""Toxicity scores from gradient-boosted trees over dense text features.

Each text becomes a few numbers: how densely it uses words of an insult lexicon
and words with stems that labelled toxic documents favour, how many of those
stand near a second-person pronoun, how many are disguised ("1diot",
"st.upid"), and its rates of capitals, exclamation and other symbols.
Boosted trees are fitted to a bounded sample of labelled documents, and an
isotonic regression on rows the trees have not seen turns their output into
probabilities.  Sampled rows weigh as much as all rows of their class, so that a
score means the same for any number of documents.  Labels, language, source and id are never features.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.arrays import hash_prefixes, hash_spans, slices, utf8, word_spans
from weft.llm.sampling import class_counts, sample_by_class
from weft.llm.store import keep
from weft.session import read_table, ship_package

#: Insults in English, German, French and Spanish, lower case.
INSULTS = """
    idiot idiots idiotic moron morons moronic stupid dumb dumbass fool fools loser losers clown clowns scum trash
    garbage vermin worthless pathetic disgusting filthy ugly imbecile cretin jerk bastard bitch asshole shit shitty
    crap fuck fucking fucker retard retarded pig pigs parasite coward liar freak hate kill die
    dumm dummkopf arschloch scheisse hurensohn abschaum trottel wertlos ekelhaft widerlich
    con connard connasse salaud salope merde imbécile débile ordure minable nul
    estúpido estúpida idiota imbécil mierda puta cabrón pendejo basura asqueroso inútil
""".split()

#: Ways to address the reader in the same languages, lower case.
SECOND_PERSON = """
    you your yours yourself u ur ya du dich dir dein deine ihr euch tu te toi ton vous votre tú ti usted ustedes vosotros
""".split()

#: Characters written for letters, and the letters.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}

#: Words between an insult and a pronoun that count as near.
NEAR = 6

#: Bytes of a word that may make a learned stem.
STEMS = [4, 5, 6, 7, 8]

FEATURES = [
    "stems", "stem_rate", "insults", "insult_rate", "aimed_insults", "disguised_insults", "second_person_rate",
    "capital_rate", "shouted_rate", "exclamation_rate", "symbol_rate", "masked_rate", "log_words",
]

SLICE_BYTES = 1 << 21


def _bytes(chars: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars.encode())] = True
    return out


_LETTER = _bytes("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ") | (np.arange(256) >= 128)
_CAPITAL = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_SPACE = _bytes(" \t\n\r\v\f")
_DIGIT = _bytes("0123456789")
_SYMBOL = ~(_LETTER | _SPACE | _DIGIT)
_SYMBOL[:32] = False
_PLAIN = np.arange(256, dtype=np.uint8)
for _sign, _letter in LOOKALIKES.items():
    _PLAIN[ord(_sign)] = ord(_letter)


def _lexicon(words: list[str]) -> np.ndarray:
    data, offsets = utf8(pa.array(words))
    return np.unique(hash_spans(data, offsets[:-1], offsets[1:]))


def _in(keys: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    if not len(lexicon):
        return np.zeros(len(keys), bool)
    return lexicon[np.minimum(np.searchsorted(lexicon, keys), len(lexicon) - 1)] == keys


def _per_row(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many flags are set in each row, given where the rows start."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return (sums[first[1:]] - sums[first[:-1]]).astype(float)


def _undisguised(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text with look-alikes before a letter or digit replaced and other signs taken out of words."""
    follows = np.zeros(len(data), bool)
    follows[:-1] = (_LETTER | _DIGIT)[data[1:]]
    plain = np.where(follows, _PLAIN[data], data)
    stay = (_LETTER | _SPACE)[plain]
    return plain[stay], np.concatenate([[0], np.cumsum(stay)])[offsets]


def _stems(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Hashes of all words, and of their stems; words too short for a stem repeat the whole word's."""
    whole, *stems = hash_prefixes(data, starts, ends, STEMS)
    return whole, stems


def text_features(
    data: np.ndarray, offsets: np.ndarray, insults: np.ndarray, pronouns: np.ndarray, learned: np.ndarray
) -> np.ndarray:
    """One row of FEATURES for each text."""
    starts, ends, first = word_spans(data, offsets, ~_LETTER)
    words = np.maximum(np.diff(first), 1).astype(float)
    size = np.maximum(np.diff(offsets), 1).astype(float)
    keys, stems = _stems(data, starts, ends)
    known = np.zeros(len(keys), bool)
    for stem in stems:
        known |= _in(stem, learned)
    bad, you = _in(keys, insults), np.flatnonzero(_in(keys, pronouns))
    aimed = np.zeros(len(keys), bool)
    at = np.flatnonzero(bad | known)
    if len(you) and len(at):
        row = lambda word: np.searchsorted(first, word, side="right")
        right = np.searchsorted(you, at)
        for near in (you[np.minimum(right, len(you) - 1)], you[np.maximum(right - 1, 0)]):
            aimed[at[(np.abs(near - at) <= NEAR) & (row(near) == row(at))]] = True
    clean, clean_offsets = _undisguised(data, offsets)
    s, e, clean_first = word_spans(clean, clean_offsets)
    n_bad = _per_row(bad, first)
    all_bad = _per_row(_in(hash_spans(clean, s, e), insults), clean_first)
    capitals = np.concatenate([[0], np.cumsum(_CAPITAL[data])])
    shouted = (capitals[ends] - capitals[starts] == ends - starts) & (ends - starts > 2)
    symbol = _SYMBOL[data]
    masked = np.zeros(len(data), bool)
    if len(data) > 2:
        masked[1:-1] = (symbol | _DIGIT[data])[1:-1] & _LETTER[data[:-2]] & _LETTER[data[2:]]
    n_known = _per_row(known, first)
    return np.column_stack([
        n_known, n_known / words, n_bad, n_bad / words, _per_row(aimed, first), np.maximum(all_bad - n_bad, 0), _per_row(_in(keys, pronouns), first) / words,
        _per_row(_CAPITAL[data], offsets) / size, _per_row(shouted, first) / words, _per_row(data == ord("!"), offsets) / size,
        _per_row(symbol, offsets) / size, _per_row(masked, offsets) / words, np.log1p(np.diff(first)),
    ])


def _featurizer(insults: list[str], pronouns: list[str], learned: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bad, you = _lexicon(insults), _lexicon(pronouns)
        for batch in batches:
            data, offsets = utf8(batch["text"])
            made = [
                text_features(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], bad, you, learned)
                for a, b in slices(offsets, SLICE_BYTES)
            ]
            table = np.concatenate(made) if made else np.zeros((0, len(FEATURES)))
            others = [c for c in batch.schema.names if c != "text"]
            yield pa.record_batch(
                [*(batch[c] for c in others), *(pa.array(np.ascontiguousarray(x)) for x in table.T)], names=[*others, *FEATURES]
            )

    return run


def _stem_counter(among: np.ndarray | None):
    """Counts texts per stem (of ``among``, if given), summed up for each batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            found = []
            for a, b in slices(offsets, 1):
                own = data[offsets[a] : offsets[b]]
                starts, ends, _ = word_spans(own, np.array([0, len(own)]), ~_LETTER)
                stems = np.unique(np.concatenate(_stems(own, starts, ends)[1]))
                found.append(stems if among is None else stems[_in(stems, among)])
            stem, n = np.unique(np.concatenate(found) if found else np.zeros(0, np.uint64), return_counts=True)
            yield pa.record_batch([pa.array(stem.view(np.int64)), pa.array(n)], names=["stem", "n"])

    return run


def learn_stems(toxic: DataFrame, clean: DataFrame, least: int = 5, ratio: float = 10.0, most: int = 100_000) -> np.ndarray:
    """Hashes of word stems in at least ``least`` toxic texts and ``ratio`` times as often there as in clean ones.

    Both tables are bounded samples with a column ``text``; of the stems that are
    frequent enough, the ``most`` commonest are candidates.
    """
    count = lambda rows, among: (
        rows.select("text").mapInArrow(_stem_counter(among), "stem long, n long").groupBy("stem").agg(F.sum("n").alias("n"))
    )
    often = count(toxic, None).where(F.col("n") >= least).orderBy(F.desc("n"), "stem").limit(most).toPandas()
    stems = np.sort(often["stem"].to_numpy(np.int64).view(np.uint64))
    other = dict(count(clean, stems).toPandas().itertuples(index=False))
    n_toxic, n_clean = max(1, toxic.count()), max(1, clean.count())
    good = [s for s, n in often.itertuples(index=False) if n / n_toxic >= ratio * (other.get(s, 0) + 1) / n_clean]
    return np.sort(np.array(good, np.int64).view(np.uint64))


def with_features(
    rows: DataFrame, learned: np.ndarray, insults: list[str] = INSULTS, pronouns: list[str] = SECOND_PERSON
) -> DataFrame:
    """Replaces the column ``text`` by FEATURES; null and empty texts have zeros."""
    ship_package(rows.sparkSession)
    others = [f for f in rows.schema if f.name != "text"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), *(f"{x} double" for x in FEATURES)])
    return rows.mapInArrow(_featurizer(insults, pronouns, learned), schema)


class ToxicityModel:
    """Scores texts; ``fit`` makes one from labelled rows."""

    def __init__(self, trees, calibration, share: float, stems: np.ndarray):
        self.trees, self.calibration, self.share, self.stems = trees, calibration, share, stems

    @classmethod
    def fit(cls, labelled: DataFrame, sample: int = 5_000) -> ToxicityModel:
        """Fits to ``labelled`` (doc_id, text, toxic 0 or 1), about ``sample`` rows of each class at most.

        With labels of one class only, every text gets that class's share (0
        without any labels).
        """
        spark = labelled.sparkSession
        ship_package(spark)
        labelled = labelled.where("toxic in (0, 1)")
        full = class_counts(labelled, "toxic")
        share = full.get(1, 0) / max(1, sum(full.values()))
        # ids are sampled first: at most two classes of about ``sample`` rows, so texts need no shuffle
        chosen = keep(spark, sample_by_class(labelled.select("doc_id", "toxic"), "toxic", sample, counts=full), "toxicity_ids")
        texts = labelled.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
        chosen = keep(spark, texts.select("doc_id", "text", F.col("toxic").cast("double")), "toxicity_sample")
        stems = learn_stems(chosen.where("toxic = 1"), chosen.where("toxic = 0"))
        rows = keep(spark, with_features(chosen, stems), "toxicity_features")
        counts = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
        if min(counts.get(0.0, 0), counts.get(1.0, 0)) < 10:
            return cls(None, None, share, stems)
        weight = F.when(F.col("toxic") == 1, full[1] / counts[1.0]).otherwise(full[0] / counts[0.0])
        rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows.coalesce(4).withColumn("weight", weight))
        held = F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(4)) == 0
        trees = GBTClassifier(labelCol="toxic", weightCol="weight", maxIter=20, maxDepth=3, stepSize=0.3, seed=1).fit(rows.where(~held))
        scored = _raw(trees, rows.where(held))
        calibration = IsotonicRegression(labelCol="toxic", weightCol="weight", featuresCol="raw").fit(scored)
        return cls(trees, calibration, share, stems)

    def score(self, docs: DataFrame) -> DataFrame:
        """doc_id and score (0 to 1, higher: likelier toxic) of every row; empty texts are scored too."""
        rows = with_features(docs.select("doc_id", "text"), self.stems)
        if self.trees is None:
            return rows.select("doc_id", F.lit(self.share).alias("score"))
        rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
        scored = self.calibration.setPredictionCol("score").transform(_raw(self.trees, rows))
        return scored.select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def _raw(trees, rows: DataFrame) -> DataFrame:
    own = trees.setPredictionCol("").setRawPredictionCol("").setProbabilityCol("probability")
    return own.transform(rows).withColumn("raw", vector_to_array("probability")[1])


def held_out(doc_id) -> F.Column:
    """Rows never learned from: a fifth of all, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> ToxicityModel:
    """A model fitted to the labelled rows of ``docs`` that are not held out."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    learn = docs.select("doc_id", "text").where(~held_out(F.col("doc_id")))
    return ToxicityModel.fit(learn.join(labels, "doc_id"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted."""
    docs = read_table(spark, tables_dir, "documents")
    scores = toxicity_model(spark, docs, tables_dir).score(docs)
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without those that the model calls toxic."""
    model = toxicity_model(spark, docs, tables_dir)
    toxic = keep(spark, model.score(docs).where("score >= 0.5").select("doc_id").distinct(), "toxic_documents")
    row = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("_row"), docs["doc_id"].alias("_id"))
    return row.join(toxic, F.col("_id").eqNullSafe(toxic["doc_id"]), "left_anti").select("_row.*")
