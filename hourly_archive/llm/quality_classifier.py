"""A quality classifier learned from good texts and unlabelled ones.

Positive-unlabelled learning needs no examples of bad texts.  Unlabelled texts hold
good ones at some rate, the class prior, so the risk on bad texts is that on
unlabelled texts less the prior's share of good ones.  This estimate can fall below
zero where the model learns single texts by heart; it is then held at zero (the
non-negative risk), and the step goes back on it.  The prior is estimated too: no group
of texts holds more good ones than it has members, so the prior is at most the share of
unlabelled texts in a group over that of trusted ones, and a model's best-scored groups
come nearest to it.

The model is a logistic regression on a few measures of a text's surface and on how usual
its letters follow each other in trusted texts.  Nonsense may be absent from the
unlabelled texts, so scrambled copies of them stand for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourly_archive.llm.storage import stored
from hourly_archive.llm.text_arrays import in_parts, text_bytes

SAMPLE_ROWS = 40_000
STEPS, RATE, DECAY = 1500, 0.05, 1e-4
SYMBOLS, CAPITALS, MARKS = b"#*$%&<>=@^~\\{}", bytes(range(65, 91)), b"!?"
ALPHABET = bytes(range(97, 123))
LETTERS = CAPITALS + ALPHABET + bytes(range(0x80, 0x100))
SHARES = np.array([0.02, 0.1, 0.3])
#: In a text of so many letters, its own pairs count as much as the usual ones.
LETTERS_TO_JUDGE = 200
SCRAMBLED_WEIGHT = 0.02


def letter_pairs(text: bytes) -> np.ndarray:
    """Each byte of a lower-cased text with the one after it, as one number."""
    data = np.frombuffer(text.lower(), np.uint8)
    return data[:-1].astype(np.uint16) << np.uint16(8) | data[1:]


class Letters(NamedTuple):
    """For each pair of bytes, how much likelier (as a logarithm) the second is after the
    first than by its own frequency, and the mean of this over trusted texts."""

    pairs: np.ndarray
    mean: float


def usual_letters(texts: DataFrame) -> Letters:
    """Learned from the pairs of all the texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << 16, np.int64)
        for batch in in_parts(batches):
            for text in text_bytes(batch.column("text")):
                counts += np.bincount(letter_pairs(text), minlength=1 << 16)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["pair", "n"])

    rows = texts.select("text").mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << 16)
    counts[rows["pair"].astype(int)] = rows["n"].astype(float)
    counts = counts.reshape(256, 256)
    alone = (counts.sum(axis=0) + 1) / (counts.sum() + 256)
    after = (counts + 256 * alone) / (counts.sum(axis=1, keepdims=True) + 256)
    pairs = np.log(after / alone)
    return Letters(pairs.astype(np.float32).ravel(), float((counts * pairs).sum() / max(counts.sum(), 1)))


def scrambled(docs: DataFrame, seed: int) -> DataFrame:
    """The same texts, each written in a random alphabet: every letter a-z becomes another
    throughout.  So all measures stay but that of letters following each other."""

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(seed)
        for batch in in_parts(batches):
            texts = []
            for text in text_bytes(batch.column("text")):
                letters = rng.permutation(np.arange(97, 123, dtype=np.uint8)).tobytes()
                texts.append(text.translate(bytes.maketrans(ALPHABET + CAPITALS, letters + letters.upper())).decode())
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])

    return docs.select("text").mapInArrow(written, "text string")


def measures(text: bytes, usual: Letters) -> list[float]:
    """Shares of the text or of its words, each also bent at SHARES so that a linear
    model can tell a little from a lot, and how usual its pairs of letters are."""
    words = text.split()
    n, size = max(len(words), 1), max(len(text), 1)
    without = lambda chars: len(text) - len(text.translate(None, chars))
    lines = [line for line in text.split(b"\n") if line]
    shares = np.array(
        [
            without(SYMBOLS) / n,
            without(MARKS) / n,
            without(b"|") / n,
            without(CAPITALS) / size,
            1 - without(LETTERS) / size,
            sum(map(bytes.__eq__, words, words[1:])) / n,
            1 - len(set(lines)) / max(len(lines), 1),
            1 - len(set(words)) / n,
        ]
    )
    length = np.log1p(len(words))
    pairs = float(usual.pairs[letter_pairs(text)].sum() - usual.mean * (size - 1)) / (size + LETTERS_TO_JUDGE)
    return [*shares, *np.minimum(shares[:, None] / SHARES, 1).ravel(), length, float(len(words) < 10), float(not words), pairs]


N_MEASURES = len(measures(b"", Letters(np.zeros(0), 0.0)))


class Model(NamedTuple):
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    bias: float
    usual: Letters | None = None

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability that a text is good."""
        return chance((x - self.mean) / self.spread @ self.weights + self.bias)


def chance(at: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(at, -30, 30)))


def fitted(positive: np.ndarray, unlabelled: np.ndarray, prior: float, nonsense: np.ndarray, steps: int = STEPS) -> Model:
    """Minimises the non-negative risk, and with a small weight that of taking nonsense
    for good, by gradient steps with momentum."""
    mean, spread = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-6
    p, u, n = (np.column_stack([(x - mean) / spread, np.ones(len(x))]) for x in (positive, unlabelled, nonsense))
    theta, speed, scale = np.zeros(p.shape[1]), np.zeros(p.shape[1]), np.zeros(p.shape[1])
    for step in range(1, steps + 1):
        at_p, at_u = p @ theta, u @ theta
        chance_p, chance_u = chance(at_p), chance(at_u)
        bad_risk = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        bad = u.T @ chance_u / len(u) - prior * (p.T @ chance_p) / len(p)
        good = prior * (p.T @ (chance_p - 1)) / len(p)
        gradient = (good + bad if bad_risk >= 0 else -bad) + DECAY * theta
        gradient += SCRAMBLED_WEIGHT * (n.T @ chance(n @ theta)) / max(len(n), 1)
        speed, scale = 0.9 * speed + 0.1 * gradient, 0.999 * scale + 0.001 * gradient**2
        theta = theta - RATE * (speed / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.999**step)) + 1e-8)
    return Model(mean, spread, theta[:-1], theta[-1])


def estimated_prior(positive: np.ndarray, unlabelled: np.ndarray, nonsense: np.ndarray) -> float:
    """The share of good texts among the unlabelled ones.  A first model, fitted as if
    half of them were good, ranks the texts; of its best-scored groups that hold at least
    half of the trusted texts, the one with the fewest unlabelled texts for each trusted
    one bounds the share.  Each half of the trusted texts is ranked by a model of the
    other, since a model knows its own."""
    bounds = []
    for half in (0, 1):
        model = fitted(positive[half::2], unlabelled, 0.5, nonsense, steps=STEPS // 3)
        p, u = np.sort(model.score(positive[1 - half :: 2])), np.sort(model.score(unlabelled))
        if len(p):
            least = np.quantile(p, np.linspace(0, 0.5, 26))
            held_p, held_u = (1 - np.searchsorted(scores, least) / len(scores) for scores in (p, u))
            # Without room for chance, the luckiest group would win.
            chance_error = np.sqrt(held_u * (1 - held_u) / len(u)) + np.sqrt(held_p * (1 - held_p) / len(p))
            bounds.append(np.min((held_u + 2 * chance_error) / held_p))
    return float(np.clip(np.mean(bounds or [1]), 1 / len(unlabelled), 1))


def measured(docs: DataFrame, usual: Letters) -> DataFrame:
    """Replaces `text` by `measures`."""
    kept = [c for c in docs.columns if c != "text"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            values = pa.array([measures(t, usual) for t in text_bytes(batch.column("text"))], pa.list_(pa.float64()))
            yield batch.select(kept).append_column("measures", values)

    return docs.select(*kept, "text").mapInArrow(rows, docs.select(*kept, F.array(F.lit(0.0)).alias("measures")).schema)


def learn(docs: DataFrame, labels: DataFrame, seed: int = 42) -> Model | None:
    """Fits a model on `docs` (doc_id, text).  Texts that `labels` (doc_id, quality) marks
    1 are the trusted ones, and all are the unlabelled ones; other labels aren't needed
    and don't count.  About SAMPLE_ROWS of each are drawn, apart from each other, so that
    few labels all count in a large corpus.  None if `docs` has no trusted text."""
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1")
    good = stored(good.join(docs.select("doc_id"), "doc_id", "left_semi").select("doc_id"), "labels")
    n_good = good.count()
    if not n_good:
        return None
    place = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 32))
    trusted = good.where(place < SAMPLE_ROWS / n_good * 2**32).withColumn("trusted", F.lit(True))
    drawn = F.rand(seed) < SAMPLE_ROWS / docs.count()
    sample = docs.select("doc_id", "text", drawn.alias("drawn")).join(F.broadcast(trusted), "doc_id", "left")
    sample = stored(sample.where("drawn OR trusted").select("drawn", "trusted", F.coalesce("text", F.lit("")).alias("text")), "sample")
    # A text is measured by the letters of other trusted texts, as new ones will be.
    halves = [sample.where(F.crc32("text") % 2 == half) for half in (0, 1)]
    letters = [usual_letters(half.where("trusted")) for half in halves]
    rows = measured(halves[0], letters[1]).union(measured(halves[1], letters[0])).toPandas()
    usual = usual_letters(sample.where("trusted"))
    long = sample.where("drawn").where(F.length("text") > 2 * LETTERS_TO_JUDGE)  # shorter ones look alike either way
    nonsense = measured(scrambled(long.sample(0.1, seed), seed), usual).toPandas()
    x, n = (np.array(found["measures"].tolist()).reshape(-1, N_MEASURES) for found in (rows, nonsense))
    p, u = x[rows["trusted"].notna()], x[rows["drawn"]]
    return fitted(p, u, estimated_prior(p, u, n), n)._replace(usual=usual)


def chances(texts: pa.Array, model: Model | None) -> np.ndarray:
    if not model:
        return np.ones(len(texts))
    return model.score(np.array([measures(t, model.usual) for t in text_bytes(texts)]).reshape(-1, N_MEASURES))


def scored(docs: DataFrame, model: Model | None) -> DataFrame:
    """doc_id and `score`, the chance that the text is good.  A null text counts as
    empty.  Without a model every text is good."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(chances(batch.column("text"), model))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, score double")


def good_only(docs: DataFrame, model: Model | None, least_score: float) -> DataFrame:
    """The rows whose text scores least_score or more."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            yield batch.filter(pa.array(chances(batch.column("text"), model) >= least_score))

    return docs.mapInArrow(rows, docs.schema)
