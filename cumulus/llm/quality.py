"""A quality classifier trained without labels.

Several heuristics look at each text and vote ``junk``, ``clean`` or not at
all.  They overlap and err, so expectation-maximisation estimates how often
each is right from the counts of all vote patterns in the corpus, and with
that the probability that a text with a given pattern is junk.  These
probabilities are the labels for a linear scorer over hashed features of each
text's words, which then judges every document, also those no heuristic
speaks about.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from cumulus.llm.tokens import small_batches
from cumulus.llm.words import coded_words, sums
from cumulus.sources.tables import read_table

JUNK, CLEAN, SILENT = 1, 0, 2
LABELLERS = ("shouting", "symbols", "marks", "lists", "echo", "loops", "monotony", "prose", "sentences")

#: Size of the hashed feature space; the last three features are not hashed.
_FEATURES = 1 << 14
_ECHO, _LOOP, _BIAS = _FEATURES - 3, _FEATURES - 2, _FEATURES - 1

#: Sentence ends and other punctuation of scripts without case.
_CASELESS_STOPS = "؟۔।॥。！？።။។"
_CASELESS_PAUSES = "،؛、，：；・「」『』（）《》〈〉【】“”‘’…—־׳״་፣፤၊"
#: Signs that belong to the letter before them: accents, vowel signs and joiners.
_SIGNS = r"\p{M}\x{200c}\x{200d}"
#: What ordinary texts are made of, for use in a character class.
_ORDINARY = rf"\p{{L}}\p{{N}}{_SIGNS}.,;:!?'\"(){_CASELESS_STOPS}{_CASELESS_PAUSES}-"
#: A word in a script without case; where words aren't spaced, it is a whole phrase with its punctuation.
_CASELESS = rf"^[{_ORDINARY}]*\p{{Lo}}[{_ORDINARY}]*$"

#: Documents that the linear scorer is fitted on, about.
SAMPLE_ROWS = 20_000


@dataclass
class Texts:
    """Words of a batch of texts with what the labellers and the scorer need."""

    distinct: pa.Array
    rows: np.ndarray
    offsets: np.ndarray
    echo: np.ndarray  # the word repeats the one before it
    loop: np.ndarray  # the word and the one before it stood together earlier in the text

    @classmethod
    def of(cls, texts: pa.Array) -> Texts:
        distinct, rows, offsets = coded_words(texts)
        echo, loop = np.zeros(len(rows), dtype=bool), np.zeros(len(rows), dtype=bool)
        if len(rows) > 1:
            inside = np.ones(len(rows), dtype=bool)
            inside[offsets[:-1][offsets[:-1] < len(rows)]] = False
            pairs = np.flatnonzero(inside)
            echo[pairs] = rows[pairs] == rows[pairs - 1]
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[pairs]
            seen = pd.Series(rows[pairs - 1] * len(distinct) + rows[pairs])
            loop[pairs] = pd.DataFrame({"text": text, "pair": seen}).duplicated().to_numpy()
        return cls(distinct, rows, offsets, echo, loop)

    def count(self, pattern: str) -> np.ndarray:
        """How many characters of each text match the pattern."""
        return sums(pc.count_substring_regex(self.distinct, pattern).to_numpy(zero_copy_only=False).astype(np.int64)[self.rows], self.offsets)

    def having(self, pattern: str) -> np.ndarray:
        """How many words of each text match the pattern."""
        return sums(pc.match_substring_regex(self.distinct, pattern).to_numpy(zero_copy_only=False).astype(np.int64)[self.rows], self.offsets)


def _junk_if(fault: np.ndarray) -> np.ndarray:
    return np.where(fault, JUNK, SILENT)


def votes(texts: Texts) -> np.ndarray:
    """One row per text, one column per labeller.

    A labeller that looks for one fault says nothing when it finds none: the
    text may have another.  Only the last two vote ``clean``.
    """
    n = np.diff(texts.offsets)
    words = np.maximum(n, 1)
    letters = np.maximum(texts.count(r"\p{L}"), 1)
    plain = texts.having(rf"^[(\"'¿¡]?(?:\p{{L}}[{_SIGNS}]*)?(?:\p{{Ll}}[{_SIGNS}]*)*[)\"']?[.,;:!?]?$|{_CASELESS}") / words
    echo, loop = sums(texts.echo.astype(np.int64), texts.offsets) / words, sums(texts.loop.astype(np.int64), texts.offsets) / words
    # the most words that one word may be of a text: natural texts stay far below
    text = np.repeat(np.arange(len(n)), n)
    top = pd.Series(1, index=pd.MultiIndex.from_arrays([text, texts.rows])).groupby(level=[0, 1]).size().groupby(level=0).max() if len(text) else pd.Series(dtype=float)
    most = np.zeros(len(n))
    most[top.index.to_numpy(dtype=np.int64)] = top.to_numpy()
    capitals = texts.count(r"\p{Lu}") / letters
    stops = texts.having(rf"\p{{L}}[{_SIGNS}]*[.!?{_CASELESS_STOPS}]$") / words
    varied = (echo < 0.1) & (loop < 0.3)
    long = n >= 8
    return np.stack([
        _junk_if(long & (capitals > 0.5)),
        _junk_if(long & (texts.count(rf"[^\s{_ORDINARY}]") / (letters + n) > 0.05)),
        _junk_if(long & (texts.having(rf"[^\p{{L}}\p{{N}}{_SIGNS}{_CASELESS_STOPS}{_CASELESS_PAUSES}.)\"']{{2}}$") / words > 0.2)),
        _junk_if(long & (texts.having(rf"^[^\p{{L}}\p{{N}}{_CASELESS_STOPS}]+$") / words > 0.1)),
        _junk_if((n >= 20) & (echo > 0.2)),
        _junk_if((n >= 20) & (loop > 0.4)),
        _junk_if((n >= 20) & (most / words > 0.3)),
        np.where((n > 0) & (plain > 0.85) & varied, CLEAN, _junk_if(long & (plain < 0.5))),
        np.where((stops > 0.01) & (stops < 0.4) & (capitals < 0.2) & (plain > 0.7) & varied, CLEAN, SILENT),
    ], axis=1)


def reliabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, float, np.ndarray]:
    """Expectation-maximisation over distinct vote patterns.

    Returns each labeller's accuracy when it votes, the share of junk, and
    each pattern's probability of junk.  Labellers are taken to err
    independently and to be right more often than not.
    """
    accuracy, junk = np.full(patterns.shape[1], 0.8), 0.2
    for _ in range(rounds):
        right, wrong = np.log(accuracy), np.log(1 - accuracy)
        odds = np.log(junk / (1 - junk)) + ((patterns == JUNK) * (right - wrong) + (patterns == CLEAN) * (wrong - right)).sum(axis=1)
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        agree = (patterns == JUNK) * chance[:, None] + (patterns == CLEAN) * (1 - chance[:, None])
        # a weak prior of 8 right in 10 keeps silent labellers defined
        accuracy = np.clip(((agree * counts[:, None]).sum(axis=0) + 8) / (((patterns != SILENT) * counts[:, None]).sum(axis=0) + 10), 0.55, 0.999)
        junk = float(np.clip(((chance * counts).sum() + 1) / (counts.sum() + 5), 0.001, 0.5))
    return accuracy, junk, chance


def _word_features(distinct: pa.Array) -> np.ndarray:
    """Hash of each word's shape: runs of small letters, capitals and digits become a, A and 0, ordinary words in scripts without case a."""
    shape = distinct
    for pattern, sign in ((_CASELESS, "a"), (rf"(?:[\p{{Ll}}\p{{Lo}}][{_SIGNS}]*)+", "a"), (rf"(?:\p{{Lu}}[{_SIGNS}]*)+", "A"), (r"\p{N}+", "0")):
        shape = pc.replace_substring_regex(shape, pattern, sign)
    coded = pc.dictionary_encode(shape)
    hashed = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object)) % np.uint64(_FEATURES - 3)
    return hashed.astype(np.int64)[coded.indices.to_numpy(zero_copy_only=False)] if len(distinct) else np.zeros(0, dtype=np.int64)


def _scores(texts: Texts, weights: np.ndarray) -> np.ndarray:
    """The linear scorer's probability of junk for each text."""
    words = np.maximum(np.diff(texts.offsets), 1)
    each = weights[_word_features(texts.distinct)][texts.rows] + weights[_ECHO] * texts.echo + weights[_LOOP] * texts.loop
    return 1 / (1 + np.exp(-np.clip(sums(each, texts.offsets) / words + weights[_BIAS], -30, 30)))


def _fit(features: np.ndarray, values: np.ndarray, owner: np.ndarray, labels: np.ndarray, times: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Logistic regression with soft labels by accelerated gradient descent; rows as (owner, feature, value), each owner counted ``times``."""
    weights, step = np.zeros(_FEATURES), np.zeros(_FEATURES)
    scale = np.zeros(_FEATURES)
    np.add.at(scale, features, times[owner] * values**2)
    scale = np.maximum(scale, 1.0)
    for _ in range(rounds):
        odds = np.bincount(owner, values * weights[features], minlength=len(labels))
        error = times * (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels)
        slope = np.bincount(features, values * error[owner], minlength=_FEATURES) + 0.01 * weights
        step = 0.9 * step - slope / scale
        weights = weights + step
    return weights


@dataclass(frozen=True)
class QualityModel:
    accuracy: dict[str, float]
    junk_share: float
    weights: np.ndarray


def fit_quality(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit the classifier on ``text``.

    All documents with a text count for the labellers' reliabilities.  The
    scorer is fitted on a sample that stands for about ``sample_rows`` of
    them.  It has each chosen text once, weighted by how many copies such a
    sample would have, so it stays small however often a text occurs.
    """
    width = len(LABELLERS)
    texts = docs.select(docs["text"].alias("text")).where(F.col("text").isNotNull())

    def cast_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            codes = votes(Texts.of(batch.column("text"))) @ 3 ** np.arange(width)
            found, counts = np.unique(codes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], names=["pattern", "n"])

    # at most 3 ** 9 patterns
    found = texts.mapInArrow(cast_votes, "pattern bigint, n bigint").groupBy("pattern").agg(F.sum("n").alias("n")).orderBy("pattern").collect()
    codes, counts = np.array([r[0] for r in found], dtype=np.int64), np.array([r[1] for r in found], dtype=float)
    patterns = codes[:, None] // 3 ** np.arange(width) % 3
    accuracy, junk, chance = reliabilities(patterns, counts)

    label_of = dict(zip(codes.tolist(), chance.tolist()))

    def unseen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # no more than the chosen texts
        for batch in batches:
            keys = batch.column("key").to_pylist()
            new = {key: row for row, key in reversed(list(enumerate(keys))) if key not in seen}
            seen.update(new)
            yield batch.take(pa.array(sorted(new.values()), pa.int64()))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(unseen(batches), "text"):
            own = Texts.of(batch.column("text"))
            codes = votes(own) @ 3 ** np.arange(width)
            n = np.diff(own.offsets)
            text = np.repeat(np.arange(len(n)), n)
            kinds = _word_features(own.distinct)[own.rows]
            rows = pd.DataFrame({
                "text": np.concatenate([text, text[own.echo], text[own.loop]]),
                "feature": np.concatenate([kinds, np.full(own.echo.sum(), _ECHO), np.full(own.loop.sum(), _LOOP)]),
            }).groupby(["text", "feature"]).size()
            at, kind = rows.index.get_level_values(0).to_numpy(dtype=np.int64), rows.index.get_level_values(1).to_numpy(dtype=np.int64)
            starts = np.searchsorted(at, np.arange(len(n) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("times"), pa.array([label_of[c] for c in codes.tolist()], pa.float64()), pa.ListArray.from_arrays(starts, pa.array(kind)),
                 pa.ListArray.from_arrays(starts, pa.array(rows.to_numpy() / np.maximum(n, 1)[at]))],
                names=["key", "times", "junk", "features", "shares"],
            )

    # a text is chosen by its hash, with the chance that its copies give it
    copies = F.col("n") * min(1.0, sample_rows / max(1.0, counts.sum()))
    chosen = texts.groupBy(F.xxhash64("text").alias("key")).agg(F.count(F.lit(1)).alias("n")).where(
        F.pmod("key", F.lit(1 << 30)) < copies * (1 << 30)
    ).select("key", F.greatest(copies, F.lit(1.0)).alias("times"))
    # about sample_rows keys at most
    drawn = texts.select("text", F.xxhash64("text").alias("key")).join(F.broadcast(chosen), "key")
    found = drawn.mapInArrow(features, "key bigint, times double, junk double, features array<bigint>, shares array<double>")
    sample = sorted(found.dropDuplicates(["key"]).drop("key").collect())
    sizes = [len(r[2]) for r in sample]
    owner = np.concatenate([np.repeat(np.arange(len(sample)), sizes), np.arange(len(sample))]).astype(np.int64)
    kinds = np.concatenate([*[np.array(r[2], dtype=np.int64) for r in sample], np.full(len(sample), _BIAS)]).astype(np.int64)
    shares = np.concatenate([*[np.array(r[3], dtype=float) for r in sample], np.ones(len(sample))])
    weights = _fit(kinds, shares, owner, np.array([r[1] for r in sample], dtype=float), np.array([r[0] for r in sample], dtype=float))
    return QualityModel(dict(zip(LABELLERS, accuracy.round(4).tolist())), junk, weights)


def score_quality(docs: DataFrame, model: QualityModel, column: str = "junk") -> DataFrame:
    """``docs`` with the probability that each text is junk.

    Empty and null texts have no words to judge and get 0.  The column is
    replaced if ``docs`` has one of that name.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            batch = pa.RecordBatch.from_arrays([column], names=["text"])
            parts = [np.zeros(0)]
            for part in small_batches([batch], "text"):
                own = Texts.of(part.column("text"))
                parts.append(np.where(np.diff(own.offsets) > 0, _scores(own, weights.value), 0.0))
            yield pa.array(np.concatenate(parts))

    return docs.withColumn(column, F.arrow_udf(score, "double")(docs["text"]))


def keep_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that a classifier fitted on them doesn't take for junk."""
    scored = score_quality(docs, fit_quality(docs), "_junk")
    return scored.where(F.col("_junk") < threshold).drop("_junk")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's probability of being junk, and whether it is kept."""
    docs = read_table(spark, base_dir, "documents")
    return score_quality(docs.select("doc_id", "text"), fit_quality(docs)).select("doc_id", "junk", (F.col("junk") < 0.5).alias("kept"))
