"""Toxicity scores from a factorisation machine over hashed terms.

A term is the hash of a word, or of its first letters, so that inflected forms
of an unseen word still count.  A word is a run of letters anywhere in a text;
scripts without spaces give short runs of characters instead.  The model adds a weight per
term present and one per pair of terms, the dot product of their factors.  So
it can learn that two words are toxic together though neither is alone, which
additive weights can't.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from chatpulse.config import materialize
from chatpulse.llm.words import Words, mix, span_hashes, split_words

TERM_LETTERS = (5, 1 << 40)  # a word's stem, and the whole word
TERM_CHARACTERS = (2, 4)  # the same for scripts without spaces, from every character on
TABLE_BITS = 20
LEAST_GAIN = 1.5  # how far, in standard deviations, a term's toxic texts must be from their expected number
_CHARACTERS = 0x33480  # no letter has a higher code
_WITHOUT_SPACES = np.zeros(_CHARACTERS, dtype=bool)
for _first, _end in ((0x0E00, 0x0F00), (0x1000, 0x10A0), (0x1780, 0x1800), (0x3005, 0x3008), (0x3040, 0x3100),
                     (0x31F0, 0x3200), (0x3400, 0xA000), (0xF900, 0xFB00), (0xFF66, 0xFFA0), (0x20000, _CHARACTERS)):
    _WITHOUT_SPACES[_first:_end] = True  # Thai, Lao, Burmese, Khmer, Japanese and Chinese


def _letter_values() -> np.ndarray:
    """A hash for every letter or accent, the same for both cases; 0 for other characters."""
    values = np.zeros(_CHARACTERS, dtype=np.uint64)
    for code, character in enumerate(map(chr, range(_CHARACTERS - 1))):
        if category(character)[0] in "LM":
            lower = character.lower()
            values[code] = ord(lower) if len(lower) == 1 else code
    return mix(values)


_LETTER_VALUES = _letter_values()


@dataclass
class ToxicityModel:
    """Chosen terms (sorted hashes) with their weights and factors."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, present: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of term presence."""
        sums = present @ self.factors
        pairs = (sums * sums).sum(axis=1) - present @ (self.factors * self.factors).sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(self.bias + present @ self.weights + pairs / 2, -30, 30)))


def _characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code of every character of UTF-8 bytes, and the offset of its first byte."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    code = data[at].astype(np.int64)
    wide = np.flatnonzero(code >= 0xC0)
    if len(wide):
        size = 2 + (code[wide] >= 0xE0) + (code[wide] >= 0xF0)
        value, rest = code[wide] & (0x7F >> size), np.append(data, np.zeros(3, dtype=np.uint8))
        for k in range(1, 4):
            value = np.where(size > k, value << 6 | rest[at[wide] + k] & 0x3F, value)
        code[wide] = value
    return np.minimum(code, _CHARACTERS - 1), at


def _terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of term, the text and the hash of every one."""
    code, at = _characters(words.data)
    value = _LETTER_VALUES[code]
    script = np.where(value == 0, 0, 1 + _WITHOUT_SPACES[code])
    texts = np.searchsorted(at, words.ends)
    edge = np.ones(len(code) + 1, dtype=bool)
    edge[1:-1] = script[1:] != script[:-1]
    edge[texts] = True
    edges = np.flatnonzero(edge)
    first, end = edges[:-1], edges[1:]
    spaced, dense = script[first] == 1, script[first] == 2
    starts = np.append(first[spaced], np.flatnonzero(script == 2))
    ends = np.append(end[spaced], np.repeat(end[dense], (end - first)[dense]))
    text = np.searchsorted(texts, starts, side="right") - 1
    for kind, most in enumerate(zip(TERM_LETTERS, TERM_CHARACTERS)):
        longest = np.repeat(most, [spaced.sum(), len(starts) - spaced.sum()])
        yield text, mix(span_hashes(value, starts, np.minimum(ends, starts + longest)) + np.uint64(kind))


def _present(words: Words, terms: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and term number of every chosen term that a text holds."""
    texts, found = [], []
    for text_of, value in _terms(words):
        maybe = np.flatnonzero(table[(value >> np.uint64(64 - TABLE_BITS)).astype(np.int64)])
        at = np.minimum(np.searchsorted(terms, value[maybe]), len(terms) - 1)
        hit = terms[at] == value[maybe]
        texts.append(text_of[maybe[hit]])
        found.append(at[hit])
    return np.concatenate(texts), np.concatenate(found)


def _table(terms: np.ndarray) -> np.ndarray:
    table = np.zeros(1 << TABLE_BITS, dtype=bool)
    table[(terms >> np.uint64(64 - TABLE_BITS)).astype(np.int64)] = True
    return table


def train_toxicity_model(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic",
                         most_terms: int = 1024, factors: int = 8, epochs: int = 30) -> ToxicityModel:
    """Fit the model to texts labelled 0 or 1; other labels are left out.

    ``labelled`` should be a bounded sample, say 20,000 rows, as its chosen
    terms come to the driver.  Spark counts every term by label; the
    ``most_terms`` that tell the labels apart best are kept.  Training is
    deterministic.  Without both labels every score is the share of label 1.
    """
    rows = labelled.where(F.col(label_column).isin(0, 1)).select(
        F.xxhash64(text_column).alias("id"), F.col(label_column).cast("double").alias("label"),
        F.col(text_column).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            for words in split_words(batch.column(2)):
                parts = [np.unique(np.stack([text.astype(np.uint64), value]), axis=1) for text, value in _terms(words)]
                text, value = np.concatenate(parts, axis=1)
                terms, at = np.unique(value, return_inverse=True)
                toxic = np.bincount(at, labels[words.first + text.astype(np.int64)], len(terms))
                yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(toxic),
                                                  pa.array(np.bincount(at, minlength=len(terms)).astype(float))],
                                                 names=["term", "toxic", "all"])

    rows = materialize(labelled.sparkSession, rows, "labelled")
    total, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    share = (toxic + 0.5) / (total + 1)
    bias = float(np.log(share / (1 - share)))
    counts = rows.mapInArrow(count, "term long, toxic double, all double").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("all").alias("all")).where("all >= 3")
    expected = F.col("all") * toxic / max(total, 1)
    gain = F.abs(F.col("toxic") - expected) / F.sqrt(expected + 1)
    best = counts.withColumn("gain", gain).where(F.col("gain") >= LEAST_GAIN).orderBy(F.desc("gain"), "term").limit(most_terms).collect()
    terms = np.sort(np.array([x.term for x in best], dtype=np.int64).view(np.uint64))
    none = ToxicityModel(terms, bias, np.zeros(len(terms)), np.zeros((len(terms), factors)))
    if not len(terms) or not 0 < toxic < total:
        return none
    table = _table(terms)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(2)):
                text, found = _present(words, terms, table)
                lists = [np.unique(found[text == i]).tolist() for i in range(len(words.bounds) - 1)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.first, len(lists)), batch.column(1).slice(words.first, len(lists)),
                     pa.array(lists, pa.list_(pa.int32()))], names=["id", "label", "terms"])

    sample = rows.mapInArrow(features, "id long, label double, terms array<int>").orderBy("id", "label").collect()
    present = np.zeros((len(sample), len(terms)), dtype=np.float32)
    for i, row in enumerate(sample):
        present[i, row.terms] = 1
    return _fit(none, present, np.array([x.label for x in sample], dtype=np.float32), epochs)


def _fit(model: ToxicityModel, present: np.ndarray, label: np.ndarray, epochs: int) -> ToxicityModel:
    """Minimise the logistic loss with Adam on small batches."""
    random = np.random.Generator(np.random.PCG64(1))
    values = [np.array([model.bias]), model.weights.copy(), random.normal(0, 0.01, model.factors.shape)]
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in values]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(label)), max(1, len(label) // 256)):
            x, step = present[rows], step + 1
            now = ToxicityModel(model.terms, values[0][0], values[1], values[2])
            error = (now.scores(x) - label[rows]) / len(rows)
            sums = x @ values[2]
            slopes = [np.array([error.sum()]), error @ x + 1e-5 * values[1],
                      x.T @ (error[:, None] * sums) - (error @ x)[:, None] * values[2] + 1e-4 * values[2]]
            for value, slope, (mean, square) in zip(values, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                value -= 0.02 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return ToxicityModel(model.terms, float(values[0][0]), values[1], values[2])


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """The model's score of a whole text, 0 to 1; null and empty texts get the score of no terms."""
    table = _table(model.terms)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = np.full(len(texts), model.scores(np.zeros((1, len(model.terms))))[0])
        for words in split_words(texts) if len(model.terms) else ():
            text_of, found = _present(words, model.terms, table)
            rows, at = np.unique(text_of, return_inverse=True)
            for first in range(0, len(rows), 512):
                own = (at >= first) & (at < first + 512)
                present = np.zeros((min(512, len(rows) - first), len(model.terms)), dtype=np.float32)
                present[at[own] - first, found[own]] = 1
                out[words.first + rows[first:first + 512]] = model.scores(present)
        return pa.array(out)

    return score(text)
