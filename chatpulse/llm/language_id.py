"""Language of whole texts by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of letter 3-grams, hashed to DIMENSIONS
buckets.  Each language has a few centroids, found by spherical k-means, as one
mean would blur its registers.  The nearest by cosine decides; a text too far
from all, at least one without any letter, is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from chatpulse.llm.words import plain_text

DIMENSIONS = 4096
BLOCK_TEXTS = 256
UNKNOWN = "und"
_ASCII = np.zeros(256, dtype=bool)
_ASCII[65:91] = _ASCII[97:123] = True
_OTHER = _ASCII.copy()
_OTHER[128:] = True
_CODES = np.random.Generator(np.random.PCG64(5)).integers(1, DIMENSIONS, (3, 256), dtype=np.uint16)
_CODES[:, 65:91] = _CODES[:, 97:123]
_CODES[:, ~_OTHER] = 0


@dataclass
class LanguageModel:
    """Languages of the centroids, the centroids (rows of length 1) and term weights."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray


def _counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """3-gram counts of blocks of texts, with the block's first row; no letters: all zero."""
    for first in range(0, len(texts), BLOCK_TEXTS):
        block = texts.slice(first, BLOCK_TEXTS)
        counts = np.zeros((len(block), DIMENSIONS), dtype=np.float32)
        for i, text in enumerate(block):
            data = np.frombuffer(b" " + text.as_buffer().to_pybytes() + b" ", dtype=np.uint8)
            if not _ASCII[data].any() and not any(map(str.isalpha, text.as_py())):
                continue
            gram = _CODES[0][data[:-2]] ^ _CODES[1][data[1:-1]] ^ _CODES[2][data[2:]]
            counts[i] = np.bincount(gram[_OTHER[data[1:-1]]], minlength=DIMENSIONS)
        yield first, counts


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts) * weights
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _centroids(vectors: np.ndarray, clusters: int) -> np.ndarray:
    """Spherical k-means from evenly spaced rows; empty clusters vanish."""
    centres = vectors[np.linspace(0, len(vectors) - 1, min(clusters, len(vectors))).astype(int)]
    for _ in range(10):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == c].sum(axis=0) for c in np.unique(nearest)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


def train_language_model(labelled: DataFrame, text_column: str = "text", language_column: str = "lang",
                         rows_per_language: int = 400, clusters: int = 3) -> LanguageModel:
    """Fit centroids to about ``rows_per_language`` different texts of each language.

    Which texts is decided by a hash of their content.  Rows with a null text or
    language, and texts without letters, are left out.  Without any row the
    model rejects every text.
    """
    rows = labelled.where(F.col(text_column).rlike(r"\p{L}") & F.col(language_column).isNotNull()).select(
        F.col(language_column).alias("language"), F.col(text_column).alias("text"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, counts in _counts(plain_text(batch.column(1))):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(counts)),
                     pa.array([x.tobytes() for x in np.minimum(counts, 65535).astype(np.uint16)], pa.binary())],
                    names=["language", "counts"])

    # Copies are learned from once, so they don't count here either.
    different = rows.select("language", F.xxhash64("text").alias("text")).distinct()
    sizes = {x.language: x.n for x in different.groupBy("language").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, DIMENSIONS)), np.zeros(DIMENSIONS))
    share = F.create_map(*[F.lit(v) for k, n in sizes.items() for v in (k, min(1.0, rows_per_language / n))])
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    sample = rows.where(place < share[F.col("language")]).dropDuplicates().mapInArrow(features, "language string, counts binary")
    by_language: dict[str, list[np.ndarray]] = {}
    for row in sorted(sample.collect(), key=lambda x: (x.language, x.counts)):
        counts = np.frombuffer(row.counts, dtype=np.uint16)
        if counts.any():
            by_language.setdefault(row.language, []).append(counts)
    everything = np.concatenate([np.stack(x) for x in by_language.values()]) if by_language else np.zeros((0, DIMENSIONS))
    weights = np.log((1 + len(everything)) / (1 + (everything > 0).sum(axis=0))).astype(np.float32) + 0.1
    languages, centroids = [], [np.zeros((0, DIMENSIONS), dtype=np.float32)]
    for language, counts in by_language.items():
        found = _centroids(_vectors(np.stack(counts).astype(np.float32), weights), clusters)
        languages += [language] * len(found)
        centroids.append(found)
    return LanguageModel(languages, np.concatenate(centroids), weights)


def language(text: Column | str, model: LanguageModel, least_cosine: float = 0.0) -> Column:
    """``struct(language, score)`` of a whole text.

    ``score`` is the cosine to the nearest centroid.  Null texts, texts without
    a letter and those with a score under ``least_cosine`` are ``und``.
    """
    @arrow_udf("struct<language: string, score: double>")
    def nearest(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for _, counts in _counts(plain_text(texts)):
            if not model.languages:
                names, scores = names + [UNKNOWN] * len(counts), scores + [0.0] * len(counts)
                continue
            cosine = _vectors(counts, model.weights) @ model.centroids.T
            best = cosine.argmax(axis=1)
            score = np.clip(cosine[np.arange(len(best)), best], 0, 1)
            near = counts.any(axis=1) & (score >= least_cosine)
            names += [model.languages[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), near.tolist())]
            scores += score.tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          names=["language", "score"])

    return nearest(text)
