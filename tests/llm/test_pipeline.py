"""Stages of the training-data pipeline over small made-up rows."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline


def _words(r: random.Random, n: int) -> list[str]:
    return ["".join(r.choice("abcdeé") for _ in range(4)) for _ in range(n)]


def test_pipeline_keeps_one_row_of_each_text(spark):
    r = random.Random(8)
    a, b, c, d, e = (" ".join(_words(r, 60)) for _ in range(5))
    # Equal rows, a copy without an id, copies without any id, and one id for two texts of which one has a copy.
    rows = [(1, a), (1, a), (2, b), (None, b), (None, c), (None, c), (3, d), (4, d), (4, e)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars int")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    kept = corpus_pipeline.drop_repeated_passages(spark, kept, "")
    assert Counter((x.doc_id, x.text) for x in kept.collect()) == Counter([(1, a), (2, b), (None, c), (3, d), (4, e)])
