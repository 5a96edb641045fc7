"""Decontamination, manifest and filter audit against plain versions of their rules.

All texts are made up.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from itertools import permutations

import pytest

from chatpulse.llm import queries
from chatpulse.llm.decontamination import find_benchmark_text, remove_benchmark_text
from chatpulse.llm.filter_audit import audit_filters
from chatpulse.llm.manifest import merkle_proofs
from chatpulse.llm.packing import encoder, pack_documents

DOCS = "doc_id long, text string, source string, lang string, n_chars long, mark string, items string, part string"
LABELS = "doc_id long, quality int, toxic int"
ITEMS = [(1, "The quick brown fox jumps over the lazy dog near 12 old barns."), (2, "Née en été?"), (3, None), (4, "--"),
         (None, "seven words are fewer than ten words"), (5, "the quick brown fox jumps over the lazy dog near a lake")]


def _documents():
    r = random.Random(7)
    words = ["the", "Quick", "brown", "fox", "née", "en", "été", "&", "dog", "near", "RED"]
    texts = [None, "", " \n", "Née, EN été", "née en Été", "x" * 300_000, "a b " * 100_000,
             "so: THE quick, brown fox -- jumps over the lazy dog near 12 old barns! The end",
             "the quick brown fox jumps over the lazy dog near the end", "Seven words are fewer than ten words."]
    texts += [" ".join(r.choices(words, k=r.randint(1, 400))) for _ in range(60)]
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", None if i % 4 == 0 else f"l{i % 11}", None, "", "", "")
            for i, t in enumerate(texts + texts[:20])]
    return rows + [rows[7], rows[7], (None, texts[7], "", "l1", 3, "", "", ""), (None, texts[7], None, "l1", 3, "", "", ""),
                   (7, "another text of the same id", "s1", "l1", 1, "", "", "")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_documents(), DOCS).repartition(3).cache()


def _item_words(text):
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_text(spark, docs):
    windows = {}
    for item, text in ITEMS:
        w = _item_words(text)
        for i in range(max(len(w) - 9, 1) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).update([] if item is None else [str(item)])
    want = Counter()
    for row in _documents():
        w, hit, items = _item_words(row[1]), set(), set()
        for n in set(map(len, windows)):
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit |= set(range(i + 1, i + n + 1))
                    items |= windows[tuple(w[i:i + n])]
        want[row[0], len(w), tuple(sorted(hit)), tuple(sorted(items))] += 1
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = find_benchmark_text(docs, benchmark)
    assert Counter((r.doc_id, r.n_words, tuple(r.hit_words), tuple(r.item_ids)) for r in found.collect()) == want

    kept = remove_benchmark_text(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count()
    by_id = {r.doc_id: r.text for r in kept.collect() if r.doc_id in (0, 3, 6, 8, 9)}
    assert by_id == {0: None, 3: "", 6: "a b " * 100_000, 8: "the end", 9: ""}
    assert kept.where("doc_id = 7 AND text = 'so: The end'").count() == 3
    clean = sum(n for (_, _, hit, _), n in want.items() if not hit)
    assert remove_benchmark_text(docs, benchmark, whole_documents=True).count() == clean
    assert {len(r.hit_words) for r in find_benchmark_text(docs, benchmark.limit(0)).collect()} == {0}
    assert find_benchmark_text(docs.limit(0), benchmark).count() == 0


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(nodes):
    """The root, and for each node the siblings before and after it by level."""
    paths, own = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 8, len(nodes))) for a in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for i in own[k]:
                    paths[i].append(("".join(nodes[run[0]:k]), "".join(nodes[k + 1:run[-1] + 1])))
        own = [[i for k in run for i in own[k]] for run in runs]
        nodes = [_hash("".join(nodes[k] for k in run)) for run in runs]
    return nodes[0], paths


def test_merkle_proofs(spark):
    # One tree is deeper than a block, one has a lone leaf, and there are enough trees for two levels above.
    sizes = {None: 9, "big": 4099, "one": 1} | {f"t{i}": i + 1 for i in range(7)}
    rows = [(t, i, _hash(f"{t} {i}"), _hash("changed") if i % 3 == 0 else None) for t, n in sizes.items() for i in range(n)]
    trees = {t: _tree([r[2] for r in rows if r[0] == t]) for t in sizes}
    names = sorted(sizes, key=lambda t: (t is not None, t or ""))
    root, above = _tree([trees[t][0] for t in names])
    want = {}
    for tree, i, node, claimed in rows:
        path = trees[tree][1][i] + above[names.index(tree)]
        folded = claimed or node
        for before, after in path:
            folded = _hash(before + folded + after)
        want[tree, i] = (trees[tree][0], root, "".join(b + a for b, a in path), folded)
        assert (folded == root) == (claimed is None)
    leaves = spark.createDataFrame(rows, "tree string, id long, node string, claimed string")
    got = merkle_proofs(leaves.repartition(3)).collect()
    assert len(got) == len(rows)
    assert {(r.tree, r.id): (r.subroot, r.root, r.proof, r.folded) for r in got} == want
    assert merkle_proofs(leaves.limit(0)).count() == 0
    twice = spark.createDataFrame([(None, None, "aa", None)] * 2, leaves.schema)
    assert [(r.proof, r.folded) for r in merkle_proofs(twice).collect()] == [("aa", _hash("aaaa"))] * 2


def test_filter_audit(spark, docs):
    labels = [(i, i % 2, int(i % 7 == 0)) for i in range(40)] + [(1, 0, 1), (2, None, None), (None, 1, 1)]
    good = {i for i, q, _ in labels if q == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    first = {}
    for i, text, *_ in _documents():
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    parts = {}
    for i, text, source, *_ in _documents():
        text = text or ""
        w = re.findall("[^\x20\x09-\x0D]+", text)
        fails = {"A": len(w) < 200, "B": 100 * len(set(w)) < 50 * len(w), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": i is not None and first[text] < i}
        parts.setdefault(source or "", []).append(({f for f, x in fails.items() if x}, i in good, i in toxic))
    want, removed_in_all = {}, Counter()
    for part, rows in parts.items():
        for order in permutations("ABCDE"):
            left, gone = rows, []
            for step, f in enumerate(order, 1):
                removed, redundant = [r for r in left if f in r[0]], sum(f in r[0] for r in gone)
                left, gone = [r for r in left if f not in r[0]], gone + removed
                removed_in_all[part, f] += len(removed)
                want[part, "".join(order), step] = [len(left), len(removed), redundant, sum(r[0] == {f} for r in rows),
                                                    sum(r[1] for r in removed), sum(r[2] for r in removed)]
    for (part, order, step), counts in want.items():
        counts.append(removed_in_all[part, order[step - 1]])
    got = audit_filters(docs, spark.createDataFrame(labels, LABELS)).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in got} == want and len(got) == len(want)
    assert audit_filters(docs.limit(0), spark.createDataFrame(labels, LABELS)).count() == 0


def test_very_long_runs_of_white_space_are_packed(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    general, fast = Tokenizer.from_file(path), encoder(path)
    for text in (" " * 2_000_000, "a" + "\n" * 2_000_000 + "b", "a" * 2_000_000):
        assert fast(text) == general.encode(text, add_special_tokens=False).ids
    rows = spark.createDataFrame([(1, "a" + " " * 2_000_000)], "doc_id long, text string")
    assert pack_documents(rows, path).selectExpr("sum(length)").first()[0] == len(fast("a" + " " * 2_000_000)) + 1
