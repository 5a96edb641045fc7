"""Each operator against a plain version of its rule, over small made-up rows.

Rows include nulls, empty texts, repeats, repeated ids and input columns named
like the operators' own.
"""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chatpulse.config import materialize
from chatpulse.llm import near_duplicates
from chatpulse.llm.ball_tree_search import largest_inner_products
from chatpulse.llm.html_text import PageModel, _extract, main_text, train_page_model
from chatpulse.llm.language_id import language, train_language_model
from chatpulse.llm.near_duplicates import near_duplicate_groups
from chatpulse.llm.packing import encoder, pack_documents, plan_sequences
from chatpulse.llm.page_layouts import MAIN_MARK, labelled_page
from chatpulse.llm.page_tree import Page
from chatpulse.llm.partition_search import nearest_neighbours
from chatpulse.llm.repeated_passages import remove_repeated_passages
from chatpulse.llm.sharding import shard_documents
from chatpulse.llm.source_mixing import mix_sources
from chatpulse.llm.toxicity import _terms, toxicity, train_toxicity_model
from chatpulse.llm.words import split_words

COLUMNS = "doc_id long, text string, source string, id long, key long, size string"


def _words(r: random.Random, n: int) -> list[str]:
    return ["".join(r.choice("abcdeé") for _ in range(4)) for _ in range(n)]


def _texts() -> list[str | None]:
    """Random words with edited copies, a shared passage and odd texts."""
    r = random.Random(4)
    shared = _words(r, 50)
    out: list[str | None] = [None, None, "", " \n\t", "one", "One", "one two three", "x" * 3000, "a b " * 200]
    for _ in range(12):
        base = _words(r, r.randint(20, 300))
        out.append(" ".join(base))
        for edits in (0, 1, 3, 12):
            copy = list(base)
            for _ in range(edits):
                copy[r.randrange(len(copy))] = "new" + str(r.random())
            out.append("\n".join(copy) if edits == 1 else " ".join(copy))
        out.append(" ".join(_words(r, 20) + shared + _words(r, r.randint(0, 40))))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", 0, 0, "x") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, COLUMNS).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def test_near_duplicates(spark, docs, nothing):
    sets = {}
    for i, text in enumerate(_texts()):
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                group[a] = group[b] = min(group[a], group[b])
    got = near_duplicate_groups(docs).collect()
    assert {r.doc_id: r.component_id for r in got} == group
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in sets.items()}
    assert near_duplicate_groups(nothing).count() == 0
    odd = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in near_duplicate_groups(odd).collect()) == [
        (0, 2, 0), (3, 2, 3), (3, 2, 3)]


def test_a_large_group_of_near_copies_is_not_compared_pair_by_pair(spark, monkeypatch):
    """Copies of one made-up text: the first ones have two words changed and are like few others, the rest have one."""
    r = random.Random(7)
    base, copies = _words(r, 100), 300
    rows = []
    for i in range(copies):
        text = list(base)
        for place in r.sample(range(5, 95), 2 if i < 20 else 1):
            text[place] = f"changed{i}"
        rows.append((i, " ".join(text)))
    compared = []

    def counted(session, df, purpose):
        out = materialize(session, df, purpose)
        if purpose == "pairs":
            compared.append(out.count())
        return out

    monkeypatch.setattr(near_duplicates, "materialize", counted)
    groups = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {g.component_id for g in groups if g.doc_id >= 20} == {min(g.component_id for g in groups if g.doc_id >= 20)}
    assert sum(compared) < 30 * copies


def test_repeated_passages(docs, nothing):
    words = [(t or "").split() for t in _texts()]
    seen = Counter(tuple(w[k:k + 35]) for w in words for k in range(len(w) - 34))
    want = {}
    for i, w in enumerate(words):
        gone = {j for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for j in range(k, k + 35)}
        want[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    got = remove_repeated_passages(docs)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got.collect()} == want
    assert {"source", "id", "key", "size"} <= set(got.columns)
    assert remove_repeated_passages(nothing).count() == 0


def test_shards_have_equal_counts_and_keep_copies_together(docs, nothing):
    rows = shard_documents(docs, 5).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == len(_texts())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    home = {}
    for r in rows:
        text = _texts()[r.doc_id] or ""
        assert (r.size, r.text_crc32) == (len(text.encode()) + 8, zlib.crc32(text.encode()))
        assert home.setdefault(text, r.shard) == r.shard
    assert shard_documents(nothing, 5).count() == 0


def test_one_group_larger_than_a_shard_is_split_as_little_as_possible(spark):
    rows = spark.range(100).select(F.col("id").alias("doc_id"), F.expr("IF(id < 40, 'same', string(id))").alias("text"))
    found = shard_documents(rows, 4).where("doc_id < 40").groupBy("shard").count().collect()
    assert sorted(r["count"] for r in found) == [15, 25]


@pytest.mark.parametrize("sizes", [[2] * 120, [9, 7, 5, 3] * 6 + [2] * 48, [20] * 12])
def test_full_shards_split_no_group(spark, sizes):
    rows = [(i, f"text {i}") for i, n in enumerate(sizes) for _ in range(n)]
    found = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 12).collect()
    assert set(Counter(x.shard for x in found).values()) == {len(rows) // 12}
    assert len({(x.doc_id, x.shard) for x in found}) == len(sizes)


def test_mix_meets_its_targets(docs, nothing):
    rows = mix_sources(docs).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        assert r.size == len((_texts()[r.doc_id] or "").split()) and r.taken == r.copies * r.size and r.copies <= 3
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
    total, capped = sum(sizes.values()), {}
    weights = {"s0": 1, "s1": 2, "s2": 3, None: 1}
    while True:
        open_ = [s for s in sizes if s not in capped]
        level = (total - sum(capped.values())) / sum(weights[s] for s in open_)
        over = {s: 3 * sizes[s] for s in open_ if level * weights[s] > 3 * sizes[s]}
        if not over:
            break
        capped |= over
    assert targets == pytest.approx({s: capped.get(s, level * weights[s]) for s in sizes})
    assert all(abs(taken[s] - targets[s]) <= 0.05 * targets[s] for s in sizes)
    assert mix_sources(nothing).count() == 0


def test_packing_round_trip(docs, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer
    plain, fast = Tokenizer.from_file(path), encoder(path)
    r = random.Random(2)
    for _ in range(500):
        text = "".join(r.choice(["a", "B", "'s", " ", "\n", "1", "é", "中", "<|endoftext|>", ".", "🙂"]) for _ in range(20))
        assert fast(text) == plain.encode(text, add_special_tokens=False).ids
    capacity, sequences, pieces = 256, {}, {}
    for row in pack_documents(docs, path, capacity=capacity).collect():
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
        pieces.setdefault(row.doc_id, []).append((row.piece, row.start, row.length, row.ids_crc32))
    for i, text in enumerate(_texts()):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        end = 0
        for n, (piece, start, length, crc) in enumerate(sorted(pieces[i])):
            assert (piece, start, crc) == (n, end, zlib.crc32(ids[start:start + length])) and (n == 0 or length == capacity)
            end = start + length
        assert end == len(ids)
    for slots in sequences.values():
        end = 0
        for offset, length in sorted(slots):
            assert offset == end
            end += length
        assert end <= capacity
    free: list[int] = []  # piece by piece, longest first, into the fullest sequence with room
    for length in sorted((p[2] for own in pieces.values() for p in own), reverse=True):
        room = min((x for x in free if x >= length), default=None)
        if room is not None:
            free.remove(room)
        free.append((capacity if room is None else room) - length)
    assert len(sequences) == len(free)
    assert plan_sequences({}, 10) == [] and pack_documents(nothing, path).count() == 0


def _vectors(spark, n: int):
    r = np.random.default_rng(1)
    vectors = r.normal(size=(n, 8)).tolist()
    vectors[3], vectors[7] = vectors[20], vectors[20]
    odd = [None, [None] * 8, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [1.0], []]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    return table, np.array(vectors)


def test_largest_inner_products_are_exact(spark):
    table, vectors = _vectors(spark, 900)
    whole = np.floor(vectors * 256).astype(np.int64)
    got = {}
    for r in largest_inner_products(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, 900, 20):
        scores = whole @ whole[q]
        want = sorted((i for i in range(900) if i != q), key=lambda i: (-scores[i], i))[:5]
        assert got[q] == [(i, scores[i]) for i in want]
    assert largest_inner_products(table.limit(0), F.lit(True)).count() == 0


def test_input_columns_named_like_helper_columns(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    taken = ["_key", "_repeats", "_kept", "_hash", "_source", "_whole", "_cuts", "_chosen", "_query", "SIZE", "N_words"]
    docs = spark.createDataFrame([(1, f"a {passage}", "s"), (2, f"{passage} b", "s"), (None, None, None)],
                                 "doc_id long, text string, source string").select("*", *[F.lit(7).alias(c) for c in taken])
    cut = remove_repeated_passages(docs)
    assert {(r.doc_id, r.kept_text, r._key, r._kept) for r in cut.collect()} == {(1, "a", 7, 7), (2, "b", 7, 7), (None, "", 7, 7)}
    assert {(r.doc_id, r.size, r._hash, r._source) for r in mix_sources(docs).collect()} == {
        (1, 41, 7, 7), (2, 41, 7, 7), (None, 0, 7, 7)}
    vectors = spark.createDataFrame([(0, [1.0, 0.0], "x"), (1, [1.0, 2.0], "y")], "vec_id long, embedding array<double>, _query string")
    for find in (nearest_neighbours, largest_inner_products):
        assert [(r.query_id, r.vec_id) for r in find(vectors, F.col("vec_id") == 0).collect()] == [(0, 1)]


def test_neighbour_recall(spark):
    table, vectors = _vectors(spark, 3000)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect()
    hits = 0
    for q in range(0, 3000, 20):
        cosine = unit @ unit[q]
        cosine[q] = -2
        hits += len({r.vec_id for r in found if r.query_id == q} & set(np.argsort(-cosine, kind="stable")[:5].tolist()))
    assert hits >= 0.9 * 5 * 150
    assert all(abs(r.score - unit[r.query_id] @ unit[r.vec_id]) < 1e-9 for r in found)
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 2.0]), (2, [0.0, 0.0])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r.vec_id) for r in nearest_neighbours(few, F.col("vec_id") == 0).collect()] == [(0, 1)]
    assert nearest_neighbours(few.limit(0), F.lit(True)).count() == 0


def test_toxicity_learns_a_pair_of_words(spark):
    """Made-up words: either alone is harmless, both together are toxic."""
    r = random.Random(9)
    rows = []
    for i in range(3000):
        words, kind = _words(r, 12), i % 4
        words += ["blorp"] * (kind in (1, 3)) + ["zindle"] * (kind in (2, 3))
        r.shuffle(words)
        rows.append((i, " ".join(words), int(kind == 3)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity_model(table.where("doc_id < 2000"))
    held = table.where("doc_id >= 2000").withColumn("score", toxicity("text", model))
    assert held.where((F.col("score") >= 0.3) != (F.col("toxic") == 1)).count() <= 20
    odd = spark.createDataFrame([(None,), ("",)], "text string").select(toxicity("text", model).alias("s")).collect()
    assert odd[0].s == odd[1].s < 0.3
    assert len(train_toxicity_model(table.limit(0)).terms) == 0


def test_toxicity_terms_are_the_letters_of_each_text():
    def terms(*texts):
        found = [set() for _ in texts]
        for words in split_words(pa.array(texts)):
            for text, value in _terms(words):
                for i, v in zip(text.tolist(), value.tolist()):
                    found[words.first + i].add(v)
        return found

    word, = terms("scum")
    # Made-up lines: the word at a text's end, in marks, after a digit, a hyphen or a slash.
    for texts in (["you scum", "yes"], ["“Scum”"], ["*scum*"], ["(scum)"], ["4scum"], ["pond-scum/x"], ["", None, "ÉSCUM SCUM"]):
        assert word <= set().union(*terms(*texts)), texts
    assert terms("", None, "12 .") == [set()] * 3
    assert not terms("Абвгдежзик")[0] & terms("Хбвгдежзик")[0]
    assert len(terms("abcdefghijklmnopqr")[0] & terms("abcdefghijklmnopqz")[0]) == 1
    assert terms("坏蛋")[0] & terms("你这个坏蛋真是太过分了")[0]


def test_language_of_held_out_texts(spark):
    r = random.Random(3)
    letters = {"aa": "abcde", "bb": "cdefg", "cc": "жзикл"}
    rows = [(i, lang, " ".join("".join(r.choice(letters[lang]) for _ in range(5)) for _ in range(15)))
            for i in range(150) for lang in letters]
    table = spark.createDataFrame([*rows, (0, "aa", None), (0, None, "abc")], "doc_id long, lang string, text string")
    model = train_language_model(table.where("doc_id < 100"))
    held = table.where("doc_id >= 100").select("lang", language("text", model)["language"].alias("found"))
    assert held.where("lang <> found").count() <= 3
    odd = spark.createDataFrame([(None,), ("",), ("12 !? 🙂",), ("中",), ("b",)], "text string")
    assert [x.l == "und" for x in odd.select(language("text", model)["language"].alias("l")).collect()] == [
        True, True, True, False, False]
    assert train_language_model(table.limit(0)).languages == []


def test_language_is_learned_beside_many_copies(spark):
    # Made-up texts: copies and lines of numbers outnumber the texts to learn from.
    rows = [("aaa bbb", "x")] * 3000 + [(f"{i}", "x") for i in range(3000)] + [(f"lorem ipsum {'dolor ' * i}", "x") for i in range(1, 9)]
    model = train_language_model(spark.createDataFrame(rows + [("кот и пёс", "y")], "text string, lang string"), rows_per_language=20)
    found = spark.createDataFrame([("lorem ipsum dolor",)], "text string").select(language("text", model).alias("l")).first().l
    assert found.language == "x" and found.score > 0.8


@pytest.mark.parametrize("html, text", [
    ('a <img alt="5" tall"> b <i title="x">c</i>', "a b c"),
    ("a <a title=it's>b</a> c", "a b c"),
    ('a <i title="b>c</i> d', "a c d"),
    ('<i title="1 > 0" class=x>a</i>', "a"),
    ("<html><head><title>no</title><meta charset=utf-8><p>a", "a"),
    ("a <datalist><option>no<option>no</datalist> b", "a b"),
    ("a <svg/> b <svg><svg>no</svg>no</svg> c", "a b c"),
    ("a <button> b <button>no</button> c", "a b c"),
    ("<svg><i></i><i></i><button></svg> a <i>b</i> <i>c</i> <i>d</i></button> e", "a b c d e"),
    ("a <math><mi>x</mi><annotation>no</annotation></math> b", "a x b"),
    ("a <!--> b <script>'<button>'</script> c", "a b c"),
])
def test_faulty_markup_loses_no_text(html, text):
    assert " ".join(" ".join(Page(html).texts).split()) == text


def test_main_text_of_unseen_layouts(spark):
    model: PageModel = train_page_model()
    right = 0
    for seed in range(50_000, 50_200):
        html = labelled_page(seed)
        want = "\n".join(x.replace(MAIN_MARK, "") for x in Page(html).texts if MAIN_MARK in x)
        right += next(_extract([html.replace(MAIN_MARK, "")], model)) == want
    assert right >= 170
    page = ("<html><head><title>T</title><script>var a='<p>';</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
            "<article><h1>A &amp;\n title</h1><p>First <b>bold</b>   text of the article.<p>Second paragraph of it.</article>"
            '<div class="comments"><p>I liked it.</p></div><footer>&copy; me</footer>')
    pages = spark.createDataFrame([(page,), (None,), ("",), ("<",)], "html string")
    assert [r.t for r in pages.select(main_text("html").alias("t")).collect()] == [
        "A & title\nFirst bold text of the article.\nSecond paragraph of it.", "", "", ""]
