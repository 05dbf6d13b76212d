"""Similarity joins, spelling variants and filter interactions against plain Python versions."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from leadflow.llm import filter_audit, group_join, spelling

WORDS = "river bread window garden silver market simple forest letter number yellow candle".split()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def exact_components(texts, size=5):
    sets, parent = {}, {}
    for i, text in texts.items():
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
        parent[i] = i
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if parent[a] > parent[b] and (both := len(sets[a] & sets[b])) and 100 * both >= 80 * len(sets[a] | sets[b]):
                    parent[a], changed = parent[b], True
    return {i: (len(sets[i]), parent[i]) for i in sets}


def copies():
    """Made-up texts: unrelated ones, near copies of changing closeness, a shared template and odd rows."""
    draw = random.Random(3)
    texts = {k: " ".join(draw.choice(WORDS) + str(draw.randint(0, 60)) for _ in range(draw.randint(3, 90))) for k in range(60)}
    base = [draw.choice(WORDS) + str(draw.randint(0, 99)) for _ in range(80)]
    for k in range(60, 150):
        own = list(base)
        for at in draw.sample(range(80), draw.randint(0, 5)):
            own[at] = draw.choice(WORDS)
        texts[k] = " ".join(own)
    return texts | {200: None, 201: "", 202: " \n", 203: "one", 204: "One", 205: "one two", 206: texts[5].upper(), 207: "word " * 5000,
                    208: "é " * 30, 209: "É " * 30}


@pytest.mark.parametrize("part", [100_000, 600])
def test_similarity_join_equals_all_pairs(spark, monkeypatch, part):
    """Also with first groups so small that most links are found between groups."""
    monkeypatch.setattr(group_join, "PART_SHINGLES", part)
    texts = copies()
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, n long").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_join.join_similar(docs).collect()}
    assert got == exact_components(texts)


def test_links_between_groups_are_found_by_the_matrix(spark, monkeypatch):
    """Without any links from the first groups, the matrix alone gives the same components."""
    nothing = "a long, b long"
    monkeypatch.setattr(group_join, "first_groups", lambda sets: (
        spark.createDataFrame([], nothing), spark.createDataFrame([], "id long")))
    texts = copies()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in group_join.join_similar(docs).collect()} == exact_components(texts)


def one_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


@pytest.mark.parametrize("cell", [100_000, 3])
def test_spelling_variants_equal_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    draw, counts = random.Random(4), Counter()
    for _ in range(60):
        word = "".join(draw.choice("eaintsàÿ÷z") for _ in range(draw.randint(7, 9)))
        counts[word] = draw.choice([2, 5, 30, 400])
        for _ in range(4):
            at = draw.randrange(len(word))
            near = word[:at] + draw.choice(["", "e", "ß", word[at] + "a"]) + word[at + 1:]
            if len(near) >= 7:
                counts[near] = draw.choice([2, 3, 40])
    counts |= {"x" * 3000: 50, "x" * 2999: 4, "x" * 2999 + "e": 2}
    near = {w: [o for o in counts if one_apart(w, o)] for w in counts}
    want = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda o: (-counts[o], o), default=None)
        form = best if best and counts[best] >= 10 * n else None
        want[w] = (form, n, len(near[w]), form and counts[form])

    def root(word):
        return root(want[word][0]) if want[word][0] else word

    got = {r.word: r for r in spelling.variant_forms(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert {w: (r.form, r.n, r.n_near, r.form_n) for w, r in got.items()} == want
    assert {w: r.root for w, r in got.items()} == {w: root(w) for w in want}


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Straßen2Übungen ÀBCDEFGH short"), (2, None), (3, ""), (None, "straßen")], "doc_id long, text string")
    assert Counter(r.word for r in spelling.letter_runs(docs).collect()) == {"straßen": 2, "Übungen": 1, "Àbcdefgh": 1}
    assert [tuple(r) for r in spelling.count_words(spelling.letter_runs(docs)).collect()] == [("straßen", 2)]


def test_filter_interactions_equal_replaying_every_order(spark):
    draw = random.Random(6)
    long = [" ".join(draw.choice(WORDS) + str(k) for k in range(60)) for _ in range(4)]
    texts = long * 3 + ["SHOUT " * 60, "a b", None, "", long[0] + " $", long[1].upper(), "same word " * 40, "é" * 30 + " A", "#"]
    rows = [(k, t, draw.choice(["web", "book", None]), 0) for k, t in enumerate(texts)] + [(None, long[0], "web", 0)]
    labels = [(k, k % 2, int(k % 3 == 0)) for k in range(0, 20, 2)] + [(0, None, None), (None, 1, 1)]
    got = filter_audit.audit_filters(spark.createDataFrame(rows, "doc_id long, text string, source string, part long").repartition(4),
                                     spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    good, toxic = {i for i, q, _ in labels if q == 1 and i is not None}, {i for i, _, t in labels if t == 1 and i is not None}

    def fails(i, text):
        w, text = words(text), text or ""
        return {f for f, bad in zip("ABCDE", (
            len(w) < 50, 100 * len(set(w)) < 65 * len(w), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            re.search(r"[#$%&*|]", text), i is not None and any(o is not None and o < i and (t or "") == text for o, t, *_ in rows))) if bad}

    judged = [(i, source or "", fails(i, text)) for i, text, source, _ in rows]
    want, share = {}, Counter()
    for part in {p for _, p, _ in judged}:
        for order in permutations("ABCDE"):
            left = [(i, f) for i, p, f in judged if p == part]
            everyone = list(left)
            for step, name in enumerate(order, 1):
                gone, left = [i for i, f in left if name in f], [(i, f) for i, f in left if name not in f]
                share[part, name] += len(gone)
                want[part, "".join(order), step] = (
                    len(left), len(gone), sum(name in f for _, f in everyone) - len(gone), sum(f == {name} for _, f in everyone),
                    len(good & set(gone)), len(toxic & set(gone)))
    assert {(r.part, r.filter_order, r.step): tuple(r[3:9]) for r in got} == want
    assert all(r.shapley == share[r.part, r.filter_order[r.step - 1]] for r in got)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert group_join.join_similar(docs).count() == 0
    assert filter_audit.audit_filters(docs, labels).count() == 0
    assert spelling.variant_forms(spelling.count_words(spelling.letter_runs(docs))).count() == 0
