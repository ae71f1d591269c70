"""The dataset manifest and phrase mining against brute force, and toxicity on held-out texts.

All texts and labels in this file are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from subscope.llm.collocations import collocations, frequent_phrases
from subscope.llm.merkle import build_manifest, check_members, fold
from subscope.llm.toxicity import find_toxicity, fit_toxicity, segments

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, tree string, level string, n long, word string"


def make_docs(spark, rows):
    """Rows of (doc_id, text, lang, source), with columns whose names clash with the operators' own."""
    return spark.createDataFrame([(*r, None if r[1] is None else len(r[1]), "t", "l", 1, "w") for r in rows], SCHEMA)


# ---------------------------------------------------------------- manifest

def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """Root and, per leaf, the siblings level by level, from the definition."""
    siblings, places, level = [""] * len(leaves), list(range(len(leaves))), leaves
    while len(level) > 1:
        for i, p in enumerate(places):
            run = p // 3 * 3
            siblings[i] += "".join(level[k] for k in range(run, min(run + 3, len(level))) if k != p)
        level = [hashed(*level[k:k + 3]) for k in range(0, len(level), 3)]
        places = [p // 3 for p in places]
    return level[0], siblings


def leaf(row):
    return hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 3, "é": 4, "b": 10}, {"": 2, "big": 2400, None: 1}])
def test_manifest_equals_its_definition(spark, sizes):
    rows, i = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            i += 7
            rows.append((i, None if i % 5 == 0 else "ü\n" * (i % 3), "en", source))
    random.Random(3).shuffle(rows)
    changed = F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    manifest = build_manifest(make_docs(spark, rows), changed)
    found = {r.doc_id: r for r in check_members(manifest).collect()}
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted(r for r in rows if r[3] == s) for s in order}
    trees = {s: tree([leaf((d, s, lang, None if t is None else len(t), t)) for d, t, lang, _ in members[s]]) for s in order}
    root, above = tree([trees[s][0] for s in order])
    assert len(found) == len(rows) and manifest.root == root
    for s, upper in zip(order, above, strict=True):
        for (doc_id, text, _, _), own in zip(members[s], trees[s][1], strict=True):
            row = found[doc_id]
            assert (row.subroot, row.root, row.proof.translate({58: None, 59: None})) == (trees[s][0], root, own + upper)
            assert row.verified == (doc_id % 2 == 1 or "\n" not in (text or "")) == (row.folded_root == root)
            assert fold(row.leaf, row.proof) == root
    nodes = manifest.nodes().where("tree = 'sbig'").groupBy("level").count()
    assert {r.level: r["count"] for r in nodes.collect()} == (
        {0: 2400, 1: 800, 2: 267, 3: 89, 4: 30, 5: 10, 6: 4, 7: 2, 8: 1} if "big" in sizes else {})


def test_manifest_of_odd_tables(spark):
    docs = make_docs(spark, [(1, "a", None, None), (1, "a", None, None), (None, None, None, "s")])
    found = check_members(build_manifest(docs)).collect()
    assert sorted((r.doc_id or 0, r.verified) for r in found) == [(0, True), (1, True), (1, True)]
    assert check_members(build_manifest(docs.limit(0))).count() == 0


# ---------------------------------------------------------------- phrases

def occurrences(rows):
    counts = defaultdict(Counter)
    for _, text, lang, _ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered):
            found = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"][""] += len(found)
            for k in range(1, 5):
                counts[lang or "und"].update(" ".join(found[i:i + k]) for i in range(len(found) - k + 1))
    return counts


def best_phrases(counts, least, top):
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if a >= least and " " in p}
        rows = []
        for phrase, a in frequent.items():
            if any(f" {phrase} " in f" {p} " and p != phrase and 100 * b >= 80 * a for p, b in frequent.items()):
                continue
            found = phrase.split(" ")
            parts = [(count[" ".join(found[:k])], count[" ".join(found[k:])]) for k in range(1, len(found))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(parts))
            rows.append((-score, -a, phrase.encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, count[""], -score


@pytest.mark.parametrize("one_in", [1, 4, 1000])
def test_phrases_equal_brute_force_whatever_the_sample(spark, one_in):
    draw = random.Random(one_in)
    vocabulary = [*"abcdefgh", "É", "x\xa0y", "\x1c"]
    rows = [(i, " ".join(draw.choice(vocabulary[:4 + i % 8]) + draw.choice(["", "", "", ",", ".\n", "\t "])
                         for _ in range(draw.randrange(0, 60))), draw.choice(["en", "de", None, "und"]), "s") for i in range(150)]
    # One text that repeats a phrase found nowhere else, which a sample misses.
    rows += [(900, "Rare Word here " * 40, "en", "s"), (901, None, "en", "s"), (902, "", None, None), (903, " \n.", "en", "s")]
    counts = occurrences(rows)
    docs = make_docs(spark, rows)
    found = {(r.lang, r.phrase, r.n) for r in frequent_phrases(docs, 12, one_in=one_in).collect()}
    assert found == {(lang, p, n) for lang, c in counts.items() for p, n in c.items() if n >= 12 or (p == "" and n)}
    ranked = [tuple(r) for r in collocations(docs, 12, top=25, one_in=one_in).collect()]
    assert sorted(ranked) == sorted(best_phrases(counts, 12, 25))
    assert collocations(docs.limit(0)).count() == 0


# ---------------------------------------------------------------- toxicity

def test_segments_are_the_maximal_ones():
    draw = random.Random(5)
    for _ in range(300):
        scores = [draw.choice([-0.5, -0.5, -0.5, 0.3, 0.7, 2.0]) for _ in range(draw.randrange(0, 25))]
        left = [(0, len(scores))]
        wanted = []
        while left:  # the best stretch first, then the same on both of its sides
            low, high = left.pop()
            best = max(((round(sum(scores[a:b]), 6), a - b, a, b) for a in range(low, high) for b in range(a + 1, high + 1)),
                       default=(0, 0, 0, 0))
            if best[0] > 0:
                wanted.append((best[0], best[2], best[3]))
                left += [(low, best[2]), (best[3], high)]
        found = segments([(i, s) for i, s in enumerate(scores) if s > 0])
        assert sorted(round(s, 6) for _, _, s in found) == sorted(w[0] for w in wanted)
        assert all(abs(sum(scores[a:b]) - s) < 1e-6 for a, b, s in found)


def test_toxic_texts_are_told_apart_with_their_passages(spark):
    draw = random.Random(8)

    def text(toxic):
        found = [f"w{draw.randrange(400)}".translate(str.maketrans("0123456789", "abcdefghij")) for _ in range(80)]
        for k in range(6 if toxic else 0):
            found[30 + 3 * k] = "blark" + draw.choice(["", "o", "ing", "ers", "ed", "est"])
        return " ".join(found)

    rows = [(i, text(i % 4 == 0), "en", "s") for i in range(600)] + [(900, None, None, None), (901, "", "", ""), (902, "1 2", "", "")]
    docs = make_docs(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 4 == 0), "x") for i in range(600)] + [(900, 1, "x"), (901, None, "x"), (5000, 1, "x")],
                                   "doc_id long, toxic int, text string")
    found = {r.doc_id: r for r in find_toxicity(docs, fit_toxicity(docs, labels, F.col("doc_id") % 3 != 1)).collect()}
    assert len(found) == len(rows)
    held_out = [found[i] for i in range(1, 600, 3)]
    assert sum((r.score >= 0.7) == (r.doc_id % 4 == 0) for r in held_out) >= 0.98 * len(held_out)
    assert [(p.start, p.end) for p in found[4].passages] == [(30, 46)]
    assert all(found[i].score < 0.5 and not found[i].passages for i in (900, 901, 902))
    unlabelled = find_toxicity(docs, fit_toxicity(docs, labels.limit(0), F.lit(True)))
    assert unlabelled.where("score < 0.7").count() == len(rows) and find_toxicity(docs.limit(0), fit_toxicity(docs, labels, F.lit(True))).count() == 0
