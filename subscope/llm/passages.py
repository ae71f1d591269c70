"""Passages that repeat across documents, wherever they stand in a text, edited copies included.

1. Texts that are equal as a whole are grouped first, by one digest; one of each
   group goes on.
2. A paragraph is any stretch of 24 words, wherever it begins, as copies often stand
   in the middle of a line.  Its MinHash band has a single value, the smallest hash
   of its runs of eight words, which gives the highest recall.  Neighbouring
   paragraphs mostly have the same value, which is written once.  Two passages of 50 words or
   more at 80 percent similarity always have an equal paragraph, so they collide.
3. Paragraphs that collide are compared with the first of their bucket: the passage is
   extended to both sides, over edits, and its similarity is the exact Jaccard
   similarity of the whole aligned stretch.
4. What is unlike the first of its bucket goes into new buckets by more of the words
   around it, twice.  An earlier text with the same phrase thus hides no copies.
5. Links between paragraphs form components, and all but the first copy are removed.

Texts are compared in blocks with a margin, so that no task holds more of a long one.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.llm.components import connected_components
from subscope.llm.frames import map_rows, marks, written
from subscope.llm.words import gram_hashes, scramble, word_hashes

SEED = 8
NEIGHBOURS = 17
LEAST = 30
SHINGLE = 5
# Words of a block, words added at both of its ends, words sent with a seed at both
# of its sides, and the longest edit that is bridged.
BLOCK = 512
MARGIN = 128
AROUND = 80
GAP = 32
# Stretches around a seed (from, to) that make its next keys.  One of the first two lies in
# any equal run of 24 words with the seed, one of the others in any of 50 words.
WIDER = [((0, 16), (-8, 8)), ((0, LEAST), (9 - LEAST, 9))]


def seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The band values of all paragraphs of a text: where they stand, and their keys."""
    if len(words) < LEAST:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    grams = gram_hashes(words, SEED)
    near = np.lib.stride_tricks.sliding_window_view(grams, NEIGHBOURS)
    starts = np.unique(near.argmin(axis=1) + np.arange(len(near)))
    keys = grams[starts]
    # Where a text repeats a word or line over and over, the first of equal neighbours will do.
    new = np.append(True, (keys[1:] != keys[:-1]) | (np.diff(starts) >= NEIGHBOURS))
    return starts[new], keys[new]


def wider_keys(words: np.ndarray, start: int, level: int) -> list[int]:
    """Keys of a seed by the words around it; none where the text ends before."""
    return [int.from_bytes(blake2b(words[start + low:start + high].tobytes(), digest_size=8, salt=bytes([level, k])).digest(),
                           "little", signed=True)
            for k, (low, high) in enumerate(WIDER[level]) if start + low >= 0 and start + high <= len(words)]


def _runs(a: np.ndarray, b: np.ndarray, i: int, j: int) -> list[tuple[int, int, int]]:
    """Equal runs (place in a, place in b, length) from i and j on, over edits of up to GAP words."""
    x, y, found = a.tobytes(), b.tobytes(), []
    while True:
        size = min(len(a) - i, len(b) - j)
        differ = a[i:i + size] != b[j:j + size]
        length = int(differ.argmax()) if differ.any() else size
        found.append((i, j, length))
        i, j = i + length, j + length
        ahead: dict[bytes, int] = {}
        for k in range(min(GAP + 1, len(b) - j - SHINGLE + 1)):
            ahead.setdefault(y[2 * (j + k):2 * (j + k + SHINGLE)], k)
        steps = [(k + ahead[g], k) for k in range(min(GAP + 1, len(a) - i - SHINGLE + 1))
                 if (g := x[2 * (i + k):2 * (i + k + SHINGLE)]) in ahead]
        if not steps:
            return found
        both, k = min(steps)
        i, j = i + k, j + both - k


def common_passages(a: np.ndarray, b: np.ndarray, places: list[tuple[int, int]],
                    percent: int) -> Iterator[tuple[int, int, int, int, list[tuple[int, int]]]]:
    """Similar passages of two texts around common seeds: start and end in each, and their seeds.

    The similarity is the share of common shingles in all shingles of the two passages.
    """
    walked: list[tuple[int, int, int]] = []
    for i, j in places:
        if any(i - p == j - q and p <= i < p + n for p, q, n in walked):
            continue
        # Rows that repeat an id may bring another text's words.
        if max(i + SEED - len(a), j + SEED - len(b)) > 0 or (a[i:i + SEED] != b[j:j + SEED]).any():
            continue
        right = _runs(a, b, i, j)
        left = [(i + 1 - p - n, j + 1 - q - n, n) for p, q, n in _runs(a[i::-1], b[j::-1], 0, 0)]
        middle = (*left[0][:2], left[0][2] + right[0][2] - 1)
        runs = [*reversed(left[1:]), middle, *right[1:]]
        own, best = len(left) - 1, None
        common = np.cumsum([0, *(max(0, n - SHINGLE + 1) for _, _, n in runs)]).tolist()
        for first in range(own + 1):
            for last in range(len(runs) - 1, own - 1, -1):
                (p, q, _), (r, s, n) = runs[first], runs[last]
                sizes, both = (r + n - p, s + n - q), common[last + 1] - common[first]
                if best and sum(sizes) <= best[0]:
                    break
                if min(sizes) >= LEAST and 100 * both >= percent * (sum(sizes) - 2 * (SHINGLE - 1) - both):
                    best = sum(sizes), first, last
        if best is None:
            walked.append(middle)
            continue
        inside = runs[best[1]:best[2] + 1]
        walked += inside
        (p, q, _), (r, s, n) = inside[0], inside[-1]
        yield p, r + n, q, s + n, [(x, y) for x, y in places
                                   if any(x - u == y - v and u <= x < u + m for u, v, m in inside)]


def _stretches(found: list[tuple[int, int, int]]) -> list[list[int]]:
    """Overlapping stretches (start, end, component) joined, each with its first component."""
    joined: list[list[int]] = []
    for start, end, component in sorted(found):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([start, end, component])
    return joined


def repeated_passages(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Every passage that occurs in several documents.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words are
    compared with A-Z lower-cased.  Returns a row for each repeated stretch:
    ``doc_id``, ``start_word``, ``end_word`` (exclusive), ``component_id`` of the
    passage it begins with, and ``removed``: whether an earlier document, by
    ``doc_id``, has it too.  Passages of fewer than 30 words are never
    reported, those of 50 or more always if copied exactly.  Null texts and rows
    without ``doc_id`` have none; rows that repeat a ``doc_id`` count as one document.
    """
    named = docs.where("doc_id is not null and text is not null").selectExpr(
        "cast(doc_id as long) doc_id", "text", "md5(cast(text as binary)) digest")
    digests = written(named.select("doc_id", "digest"), "digests")
    groups = written(digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")), "groups")
    several = groups.where("first_id < last_id").select("digest", "first_id")
    copies = digests.join(several, "digest").distinct()
    firsts = docs.sparkSession.sparkContext.broadcast(marks(groups, "first_id"))
    grouped = docs.sparkSession.sparkContext.broadcast(marks(several, "first_id"))

    def cut():
        first, in_group = firsts.value, grouped.value

        def one(doc_id, text, digest):
            # The marks may let a copy pass; it is then found once more.
            if doc_id not in first:
                return
            words = word_hashes(text)
            starts, keys = seeds(words)
            body, block = (words >> np.uint64(48)).astype("<u2"), starts // BLOCK
            for k in np.unique(np.append(block, 0)).tolist() if len(words) >= LEAST else ():
                own = block == k
                yield (doc_id, k, body[max(0, k * BLOCK - MARGIN):(k + 1) * BLOCK + MARGIN].tobytes(),
                       starts[own].astype(np.int32), keys[own].view(np.int64),
                       *((len(words), digest) if k == 0 and doc_id in in_group else (None, None)))
        return one

    blocks = written(map_rows(
        named, cut, "doc_id long, block int, words binary, starts array<int>, keys array<long>, whole int, digest string"),
        "blocks")
    bodies = blocks.select("doc_id", "block", "words")
    places = blocks.select("doc_id", F.explode(F.arrays_zip("starts", "keys")).alias("seed")).select(
        "doc_id", F.col("seed.starts").alias("start"), F.col("seed.keys").alias("key"))
    compared = _compare_buckets(places, bodies, percent, 0)
    every = compared
    for level in range(1, len(WIDER) + 1):
        still = compared.where("end is null").select("doc_id", "start", F.explode("a").alias("key")).distinct()
        compared = _compare_buckets(still, bodies, percent, level)
        every = every.unionByName(compared)
    every = every.where("end is not null")

    links = written(every.select(F.explode(F.arrays_zip("a", "b")).alias("link")).select("link.*").distinct(), "links")
    components = connected_components(links).withColumnRenamed("id", "place")
    passages = every.select("doc_id", "start", "end", "removed", "place").distinct().join(components, "place").drop("place")
    # Copies of whole texts: the component is named by the first document's beginning.
    lengths = written(blocks.where("whole is not null").groupBy("digest").agg(F.max("whole").alias("end")), "lengths")
    wholes = copies.join(lengths, "digest").select(
        "doc_id", F.lit(0).alias("start"), "end", (F.col("doc_id") > F.col("first_id")).alias("removed"),
        F.xxhash64("digest").alias("component"))
    found = (passages.unionByName(wholes)
             .groupBy("doc_id").agg(F.collect_set(F.struct("start", "end", "component", "removed")).alias("found"))
             .select("doc_id", "found.start", "found.end", "found.component", "found.removed"))

    def merge():
        def one(doc_id, starts, ends, components, removed):
            every = list(zip(starts, ends, components, removed, strict=True))
            copies = _stretches([x[:3] for x in every if x[3]])
            for start, end, component in copies:
                yield doc_id, start, end, component, True
            # What earlier documents have is left out of the stretches that occur here first.
            for start, end, component in _stretches([x[:3] for x in every if not x[3]]):
                for low, high, _ in [*(c for c in copies if c[0] < end and c[1] > start), (end, end, 0)]:
                    if low - start >= LEAST:
                        yield doc_id, start, low, component, False
                    start = max(start, high)
        return one

    return map_rows(found, merge, "doc_id long, start_word long, end_word long, component_id long, removed boolean")


def _compare_buckets(places: DataFrame, bodies: DataFrame, percent: int, level: int) -> DataFrame:
    """Compare the seeds of every bucket (doc_id, start, key) with the bucket's first one.

    Returns the similar passages of both texts, with the linked places a and b.
    Rows without an ``end`` are seeds unlike the first one; their ``a`` holds the next keys.
    """
    # Written, as adaptive execution splits a hot key only between two plain inputs.
    first = written(places.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
                    .where("first_id < last_id").select("key", "first_id"), "first-of-key")
    shared = written(places.join(first, "key"), "buckets")
    hubs = written(shared.where("doc_id = first_id").groupBy("key").agg(F.min("start").alias("first_start")), "hubs")
    pairs = written(
        shared.join(hubs, "key").where("doc_id > first_id or start > first_start")
        .groupBy("doc_id", F.expr(f"start div {BLOCK}").cast("int").alias("block"),
                 "first_id", F.expr(f"first_start div {BLOCK}").cast("int").alias("first_block"))
        .agg(F.array_sort(F.collect_set(F.struct("start", "first_start"))).alias("seeds"))
        .select("doc_id", "block", "first_id", "first_block", "seeds.start", "seeds.first_start"), "pairs")

    def compare():
        def place(doc_id, starts):
            return scramble(scramble(np.array([doc_id], np.int64).view(np.uint64)) + np.array(starts, np.uint64)).view(np.int64)

        def one(doc_id, first_id, starts, first_starts, low, first_low, words, first_words):
            own, other = np.frombuffer(words, "<u2"), np.frombuffer(first_words, "<u2")
            shared = [(i - low, j - first_low) for i, j in zip(starts, first_starts, strict=True)]
            alike: set[int] = set()
            for p, r, q, s, inside in common_passages(own, other, shared, percent) if doc_id != first_id else ():
                a = place(doc_id, [low + i for i, _ in inside])
                b = place(first_id, [first_low + j for _, j in inside])
                alike.update(i for i, _ in inside)
                yield doc_id, low + p, low + r, True, int(a[0]), a, b
                yield first_id, first_low + q, first_low + s, False, int(b[0]), a[:0], b[:0]
            if level < len(WIDER):
                for i in {i for i, _ in shared} - alike:
                    yield doc_id, low + i, None, None, None, wider_keys(own, i, level), []
        return one

    def near(start: str, block: str, words: str) -> list[str]:
        """Where the words around the seeds begin, and these words, two bytes each."""
        begin = f"greatest(0, {block} * {BLOCK} - {MARGIN})"
        low = f"greatest({begin}, array_min({start}) - {AROUND})"
        return [low, f"substring({words}, 2 * ({low} - {begin}) + 1, 2 * (array_max({start}) + {SEED + AROUND} - {low}))"]

    low, words = near("start", "block", "words")
    first_low, first_words = near("first_start", "first_block", "first_words")
    joined = (pairs.join(bodies, ["doc_id", "block"])
              .selectExpr("doc_id", "first_id", "first_block", "start", "first_start", f"{low} low", f"{words} words")
              .join(bodies.toDF("first_id", "first_block", "first_words"), ["first_id", "first_block"])
              .selectExpr("doc_id", "first_id", "start", "first_start", "low", f"{first_low} first_low", "words",
                          f"{first_words} first_words"))
    return written(map_rows(
        joined, compare, "doc_id long, start int, end int, removed boolean, place long, a array<long>, b array<long>"), "compared")
