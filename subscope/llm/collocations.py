"""Phrase collocations by Toivonen's method: a sample proposes, full passes count exactly.

1. A sample of the documents is mined for its frequent phrases.  They are kept as
   bits of a table of fixed size, so they can be sent to every task however
   many there are; a bit set by another phrase only makes more phrases counted.
2. A full pass counts the proposed phrases and their negative border: phrases that
   were not proposed though both of their longest parts were.  Proposed ones are
   counted by their text, the border by hashes, as nearly all of it is rare.  Both
   travel packed, many in a row, which takes a fraction of the room.
3. Where a phrase of the border is frequent after all, the sample has failed, and
   longer phrases around it were not counted.  An expansion pass counts every
   phrase that holds such a failure.  Any frequent phrase that the first pass left
   out holds one, so this closes the search.

Phrases don't cross punctuation or line breaks.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from subscope.llm.frames import arrow_table, written
from subscope.llm.words import encoded_word_hashes, gram_hashes, scramble

BREAKS = b".,;:!?\n\v\f\r"
_BREAK = re.compile(b"[" + re.escape(BREAKS) + b"]")
# Lower-cases A-Z, and leaves one kind of space and one kind of break.
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + b"\t" + BREAKS, bytes(range(97, 123)) + b" " + b"\n" * len(BREAKS))
# Bytes of text that a task counts at a time, phrases that it keeps before it hands them
# on, and bytes of text per group of packed counts.
CHUNK = 4 << 20
KEPT = 250_000
SLICE = 32 << 20
# A table of phrases has 2 ** BITS bits.
BITS = 26
# Packed counts: of phrases by text, with their language, or of hashes, without.
_PACKED = pa.schema({"lang": pa.string(), "slice": pa.int32(), "codes": pa.binary(), "counts": pa.binary()})
_PHRASES = pa.schema({"lang": pa.string(), "phrase": pa.string(), "n": pa.int64()})


@dataclass
class Chunk:
    """Some texts as one run of words: where they stand, their hashes, pieces and languages."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    piece: np.ndarray
    text: np.ndarray
    languages: list[str]

    @classmethod
    def of(cls, texts: list[bytes], languages: list[str]) -> Chunk:
        data = b"\n".join(texts).translate(_PLAIN)
        letters = np.frombuffer(data, np.uint8)
        word = np.zeros(len(letters) + 2, np.int8)
        word[1:-1] = (letters != 32) & (letters != 10)
        edges = np.flatnonzero(np.diff(word))
        starts, ends = edges[::2], edges[1::2]
        text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right")
        seeds = {lang: encoded_word_hashes(b"x" + lang.encode().hex().encode())[0] for lang in set(languages)}
        hashes = scramble(encoded_word_hashes(data) + np.array([seeds[lang] for lang in languages], np.uint64)[text])
        return cls(data, starts, ends, hashes, np.cumsum(letters == 10, dtype=np.int32)[starts], text, languages)

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash for every run of ``size`` words, and whether it lies within a piece."""
        if size == 1:
            return self.hashes, np.ones(len(self.hashes), bool)
        last = max(0, len(self.hashes) - size + 1)
        return gram_hashes(self.hashes, size), self.piece[:last] == self.piece[size - 1:]

    def phrase(self, start: int, size: int) -> bytes:
        return b" ".join(self.data[self.starts[start]:self.ends[start + size - 1]].split())


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    """Chunks of about ``CHUNK`` bytes.  Longer texts are cut, at a break between two pieces."""
    texts: list[bytes] = []
    languages: list[str] = []
    size = 0
    for batch in (whole.slice(k, 256) for whole in batches for k in range(0, whole.num_rows, 256)):
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
            start = 0
            while start < len(text):
                cut = _BREAK.search(text, start + CHUNK) if len(text) - start > CHUNK else None
                end = cut.end() if cut else len(text)
                texts.append(text[start:end])
                languages.append(lang)
                size, start = size + end - start, end
                if size >= CHUNK:
                    yield Chunk.of(texts, languages)
                    texts, languages, size = [], [], 0
    if texts:
        yield Chunk.of(texts, languages)


def _in(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which phrases have their bit set."""
    place = hashes >> np.uint64(64 - BITS)
    return (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class Phrases(defaultdict[str, Counter[bytes]]):
    """Counts by language and text that a task has not handed on yet."""

    def __init__(self):
        super().__init__(Counter)

    def add(self, chunk: Chunk, size: int, hashes: np.ndarray, chosen: np.ndarray) -> None:
        """Count the chosen phrases of ``size`` words."""
        places = np.flatnonzero(chosen)
        _, first, counts = np.unique(hashes[places], return_index=True, return_counts=True)
        first = places[first]
        for start, text, n in zip(first.tolist(), chunk.text[first].tolist(), counts.tolist(), strict=True):
            self[chunk.languages[text]][chunk.phrase(start, size)] += n

    def packed(self, slices: int) -> list[pa.RecordBatch]:
        """All counts, as compressed lines per language and slice, and forget them."""
        rows = []
        for lang, counts in self.items():
            lines = defaultdict(list)
            for phrase in sorted(counts):
                lines[zlib.crc32(phrase) % slices].append(b"%b\t%d" % (phrase, counts[phrase]))
            rows += [(lang, k, zlib.compress(b"\n".join(part), 1), None) for k, part in lines.items()]
        self.clear()
        return arrow_table(rows, _PACKED).to_batches()


def _by_hash(hashes: np.ndarray, slices: int) -> pa.RecordBatch:
    """Packed counts: of each hash the first bits name the slice, the next 32 are kept."""
    codes, counts = np.unique(hashes, return_counts=True)
    bits = slices.bit_length() - 1
    own = (codes >> np.uint64(32) >> np.uint64(32 - bits)).astype(np.int64)
    kept = (codes << np.uint64(bits) >> np.uint64(32)).astype("<u4")
    counts = np.minimum(counts, 255).astype(np.uint8)
    used = np.unique(own)
    parts = list(zip(np.searchsorted(own, used).tolist(), np.searchsorted(own, used, "right").tolist(), strict=True))
    return pa.RecordBatch.from_arrays(
        [pa.nulls(len(used), pa.string()), pa.array(used, pa.int32()),
         pa.array([kept[a:b].tobytes() for a, b in parts], pa.binary()),
         pa.array([counts[a:b].tobytes() for a, b in parts], pa.binary())], schema=_PACKED)


def _frequent(counted: DataFrame, slices: int, least: int) -> np.ndarray:
    """The table of the phrases whose packed counts add up to ``least`` or more."""
    bits = slices.bit_length() - 1
    width = max(1, (1 << BITS - 3) // slices)

    def add_up(group: pa.Table) -> pa.Table:
        codes = np.concatenate([np.frombuffer(b, "<u4") for b in group.column("codes").to_pylist()])
        counts = np.concatenate([np.frombuffer(b, np.uint8) for b in group.column("counts").to_pylist()])
        order = np.argsort(codes)
        codes = codes[order]
        new = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
        found = codes[new[np.add.reduceat(counts[order], new, dtype=np.int64) >= least]]
        table = np.zeros(width, np.uint8)
        place = found >> np.uint32(32 - (BITS - bits))
        np.bitwise_or.at(table, place >> 3, np.left_shift(1, place & 7).astype(np.uint8))
        return pa.table({"slice": group.column("slice")[:1], "bits": pa.array([table.tobytes()], pa.binary())}
                        if len(found) else {"slice": pa.array([], pa.int32()), "bits": pa.array([], pa.binary())})

    table = np.zeros(1 << BITS - 3, np.uint8)
    # At most as many bytes as the table has, whatever the corpus.
    for row in (counted.where("lang is null").select("slice", "codes", "counts").groupBy("slice")
                .applyInArrow(add_up, "slice int, bits binary").toLocalIterator()):
        table[row["slice"] * width:(row["slice"] + 1) * width] = np.frombuffer(row.bits, np.uint8)
    return table


def _sums(counted: DataFrame, least: int) -> DataFrame:
    """The phrases whose counts by text add up to ``least`` or more, and the totals of the languages."""
    def add_up(group: pa.Table) -> pa.Table:
        lang, counts = group.column("lang")[0].as_py(), Counter()
        for packed in group.column("codes").to_pylist():
            for line in zlib.decompress(packed).split(b"\n"):
                phrase, n = line.split(b"\t")
                counts[phrase] += int(n)
        return arrow_table([(lang, p.decode(), n) for p, n in counts.items() if n >= least or not p], _PHRASES)

    return counted.where("lang is not null").groupBy("lang", "slice").applyInArrow(add_up, from_arrow_schema(_PHRASES))


def _counted(texts: DataFrame, slices: int, count: Callable[[Chunk, Phrases], np.ndarray | None]) -> DataFrame:
    """Packed counts of a pass: ``count`` adds phrases to those given and returns the hashes to be counted."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = Phrases()
        for chunk in _chunks(batches):
            if len(chunk.hashes):
                hashes = count(chunk, phrases)
                if hashes is not None:
                    yield _by_hash(hashes, slices)
                if sum(map(len, phrases.values())) > KEPT:
                    yield from phrases.packed(slices)
        yield from phrases.packed(slices)

    return texts.mapInArrow(run, from_arrow_schema(_PACKED))


def _proposed(sample: DataFrame, longest: int, least: int, slices: int) -> np.ndarray:
    """The table of the phrases that occur ``least`` times in the sample, level by level."""
    table = np.zeros(1 << BITS - 3, np.uint8)
    for size in range(1, longest + 1):
        known = sample.sparkSession.sparkContext.broadcast(table)

        def count(chunk: Chunk, _: Phrases) -> np.ndarray:
            hashes, chosen = chunk.grams(size)
            if size > 1:
                parts = _in(known.value, chunk.grams(size - 1)[0])
                chosen = chosen & parts[:-1] & parts[1:]
            return hashes[chosen]

        table = table | _frequent(_counted(sample, slices, count), slices, least)
    return table


def frequent_phrases(docs: DataFrame, least: int = 30, longest: int = 4, one_in: int = 4) -> DataFrame:
    """Every phrase of 1 to ``longest`` words that occurs ``least`` times in its language.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; other columns are ignored.  A-Z are
    lower-cased, null languages count as ``und``, and null, empty and blank texts
    hold no words.  Repeated rows count each time.  One document in ``one_in`` is
    in the sample, by a hash of its id; the result doesn't depend on it.

    Returns ``lang``, ``phrase`` (its words joined by spaces) and ``n``, the exact
    number of its occurrences, overlapping ones included.  The phrase "" has the
    number of all words of the language.
    """
    texts = docs.where("text is not null").select(
        F.coalesce("lang", F.lit("und")).alias("lang"), "text", F.pmod(F.xxhash64("doc_id"), F.lit(one_in)).alias("part"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    slices = 1 << min(BITS - 3, (size // SLICE).bit_length())
    context = docs.sparkSession.sparkContext
    # Half of what is expected of a phrase at the limit, so that few are missed.
    proposed = context.broadcast(_proposed(texts.where("part = 0").select("lang", "text"), longest,
                                           max(1, least // (2 * one_in)), slices))
    texts = texts.select("lang", "text")

    def levels(chunk: Chunk) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Per length: hashes, which lie in a piece, which the first pass counts, and which of these by text."""
        parts = None
        for k in range(1, longest + 1):
            hashes, whole = chunk.grams(k)
            known = _in(proposed.value, hashes) & whole
            counted = whole if parts is None else whole & parts[:-1] & parts[1:]
            yield k, hashes, whole, counted, counted & known
            parts = known

    def first_pass(chunk: Chunk, phrases: Phrases) -> np.ndarray:
        for lang, n in Counter(map(chunk.languages.__getitem__, chunk.text.tolist())).items():
            phrases[lang][b""] += n
        border = []
        for k, hashes, _, counted, by_text in levels(chunk):
            phrases.add(chunk, k, hashes, by_text)
            border.append(hashes[counted & ~by_text])
        return np.concatenate(border)

    counted = written(_counted(texts, slices, first_pass), "phrases")
    found = _sums(counted, least)
    table = _frequent(counted, slices, least)
    if table.any():
        failed = context.broadcast(table)

        def expansion(chunk: Chunk, phrases: Phrases) -> None:
            within = None
            for k, hashes, whole, counted, by_text in levels(chunk):
                held = counted & ~by_text & _in(failed.value, hashes)
                if within is not None:
                    held |= whole & (within[:-1] | within[1:])
                phrases.add(chunk, k, hashes, held & ~by_text)
                within = held

        found = found.unionByName(_sums(_counted(texts, slices, expansion), least))
    return found


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, top: int = 2000,
                 covered_percent: int = 80, **options) -> DataFrame:
    """The phrases of each language whose words belong together most.

    Takes ``docs`` and further options as :func:`frequent_phrases`.  A phrase of two or
    more words that occurs ``a`` times is cut into two parts, which occur ``l`` and ``r``
    times; ``score`` is 2,000,000 a / (l + r), rounded down, for its worst cut (the
    earliest of equal ones).  Phrases are left out if a longer frequent one holds
    them in ``covered_percent`` of their occurrences.

    Returns the first ``top`` phrases per language by score, then count, then text:
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (the words of the language) and
    ``score``.  Without frequent phrases there are no rows.
    """
    counts = written(frequent_phrases(docs, least, longest, **options), "phrase-counts")
    words = F.split("phrase", " ")
    phrases = counts.where("instr(phrase, ' ') > 0").select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))
    part = "array_join(slice(words, {0}, {1}), ' ')"
    cuts = (phrases.select("*", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
            .select("lang", "phrase", "a", "k", F.expr(part.format("1", "k")).alias("left"),
                    F.expr(part.format("k + 1", "size(words) - k")).alias("right")))
    exact = "cast({0} as decimal(20,0))"
    scored = (cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"])
              .join(counts.toDF("lang", "right", "r"), ["lang", "right"])
              .withColumn("score", F.expr(f"{exact.format('a')} * 2000000 div ({exact.format('l')} + {exact.format('r')})"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = (phrases.where("size(words) > 2")
             .select("lang", "a", "words", F.explode(F.expr("sequence(2, size(words) - 1)")).alias("size"))
             .select("lang", "a", "words", "size", F.explode(F.expr("sequence(1, size(words) - size + 1)")).alias("start"))
             .groupBy("lang", F.expr(part.format("start", "size")).alias("phrase")).agg(F.max("a").alias("longer")))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(
        f"longer is null or {exact.format('longer')} * 100 < {exact.format('a')} * {covered_percent}")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = counts.where("phrase = ''").select("lang", "n")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n",
                    F.col("cut.score").cast("long").alias("score")))
