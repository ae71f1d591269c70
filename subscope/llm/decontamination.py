"""Finds documents that hold passages of a benchmark, edited copies included.

1. Seeds are runs of three words of a benchmark item.  How many documents hold
   each is counted over the whole corpus; a rare seed says more than a common one.
2. In a second scan, seeds that agree on where an item would begin add up their
   weight.  Enough weight makes a candidate, so neither a common phrase alone
   does, nor is a passage missed that has been copied many times.
3. Smith-Waterman alignment of the words scores each candidate.

The benchmark is read in blocks of bounded size, each sent to the tasks; the
documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from subscope.llm.frames import map_rows, written
from subscope.llm.words import gram_hashes, word_hashes

SEED_WORDS = 3
# A block of the benchmark has about so many words at most.
BLOCK_WORDS = 1 << 20
# Bits of the seed hash that a first, cheap look-up uses.
_FILTER_BITS = 22


class Seeds:
    """The seeds of a block of benchmark items, and where they occur in them."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.items = items
        grams = [gram_hashes(words, SEED_WORDS) for _, words in items]
        every = np.concatenate([np.empty(0, np.uint64), *grams])
        owner = np.repeat(np.arange(len(items)), [len(g) for g in grams])
        offset = np.concatenate([np.empty(0, np.int64), *(np.arange(len(g)) for g in grams)])
        order = np.argsort(every, kind="stable")
        self.hashes, first = np.unique(every[order], return_index=True)
        self.owner, self.offset = owner[order], offset[order].astype(np.int64)
        self.bounds = np.append(first, len(every))
        self.weigh(np.ones(len(self.hashes)))
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def weigh(self, weights: np.ndarray) -> None:
        """Set the weight of each seed, and of the seeds that an item has in all."""
        self.weights = weights
        each = np.repeat(weights, np.diff(self.bounds))
        self.totals = np.bincount(self.owner, each, len(self.items))

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in a text where a seed begins, and which seed it is."""
        grams = gram_hashes(words, SEED_WORDS)
        at = np.flatnonzero(self.filter[grams >> np.uint64(64 - _FILTER_BITS)])
        seed = np.searchsorted(self.hashes, grams[at])
        seed[seed == len(self.hashes)] = 0
        real = self.hashes[seed] == grams[at] if len(at) else np.empty(0, bool)
        return at[real], seed[real]

    def candidates(self, words: np.ndarray, share: float) -> Iterator[tuple[int, int]]:
        """Items, each with a place where it may begin, with that share of their seeds' weight there.

        Where a text repeats an item's words, such places run on; they are then given
        at every half length of the item, so that alignments there leave none out.
        """
        at, seed = self.hits(words)
        if not len(at):
            return
        count = self.bounds[seed + 1] - self.bounds[seed]
        entry = np.repeat(self.bounds[seed], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        owner, begin = self.owner[entry], np.repeat(at, count) - self.offset[entry]
        weight = np.repeat(self.weights[seed], count)
        order = np.lexsort((begin, owner))
        owner, begin, weight = owner[order], begin[order], weight[order]
        # Insertions and deletions shift the place a little: near ones count together.
        new = np.append(True, (owner[1:] != owner[:-1]) | (begin[1:] - begin[:-1] > 8))
        starts = np.flatnonzero(new)
        enough = np.add.reduceat(weight, starts) >= share * self.totals[owner[starts]]
        ends = np.append(starts[1:], len(begin)) - 1
        for first, last in zip(starts[enough].tolist(), ends[enough].tolist(), strict=True):
            item = int(owner[first])
            for place in range(int(begin[first]), int(begin[last]) + 1, max(9, len(self.items[item][1]) // 2)):
                yield item, place


def align(text: np.ndarray, item: np.ndarray) -> tuple[int, int, int]:
    """Smith-Waterman over words: the best local score, and where it starts and ends in ``text``.

    An equal word scores 1; a replaced, missing or extra word costs 1.  A cell
    holds its score in the upper half of a number and, below it, where its
    alignment starts, so one maximum carries both.
    """
    one = 1 << 32
    places = np.arange(len(text) + 1, dtype=np.int64)
    fresh = one - 1 - places
    best, end = int(fresh[0]), 0
    row = fresh
    for word in item:
        step = np.where(text == word, one, -one)
        reached = np.maximum(row - one, fresh)
        reached[1:] = np.maximum(reached[1:], row[:-1] + step)
        # Extra words of the text: the best earlier cell, less its distance.
        row = np.maximum.accumulate(reached + places * one) - places * one
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best >> 32, one - 1 - (best & (one - 1)), end


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_similarity: float = 0.6,
               seed_share: float = 0.15) -> DataFrame:
    """Every benchmark item found in every document.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored.  Words are compared with A-Z
    lower-cased.  ``similarity`` is the alignment's score by the item's length: 1
    for a copy; each replaced, missing or extra word costs up to twice its share, so
    0.6 admits a copy with a fifth of its words replaced.  A seed weighs the
    logarithm of documents by documents with it, plus 0.1.  A place is aligned if it
    has ``seed_share`` of the weight of an item's seeds; a copy with a fifth of its
    words replaced at even distances, the worst case, keeps about a quarter.

    Returns ``doc_id``, ``item_id``, ``similarity``, ``start_word`` and
    ``end_word`` (exclusive), the best place for each pair.  Items of fewer than
    three words and null texts have no seeds and match nothing; a row without
    ``item_id`` is ignored.  Rows that repeat a ``doc_id`` are searched each.
    """
    spark = docs.sparkSession
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    schema = "doc_id long, item_id long, similarity double, start_word long, end_word long"
    found = None
    total = docs.count()
    for items in _blocks(benchmark):
        seeds = Seeds(items)
        shared = spark.sparkContext.broadcast(seeds)
        counts = _seed_counts(docs, shared).groupBy("seed").agg(F.sum("n").alias("n")).collect()
        seen = np.ones(len(seeds.hashes))
        for row in counts:
            seen[row.seed] = row.n
        seeds.weigh(np.log(max(total, 1) / np.minimum(seen, max(total, 1))) + 0.1)
        weighted = spark.sparkContext.broadcast(seeds)

        def make(weighted=weighted):
            seeds = weighted.value

            def one(doc_id, text):
                words = word_hashes(text)
                best: dict[int, tuple] = {}
                for k, begin in seeds.candidates(words, seed_share):
                    item_id, item = seeds.items[k]
                    low = max(0, begin - len(item) // 2 - 8)
                    high = begin + len(item) + len(item) // 2 + 16
                    score, start, end = align(words[low:high], item)
                    if score >= least_similarity * len(item):
                        best[item_id] = max(best.get(item_id, (0, 0, 0)), (score / len(item), -low - start, low + end))
                for item_id, (similarity, start, end) in best.items():
                    yield doc_id, item_id, similarity, -start, end
            return one

        part = map_rows(docs, make, schema)
        found = part if found is None else found.unionByName(part)
    return spark.createDataFrame([], schema) if found is None else found


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, np.ndarray]]]:
    """The benchmark's items with their word hashes, a bounded number of words at a time."""
    block, size = [], 0
    for row in benchmark.where("item_id is not null").selectExpr("cast(item_id as long) item_id", "text").toLocalIterator():
        words = word_hashes(row.text)
        if len(words) >= SEED_WORDS:
            block.append((row.item_id, words))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _seed_counts(docs: DataFrame, shared) -> DataFrame:
    """Per partition, the number of documents that hold each seed."""
    schema = _parse_datatype_string("seed long, n long")
    assert isinstance(schema, StructType)

    def run(batches):
        seeds = shared.value
        counts = np.zeros(len(seeds.hashes), np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts[np.unique(seeds.hits(word_hashes(text.as_py()))[1])] += 1
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(counts[found], pa.int64())],
                                         names=["seed", "n"])

    return docs.select("text").mapInArrow(run, schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents in which :func:`find_leaks` finds nothing, with all their columns.

    Rows without ``doc_id`` can't be told apart and stay.
    """
    leaks = written(find_leaks(docs, benchmark, **options).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)
