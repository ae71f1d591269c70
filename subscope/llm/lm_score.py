"""Log-likelihood of whole documents under a recurrent model of their words.

The commonest words are units of the network themselves.  All others share a unit
with the words that end alike, and within it a word has its share of the corpus
count.  Word counts cover the whole training corpus and stay distributed: only the
commonest words and one total per unit are sent to the tasks, and the rest of the
words in each document is looked up by a join.

The network learns from every training text once, in the tasks that read them: each round
takes its share of the texts, however many there are.  After each round the parameters, whose
number is fixed, are averaged over the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from subscope.llm.frames import written
from subscope.llm.recurrent import UnitModel
from subscope.llm.words import encoded_words

# Words with a unit of their own, units by ending, and words whose counts tasks know.
OWN_UNITS = 1024
ENDINGS = 256
KNOWN_WORDS = 1 << 16
# Units that a task lays out for training at a time, and pieces in which parameters are averaged.
TRAINED_UNITS = 1 << 20
PIECES = 256
# The end of a text is a token too.
END = np.uint64(0)


def text_tokens(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of all texts' words and ends, the number of each one's ending, and where each text starts."""
    encoded = [(text or "").encode("utf-8", "surrogatepass").lower() for text in texts]
    data = b"\n".join(encoded)
    words, first, last = encoded_words(data)
    # The words before the end of each text, and the ends before it.
    counts = np.searchsorted(first, np.cumsum([len(text) + 1 for text in encoded]))
    ends = counts + np.arange(len(texts))
    within = np.ones(len(words) + len(texts), bool)
    within[ends] = False
    tokens, endings = np.full(len(within), END), np.zeros(len(within), np.int64)
    tokens[within] = words
    final = np.frombuffer(data + b" ", np.uint8)
    # A word of one byte has the same ending wherever it stands, also at the start of a line or text.
    before = np.where(last - first > 1, final[last - 2], np.uint8(32)).astype(np.uint32)
    endings[within] = (final[last - 1] * np.uint32(0x9E3779B1) + before * np.uint32(0x85EBCA6B)) >> np.uint32(24)
    return tokens, endings, np.append(0, ends[:-1] + 1)


def _texts(batches: Iterator[pa.RecordBatch], size: int = 1 << 20) -> Iterator[list[str | None]]:
    """The texts of the first column, some at a time: as many as have ``size`` characters together."""
    held: list[str | None] = []
    length = 0
    for rows in batches:
        for value in rows.column(0):
            held.append(value.as_py())
            length += len(held[-1] or "")
            if length >= size or len(held) >= 8192:
                yield held
                held, length = [], 0
    if held:
        yield held


@dataclass
class Lexicon:
    """Counts of the commonest words, sorted by hash, and totals of the shared units."""

    words: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    totals: np.ndarray
    tokens: int
    types: int

    def __post_init__(self):
        # Where the words with the same first bits start; hashes are spread evenly.
        self.starts = np.searchsorted(self.words, np.arange(1 << 18, dtype=np.uint64) << np.uint64(46))

    def look_up(self, words: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The unit of each word, and its count, -1 if it isn't among the commonest."""
        last = len(self.words) - 1
        at = np.minimum(self.starts[words >> np.uint64(46)], last)
        behind = np.flatnonzero(self.words[at] < words)
        while len(behind := behind[at[behind] < last]):
            at[behind] += 1
            behind = behind[self.words[at[behind]] < words[behind]]
        known = self.words[at] == words
        own = known & (self.units[at] >= 0)
        return (np.where(own, self.units[at], OWN_UNITS + endings),
                np.where(known, self.counts[at], -1))


def _count_words(docs: DataFrame) -> DataFrame:
    """The number of times each word occurs, with the number of its ending."""
    schema = _parse_datatype_string("word long, ending int, n long")
    assert isinstance(schema, StructType)

    def run(batches):
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def batch():
            if not held:
                return pa.RecordBatch.from_arrays([pa.array([], t) for t in (pa.int64(), pa.int32(), pa.int64())],
                                                  names=["word", "ending", "n"])
            words, endings = (np.concatenate(x) for x in zip(*held, strict=True))
            order = np.argsort(words)
            words = words[order]
            first = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
            return pa.RecordBatch.from_arrays(
                [pa.array(words[first].view(np.int64)), pa.array(endings[order[first]].astype(np.int32)),
                 pa.array(np.diff(np.append(first, len(words))), pa.int64())], names=["word", "ending", "n"])

        size = 0
        for texts in _texts(batches):
            held.append(text_tokens(texts)[:2])
            size += len(held[-1][0])
            if size > 1 << 22:
                yield batch()
                held, size = [], 0
        yield batch()

    return docs.select("text").mapInArrow(run, schema).groupBy("word", "ending").agg(F.sum("n").alias("n"))


def _read_lexicon(counts: DataFrame) -> Lexicon:
    top = counts.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).toPandas()
    words, n = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    # The end of a text is unit 0; the commonest other words follow.
    rank = np.cumsum(words != END)
    units = np.where(words == END, 0, np.where(rank < OWN_UNITS, rank, -1))
    totals = np.zeros(ENDINGS)
    tokens = types = 0
    for row in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect():
        totals[row.ending] = row.n + 0.5 * (row.types + 1)
        tokens, types = tokens + row.n, types + row.types
    own = units >= 0
    np.subtract.at(totals, top["ending"].to_numpy(np.int64)[own], n[own] + 0.5)
    order = np.argsort(words)
    return Lexicon(words[order], n[order], units[order], np.maximum(totals, 0.5), tokens, types)


def _train(model: UnitModel, learned: DataFrame, lexicon: Lexicon, rounds: int) -> None:
    """Fit the network to all texts, a share of them in each round."""
    context = learned.sparkSession.sparkContext
    words = context.broadcast(lexicon)
    for k in range(rounds):
        start = context.broadcast(model)
        rate = 0.01 * (1 - k / rounds)

        def learn(batches, start=start, rate=rate):
            lexicon, own = words.value, start.value.copy()

            def blocks():
                held, size = [], 0
                for texts in _texts(batches):
                    held.append(lexicon.look_up(*text_tokens(texts)[:2])[0])
                    size += len(held[-1])
                    if size >= TRAINED_UNITS:
                        yield held
                        held, size = [], 0
                if held:
                    yield held

            seen = own.train(blocks(), rate)
            pieces = np.array_split(own.flat(), PIECES) if seen else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(pieces)), pa.int32()), pa.array([seen] * len(pieces), pa.int64()),
                 pa.array([p.tobytes() for p in pieces], pa.binary())], names=["piece", "seen", "parameters"])

        def average(group: pa.Table) -> pa.Table:
            # In a fixed order, so that the sums are the same in every run.
            rows = sorted(zip(group.column("seen").to_pylist(), group.column("parameters").to_pylist(), strict=True))
            total = sum(seen * np.frombuffer(values, np.float32).astype(np.float64) for seen, values in rows)
            mean = total / sum(seen for seen, _ in rows)
            return pa.table({"piece": group.column("piece")[:1], "parameters": pa.array([mean.tobytes()], pa.binary())})

        share = learned.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(rounds)) == k)
        found = (share.select("text").mapInArrow(learn, "piece int, seen long, parameters binary")
                 .groupBy("piece").applyInArrow(average, "piece int, parameters binary").collect())
        if found:
            model.set_flat(np.concatenate([np.frombuffer(r.parameters) for r in sorted(found, key=lambda r: r.piece)]))


def score_documents(docs: DataFrame, training: Column, rounds: int = 4) -> DataFrame:
    """The log10 probability of every whole text, by the model and by word counts alone.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and every
    row gives one row.  ``training`` says which rows to learn from: all of their words
    are counted, and the network is fitted to all of their texts in ``rounds``
    rounds.  A null or empty text is one token, its end.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (smoothed word frequencies) and ``score``.
    """
    spark = docs.sparkSession
    learned = docs.where(F.coalesce(training, F.lit(False)))
    counts = written(_count_words(learned), "word-counts")
    lexicon = _read_lexicon(counts) if not counts.isEmpty() else Lexicon(
        np.array([END]), np.zeros(1, np.int64), np.zeros(1, np.int64), np.full(ENDINGS, 0.5), 0, 0)

    frequency = np.zeros(OWN_UNITS + ENDINGS)
    frequency[lexicon.units[lexicon.units >= 0]] = lexicon.counts[lexicon.units >= 0]
    frequency[OWN_UNITS:] = lexicon.totals
    model = UnitModel(frequency)
    _train(model, learned, lexicon, rounds)
    shared = spark.sparkContext.broadcast((lexicon, model))

    schema = _parse_datatype_string("row long, doc_id long, n_tokens long, n_known long, own double, "
                                    "others double, model double, rare array<long>")
    assert isinstance(schema, StructType)

    def run(batches):
        lexicon, model = shared.value
        names = [f.name for f in schema]

        def batch(rows):
            row, doc_id, texts = zip(*rows, strict=True)
            words, endings, starts = text_tokens(texts)
            units, counts = lexicon.look_up(words, endings)
            own, known = units < OWN_UNITS, counts > 0
            rare = ~known & (words != END)
            logs = np.log10(np.maximum(counts, 0) + 0.5)
            shared = np.log10(lexicon.totals)[np.where(own, 0, units - OWN_UNITS)]
            by_text = lambda values: np.add.reduceat(values, starts)
            scores = model.score(np.split(units, starts[1:])) - by_text(np.where(own, 0, shared))
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(by_text(rare.astype(np.int64)))), pa.int32()),
                                             pa.array(words[rare].view(np.int64)))
            return pa.RecordBatch.from_arrays(
                [pa.array(row, pa.int64()), pa.array(doc_id, pa.int64()), pa.array(np.diff(np.append(starts, len(words)))),
                 pa.array(by_text(known.astype(np.int64))), pa.array(by_text(np.where(own, logs, 0))),
                 pa.array(by_text(np.where(known & ~own, logs, 0))), pa.array(scores), lists], names=names)

        held, size = [], 0
        for rows in batches:
            for values in zip(*rows.columns, strict=True):
                held.append([v.as_py() for v in values])
                size += len(held[-1][2] or "")
                if size > 8 << 20 or len(held) >= 8192:
                    yield batch(held)
                    held, size = [], 0
        if held:
            yield batch(held)

    scanned = written(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                                  "text").mapInArrow(run, schema), "scores")
    rare = (scanned.select("row", F.explode("rare").alias("word"))
            .join(counts.select("word", "n"), "word", "left").groupBy("row")
            .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"), F.count("n").alias("rare_known")))
    every = lexicon.tokens + 0.5 * (lexicon.types + 1)
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    return scanned.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(lexicon.tokens).cast("long").alias("train_tokens"),
        (F.col("own") + F.col("others") + rare_logs - F.col("n_tokens") * float(np.log10(every))).alias("base_score"),
        (F.col("model") + F.col("others") + rare_logs).alias("score"))
