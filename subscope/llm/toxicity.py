"""Toxic passages by maximum-scoring segments.

Each word scores the log-odds of standing in a toxic rather than a clean text.  They
come from labelled texts under a Dirichlet prior, as far as chance can't explain them.  A
word too rare to judge goes by its longest beginning that isn't, which covers
inflections that training never saw.  Most words score a little below zero, so a linear scan finds every stretch whose sum can't be raised by making it longer or
shorter.  Extreme-value statistics say how often clean text of that length has
such stretches by chance, and together they give the probability that a text is toxic.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscope.llm.frames import map_rows, written
from subscope.llm.words import gram_hashes, word_hashes

_WORD = re.compile(r"[^\W\d_]+")
_BLOCK = 1 << 18
# Lengths of the beginnings by which words are compared, and the mark of a whole word.
BEGINNINGS = range(4, 9)
_WHOLE = "."
# Weight of the prior, in texts; the standard errors that chance is granted; what
# each word takes off the score of its passage; the least texts that judge a feature.
PRIOR = 10.0
ERRORS = 2.0
DRIFT = 0.5
LEAST_TEXTS = 6
# Chance per text at which a passage counts as significant.
SIGNIFICANT = 0.01


def words(text: str | None) -> Iterator[list[str]]:
    """The lower-cased words of a text, runs of letters, in blocks that end at white space."""
    text, start = text or "", 0
    while start < len(text):
        end = start + _BLOCK
        while end < len(text) and not text[end].isspace():
            end += 1
        yield _WORD.findall(text[start:end].lower())
        start = end


def features(word: str) -> list[str]:
    """What a word is judged by: itself, else its beginnings, from long to short."""
    return [word + _WHOLE, *(word[:n] for n in reversed(BEGINNINGS) if n <= len(word))]


def segments(scores: list[tuple[int, float]], drift: float = DRIFT) -> list[tuple[int, int, float]]:
    """All maximal scoring segments: start, end (exclusive) and score, by start.

    ``scores`` has the place and score of each word that scores above zero; all others
    score ``-drift``.  Time is linear: each segment is joined with earlier ones once.
    """
    found: list[tuple[int, int, float, float]] = []  # start, end, sum before, sum after
    total, last = 0.0, 0
    for place, score in scores:
        before = total - drift * (place - last)
        total, last = before + score, place + 1
        start, left = place, before
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= left:
                k -= 1
            if k < 0 or found[k][3] >= total:
                found.append((start, place + 1, left, total))
                break
            start, left = found[k][0], found[k][2]
            del found[k:]
    return [(start, end, after - before) for start, end, before, after in found]


class _Scores(dict[str, float]):
    """Scores of words, looked up once each."""

    def __init__(self, odds: dict[str, float]):
        self.odds = odds

    def __missing__(self, word: str) -> float:
        score = next((self.odds[feature] for feature in features(word) if feature in self.odds), 0.0) - DRIFT
        if len(self) > 1 << 18:
            self.clear()
        self[word] = score
        return score


@dataclass
class ToxicityModel:
    """Log-odds of features, and what chance and toxic texts look like.

    ``rate`` and ``decay`` are those of the extreme-value distribution: clean text of n
    words has ``rate * n * exp(-decay * x)`` segments that score x or more.
    """

    odds: dict[str, float]
    rate: float = 1.0
    decay: float = 1.0
    slope: float = 1.0
    offset: float = -3.0

    def __post_init__(self):
        self.scores = _Scores(self.odds)

    def passages(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        """The number of words, and the maximal scoring segments."""
        count, above = 0, []
        for block in words(text):
            above += [(count + k, score) for k, score in enumerate(map(self.scores.__getitem__, block)) if score > 0]
            count += len(block)
        return count, segments(above)

    def surprise(self, count: int, scores: list[float]) -> float:
        """Minus the logarithm of the chance that clean text of ``count`` words scores so.

        The best r segments are judged by their sum, for whichever r says most.
        """
        space = math.log(max(self.rate * count, 1e-9))
        best, size = 0.0, 0.0
        for r, score in enumerate(sorted(scores, reverse=True), 1):
            size += self.decay * score - space
            if self.decay * score <= space:
                break
            # The sum's tail is exp(-t) t^(r-1) / (r! (r-1)!); choosing r costs log r + 1 bits.
            tail = size - (r - 1) * math.log(max(size, 1.0)) + math.lgamma(r + 1) + math.lgamma(r) - r * math.log(2)
            best = max(best, tail)
        return best

    def probability(self, surprise: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * math.log1p(surprise) + self.offset))))


def estimate_odds(counts: dict[str, tuple[int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Log-odds per feature from the numbers of toxic and clean texts that hold it.

    The Dirichlet prior gives both kinds the feature's share in all texts.  A
    feature keeps the estimate of the next shorter beginning, or zero, unless that
    lies more than ``ERRORS`` standard errors from its own: then it moves that close.
    """
    found: dict[str, float] = {}
    for feature in sorted(counts, key=lambda f: (f.endswith(_WHOLE), len(f))):
        held, other = counts[feature]
        prior = PRIOR * (held + other) / (toxic + clean)
        a, b = held + prior, other + prior
        odds = math.log(a / (toxic + PRIOR - a + 0.5)) - math.log(b / (clean + PRIOR - b + 0.5))
        error = ERRORS * math.sqrt(1 / a + 1 / b)
        shorter = feature[:-1][:BEGINNINGS[-1]]
        found[feature] = min(max(found.get(shorter, 0.0), odds - error), odds + error)
    return found


def fit_chance(counts: np.ndarray, scores: np.ndarray) -> tuple[float, float]:
    """Rate and decay of the extreme-value distribution, by likelihood, from clean texts.

    ``scores`` are the highest segment scores, 0 where a text has none.
    """
    some = scores > 0
    best = (-math.inf, 1.0, 1.0)
    for decay in np.arange(0.1, 5.0, 0.05).tolist():
        mass = float((counts * np.exp(-decay * scores)).sum())
        rate = (some.sum() + 0.5) / (mass + 1)
        likelihood = (some.sum() + 0.5) * math.log(rate * decay) - decay * scores.sum() - rate * mass
        best = max(best, (likelihood, rate, decay))
    return best[1], best[2]


def fit_probability(surprises: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the probability of a toxic text, by penalised likelihood."""
    design = np.stack([np.log1p(surprises), np.ones(len(surprises))], axis=1)
    prior = found = np.array([1.0, -3.0])

    def loss(at: np.ndarray) -> float:
        logits = design @ at
        return float(weights @ (np.logaddexp(0, logits) - toxic * logits)) + 0.05 * float((at - prior) @ (at - prior))

    for _ in range(50):
        share = 1 / (1 + np.exp(-(design @ found)))
        pull = design.T @ (weights * (share - toxic)) + 0.1 * (found - prior)
        bend = (design * (weights * share * (1 - share))[:, None]).T @ design + 0.1 * np.eye(2)
        step = np.linalg.solve(bend, pull)
        while loss(found - step) > loss(found) and np.abs(step).max() > 1e-6:
            step = step / 2
        found = found - step
    return float(found[0]), float(found[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, labelled: Column, per_label: int = 6000) -> ToxicityModel:
    """Learn from about ``per_label`` toxic and as many clean texts.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``toxic`` (0 or 1; others are left out);
    ``labelled`` says from ``doc_id`` which rows may be used.  Which texts are taken depends on a hash
    of ``doc_id``.  Copies among them, told by their smallest hash of five words, count once.  A quarter
    sets the probabilities and is kept out of the odds.  Without any labels all texts score alike.
    """
    labels = labels.where(labelled).where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    sizes = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    part = F.pmod(F.xxhash64("doc_id"), F.when(F.col("toxic") == 1, max(1, sizes.get(1, 0))).otherwise(max(1, sizes.get(0, 0))))
    # Written, so that the planner knows how small it is and leaves the texts where they are.
    chosen = written(labels.where(part < per_label).groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "toxicity-labels")

    def make():
        def one(doc_id, text, toxic):
            hashes = word_hashes(text)
            if len(hashes):
                yield doc_id, text, toxic, int(gram_hashes(hashes, min(5, len(hashes))).min() >> np.uint64(1))
        return one

    sample = written(map_rows(docs.select("doc_id", "text").join(chosen, "doc_id"), make,
                              "doc_id long, text string, toxic int, sketch long")
                     .orderBy("doc_id").dropDuplicates(["sketch", "toxic"]), "toxicity-sample")
    tuning = F.col("sketch") % 4 == 0

    def explain():
        def one(text, toxic):
            found = {f for block in words(text) for word in set(block) for f in features(word)}
            yield from ((f, toxic) for f in found)
        return one

    fitted = sample.where(~tuning)
    texts = {r.toxic: r["count"] for r in fitted.groupBy("toxic").count().collect()}
    counts = (map_rows(fitted.select("text", "toxic"), explain, "feature string, toxic int")
              .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
              .where(F.col("n") >= LEAST_TEXTS).collect())
    model = ToxicityModel(estimate_odds({r.feature: (r.toxic, r.n - r.toxic) for r in counts}, texts.get(1, 0), texts.get(0, 0)))
    known = docs.sparkSession.sparkContext.broadcast(model)

    def scan():
        model = known.value

        def one(text, toxic):
            count, found = model.passages(text)
            yield toxic, count, sorted((score for _, _, score in found), reverse=True)[:100]
        return one

    tuned = map_rows(sample.where(tuning).select("text", "toxic"), scan, "toxic int, count int, scores array<double>").collect()
    clean = [r for r in tuned if not r.toxic]
    if clean:
        model.rate, model.decay = fit_chance(np.array([r["count"] for r in clean], float),
                                             np.array([max(r.scores, default=0.0) for r in clean]))
    if tuned:
        toxic = np.array([r.toxic for r in tuned], float)
        # Both labels weigh as much as they do among all labelled texts.
        taken = {k: min(sizes.get(k, 0), per_label) for k in (0, 1)}
        weights = np.where(toxic == 1, *(sizes.get(k, 0) / max(1, taken[k]) for k in (1, 0)))
        model.slope, model.offset = fit_probability(
            np.array([model.surprise(r["count"], r.scores) for r in tuned]), toxic, weights / weights.mean())
    return model


def find_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The probability that each whole text is toxic, and its significant passages.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and every row gives one row.
    Returns ``doc_id``, ``score`` and ``passages``: start and end (exclusive) in words, runs of letters, by
    start, and the passage's score.  Texts without words have no passages and the lowest score.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        model = known.value

        def one(doc_id, text):
            count, found = model.passages(text)
            least = math.log(max(model.rate * count, 1e-9) / SIGNIFICANT) / model.decay
            yield (doc_id, model.probability(model.surprise(count, [score for _, _, score in found])),
                   [{"start": a, "end": b, "score": score} for a, b, score in found if score >= least])
        return one

    return map_rows(docs.selectExpr("cast(doc_id as long) doc_id", "text"), make,
                    "doc_id long, score double, passages array<struct<start: int, end: int, score: double>>")
