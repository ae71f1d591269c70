"""Language identification: averaged hashed subword embeddings and a linear softmax.

A text is the mean of the embeddings of its subwords, runs of three to five bytes
of lower-cased letters and word ends, hashed into a fixed number of buckets.
Embeddings and classifier are trained together by stochastic gradient descent on
a bounded sample of labelled texts.  For prediction the two are multiplied into one
score per bucket and language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscope.llm.frames import map_rows, written

BUCKETS = 1 << 16
DIMENSIONS = 16
_BLOCK = 1 << 16
_LETTER = np.zeros(256, bool)
_LETTER[[32, *range(97, 123), *range(128, 256)]] = True


def subwords(text: str | None):
    """The buckets of a text's subwords, in blocks."""
    data = np.frombuffer((text or "").lower().encode("utf-8", "replace"), np.uint8)
    for start in range(0, len(data), _BLOCK):
        part = data[start:start + _BLOCK]
        letters = _LETTER[part]
        part = np.where(letters, part, 32).astype(np.uint32)
        gram = part[:-1] * np.uint32(257) + part[1:]
        for n in (3, 4, 5):
            if len(part) < n:
                break
            gram = gram[:len(part) - n + 1] * np.uint32(0x01000193) ^ part[n - 1:]
            inside = letters[:len(gram)] & letters[n - 1:]
            yield (gram[inside] * np.uint32(0x9E3779B1)) >> np.uint32(16)


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    sharpness: float
    least_score: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most probable language and its calibrated probability; ``und`` without letters."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return "und", 0.0
        total, count = np.zeros(len(self.languages)), 0
        for buckets in subwords(text):
            total += self.scores[buckets].sum(axis=0, dtype=np.float64)
            count += len(buckets)
        shares = _softmax(self.sharpness * (total / max(count, 1) + self.bias))
        best = int(shares.argmax())
        return self.languages[best], float(shares[best])


def _softmax(logits: np.ndarray) -> np.ndarray:
    shares = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return shares / shares.sum(axis=-1, keepdims=True)


def train(sample: list[tuple[str, np.ndarray, np.ndarray]], epochs: int = 3, rate: float = 0.5,
          accuracy: float = 0.99) -> LanguageModel:
    """Fit a model to (language, buckets, shares of the subwords) of labelled texts.

    Every fifth text is left out of training.  On those, one factor on the logits is
    chosen by likelihood, so probabilities mean what they say, and the lowest
    probability above which predictions reach ``accuracy``.
    """
    languages = sorted({s[0] for s in sample})
    size = len(languages)
    random = np.random.default_rng(7)
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = random.normal(0, 0.1, (size, DIMENSIONS)).astype(np.float32)
    bias = np.zeros(size, np.float32)
    order = random.permutation(len(sample))
    tuned, fitted = order[::5], np.delete(order, np.s_[::5])
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for k in random.permutation(fitted):
            language, buckets, shares = sample[k]
            mean = shares @ embeddings[buckets]
            error = _softmax(weights @ mean + bias)
            error[languages.index(language)] -= 1
            embeddings[buckets] -= step * 20 * shares[:, None] * (error @ weights)
            weights -= step * np.outer(error, mean)
            bias -= step * 0.1 * error
    scores = embeddings @ weights.T
    logits = np.array([s[2] @ scores[s[1]] + bias for s in (sample[k] for k in tuned)]).reshape(len(tuned), size)
    truth = np.array([languages.index(sample[k][0]) for k in tuned], np.int64)
    sharpness, least = 1.0, 0.0
    if len(tuned):
        rows = np.arange(len(tuned))
        sharpness = min(2.0 ** np.arange(-3, 4, 0.5),
                        key=lambda x: -np.log(_softmax(x * logits)[rows, truth] + 1e-9).mean())
        shares = _softmax(sharpness * logits)
        sure = np.argsort(-shares.max(axis=1))
        right = np.cumsum(shares.argmax(axis=1)[sure] == truth[sure]) / (rows + 1)
        enough = np.flatnonzero(right >= accuracy)
        least = float(shares.max(axis=1)[sure[enough[-1]]]) if len(enough) else 1.0
    return LanguageModel(languages, scores.astype(np.float32), bias, float(sharpness), least)


def fit_languages(docs: DataFrame, labelled: Column, per_language: int = 400) -> LanguageModel:
    """Train on about ``per_language`` texts of each language among the ``labelled`` rows.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; rows without a text or
    language are left out.  Which texts are taken depends on a hash of ``doc_id``.
    Only their hashed subwords, at most ``BUCKETS`` numbers each, leave the tasks.
    """
    rows = docs.where(labelled).where("text is not null and lang is not null").select("doc_id", "text", "lang")
    # Written, so that the planner knows how small it is and leaves the texts where they are.
    counts = written(rows.groupBy("lang").count(), "language-counts")
    chosen = rows.join(counts, "lang").where(
        F.pmod(F.xxhash64("doc_id"), F.col("count")) < per_language).select("lang", "text")

    def make():
        def one(lang, text):
            buckets, counts = np.unique(np.concatenate([np.empty(0, np.uint32), *subwords(text)]), return_counts=True)
            if len(buckets):
                yield lang, buckets.astype(np.int32).tobytes(), (counts / counts.sum()).astype(np.float32).tobytes()
        return one

    found = map_rows(chosen, make, "lang string, buckets binary, shares binary").collect()
    return train([(r.lang, np.frombuffer(r.buckets, np.int32), np.frombuffer(r.shares, np.float32)) for r in
                  sorted(found, key=lambda r: (r.lang, r.buckets))])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and every
    row gives one row.  Returns ``doc_id``, ``lang_pred`` (``und`` for null
    texts and those without a letter), ``score`` (its probability) and ``accepted``: whether
    the score reaches the model's calibrated limit.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shared.value

        def one(doc_id, text):
            language, score = model.predict(text)
            yield doc_id, language, score, language != "und" and score >= model.least_score
        return one

    return map_rows(docs.selectExpr("cast(doc_id as long) doc_id", "text"), make,
                    "doc_id long, lang_pred string, score double, accepted boolean")
