"""Document quality by weak supervision: rules vote, and the corpus weighs them.

Each rule calls a text good, bad or abstains.  No rule decides alone: from how
the rules agree over all documents, expectation-maximisation estimates how
often each gives each vote on good and on bad texts, and a document is kept
if it is more probably good than bad given all its votes.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.llm.frames import map_rows, written
from subscope.llm.words import distinct, gram_hashes, word_hashes

SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\v\f\r"
_BARE = re.compile(r"(?<!\S)(?:[^\w\s]|_)+(?!\S)")
_MARKED = re.compile(r"\w[^\w\s.]{2,}(?!\S)")

# Per rule: a measure of the text, the range in which the rule votes, and the vote.
# Elsewhere it abstains, as it does on texts without words.  A text without a
# defect is no proof of quality, so most rules can only vote "bad".
BAD, GOOD = 0, 1
RULES: dict[str, tuple[float, float, int]] = {
    "symbols_per_character": (0.04, 1, BAD),
    "other_marks_per_character": (0.15, 1, BAD),
    "capitals_per_letter": (0.6, 1, BAD),
    "characters_per_word": (14, float("inf"), BAD),
    "words_without_letter_or_digit": (0.15, 1, BAD),
    "words_ending_in_two_marks": (0.2, 1, BAD),
    "repetition": (0.6, 1, BAD),
    "distinct_words_per_root": (0, 1.5, BAD),
    "words_per_sentence": (3, 60, GOOD),
}
# What is believed before the corpus is seen: how often a rule with either vote
# speaks up on bad and on good texts.  It counts as much as this many times the corpus.
BELIEF = {BAD: (0.2, 0.0005), GOOD: (0.6, 0.9)}
BELIEF_WEIGHT = 1.0


def text_measures(text: str | None) -> dict[str, float]:
    """Counts of one text, and the measures the rules judge."""
    text = text or ""
    hashes = word_hashes(text, lower=False)
    words = len(hashes)
    characters = len(text) - sum(map(text.count, _SPACES))
    symbols = sum(map(text.count, SYMBOLS))
    seen: set[str] = set()
    duplicates = lines = 0
    for line in text.split("\n"):
        if line.strip(_SPACES):
            lines += 1
            duplicates += line in seen
            seen.add(line)
    repeated = _repeated_words(hashes)
    letters = sum(map(str.isalpha, text)) if words else 0
    capitals = sum(map(str.isupper, text)) if words else 0
    digits = sum(map(str.isdigit, text)) if words else 0
    bare = len(_BARE.findall(text))
    per = lambda part, whole: part / whole if whole else 0.0
    return {
        "n_words": words, "word_chars": characters, "n_symbols": symbols,
        "n_dup_lines": duplicates, "n_repeat_words": repeated,
        "symbols_per_character": per(symbols, characters),
        "other_marks_per_character": per(characters - letters - digits - symbols, characters),
        "capitals_per_letter": per(capitals, letters),
        "characters_per_word": per(characters, words),
        "words_without_letter_or_digit": per(bare, words),
        "words_ending_in_two_marks": per(len(_MARKED.findall(text)), words),
        "distinct_words_per_root": len(distinct(hashes)) / max(1, words) ** 0.5,
        "words_per_sentence": words / max(1, sum(map(text.count, ".!?"))),
        "repetition": max(per(repeated, words), per(duplicates, lines)),
    }


def _repeated_words(hashes: np.ndarray) -> int:
    """Words inside three-word windows that occur at least twice, the first included."""
    grams = gram_hashes(hashes, 3)
    if len(grams) < 2:
        return 0
    order = np.argsort(grams)
    same = grams[order[1:]] == grams[order[:-1]]
    starts = order[np.append(same, False) | np.append(False, same)]
    covered = np.zeros(len(hashes), bool)
    for k in range(3):
        covered[starts + k] = True
    return int(covered.sum())


def estimate_posteriors(spoke: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability of "good" for each distinct combination of votes.

    ``spoke`` has a row per combination and a column per rule, true where the
    rule votes; ``counts`` is the number of documents of each combination.  The
    first guess calls a text bad that any rule calls bad; with ``BELIEF`` this
    fixes which of the two classes is the good one.
    """
    votes = np.array([vote for _, _, vote in RULES.values()])
    believed = np.array([BELIEF[v] for v in votes])
    weight = BELIEF_WEIGHT * counts.sum()
    good = np.where((spoke & (votes == BAD)).any(axis=1), 0.0, 1.0)
    for _ in range(rounds):
        mass = np.array([(1 - good) * counts, good * counts])
        rate = (mass @ spoke + weight * believed.T) / (mass.sum(axis=1, keepdims=True) + weight)
        evidence = np.where(spoke, np.log(rate[1] / rate[0]), np.log((1 - rate[1]) / (1 - rate[0])))
        log_odds = evidence.sum(axis=1) + np.log((mass[1].sum() + 1) / (mass[0].sum() + 1))
        good = 1 / (1 + np.exp(-log_odds))
    return good


def judge_quality(docs: DataFrame, min_words: int = 50, max_repeated_percent: int = 50) -> DataFrame:
    """Measures, probability of good quality and verdict of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and every
    row gives one row.  Two plain limits come first (``base_failed``): fewer
    than ``min_words`` words, or more than ``max_repeated_percent`` of them in
    repeated three-word windows.  Null, empty and blank texts fail the first.
    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept`` and
    ``quality``, the probability.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def make():
        def one(doc_id, text):
            found = text_measures(text)
            votes = 0
            for k, (name, (low, high, _)) in enumerate(RULES.items()):
                votes |= (found["n_words"] > 0 and low <= found[name] <= high) << k
            yield doc_id, *(found[n] for n in names), votes
        return one

    measured = written(map_rows(
        docs.selectExpr("cast(doc_id as long) doc_id", "text"), make,
        f"doc_id long, {', '.join(f'{n} long' for n in names)}, votes long"), "quality-votes")
    # There are at most 2 ** len(RULES) combinations, however large the corpus.
    combinations = measured.groupBy("votes").count().orderBy("votes").collect()
    codes = np.array([r.votes for r in combinations], np.int64)
    spoke = (codes[:, None] >> np.arange(len(RULES)) & 1).astype(bool)
    quality = estimate_posteriors(spoke, np.array([r["count"] for r in combinations], float)) if len(codes) else []
    posteriors = docs.sparkSession.createDataFrame(
        [(int(c), float(q)) for c, q in zip(codes, quality, strict=True)], "votes long, quality double")
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    return measured.join(F.broadcast(posteriors), "votes").select(
        "doc_id", *names, failed.alias("base_failed"),
        (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """The documents that :func:`judge_quality` keeps, with all their columns.

    Verdicts are joined by ``doc_id``: rows that repeat one stay if all of their
    texts are kept.  Rows without ``doc_id`` can't be told apart and stay.
    """
    rejected = judge_quality(docs, **options).where("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)
