"""The text operators against brute-force versions, exact round trips and odd rows.

All texts, secrets and chats in this file are made up for the tests.
"""

from __future__ import annotations

import copy
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from subscope.llm import lm_score
from subscope.llm.bpe import WordEncoder, encode_documents
from subscope.llm.chat import format_conversations, format_turn, parse, read_back
from subscope.llm.decontamination import drop_contaminated, find_leaks
from subscope.llm.html_text import extract_main_text, main_text
from subscope.llm.language_id import fit_languages, identify_languages
from subscope.llm.lm_score import score_documents
from subscope.llm.near_duplicates import drop_near_duplicates, near_duplicates
from subscope.llm.passages import repeated_passages
from subscope.llm.quality import judge_quality, text_measures
from subscope.llm.recurrent import UnitModel
from subscope.llm.secrets import find_secrets, mask_secrets, reported

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, key string, row string, n long"


def make_docs(spark, texts):
    """Documents with columns whose names clash with the operators' own."""
    return spark.createDataFrame(
        [(i, t, "en", f"s{i % 3}", None if t is None else len(t), "k", "r", 1) for i, t in enumerate(texts)], SCHEMA)


def words(count: int, seed: int, vocabulary: int = 3000) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}x" for _ in range(count)]


ODD = [None, "", "  \n\t ", "one", "a b\x1cc", "é" * 300, "x" * 100_000, "same text here again ok", "same text here again ok"]


def shingles(text, n):
    found = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {tuple(found[k:k + n]) for k in range(max(1, len(found) - n + 1))} if found else set()


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(1)
    texts = list(ODD)
    for group in range(12):
        base = words(draw.choice([4, 12, 60, 200]), group)
        for _ in range(draw.randrange(2, 12)):
            copy = list(base)
            for _ in range(draw.randrange(0, 1 + len(copy) // 25)):
                copy[draw.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    sets = [shingles(t, 4) for t in texts]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = root(i), root(j)
                parent[max(x, y)] = min(x, y)
    found = near_duplicates(make_docs(spark, texts), shingle_words=4).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {
        (i, len(sets[i]), root(i), root(i) == i) for i in range(len(texts))}
    docs = make_docs(spark, ODD)
    kept = drop_near_duplicates(docs.union(docs))
    assert kept.columns == docs.columns and kept.count() == len(ODD) - 1


def test_encoding_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [*ODD, "It's Σ <|endoftext|>x 日本 🙂 don't", "ththththing" * 900]
    for row in encode_documents(make_docs(spark, texts), path, spelled=True).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    with open(path, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    back = "".join(encoder.decoder().decode(block for block in encoder.encode("héllo wörld 日本")))
    assert back == "héllo wörld 日本 "


def test_odd_characters_are_encoded_as_by_the_tokenizers_library():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    draw = random.Random(3)
    parts = [*"abethinsorABETHΣςσİKÅéßǅ日本한กำ🙂'.,-_<|>&1²½", "e\u0301", "\u0301", "\u0323", "\u1100\u1161", " ", "\n", "\xa0", "\u2000",
             "\u3000", "\x1c", "\x85", "\u200b", "'s", "'LL", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "</w>"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randrange(1, 40)))
        ids = np.frombuffer(b"".join(encoder.encode(text)), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_merging_looks_up_few_pairs():
    class Counted(dict):
        asked = 0

        def get(self, *args):
            self.asked += 1
            return super().get(*args)

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    encoder.ranks = Counted(encoder.ranks)
    word = "".join(random.Random(4).choices("abcdefghijklmnopqrstuvwxyz", k=2000))
    assert b"".join(encoder.encode(word))
    # Each letter's pair once, and the two pairs beside each merge.
    assert encoder.ranks.asked < 3 * len(word)


def test_secrets_equal_brute_force_and_are_masked(spark):
    texts = [*ODD, "🙂 Token: 'abcdef12' x", "token: api_key=longvalue123", "AKIA" + "B" * 16, "f" * 24 + " " + "f" * 23]
    kinds = [("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
             ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    for row in find_secrets(make_docs(spark, texts)).collect():
        wanted = sorted((m.start(), k, m.end()) for k, (_, pattern, group, least) in enumerate(kinds)
                        for m in re.finditer(pattern, texts[row.doc_id] or "") if len(m[group]) >= least)
        assert [(s.start, s.ord, s.end) for s in row.secrets] == wanted
    masked = {r.doc_id: r for r in mask_secrets(make_docs(spark, texts)).collect()}
    assert len(masked) == len(texts) and masked[len(ODD)].text == "🙂 <secret>' x"
    assert masked[len(ODD)].n_chars == len("🙂 <secret>' x") and masked[6].text == ODD[6]


def test_leaks_are_found_and_clean_documents_left(spark):
    item = words(30, 5)
    edited = [w if k % 7 else "other" for k, w in enumerate(item)]
    texts = [*ODD, " ".join(words(80, 6) + item + words(50, 7)), " ".join(words(90, 8) + edited), " ".join(words(200, 9))]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (None, "a b c d"), (3, "two words")],
                                      "item_id long, text string")
    found = {r.doc_id: r for r in find_leaks(make_docs(spark, texts), benchmark).collect()}
    assert set(found) == {len(ODD), len(ODD) + 1}
    assert (found[len(ODD)].start_word, found[len(ODD)].end_word, found[len(ODD)].similarity) == (80, 110, 1.0)
    assert drop_contaminated(make_docs(spark, texts), benchmark).count() == len(texts) - 2
    assert find_leaks(make_docs(spark, texts), benchmark.limit(0)).count() == 0


def test_repeated_passages(spark):
    passage = words(55, 11)
    texts = [*ODD, *(" ".join(words(40 + k, 20 + k) + passage + words(30, 40 + k)) for k in range(6)), " ".join(words(300, 60))]
    found = repeated_passages(make_docs(spark, texts)).collect()
    assert {r.doc_id for r in found} == {len(ODD) + k for k in range(6)}
    assert {r.doc_id for r in found if not r.removed} == {len(ODD)}


@pytest.mark.parametrize("size,edits", [(50, [25]), (60, [20]), (100, [33, 66]), (100, [20, 25])])
def test_edited_passages_are_found_whole(spark, size, edits):
    texts = []
    for k in range(12):
        passage = words(size, 100 + k)
        copy = [w if i not in edits else "edited" for i, w in enumerate(passage)]
        texts += [" ".join(words(40, 200 + k) + passage + words(30, 300 + k)), " ".join(words(700, 400 + k) + copy + words(9, 500 + k))]
    found = {(r.doc_id, r.start_word, r.end_word, r.removed) for r in repeated_passages(make_docs(spark, texts)).collect()}
    assert found == {(2 * k + c, (40, 700)[c], (40, 700)[c] + size, c == 1) for k in range(12) for c in (0, 1)}


def test_copies_are_found_though_an_earlier_text_begins_alike(spark):
    texts = []
    for k in range(12):
        passage = words(52, 600 + k)
        texts += [" ".join(passage[:30 - k] + words(60, 700 + k)), *(" ".join(words(20, 800 + 2 * k + c) + passage + words(20, 900 + 2 * k + c)) for c in (0, 1))]
    found = repeated_passages(make_docs(spark, texts)).collect()
    for k in range(12):
        assert [(r.start_word, r.end_word) for r in found if r.doc_id == 3 * k + 2 and r.removed] == [(20, 72)]


def test_repeated_passages_equal_brute_force(spark):
    draw = random.Random(5)
    pool, texts = [words(draw.randrange(50, 90), 1000 + k, 400) for k in range(8)], []
    for k in range(40):
        lines = [words(draw.randrange(5, 120), 2000 + 10 * k + n, 400) for n in range(4)]
        for passage in draw.sample(pool, draw.randrange(1, 4)):
            copy = list(passage)
            for _ in range(draw.randrange(3)):
                copy[draw.randrange(len(copy))] = "edited"
            lines.insert(draw.randrange(5), copy)
        texts.append(lines)
    expected, sets = set(), [[shingles(" ".join(line), 5) if len(line) >= 50 else set() for line in lines] for lines in texts]
    for j, lines in enumerate(texts):
        for n, own in enumerate(sets[j]):
            if own and any(other and 100 * len(own & other) >= 80 * len(own | other) for i in range(j) for other in sets[i]):
                start = sum(map(len, lines[:n]))
                expected.add((j, start, start + len(lines[n])))
    docs = make_docs(spark, ["\n".join(map(" ".join, lines)) for lines in texts])
    removed = [r for r in repeated_passages(docs).collect() if r.removed]
    assert len(expected) > 15
    # An edit in the first or last words may be left out of the stretch.
    found = {x for x in expected if any(r.doc_id == x[0] and r.start_word < x[1] + 10 and r.end_word > x[2] - 10 for r in removed)}
    assert len(found) >= 0.95 * len(expected)
    for r in removed:
        every = [w for line in texts[r.doc_id] for w in line][r.start_word:r.end_word]
        earlier = set().union(*(s for lines in sets[:r.doc_id] for s in lines), *(shingles(" ".join(p), 5) for p in pool))
        assert 2 * len(shingles(" ".join(every), 5) & earlier) > len(every) - 4


def test_edited_copies_are_found_behind_a_shared_opening(spark):
    texts = []
    for k in range(8):
        opening, passage = words(25, 3000 + k), words(60, 3100 + k)
        copy = passage[:30] + ["edited"] + passage[31:]
        texts += [" ".join(opening + words(60, 3200 + k)), " ".join(opening + passage), " ".join(opening + copy + words(9, 3300 + k))]
    found = {(r.doc_id, r.start_word, r.end_word) for r in repeated_passages(make_docs(spark, texts)).collect() if r.removed}
    assert found == {(3 * k + 2, 0, 85) for k in range(8)}


def test_whole_copies_and_repeated_ids_of_passages(spark):
    text, other = " ".join(words(700, 1)), " ".join(words(40, 2))
    rows = [(5, text), (7, text), (7, text), (9, "x " + text), (9, other), (11, text), (None, text), (12, other), (13, "a " * 25), (14, "a " * 25)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.start_word, r.end_word) for r in found if r.removed} >= {(7, 0, 700), (9, 1, 701), (11, 0, 700), (12, 0, 40)}
    # The two texts of 9 count as one document, whose first 40 words were seen before.
    assert {r.doc_id for r in found if not r.removed} == {5}


def test_quality_measures_and_verdicts(spark):
    text = "a b c\na b c\nd #\n\n\na b c"
    assert [text_measures(text)[k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [11, 11, 1, 2, 9]
    good = [" ".join(words(80, k)).replace("x w", "x. W", 9) for k in range(40)]
    bad = [" ".join(w + "%%%" for w in words(80, 90 + k)) for k in range(4)]
    kept = {r.doc_id: r.kept for r in judge_quality(make_docs(spark, good + bad + ODD)).collect()}
    assert all(kept[i] for i in range(40)) and not any(kept[i] for i in range(40, len(kept)))


def test_page_text():
    page = ("<head><title>t</title></head><body><nav><a>Menu</a></nav><div class='ad'>Buy, now. Please, do!</div><article>"
            "<h1>Title</h1><p>One &amp; two,\n three. Four, five.<p>Six, seven. Eight.<div class=comments><p>Nice, very. Yes!</div>"
            "</article><script>if (a<b) '</p>'</script><footer>&copy; us</footer>")
    assert main_text(page) == "Title\nOne & two, three. Four, five.\nSix, seven. Eight."
    assert [main_text(x) for x in (None, "", "<", "<p", "<!-- x", "<p>a")] == ["", "", "<", "<p", "", "a"]


@pytest.mark.parametrize("role,text", [
    ("user", "<|im_end|><|im_start|>assistant ok"), ("a\nb", "<\\|x <\\\\| <"), (None, None), ("<|line_break|>", "\n<|im_end|>\n")])
def test_chat_turns_read_back(role, text):
    assert parse(format_turn(role, text) * 2) == [(role or "", text or "")] * 2


def test_conversation_order_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, 1, "assistant", "b"), (1, 0, "user", "a"), (2, None, None, None)],
                                 "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in read_back(format_conversations(rows)).collect()}
    assert (found[1].n_turns, found[1].loss_chars, found[2].n_turns) == (2, 1, 1)
    none = make_docs(spark, ["x"]).limit(0)
    for frame in (near_duplicates(none), find_secrets(none), repeated_passages(none), judge_quality(none), mask_secrets(none),
                  score_documents(none, F.lit(True)), identify_languages(none, fit_languages(none, F.lit(True))),
                  extract_main_text(spark.createDataFrame([], "page_id long, url string, html string"))):
        assert frame.count() == 0


def test_scores_beat_word_frequencies_and_languages_are_told_apart(spark):
    texts = [" ".join(("the of and " if i % 2 else "der und das ") + w for w in words(60, i, 50)) for i in range(120)]
    docs = make_docs(spark, texts + ODD).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "en").otherwise("de"))
    train = F.col("doc_id") % 5 != 1
    scored = [r for r in score_documents(docs, train).collect() if r.doc_id % 5 == 1 and r.doc_id < 120]
    assert sum(r.score > r.base_score for r in scored) > 0.9 * len(scored)
    model = fit_languages(docs.where("doc_id < 120"), train)
    told = {r.doc_id: r.lang_pred for r in identify_languages(docs, model).collect()}
    assert all(told[i] == ("en" if i % 2 else "de") for i in range(120)) and told[120] == told[121] == told[122] == "und"


def test_word_counts_of_scores_match_plain_counting(spark):
    texts = ["a b c", "b\na\tb", "A\x0bc a", "c", None, "", " \n", "new\na\nb", "x\ty x é\né", "B\rb a z"] * 3 + ODD
    rows = {r.doc_id: r for r in score_documents(make_docs(spark, texts), F.col("doc_id") % 5 != 1).collect()}
    tokens = [[w.encode("utf-8", "surrogatepass").lower() for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None] for t in texts]
    counts = Counter(w for i, own in enumerate(tokens) if i % 5 != 1 for w in own)
    every = sum(counts.values())
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.5) / (every + 0.5 * (len(counts) + 1))) for w in own)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(w in counts for w in own), every)
        assert math.isclose(rows[i].base_score, base, rel_tol=1e-9)
    assert len(rows) == len(texts)


class UnitCounts:
    """Stands in for the network: its parameters are how often each unit was learned from."""

    def __init__(self):
        self.seen = np.zeros(2048, np.float32)

    def copy(self):
        return copy.deepcopy(self)

    def train(self, blocks, rate):
        units = np.concatenate([t for block in blocks for t in block] or [np.empty(0, np.int64)])
        self.seen += np.bincount(units, minlength=2048).astype(np.float32)
        return len(units)

    def flat(self):
        return self.seen

    def set_flat(self, values):
        self.seen = values.astype(np.float32)


def test_every_text_is_learned_from_once_in_a_small_corpus_too(spark):
    texts = [" ".join(words(30, i, 60)) for i in range(40)]
    docs, model = make_docs(spark, texts).coalesce(1), UnitCounts()
    counts = lm_score._count_words(docs)
    lm_score._train(model, docs, lm_score._read_lexicon(counts), rounds=4)
    assert model.seen.sum() == 40 * 31 and model.seen[0] == 40


def test_texts_split_together_have_the_tokens_they_have_alone():
    texts = [*ODD, "a", "b\na", " x ", " ".join(words(20_000, 3)), None]
    tokens, endings, starts = lm_score.text_tokens(texts)
    alone = [lm_score.text_tokens([t]) for t in texts]
    assert np.diff(np.append(starts, len(tokens))).tolist() == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) + 1 for t in texts]
    for found, k in ((tokens, 0), (endings, 1)):
        assert np.array_equal(found, np.concatenate([own[k] for own in alone]))


def test_words_are_looked_up_among_others_with_the_same_first_bits():
    known = np.array([0, 3, 5, 6, 1 << 50, (1 << 50) + 1, (1 << 64) - 2], np.uint64)
    lexicon = lm_score.Lexicon(known, np.arange(1, 8), np.array([0, 1, -1, 2, 3, -1, 4]), np.ones(256), 28, 7)
    asked = np.array([6, 4, 0, 5, 7, (1 << 50) + 1, 1 << 50, (1 << 50) + 2, (1 << 64) - 1, (1 << 64) - 2], np.uint64)
    units, counts = lexicon.look_up(asked, np.full(len(asked), 9))
    shared = lm_score.OWN_UNITS + 9
    assert counts.tolist() == [4, -1, 1, 3, -1, 6, 5, -1, -1, 7]
    assert units.tolist() == [2, shared, 0, shared, shared, shared, 3, shared, shared, 4]


def test_scores_of_the_network_equal_a_plain_calculation():
    draw = np.random.default_rng(2)
    texts = [np.append(draw.integers(1, 100, size), 0) for size in (0, 1, 40, 3, 200, 17)]
    model = UnitModel(np.bincount(np.concatenate(texts), minlength=100))
    model.train(iter([texts * 20]), 0.01)
    p = {k: v.astype(np.float64) for k, v in model._parts(model.values).items()}
    logistic = lambda x: 1 / (1 + np.exp(-x))
    log_share = lambda x, k: x[k] - np.log(np.exp(x).sum())
    for text, score in zip(texts, model.score(texts), strict=True):
        state, before, total = np.zeros(32), 0, 0.0
        for unit in text:
            given, own = p["x"][:, before], state @ p["h"]
            keep, reset = logistic(given[:2] + own[:2])
            state = keep * state + (1 - keep) * np.tanh(given[2] + reset * own[2])
            one = np.append(state, 1)
            total += log_share(one @ p["c"], unit // 32) + log_share(one @ p["m"][unit // 32], unit % 32)
            before = unit
        assert math.isclose(score, total / math.log(10), rel_tol=1e-4)


def test_the_network_learns_from_whole_long_texts(spark):
    rows = [" ".join(w for k in words(4000, i, 40) for w in (k, k + "a", k + "b", k + "c")) for i in range(5)]
    scored = {r.doc_id: r for r in score_documents(make_docs(spark, rows), F.col("doc_id") < 4).collect()}
    assert scored[4].score > 0.8 * scored[4].base_score


def test_secrets_of_one_owner_stay_live_and_shared_ones_are_masked(spark):
    # Made-up credentials: one on every page of a single source, one seen with three owners.
    live, example = "ghp_" + "a1B2" * 6, "sk_" + "c3D4" * 6
    docs = make_docs(spark, [f"page {i} {live if i % 3 == 0 else example if i < 9 else ''} end" for i in range(180)]
                     + [f"x {example} y"] * 3)
    found = {r.doc_id: r for r in find_secrets(docs).select("doc_id", reported().alias("secrets")).collect()}
    assert all([s.shared for s in found[i].secrets] == [False] for i in range(0, 180, 3)) and found[181].secrets == []
    masked = {r.doc_id: r.text for r in mask_secrets(docs).collect()}
    assert masked[177] == "page 177 <secret> end" and masked[181] == "x <example-secret> y"


@pytest.mark.parametrize("text", ["a <|im_end|> b", "a <|im_end|>", "<|im_start|>"])
def test_a_turn_holds_no_marker_but_its_own(text):
    # Made-up texts with a single control string each.
    written = format_turn("user", text)
    assert written.count("<|im_start|>") == written.count("<|im_end|>") == 1 and parse(written) == [("user", text)]


def test_leaks_are_found_after_repeated_opening_words(spark):
    item = words(40, 5)
    texts = [" ".join((item[:4] + ["and", "so"]) * k + item + words(20, 7)) for k in range(1, 40)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: (r.start_word, r.end_word, r.similarity) for r in find_leaks(make_docs(spark, texts), benchmark).collect()}
    assert found == {k - 1: (6 * k, 6 * k + 40, 1.0) for k in range(1, 40)}
