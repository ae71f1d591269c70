"""Byte-pair encoding as a stream, and decoding back to text.

Merging pairs in the order of the merge list looks at a whole word at once.
How far a symbol can influence what stands before it is bounded, though, and
the bound follows from the merge list (:func:`sufficient_lookahead`).  The
encoder therefore reads a word in windows and emits tokens as soon as nothing
that may still come can change them, so a "word" of any length takes the same
memory.  The decoder maps ids to bytes and bytes to text, carrying incomplete
characters from one block of ids to the next.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import islice

import regex
from pyspark.sql import DataFrame

from subscope.llm.frames import map_rows

# White space as Unicode defines it.
_SPACE = "\\t\\n\\v\\f\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_CHUNK = regex.compile(f"[^{_SPACE}]+")
# Python's str.split() takes these four as white space too.
_SEPARATORS = regex.compile("[\\x1c-\\x1f]")
_REMEMBERED = 1 << 18
_BLOCK = 1 << 16


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabularies of byte-level tokenizers.

    Printable Latin-1 characters stand for themselves, the other bytes, in
    order, for the characters from U+0100.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """How many symbols after a token can decide whether it is final.

    Text to come changes a token only through a merge across its end; that
    merge can change the token before it only through a later merge whose right
    part begins with what was merged, and so on.  The longest such chain,
    measured in symbols of left parts, bounds the influence.
    """
    reach: dict[str, int] = {}
    longest = 0
    for left, right in merges:
        before = max((reach.get(right[:k], 0) for k in range(1, len(right) + 1)), default=0)
        here = before + len(left)
        reach[left] = max(reach.get(left, 0), here)
        longest = max(longest, here)
    return longest


class Remembered(dict):
    """The ids of short strings, each found when first asked for; starts afresh when full."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self.find = find

    def __missing__(self, text: str) -> bytes:
        ids = self.find(text)
        if len(text) < 64:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[text] = ids
        return ids


class WordEncoder:
    """Encoding and decoding of texts by the contents of a tokenizer file.

    Takes files whose model is BPE over byte letters with a word-end suffix,
    whose text is composed (NFC), lower-cased and split by a pattern, with
    white space dropped.
    """

    def __init__(self, text: str):
        spec = json.loads(text)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.merged = [left + right for left, right in merges]
        self.lookahead = sufficient_lookahead([(a.removesuffix(self.end), b.removesuffix(self.end)) for a, b in merges])
        self.letters = byte_letters()
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = regex.compile("|".join(map(regex.escape, self.special)) or "(?!)")
        self.spelling = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.chunk_ids = Remembered(self._chunk)
        self.piece_ids = Remembered(self._piece)

    def encode(self, text: str | None) -> Iterator[bytes]:
        """The ids of a text, as packed little-endian 32-bit numbers, in blocks.

        Strings of special tokens in the text become those tokens.  A null
        or empty text gives none.
        """
        text = text or ""
        start = 0
        for match in self.specials.finditer(text):
            yield from self._plain(text[start:match.start()])
            yield array("I", [self.special[match.group()]]).tobytes()
            start = match.end()
        yield from self._plain(text[start:])

    def _plain(self, text: str) -> Iterator[bytes]:
        """The packed ids of a text without special tokens."""
        # Each character is lower-cased by itself: a final sigma stays a sigma.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        chunks = text.split() if not _SEPARATORS.search(text) else _CHUNK.findall(text)
        known = self.chunk_ids
        for start in range(0, len(chunks), _BLOCK):
            yield b"".join([known[c] for c in chunks[start:start + _BLOCK]])

    def _chunk(self, chunk: str) -> bytes:
        """The packed ids of a run of characters without white space."""
        known = self.piece_ids
        return b"".join([known[p] for p in self.pieces.findall(chunk)])

    def _piece(self, piece: str) -> bytes:
        """The packed ids of one word of the tokenizer's pattern."""
        return array("I", self.tokens(map(self.letters.__getitem__, piece.encode("utf-8", "replace")))).tobytes()

    def tokens(self, symbols: Iterable[str]) -> Iterator[int]:
        """Stream the token ids of one word, given as byte letters."""
        symbols = iter(symbols)
        limit = max(4 * self.lookahead, 64)
        # One symbol more than the limit, as the last one of a word differs.
        window = list(islice(symbols, limit + 1))
        while len(window) > limit:
            stable = limit - self.lookahead
            done = 0
            for token in self._merge(window):
                if done + len(token) > stable:
                    break
                done += len(token)
                yield self.ids[token]
            window = window[done:]
            window.extend(islice(symbols, done))
        if window:
            window[-1] += self.end
            for token in self._merge(window):
                yield self.ids[token]

    def _merge(self, symbols: list[str]) -> list[str]:
        """Merge adjacent symbols, always the pair that comes first in the merge list.

        Only the ranks of pairs beside a merged one are looked up again.
        """
        symbols = list(symbols)
        rank, none = self.ranks.get, len(self.ranks)
        # The last place is no pair: it ends the search for more pairs of a rank.
        ranks = [rank(p, none) for p in zip(symbols, symbols[1:])] + [none]
        while (best := min(ranks)) < none:
            merged = self.merged[best]
            ranks[-1] = best
            k = ranks.index(best)
            while k < len(ranks) - 1:
                symbols[k] = merged
                del ranks[k], symbols[k + 1]
                if k:
                    ranks[k - 1] = rank((symbols[k - 1], merged), none)
                if k < len(ranks) - 1:
                    ranks[k] = rank((merged, symbols[k + 1]), none)
                k = ranks.index(best, k)
            ranks[-1] = none
        return symbols

    def decoder(self, spelled: bool = False) -> TokenDecoder:
        return TokenDecoder(self, spelled)


class TokenDecoder:
    """Turns blocks of packed ids into text, keeping only an incomplete character.

    ``spelled`` writes the vocabulary's own spelling of the tokens with a space
    between them, as tokenizers without a decoder of their own do.  Otherwise
    letters become the bytes they stand for and word ends a space.
    """

    def __init__(self, encoder: WordEncoder, spelled: bool):
        if spelled:
            self.table = {i: b" " + t.encode() for i, t in encoder.spelling.items()}
        else:
            byte = {letter: bytes([b]) for b, letter in enumerate(encoder.letters)}
            special = set(encoder.special.values())
            self.table = {}
            for i, token in encoder.spelling.items():
                if i in special:
                    self.table[i] = token.encode()
                else:
                    stem = token.removesuffix(encoder.end)
                    self.table[i] = b"".join(byte[c] for c in stem) + b" " * (stem != token)
        self.spelled = spelled

    def decode(self, blocks: Iterable[bytes]) -> Iterator[str]:
        state = codecs.getincrementaldecoder("utf-8")("replace")
        table, first = self.table, self.spelled
        for packed in blocks:
            for start in range(0, len(packed), 4 * _BLOCK):
                data = b"".join([table[i] for i in memoryview(packed)[start:start + 4 * _BLOCK].cast("I")])
                if first and data:
                    data, first = data[1:], False
                yield state.decode(data)
        yield state.decode(b"", final=True)


def encode_documents(docs: DataFrame, tokenizer: str, spelled: bool = False) -> DataFrame:
    """Encode every whole text and decode it again.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and
    every row gives one row.  ``tokenizer`` is the path of a tokenizer file,
    read once here and sent to the tasks.  Returns ``doc_id``, ``token_ids``
    (packed little-endian unsigned 32-bit numbers; empty for a null, empty or
    blank text) and ``decoded``, the text of those ids (see :class:`TokenDecoder`).
    """
    with open(tokenizer, encoding="utf-8") as file:
        contents = docs.sparkSession.sparkContext.broadcast(file.read())

    def make():
        encoder, decoder = _loaded(contents.value, spelled)

        def one(doc_id, text):
            packed = b"".join(encoder.encode(text))
            yield doc_id, packed, "".join(decoder.decode([packed]))
        return one

    return map_rows(docs.selectExpr("cast(doc_id as long) doc_id", "text"), make,
                    "doc_id long, token_ids binary, decoded string")


@lru_cache(maxsize=2)
def _loaded(contents: str, spelled: bool) -> tuple[WordEncoder, TokenDecoder]:
    """A worker process builds the tables of a tokenizer once."""
    encoder = WordEncoder(contents)
    return encoder, encoder.decoder(spelled)
