"""Token ids of whole documents, with the ids of repeated words kept in memory.

Text is cut only where no token can cross (before a space or after a run of letters), so
the ids of the pieces joined are the ids of the text.  Each distinct piece goes through
the tokenizer once per worker process and its ids are reused from then on.

Some tokenizers ignore case and white space.  For them a text of Latin letters and ASCII is
taken apart in lower case and without spaces, which leaves fewer distinct pieces, and the
tokenizer's model gets the words themselves, as there is nothing left to normalise or split.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Callable, Hashable, Iterable, Iterator

import numpy as np
from tokenizers import Tokenizer

# Letters of the Latin blocks; a run of them that ends before an ASCII non-letter is a
# whole unit of the tokenizers' split patterns.  Not İ: lower-cased it ends in a dot that is
# no letter and joins the signs after it.
_LATIN = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
_SPACE = "\\t-\\r \\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_PIECE = re.compile(
    f" ?[{_LATIN}]+(?=[\\x00-@\\[-`{{-\\x7f]|\\Z)| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
# Characters that libraries disagree on as white space; such a text is encoded in one go.
_UNUSUAL = re.compile("[\x1c-\x1f\x85\u180e\u200b-\u200f\u2060\ufeff]")
# Latin letters that stay among these in lower case, for texts with no others but ASCII.
_PLAIN = "A-Za-zÀ-ÖØ-öø-įı-ſ"
_WORD = re.compile(f"[{_PLAIN}]+|[^{_PLAIN}\\s]\\S*")
_NOT_PLAIN = re.compile(f"[^\\x00-\\x1b\\x20-\\x7f{_PLAIN}]")
_LETTERS = re.findall(f"[{_PLAIN}]", "".join(map(chr, range(0x180))))
_CUT = re.compile("(?<=[A-Za-z]) (?=[A-Za-z])")
_SEPARATORS = ("\n", " \x01 ")

_BLOCK_CHARS = 1 << 20
# Pieces in each of the two generations that a worker keeps.
_CACHE_PIECES = 400_000

_ENCODERS: dict[str, "DocumentEncoder"] = {}


class PieceCache:
    """Ids of the pieces seen lately; only new pieces are encoded.

    When the younger generation is full it becomes the older one, and pieces of it that come
    up again move back.  So frequent pieces stay, and memory is bounded.
    """

    def __init__(
        self, encode: Callable[[list], Iterable[bytes]], pieces: int = _CACHE_PIECES
    ):
        self._encode, self._limit = encode, pieces
        self._younger: dict[Hashable, bytes] = {}
        self._older: dict[Hashable, bytes] = {}

    def ids_of(self, pieces: list) -> list[bytes]:
        """The ids of each piece, in order."""
        found = list(map(self._younger.get, pieces))
        if None not in found:
            return found
        gaps = [k for k, ids in enumerate(found) if ids is None]
        missing = {pieces[k] for k in gaps}
        if len(self._younger) + len(missing) > self._limit:
            self._older, self._younger = self._younger, {}
            missing = set(pieces)
        known = {piece: self._older[piece] for piece in missing if piece in self._older}
        new = [piece for piece in missing if piece not in known]
        self._younger.update(known)
        self._younger.update(zip(new, self._encode(new), strict=True))
        for k in gaps:
            found[k] = self._younger[pieces[k]]
        return found


def encoder_for(definition: str) -> "DocumentEncoder":
    """The worker's encoder for a tokenizer definition (the text of its .json file)."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS[key] = DocumentEncoder(definition)
    return _ENCODERS[key]


class DocumentEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without added special tokens."""

    def __init__(self, definition: str, cache_pieces: int = _CACHE_PIECES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._specials = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self.size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        self._separator, self._mark = self._find_separator()
        self._letters = self._find_letters()
        self._small = frozenset(map(chr, self._letters))
        self._cache = PieceCache(self._encode_pieces, cache_pieces)

    def _ids(self, text: str) -> np.ndarray:
        encoded = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        return np.array(encoded.ids, dtype="<u4")

    def _find_separator(self) -> tuple[str | None, int]:
        """A string that always becomes one id of its own between two words."""
        first, second = self._ids("a").tolist(), self._ids(" b").tolist()
        for text in _SEPARATORS:
            ids = self._ids("a" + text + " b").tolist()
            if len(ids) == len(first) + len(second) + 1 and ids[: len(first)] == first:
                if ids[len(first) + 1 :] == second:
                    return text, ids[len(first)]
        return None, -1

    def _find_letters(self) -> dict[int, str]:
        """What the model reads for each small Latin letter; empty if case or space has ids."""
        text, split = " ".join(_LETTERS), self._tokenizer.pre_tokenizer
        small = text.lower().split()
        spaced = "\n" + text.replace(" ", " \t\r\n ") + "  "
        each = b"".join(self._ids(letter).tobytes() for letter in small)
        if split is None or any(self._ids(t).tobytes() != each for t in (text, text.lower(), spaced)):
            return {}
        letters = {ord(c): "".join(part for part, _ in split.pre_tokenize_str(c)) for c in small if len(c) == 1}
        words = [*map(chr, letters), "".join(map(chr, letters)), "the", "straße"]
        same = all(self._word_ids(w.translate(letters)) == self._ids(w).tobytes() for w in words)
        return letters if same else {}

    def _word_ids(self, word: str) -> bytes:
        """Ids of one word as the model reads it."""
        ids = [token.id for token in self._tokenizer.model.tokenize(word)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece; words go to the model, most others together with a separator between them."""
        words = filter(self._small.issuperset, pieces)
        found = {word: self._word_ids(word.translate(self._letters)) for word in words}
        sep = (self._separator or "").strip(" ")
        plain = [p for p in pieces if p not in found and sep and sep not in p and not p[-1:].isspace()]
        for at in range(0, len(plain), 4096):
            part = plain[at : at + 4096]
            ids = self._ids(self._separator.join(part))
            ends = np.flatnonzero(ids == self._mark)
            if len(ends) == len(part) - 1:
                starts = np.concatenate(([0], ends + 1))
                stops = np.concatenate((ends, [len(ids)]))
                raw = ids.tobytes()
                found.update(
                    (p, raw[4 * a : 4 * b])
                    for p, a, b in zip(part, starts.tolist(), stops.tolist(), strict=True)
                )
        return [found[p] if p in found else self._ids(p).tobytes() for p in pieces]

    def _blocks(self, text: str) -> Iterator[str]:
        """A very long text in parts, cut at a space between two letters."""
        start = 0
        while len(text) - start > _BLOCK_CHARS:
            cut = _CUT.search(text, start + _BLOCK_CHARS)
            if cut is None:
                break
            yield text[start : cut.start()]
            start = cut.start()
        yield text[start:]

    def encode(self, text: str | None) -> bytes:
        """Ids of one text; a null text has none."""
        if not text:
            return b""
        if self._letters and not _NOT_PLAIN.search(text):
            small = text.lower()
            if not any(s in text or s in small for s in self._specials):
                blocks = map(_WORD.findall, self._blocks(small))
                return b"".join(b"".join(self._cache.ids_of(words)) for words in blocks)
        if _UNUSUAL.search(text) or any(s in text for s in self._specials):
            return self._ids(text).tobytes()
        return b"".join(
            b"".join(self._cache.ids_of(_PIECE.findall(block))) for block in self._blocks(text)
        )
