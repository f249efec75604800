"""Token counts of texts by finite-state machines compiled from a tokenizer.

A byte-level pair-merging tokenizer works in two steps, and so does this module:

- A text is cut into units by rules that look at a character's class and its neighbours
  only, so all cuts of many texts are found at once.
- Inside a unit a deterministic transducer reads one byte at a time.  Its transitions carry
  the number of tokens that the byte adds (none or a negative number when tokens merge).
  States and transitions are compiled when a text first needs them.

Long texts are cut into chunks where a unit ends.  Every unit starts in the same state,
whatever came before, so the map of a chunk is a constant state and a count, and chunks
compose by a prefix sum over their counts.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import read_table, read_text, tokenizer_file

TOKEN_LIMIT = 512
# Compiled states a worker keeps; with more it starts again from none.
MOST_STATES = 120_000
_MORE_STATES = 8192
# Nodes of the token tree with fewer tokens below them are compared in full to merge states.
FEW_TOKENS = 64
_CHUNK_CHARS = 1 << 20

_SPACE, _LETTER, _NUMBER, _OTHER, _END = range(5)
_WHITE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F]
_WHITE += [0x205F, 0x3000]

_RANDOM = np.random.default_rng(11)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)

_NEVER = 1 << 60


@cache
def character_classes() -> np.ndarray:
    """Class of each code point."""
    kinds = {"L": _LETTER, "N": _NUMBER}
    table = np.fromiter(
        (kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)), np.uint8
    )
    table[_WHITE] = _SPACE
    return table


def byte_alphabet() -> dict[str, int]:
    """Byte behind each character of a byte-level vocabulary: printable ones stand for
    themselves, the others for code points from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class CountingTransducer:
    """Counts the tokens of units of bytes; compiled from the text of a tokenizer's .json."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        if model["model"]["type"] != "BPE" or model["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("only byte-level pair-merging tokenizers can be compiled")
        self.specials = [t["content"] for t in model["added_tokens"]]
        vocabulary, alphabet = model["model"]["vocab"], byte_alphabet()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        self._rank = {(vocabulary[a], vocabulary[b]): k for k, (a, b) in enumerate(pairs)}
        # The two parts of each merged token and the rank of their merge.
        self._parts = {
            vocabulary[a + b]: (vocabulary[a], vocabulary[b], k)
            for k, (a, b) in reversed(list(enumerate(pairs)))
        }
        # All tokens as a tree of bytes.
        self._tree: list[dict[int, int]] = [{}]
        self._token: list[int] = [-1]
        for text, token in vocabulary.items():
            if text in self.specials:
                continue
            node = 0
            for char in text:
                node = self._tree[node].setdefault(alphabet[char], len(self._tree))
                if node == len(self._tree):
                    self._tree.append({})
                    self._token.append(-1)
            self._token[node] = token
        # Tokens further down from each node, for nodes with few of them.
        self._below: list[list[int] | None] = [None] * len(self._tree)
        for node in range(len(self._tree) - 1, -1, -1):
            found: list[int] | None = []
            for child in self._tree[node].values():
                further = self._below[child]
                if found is None or further is None or len(found) + len(further) >= FEW_TOKENS:
                    found = None
                    break
                found += [self._token[child]] * (self._token[child] >= 0) + further
            self._below[node] = found
        self._edges: tuple[dict, dict] = ({}, {})
        self._reset()

    def _reset(self) -> None:
        self._alike: dict[tuple[int, int], int | None] = {}
        self._first: dict[tuple[int, int], int] = {}
        self._states: list[tuple] = []
        self._numbers: dict[tuple, int] = {}
        self._next = np.full((_MORE_STATES, 256), -1, np.int32)
        self._added = np.zeros((_MORE_STATES, 256), np.int8)
        self._state(((0, -1, 0),))

    def _state(self, signature: tuple) -> int:
        number = self._numbers.get(signature)
        if number is None:
            number = self._numbers[signature] = len(self._states)
            self._states.append(signature)
            if number >= len(self._next):
                more = (_MORE_STATES, 256)
                self._next = np.concatenate((self._next, np.full(more, -1, np.int32)))
                self._added = np.concatenate((self._added, np.zeros(more, np.int8)))
        return number

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Pieces at one end of a token from its first byte on, with the rank that ends each."""
        pieces = self._edges[side].get(token)
        if pieces is None:
            pieces, part, until = [], token, _NEVER
            while part in self._parts:
                pieces.append((part, until))
                until, part = self._parts[part][2], self._parts[part][side]
            pieces.append((part, until))
            pieces = self._edges[side][token] = pieces[::-1]
        return pieces

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens are never merged across their border.

        The pieces on both sides of the border grow by merges of rising rank.  Of equal
        ranks the merge further left comes first.
        """
        a, b = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = a[i], b[j]
            across = self._rank.get((x, y), _NEVER)
            if across < x_until and across <= y_until:
                return False
            if x_until == y_until == _NEVER:
                return True
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def _stand_in(self, before: int, node: int) -> int | None:
        """A token that allows the same tokens below ``node`` after it as ``before`` does.

        None if it allows none of them.  States that differ only in such tokens are one.
        """
        key = (before, node)
        if key not in self._alike:
            below, allowed = self._below[node], 0
            if below is None:
                self._alike[key] = before
            else:
                for k, token in enumerate(below):
                    if before < 0 or self._stay_apart(before, token):
                        allowed |= 1 << k
                self._alike[key] = self._first.setdefault((node, allowed), before) if allowed else None
        return self._alike[key]

    def _compile(self, state: int, byte: int) -> None:
        """Add the transition of ``state`` for ``byte``.

        A state lists the places where a token that is still open may have begun: the tree
        node reached since, the token before that place and the tokens up to it, relative
        to the tokens up to now.  Of the tokens that end with this byte exactly one can
        follow the token before it.
        """
        begun, ended = [], None
        for node, before, count in self._states[state]:
            node = self._tree[node].get(byte)
            if node is None:
                continue
            token = self._token[node]
            if token >= 0 and (before < 0 or self._stay_apart(before, token)) and ended is None:
                ended = (token, count + 1)
            before = self._stand_in(before, node) if self._tree[node] else None
            if before is not None:
                begun.append((node, before, count))
        token, added = ended
        signature = (*((n, before, count - added) for n, before, count in begun), (0, token, 0))
        following = self._state(signature)
        self._next[state, byte] = following
        self._added[state, byte] = added

    def count_units(self, raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Tokens of each unit ``raw[start : start + length]``; all units advance together."""
        if len(self._states) > MOST_STATES:
            self._reset()
        order = np.argsort(-lengths, kind="stable")
        starts, ends = starts[order], np.sort(lengths)
        state = np.zeros(len(starts), np.int32)
        totals = np.zeros(len(starts), np.int64)
        for at in range(int(ends[-1]) if len(ends) else 0):
            active = len(ends) - np.searchsorted(ends, at, side="right")
            byte = raw[starts[:active] + at]
            now = state[:active]
            following = self._next[now, byte]
            missing = np.flatnonzero(following < 0)
            if len(missing):
                wanted = np.unique(now[missing].astype(np.int64) * 256 + byte[missing])
                for key in wanted.tolist():
                    self._compile(key >> 8, key & 255)
                following = self._next[now, byte]
            totals[:active] += self._added[now, byte]
            state[:active] = following
        counts = np.empty_like(totals)
        counts[order] = totals
        return counts


def unit_starts(codes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Whether a unit begins at each character.

    Units are runs of letters, numbers or other characters, each with one plain space
    before it; runs of white space, whose last character is left to what follows; and the
    English endings 's 't 'm 'd 're 've 'll.  ``_END`` stands between texts.
    """
    before = np.append(_END, kinds[:-1])
    after = np.append(kinds[1:], _END)
    plain_space = np.append(False, codes[:-1] == 32) & (before == _SPACE)
    white = kinds == _SPACE
    starts = np.where(
        white,
        (before != _SPACE) | ((after != _SPACE) & (after != _END)),
        (before != kinds) & ~plain_space,
    )
    starts |= (kinds == _END) | (before == _END)
    quotes = np.flatnonzero((codes == 39) & starts & (kinds == _OTHER))
    if len(quotes):
        padded = np.append(codes, [0, 0, 0])
        first, second = padded[quotes + 1], padded[quotes + 2]
        one = np.isin(first, [ord(c) for c in "stmd"])
        two = np.zeros(len(quotes), bool)
        for a, b in ("re", "ve", "ll"):
            two |= (first == ord(a)) & (second == ord(b))
        endings = quotes[one | two]
        starts[endings + 1] = False
        ends = np.where(one, quotes + 2, quotes + 3)[one | two]
        starts[ends[ends < len(starts)]] = True
    return starts


def _last_start(text: str, low: int, high: int) -> int:
    """The last place in ``(low, high]`` to cut before a unit; ``low`` if there is none.

    White space before a cut would be split differently without the text after it.
    """
    back = 256
    while True:
        first = max(low, high - back)
        # Whether a unit starts depends on the three characters on either side.
        codes = np.frombuffer(text[max(0, first - 3) : high + 4].encode("utf-32-le"), "<u4")
        kinds = character_classes()[codes]
        starts = unit_starts(codes, kinds) & (np.append(_END, kinds[:-1]) != _SPACE)
        places = np.flatnonzero(starts) + max(0, first - 3)
        places = places[(places > first) & (places <= high)]
        if len(places):
            return int(places[-1])
        if first == low:
            return low
        back *= 16


def chunks_of_units(text: str, size: int = _CHUNK_CHARS) -> Iterator[str]:
    """The text in parts of about ``size`` characters, none of which cuts a unit in two."""
    start = reach = 0
    while len(text) - reach > size:
        cut = _last_start(text, reach, reach + size)
        if cut > reach:
            yield text[start:cut]
            start = reach = cut
        else:
            reach += size
    yield text[start:]


def special_pattern(specials: list[str]) -> re.Pattern | None:
    """Finds the strings that the tokenizer takes as one token each, the longest first."""
    ordered = sorted(specials, key=len, reverse=True)
    return re.compile("(" + "|".join(map(re.escape, ordered)) + ")") if ordered else None


def count_texts(machine: CountingTransducer, texts: list[str]) -> np.ndarray:
    """Tokens of each text, from one pass over all of them."""
    joined = "\0".join(texts) + "\0"
    codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    kinds = character_classes()[codes]
    stops = np.cumsum([len(text) + 1 for text in texts]) - 1
    kinds[stops] = _END
    starts = np.flatnonzero(unit_starts(codes, kinds))

    raw = np.frombuffer(joined.encode(), np.uint8)
    width = 1 + (codes > 0x7F) + (codes > 0x7FF).astype(np.int64) + (codes > 0xFFFF)
    place = np.cumsum(width) - width
    begin = place[starts]
    lengths = np.diff(np.append(begin, len(raw)))

    # Units that occur many times are counted once.
    offset = np.arange(len(raw)) - np.repeat(begin, lengths)
    values = _BYTE_VALUES[raw] * (_PLACES[offset & 255] + (offset >> 8).astype(np.uint64) * np.uint64(2))
    keys = np.add.reduceat(values, begin)
    _, first, which = np.unique(keys, return_index=True, return_inverse=True)
    counts = machine.count_units(raw, begin[first], lengths[first])[which]
    counts[kinds[starts] == _END] = 0
    before = np.append(0, np.cumsum(counts))
    upto = before[np.searchsorted(starts, stops)]
    return np.diff(np.append(0, upto))


_MACHINES: dict[int, CountingTransducer] = {}


def _machine_for(definition: str) -> CountingTransducer:
    key = hash(definition)
    if key not in _MACHINES:
        _MACHINES[key] = CountingTransducer(definition)
    return _MACHINES[key]


def _counts(machine: CountingTransducer, texts: Iterable[str]) -> list[int]:
    """Token counts in order; special strings inside a text are one token each."""
    pattern, totals = special_pattern(machine.specials), []
    chunks, owners, held = [], [], 0

    def count() -> None:
        for owner, found in zip(owners, count_texts(machine, chunks).tolist(), strict=True):
            totals[owner] += found
        chunks.clear()
        owners.clear()

    for row, text in enumerate(texts):
        parts = pattern.split(text) if pattern else [text]
        totals.append(len(parts) // 2)
        for part in parts[::2]:
            for chunk in chunks_of_units(part):
                chunks.append(chunk)
                owners.append(row)
                held += len(chunk) + 1
                if held >= _CHUNK_CHARS:
                    count()
                    held = 0
    if chunks:
        count()
    return totals


def count_tokens(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text; null counts as empty."""
    definition = read_text(tokenizer_path)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = _machine_for(definition)
        for batch in batches:
            totals = _counts(machine, (text.as_py() for text in batch["text"]))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["n_bytes"], pa.array(totals, pa.int64())],
                ["id", "n_bytes", "n_tokens"],
            )

    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        text.alias("text"),
    )
    return texts.mapInArrow(count, "id long, n_bytes long, n_tokens long")


def run_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Byte-level token counts of all documents, and which are longer than 512 tokens."""
    counted = count_tokens(
        read_table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json")
    )
    return counted.select(
        F.col("id").alias("doc_id"),
        *["n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")],
    )
