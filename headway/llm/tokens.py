"""Token ids of whole texts: each distinct word is tokenized once per worker.

That holds for vocabularies of lower-case words (``WordIds``); for files with other
rules the tokenizer reads every text itself (``TokenizerIds``).

Texts are cut into runs of letters, single digits and runs of signs, which the
vocabulary's rules never merge with each other.  The runs of a batch are found
and hashed with numpy; a table from hash to ids answers for the runs met
before, so the tokenizer sees new ones only.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable, Iterator

import numpy as np

MAX_RUNS = 600_000
"""Distinct runs that one worker remembers (about 100 MB); the memory starts afresh beyond it."""
BATCH_CHARS = 1_000_000
"""Texts are tokenized together up to this size; a longer text is a batch of its own."""

WORD_RULES = {
    "normalizer": {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
        ],
    },
    "post_processor": None,
    "truncation": None,
    "padding": None,
}
"""The rules of a tokenizer file under which ``WordIds`` gives the tokenizer's own ids."""

_SLOTS = 1 << 22
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE, _LETTER, _DIGIT, _SIGN, _OTHER = range(5)


def _classes() -> tuple[np.ndarray, np.ndarray]:
    """Class and lower-case code of each Latin-1 character.

    ``'`` opens contractions and ``<`` special tokens; they, control characters and
    Latin-1 signs are left to the tokenizer's own rules.
    """
    kind, lower = np.full(256, _OTHER, np.uint8), np.arange(256, dtype=np.uint64)
    for code in range(256):
        char = chr(code)
        if char in " \n":
            kind[code] = _SPACE
        elif char.isalpha() and char not in "ªºµ":
            kind[code], lower[code] = _LETTER, ord(char.lower())
        elif char.isascii() and char.isprintable() and char not in "'<":
            kind[code] = _DIGIT if char.isdigit() else _SIGN
    return kind, lower


def _latin(text: str) -> bytes:
    """Latin-1 bytes, or one character of class _OTHER for a text that goes beyond them."""
    try:
        return text.encode("latin-1")
    except UnicodeEncodeError:
        return b"'"


class WordIds:
    """Encoder for a tokenizer that follows ``WORD_RULES``."""

    _kind, _lower = _classes()

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        self._as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._powers = self._inverses = np.ones(1, np.uint64)
        self._reset()

    def _reset(self) -> None:
        self._codes: dict[str, int] = {}
        self._flat, self._starts, self._sizes = array("I"), array("q"), array("q")
        self._slot_hash, self._slot_code = np.zeros(_SLOTS, np.uint64), np.zeros(_SLOTS, np.int32)

    def _code(self, run: str) -> int:
        """Number of a plain run's entry, which is made if it is new."""
        code = self._codes.get(run)
        if code is None:
            ids = [t.id for t in self._tokenizer.model.tokenize(run if run.isascii() else self._as_bytes(run)[0][0])]
            self._codes[run] = code = len(self._sizes)
            self._starts.append(len(self._flat))
            self._sizes.append(len(ids))
            self._flat.extend(ids)
        return code

    def _plain(self, data: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of Latin-1 characters, and where each run begins in them and in the ids."""
        if len(self._powers) < len(data) + 1:
            factors = np.full(len(data) + 1, _FACTOR), np.full(len(data) + 1, _INVERSE)
            for x in factors:
                x[0] = 1
            self._powers, self._inverses = map(np.multiply.accumulate, factors)
        same = (kind[1:] == kind[:-1]) & (kind[1:] != _DIGIT)
        begins, ends = np.flatnonzero(np.r_[True, ~same] & (kind != _SPACE)), np.flatnonzero(np.r_[~same, True] & (kind != _SPACE)) + 1
        if not len(begins):
            return np.empty(0, np.uint32), begins, begins
        lower = self._lower[data]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((lower + np.uint64(1)) * self._powers[: len(data)], out=sums[1:])
        hashes = (sums[ends] - sums[begins]) * self._inverses[begins]
        hashes = (hashes ^ (hashes >> np.uint64(29))) * _FACTOR | np.uint64(1)
        slots = (hashes >> np.uint64(42)).astype(np.int64)
        codes = self._slot_code[slots]
        if len(new := np.flatnonzero(self._slot_hash[slots] != hashes)):
            _, first, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            text, first = lower.astype(np.uint8).tobytes().decode("latin-1"), new[first]
            found = np.array([self._code(text[a:b]) for a, b in zip(begins[first].tolist(), ends[first].tolist())], np.int32)
            self._slot_hash[slots[first]], self._slot_code[slots[first]] = hashes[first], found
            codes[new] = found[which]
        n = np.frombuffer(self._sizes, np.int64)[codes]
        after = np.cumsum(n)
        at = np.arange(after[-1]) + np.repeat(np.frombuffer(self._starts, np.int64)[codes] - after + n, n)
        return np.frombuffer(self._flat, np.uint32)[at], begins, after - n

    def _batch(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text, those of plain texts found together."""
        if len(self._codes) > MAX_RUNS:
            self._reset()
        raw = [_latin(t) for t in texts]
        data = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
        ends = np.cumsum([len(r) + 1 for r in raw])
        kind = self._kind[data]
        odd = np.add.reduceat(kind == _OTHER, ends - [len(r) + 1 for r in raw], dtype=np.int64) > 0
        kind[np.repeat(odd, np.diff(ends, prepend=0))] = _SPACE
        ids, begins, at = self._plain(data, kind)
        cuts = np.append(at, len(ids))[np.searchsorted(begins, np.r_[0, ends])]
        for k, text in enumerate(texts):
            yield np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32) if odd[k] else ids[cuts[k] : cuts[k + 1]]

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids (uint32) of each text in turn.  Null counts as empty."""
        batch, size = [], 0
        for text in texts:
            text = text or ""
            if batch and size + len(text) > BATCH_CHARS:
                yield from self._batch(batch)
                batch, size = [], 0
            batch.append(text)
            size += len(text)
        if batch:
            yield from self._batch(batch)


class TokenizerIds:
    """Encoder for any ``tokenizers`` file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids (uint32) of each text in turn.  Null counts as empty."""
        for text in texts:
            yield np.array(self._tokenizer.encode(text or "", add_special_tokens=False).ids, np.uint32)


def encoder_for(path: str) -> WordIds | TokenizerIds:
    """The fastest encoder that gives the ids of the tokenizer in ``path``."""
    with open(path, encoding="utf-8") as f:
        rules = json.load(f)
    by_words = all(rules.get(k) == v for k, v in WORD_RULES.items()) and all("<" in t["content"] for t in rules["added_tokens"])
    return (WordIds if by_words else TokenizerIds)(path)
