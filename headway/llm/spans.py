"""Words of many texts at once, found and hashed with numpy.

A table over byte values drives one pass over UTF-8 text: its state says whether the
last byte belonged to a word, and each (state, byte) gives a set of events.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

START, END, CAPITAL, SYMBOL, POINT = 1, 2, 4, 8, 16
"""Events: a word starts here, ended before here; a capital, a symbol, a code point."""
SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#$%&*|"
TOGETHER = 1 << 22
"""Bytes of text that are worked on together; a longer text is worked on alone."""

_FACTORS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def event_table() -> np.ndarray:
    """Events of each byte outside a word (row 0) and inside one (row 1)."""
    events = np.zeros((2, 256), np.uint8)
    space = np.isin(np.arange(256), list(SPACES))
    events[0, ~space] |= START
    events[1, space] |= END
    events[:, ord("A") : ord("Z") + 1] |= CAPITAL
    events[:, list(SYMBOLS)] |= SYMBOL
    events[:, (np.arange(256) & 0xC0) != 0x80] |= POINT  # all but continuation bytes
    return events


_EVENTS = event_table()
_ROW = (_EVENTS[0] & START).astype(np.uint16) * 256
"""Where the table's row for the state after each byte begins."""


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all of them."""
    x = (x ^ (x >> np.uint64(30))) * _FACTORS[0]
    x = (x ^ (x >> np.uint64(27))) * _FACTORS[1]
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of some texts: word i is ``data[starts[i]:ends[i]]``, of text ``text[i]``.
    Text k takes ``data[bounds[k] : bounds[k + 1] - 1]`` and a space."""

    data: np.ndarray
    events: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray

    def eight_bytes(self, words: np.ndarray, at: int) -> np.ndarray:
        """Bytes ``at`` to ``at + 7`` of the words as one number, zero beyond their end."""
        every = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        left = np.minimum(self.ends[words] - self.starts[words] - at, 8).astype(np.uint64)
        return every[self.starts[words] + at] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * left))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        size = self.ends - self.starts
        out, todo, at = size.astype(np.uint64), np.arange(len(size)), 0
        while len(todo):
            out[todo] = mixed(out[todo] * _FACTORS[1] + self.eight_bytes(todo, at))
            at += 8
            todo = todo[size[todo] > at]
        return out

    def equal(self, some: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Whether word some[i] has the same bytes as word others[i]."""
        size = self.ends - self.starts
        same, at = size[some] == size[others], 0
        todo = np.flatnonzero(same)
        while len(todo):
            same[todo] = self.eight_bytes(some[todo], at) == self.eight_bytes(others[todo], at)
            at += 8
            todo = todo[same[todo] & (size[some[todo]] > at)]
        return same


def find_words(texts: list) -> Words:
    """Words (runs without ASCII white space) of UTF-8 texts."""
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    data = np.frombuffer(b" ".join([*texts, bytes(8)]), np.uint8)
    body = data[: bounds[-1]]
    place = body.astype(np.uint16)
    place[1:] += _ROW[body[:-1]]
    events = _EVENTS.ravel()[place]
    starts, ends = np.flatnonzero((events & START) != 0), np.flatnonzero((events & END) != 0)
    return Words(data, events, bounds, starts, ends, np.searchsorted(bounds, starts, "right") - 1)


def text_groups(texts: Iterable[pa.StringScalar], together: int = TOGETHER) -> Iterator[list]:
    """The texts' bytes in groups of bounded size.  Null counts as empty."""
    held, size = [], 0
    for text in texts:
        data = text.as_buffer() if text.is_valid else b""
        if held and size + len(data) > together:
            yield held
            held, size = [], 0
        held.append(data)
        size += len(data)
    if held:
        yield held
