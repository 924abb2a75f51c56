"""Spelling variants against a plain comparison of all pairs."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from headway.llm import spelling

WORDS = "word string, n long"


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, old[j] + 1, old[j - 1] + (x != y)))
    return row[-1]


def expected(words: dict[str, int]) -> dict[str, tuple]:
    out = {}
    for w, n in words.items():
        near = [v for v in words if abs(len(v) - len(w)) < 2 and distance(v, w) == 1]
        best = min(near, key=lambda v: (-words[v], v), default=None)
        form = best if near and words[best] >= 10 * n else None
        out[w] = (n, len(near), form, words[form] if form else None)
    roots = {}
    for w in words:
        r = w
        while out[r][2]:
            r = out[r][2]
        roots[w] = r
    return {w: (*v, roots[w]) for w, v in out.items()}


@pytest.fixture(scope="module")
def vocabulary() -> dict[str, int]:
    """Made-up words close to each other at every place, with equal counts and long ones."""
    rng, words = random.Random(5), {}
    bases = ["".join(rng.choices("abcé", k=k)) for k in (7, 7, 8, 9, 10, 15, 40) for _ in range(3)]
    for base in bases:
        words[base] = 5000
        for _ in range(12):
            w, at = base, rng.randrange(len(base))
            for _ in range(rng.randint(1, 2)):
                at = rng.randrange(len(w))
                w = rng.choice([w[:at] + w[at + 1 :], w[:at] + rng.choice("abcé") + w[at:], w[:at] + rng.choice("abcé") + w[at + 1 :]])
            if len(w) >= 7:
                words.setdefault(w, rng.choice([2, 3, 40, 40, 600]))
    return words


@pytest.mark.parametrize("most_words", [20_000, 5])
def test_variants_equal_all_pairs(spark, vocabulary, most_words, monkeypatch):
    monkeypatch.setattr(spelling.near_words, "__defaults__", (most_words,))
    words = spark.createDataFrame(list(vocabulary.items()), WORDS)
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.spelling_variants(words).collect()}
    assert got == expected(vocabulary)


def test_near_pairs_of_sorted_list():
    words = sorted({"".join(p) for k in (4, 5) for p in np.random.default_rng(1).choice(list("abc"), (60, k))})
    every = np.arange(len(words))
    i, j = spelling.near_pairs([w.encode() for w in words], every, 0 * every, 0 * every + len(words), 0 * every)
    assert sorted(zip(i.tolist(), j.tolist())) == [(a, b) for a in every for b in every if distance(words[a], words[b]) == 1]


def test_words_of_documents(spark, odd_docs, odd_rows, awkward_docs):
    """Counts follow the rule for dropped letters; repeated rows count, null ids and texts do no harm."""
    for docs in (odd_docs, awkward_docs):
        want = Counter()
        for doc_id, text in docs.select("doc_id", "text").collect():
            for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
                run = "".join(c.lower() if c.isascii() else c for c in run)
                h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
                want[run if h % 31 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
        got = {r.word: r.n for r in spelling.count_words(docs, min_length=5).collect()}
        assert got == {w: n for w, n in want.items() if len(w) >= 5 and n >= 2}


def test_nothing_to_group(spark, no_docs):
    assert spelling.spelling_variants(spelling.count_words(no_docs)).count() == 0
