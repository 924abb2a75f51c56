"""The filter audit against filters that run one after the other over Python sets."""

from __future__ import annotations

import re
from itertools import permutations

import numpy as np
import pytest

from headway.llm import filter_audit

WORD = r"[^\x20\x09-\x0D]+"
LABELS = "doc_id long, quality int, toxic int"


def fails(rows: list[tuple], i: int) -> set[str]:
    doc_id, text = rows[i][0], rows[i][1] or ""
    words = re.findall(WORD, text)
    smaller = any((r[1] or "") == text and r[0] is not None and (doc_id is None or r[0] < doc_id) for r in rows)
    rules = {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search("[#$%&*|]", text)), "E": smaller,
    }
    return {k for k, v in rules.items() if v}


def expected(rows: list[tuple], labels: list[tuple]) -> dict[tuple, tuple]:
    good, toxic = ({r[0] for r in labels if r[k] == 1} - {None} for k in (1, 2))
    sets = [fails(rows, i) for i in range(len(rows))]
    out = {}
    for part in {r[2] or "" for r in rows}:
        own = [i for i in range(len(rows)) if (rows[i][2] or "") == part]
        removed_at = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, f in enumerate(order, 1):
                here = [i for i in left if f in sets[i]]
                left = [i for i in left if f not in sets[i]]
                removed_at[f] += len(here)
                redundant = sum(f in sets[i] and bool(sets[i] & set(order[: step - 1])) for i in own)
                out[part, order, step] = [len(left), len(here), redundant, sum(sets[i] == {f} for i in own),
                                          sum(rows[i][0] in good for i in here), sum(rows[i][0] in toxic for i in here)]
        for (p, order, step), v in out.items():
            if p == part:
                v.append(removed_at[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("repeated", [False, True])
def test_audit_equals_filters_in_turn(spark, odd_rows, repeated):
    rows = [(*r[:1], r[1] + " A#B CD" * (r[0] % 3) if r[1] else r[1], *r[2:]) for r in odd_rows]
    if repeated:
        rows = rows[:60] + rows[:7] + [(None, *r[1:]) for r in rows[:9]] + [(500, r[1], "zz", None, 1) for r in rows[:3]]
    labels = [(r[0], r[0] % 2, None if r[0] % 5 == 0 else r[0] % 3) for r in rows if r[0] is not None] + [(None, 1, 1), (1, 0, 1)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, source string, n_chars long, part int")
    got = filter_audit.filter_orders(filter_audit.failure_sets(docs, spark.createDataFrame(labels, LABELS))).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == expected(rows, labels)


def test_counts_of_long_and_odd_texts():
    texts = ["", " ", "a", "é É  x 漢字 a b", "word " * 50_000 + "other" * 9, "abcdefgh abcdefghi abcdefgh ABCDEFGH", "\x00 \x00\x00 \x00", "tail\n"]
    got = filter_audit.text_counts([t.encode() for t in texts])
    for t, row in zip(texts, got.tolist()):
        words = re.findall(WORD, t)
        assert row == [len(words), len(set(words)), len(re.findall("[A-Z]", t)), len(t), len(re.findall("[#$%&*|]", t))]


def test_words_with_equal_hashes_stay_apart(monkeypatch):
    words = filter_audit.find_words([b"one two one three", b"two two"])
    monkeypatch.setattr(type(words), "hashes", lambda self: np.zeros(len(self.starts), np.uint64))
    assert filter_audit.distinct_words(words, 2).tolist() == [3, 1]


def test_no_documents(spark, no_docs):
    assert filter_audit.filter_orders(filter_audit.failure_sets(no_docs, spark.createDataFrame([], LABELS))).count() == 0
