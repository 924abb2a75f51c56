"""Classifiers by held-out accuracy; mixing, vector search and revisits against plain Python."""

from __future__ import annotations

import math
import os
import re
from collections import defaultdict
from datetime import datetime

import numpy as np

from headway.llm import classify, mixing, revisits, top_k
from headway.llm.byte_cnn import ByteConvNet, windows


def test_windows_cover_the_whole_text():
    for size in (0, 1, 255, 256, 257, 496, 497, 5000):
        text = bytes(1 + i % 250 for i in range(size))
        w = windows(text, 256, 240)
        seen = bytearray((len(w) - 1) * 240 + 256)
        for k, row in enumerate(w):
            seen[k * 240 : k * 240 + 256] = row.tobytes()
        assert bytes(seen).rstrip(b"\0") == text and len(w) == 1 + max(0, math.ceil((size - 256) / 240))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    net = ByteConvNet(3, widths=(2, 3), filters=4, depth=3)
    for name in ("embed", "kernel", "shift", "dense", "bias"):
        setattr(net, name, getattr(net, name).astype(np.float64))
    x, y = rng.integers(0, 256, (6, 20)).astype(np.uint8), np.array([0, 1, 2, 0, 1, 2])

    def loss() -> float:
        hidden = np.maximum(net._responses(x).max(axis=1) + net.shift, 0)
        scores = hidden @ net.dense + net.bias
        scores -= scores.max(axis=1, keepdims=True)
        return float(np.mean(np.log(np.exp(scores).sum(axis=1)) - scores[np.arange(6), y])) + 0.5e-4 * (net.dense**2).sum()

    for value, slope in zip(net._params(), net._gradients(x, y)):
        for at in map(tuple, np.argwhere(slope != 0)[:: max(1, np.count_nonzero(slope) // 5)]):
            kept, step = value[at], 1e-6
            value[at] = kept + step
            up = loss()
            value[at] = kept - step
            down = loss()
            value[at] = kept
            assert abs((up - down) / (2 * step) - slope[at]) < 1e-4


def test_language_of_unseen_documents(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    got = {r.doc_id: r for r in classify.document_languages(spark, path).collect()}
    known = {r.doc_id: r for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    assert set(got) == set(known)
    unseen = [i for i, r in got.items() if r.held_out and len(known[i].text or "") >= 50]
    assert np.mean([got[i].lang_pred == known[i].lang for i in unseen]) > 0.97
    assert all(0 <= r.score <= 1 for r in got.values())


def test_language_of_texts_without_letters(spark, awkward_docs, no_docs):
    net = ByteConvNet(2)
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "é")], "doc_id long, text string")
    found = {r.doc_id: r for r in classify.predict_language(rows, net, ["a", "b"]).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and found[4].lang_pred in ("a", "b")
    assert {r.lang_pred for r in classify.predict_language(rows, None, []).collect()} == {"und"}
    assert classify.predict_language(awkward_docs, net, ["a", "b"]).count() == awkward_docs.count()
    assert classify.predict_language(no_docs, net, ["a", "b"]).count() == 0


def test_quality_of_unseen_documents(spark, data_root):
    path = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{path}/labels.parquet").collect()}
    rows = [(labels[r.doc_id], r.predicted) for r in classify.document_quality(spark, path).collect() if r.held_out and r.doc_id in labels]
    assert np.mean([a == b for a, b in rows]) > 0.97
    assert np.mean([b for a, b in rows if a == 1]) > 0.99


def test_filter_without_labels_keeps_all(spark, awkward_docs, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    kept = classify.keep_good(awkward_docs, labels)
    assert kept.columns == awkward_docs.columns and kept.count() == awkward_docs.count()
    assert classify.keep_good(no_docs, labels).count() == 0


def plain_targets(sizes: dict) -> dict:
    """Share out by weight again and again what sources cannot take."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: 1 + i % 3 for i, s in enumerate(order)}
    target, rest = dict.fromkeys(sizes, 0.0), float(sum(sizes.values()))
    while rest > 1e-9:
        free = [s for s in sizes if target[s] < 3 * sizes[s] - 1e-9]
        total = sum(weight[s] for s in free)
        given = {s: min(rest * weight[s] / total, 3 * sizes[s] - target[s]) for s in free}
        for s, more in given.items():
            target[s] += more
        rest -= sum(given.values())
    return target


def test_mix_meets_its_targets(spark, odd_rows, odd_dir):
    size = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in odd_rows}
    source, sizes, taken = {r[0]: r[3] for r in odd_rows}, defaultdict(int), defaultdict(int)
    for i, s in source.items():
        sizes[s] += size[i]
    target = plain_targets(sizes)
    rows = mixing.document_mix(spark, odd_dir).collect()
    assert len(rows) == len(odd_rows)
    for r in rows:
        assert r.size == size[r.doc_id] and r.source_size == sizes[source[r.doc_id]]
        assert math.isclose(r.target, target[source[r.doc_id]], abs_tol=1e-6) and 0 <= r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert sorted(map(tuple, mixing.document_mix(spark, odd_dir).collect())) == sorted(map(tuple, rows))


def test_mixed_documents_are_whole(spark, odd_docs, odd_dir, awkward_docs, no_docs):
    """The mix follows the plan of words but for the last document of a source, which is in or out."""
    plan = {r.doc_id: r for r in mixing.document_mix(spark, odd_dir).collect()}
    got, rows = defaultdict(int), {r.doc_id: r for r in odd_docs.collect()}
    for r in mixing.mix_documents(odd_docs).collect():
        assert r == rows[r.doc_id]
        got[r.doc_id] += plan[r.doc_id].size
    off = {i: got[i] - p.taken for i, p in plan.items() if got[i] != p.taken}
    assert len({rows[i].source for i in off}) == len(off)
    assert all(2 * abs(d) <= plan[i].size + 1 for i, d in off.items())
    mixed = mixing.mix_documents(awkward_docs)
    assert mixed.columns == awkward_docs.columns and mixed.count() > 0
    assert mixing.mix_documents(no_docs).count() == 0


def test_mix_takes_small_documents_whole(spark):
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(7 + i % 5)), f"s{i % 3}") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    texts, sizes, got = {i: t for i, t, _ in rows}, defaultdict(int), defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(text.split())
    for r in mixing.mix_documents(docs).collect():
        assert r.text == texts[r.doc_id]
        got[r.source] += len(r.text.split())
    assert all(abs(got[s] - t) <= 6 for s, t in plain_targets(sizes).items())


def test_better_documents_come_first(spark):
    """Of documents alike but for signs, those with few are taken more often."""
    rows = [(i, "a fine text " * 5 + ("$$$ %%% " * 5 if i % 2 else "of words "), "s0" if i < 600 else "s1") for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    share = mixing.mix_documents(docs).filter("source = 's0'").groupBy(mixing.F.col("doc_id") % 2).count().collect()
    count = {r[0]: r["count"] for r in share}
    assert count[0] > 1.2 * count[1]


def plain_top(vectors: dict, queries: list, top: int) -> set:
    out = set()
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q]))
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:top], 1)}
    return out


def test_top_k_equals_all_products(spark):
    rng = np.random.default_rng(4)
    rows = [(i, list(map(float, rng.normal(size=40) * (1 + i % 3)))) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(30)]  # ties
    rows += [(400, None), (401, [float("nan")] * 40), (402, [None] * 40), (403, [math.inf] + [0.0] * 39), (404, [1.0, 2.0]), (405, [2.0, 2.0]), (406, [5e5] * 40)]
    usable = {i: [math.floor(256 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    vectors = top_k.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    queries = [i for i in usable if i % 9 == 0 or i in (404, 406)]
    for block in (4096, 50):
        got = top_k.top_k(vectors.filter(top_k.F.col("vec_id").isin(queries)), vectors, 5, block).collect()
        assert {tuple(r) for r in got} == plain_top(usable, queries, 5)


def test_top_k_with_null_and_repeated_ids(spark):
    """A query leaves out its own row alone, and every row of a repeated id is a query."""
    rng = np.random.default_rng(8)
    big = (1 << 62) + 1  # would lose its last digit as a double
    rows = [(i, list(map(float, rng.integers(-3, 4, 6)))) for i in [*range(40), 0, 0, 5, 10, 10]]
    rows += [(10, rows[10][1])] * 2  # whole rows repeated
    rows += [(i, [3 * x for x in rows[10][1]]) for i in (None, None, big)]
    want = []
    for q, (query_id, query) in enumerate(rows):
        if query_id is not None and query_id % 10 == 0:
            scores = sorted((-int(65536 * sum(a * b for a, b in zip(query, v))), i is None, i or 0) for k, (i, v) in enumerate(rows) if k != q)
            want += [(query_id, rank, None if none else i, -s) for rank, (s, none, i) in enumerate(scores[:9], 1)]
    vectors = top_k.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    for block in (4096, 7):
        got = [tuple(r) for r in top_k.top_k(vectors.filter("vec_id % 10 = 0"), vectors, 9, block).collect()]
        assert sorted(got, key=str) == sorted(want, key=str)
    assert {None, big} <= {w[2] for w in want}
    nothing = vectors.filter("false")
    assert top_k.top_k(nothing, nothing).count() == top_k.top_k(vectors, nothing).count() == 0


def test_top_k_keeps_vectors_with_large_components(spark):
    """Only scores that do not fit 64 bits are left out."""
    rng = np.random.default_rng(6)
    rows = [(i, list(map(float, rng.normal(size=20)))) for i in range(60)]
    rows += [(60 + i, [0.0] * i + [size] + rows[i][1][i + 1 :]) for i, size in enumerate((2.0**20, -3e6, 1e9, 1e15, -1e30, 1e308))]
    whole = {i: [n * 256 // d for n, d in map(float.as_integer_ratio, v)] for i, v in rows}
    fits = {q: sorted((-s, i) for i in whole if i != q and -(1 << 63) <= (s := sum(a * b for a, b in zip(whole[q], whole[i]))) < 1 << 63) for q in whole}
    vectors = top_k.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = {tuple(r) for r in top_k.top_k(vectors, vectors, 5, 40).collect()}
    assert got == {(q, rank, i, -s) for q in whole for rank, (s, i) in enumerate(fits[q][:5], 1)}
    assert {60, 61, 62} <= {i for _, _, i, _ in got}


def test_revisits_take_the_latest_earlier_response(spark):
    """Made-up captures of two pages under several spellings of their URLs."""
    day = lambda d: datetime(2024, 1, d)
    full = lambda tag, **more: {"ETag": tag, "Content-Length": "9", "Age": "0", **more}
    rows = [
        (1, "http://Example.org/a?x=1&b=2#top", day(1), False, full("one")),
        (2, "https://www.example.org/a/?b=2&x=1", day(3), True, {"etag": "one", "content-length": "0", "Age": "7"}),
        (3, "http://example.org:80/a?b=2&x=1", day(4), False, full("two")),
        (4, "http://example.org/a?x=1&b=2", day(4), True, {"ETag": "one"}),
        (5, "http://example.org/a?x=1&b=2", day(5), True, {"ETag": "one"}),
        (6, "http://example.org/a?x=1&b=2", day(6), True, None),
        (7, "http://example.org/A?x=1&b=2", day(6), True, {}),
        (8, None, day(6), True, {}),
        (9, "http://example.org/a?x=1&b=2", None, True, {}),
    ]
    schema = "record_id long, url string, captured_at timestamp, is_revisit boolean, headers map<string,string>"
    got = {r.record_id: r for r in revisits.resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    want = {1: ("response", 1), 2: ("resolved", 1), 3: ("response", 3), 4: ("resolved", 1), 5: ("changed", None), 6: ("resolved", 3), 7: ("no_response", None), 8: ("no_response", None), 9: ("no_response", None)}
    assert {i: (r.outcome, r.response_id) for i, r in got.items()} == want
    assert got[2].headers == {"etag": "one", "content-length": "9", "age": "7"}
    assert revisits.resolve_revisits(spark.createDataFrame([], schema)).count() == 0


def test_revisits_of_one_page_over_many_ranges(spark):
    rows = [(i, "http://example.org/", datetime.fromtimestamp(10**9 + i), i % 50 != 0, {}) for i in range(2000)]
    schema = "record_id long, url string, captured_at timestamp, is_revisit boolean, headers map<string,string>"
    for r in revisits.resolve_revisits(spark.createDataFrame(rows, schema)).collect():
        assert r.response_id == r.record_id // 50 * 50
